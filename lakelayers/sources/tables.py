"""Parquet tables that can be overwritten by a query that reads them, and that remain readable if a write fails.

Spark cannot overwrite files it is reading, and a failed overwrite has already deleted the old data. Each overwrite
therefore writes a new plain Parquet directory, and a small state file tracks the current directory and job progress::

    <table>/data-<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_current.json

There is no transaction log, and data files are never deleted. Assumes a single writer per table.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakelayers.functions.columns import quote_name
from lakelayers.operators.frames import empty_frame
from lakelayers.operators.schemas import align_to_schema, merge_schemas
from lakelayers.sources import catalog
from lakelayers.sources.folders import Folder
from lakelayers.sources.parquet import write_parquet
from lakelayers.sources.partitions import replace_partitions, overwrite_partition

Properties = Mapping[str, object]
# Callback that commits a staged write.
Commit = Callable[[], None]

# Table property: the clustering columns of the data files. Cleared by the next data change.
CLUSTERED_BY = "clustered_by"

_STATE_FILE = "_current.json"


@dataclasses.dataclass(frozen=True)
class TableState:
    """Table metadata persisted in the state file. ``rows_id`` is regenerated on every data change."""

    folder: str = ""
    rows_id: str = ""
    schema: str = ""
    partition_by: str | None = None
    properties: dict[str, object] = dataclasses.field(default_factory=dict)

    def fields(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class StoredTable:
    """A Parquet table at ``path``, also registered in the catalog if a ``name`` (``namespace.table``) is given.

    Properties passed to a write are committed with or after its data, so jobs can use them to checkpoint progress.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.name = name
        self._root = Folder(spark, path)
        self.path = self._root.path

    def exists(self) -> bool:
        return self._root.exists(_STATE_FILE)

    def properties(self) -> dict[str, object]:
        return self._current().properties

    def location(self) -> str:
        """Return the current data directory, which is left intact when the table is overwritten."""
        return f"{self.path}/{self._existing().folder}"

    def folders(self) -> list[str]:
        """Return all current data directories. Like :meth:`location`, they remain valid after an overwrite or merge."""
        return self._paths(self._existing(), None)

    def partition_column(self) -> str | None:
        return self._current().partition_by

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(self._partition_paths(self._existing()))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current data, optionally limited to the given ``partitions``."""
        state = self._existing()
        schema = state.fields()
        paths = self._paths(state, partitions)
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if not state.partition_by:
            return reader.parquet(*paths, recursiveFileLookup=True)
        df = reader.option("basePath", f"{self.path}/{state.folder}").parquet(*paths)
        return df.selectExpr(*map(quote_name, schema.names))

    def files(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the ``path`` and ``length`` of each current data file."""
        paths = self._paths(self._existing(), partitions)
        if not paths:
            return empty_frame(self.spark, "path string, length bigint")
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).select("path", "length")

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Properties | None = None,
    ) -> StoredTable:
        """Overwrite the table's data and schema with ``rows``. Readers of the previous version are unaffected."""
        self.prepare(rows, partition_by, properties)()
        return self

    def prepare(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Properties | None = None,
    ) -> Commit:
        """Stage the files for :meth:`replace`. The table is unchanged until the returned callback is invoked."""
        folder = f"data-{uuid.uuid4().hex[:16]}"
        write_parquet(rows, f"{self.path}/{folder}", partition_by)
        return partial(
            self._commit_rows,
            rows.schema,
            properties,
            folder=folder,
            partition_by=partition_by,
        )

    def replace_partitions(
        self, rows: DataFrame, column: str, properties: Properties | None = None
    ) -> StoredTable:
        """Overwrite only the partitions present in ``rows``. New columns are added to the table schema."""
        rows, folder = self._make_room(rows, column)
        replace_partitions(rows, folder, column)
        self._commit_rows(rows.schema, properties)
        return self

    def replace_partition(
        self,
        rows: DataFrame,
        column: str,
        value: object,
        properties: Properties | None = None,
    ) -> StoredTable:
        """Overwrite partition ``column=value`` with ``rows``, which may be empty. ``value`` is a date or an integer."""
        partition_literal = (
            lit(value).cast("bigint") if isinstance(value, int) else lit(value)
        )
        rows, folder = self._make_room(
            rows.withColumn(column, partition_literal), column
        )
        overwrite_partition(rows.drop(column), folder, f"{column}={value}")
        self._commit_rows(rows.schema, properties)
        return self

    def append(self, rows: DataFrame, batch: str) -> StoredTable:
        """Atomically append ``rows`` to an unpartitioned table. Retrying a ``batch`` overwrites its previous attempt.

        New columns are added to the table schema and read as null from older files.
        """
        rows, folder = self._make_room(rows, None)
        overwrite_partition(
            rows, folder, f"batch-{uuid.uuid5(uuid.NAMESPACE_OID, batch).hex}"
        )
        self._commit_rows(rows.schema, None)
        return self

    def set_properties(self, **properties: object) -> StoredTable:
        self._commit(self._existing(), properties)
        return self

    def register(self) -> None:
        """Register a named table in the catalog, creating its namespace if needed.

        Called after every write. Runs with nothing to write should also call it, in case the previous run failed
        between commit and registration.
        """
        if self.name:
            catalog.create_namespace(
                self.spark, self.name.rpartition(".")[0], self.path.rpartition("/")[0]
            )
            self._declare(self._existing(), self.name)

    def analyze(self) -> None:
        """Compute statistics for all columns of a named table and store them in the catalog for the query optimizer."""
        if self.name:
            catalog.analyze(self.spark, self.name)

    def _declare(self, state: TableState, name: str) -> None:
        location = f"{self.path}/{state.folder}"
        catalog.register_table(
            self.spark,
            name,
            state.fields(),
            location,
            state.rows_id,
            state.partition_by,
            state.properties,
        )

    def _current(self) -> TableState:
        return TableState(**(self._root.read_json(_STATE_FILE) or {}))

    def _existing(self) -> TableState:
        state = self._current()
        if not state.folder:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return state

    def _partition_paths(self, state: TableState) -> dict[str, str]:
        folder = self._root.subfolder(state.folder)
        return {
            unquote(name.partition("=")[2]): f"{folder.path}/{name}"
            for name in folder.names("*=*")
        }

    def _paths(
        self, state: TableState, partitions: Iterable[object] | None
    ) -> list[str]:
        if partitions is None:
            return [f"{self.path}/{state.folder}"]
        requested_values = set(map(str, partitions))
        return [
            path
            for value, path in self._partition_paths(state).items()
            if value in requested_values
        ]

    def _make_room(
        self, rows: DataFrame, partition_by: str | None
    ) -> tuple[DataFrame, Folder]:
        """Create the table or evolve its schema to accept ``rows``. Return the aligned rows and the data directory."""
        state = self._current()
        if not state.folder:
            state = TableState(
                f"data-{uuid.uuid4().hex[:16]}",
                schema=rows.schema.json(),
                partition_by=partition_by,
            )
            self._root.file_system.mkdirs(self._root.hadoop_path(state.folder))
        elif state.partition_by != partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {state.partition_by}, not by {partition_by}."
            )
        schema = merge_schemas(state.fields(), rows.schema).toNullable()
        if schema.json() != state.schema or not state.rows_id:
            self._root.write_json(
                _STATE_FILE,
                dataclasses.asdict(dataclasses.replace(state, schema=schema.json())),
            )
        return align_to_schema(rows, schema), self._root.subfolder(state.folder)

    def _commit_rows(
        self, schema: StructType, properties: Properties | None, **changes: object
    ) -> None:
        changes |= {"rows_id": uuid.uuid4().hex, "schema": schema.toNullable().json()}
        self._commit(
            dataclasses.replace(self._current(), **changes),
            {CLUSTERED_BY: None, **(properties or {})},
        )

    def _commit(self, state: TableState, properties: Properties) -> None:
        """Persist ``state`` with ``properties`` merged in. Properties set to ``None`` are removed."""
        merged = {
            key: value
            for key, value in {**state.properties, **properties}.items()
            if value is not None
        }
        self._root.write_json(
            _STATE_FILE,
            dataclasses.asdict(dataclasses.replace(state, properties=merged)),
        )
        self.register()
