"""Merge-on-read storage for large tables updated by key in small batches: a base, a delta and a view over both."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lakelayers.functions.columns import quote_name
from lakelayers.operators.key_filter import KeyBloomFilter
from lakelayers.operators.merge import KeySet
from lakelayers.operators.schemas import union_with_schema_evolution, merge_schemas
from lakelayers.operators.skew import fits_broadcast
from lakelayers.sources import catalog
from lakelayers.sources.parquet import write_parquet
from lakelayers.sources.tables import (
    CLUSTERED_BY,
    Commit,
    Properties,
    StoredTable,
    TableState,
)

# Table properties: the key columns, the delta folder, and the total delta bytes written for the current base.
KEYS = "keys"
_DELTA_FOLDER = "recent_folder"
_DELTA_BYTES_WRITTEN = "recent_bytes_written"

# Marks a delta row as a tombstone: all rows for its key have been deleted.
_TOMBSTONE = "_removed"

# Maps the existing rows for a set of keys (``None`` if the table does not exist yet) to their replacement rows.
TableTransform = Callable[[DataFrame | None], DataFrame]


class KeyedTable(StoredTable):
    """A merge-on-read table in which delta rows supersede base rows with the same key.

    A merge writes only the delta. The delta is merged into the base by any table rewrite, such as compaction, or by
    the first merge after the cumulative delta bytes written exceed the base size. Until then, the base keeps its
    clustering and statistics. In the catalog, the table is a view over ``<name>_base`` and ``<name>_recent``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        name: str | None = None,
    ):
        super().__init__(spark, path, name)
        self.keys = list(keys)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        if partitions is not None:
            raise ValueError(f"{self.path} has no partitions.")
        return self._overlay(*self._parts(self._existing()))

    def merge(
        self,
        batch: DataFrame,
        merge_fn: TableTransform,
        properties: Properties | None = None,
        may_remove: bool = False,
    ) -> KeyedTable:
        """Apply ``merge_fn`` to the existing rows for the keys in ``batch`` and replace them with the result.

        ``merge_fn`` must return rows for each of those keys unless ``may_remove`` is set, and for no other key. Rows
        with a null in any key column are appended. ``batch`` is evaluated multiple times.
        """
        self.prepare_merge(batch, merge_fn, properties, may_remove)()
        return self

    def prepare_merge(
        self,
        batch: DataFrame,
        merge_fn: TableTransform,
        properties: Properties | None = None,
        may_remove: bool = False,
    ) -> Commit:
        """Stage the files for :meth:`merge`. The table is unchanged until the returned commit function is called."""
        state = self._current()
        if not state.folder:
            return self.prepare(merge_fn(None), properties=properties)
        batch_keys, (base, delta) = KeySet(batch, self.keys), self._parts(state)
        existing = self._overlay(
            batch_keys.within(base), None if delta is None else batch_keys.within(delta)
        )
        updated = merge_fn(existing)
        schema = merge_schemas(base.schema, updated.schema)

        new_delta = updated.withColumn(_TOMBSTONE, lit(False))
        if may_remove:
            new_delta = new_delta.join(batch_keys.rows, self.keys, "full").fillna(
                {_TOMBSTONE: True}
            )
        if delta is not None:
            new_delta = union_with_schema_evolution(
                batch_keys.outside(delta), new_delta
            )
        bytes_written = state.properties.get(_DELTA_BYTES_WRITTEN, 0)
        if bytes_written > self._root.subfolder(state.folder).size():
            return self.prepare(self._overlay(base, new_delta), properties=properties)

        folder = f"recent-{uuid.uuid4().hex[:16]}"
        write_parquet(new_delta, f"{self.path}/{folder}")
        merge_properties = {
            KEYS: self.keys,
            CLUSTERED_BY: state.properties.get(CLUSTERED_BY),
            _DELTA_FOLDER: folder,
            _DELTA_BYTES_WRITTEN: bytes_written + self._root.subfolder(folder).size(),
        }
        return partial(
            self._commit_rows, schema, {**(properties or {}), **merge_properties}
        )

    def prepare(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Properties | None = None,
    ) -> Commit:
        if partition_by:
            raise ValueError(
                f"{self.path} is changed by key and cannot be partitioned."
            )
        return super().prepare(
            rows,
            None,
            {
                **(properties or {}),
                KEYS: self.keys,
                _DELTA_FOLDER: None,
                _DELTA_BYTES_WRITTEN: None,
            },
        )

    def analyze(self) -> None:
        if self.name:
            catalog.analyze(self.spark, f"{self.name}_base")

    def _parts(self, state: TableState) -> tuple[DataFrame, DataFrame | None]:
        base_path, *delta_paths = self._paths(state, None)
        return (
            self.spark.read.schema(state.fields()).parquet(
                base_path, recursiveFileLookup=True
            ),
            (
                self.spark.read.schema(_delta_schema(state)).parquet(*delta_paths)
                if delta_paths
                else None
            ),
        )

    def _overlay(self, base: DataFrame, delta: DataFrame | None) -> DataFrame:
        if delta is None:
            return base
        delta_keys = delta.select(*self.keys)
        candidates, unmatched = (
            (base, base.limit(0))
            if fits_broadcast(delta_keys)
            else KeyBloomFilter(delta_keys).split(base)
        )
        unchanged = unmatched.union(
            candidates.join(delta_keys, self.keys, "anti").select(
                *map(quote_name, base.columns)
            )
        )
        return union_with_schema_evolution(
            unchanged, delta.filter(~col(_TOMBSTONE)).drop(_TOMBSTONE)
        )

    def _paths(
        self, state: TableState, partitions: Iterable[object] | None
    ) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for folder in (state.folder, state.properties.get(_DELTA_FOLDER))
            if folder
        ]

    def _declare(self, state: TableState, name: str) -> None:
        super()._declare(
            dataclasses.replace(state, rows_id=state.folder), f"{name}_base"
        )
        columns, keys = (
            ", ".join(map(quote_name, names))
            for names in (state.fields().names, self.keys)
        )
        query = f"SELECT {columns} FROM {name}_base"
        for location in self._paths(state, None)[1:]:
            catalog.register_table(
                self.spark,
                f"{name}_recent",
                _delta_schema(state),
                location,
                state.rows_id,
            )
            query += f" ANTI JOIN {name}_recent USING ({keys})"
            query += (
                f" UNION ALL SELECT {columns} FROM {name}_recent WHERE NOT {_TOMBSTONE}"
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _delta_schema(state: TableState) -> StructType:
    return state.fields().add(_TOMBSTONE, "boolean")
