"""Storage layout and catalog naming for warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakelayers.scratch import scratch_path
from lakelayers.sources.folders import Folder
from lakelayers.sources.keyed import KEYS, KeyedTable
from lakelayers.sources.tables import StoredTable

BRONZE = "bronze"
SNAPSHOTS = "snapshots"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
FEEDS = "feeds"
OPERATIONS = "operations"
STREAM_STATE = "stream_state"
LAYERS = (BRONZE, SNAPSHOTS, SILVER, GOLD, QUARANTINE, FEEDS, OPERATIONS, STREAM_STATE)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at ``<root>/<layer>/<name>`` and registered as ``<namespace_prefix><layer>.<name>``.

    A prefix such as ``dev_`` or ``spark_catalog.dev_`` lets several warehouses share a catalog; ``None`` disables
    catalog registration.
    """

    spark: SparkSession
    root: str
    namespace_prefix: str | None = ""

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint directory, with unique namespaces if ``in_catalog``."""
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_" if in_catalog else None
        return cls(spark, scratch_path(spark, "warehouse"), prefix)

    def qualified_name(self, layer: str, name: str) -> str | None:
        return (
            None
            if self.namespace_prefix is None
            else f"{self.namespace_prefix}{layer}.{name}"
        )

    def table(self, layer: str, name: str, keys: Sequence[str] = ()) -> StoredTable:
        """Return the named table, as a :class:`KeyedTable` if ``keys`` are given or found in its properties."""
        if not keys:
            table = StoredTable(
                self.spark,
                f"{self.root}/{layer}/{name}",
                self.qualified_name(layer, name),
            )
            keys = table.properties().get(KEYS)
            if not keys:
                return table
        return self.keyed_table(layer, name, keys)

    def keyed_table(self, layer: str, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/{layer}/{name}",
            keys,
            self.qualified_name(layer, name),
        )

    def stored_tables(self) -> list[tuple[str, str]]:
        """Return ``(layer, name)`` for every stored table."""
        folders = (
            (layer, name)
            for layer in LAYERS
            for name in Folder(self.spark, f"{self.root}/{layer}").names("*")
        )
        return [
            (layer, name) for layer, name in folders if self.table(layer, name).exists()
        ]

    def register_tables(self) -> None:
        """Register all stored tables, e.g. when they were written by a session with a different catalog."""
        for layer, name in self.stored_tables():
            self.table(layer, name).register()

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema with ``df``, and read it back."""
        return self.table(layer, name).replace(df).read()

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, under the warehouse root so that it stays with the output tables."""
        return f"{self.root}/checkpoints/{stream_name}"
