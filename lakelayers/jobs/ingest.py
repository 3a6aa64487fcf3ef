"""Ingest landed files into bronze tables and publish views over them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from lakelayers.concurrency import DEFAULT_THREADS, commit_in_order
from lakelayers.functions.columns import all_not_null
from lakelayers.functions.dates import resolve_run_time
from lakelayers.operators.key_filter import KeyBloomFilter, split_duplicate_candidates
from lakelayers.operators.merge import KeySet, upsert_latest, upsert
from lakelayers.operators.quality import row_counts
from lakelayers.operators.schemas import union_with_schema_evolution
from lakelayers.plans import bronze
from lakelayers.plans.source_tables import (
    LOADED_AT,
    MODELLED_SOURCES,
    RECENCY_COLUMNS,
    SOURCES,
    Source,
)
from lakelayers.sources.landing import Landing
from lakelayers.sources.loads import (
    LOADS,
    compare_loads,
    landed_on,
    compute_load_signatures,
)
from lakelayers.sources.tables import Commit, StoredTable
from lakelayers.sources.warehouse import BRONZE, Warehouse

log = logging.getLogger(__name__)


def bronze_table(warehouse: Warehouse, source: Source) -> StoredTable:
    """Return the source's bronze table. Full loads rewrite it; incremental loads write only the keys they contain."""
    if not source.keys:
        raise ValueError(
            f"Source {source.name} has no key, so its loads cannot be merged."
        )
    return warehouse.table(
        BRONZE, source.name, () if source.full_copies else source.keys
    )


def ingest_tables(
    landing: Landing,
    warehouse: Warehouse,
    sources: Sequence[Source] = SOURCES,
    at: datetime | None = None,
    new_loads_only: bool = False,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Ingest each source as in :func:`ingest_table` and return the row count of each bronze table.

    Files are written in parallel, but tables are committed in order, stopping at the first failure. Rerun to complete
    the remaining tables.
    """
    at, tables = resolve_run_time(at), {
        source: bronze_table(warehouse, source) for source in sources
    }

    def prepare(source: Source) -> Commit:
        return _prepare_ingest(landing, tables[source], source, at, new_loads_only)

    commit_in_order(warehouse.spark, prepare, sources, threads)
    return row_counts({source.name: table.read() for source, table in tables.items()})


def ingest_table(
    landing: Landing,
    warehouse: Warehouse,
    source: Source,
    at: datetime | None = None,
    new_loads_only: bool = False,
) -> DataFrame:
    """Merge the source's landed files into its bronze table, creating it if needed, and return the table.

    New source columns are added to the schema. By default, all landed rows are merged again. ``new_loads_only``
    produces the same values by processing only new or changed loads, regardless of date, and preserves the audit
    columns of other rows. Both modes remove the old rows of redelivered or withdrawn loads.
    """
    table = bronze_table(warehouse, source)
    _prepare_ingest(landing, table, source, at, new_loads_only)()
    return table.read()


def merge_loads(warehouse: Warehouse, source: Source, batch: DataFrame) -> DataFrame:
    """Upsert complete loads into the source's bronze table and return the table.

    The latest batch row for each key replaces the stored row, even if the stored row is newer. Rows with null keys
    cannot be matched, so they replace the stored null-key rows from the same loads. This makes the merge idempotent.
    """
    table = bronze_table(warehouse, source)
    signatures = compute_load_signatures(batch)
    applied_loads = table.properties().get(LOADS, {})
    reloaded = sorted(applied_loads.keys() & signatures.keys())
    properties = {LOADS: {**applied_loads, **signatures}}
    upsert_batch = partial(
        upsert, batch=batch, keys=source.keys, recency=RECENCY_COLUMNS
    )
    if source.full_copies or reloaded:
        stored = (
            table.read().filter(all_not_null(source.keys) | ~landed_on(reloaded))
            if table.exists()
            else None
        )
        return table.replace(upsert_batch(stored), properties=properties).read()
    return table.merge(batch, upsert_batch, properties).read()


def _prepare_ingest(
    landing: Landing,
    table: StoredTable,
    source: Source,
    at: datetime | None,
    new_loads_only: bool,
) -> Commit:
    raw_df = landing.read(source.name)
    changes, signatures = compare_loads(raw_df, table.properties().get(LOADS, {}))
    log.info(
        "%s has %d new and %d changed loads",
        source.name,
        len(changes.unseen),
        len(changes.revised),
    )
    landed_df = bronze.with_audit_columns(raw_df, landing.path(source.name), at)
    properties = {LOADS: signatures}
    if not table.exists():
        return table.prepare(
            _deduplicate_landed(landed_df, source), properties=properties
        )
    if not new_loads_only:
        retained_df = table.read().filter(
            ~landed_on([*changes.revised, *changes.landed])
        )
        return table.prepare(
            upsert(retained_df, landed_df, source.keys, RECENCY_COLUMNS),
            properties=properties,
        )
    if not changes.pending:
        return table.register

    batch = landed_df.filter(landed_on(changes.pending))
    stored = table.read()
    if changes.revised:
        candidates_df, unmatched_df = KeyBloomFilter(batch.select(*source.keys)).split(
            stored.filter(~landed_on(changes.revised))
        )
        # A retracted row may have overwritten an older version, which must be restored from the other loads.
        retracted_keys = KeySet(stored.filter(landed_on(changes.revised)), source.keys)
        batch = batch.unionByName(
            retracted_keys.within(landed_df.filter(~landed_on(changes.pending)))
        )
        return table.prepare(
            union_with_schema_evolution(
                unmatched_df, _merge_latest_records(candidates_df, batch, source)
            ),
            properties=properties,
        )
    if not source.full_copies:
        return table.prepare_merge(
            batch,
            partial(_merge_latest_records, batch=batch, source=source),
            properties,
        )
    return table.prepare(
        _merge_latest_records(stored, batch, source), properties=properties
    )


def _deduplicate_landed(landed_df: DataFrame, source: Source) -> DataFrame:
    """Deduplicate by key. Full loads repeat every key; in incremental loads most are unique and skip the shuffle."""
    if source.full_copies:
        return upsert(None, landed_df, source.keys, RECENCY_COLUMNS)
    candidates_df, unique_df = split_duplicate_candidates(landed_df, source.keys)
    return unique_df.unionByName(
        upsert(None, candidates_df, source.keys, RECENCY_COLUMNS)
    )


def _merge_latest_records(
    stored: DataFrame, batch: DataFrame, source: Source
) -> DataFrame:
    null_key_df = union_with_schema_evolution(stored, batch).filter(
        ~all_not_null(source.keys)
    )
    return null_key_df.unionByName(
        upsert_latest(stored, batch, source.keys, RECENCY_COLUMNS)
    )


def publish_views(
    warehouse: Warehouse,
    sources: Sequence[Source] = MODELLED_SOURCES,
    at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Register a ``bronze_<source>`` view over each bronze table and return the views by name.

    Each is registered as a session-scoped temporary view. If the warehouse is in the catalog, a persistent view is
    also created in its bronze namespace.
    """
    spark, at = warehouse.spark, resolve_run_time(at)
    for source in sources:
        name = bronze.view_name(source)
        table = warehouse.table(BRONZE, source.name)
        if table.name is None:
            bronze.bronze_view(table.read(), source, at).createOrReplaceTempView(name)
            continue
        if not spark.catalog.tableExists(table.name):
            table.register()
        columns = ", ".join(
            [
                *bronze.view_columns(source),
                f"TIMESTAMP_NTZ '{at.isoformat()}' AS {LOADED_AT}",
            ]
        )
        persistent_view = warehouse.qualified_name(BRONZE, name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {persistent_view} AS SELECT {columns} FROM {table.name}"
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {persistent_view}"
        )
    return {name: spark.table(name) for name in map(bronze.view_name, sources)}
