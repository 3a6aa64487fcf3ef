"""Publish change feeds and apply them to downstream replicas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_extract,
    substring_index,
    xxhash64,
)

from lakelayers.operators.changes import (
    CHANGE_TYPE,
    CHANGED_AT,
    INSERT,
    apply_changes,
    diff_snapshots,
    history_to_change_feed,
)
from lakelayers.operators.history import VALID_FROM, VALID_TO
from lakelayers.operators.key_filter import KeyBloomFilter, filter_matching_any
from lakelayers.operators.schemas import align_to_schema
from lakelayers.plans import silver
from lakelayers.plans.source_tables import (
    CUSTOMER,
    LOADED_AT,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    Source,
)
from lakelayers.sources.folders import Folder
from lakelayers.sources.keyed import KeyedTable
from lakelayers.sources.landing import INGEST_DATE, Landing
from lakelayers.sources.loads import LOADS, LoadChanges, landed_on
from lakelayers.sources.tables import Properties, StoredTable
from lakelayers.sources.warehouse import BRONZE, FEEDS, SILVER, Warehouse

CHANGE_DATE = "change_date"
LAST_CHANGE_DATE = "last_change_date"
# Replica table property: the checksum of each applied feed partition, by date.
APPLIED_DAYS = "applied_days"
_BRONZE_FOLDERS = "bronze_folders"

# Sources that can change each silver table. The first source has the same key as the silver table.
SILVER_FEEDS = {
    "silver_salesorder": (ORDER_LINE, ORDER_HEADER),
    "silver_customer": (CUSTOMER,),
    "silver_product": (PRODUCT,),
}


def publish_silver_feed(warehouse: Warehouse, name: str, day: date) -> DataFrame:
    """Publish a silver table's changes since the previous feed date to ``feeds.<name>``, and return them.

    A rerun for the same or an earlier date overwrites the latest partition with all changes since the previous one.
    The feed tracks the table's location and bronze loads, so an interrupted run loses no changes.
    """
    feed = warehouse.table(FEEDS, name)
    properties = feed.properties()
    last_day = date.fromisoformat(properties.get(LAST_CHANGE_DATE, str(date.min)))
    old_state = properties.get(
        "after_last_day" if day > last_day else "before_last_day"
    )
    new_state = get_silver_state(warehouse, name)
    day = max(day, last_day)
    checkpoint = {
        LAST_CHANGE_DATE: str(day),
        "before_last_day": old_state,
        "after_last_day": new_state,
    }
    return publish_changes(
        feed,
        compute_silver_changes(warehouse, name, old_state, new_state),
        day,
        checkpoint,
    )


def get_silver_state(warehouse: Warehouse, name: str) -> dict:
    """Return a silver table's current location, plus the ingested loads and data directories of its bronze tables."""
    bronze_tables = {
        source.name: warehouse.table(BRONZE, source.name)
        for source in SILVER_FEEDS[name]
    }
    return {
        "location": warehouse.table(SILVER, name).location(),
        LOADS: {
            source: table.properties().get(LOADS, {})
            for source, table in bronze_tables.items()
        },
        _BRONZE_FOLDERS: {
            source: table.folders()
            for source, table in bronze_tables.items()
            if table.exists()
        },
    }


def compute_silver_changes(
    warehouse: Warehouse, name: str, old_state: Mapping | None, new_state: Mapping
) -> DataFrame:
    """Diff two states from :func:`get_silver_state`. If ``old_state`` is ``None``, every row is an insert.

    Only rows matching a Bloom filter of the keys in new and revised loads are compared. A false positive is identical
    in both states, so it matches on both sides and produces no change.
    """
    after_df = warehouse.spark.read.parquet(new_state["location"]).drop(LOADED_AT)
    if old_state is None:
        return after_df.withColumn(CHANGE_TYPE, lit(INSERT))
    before_df = align_to_schema(
        warehouse.spark.read.parquet(old_state["location"]), after_df.schema
    )
    sources = SILVER_FEEDS[name]
    affected_keys = [
        _get_affected_keys(warehouse, source, old_state, new_state)
        for source in sources
    ]
    if all(keys is not None for keys in affected_keys):
        bloom_filters = list(map(KeyBloomFilter, affected_keys))
        before_df = filter_matching_any(before_df, bloom_filters)
        after_df = filter_matching_any(after_df, bloom_filters)
    return diff_snapshots(before_df, after_df, sources[0].keys)


def publish_history_feed(
    feed: StoredTable,
    history_df: DataFrame,
    keys: Sequence[str],
    since: date | None = None,
) -> StoredTable:
    """Write a daily history table's changes partitioned by ``change_date``, so consumers can start from any date.

    With ``since``, only versions opened or closed on or after that date are shuffled, and earlier partitions are kept.
    """
    if since:
        history_df = history_df.filter(
            (col(VALID_FROM) >= since) | (col(VALID_TO) >= since)
        )
    changes = history_to_change_feed(history_df, keys)
    feed_df = changes.withColumn(CHANGE_DATE, col(CHANGED_AT).cast("date")).drop(
        CHANGED_AT
    )
    if since is None:
        return feed.replace(feed_df.hint("rebalance", CHANGE_DATE), CHANGE_DATE)
    return feed.replace_partitions(
        feed_df.filter(col(CHANGE_DATE) >= since).hint("rebalance", CHANGE_DATE),
        CHANGE_DATE,
    )


def publish_changes(
    feed: StoredTable,
    changes: DataFrame,
    day: date,
    checkpoint: Properties | None = None,
) -> DataFrame:
    """Overwrite the feed's partition for ``day`` with ``changes``, and return the written rows."""
    return (
        feed.replace_partition(changes, CHANGE_DATE, day, checkpoint)
        .read([day])
        .drop(CHANGE_DATE)
    )


def publish_sales_changes(
    landing: Landing, warehouse: Warehouse, since: date, day: date
) -> DataFrame:
    """Publish silver sales changes from loads on or after ``since`` to partition ``day`` of ``feeds.sales_changes``."""
    changes = silver.sales_changes(
        ORDER_HEADER.landed(landing), ORDER_LINE.landed(landing), since
    )
    return publish_changes(warehouse.table(FEEDS, "sales_changes"), changes, day)


def follow_feed(
    feed: StoredTable, replica: KeyedTable, before: date | None = None
) -> KeyedTable:
    """Apply pending feed changes to the replica, optionally limited to dates earlier than ``before``.

    Only partitions after the replica's last applied date are read, and that date is committed together with the data.
    If a partition on or before that date was republished, e.g. by a second refresh, the replica is rebuilt from the
    full feed. The rebuild raises ``ValueError`` if the feed's oldest partitions have expired.
    """
    properties = replica.properties()
    last_day = properties.get(LAST_CHANGE_DATE, "")
    applied_checksums = properties.get(APPLIED_DAYS, {})
    cutoff = str(before or date.max)
    feed_checksums = {
        day: checksum
        for day, checksum in _get_partition_checksums(feed).items()
        if day < cutoff or day <= last_day
    }
    partition_diff = LoadChanges.between(applied_checksums, feed_checksums)
    if not partition_diff.pending and replica.exists():
        return replica
    needs_rebuild = any(str(day) <= last_day for day in partition_diff.pending)
    if needs_rebuild and partition_diff.expired:
        raise ValueError(
            f"{replica.path} must be rebuilt, but {feed.path} no longer has the day {partition_diff.expired[0]}."
        )

    changes = feed.read(
        partition_diff.landed if needs_rebuild else partition_diff.unseen
    ).withColumnRenamed(CHANGE_DATE, LAST_CHANGE_DATE)
    apply_feed = partial(
        apply_changes, changes=changes, keys=replica.keys, sequence=LAST_CHANGE_DATE
    )
    expired_checksums = {
        str(day): applied_checksums[str(day)] for day in partition_diff.expired
    }
    checkpoint = {
        LAST_CHANGE_DATE: max(feed_checksums, default=last_day),
        APPLIED_DAYS: expired_checksums | feed_checksums,
    }
    if needs_rebuild:
        return replica.replace(apply_feed(None), properties=checkpoint)
    return replica.merge(changes, apply_feed, checkpoint, may_remove=True)


def _get_partition_checksums(feed: StoredTable) -> dict[str, str]:
    """Return a checksum of each date partition's file names, which change on every write. No files are opened."""
    partition_date = regexp_extract("path", f"/{CHANGE_DATE}=([0-9-]+)/[^/]+$", 1)
    filename_hash = xxhash64(substring_index("path", "/", -1))
    return dict(
        feed.files()
        .groupBy(partition_date)
        .agg(F.hex(bit_xor(filename_hash)))
        .collect()
    )


def _get_affected_keys(
    warehouse: Warehouse, source: Source, old_state: Mapping, new_state: Mapping
) -> DataFrame | None:
    """Return keys whose bronze row is from a new or revised load, or was from a revised one; ``None`` if unknown."""
    load_changes = LoadChanges.between(
        old_state[LOADS][source.name], new_state[LOADS][source.name]
    )
    old_paths = old_state.get(_BRONZE_FOLDERS, {}).get(source.name)
    if load_changes.expired or (load_changes.revised and not old_paths):
        return None
    keys_df = (
        warehouse.table(BRONZE, source.name).read().select(*source.keys, INGEST_DATE)
    )
    if load_changes.revised:
        if not all(
            Folder(warehouse.spark, path).names("*.parquet") for path in old_paths
        ):
            return None
        keys_df = keys_df.union(
            warehouse.spark.read.schema(keys_df.schema).parquet(*old_paths)
        )
    return keys_df.filter(landed_on(load_changes.pending)).drop(INGEST_DATE)
