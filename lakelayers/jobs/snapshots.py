"""Maintain SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakelayers.concurrency import DEFAULT_THREADS, parallel_map
from lakelayers.functions.dates import resolve_run_time
from lakelayers.operators.history import (
    SOURCE_TIMESTAMP,
    VALID_FROM,
    expire_history,
    roll_back_history,
    sync_deleted_keys,
)
from lakelayers.operators.merge import KeySet, distinct_keys
from lakelayers.plans.histories import extend_history, run_of, snapshot_name
from lakelayers.plans.source_tables import MODELLED_SOURCES, Source
from lakelayers.scratch import materialize
from lakelayers.sources.landing import INGEST_DATE, Landing, load_dates
from lakelayers.sources.loads import LOADS, LoadChanges, compare_loads, landed_on
from lakelayers.sources.tables import Properties, StoredTable
from lakelayers.sources.warehouse import SNAPSHOTS, Warehouse

# Table properties: the date of the last applied load, and the timestamps of the full key lists used to detect deletes.
LAST_LOAD = "last_load"
_KEY_LISTS = "key_lists"

_LIST_NUMBER = "key_list"


class Snapshot:
    """SCD Type 2 history of a source, covering all business columns or only the ``tracked`` ones.

    Applied loads are recorded together with the row versions, so repeated or interrupted runs create no duplicates.
    A full load affects every key, while an incremental load rewrites only the versions of the keys it contains.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        tracked: Sequence[str] | None = None,
        name: str | None = None,
    ):
        name = name or snapshot_name(source)
        self.source = source
        self.tracked = tracked
        self.table = warehouse.table(
            SNAPSHOTS, name, () if source.full_copies else source.keys
        )
        self._warehouse, self._name = warehouse, name

    def read(self) -> DataFrame:
        return self.table.read().drop(SOURCE_TIMESTAMP)

    def last_load(self) -> date | None:
        iso_date = self.table.properties().get(LAST_LOAD)
        return date.fromisoformat(iso_date) if iso_date else None

    def update(self, landed_df: DataFrame) -> Snapshot:
        """Synchronize the history with all landed loads.

        Newer loads are applied incrementally. A late-arriving, redelivered or withdrawn load triggers a replay.
        """
        changes, signatures = compare_loads(
            landed_df, self.table.properties().get(LOADS, {})
        )
        if not changes.revised and self._can_follow(changes.unseen, in_parts=False):
            return self._extend(
                landed_df.filter(landed_on(changes.unseen)),
                changes.unseen,
                {LOADS: signatures},
            )
        replayed_df = self._replayed(
            landed_df, sorted(map(date.fromisoformat, signatures)), changes
        )
        self.table.replace(
            replayed_df,
            properties={LOADS: signatures, LAST_LOAD: max(signatures, default=None)},
        )
        return self

    def apply(
        self,
        batch: DataFrame,
        properties: Properties | None = None,
        landing: Landing | None = None,
    ) -> Snapshot:
        """Apply only the loads in ``batch`` to the history. An incremental load may span multiple batches.

        An out-of-order load is never skipped. It triggers a replay from ``landing``, or raises ``ValueError`` if
        ``landing`` is not given or no longer contains the earliest loads.
        """
        loads = load_dates(batch)
        if self._can_follow(loads, in_parts=not self.source.full_copies):
            return self._extend(batch, loads, properties)
        error_message = (
            f"The load of {loads[0]} cannot follow the last run of {self.table.path}"
        )
        if landing is None:
            raise ValueError(f"{error_message}.")

        landed_df = self.source.landed(
            landing.through(max(loads[-1], self.last_load() or date.min))
        )
        landed_dates = load_dates(landed_df)
        history_start = self.table.read().agg(F.min(VALID_FROM).cast("date")).first()[0]
        if not landed_dates or (history_start and history_start < landed_dates[0]):
            raise ValueError(
                f"{error_message}, and its first loads are no longer landed for a replay."
            )
        new_properties = {**(properties or {}), LAST_LOAD: str(landed_dates[-1])}
        self.table.replace(
            self._from_the_start(landed_df, landed_dates), properties=new_properties
        )
        return self

    def reconcile(self, source_df: DataFrame, at: datetime | None = None) -> Snapshot:
        """Detect deletes, which incremental loads do not capture, using the source's full key list as of ``at``.

        Open versions of missing keys are closed. A closed key reopens with its last values if a later list contains it,
        or when it appears in a later load. Missing keys are stored in a separate table so replays can reapply deletes.
        """
        at, keys, list_times = resolve_run_time(at), self.source.keys, self._key_lists()
        if self.source.full_copies:
            raise ValueError(
                f"The full copies of {self.source.name} already tell which keys exist."
            )
        if any(
            at < previous_time
            for previous_time in [*list_times, run_of(self.last_load() or date.min)]
        ):
            raise ValueError(
                f"A key list of {at} cannot follow the last run of {self.table.path}."
            )
        deleted_keys_df = distinct_keys(self.table.read(), keys).join(
            distinct_keys(source_df, keys), list(keys), "anti"
        )
        deletes_table = self._absences().replace_partition(
            deleted_keys_df, _LIST_NUMBER, len(list_times)
        )
        self.table.merge(
            deletes_table.read([len(list_times) - 1, len(list_times)]),
            lambda history_df: sync_deleted_keys(
                history_df, deletes_table.read([len(list_times)]), keys, at
            ),
            {_KEY_LISTS: [time.isoformat() for time in [*list_times, at]]},
        )
        return self

    def expire(self, retention_hours: int, at: datetime | None = None) -> Snapshot:
        """Remove expired versions, keeping those that are open or were closed within the retention period."""
        self.table.replace(expire_history(self.table.read(), retention_hours, at))
        return self

    def _key_lists(self) -> list[datetime]:
        return list(
            map(datetime.fromisoformat, self.table.properties().get(_KEY_LISTS, []))
        )

    def _absences(self) -> StoredTable:
        return self._warehouse.table(SNAPSHOTS, f"{self._name}_absent_keys")

    def _can_follow(self, loads: Sequence[date], in_parts: bool) -> bool:
        if not loads:
            return True
        watermark = self.last_load() or date.min
        in_order = loads[0] >= watermark if in_parts else loads[0] > watermark
        return in_order and all(at < run_of(loads[0]) for at in self._key_lists())

    def _extend(
        self, batch: DataFrame, loads: Sequence[date], properties: Properties | None
    ) -> Snapshot:
        def apply_loads(history_df: DataFrame | None) -> DataFrame:
            return extend_history(history_df, batch, loads, self.source, self.tracked)

        new_properties = {
            **(properties or {}),
            LAST_LOAD: str(loads[-1]) if loads else None,
        }
        if not self.table.exists():
            self.table.replace(apply_loads(None), properties=new_properties)
        elif not loads:
            self.table.register()
        elif self.source.full_copies:
            self.table.replace(
                apply_loads(self.table.read()), properties=new_properties
            )
        else:
            self.table.merge(batch, apply_loads, new_properties)
        return self

    def _replayed(
        self, landed_df: DataFrame, loads: list[date], changes: LoadChanges
    ) -> DataFrame:
        """Replay full loads from the first pending date, or incremental loads from the beginning.

        Detecting stale incremental rows requires all earlier loads.
        """
        if self.source.full_copies:
            start_date = changes.pending[0]
            history_df = roll_back_history(self.table.read(), run_of(start_date))
            batch = landed_df.filter(col(INGEST_DATE) >= start_date)
            return extend_history(
                history_df,
                batch,
                [day for day in loads if day >= start_date],
                self.source,
                self.tracked,
            )
        if changes.expired:
            raise ValueError(
                f"The load of {changes.pending[0]} came late or was changed, but {self.table.path} cannot be replayed: "
                f"the loads up to {changes.expired[-1]} are no longer landed."
            )
        return self._from_the_start(landed_df, loads)

    def _from_the_start(self, landed_df: DataFrame, loads: list[date]) -> DataFrame:
        if not self._key_lists():
            return extend_history(None, landed_df, loads, self.source, self.tracked)
        deleted_keys = KeySet(self._absences().read(), self.source.keys)
        never_deleted_df = extend_history(
            None, deleted_keys.outside(landed_df), loads, self.source, self.tracked
        )
        return never_deleted_df.unionByName(
            self._replayed_between_lists(
                materialize(deleted_keys.within(landed_df)), loads
            )
        )

    def _replayed_between_lists(
        self, landed_df: DataFrame, loads: list[date]
    ) -> DataFrame:
        history_df = None
        for list_index, at in enumerate(self._key_lists()):
            prior_loads, loads = [day for day in loads if run_of(day) <= at], [
                day for day in loads if run_of(day) > at
            ]
            history_df = materialize(
                extend_history(
                    history_df,
                    landed_df.filter(landed_on(prior_loads)),
                    prior_loads,
                    self.source,
                    self.tracked,
                )
            )
            history_df = sync_deleted_keys(
                history_df, self._absences().read([list_index]), self.source.keys, at
            )
        return extend_history(
            history_df,
            landed_df.filter(landed_on(loads)),
            loads,
            self.source,
            self.tracked,
        )


def update_snapshots(
    landing: Landing,
    warehouse: Warehouse,
    sources: Sequence[Source] = MODELLED_SOURCES,
    threads: int = DEFAULT_THREADS,
) -> list[DataFrame]:
    """Update each source's history from its landed loads and return the histories in the order of ``sources``."""

    def update(source: Source) -> DataFrame:
        return Snapshot(warehouse, source).update(source.landed(landing)).read()

    return parallel_map(warehouse.spark, update, sources, threads)
