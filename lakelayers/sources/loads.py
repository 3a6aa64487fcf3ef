"""Track the loads a table has ingested and detect new, modified and deleted loads."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, expr, isnull, lit, xxhash64

from lakelayers.sources.landing import INGEST_DATE

# Table property: the signature of each ingested load, keyed by ingest date.
LOADS = "loads"

Signatures = Mapping[str, str]

_DATE_PARTITION_PATTERN = re.compile(rf"/{INGEST_DATE}=([0-9-]+)/")


@dataclass(frozen=True)
class LoadChanges:
    """Sorted load dates: ``landed`` (present), ``unseen`` (new), ``revised`` (redelivered or deleted) and ``expired``.

    A load is expired if it is missing and older than all remaining loads, e.g. because of a retention policy on the
    landing zone. Rows already ingested from an expired load remain valid.
    """

    landed: list[date]
    unseen: list[date]
    revised: list[date]
    expired: list[date]

    @classmethod
    def between(
        cls,
        ingested: Signatures,
        landed: Signatures,
        dates_with_files: Iterable[str] = (),
    ) -> LoadChanges:
        """Diff two sets of signatures. ``dates_with_files`` lists the dates that have files, even empty ones."""
        earliest_date = min([*landed, *dates_with_files], default=str(date.max))
        expired = {day for day in ingested if day < earliest_date}
        revised = {
            day for day in ingested if ingested[day] != landed.get(day)
        } - expired
        unseen = landed.keys() - ingested.keys()
        return cls(
            *(
                sorted(map(date.fromisoformat, dates))
                for dates in (landed, unseen, revised, expired)
            )
        )

    @property
    def pending(self) -> list[date]:
        return sorted(self.unseen + self.revised)


def compare_loads(
    landed_df: DataFrame, ingested: Signatures
) -> tuple[LoadChanges, dict[str, str]]:
    """Compare landed loads of any age with the ``ingested`` ones. Return the changes and the signatures to persist."""
    signatures = compute_load_signatures(landed_df)
    changes = LoadChanges.between(ingested, signatures)
    if changes.expired:
        changes = LoadChanges.between(
            ingested,
            signatures,
            _DATE_PARTITION_PATTERN.findall(" ".join(landed_df.inputFiles())),
        )
    return changes, {
        **{str(day): ingested[str(day)] for day in changes.expired},
        **signatures,
    }


def compute_load_signatures(df: DataFrame) -> dict[str, str]:
    """Return the row count and a checksum of file names, sizes and modification times for each ingest date.

    No data columns are read unless file metadata is unavailable, in which case the row values are hashed instead.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        hash_columns = [
            metadata["file_name"],
            metadata["file_size"],
            metadata["file_modification_time"],
        ]
    except AnalysisException:
        hash_columns = [*df.columns, *map(isnull, df.columns)]
    counts_df = df.groupBy(INGEST_DATE, xxhash64(*hash_columns).alias("origin")).count()
    signature = concat_ws(
        ":", F.sum("count"), F.hex(bit_xor(xxhash64("origin", "count")))
    )
    return {
        str(day): value
        for day, value in sorted(
            counts_df.groupBy(INGEST_DATE).agg(signature).collect()
        )
    }


def landed_on(dates: Sequence[date | str]) -> Column:
    """Return a predicate that matches rows ingested on any of ``dates``."""
    return (
        expr(f"{INGEST_DATE} IN ({', '.join(f'DATE {str(day)!r}' for day in dates)})")
        if dates
        else lit(False)
    )
