"""Replay historical loads through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lakelayers.concurrency import parallel_map
from lakelayers.operators.frames import union_all
from lakelayers.plans.source_tables import Source
from lakelayers.scratch import scratch_path
from lakelayers.sources.landing import INGEST_DATE, Landing, load_dates
from lakelayers.streaming.files import read_landing_stream


def replay_loads(
    landing: Landing,
    sources: Sequence[Source],
    start_job: Callable[..., StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay the sources' loads through a staging directory in date order, in chunks that never split a load.

    ``start_job`` takes one stream per source. The job is started after each chunk is written, resumes from its
    checkpoint, and stops once it has caught up.
    """
    spark = landing.spark
    staging = Landing(spark, scratch_path(spark, "replay"), "{table}")
    source_dfs = {source: source.landed(landing) for source in sources}
    dates = load_dates(union_all(df.select(INGEST_DATE) for df in source_dfs.values()))
    boundaries = sorted({len(dates) * i // num_chunks for i in range(num_chunks + 1)})
    date_filters = [
        col(INGEST_DATE).between(dates[start], dates[end - 1])
        for start, end in pairwise(boundaries)
    ]

    def write_chunk(date_filter: Column) -> None:
        parallel_map(
            spark,
            lambda s: source_dfs[s]
            .filter(date_filter)
            .write.mode("append")
            .parquet(staging.path(s.name)),
            sources,
        )

    # If there are no loads, write one empty chunk so that the job still creates its tables.
    for date_filter in date_filters or [lit(False)]:
        write_chunk(date_filter)
        start_job(
            *(
                read_landing_stream(spark, staging.path(source.name), source)
                for source in sources
            )
        ).awaitTermination()
