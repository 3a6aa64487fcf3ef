"""Build a globally sorted index of web archive captures using an external merge sort.

Tasks read the archives and write the captures as runs of bounded length, each sorted by URL key and timestamp. Spark
then range-partitions the rows into partitions of bounded size. Each task receives its segment of every run and merges
them with a loser tree (Knuth, The Art of Computer Programming, 5.4.1). The sort key ends with the record's archive and
offset, so the order is total and even the history of a single URL can span many partitions.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from lakelayers.llm.tasks import prepare_workers
from lakelayers.llm.warc import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    as_uri,
    payload_digest,
    read_records,
)
from lakelayers.operators.joins import lookup_join

Item = TypeVar("Item")

SORT_KEY = ("url_key", "timestamp", "archive", "offset")
CAPTURE_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        ("timestamp", pa.string()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("url", pa.string()),
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
    ]
)
_RUN_SCHEMA = CAPTURE_SCHEMA.append(pa.field("run", pa.string())).append(
    pa.field("place_in_run", pa.int64())
)

# Capture groups: host, port, path and query.
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = ("", "80", "443")
_ROWS_PER_BATCH = 4_096


def url_key(url: str) -> str:
    """Return a SURT-style sort key: ``https://www.Example.org/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    Input that does not parse as a URL with a host is lowercased and used as the key.
    """
    lowered = as_uri(url).lower()
    match = _URL_PATTERN.fullmatch(lowered)
    if not match:
        return lowered
    host, port, path, query = match.groups("")
    authority = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in _DEFAULT_PORTS else f":{port}"
    )
    return f"{authority}){path.rstrip('/') or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def write_capture_runs(
    archives: DataFrame, path: str, run_length: int = 100_000
) -> DataFrame:
    """Write the responses and revisits of every ``archive`` as sorted runs to a new directory, and return the runs.

    A response's payload size and digest are computed from the bytes read, and a mismatch with the declared SHA-1 digest
    raises an error. A revisit keeps its declared digest and has a null size. Runs from multiple calls can be merged.
    """
    spark = archives.sparkSession
    prepare_workers(spark)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        captures = (
            row
            for batch in batches
            for archive in batch["archive"].to_pylist()
            for row in _read_captures(archive)
        )
        while run := sorted(islice(captures, run_length)):
            yield pa.record_batch(
                [*zip(*run), [uuid.uuid4().hex] * len(run), np.arange(len(run))],
                schema=_RUN_SCHEMA,
            )

    partitioned = archives.select("archive").repartitionByRange(
        max(1, archives.count()), "archive"
    )
    partitioned.mapInArrow(
        build_sorted_runs, from_arrow_schema(_RUN_SCHEMA)
    ).write.mode("errorifexists").parquet(path)
    return spark.read.schema(from_arrow_schema(_RUN_SCHEMA)).parquet(path)


def merge_capture_runs(
    runs: DataFrame, path: str, captures_per_task: int = 200_000
) -> DataFrame:
    """Merge the runs into an index in a new directory and return it. File name order follows ``SORT_KEY`` order.

    ``sequence`` increases monotonically in that order but is not consecutive. Captures with the same URL and timestamp
    are all kept, ordered by archive and offset. Empty input produces an empty index.
    """
    spark = runs.sparkSession
    prepare_workers(spark)
    num_partitions = max(
        math.ceil(runs.count() / captures_per_task),
        spark.sparkContext.defaultParallelism,
    )
    segments = runs.repartitionByRange(num_partitions, *SORT_KEY).sortWithinPartitions(
        "run", "place_in_run"
    )
    merged = segments.mapInArrow(_merge_range, from_arrow_schema(CAPTURE_SCHEMA))
    index = merged.withColumn("sequence", monotonically_increasing_id())
    index.write.mode("errorifexists").parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same canonical URL, oldest first. Parquet statistics prune unrelated files."""
    return index.where(col("url_key") == url_key(url)).orderBy("sequence")


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Add a ``response`` struct with the payload record's ``page_id``, ``payload_bytes``, ``archive`` and ``offset``.

    A response resolves to itself. The struct is null for a revisit whose target is missing from the index.
    """
    is_response = col("record_type") == RESPONSE
    response_struct = struct("page_id", "payload_bytes", "archive", "offset")
    responses = index.where(is_response).withColumn("response", response_struct)
    targets = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.min("response").alias("response")
    )
    revisits = index.where(~is_response)
    return responses.unionByName(
        lookup_join(
            revisits,
            targets,
            ["refers_to_record"],
            spread_by=["archive", "offset"],
            census=revisits,
        )
    )


def fetch_payloads(resolved: DataFrame) -> DataFrame:
    """Add ``payload`` to the output of :func:`resolve_revisits`, with one seek per row; null if ``response`` is null."""
    prepare_workers(resolved.sparkSession)

    def fetch(archives: pa.Array, offsets: pa.Array) -> pa.Array:
        locations = zip(archives.to_pylist(), offsets.to_pylist())
        return pa.array(
            [
                archive and next(read_records(archive, offset)).payload
                for archive, offset in locations
            ],
            pa.binary(),
        )

    return resolved.withColumn(
        "payload", arrow_udf(fetch, "binary")("response.archive", "response.offset")
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with one comparison per item per tree level. Items must not be ``None``.

    Each internal node stores the run that lost its comparison, so the winning run's next item is only compared with
    the losers on its path to the root.
    """
    cursors = [iter(run) for run in runs]
    heads = [next(cursor, None) for cursor in cursors]
    num_runs = len(heads)
    if not num_runs:
        return

    def sorts_before(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(cursors[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _read_captures(archive: str) -> Iterator[tuple]:
    for record in read_records(archive):
        fields = record.fields
        if fields["warc-type"] not in (RESPONSE, REVISIT):
            continue
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        size = None
        if fields["warc-type"] == RESPONSE:
            declared_digest, payload = digest, record.payload
            digest = payload_digest(payload)
            size = len(payload)
            if (
                algorithm == "sha1"
                and len(declared_digest) == len(digest)
                and declared_digest != digest
            ):
                raise ValueError(
                    f"The payload at offset {record.offset} of {archive} does not match its digest."
                )
        url = fields["warc-target-uri"].strip("<>")
        page_id = fields.get(PAGE_ID_FIELD.lower())
        yield (
            url_key(url),
            re.sub(r"\D", "", fields["warc-date"])[:14],
            archive,
            record.offset,
            record.length,
            url,
            int(page_id) if page_id else None,
            fields["warc-type"],
            fields["warc-record-id"],
            fields.get("warc-refers-to"),
            digest,
            size,
        )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = list(batches)
    if not buffered:
        return
    segments = pa.concat_batches(buffered)
    buffered.clear()

    def iter_sort_keys(start: int, stop: int) -> Iterator[tuple]:
        for batch_start in range(start, stop, _ROWS_PER_BATCH):
            rows = range(batch_start, min(stop, batch_start + _ROWS_PER_BATCH))
            yield from zip(
                *(
                    segments[name][rows.start : rows.stop].to_pylist()
                    for name in SORT_KEY
                ),
                rows,
            )

    run_starts = np.flatnonzero(
        np.diff(segments["run"].dictionary_encode().indices, prepend=-1)
    ).tolist()
    merged = loser_tree_merge(
        [
            iter_sort_keys(start, stop)
            for start, stop in pairwise([*run_starts, len(segments)])
        ]
    )
    while row_indices := [key[-1] for key in islice(merged, _ROWS_PER_BATCH)]:
        yield segments.select(CAPTURE_SCHEMA.names).take(row_indices)
