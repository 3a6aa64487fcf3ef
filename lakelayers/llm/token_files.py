"""Read and write token ids as ORC files, sorted by ascending document id.

``<path>/documents`` has one row per document. ORC stores each stripe's token ids as a single run-length encoded (RLEv2)
integer stream, and Spark reads a file's stripes in parallel tasks. Stripe statistics, row indexes and Bloom filters on
``doc_id`` let a lookup skip the row groups that do not contain the requested documents.

Each id range partition is written by one task, which can count only its own tokens. ``<path>/parts`` stores each
partition's global token offset. It is written last, so a directory without it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from lakelayers.functions.columns import constant_array
from lakelayers.llm.tasks import prepare_workers, iter_slices, text_or_empty
from lakelayers.llm.tokenizing import encoder_for
from lakelayers.operators.frames import literal_frame

_TOKEN_FILE_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_PARTS_SCHEMA = "part int, start bigint"
_ENCODE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer options. Reads parallelize by stripe and skip data in row groups of ``rows_per_index_entry`` rows."""

    stripe_bytes: int = 32 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to ``path``, which must have no token files yet.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Texts are shuffled once, and token ids are never
    shuffled. Only the integer id and text columns are read.

    Null or empty text is encoded as just ``eos_id``. Null ids sort first, and rows with duplicate ids are all written,
    ordered by the CRC-32 of their text. Empty input produces files that read back as an empty DataFrame.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(
        col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    sort_keys = ["doc_id", crc32("text")]
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    encoded = ordered.mapInArrow(
        lambda batches: _encode_part(batches, definition.value, eos_id),
        _TOKEN_FILE_SCHEMA,
    )
    encoded.write.mode("errorifexists").options(**layout.options()).orc(
        f"{path}/documents"
    )

    token_counts = dict(
        _stored(spark, path).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    offsets = accumulate(
        (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
        initial=0,
    )
    literal_frame(spark, list(enumerate(offsets)), _PARTS_SCHEMA).coalesce(
        1
    ).write.mode("errorifexists").orc(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    The ``doc_ids`` filter, like any later filter on ``doc_id``, is pushed down to the ORC indexes.
    """
    offsets = [
        start
        for _, start in sorted(
            spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts").collect()
        )
    ]
    documents = _stored(spark, path)
    if doc_ids is not None:
        documents = documents.filter(col("doc_id").isin(list(doc_ids)))
    start = constant_array(offsets, "bigint")[col("part")] + col("start_in_part")
    return documents.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_FILE_SCHEMA).orc(f"{path}/documents")


def _encode_part(
    batches: Iterator[pa.RecordBatch], definition: str, eos_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["text"], _ENCODE_BATCH_BYTES):
            ids, offsets = encoder_for(definition).encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_offset : row_offset + len(texts)],
                    "part": np.full(len(texts), partition_id, np.int32),
                    "start_in_part": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )
            row_offset = row_offset + len(texts)
            token_offset = token_offset + len(ids)
