"""Helpers for running Python functions over text in Spark tasks, in batches of bounded byte size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

import lakelayers
from lakelayers.functions.columns import as_column
from lakelayers.scratch import scratch_path
from lakelayers.sources.folders import Folder

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SOURCE_ARCHIVE = "lakelayers-source.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on executors.

    Arrow batches are capped at ``BATCH_BYTES`` unless the session sets its own limit. Each task holds several off-heap
    copies of a batch, which at Spark's default size exceeds the typical executor memory overhead.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library's source to the executors once per application, so it need not be installed there.

    Skipped if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(lakelayers.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, scratch_path(spark, "source"))
        with closing(
            folder.file_system.create(folder.hadoop_path(_SOURCE_ARCHIVE), False)
        ) as stream:
            stream.write(zip_buffer.getvalue())
        folder.file_system.deleteOnExit(folder.hadoop_path())
        spark.sparkContext.addPyFile(f"{folder.path}/{_SOURCE_ARCHIVE}")
        _shipped_contexts.add(spark.sparkContext)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives arrays of complete, non-null texts and returns one value per text."""
    prepare_workers(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [func(chunk) for chunk in iter_slices(texts, slice_bytes)], return_type
        ).combine_chunks()

    return arrow_udf(map_slices, from_arrow_type(return_type))(text_or_empty(text))


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text is never split and gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:stop]
        start = stop


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the texts' concatenated bytes and the zero-based offsets that delimit each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers; the inverse of :func:`to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
