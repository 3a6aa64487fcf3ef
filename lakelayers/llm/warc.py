"""Write and read web archives in the WARC 1.1 format (ISO 28500), with one gzip member per record.

Payloads are deduplicated: each is stored once, as a ``response``, and its other captures are ``revisit`` records that
point to it. Tasks access the archives through Arrow file systems, so the folder may be on a shared disk, HDFS or an
object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

from lakelayers.functions.columns import as_column
from lakelayers.llm.rows import nulls_last_key
from lakelayers.llm.tasks import prepare_workers, text_or_empty
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.ranking import add_row_number_per_key
from lakelayers.scratch import materialize, materialize_with_metrics
from lakelayers.sources.folders import Folder

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Lakelayers-Page-ID"
NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_MANIFEST_SCHEMA = "archive string, records bigint, bytes bigint"
_READ_CHUNK_BYTES = 16 << 10


@dataclass(frozen=True)
class ArchiveConfig:
    """Payloads under ``min_revisit_bytes`` are not deduplicated. Archives roll over after ``archive_bytes``."""

    min_revisit_bytes: int = 0
    archive_bytes: int = 1 << 30
    compression_level: int = 1


class WarcRecord(NamedTuple):
    """A record's byte range in its archive, its header fields keyed by lowercase name, and its content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP response body."""
        return self.block.partition(_BLANK_LINE)[2]


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: Column | str,
    settings: ArchiveConfig = ArchiveConfig(),
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per row under ``path``, which must not have a manifest yet, and return :func:`list_archives`.

    Among rows with the same payload, exactly one becomes the response: the first by integer id (nulls last), then
    capture time, then URL. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null time
    becomes the Unix epoch. Characters not allowed in a URI are percent-encoded. Other columns are ignored.

    Duplicate payloads are detected by digest alone. Each task attempt writes its own files, and Spark commits only the
    file names from successful attempts to the manifest, so an executor failure cannot drop or duplicate a record.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    epoch_seconds = coalesce(
        unix_seconds(as_column(captured_at).cast("timestamp")), lit(0)
    )
    utc_timestamp = timestamp_add(
        "second", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        col(page_id).cast("bigint").alias("page_id"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        coalesce(nullif(text_or_empty(url), lit("")), lit(NO_URL)).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    )
    writer = partial(
        _write_partition, folder=Folder(spark, path).path, settings=settings
    )
    manifest = _mark_revisits(captures, settings.min_revisit_bytes).mapInArrow(
        writer, _MANIFEST_SCHEMA
    )
    manifest.write.mode("errorifexists").parquet(f"{path}/manifest")
    return list_archives(spark, path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the committed archives under ``path``, with columns ``archive`` (location), ``records`` and ``bytes``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.withColumn(
        "archive", concat(lit(f"{Folder(spark, path).path}/"), "archive")
    )


def read_records(archive: str, offset: int = 0) -> Iterator[WarcRecord]:
    """Stream an archive's records from ``offset``, holding one in memory at a time. Raise on a corrupt record."""
    file_system, location = _resolve_filesystem(archive)
    with file_system.open_input_file(location) as file:
        file.seek(offset)
        for length, content in _iter_gzip_members(
            pa.BufferedInputStream(file, 16 * _READ_CHUNK_BYTES)
        ):
            header, _, body = content.partition(_BLANK_LINE)
            version, *lines = header.decode().split("\r\n")
            fields = {
                name.lower(): value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            }
            if (
                not version.startswith("WARC/")
                or body[int(fields["content-length"]) :] != _BLANK_LINE
            ):
                raise ValueError(
                    f"{archive} has no well-formed record at offset {offset}."
                )
            yield WarcRecord(offset, length, fields, body[: -len(_BLANK_LINE)])
            offset += length


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def as_uri(url: str) -> str:
    return quote(url, safe=_URI_PUNCTUATION)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe=":/@"))


def _mark_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``content`` (digest of a payload eligible for deduplication) and ``revisits`` (a duplicate's original)."""
    is_eligible = octet_length("payload") >= min_revisit_bytes
    hashed = captures.withColumn("content", sha2("payload", 256))
    sort_key = struct(nulls_last_key("page_id").alias("id"), "date", "url")
    counts = (
        hashed.filter(is_eligible)
        .groupBy("content", sort_key.alias("original"))
        .agg(count("*").alias("ties"))
    )
    first_capture = F.min(struct("original", "ties"))
    groups = counts.groupBy("content").agg(
        first_capture.alias("first"), F.sum("ties").alias("captures")
    )
    duplicates, metrics = materialize_with_metrics(
        groups.filter("captures > 1").select("content", "first.*"),
        tied=count_if(col("ties") > 1),
    )

    joined = lookup_join(
        hashed,
        duplicates,
        ["content"],
        spread_by=["page_id", "date", "url"],
        census=hashed,
    )
    is_first = isnull("original") | (sort_key == col("original"))
    flagged = joined.withColumn("stored", is_first)
    if metrics["tied"]:
        is_tied = is_first & (coalesce("ties", lit(1)) > 1)
        ranked = add_row_number_per_key(
            materialize(flagged.filter(is_tied)), ["content"], [], "copy"
        )
        resolved_ties = ranked.withColumn("stored", col("copy") == 1).select(
            *flagged.columns
        )
        flagged = flagged.filter(~is_tied).unionByName(resolved_ties)
    return flagged.select(
        *captures.columns,
        when(is_eligible, col("content")).alias("content"),
        when(~col("stored"), col("original")).alias("revisits"),
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, settings: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    file_system, location = _resolve_filesystem(folder)
    stem = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
    compress = partial(gzip.compress, compresslevel=settings.compression_level, mtime=0)
    captures = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch[i : i + 64].to_pylist()
    )
    for file_index, first_capture in enumerate(captures):
        name = f"{stem}-{file_index:04d}.warc.gz"
        record_count = 0
        file_system.create_dir(location)
        with file_system.open_output_stream(
            f"{location}/{name}.open", None, 1 << 20
        ) as stream:
            size = stream.write(
                compress(_build_warcinfo_record(name, first_capture["date"]))
            )
            for capture in chain([first_capture], captures):
                size += stream.write(
                    compress(_build_capture_record(capture, f"{name}:{size}"))
                )
                record_count += 1
                if size >= settings.archive_bytes:
                    break
        file_system.move(f"{location}/{name}.open", f"{location}/{name}")
        yield pa.record_batch(
            {"archive": [name], "records": [record_count], "bytes": [size]}
        )


def _make_record_id(identity: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, identity)}>"


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: lakelayers\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(capture: dict, location: str) -> bytes:
    """Build a response or revisit record. Revisitable responses get content-based ids that other tasks can derive."""
    payload = capture["payload"]
    digest = capture["content"]
    original = capture["revisits"]
    canonical = original or capture
    response_id = _make_record_id(
        f"{digest} {canonical['date']} {canonical['url']}" if digest else location
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(location) if original else response_id,
        "WARC-Date": capture["date"],
        "WARC-Target-URI": as_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: capture["page_id"],
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _serialize_record(fields, header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
        "WARC-Refers-To-Target-URI": as_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return _serialize_record(fields, header)


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    pending = b""
    while pending := pending or stream.read(_READ_CHUNK_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        length = 0
        while not decompressor.eof:
            pending = pending or stream.read(_READ_CHUNK_BYTES)
            if not pending:
                raise ValueError("The archive ends in the middle of a record.")
            parts.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield length, b"".join(parts)
