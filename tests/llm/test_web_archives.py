import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakelayers.llm.capture_index import (
    SORT_KEY,
    get_capture_history,
    fetch_payloads,
    loser_tree_merge,
    merge_capture_runs,
    resolve_revisits,
    url_key,
    write_capture_runs,
)
from lakelayers.llm.queries import archived_captures
from lakelayers.llm.warc import ArchiveConfig, read_records, write_archives
from lakelayers.session import temporary_settings
from tests.llm.corpus import (
    make_documents_df,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string, time string"


def archive_and_index(pages_df, folder, settings=ArchiveConfig(), **run_options):
    archives = write_archives(pages_df, f"{folder}/archives", "time", settings)
    return merge_capture_runs(
        write_capture_runs(archives, f"{folder}/runs", **run_options), f"{folder}/index"
    )


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_sorted_runs(count):
    rng = random.Random(count)
    runs = [
        sorted(rng.choices(range(40), k=rng.choice([0, 1, 30]))) for _ in range(count)
    ]
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_compares_once_per_level():
    class CountingInt(int):
        comparisons = 0

        def __lt__(self, other):
            CountingInt.comparisons += 1
            return int(self) < int(other)

    assert list(
        loser_tree_merge([map(CountingInt, range(run, 1_600, 16)) for run in range(16)])
    ) == list(range(1_600))
    assert CountingInt.comparisons <= 1_600 * 4 + 15


def test_url_key_canonicalizes_urls():
    assert url_key("https://www.Example.org:443/a/?y=2&x=1#top") == url_key(
        "http://example.org/a?x=1&y=2"
    )
    assert url_key("http://bob@blog.example.org:8080") == "org,example,blog:8080)/"
    assert [url_key(url) for url in ("", "No Address", "http://[::1/é")] == [
        "",
        "no%20address",
        "[::1)/%c3%a9",
    ]


def test_edge_case_pages_round_trip_as_valid_warc_records(spark, tmp_path):
    # The first payload deliberately mimics WARC record delimiters and headers.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_html = prose(0, 400_000)
    pages = [
        (3, "http://a.example/", None),
        (2, None, ""),
        (None, "", ""),
        (4, "http://b.example/x y\r\nZ: 1", warc_like_html),
    ]
    pages += [(5, "http://c.example/", long_html)] * 3
    pages += [(5, "http://c.example/", "other"), (None, "http://d.example/", "d")]
    pages_df = with_conflicting_columns(
        make_documents_df(
            spark, [(*page, "2024-03-10T02:30:00Z") for page in pages], PAGE_SCHEMA
        )
    )
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        index_df = archive_and_index(pages_df, tmp_path / "with space")
    captures = fetch_payloads(resolve_revisits(index_df)).collect()

    assert Counter((row.page_id, row.payload.decode()) for row in captures) == Counter(
        (i, h or "") for i, _, h in pages
    )
    assert all(
        row.payload_digest == compute_payload_digest(row.payload.decode())
        for row in captures
    )
    assert {row.timestamp for row in captures} == {"20240310023000"}
    revisits = Counter(
        (row.page_id, row.response.page_id)
        for row in captures
        if row.record_type == "revisit"
    )
    assert revisits == {(3, 2): 1, (None, 2): 1, (5, 5): 2}
    assert len({row.record_id for row in captures}) == len(pages)

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and content.count(long_html.encode()) == 1
    )
    assert b"WARC-Target-URI: http://b.example/x%20y%0D%0AZ:%201\r\n" in content


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/", html, None)
        for page_id, html in enumerate(["é", "é", "abc", "abc"])
    ]
    index_df = archive_and_index(
        make_documents_df(spark, pages, PAGE_SCHEMA),
        tmp_path,
        ArchiveConfig(min_revisit_bytes=3),
    )
    assert to_multiset(
        index_df.where("record_type = 'revisit'"), "page_id", "timestamp"
    ) == {(3, "19700101000000"): 1}


def test_runs_merge_into_sorted_index_despite_url_skew(
    spark, tmp_path, large_table_plans
):
    rng, pages = random.Random(0), []
    for page_id in range(3_000):
        site = "hot" if page_id % 3 == 0 else rng.randrange(300)
        pages.append(
            (
                page_id,
                f"https://www.s{site}.example/",
                f"page {site}",
                f"20{rng.randrange(10, 25)}-01-01",
            )
        )
    index_df = archive_and_index(
        make_documents_df(spark, pages, PAGE_SCHEMA),
        tmp_path,
        ArchiveConfig(archive_bytes=100_000),
        run_length=70,
    )

    runs = pq.read_table(tmp_path / "runs").to_pandas().groupby("run")
    assert runs.ngroups > 40 and all(
        run.set_index(list(SORT_KEY)).index.is_monotonic_increasing for _, run in runs
    )
    tables = [
        pq.read_table(path) for path in sorted((tmp_path / "index").glob("*.parquet"))
    ]
    index_rows = pa.concat_tables(tables).to_pylist()
    assert index_rows == sorted(
        index_rows, key=lambda row: [row[name] for name in SORT_KEY]
    )
    assert index_rows == sorted(index_rows, key=lambda row: row["sequence"])
    assert (
        sorted(row["page_id"] for row in index_rows) == list(range(3_000))
        and max(map(len, tables)) < 1_000
    )
    capture_years = [
        row.timestamp[:4]
        for row in get_capture_history(index_df, "http://shot.example").collect()
    ]
    assert capture_years == sorted(time[:4] for *_, time in pages[::3])


def test_truncated_archive_raises(spark, tmp_path):
    write_archives(
        make_documents_df(spark, [(1, "http://a.example/", "text", None)], PAGE_SCHEMA),
        str(tmp_path),
        "time",
    )
    (archive,) = Path(tmp_path).glob("*.warc.gz")
    # Deliberately truncate the archive mid-record.
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(ValueError, match="middle of a record"):
        list(read_records(str(archive)))


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        resolve_revisits(
            archive_and_index(make_documents_df(spark, [], PAGE_SCHEMA), tmp_path)
        ).collect()
        == []
    )


def test_archived_captures_query_resolves_duplicates_to_lowest_page_id(
    spark, sample, tmp_path
):
    pages = read_sample_table(sample, "pages")
    pages += [
        {**page, "page_id": offset + page["page_id"]}
        for page in pages[:20]
        for offset in (-1_000, 1_000)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    min_id_by_html = {
        page["html"]: page["page_id"]
        for page in sorted(pages, key=lambda page: -page["page_id"])
    }
    expected = Counter(
        (page_id, len(html.encode()), compute_payload_digest(html))
        + (
            ("response", None)
            if min_id_by_html[html] == page_id
            else ("revisit", min_id_by_html[html])
        )
        for page_id, html in ((page["page_id"], page["html"]) for page in pages)
    )
    result_df = archived_captures(spark, str(tmp_path))
    assert (
        to_multiset(
            result_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )
