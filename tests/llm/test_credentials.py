import hashlib
import random
import re
from collections import Counter

from lakelayers.llm.credentials import find_credentials
from lakelayers.llm.queries import credential_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "m4deUpF0rTheTest/Zq8xWv3Lk9Jh2Gb7Nc5Rs1Y"
HEX_TOKEN = "0123456789abcdef" * 2

STANDALONE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def standalone_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in STANDALONE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_credentials(spark, texts, **options):
    return [
        row.findings
        for row in sorted(
            find_credentials(
                make_documents_df(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


def extract_credential_values(spark, texts):
    return [
        [(f.kind, text[f.start : f.end]) for f in findings]
        for text, findings in zip(texts, scan_credentials(spark, texts))
    ]


def test_standalone_findings_match_reference_regexes(spark):
    fragments = [
        "token",
        "ToKeN",
        "toKen",
        "api_key",
        "APIKEY",
        "passwd",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ]
    fragments += [
        "abc",
        "é",
        "🙂",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN[:12],
        HEX_TOKEN[:23],
        "user=",
        "://",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    actual = [
        [(f.kind, f.start, f.end) for f in findings if not f.weak]
        for findings in scan_credentials(spark, texts)
    ]
    assert actual == list(map(standalone_spans, texts))
    assert (
        min(
            Counter(kind for spans in actual for kind, *_ in spans)[kind]
            for kind in STANDALONE_PATTERNS
        )
        > 30
    )


def test_weak_candidates_are_reported_only_when_paired(spark):
    expected = {
        f"checksum {FAKE_SECRET}": [],
        "user = alice, see https://docs.example.org/start": [],
        "pwd=h0rse!": [],
        f"pwd=h0rse! {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY} and {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        "username: alice\npwd: h0rse!": [
            ("account", "alice"),
            ("passphrase", "h0rse!"),
        ],
        "DB_HOST=db.example.org:5432 password=abc": [
            ("host", "db.example.org:5432"),
            ("passphrase", "abc"),
        ],
        f"🙂 client_id=app7 token='{HEX_TOKEN}'": [
            ("account", "app7"),
            ("assign", HEX_TOKEN),
            ("hex", HEX_TOKEN),
        ],
        "postgres://bob:pa55@db.example.org/shop": [
            ("url_user", "bob"),
            ("url_password", "pa55"),
            ("url_host", "db.example.org/shop"),
        ],
        "user=${USER} pwd=${PWD}": [],
    }
    assert (
        dict(zip(expected, extract_credential_values(spark, list(expected))))
        == expected
    )


def test_pairing_respects_scope_boundaries_and_max_gap(spark):
    separators = [
        "\n",
        " " * 14,
        " " * 17,
        "\n\n",
        "\r\n \r\n",
        "\n[other]\n",
        "\n---\n",
        " " * 16,
    ]
    findings = scan_credentials(
        spark,
        [f"user=alice{separator}pwd=h0rse" for separator in separators],
        max_gap=20,
    )
    assert list(map(len, findings)) == [2, 2, 0, 0, 0, 0, 0, 2]


def test_pairs_with_nearest_candidate_and_prefers_earlier_on_tie(spark):
    tied, nearer_after = scan_credentials(
        spark,
        [
            f"{FAKE_ACCESS_KEY} {FAKE_SECRET} {FAKE_ACCESS_KEY}",
            f"{FAKE_ACCESS_KEY}  {FAKE_SECRET} {FAKE_ACCESS_KEY}",
        ],
    )
    assert [f.partner_start for f in tied] == [21, 0, 21]
    assert nearer_after[1].partner_start == nearer_after[2].start


def test_handles_edge_cases_long_texts_and_dense_matches(spark):
    *edge_case_findings, long_text_findings, dense_findings = scan_credentials(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "é " * 1_000_000 + FAKE_ACCESS_KEY,
            "user=a pwd=b " * 20_000,
        ],
    )
    assert edge_case_findings == [[]] * len(EDGE_CASE_TEXTS)
    assert [(f.kind, f.start) for f in long_text_findings] == [("access", 2_000_000)]
    assert len(dense_findings) == 40_000


def test_handles_duplicate_rows_empty_input_and_conflicting_columns(spark):
    df = make_documents_df(spark, [(None, FAKE_ACCESS_KEY), (None, FAKE_ACCESS_KEY)])
    assert [len(row.findings) for row in find_credentials(df).collect()] == [1, 1]
    assert find_credentials(df.limit(0)).collect() == []
    assert_input_columns_preserved(
        find_credentials(with_conflicting_columns(df)), ["findings"]
    )


def test_query_reports_standalone_findings_without_flagging_clean_documents(
    spark, sample
):
    expected = Counter()
    for row in read_sample_table(sample, "documents"):
        spans = standalone_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[
            row["doc_id"],
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized_spans,
        ] += 1
    result_df = credential_findings(spark, sample)
    assert (
        to_multiset(
            result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )
    assert any(key[-1] for key in expected)


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f"🙂 token='{HEX_TOKEN}'",
        f"{FAKE_ACCESS_KEY}TOKEN=abcdef",
        "user=al pwd=h0rse",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(credential_findings(spark, str(tmp_path)).collect())
    base_spans = ["assign:2:41,hex:9:41", "access:0:25,assign:20:32", "", ""]
    assert [row.spans for row in rows] == [
        *base_spans[:2],
        "account:5:7,passphrase:12:17",
        "",
    ]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
