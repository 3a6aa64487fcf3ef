"""Detect credentials, including multi-part credentials whose parts are only recognizable together.

A credential has up to three parts: an *identifier* (the account), a *secret* (the password or key) and an *endpoint*
(the host). Some patterns are specific enough to be reported alone. Others, such as usernames, URLs and high-entropy
strings, are common in harmless text. These weak candidates are reported only if an interval join finds a complementary
part nearby and in the same scope. Links never cross documents, so the join runs inside the scan, without a shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakelayers.llm.tasks import map_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MIN_ENTROPY_BITS = 3.5

FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("role", pa.string()),
        ("weak", pa.bool_()),
        ("partner_start", pa.int64()),
        ("match_start", pa.int64()),
    ]
)


class CredentialPattern(NamedTuple):
    """A detection rule whose last capture group is the candidate. The regex must behave the same in Python and RE2."""

    kind: str
    role: str
    weak: bool
    pattern: str
    accepts: Callable[[str], bool] = bool


def _has_high_entropy(word: str) -> bool:
    if not all(
        any(map(predicate, word))
        for predicate in (str.islower, str.isupper, str.isdigit)
    ):
        return False
    probabilities = [count / len(word) for count in Counter(word).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_PATTERN = r"""([^\s"',;<>{}()$*][^\s"',;<>{}()]*)"""
_HOST_PATTERN = r"(?:[A-Za-z0-9-]+\.)+[A-Za-z0-9-]+|localhost"

# In priority order, which breaks ties on start offset. A weak match is dropped if it overlaps an earlier rule's match.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        False,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    CredentialPattern("access", IDENTIFIER, False, r"(AKIA[A-Z0-9]{16,})"),
    CredentialPattern("hex", SECRET, False, r"([0-9a-f]{24,})"),
    CredentialPattern("url_user", IDENTIFIER, True, r"://([^\s:/@]+):[^\s/@]+@"),
    CredentialPattern("url_password", SECRET, True, r"://[^\s:/@]*:([^\s/@]+)@"),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        True,
        r"://(?:[^\s/@]*@)?([A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?(?:/[\w/+~%-]*)?)",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        True,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?:{_HOST_PATTERN})(?::[0-9]+)?)",
    ),
    CredentialPattern("temporary_access", IDENTIFIER, True, r"\b(ASIA[A-Z0-9]{16})\b"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        True,
        rf"(?i:user(?:_?name)?|login|(?:user|client|key|account)_?s?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|(?:\b|_)(?:pass|pwd|key)){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialPattern(
        "random", SECRET, True, r"([A-Za-z0-9+/_-]{20,}=*)", _has_high_entropy
    ),
)
_COMPILED_PATTERNS = [
    re.compile(rule.pattern, re.ASCII) for rule in CREDENTIAL_PATTERNS
]

# A scope ends at a blank line, before a [section] line and before a line of dashes.
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:\[[^\[\]\n]+\][ \t]*|-{3,}[ \t]*)?\r?(?=\n)")


class _Candidate(NamedTuple):
    start: int
    rank: int
    end: int
    match_start: int


def find_credentials(
    documents: DataFrame, *, text: str = "text", max_gap: int = 200
) -> DataFrame:
    """Add ``findings``, an array of ``(kind, start, end, role, weak, partner_start, match_start)`` structs.

    Findings are sorted by start, then rule priority. Offsets are zero-based, end-exclusive and in code points. They
    cover only the value, not the key it is assigned to; ``match_start`` is the start of the full match, key included.
    Secrets pair with identifiers and endpoints. ``partner_start`` is the start of the nearest complementary part in
    the same scope and at most ``max_gap`` characters away, with ties going to the earlier one. Weak candidates without
    a partner are dropped; all other candidates are reported.

    Null or empty text produces an empty array. Texts are scanned in full, regardless of length.
    """
    return documents.withColumn(
        "findings",
        map_texts(text, partial(_scan_texts, max_gap=max_gap), pa.list_(FINDING_TYPE)),
    )


def _scan_texts(texts: pa.Array, max_gap: int) -> pa.Array:
    """Scan texts for credentials, using RE2 as a fast prefilter so Python only runs the patterns known to match."""
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in CREDENTIAL_PATTERNS]
    )
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(has_match.any(axis=1)):
        text = texts[row].as_py()
        findings[row] = list(
            _link_candidates(
                text,
                _find_candidates(text, np.flatnonzero(has_match[row]).tolist()),
                max_gap,
            )
        )
    return pa.array(findings, pa.list_(FINDING_TYPE))


def _find_candidates(text: str, rule_indices: list[int]) -> list[_Candidate]:
    candidates = []
    covered = np.zeros(len(text), bool)
    for rule_index in rule_indices:
        rule = CREDENTIAL_PATTERNS[rule_index]
        for match in _COMPILED_PATTERNS[rule_index].finditer(text):
            start, end = match.span(match.lastindex)
            if not (rule.weak and covered[start:end].any()) and rule.accepts(
                text[start:end]
            ):
                candidates.append(_Candidate(start, rule_index, end, match.start()))
                covered[start:end] = True
    return sorted(candidates)


def _link_candidates(
    text: str, candidates: list[_Candidate], max_gap: int
) -> Iterator[tuple]:
    """Link each candidate to its nearest complementary part, using binary search to avoid an all-pairs comparison."""
    get_scope = partial(
        bisect_right, [match.start() for match in _SCOPE_BREAK.finditer(text)]
    )
    secrets = _Intervals(
        [part for part in candidates if CREDENTIAL_PATTERNS[part.rank].role == SECRET]
    )
    non_secrets = _Intervals(
        [part for part in candidates if CREDENTIAL_PATTERNS[part.rank].role != SECRET]
    )
    for part in candidates:
        rule = CREDENTIAL_PATTERNS[part.rank]
        neighbours = (non_secrets if rule.role == SECRET else secrets).around(part)
        partners = [
            (gap, start)
            for gap, start in neighbours
            if gap <= max_gap and get_scope(start) == get_scope(part.start)
        ]
        if partners or not rule.weak:
            partner_start = min(partners)[1] if partners else None
            yield rule.kind, part.start, part.end, rule.role, rule.weak, partner_start, part.match_start


class _Intervals:
    def __init__(self, by_start: list[_Candidate]):
        self.by_start = by_start
        self.by_end = sorted(by_start, key=lambda part: part.end)

    def around(self, part: _Candidate) -> Iterator[tuple[int, int]]:
        """Yield ``(distance, start)`` for the nearest non-overlapping interval on each side of ``part``."""
        before = bisect_right(self.by_end, part.start, key=lambda other: other.end)
        if before:
            yield part.start - self.by_end[before - 1].end, self.by_end[
                before - 1
            ].start
        after = bisect_left(self.by_start, part.end, key=lambda other: other.start)
        if after < len(self.by_start):
            yield self.by_start[after].start - part.end, self.by_start[after].start
