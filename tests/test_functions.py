import hashlib
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
)

from lakelayers.functions.columns import classify, names_where
from lakelayers.functions.conversion import strict_cast
from lakelayers.functions.dates import (
    hours_between,
    load_timestamp,
    month_index,
    month_label,
)
from lakelayers.functions.keys import composite_key, surrogate_key
from lakelayers.functions.money import cents_to_dollars, rounded_ratio, safe_percent
from lakelayers.functions.text import (
    blank_to_null,
    full_name,
    normalize_email,
    padded_name,
)
from lakelayers.operators.frames import literal_frame
from lakelayers.session import temporary_settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        return [
            value
            for (value,) in literal_frame(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_blank_to_null_trims_only_ascii_spaces(evaluate):
    texts = [(" a ",), ("  ",), ("\t",), (" ",), (None,)]
    assert evaluate(blank_to_null("t"), "t string", texts) == [
        "a",
        None,
        "\t",
        " ",
        None,
    ]


def test_email_is_trimmed_and_lowercased(evaluate):
    assert evaluate(
        normalize_email("t"), "t string", [(" ÉVA@X.Example ",), (" ",)]
    ) == ["éva@x.example", ""]


def test_full_name_and_padded_name_handle_null_and_blank_parts(evaluate):
    names = [("Ann", None, "Lee"), (None, None, None), (" Bo ", " ", "Yu")]
    schema = "a string, b string, c string"
    assert evaluate(full_name("a", "b", "c"), schema, names) == ["Ann Lee", "", "Bo Yu"]
    assert evaluate(padded_name("a", "b", "c"), schema, names) == [
        "Ann   Lee",
        " " * 5,
        " Bo    Yu",
    ]


def test_composite_and_surrogate_keys(evaluate):
    rows = [(1, "é"), (1, None), (1, "NULL")]
    schema = "a int, b string"
    assert evaluate(composite_key("a", "b"), schema, rows) == ["1-é", None, "1-NULL"]
    digests = [
        hashlib.md5(text.encode()).hexdigest() for text in ("1|é", "1|NULL", "1|NULL")
    ]
    assert evaluate(surrogate_key("a", "b"), schema, rows) == digests


def test_cents_to_dollars_is_exact(evaluate):
    cents = [(12350,), (250,), (-50,), (-(2**63),), (None,)]
    expected = [
        Decimal("123.50"),
        Decimal("2.50"),
        Decimal("-0.50"),
        Decimal("-92233720368547758.08"),
        None,
    ]
    assert evaluate(cents_to_dollars("c"), "c bigint", cents) == expected
    assert evaluate(cents_to_dollars("c", scale=0), "c bigint", cents) == [
        124,
        3,
        -1,
        -92233720368547758,
        None,
    ]


def test_rounded_ratio_avoids_double_rounding(evaluate):
    rng = random.Random(1)
    pairs = [
        (Decimal("49996"), 10**7),
        (Decimal("0.015"), 3),
        (Decimal("-0.015"), 3),
        (Decimal(10**24 + 1), 7),
    ]
    pairs += [
        (Decimal(rng.randint(-(10**9), 10**9)).scaleb(-6), rng.randint(1, 4000))
        for _ in range(300)
    ]

    def round_half_away_from_zero(value):
        return int(math.copysign(1, value)) * Fraction(
            math.floor(abs(value) * 100 + Fraction(1, 2)), 100
        )

    ratios = evaluate(rounded_ratio("a", "b"), "a decimal(38,6), b bigint", pairs)
    assert list(map(Fraction, ratios)) == [
        round_half_away_from_zero(Fraction(a) / b) for a, b in pairs
    ]


def test_safe_percent_returns_null_for_zero_denominator_or_null_input(evaluate):
    percentages = evaluate(
        safe_percent("a", "b", 1),
        "a int, b int",
        [(1, 16), (1, -16), (1, 0), (None, 1)],
    )
    assert percentages == [Decimal("6.3"), Decimal("-6.3"), None, None]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            ByteType(),
            {"+7": 7, "-128": -128, "128": None, "1.0": None, "7\n": None, "٧": None},
        ),
        (
            DecimalType(5, 2),
            {
                "1.005": Decimal("1.01"),
                "999.995": None,
                "1e2": None,
                ".5": None,
                "5.": None,
            },
        ),
        (BooleanType(), {"TRUE": True, "0": False, "yes": None, "t": None}),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-1-1": None,
            },
        ),
        (
            TimestampNTZType(),
            {
                "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
                "2024-01-02 24:00:00": None,
            },
        ),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_strict_cast_accepts_only_expected_format(evaluate, data_type, cases):
    assert evaluate(
        strict_cast(col("t"), data_type), "t string", [(text,) for text in cases]
    ) == list(cases.values())


def test_first_matching_rule_applies_and_null_matches_no_rule(evaluate):
    size = classify([(col("n") > 9, "large"), (col("n") > 0, "small")], "other")
    assert evaluate(size, "n int", [(10,), (1,), (0,), (None,)]) == [
        "large",
        "small",
        "other",
        "other",
    ]
    names = names_where({"big": col("n") > 9, "positive": col("n") > 0})
    assert evaluate(names, "n int", [(10,), (None,)]) == ["big,positive", ""]


def test_date_functions_ignore_session_time_zone(spark, evaluate):
    dst_transition_rows = [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 30))]
    tokyo_time = datetime(2025, 1, 1, 11, tzinfo=timezone(timedelta(hours=9)))
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        expression = struct(
            hours_between("a", "b"),
            month_label("a"),
            month_index("a"),
            load_timestamp(tokyo_time),
        )
        (row,) = evaluate(
            expression, "a timestamp_ntz, b timestamp_ntz", dst_transition_rows
        )
    assert tuple(row) == (3.5, "2024-03", 2024 * 12 + 3, datetime(2025, 1, 1, 2))
