"""Strict CSV parsing against a declared schema: each line is either fully valid or rejected unchanged.

Spark's built-in CSV reader repairs malformed quotes and parses numbers and dates leniently, so it cannot identify the
lines to reject. This module reads lines as text and splits them according to RFC 4180. Multiline records are not
supported, so large files can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from lakelayers.functions.columns import all_of
from lakelayers.functions.conversion import strict_cast

# Matches a quoted or unquoted field. Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def read_csv_lines(spark: SparkSession, folder: str, header: bool = True) -> DataFrame:
    """Read all files in a folder as ``file_name`` and ``line_text`` rows, skipping header lines if ``header`` is set.

    Only the CSV reader can identify a file's first line, so it is used with a delimiter that never occurs in a line.
    It drops whitespace-only lines, which must be reported as malformed, so the text reader reads those separately.
    """
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )
    non_blank_lines = spark.read.csv(
        folder, "line_text string", sep="\n\n", quote="", header=header
    )
    blank_lines = spark.read.text(folder).filter(
        col("value").rlike(r"\A[\x00-\x20]+\z")
    )
    return non_blank_lines.select(file_name, "line_text").union(
        blank_lines.select(file_name, "value")
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty line into ``file_name`` and either typed values or the raw text in ``rejected_line``.

    A valid line has exactly the schema's fields, each either empty (null) or in the strict format for its type.
    Whitespace is not trimmed.
    """
    text = col("line_text")
    is_well_formed = text.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(schema) - 1}}}\z"
    )
    fields = regexp_extract_all(concat(text, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"))
    tokenized = lines.filter(text != "").withColumn(
        "_fields", when(is_well_formed, fields)
    )

    string_cols = [
        _unquote(col("_fields")[index]).alias(name)
        for index, name in enumerate(schema.names)
    ]
    typed_cols = [
        strict_cast(col("_texts")[f.name], f.dataType, round_decimals=False).alias(
            f.name
        )
        for f in schema
    ]
    parsed = tokenized.withColumn("_texts", struct(*string_cols)).select(
        "*", *typed_cols
    )

    casts_succeeded = all_of(
        isnotnull(name) | col("_texts")[name].isNull() for name in schema.names
    )
    return parsed.withColumn("_good", isnotnull("_fields") & casts_succeeded).select(
        "file_name",
        *(when(col("_good"), col(name)).alias(name) for name in schema.names),
        when(~col("_good"), text).alias("rejected_line"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
