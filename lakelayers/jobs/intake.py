"""Ingest potentially malformed feeds, writing valid rows to a typed table and quarantining the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from lakelayers.concurrency import parallel_map
from lakelayers.operators.quality import find_incomplete_rows
from lakelayers.operators.schemas import ORIGINAL_TEXT, enforce_schema
from lakelayers.scratch import materialize
from lakelayers.sources.csv_lines import parse_csv_lines, read_csv_lines
from lakelayers.sources.warehouse import BRONZE, QUARANTINE, Warehouse


def ingest_untyped(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns to ``schema``, write valid rows to ``bronze.<name>``, and return per-row validation results.

    Rejected rows are written to ``quarantine.<name>`` with their raw values and the names of the invalid columns.
    """
    validated_df = materialize(enforce_schema(df, StructType.fromDDL(schema), keep))
    accepted_df = validated_df.filter("accepted").drop(
        "accepted", "bad_columns", ORIGINAL_TEXT
    )
    rejected_df = validated_df.filter(~col("accepted")).select(
        *keep, f"{ORIGINAL_TEXT}.*", "bad_columns"
    )
    _write_bronze_and_quarantine(warehouse, name, accepted_df, rejected_df)
    return validated_df.drop(ORIGINAL_TEXT)


def ingest_csv_folder(
    warehouse: Warehouse, name: str, folder: str, schema: str, header: bool = True
) -> DataFrame:
    """Run :func:`ingest_csv_lines` on all files in a folder."""
    return ingest_csv_lines(
        warehouse, name, read_csv_lines(warehouse.spark, folder, header), schema
    )


def ingest_csv_lines(
    warehouse: Warehouse, name: str, lines_df: DataFrame, schema: str
) -> DataFrame:
    """Parse ``line_text`` into ``bronze.<name>`` and return each line's parsed values, or its raw text if rejected.

    Malformed lines are written to ``quarantine.<name>`` with their ``file_name``.
    """
    parsed_df = materialize(parse_csv_lines(lines_df, StructType.fromDDL(schema)))
    is_valid = isnull("rejected_line")
    rejected_df = parsed_df.filter(~is_valid).select("file_name", "rejected_line")
    _write_bronze_and_quarantine(
        warehouse, name, parsed_df.filter(is_valid).drop("rejected_line"), rejected_df
    )
    return parsed_df


def quarantine_incomplete(
    warehouse: Warehouse, name: str, df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Write rows missing a required value to ``quarantine.<name>``, with all their columns plus ``missing_columns``."""
    return warehouse.store(QUARANTINE, name, find_incomplete_rows(df, required_columns))


def _write_bronze_and_quarantine(
    warehouse: Warehouse, name: str, accepted_df: DataFrame, rejected_df: DataFrame
) -> None:
    layer_dfs = {BRONZE: accepted_df, QUARANTINE: rejected_df}
    parallel_map(
        warehouse.spark,
        lambda layer: warehouse.table(layer, name).replace(layer_dfs[layer]),
        layer_dfs,
    )
