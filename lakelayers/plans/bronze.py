"""Bronze layer: raw source rows with audit columns for source path and load time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakelayers.functions.dates import load_timestamp
from lakelayers.plans.source_tables import (
    METADATA_COLUMNS,
    LOADED_AT,
    PASSWORD_COLUMNS,
    Source,
)
from lakelayers.sources.landing import INGEST_DATE

SOURCE_PATH = "_source_path"


def with_audit_columns(
    df: DataFrame, source_path: str, loaded_at: datetime | None = None
) -> DataFrame:
    return df.withColumns(
        {SOURCE_PATH: lit(source_path), LOADED_AT: load_timestamp(loaded_at)}
    )


def view_name(source: Source) -> str:
    return f"bronze_{source.name}"


def view_columns(source: Source) -> list[str]:
    """Return the view's fixed column list, excluding passwords and any columns added to the source later."""
    return [
        name
        for name in [*source.columns, *METADATA_COLUMNS]
        if name not in (*PASSWORD_COLUMNS, INGEST_DATE)
    ]


def bronze_view(
    df: DataFrame, source: Source, loaded_at: datetime | None = None
) -> DataFrame:
    """Select :func:`view_columns` and add the load timestamp, keeping all rows."""
    return df.select(*view_columns(source), load_timestamp(loaded_at).alias(LOADED_AT))
