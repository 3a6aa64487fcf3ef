"""Upstream tables for the queries, derived from the landed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakelayers.operators.merge import upsert
from lakelayers.plans import bronze, silver
from lakelayers.plans.histories import get_current_values
from lakelayers.plans.source_tables import (
    CUSTOMER,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    RECENCY_COLUMNS,
    SOURCES,
    Source,
)
from lakelayers.queries.timeline import RUN_AT
from lakelayers.sources.landing import Landing


def landed_tables(
    landing: Landing, sources: Sequence[Source] = SOURCES
) -> dict[str, DataFrame]:
    return {source.landed_name: source.landed(landing) for source in sources}


def newest(landing: Landing, source: Source) -> DataFrame:
    return source.newest(source.landed(landing))


def current(landing: Landing, source: Source) -> DataFrame:
    """Return the current row per key. Unlike :func:`newest`, this excludes keys deleted at the source."""
    return get_current_values(source.landed(landing), source)


def bronze_view(landing: Landing, source: Source) -> DataFrame:
    """Return the source's bronze view as it would appear after ingesting all landed rows."""
    return bronze.bronze_view(
        upsert(None, source.landed(landing), source.keys, RECENCY_COLUMNS),
        source,
        RUN_AT,
    )


def customers(landing: Landing) -> DataFrame:
    return silver.customers(CUSTOMER.landed(landing), RUN_AT)


def products(landing: Landing) -> DataFrame:
    return silver.products(PRODUCT.landed(landing), RUN_AT)


def sales(landing: Landing) -> DataFrame:
    return silver.sales_lines(
        ORDER_HEADER.landed(landing), ORDER_LINE.landed(landing), RUN_AT
    )
