"""Run data quality checks as a job step."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from lakelayers.concurrency import run_concurrently
from lakelayers.jobs.project import DEFAULT_PROJECT, Project
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.quality import QualityRules, check_freshness, run_checks
from lakelayers.plans.bronze import bronze_view, view_name
from lakelayers.plans.rules import ALL_RULES, TOLERATED_FAILURES
from lakelayers.plans.source_tables import MODELLED_SOURCES, MODIFIED_DATE, SOURCES
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import BRONZE, GOLD, OPERATIONS, SILVER, Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "check_results"
FRESHNESS_TABLE = "source_freshness"
RESULT_SCHEMA = "table_name string, column_name string, rule_name string, failures bigint, check_status string"


@dataclass(frozen=True)
class CheckReport:
    """Check ``results`` with one row per rule, plus the ``(table, column, rule)`` of each failed rule."""

    results: DataFrame
    failed_rules: list[tuple[str, str, str]]

    @property
    def passed(self) -> bool:
        return not self.failed_rules

    @property
    def blocks_upkeep(self) -> bool:
        return not set(self.failed_rules) <= TOLERATED_FAILURES


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, QualityRules] = ALL_RULES
) -> CheckReport:
    """Evaluate all rules for the given tables. Failed rules do not raise; the caller decides how to handle them."""
    results_df = run_checks(tables, rules)
    return _build_check_report(results_df.sparkSession, results_df.collect())


def check_warehouse(
    landing: Landing,
    warehouse: Warehouse,
    at: datetime | None = None,
    only: Collection[str] | None = None,
    project: Project = DEFAULT_PROJECT,
) -> CheckReport:
    """Check all stored tables, or those in ``only``, and persist the check results and source freshness.

    Selecting a bronze table checks its view and all landed rows of its source, so bad data in a load is reported until
    that load is replaced with a corrected one.
    """
    selected = project.select(only)
    sources = [source for source in SOURCES if source.name in selected]
    bronze_dfs = {
        source: warehouse.table(BRONZE, source.name).read() for source in sources
    }
    table_groups = [
        {source.landed_name: source.landed(landing) for source in sources},
        {
            view_name(s): bronze_view(df, s, at)
            for s, df in bronze_dfs.items()
            if s in MODELLED_SOURCES
        },
        *(
            {
                name: warehouse.table(layer, name).read()
                for name in selected
                if project.layers[name] == layer
            }
            for layer in (SILVER, GOLD)
        ),
    ]

    def evaluate_rules(tables: Mapping[str, DataFrame]) -> list[Row]:
        tables_with_rules = {
            name: df
            for name, df in tables.items()
            if project.rules.get(name, QualityRules()).listed()
        }
        return (
            run_checks(tables_with_rules, project.rules).collect()
            if tables_with_rules
            else []
        )

    def store_freshness() -> None:
        # Bronze keeps the latest row per key, so it has the same max timestamp as the landed data in far fewer rows.
        if tables := {source.landed_name: df for source, df in bronze_dfs.items()}:
            _upsert_check_results(
                warehouse,
                FRESHNESS_TABLE,
                check_freshness(tables, MODIFIED_DATE, at),
                tables,
            )

    _, *results = run_concurrently(
        warehouse.spark,
        store_freshness,
        *(partial(evaluate_rules, tables) for tables in table_groups),
    )
    report = _build_check_report(warehouse.spark, list(chain.from_iterable(results)))
    _upsert_check_results(
        warehouse,
        RESULTS_TABLE,
        report.results,
        list(chain.from_iterable(table_groups)),
    )
    return report


def _upsert_check_results(
    warehouse: Warehouse,
    name: str,
    results_df: DataFrame,
    checked_tables: Collection[str],
) -> None:
    """Replace the rows for ``checked_tables`` in the small results table, preserving those for other tables."""
    table = warehouse.table(OPERATIONS, name)
    if table.exists():
        results_df = results_df.unionByName(
            table.read().filter(~col("table_name").isin(*checked_tables))
        )
    table.replace(results_df.coalesce(1))


def _build_check_report(spark: SparkSession, results: Sequence[Row]) -> CheckReport:
    failed_rules = [
        (row.table_name, row.column_name, row.rule_name)
        for row in results
        if row.failures
    ]
    if failed_rules:
        log.warning("%d of %d rules failed", len(failed_rules), len(results))
    return CheckReport(literal_frame(spark, results, RESULT_SCHEMA), failed_rules)
