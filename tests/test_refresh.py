"""Test the daily refresh job and the CLI against landing data that passes every data quality rule."""

import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest

from lakelayers import cli
from lakelayers.concurrency import parallel_map
from lakelayers.jobs.checks import CheckReport
from lakelayers.jobs.models import Model
from lakelayers.jobs.project import DEFAULT_PROJECT, Project
from lakelayers.jobs.refresh import refresh
from lakelayers.operators.quality import QualityRules
from lakelayers.plans.source_tables import CUSTOMER, SOURCES
from lakelayers.sources.landing import Landing, land
from lakelayers.sources.warehouse import Warehouse
from tests.support import to_multiset, make_landing_df

DAY = date(2025, 1, 1)
AT = datetime(2025, 1, 1, 2)
CUSTOMER_TABLES = ["customer", "customer_snapshot", "silver_customer"]
CUSTOM_PROJECT_OPTION = "--project lakelayers.queries.refresh:SHIPPING_PROJECT"
DEFAULT_VALUES_BY_TYPE = {
    "string": "x",
    "boolean": True,
    "binary": b"x",
    "timestamp_ntz": datetime(2024, 6, 1),
}


def write_landing_row(landing, source, ingest_date, **overrides):
    """Write one fully populated row to the landing area, with all IDs defaulting to 1."""
    row = {
        name: (
            Decimal(1)
            if data_type.startswith("decimal")
            else DEFAULT_VALUES_BY_TYPE.get(data_type, 1)
        )
        for name, data_type in source.columns.items()
    }
    row |= {
        "modified_date": datetime(ingest_date.year, ingest_date.month, ingest_date.day),
        **overrides,
    }
    land(
        make_landing_df(landing.spark, source, [row]),
        landing.path(source.name),
        ingest_date,
    )


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def test_interrupted_refresh_preserves_existing_tables_and_completes_on_restart(
    landing, warehouse
):
    def interrupt_before_silver(stage):
        if stage == "silver":
            raise KeyboardInterrupt

    def get_first_names(layer, table):
        return sorted(
            row.first_name for row in warehouse.table(layer, table).read().collect()
        )

    write_landing_row(landing, CUSTOMER, date(2024, 12, 31), first_name="Old")
    refresh(landing, warehouse, AT, CUSTOMER_TABLES)
    write_landing_row(landing, CUSTOMER, DAY, first_name="New", email_address=None)
    with pytest.raises(KeyboardInterrupt):
        refresh(landing, warehouse, AT, CUSTOMER_TABLES, interrupt_before_silver)
    assert get_first_names("bronze", "customer") == ["New"] and get_first_names(
        "silver", "silver_customer"
    ) == ["Old"]

    stages = []
    report_df = refresh(landing, warehouse, AT, CUSTOMER_TABLES, stages.append)
    assert get_first_names("silver", "silver_customer") == ["New"] and get_first_names(
        "snapshots", "customer_snapshot"
    ) == ["New", "Old"]
    assert ("silver", "silver_customer", 1, 1) in to_multiset(report_df)
    assert stages == ["bronze", "snapshots", "silver", "gold", "checks"]


def test_quality_failure_is_still_reported_after_next_load(landing, warehouse):
    for ingest_date, email in ((date(2024, 12, 31), None), (DAY, "x")):
        write_landing_row(landing, CUSTOMER, ingest_date, email_address=email)
        refresh(landing, warehouse, AT, ["customer"])
    failed_checks_df = (
        warehouse.table("operations", "check_results").read().filter("failures > 0")
    )
    assert to_multiset(failed_checks_df, "table_name", "column_name") == {
        ("raw_customer", "email_address"): 1
    }


def test_custom_models_build_in_dependency_order_and_failed_rules_block_maintenance(
    landing, warehouse
):
    names_model = Model(
        "names",
        "gold",
        ["silver_customer"],
        lambda upstream: upstream.silver("customer").select("title"),
    )
    uppercase_model = Model(
        "shouted",
        "gold",
        ["names"],
        lambda upstream: upstream.table("gold", "names").selectExpr("upper(title) n"),
    )
    project = Project(
        [names_model, uppercase_model],
        {"shouted": QualityRules(accepted_values={"n": ["Y"]})},
    )
    stages = []
    write_landing_row(landing, CUSTOMER, DAY)
    report_df = refresh(
        landing,
        warehouse,
        AT,
        project.with_upstream(["shouted"]),
        stages.append,
        project=project,
    )
    assert {
        name: failure_count for _, name, _, failure_count in report_df.collect()
    } == {
        "customer": None,
        "silver_customer": 0,
        "names": 0,
        "shouted": 1,
    }
    assert stages[-1] == "checks" and "names" not in DEFAULT_PROJECT.layers
    with pytest.raises(ValueError, match="not built before it"):
        Project([uppercase_model, names_model])


def test_duplicate_fact_line_ids_alone_do_not_block_maintenance():
    unique_failure = ("fact_sales", "sales_order_detail_id", "unique")
    not_null_failure = ("fact_sales", "order_qty", "not_null")
    assert (
        not CheckReport(None, [unique_failure]).blocks_upkeep
        and CheckReport(None, [unique_failure, not_null_failure]).blocks_upkeep
    )


def test_refresh_rejects_unknown_tables(landing, warehouse):
    with pytest.raises(ValueError, match="Select tables from"):
        refresh(landing, warehouse, only=["platinum"])


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("site")
    landing = Landing(spark, str(root_dir / "landing"))
    parallel_map(spark, lambda source: write_landing_row(landing, source, DAY), SOURCES)
    return landing, Warehouse(
        spark, str(root_dir / "warehouse"), f"t{uuid.uuid4().hex}_"
    )


@pytest.fixture(scope="module")
def call(site):
    landing, warehouse = site

    def run_cli(command):
        command_line = command.format(
            landing=f"--landing={landing.root}",
            warehouse=f"--warehouse={warehouse.root}",
            order_keys=f"--folder={landing.path('salesorderheader')}",
        )
        return cli.main(
            ["--namespace-prefix", warehouse.namespace_prefix, *command_line.split()]
        )

    assert run_cli("refresh {landing} {warehouse} --at 2025-01-01T02:00") == 0
    return run_cli


def test_successful_refresh_registers_every_table_in_catalog(spark, site, call):
    warehouse = site[1]
    for name, layer in {**DEFAULT_PROJECT.layers, "bronze_customer": "bronze"}.items():
        assert len(spark.table(warehouse.qualified_name(layer, name)).collect()) == 1


def test_noop_refresh_restores_dropped_catalog_entry(spark, site, call):
    snapshot_table = site[1].table("snapshots", "customer_snapshot")
    location = snapshot_table.location()
    spark.sql(f"DROP TABLE {snapshot_table.name}")
    assert call("refresh {landing} {warehouse} --only customer_snapshot") == 0
    assert (
        spark.table(snapshot_table.name).count() == 1
        and snapshot_table.location() == location
    )


def test_stale_source_fails_refresh_and_noop_refresh_preserves_statistics(
    spark, site, call
):
    assert (
        call("refresh {landing} {warehouse} --only customer --at 2025-01-09T02:00")
        == cli.EXIT_DATA_QUALITY_FAILURE
    )
    assert (
        call("refresh {landing} {warehouse} --only customer --at 2025-01-01T02:00") == 0
    )
    for table in ("bronze.customer", "bronze.salesorderdetail_base", "gold.fact_sales"):
        metadata_df = spark.sql(f"DESCRIBE EXTENDED {site[1].namespace_prefix}{table}")
        assert (
            metadata_df.filter("col_name = 'Statistics'")
            .first()
            .data_type.endswith(" 1 rows")
        )


def test_successful_refresh_writes_check_results_and_runs_maintenance(site, call):
    warehouse = site[1]
    assert to_multiset(
        warehouse.table("operations", "check_results").read(), "check_status"
    ) == {("pass",): 124}
    assert to_multiset(
        warehouse.table("operations", "source_freshness").read(), "check_status"
    ) == {("pass",): 9}
    assert warehouse.table("gold", "fact_sales").properties()["retention_hours"] == 2160


@pytest.mark.parametrize(
    ("at", "status"),
    [("2025-01-02T12:00", 0), ("2025-01-04T00:00", cli.EXIT_DATA_QUALITY_FAILURE)],
)
def test_freshness_command_fails_only_on_error_status(call, capsys, at, status):
    assert call(f"freshness {{landing}} --at {at}") == status
    assert "raw_customer" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            "build {warehouse} --layer gold --only gold_sales_summary",
            "gold_sales_summary",
        ),
        (
            "close-deleted {warehouse} {order_keys} --source salesorderheader --at 2025-01-01T12:00",
            "true",
        ),
        ("backfill {warehouse}", "salesorder"),
        ("publish-changes {landing} {warehouse} --since 2025-01-01", "insert"),
        ("check {landing} {warehouse} --only customer --at 2025-01-01T02:00", ""),
        ("compact {warehouse} --layer bronze --table customer", "file_count"),
        (
            f"build {{warehouse}} --layer gold --only gold_shipping {CUSTOM_PROJECT_OPTION}",
            "gold_shipping",
        ),
        ("stream {landing} {warehouse} --job monthly-orders", ""),
        ("query {landing} --name surrogate_keys", "1-1"),
    ],
    ids=lambda text: text.split(" ")[0],
)
def test_cli_commands_succeed_on_refreshed_warehouse(call, capsys, command, shown):
    assert call(command) == 0
    assert shown in capsys.readouterr().out
