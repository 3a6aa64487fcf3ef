"""Command-line interface with one subcommand per job, for use by a scheduler."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lakelayers.functions.dates import resolve_run_time
from lakelayers.jobs import (
    build,
    checks,
    extract,
    feeds,
    ingest,
    intake,
    layout,
    maintenance,
    refresh,
    snapshots,
)
from lakelayers.jobs.models import BACKFILL_MODELS
from lakelayers.jobs.project import DEFAULT_PROJECT
from lakelayers.operators.quality import check_freshness, row_counts
from lakelayers.plans.histories import snapshot_name
from lakelayers.plans.source_tables import (
    LINE_CSV_SCHEMA,
    MODELLED_SOURCES,
    MODIFIED_DATE,
    ORDER_HEADER,
    ORDER_LINE,
    SOURCES,
)
from lakelayers.queries.index import QUERIES
from lakelayers.session import build_session
from lakelayers.sources.database import Database
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import (
    BRONZE,
    LAYERS,
    OPERATIONS,
    QUARANTINE,
    Warehouse,
)
from lakelayers.streaming.files import read_landing_stream
from lakelayers.streaming.lines import (
    LineDeduplicationJob,
    LineHistoryJob,
    LoadQualityJob,
)
from lakelayers.streaming.orders import HeaderIngestJob, MonthlyOrdersJob
from lakelayers.streaming.sales import SilverSalesJob

# Exit code for a job that completed but found invalid or stale data. A crash exits with 1, a usage error with 2.
EXIT_DATA_QUALITY_FAILURE = 3
MAX_DISPLAY_ROWS = 200

STREAMS = {
    "headers": (HeaderIngestJob, [ORDER_HEADER]),
    "monthly-orders": (MonthlyOrdersJob, [ORDER_HEADER]),
    "line-states": (LineDeduplicationJob, [ORDER_LINE]),
    "line-history": (LineHistoryJob, [ORDER_LINE]),
    "load-quality": (LoadQualityJob, [ORDER_LINE]),
    "sales": (SilverSalesJob, [ORDER_HEADER, ORDER_LINE]),
}

INCREMENTAL_SOURCES = {
    source.name: source for source in SOURCES if not source.full_copies
}

_OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder with one raw_<table>.parquet per source table",
    },
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "at": {
        "type": datetime.fromisoformat,
        "help": "time of the run, in UTC unless it names a zone (default: now)",
    },
    "only": {"nargs": "+", "metavar": "TABLE", "help": "these tables only"},
    "upstream": {
        "action": "store_true",
        "help": "also all tables that those of --only are built from",
    },
    "project": {
        "type": pkgutil.resolve_name,
        "default": DEFAULT_PROJECT,
        "help": "module:name of a Project with your models",
    },
    "source": {"required": True, "choices": INCREMENTAL_SOURCES},
    "layer": {"required": True, "choices": LAYERS},
    "table": {"required": True, "help": "name of the table within its layer"},
    "connection": {
        "required": True,
        "type": Path,
        "help": "JSON file of url, other JDBC options and split_columns",
    },
    "db-schema": {"help": "read only this schema of the database"},
    "folder": {"required": True, "help": "folder of the files"},
    "columns": {
        "default": LINE_CSV_SCHEMA,
        "help": "names and types, as in SQL (default: those of order lines)",
    },
    "since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of loading that counts as new",
    },
    "output": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
    "job": {"required": True, "choices": STREAMS},
    "interval": {
        "help": "such as '5 minutes' (default: stop once all landed files are read)"
    },
    "files-per-batch": {"type": int},
    "name": {"required": True, "choices": QUERIES, "metavar": "QUERY"},
}


class CommandContext(argparse.Namespace):
    """Parsed arguments and Spark session for one CLI invocation."""

    spark: SparkSession

    def open_landing(self) -> Landing:
        return Landing(self.spark, self.landing, self.landing_layout)

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse, self.namespace_prefix)

    def open_database(self) -> Database:
        options = json.loads(self.connection.read_text())
        url = options.pop("url")
        split_columns = options.pop("split_columns", {})
        return Database(self.spark, url, options, split_columns=split_columns)


def main(argv: Sequence[str] | None = None) -> int:
    call = _build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakelayers").setLevel(logging.INFO)
    call.spark = build_session(
        call.master, dict(setting.split("=", 1) for setting in call.conf)
    )
    return call.run(call) or 0


def _refresh(call: CommandContext) -> int:
    """Run the daily pipeline from landed files to validated gold tables, and report failed rules and stale sources."""
    warehouse = call.open_warehouse()
    only = call.project.with_upstream(call.only) if call.upstream else call.only
    _show(
        refresh.refresh(
            call.open_landing(), warehouse, call.at, only, project=call.project
        )
    )
    return max(
        _report_stored_results(warehouse, checks.RESULTS_TABLE),
        _report_stored_results(warehouse, checks.FRESHNESS_TABLE),
    )


def _extract(call: CommandContext) -> None:
    """Extract the daily loads of the nine source tables from a SQL database into the landing zone."""
    run_date = resolve_run_time(call.at).date()
    extract.extract_sources(
        call.open_database(), call.open_landing(), day=run_date, schema=call.db_schema
    )


def _copy_database(call: CommandContext) -> None:
    """Copy every table of a SQL database into the directory for the run date."""
    _show(
        extract.extract_tables(
            call.open_database(),
            call.folder,
            resolve_run_time(call.at).date(),
            call.db_schema,
        )
    )


def _ingest(call: CommandContext) -> None:
    """Merge all landed rows into the bronze tables, and publish their views."""
    warehouse = call.open_warehouse()
    _show(ingest.ingest_tables(call.open_landing(), warehouse, at=call.at))
    ingest.publish_views(warehouse, at=call.at)


def _ingest_csv(call: CommandContext) -> None:
    """Ingest a directory of CSV files into a typed bronze table, and quarantine malformed records."""
    warehouse = call.open_warehouse()
    intake.ingest_csv_folder(warehouse, call.table, call.folder, call.columns)
    _show(
        row_counts(
            {
                layer: warehouse.table(layer, call.table).read()
                for layer in (BRONZE, QUARANTINE)
            }
        )
    )


def _snapshot(call: CommandContext) -> None:
    """Update the seven SCD Type 2 history tables."""
    history_dfs = snapshots.update_snapshots(call.open_landing(), call.open_warehouse())
    _show(row_counts(dict(zip(map(snapshot_name, MODELLED_SOURCES), history_dfs))))


def _close_deleted(call: CommandContext) -> None:
    """Close order or line history records whose keys are missing from a Parquet directory of all current keys."""
    snapshot = snapshots.Snapshot(
        call.open_warehouse(), INCREMENTAL_SOURCES[call.source]
    )
    history_df = snapshot.reconcile(
        call.spark.read.parquet(call.folder), call.at
    ).read()
    _show(history_df.groupBy(isnull("valid_to").alias("open")).count())


def _build(call: CommandContext) -> None:
    """Rebuild the silver or gold layer from its stored upstream tables."""
    _show(
        row_counts(
            build.build_layer(
                call.open_warehouse(), call.layer, call.at, call.only, call.project
            )
        )
    )


def _backfill(call: CommandContext) -> None:
    """Rebuild the three narrower silver tables from bronze."""
    _show(
        row_counts(build.build_models(call.open_warehouse(), BACKFILL_MODELS, call.at))
    )


def _publish_changes(call: CommandContext) -> None:
    """Publish line-level sales changes from recent loads for downstream consumers."""
    run_date = resolve_run_time(call.at).date()
    changes_df = feeds.publish_sales_changes(
        call.open_landing(), call.open_warehouse(), call.since, run_date
    )
    _show(changes_df.groupBy("change_type").count())


def _check(call: CommandContext) -> int:
    """Run data quality checks on the stored tables, and check source freshness."""
    warehouse = call.open_warehouse()
    report = checks.check_warehouse(
        call.open_landing(), warehouse, call.at, call.only, call.project
    )
    return max(
        _report_results(report.results),
        _report_stored_results(warehouse, checks.FRESHNESS_TABLE),
    )


def _freshness(call: CommandContext) -> int:
    """Report stale source tables."""
    landed_dfs = {
        source.landed_name: source.landed(call.open_landing()) for source in SOURCES
    }
    return _report_results(check_freshness(landed_dfs, MODIFIED_DATE, call.at))


def _maintain(call: CommandContext) -> None:
    """Record retention settings, cluster tables, collect statistics, and report file counts and sizes."""
    _show(
        maintenance.maintain_tables(
            call.open_warehouse(), maintenance.get_maintenance_configs(call.project)
        )
    )


def _compact(call: CommandContext) -> None:
    """Compact a table into files of about 128 MB."""
    _show(
        layout.file_totals(
            layout.compact_table(call.open_warehouse().table(call.layer, call.table))
        )
    )


def _stream(call: CommandContext) -> None:
    """Start or resume a streaming job over the landed files."""
    job_class, sources = STREAMS[call.job]
    landing = call.open_landing()
    streams = [
        read_landing_stream(
            call.spark, landing.path(source.name), source, call.files_per_batch
        )
        for source in sources
    ]
    replay_kwargs = {"landing": landing} if job_class is LineHistoryJob else {}
    job_class(call.open_warehouse(), **replay_kwargs).start(
        *streams, interval=call.interval
    ).awaitTermination()


def _query(call: CommandContext) -> None:
    """Run a predefined query directly on the landed files."""
    _write_or_show(QUERIES[call.name](call.spark, call.landing), call.output)


_COMMANDS: dict[str, tuple[Callable[[CommandContext], int | None], Sequence[str]]] = {
    "refresh": (
        _refresh,
        ["landing", "warehouse", "at", "only", "upstream", "project"],
    ),
    "extract": (_extract, ["connection", "db-schema", "landing", "at"]),
    "copy-database": (_copy_database, ["connection", "db-schema", "folder", "at"]),
    "ingest": (_ingest, ["landing", "warehouse", "at"]),
    "ingest-csv": (_ingest_csv, ["folder", "columns", "warehouse", "table"]),
    "snapshot": (_snapshot, ["landing", "warehouse"]),
    "close-deleted": (_close_deleted, ["source", "folder", "warehouse", "at"]),
    "build": (_build, ["warehouse", "layer", "at", "only", "project"]),
    "backfill": (_backfill, ["warehouse", "at"]),
    "publish-changes": (_publish_changes, ["landing", "warehouse", "since", "at"]),
    "check": (_check, ["landing", "warehouse", "at", "only", "project"]),
    "freshness": (_freshness, ["landing", "at"]),
    "maintain": (_maintain, ["warehouse", "project"]),
    "compact": (_compact, ["warehouse", "layer", "table"]),
    "stream": (_stream, ["job", "landing", "warehouse", "interval", "files-per-batch"]),
    "query": (_query, ["name", "landing", "output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakelayers", description="Build and maintain a layered sales warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--namespace-prefix",
        default="",
        help="put before each layer's name in the catalog",
    )
    parser.add_argument(
        "--landing-layout",
        default=Landing.layout,
        help="where jobs find a table within --landing",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _report_stored_results(warehouse: Warehouse, table_name: str) -> int:
    table = warehouse.table(OPERATIONS, table_name)
    return _report_results(table.read()) if table.exists() else 0


def _report_results(results_df: DataFrame) -> int:
    """Print non-passing checks and return the exit code. ``results_df`` has one row per rule or table."""
    issues = results_df.filter(col("check_status") != "pass").collect()
    for issue in issues:
        print(*issue, sep="\t")
    return (
        EXIT_DATA_QUALITY_FAILURE
        if any(issue.check_status != "warn" for issue in issues)
        else 0
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
