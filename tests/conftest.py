import multiprocessing
import os
from collections import defaultdict
from pathlib import Path

import pytest

from lakelayers.session import temporary_settings
from lakelayers.sources.warehouse import Warehouse
from tests.odd_landing import write_edge_case_landing
from tests.sessions import run_queries, start_session
from tests.support import NO_BROADCAST, QUERY_SETTINGS


def pytest_collection_modifyitems(items):
    """Run end-to-end query tests last, so other tests run while the query results are computed in the background."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def query_runs(request, tmp_path_factory):
    """Submit the selected queries at session start, using one process per landing zone."""
    queries_by_dataset = defaultdict(dict)
    for item in request.session.items:
        if "result" in item.fixturenames:
            queries_by_dataset[item.callspec.params["data"]].setdefault(
                item.callspec.params["name"]
            )
    if not queries_by_dataset:
        yield {}
        return

    landings = request.getfixturevalue("landings")
    with multiprocessing.get_context("spawn").Pool(
        len(queries_by_dataset), maxtasksperchild=1
    ) as pool:

        def submit_queries(dataset):
            folder = tmp_path_factory.mktemp(dataset)
            return pool.apply_async(
                run_queries,
                (
                    list(queries_by_dataset[dataset]),
                    landings[dataset],
                    folder,
                    QUERY_SETTINGS[dataset],
                ),
            )

        yield {dataset: submit_queries(dataset) for dataset in queries_by_dataset}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample landing zones sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd_landing")
    write_edge_case_landing(folder)
    return str(folder)


@pytest.fixture(scope="session")
def landings(data_root, odd_landing):
    return {"sample": str(data_root / "sf0.001"), "odd": odd_landing}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), namespace_prefix=None)


@pytest.fixture
def large_table_plans(spark):
    """Disable broadcast joins to simulate large tables, and AQE coalescing so shuffle partitions can be inspected."""
    with temporary_settings(
        spark,
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def filtered_plans(spark):
    """Simulate tables too large to broadcast, while still allowing key filters to be broadcast."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield
