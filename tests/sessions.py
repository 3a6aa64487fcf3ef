"""Spark sessions for tests: one for the test process and one for each process that runs end-to-end queries."""

import traceback
from concurrent.futures import ThreadPoolExecutor

from lakelayers.queries.index import QUERIES
from lakelayers.session import build_session

# The tests run thousands of tiny jobs that finish too quickly to benefit from the optimizing (C2) JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(folder, settings=None):
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            **(settings or {}),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def run_queries(names, landing, folder, settings):
    """Map each query name to its result as an Arrow table, or to its traceback on failure.

    Queries run concurrently because running them sequentially would leave most cores idle.
    """
    spark = start_session(folder, settings)

    def run_query(name):
        try:
            return QUERIES[name](spark.newSession(), landing).toArrow()
        except Exception:
            return traceback.format_exc()

    with ThreadPoolExecutor(2) as pool:
        return dict(zip(names, pool.map(run_query, names)))
