"""Preconfigured entry points for every job and report: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a landing directory with one ``raw_<table>.parquet`` per table. Each query uses the fixed dates and
timestamps in :mod:`lakelayers.queries.timeline` for reproducibility, and writes only to a new scratch warehouse.
``sql/`` defines the expected results of most queries in plain DuckDB SQL, which the tests compare against.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template


def load_expected_sql(name: str, **variables: str) -> str:
    """Load and render the template ``sql/<name>.sql``.

    A ``$other`` placeholder resolves to the value set by a ``-- other = value`` line or keyword argument, falling back
    to the query in ``other.sql``.
    """
    sql = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    variables = {
        **variables,
        **dict(re.findall(r"^-- (\w+) = (.*)$", sql, re.MULTILINE)),
    }
    subquery_names = {
        key for key in re.findall(r"\$(\w+)", sql) if key not in variables
    }
    return Template(sql).substitute(
        variables,
        **{key: f"(\n{load_expected_sql(key, **variables)})" for key in subquery_names},
    )
