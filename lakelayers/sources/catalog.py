"""Register stored tables in the Spark catalog so that SQL users and BI tools can query them."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakelayers.functions.columns import quote_name, quote_sql_string

# Table properties that record a catalog entry's definition hash and data version.
_DEFINITION = "lakelayers.definition"
_ROWS = "lakelayers.rows"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    data_version: str,
    partition_by: str | None = None,
    properties: Mapping[str, object] | None = None,
) -> None:
    """Register ``name`` as an external Parquet table at ``location``. ``data_version`` must change when the data does.

    An up-to-date entry is left unchanged and keeps its statistics. An entry with the same schema is altered in place,
    so the table stays available. It is recreated only if its schema changes or a partitioned table changes location.
    """
    definition = f"({schema.toDDL()}) USING parquet " + (
        f"PARTITIONED BY ({quote_name(partition_by)})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    definition_hash = hashlib.sha256(
        f"{definition} {partition_by and location}".encode()
    ).hexdigest()
    new_props = {
        key: str(value)
        for key, value in (properties or {}).items()
        if not isinstance(value, (dict, list))
    }
    new_props |= {_DEFINITION: definition_hash, _ROWS: data_version}
    props_sql = ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in new_props.items()
    )

    existing_props = _get_table_properties(spark, name)
    if (
        existing_props is not None
        and existing_props.get(_DEFINITION) != definition_hash
    ):
        spark.sql(f"DROP TABLE {name}")
        existing_props = None
    if existing_props is None:
        spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {quote_sql_string(location)} TBLPROPERTIES ({props_sql})"
        )
    elif not new_props.items() <= existing_props.items():
        if existing_props.get(_ROWS) != data_version:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props_sql})")
    else:
        return
    if partition_by:
        spark.catalog.recoverPartitions(name)


def analyze(spark: SparkSession, name: str) -> None:
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str] | None:
    if not spark.catalog.tableExists(name):
        return None
    # Modifying anything other than an external table would destroy data or a definition that we do not own.
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} already exists and is not an external table.")
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
