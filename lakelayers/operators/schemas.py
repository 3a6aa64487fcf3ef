"""Schema evolution and schema enforcement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trim
from pyspark.sql.types import StructType

from lakelayers.functions.columns import names_where
from lakelayers.functions.conversion import strict_cast
from lakelayers.functions.text import blank_to_null

ORIGINAL_TEXT = "original_text"


class SchemaMismatchError(ValueError):
    """Raised when a column has different data types in the batch and the target table."""


def merge_schemas(target: StructType, batch: StructType) -> StructType:
    """Append the batch's new columns to the target schema. Names match case-insensitively; types must be equal."""
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target
    }
    new_fields = []
    for field in batch:
        expected = target_types.get(field.name.lower())
        actual = field.dataType.simpleString()
        if expected is None:
            new_fields.append(field)
        elif expected != actual:
            raise SchemaMismatchError(
                f"Column {field.name} is {expected} in the table but {actual} in the batch."
            )
    return StructType([*target, *new_fields])


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, matching its order and casing. Missing columns are filled with null."""
    merge_schemas(schema, df.schema)
    if df.columns == schema.names:
        return df
    return df.to(schema.toNullable())


def union_with_schema_evolution(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union both DataFrames using the schema from :func:`merge_schemas`, filling missing columns with null."""
    schema = merge_schemas(target.schema, batch.schema)
    return align_to_schema(target, schema).union(align_to_schema(batch, schema))


def enforce_schema(
    df: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the types in ``schema`` and flag whether all values in each row are valid.

    Leading and trailing spaces are ignored, and blank strings are valid nulls. The result contains
    ``passthrough_cols``, the typed values (null where the cast fails), ``accepted``, the comma-separated
    ``bad_columns``, and an ``original_text`` struct for quarantining rejected rows.
    """
    typed_df = df.select(
        *passthrough_cols,
        *(
            strict_cast(trim(field.name), field.dataType).alias(field.name)
            for field in schema
        ),
        struct(*schema.names).alias(ORIGINAL_TEXT),
    )
    bad_columns = names_where(
        {
            name: col(name).isNull()
            & blank_to_null(col(ORIGINAL_TEXT)[name]).isNotNull()
            for name in schema.names
        }
    )
    return typed_df.withColumn("bad_columns", bad_columns).select(
        *passthrough_cols,
        *schema.names,
        (col("bad_columns") == "").alias("accepted"),
        "bad_columns",
        ORIGINAL_TEXT,
    )
