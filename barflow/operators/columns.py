"""Helpers for conforming DataFrames to a schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType


def normalize_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns to match their casing in ``schema``, leaving other columns unchanged."""
    canonical_names = {name.lower(): name for name in schema.names}
    return df.toDF(*(canonical_names.get(name.lower(), name) for name in df.columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``schema``.

    Missing columns are filled with nulls. Unknown or duplicate columns raise ``ValueError`` rather
    than being silently dropped.
    """
    df = normalize_columns(df, schema)
    columns = df.columns
    invalid_columns = {
        name for name in columns if name not in schema.names or columns.count(name) > 1
    }
    if invalid_columns:
        raise ValueError(
            f"Unknown or repeated columns: {', '.join(sorted(invalid_columns))}"
        )
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        column = col(field.name) if field.name in source_types else lit(None)
        # Cast only when needed: even a redundant cast blocks predicate pushdown.
        type_matches = source_types.get(field.name) == field.dataType
        return column if type_matches else column.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0).drop("id"), schema)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
