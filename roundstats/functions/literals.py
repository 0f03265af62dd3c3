"""Helpers for building Spark literals and DataFrames from small Python values."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a typed array, map or struct literal.

    `lit` sends a list to the JVM one element at a time and cannot infer the type of an empty list.
    This sends a single JSON string, which the optimizer constant-folds into a literal.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that, unlike a parallelised list, can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
