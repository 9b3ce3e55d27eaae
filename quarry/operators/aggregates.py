"""Counting operators: totals with named predicates, and counts per key.

Each is one aggregation with map-side partial counts, so a hot key costs one
partial row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_rows(df: DataFrame, **predicates: Column) -> DataFrame:
    """One row: ``total`` and one count per named predicate."""
    return df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(p).alias(name) for name, p in predicates.items()])


def count_by(df: DataFrame, cols: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per distinct combination of ``cols``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def sql_count_by(spark: SparkSession, df: DataFrame, view: str, col: str, out: str = "count") -> DataFrame:
    """The same count through SQL ``GROUP BY`` over a temporary view."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT {col}, COUNT(*) AS {out} FROM {view} GROUP BY {col}")
