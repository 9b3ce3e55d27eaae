"""Reproducible splits and class rebalancing keyed on record ids.

A row's fate depends only on ``(key, seed)`` through :func:`hash_unit`, so the
same seed gives the same split whatever the partitioning, row order,
repeated rows or task retries - unlike ``randomSplit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.keys import hash_unit


def split_label(key: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 12345, names: Sequence[str] = ("train", "test")) -> Column:
    """Name of the part each key falls in, by cumulative normalised weights."""
    total = float(sum(weights))
    u = hash_unit(key, seed)
    expr = F.lit(names[-1])
    bound = 0.0
    bounds = []
    for w in weights[:-1]:
        bound += w / total
        bounds.append(bound)
    for name, b in reversed(list(zip(names[:-1], bounds))):
        expr = F.when(u < F.lit(b), F.lit(name)).otherwise(expr)
    return expr


def train_test_split(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 12345) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts of ``df``, reproducible from ``key`` and ``seed``."""
    tagged = df.withColumn("_split", split_label(key, weights, seed))
    train = tagged.filter(F.col("_split") == "train").drop("_split")
    test = tagged.filter(F.col("_split") == "test").drop("_split")
    return train, test


def downsample_class(df: DataFrame, key: str, label: str = "label", value: float = 0.0, fraction: float = 0.15, seed: int = 12345) -> DataFrame:
    """Keep every row whose label is not ``value`` and about ``fraction`` of the rest."""
    keep = (F.col(label) != F.lit(value)) | (hash_unit(key, seed) < F.lit(fraction))
    return df.filter(keep)
