"""Clustering: k-means fitting, nearest-centre assignment and cost.

Assignment to a known, small set of centres is a Column expression (the
centres are literals in the plan), so it needs no join and no broadcast
beyond the plan itself; every row's squared distances are computed with
``zip_with`` / ``aggregate`` inside code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(features: str | Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an ``array<double>`` column to a literal point."""
    col = F.col(features) if isinstance(features, str) else features
    c = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(col, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def assign_clusters(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centre, lowest number on a tie) and ``sq_distance``."""
    dists = F.array(*[squared_distance(features, c) for c in centres])
    return df.withColumn("_d", dists).withColumn("sq_distance", F.array_min("_d")).withColumn(
        "cluster", (F.array_position(F.col("_d"), F.col("sq_distance")) - 1).cast("int")
    ).drop("_d")


def cluster_cost(assigned: DataFrame, k: int) -> DataFrame:
    """Homes and summed squared distance per cluster ``0..k-1`` (empty clusters included)."""
    spark = assigned.sparkSession
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("homes"), F.sum("sq_distance").alias("cost"))
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(per, "cluster", "left").select(
        "cluster", F.coalesce("homes", F.lit(0)).cast("long").alias("homes"), F.coalesce("cost", F.lit(0.0)).alias("cost")
    )


def fit_kmeans(df: DataFrame, k: int = 4, max_iter: int = 10, seed: int = 1, features: str = "features") -> KMeansModel:
    """Euclidean k-means (k-means|| initialisation) on a vector column."""
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, initMode="k-means||").fit(df)


def centres_of(model: KMeansModel) -> list[list[float]]:
    """The fitted centres as plain lists (k rows: bounded by the model, not the data)."""
    return [[float(v) for v in c] for c in model.clusterCenters()]


def column_mean(df: DataFrame, features: str = "features") -> list[float] | None:
    """Element-wise mean of an ``array<double>`` column (one aggregation)."""
    first = df.select(F.size(features)).first()
    if first is None:
        return None
    n_dims = first[0]
    row = df.agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(n_dims)]).first()
    return [float(row[f"m{i}"]) for i in range(n_dims)]


def total_sum_of_squares(df: DataFrame, features: str = "features") -> float:
    """Summed squared distance of all points to their mean (two passes, numerically stable)."""
    mean = column_mean(df, features)
    if mean is None:
        return 0.0
    return float(df.agg(F.sum(squared_distance(features, mean))).first()[0] or 0.0)


def lloyd(df: DataFrame, centres: Sequence[Sequence[float]], max_iter: int = 20, tol: float = 1e-4, features: str = "features") -> list[list[float]]:
    """Refine centres with Lloyd iterations; each is one grouped aggregation.

    Rows are assigned with literal centres, then each cluster's mean becomes
    its new centre (an empty cluster keeps its centre).  Stops when no centre
    moves by more than ``tol`` times its norm.  Lloyd steps never raise the cost.
    """
    current = [list(map(float, c)) for c in centres]
    dims = len(current[0])
    for _ in range(max_iter):
        assigned = assign_clusters(df.select(features), current, features)
        means = assigned.groupBy("cluster").agg(*[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dims)]).collect()
        moved = False
        nxt = [c[:] for c in current]
        for r in means:
            new = [float(r[f"m{i}"]) for i in range(dims)]
            old = current[r["cluster"]]
            shift = sum((a - b) ** 2 for a, b in zip(new, old)) ** 0.5
            if shift > tol * max(sum(a * a for a in old) ** 0.5, 1e-12):
                moved = True
            nxt[r["cluster"]] = new
        current = nxt
        if not moved:
            break
    return current


def farthest_point(assigned: DataFrame, features: str = "features") -> list[float]:
    """The point farthest from its assigned centre (a distributed top-1)."""
    row = assigned.orderBy(F.desc("sq_distance")).select(features).first()
    return [float(v) for v in row[0]]


def assignment_cost(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features") -> float:
    """Summed squared distance of every point to its nearest centre."""
    return float(assign_clusters(df.select(features), centres, features).agg(F.sum("sq_distance")).first()[0] or 0.0)


def write_clusters(assignments: DataFrame, centres: DataFrame, model: KMeansModel, path: str, pmml: bool = True) -> None:
    """Publish a clustering: every row's cluster, the centre table, the model and its PMML export."""
    assignments.write.mode("overwrite").parquet(f"{path}/assignments")
    centres.write.mode("overwrite").parquet(f"{path}/centres")
    model.write().overwrite().save(f"{path}/model")
    if pmml:
        model.write().format("pmml").overwrite().save(f"{path}/pmml")
