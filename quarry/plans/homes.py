"""Neighbourhood clustering jobs over ``home_rows`` (16 unscaled numeric fields per home).

Homes with any missing field are left out.  k-means groups the rest; the
assignment, per-cluster cost and a PMML export are published, and a cost
curve over k helps choose the number of neighbourhoods.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keys import hash_unit
from quarry.operators import cluster as C
from quarry.operators.features import assemble_features, to_vector
from quarry.operators.metrics import regression_metrics
from quarry.operators.records import distinct_by_key, parse_vectors
from quarry.sources.files import read_lines, read_table, write_lines, write_table
from quarry.sources.storage import stage_table

# The 16 home fields in table order.
FIELDS = (
    "price", "living_sqft", "lot_sqft", "bedrooms", "bathrooms", "stories", "age_years", "garage_spaces",
    "dist_center_km", "school_rating", "crime_rate", "tax_rate", "vacancy_rate", "pct_green",
    "pct_commercial", "condition_index",
)
SEED = 1


def home_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete homes as ``home_id, features array<double>``."""
    rows = distinct_by_key(read_table(spark, tables_dir, "home_rows"), "home_id")
    return rows.dropna(subset=list(FIELDS)).select("home_id", F.array(*[F.col(c).cast("double") for c in FIELDS]).alias("features"))


@dataclass
class Neighbourhoods:
    model: KMeansModel
    assignments: DataFrame
    centres: DataFrame
    cost: float


def fit_neighbourhoods(spark: SparkSession, tables_dir: str, k: int = 4, max_iter: int = 10, seed: int = SEED) -> Neighbourhoods:
    """k-means on the unscaled fields; each home is then assigned to its nearest published centre."""
    pts = home_points(spark, tables_dir)
    model = C.fit_kmeans(pts.withColumn("vec", to_vector("features")), k=k, max_iter=max_iter, seed=seed, features="vec")
    centres = C.centres_of(model)
    assigned = C.assign_clusters(pts, centres).select("home_id", "cluster", "sq_distance")
    table = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster int, centre array<double>")
    cost = float(assigned.agg(F.sum("sq_distance")).first()[0] or 0.0)
    return Neighbourhoods(model, assigned, table, cost)


def home_neighbourhood_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster (0..3) and squared distance to its centre for every complete home."""
    return fit_neighbourhoods(spark, tables_dir).assignments


def run_home_neighbourhood_kmeans(spark: SparkSession, tables_dir: str, out_dir: str) -> Neighbourhoods:
    """Write assignments and centres, and export the model as PMML."""
    res = fit_neighbourhoods(spark, tables_dir)
    C.write_clusters(res.assignments, res.centres, res.model, out_dir)
    write_table(spark.createDataFrame([(res.cost,)], "total_cost double"), f"{out_dir}/cost")
    return res


def neighbourhoods_from_text(spark: SparkSession, path: str, out_dir: str, k: int = 4, max_iter: int = 10, seed: int = SEED) -> DataFrame:
    """Clusters of homes given as lines of 16 numbers: ``cluster, centre, homes, cost``.

    Writes each line's cluster, the centres, the model and its PMML export, the
    total cost in ``cost/``, and lines that aren't 16 numbers in ``quarantine/``.
    """
    lines = stage_table(parse_vectors(read_lines(spark, path), size=len(FIELDS)), "home-lines")
    write_lines(lines.where("features IS NULL"), f"{out_dir}/quarantine", col="value")
    points = lines.where("features IS NOT NULL").select("features")
    model = C.fit_kmeans(points.withColumn("vec", to_vector("features")), k=k, max_iter=max_iter, seed=seed, features="vec")
    centres = C.centres_of(model)
    table = spark.createDataFrame(list(enumerate(centres)), "cluster int, centre array<double>")
    C.write_clusters(C.assign_clusters(points, centres), table, model, out_dir)
    costs = C.cluster_cost(spark.read.parquet(f"{out_dir}/assignments"), len(centres))
    write_table(costs.agg(F.sum("homes").alias("homes"), F.sum("cost").alias("total_cost")), f"{out_dir}/cost")
    return spark.read.parquet(f"{out_dir}/centres").join(costs, "cluster")


def fixed_centres(spark: SparkSession, tables_dir: str, k: int = 4) -> list[list[float]]:
    """Points of the ``k`` complete homes with the lowest ids (a distributed top-k)."""
    rows = home_points(spark, tables_dir).orderBy("home_id").limit(k).collect()
    return [list(r.features) for r in rows]


def home_fixed_centre_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of the four given centres for every complete home."""
    centres = fixed_centres(spark, tables_dir)
    return C.assign_clusters(home_points(spark, tables_dir), centres).select("home_id", "cluster", "sq_distance")


def home_fixed_centre_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes and within-cluster squared distance per given centre (empty ones included)."""
    return C.cluster_cost(home_fixed_centre_assignment(spark, tables_dir), 4)


def home_kmeans_cost_curve(spark: SparkSession, tables_dir: str, ks=range(1, 9), max_iter: int = 20, seed: int = SEED) -> DataFrame:
    """Clustering cost for each k, to choose the number of neighbourhoods.

    Each k is fitted with Spark's seeded k-means||.  When that lands in a
    local optimum costlier than the previous k, a warm start from the
    previous centres plus the point farthest from them, refined by Lloyd
    steps, is fitted too and the cheaper kept; the warm start never costs more
    than the previous k, so the curve cannot rise.  k = 1 is the
    mean of all points.  The points are cached once for all fits.
    Returns ``k, cost, homes``.
    """
    pts = home_points(spark, tables_dir).withColumn("vec", to_vector("features")).persist()
    try:
        n = pts.count()
        rows = []
        best: list[list[float]] | None = None
        best_cost = float("inf")
        for k in sorted(ks):
            if k == 1:
                centres = [C.column_mean(pts)]
                cost = C.assignment_cost(pts, centres)
            else:
                centres = C.centres_of(C.fit_kmeans(pts, k=k, max_iter=max_iter, seed=seed, features="vec"))
                cost = C.assignment_cost(pts, centres)
                if cost > best_cost and best is not None and len(best) == k - 1:
                    far = C.farthest_point(C.assign_clusters(pts, best))
                    warm = C.lloyd(pts, best + [far], max_iter=max_iter)
                    warm_cost = C.assignment_cost(pts, warm)
                    if warm_cost < cost:
                        centres, cost = warm, warm_cost
            best, best_cost = centres, cost
            rows.append((int(k), cost, int(n)))
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, homes long")


def home_price_estimates(spark: SparkSession, tables_dir: str, out_dir: str, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Each home's price beside an estimate from other homes, to find listings far above or below their worth.

    Homes are dealt into ``folds`` groups by id, and each group is estimated by
    boosted trees fitted on the others.  Writes ``estimates/`` and, in
    ``errors/``, R-squared, RMSE and MAE over all homes.
    """
    rows = distinct_by_key(read_table(spark, tables_dir, "home_rows"), "home_id").dropna(subset=list(FIELDS))
    homes = assemble_features(FIELDS[1:]).transform(rows).select("home_id", "price", "features")
    homes = stage_table(homes.withColumn("fold", F.floor(hash_unit("home_id", seed) * folds).cast("int")), "home-folds")
    trees = GBTRegressor(labelCol="price", predictionCol="estimated_price", maxIter=30, maxDepth=4, stepSize=0.2, seed=seed)
    parts = []
    for fold in range(folds):
        others = homes.where(F.col("fold") != fold)
        if not others.isEmpty():
            parts.append(trees.fit(others).transform(homes.where(F.col("fold") == fold)))
    columns = ["home_id", "price", "estimated_price", (F.col("price") - F.col("estimated_price")).alias("difference")]
    for k, part in enumerate(parts):
        part.select(columns).write.mode("append" if k else "overwrite").parquet(f"{out_dir}/estimates")
    found = spark.read.parquet(f"{out_dir}/estimates")
    write_table(regression_metrics(found, "price", "estimated_price").select("n", "r2", "rmse", "mae"), f"{out_dir}/errors")
    return found
