"""Tumour diagnosis and prognosis jobs over ``tumor_diagnosis`` and ``tumor_prognosis``.

Each record becomes a labelled vector of biopsy measurements (records with a
missing measurement are quarantined), and an elastic-net logistic
regression predicts the label on a keyed 60/40 split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.operators import models as ML
from quarry.operators.features import to_vector
from quarry.operators.records import binary_label, distinct_by_key
from quarry.operators.sampling import train_test_split
from quarry.sources.files import read_table, write_table

SPLIT_SEED = 42
# The ten measured properties; each has a mean, a standard error and a worst value.
PROPERTIES = (
    "radius", "texture", "perimeter", "area", "smoothness", "compactness", "concavity",
    "concave_points", "symmetry", "fractal_dimension",
)
MEASUREMENTS = tuple(f"{p}_{s}" for s in ("mean", "se", "worst") for p in PROPERTIES)
PROGNOSIS_FEATURES = MEASUREMENTS + ("tumor_size", "lymph_node_status")


def labeled_points_split(df: DataFrame, key: str, label, feature_cols) -> tuple[DataFrame, DataFrame]:
    """``(key, label, features array)`` rows, and the keys of rows with a missing feature."""
    complete = F.lit(True)
    for c in feature_cols:
        complete = complete & F.col(c).isNotNull()
    ok = df.filter(complete).select(key, label.alias("label"), F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"))
    bad = df.filter(~complete).select(key, F.lit("missing_feature").alias("reason"))
    return ok, bad


def diagnosis_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = distinct_by_key(read_table(spark, tables_dir, "tumor_diagnosis"), "patient_id")
    return labeled_points_split(rows, "patient_id", binary_label("diagnosis", "B"), MEASUREMENTS)


def prognosis_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = distinct_by_key(read_table(spark, tables_dir, "tumor_prognosis"), "patient_id")
    return labeled_points_split(rows, "patient_id", binary_label("outcome", "N"), PROGNOSIS_FEATURES)


def diagnosis_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benign (exactly 'B') as 1.0, with the 30 measurements in table order."""
    return diagnosis_split(spark, tables_dir)[0]


def prognosis_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-recurrence ('N') as 1.0; 30 measurements, tumour size and node count (no follow-up time)."""
    return prognosis_split(spark, tables_dir)[0]


def run_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str, which: str = "diagnosis") -> tuple[DataFrame, DataFrame]:
    """Write labelled points and quarantined records for ``diagnosis`` or ``prognosis``."""
    ok, bad = (diagnosis_split if which == "diagnosis" else prognosis_split)(spark, tables_dir)
    write_table(ok, f"{out_dir}/{which}_points")
    write_table(bad, f"{out_dir}/{which}_quarantine")
    return spark.read.parquet(f"{out_dir}/{which}_points"), spark.read.parquet(f"{out_dir}/{which}_quarantine")


@dataclass
class ElasticFit:
    model: PipelineModel
    scored: DataFrame
    accuracy: DataFrame


def fit_elastic(points: DataFrame, seed: int = SPLIT_SEED) -> ElasticFit:
    """Keyed 60/40 split, elastic-net logistic regression (100 iterations, 0.01, 40% L1)."""
    train, test = train_test_split(points.withColumn("features", to_vector("features")), "patient_id", (0.6, 0.4), seed)
    model, scored = ML.fit_and_score([ML.elastic_logistic()], train, test)
    out = scored.select("patient_id", "label", ML.class_probability().alias("probability"), "prediction")
    return ElasticFit(model, out, M.accuracy(out))


def diagnosis_elastic_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out benign probabilities for the diagnosis records."""
    return fit_elastic(diagnosis_labeled_points(spark, tables_dir)).scored


def prognosis_elastic_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out non-recurrence probabilities for the prognosis records."""
    return fit_elastic(prognosis_labeled_points(spark, tables_dir)).scored


def run_elastic_logistic(spark: SparkSession, tables_dir: str, out_dir: str, which: str = "diagnosis") -> ElasticFit:
    """Fit, save the model and write held-out scores and accuracy."""
    points = (diagnosis_labeled_points if which == "diagnosis" else prognosis_labeled_points)(spark, tables_dir)
    res = fit_elastic(points)
    res.model.write().overwrite().save(f"{out_dir}/{which}_model")
    write_table(res.scored, f"{out_dir}/{which}_scores")
    write_table(res.accuracy, f"{out_dir}/{which}_accuracy")
    return res


def prognosis_recurrence_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of patients free of recurrence after each month, by affected lymph nodes (Kaplan-Meier estimate).

    Patients without recurrence count until their follow-up ended.  One row for
    each group and time at which someone recurred or left.
    """
    patients = distinct_by_key(read_table(spark, tables_dir, "tumor_prognosis"), "patient_id")
    nodes = F.when(F.col("lymph_node_status").isNull(), "unknown").when(F.col("lymph_node_status") == 0, "none").otherwise("some")
    recurred = (~F.col("outcome").eqNullSafe("N")).cast("long")
    times = patients.groupBy(nodes.alias("nodes"), "time_months").agg(F.count("*").alias("patients"), F.sum(recurred).alias("recurrences"))
    # Windows run over times, not patients, so they are small however many patients there are.
    later = Window.partitionBy("nodes").orderBy(F.desc("time_months"))
    earlier = Window.partitionBy("nodes").orderBy("time_months")
    left = times.withColumn("at_risk", F.sum("patients").over(later))
    left = left.withColumn("stays", 1 - F.col("recurrences") / F.col("at_risk"))
    none_left = F.min("stays").over(earlier) == 0
    free = F.exp(F.sum(F.when(F.col("stays") > 0, F.log("stays"))).over(earlier))
    free = F.when(none_left, 0.0).when(F.sum("recurrences").over(earlier) == 0, 1.0).otherwise(free)
    return left.select("nodes", "time_months", "at_risk", "recurrences", free.alias("recurrence_free"))
