"""Letter recognition jobs over ``letter_rows`` (16 integer shape features per glyph).

Letters map to classes 0..25 (unknown letters are quarantined); a softmax
regression and a five-tree voting forest are evaluated with per-class and
weighted rates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import metrics as M
from quarry.operators import models as ML
from quarry.operators.features import to_vector
from quarry.operators.records import LETTERS, distinct_by_key, ordinal_label
from quarry.operators.sampling import split_label, train_test_split
from quarry.sources.files import read_table, write_table
from quarry.sources.storage import stage_table

# Shape features in table order.
FEATURES = (
    "x_box", "y_box", "width", "high", "onpix", "x_bar", "y_bar", "x2bar", "y2bar", "xybar",
    "x2ybr", "xy2br", "x_ege", "xegvy", "y_ege", "yegvx",
)


def letter_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(sample_id, label, features)`` rows and the quarantine of unknown letters."""
    rows = distinct_by_key(read_table(spark, tables_dir, "letter_rows"), "sample_id")
    tagged = rows.withColumn("label", ordinal_label("letter"))
    ok = tagged.filter(F.col("label").isNotNull()).select(
        "sample_id", "label", F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    )
    bad = tagged.filter(F.col("label").isNull()).select("sample_id", "letter", F.lit("unknown_letter").alias("reason"))
    return ok, bad


def letter_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted samples: class number of the letter and its 16 features."""
    return letter_split(spark, tables_dir)[0]


def run_letter_labeled_points(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    ok, bad = letter_split(spark, tables_dir)
    write_table(ok, f"{out_dir}/letters")
    write_table(bad, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/letters"), spark.read.parquet(f"{out_dir}/quarantine")


def letter_rates(scored: DataFrame) -> DataFrame:
    """Per-letter rates of a scored table, with the letter name."""
    per = M.class_metrics(scored, "label", "prediction")
    letter = F.element_at(F.array(*[F.lit(x) for x in LETTERS]), F.col("label").cast("int") + 1)
    return per.select(letter.alias("letter"), F.col("label").cast("double"), "actual", "predicted", "true_pos", "precision", "recall", "fpr")


@dataclass
class LetterFit:
    model: LogisticRegressionModel | RandomForestClassificationModel
    scored: DataFrame
    rates: DataFrame
    confusion: DataFrame
    weighted: DataFrame
    accuracy: DataFrame


def _report(model, scored: DataFrame) -> LetterFit:
    scored = stage_table(scored, "letter-predictions")
    rates = letter_rates(scored)
    return LetterFit(model, scored, rates, M.confusion_matrix(scored), M.weighted_rates(rates), M.accuracy(scored))


def fit_letters_logistic(spark: SparkSession, tables_dir: str, seed: int = 11) -> LetterFit:
    """26-class softmax regression, standardised, no intercept or penalty, 70/30 by seed 11."""
    pts = letter_labeled_points(spark, tables_dir).withColumn("features", to_vector("features"))
    train, test = train_test_split(pts, "sample_id", (0.7, 0.3), seed)
    model = ML.multinomial().fit(train)
    scored = model.transform(test).select("sample_id", "label", "prediction")
    return _report(model, scored)


def fit_letters_forest(spark: SparkSession, tables_dir: str, seed: int = 12345) -> LetterFit:
    """Five-tree forest (depth 20, 40 bins, continuous features) whose trees vote."""
    pts = letter_labeled_points(spark, tables_dir).withColumn("features", to_vector("features"))
    train, test = train_test_split(pts, "sample_id", (0.7, 0.3), seed)
    # Deep trees: keep each row's node id between passes instead of re-walking the tree.
    rf = ML.forest(trees=5, max_depth=20, max_bins=40, seed=seed, subset="auto").setCacheNodeIds(True).setMaxMemoryInMB(512)
    model = rf.fit(train)
    scored = ML.voting_predictions(model, test).select("sample_id", "label", "prediction")
    return _report(model, scored)


def write_letter_fit(fit: LetterFit, out_dir: str) -> DataFrame:
    """Save the model and write its rates per letter, weighted rates, accuracy and confusion matrix; returns the rates."""
    fit.model.write().overwrite().save(f"{out_dir}/model")
    for name, report in (("rates", fit.rates), ("weighted_rates", fit.weighted), ("accuracy", fit.accuracy), ("confusion", fit.confusion)):
        write_table(report, f"{out_dir}/{name}")
    return fit.rates.sparkSession.read.parquet(f"{out_dir}/rates")


def confidence_threshold(scored: DataFrame, right: float = 0.99, steps: int = 1000) -> float:
    """The lowest confidence from which on a share of at least ``right`` of the readings is correct.

    Looks at ``steps`` thresholds between 0 and 1, so it needs only that many
    counts.  Above 1, so that every reading is unsure, if none is good enough.
    """
    step = F.floor(F.col("confidence") * steps)
    counts = scored.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    above = Window.orderBy(F.desc("step"))
    enough = counts.select("step", (F.sum("correct").over(above) >= right * F.sum("n").over(above)).alias("enough"))
    lowest = enough.where("enough").agg(F.min("step")).first()[0]
    return (steps + 1 if lowest is None else lowest) / steps


def letter_readings(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = 11) -> DataFrame:
    """Read the letters of held-out and unlabelled samples; unsure readings are marked for a person to check.

    Of the labelled samples 30% are held out, 56% train a forest, and 14% set the
    confidence that a reading needs for 99% to be right.  Missing shape features
    count as the middle of their range.  Writes ``readings/``, those to check
    under ``review/``, the ``threshold/`` and the ``model/``; returns the readings.
    """
    rows = distinct_by_key(read_table(spark, tables_dir, "letter_rows"), "sample_id")
    shape = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(7.5)) for c in FEATURES])
    part = F.when(F.col("label").isNotNull(), split_label("sample_id", (0.56, 0.14, 0.3), seed, ("fit", "threshold", "held out")))
    samples = rows.withColumn("label", ordinal_label("letter")).select("sample_id", "letter", "label", shape.alias("shape"), part.alias("part"))
    samples = stage_table(samples, "letter-samples").withColumn("features", to_vector("shape"))

    # Deep trees: keep each row's node id between passes instead of re-walking the tree.
    forest = ML.forest(trees=60, max_depth=14, seed=seed).setCacheNodeIds(True).setMaxMemoryInMB(512)
    model = forest.fit(samples.where("part = 'fit'"))
    read = model.transform(samples).withColumn("confidence", F.array_max(vector_to_array("probability")))
    threshold = confidence_threshold(read.where("part = 'threshold'"))
    reading = F.element_at(F.array(*[F.lit(x) for x in LETTERS]), F.col("prediction").cast("int") + 1)
    readings = read.where("part IS NULL OR part = 'held out'").select(
        "sample_id", "letter", reading.alias("reading"), "confidence", (F.col("confidence") < threshold).alias("review")
    )
    write_table(readings, f"{out_dir}/readings")
    readings = spark.read.parquet(f"{out_dir}/readings")
    write_table(readings.where("review"), f"{out_dir}/review")
    write_table(spark.createDataFrame([(threshold,)], "threshold double"), f"{out_dir}/threshold")
    model.write().overwrite().save(f"{out_dir}/model")
    return readings


def letter_multinomial_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-letter precision, recall and false-positive rate of the softmax model."""
    return fit_letters_logistic(spark, tables_dir).rates


def letter_voting_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-letter precision, recall and false-positive rate of the voting forest."""
    return fit_letters_forest(spark, tables_dir).rates
