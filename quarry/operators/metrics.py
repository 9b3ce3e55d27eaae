"""Evaluation reports as DataFrames over any scored table.

Every metric is one aggregation (map-side partial sums), so a scored table of
any size is reduced without collecting rows.  Ratios with a zero denominator
are 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, correct, accuracy, accuracy_pct and test_error."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    acc = _ratio(F.col("correct"), F.col("rows"))
    return agg.select("rows", "correct", acc.alias("accuracy"), (acc * 100.0).alias("accuracy_pct"), (1.0 - acc).alias("test_error"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) class pair."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class: actual, predicted, true_pos, precision, recall and fpr.

    Built from the confusion matrix, which has at most classes^2 rows, so the
    per-class join and the total are over a tiny table.
    """
    cm = confusion_matrix(df, label, prediction)
    actual = cm.groupBy(F.col("label").alias("cls")).agg(F.sum("rows").alias("actual"))
    predicted = cm.groupBy(F.col("prediction").alias("cls")).agg(F.sum("rows").alias("predicted"))
    tp = cm.filter(F.col("label") == F.col("prediction")).select(F.col("label").alias("cls"), F.col("rows").alias("true_pos"))
    per = actual.join(predicted, "cls", "full").join(tp, "cls", "left").na.fill(0, ["actual", "predicted", "true_pos"])
    total = F.sum("actual").over(Window.partitionBy())
    return per.select(
        F.col("cls").alias("label"),
        F.col("actual").cast("long"),
        F.col("predicted").cast("long"),
        F.col("true_pos").cast("long"),
        _ratio(F.col("true_pos"), F.col("predicted")).alias("precision"),
        _ratio(F.col("true_pos"), F.col("actual")).alias("recall"),
        _ratio(F.col("predicted") - F.col("true_pos"), total - F.col("actual")).alias("fpr"),
    )


def weighted_rates(per_class: DataFrame) -> DataFrame:
    """TPR and FPR weighted by each class's share of actual rows."""
    n = F.sum("actual")
    return per_class.agg(
        _ratio(F.sum(F.col("recall") * F.col("actual")), n).alias("weighted_tpr"),
        _ratio(F.sum(F.col("fpr") * F.col("actual")), n).alias("weighted_fpr"),
    )


def roc_auc_exact(df: DataFrame, label: str = "label", score: str = "score") -> float:
    """Exact area under the ROC curve, equal scores counting one half.

    Spark's binary evaluator with binning off groups rows by distinct score and
    sorts the groups with a distributed range sort.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def roc_auc_report(spark: SparkSession, df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: positives, negatives and exact AUC."""
    counts = df.agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("p"), F.sum((F.col(label) != 1.0).cast("long")).alias("n")
    ).first()
    auc = roc_auc_exact(df, label, score)
    return spark.createDataFrame([(int(counts.p or 0), int(counts.n or 0), auc)], "positives long, negatives long, auc double")


def roc_auc_binned(df: DataFrame, label: str = "label", score: str = "score", bins: int = 1000, relative_error: float = 1e-4) -> DataFrame:
    """Approximate AUC from at most ``bins`` score thresholds.

    Thresholds are approximate quantiles of the score; rows are counted per
    bin in one grouped aggregation, and the trapezoid rule (ties within a bin
    as one half) runs over at most ``bins`` rows.  Returns ``positives,
    negatives, auc_estimate``.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / bins for i in range(1, bins)]
    cuts = df.approxQuantile(score, probs, relative_error)
    splits = [-float("inf")] + sorted(set(cuts)) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="_bin", handleInvalid="skip").transform(
        df.select(F.col(score).cast("double").alias(score), F.col(label))
    )
    per_bin = binned.groupBy("_bin").agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("pos"), F.sum((F.col(label) != 1.0).cast("long")).alias("neg")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    return cum.agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))), F.sum("pos") * F.sum("neg")).alias("auc_estimate"),
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae, r2 and explained_variance, in one pass.

    Sums of powers give the centred terms: sum((l - m)^2) = sum(l^2) - n m^2
    and sum((p - m)^2) = sum(p^2) - 2 m sum(p) + n m^2.
    """
    l, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(l).alias("sl"),
        F.sum(l * l).alias("sll"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
        F.sum((p - l) * (p - l)).alias("se"),
        F.sum(F.abs(p - l)).alias("ae"),
    )
    # try_divide: an empty table or a constant label gives null, not a failure
    n = F.col("n").cast("double")
    m = F.try_divide(F.col("sl"), n)
    mse = F.try_divide(F.col("se"), n)
    ss_tot = F.col("sll") - n * m * m
    return s.select(
        F.col("n").cast("long"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.try_divide(F.col("ae"), n).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.col("se"), ss_tot)).alias("r2"),
        F.try_divide(F.col("spp") - 2.0 * m * F.col("sp") + n * m * m, n).alias("explained_variance"),
    )
