"""Classifier fitting, scoring helpers and model reports.

Estimators are ``pyspark.ml``'s distributed implementations; each fitter sets
every hyper-parameter and seed explicitly so fits are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def logistic(max_iter: int = 10, reg: float = 0.01, features: str = "features", label: str = "label") -> LogisticRegression:
    """Binary logistic regression with an L2 penalty."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=0.0)


def elastic_logistic(max_iter: int = 100, reg: float = 0.01, l1_ratio: float = 0.4, features: str = "features", label: str = "label") -> LogisticRegression:
    """Binary logistic regression with an elastic-net penalty (``l1_ratio`` L1)."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg, elasticNetParam=l1_ratio)


def multinomial(max_iter: int = 100, standardize: bool = True, features: str = "features", label: str = "label") -> LogisticRegression:
    """Softmax regression without intercept or penalty, on standardised features."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        family="multinomial",
        fitIntercept=False,
        regParam=0.0,
        standardization=standardize,
        maxIter=max_iter,
    )


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 12345, features: str = "features", label: str = "label") -> DecisionTreeClassifier:
    """Gini classification tree."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed)


def forest(trees: int = 20, max_depth: int = 3, max_bins: int = 32, seed: int = 12345, subset: str = "sqrt", features: str = "features", label: str = "label") -> RandomForestClassifier:
    """Gini random forest; class probabilities are the mean of the trees'."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=subset,
        seed=seed,
    )


def fit_and_score(stages: Sequence, train: DataFrame, test: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit a chain of stages on ``train`` and score ``test``."""
    model = Pipeline(stages=list(stages)).fit(train)
    return model, model.transform(test)


def class_probability(probability: str = "probability", cls: int = 1) -> Column:
    """Probability of class ``cls`` from a probability vector."""
    return vector_to_array(F.col(probability))[cls]


def vote(prediction_cols: Sequence[str]) -> Column:
    """Majority vote over prediction columns; the lowest class wins a tie."""
    arr = F.array(*[F.col(c) for c in prediction_cols])
    counts = F.transform(arr, lambda x: F.size(F.filter(arr, lambda y: y == x)))
    top = F.array_max(counts)
    winners = F.filter(F.arrays_zip(arr.alias("p"), counts.alias("n")), lambda s: s["n"] == top)
    return F.array_min(F.transform(winners, lambda s: s["p"]))


def voting_predictions(model: RandomForestClassificationModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Score ``df`` with every tree of a forest and take the majority vote.

    Each tree adds its own prediction column in the same pass over the rows;
    no join is needed to bring the votes together.
    """
    scored = df
    cols = []
    for i, tree in enumerate(model.trees):
        col = f"_vote{i}"
        t = tree.copy()
        t.setPredictionCol(col).setRawPredictionCol(f"_raw{i}").setProbabilityCol(f"_prob{i}").setFeaturesCol(model.getFeaturesCol())
        scored = t.transform(scored).drop(f"_raw{i}", f"_prob{i}")
        cols.append(col)
    return scored.withColumn(out, vote(cols)).drop(*cols)


def tree_leaf_report(model: DecisionTreeClassificationModel | RandomForestClassificationModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and label mix per tree and leaf: ``tree, leaf, rows, positives, positive_share``.

    Leaf indexes come from the model's leaf column (one value per tree), so the
    report is a single grouped aggregation over the scored rows.
    """
    m = model.copy()
    m.setLeafCol("_leaf")
    scored = m.transform(df)
    leaf = F.col("_leaf")
    if isinstance(model, RandomForestClassificationModel):
        exploded = scored.select(F.posexplode(vector_to_array(leaf)).alias("tree", "leaf"), F.col(label))
    else:
        exploded = scored.select(F.lit(0).alias("tree"), leaf.alias("leaf"), F.col(label))
    return exploded.groupBy(F.col("tree").cast("int").alias("tree"), F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label) == 1.0).cast("long")).alias("positives"),
        F.avg((F.col(label) == 1.0).cast("double")).alias("positive_share"),
    )
