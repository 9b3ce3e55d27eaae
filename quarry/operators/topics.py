"""Topic models: LDA fitting and topic descriptions as long tables."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_topics(df: DataFrame, k: int = 10, max_iter: int = 10, seed: int = 5, features: str = "features") -> LDAModel:
    """LDA with the online variational optimiser."""
    return LDA(k=k, maxIter=max_iter, seed=seed, featuresCol=features, optimizer="online").fit(df)


def describe_topics(model: LDAModel, terms: int = 5) -> DataFrame:
    """The ``terms`` heaviest terms of each topic: ``topic, rank, term, weight``."""
    desc = model.describeTopics(terms)
    return desc.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"),
    ).select("topic", (F.col("pos") + 1).cast("int").alias("rank"), F.col("tw.termIndices").cast("int").alias("term"), F.col("tw.termWeights").alias("weight"))


def topic_term_weights(model: LDAModel) -> DataFrame:
    """Every term's weight in every topic: ``topic, term, weight, vocab_size``.

    This is the topic-term matrix with each topic normalised to sum to 1.
    """
    v = model.vocabSize()
    desc = model.describeTopics(v)
    return desc.select(
        F.col("topic").cast("int").alias("topic"), F.explode(F.arrays_zip("termIndices", "termWeights")).alias("tw")
    ).select("topic", F.col("tw.termIndices").cast("int").alias("term"), F.col("tw.termWeights").alias("weight"), F.lit(v).alias("vocab_size"))


def describe_topics_with_words(model: LDAModel, vocabulary: list[str], terms: int = 5) -> DataFrame:
    """Like :func:`describe_topics`, with each term index replaced by its word.

    ``vocabulary`` is a fitted ``CountVectorizerModel.vocabulary``; its size is
    the vectoriser's ``vocabSize`` parameter, so it is inlined as a literal.
    """
    words = F.array(*[F.lit(w) for w in vocabulary])
    return describe_topics(model, terms).withColumn("word", F.element_at(words, F.col("term") + 1))
