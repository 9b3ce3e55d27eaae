"""Topic modelling of the message corpus: LDA over hashed TF-IDF buckets.

Each message text is a document; its features are the 100-bucket TF-IDF
vector of its clean tokens.  Terms are therefore bucket numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import topics as TP
from quarry.plans.messages import message_vectors
from quarry.sources.storage import stage_table


@dataclass
class TopicFit:
    model: LDAModel
    corpus: DataFrame
    vocabulary: list[str] | None = None


def fit_message_topics(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    max_iter: int = 10,
    seed: int = 5,
    vocabulary: str = "hashed",
    min_docs: int = 5,
) -> TopicFit:
    """Fit LDA on the message corpus.

    ``vocabulary="hashed"`` uses the 100-bucket TF-IDF features (terms are
    bucket numbers); ``"words"`` counts every clean token that ``min_docs``
    messages hold, so topics read as words.
    """
    if vocabulary == "words":
        from pyspark.ml.feature import CountVectorizer

        from quarry.plans.messages import message_clean_tokens

        tokens = message_clean_tokens(spark, tables_dir)
        cv = CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_docs), vocabSize=2**31 - 1).fit(tokens)
        corpus = cv.transform(stage_table(tokens.select("msg_id", "tokens"), "topic_tokens")).select("msg_id", "features")
        return TopicFit(TP.fit_topics(corpus, k=k, max_iter=max_iter, seed=seed), corpus, list(cv.vocabulary))
    # LDA reads its input once per iteration: stage the corpus so each pass is a scan
    features = stage_table(message_vectors(spark, tables_dir).select("msg_id", "features"), "topic_corpus")
    corpus = features.select("msg_id", array_to_vector("features").alias("features"))
    return TopicFit(TP.fit_topics(corpus, k=k, max_iter=max_iter, seed=seed), corpus)


def message_topics_lda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics, each described by its five heaviest buckets: ``topic, rank, term, weight``."""
    return TP.describe_topics(fit_message_topics(spark, tables_dir).model, 5)


def topic_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full topic-by-bucket weight matrix as ``topic, term, weight, vocab_size`` rows."""
    return TP.topic_term_weights(fit_message_topics(spark, tables_dir).model)


def topic_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood and log perplexity of the corpus under the fitted model.

    The perplexity is the likelihood per unit of term weight, so the topics of
    each message are inferred once for both.
    """
    fit = fit_message_topics(spark, tables_dir)
    ll = float(fit.model.logLikelihood(fit.corpus))
    weight = F.aggregate(vector_to_array("features"), F.lit(0.0), lambda total, x: total + x)
    documents, total = fit.corpus.agg(F.count("*"), F.sum(weight)).first()
    return spark.createDataFrame([(documents, ll, -ll / total)], "documents long, log_likelihood double, log_perplexity double")
