"""Labelled-message jobs over ``sms_lines`` (``class<TAB>text`` lines).

Covers parsing and quarantine, corpus profiling, token statistics, hashed and
TF-IDF features, chi-square bucket ranking and the two spam classifiers.
Messages are one per distinct ``msg_id``; equal lines under different ids are
separate messages.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.strings import java_split, java_trim, render_list
from quarry.operators import metrics as M
from quarry.operators import models as ML
from quarry.operators import text as T
from quarry.operators.features import chi_square_select, rank_by_frequency
from quarry.operators.aggregates import count_by, count_rows, sql_count_by
from quarry.operators.records import distinct_by_key, parse_labeled_lines, sql_filter
from quarry.operators.sampling import train_test_split
from quarry.sources.files import read_table, write_lines, write_table

NUM_BUCKETS = 100
SPLIT_SEED = 42


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages with ``class``, ``text`` and ``has_tab`` parsed from the line."""
    raw = distinct_by_key(read_table(spark, tables_dir, "sms_lines"), "msg_id")
    return parse_labeled_lines(raw, "line")


def _class_norm():
    return F.lower(java_trim(F.col("class")))


def parse_labeled_messages_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted messages and the quarantine (``msg_id, line, reason``)."""
    m = messages(spark, tables_dir).withColumn("class_norm", _class_norm())
    # null-safe: a missing line has no tab, a missing class is not usable
    has_tab = F.coalesce(F.col("has_tab"), F.lit(False))
    usable = F.coalesce(F.col("class_norm").isin("spam", "ham"), F.lit(False))
    reason = F.when(~has_tab, F.lit("no_tab")).when(~usable, F.lit("bad_class"))
    tagged = m.withColumn("reason", reason)
    accepted = tagged.filter(F.col("reason").isNull()).select(
        "msg_id",
        "received_at",
        F.col("class_norm").alias("class"),
        "text",
        F.when(F.col("class_norm") == "spam", 1.0).otherwise(0.0).alias("label"),
    )
    quarantine = tagged.filter(F.col("reason").isNotNull()).select("msg_id", "line", "reason")
    return accepted, quarantine


def parse_labeled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean typed messages whose trimmed, lower-cased class is spam or ham."""
    return parse_labeled_messages_split(spark, tables_dir)[0]


def run_parse_labeled_messages(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows and quarantined lines; reruns replace both tables."""
    accepted, quarantine = parse_labeled_messages_split(spark, tables_dir)
    write_table(accepted, f"{out_dir}/messages")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/messages"), spark.read.parquet(f"{out_dir}/quarantine")


def spam_web_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web hosts that spam names, with the number of spam and ham messages that do, as a block list.

    A host follows ``http://`` or ``https://``, or starts with ``www.``; it is
    listed in lower case without ``www.`` and trailing dots, and needs a dot.
    """
    accepted = parse_labeled_messages(spark, tables_dir).select("msg_id", "label", "received_at", F.translate("text", ascii_uppercase, ascii_lowercase).alias("text"))
    named = F.regexp_extract_all("text", F.lit(r"(?:(?<=http://|https://)|(?<![a-z0-9.-])(?=www\.))[a-z0-9.-]+"), F.lit(0))
    hosts = accepted.select("msg_id", "label", "received_at", F.explode(named).alias("host"))
    hosts = hosts.withColumn("host", F.regexp_replace(F.regexp_replace("host", r"^www\.", ""), r"\.+$", "")).where("host LIKE '%.%'")
    spam = F.col("label") == 1
    found = hosts.dropDuplicates(["msg_id", "host"]).groupBy("host").agg(
        F.count_if(spam).alias("spam_messages"),
        F.count_if(~spam).alias("ham_messages"),
        F.min(F.when(spam, F.col("received_at"))).alias("first_seen"),
        F.max(F.when(spam, F.col("received_at"))).alias("last_seen"),
    )
    return found.where("spam_messages > 0")


def message_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per class exactly as written, with its numeric label."""
    m = messages(spark, tables_dir).filter("has_tab")
    return m.groupBy("class").agg(F.count(F.lit(1)).alias("messages")).select(
        "class", F.when(F.lower("class") == "spam", 1.0).otherwise(0.0).alias("label_double"), "messages"
    )


def message_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages and those whose whole line contains 'spam' or 'ham'."""
    m = distinct_by_key(read_table(spark, tables_dir, "sms_lines"), "msg_id")
    return count_rows(m, with_spam=F.col("line").like("%spam%"), with_ham=F.col("line").like("%ham%"))


def spam_positive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose class is 'spam' in any case (untrimmed)."""
    m = messages(spark, tables_dir).filter(F.col("has_tab") & (F.lower("class") == "spam"))
    return m.select("msg_id", F.col("class").alias("label_string"), F.col("text").alias("feature_string"))


def profile_message_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed message table with numeric labels and rendered space-split tokens."""
    m = messages(spark, tables_dir).filter("has_tab")
    pieces = F.transform(java_split("text", " "), lambda x: java_trim(x))
    return m.select(
        "msg_id",
        F.col("class").alias("label_string"),
        F.col("text").alias("feature_string"),
        F.when(F.lower("class") == "spam", 1.0).otherwise(0.0).alias("label_double"),
        render_list(pieces).alias("feature_tokens"),
    )


@dataclass
class CorpusProfile:
    messages: DataFrame
    rejected: DataFrame
    positives: DataFrame
    label_counts: DataFrame
    label_counts_sql: DataFrame
    keyword_counts: DataFrame


def write_corpus_profile(profile: CorpusProfile, out_dir: str) -> DataFrame:
    """Write the typed messages, the lines set aside and every report; returns the messages."""
    for name, table in vars(profile).items():
        write_table(table, f"{out_dir}/{name}")
    return profile.messages.sparkSession.read.parquet(f"{out_dir}/messages")


def run_profile_message_corpus(spark: SparkSession, tables_dir: str, view: str = "messages_profile") -> CorpusProfile:
    """The profile plus its reports; class counts are also produced through SQL."""
    profile = profile_message_corpus(spark, tables_dir)
    rejected = messages(spark, tables_dir).filter(~F.col("has_tab")).select("msg_id", "line")
    positives = sql_filter(spark, profile, view, "label_double > 0")
    counts = count_by(profile, ["label_double"], "messages")
    counts_sql = sql_count_by(spark, profile, view, "label_double", "messages")
    return CorpusProfile(profile, rejected, positives, counts, counts_sql, message_keyword_counts(spark, tables_dir))


def prepare_spam_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ``(msg_id, label, words)`` training set from classes exactly 'spam' or 'ham'."""
    m = messages(spark, tables_dir).filter(F.col("has_tab") & F.col("class").isin("spam", "ham"))
    return m.select(
        "msg_id", F.when(F.col("class") == "spam", 1.0).otherwise(0.0).alias("label"), java_split("text", " ").alias("words")
    )


@dataclass
class SpamCorpus:
    training: DataFrame
    spam: int
    ham: int
    total: int


def run_prepare_spam_corpus(spark: SparkSession, tables_dir: str, out_dir: str) -> SpamCorpus:
    """Write spam texts, ham texts, all texts (spam first) and the training set."""
    m = messages(spark, tables_dir).filter(F.col("has_tab") & F.col("class").isin("spam", "ham"))
    spam = m.filter(F.col("class") == "spam").select(F.col("text").alias("value"))
    ham = m.filter(F.col("class") == "ham").select(F.col("text").alias("value"))
    write_lines(spam, f"{out_dir}/spam", col="value")
    write_lines(ham, f"{out_dir}/ham", col="value")
    write_lines(spam.unionByName(ham), f"{out_dir}/all", col="value")
    training = prepare_spam_corpus(spark, tables_dir)
    write_table(training, f"{out_dir}/training")
    stored = spark.read.parquet(f"{out_dir}/training")
    counts = stored.agg(
        F.count_if(F.col("label") == 1.0).alias("spam"), F.count_if(F.col("label") == 0.0).alias("ham"), F.count(F.lit(1)).alias("total")
    ).first()
    write_table(spark.createDataFrame([counts]), f"{out_dir}/counts")
    return SpamCorpus(stored, int(counts.spam), int(counts.ham), int(counts.total))


def message_clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of each text, stop words and class words removed."""
    m = messages(spark, tables_dir)
    cleaned = T.clean_tokens(m, "text", "tokens")
    return cleaned.select("msg_id", F.lower(F.col("class")).alias("label_text"), "tokens")


def message_top_terms_by_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """For spam and for ham, the ``k`` most frequent clean tokens."""
    tokens = message_clean_tokens(spark, tables_dir).filter(F.col("label_text").isin("spam", "ham"))
    per_msg = tokens.select("msg_id", "label_text", F.explode("tokens").alias("token")).groupBy("label_text", "msg_id", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    stats = per_msg.groupBy("label_text", "token").agg(F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("label_text").orderBy(F.desc("occurrences"), F.asc("token"))
    ranked = stats.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("label_text").alias("class"), F.col("rank").cast("int"), "token", "occurrences", "messages")


def message_term_doc_freq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency, occurrences and IDF of every clean token."""
    tokens = message_clean_tokens(spark, tables_dir)
    return T.term_doc_freq(tokens, "msg_id", "tokens", tokens.count())


def message_hashed_counts(spark: SparkSession, tables_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Hashed whitespace-token counts per message: ``msg_id, bucket, count``."""
    m = T.whitespace_tokenizer("text", "tokens").transform(messages(spark, tables_dir))
    return T.bucket_counts(m, "msg_id", "tokens", num_features)


def message_tfidf_features(spark: SparkSession, tables_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Sparse TF-IDF rows ``msg_id, bucket, tf, tfidf`` of clean hashed tokens."""
    tokens = message_clean_tokens(spark, tables_dir)
    tf = T.bucket_counts(tokens, "msg_id", "tokens", num_features, count_col="tf")
    return T.tf_idf_rows(tf, tokens.count())


def message_vectors(spark: SparkSession, tables_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Dense TF-IDF vectors: ``msg_id, label_text, features``."""
    tokens = message_clean_tokens(spark, tables_dir)
    tf = T.hashing_tf("tokens", "tf", num_features).transform(tokens)
    weighted = T.idf("tf", "tfidf").fit(tf).transform(tf)
    return weighted.select("msg_id", "label_text", vector_to_array("tfidf").alias("features"))


def message_features(spark: SparkSession, tables_dir: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Labelled dense TF-IDF vectors: ``msg_id, label_text, label, features``.

    ``label`` indexes ``label_text`` by message count, most frequent first.
    A line without a class is its own label text, so there can be many.
    """
    vectors = message_vectors(spark, tables_dir, num_features)
    classes = messages(spark, tables_dir).select(F.lower("class").alias("label_text"))
    ranks = rank_by_frequency(classes, "label_text", "label").withColumnRenamed("label_text", "ranked")
    labelled = vectors.join(ranks, F.col("label_text").eqNullSafe(F.col("ranked")))
    return labelled.select("msg_id", "label_text", F.col("label").cast("double").alias("label"), "features")


def write_message_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled dense TF-IDF feature table."""
    return message_features(spark, tables_dir)


def run_write_message_features(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Save the feature table as Parquet, replacing an earlier run's output."""
    write_table(message_features(spark, tables_dir), f"{out_dir}/message_features", mode="overwrite")
    return spark.read.parquet(f"{out_dir}/message_features")


def message_chi_square_top_buckets(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Buckets most dependent on the class by a chi-square test of their TF-IDF values."""
    from pyspark.ml.functions import array_to_vector

    feats = message_vectors(spark, tables_dir).filter(F.col("label_text").isin("spam", "ham"))
    vec = feats.select(array_to_vector("features").alias("features"), (F.col("label_text") == "spam").cast("double").alias("label"))
    tested = ChiSquareTest.test(vec, "features", "label", flatten=True)
    w = Window.orderBy(F.asc("pValue"), F.desc("statistic"), F.asc("featureIndex"))
    ranked = tested.orderBy(F.asc("pValue"), F.desc("statistic"), F.asc("featureIndex")).limit(top)
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("featureIndex").cast("int").alias("bucket"),
        F.col("statistic"),
        F.col("degreesOfFreedom").cast("long").alias("dof"),
        F.col("pValue").alias("p_value"),
    )


def labelled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose trimmed, lower-cased class is spam (1.0) or ham (0.0)."""
    m = messages(spark, tables_dir).withColumn("class_norm", _class_norm())
    m = m.filter(F.col("class_norm").isin("spam", "ham"))
    return m.withColumn("label", F.when(F.col("class_norm") == "spam", 1.0).otherwise(0.0))


@dataclass
class ClassifierResult:
    model: PipelineModel
    scored: DataFrame
    accuracy: DataFrame


def _score_columns(scored: DataFrame, key: str = "msg_id") -> DataFrame:
    return scored.select(key, "label", ML.class_probability().alias("probability"), F.col("prediction"))


def hashed_classifier_stages(num_features: int = NUM_BUCKETS) -> list:
    """Whitespace tokens -> hashed counts -> L2 logistic regression (10 iterations)."""
    return [
        T.whitespace_tokenizer("text", "tokens"),
        T.hashing_tf("tokens", "features", num_features),
        ML.logistic(max_iter=10, reg=0.01),
    ]


def fit_classify_messages_hashed(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> ClassifierResult:
    train, test = train_test_split(labelled_messages(spark, tables_dir), "msg_id", (0.6, 0.4), seed)
    model, scored = ML.fit_and_score(hashed_classifier_stages(), train, test)
    out = _score_columns(scored)
    return ClassifierResult(model, out, M.accuracy(out))


def classify_messages_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out spam probabilities from a hashed-count logistic regression (60/40)."""
    return fit_classify_messages_hashed(spark, tables_dir).scored


def tfidf_filter_stages(num_features: int = NUM_BUCKETS, select_top: int | None = None) -> list:
    """Clean tokens -> hashed counts -> IDF -> (optional chi-square selection) -> logistic regression."""
    stages = [
        T.word_tokenizer("text", "words"),
        T.stop_words_remover("words", "tokens"),
        T.hashing_tf("tokens", "tf", num_features),
        T.idf("tf", "features"),
    ]
    if select_top:
        stages.append(chi_square_select("features", "label", select_top, "selected"))
        stages.append(ML.logistic(max_iter=10, reg=0.01, features="selected"))
    else:
        stages.append(ML.logistic(max_iter=10, reg=0.01))
    return stages


def fit_spam_filter(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED, select_top: int | None = None) -> ClassifierResult:
    """Fit weighting and model on the 60% training messages; score the rest."""
    train, test = train_test_split(labelled_messages(spark, tables_dir), "msg_id", (0.6, 0.4), seed)
    model, scored = ML.fit_and_score(tfidf_filter_stages(select_top=select_top), train, test)
    out = _score_columns(scored)
    return ClassifierResult(model, out, M.accuracy(out))


def spam_filter_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out spam probabilities from the TF-IDF logistic-regression filter."""
    return fit_spam_filter(spark, tables_dir).scored


def write_classifier(fit: ClassifierResult, out_dir: str) -> DataFrame:
    """Save the model and write held-out scores and accuracy; returns the scores."""
    fit.model.write().overwrite().save(f"{out_dir}/model")
    write_table(fit.scored, f"{out_dir}/scores")
    scores = fit.scored.sparkSession.read.parquet(f"{out_dir}/scores")
    write_table(M.accuracy(scores), f"{out_dir}/accuracy")
    return scores


def run_spam_filter_tfidf(spark: SparkSession, tables_dir: str, model_dir: str) -> ClassifierResult:
    """Fit, save the pipeline model to ``model_dir`` and report accuracy."""
    res = fit_spam_filter(spark, tables_dir)
    res.model.write().overwrite().save(model_dir)
    return res


def message_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text size per class of the accepted messages.

    One row per class (spam, ham): ``class, messages, mean_chars, max_chars,
    mean_tokens, max_tokens`` where tokens are the non-empty pieces between
    whitespace characters.  Sizes the tokenisation and hashing work per class.
    """
    accepted = parse_labeled_messages(spark, tables_dir)
    tokens = F.size(F.array_remove(F.split(F.col("text"), r"[ \t\n\x0B\f\r]+", -1), ""))
    return accepted.groupBy("class").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(F.length("text")).alias("mean_chars"),
        F.max(F.length("text")).alias("max_chars"),
        F.avg(tokens).alias("mean_tokens"),
        F.max(tokens).alias("max_tokens"),
    )
