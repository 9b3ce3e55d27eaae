"""Topic models (invariants) and whole-file reading (round trip)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import topics
from quarry.sources.files import read_lines, read_whole_files, write_lines


def test_topics_describe_and_matrix(spark, sf001):
    fit = topics.fit_message_topics(spark, sf001)
    desc = topics.TP.describe_topics(fit.model, 5)
    assert desc.count() == 50
    assert desc.select("topic").distinct().count() == 10
    w = topics.TP.topic_term_weights(fit.model)
    sums = w.groupBy("topic").agg(F.sum("weight").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0, abs=1e-6) for r in sums)
    assert w.select("vocab_size").distinct().first()[0] == 100
    # described weights are the heaviest of the full matrix
    top = {(r.topic, r.term): r.weight for r in desc.collect()}
    full = {(r.topic, r.term): r.weight for r in w.collect()}
    for (t, term), wt in top.items():
        assert full[(t, term)] == pytest.approx(wt)


def test_topics_over_words(spark, sf0001):
    fit = topics.fit_message_topics(spark, sf0001, k=4, vocabulary="words", min_docs=3)
    desc = topics.TP.describe_topics_with_words(fit.model, fit.vocabulary, 5).collect()
    assert len(desc) == 20
    assert all(r.word == fit.vocabulary[r.term] for r in desc)


def test_topic_fit_metrics(spark, sf0001):
    m = topics.topic_fit_metrics(spark, sf0001).first()
    assert m.log_likelihood < 0 and m.log_perplexity > 0 and m.documents > 0


def test_topic_fit_metrics_infer_topics_once(spark, sf0001, monkeypatch):
    fit = topics.fit_message_topics(spark, sf0001)
    want = fit.model.logPerplexity(fit.corpus)
    monkeypatch.setattr(topics, "fit_message_topics", lambda *_: fit)
    monkeypatch.setattr(type(fit.model), "logPerplexity", None)
    assert abs(topics.topic_fit_metrics(spark, sf0001).first().log_perplexity - want) < 1e-9


def test_whole_files_round_trip(spark, out_dir):
    # made-up text lines for the round trip
    df = spark.createDataFrame([("alpha beta",), ("gamma",), ("δέλτα",)], "value string").coalesce(1)
    write_lines(df, f"{out_dir}/t", col="value")
    whole = read_whole_files(spark, f"{out_dir}/t/part-*").collect()
    assert len(whole) == 1
    assert sorted(whole[0].content.splitlines()) == sorted(["alpha beta", "gamma", "δέλτα"])
    assert sorted(r.line for r in read_lines(spark, f"{out_dir}/t", "line").collect()) == sorted(["alpha beta", "gamma", "δέλτα"])
