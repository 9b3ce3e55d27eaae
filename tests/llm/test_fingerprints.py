"""Fingerprints of equal, edited and unrelated texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.fingerprints import _sliced, likeness, term_band, with_fingerprints, with_next


def test_next_text_follows_ids_downwards(spark):
    ids = [-5, 0, 3, 4, 9, 100, 101, 5000, 2**40]
    docs = spark.createDataFrame([(i, None if i == 9 else f"t{i}", 0) for i in ids], "doc_id long, text string, slice int")
    text = lambda i: "" if i == 9 else f"t{i}"
    for slice_rows in (1, 3, 100):
        got = {r.doc_id: (r.text, r.next_text) for r in with_next(docs, slice_rows=slice_rows).collect()}
        assert got == {i: (text(i), text(ids[k - 1])) for k, i in enumerate(ids)}
    assert with_next(docs.limit(0)).count() == 0
    assert with_next(docs.where("doc_id = 3")).first().next_text == "t3"


def test_slices_hold_about_as_many_rows_however_uneven_the_ids(spark):
    rows = spark.range(4000).select(F.when(F.col("id") == 0, 2**62).otherwise(F.col("id")).alias("id"))
    sizes = [r["count"] for r in _sliced(rows, 40).groupBy("slice").count().collect()]
    assert len(sizes) >= 30 and max(sizes) <= 200


def test_band_keeps_terms_by_document_frequency(spark):
    texts = [" ".join(["all", *(["half"] * 3 if k % 2 else []), f"own{k}"]) for k in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    band = term_band(docs, low=0.2, high=0.6)
    kept = with_fingerprints(spark.createDataFrame([("half x",), ("HALF, y all",), ("x",), ("half",)], "text string"), band, {"print": "text"})
    a, b, c, d = (r.print for r in kept.collect())
    assert a == b == d != c


def test_likeness_tells_edits_from_other_texts(spark):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(3000)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [say(rng.randint(30, 600)) for _ in range(60)]
    rows = []
    for k, text in enumerate(texts):
        words = text.split()
        shuffled = rng.sample(words, len(words))
        rows.append((text, " ".join(shuffled), " ".join(words[: -len(words) // 5] + say(len(words) // 5).split()), texts[k - 1], None, 1))
    docs = spark.createDataFrame(rows, "text string, same string, edited string, other string, none string, row int")
    names = ["text", "same", "edited", "other", "none"]
    prints = with_fingerprints(docs, term_band(docs, low=0.0, high=1.0), {f"p_{n}": n for n in names})
    near = prints.agg(*(F.avg(likeness(F.col("p_text"), F.col(f"p_{n}"))).alias(n) for n in names)).first()
    assert near.same == near.text == 1.0
    assert near.edited > 0.5 and near.other < 0.15 and near.none == pytest.approx(0, abs=0.02)
    assert "row" in prints.columns and with_fingerprints(docs.limit(0), term_band(docs.limit(0)), {"p": "text"}).count() == 0
