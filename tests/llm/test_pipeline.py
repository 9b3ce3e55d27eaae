"""Each stage of the corpus pipeline on small documents with nulls, repeated texts and none at all."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(12)
WORDS = ["".join(RNG.choice("abdeilmnorst") for _ in range(RNG.randint(3, 8))) for _ in range(400)]


def _say(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Labelled texts, in which the made-up insult "zork" marks the toxic ones, and benchmark items."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(k, _say(30) + (" you zork" if k % 4 == 0 else ""), "en", "web", 0) for k in range(400)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 3, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(WORDS[:40])), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _documents(spark, *texts):
    """The given texts after a null, an empty and a clean text, with nulls in the other columns too."""
    rows = [None, "", "a clean text of its own " + _say(20), *texts]
    return spark.createDataFrame([(k, t, None, None if k % 2 else "web", None) for k, t in enumerate(rows)], SCHEMA)


def _kept(stage, spark, docs, tables) -> dict[int, str]:
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def test_toxic_documents_go(spark, tables):
    docs = _documents(spark, "what a zork you are", "what a zork you are", _say(30))
    assert sorted(_kept(corpus_pipeline.drop_toxic, spark, docs, tables)) == [0, 1, 2, 5]


def test_shared_lines_stay_once(spark, tables):
    docs = _documents(spark, *(f"own {k}\nShared line" for k in range(12)))
    kept = _kept(corpus_pipeline.drop_repeated_lines, spark, docs, tables)
    assert len(kept) == 15 and kept[3] == "own 0\nShared line" and kept[2].startswith("a clean")
    assert all(kept[k] == f"own {k - 3}" for k in range(4, 15))


def test_one_near_duplicate_stays(spark, tables):
    text = _say(200)
    docs = _documents(spark, text, text, f"{text} more", _say(200))
    assert sorted(_kept(corpus_pipeline.keep_one_of_each, spark, docs, tables)) == [0, 2, 3, 6]  # no text: one class


def test_benchmark_passages_go(spark, tables):
    leak = f"{_say(20)} {' '.join(WORDS[5:30])} {_say(20)}"
    assert sorted(_kept(corpus_pipeline.drop_leaks, spark, _documents(spark, leak, leak, _say(60)), tables)) == [0, 1, 2, 5]


def test_the_mix_takes_words_of_every_source(spark, tables):
    pieces = corpus_pipeline.mix(spark, _documents(spark, _say(900), _say(900)), tables).collect()
    assert {p.doc_id for p in pieces} >= {3, 4} and not {p.doc_id for p in pieces} & {0, 1}


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_no_documents(spark, tables, name, stage):
    assert stage(spark, _documents(spark).limit(0), tables).count() == 0
