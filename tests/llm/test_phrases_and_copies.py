"""Exact duplicates, periodic runs and collocations against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.collocations import collocations
from quarry.llm.exact_duplicates import exact_duplicates
from quarry.llm.periodic_runs import periodic_runs


def test_equal_texts_form_groups(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "a ", "A", "x" * 70 + "1", "x" * 70 + "2", "é", "long " * 5000, "hot"]
    rows = [(k * 7 - 50, rng.choice(texts + ["hot"] * 10), "clash") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(7)
    groups = defaultdict(list)
    for k, text, _ in rows:
        groups[text or ""].append(k)
    for largest, choose in ((False, min), (True, max)):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, largest).collect()}
        assert got == {k: (choose(ids), len(ids), k == choose(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids}


def test_group_over_several_ranges(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.range(0, 3000, 1, 6).selectExpr("id AS doc_id", "IF(id % 10 = 0, string(id), 'same') AS text")
        got = exact_duplicates(docs).groupBy("group_size", "kept").count().collect()
        assert {tuple(r) for r in got} == {(2700, True, 1), (2700, False, 2699), (1, True, 300)}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_a_look_at_every_period(spark):
    rng = random.Random(7)
    texts: list[str | None] = [None, "", " \n ", "a", "a " * 5, "a " * 6, "a b\t" * 900, "a a b " * 40 + "a a c " * 40]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([2, 3, 8])]) for _ in range(rng.randint(0, 80))]
        at, q = rng.randint(0, len(words)), rng.randint(1, 9)
        texts.append(" ".join(words[:at] + (words[at : at + q] * 14)[: rng.randint(0, 80)] + words[at:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words)
        again = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].n_words == len(words)
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def _phrases(rows: list[tuple[str | None, str | None]], top: int, least: int, longest: int = 5) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for i in range(len(words)):
                counts[lang or "und"].update(tuple(words[i:j]) for j in range(i + 1, min(len(words), i + longest) + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = {p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= c}
        best = []
        for p, a in often.items():
            if p not in within:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, k, p.decode(), -a, l, r, n, -score) for k, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)}
    return out


@pytest.mark.parametrize("top, least", [(5, 3), (40, 3), (100000, 2), (7, 60)])
def test_best_phrases_match_all_phrases(spark, top, least):
    rng = random.Random(top)
    vocabulary = ["the", "of", "Ähre", "É", "to-day", "日本"] + [f"w{k}" for k in range(400)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(25)]
    say = lambda: "".join(rng.choice(fixed if rng.random() < 0.2 else rng.choices(vocabulary, weights)) + rng.choice([" "] * 12 + [", ", "\n", "\t", "? "]) for _ in range(rng.randint(0, 120)))
    rows = [(rng.choice(["en", "en", "fr", None]), rng.choice([say(), say().upper(), None if rng.random() < 0.1 else ""])) for _ in range(250)] + [("xx", "a b c")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert {tuple(r) for r in collocations(docs, top, least).collect()} == _phrases(rows, top, least)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert exact_duplicates(docs).count() == periodic_runs(docs).count() == collocations(docs).count() == 0
