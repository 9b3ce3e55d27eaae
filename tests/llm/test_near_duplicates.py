"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import near_duplicates as near
from quarry.llm.near_duplicates import _linked_in_blocks, components, multisets, near_duplicates, overlap, signatures


def _bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def _similar(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total() if a or b else 1.0


def _edited(text: str, rng: random.Random, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def _classes(texts: list[str | None]) -> list[int]:
    bags, root = [_bag(t) for t in texts], list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            if root[i] != root[j] and _similar(bags[i], bags[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_classes_match_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three", "again " * 500, "again " * 450, "again " * 100]
    for _ in range(12):
        base = " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randint(30, 400)))
        texts += [base, base.upper(), *(_edited(base, rng, rng.randint(1, 6)) for _ in range(9))]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, id int, same string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(_classes(texts)))


def test_large_groups_match_all_pairs(spark):
    rng = random.Random(8)
    bases = [" ".join(f"w{rng.randrange(400)}" for _ in range(150)) for _ in range(3)]
    # Few copies are similar enough to any one other, and some to none.
    texts = [_edited(bases[k % 3], rng, rng.randint(0, 7)) for k in range(240)]
    want = _classes(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert max(Counter(want).values()) > 32 and len(set(want)) > 5
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(want))


def test_blocks_find_every_link_between_classes(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_CHARS", 40_000)
    monkeypatch.setattr(near, "BLOCK", 20)
    rng = random.Random(8)
    bases = [" ".join(f"w{rng.randrange(400)}" for _ in range(150)) for _ in range(3)]
    texts = [_edited(bases[k % 3], rng, rng.randint(0, 4)) for k in range(150)]
    roots = [0 if k < 100 else k // 10 for k in range(150)]  # one class fills whole blocks, others share one
    bags = [_bag(t) for t in texts]
    want = {(i, j) for j in range(150) for i in range(j) if roots[i] != roots[j] and _similar(bags[i], bags[j]) >= 0.8}
    members = spark.createDataFrame([(0, 5, k, r, 0) for k, r in enumerate(roots)], "band int, hash long, id long, root long, largest long")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = [tuple(r) for r in _linked_in_blocks(members, docs, 5, 0.8).collect()]
    assert len(want) > 500 and len(found) == len(want) and set(found) == want


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("times", [1, 7])
def test_signatures_estimate_weighted_similarity(times):
    a = " ".join(f"a{k} b c d e" for k in range(40)) + " x" * 60 * times
    b = " ".join(f"a{k} b c d e" for k in range(10, 50)) + " x" * 40 * times
    keys, owner, counts = multisets(pa.array([a, b]), 5)
    times_ = signatures(keys, owner, counts, 2, 4096)
    assert np.isfinite(times_).all()
    assert (times_[0] == times_[1]).mean() == pytest.approx(_similar(_bag(a), _bag(b)), abs=0.035)
    assert overlap(pa.array([a]), pa.array([b]), 5)[0] == pytest.approx(_similar(_bag(a), _bag(b)))


def test_components_of_paths_stars_and_rings(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    links = [*path, *((7, k) for k in range(200, 240)), (1, 2), (2, 3), (3, 1), (240, 241)]
    random.Random(6).shuffle(links)
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {k: 100 for k in range(100, 161)} | {k: 7 for k in (7, *range(200, 240))} | {1: 1, 2: 1, 3: 1, 240: 240, 241: 240}
    assert got == want
