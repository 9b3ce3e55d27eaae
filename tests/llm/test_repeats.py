"""Repeated strings against a look at every string."""

from __future__ import annotations

import random

from quarry.llm.repeats import _frequent_digits, kept_bytes, repeated_bytes


def _kept(texts: dict, length: int) -> dict:
    """Remaining bytes and number of removed runs per document, by keeping all strings seen so far."""
    seen, out = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data) + 1)
        for start in range(len(data) - length + 1):
            string = data[start : start + length]
            if string in seen:
                gone[start : start + length] = b"\1" * length
            seen.add(string)
        runs = sum(gone[i] and not gone[i - 1] for i in range(len(data)))
        out[k] = (bytes(b for b, g in zip(data, gone) if not g), runs)
    return out


def test_removed_bytes_match_all_strings(spark):
    rng = random.Random(10)
    say = lambda n: " ".join("".join(rng.choice("aeinorstüß") for _ in range(rng.randint(1, 8))) for _ in range(n))
    passage, base = say(40), say(200)
    texts: list[str | None] = [None, "", "short", "x" * 700, "ab" * 200, "x" * 120, passage, passage, passage[:-30], base, base, base.replace("n", "m", 6)]
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = say(1)
        texts.append(" ".join(words[rng.randint(0, 60) :]) if rng.random() < 0.5 else say(rng.randint(0, 30)) + passage[rng.randint(0, 90) :] + say(rng.randint(0, 30)))
    rng.shuffle(texts)
    rows = {3 * k - 20: t for k, t in enumerate(texts)}
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in rows.items()], "doc_id long, text string, id int, at int").repartition(5)
    for length in (100, 40):
        got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in kept_bytes(repeated_bytes(docs, length)).collect()}
        assert got == _kept(rows, length)


def test_no_documents(spark):
    assert repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_frequent_starts_are_dealt_over_groups_without_losing_repeats(spark):
    line = "all of these documents share this one line, which is well over a hundred characters long, so it goes from all but the first; "
    rows = {k: f"{k * 7919} " * (k % 3 * 9) + line * (1 + k % 4) + f"{k}" for k in range(1500)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    frequent = _frequent_digits(docs.withColumnRenamed("doc_id", "id"), 100)
    assert 0 < frequent.count() < 1000
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in kept_bytes(repeated_bytes(docs)).collect()}
    assert got == _kept(rows, 100)
