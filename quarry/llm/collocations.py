"""Phrases whose words belong together, the best of each language, by branch-and-bound growth.

A phrase scores by how much more often it occurs than its two parts would by
chance, at the cut where that is least.  Cut after its first word or before its
last one, it can't score more than ``1000 * n / f`` for the count f of that word.
So the frontier opens with phrases that begin and end in rarer words, where the
highest scores can be, and is widened only for languages in which a phrase
outside could still reach the last place.

Phrases grow by a word at a time.  Texts are held as parts of some megabytes of
word numbers, which count their own phrases before anything is shuffled and get
back only those of their phrases that are frequent in the whole language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import in_parts, split_words
from quarry.sources.storage import stage_table

#: The first frontier takes words with at most one in so many occurrences of the language.
FIRST_SHARE = 1000


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each part and language: its words by number, from 1, with 0 where phrases end, and how often each occurs."""
    for batch in in_parts(batches):
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            pieces = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.large_string())), r"[.,;:!?\n-\r]+", " \n ")
            codes, distinct, bounds = split_words(pieces, r"[ \t]+")
            counts = np.bincount(codes, minlength=len(distinct))
            numbers = codes.astype(np.int32) + 1
            if "\n" in distinct:
                stop = distinct.index("\n")
                counts[stop] = 0
                numbers[codes == stop] = 0
            numbers = np.insert(numbers, bounds[1:], 0)
            columns = [[lang.as_py()], [numbers.tobytes()], [int(counts.sum())], pa.array([distinct], pa.list_(pa.string())), pa.array([counts])]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["lang", "numbers", "total", "words", "counts"])


def _phrases_of(words: np.ndarray, known: pa.StructArray, grown: pa.StructArray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of ``length`` words in one part: ids of what they are without the last and the first word, and their counts.

    A phrase counts if its first or last word is in the frontier.  Where an end
    isn't, the other phrase isn't known: minus the id of the end word stands in.
    """
    field = lambda rows, name: rows.field(name).to_numpy(zero_copy_only=False)
    word_ids = np.zeros(int(words.max(initial=0)) + 1, np.int64)
    inside = np.zeros(len(word_ids), bool)
    word_ids[field(known, "number")] = field(known, "id")
    inside[field(known, "number")] = field(known, "inside")
    words = np.where(word_ids[words] > 0, words, 0)
    phrase, phrase_ids = words, word_ids
    for size in range(2, length + 1):
        first, last = words[: len(words) - size + 1], words[size - 1 :]
        left = np.where(inside[first], phrase[:-1], -first)
        right = np.where(inside[last], phrase[1:], -last)
        at = np.flatnonzero((left != 0) & (right != 0) & ((left > 0) | (right > 0)))
        codes, pairs = pd.factorize((left[at].astype(np.int64) << 32) | right[at].astype(np.uint32))
        if size == length:
            left, right = pairs >> 32, pairs.astype(np.int32)
            named = lambda x: np.where(x > 0, phrase_ids[np.maximum(x, 0)], -word_ids[np.maximum(-x, 0)])
            return named(left), named(right), np.bincount(codes, minlength=len(pairs))
        of_size = field(grown, "size") == size
        phrase_ids = np.zeros(len(pairs) + 1, np.int64)
        phrase_ids[field(grown, "number")[of_size] + 1] = field(grown, "id")[of_size]
        phrase = np.zeros(len(left), np.int64)
        phrase[at] = np.where(phrase_ids[codes + 1] > 0, codes + 1, 0)
    raise ValueError("a phrase has two words at least")


def _count_phrases(parts: DataFrame, length: int) -> DataFrame:
    """Phrases of every part with their counts in it; ``number`` is their place among the part's phrases."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, numbers, known, grown in zip(*batch.columns):
                found = _phrases_of(np.frombuffer(numbers.as_buffer(), np.int32), known.values, grown.values, length)
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), *(pa.array([x]) for x in found)], names=["part", "left", "right", "n"])

    rows = parts.select("part", "numbers", "known", "grown").mapInArrow(scan, "part long, left array<long>, right array<long>, n array<long>")
    return rows.select("part", F.posexplode(F.arrays_zip("left", "right", "n")).alias("number", "x")).select("part", "number", "x.*")


def _frequent(rows: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """Rows of what occurs ``min_count`` times in all parts together, with ``f``, that count, and an ``id`` above 0."""
    group = Window.partitionBy(*key)
    rows = rows.withColumn("row", F.monotonically_increasing_id() + 1)
    return rows.withColumns({"f": F.sum("n").over(group), "id": F.min("row").over(group)}).where(F.col("f") >= min_count).drop("row", "n")


def _describe(phrases: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases with their words, and the counts of their beginnings and of what is left after each."""
    ends = shorter.unionByName(words.withColumn("id", -F.col("id")))
    side = lambda name: ends.select(F.struct("lang", "words", "f", "starts", "rests").alias(f"{name}_"), F.col("id").alias(name))
    found = phrases.groupBy("id").agg(*(F.first(c).alias(c) for c in ("left", "right", "f"))).join(side("left"), "left").join(side("right"), "right")
    last = F.when(F.col("left") > 0, F.slice("right_.words", -1, 1)).otherwise(F.col("right_.words"))
    return found.select(
        "id", "left", "right", "f", F.col("left_.lang").alias("lang"), F.concat("left_.words", last).alias("words"),
        F.concat("left_.starts", F.array("left_.f")).alias("starts"), F.concat(F.array("right_.f"), "right_.rests").alias("rests"),
    )


def _score(f: Column, n: Column, start: Column, rest: Column) -> Column:
    """``floor(1000 * f * n / (start * rest))`` without rounding or overflow."""
    whole = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", whole(f * 1000) * whole(n), whole(start) * whole(rest))


def _survivors(parts: DataFrame, words: DataFrame, langs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Scored phrases that begin and end in words of the frontier and aren't always part of one longer phrase."""
    words = words.join(langs, "lang").withColumn("inside", F.col("f") <= F.col("most"))
    known = words.groupBy("part").agg(F.collect_list(F.struct("number", "id", "inside")).alias("known"))
    parts = stage_table(parts.select("part", "numbers").join(known, "part"), "phrase-parts")
    none = F.array().cast("array<long>")
    single = words.groupBy("id").agg(F.first("lang").alias("lang"), F.array(F.first("word")).alias("words"), F.first("f").alias("f"))
    single = stage_table(single.select("id", "lang", "words", "f", none.alias("starts"), none.alias("rests")), "phrase-words")

    grown, shorter, levels = None, single, []
    for size in range(2, longest + 1):
        if grown is None:
            ready = parts.withColumn("grown", F.array().cast("array<struct<size: int, number: int, id: long>>"))
        else:
            ready = parts.join(grown.groupBy("part").agg(F.collect_list(F.struct("size", "number", "id")).alias("grown")), "part")
        frequent = stage_table(_frequent(_count_phrases(ready, size), ["left", "right"], min_count), f"phrases-{size}")
        rows = frequent.select("part", F.lit(size).alias("size"), "number", "id")
        grown = rows if grown is None else grown.unionByName(rows)
        shorter = stage_table(_describe(frequent, shorter.select(single.columns), single), f"phrases-{size}-described")
        levels.append(shorter)

    kept = []
    for level, longer in zip(levels, [*levels[1:], None]):
        found = level.where("left > 0 AND right > 0")
        if longer is not None:
            within = longer.select(F.explode(F.array("left", "right")).alias("id"), "f").distinct()
            found = found.join(within, ["id", "f"], "left_anti")
        kept.append(found)
    found = kept[0]
    for more in kept[1:]:
        found = found.unionByName(more)
    cuts = F.transform("starts", lambda start, k: F.struct(_score(F.col("f"), F.col("n"), start, F.get("rests", k)).alias("score"), k.alias("cut"), start.alias("l"), F.get("rests", k).alias("r")))
    found = found.join(langs, "lang").withColumn("least", F.array_min(cuts))
    return found.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "least.l", "least.r", "n", "least.score", "most")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, longest: int = 5, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Phrases have two to ``longest`` words within a piece of text between
    punctuation marks or line breaks, and ``a`` occurrences, ``min_count`` at
    least.  Of ``n`` words of the language, ``l`` and ``r`` count the two parts at
    the cut with the lowest score ``floor(1000 * a * n / (l * r))``, the first such
    cut.  A phrase that occurs only within one longer phrase is left out.  Rows
    come by score, then ``a``, then phrase.  ASCII case doesn't matter.  A null
    language is ``und``; null and empty texts have no words; repeated rows count
    each time.  Languages without such phrases give no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = texts.mapInArrow(_number_words, "lang string, numbers binary, total long, words array<string>, counts array<long>")
    parts = stage_table(parts.withColumn("part", F.monotonically_increasing_id()), "phrase-texts")
    langs = stage_table(parts.groupBy("lang").agg(F.sum("total").alias("n")).withColumn("most", F.expr(f"n div {FIRST_SHARE}")), "phrase-langs")
    single = parts.select("part", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "x"))
    single = single.select("part", "lang", (F.col("number") + 1).alias("number"), F.col("x.words").alias("word"), F.col("x.counts").alias("n")).where("n > 0")
    words = stage_table(_frequent(single, ["lang", "word"], min_count), "phrase-vocabulary")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    results = []
    while not langs.isEmpty():
        found = _survivors(parts.join(langs.select("lang"), "lang"), words, langs, min_count, longest)
        found = stage_table(found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top), "phrases-best")
        last = found.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))
        # Phrases outside the frontier score this at most.
        outside = F.expr("(1000 * n) div (most + 1)")
        state = stage_table(langs.join(last, "lang", "left").withColumn("settled", (F.col("most") >= F.col("n")) | F.coalesce(F.col("last") > outside, F.lit(False))), "phrase-langs")
        results.append(found.join(state.where("settled").select("lang"), "lang"))
        langs = state.where("NOT settled").select("lang", "n", F.coalesce(F.expr("(1000 * n) div last"), "n").alias("most"))
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if not results:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(columns)
