"""Periodic runs of words: stretches that repeat a block of words at least four times in a row.

A run of period q covers four neighbouring multiples of q, which hold the same
word.  Such places are candidates.  How far a candidate reaches is read from a
grammar that recompression builds: it alternately replaces blocks of one symbol
and pairs of symbols, so equal stretches get equal symbols, and two places are
compared by climbing and descending the grammar instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import in_parts, mix, split_words

#: Least repetitions and words of a run.
REPEATS, LEAST_WORDS = 4, 6

#: A text of at most this many symbols isn't compressed further.
TOP_SYMBOLS = 8

#: Candidates that are extended at a time.
CANDIDATES = 1 << 20


class Level(NamedTuple):
    """Symbols of all texts, 0 between texts; ``first[parent[i]]`` is the first symbol that the next level joins with symbol i."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _join(symbols: np.ndarray, head: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """Replace each group that starts at a ``head`` by one symbol."""
    first = np.flatnonzero(head)
    size = np.diff(np.append(first, len(symbols)))
    rest = size if blocks else np.where(size == 2, symbols[np.minimum(first + 1, len(symbols) - 1)], 0)
    names = pd.factorize((symbols[first] << 32) | rest)[0] + 1
    names[symbols[first] == 0] = 0
    return Level(symbols, np.cumsum(head) - 1, np.append(first, len(symbols)), blocks), names


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of texts given as numbers from 1, with a 0 before, between and after them."""
    levels: list[Level] = []
    while np.diff(np.flatnonzero(symbols == 0)).max(initial=0) > TOP_SYMBOLS + 1:
        head = np.ones(len(symbols), bool)
        head[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] == 0)
        level, symbols = _join(symbols, head, True)
        levels.append(level)
        # Which symbols open a pair and which close one is drawn anew each time.
        opens = mix(symbols.astype(np.uint64) + (np.uint64(len(levels)) << np.uint64(40))) >> np.uint64(63) == 1
        head = np.ones(len(symbols), bool)
        head[1:] = ~(opens[:-1] & ~opens[1:] & (symbols[:-1] > 0) & (symbols[1:] > 0))
        level, symbols = _join(symbols, head, False)
        levels.append(level)
    none = np.zeros(0, np.int64)
    return [*levels, Level(symbols, none, none, False)]


def _skip_equal(level: Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move both places past what is left of their blocks, or past one symbol, where these are equal."""
    same = level.symbols[a] == level.symbols[b]
    step = np.minimum(level.first[level.parent[a] + 1] - a, level.first[level.parent[b] + 1] - b) if level.blocks else 1
    return a + same * step, b + same * step


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of places a < b in one text, how many symbols from there on are equal."""
    start, a, b = a, a.copy(), b.copy()
    reached = np.zeros(len(a), int)
    live = np.arange(len(a))
    inside = lambda level, x: level.first[level.parent[x]] != x
    for height, level in enumerate(levels[:-1]):
        x, y = a[live], b[live]
        within = inside(level, x) | inside(level, y)
        x[within], y[within] = _skip_equal(level, x[within], y[within])
        a[live], b[live] = x, y
        aligned = ~(inside(level, x) | inside(level, y))  # the others have come to a difference
        live = live[aligned]
        a[live], b[live] = level.parent[x[aligned]], level.parent[y[aligned]]
        reached[live] = height + 1
    while len(live):
        live = live[levels[-1].symbols[a[live]] == levels[-1].symbols[b[live]]]
        a[live] += 1
        b[live] += 1
    for height in range(len(levels) - 2, -1, -1):
        live = np.flatnonzero(reached > height)
        level = levels[height]
        a[live], b[live] = _skip_equal(level, level.first[a[live]], level.first[b[live]])
    return a - start


def _candidates(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where four neighbouring multiples of the period hold the same word of the same text."""
    places, periods, held = [], [], 0
    for period in range(1, longest // REPEATS + 1):
        grid = words[::period]
        at = np.flatnonzero((grid[:-3] == grid[1:-2]) & (grid[1:-2] == grid[2:-1]) & (grid[2:-1] == grid[3:]) & (grid[:-3] > 0)) * period
        at = at[text[at] == text[at + 3 * period]]
        places.append(at)
        periods.append(np.full(len(at), period))
        held += len(at)
        if held > CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs as rows of (place, length, period), by place and period.

    ``words`` holds the texts as numbers from 1, with a 0 before, between and
    after them; ``sizes`` are their numbers of words.
    """
    text = np.cumsum(words == 0)
    longest = int(sizes.max(initial=0))
    holds = np.zeros(len(sizes) + 2, bool)
    for at, _ in _candidates(words, text, longest):
        holds[text[at]] = True
    found = [np.zeros((0, 3), np.int64)]
    if holds.any():  # only texts with candidates need a grammar
        holds[-1] = True
        places = np.flatnonzero(holds[text])
        words, text = words[places], text[places]
        forward, backward = recompress(words), recompress(words[::-1])
        for at, period in _candidates(words, text, longest):
            end = at + period + common_extension(forward, at, at + period)
            start = at - common_extension(backward, len(words) - at - period, len(words) - at)
            long = end - start >= np.maximum(LEAST_WORDS, REPEATS * period)
            found.append(np.unique(np.column_stack([places[start], end - start, period])[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch that also has a shorter period was found with both.
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        codes, distinct, bounds = split_words(batch.column(1), r"[ \t-\r]+")
        sizes = np.diff(bounds)
        offset = np.arange(1, len(sizes) + 1)  # separators before the words of each text
        words = np.zeros(len(codes) + len(sizes) + 1, np.int64)
        at = np.arange(len(codes)) + np.repeat(offset, sizes)
        words[at] = codes + 1
        runs = find_runs(words, sizes)

        again = np.zeros(len(words) + 1, np.int64)  # how many runs repeat a word
        np.add.at(again, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(again, runs[:, 0] + runs[:, 1], 1)
        kept = np.cumsum(again)[at] == 0
        spans = np.concatenate([[0], np.cumsum(kept)])[bounds]
        text = pc.binary_join(pa.ListArray.from_arrays(spans.astype(np.int32), pa.array(distinct, pa.large_string()).take(pa.array(codes[kept]))), pa.scalar(" ", pa.large_string()))

        starts = bounds[:-1] + offset
        of = np.searchsorted(starts, runs[:, 0], "right") - 1
        found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - starts[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
        ends = np.searchsorted(of, np.arange(len(sizes) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, found), text.cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of words with smallest period q (words q apart are equal)
    of at least ``4 * q`` words, and six, that can't be made longer.  ``runs``
    lists start, length and period in words, by start and period; runs may
    overlap.  ``collapsed`` joins the words that no run repeats with single
    spaces.  Words are split at ASCII white space.  A null or empty text has no
    words.  Every row gives one row, whatever its id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(_scan, schema).withColumnRenamed("id", id_col)
