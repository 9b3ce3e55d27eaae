"""Find benchmark passages in documents, exact or edited.

A passage of ``w`` characters with at most ``e`` edits shares at least
``w + 1 - q * (e + 1)`` character q-grams with the original, all on diagonals
that lie within ``e`` of each other.  So shared q-grams are counted in
overlapping bands of diagonals; only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix

#: Length of a gram in characters, and the share of a window's characters that may be edited.
Q, EDITS = 8, 0.08
#: Passages are compared in windows of this many characters; shorter ones as a whole.
WINDOW = 80
#: Below this length one edit can change every gram, so shorter items are found unedited only.
SHORTEST_EDITED = 2 * Q
#: Places of shared grams that are looked at together, to bound memory.
MATCHES = 2_000_000
_FILTER_BITS = 24
#: Stands for no character.
_NONE = 0xFFFFFFFF


class Index(NamedTuple):
    """Items laid end to end with room between them, their grams in order of hash, and a bitmap that rules most other grams out.

    Items shorter than a gram are in ``short``, a search automaton.
    """

    codes: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray
    grams: np.ndarray
    place: np.ndarray
    maybe: np.ndarray
    short: ahocorasick.Automaton


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash for each run of Q characters."""
    n = len(codes) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = codes.astype(np.uint64)
    step = 1
    while step < Q:  # doubles the covered length
        out = out[:-step] * np.uint64(0x9E3779B97F4A7C15 - 2 * step) + out[step:]
        step *= 2
    return out ^ (out >> np.uint64(29))


def plain(text: str) -> str:
    """Lower case, one space for any white space: what edits of layout leave alone."""
    return " ".join(text.lower().split())


def _most(length: np.ndarray) -> np.ndarray:
    """Edits allowed in a window."""
    return np.where(length < SHORTEST_EDITED, 0, np.floor(EDITS * length)).astype(np.int64)


def _least(length: np.ndarray) -> np.ndarray:
    """Grams that a window shares with any passage it matches."""
    return length + 1 - Q * (_most(length) + 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, end to end."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def build_index(passages: list[tuple[int, str]]) -> Index:
    """Index (item, text) passages; blank ones are left out."""
    texts = [(item, plain(text)) for item, text in passages]
    known = [(item, _codes(text)) for item, text in texts if len(text) >= Q]
    short = ahocorasick.Automaton()
    for item, text in texts:
        if 0 < len(text) < Q:
            short.add_word(text, (len(text), [*short.get(text, (0, []))[1], item]))
    short.make_automaton()
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    lengths = np.array([len(codes) for _, codes in known], dtype=np.int64)
    first = np.cumsum(lengths + WINDOW) - lengths - WINDOW
    grams = join([_grams(codes) for _, codes in known], np.uint64)
    order = np.argsort(grams, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[grams & np.uint64((1 << _FILTER_BITS) - 1)] = True
    codes = join([np.pad(codes, (0, WINDOW), constant_values=_NONE) for _, codes in known], np.uint32)
    return Index(codes, np.array([item for item, _ in known], dtype=np.int64), first, lengths, grams[order], _ranges(first, lengths - Q + 1)[order], maybe, short)


def _match(windows: np.ndarray, regions: np.ndarray, most: int) -> np.ndarray:
    """For each column, whether at most ``most`` edits turn the window into a part of the region.

    ``cost[s]`` is the price of having reached ``s`` characters past the window's
    own place in the region, less ``s``; the window may start at any ``s``.
    """
    reach = len(regions) - len(windows) + 1
    steps = np.arange(reach, dtype=np.int32)[:, None]
    cost = np.repeat(-steps, windows.shape[1], axis=1)
    for i, chars in enumerate(windows):
        changed = cost + (regions[i : i + reach] != chars)
        np.minimum(changed[:-1], cost[1:] + 2, out=changed[:-1])  # characters that only the window has
        cost = np.minimum.accumulate(changed, axis=0)  # characters that only the text has
        if i % 8 == 7 and (cost + steps).min() > most:
            break
    return (cost + steps).min(axis=0) <= most


def occurs(window: str, text: str, most: int) -> bool:
    """True if at most ``most`` edits turn ``window`` into a part of ``text``."""
    room = (most, most + max(len(window) - len(text), 0))  # for characters missing at either end
    return bool(_match(_codes(window)[:, None], np.pad(_codes(text), room, constant_values=_NONE)[:, None], most)[0])


def _shorten_runs(codes: np.ndarray) -> np.ndarray:
    """Cut long stretches that repeat one to four characters; strings of two windows' length all stay, and none are added."""
    for period in range(1, 5):
        same = codes[period:] == codes[:-period]
        start, end = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]))).reshape(-1, 2).T
        spare = (end - start - 4 * WINDOW) // period * period
        if (spare > 0).any():
            codes = np.delete(codes, _ranges(start[spare > 0], spare[spare > 0]))
    return codes


def _short_items(text: str, index: Index) -> set[int]:
    """Items shorter than a gram that stand in the text as whole words."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    hits = index.short.iter(text) if len(index.short) else ()
    return {item for last, (size, items) in hits if not inside(last + 1) and not inside(last + 1 - size) for item in items}


def find_passages(text: str, index: Index) -> list[int]:
    """Items of which a window, wherever it starts, occurs in the text with few enough edits."""
    text = plain(text)
    found = _short_items(text, index)
    codes = _shorten_runs(_codes(text))
    grams = _grams(codes)
    if not len(index.grams) or not len(grams):
        return sorted(found)
    at = np.flatnonzero(index.maybe[grams & np.uint64((1 << _FILTER_BITS) - 1)])
    low, high = np.searchsorted(index.grams, grams[at], "left"), np.searchsorted(index.grams, grams[at], "right")
    at, low, high = (x[high > low] for x in (at, low, high))
    places, begin = index.place, 0
    while begin < len(at):
        # Parts of the text overlap by more than a match can span, and items already found are left out of later ones.
        total = np.cumsum(high[begin:] - low[begin:])
        end = begin + max(np.searchsorted(total, MATCHES), np.searchsorted(at[begin:], at[begin] + 4 * WINDOW))
        part = slice(begin, end)
        new = _search(codes, index, at[part], places[_ranges(low[part], high[part] - low[part])], high[part] - low[part])
        if end >= len(at):
            return sorted(found | new)
        if new:
            found |= new
            still = ~np.isin(index.item[np.searchsorted(index.first, places, "right") - 1], list(new))
            kept = np.concatenate([[0], np.cumsum(still)])
            places, low, high = places[still], kept[low], kept[high]
        begin = int(np.searchsorted(at, at[end] - 2 * WINDOW))
    return sorted(found)


def _search(codes: np.ndarray, index: Index, at: np.ndarray, place: np.ndarray, times: np.ndarray) -> set[int]:
    """Items with a window in the text, given where it has grams of the index, their places there and how many each has."""
    size = len(index.codes)
    if not len(place):
        return set()
    # A match's diagonals lie within the edit budget, so one of the overlapping bands holds them all.
    width = int(EDITS * WINDOW) + 1
    band = (np.repeat(at, times) - place + size) // width
    shared = np.unique(np.concatenate([band, np.maximum(band - 1, 0)]) * size + np.tile(place, 2))

    # Windows with enough shared grams: from each gram on, those that reach the last one needed.
    place = shared % size
    owner = np.searchsorted(index.first, place, "right") - 1
    window = np.minimum(index.length[owner], WINDOW)
    last = np.arange(len(shared)) + _least(window) - 1
    until = shared[np.minimum(last, len(shared) - 1)]
    enough = np.flatnonzero((last < len(shared)) & (until - shared <= window - Q))
    if not len(enough):
        return set()
    shared_at, place, owner, window = shared[enough], place[enough], owner[enough], window[enough]
    begin = shared_at - place + index.first[owner]
    low = np.maximum(until[enough] - window + Q, begin)
    high = np.minimum(shared_at, begin + index.length[owner] - window) + 1
    low[1:] = np.maximum(low[1:], high[:-1])
    starts, owner = _ranges(low, high - low), np.repeat(owner, high - low)
    grams_in = np.searchsorted(shared, starts + np.repeat(window, high - low) - Q, "right") - np.searchsorted(shared, starts, "left")

    order = np.lexsort([-grams_in, owner])  # the likeliest windows of an item first
    starts, owner = starts[order], owner[order]
    row = np.pad(codes, 2 * WINDOW, constant_values=_NONE)
    found: set[int] = set()
    items, heads = np.unique(owner, return_index=True)
    for k, head, tail in zip(items.tolist(), heads.tolist(), [*heads[1:].tolist(), len(owner)]):
        length = min(int(index.length[k]), WINDOW)
        most, count = int(_most(np.int64(length))), 1
        while head < tail and int(index.item[k]) not in found:
            some = starts[head : min(head + count, tail)]
            place = some % size
            region = some // size * width + place - size - most + 2 * WINDOW
            windows = index.codes[place + np.arange(length)[:, None]]
            if _match(windows, row[region + np.arange(length + 2 * (width + most))[:, None]], most).any():
                found.add(int(index.item[k]))
            head, count = head + count, 256
    return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Rows (document id, item id) for every benchmark item of which a document holds a passage.

    A passage is a window of 80 characters, or the whole item if it is shorter,
    with at most 8 % of its characters edited; case and white space don't
    matter.  Items of under 16 characters are found unedited only, and those of
    under 8 as whole words.  The benchmark is indexed in parts of about ``part_chars``
    characters, one pass over the documents each, so no task holds more than
    that.  Null and empty texts hold nothing, and blank items are never found;
    other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL AND text IS NOT NULL")
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(passages: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(passages)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = build_index(sent.value)
            for batch in batches:
                found = [find_passages(text.as_py() or "", index) for text in batch.column(1)]
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
                yield pa.RecordBatch.from_arrays([ids, pa.array([i for x in found for i in x], pa.int64())], names=["id", "item"])

        return rows.mapInArrow(scan, f"id {kind}, item long")

    out = search([])
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        found = search([tuple(r) for r in mine.collect()])
        out = found if part == 0 else out.union(found)
    out = out.distinct() if parts > 1 else out
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_col))
