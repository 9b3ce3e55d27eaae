"""Words of a batch of texts as arrays, so that per-word work runs on distinct words only."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``distinct[codes[i]]`` is the i-th word; text ``t`` owns words ``bounds[t]:bounds[t + 1]``."""

    codes: np.ndarray
    distinct: list[str]
    bounds: np.ndarray


def split_words(texts: pa.Array, space: str | None = None) -> Words:
    """Split texts at white space, or at what the pattern ``space`` matches; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.split_pattern_regex(texts, space) if space else pc.utf8_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary.to_pylist()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    if "" in distinct:  # white space at either end of a text leaves an empty piece
        real = codes != distinct.index("")
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(codes, distinct, bounds)


def in_parts(batches: Iterator[pa.RecordBatch], most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a part, in the columns after the first, have about ``most_bytes`` together."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[1:] if pa.types.is_string(c.type))
        part = np.cumsum(sizes) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that every output bit depends on every input bit (splitmix64)."""
    x = (x + _ODD).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(values: list[str]) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    if not values:
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(values, dtype=object), categorize=False)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` lower-cased words, and the text each belongs to.

    A text with fewer words than ``size`` has one shingle of all its words; a
    text without words has none.
    """
    words = split_words(texts)
    hashes = hash_strings([w.lower() for w in words.distinct])[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    counts = np.diff(words.bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.bounds[1:][owner] - np.arange(len(owner))  # words from here to the text's end
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, int(counts.max(initial=0)))):
        out[: len(out) - k] = np.where(left[: len(out) - k] > k, mix(out[: len(out) - k] ^ hashes[k:]), out[: len(out) - k])
    first = np.zeros(len(out), bool)
    first[words.bounds[:-1][counts > 0]] = True
    whole = (left >= size) | first
    return out[whole], owner[whole]
