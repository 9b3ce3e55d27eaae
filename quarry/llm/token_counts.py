"""Exact token counts of whole texts, with bounded work per call of the tokenizer.

A text of ordinary length is counted from its distinct words.  A huge text is
encoded in overlapping chunks: the token offsets of two neighbours are aligned
inside their overlap and spliced at a boundary that both agree on, so no token
is split or counted twice.  Where no such boundary exists the overlap is
widened, in the end to the rest of the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.words import split_words

#: Tokens on both sides of a splice that the two encodings must share.
AGREE = 4
#: White space as tokenizers know it (Unicode's property): the separators U+001C to U+001F are tokens, not space.
SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Tokenizer.from_str(definition)


def _offsets(tokenizer: Tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """Rows of (start, end, id) for the tokens of ``text[start:end]``, in positions of the text."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2) + start
    return np.column_stack([spans, np.array(found.ids, dtype=np.int64)])


def _splice(left: np.ndarray, right: np.ndarray, text: str, agree: int) -> tuple[int, int] | None:
    """Token counts to the left of a boundary that both encodings prove, or None.

    The boundary lies in white space, which no token crosses, and ``agree``
    tokens before and after it are the same in both encodings.
    """
    at = {(a, b, i): k for k, (a, b, i) in enumerate(right.tolist())}
    same = [(k, at[t]) for k, t in enumerate(map(tuple, left.tolist())) if t in at]
    for first in range(len(same) - 2 * agree, -1, -1):
        run = same[first : first + 2 * agree]
        if run[-1][0] - run[0][0] == run[-1][1] - run[0][1] == 2 * agree - 1:
            k, j = run[agree]
            if text[left[k - 1][1] : left[k][0]].isspace():
                return k, j
    return None


def count_long(tokenizer: Tokenizer, text: str, chunk: int, overlap: int, agree: int = AGREE) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time."""
    end = min(len(text), chunk)
    left = _offsets(tokenizer, text, 0, end)
    total, skipped = 0, 0  # tokens settled; tokens at the left of the current chunk that its neighbour owns
    while end < len(text):
        width = overlap
        while True:
            start = max(0, end - width)
            stop = min(len(text), start + max(chunk, 2 * width))
            right = _offsets(tokenizer, text, start, stop)
            cut = _splice(left[skipped:], right, text, agree)
            if cut is not None:
                total += cut[0]
                left, skipped, end = right, cut[1], stop
                break
            if start == 0 and stop == len(text):
                return len(right)
            width *= 2
    return total + len(left) - skipped


def _word_sums(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Tokens per text from the tokens of each distinct word."""
    words = split_words(texts, SPACE)
    each = np.array([len(x) for x in tokenizer.encode_batch_fast(words.distinct, add_special_tokens=False)], dtype=np.int64)
    sums = np.concatenate([[0], np.cumsum(each[words.codes])]) if len(words.codes) else np.zeros(1, np.int64)
    return sums[words.bounds[1:]] - sums[words.bounds[:-1]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    long_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer_path`` is a ``tokenizers`` JSON file whose pre-tokenizer
    separates words at white space; it is read here and sent to the tasks (its
    size is that of the vocabulary).  No special tokens are added.  A null or
    empty text has no bytes and no tokens; repeated rows are counted each by
    itself; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            huge = pc.greater(pc.utf8_length(texts), long_chars)
            counts = _word_sums(tokenizer, pc.if_else(huge, "", texts))
            for row in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                counts[row] = count_long(tokenizer, texts[int(row)].as_py(), long_chars, overlap_chars)
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts)], names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
