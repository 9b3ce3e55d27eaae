"""Find every byte that lies in a long string which also starts earlier in the corpus.

Suffixes are grouped by passes that go no deeper than ``length`` bytes, and each
pass drops what is already unique.  Only suffixes at synchronising
positions take part in the first pass: of each string of ``length`` bytes, the
position whose next few bytes hash lowest.  Equal strings agree on it, so all
repeats meet there, with one suffix in about forty.  The next pass compares all
that surrounds such a position.  Where surroundings differ, a further pass
compares what the strings of each quarter around it have in common; the last
one, at full depth, is only needed where that repeats.  Its equal groups are the
repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.sources.storage import stage_table

#: Bytes that the first pass compares.
DIGIT = 20
#: A digit is frequent if more than one position in so many has it; its rows are dealt over ``SLICES`` groups.
FREQUENT = 1000
SLICES = 64
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = mix(np.arange(256, dtype=np.uint64))


class Hashes:
    """64-bit hashes of any ranges of a string, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(data), base, np.uint64))])
        self.back = powers(_INVERSE)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers(_BASE)[:-1])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(hashes: Hashes, size: int, length: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes, its synchronising position; in ascending order."""
    starts = np.arange(size - DIGIT + 1)
    digits = (hashes(starts, starts + DIGIT) >> np.uint64(32)).astype(np.uint32)
    out = np.empty(size - length + 1, np.int64)
    for low in range(0, len(out), 1 << 16):
        part = np.lib.stride_tricks.sliding_window_view(digits[low : low + (1 << 16) + length - DIGIT], length - DIGIT + 1)
        out[low : low + len(part)] = part.argmin(axis=1) + np.arange(low, low + len(part))
    return out


def _around(at: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that all strings with this synchronising position cover together."""
    return np.maximum(at - (length - DIGIT), 0), np.minimum(at + length, size)


def _quarters(hashes: Hashes, at: np.ndarray, size: int, length: int) -> np.ndarray:
    """Four 16-bit hashes in one number: of the bytes that all strings starting in each quarter before ``at`` share."""
    step, out = _quarter(length), np.zeros(len(at), np.uint64)
    for k in range(4):
        start = at - k * step
        found = hashes(np.maximum(start, 0), np.clip(start + length - step + 1, 0, size))
        out |= (found >> np.uint64(48)) << np.uint64(16 * k)
    return out


def _quarter(length: int) -> int:
    """Starts in a quarter: strings begin up to ``length - DIGIT`` bytes before their synchronising position."""
    return (length - DIGIT) // 4 + 1


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def _first_pass(docs: DataFrame, length: int) -> DataFrame:
    """Synchronising positions: ``id``, ``at``, the hash of their first bytes, of all around them and of their quarters."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text in zip(batch.column(0), batch.column(1)):
                data = _bytes(text)
                if len(data) < length:
                    continue
                hashes = Hashes(data)
                at = np.unique(anchors(hashes, len(data), length))
                start, end = _around(at, len(data), length)
                around = mix(hashes(start, end) ^ (at - start).astype(np.uint64))
                columns = [pa.repeat(id_, len(at)), pa.array(at.astype(np.int32)), pa.array(hashes(at, at + DIGIT).view(np.int64)), pa.array(around.view(np.int64)), pa.array(_quarters(hashes, at, len(data), length).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "digit", "around", "quarters"])

    return docs.mapInArrow(scan, "id long, at int, digit long, around long, quarters long")


def _frequent_digits(docs: DataFrame, length: int) -> DataFrame:
    """Digits of over 1 in ``FREQUENT`` positions, so fewer than ``FREQUENT``, by one document in 64.

    Only how rows are dealt depends on them, not what is found.
    """
    some = docs.where(F.pmod(F.xxhash64("id"), F.lit(64)) == 0)
    counts = stage_table(_first_pass(some, length).groupBy("digit").count(), "digit-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") > max(1, total / FREQUENT)).select("digit", F.lit(True).alias("frequent"))


def _last_pass(docs: DataFrame, length: int) -> DataFrame:
    """Hashes of the strings in the quarters that ``open`` lists, as 4 * position + quarter: ``id``, ``start``, ``string``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, open_ in zip(*batch.columns):
                data = _bytes(text)
                hashes = Hashes(data)
                at = anchors(hashes, len(data), length)
                quarter = (at - np.arange(len(at))) // _quarter(length)
                start = np.flatnonzero(np.isin(4 * at + quarter, open_.values.to_numpy()))
                columns = [pa.repeat(id_, len(start)), pa.array(start.astype(np.int32)), pa.array(hashes(start, start + length).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "string"])

    return docs.mapInArrow(scan, "id long, start int, string long")


def repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``text``, ``n_bytes``, and ``spans``, the maximal runs of bytes to remove.

    A byte goes if a string of ``length`` bytes that covers it also starts
    earlier: in a document with a lower id, or earlier in the same one.  Spans
    are (start, end) in UTF-8 bytes, ends exclusive, and may cut a character.
    Null and empty texts have none.  Ids are whole numbers and unique.  Strings
    are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    # A frequent digit is dealt over many groups.  They don't meet, so what is first in its group is left to the last pass.
    part_of = F.when(F.col("frequent"), F.pmod(F.xxhash64("id", "at"), F.lit(SLICES)))
    seen = _first_pass(docs, length).join(F.broadcast(_frequent_digits(docs, length)), "digit", "left").withColumn("slice", part_of)
    group = Window.partitionBy("digit", "slice")
    seen = seen.withColumns({"n": F.count("*").over(group), "before": F.lag("around").over(group.orderBy("around", "id", "at"))})
    later = F.coalesce(F.col("before") == F.col("around"), F.lit(False))
    parts = F.array(*(F.shiftrightunsigned("quarters", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)))
    seen = seen.where("n > 1 OR frequent").withColumn("later", later)
    one = F.when(F.col("later"), F.array(F.lit(0).cast("long")))
    seen = seen.select("id", "at", "digit", "slice", "frequent", "later", F.posexplode(one.otherwise(parts)).alias("quarter", "part"))
    same = Window.partitionBy("digit", "slice", "later", "quarter", "part")
    seen = seen.withColumn("n", F.count("*").over(same)).where("later OR frequent OR n > 1")
    open_ = F.when(~F.col("later"), F.col("at").cast("long") * 4 + F.col("quarter"))
    places = seen.groupBy("id").agg(F.collect_list(F.when(F.col("later"), F.col("at"))).alias("whole"), F.collect_list(open_).alias("open"))
    places = stage_table(places, "repeat-places")

    strings = _last_pass(docs.join(places.where(F.size("open") > 0).select("id", "open"), "id"), length)
    again = strings.withColumn("nth", F.row_number().over(Window.partitionBy("string").orderBy("id", "start"))).where("nth > 1")
    starts = again.groupBy("id").agg(F.collect_list("start").alias("starts"))
    found = docs.join(places.select("id", "whole"), "id", "left").join(starts, "id", "left")
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans = [], []
            for text, whole, start in zip(*batch.columns[1:]):
                size = len(_bytes(text))
                numbers = lambda x: x.values.to_numpy().astype(np.int64) if x.is_valid else np.zeros(0, np.int64)
                around, begins = _around(numbers(whole), size, length), numbers(start)
                low, high = np.append(around[0], begins), np.append(around[1], begins + length)
                depth = np.cumsum(np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], depth, [False]])))
                sizes.append(size)
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(spans, span_type)], names=["id", "text", "n_bytes", "spans"])

    merged = found.select("id", "text", "whole", "starts").mapInArrow(merge, "id long, text string, n_bytes long, spans array<struct<start: long, end: long>>")
    return merged.withColumnRenamed("id", id_col)


def kept_bytes(rows: DataFrame) -> DataFrame:
    """Replace ``text`` of :func:`repeated_bytes` by ``kept``, the bytes outside its spans."""
    data, ends = F.col("text").cast("binary"), F.transform("spans", lambda s: s["end"])
    begins = F.transform("spans", lambda s: s["start"])
    pairs = F.arrays_zip(F.concat(F.array(F.lit(0).cast("long")), ends).alias("a"), F.concat(begins, F.array(F.col("n_bytes"))).alias("b"))
    piece = lambda p: F.hex(F.substring(data, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")))
    return rows.withColumn("kept", F.unhex(F.array_join(F.transform(pairs, piece), ""))).drop("text")
