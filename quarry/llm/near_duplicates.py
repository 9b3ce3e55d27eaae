"""Near-duplicate classes of documents by weighted Jaccard similarity of word shingles.

Signatures follow BagMinHash: every shingle owns Poisson processes over its
possible multiplicities, and each signature component keeps the earliest point
that falls to it.  Two components are equal with a chance of exactly the
weighted Jaccard similarity.  Documents that share a band of components are
compared by the full overlap of their shingle multisets.

Equal documents are merged first.  Within a band's bucket each document is
compared with one leader.  Where that leaves a bucket in several classes, members
outside the largest one are compared with some of its members, and those still
apart then with everyone in their buckets.  Sketches rule out most pairs before
any text is read.  So a large group of copies costs a few comparisons for each
member, yet no link between two classes is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import in_parts, mix, shingles
from quarry.sources.storage import stage_table

#: Components of a band, and bands.  At a similarity of 0.8 this misses one pair in 16,000.
BAND_ROWS, BANDS = 6, 32

#: Buckets of more members than this are compared in blocks.
FEW = 32

#: Most texts and characters of a block.
BLOCK, BLOCK_CHARS = 256, 512_000

#: Text that a task works on at a time.
PART_BYTES = 2 << 20


def multisets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text number and multiplicity, ordered by text."""
    found, owner = shingles(texts, words)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return found[at], owner[at], np.diff(np.append(at, len(found)))


def signatures(keys: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest arrival times, ``texts`` x ``size``.

    Multiplicities are cut at powers of two.  The process of an interval is as
    fast as the interval is long; halving it again and again, by the bits of one
    hash, finds the multiplicity at which a point lies, and the point counts if
    the shingle occurs more often than that.
    """
    levels = np.ceil(np.log2(counts)).astype(int) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    start = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    length = np.maximum(start, 1)
    seed = mix(np.repeat(keys, levels) ^ mix(level.astype(np.uint64)))
    reach, owner = np.repeat(counts, levels) - start, np.repeat(owner, levels)
    time = np.zeros(len(seed))
    best = np.full((texts, size), np.inf)
    worst = np.full(texts, np.inf)
    while len(seed):
        seed = mix(seed)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / length
        place = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        counted = (place >> np.uint64(32)).astype(np.int64) % length < reach
        slot = owner * size + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(best.reshape(-1), slot[counted], time[counted])
        active = np.unique(owner)
        worst[active] = best[active].max(axis=1)
        on = time < worst[owner]  # later points of the others can't be the earliest anywhere
        seed, time, owner, reach, length = seed[on], time[on], owner[on], reach[on], length[on]
    return best


def overlap(left: pa.Array, right: pa.Array, words: int) -> np.ndarray:
    """Weighted Jaccard similarity of two columns of texts, row by row; 1 if neither has words."""
    (a, row_a, n_a), (b, row_b, n_b) = multisets(left, words), multisets(right, words)
    keys = np.concatenate([mix(a ^ mix(row_a.astype(np.uint64))), mix(b ^ mix(row_b.astype(np.uint64)))])
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    i, j = order[same], order[same + 1] - len(a)
    common = np.bincount(row_a[i], np.minimum(n_a[i], n_b[j]), len(left))
    total = np.bincount(row_a, n_a, len(left)) + np.bincount(row_b, n_b, len(left))
    return np.where(total > 0, common / np.maximum(total - common, 1), 1.0)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``same``, equal for equal multisets; ``n`` shingles; a hash for each band; a bit of each component."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, PART_BYTES):
            keys, owner, counts = multisets(batch.column(1), words)
            rows = batch.num_rows
            # Times are compared at single precision, as processors may differ in the last bits of a logarithm.
            times = signatures(keys, owner, counts, rows, BAND_ROWS * BANDS).astype(np.float32).view(np.uint32).astype(np.uint64)
            bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], rows, axis=0)
            for k in range(BAND_ROWS):
                bands = mix(bands ^ times[:, k::BAND_ROWS])
            bits = np.packbits((mix(times) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            marks = []
            for salt in (1, 2):  # wrapping sums over all shingles, in any order
                sums = np.zeros(rows, np.uint64)
                np.add.at(sums, owner, mix(keys ^ mix(counts.astype(np.uint64) + np.uint64(salt << 40))))
                marks.append(sums)
            n = np.bincount(owner, counts, rows).astype(np.int64)
            same = pa.array([f"{a:016x}{b:016x}" for a, b in zip(*(x.tolist() for x in marks))], pa.string())
            lists = [
                pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))
                for x in (bands.view(np.int64), bits)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), same, pa.array(n), *lists], names=["id", "same", "n", "bands", "bits"])

    return docs.mapInArrow(profile, f"id {docs.schema['id'].dataType.simpleString()}, same string, n long, bands array<long>, bits array<long>")


def _may_be_similar(x: str, y: str, similarity: float) -> Column:
    """False only for pairs that can't be so similar, by size or by far too many differing components.

    A component's bit differs for half of the components that do.  The bound
    lies five standard deviations above the number expected at ``similarity``.
    """
    n, p = BAND_ROWS * BANDS, (1 - similarity) / 2
    differ = sum(F.bit_count(F.col(f"{x}.bits")[k].bitwiseXOR(F.col(f"{y}.bits")[k])) for k in range(n // 64))
    sizes = F.least(f"{x}.n", f"{y}.n") >= similarity * F.greatest(f"{x}.n", f"{y}.n")
    return sizes & (differ <= n * p + 5 * math.sqrt(n * p * (1 - p)))


def _linked(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least so similar."""
    text = lambda side: docs.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, PART_BYTES):
            near = overlap(batch.column(2), batch.column(3), words) >= similarity
            yield batch.select([0, 1]).filter(pa.array(near))

    kind = docs.schema["id"].dataType.simpleString()
    return both.mapInArrow(verify, f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """Rows (id, root) for every linked id: the least id that links lead to.

    Alternates two steps until nothing changes: link all larger neighbours of
    an id to its least neighbour, then link the id and its smaller neighbours
    to it.  Both only shuffle links and take minima.
    """
    edges = stage_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        joined = down.join(least, "a")
        edges = stage_table(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now


def _open_buckets(placed: DataFrame, roots: DataFrame) -> DataFrame:
    """Buckets whose members are in several classes, with each member's class and the bucket's largest."""
    classed = placed.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    shares = classed.groupBy("band", "hash", "root").agg(F.count("*").alias("size"))
    largest = shares.groupBy("band", "hash").agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.count("*").alias("classes"))
    return stage_table(classed.join(largest.where("classes > 1"), ["band", "hash"]), "open-buckets")


def _apart(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a bucket that are in different classes and may be similar.

    Of two classes at least one isn't the largest, so only members outside the
    largest class look for partners.
    """
    x, y = members.where("root <> largest").alias("x"), members.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("band", "hash")]
    found = x.join(y, [*same, F.col("x.root") != F.col("y.root"), _may_be_similar("x", "y", similarity)])
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _led(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of a member outside its bucket's largest class and one of that class.

    Each band picks another member, so a document meets many of a large class.
    """
    sketch = F.struct("id", "n", "bits")
    heads = members.where("root = largest").groupBy("band", "hash").agg(F.min_by(sketch, F.xxhash64("id", "band")).alias("y"))
    found = members.where("root <> largest").select("band", "hash", sketch.alias("x")).join(heads, ["band", "hash"])
    found = found.where(_may_be_similar("x", "y", similarity))
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def similar_pairs(texts: pa.Array, split: int, words: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < split <= j of texts that are at least so similar (split 0: all i < j)."""
    keys, owner, counts = multisets(texts, words)
    sizes = np.bincount(owner, counts, len(texts))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    each, owner = mix(np.repeat(keys, counts) ^ mix(nth.astype(np.uint64))), np.repeat(owner, counts)
    # As sets of (shingle, occurrence), two multisets share exactly their overlap.
    _, column, uses = np.unique(each, return_inverse=True, return_counts=True)
    common = np.zeros((len(texts), len(texts)))
    shared = np.flatnonzero(uses[column] > 1)
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    for low in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= low) & (column < low + 8192)
        has = np.zeros((len(texts), 8192), np.float32)
        has[owner[part], column[part] - low] = 1
        common += has @ has.T
    near = np.triu(common >= similarity * (sizes[:, None] + sizes[None, :] - common), 1)
    if split:
        near[split:] = near[:, :split] = False
    return np.nonzero(near)


def _linked_in_blocks(members: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) between classes within large buckets, comparing blocks of texts with one another.

    Members outside the largest class come first, so the blocks that hold them
    meet every block from their own on, and the others don't meet.
    """
    before = Window.partitionBy("band", "hash").orderBy(F.col("root") == F.col("largest"), "root", "id")
    sizes = docs.select("id", (F.length("text") + BLOCK_CHARS // BLOCK).alias("chars"))
    placed = members.select("band", "hash", "id", "root", "largest").join(sizes, "id")
    placed = placed.withColumn("block", F.floor(F.sum("chars").over(before) / BLOCK_CHARS)).join(docs, "id")
    blocks = placed.groupBy("band", "hash", "block").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.bool_or(F.col("root") != F.col("largest")).alias("outside"),
        F.collect_list(F.struct("id", "root", "text")).alias("own"),
    )
    x, y = blocks.where("outside").alias("x"), blocks.alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("band", "hash")]
    classes = F.least("x.low", "y.low") != F.greatest("x.high", "y.high")
    both = x.join(y, [*same, F.col("x.block") <= F.col("y.block"), classes]).select(
        F.col("x.own").alias("x"), F.when(F.col("x.block") < F.col("y.block"), F.col("y.own")).alias("y")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1)):
                rows = pa.concat_arrays([x.values, y.values]) if y.is_valid else x.values
                i, j = similar_pairs(rows.field("text"), len(x) if y.is_valid else 0, words, similarity)
                ends = [(rows.field("id").take(pa.array(k)), rows.field("root").take(pa.array(k))) for k in (i, j)]
                found = pa.RecordBatch.from_arrays([ends[0][0], ends[1][0]], names=["a", "b"])
                yield found.filter(pc.not_equal(ends[0][1], ends[1][1]))

    kind = docs.schema["id"].dataType.simpleString()
    found = both.mapInArrow(compare, f"a {kind}, b {kind}")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id and ``class_id``, the least id of its class of near duplicates.

    Two documents are linked if the multisets of their ``words``-word shingles
    (lower-cased; shorter texts are one shingle) have a weighted Jaccard
    similarity of at least ``similarity``; classes are what links connect.
    Null, empty and blank texts have no words and make one class.  Ids are taken
    as unique; rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    profiles = stage_table(_profiles(docs, words), "profiles")
    copies = profiles.groupBy("same").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "bands", "bits")))
    bands = copies.where("n > 0").select("id", F.posexplode("bands").alias("band", "hash"))
    groups = bands.groupBy("band", "hash").agg(F.min("id").alias("leader"), F.count("*").alias("members"))
    sketches = copies.select("id", "n", "bits")
    buckets = stage_table(bands.join(groups.where("members > 1"), ["band", "hash"]).join(sketches, "id"), "buckets")

    # Only these documents' texts are needed from here on.
    docs = stage_table(docs.join(buckets.select("id").distinct(), "id", "left_semi"), "bucket-texts")

    led = buckets.where("id <> leader").select("leader", "id", F.struct("n", "bits").alias("x")).distinct()
    led = led.join(sketches.select(F.col("id").alias("leader"), F.struct("n", "bits").alias("y")), "leader")
    led = led.where(_may_be_similar("x", "y", similarity)).select(F.col("leader").alias("a"), F.col("id").alias("b"))
    tested = stage_table(led, "led-pairs")
    links = stage_table(_linked(tested, docs, words, similarity), "led-links")
    roots = components(links)

    # Then with members of the largest class.
    shared = buckets.where("members > 2")
    pairs = stage_table(_led(_open_buckets(shared, roots), similarity).join(tested, ["a", "b"], "left_anti"), "led-pairs")
    more = stage_table(_linked(pairs, docs, words, similarity), "led-links")
    if not more.isEmpty():
        links = links.union(more)
        roots = components(links)

    # What is still apart meets all others of its buckets.
    open_ = _open_buckets(shared, roots)
    few = _apart(open_.where(F.col("members") <= FEW), similarity).join(tested.union(pairs), ["a", "b"], "left_anti")
    more = _linked(few, docs, words, similarity).union(_linked_in_blocks(open_.where(F.col("members") > FEW), docs, words, similarity))
    more = stage_table(more, "more-links")
    if not more.isEmpty():
        roots = components(links.union(more))

    classes = copies.select("same", F.col("id").alias("first")).join(roots.withColumnRenamed("id", "first"), "first", "left")
    named = classes.select("same", F.coalesce("root", "first").alias("class_id"))
    return profiles.select("id", "same").join(named, "same").select(F.col("id").alias(id_col), "class_id")
