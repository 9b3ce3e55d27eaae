"""Mix sources to target weights by sampling fixed-length blocks of words.

The documents of a source lie end to end on one line of words, cut into blocks
of equal length.  Output shards draw how many blocks they take of each source;
the slots so drawn go through a pseudorandom permutation of the source's block
indexes, and blocks are joined by index.  A source's blocks are all used once
before any is used again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix
from quarry.sources.storage import stage_table

#: What separates words.
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Number of runs of other characters than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code point order,
    null last, get the weights in turn and split ``share`` times all words.  No
    target exceeds ``most`` times its source; what is cut off is shared anew
    among the others by weight.  That settles at one level of words per weight:
    sources whose limit lies below it get their limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    level = Window.orderBy("full", F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    rows = rows.withColumn("full", F.col("limit") / F.col("weight"))
    every, before = Window.partitionBy(), level.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns(
        {
            "left": F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
            "open": F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
        }
    )
    # The level is what the first source that isn't filled gets per weight.
    share_each = (F.col("left") / F.col("open")).alias("level")
    rows = rows.withColumn("rank", F.row_number().over(level))
    free = F.min(F.when(share_each < F.col("full"), F.struct("rank", share_each))).over(every)
    target = F.least("limit", F.coalesce(free["level"] * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def lay_out(docs: DataFrame, id_col: str, source_col: str, text_col: str, slices: int = 256) -> DataFrame:
    """Each document's ``size`` in words and its ``start`` on its source's line of words.

    Offsets are summed within slices of a source first, so that a source with
    most of the documents isn't one task's work.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words_of(F.col(text_col)).alias("size"), F.pmod(F.xxhash64(id_col), F.lit(slices)).alias("slice")
    )
    inside = Window.partitionBy("source", "slice").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    totals = sized.groupBy("source", "slice").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col("source").alias("source_"), F.col("slice").alias("slice_"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"),
        F.sum("total").over(Window.partitionBy("source")).alias("source_size"),
    )
    placed = sized.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("source_")) & (F.col("slice") == F.col("slice_"))
    return placed.join(totals, same).select("id", "source", "size", "source_size", (F.col("base") + F.col("inner")).alias("start"))


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)`` sends each index (four Feistel rounds)."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):  # what lands beyond n goes round again
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right ^ mix(np.array([key * 4 + turn], np.uint64))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_slots(targets: DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """One row per output slot: ``shard``, ``slot``, ``number`` of the source and its ``block``.

    A source's slots fall on the shards by a multinomial draw, so each shard's
    mix of sources is random while each source's total is exact.
    """
    total = Window.partitionBy()
    rows = targets.select("number", "source_size", "target", F.sum("target").over(total).alias("total"))

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch[batch.source_size > 0].itertuples():
                blocks = -(-row.source_size // block)
                slots = round(row.target / row.source_size * blocks)
                n = max(1, -(-int(row.total) // (block * shard_blocks)))
                counts = np.random.default_rng([seed, row.number]).multinomial(slots, np.full(n, 1 / n))
                yield pd.DataFrame({"number": row.number, "blocks": blocks, "shard": np.arange(n), "first": np.cumsum(counts) - counts, "n": counts})

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                slot = np.arange(row.first, row.first + row.n)
                at = np.zeros(row.n, np.int64)
                for turn in np.unique(slot // row.blocks).tolist():
                    mine = slot // row.blocks == turn
                    at[mine] = permuted(slot[mine] % row.blocks, row.blocks, hash((seed, row.number, turn)) & 0xFFFFFFFF)
                yield pd.DataFrame({"number": row.number, "shard": row.shard, "slot": slot, "block": at})

    counts = rows.mapInPandas(shards, "number long, blocks long, shard long, first long, n long").where("n > 0")
    # Few rows become many, so the number of tasks is set here and not by the size of these rows.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartition(tasks, "number", "shard").mapInPandas(slots, "number long, shard long, slot long, block long")


def mix_sources(
    docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), most: float = 2.0, block: int = 64, shard_blocks: int = 16_384,
    seed: int = 0, with_text: bool = True, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of ``share`` times all words; returns (pieces, documents).

    ``pieces`` has a row for each run of words that a slot takes from one
    document: ``shard``, ``slot``, ``source``, id, ``first`` word, ``words`` and,
    if asked for, their ``text``.  A slot's pieces make a block of ``block``
    words; a source's last block may be shorter.  ``documents`` has for each
    document id, ``source``, ``size`` in words, ``source_size`` and ``target``.
    Null and empty texts have no words and are never drawn; a null source is a
    source of its own.  Ids are taken as unique.  The same input and ``seed``
    give the same mix, however the rows are dealt out.
    """
    placed = stage_table(lay_out(docs, id_col, source_col, text_col), "word-lines")
    sizes = placed.groupBy("source").agg(F.max("source_size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    targets = stage_table(source_targets(sizes, share, weights, most).withColumn("number", F.row_number().over(order).cast("long")), "source-targets")
    named = targets.select(F.col("source").alias("source_"), "number", "target")
    documents = placed.join(named, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")

    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    cut = documents.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), last)))
    begins = F.greatest(F.col("block") * block, "start") - F.col("start")
    ends = F.least((F.col("block") + 1) * block, F.col("start") + F.col("size")) - F.col("start")
    parts = cut.select("number", "block", "source", "id", begins.alias("first"), (ends - begins).alias("words"))
    # There are as many slots as blocks, though Spark can't tell and would broadcast them.
    pieces = parts.hint("merge").join(draw_slots(targets, block, shard_blocks, seed), ["number", "block"]).drop("number", "block")
    if with_text:
        pieces = _with_text(pieces, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return pieces.withColumnRenamed("id", id_col), documents.drop("start", "number").withColumnRenamed("id", id_col)


def _with_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut the pieces' words out of their documents; each text is split once."""
    wanted = pieces.groupBy("id").agg(F.collect_list(F.struct("shard", "slot", "source", "first", "words")).alias("wanted"))
    split = texts.join(wanted, "id").select("id", "wanted", F.split(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), SPACE).alias("all"))
    text = lambda p: F.array_join(F.slice("all", (p["first"] + 1).cast("int"), p["words"].cast("int")), " ")
    cut = split.select("id", F.explode(F.transform("wanted", lambda p: p.withField("text", text(p)))).alias("p"))
    return cut.select("id", "p.*")
