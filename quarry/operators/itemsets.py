"""Frequent itemsets of many baskets: mined in blocks, then counted over all of them.

An itemset held by a given share of all baskets is held by at least that share
of some block of them.  So the itemsets frequent in one block or more include
every frequent one, and a second pass counts these exactly.  Each task holds
one block, whatever the number of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import stage_table

BLOCK_BASKETS = 50_000

# Items and itemsets rarer than this are too many to mine in blocks.
LEAST_SHARE = 0.001


def held_items(baskets: pa.ListArray, known: pa.Array) -> np.ndarray:
    """Whether each basket (row) holds each of the ``known`` items (column)."""
    held = np.zeros((len(baskets), len(known)), dtype=bool)
    place = pc.index_in(pc.list_flatten(baskets), value_set=known)
    found = place.is_valid()
    held[pc.list_parent_indices(baskets).filter(found).to_numpy(), place.filter(found).to_numpy()] = True
    return held


def _extend(held: np.ndarray, places: np.ndarray, least: int, longest: int | None, start: tuple = ()) -> Iterator[tuple]:
    """Every itemset that begins with ``start`` and that ``least`` of the baskets hold."""
    often = np.flatnonzero(held.sum(axis=0) >= least)
    held, places = held[:, often], places[often]
    for i, place in enumerate(places):
        yield (*start, place)
        if i + 1 < len(places) and (longest is None or len(start) + 1 < longest):
            yield from _extend(held[held[:, i], i + 1 :], places[i + 1 :], least, longest, (*start, place))


def _itemset_array(itemsets: list[tuple], known: pa.Array) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, itemsets)])
    places = np.fromiter((place for itemset in itemsets for place in itemset), dtype=np.int64, count=ends[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.take(pa.array(places)))


def frequent_by_group(baskets: DataFrame, group: str, items: str = "items", longest: int | None = None) -> DataFrame:
    """Itemsets held by ``least`` or more of their group's ``total`` baskets: ``group, items, freq``.

    ``least`` and ``total`` are columns of ``baskets``, the same throughout a group.
    """
    block = F.pmod(F.hash(F.monotonically_increasing_id()), F.ceil(F.col("total") / BLOCK_BASKETS)).alias("block")
    blocks = stage_table(baskets.select(F.col(group).alias("group"), block, F.col(items).alias("items"), "total", "least"), "basket-blocks")
    kinds = {c: blocks.schema[c].dataType.simpleString() for c in ("group", "items")}

    def mine(key: tuple, rows: pa.Table) -> pa.Table:
        lists = rows["items"].combine_chunks()
        least = -(-rows["least"][0].as_py() * len(rows) // rows["total"][0].as_py())
        counts = pc.value_counts(pc.list_flatten(lists))
        known = counts.field("values").filter(pc.greater_equal(counts.field("counts"), least)).drop_null()
        known = known.take(pc.sort_indices(known))
        found = _itemset_array(list(_extend(held_items(lists, known), np.arange(len(known)), least, longest)), known)
        return pa.table({"group": pa.repeat(key[0], len(found)), "items": found})

    def count(key: tuple, rows: pa.Table, itemsets: pa.Table) -> pa.Table:
        tried = itemsets["items"].combine_chunks()
        parts = pc.list_flatten(tried)
        known = parts.unique()
        held = np.ascontiguousarray(held_items(rows["items"].combine_chunks(), known).T)
        places = np.split(pc.index_in(parts, value_set=known).to_numpy(), np.cumsum(pc.list_value_length(tried))[:-1])
        n = [np.count_nonzero(np.logical_and.reduce(held[place])) for place in places] if len(tried) else []
        return pa.table({"group": pa.repeat(key[0], len(tried)), "items": tried, "n": pa.array(n, pa.int64())})

    mined = blocks.groupBy("group", "block").applyInArrow(mine, f"group {kinds['group']}, items {kinds['items']}")
    mined = stage_table(mined.distinct(), "mined-itemsets")
    tried = mined.join(blocks.select("group", "block").distinct(), "group").toDF("group", "items", "block")
    counted = blocks.groupBy("group", "block").cogroup(tried.groupBy("group", "block")).applyInArrow(
        count, f"group {kinds['group']}, items {kinds['items']}, n long"
    )
    least = blocks.groupBy("group").agg(F.first("least").alias("least"))
    found = counted.groupBy("group", "items").agg(F.sum("n").alias("freq")).join(least, "group").where("freq >= least")
    return found.select(F.col("group").alias(group), F.col("items").alias(items), "freq")
