"""Basket analysis: parsing, subset enumeration, itemset counts and rules.

The counting path is the classic map-side-combine pattern expressed with the
DataFrame API: every basket emits its sorted sub-itemsets (a generator over
higher-order array functions, no Python), and a hash aggregation with partial
aggregation counts them.  When a minimum count is given, items below it are
removed from the baskets first; by anti-monotonicity no itemset containing
such an item can reach the minimum, so the result is exact and the
enumeration shrinks.

Itemsets that a fair share of the baskets hold are mined in blocks instead
(:mod:`quarry.operators.itemsets`), so their cost grows with the baskets alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.strings import java_trim
from quarry.operators.itemsets import LEAST_SHARE, frequent_by_group, held_items
from quarry.operators.joins import broadcast_if_small
from quarry.sources.storage import stage_table

def basket_items(line: str | Column, sep: str = ",", trim_items: bool = True, keep_order: bool = False) -> Column:
    """Parse a separated line into its sorted, distinct, non-empty items.

    Items are stripped of leading and trailing characters up to U+0020 and
    compared exactly.  ``array_sort`` orders strings by their UTF-8 bytes, which
    is Unicode code-point order.  ``trim_items=False`` strips only the line.
    """
    col = F.col(line) if isinstance(line, str) else line
    col = F.coalesce(col, F.lit(""))  # a missing line is an empty basket
    quoted = re.escape(sep)
    if trim_items:
        # Control characters next to a separator or a line end are the items'
        # own edges, so one pass over the line trims every item; this keeps
        # the parse free of per-item lambdas (which run interpreted).
        col = F.regexp_replace(col, f"[\\x00-\\x20]*{quoted}[\\x00-\\x20]*", sep.replace("\\", "\\\\").replace("$", "\\$"))
    pieces = F.split(java_trim(col), quoted, -1)
    items = F.array_distinct(F.array_remove(pieces, ""))
    return items if keep_order else F.array_sort(items)


def parse_baskets(df: DataFrame, col: str = "line", sep: str = ",", out: str = "items", trim_items: bool = True) -> DataFrame:
    """Add ``out`` (sorted distinct items) and ``n_items`` columns to a line table."""
    items = basket_items(col, sep=sep, trim_items=trim_items)
    return df.withColumn(out, items).withColumn("n_items", F.size(F.col(out)))


def basket_subsets(df: DataFrame, items: str = "items", min_len: int = 1, max_len: int | None = 3, out: str = "itemset") -> DataFrame:
    """One row per basket and non-empty sorted subset of its items, of ``max_len`` items at most.

    ``items`` must hold sorted distinct arrays (see :func:`parse_baskets`).
    Other columns are carried along.  Each item is followed by a null, which
    ends the subset, and then by every later item of the basket, and so on for
    each further item: one chain of generators, which stream their rows, so a
    basket's subsets are never held together.  Without ``max_len`` a basket of n
    items has ``2 ** n - 1`` subsets; :func:`frequent_itemsets` finds long
    itemsets without listing them.
    """
    if max_len is None:
        max_len = df.agg(F.max(F.size(items))).first()[0] or 1
    keep = [c for c in df.columns if c != items]
    stop, none = F.array(F.lit(None).cast("string")), F.array().cast("array<string>")
    found = df.select(*keep, F.col(items).alias("_items"), F.posexplode(items).alias("_at", "_1"))
    for k in range(2, max_len + 1):
        later = F.slice("_items", F.col("_at") + 2, F.size("_items"))
        if k > 2:
            later = F.when(F.col(f"_{k - 1}").isNull(), none).otherwise(later)
        taken = [f"_{n}" for n in range(1, k)]
        found = found.select(*keep, "_items", "_at", *taken, F.posexplode(F.concat(stop, later)).alias("_step", f"_{k}"))
        found = found.withColumn("_at", F.col("_at") + F.col("_step"))
    first = lambda n: F.array(*(f"_{i}" for i in range(1, n + 1)))
    itemset, size = first(max_len), F.lit(max_len)
    for k in range(max_len, 1, -1):  # the first null ends the subset
        ended = F.col(f"_{k}").isNull()
        itemset, size = F.when(ended, first(k - 1)).otherwise(itemset), F.when(ended, k - 1).otherwise(size)
    result = found.select(*keep, itemset.alias(out), size.alias("size"))
    return result.where(F.col("size") >= min_len) if min_len > 1 else result


# Most frequent items that pruning inlines into the plan as a literal array.
# There are at most (item entries / min_count) of them, so with a support
# threshold the list stays small however large the data grows.
MAX_INLINE_ITEMS = 5_000


def prune_rare_items(baskets: DataFrame, key: str, items: str, min_count: int, max_inline: int = MAX_INLINE_ITEMS) -> DataFrame:
    """Drop items found in fewer than ``min_count`` baskets from every basket.

    The frequent items are counted with one partially-aggregated job.  When
    there are at most ``max_inline`` of them they are intersected with each
    basket in place (``array_intersect`` keeps the basket's sorted order), with
    no shuffle.  Beyond that, baskets are exploded, semi-joined to the
    frequent items and regrouped.
    """
    entries = baskets.select(key, F.explode(F.col(items)).alias("item"))
    frequent = entries.groupBy("item").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_count).select("item")
    found = [r.item for r in frequent.limit(max_inline + 1).collect()]
    if len(found) <= max_inline:
        kept = F.array_intersect(F.col(items), F.array(*[F.lit(x) for x in found]).cast("array<string>"))
        return baskets.withColumn(items, kept).filter(F.size(F.col(items)) > 0)
    joined = entries.join(frequent, "item", "left_semi")
    return joined.groupBy(key).agg(F.array_sort(F.collect_list("item")).alias(items))


def _frequent(baskets: DataFrame, min_count: int, items: str, max_len: int | None = None) -> DataFrame:
    """``itemset, freq`` of the itemsets that at least ``min_count`` baskets hold."""
    rows = baskets.select(F.lit(0).alias("all"), F.col(items).alias("itemset"), F.lit(baskets.count()).alias("total"), F.lit(min_count).alias("least"))
    return frequent_by_group(rows, "all", "itemset", max_len).drop("all")


def itemset_counts(
    baskets: DataFrame,
    n_baskets: int,
    items: str = "items",
    min_count: int = 1,
    min_len: int = 1,
    max_len: int | None = 3,
    key: str | None = "basket_id",
) -> DataFrame:
    """Number of baskets containing each itemset of ``min_len``..``max_len`` items.

    Returns ``items array<string>, size int, freq long, support double``.
    """
    source = baskets
    if min_count > 1 and key is not None:
        source = prune_rare_items(baskets.select(key, items), key, items, min_count)
    if min_count > 1 and min_count >= LEAST_SHARE * n_baskets:
        counts = _frequent(source, min_count, items, max_len).where(F.size("itemset") >= min_len)
    else:
        subsets = basket_subsets(source.select(items), items=items, min_len=min_len, max_len=max_len, out="itemset")
        counts = subsets.groupBy("itemset").agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= min_count)
    return counts.select(
        F.col("itemset").alias("items"),
        F.size("itemset").alias("size"),
        F.col("freq"),
        (F.col("freq") / F.lit(float(max(n_baskets, 1)))).alias("support"),
    )


def pair_counts(baskets: DataFrame, n_baskets: int, items: str = "items") -> DataFrame:
    """Baskets containing each unordered pair of distinct items (``item_a < item_b``)."""
    counts = itemset_counts(baskets, n_baskets, items=items, min_len=2, max_len=2, key=None)
    return counts.select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq", "support"
    )


def itemset_subpatterns(counts: DataFrame, items: str = "items", freq: str = "freq") -> DataFrame:
    """Each itemset of two or more items with every leave-one-out antecedent.

    Returns ``itemset, removed, antecedent, itemset_freq``.
    """
    multi = counts.filter(F.size(F.col(items)) >= 2)
    exploded = multi.select(F.col(items).alias("itemset"), F.col(freq).alias("itemset_freq"), F.explode(F.col(items)).alias("removed"))
    return exploded.select(
        "itemset",
        "removed",
        F.array_remove(F.col("itemset"), F.col("removed")).alias("antecedent"),
        "itemset_freq",
    )


def association_rules(
    counts: DataFrame,
    n_baskets: int,
    min_count: int = 1,
    min_antecedent_count: int = 1,
    min_confidence: float = 0.0,
    materialize: bool = True,
) -> DataFrame:
    """Single-consequent rules ``X => y`` from an itemset-count table.

    ``counts`` must contain every subset of each itemset it holds (true of
    :func:`itemset_counts` and of FP-Growth output).  Returns ``antecedent,
    consequent, antecedent_count, freq, support, confidence, lift``.

    The count table feeds three joins; with ``materialize`` it is written
    once under the session's checkpoint folder and read back (which also cuts
    its lineage) instead of being recomputed for each.  Pass ``False`` for a
    table already read from storage.
    """
    if materialize:
        counts = stage_table(counts, "itemset_counts")
    parents = counts.filter(F.col("freq") >= min_count) if min_count > 1 else counts
    subs = itemset_subpatterns(parents)
    ante = counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_count"))
    cons = counts.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_count")
    )
    n = F.lit(float(max(n_baskets, 1)))
    rules = (
        subs.join(ante, "antecedent")
        .join(cons, subs["removed"] == cons["consequent"])
        .select(
            "antecedent",
            "consequent",
            "antecedent_count",
            F.col("itemset_freq").alias("freq"),
            (F.col("itemset_freq") / n).alias("support"),
            (F.col("itemset_freq") / F.col("antecedent_count")).alias("confidence"),
            ((F.col("itemset_freq") / F.col("antecedent_count")) / (F.col("consequent_count") / n)).alias("lift"),
        )
    )
    if min_antecedent_count > 1:
        rules = rules.filter(F.col("antecedent_count") >= min_antecedent_count)
    if min_confidence > 0.0:
        rules = rules.filter(F.col("confidence") >= min_confidence)
    return rules


def frequent_itemsets(
    baskets: DataFrame,
    n_baskets: int,
    items: str = "items",
    min_support: float = 0.2,
    num_partitions: int | None = None,
) -> DataFrame:
    """All itemsets of any size found in at least ``ceil(min_support * N)`` baskets.

    Mined in blocks; Spark's parallel FP-Growth, in ``num_partitions`` parts,
    finds those of a support below ``LEAST_SHARE``.  Returns ``items``
    (sorted), ``size``, ``freq`` and ``support``.
    """
    from pyspark.ml.fpm import FPGrowth

    filled = baskets.select(F.array_distinct(F.col(items)).alias("items")).filter(F.size("items") > 0)
    if min_support >= LEAST_SHARE:
        filled = stage_table(filled, "filled-baskets")
        found = _frequent(filled, max(min_count_for(min_support, filled.count()), 1), "items").withColumnRenamed("itemset", "items")
    else:
        fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        found = fp.fit(filled).freqItemsets
    return found.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(float(max(n_baskets, 1)))).alias("support"),
    )


def min_count_for(min_support: float, n_baskets: int) -> int:
    """The basket count a support ratio requires: ``ceil(min_support * N)``."""
    return int(math.ceil(min_support * n_baskets))


def rules_from_itemsets(itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.0, materialize: bool = True) -> DataFrame:
    """Rules with any number of antecedent items from a frequent-itemset table.

    Returns ``antecedent, consequent, freq, support, confidence, lift``.
    """
    rules = association_rules(itemsets, n_baskets, min_confidence=min_confidence, materialize=materialize)
    return rules.select("antecedent", "consequent", "freq", "support", "confidence", "lift")


def top_rules_per_consequent(rules: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` strongest rules per consequent by lift, then freq, then antecedent.

    The rank filter is planned as a window group limit, so each task keeps only
    its local top ``k`` per consequent before the shuffle.
    """
    w = Window.partitionBy("consequent").orderBy(F.desc("lift"), F.desc("freq"), F.asc("antecedent"))
    return rules.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def recommend_items(baskets: DataFrame, rules: DataFrame, k: int = 3, key: str = "basket_id", items: str = "items") -> DataFrame:
    """The ``k`` best further items of each basket: ``key, rank, item, confidence``.

    A rule applies to a basket that holds its whole antecedent but not its
    consequent; an item scores the highest confidence among these.  Ties go to
    the first item in order.  The rules are tried from the most confident on,
    each on a whole batch of baskets, so nothing but the result leaves a batch.
    There are only as many rules as the minimum count allows, whatever the
    number of baskets; every task gets them all.
    """
    ranked = rules.orderBy(F.desc("confidence"), "consequent").select("antecedent", "consequent", "confidence").collect()
    known = sorted({item for rule in ranked for item in (*rule.antecedent, rule.consequent)})
    place = {item: n for n, item in enumerate(known)}
    coded = [([place[x] for x in rule.antecedent], place[rule.consequent], rule.confidence) for rule in ranked]

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(known, pa.string())
        for batch in batches:
            held = np.ascontiguousarray(held_items(batch["items"], names).T)
            closed = held.copy()  # items that a basket holds or was recommended
            given = np.zeros(batch.num_rows, dtype=np.int32)
            wanting = np.ones(batch.num_rows, dtype=bool)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), 0, 0.0)]
            for antecedent, item, confidence in coded:
                rows = np.flatnonzero(np.logical_and.reduce(held[antecedent]) & wanting & ~closed[item])
                if len(rows):
                    closed[item, rows] = True
                    given[rows] += 1
                    wanting[rows] = given[rows] < k
                    found.append((rows, given[rows], item, confidence))
            rows, ranks, chosen, scores = zip(*found)
            sizes = [len(r) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(ranks)),
                    names.take(pa.array(np.repeat(chosen, sizes))) if known else names,
                    pa.array(np.repeat(scores, sizes)),
                ],
                ["key", "rank", "item", "confidence"],
            )

    rows = baskets.select(F.col(key).alias("key"), F.col(items).alias("items"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(recommend, f"key {kind}, rank int, item string, confidence double").withColumnRenamed("key", key)


def item_basket_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Baskets containing each item (items are distinct within a basket)."""
    return baskets.select(F.explode(F.col(items)).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))


def top_items(baskets: DataFrame, n_baskets: int, k: int = 20, items: str = "items") -> DataFrame:
    """The ``k`` items in the most baskets, ties by item; with rank and share."""
    counts = item_basket_counts(baskets, items)
    top = counts.orderBy(F.desc("baskets"), F.asc("item")).limit(k)
    w = Window.orderBy(F.desc("baskets"), F.asc("item"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "item",
        "baskets",
        (F.col("baskets") / F.lit(float(max(n_baskets, 1)))).alias("share"),
    )


def size_histogram(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Baskets per number of distinct items, with each size's share."""
    hist = baskets.groupBy(F.size(F.col(items)).alias("n_items")).agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy())
    return hist.select("n_items", "baskets", (F.col("baskets") / total).alias("share"))


def distinct_items_per_group(baskets: DataFrame, group: str, items: str = "items", rsd: float = 0.01) -> DataFrame:
    """Exact baskets and approximate distinct items (HyperLogLog++) per group."""
    n = baskets.groupBy(group).agg(F.count(F.lit(1)).alias("baskets"))
    est = (
        baskets.select(group, F.explode(F.col(items)).alias("item"))
        .groupBy(group)
        .agg(F.approx_count_distinct("item", rsd=rsd).alias("distinct_items_estimate"))
    )
    return n.join(est, group, "left").select(
        group, "baskets", F.coalesce(F.col("distinct_items_estimate"), F.lit(0)).cast("double").alias("distinct_items_estimate")
    )


# In a group so small that fewer baskets make an itemset frequent, nearly all
# itemsets are, and listing them is faster than mining.
MIN_MINED_COUNT = 5


def grouped_itemset_counts(
    baskets: DataFrame, group: str, items: str = "items", max_len: int = 3, group_sizes: DataFrame | None = None, min_support: float = 0.0
) -> DataFrame:
    """Baskets containing each itemset within each group: ``group, items, size, freq``.

    With ``group_sizes`` (``group, n``: baskets per group), only itemsets that
    ``ceil(min_support * n)`` of their group's baskets hold.  Otherwise the count
    is keyed on ``(group, itemset)`` with partial aggregation, so a group
    holding a large share of the baskets is combined map-side.
    """
    if group_sizes is not None and min_support >= LEAST_SHARE:
        least = F.ceil(F.lit(min_support) * F.col("n").cast("double"))
        sizes = group_sizes.select(group, F.col("n").alias("total"), least.alias("least"))
        rows = baskets.select(group, F.col(items).alias("itemset")).join(broadcast_if_small(sizes), group)
        few = F.col("least") < MIN_MINED_COUNT
        subsets = basket_subsets(rows.where(few).drop("total"), items="itemset", max_len=max_len, out="itemset")
        counted = subsets.groupBy(group, "itemset", "least").agg(F.count(F.lit(1)).alias("freq")).where("freq >= least").drop("least")
        counts = frequent_by_group(rows.where(~few), group, "itemset", max_len).unionByName(counted)
    else:
        subsets = basket_subsets(baskets.select(group, items), items=items, max_len=max_len, out="itemset")
        counts = subsets.groupBy(group, "itemset").agg(F.count(F.lit(1)).alias("freq"))
    return counts.select(group, F.col("itemset").alias("items"), F.size("itemset").alias("size"), "freq")


def grouped_association_rules(counts: DataFrame, group_sizes: DataFrame, group: str, min_support: float = 0.004) -> DataFrame:
    """Single-consequent rules within each group, kept at ``freq >= ceil(min_support * N_group)``.

    ``group_sizes`` holds ``group, n`` (baskets per group); it has one row per
    group, and is broadcast only after its size is checked.  Every count a
    kept rule needs (its itemset, antecedent and consequent) is at least the
    group's floor, so counts below it are dropped first; the rest is staged
    once because three joins read it.
    """
    sizes = broadcast_if_small(group_sizes.select(group, F.col("n").cast("double").alias("n")))
    floor = F.ceil(F.lit(min_support) * F.col("n"))
    counts = stage_table(counts.join(sizes, group).filter(F.col("freq") >= floor).drop("n"), "grouped_itemset_counts")
    multi = counts.filter(F.size("items") >= 2)
    subs = multi.select(group, F.col("items").alias("itemset"), F.col("freq").alias("itemset_freq"), F.explode("items").alias("consequent"))
    subs = subs.withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
    ante = counts.select(group, F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_count"))
    cons = counts.filter(F.size("items") == 1).select(group, F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_count"))
    joined = subs.join(ante, [group, "antecedent"]).join(cons, [group, "consequent"]).join(sizes, group)
    conf = F.col("itemset_freq") / F.col("antecedent_count")
    rules = joined.select(
        group,
        "antecedent",
        "consequent",
        "antecedent_count",
        F.col("itemset_freq").alias("freq"),
        (F.col("itemset_freq") / F.col("n")).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("consequent_count") / F.col("n"))).alias("lift"),
        F.ceil(F.lit(min_support) * F.col("n")).alias("_min"),
    )
    return rules.filter(F.col("freq") >= F.col("_min")).drop("_min")
