"""Basket analysis jobs over ``basket_lines`` and ``sku_baskets``.

``basket_lines`` rows are checkout baskets as comma-separated product names;
``sku_baskets`` rows are baskets of space-separated product codes.  Repeated
rows share a ``basket_id`` and are counted once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators.records import distinct_by_key
from quarry.sources.files import read_lines, read_table, write_lines, write_table
from quarry.sources.storage import stage_table

# Default minimum support used for rule mining over the checkout baskets.
RULE_MIN_SUPPORT = 0.004


def all_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct basket, parsed, empty ones included (``n_items`` 0)."""
    raw = distinct_by_key(read_table(spark, tables_dir, "basket_lines"), "basket_id")
    return B.parse_baskets(raw, "line").select("basket_id", "store_id", "purchased_at", "items", "n_items")


def checkout_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct baskets with at least one item: the population N counts."""
    return all_baskets(spark, tables_dir).filter(F.col("n_items") > 0)


def stored_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baskets of :func:`checkout_baskets`, parsed once for jobs that read them several times."""
    return stage_table(checkout_baskets(spark, tables_dir), "baskets")


def parse_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, sorted, distinct item list per basket (empty baskets kept)."""
    return all_baskets(spark, tables_dir).select("basket_id", "store_id", "purchased_at", "items", "n_items")


def run_parse_basket_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Parse baskets and write one text line per basket, items joined by commas."""
    parsed = parse_basket_lines(spark, tables_dir)
    write_lines(parsed.select(F.array_join("items", ",").alias("line")), f"{out_dir}/baskets", col="line")
    return parsed


def basket_subsets(spark: SparkSession, tables_dir: str, max_len: int = 3) -> DataFrame:
    """Each basket with every non-empty subset of at most ``max_len`` of its items."""
    baskets = checkout_baskets(spark, tables_dir).select("basket_id", "items")
    return B.basket_subsets(baskets, "items", max_len=max_len).select("basket_id", "itemset", "size")


def basket_itemset_counts(spark: SparkSession, tables_dir: str, min_count: int = 1, max_len: int = 3) -> DataFrame:
    """Baskets containing each itemset of 1..``max_len`` products."""
    baskets = checkout_baskets(spark, tables_dir)
    n = baskets.count()
    return B.itemset_counts(baskets, n, min_count=min_count, max_len=max_len)


def basket_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets containing each pair of distinct products."""
    baskets = checkout_baskets(spark, tables_dir)
    n = baskets.count()
    return B.pair_counts(baskets, n)


def itemset_subpatterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out antecedents of every itemset of two or three products."""
    baskets = checkout_baskets(spark, tables_dir)
    n = baskets.count()
    counts = B.itemset_counts(baskets, n, min_len=2, max_len=3)
    return B.itemset_subpatterns(counts)


def basket_association_rules(spark: SparkSession, tables_dir: str, min_count: int | None = None) -> DataFrame:
    """Rules ``X => y`` (X of one or two items) reaching ``min_count`` baskets.

    ``min_count`` defaults to ``ceil(0.004 * N)``; items below it are pruned
    before enumeration.
    """
    return rules_of(stored_baskets(spark, tables_dir), min_count)


def rules_of(baskets: DataFrame, min_count: int | None = None) -> DataFrame:
    """Rules with antecedents of one or two items that hold in ``min_count`` baskets, by default ``ceil(0.004 * N)`` of N."""
    n = baskets.count()
    if min_count is None:
        min_count = B.min_count_for(RULE_MIN_SUPPORT, n)
    return B.association_rules(B.itemset_counts(baskets, n, min_count=min_count, max_len=3), n, min_count=min_count)


def basket_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three further products for every basket, by the rules that its products fulfil."""
    baskets = stored_baskets(spark, tables_dir).select("basket_id", "items")
    return B.recommend_items(baskets, rules_of(baskets))


def basket_recommendation_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2025-10-01T00:00:00Z") -> DataFrame:
    """How often rules of earlier baskets would have recommended a product of a later one, had it been missing.

    Each product of each basket from ``cutoff`` on is hidden once.  Per product:
    ``cases``, ``hits`` of the three recommendations for what is left, and
    ``bestseller_hits`` if the three best-selling products not in the basket
    were recommended instead.
    """
    baskets = stored_baskets(spark, tables_dir)
    earlier = F.col("purchased_at") < F.lit(cutoff).cast("timestamp")
    past, later = baskets.where(earlier), baskets.where(~earlier & (F.col("n_items") > 1))
    cases = later.select("basket_id", F.explode("items").alias("hidden"), "items")
    left = cases.select(F.struct("basket_id", "hidden").alias("case"), F.array_remove("items", F.col("hidden")).alias("items"))
    found = B.recommend_items(left, rules_of(past), key="case").where("item = case.hidden").select("item", F.lit("hits").alias("kind"))

    # Of the bestsellers, as many as the basket has items and three more hold the first three outside it.
    most = later.agg(F.max("n_items")).first()[0] or 0
    best = F.array(*(F.lit(r.item) for r in B.top_items(past, 1, most + 3).orderBy("rank").collect())).cast("array<string>")
    offered = F.slice(F.array_except(F.slice(best, 1, F.size("items") + 3), "items"), 1, 3)
    sold = left.where(F.array_contains(offered, F.col("case.hidden"))).select("case.hidden", F.lit("bestseller_hits"))
    tried = cases.select("hidden", F.lit("cases")).union(sold).union(found).toDF("item", "kind")
    return tried.groupBy("item").agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("cases", "hits", "bestseller_hits")))


def top_rules_per_consequent(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` strongest rules predicting each product, ranked by lift."""
    return B.top_rules_per_consequent(basket_association_rules(spark, tables_dir), k)


def top_basket_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products found in the most baskets, with their share."""
    baskets = checkout_baskets(spark, tables_dir)
    return B.top_items(baskets, baskets.count(), k)


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many baskets hold each number of distinct products (0 included)."""
    return B.size_histogram(all_baskets(spark, tables_dir))


def store_distinct_items_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Baskets and an approximate distinct-product count per store."""
    return B.distinct_items_per_group(all_baskets(spark, tables_dir), "store_id", rsd=rsd)


def basket_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """All frequent itemsets of any size at ``min_support``."""
    baskets = checkout_baskets(spark, tables_dir)
    return B.frequent_itemsets(baskets, baskets.count(), min_support=min_support)


def frequent_itemset_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.1
) -> DataFrame:
    """Rules with any number of antecedent items from the frequent itemsets."""
    baskets = checkout_baskets(spark, tables_dir)
    n = baskets.count()
    itemsets = B.frequent_itemsets(baskets, n, min_support=min_support)
    return B.rules_from_itemsets(itemsets, n, min_confidence=min_confidence)


def sku_baskets_from(lines: DataFrame, key: str | None = "basket_id", col: str = "line") -> DataFrame:
    """Space-separated code baskets: distinct non-empty codes, sorted."""
    items = F.array_sort(F.array_distinct(F.filter(F.split(F.col(col), " ", -1), lambda x: x != "")))
    keep = [key] if key else []
    return lines.select(*keep, items.alias("items")).filter(F.size("items") > 0)


def sku_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Frequent product-code itemsets of any size at ``min_support``."""
    raw = distinct_by_key(read_table(spark, tables_dir, "sku_baskets"), "basket_id")
    baskets = sku_baskets_from(raw)
    return B.frequent_itemsets(baskets, baskets.count(), min_support=min_support).select("items", "size", "freq")


def sku_frequent_itemsets_from_lines(spark: SparkSession, path: str, min_support: float = 0.2) -> DataFrame:
    """The same mining over a text file or folder of part files, one basket per line."""
    baskets = sku_baskets_from(read_lines(spark, path, "line"), key=None)
    return B.frequent_itemsets(baskets, baskets.count(), min_support=min_support).select("items", "size", "freq")


@dataclass
class MarketBasketResult:
    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    n_baskets: int


def _market_basket(spark: SparkSession, tables_dir: str, max_len: int = 3, min_antecedent_count: int = 2, with_rules: bool = True) -> MarketBasketResult:
    baskets = stored_baskets(spark, tables_dir)
    n = baskets.count()
    counts = B.itemset_counts(baskets, n, max_len=max_len)
    rules = B.association_rules(counts, n, min_antecedent_count=min_antecedent_count) if with_rules else None
    return MarketBasketResult(baskets, counts, rules, n)


def market_basket_rules(spark: SparkSession, tables_dir: str, max_len: int = 3) -> DataFrame:
    """All single-consequent rules over itemsets of up to three products.

    Rules need an antecedent seen in at least two baskets; there is no support
    or confidence floor.
    """
    return _market_basket(spark, tables_dir, max_len).rules


def run_market_basket_rules(spark: SparkSession, tables_dir: str, out_dir: str, max_len: int = 3) -> MarketBasketResult:
    """Write parsed baskets (text), itemset counts and rules under ``out_dir``.

    The itemset table is written first and read back, so the rules are built
    from stored counts rather than by enumerating the subsets again.
    """
    res = _market_basket(spark, tables_dir, max_len, with_rules=False)
    write_lines(res.baskets.select(F.array_join("items", ",").alias("line")), f"{out_dir}/baskets", col="line")
    write_table(res.itemsets, f"{out_dir}/itemsets")
    stored = spark.read.parquet(f"{out_dir}/itemsets")
    rules = B.association_rules(stored, res.n_baskets, min_antecedent_count=2, materialize=False)
    write_table(rules, f"{out_dir}/rules")
    return MarketBasketResult(res.baskets, stored, spark.read.parquet(f"{out_dir}/rules"), res.n_baskets)


def basket_rules_by_store(spark: SparkSession, tables_dir: str, min_support: float = RULE_MIN_SUPPORT) -> DataFrame:
    """Association rules (antecedents of one or two items) computed within each store.

    Each store's rules need ``freq >= ceil(min_support * N_store)``, where
    ``N_store`` counts the store's non-empty baskets, so the large hub store's
    buying patterns can be compared with the rest.
    """
    baskets = stored_baskets(spark, tables_dir)
    sizes = baskets.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"))
    counts = B.grouped_itemset_counts(baskets, "store_id", group_sizes=sizes, min_support=min_support)
    return B.grouped_association_rules(counts, sizes, "store_id", min_support)
