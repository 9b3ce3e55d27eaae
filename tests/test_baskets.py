"""Basket jobs against brute-force reference SQL, plus operator edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.plans import baskets as P
from quarry.plans import baskets_sql as S
from tests.helpers import assert_matches_sql, assert_same_rows, duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.basket_itemset_counts, S.ITEMSET_COUNTS_SQL),
        (P.basket_pair_counts, S.PAIR_COUNTS_SQL),
        (P.itemset_subpatterns, S.ITEMSET_SUBPATTERNS_SQL),
        (P.basket_association_rules, S.ASSOCIATION_RULES_SQL),
        (P.market_basket_rules, S.MARKET_BASKET_RULES_SQL),
        (P.top_rules_per_consequent, S.TOP_RULES_PER_CONSEQUENT_SQL),
        (P.top_basket_items, S.TOP_BASKET_ITEMS_SQL),
        (P.basket_size_histogram, S.BASKET_SIZE_HISTOGRAM_SQL),
        (P.parse_basket_lines, S.PARSE_BASKET_LINES_SQL),
        (P.sku_frequent_itemsets, S.SKU_FREQUENT_ITEMSETS_SQL),
        (P.basket_frequent_itemsets, S.BASKET_FREQUENT_ITEMSETS_SQL),
        (P.frequent_itemset_rules, S.FREQUENT_ITEMSET_RULES_SQL),
        (P.basket_rules_by_store, S.BASKET_RULES_BY_STORE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_matches_sql(job(spark, sf001), con, sql)


def test_subsets_match_sql(spark, sf0001):
    assert_matches_sql(P.basket_subsets(spark, sf0001), duck(sf0001), S.BASKET_SUBSETS_SQL)


def test_parse_strips_control_and_dedups(spark):
    df = spark.createDataFrame(
        [(1, " b ,a,\ta\t,, c"), (2, ""), (3, " , "), (4, "Ä,a,B"), (5, None)], "basket_id long, line string"
    )
    got = {r.basket_id: r.items for r in B.parse_baskets(df).collect()}
    assert got[1] == ["a", "b", "c"]
    assert got[2] == [] and got[3] == [] and got[5] == []
    # code-point order: upper case before lower case, non-ASCII last
    assert got[4] == ["B", "a", "Ä"]


def test_subset_counts_follow_binomials(spark):
    df = spark.createDataFrame([(1, [f"i{k:02d}" for k in range(7)])], "basket_id long, items array<string>")
    assert B.basket_subsets(df, max_len=3).count() == 7 + 21 + 35
    assert B.basket_subsets(df, max_len=None).count() == 2**7 - 1
    assert B.basket_subsets(df, min_len=2, max_len=5).count() == 21 + 35 + 35 + 21
    fours = B.basket_subsets(df.limit(1).select(F.slice("items", 1, 4).alias("items")), max_len=4)
    assert fours.count() == 15


def test_long_subsets_of_a_wide_basket(spark):
    df = spark.createDataFrame([(1, [f"i{k:02}" for k in range(40)]), (2, ["a", "b", "c"]), (3, [])], "basket_id int, items array<string>")
    counts = {tuple(r) for r in B.basket_subsets(df, max_len=4).groupBy("basket_id", "size").count().collect()}
    assert counts == {(1, k, math.comb(40, k)) for k in range(1, 5)} | {(2, 1, 3), (2, 2, 3), (2, 3, 1)}
    every = B.basket_subsets(df.where("basket_id = 2"), max_len=None).collect()
    assert sorted(r.itemset for r in every) == [["a"], ["a", "b"], ["a", "b", "c"], ["a", "c"], ["b"], ["b", "c"], ["c"]]


def test_pruning_is_exact(spark, sf001):
    baskets = P.checkout_baskets(spark, sf001)
    n = baskets.count()
    m = B.min_count_for(0.004, n)
    pruned = B.itemset_counts(baskets, n, min_count=m)
    full = B.itemset_counts(baskets, n).filter(F.col("freq") >= m)
    assert_same_rows(rows_of(pruned), rows_of(full.select(*pruned.columns)))


def test_fp_growth_agrees_with_counting(spark, sf001):
    baskets = P.checkout_baskets(spark, sf001)
    n = baskets.count()
    fp = B.frequent_itemsets(baskets, n, min_support=0.01)
    m = math.ceil(0.01 * n)
    small = fp.filter(F.col("size") <= 3)
    counted = B.itemset_counts(baskets, n, min_count=m, max_len=3)
    assert_same_rows(rows_of(small), rows_of(counted.select(*small.columns)))
    longest = fp.agg(F.max("size")).first()[0]
    if longest > 3:
        deeper = B.itemset_counts(baskets, n, min_count=m, max_len=longest).filter(F.col("size") > 3)
        assert_same_rows(rows_of(fp.filter(F.col("size") > 3)), rows_of(deeper.select(*fp.columns)))


def test_frequent_itemset_rules_brute_force(spark, sf001):
    rules = P.frequent_itemset_rules(spark, sf001, min_confidence=0.1)
    baskets = [set(r.items) for r in P.checkout_baskets(spark, sf001).collect()]
    n = len(baskets)
    for r in rules.orderBy(F.desc("lift")).limit(25).collect():
        s = set(r.antecedent) | {r.consequent}
        freq = sum(1 for b in baskets if s <= b)
        ante = sum(1 for b in baskets if set(r.antecedent) <= b)
        cons = sum(1 for b in baskets if r.consequent in b)
        assert r.freq == freq
        assert r.confidence == pytest.approx(freq / ante)
        assert r.lift == pytest.approx((freq / ante) / (cons / n))
        assert r.confidence >= 0.1
        assert r.antecedent == sorted(r.antecedent)


def test_store_distinct_estimate_within_error(spark, sf001):
    got = P.store_distinct_items_approx(spark, sf001).collect()
    baskets = P.all_baskets(spark, sf001)
    exact = {
        r.store_id: (r.baskets, r.items)
        for r in baskets.groupBy("store_id")
        .agg(F.count("*").alias("baskets"), F.size(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .collect()
    }
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, items = exact[r.store_id]
        assert r.baskets == n
        err = abs(r.distinct_items_estimate - items) / max(items, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(got)


def test_run_market_basket_writes_outputs(spark, sf0001, out_dir):
    res = P.run_market_basket_rules(spark, sf0001, out_dir)
    lines = spark.read.text(f"{out_dir}/baskets")
    assert lines.count() == res.n_baskets
    assert spark.read.parquet(f"{out_dir}/itemsets").count() == res.itemsets.count()
    assert res.rules.filter(F.col("antecedent_count") < 2).count() == 0


def test_run_parse_basket_lines_round_trip(spark, sf0001, out_dir):
    parsed = P.run_parse_basket_lines(spark, sf0001, out_dir)
    written = sorted(r.value for r in spark.read.text(f"{out_dir}/baskets").collect())
    assert written == sorted(",".join(r.items) for r in parsed.collect())


def test_odd_tables_run(spark, odd_dir):
    assert P.basket_association_rules(spark, odd_dir).count() >= 0
    assert P.basket_size_histogram(spark, odd_dir).agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_sku_mining_from_text_part_files(spark, sf001, out_dir):
    raw = spark.read.parquet(f"{sf001}/sku_baskets.parquet").dropDuplicates(["basket_id"])
    raw.select("line").repartition(3).write.text(f"{out_dir}/sku")
    from_lines = P.sku_frequent_itemsets_from_lines(spark, f"{out_dir}/sku")
    assert sorted(rows_of(from_lines)) == sorted(rows_of(P.sku_frequent_itemsets(spark, sf001)))


def test_sku_tokens_drop_empties(spark):
    df = spark.createDataFrame([(1, "K1  K2 K1 "), (2, " "), (3, "")], "basket_id long, line string")
    got = {r.basket_id: r.items for r in P.sku_baskets_from(df).collect()}
    assert got == {1: ["K1", "K2"]}


def test_pruning_join_path_matches_inline_path(spark, sf001):
    baskets = P.checkout_baskets(spark, sf001).select("basket_id", "items")
    n = baskets.count()
    m = B.min_count_for(0.004, n)
    inline = B.prune_rare_items(baskets, "basket_id", "items", m)
    joined = B.prune_rare_items(baskets, "basket_id", "items", m, max_inline=0)
    assert sorted(rows_of(inline)) == sorted(rows_of(joined.select(*inline.columns)))
