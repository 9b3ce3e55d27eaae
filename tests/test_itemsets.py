"""Itemsets mined in many blocks, and the jobs built on them."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from quarry.operators import baskets as B
from quarry.operators import itemsets
from quarry.plans import baskets as P
from tests.helpers import rows_of


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK_BASKETS", 200)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_blocks_find_what_fp_growth_finds(spark, sf0001, small_blocks):
    baskets = P.checkout_baskets(spark, sf0001)
    grown = FPGrowth(itemsCol="items", minSupport=0.01).fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    found = B.frequent_itemsets(baskets, baskets.count(), min_support=0.01).select("items", "freq")
    assert sorted(rows_of(found)) == sorted(rows_of(grown))


def test_rules_do_not_depend_on_blocks(spark, sf0001, monkeypatch):
    rules = P.frequent_itemset_rules(spark, sf0001)
    monkeypatch.setattr(itemsets, "BLOCK_BASKETS", 200)
    assert sorted(rows_of(P.frequent_itemset_rules(spark, sf0001))) == sorted(rows_of(rules))


def test_recommendations_need_no_shuffle(spark, sf0001):
    assert "Exchange" not in plan_of(P.basket_recommendations(spark, sf0001))


def test_backtest_joins_no_cases(spark, sf0001):
    assert "Join" not in plan_of(P.basket_recommendation_backtest(spark, sf0001))


def test_group_counts_with_a_floor_match_all_counts(spark, sf0001, small_blocks):
    baskets = P.checkout_baskets(spark, sf0001).withColumn("store_id", F.when(F.col("store_id") == 101, 1).otherwise(2))
    sizes = {r.store_id: r["count"] for r in baskets.groupBy("store_id").count().collect()}
    every = B.grouped_itemset_counts(baskets, "store_id").collect()
    want = sorted(tuple(r) for r in every if r.freq >= math.ceil(0.02 * sizes[r.store_id]))
    per_store = spark.createDataFrame(list(sizes.items()), "store_id int, n long")
    found = B.grouped_itemset_counts(baskets, "store_id", group_sizes=per_store, min_support=0.02)
    assert sorted(tuple(r) for r in found.collect()) == want
