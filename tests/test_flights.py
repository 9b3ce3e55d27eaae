"""Flight jobs: reference SQL, split and rebalancing properties, the delay tree."""

from __future__ import annotations

import math
import threading
import time

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import features as FE
from quarry.plans import flights as P
from quarry.plans import flights_sql as S
from tests.helpers import assert_matches_sql, duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.flight_delay_labels, S.FLIGHT_DELAY_LABELS_SQL),
        (P.flight_category_index, S.FLIGHT_CATEGORY_INDEX_SQL),
        (P.flight_feature_vectors, S.FLIGHT_FEATURE_VECTORS_SQL),
        (P.flight_train_test_split, S.FLIGHT_TRAIN_TEST_SPLIT_SQL),
        (P.flight_delay_downsample, S.FLIGHT_DELAY_DOWNSAMPLE_SQL),
        (P.flight_delay_share_by_origin, S.FLIGHT_DELAY_SHARE_BY_ORIGIN_SQL),
        (P.flight_delivery_lag, S.FLIGHT_DELIVERY_LAG_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_matches_sql(job(spark, sf001), con, sql)


def test_quarantine_reasons_are_first_failures(spark):
    rows = [
        (1, None, 10.0, "AA", "ABC", "DEF"),
        (2, 5.0, None, None, "", "DEF"),
        (3, 5.0, 10.0, None, "", ""),
        (4, 5.0, 10.0, "AA", " \t", "DEF"),
        (5, 5.0, 10.0, "AA", "abc ", ""),
        (6, 61.0, 10.0, "AA", " abc", "def"),
    ]
    df = spark.createDataFrame(rows, "flight_id long, dep_delay double, crs_elapsed_time double, carrier string, origin string, dest string")
    df = df.select("*", F.lit(3).alias("day_of_month"), F.lit(1).alias("day_of_week"), F.lit(745).alias("crs_dep_time"),
                   F.lit(900).alias("crs_arr_time"), F.current_timestamp().alias("loaded_at"))
    acc, q = P.validate(df)
    reasons = {r.flight_id: r.rule for r in q.collect()}
    assert reasons == {1: "missing_dep_delay", 2: "missing_elapsed_time", 3: "missing_carrier", 4: "empty_origin", 5: "empty_dest"}
    (ok,) = acc.collect()
    assert (ok.flight_id, ok.label, ok.origin, ok.dest, ok.month_day, ok.week_day) == (6, 1.0, "ABC", "DEF", 2.0, 0.0)


def test_split_share_and_stability(spark, sf001):
    split = P.flight_train_test_split(spark, sf001)
    n = split.count()
    test_share = split.filter(F.col("split") == "test").count() / n
    assert abs(test_share - 0.3) <= 4 * math.sqrt(0.21 / n)
    again = P.flight_delay_labels(spark, sf001).repartition(5, "origin")
    from quarry.operators.sampling import split_label

    a = sorted(rows_of(split))
    b = sorted(rows_of(again.select("flight_id", split_label("flight_id", (0.7, 0.3), P.SPLIT_SEED).alias("split"))))
    assert a == b


def test_downsample_share(spark, sf001):
    kept = P.flight_delay_downsample(spark, sf001)
    acc = P.flight_delay_labels(spark, sf001)
    n_on_time = acc.filter("label = 0").count()
    assert kept.filter("label = 1").count() == acc.filter("label = 1").count()
    share = kept.filter("label = 0").count() / n_on_time
    assert abs(share - 0.15) <= 4 * math.sqrt(0.1275 / n_on_time)


def test_delay_tree_quality_and_saved_model(spark, sf001, out_dir):
    res = P.run_flight_delay_tree(spark, sf001, out_dir)
    s = res.scored
    base = s.agg(F.avg("label")).first()[0]
    flagged = s.filter("prediction = 1.0")
    assert flagged.count() > 0
    assert flagged.agg(F.avg("label")).first()[0] >= 1.2 * base
    # the report's leaves cover every training row
    assert res.leaves.agg(F.sum("rows")).first()[0] == res.train.count()
    acc = res.accuracy.first()
    assert acc.accuracy + acc.test_error == pytest.approx(1.0)
    assert "feature 1 in {" in res.model.stages[-1].toDebugString or "feature 4 in {" in res.model.stages[-1].toDebugString  # weekday or carrier
    loaded = PipelineModel.load(f"{out_dir}/model")
    test = P.flight_delay_labels(spark, sf001).join(s.select("flight_id"), "flight_id")
    again = loaded.transform(test).select("flight_id", "prediction")
    assert sorted(rows_of(again)) == sorted(rows_of(s.select("flight_id", "prediction")))


def test_unseen_categories_get_extra_index(spark, sf001):
    from pyspark.ml import Pipeline

    acc = P.flight_delay_labels(spark, sf001)
    model = Pipeline(stages=P.feature_stages()).fit(acc.filter(F.col("origin") != "ZZZ"))
    row = acc.limit(1).withColumn("origin", F.lit("ZZZ"))
    code = model.transform(row).select("origin_code").first()[0]
    n_origins = acc.select("origin").distinct().count()
    assert code == n_origins


def test_odd_tables_run(spark, odd_dir):
    acc, q = P.flight_delay_labels_split(spark, odd_dir)
    assert acc.count() + q.count() == P.distinct_flights(spark, odd_dir).count()


def test_label_writer_splits_every_flight(spark, sf0001, out_dir):
    acc, q = P.run_flight_delay_labels(spark, sf0001, out_dir)
    assert acc.count() + q.count() == P.distinct_flights(spark, sf0001).count()
    assert acc.join(q, "flight_id").count() == 0


def test_delay_share_by_carrier_and_hour_counts_every_accepted_flight(spark, sf001):
    rows = P.flight_delay_share_by_carrier_hour(spark, sf001).collect()
    assert sum(r.flights for r in rows) == P.flight_delay_labels(spark, sf001).count()
    assert all(0 <= r.dep_hour <= 24 and abs(r.delayed_share - r.delayed / r.flights) < 1e-12 for r in rows)


def test_split_keeps_a_space_before_a_final_line_break(spark):
    from quarry.functions import java_split

    rows = spark.createDataFrame([("win now \r",), ("a b  ",)], "line string").select(java_split("line").alias("x")).collect()
    assert [r.x for r in rows] == [["win", "now", "\r"], ["a", "b"]]


def test_delay_history_matches_comparison_of_all_days(spark, sf001):
    assert_matches_sql(P.flight_delay_history(spark, sf001), duck(sf001), S.FLIGHT_DELAY_HISTORY_SQL)


def test_monthly_backtest_learns_only_from_what_was_known(spark, sf001, out_dir):
    got = P.flight_delay_backtest(spark, sf001, out_dir)
    con = duck(sf001)
    con.execute(f"CREATE TABLE accepted AS SELECT DISTINCT a.flight_id, a.label, f.fl_date, f.loaded_at FROM ({S.FLIGHT_DELAY_LABELS_SQL}) a JOIN flight_rows f USING (flight_id)")
    want = """
        SELECT month, (SELECT count(*) FROM accepted WHERE fl_date < month AND loaded_at < month) AS train_flights, flights, delayed
        FROM (SELECT date_trunc('month', fl_date)::DATE AS month, count(*) AS flights, count(*) FILTER (label = 1) AS delayed FROM accepted GROUP BY 1)
        WHERE train_flights > 0"""
    assert_matches_sql(got.select("month", "train_flights", "flights", "delayed"), con, want)
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    total = got.agg(*(F.sum(c).alias(c) for c in ("flights", "delayed", "flagged", "hits"))).first()
    assert forecasts.count() == forecasts.select("flight_id").distinct().count() == total.flights
    assert forecasts.where("prediction = 1 AND label = 1").count() == total.hits
    assert total.hits / total.flagged >= 1.05 * total.delayed / total.flights


def test_every_value_of_a_column_is_kept_in_few_rows(spark):
    rows = spark.createDataFrame([(k % 7, f"v{k % 3}") for k in range(100)], "a int, b string")
    kept = FE.every_value(rows, ["a", "b"]).collect()
    assert len(kept) == 7
    assert {r.a for r in kept} == set(range(7)) and {r.b for r in kept} == {"v0", "v1", "v2"}


def test_tree_passes_over_stored_rebalanced_flights(spark, sf0001):
    train = P.flight_delay_labels(spark, sf0001)
    model, balanced = P.fit_tree(train)
    assert balanced.inputFiles() and all("balanced-flights" in f for f in balanced.inputFiles())
    over_all = FE.index_categoricals("features", "slots", max_categories=20).fit(PipelineModel(model.stages[:-2]).transform(train))
    assert model.stages[-2].categoryMaps == over_all.categoryMaps


def test_monthly_forecasts_do_not_share_query_properties(spark, sf0001, out_dir, monkeypatch):
    kept = []

    class Never:
        def transform(self, flights):
            return flights.withColumn("prediction", F.lit(0.0))

    def fit(train):
        own = str(len(kept)) + threading.current_thread().name
        spark.sparkContext.setLocalProperty("test.month", own)
        time.sleep(0.3)
        kept.append(spark.sparkContext.getLocalProperty("test.month") == own)
        return Never(), train

    monkeypatch.setattr(P, "fit_tree", fit)
    P.flight_delay_backtest(spark, sf0001, out_dir)
    assert len(kept) > 1 and all(kept)
