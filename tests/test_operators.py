"""Unit tests of the record, source, text and feature operators on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators import features as FE
from quarry.operators import records as R
from quarry.operators.sampling import downsample_class, train_test_split
from quarry.sources import files as S


def test_csv_round_trip_with_and_without_header(spark, out_dir):
    df = spark.createDataFrame([("1", "a b", "2.5"), ("2", "", None)], "id string, name string, x string")
    df.write.option("header", True).csv(f"{out_dir}/h")
    df.write.csv(f"{out_dir}/n")
    with_header = S.read_csv(spark, f"{out_dir}/h", header=True)
    assert with_header.columns == ["id", "name", "x"]
    assert all(t == "string" for _, t in with_header.dtypes)
    typed = S.read_csv(spark, f"{out_dir}/n", schema="id long, name string, x double")
    got = sorted((r.id, r.x) for r in typed.collect())
    assert got == [(1, 2.5), (2, None)]


def test_write_lines_renders_rows(spark, out_dir):
    df = spark.createDataFrame([(1, ["a", "b"], None), (2, [], 3.0)], "k long, items array<string>, v double")
    S.write_lines(df, f"{out_dir}/l")
    lines = sorted(r.value for r in S.read_lines(spark, f"{out_dir}/l").collect())
    assert lines == ["1,[a, b],null", "2,[],3.0"]


def test_parse_labeled_lines_fields(spark):
    df = spark.createDataFrame([("spam\thello\textra",), ("ham\t",), ("notab",), ("\tx",)], "line string")
    rows = R.parse_labeled_lines(df, "line").collect()
    got = [(r["class"], r.text, r.has_tab) for r in rows]
    assert got == [("spam", "hello", True), ("ham", "", True), ("notab", "", False), ("", "x", True)]


def test_labels(spark):
    df = spark.createDataFrame([("spam", 61.0, "B"), ("SPAM", 60.0, "b"), ("ham", None, " B")], "c string, d double, g string")
    got = df.select(
        R.binary_label("c", "spam", ignore_case=True).alias("a"),
        R.binary_label("g", "B").alias("b"),
        R.threshold_label("d", 60.0).alias("t"),
    ).collect()
    assert [(r.a, r.b, r.t) for r in got] == [(1.0, 1.0, 1.0), (1.0, 0.0, 0.0), (0.0, 0.0, 0.0)]


def test_cast_and_rebase_and_vectors(spark):
    df = spark.createDataFrame([(7, "1", "3", "2.5,1,0")], "k long, a string, b string, v string")
    got = R.cast_and_rebase(df, ["a", "b"], ["b"], key="k").first()
    assert (got.k, got.a, got.b) == (7, 1.0, 2.0)
    assert R.parse_vectors(df, "v").first().features == [2.5, 1.0, 0.0]
    pts = R.labeled_points(df, F.lit(1.0), ["a", "b"], key="k", pad_to=4).first()
    assert pts.features == [1.0, 3.0, 0.0, 0.0]
    short = R.labeled_points(df, F.lit(0.0), ["a", "b"], length=1, pad_to=2).first()
    assert short.features == [1.0, 0.0] and short.label == 0.0


def test_filters_union_first_rows_and_sql(spark):
    df = spark.createDataFrame([(1, "spam\tx", 0.5), (2, "ham\tspam", 0.0), (3, "", -1.0), (4, None, 2.0)], "k long, line string, s double")
    assert [r.k for r in R.filter_like(df, "line", "%spam%").collect()] == [1, 2]
    assert [r.k for r in R.filter_nonempty(df, "line").collect()] == [1, 2]
    assert [r.k for r in R.filter_above(df, "s", 0.0).collect()] == [1, 4]
    assert [r.k for r in R.filter_class(df, "line", "ham\tspam").collect()] == [2]
    assert R.union_all(df, df).count() == 8
    assert [r.k for r in R.first_rows(df, 2, [F.desc("s")]).collect()] == [4, 1]
    assert sorted(r.k for r in R.sql_filter(spark, df, "t_ops", "s >= 0.5").collect()) == [1, 4]
    assert R.select_columns(df, ["s", "k"]).columns == ["s", "k"]
    assert R.recast_column(df, "k", "string").dtypes[0] == ("k", "string")


def test_distinct_by_key_and_quarantine(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 5.0), (3, 7.0)], "k long, v double")
    d = R.distinct_by_key(df, "k")
    assert d.count() == 3
    ok, bad = R.split_quarantine(d, R.first_failure([("missing_v", F.col("v").isNotNull()), ("small_v", F.col("v") > 6)]), "k")
    assert sorted((r.k, r.reason) for r in bad.collect()) == [(1, "missing_v"), (2, "small_v")]
    assert [r.k for r in ok.collect()] == [3]


def test_counting_operators(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "c string, x int")
    r = A.count_rows(df, big=F.col("x") > 1).first()
    assert (r.total, r.big) == (3, 2)
    assert sorted((r.c, r["count"]) for r in A.count_by(df, ["c"]).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in A.sql_count_by(spark, df, "t_counts", "c").collect()) == [("a", 2), ("b", 1)]


def test_index_strings_ties_and_unseen(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model = FE.index_strings(["v"]).fit(df)
    assert list(model.labelsArray[0]) == ["c", "a", "b"]
    unseen = model.transform(spark.createDataFrame([("z",)], "v string")).first().v_index
    assert unseen == 3.0
    back = FE.index_to_label("v_index", "v_back", model.labelsArray[0]).transform(model.transform(df))
    assert [r.v_back for r in back.collect()] == ["b", "a", "c", "c"]


def test_vector_indexer_and_plain_vectors(spark):
    df = spark.createDataFrame([(1.0, 5.0), (0.0, 6.0), (3.0, 7.0), (0.0, 8.0), (1.0, 9.0)], "a double, b double")
    vec = FE.assemble_features(["a", "b"], "f").transform(df)
    idx = FE.index_categoricals("f", "g", max_categories=3).fit(vec)
    assert set(idx.categoryMaps) == {0}
    assert idx.categoryMaps[0][0.0] == 0
    plain = vec.select(FE.plain_vector("f").alias("p"))
    assert plain.schema["p"].metadata == {}
    assert [list(r.p) for r in plain.collect()][0] == [1.0, 5.0]
    counted = FE.frequency_index(spark.createDataFrame([("x", "p"), ("y", "p"), ("y", "q")], "a string, b string"), ["a", "b"])
    got = sorted((r["column_name"], r["value"], r["rows"], r["index"]) for r in counted.collect())
    assert got == [("a", "x", 1, 1.0), ("a", "y", 2, 0.0), ("b", "p", 2, 0.0), ("b", "q", 1, 1.0)]


def test_keyed_split_and_downsample(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 5 == 0).cast("double").alias("label"))
    train, test = train_test_split(df, "k", (0.7, 0.3), 11)
    assert train.count() + test.count() == 20000
    assert train.join(test, "k").count() == 0
    assert abs(test.count() / 20000 - 0.3) < 0.02
    kept = downsample_class(df, "k", "label", 0.0, 0.15, 3)
    assert kept.filter("label = 1").count() == 4000
    assert abs(kept.filter("label = 0").count() / 16000 - 0.15) < 0.02
    again = downsample_class(df.repartition(7), "k", "label", 0.0, 0.15, 3)
    assert sorted(r.k for r in again.collect()) == sorted(r.k for r in kept.collect())


def test_split_and_render_operators(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",)], "t string")
    got = [(r.words, r.tokens) for r in R.render_tokens(R.split_words(df, "t"), "t").collect()]
    assert got == [(["", "a", "", "b"], "[, a, , b]"), ([], "[]")]


def test_spam_filter_with_bucket_selection(spark, sf001):
    from quarry.plans import messages as PM

    res = PM.fit_spam_filter(spark, sf001, select_top=10)
    assert res.model.stages[-2].selectedFeatures is not None and len(res.model.stages[-2].selectedFeatures) == 10
    assert res.accuracy.first().accuracy > 0.8


def test_rank_by_frequency_over_many_partitions(spark):
    values = ["ham"] * 5 + ["spam"] * 3 + [None] * 3 + [f"w{k:02d}" for k in range(40)] + ["w07"]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(6)
    got = {r.v: r["rank"] for r in FE.rank_by_frequency(df, "v", "rank").collect()}
    rest = [f"w{k:02d}" for k in range(40) if k != 7]
    assert got == {v: k for k, v in enumerate(["ham", None, "spam", "w07", *rest])}
