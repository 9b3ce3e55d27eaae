"""Credit, tumour, letter and home jobs: reference SQL, metric identities, model quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import cluster as C
from quarry.operators import metrics as M
from quarry.plans import homes, letters, tumors
from tests.helpers import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _pairwise_auc(rows):
    pos = [s for lab, s in rows if lab == 1.0]
    neg = [s for lab, s in rows if lab != 1.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_exact_and_binned_against_pairs(spark):
    # made-up scores with ties and a skewed label mix
    rows = [(1.0 if i % 7 in (0, 3) else 0.0, float((i * 37) % 23) + (0.5 if i % 5 == 0 else 0.0)) for i in range(400)]
    df = spark.createDataFrame(rows, "label double, score double")
    exact = _pairwise_auc(rows)
    assert M.roc_auc_exact(df, "label", "score") == pytest.approx(exact, abs=1e-12)
    binned = M.roc_auc_binned(df, "label", "score", bins=1000).first()
    assert binned.auc_estimate == pytest.approx(exact, abs=0.005)
    assert (binned.positives, binned.negatives) == (sum(r[0] == 1.0 for r in rows), sum(r[0] != 1.0 for r in rows))


def test_regression_metrics_against_python(spark):
    rows = [(float(i % 2), float((i * 3) % 4 > 1)) for i in range(50)]
    got = M.regression_metrics(spark.createDataFrame(rows, "label double, prediction double")).first()
    n = len(rows)
    m = sum(r[0] for r in rows) / n
    mse = sum((p - lab) ** 2 for lab, p in rows) / n
    assert got.mse == pytest.approx(mse)
    assert got.mae == pytest.approx(sum(abs(p - lab) for lab, p in rows) / n)
    assert got.r2 == pytest.approx(1 - mse * n / sum((lab - m) ** 2 for lab, _ in rows))
    assert got.explained_variance == pytest.approx(sum((p - m) ** 2 for _, p in rows) / n)


def test_class_metrics_and_weighted_rates(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0), (2.0, 2.0), (3.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    per = {r.label: r for r in M.class_metrics(df).collect()}
    assert per[1.0].predicted == 4 and per[1.0].true_pos == 2
    assert per[1.0].precision == pytest.approx(0.5) and per[1.0].recall == 1.0
    assert per[1.0].fpr == pytest.approx(2 / 5)
    assert per[3.0].true_pos == 0 and per[3.0].precision == 0.0 and per[3.0].recall == 0.0
    w = M.weighted_rates(M.class_metrics(df)).first()
    assert w.weighted_tpr == pytest.approx(sum(1 for a, b in rows if a == b) / len(rows))


@pytest.mark.parametrize("which, floor", [("diagnosis", 0.90), ("prognosis", 0.80)])
def test_elastic_logistic_quality(spark, data_root, out_dir, which, floor):
    res = tumors.run_elastic_logistic(spark, f"{data_root}/sf0.1", out_dir, which)
    acc = res.accuracy.first().accuracy
    share = res.scored.agg(F.avg("label")).first()[0]
    assert acc >= floor
    if which == "prognosis":
        assert acc > share


def test_letters_quality(spark, sf001):
    lr = letters.fit_letters_logistic(spark, sf001)
    assert lr.accuracy.first().accuracy >= 0.85
    assert lr.rates.agg(F.sum("actual")).first()[0] == lr.scored.count()
    assert lr.confusion.agg(F.sum("rows")).first()[0] == lr.scored.count()
    rf = letters.fit_letters_forest(spark, sf001)
    assert rf.accuracy.first().accuracy >= 0.75


def test_vote_breaks_ties_low(spark):
    from quarry.operators.models import vote

    df = spark.createDataFrame([(3.0, 1.0, 3.0, 1.0, 2.0), (4.0, 4.0, 0.0, 2.0, 2.0), (5.0, 5.0, 5.0, 1.0, 1.0)], "a double, b double, c double, d double, e double")
    assert [r.v for r in df.select(vote(["a", "b", "c", "d", "e"]).alias("v")).collect()] == [1.0, 2.0, 5.0]


def test_letter_quarantine_is_case_sensitive(spark):
    df = spark.createDataFrame([("A",), ("a",), ("?",), ("Z",)], "letter string")
    from quarry.operators.records import ordinal_label

    assert [r.x for r in df.select(ordinal_label("letter").alias("x")).collect()] == [0.0, None, None, 25.0]


def test_neighbourhood_laws(spark, sf001, out_dir):
    res = homes.run_home_neighbourhood_kmeans(spark, sf001, out_dir)
    pts = homes.home_points(spark, sf001)
    centres = [r.centre for r in res.centres.orderBy("cluster").collect()]
    again = C.assign_clusters(pts, centres).select("home_id", "cluster")
    assert sorted(rows_of(again)) == sorted(rows_of(res.assignments.select("home_id", "cluster")))
    mix = res.assignments.join(pts, "home_id").groupBy("cluster").agg(F.count("*").alias("n"), F.avg(F.col("features")[0]).alias("price"))
    got = {r.cluster: r for r in mix.collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for k, r in got.items():
        assert abs(centres[k][0] - r.price) <= 0.05 * r.price
    assert res.cost <= 0.15 * C.total_sum_of_squares(pts)
    pmml = " ".join(r.value for r in spark.read.text(f"{out_dir}/pmml").collect())
    assert "ClusteringModel" in pmml


def test_cost_curve_laws(spark, sf001):
    curve = {r.k: r.cost for r in homes.home_kmeans_cost_curve(spark, sf001).collect()}
    assert sorted(curve) == list(range(1, 9))
    ss = C.total_sum_of_squares(homes.home_points(spark, sf001))
    assert curve[1] == pytest.approx(ss, rel=1e-9)
    for k in range(2, 9):
        assert curve[k] <= 1.05 * curve[k - 1]
    assert curve[4] <= 0.15 * curve[1]


def test_fixed_centres_include_empty_cluster(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0]), (2, [10.0, 0.0]), (3, [0.1, 0.0])], "home_id long, features array<double>")
    assigned = C.assign_clusters(df, [[0.0, 0.0], [10.0, 0.0], [0.0, 0.0], [99.0, 99.0]])
    got = {r.home_id: (r.cluster, r.sq_distance) for r in assigned.collect()}
    assert got[1] == (0, 0.0) and got[2] == (1, 0.0) and got[3][0] == 0
    cost = {r.cluster: (r.homes, r.cost) for r in C.cluster_cost(assigned, 4).collect()}
    assert cost[2] == (0, 0.0) and cost[3] == (0, 0.0)


def test_metrics_on_degenerate_tables(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = M.regression_metrics(empty).first()
    assert r.n == 0 and r.mse is None
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0)], "label double, prediction double")
    assert M.regression_metrics(const).first().r2 is None
    assert M.accuracy(empty).first().accuracy == 0.0
    one_class = spark.createDataFrame([(1.0, 0.3), (1.0, 0.5)], "label double, score double")
    assert M.roc_auc_binned(one_class, "label", "score").first().auc_estimate is None


def test_point_writers_split_rows(spark, odd_dir, out_dir):
    ok, bad = tumors.run_labeled_points(spark, odd_dir, out_dir, "diagnosis")
    total = tumors.diagnosis_split(spark, odd_dir)
    assert ok.count() + bad.count() == sum(part.count() for part in total)
    ok, bad = tumors.run_labeled_points(spark, odd_dir, out_dir, "prognosis")
    assert all(len(r.features) == 32 for r in ok.collect())
    letters_ok, letters_bad = letters.run_letter_labeled_points(spark, odd_dir, out_dir)
    assert letters_ok.filter((F.col("label") < 0) | (F.col("label") > 25)).count() == 0
    assert letters_bad.filter(F.col("letter").rlike("^[A-Z]$")).count() == 0


def test_recurrence_curve_matches_products(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/tumor_prognosis.parquet").select("patient_id", "outcome", "time_months", "lymph_node_status").distinct().collect()
    groups: dict[str, list] = {}
    for r in rows:
        nodes = "unknown" if r.lymph_node_status is None else "some" if r.lymph_node_status else "none"
        groups.setdefault(nodes, []).append((r.time_months, r.outcome != "N"))
    want = []
    for nodes, seen in groups.items():
        free = 1.0
        for t in sorted({t for t, _ in seen}):
            at_risk, hits = sum(x >= t for x, _ in seen), sum(x == t and bad for x, bad in seen)
            free *= 1 - hits / at_risk
            want.append((nodes, t, at_risk, hits, free))
    assert_same_rows(rows_of(tumors.prognosis_recurrence_curve(spark, sf001)), want)


def test_price_estimates_do_not_see_the_home_itself(spark, sf001, tmp_path):
    found = homes.home_price_estimates(spark, sf001, str(tmp_path / "a"))
    errors = spark.read.parquet(str(tmp_path / "a" / "errors")).first()
    assert errors.n == found.count() == homes.home_points(spark, sf001).count()
    assert errors.r2 >= 0.8
    changed = spark.read.parquet(f"{sf001}/home_rows.parquet")
    one = found.agg(F.min("home_id")).first()[0]
    changed.withColumn("price", F.when(F.col("home_id") == one, 9e6).otherwise(F.col("price"))).coalesce(1).write.parquet(str(tmp_path / "t" / "home_rows.parquet"))
    again = homes.home_price_estimates(spark, str(tmp_path / "t"), str(tmp_path / "b"))
    before, after = (df.where(F.col("home_id") == one).first().estimated_price for df in (found, again))
    assert after == pytest.approx(before, rel=1e-6)


def test_confidence_threshold_is_the_lowest_good_enough(spark):
    # made-up readings: surer ones are right more often
    rows = [(i / 400, 1.0, float(i % 7 > 0 or i > 250)) for i in range(400)]
    df = spark.createDataFrame(rows, "confidence double, label double, prediction double")
    share = lambda t: [a == b for c, a, b in rows if c >= t]
    good = [k / 1000 for k in range(1001) if share(k / 1000) and sum(share(k / 1000)) >= 0.99 * len(share(k / 1000))]
    found = letters.confidence_threshold(df)
    assert share(found) == share(min(good))
    assert letters.confidence_threshold(df.withColumn("prediction", F.lit(0.0))) > 1
    assert letters.confidence_threshold(df.limit(0)) > 1


def test_letter_readings_cover_held_out_and_unlabelled_samples(spark, sf001, out_dir):
    readings = letters.letter_readings(spark, sf001, out_dir)
    rows = readings.collect()
    samples = {r.sample_id: r.letter for r in spark.read.parquet(f"{sf001}/letter_rows.parquet").collect()}
    known = {k for k, v in samples.items() if v in set(letters.LETTERS)}
    read = {r.sample_id: r for r in rows}
    assert len(read) == len(rows) and set(samples) - known <= set(read)
    assert 0.24 * len(known) < len(known & set(read)) < 0.36 * len(known)
    threshold = spark.read.parquet(f"{out_dir}/threshold").first().threshold
    assert all(r.letter == samples[r.sample_id] and r.review == (r.confidence < threshold) for r in rows)
    sure = [r for r in rows if r.sample_id in known and not r.review]
    assert len(sure) >= 0.7 * len(known & set(read)) and sum(r.reading == r.letter for r in sure) >= 0.95 * len(sure)
    assert spark.read.parquet(f"{out_dir}/review").count() == sum(r.review for r in rows)
