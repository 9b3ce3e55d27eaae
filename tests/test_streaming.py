"""Streaming jobs: staged arrival, redelivery and restart give the batch answer once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.keys import hash_unit
from quarry.operators import baskets as B
from quarry.plans import baskets as PB
from quarry.plans import flights as PF
from quarry.plans import messages as PM
from quarry.streaming import jobs as S
from tests.helpers import assert_same_rows, rows_of


def _stage(spark, tables_dir, name, folder, part, seed=3):
    """Write one of three id-keyed parts of a table into ``folder``; part 3 also resends part 1."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    key = df.columns[0]
    u = hash_unit(key, seed)
    if part == 1:
        chunk = df.filter(u < 0.4)
    elif part == 2:
        chunk = df.filter((u >= 0.4) & (u < 0.7))
    else:
        chunk = df.filter(u >= 0.7).unionByName(df.filter(u < 0.4))
    chunk.repartition(2).write.mode("append").parquet(folder)


def test_basket_counts_survive_restart(spark, sf0001, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _stage(spark, sf0001, "basket_lines", src, 1)
    first = S.run_basket_item_counts(spark, src, work, name=None, max_files_per_trigger=1)
    assert first.count() > 0
    _stage(spark, sf0001, "basket_lines", src, 2)
    _stage(spark, sf0001, "basket_lines", src, 3)
    final = S.run_basket_item_counts(spark, src, work, name=None, max_files_per_trigger=1)
    expected = B.item_basket_counts(PB.checkout_baskets(spark, sf0001))
    assert_same_rows(rows_of(final), rows_of(expected.select("item", "baskets")))
    again = S.run_basket_item_counts(spark, src, work, name=None)
    assert_same_rows(rows_of(again), rows_of(final))


def test_message_counts_survive_restart(spark, sf0001, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _stage(spark, sf0001, "sms_lines", src, 1)
    S.run_message_class_counts(spark, src, work, name=None)
    _stage(spark, sf0001, "sms_lines", src, 3)
    _stage(spark, sf0001, "sms_lines", src, 2)
    final = S.run_message_class_counts(spark, src, work, name=None, max_files_per_trigger=2)
    batch = PM.message_class_counts(spark, sf0001).groupBy("label_double").agg(F.sum("messages").alias("messages"))
    assert_same_rows(rows_of(final), rows_of(batch))


def test_spam_scoring_once_per_message(spark, sf0001, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    model = str(tmp_path / "model")
    PM.run_spam_filter_tfidf(spark, sf0001, model)
    _stage(spark, sf0001, "sms_lines", src, 1)
    S.run_spam_scoring(spark, src, work, model, name=None)
    _stage(spark, sf0001, "sms_lines", src, 2)
    _stage(spark, sf0001, "sms_lines", src, 3)
    scores = S.run_spam_scoring(spark, src, work, model, name=None)
    n = PM.messages(spark, sf0001).count()
    assert scores.count() == n
    assert scores.select("msg_id").distinct().count() == n
    labelled = PM.labelled_messages(spark, sf0001).select("msg_id", "label")
    acc = scores.join(labelled, "msg_id").agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.90


def test_flight_scoring_once_per_flight(spark, sf0001, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    model = str(tmp_path / "model")
    PF.fit_delay_tree(spark, f"{sf0001}").model.write().overwrite().save(model)
    _stage(spark, sf0001, "flight_rows", src, 1)
    S.run_flight_scoring(spark, src, work, model, name=None)
    _stage(spark, sf0001, "flight_rows", src, 3)
    _stage(spark, sf0001, "flight_rows", src, 2)
    preds = S.run_flight_scoring(spark, src, work, model, name=None)
    accepted, quarantine = PF.flight_delay_labels_split(spark, sf0001)
    assert sorted(r.flight_id for r in preds.collect()) == sorted(r.flight_id for r in accepted.select("flight_id").collect())
    q = spark.read.parquet(f"{work}/quarantine").drop("batch")
    assert_same_rows(rows_of(q), rows_of(quarantine))


def test_airport_days_count_late_and_repeated_flights_once(spark, sf0001, tmp_path):
    from quarry.plans import flights_sql
    from tests.helpers import assert_matches_sql, duck

    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    _stage(spark, sf0001, "flight_rows", src, 1)
    early = S.run_airport_daily_delays(spark, src, work, name=None, max_files_per_trigger=1)
    assert early.count() > 0
    published = spark.read.parquet(f"{work}/days")
    _stage(spark, sf0001, "flight_rows", src, 3)
    _stage(spark, sf0001, "flight_rows", src, 2)
    final = S.run_airport_daily_delays(spark, src, work, name=None, max_files_per_trigger=1)
    assert_matches_sql(final.select("fl_date", "origin", "flights", "delayed", "delayed_share"), duck(sf0001), flights_sql.AIRPORT_DAILY_DELAYS_SQL)
    # A batch publishes the days that it changed, not all of them.
    last = spark.read.parquet(f"{work}/days").groupBy("epoch").count().orderBy("epoch").collect()
    assert published.count() > 0 and min(r["count"] for r in last) < final.count()


def test_replaced_table_is_read_again(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/sms_lines.parquet")
    for part in (rows.limit(20), rows):
        part.write.mode("overwrite").parquet(str(tmp_path / "sms_lines.parquet"))
        counts = S.stream_message_class_counts(spark, str(tmp_path))
        want = part.dropDuplicates(["msg_id"]).where("line LIKE '%\t%'").count()
        assert counts.agg(F.sum("messages")).first()[0] == want


def test_unreadable_model_is_an_error(spark, sf0001, tmp_path):
    (tmp_path / "model" / "metadata").mkdir(parents=True)
    (tmp_path / "model" / "metadata" / "part-00000").write_text("damaged\n")
    with pytest.raises(Exception):
        S.stream_spam_scoring(spark, sf0001, work=str(tmp_path))
    assert (tmp_path / "model" / "metadata" / "part-00000").read_text() == "damaged\n"


def test_registered_stream_jobs_use_checkpoint_root(spark, sf0001):
    counts = S.stream_message_class_counts(spark, sf0001)
    assert counts.agg(F.sum("messages")).first()[0] == PM.messages(spark, sf0001).filter("has_tab").count()


def test_stream_results_match_reference_sql(spark, sf001, tmp_path):
    from quarry.plans import baskets_sql, messages_sql
    from tests.helpers import assert_matches_sql, duck

    con = duck(sf001)
    assert_matches_sql(S.stream_basket_item_counts(spark, sf001, work=str(tmp_path / "b")), con, baskets_sql.STREAM_BASKET_ITEM_COUNTS_SQL)
    assert_matches_sql(S.stream_message_class_counts(spark, sf001, work=str(tmp_path / "m")), con, messages_sql.STREAM_MESSAGE_CLASS_COUNTS_SQL)


def test_stream_reads_table_stored_as_folder(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    spark.read.parquet(f"{sf0001}/sms_lines.parquet").repartition(3).write.parquet(str(tables / "sms_lines.parquet"))
    counts = S.stream_message_class_counts(spark, str(tables), work=str(tmp_path / "w"))
    assert counts.agg(F.sum("messages")).first()[0] == PM.messages(spark, sf0001).filter("has_tab").count()
