"""Streaming versions of the counting and scoring jobs.

* Running per-product basket counts and per-label message counts: keyed
  de-duplication (each id counts once, even if redelivered after a restart),
  then a complete-mode aggregation published after every micro-batch.
* Spam and flight-delay scoring: a pipeline model trained beforehand on a
  batch read is loaded and applied to arriving rows, once per id.

Each job takes a ``work`` folder for its checkpoint, model and outputs, and
resumes where it stopped when called again with the same one.  Without it, the
job starts afresh in a new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import split_fields
from quarry.operators.baskets import basket_items
from quarry.operators.records import first_failure
from quarry.plans import flights as FL
from quarry.plans import messages as MS
from quarry.sources.storage import new_folder
from quarry.streaming.common import is_directory, latest_snapshot, merged_changes, prefer_rocksdb_state, run_available, snapshot_writer, table_stream


def basket_item_counts_stream(lines: DataFrame) -> DataFrame:
    """Baskets per item over a stream of basket lines, each basket_id counted once."""
    baskets = lines.dropDuplicates(["basket_id"]).select(basket_items("line").alias("items"))
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))


def run_basket_item_counts(spark: SparkSession, folder: str, work: str, name: str | None = "basket_lines", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process what has arrived in ``folder`` and return the current counts."""
    prefer_rocksdb_state(spark)
    counts = basket_item_counts_stream(table_stream(spark, folder, name, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(snapshot_writer(f"{work}/counts"))
    )
    run_available(writer)
    return latest_snapshot(spark, f"{work}/counts").select("item", F.col("baskets").cast("long"))


def stream_basket_item_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running baskets-per-product counts over ``basket_lines`` read as a stream."""
    return run_basket_item_counts(spark, tables_dir, work or new_folder(spark, "stream_basket_item_counts"))


def message_class_counts_stream(lines: DataFrame) -> DataFrame:
    """Messages per numeric label over a stream of lines, each msg_id counted once."""
    has_tab, cls, _ = split_fields("line", "\t")
    m = lines.dropDuplicates(["msg_id"]).filter(has_tab)
    label = F.when(F.lower(cls) == "spam", 1.0).otherwise(0.0)
    return m.groupBy(label.alias("label_double")).agg(F.count(F.lit(1)).alias("messages"))


def run_message_class_counts(spark: SparkSession, folder: str, work: str, name: str | None = "sms_lines", max_files_per_trigger: int | None = None) -> DataFrame:
    prefer_rocksdb_state(spark)
    counts = message_class_counts_stream(table_stream(spark, folder, name, max_files_per_trigger))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(snapshot_writer(f"{work}/counts"))
    )
    run_available(writer)
    return latest_snapshot(spark, f"{work}/counts").select("label_double", F.col("messages").cast("long"))


def stream_message_class_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running message counts per label over ``sms_lines`` read as a stream."""
    return run_message_class_counts(spark, tables_dir, work or new_folder(spark, "stream_message_class_counts"))


def run_airport_daily_delays(spark: SparkSession, folder: str, work: str, name: str | None = "flight_rows", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the flights that have arrived in ``folder`` and return every airport's days so far.

    Each flight_id counts once, on its own date, however late it is delivered.
    A micro-batch publishes only the days that it changed.
    """
    prefer_rocksdb_state(spark)
    rows = table_stream(spark, folder, name, max_files_per_trigger).dropDuplicates(["flight_id"])
    flights = FL.normalise(rows, "fl_date").where(first_failure(FL.validation_rules()).isNull())
    days = flights.groupBy("fl_date", "origin").agg(F.count(F.lit(1)).alias("flights"), F.sum(F.col("label").cast("long")).alias("delayed"))
    writer = days.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(snapshot_writer(f"{work}/days"))
    run_available(writer)
    merged = merged_changes(spark, f"{work}/days", ["fl_date", "origin"])
    return merged.withColumn("delayed_share", F.col("delayed") / F.col("flights"))


def stream_airport_daily_delays(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each airport's daily share of flights over an hour late, over ``flight_rows`` read as a stream."""
    return run_airport_daily_delays(spark, tables_dir, work or new_folder(spark, "stream_airport_daily_delays"))


def _trained(spark: SparkSession, path: str, train) -> str:
    """The folder of a saved model; it is trained only if none is there, so a model that can't be read is an error."""
    if not is_directory(spark, f"{path}/metadata"):
        train(path)
    return path


def run_spam_scoring(spark: SparkSession, folder: str, work: str, model_path: str, name: str | None = "sms_lines", max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving messages with the saved spam filter; each msg_id once.

    Scores go to a Parquet file sink, whose commit log makes the appends
    exactly-once across restarts.
    """
    prefer_rocksdb_state(spark)
    model = PipelineModel.load(model_path)
    lines = table_stream(spark, folder, name, max_files_per_trigger).dropDuplicates(["msg_id"])
    has_tab, _, text = split_fields("line", "\t")
    msgs = lines.select("msg_id", F.when(has_tab, text).otherwise(F.col("line")).alias("text"))
    scored = model.transform(msgs).select(
        "msg_id", F.get(vector_to_array("probability"), 1).alias("probability"), "prediction"
    )
    writer = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/scores")
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    run_available(writer)
    return spark.read.parquet(f"{work}/scores")


def stream_spam_scoring(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Spam probability per message of ``sms_lines`` read as a stream.

    The filter is trained once on a batch read and saved under the work
    folder; later runs load it rather than refit.
    """
    w = work or new_folder(spark, "stream_spam_scoring")
    model_path = _trained(spark, f"{w}/model", lambda p: MS.run_spam_filter_tfidf(spark, tables_dir, p))
    return run_spam_scoring(spark, tables_dir, w, model_path)


def run_flight_scoring(spark: SparkSession, folder: str, work: str, model_path: str, name: str | None = "flight_rows", max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving flights, quarantine rejects and score the rest; each flight_id once.

    Both outputs of a micro-batch are written under its batch id, so a
    replayed batch replaces its own files.
    """
    prefer_rocksdb_state(spark)
    model = PipelineModel.load(model_path)
    rows = table_stream(spark, folder, name, max_files_per_trigger)
    # Rows are shuffled by id, so columns that no later step reads are dropped first.
    rows = rows.drop("fl_date", "flight_num", "arr_delay_minutes", "distance", "cancelled").dropDuplicates(["flight_id"])
    tagged = FL.normalise(rows).withColumn("rule", first_failure(FL.validation_rules()))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.filter(F.col("rule").isNull()).select(*FL.ACCEPTED_COLUMNS)
            model.transform(ok).select("flight_id", "prediction").write.mode("overwrite").parquet(f"{work}/predictions/batch={batch_id}")
            batch.filter(F.col("rule").isNotNull()).select("flight_id", "rule").write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = tagged.writeStream.outputMode("append").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write)
    run_available(writer)
    return spark.read.parquet(f"{work}/predictions").drop("batch")


def stream_flight_delay_scoring(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Delay predictions for ``flight_rows`` read as a stream, with the saved delay tree."""
    w = work or new_folder(spark, "stream_flight_delay_scoring")
    model_path = _trained(spark, f"{w}/model", lambda p: FL.fit_delay_tree(spark, tables_dir).model.write().overwrite().save(p))
    return run_flight_scoring(spark, tables_dir, w, model_path)
