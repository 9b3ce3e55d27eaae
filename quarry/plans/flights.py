"""Flight-delay jobs over ``flight_rows`` (one scheduled flight per row).

Flights are validated once (bad rows go to a quarantine with the first rule
they fail), labelled "delayed" when the departure delay exceeds an hour, and
encoded as an eight-slot schedule vector for a decision tree.  The split and
the rebalancing are keyed on ``flight_id``, so they are reproducible, and all
fitting happens on training flights only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import java_trim
from quarry.operators import features as FE
from quarry.operators import metrics as M
from quarry.operators import models as ML
from quarry.operators.history import known_before
from quarry.operators.joins import broadcast_if_small
from quarry.operators.records import distinct_by_key, first_failure, threshold_label
from quarry.operators.sampling import downsample_class, split_label
from quarry.sources.files import read_csv_by_header, read_table, write_lines, write_table
from quarry.sources.storage import stage_table

SPLIT_SEED = 12345
DOWNSAMPLE_SEED = 7
CATEGORY_COLUMNS = ("carrier", "origin", "dest")
# Feature slots in order; the three categorical slots hold frequency codes.
FEATURE_SLOTS = ("month_day", "week_day", "crs_dep_time", "crs_arr_time", "carrier_code", "crs_elapsed_time", "origin_code", "dest_code")

# Columns of the schedule feed's exports.
FEED_COLUMNS = (
    "flight_id long, fl_date date, day_of_month int, day_of_week int, carrier string, flight_num int, origin string, dest string, "
    "crs_dep_time int, crs_arr_time int, crs_elapsed_time double, dep_delay double, arr_delay_minutes double, distance double, "
    "cancelled int, loaded_at timestamp"
)

FORECAST_COLUMNS = "flight_id long, label double, prediction double, train_flights long, month date"

ACCEPTED_COLUMNS = (
    "flight_id", "label", "delay", "month_day", "week_day", "crs_dep_time", "crs_arr_time",
    "carrier", "crs_elapsed_time", "origin", "dest",
)


def airport_code(c: str) -> Column:
    """Airport code trimmed of surrounding control characters and upper-cased."""
    return F.upper(java_trim(F.col(c)))


def validation_rules() -> list[tuple[str, Column]]:
    """Ordered acceptance rules; a flight's quarantine reason is the first it fails."""
    return [
        ("missing_dep_delay", F.col("dep_delay").isNotNull()),
        ("missing_elapsed_time", F.col("crs_elapsed_time").isNotNull()),
        ("missing_carrier", F.col("carrier").isNotNull()),
        ("empty_origin", F.col("origin") != ""),
        ("empty_dest", F.col("dest") != ""),
    ]


def normalise(raw: DataFrame, *more: str) -> DataFrame:
    """Typed flight records with normalised airports and the delay label (not yet validated), and ``more`` columns as they are."""
    return raw.select(
        "flight_id",
        threshold_label("dep_delay", 60.0).alias("label"),
        F.col("dep_delay").alias("delay"),
        (F.col("day_of_month") - 1).cast("double").alias("month_day"),
        (F.col("day_of_week") - 1).cast("double").alias("week_day"),
        F.col("crs_dep_time").cast("double").alias("crs_dep_time"),
        F.col("crs_arr_time").cast("double").alias("crs_arr_time"),
        "carrier",
        "crs_elapsed_time",
        airport_code("origin").alias("origin"),
        airport_code("dest").alias("dest"),
        "dep_delay",
        "loaded_at",
        *more,
    )


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantine)`` for de-duplicated raw flight rows."""
    return split_by_rule(normalise(raw).withColumn("rule", first_failure(validation_rules())))


def split_by_rule(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = tagged.filter(F.col("rule").isNull()).select(*ACCEPTED_COLUMNS)
    quarantine = tagged.filter(F.col("rule").isNotNull()).select("flight_id", "rule")
    return accepted, quarantine


def load_flight_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the feed's CSV exports: writes ``flights/``, one row for each flight, and returns it.

    Columns are found by the names in each file's header.  Lines that can't be
    read, or have no flight_id, go to ``quarantine/`` as written.
    """
    schema = spark.createDataFrame([], FEED_COLUMNS).schema
    lines = stage_table(read_csv_by_header(spark, path, schema, key="flight_id"), "flight-lines")
    write_table(distinct_by_key(lines.where("line IS NULL").drop("line"), "flight_id"), f"{out_dir}/flights")
    write_lines(lines.where("line IS NOT NULL"), f"{out_dir}/quarantine", col="line")
    return spark.read.parquet(f"{out_dir}/flights")


def distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_by_key(read_table(spark, tables_dir, "flight_rows"), "flight_id")


def flight_delay_labels_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return validate(distinct_flights(spark, tables_dir))


def flight_delay_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights: typed fields, zero-based days and the over-an-hour label."""
    return flight_delay_labels_split(spark, tables_dir)[0]


def run_flight_delay_labels(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted flights and quarantined ids with their failed rule."""
    tagged = normalise(distinct_flights(spark, tables_dir)).withColumn("rule", first_failure(validation_rules()))
    accepted, quarantine = split_by_rule(stage_table(tagged, "tagged-flights"))
    write_table(accepted, f"{out_dir}/flights")
    write_table(quarantine, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/flights"), spark.read.parquet(f"{out_dir}/quarantine")


def flight_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ranked codes of carrier, origin and dest over accepted flights."""
    idx = FE.frequency_index(flight_delay_labels(spark, tables_dir), CATEGORY_COLUMNS)
    return idx.select("column_name", "value", F.col("rows").alias("flights"), "index")


def feature_stages() -> list:
    """Index the categories, turn codes into plain numbers, assemble eight slots.

    Codes are re-cast so they carry no nominal metadata: the tree then splits
    airports as ordered numbers instead of rejecting ~160 categories.
    """
    codes = ", ".join(f"CAST({c}_index AS DOUBLE) AS {c}_code" for c in CATEGORY_COLUMNS)
    return [
        FE.index_strings(CATEGORY_COLUMNS, "_index", handle_invalid="keep"),
        SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__"),
        FE.assemble_features(FEATURE_SLOTS, "features"),
    ]


def flight_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-slot feature vector and label of every accepted flight (indexes over all)."""
    from pyspark.ml import Pipeline

    accepted = flight_delay_labels(spark, tables_dir)
    model = Pipeline(stages=feature_stages()).fit(accepted)
    return model.transform(accepted).select("flight_id", "label", vector_to_array("features").alias("features"))


def flight_train_test_split(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """70/30 train/test assignment of accepted flights, fixed by ``(flight_id, seed)``."""
    accepted = flight_delay_labels(spark, tables_dir)
    return accepted.select("flight_id", split_label("flight_id", (0.7, 0.3), seed).alias("split"))


def flight_delay_downsample(spark: SparkSession, tables_dir: str, fraction: float = 0.15, seed: int = DOWNSAMPLE_SEED) -> DataFrame:
    """Every delayed flight and about ``fraction`` of on-time ones."""
    accepted = flight_delay_labels(spark, tables_dir)
    return downsample_class(accepted, "flight_id", "label", 0.0, fraction, seed).select("flight_id", "label")


def flight_delay_share_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights, delayed flights, delayed share and mean delay per origin."""
    accepted = flight_delay_labels(spark, tables_dir)
    return accepted.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("label").cast("long")).alias("delayed"),
        F.avg("label").alias("delayed_share"),
        F.avg("delay").alias("mean_delay"),
    )


def flight_delay_history(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each accepted flight with its airport's and carrier's delays of the last ``days`` days, as known before its own day.

    A flight counts from the day after both its own date and its delivery, so
    the features hold nothing that a forecast made the night before could not
    have used.  Without such flights the share is null.
    """
    flights = normalise(distinct_flights(spark, tables_dir), "fl_date").where(first_failure(validation_rules()).isNull())
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    flights = stage_table(flights.select("flight_id", "label", "fl_date", "carrier", "origin", delivered.alias("delivered")), "dated-flights")
    found = flights.select("flight_id", "label", "fl_date", "carrier", "origin")
    for group in ("origin", "carrier"):
        known = known_before(flights, group, "fl_date", "delivered", "label", days)
        share = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
        known = known.select(group, "fl_date", F.col("n").alias(f"{group}_flights"), share.alias(f"{group}_delayed_share"))
        found = found.join(broadcast_if_small(known), [group, "fl_date"])
    return found.select("flight_id", "label", "origin_flights", "origin_delayed_share", "carrier_flights", "carrier_delayed_share")


def flight_delay_share_by_carrier_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flights, delayed flights and delayed share per carrier and scheduled departure hour."""
    hour = F.floor(F.col("crs_dep_time") / 100).cast("int")
    return flight_delay_labels(spark, tables_dir).groupBy("carrier", hour.alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("label").cast("long")).alias("delayed"),
        F.avg("label").alias("delayed_share"),
    )


@dataclass
class DelayTree:
    model: PipelineModel
    train: DataFrame
    scored: DataFrame
    accuracy: DataFrame
    leaves: DataFrame


def fit_tree(train: DataFrame, seed: int = SPLIT_SEED, fraction: float = 0.15, max_depth: int = 5, max_bins: int = 32) -> tuple[PipelineModel, DataFrame]:
    """A delay tree learned from accepted flights, and the rebalanced flights it was fitted on."""
    from pyspark.ml import Pipeline

    indexes = Pipeline(stages=feature_stages()).fit(train)
    # Slots with few values, such as weekday and carrier, are split as categories.
    inputs = [c.removesuffix("_code") for c in FEATURE_SLOTS]
    slots = FE.index_categoricals("features", "slots", max_categories=20).fit(indexes.transform(FE.every_value(train, inputs)))
    encoder = PipelineModel(stages=[*indexes.stages, slots])
    # Rebalanced before they are encoded, and stored, as the tree goes over them several times.
    balanced = encoder.transform(downsample_class(train, "flight_id", "label", 0.0, fraction, DOWNSAMPLE_SEED))
    balanced = stage_table(balanced.select("flight_id", "label", "slots"), "balanced-flights")
    tree = ML.decision_tree(max_depth=max_depth, max_bins=max_bins, seed=seed, features="slots").fit(balanced)
    return PipelineModel(stages=[*encoder.stages, tree]), balanced


def fit_delay_tree(
    spark: SparkSession,
    tables_dir: str,
    seed: int = SPLIT_SEED,
    fraction: float = 0.15,
    max_depth: int = 5,
    max_bins: int = 32,
) -> DelayTree:
    """Split, fit indexes on training flights, rebalance them, fit the tree, score the test flights.

    The validated flights are staged once as a table: the indexer fit, the
    tree's passes and the scoring then read it instead of re-running the
    de-duplication and validation each time.
    """
    accepted = stage_table(flight_delay_labels(spark, tables_dir), "accepted_flights")
    tagged = accepted.withColumn("split", split_label("flight_id", (0.7, 0.3), seed))
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")
    model, balanced = fit_tree(train, seed, fraction, max_depth, max_bins)
    scored = model.transform(test).select("flight_id", "label", "prediction")
    leaves = ML.tree_leaf_report(model.stages[-1], balanced)
    return DelayTree(model, balanced, scored, M.accuracy(scored), leaves)


def flight_delay_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the rebalanced delay tree: ``flight_id, label, prediction``."""
    return fit_delay_tree(spark, tables_dir).scored


def flight_tree_leaf_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows and delayed share per leaf of the fitted delay tree."""
    return fit_delay_tree(spark, tables_dir).leaves


def run_flight_delay_tree(spark: SparkSession, tables_dir: str, out_dir: str) -> DelayTree:
    """Fit and save the delay-tree pipeline; write predictions and the leaf report."""
    res = fit_delay_tree(spark, tables_dir)
    res.model.write().overwrite().save(f"{out_dir}/model")
    write_table(res.scored, f"{out_dir}/predictions")
    write_table(res.leaves, f"{out_dir}/leaves")
    write_table(M.accuracy(spark.read.parquet(f"{out_dir}/predictions")), f"{out_dir}/accuracy")
    return res


def flight_delay_backtest(spark: SparkSession, tables_dir: str, out_dir: str, parallelism: int = 4) -> DataFrame:
    """How well the delay tree would have forecast each month, had it been refitted on the month's first day.

    A month's model learns from the flights that were over and delivered (UTC)
    before it began; months without any are left out.  Writes every forecast
    under ``forecasts/``, a folder a month, and the summary that it returns under
    ``months/``.  Flights without a date are never forecast, and those without a
    delivery time never learned from.
    """
    flights = normalise(distinct_flights(spark, tables_dir), "fl_date").where(first_failure(validation_rules()).isNull())
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    known = F.when(F.col("fl_date").isNotNull() & delivered.isNotNull(), F.greatest("fl_date", delivered))
    flights = flights.withColumns({"month": F.trunc("fl_date", "MM"), "known_from": F.add_months(F.trunc(known, "MM"), 1)})
    flights = stage_table(flights.select(*ACCEPTED_COLUMNS, "month", "known_from"), "flights-by-month")
    months = [r.month for r in flights.where("month IS NOT NULL").select("month").distinct().orderBy("month").collect()]
    gained = {r.known_from: r["count"] for r in flights.where("known_from IS NOT NULL").groupBy("known_from").count().collect()}

    def forecast(month: date) -> None:
        known_flights = sum(n for start, n in gained.items() if start <= month)
        if known_flights:
            model, _ = fit_tree(flights.where(F.col("known_from") <= F.lit(month)))
            scored = model.transform(flights.where(F.col("month") == F.lit(month)))
            scored = scored.select("flight_id", "label", "prediction", F.lit(known_flights).cast("long").alias("train_flights"))
            write_table(scored, f"{out_dir}/forecasts/month={month}")

    write_table(spark.createDataFrame([], FORECAST_COLUMNS), f"{out_dir}/forecasts", partition_by=["month"])
    # A target for each month, as threads that share one also share, and overwrite, Spark's properties of the running query.
    forecasts = [inheritable_thread_target(spark)(partial(forecast, month)) for month in months]
    with ThreadPool(parallelism) as pool:
        pool.map(lambda run: run(), forecasts, chunksize=1)
    late, flagged = F.col("label") == 1.0, F.col("prediction") == 1.0
    forecasts = spark.read.schema(FORECAST_COLUMNS).parquet(f"{out_dir}/forecasts")
    summary = forecasts.groupBy("month", "train_flights").agg(
        F.count("*").alias("flights"), F.count_if(late).alias("delayed"), F.count_if(flagged).alias("flagged"), F.count_if(late & flagged).alias("hits")
    )
    write_table(summary, f"{out_dir}/months")
    return spark.read.parquet(f"{out_dir}/months")


def flight_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after its flight date each flight row was delivered.

    One row per lag in days: ``lag_days, flights, share, cumulative_share``.
    The cumulative share tells how long a streaming job must wait (its
    watermark) to have seen a given fraction of the rows.  The window runs
    over the per-lag table, whose size is the range of lags, not the data.
    """
    from pyspark.sql import Window

    flights = distinct_flights(spark, tables_dir)
    lag = F.datediff(F.to_date("loaded_at"), F.col("fl_date")).alias("lag_days")
    per_lag = flights.groupBy(lag).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy())
    running = F.sum("flights").over(Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_lag.select("lag_days", "flights", (F.col("flights") / total).alias("share"), (running / total).alias("cumulative_share"))
