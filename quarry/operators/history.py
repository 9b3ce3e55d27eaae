"""What was known of a group before a given day, for features that don't look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_before(events: DataFrame, group: str, day: str, delivered: str, value: str, days: int = 30) -> DataFrame:
    """Per group and day with events: ``n`` and ``total``, the count and summed ``value`` of earlier known events.

    An event counts on the ``days`` days after its own, but only once it was
    delivered on an earlier day.  So each adds one to a running count when it
    becomes known and takes it away when it is too old; events are never joined
    with each other, and a busy group's running count has one row a day.
    """
    known = F.date_add(F.greatest(day, delivered), 1)
    expired = F.date_add(day, days + 1)
    steps = F.array(
        F.struct(F.col(day).alias("on"), F.lit(0).alias("step")),
        F.struct(known.alias("on"), F.lit(1).alias("step")),
        F.struct(expired.alias("on"), F.lit(-1).alias("step")),
    )
    # What is delivered too late for any day only marks its own day.
    steps = F.when(known < expired, steps).otherwise(F.slice(steps, 1, 1))
    changes = events.select(group, value, F.explode(steps).alias("x")).groupBy(group, F.col("x.on").alias(day)).agg(
        F.sum("x.step").alias("n"), F.sum(F.col("x.step") * F.col(value)).alias("total"), F.max(F.col("x.step") == 0).alias("has_events")
    )
    running = Window.partitionBy(group).orderBy(day)
    sums = changes.select(group, day, F.sum("n").over(running).alias("n"), F.sum("total").over(running).alias("total"), "has_events")
    return sums.where("has_events").drop("has_events")
