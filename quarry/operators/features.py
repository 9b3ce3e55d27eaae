"""Tabular feature stages: string indexing, vector assembly, categorical slots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.storage import stage_table


def index_strings(cols: Sequence[str], suffix: str = "_index", handle_invalid: str = "keep") -> StringIndexer:
    """One multi-column indexer: most frequent value gets 0, ties alphabetical.

    ``handle_invalid="keep"`` gives values unseen at fit time one extra index.
    """
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}{suffix}" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def number_rows(df: DataFrame, order: Sequence[Column], number_col: str) -> DataFrame:
    """Number all rows from 0 in an order that has no ties.

    Rows are sorted across partitions and each partition starts where the one
    before it ends, so there may be any number of them; only the partitions'
    sizes meet in one task.
    """
    placed = stage_table(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "numbered-rows")
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    numbered = placed.withColumn("_within", within).join(sizes.select("_part", before.alias("_before")), "_part")
    return numbered.withColumn(number_col, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")


def rank_by_frequency(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    """Distinct values of ``column`` with their rank from 0: most frequent first, ties in order of the value.

    Null counts as a value.
    """
    order = [F.desc("_n"), F.asc(column)]
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return number_rows(counts, order, rank_col).select(column, rank_col)


def index_to_label(input_col: str, output_col: str, labels: Sequence[str]) -> IndexToString:
    """Map predicted indexes back to their labels."""
    return IndexToString(inputCol=input_col, outputCol=output_col, labels=list(labels))


def assemble_features(cols: Sequence[str], output_col: str = "features") -> VectorAssembler:
    """Pack numeric columns into one vector, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output_col, handleInvalid="error")


def index_categoricals(input_col: str, output_col: str, max_categories: int = 4) -> VectorIndexer:
    """Recode vector slots with at most ``max_categories`` distinct values as categories."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="keep")


def every_value(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """As few rows as hold every value, other than null, that each of the columns takes in ``df``.

    For columns with few distinct values each: these meet in one row.
    """
    values = df.agg(*(F.collect_set(c).alias(c) for c in cols))
    places = F.explode(F.sequence(F.lit(0), F.greatest(*(F.size(c) for c in cols)) - 1))
    return values.select("*", places.alias("_place")).select(*(F.get(c, F.col("_place") % F.size(c)).alias(c) for c in cols))


def plain_vector(c: str | Column) -> Column:
    """The same vector without ML attribute metadata.

    Trees treat slots tagged as nominal as categorical and reject those with
    more categories than ``maxBins``; re-wrapping the values drops the tags so
    every slot is split as an ordered number.
    """
    return array_to_vector(vector_to_array(c))


def to_vector(c: str | Column) -> Column:
    """An ``array<double>`` column as an ML dense vector."""
    return array_to_vector(c)


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency-ranked codes for several columns: ``column_name, value, rows, index``.

    The columns are stacked into one ``(column_name, value)`` table and counted
    in a single aggregation; ranking runs per column over its distinct values.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("cv")
    ).select("cv.column_name", "cv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select("column_name", "value", "rows", (F.row_number().over(w) - 1).cast("double").alias("index"))


def chi_square_select(features: str, label: str, top: int, output_col: str = "selected"):
    """Keep the ``top`` features most dependent on the label by a chi-square test.

    Every distinct feature value is a category (Spark's categorical test
    allows up to 10,000 distinct values per feature and label).
    """
    from pyspark.ml.feature import UnivariateFeatureSelector

    return (
        UnivariateFeatureSelector(featuresCol=features, labelCol=label, outputCol=output_col, selectionMode="numTopFeatures")
        .setFeatureType("categorical")
        .setLabelType("categorical")
        .setSelectionThreshold(top)
    )
