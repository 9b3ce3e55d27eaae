"""Readers and writers for the formats the jobs exchange.

All readers are lazy DataFrame scans, so Catalyst prunes columns and pushes
filters into them; all writers are distributed (one part file per task).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.storage import stage_table


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, col: str = "value") -> DataFrame:
    """One row per line of a text file, folder of part files, or glob."""
    return spark.read.text(path).withColumnRenamed("value", col)


def read_whole_files(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """One ``(path, content)`` row per file.

    Text files are read with ``wholetext``; ``binary=True`` reads any file as
    bytes (with its ``length``).  Each file is one row, so a single file must
    fit in one task's memory; use :func:`read_lines` for large files.
    """
    if binary:
        return (
            spark.read.format("binaryFile")
            .load(path)
            .select("path", "length", "content")
        )
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = False,
    schema: StructType | str | None = None,
    sep: str = ",",
) -> DataFrame:
    """CSV with or without a header; every column is a string unless a schema is given."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType, key: str | None = None, sep: str = ",") -> DataFrame:
    """Typed records of CSV files whose columns may stand in any order, with unreadable lines beside them.

    Each file's first line names its columns; names that ``schema`` lacks are
    ignored.  An empty field is null.  ``line`` is null for a record and holds
    the text as written where a field doesn't fit its type, ``key`` is empty,
    the number of fields is wrong, or the file's first line lacks a column of ``schema`` (then
    for all its lines, the first included).  A record is one line.
    """
    source = F.col("_metadata.file_path")
    lines = spark.read.text(path).select("value", source.alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("row", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "row").alias("header"))
    names = F.split("header", re.escape(sep), -1)
    known = F.size(F.array_except(F.array(*(F.lit(c) for c in schema.names)), names)) == 0
    # A row for each file, of which Spark's file index keeps a list anyway.
    headers = stage_table(first.where(known), "csv-headers")
    tagged = lines.select("value", "file").join(F.broadcast(headers), "file", "left").where("header IS NULL OR value <> header")

    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    found = tagged.where("header IS NULL").select(*nothing, F.col("value").alias("line"))
    types = {f.name: f.dataType.simpleString() for f in schema}
    for row in headers.select("header").distinct().collect():  # the orders that columns come in
        columns = row.header.split(sep)
        fields = [f"`{c}` {types[c]}" if c in types else f"`_unused_{k}` string" for k, c in enumerate(columns)]
        parsed = F.from_csv("value", ", ".join([*fields, "line string"]), {"sep": sep, "columnNameOfCorruptRecord": "line", "mode": "PERMISSIVE"})
        records = tagged.where(F.col("header") == row.header).select("value", F.inline(F.array(parsed)))
        if key:
            records = records.withColumn("line", F.when(F.col(key).isNull(), F.col("value")).otherwise(F.col("line")))
        found = found.unionByName(records.select(*(F.when(F.col("line").isNull(), F.col(c)).alias(c) for c in schema.names), "line"))
    return found


def write_lines(df: DataFrame, path: str, col: str | None = None, mode: str = "overwrite") -> None:
    """Write one text line per row.

    ``col`` names a string column to write; without it the row's columns are
    cast to strings and joined with commas.  Array columns print as ``[a, b]``.
    """
    if col is None:
        parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
        out = df.select(F.concat_ws(",", *parts).alias("value"))
    else:
        out = df.select(F.col(col).cast("string").alias("value"))
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing an earlier run's output by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
