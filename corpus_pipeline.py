"""From raw documents to a training mix.

Each stage gets the documents that the one before it kept, as written to disk,
and returns the columns of ``documents``; the last returns the mix.

Ids are taken as unique.  Documents without text, null or empty, pass as they
are, but count as near duplicates of each other, so one of them reaches the mix,
which takes nothing from it.  Other columns may hold nulls.  No documents give
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import contaminated
from quarry.llm.lines import kept_text, repeated_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.queries import toxicity_model
from quarry.llm.toxicity import score_toxicity
from quarry.sources import read_table
from quarry.sources.storage import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    scores = score_toxicity(docs, toxicity_model(spark, tables))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents; of a line that ten or more of them share, only the first one stays."""
    found = docs.join(repeated_lines(docs, min_docs=10, keep_first=True).select("doc_id", "keep"), "doc_id", "left")
    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(kept_text(F.col("text"), F.col("keep")))
    changed = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the least id of each class of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = contaminated(docs, read_table(spark, tables, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Blocks of words drawn from the sources by weight; a row for each document that a block takes words from."""
    return mix_sources(docs, block=512)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing and rereading what each returns."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
