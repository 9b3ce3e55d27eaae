"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.collocations import collocations
from quarry.llm.contamination import contaminated
from quarry.llm.exact_duplicates import exact_duplicates
from quarry.llm.fingerprints import likeness, term_band, with_fingerprints, with_next
from quarry.llm.lines import kept_text, repeated_lines
from quarry.llm.mixing import mix_sources, words_of
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.periodic_runs import periodic_runs
from quarry.llm.repeats import kept_bytes, repeated_bytes
from quarry.llm.secret_scan import KINDS, scan_secrets
from quarry.llm.token_counts import count_tokens
from quarry.llm.toxicity import SpanModel, fit_toxicity, score_toxicity
from quarry.llm.warc import derive_records
from quarry.sources import read_table
from quarry.sources.storage import stage_table

#: Documents longer than this many tokens don't fit one training sequence.
SEQUENCE_TOKENS = 2048


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document: counts by plain pattern, and all spans as text with a digest of the plain ones."""
    found = scan_secrets(read_table(spark, tables, "documents"))
    plain = KINDS[:3]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*plain))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in plain), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often the words of each document are used in a mix of 1.5 times the corpus."""
    pieces, documents = mix_sources(read_table(spark, tables, "documents"))
    taken = pieces.groupBy("doc_id").agg(F.sum(words_of(F.col("text"))).alias("taken"))
    return documents.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _held_out(doc_id: str = "doc_id"):
    """One document in five is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> SpanModel:
    """A model fitted on labelled documents that aren't held out."""
    labels = read_table(spark, tables, "labels").where(~_held_out()).select("doc_id", "toxic")
    return fit_toxicity(read_table(spark, tables, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on four fifths of the labelled ones."""
    scored = score_toxicity(read_table(spark, tables, "documents"), toxicity_model(spark, tables))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, tables, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def document_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    kept = docs.join(repeated_lines(docs, min_docs=10), "doc_id")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Metadata and plain-text records of every stored page."""
    return derive_records(read_table(spark, tables, "pages"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document, and how far they tell an edited copy from another document.

    The edited copy has the last third of its characters replaced by the start
    of the next document.
    """
    docs = read_table(spark, tables, "documents")
    rows = with_next(docs).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next_text", third))
    rows = rows.select("doc_id", "n_chars", "next_id", "text", edited.alias("edited"))
    prints = with_fingerprints(rows, term_band(docs), {"fingerprint": "text", "edited_fingerprint": "edited"})
    prints = stage_table(prints.withColumn("edited_sha256", F.sha2("edited", 256)).drop("text", "edited"), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    near = {f"near_{kind}": likeness(F.col("fingerprint"), F.col(f"{kind}_fingerprint")) for kind in ("edited", "next")}
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    return prints.join(following, "next_id").select(*columns, *(c.alias(k) for k, c in near.items()))


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    found = kept_bytes(repeated_bytes(read_table(spark, tables, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with equal texts, of which the newest, with the largest id, stays."""
    return exact_duplicates(read_table(spark, tables, "documents"), keep_largest=True)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("under"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.under")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
        F.expr("(1000 * longest.length) div -longest.under").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables, "documents"))
