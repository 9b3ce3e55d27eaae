"""Remove lines that many documents repeat, keeping a bitmap of kept lines per document.

Only a 64-bit key, the document id and the line's position are shuffled, never
text.  Lines are dealt out by ranges of (key, slice of documents), so that a
line found in a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines per word of a keep bitmap.
WORD = 64


def line_key(line: Column) -> Column:
    """The line without outer white space and with ASCII letters in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lines_of(text: Column) -> Column:
    """Lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, slices: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, ``n_lines``, ``n_dropped`` and ``keep``, a compressed bitmap of kept lines.

    A line is dropped if its key has at least ``min_chars`` code points and is
    found in at least ``min_docs`` documents; with ``keep_first`` the first such
    line, by document id and position, stays.  ``keep`` is null if all lines
    stay; else it maps the index of each 64-line word that has dropped lines to
    its bits, set for lines that stay.  A null or empty text is one empty line.
    Ids are taken as unique: rows that share one count as one document.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keyed = lines.select("id", "pos", line_key(F.col("line")).alias("text")).where(F.length("text") >= min_chars)
    keyed = keyed.select("id", "pos", F.xxhash64("text").alias("key"), F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice"))

    # Within a slice, lines of a key come in order of document and position.
    group = Window.partitionBy("key", "slice")
    ranked = (
        keyed.repartitionByRange("key", "slice")
        .withColumn("before", F.lag("id").over(group.orderBy("id", "pos")))
        .withColumn("new", (F.col("before").isNull() | (F.col("before") != F.col("id"))).cast("long"))
    )
    # One row for each key and slice, so that a key's rows here are few.
    parts = ranked.groupBy("key", "slice").agg(F.sum("new").alias("n"), F.min(F.struct("id", "pos")).alias("first"))
    key = Window.partitionBy("key")
    common = parts.select("key", "slice", F.sum("n").over(key).alias("docs"), F.min("first").over(key).alias("first"))
    dropped = keyed.join(common.where(F.col("docs") >= min_docs), ["key", "slice"])
    if keep_first:
        dropped = dropped.where(F.struct("id", "pos") != F.col("first"))

    bit = F.expr(f"shiftleft(1L, pos % {WORD})")
    words = dropped.groupBy("id", F.floor(F.col("pos") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("gone"), F.count("*").alias("n"))
    entry = F.struct("word", F.bitwise_not("gone").alias("bits"))
    bitmaps = words.groupBy("id").agg(F.sum("n").alias("n_dropped"), F.map_from_entries(F.collect_list(entry)).alias("keep"))
    sizes = docs.select(F.col(id_col).alias("id"), F.size(lines_of(F.col(text_col))).cast("long").alias("n_lines"))
    found = sizes.join(bitmaps, "id", "left")
    return found.select(F.col("id").alias(id_col), "n_lines", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), "keep")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines that ``keep`` of :func:`repeated_lines` marks, joined again."""
    stays = F.filter(lines_of(text), lambda _, i: F.coalesce(F.getbit(keep[F.floor(i / WORD).cast("int")], i % WORD) == 1, F.lit(True)))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(stays, "\n"))
