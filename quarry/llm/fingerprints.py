"""I-Match fingerprints: hashes of the mid-frequency terms of a text.

Terms that are very common or very rare across the corpus say little about what
a text is.  The rest, sorted and distinct, are hashed for several random subsets
of the lexicon; texts that share most terms share many of these hashes.

The lexicon is a bitmap over hashed terms.  Its size is fixed, so it can be part
of the query whatever the size of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Terms are told apart by this many bits of their hash.
TERM_BITS = 18
#: Lexicon subsets for each of the two sampling rates of a fingerprint.
SUBSETS = 32
_DIGITS = 4


def _terms(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"))


def _number(term: Column) -> Column:
    return F.xxhash64(term).bitwiseAND(F.lit((1 << TERM_BITS) - 1))


def term_band(docs: DataFrame, text_col: str = "text", low: float = 0.005, high: float = 0.1) -> Column:
    """Bitmap of the terms found in at least ``low`` and at most ``high`` of all documents, as an array of 64-bit words.

    Few words are needed: a bit for each of 2**18 term numbers.  Terms that share
    a number are counted together.
    """
    found = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).where("term <> ''").select(_number(F.col("term")).alias("number"))
    counts, n = found.groupBy("number").count(), docs.count()
    inside = counts.where(F.col("count").between(low * n, high * n))
    words = inside.groupBy((F.col("number") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(number % 64 AS int))")).alias("bits"))
    bitmap = np.zeros((1 << TERM_BITS) // 64, np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return F.lit(bitmap)


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns as output of a generator, so that lambdas that use them don't compute them again for each element."""
    return rows.select("*", F.explode(F.array(F.struct(*(c.alias(k) for k, c in columns.items())))).alias("once")).select(*rows.columns, "once.*")


def _fingerprint(rows: DataFrame, band: Column) -> DataFrame:
    """Replace the column ``text`` by its ``print``: a level, then a hash for each subset at two sampling rates.

    At level ``n`` the 32 subsets are disjoint and hold each term with a chance
    of 1 in 32 * 2**n.  The level follows the number of terms, so that a subset
    has about one of them.  A subset without terms gives zeros.
    """
    inside = lambda t: F.getbit(F.get(band, (t / 64).cast("int")), (t % 64).cast("int")) == 1
    rows = _once(rows, numbers=F.array_distinct(F.transform(F.filter(_terms(F.col("text")), lambda t: t != ""), _number)))
    rows = _once(rows, within=F.array_sort(F.filter("numbers", inside)))
    rows = _once(rows, terms=F.when(F.size("within") > 0, F.col("within")).otherwise(F.array_sort("numbers")))
    rows = _once(rows, level=F.greatest(F.floor(F.log2(F.greatest(F.size("terms"), F.lit(1)) / SUBSETS)), F.lit(0)).cast("int"))

    rows = _once(rows, rate=F.lit(SUBSETS) * F.pow(F.lit(2), "level").cast("long"))

    def drawn(turn: int) -> Column:  # terms of any subset, below the number of their subset
        cell = lambda t: F.xxhash64(t, F.col("level") + turn).bitwiseAND(F.col("rate") * (turn + 1) - 1)
        return F.filter(F.transform("terms", lambda t: cell(t) * (1 << TERM_BITS) + t), lambda x: x < SUBSETS << TERM_BITS)

    rows = _once(rows, drawn_0=drawn(0), drawn_1=drawn(1))

    def hashes(turn: int) -> Column:
        def one(k: Column) -> Column:
            mine = F.filter(f"drawn_{turn}", lambda x: F.shiftright(x, TERM_BITS) == k)
            return F.when(F.size(mine) == 0, F.lit("0" * _DIGITS)).otherwise(F.right(F.concat(F.lit("0" * _DIGITS), F.hex(F.xxhash64(mine))), F.lit(_DIGITS)))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one), "")

    return rows.select("row", F.concat(F.lpad(F.col("level").cast("string"), 2, "0"), hashes(0), hashes(1)).alias("print"))


def with_fingerprints(rows: DataFrame, band: Column, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps the new names to the text columns.

    Equal texts have equal fingerprints; so have texts with the same kept terms.
    A text without any term in the band is known by all its terms.  Null, empty
    and blank texts share one fingerprint.
    """
    for name, text in texts.items():
        found = _fingerprint(rows.select(F.struct("*").alias("row"), F.col(text).alias("text")), band)
        rows = found.select("row.*", F.col("print").alias(name))
    return rows


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes (0 to 1) among subsets in which either text has terms, at the rates both fingerprints have."""
    shift = (F.left(b, F.lit(2)).cast("int") - F.left(a, F.lit(2)).cast("int")) * SUBSETS
    part = lambda text, k: F.substr(text, k * _DIGITS + 3, F.lit(_DIGITS))
    common = F.filter(F.sequence(F.lit(0), F.lit(2 * SUBSETS - 1)), lambda k: (k >= shift) & (k - shift < 2 * SUBSETS))
    empty = "0" * _DIGITS
    used = F.filter(common, lambda k: (part(a, k) != empty) | (part(b, k - shift) != empty))
    same = F.filter(used, lambda k: part(a, k) == part(b, k - shift))
    return F.when(a == b, 1.0).otherwise(F.size(same) / F.greatest(F.size(used), F.lit(1)))


def _sliced(rows: DataFrame, slices: int) -> DataFrame:
    """Number about ``slices`` ranges of ``id`` with about as many rows each in a column ``slice``."""
    slices, number = max(slices, 2), F.col("id").cast("double")
    bounds = rows.select(number.alias("id")).approxQuantile("id", [k / slices for k in range(1, slices)], 0.25 / slices)
    splits = [-math.inf, *sorted(set(bounds or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol="number", outputCol="slice").transform(rows.withColumn("number", number)).drop("number")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_rows: int = 2000, most_slices: int = 10_000) -> DataFrame:
    """Rows (id, text, next_id, next_text): each text with that of the next lower id; the lowest id is followed by the highest.

    Ids are whole numbers and unique.  They are cut at quantiles into slices of
    about as many rows each, however uneven the ids are; a slice also gets the
    first row of the one below, so no order over all rows is needed.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    n, high = rows.agg(F.count("*"), F.max("id")).first()
    rows = _sliced(rows, min(-(-n // slice_rows), most_slices))
    tops = rows.groupBy("slice").agg(F.max("id").alias("top"))  # few enough to broadcast
    below = F.coalesce(F.lag("top").over(Window.orderBy("slice")), F.lit(high))
    guests = rows.drop("slice").join(F.broadcast(tops.select("slice", below.alias("id"))), "id").select("id", "text", "slice", F.lit(True).alias("guest"))
    order = Window.partitionBy("slice").orderBy("guest", F.desc("id"))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests)
    both = both.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("id", "text")}).where("NOT guest")
    return both.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_id", "next_text")
