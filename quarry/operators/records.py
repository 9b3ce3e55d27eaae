"""Record-level operators: de-duplication, field parsing, labels, filters.

Inputs repeat some rows as exact copies under the same key, so every job
starts from :func:`distinct_by_key`.  All operators are single ``select`` /
``filter`` steps over Column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import split_fields

LETTERS = [chr(c) for c in range(ord("A"), ord("Z") + 1)]


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value; rows sharing a key are copies, so any one serves."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projection by name."""
    return df.select(*cols)


def parse_labeled_lines(
    df: DataFrame,
    col: str = "line",
    sep: str = "\t",
    class_col: str = "class",
    text_col: str = "text",
    has_sep_col: str | None = "has_tab",
) -> DataFrame:
    """Split ``class<sep>text`` lines: field 0 is the class, field 1 the text.

    A line without the separator keeps its whole value as the class and gets an
    empty text; ``has_sep_col`` records whether the separator was present.
    Anything after a second separator is ignored.
    """
    has_sep, field0, field1 = split_fields(col, sep)
    out = df.withColumn(class_col, field0).withColumn(text_col, field1)
    if has_sep_col:
        out = out.withColumn(has_sep_col, has_sep)
    return out


def binary_label(c: str | Column, positive: str, ignore_case: bool = False) -> Column:
    """1.0 where the value equals ``positive`` (optionally ignoring case), else 0.0."""
    col = F.col(c) if isinstance(c, str) else c
    if ignore_case:
        hit = F.lower(col) == F.lit(positive.lower())
    else:
        hit = col == F.lit(positive)
    return F.when(hit, 1.0).otherwise(0.0)


def threshold_label(c: str | Column, threshold: float = 60.0) -> Column:
    """1.0 when strictly above ``threshold``, else 0.0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > F.lit(threshold), 1.0).otherwise(0.0)


def ordinal_label(c: str | Column, classes: Sequence[str] = LETTERS) -> Column:
    """0-based position of the value in ``classes``; null when it is not there."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(x) for x in classes]), col)
    return F.when(pos > 0, (pos - 1).cast("double"))


def cast_and_rebase(df: DataFrame, cols: Sequence[str], one_based: Sequence[str], key: str | None = None) -> DataFrame:
    """Cast ``cols`` to double and subtract 1 from the one-based codes."""
    rebased = set(one_based)
    out = [F.col(key)] if key else []
    for c in cols:
        v = F.col(c).cast("double")
        out.append((v - 1.0).alias(c) if c in rebased else v.alias(c))
    return df.select(*out)


def parse_vectors(df: DataFrame, col: str = "value", sep: str = ",", out: str = "features", size: int | None = None) -> DataFrame:
    """Every field of a delimited numeric line becomes one array element.

    With ``size``, a line that isn't exactly so many finite numbers gives null.
    """
    if size is None:
        return df.withColumn(out, F.split(F.col(col), sep).cast("array<double>"))
    numbers = F.transform(F.split(F.col(col), sep, -1), lambda x: x.try_cast("double"))
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return df.withColumn(out, F.when((F.size(numbers) == size) & finite, numbers))


def labeled_points(
    df: DataFrame,
    label: Column,
    feature_cols: Sequence[str],
    key: str | None = None,
    pad_to: int | None = None,
    length: int | None = None,
) -> DataFrame:
    """A label and an array of numeric fields.

    ``length`` keeps only the first fields; ``pad_to`` zero-pads the array to
    that size (``length=28, pad_to=30`` gives 28 measurements and two zeros).
    """
    cols = list(feature_cols)[:length] if length is not None else list(feature_cols)
    feats = F.array(*[F.col(c).cast("double") for c in cols])
    if pad_to is not None and pad_to > len(cols):
        feats = F.concat(feats, F.array_repeat(F.lit(0.0), pad_to - len(cols)))
    cols = ([F.col(key)] if key else []) + [label.alias("label"), feats.alias("features")]
    return df.select(*cols)


def recast_column(df: DataFrame, col: str, type_: str) -> DataFrame:
    """Replace a column by its cast (for example an array rendered as a string)."""
    return df.withColumn(col, F.col(col).cast(type_))


def filter_class(df: DataFrame, col: str, value: str) -> DataFrame:
    """Exact, case-sensitive equality on a class column."""
    return df.filter(F.col(col) == F.lit(value))


def filter_above(df: DataFrame, col: str, bound: float = 0.0) -> DataFrame:
    """Rows whose value is strictly greater than ``bound``."""
    return df.filter(F.col(col) > F.lit(bound))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE`` on a column."""
    return df.filter(F.col(col).like(pattern))


def filter_nonempty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose field is null or empty."""
    return df.filter(F.length(F.col(col)) > 0)


def sql_filter(spark: SparkSession, df: DataFrame, view: str, where: str) -> DataFrame:
    """Register ``df`` as a temporary view and select its rows matching ``where``."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE {where}")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay and input order is kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by an explicit ordering (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def split_quarantine(df: DataFrame, reason: Column, key: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows on a nullable ``reason`` column: null is accepted.

    Returns ``(accepted, quarantine)``; the quarantine keeps the key columns and
    the reason, once per key (``df`` is expected to be de-duplicated already).
    """
    keys = [key] if isinstance(key, str) else list(key)
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(*keys, F.col("_reason").alias("reason"))
    return accepted, quarantine


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is false (null when all pass).

    ``rules`` is a list of ``(name, condition)``; a null condition counts as a failure.
    """
    expr = F.lit(None).cast("string")
    for name, cond in reversed(list(rules)):
        expr = F.when(F.coalesce(cond, F.lit(False)), expr).otherwise(F.lit(name))
    return expr


def split_words(df: DataFrame, col: str, sep: str = " ", out: str = "words") -> DataFrame:
    """Split on a literal separator keeping case and inner empty pieces, dropping trailing ones."""
    from quarry.functions.strings import java_split

    return df.withColumn(out, java_split(col, sep))


def render_tokens(df: DataFrame, col: str, sep: str = " ", out: str = "tokens") -> DataFrame:
    """Split, trim each piece, and render the list as ``[a, b]``."""
    from quarry.functions.strings import java_split, java_trim, render_list

    return df.withColumn(out, render_list(F.transform(java_split(col, sep), lambda x: java_trim(x))))
