"""String expressions with the semantics of plain-text record files.

Text exported by JVM programs is usually cleaned with ``String.trim`` (which
strips every character up to U+0020, tabs included) and split with
``String.split`` (which keeps inner and leading empty pieces but drops trailing
ones).  Spark's ``trim`` strips spaces only and its ``split`` keeps trailing
empties, so these helpers express the JVM behaviour as native Column
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020: what String.trim removes at both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: str | Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, ...)."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def strip_control(c: str | Column) -> Column:
    """Alias of :func:`java_trim` for readability in SQL-like pipelines."""
    return java_trim(c)


def java_split(c: str | Column, sep: str = " ") -> Column:
    """Split on a literal separator, dropping trailing empty pieces.

    ``"a  b "`` split on a space gives ``["a", "", "b"]``; a string made only of
    separators, or the empty string, gives an empty array.
    """
    col = _col(c)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col, rf"(?:{quoted})+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def split_fields(c: str | Column, sep: str = "\t") -> tuple[Column, Column, Column]:
    """Return ``(has_sep, field0, field1)`` of a separated line.

    ``field1`` is the text between the first and second separator, or ``""``
    when the line has a single field; later fields are ignored.
    """
    col = _col(c)
    quoted = re.escape(sep)
    parts = F.split(col, quoted, -1)
    has_sep = F.instr(col, sep) > 0
    field0 = F.get(parts, 0)
    field1 = F.coalesce(F.get(parts, 1), F.lit(""))
    return has_sep, field0, field1


def render_list(arr: str | Column, open_: str = "[", close: str = "]", sep: str = ", ") -> Column:
    """Render an array of strings the way a JVM list prints: ``[a, b]``."""
    return F.concat(F.lit(open_), F.array_join(_col(arr), sep), F.lit(close))
