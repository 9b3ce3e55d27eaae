"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Lookup tables built here have a few
# columns, so this keeps a broadcast well under the executor-memory budget.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count is one cheap job over an already-aggregated table; when the side
    is larger than ``max_rows`` the join falls back to a shuffle join, which
    adaptive execution may still convert at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
