"""Deterministic per-row randomness keyed on a record id.

``randomSplit`` and ``sample`` depend on partitioning and row order, so a rerun
after a repartition (or an executor loss that changes task layout) can assign a
row differently.  Hashing ``seed:key`` instead gives every record the same
uniform draw wherever and whenever it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def hash_unit(key: str | Column, seed: int) -> Column:
    """Uniform value in [0, 1) from the first 32 bits of ``md5(seed:key)``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_32)
