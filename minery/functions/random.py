"""Repeatable random numbers as column expressions.

``rand(seed)`` depends on how rows are partitioned. These draws depend only on
the seed, a purpose tag and the row key, so a job gives the same answer on any
cluster layout. ``u = (h + 0.5) / 2^32`` where ``h`` is the first 8 hex digits
of ``md5(seed:tag:key)``; DuckDB computes the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed: int | str, *keys: Column | str, tag: str = "") -> Column:
    """An unsigned 32-bit hash of ``seed:tag:key...`` as a bigint in [0, 2^32)."""
    parts = [F.lit(f"{seed}:{tag}:" if tag else f"{seed}:")]
    for i, key in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.coalesce(F.col(key).cast("string") if isinstance(key, str)
                                else key.cast("string"), F.lit("")))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(seed: int | str, *keys: Column | str, tag: str = "") -> Column:
    """A uniform draw in (0, 1) fixed by the seed, the tag and the key columns."""
    return (hash32(seed, *keys, tag=tag).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
