"""One row per key.

All choices are aggregations keyed by the table key (``max_by`` / ``max`` on a
struct ordering), so Spark combines map-side before the shuffle and no group
is ever collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order`` then by the remaining columns
    in table order, NULL lowest.

    Exact repeats collapse automatically (equal rows give the same maximum).
    """
    ordering = order + [c for c in df.columns if c not in order and c not in keys]
    fields = {c: f"_{i}" for i, c in enumerate(ordering)}
    best = F.max(F.struct(*[F.col(c).alias(fields[c]) for c in ordering])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*[(F.col(c) if c in keys else F.col("_best")[fields[c]]).alias(c) for c in df.columns])


def keep_latest(df: DataFrame, keys: list[str], priority: list) -> DataFrame:
    """Per key, the row with the greatest ``priority`` struct (e.g. latest batch, then later line)."""
    values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*values), F.struct(*priority)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def first_delivery(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per ``key``: the one with the earliest ``arrival`` (redeliveries dropped)."""
    values = [c for c in df.columns if c != key]
    winner = F.min_by(F.struct(*values), F.col(arrival)).alias("_w")
    return df.groupBy(key).agg(winner).select(key, "_w.*").select(*df.columns)
