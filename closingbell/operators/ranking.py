"""Best and worst performers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_worst(df: DataFrame, metric: str, as_of, k: int = 5, tie_breakers=("ticker", "Symbol")) -> DataFrame:
    """The ``k`` rows with the lowest ``metric`` on ``as_of``, then the ``k`` highest.

    Candidates are rows dated ``as_of`` with a non-NULL metric. Ties go to the
    smaller ticker, then the smaller Symbol. With fewer than 2k candidates a
    row can be in both halves and then appears twice.

    The input is evaluated once: every candidate is paired with both sides
    (ascending metric for 'worst', negated for 'best') and ranked per side, so
    each map task keeps only its top k per side before the small shuffle. The
    result is one ordered partition, so a table written from it keeps the order.
    """
    cands = df.where((F.col("date") == F.lit(as_of).cast("date")) & F.col(metric).isNotNull())
    sides = F.explode(
        F.array(
            F.struct(F.lit(0).alias("side"), F.col(metric).alias("key")),
            F.struct(F.lit(1).alias("side"), (-F.col(metric)).alias("key")),
        )
    )
    paired = cands.select(*cands.columns, sides.alias("_s"))
    order = [F.col("_s.key").asc()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    ranked = rank_within(paired, [F.col("_s.side")], order, k, rank_col="_rank")
    # At most 2k rows: one partition, worst half first, each half in rank order.
    return ranked.coalesce(1).sortWithinPartitions(F.col("_s.side"), F.col("_rank")).select(*cands.columns)


def rank_within(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``row_number``).

    The ``rank <= k`` filter lets Spark apply a per-group limit before the
    shuffle (window group limit), so each group ships at most k rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
