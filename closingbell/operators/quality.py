"""Data checks. Each returns the violating rows; an empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STALE_MESSAGE = "No Current Stock Data"


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which any of ``columns`` is NULL, unchanged; repeats stay."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "row_count") -> DataFrame:
    """Keys (NULLs grouped together) that hold more than one row, with the row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def check_unique(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row."""
    return duplicate_keys(df.where(F.col(column).isNotNull()), [column], count_col)


def freshness(df: DataFrame, as_of, column: str = "date") -> DataFrame:
    """One row (newest date, message) when the newest date is not ``as_of``;
    one row with a NULL date when nothing is dated; no row when fresh."""
    newest = df.agg(F.max(column).alias(column))
    stale = F.col(column).isNull() | (F.col(column) != F.lit(as_of).cast("date"))
    return newest.where(stale).select(F.col(column).alias("date"), F.lit(STALE_MESSAGE).alias("result"))


def latest_row(df: DataFrame, column: str = "date") -> DataFrame:
    """One row carrying the newest non-NULL date, or none when nothing is dated (a top-1, no global sort)."""
    return df.where(F.col(column).isNotNull()).orderBy(F.col(column).desc()).limit(1)


def check_load_range(ranges: DataFrame) -> DataFrame:
    """Catch-up ranges that start after they end (nothing to load)."""
    return ranges.where(F.col("beg_date") > F.col("end_date")).select("ticker", "beg_date", "end_date")


def quality_report(equity: DataFrame, crypto: DataFrame, as_of) -> DataFrame:
    """Failures per check of both price tables, with severity: exactly eight rows.

    Each table is scanned once: one aggregate keyed like the table's key
    (with map-side combining) yields per-key row counts and NULL counts, and a
    second, tiny aggregate over those groups yields every check's failures.
    """
    as_of = F.lit(as_of).cast("date")

    def stale(newest):
        return F.when(newest.isNull() | (newest != as_of), 1).otherwise(0).cast("long")

    eq_keys = equity.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("adjClose").isNull()).alias("null_adj")
    )
    eq = eq_keys.agg(
        F.sum(F.when(F.col("date").isNull(), F.col("n")).otherwise(0)).alias("nn_date"),
        F.sum(F.when(F.col("ticker").isNull(), F.col("n")).otherwise(0)).alias("nn_ticker"),
        F.sum("null_adj").alias("nn_adjClose"),
        F.count_if(F.col("n") > 1).alias("dup"),
        F.max("date").alias("newest"),
    )
    cr_keys = crypto.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    cr = cr_keys.agg(
        F.sum(F.when(F.col("date").isNull(), F.col("n")).otherwise(0)).alias("nn_date"),
        F.count_if(F.col("date").isNotNull() & (F.col("n") > 1)).alias("dup"),
        F.max("date").alias("newest"),
    )

    def row(table, check, column, severity, failures):
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check"),
            F.lit(column).alias("column_name"),
            F.lit(severity).alias("severity"),
            F.coalesce(failures.cast("long"), F.lit(0).cast("long")).alias("failures"),
        )

    eq_rows = eq.select(
        F.inline(
            F.array(
                row("equity_bars", "not_null", "date", "warn", F.col("nn_date")),
                row("equity_bars", "not_null", "ticker", "warn", F.col("nn_ticker")),
                row("equity_bars", "not_null", "adjClose", "warn", F.col("nn_adjClose")),
                row("equity_bars", "duplicate_keys", "date,ticker", "error", F.col("dup")),
                row("equity_bars", "freshness", "date", "error", stale(F.col("newest"))),
            )
        )
    )
    cr_rows = cr.select(
        F.inline(
            F.array(
                row("crypto_bars", "not_null", "date", "warn", F.col("nn_date")),
                row("crypto_bars", "unique", "date", "warn", F.col("dup")),
                row("crypto_bars", "freshness", "date", "error", stale(F.col("newest"))),
            )
        )
    )
    return eq_rows.unionByName(cr_rows)
