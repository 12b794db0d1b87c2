"""Crypto returns on the daily close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import percent_change
from closingbell.operators.bars import resample_daily_bars
from closingbell.operators.dedup import keep_greatest
from closingbell.operators.returns import with_returns
from closingbell.sources.tables import Warehouse

DEFAULT_REPORT_DATE = "2023-01-13"
CRYPTO_REPORT_COLUMNS = schemas.names(schemas.CRYPTO_COLUMNS) + schemas.RETURN_COLUMNS


def unique_crypto_prices(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date); repeats resolved to the greatest close, then the other columns."""
    return keep_greatest(prices, ["ticker", "date"], ["close"]).select(*prices.columns)


def crypto_returns_history(prices: DataFrame) -> DataFrame:
    """Every crypto row with 1-, 5- and 20-row returns on the close (parallel per ticker)."""
    return with_returns(unique_crypto_prices(prices), "close").select(*CRYPTO_REPORT_COLUMNS)


def crypto_returns(prices: DataFrame, as_of, filter_first: bool = False) -> DataFrame:
    """The ``as_of`` row of each ticker with its returns.

    Returns are computed over the whole history before the day is picked.
    ``filter_first=True`` picks the day first, which leaves every return NULL
    since a single row has no prior row; it exists to reproduce that reading.
    """
    day = F.col("date") == F.lit(as_of).cast("date")
    if filter_first:
        return crypto_returns_history(prices.where(day))
    # Rows after as_of cannot be prior rows of the as_of row.
    history = prices.where(F.col("date") <= F.lit(as_of).cast("date"))
    return crypto_returns_history(history).where(day)


def crypto_bar_reconciliation(prices: DataFrame, trades: DataFrame, ticker: str = schemas.CRYPTO_TICKER,
                              pair: str = "BTCUSD") -> DataFrame:
    """Stored daily crypto bars against bars rebuilt from the trade feed.

    One row per date on which the feed has prints of ``pair``: the stored close
    and trade count of ``ticker`` (NULL when the date is not stored), the close
    and count rebuilt from the prints, and the percent difference of the closes.
    """
    stored = unique_crypto_prices(prices.where(F.col("ticker") == ticker)).select(
        "date", F.col("close").alias("stored_close"), F.col("tradesDone").alias("stored_trades")
    )
    rebuilt = resample_daily_bars(trades.where(F.col("pair") == pair)).select(
        "date", F.col("close").alias("resampled_close"), F.col("tradesDone").alias("resampled_trades")
    )
    return rebuilt.join(stored, "date", "left").select(
        "date",
        "stored_close",
        "resampled_close",
        percent_change("resampled_close", "stored_close").alias("close_diff_percent"),
        "stored_trades",
        "resampled_trades",
    )


# ---------------------------------------------------------------- jobs


def crypto_returns_job(spark: SparkSession, source: str, as_of: str = DEFAULT_REPORT_DATE, workspace=None) -> DataFrame:
    """The day's crypto row with its three returns; replaces the crypto report table."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(crypto_returns(wh.table("crypto_bars"), as_of), "BTC")


def crypto_bar_reconciliation_job(spark: SparkSession, source: str) -> DataFrame:
    """Stored BTC bars against bars rebuilt from BTCUSD prints, per date."""
    wh = Warehouse(spark, source)
    return crypto_bar_reconciliation(wh.table("crypto_bars"), wh.base("crypto_trades"))


def crypto_returns_history_job(spark: SparkSession, source: str) -> DataFrame:
    """Every stored crypto row with its three returns."""
    return crypto_returns_history(Warehouse(spark, source).table("crypto_bars"))


# ---------------------------------------------------------------- result SQL
# Plain SQL statements of the crypto reports over ``crypto_bars``; the test
# suite runs them on DuckDB and compares (returns within one cent of rounding).

CRYPTO_RETURNS_HISTORY_SQL = """
WITH u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY close DESC NULLS LAST, date DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, volume DESC NULLS LAST, volumeNotional DESC NULLS LAST,
               tradesDone DESC NULLS LAST) AS rn
    FROM crypto_bars) WHERE rn = 1
),
p AS (
  SELECT *, lag(close, 1) OVER w AS p1, lag(close, 5) OVER w AS p5, lag(close, 20) OVER w AS p20
  FROM u WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, open, high, low, close, volume, volumeNotional, tradesDone, ticker,
  round(CASE WHEN p1 <> 0 THEN ((close - p1) / p1) * 100 END, 2) AS oneday_percent_change,
  round(CASE WHEN p5 <> 0 THEN ((close - p5) / p5) * 100 END, 2) AS fiveday_percent_change,
  round(CASE WHEN p20 <> 0 THEN ((close - p20) / p20) * 100 END, 2) AS twentyday_percent_change
FROM p
"""

CRYPTO_RETURNS_ON_DAY_SQL = (
    "SELECT * FROM (" + CRYPTO_RETURNS_HISTORY_SQL + ") WHERE date = DATE '2023-01-13'"
)

CRYPTO_BAR_RECONCILIATION_SQL = """
WITH bars AS (
  SELECT date, close, tradesDone FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY close DESC NULLS LAST, date DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, volume DESC NULLS LAST, volumeNotional DESC NULLS LAST,
               tradesDone DESC NULLS LAST) AS rn
    FROM crypto_bars WHERE ticker = 'BTC') WHERE rn = 1
),
first_prints AS (
  SELECT trade_id, arg_min({'ts': ts, 'price': price, 'pair': pair}, received_at) AS f
  FROM crypto_trades GROUP BY trade_id
),
prints AS (
  SELECT trade_id, f.ts AS ts, f.price AS price FROM first_prints WHERE f.pair = 'BTCUSD' AND f.price > 0
),
rebuilt AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, arg_max(price, (ts, trade_id)) AS close, count(*) AS n
  FROM prints GROUP BY 1
)
SELECT r.date, b.close AS stored_close, r.close AS resampled_close,
       round(CASE WHEN b.close <> 0 THEN ((r.close - b.close) / b.close) * 100 END, 2) AS close_diff_percent,
       b.tradesDone AS stored_trades, r.n AS resampled_trades
FROM rebuilt r LEFT JOIN bars b ON b.date = r.date
"""
