"""Risk figures of stocks over their stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.plans.loads import repaired_prices
from closingbell.sources.tables import Warehouse


def _daily_returns(prices: DataFrame) -> DataFrame:
    """Unrounded return on the row before, and the highest adjusted close so far."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    prior = F.lag("adjClose").over(by_date)
    return prices.select(
        "ticker",
        "date",
        "adjClose",
        F.when(prior != 0, (F.col("adjClose") - prior) / prior).alias("ret"),
        F.max("adjClose").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("peak"),
    )


def risk_profile(prices: DataFrame, benchmark: str = schemas.BENCHMARK_TICKER) -> DataFrame:
    """Volatility, beta and worst fall from a peak per ticker; ``prices`` has one row per (ticker, date).

    The benchmark's returns are one row per day. Figures without enough returns, and betas
    against a benchmark that doesn't move, are NULL.
    """
    market = _daily_returns(prices.where(F.col("ticker") == benchmark)).select("date", F.col("ret").alias("market"))
    days = _daily_returns(prices).join(market, "date", "left")
    market_alongside = F.when(F.col("ret").isNotNull(), F.col("market"))
    fall = F.when(F.col("peak") > 0, F.col("adjClose") / F.col("peak") - 1)
    figures = days.groupBy("ticker").agg(
        F.count("ret").alias("return_days"),
        F.stddev_samp("ret").alias("volatility"),
        F.covar_samp("ret", "market").alias("covariance"),
        F.var_samp(market_alongside).alias("variance"),
        F.min(fall).alias("max_drawdown"),
    )
    beta = F.when(F.col("variance") != 0, F.col("covariance") / F.col("variance"))
    return figures.select("ticker", "return_days", "volatility", beta.alias("beta"), "max_drawdown")


def stock_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """Risk figures of every stored ticker, the benchmark included."""
    prices = Warehouse(spark, source).table("equity_bars").select("ticker", "date", "adjClose")
    return risk_profile(repaired_prices(prices))


RISK_PROFILE_SQL = """
WITH stored AS (SELECT ticker, date, max(adjClose) AS price FROM equity_bars
                WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
days AS (
  SELECT ticker, date, price, price / nullif(lag(price) OVER w, 0) - 1 AS r, max(price) OVER w AS peak
  FROM stored WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT d.ticker, count(d.r), stddev_samp(d.r),
       covar_samp(d.r, m.r) / nullif(var_samp(m.r) FILTER (WHERE d.r IS NOT NULL), 0),
       min(d.price / d.peak - 1) FILTER (WHERE d.peak > 0)
FROM days d LEFT JOIN days m ON m.ticker = 'SPY' AND m.date = d.date
GROUP BY d.ticker
"""
