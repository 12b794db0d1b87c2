"""Spread of stock returns over any range of dates, from a stored sketch of each date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.plans.equity import report_inputs
from closingbell.sources.tables import Warehouse

#: Size of a sketch: ranks are off by about 0.4% of the rows, and up to so many returns are kept as they are.
SKETCH_SIZE = 800
SHARES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_sketches(stock_data: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per date a mergeable quantile sketch of the 1-day returns; rows without a date or return don't count."""
    known = stock_data.where("date is not null and oneday_percent_change is not null")
    return known.groupBy("date").agg(F.kll_sketch_agg_double("oneday_percent_change", F.lit(size)).alias("sketch"))


def merged_quantiles(sketches: DataFrame, period: Column) -> DataFrame:
    """Quantiles of all returns in each period of dates, such as a month, by merging the sketches of its dates."""
    merged = sketches.groupBy(period).agg(F.kll_merge_agg_double("sketch").alias("sketch"), F.count("*").alias("days"))
    quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items())
    return merged.select(merged.columns[0], "days", F.kll_sketch_get_n_double("sketch").alias("n"), *quantiles)


def monthly_return_quantiles(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Spread of the 1-day stock returns of each month.

    Stores one sketch for each date as the table ``return_sketches``, in a folder for each
    month. ``merged_quantiles`` answers for any other range from that table, without prices.
    """
    wh = Warehouse(spark, source, workspace)
    stored = wh.replace(return_sketches(report_inputs(wh)), "return_sketches", by_month=True)
    return merged_quantiles(stored, F.trunc("date", "month").alias("month"))
