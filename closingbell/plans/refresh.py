"""The daily refresh: load, rebuild, report, check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import quality
from closingbell.operators.ranking import best_worst
from closingbell.plans.companies import company_table
from closingbell.plans.crypto import crypto_returns
from closingbell.plans.equity import equity_returns
from closingbell.plans.loads import incremental_rows, response_rows
from closingbell.schemas import HORIZONS
from closingbell.sources.tables import Warehouse

DEFAULT_REFRESH_DATE = "2023-01-31"


class LoadFailed(RuntimeError):
    """A price load failed; no report was replaced."""


def refresh_tables(spark: SparkSession, source: str, as_of: str, workspace: str | None = None):
    """Loads new prices, then rebuilds the stock data table, the reports and the checks.

    1. Equity and crypto update objects are appended, together with the
       stored vendor responses for days without one (keyed, so a rerun adds nothing).
    2. The stock data table is rebuilt once and stored; the three best/worst
       reports read the stored table instead of recomputing the window.
    3. The crypto report and the quality report follow.

    A failing load raises :class:`LoadFailed` before any report is replaced.
    Returns (step, table name, stored rows) per step, and the quality report.
    """
    wh = Warehouse(spark, source, workspace)
    steps = []
    try:
        objects = wh.base("landing_objects")
        responses = wh.base("price_responses")
        for kind, table in (("equity", "equity_bars"), ("crypto", "crypto_bars")):
            # Both sources are compared with the table as it was, so that responses also fill days
            # that landing skipped; one append makes a run add all of them or nothing.
            before = wh.date_marks(table)
            landed = wh.replace(incremental_rows(objects, before, kind, as_of), f"{table}__landed")
            missing = response_rows(responses, before, kind, as_of).join(landed.select("ticker", "date"), ["ticker", "date"], "left_anti")
            fetched = wh.replace(missing.select(*landed.columns), f"{table}__fetched")
            wh.append(landed.unionByName(fetched), table)
            steps += [("load landing", table, landed), ("load responses", table, fetched)]
    except Exception as err:  # any load error stops the refresh before the reports
        raise LoadFailed(f"price load failed; reports were not replaced: {err}") from err

    equity = wh.table("equity_bars")
    crypto = wh.table("crypto_bars")
    companies = wh.replace(company_table(wh.base("listing_pages"), wh.base("cik_corrections")), "stock_info")
    stock_data = wh.replace(equity_returns(equity, companies), "stock_data")
    steps += [("rebuild", "stock_info", companies), ("rebuild", "stock_data", stock_data)]
    for horizon in HORIZONS:
        name = f"stock_best_worst_{horizon}"
        steps.append(("report", name, wh.replace(best_worst(stock_data, f"{horizon}_percent_change", as_of), name)))
    steps.append(("report", "BTC", wh.replace(crypto_returns(crypto, as_of), "BTC")))
    return steps, wh.replace(quality.quality_report(equity, crypto, as_of), "quality_report")


def _counted(df: DataFrame, step: str, table: str, count: Column | None = None, name: str = "rows") -> DataFrame:
    """One row (step, table_name, count); counts all rows unless told otherwise."""
    count = F.count(F.lit(1)) if count is None else count
    return df.agg(F.coalesce(count, F.lit(0)).cast("long").alias(name)).select(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), name
    )


def daily_refresh(spark: SparkSession, source: str, as_of: str = DEFAULT_REFRESH_DATE, workspace=None) -> DataFrame:
    """Runs the refresh; one row per step with the rows it wrote, or that failed a check.

    The built tables are checked too: stock data rows missing a key column, and report
    rows without a date (a report's date can't be unique: it holds up to ten rows of one day).
    """
    steps, checks = refresh_tables(spark, source, as_of, workspace)
    rows = [_counted(df, step, table) for step, table, df in steps]
    rows.append(_counted(checks, "check", "quality_report", F.sum("failures")))
    for step, table, df in steps:
        keys = ["date", "ticker", "adjClose"] if table == "stock_data" else ["date"]
        if step == "report" or table == "stock_data":
            rows.append(_counted(quality.check_not_null(df, keys), "check", f"{table} not_null"))
    return reduce(DataFrame.unionByName, rows)


def daily_refresh_summary(spark: SparkSession, source: str, as_of: str = DEFAULT_REFRESH_DATE, workspace=None) -> DataFrame:
    """Runs the refresh; nine rows for its operator: rows appended to each price table,
    rows of each built table, and failed checks of each price table."""
    steps, checks = refresh_tables(spark, source, as_of, workspace)
    rows = []
    for table in ("equity_bars", "crypto_bars"):
        appended = reduce(DataFrame.unionByName, [df for _, loaded, df in steps if loaded == table])
        rows.append(_counted(appended, "load", table, name="row_count"))
        failed = F.count_if((F.col("table_name") == table) & (F.col("failures") > 0))
        rows.append(_counted(checks, "check", table, failed, "row_count"))
    rows += [
        _counted(df, "build", table, name="row_count")
        for step, table, df in steps
        if step == "report" or table == "stock_data"
    ]
    return reduce(DataFrame.unionByName, rows)
