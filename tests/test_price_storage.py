"""Marks kept with every append, and prices stored by month."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.plans import equity, loads
from closingbell.sources.tables import Warehouse, date_marks

from rowcheck import assert_same_rows, data_dir

SCHEMA = schemas.struct(schemas.EQUITY_COLUMNS)


def price(ticker, day, value):
    row = dict.fromkeys(schemas.names(schemas.EQUITY_COLUMNS)) | {"ticker": ticker, "date": day, "adjClose": value}
    return tuple(row.values())


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def price_files(df):
    return {x for x in df.inputFiles() if "equity_bars" in x and "__marks" not in x}


def same_marks(wh):
    assert_same_rows(wh.date_marks("equity_bars").collect(), date_marks(wh.table("equity_bars")).collect())


def test_marks_equal_a_full_scan(spark, workspace):
    source = data_dir("sf0.001")
    loads.equity_incremental_load(spark, source, as_of="2023-01-18", workspace=workspace)
    wh = Warehouse(spark, source, workspace)
    same_marks(wh)
    assert not price_files(wh.date_marks("equity_bars"))
    loads.equity_incremental_load(spark, source, workspace=workspace)
    assert loads.equity_incremental_load(spark, source, workspace=workspace).count() == 0
    same_marks(Warehouse(spark, source, workspace))
    loads.repair_equity_duplicates(spark, source, workspace=workspace)
    wh = Warehouse(spark, source, workspace)
    assert not price_files(wh.date_marks("equity_bars"))
    same_marks(wh)
    wh.append(spark.createDataFrame([price("NEW", date(2024, 1, 2), 1.0), price(None, None, 2.0)], SCHEMA), "equity_bars")
    same_marks(Warehouse(spark, source, workspace))
    wh.replace(wh.table("equity_bars").where("ticker < 'M'"), "equity_bars")
    same_marks(Warehouse(spark, source, workspace))


def test_appends_without_marks_are_counted(spark, workspace):
    """An append that stopped before its marks were written."""
    wh = Warehouse(spark, data_dir("sf0.001"), workspace)
    wh.append(spark.createDataFrame([price("NEW", date(2024, 1, 2), 1.0)], SCHEMA), "equity_bars")
    spark.createDataFrame([price("NEW", date(2024, 1, 3), 1.0)], SCHEMA).write.parquet(f"{wh.path('equity_bars__appended')}/load_batch=000000000012")
    same_marks(wh)
    assert wh.date_marks("equity_bars").where("ticker = 'NEW'").first().last_loaded == date(2024, 1, 3)


@pytest.fixture
def monthly(spark, workspace):
    """A made-up year of prices: one ticker on every day, one with a gap of months, one new, one gone."""
    days = [date(2023, 1, 2) + timedelta(days=k) for k in range(330)]
    rows = [price("ALL", d, 10.0 + k) for k, d in enumerate(days)]
    rows += [price("GAP", d, 5.0 + k) for k, d in enumerate(days) if k < 40 or k > 320]
    rows += [price("NEW", d, 1.0 + k) for k, d in enumerate(days) if k > 325] + [price("OLD", d, 3.0) for d in days[:100]]
    wh = Warehouse(spark, data_dir("sf0.001"), workspace)
    wh.replace(spark.createDataFrame(rows, SCHEMA).union(spark.createDataFrame([price("ALL", None, 1.0)], SCHEMA)), "equity_bars", by_month=True)
    return Warehouse(spark, data_dir("sf0.001"), workspace), days[-1]


def test_reports_read_the_newest_months(monthly, spark, workspace):
    wh, last = monthly
    month = F.input_file_name()
    current = wh.table("equity_bars", since=date(2023, 11, 10), until=last)
    assert "PartitionFilters: [isnotnull(_month" in plan(current)
    assert {x.split("_month=")[1][:7] for (x,) in current.select(month).distinct().collect()} == {"2023-11"}
    no_gap = wh.replace(wh.table("equity_bars").where("ticker != 'GAP'"), "equity_bars")
    assert no_gap.columns == schemas.names(schemas.EQUITY_COLUMNS) and wh.by_month("equity_bars")
    read = equity.prices_until(wh, last).select(month).distinct().collect()
    assert {x.split("_month=")[1][:7] for (x,) in read} == {"2023-10", "2023-11"}


def test_tickers_with_gaps_get_all_their_dates(monthly):
    wh, last = monthly
    found = equity.with_returns(equity.unique_prices(equity.prices_until(wh, last)), "adjClose").where(F.col("date") == F.lit(last))
    whole = equity.with_returns(equity.unique_prices(wh.table("equity_bars")), "adjClose").where(F.col("date") == F.lit(last))
    assert_same_rows(found.collect(), whole.collect())
    assert {r.ticker: r.twentyday_percent_change is None for r in found.collect()} == {"ALL": False, "GAP": False, "NEW": True}


def test_monthly_folders_change_no_report(spark, workspace):
    source = data_dir("sf0.001")
    months = loads.prices_by_month(spark, source, workspace=workspace)
    assert months.agg(F.sum("row_count")).first()[0] == Warehouse(spark, source).table("equity_bars").count()
    assert_same_rows(equity.best_worst_twentyday(spark, source, workspace=workspace).collect(), equity.best_worst_twentyday(spark, source).collect())
