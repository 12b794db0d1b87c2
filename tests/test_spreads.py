"""Return quantiles of any range of dates, from the stored sketches of its dates."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from closingbell.plans import spreads
from closingbell.plans.equity import report_inputs
from closingbell.sources.tables import Warehouse

from rowcheck import data_dir

RETURNS = "date date, oneday_percent_change double"


def assert_ranks(row, values, error):
    """Each quantile's rank among the sorted values is within ``error`` of the wanted share."""
    assert row.n == len(values)
    for name, share in spreads.SHARES.items():
        low, high = (at(values, row[name]) / len(values) for at in (bisect_left, bisect_right))
        assert low - error <= share <= high + error, (name, row[name])


def test_merged_sketches_keep_ranks(spark):
    pick = random.Random(8)
    # Made-up returns: calm and wild days of very different size, ties, and rows that don't count.
    rows = [(date(2024, 1, 1) + timedelta(days=k), round(pick.gauss(0, 1 + k % 7), 1)) for k in range(60) for _ in range(20 + 60 * (k % 9))]
    sketches = spreads.return_sketches(spark.createDataFrame([*rows, (None, 5.0), (date(2024, 1, 5), None), (date(2025, 1, 1), None)], RETURNS))
    assert sketches.count() == 60
    week = sketches.where("date between '2024-01-29' and '2024-02-04'")
    (found,) = spreads.merged_quantiles(week, F.lit("week").alias("period")).collect()
    assert found.days == 7
    assert_ranks(found, sorted(v for d, v in rows if date(2024, 1, 29) <= d <= date(2024, 2, 4)), 0.01)
    (whole,) = spreads.merged_quantiles(sketches, F.lit("all").alias("period")).collect()
    assert_ranks(whole, sorted(v for _, v in rows), 0.01)


def test_no_returns_have_no_quantiles(spark):
    empty = spreads.return_sketches(spark.createDataFrame([], RETURNS))
    assert spreads.merged_quantiles(empty, F.trunc("date", "month").alias("month")).collect() == []


def test_months_are_read_from_stored_sketches(spark, workspace):
    source = data_dir("sf0.001")
    found = {r.month: r for r in spreads.monthly_return_quantiles(spark, source, workspace).collect()}
    months = defaultdict(list)
    for day, value in report_inputs(Warehouse(spark, source)).where("date is not null and oneday_percent_change is not null").select("date", "oneday_percent_change").collect():
        months[day.replace(day=1)].append(value)
    assert found.keys() == months.keys()
    for month, values in months.items():
        assert_ranks(found[month], sorted(values), 0.01)
    stored = Warehouse(spark, source, workspace).table("return_sketches")
    assert stored.columns == ["date", "sketch"]
    assert stored.count() == sum(r.days for r in found.values())
