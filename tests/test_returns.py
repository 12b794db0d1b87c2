"""Returns after changed prices, with the facts of their day, and across renames."""

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import correlation
from closingbell.plans import returns
from closingbell.plans.companies import company_versions, symbol_changes
from closingbell.plans.loads import repaired_prices
from closingbell.sources.tables import Warehouse

from rowcheck import assert_same_rows, data_dir

PRICE = "ticker string, date date, adjClose double"
DAY = date(2024, 1, 1)


def series(pick, tickers, days):
    """Made-up prices: some days missing, some without a price."""
    return {(t, DAY + timedelta(days=k)): None if pick.random() < 0.05 else round(pick.uniform(5, 50), 2) for t in tickers for k in range(days) if pick.random() < 0.9}


def frame(spark, prices):
    return spark.createDataFrame([(*k, v) for k, v in prices.items()], PRICE)


def test_only_reached_returns_change(spark):
    pick = random.Random(4)
    old = series(pick, "ABCD", 60)
    new = dict(old) | {("B", DAY + timedelta(days=k)): float(k + 1) for k in (3, 30)} | {("E", DAY): 1.0, ("C", DAY + timedelta(days=70)): 9.0}
    stored, whole = returns.stock_returns(frame(spark, old)), returns.stock_returns(frame(spark, new))
    changed = returns.changed_returns(frame(spark, old), frame(spark, new), stored)
    before, after = ({r[:2]: tuple(r[2:]) for r in map(tuple, x.collect())} for x in (stored, whole))
    expected = [(*k, "changed" if k in before else "added", *before.get(k, (None,) * 3), *v) for k, v in after.items() if k not in before or before[k] != v]
    assert {x[0] for x in expected} == {"B", "C", "E"}
    assert_same_rows(changed.collect(), expected)


def test_refreshed_returns_equal_a_full_recalculation(spark, workspace):
    source = data_dir("sf0.001")
    changes = returns.refresh_returns(spark, source, workspace=workspace)
    assert changes.where("change = 'added'").count() > 0
    wh = Warehouse(spark, source, workspace)
    assert_same_rows(wh.derived("stock_returns").collect(), returns.stock_returns(wh.table("equity_bars")).collect())
    assert returns.refresh_returns(spark, source, workspace=workspace).count() == 0


VERSION = "url string, Symbol string, Security string, GICS_Sector string, GICS_Sub_Industry string, valid_from timestamp, valid_to timestamp"


def test_facts_are_those_of_the_day(spark):
    """Made-up versions on two pages, which overlap, end and begin late in the evening in New York."""
    pick = random.Random(8)

    def at(day, hour):
        return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)

    versions = []
    for url in "uv":
        for symbol in ("A", "B.K", "b"):
            starts = sorted(pick.sample(range(50), 4))
            for start, end in zip(starts, [*starts[1:3], None, None]):
                versions.append((url, symbol, f"{url}{symbol}{start}", "sector", None, at(start, pick.choice([2, 20])), end and at(end, pick.choice([2, 20]))))
    prices = series(pick, ("A", "B-K", "C"), 60)
    found = returns.returns_with_companies(frame(spark, prices), spark.createDataFrame(versions, VERSION))

    def eastern(x):
        return (x - timedelta(hours=5)).date()

    expected = []
    for ticker, day in prices:
        holding = [v for v in versions if v[1].replace(".", "-") == ticker and eastern(v[5]) <= day and (v[6] is None or eastern(v[6]) > day)]
        best = min(holding, key=lambda v: (-v[5].timestamp(), v[0], v[1]), default=None)
        expected.append((ticker, day, best and best[1], best and best[2], best and best[5].replace(tzinfo=None)))
    assert_same_rows(found.select("ticker", "date", "Symbol", "Security", "valid_from").collect(), expected)
    assert any(x[2] for x in expected) and any(x[0] == "A" and not x[2] for x in expected)


def renamed_plainly(prices, renames):
    """Passes rows on rename by rename, as they happen."""
    rows = [[t, d, t, v, 0] for (t, d), v in prices.items()]
    for time in sorted({x[2] for x in renames}):
        here = {old.replace(".", "-"): new.replace(".", "-") for old, new, at in renames if at == time}
        last = (time - timedelta(hours=5)).date()
        for row in rows:
            if row[0] in here and row[1] <= last:
                row[0], row[4] = here[row[0]], row[4] + 1
    kept = {}
    for ticker, day, stored, value, passes in sorted(rows, key=lambda x: (x[4], x[2])):
        kept.setdefault((ticker, day), (stored, value))
    return kept


def test_histories_run_on_across_renames(spark):
    """Made-up renames: a chain, two on one day that swap symbols, and a symbol that was used again."""
    def at(day):
        return datetime(2024, 1, 1, 15) + timedelta(days=day)

    renames = [("A", "B", at(10)), ("B", "C.X", at(20)), ("D", "E", at(15)), ("E", "D", at(15)), ("A", "F", at(40)), ("C.X", "A", at(45))]
    prices = series(random.Random(2), ["A", "B", "C-X", "D", "E", "F", "G"], 60)
    found = returns.continuous_prices(frame(spark, prices), spark.createDataFrame(renames, "old string, new string, changed_at timestamp"))
    kept = renamed_plainly(prices, renames)
    assert_same_rows(found.select("ticker", "date", "stored_ticker", "adjClose").collect(), [(*k, *v) for k, v in kept.items()])
    assert_same_rows(found.drop("stored_ticker", "adjClose").collect(), returns.stock_returns(frame(spark, {k: v for k, (_, v) in kept.items()})).collect())


def test_a_rename_keeps_the_cik(spark):
    """Made-up snapshots: one company with a new symbol, one replaced by another, one split into two classes."""
    def page(day, companies):
        rows = "".join(f"<tr><td>{s}<td>n<td>f<td>g<td>i<td>h<td>2000-01-01<td>{cik}<td>1999" for s, cik in companies)
        return (day, "u", datetime(2024, 1, day), 200, f"<table>{rows}</table>")

    pages = [page(1, [("OLD", 1), ("GONE", 2), ("ONE", 3), ("KEPT", 4), ("NONE", "")]), page(2, [("NEW", 1), ("OTHER", 5), ("ONE.A", 3), ("ONE.B", 3), ("KEPT", 4), ("NIL", "")])]
    found = symbol_changes(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string"))
    assert [tuple(r) for r in found.collect()] == [("OLD", "NEW", datetime(2024, 1, 2))]


def test_jobs_cover_every_price(spark):
    source = data_dir("sf0.001")
    prices = repaired_prices(Warehouse(spark, source).table("equity_bars"))
    found = returns.point_in_time_returns(spark, source)
    assert_same_rows(found.select("ticker", "date", *schemas.RETURN_COLUMNS).collect(), returns.stock_returns(prices).collect())
    assert found.where(F.col("Symbol").isNotNull()).count() > 0
    assert returns.continuous_price_history(spark, source).count() == prices.count()


def test_listed_stocks_are_followed(spark):
    """Made-up listings: on a day without prices, near the end of a series, and of the benchmark itself."""
    prices = series(random.Random(6), ["A", "B", "SPY"], 50) | {("A", DAY + timedelta(days=8)): 0.0}
    days = [DAY + timedelta(days=k) for k in range(50)]
    listings = [("oneday", "best" if k % 3 else "worst", d, t) for k, d in enumerate(days) for t in ("A", "B", "SPY", "NEW")[: 1 + k % 4]]
    found = returns.report_follow_up(spark.createDataFrame(listings, "horizon string, side string, date date, ticker string"), frame(spark, prices))
    dates = {t: sorted(d for x, d in prices if x == t) for t in "AB"} | {"SPY": sorted(d for x, d in prices if x == "SPY")}

    def change(ticker, start, end):
        base, later = prices.get((ticker, start)), prices.get((ticker, end))
        return None if not base or later is None else (later - base) / base * 100

    rows = []
    for side in ("best", "worst"):
        for n in (1, 5, 20):
            listed = [(d, t) for _, s, d, t in listings if s == side]
            after, excess = [], []
            for d, t in listed:
                at = dates[t].index(d) + n if (t, d) in prices else len(days)
                end = dates[t][at] if t in dates and at < len(dates[t]) else None
                own, market = change(t, d, end), change("SPY", d, end)
                after += [own] if own is not None else []
                excess += [own - market] if own is not None and market is not None else []
            mean = [sum(x) / len(x) if x else None for x in (after, excess)]
            rows.append(("oneday", side, n, len(listed), len(after), sum(x > 0 for x in after), *mean))
    assert_same_rows(found.collect(), rows)


def test_peers_of_all_tickers_by_blocks(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_SERIES", 10)
    rng = np.random.default_rng(5)
    values = rng.normal(size=(40, 90)) + rng.normal(size=90)
    values[rng.random(values.shape) < 0.2] = np.nan
    values[3, :80] = np.where(np.isnan(values[3, :80]), np.nan, 0.25)  # varies on its last ten days only
    values[7] *= 1e9
    values[8, 20:] = np.nan
    names = [f"T{k:02d}" for k in range(40)]
    rows = [(names[k], int(d), float(values[k, d])) for k in range(40) for d in np.flatnonzero(~np.isnan(values[k]))]
    found = correlation.strongest_partners(spark.createDataFrame(rows, "name string, day int, value double"), 50, 3).collect()
    wanted = {}
    for a in range(40):
        for b in range(40):
            both = ~np.isnan(values[a]) & ~np.isnan(values[b])
            if a != b and both.sum() >= 50:
                wanted[names[a], names[b]] = np.corrcoef(values[a, both], values[b, both])[0, 1], both.sum()
    best = {}
    for row in found:
        value, common = wanted[row.name, row.partner]
        assert abs(row.correlation - value) < 1e-9 and row.common == common
        best.setdefault(row.name, []).append(row.correlation)
    for name in names:
        every = sorted((value for (own, _), (value, _) in wanted.items() if own == name), reverse=True)[:3]
        assert sorted(best.get(name, []), reverse=True)[:3] == pytest.approx(every, abs=1e-9)
    # What leaves the comparison grows with names and blocks, not with the 1,560 pairs of names.
    assert len(found) <= 40 * 5 * 3
