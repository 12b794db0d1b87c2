"""Small hand-built inputs that pin down the tricky decisions."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import market_date, percent_change
from closingbell.operators import quality
from closingbell.operators.ranking import best_worst
from closingbell.plans.crypto import crypto_returns
from closingbell.plans.equity import equity_returns, unique_prices
from closingbell.plans.loads import catch_up_range

EQ = schemas.EQUITY_SCHEMA
CO = schemas.COMPANY_SCHEMA


def bar(ticker, d, adj, close=None, **kw):
    row = dict(date=d, close=close if close is not None else adj, high=None, low=None, open=None, volume=None,
               adjClose=adj, adjHigh=None, adjLow=None, adjOpen=None, adjVolume=None, divCash=0.0,
               splitFactor=1.0, ticker=ticker)
    row.update(kw)
    return tuple(row[n] for n in EQ.names)


def company(symbol, sector="Tech"):
    return (symbol, f"{symbol} Inc", "reports", sector, "Software", "Reno, Nevada", date(2000, 1, 1), 1, "1990")


def series(ticker, closes, start=date(2024, 1, 2)):
    return [bar(ticker, start + timedelta(days=i), c) for i, c in enumerate(closes)]


def returns_of(spark, rows, companies=()):
    prices = spark.createDataFrame(rows, EQ)
    comp = spark.createDataFrame(list(companies), CO)
    return equity_returns(prices, comp).orderBy("ticker", "date").collect()


def test_three_horizons(spark):
    out = returns_of(spark, series("AAA", [101.0 + i for i in range(21)]))
    first, last = out[0], out[-1]
    assert (first.oneday_percent_change, first.fiveday_percent_change, first.twentyday_percent_change) == (None,) * 3
    assert (last.oneday_percent_change, last.fiveday_percent_change, last.twentyday_percent_change) == (0.83, 4.31, 19.8)


def test_offsets_count_rows_not_days(spark):
    rows = [bar("AAA", date(2024, 1, 2), 100.0), bar("AAA", date(2024, 1, 3), 110.0), bar("AAA", date(2024, 1, 10), 99.0)]
    assert [r.oneday_percent_change for r in returns_of(spark, rows)] == [None, 10.0, -10.0]


def test_returns_use_adjusted_close(spark):
    rows = [bar("AAA", date(2024, 1, 2), 100.0, close=200.0), bar("AAA", date(2024, 1, 3), 110.0, close=110.0)]
    assert returns_of(spark, rows)[1].oneday_percent_change == 10.0


def test_zero_prior_price_gives_null(spark):
    assert [r.oneday_percent_change for r in returns_of(spark, series("AAA", [10.0, 0.0, 5.0]))] == [None, -100.0, None]


def test_halves_round_away_from_zero(spark):
    up = returns_of(spark, series("AAA", [800.0, 801.0]))[1].oneday_percent_change
    down = returns_of(spark, series("BBB", [800.0, 799.0]))[1].oneday_percent_change
    assert (up, down) == (0.13, -0.13)


def test_repeats_and_restatements_resolve_to_greatest_adjclose(spark):
    d = date(2024, 1, 3)
    rows = series("AAA", [100.0]) + [bar("AAA", d, 105.0), bar("AAA", d, 105.0), bar("AAA", d, 110.0)]
    out = returns_of(spark, rows)
    assert len(out) == 2 and out[1].adjClose == 110.0 and out[1].oneday_percent_change == 10.0


def test_null_values_lose_to_present_ones(spark):
    d = date(2024, 1, 3)
    rows = [bar("AAA", d, 5.0, close=None), bar("AAA", d, 5.0, close=7.0)]
    out = unique_prices(spark.createDataFrame(rows, EQ)).collect()
    assert len(out) == 1 and out[0].close == 7.0


def test_share_class_symbols_join_after_normalizing(spark):
    rows = series("BBB-B", [10.0, 11.0])
    out = returns_of(spark, rows, [company("BBB.B")])
    assert {r.Symbol for r in out} == {"BBB.B"}
    prices = spark.createDataFrame(rows, EQ)
    literal = equity_returns(prices, spark.createDataFrame([company("BBB.B")], CO), normalize=False).collect()
    assert {r.Symbol for r in literal} == {None}


def test_unmatched_prices_keep_null_company_columns(spark):
    out = returns_of(spark, series("ZZZ", [1.0, 2.0]), [company("AAA")])
    assert all(r.Symbol is None and r.GICS_Sector is None for r in out)


def _report(spark, rows, as_of, companies=()):
    stock = spark.createDataFrame(rows, EQ)
    data = equity_returns(stock, spark.createDataFrame(list(companies), CO))
    return best_worst(data, "oneday_percent_change", as_of).collect()


def test_ties_go_to_smaller_ticker_in_both_halves(spark):
    rows = []
    for i in range(12):
        rows += series(f"T{i:02d}", [100.0, 110.0])
    out = _report(spark, rows, date(2024, 1, 3))
    tickers = [r.ticker for r in out]
    assert tickers[:5] == ["T00", "T01", "T02", "T03", "T04"]
    assert tickers[5:] == ["T00", "T01", "T02", "T03", "T04"]


def test_few_candidates_appear_in_both_halves(spark):
    rows = series("A", [1.0, 2.0]) + series("B", [1.0, 3.0]) + series("C", [2.0, 1.0])
    out = _report(spark, rows, date(2024, 1, 3))
    assert len(out) == 6
    assert [r.ticker for r in out[:3]] == ["C", "A", "B"] and [r.ticker for r in out[3:]] == ["B", "A", "C"]


def test_holiday_gives_empty_report(spark):
    assert _report(spark, series("A", [1.0, 2.0]), date(2024, 1, 4)) == []


def test_crypto_window_runs_before_the_day_is_picked(spark):
    rows = [
        (date(2024, 1, 1) + timedelta(days=i), None, None, None, 101.0 + i, None, None, None, "BTC") for i in range(21)
    ]
    prices = spark.createDataFrame(rows, schemas.CRYPTO_SCHEMA)
    day = date(2024, 1, 21)
    r = crypto_returns(prices, day).collect()
    assert [(x.oneday_percent_change, x.fiveday_percent_change, x.twentyday_percent_change) for x in r] == [
        (0.83, 4.31, 19.8)
    ]
    literal = crypto_returns(prices, day, filter_first=True).collect()
    assert [(x.oneday_percent_change, x.twentyday_percent_change) for x in literal] == [(None, None)]


def test_market_date_follows_new_york_daylight_saving(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 5, 4, 0),), (datetime(2024, 7, 5, 4, 0),)], "ts timestamp")
    assert [r.d for r in df.select(market_date("ts").alias("d")).collect()] == [date(2024, 1, 4), date(2024, 7, 5)]


def test_market_date_does_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 5, 4, 0),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shifted = spark.createDataFrame([(r.ts,) for r in df.collect()], "ts timestamp")
        got = shifted.select(market_date("ts").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == date(2024, 1, 4)


def test_percent_change_expression(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (None, 1.0)], "p double, q double")
    assert [r.r for r in df.select(percent_change("p", "q").alias("r")).collect()] == [10.0, None, None]


def test_freshness(spark):
    fresh = spark.createDataFrame(series("A", [1.0, 2.0]), EQ)
    assert quality.freshness(fresh, date(2024, 1, 3)).collect() == []
    stale = quality.freshness(fresh, date(2024, 1, 31)).collect()
    assert [(r.date, r.result) for r in stale] == [(date(2024, 1, 3), "No Current Stock Data")]
    empty = quality.freshness(spark.createDataFrame([], EQ), date(2024, 1, 3)).collect()
    assert [(r.date, r.result) for r in empty] == [(None, "No Current Stock Data")]


def test_catch_up_range_and_load_range_check(spark):
    prices = spark.createDataFrame(series("A", [1.0, 2.0]) + series("B", [1.0] * 7), EQ)
    universe = spark.createDataFrame([("A",), ("B",), ("NEW",)], "ticker string")
    ranges = {r.ticker: r for r in catch_up_range(universe, prices, date(2024, 1, 8), "2019-12-31").collect()}
    assert ranges["A"].beg_date == date(2024, 1, 4) and ranges["A"].end_date == date(2024, 1, 8)
    assert ranges["NEW"].last_loaded is None and ranges["NEW"].beg_date == date(2019, 12, 31)
    assert ranges["B"].beg_date == date(2024, 1, 9)
    bad = quality.check_load_range(catch_up_range(universe, prices, date(2024, 1, 8))).collect()
    assert [r.ticker for r in bad] == ["B"]


def test_landing_object_names_round_trip(spark):
    from closingbell.functions.market import landing_object_name
    from closingbell.sources.landing import classify_objects

    df = spark.createDataFrame([("BRK-B", date(2024, 1, 3)), ("BTC", None)], "t string, d date")
    named = df.select(
        F.when(F.col("d").isNull(), landing_object_name("t")).otherwise(landing_object_name("t", "d")).alias("object_name")
    )
    got = [(r.object_name, r.kind, r.name_ticker, r.batch, r.is_history) for r in classify_objects(named).collect()]
    assert got == [
        ("BRK-B Updated Data as of 2024-01-03", "equity", "BRK-B", date(2024, 1, 3), False),
        ("BTC Three Year Daily Price History", "crypto", "BTC", None, True),
    ]


def test_report_rows_come_worst_then_best_in_rank_order(spark, workspace):
    from closingbell.sources.tables import Warehouse

    rows = []
    for i, (a, b) in enumerate([(100.0, 90.0), (100.0, 130.0), (100.0, 101.0), (100.0, 70.0), (100.0, 115.0)]):
        rows += [bar(f"T{i}", date(2024, 1, 2), a), bar(f"T{i}", date(2024, 1, 3), b)]
    stock = equity_returns(spark.createDataFrame(rows, EQ), spark.createDataFrame([], CO))
    report = best_worst(stock, "oneday_percent_change", date(2024, 1, 3), k=2)
    stored = Warehouse(spark, "/unused", workspace).replace(report, "report")
    assert [r.ticker for r in stored.collect()] == ["T3", "T0", "T1", "T4"]


def test_command_line_runs_a_job(spark, capsys):
    import os

    from closingbell.__main__ import main

    main(["freshness_check", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--as-of", "2023-01-31"])
    out = capsys.readouterr().out
    assert "result" in out


def test_plain_append_twice_is_caught_by_the_key_check(spark, workspace):
    import os

    from closingbell.sources.tables import Warehouse

    source = os.path.join(workspace, "source")
    spark.createDataFrame(series("AAA", [1.0, 2.0]), EQ).write.parquet(os.path.join(source, "equity_bars.parquet"))
    wh = Warehouse(spark, source, os.path.join(workspace, "out"))
    batch = spark.createDataFrame(series("AAA", [3.0, 4.0], start=date(2024, 1, 4)), EQ)
    wh.append(batch, "equity_bars")
    wh.append(batch, "equity_bars")
    dups = quality.duplicate_keys(wh.table("equity_bars"), ["date", "ticker"]).collect()
    assert sorted((r.date, r.row_count) for r in dups) == [(date(2024, 1, 4), 2), (date(2024, 1, 5), 2)]
