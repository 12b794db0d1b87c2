"""Restated, readjusted and landed prices, company history and landed company files, on built rows."""

from datetime import date, datetime, timedelta, timezone

import pytest

from closingbell import schemas
from closingbell.plans import companies, loads, refresh, restatement, risk
from closingbell.sources.sinks import read_company_csv, read_landing_csv, write_company_csv, write_landing_csv

from rowcheck import data_dir

UTC = timezone.utc
D = [date(2024, 1, n) for n in range(1, 6)]
VALUES = schemas.struct([("close", schemas.EQUITY_SCHEMA["close"].dataType)])


def price(day, close, ticker="AAA", dividend=0.0, split=1.0, volume=100):
    return (day, close, close, close, close, volume, close, close, close, close, volume, dividend, split, ticker)


def prices(spark, rows):
    return spark.createDataFrame(rows, schemas.EQUITY_SCHEMA)


def test_splits_and_dividends_reach_all_earlier_days(spark):
    rows = [price(D[0], 100.0), price(D[1], 50.0, split=2.0), price(D[2], None), price(D[3], 40.0, dividend=5.0),
            price(D[4], 40.0, dividend=90.0, split=None), price(D[0], 7.0, ticker="BBB", dividend=1.0, split=4.0)]
    got = {(r.ticker, r.date): r for r in restatement.readjusted_prices(prices(spark, rows)).collect()}
    # The dividend of 5 follows a close of 50; the one of 90 exceeds the close before it and is ignored.
    assert got["AAA", D[0]].adjClose == pytest.approx(100 / 2 * 0.9) and got["AAA", D[0]].adjVolume == 200
    assert got["AAA", D[1]].adjHigh == pytest.approx(45.0) and got["AAA", D[2]].adjClose is None
    assert got["AAA", D[3]].adjClose == got["AAA", D[4]].adjClose == 40.0
    assert got["BBB", D[0]].adjOpen == 7.0


def test_latest_delivery_restates_stored_values(spark):
    at = datetime(2024, 1, 9, tzinfo=UTC)
    stored = prices(spark, [price(D[0], 10.0), price(D[1], 11.0, volume=None), price(D[2], 12.0)])
    delivered = [
        (*price(D[0], 20.0), (at, 0, 5, 1)), (*price(D[0], 21.0), (at, 1, 1, 0)),  # a response wins over an object
        (*price(D[1], None, volume=7), (at, 0, 5, 2)),                             # NULLs never overwrite
        (*price(D[4], 30.0), (at, 0, 5, 3)),                                       # not stored yet
    ]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.EQUITY_SCHEMA)
    delivered = spark.createDataFrame(delivered, columns + ", delivered struct<at timestamp, r int, n long, p int>")
    out = restatement.restated_prices(stored, delivered)
    got = {r.date: r for r in out.collect()}
    assert sorted(got) == D[:3] and got[D[0]].close == 21.0 and got[D[1]].close == 11.0 and got[D[1]].volume == 7
    assert {tuple(c) for c in got[D[1]].replaced} == {("volume", None, 7.0), ("adjVolume", None, 7.0)}
    assert {c.column_name for c in got[D[0]].replaced} == {
        "close", "high", "low", "open", "adjClose", "adjHigh", "adjLow", "adjOpen"}
    assert got[D[2]].replaced == []
    again = restatement.restated_prices(out.drop("replaced"), delivered)
    assert again.where("size(replaced) > 0").count() == 0


def test_second_restatement_replaces_nothing(spark, workspace):
    assert restatement.restate_stored_prices(spark, data_dir("odd"), workspace).count() > 0
    assert restatement.restate_stored_prices(spark, data_dir("odd"), workspace).count() == 0


def test_risk_of_a_stock_that_doubles_the_benchmark(spark):
    rows = [price(d, c, "SPY") for d, c in zip(D, [100.0, 110.0, 99.0, 99.0])]
    rows += [price(d, c) for d, c in zip(D, [100.0, 120.0, 96.0, None, 48.0])] + [price(D[0], 0.0, "ZERO")]
    got = {r.ticker: r for r in risk.risk_profile(prices(spark, rows)).collect()}
    assert got["AAA"].return_days == 2 and got["AAA"].beta == pytest.approx(2.0)
    assert got["AAA"].max_drawdown == pytest.approx(-0.6) and got["SPY"].beta == pytest.approx(1.0)
    assert (got["ZERO"].return_days, got["ZERO"].volatility, got["ZERO"].beta, got["ZERO"].max_drawdown) == (0, None, None, None)


def test_batch_landed_again_is_replaced_as_a_whole(spark, workspace):
    columns = "batch date, ticker string, close double"
    write_landing_csv(spark.createDataFrame([(D[0], "A/b %", 0.1 + 0.2), (D[0], "B", 1.0), (D[1], "1e5", None)], columns), workspace, ["close"])
    write_landing_csv(spark.createDataFrame([(D[1], "C", 1e-7)], columns), workspace, ["close"])
    got = {(r.batch, r.ticker, r.close) for r in read_landing_csv(spark, workspace, VALUES).collect()}
    assert got == {(D[0], "A/b %", 0.1 + 0.2), (D[0], "B", 1.0), (D[1], "C", 1e-7)}
    write_landing_csv(spark.createDataFrame([], columns), workspace, ["close"])
    assert read_landing_csv(spark, workspace, VALUES).count() == 3


def test_many_small_files_are_landed_and_listed_by_several_tasks(spark, workspace):
    rows = [(D[0], f"T{k}", float(k)) for k in range(60)]
    write_landing_csv(spark.createDataFrame(rows, "batch date, ticker string, close double"), workspace, ["close"])
    spark.sparkContext.setJobGroup("listing", "listing")
    landed = read_landing_csv(spark, workspace, VALUES)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages if s) <= 8  # not one for each of 60 folders
    assert len({path.split("/part-")[1][:5] for path in landed.inputFiles()}) > 4
    assert sorted((r.batch, r.ticker, r.close) for r in landed.collect()) == sorted(rows)


def test_company_file_keeps_every_text(spark, workspace):
    texts = ['a,b', 'say "hi"', '"', "back\\slash", 'end\\"', " padded ", "two\nlines", "carriage\r\nreturn", "N/A", "1957",
             "Żółć 株", "#1", "'", "\\N", "null", "a\tb", '""', None]
    rows = [(f"S{i}", t, t, None, t, t, date(1999, 1, 2), 7, t) for i, t in enumerate(texts)] * 2
    write_company_csv(spark.createDataFrame([("OLD",) + (None,) * 8], schemas.COMPANY_SCHEMA), workspace)
    write_company_csv(spark.createDataFrame(rows, schemas.COMPANY_SCHEMA), workspace)
    got = [tuple(r) for r in read_company_csv(spark, workspace).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def page(number, day, members, url="u", status=200):
    """A made-up constituent page."""
    cells = "".join(f"<tr><td>{s}</td><td>{name}</td></tr>" for s, name in members)
    return (number, url, datetime(2024, 1, day), status, f"<table>{cells}</table>")


def test_company_versions_follow_snapshots(spark):
    pages = [
        page(1, 1, [("A", "Old"), ("B", "Bee")]),
        page(2, 2, [("A", "Old"), ("A", "New"), ("", "no symbol")]),
        page(3, 3, [("X", "superseded")]), page(4, 3, [("A", "New"), ("B", "Bee")]),
        page(5, 4, [("A", "failed")], status=500),
        page(6, 5, [("A", "Old"), ("B", "Bee")]),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, http_status int, html string")
    got = sorted((r.Symbol, r.Security, r.valid_from.day, r.valid_to and r.valid_to.day)
                 for r in companies.company_versions(pages).collect())
    assert got == [("A", "New", 2, 5), ("A", "Old", 1, 2), ("A", "Old", 5, None), ("B", "Bee", 1, 2), ("B", "Bee", 3, None)]


def test_landed_files_and_objects_load_together(spark):
    at = datetime(2024, 1, 4, 23, tzinfo=UTC)
    header = ",date,close,high,low,open,volume,adjClose,adjHigh,adjLow,adjOpen,adjVolume,divCash,splitFactor,ticker\n"

    def update(number, batch, *days):
        body = header + "".join(f"0,{d},{number},,,,,,,,,,,,AAA\n" for d in days)
        return (number, f"AAA Updated Data as of {batch}", at, len(body), body)

    objects = spark.createDataFrame(
        [update(1, D[2], D[0], D[1], D[2]), update(2, D[3], D[2], D[3])],
        "object_id long, object_name string, uploaded_at timestamp, size_bytes long, body string")
    files = [(D[2], "AAA", D[1], 50.0, 1, 1, 0), (D[2], "AAA", D[1], 51.0, 1, 1, 1), (D[2], "AAA", D[2], 52.0, 9, 9, 9)]
    files = spark.createDataFrame(files, "batch date, ticker string, date date, close double, requested_us long, response_id long, record_no long")
    others = {f.name: f for f in schemas.EQUITY_SCHEMA if f.name not in files.columns}
    files = files.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {n}" for n, f in others.items()])
    rows = loads.landed_file_rows(files, objects, prices(spark, [price(D[0], 1.0)]), "2024-01-31").collect()
    # The later record of a response beats the object of its batch; the newest batch beats both.
    assert {(r.date, r.close) for r in rows} == {(D[1], 51.0), (D[2], 2.0), (D[3], 2.0)}


def test_landed_load_and_refresh_run_again_without_new_rows(spark, workspace):
    assert loads.landed_prices_load(spark, data_dir("odd"), workspace=f"{workspace}/a").count() > 0
    assert loads.landed_prices_load(spark, data_dir("odd"), workspace=f"{workspace}/a").count() == 0
    first, second = ({(r.step, r.table_name): r.row_count for r in refresh.daily_refresh_summary(
        spark, data_dir("odd"), workspace=f"{workspace}/b").collect()} for _ in range(2))
    assert len(first) == 9 and first["load", "equity_bars"] > 0 and first["load", "crypto_bars"] > 0
    assert second == first | {("load", "equity_bars"): 0, ("load", "crypto_bars"): 0}
