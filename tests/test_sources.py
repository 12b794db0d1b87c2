"""Parsing landing CSV text, vendor JSON and HTML pages."""

import json
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from closingbell.plans.companies import company_table, ticker_universe, universe_changes
from closingbell.sources import landing, payloads
from closingbell.sources.pages import extract_html_table
from closingbell.sources.tables import shared_root

OBJ = "object_id long, object_name string, uploaded_at timestamp, size_bytes long, body string"
EQ_HEADER = ",date,close,high,low,open,volume,adjClose,adjHigh,adjLow,adjOpen,adjVolume,divCash,splitFactor,ticker\n"
CR_HEADER = ",date,open,high,low,close,volume,volumeNotional,tradesDone,ticker\n"
RESP = ("response_id long, ticker string, start_date string, end_date string, requested_at timestamp, "
        "http_status int, body string")
PAGE = "page_id long, url string, fetched_at timestamp, http_status int, html string"
T0 = datetime(2024, 1, 3, 23, 0)


def objects(spark, *rows):
    return spark.createDataFrame([(i + 1, n, T0, len(b), b) for i, (n, b) in enumerate(rows)], OBJ)


def test_dirty_equity_cells(spark):
    body = EQ_HEADER + (
        "0,2024-01-02T00:00:00.000Z,200.0,204.0,196.0,198.0,3000000000,100.0,102.0,98.0,99.0,1000,0.0,1.0,AAA\n"
        "1,2024-01-03T00:00:00.000Z,abc,NaN,n/a,,500,1.5e2,.5,-2,+3.,7,0.0,2.0,AAA\n"
        "2,2024-01-04T00:00:00.000Z,10.0\n"
        "3,2024-02-30T00:00:00.000Z,1,1,1,1,1,1,1,1,1,1,1,1,AAA,extra\n"
    )
    rows = landing.scan_equity_csv(objects(spark, ("AAA Updated Data as of 2024-01-04", body))).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4]
    assert rows[0].volume == 3000000000 and rows[0].adjClose == 100.0 and rows[0].date == date(2024, 1, 2)
    assert (rows[1].close, rows[1].high, rows[1].low, rows[1].open) == (None, None, None, None)
    assert (rows[1].adjClose, rows[1].adjHigh, rows[1].adjLow, rows[1].adjOpen) == (150.0, 0.5, -2.0, 3.0)
    assert rows[2].close == 10.0 and rows[2].high is None and rows[2].ticker is None
    assert rows[3].date is None and rows[3].ticker == "AAA"


def test_reject_reasons(spark):
    body = EQ_HEADER + (
        "0,2024-01-02T00:00:00.000Z,1,1,1,1,1,1,1,1,1,1,1,1,AAA\n"
        "1,2024-01-03T00:00:00.000Z,abc,1,1,1,1,1,1,1,1,1,1,1,AAA\n"
        "2,2024-01-04T00:00:00.000Z,10.0\n"
        "3,2024-01-05T00:00:00.000Z,,,,,,,,,,,,,AAA\n"
        "4,2024-01-06T00:00:00.000Z,1,1,1,1,1.5,1,1,1,1,1,1,1,AAA\n"
    )
    crypto = CR_HEADER + "0,2024-01-02T00:00:00+00:00,1,2,0.5,1.5,NaN,3,4,BTC\n"
    objs = objects(spark, ("AAA Three Year Daily Price History", body), ("BTC Updated Data as of 2024-01-02", crypto),
                   ("tmp/upload-check-0.txt", "ok\n"))
    got = sorted((r.object_id, r.line_no, r.reason) for r in landing.reject_rows(objs).collect())
    assert got == [(1, 2, "type"), (1, 3, "width"), (1, 5, "type"), (2, 1, "type")]


def test_header_only_and_stray_objects_give_no_rows(spark):
    objs = objects(spark, ("AAA Updated Data as of 2024-01-04", ",ticker\n"), ("tmp/upload-check-0.txt", "ok\n"))
    assert landing.scan_equity_csv(objs).collect() == []
    assert landing.scan_crypto_csv(objs).collect() == []


def test_crypto_truncates_trade_count(spark):
    body = CR_HEADER + "0,2024-01-02T00:00:00+00:00,1,2,0.5,1.5,2.5,3.75,12.9,BTC\n"
    r = landing.scan_crypto_csv(objects(spark, ("BTC Three Year Daily Price History", body))).first()
    assert (r.tradesDone, r.volume, r.date) == (12, 2.5, date(2024, 1, 2))


def test_company_csv_keeps_quoted_cells(spark):
    body = (",Symbol,Security,SEC_Fillings,GICS_Sector,GICS_Sub_Industry,Headquarters_Location,Date_First_Added,CIK,Founded\n"
            '0,BBB.B,"Beta ""B"", Inc.",reports,Financials,Insurance,"Reno, Nevada",,0001002,2013 (1888)\n'
            "1,AAA,Alpha Corp,reports,Industrials,Machinery,Dayton,1983-11-30 (1957-03-04),x,1902\n")
    rows = landing.parse_company_objects(objects(spark, ("Company Info", body))).orderBy("line_no").collect()
    assert rows[0].Security == 'Beta "B", Inc.' and rows[0].Headquarters_Location == "Reno, Nevada"
    assert rows[0].Date_First_Added is None and rows[0].CIK == 1002 and rows[0].Founded == "2013 (1888)"
    assert rows[1].Date_First_Added == date(1983, 11, 30) and rows[1].CIK is None


def test_equity_payload_fields_by_name(spark):
    recs = [{"splitFactor": 1.0, "date": "2024-01-02T00:00:00.000Z", "close": 10.5, "volume": 3000000000,
             "adjClose": None}, {"date": "2024-01-03T00:00:00.000Z", "close": 11, "volume": 123.0, "adjVolume": 12.5}]
    resp = spark.createDataFrame([
        (1, "AAA", "2024-01-02", "2024-01-03", T0, 200, json.dumps(recs)),
        (1, "AAA", "2024-01-02", "2024-01-03", T0, 200, json.dumps(recs)),
        (2, "AAA", "2024-01-04", "2024-01-04", T0, 200, "[]"),
        (3, "BBB", "2024-01-04", "2024-01-04", T0, 404, '{"detail": "Error: not found"}'),
        (4, "BBB", "2024-01-04", "2024-01-04", T0, 200, '{"detail": "odd"}'),
    ], RESP)
    rows = payloads.flatten_equity_payload(resp).orderBy("date").collect()
    assert len(rows) == 2
    assert (rows[0].close, rows[0].volume, rows[0].adjClose, rows[0].splitFactor) == (10.5, 3000000000, None, 1.0)
    assert rows[1].close == 11.0 and rows[1].date == date(2024, 1, 3)
    assert rows[1].volume == 123 and rows[1].adjVolume is None


def test_crypto_payload_takes_first_element(spark):
    body = json.dumps([{"priceData": [{"date": "2024-01-02T00:00:00+00:00", "close": 5.0, "tradesDone": 12.0}]},
                       {"priceData": [{"date": "2024-01-09T00:00:00+00:00", "close": 9.0}]}])
    resp = spark.createDataFrame([(1, "btcusd", "a", "b", T0, 200, body), (2, "btcusd", "a", "b", T0, 200, "[]")], RESP)
    rows = payloads.flatten_crypto_payload(resp).collect()
    assert [(r.ticker, r.date, r.close, r.tradesDone) for r in rows] == [("BTC", date(2024, 1, 2), 5.0, 12)]


# Made-up constituent pages for the test.
PAGE_A = """<html><body><table class="x"><tbody>
<tr><th>Symbol</th><th>Security</th><th>SEC filings</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
<th>Headquarters Location</th><th>Date first added</th><th>CIK</th><th>Founded</th></tr>
<tr><td><a href="q?s=AAA">AAA</a></td><td>Alpha &amp; Co<sup>[1]</sup></td><td>reports</td><td>Energy</td>
<td>Oil   &quot;Gas&quot;</td><td><a href="/w/R">Reno</a>, Nevada</td><td>1983-11-30 (1957-03-04)</td><td>0001048271</td><td>2013 (1888)</td></tr>
<tr><td>BRK.B</td><td>Beta</td><td>reports</td><td>Financials</td><td>Insurance</td><td>Omaha</td><td></td><td>12</td><td></td></tr>
</tbody></table><table><tr><td>later table</td></tr></table></body></html>"""
PAGE_B = PAGE_A.replace("BRK.B", "CCC")


def pages(spark):
    return spark.createDataFrame([
        (1, "u", datetime(2024, 1, 1), 200, PAGE_A),
        (2, "u", datetime(2024, 1, 2), 200, PAGE_B),
        (3, "u", datetime(2024, 1, 3), 503, "<html>down</html>"),
        (4, "v", datetime(2024, 1, 1), 200, "<html><p>no table</p></html>"),
    ], PAGE)


def test_extract_first_table(spark):
    rows = extract_html_table(pages(spark)).where("page_id = 1").orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2]
    assert rows[0].cells[:6] == ["AAA", "Alpha & Co", "reports", "Energy", 'Oil "Gas"', "Reno, Nevada"]
    assert rows[1].cells[0] == "BRK.B"


def test_company_table_uses_newest_good_page_and_corrections(spark):
    corr = spark.createDataFrame([(" aaa ", 7, datetime(2024, 1, 1), None), ("AAA", 9, datetime(2024, 1, 2), "new")],
                                 "symbol string, cik long, recorded_at timestamp, note string")
    rows = {r.Symbol: r for r in company_table(pages(spark), corr).collect()}
    assert set(rows) == {"AAA", "CCC", "SPY"}
    assert rows["AAA"].CIK == 9 and rows["AAA"].Date_First_Added == date(1983, 11, 30)
    assert rows["CCC"].Date_First_Added is None and rows["CCC"].CIK == 12
    assert rows["SPY"].Date_First_Added == date(1957, 1, 1) and rows["SPY"].CIK == 0


def test_universe_and_changes(spark):
    assert sorted(r.ticker for r in ticker_universe(pages(spark)).collect()) == ["AAA", "CCC", "SPY"]
    changes = sorted((r.symbol, r.change) for r in universe_changes(pages(spark)).collect())
    assert changes == [("BRK.B", "removed"), ("CCC", "added")]


def test_landing_files_read_like_stored_objects(spark, workspace):
    import os

    body = EQ_HEADER + (
        "0,2024-01-02T00:00:00.000Z,200.0,204.0,196.0,198.0,3000000000,100.0,102.0,98.0,99.0,1000,0.0,1.0,AAA\n"
        "1,2024-01-03T00:00:00.000Z,abc,NaN,n/a,,500,1.5e2,.5,-2,+3.,7,0.0,2.0,AAA\n"
        "2,2024-01-04T00:00:00.000Z,10.0\n"
    )
    other = EQ_HEADER + "0,2024-01-03T00:00:00.000Z,1,1,1,1,1,1,1,1,1,1,1,1,BRK-B\n"
    names = {"AAA Updated Data as of 2024-01-04": body, "BRK-B Updated Data as of 2024-01-03": other,
             "AAA Three Year Daily Price History": EQ_HEADER, "BTC Updated Data as of 2024-01-04": CR_HEADER}
    folder = os.path.join(workspace, "landing")
    os.makedirs(folder)
    for name, text in names.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    files = landing.read_landing_files(spark, landing.landing_glob(folder), "equity")
    stored = landing.scan_equity_csv(objects(spark, *names.items()))
    cols = [c for c in stored.columns if c not in ("object_id", "line_no")]
    def order(r):
        return tuple((v is None, str(v)) for v in r)

    got = sorted((tuple(r) for r in files.select(*cols).collect()), key=order)
    want = sorted((tuple(r) for r in stored.select(*cols).collect()), key=order)
    assert got == want and len(got) == 4
    one_batch = landing.read_landing_files(spark, landing.landing_glob(folder, batch="2024-01-03"), "equity")
    assert [(r.name_ticker, r.batch) for r in one_batch.collect()] == [("BRK-B", date(2024, 1, 3))]
    none = landing.read_landing_files(spark, landing.landing_glob(folder, batch="2030-01-01"), "equity")
    assert none.collect() == []


def test_character_references(spark):
    import html as pyhtml

    from closingbell.functions.html import cell_text

    samples = ["a &amp; b &#39;x&#39; &#x263A; &#233;&nbsp;&nbsp;z", "&lt;b&gt;bold&lt;/b&gt;", "plain  text\n",
               "<a href='x'>R&amp;D</a><sup>[2]</sup> Inc.", "", "&unknown; &amp"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(cell_text(F.col("s")).alias("t")).collect()]
    assert got[:5] == ["a & b 'x' ☺ é z", "<b>bold</b>", "plain text", "R&D Inc.", ""]
    assert got[0] == " ".join(pyhtml.unescape(samples[0]).split())
    assert got[5] == "&unknown; &amp"


def session_with(**settings):
    """Stands in for a session, with only its settings."""
    named = {f"spark.{k.replace('_', '.')}": v for k, v in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: named.get(key, default)), sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))


def test_clusters_need_a_shared_folder():
    local_disk = {"sql_warehouse_dir": "file:/data/warehouse"}
    assert shared_root(session_with(master="local[4]", **local_disk)) == "file:/data/warehouse"
    assert shared_root(session_with(master="yarn", checkpoint_dir="file:/mounted/", **local_disk)) == "file:/mounted"
    assert shared_root(session_with(master="yarn", sql_warehouse_dir="hdfs://store/warehouse")) == "hdfs://store/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session_with(master="yarn", **local_disk))


def test_line_breaks_in_quoted_company_cells(spark):
    header = ",Symbol,Security,SEC filings,GICS Sector,GICS Sub-Industry,Headquarters Location,Date first added,CIK,Founded\n"
    body = header + '0,AAA,"First ""and""\nonly, Co",reports,Tech,Chips,"Here\n",2001-02-03,0000012,1999\n1,BBB,Second,reports,Tech,Chips,There,,7,\n'
    rows = landing.parse_company_objects(objects(spark, ("Company Info", body))).orderBy("line_no").collect()
    assert [(r.Symbol, r.Security, r.CIK) for r in rows] == [("AAA", 'First "and"\nonly, Co', 12), ("BBB", "Second", 7)]


def test_whole_volumes_however_written(spark):
    from closingbell.functions.parsing import parse_whole_long

    texts = ["12", "12.0", "1.25E7", "1e2", "125e-1", "1250e-1", "9223372036854775807", "9.3e18", "1e-30", "-3.0", "abc", "NaN", "", None]
    got = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k int, x string").select("k", parse_whole_long("x").alias("v")).orderBy("k").collect()
    assert [r.v for r in got] == [12, 12, 12_500_000, 100, None, 125, 9223372036854775807, None, None, -3, None, None, None, None]
