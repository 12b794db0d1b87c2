"""Character references, bodies with leading white space, days that one source skipped, and replaced tables."""

import html
import json
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from closingbell.functions.html import decode_references
from closingbell.operators.quality import duplicate_keys
from closingbell.plans.loads import EQUITY, repair_equity_duplicates
from closingbell.plans.refresh import daily_refresh
from closingbell.sources.payloads import flatten_equity_payload
from closingbell.sources.tables import Warehouse
from rowcheck import data_dir


def test_every_reference_reads_as_html_defines_it(spark):
    texts = [f"a&{name}b" for name in html5 if name.endswith(";")]
    texts += [f"&#{n};" for n in (0, 13, 65, 128, 150, 159, 233, 0xD800, 0xFDD0, 0xFFFE, 0x10FFFF, 0x110000, 9999999, 10**30)]
    texts += ["&#x263A;", "&#X0000041;", "&#xFFFFFFFFFFFFFFFFFFFFFF;", "no & reference; &unknown;", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_references(F.col("t"))).collect()
    assert [(a, b) for a, b in got if b != html.unescape(a)] == []


def _response(number, ticker, days, lead=""):
    body = lead + json.dumps([{"date": f"{day}T00:00:00.000Z", "close": 1.0, "adjClose": 2.0} for day in days])
    return number, ticker, None, None, None, 200, body


RESPONSES = "response_id long, ticker string, start_date string, end_date string, requested_at timestamp, http_status int, body string"


def test_array_after_white_space_gives_rows(spark):
    rows = [_response(k, "A", ["2023-01-18"], lead) for k, lead in enumerate(["", " ", "\n", "\r\n\t "])]
    assert flatten_equity_payload(spark.createDataFrame(rows, RESPONSES)).count() == len(rows)


def test_refresh_fills_days_that_landing_skipped(spark, tmp_path):
    """Landing objects hold 17 and 19 January, the response 18 and 20: all four days are loaded, once."""
    source = tmp_path / "tables"
    for name in ("equity_bars", "crypto_bars", "listing_pages", "cik_corrections"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    lines = [",date,close,high,low,open,volume,adjClose,adjHigh,adjLow,adjOpen,adjVolume,divCash,splitFactor,ticker"]
    lines += [f"{k},{day}T00:00:00.000Z,1,1,1,1,1,1,1,1,1,1,0,1,NEW" for k, day in enumerate(("2023-01-17", "2023-01-19"))]
    objects = [(1, "NEW Updated Data as of 2023-01-19", None, 1, "\n".join(lines))]
    spark.createDataFrame(objects, "object_id long, object_name string, uploaded_at timestamp, size_bytes long, body string").write.parquet(f"{source}/landing_objects.parquet")
    spark.createDataFrame([_response(1, "NEW", ["2023-01-18", "2023-01-20"])], RESPONSES).write.parquet(f"{source}/price_responses.parquet")
    for _ in range(2):
        daily_refresh(spark, str(source), workspace=str(tmp_path / "work"))
        stored = Warehouse(spark, str(source), str(tmp_path / "work")).table("equity_bars").select(*EQUITY).where("ticker = 'NEW'")
        assert sorted(str(r.date) for r in stored.collect()) == ["2023-01-17", "2023-01-18", "2023-01-19", "2023-01-20"]


def test_repaired_prices_replace_the_table(spark, tmp_path):
    source, work = data_dir("sf0.001"), str(tmp_path / "work")
    before = Warehouse(spark, source, work).table("equity_bars")
    assert not duplicate_keys(before, ["ticker", "date"]).isEmpty()
    repair_equity_duplicates(spark, source, workspace=work)
    warehouse = Warehouse(spark, source, work)
    repaired = warehouse.table("equity_bars")
    rows = repaired.count()
    assert duplicate_keys(repaired, ["ticker", "date"]).isEmpty() and rows == before.select("ticker", "date").distinct().count()
    warehouse.append(repaired.limit(1), "equity_bars")
    assert Warehouse(spark, source, work).table("equity_bars").count() == rows + 1


def test_failed_write_leaves_the_old_version(spark, tmp_path):
    warehouse = Warehouse(spark, "/unused", str(tmp_path / "work"))
    warehouse.replace(spark.range(3), "report")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) AS id"), "report")
    assert Warehouse(spark, "/unused", str(tmp_path / "work")).derived("report").count() == 3
