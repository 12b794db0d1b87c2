"""Physical plan shape of the main jobs."""

import contextlib
import io

import pytest
from closingbell.plans import audit, companies, crypto, equity, loads
from closingbell.sources.tables import Warehouse

from rowcheck import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture
def wh(spark):
    return Warehouse(spark, data_dir("sf0.001"))


def test_returns_use_one_window_and_no_python(wh):
    text = plan(equity.report_inputs(wh))
    assert text.count("Window (") == 1
    assert "EvalPython" not in text
    assert "SinglePartition" not in text


def test_report_cuts_the_scan_at_the_report_date(wh):
    text = plan(equity.report_inputs(wh, "2023-01-13"))
    assert "LessThanOrEqual(date,2023-01-13)" in text


def test_report_keeps_top_k_per_side_before_the_shuffle(spark, wh):
    from closingbell.operators.ranking import best_worst

    text = plan(best_worst(equity.report_inputs(wh, "2023-01-13"), "oneday_percent_change", "2023-01-13"))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize(
    "job",
    [
        companies.ticker_universe_job,
        companies.extract_html_table_job,
        companies.patch_company_cik,
        equity.best_worst_history_job,
        crypto.crypto_returns_history_job,
        loads.scan_equity_csv,
        loads.flatten_equity_payload,
        audit.load_audit_job,
    ],
)
def test_no_python_in_plans(spark, job):
    assert "EvalPython" not in plan(job(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(wh):
    text = plan(wh.table("equity_bars").groupBy("ticker").count())
    assert "ReadSchema: struct<ticker:string>" in text


def test_report_history_reads_prices_once_with_two_windows(wh):
    text = plan(equity.best_worst_history(equity.report_inputs(wh)))
    assert text.count("Window (") == 2
    assert text.count("equity_bars.parquet]") == 1
