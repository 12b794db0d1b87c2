"""Run one job from the command line.

    python -m closingbell best_worst_oneday /data/market --as-of 2023-01-13
    python -m closingbell daily_refresh /data/market --workspace /shared/market-run

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, shared folder, shuffle sizes) come from spark-submit or
spark-defaults. Reports and loads are for the current US Eastern date unless told
otherwise. Jobs that write need the workspace that later jobs read from; they return
what they wrote. The first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from closingbell.functions.market import market_date
from closingbell.plans import audit, companies, crypto, equity, loads, refresh, restatement, risk, trades

JOBS = {
    "company_dimension_build": companies.company_dimension_build,
    "company_csv_load": companies.company_csv_load,
    "company_history": companies.company_history,
    "land_company_csv": companies.land_company_csv,
    "ticker_universe": companies.ticker_universe_job,
    "universe_changes": companies.universe_changes_job,
    "equity_returns": equity.equity_returns_job,
    "best_worst_oneday": equity.best_worst_oneday,
    "best_worst_fiveday": equity.best_worst_fiveday,
    "best_worst_twentyday": equity.best_worst_twentyday,
    "best_worst_history": equity.best_worst_history_job,
    "benchmark_relative_returns": equity.benchmark_relative_returns_job,
    "sector_returns_by_horizon": equity.sector_returns_by_horizon_job,
    "crypto_returns": crypto.crypto_returns_job,
    "equity_history_backfill": loads.equity_history_backfill,
    "crypto_history_backfill": loads.crypto_history_backfill,
    "equity_incremental_load": loads.equity_incremental_load,
    "crypto_incremental_load": loads.crypto_incremental_load,
    "catch_up_range": loads.catch_up_range_job,
    "rebuild_price_table": loads.rebuild_price_table,
    "repair_equity_duplicates": loads.repair_equity_duplicates,
    "landed_prices_load": loads.landed_prices_load,
    "readjust_price_history": restatement.readjust_price_history,
    "restate_stored_prices": restatement.restate_stored_prices,
    "stock_risk_profile": risk.stock_risk_profile,
    "land_equity_payloads": loads.land_equity_payloads,
    "land_crypto_payloads": loads.land_crypto_payloads,
    "quality_report": audit.quality_report,
    "freshness_check": audit.freshness_check,
    "landing_reject_rows": audit.landing_reject_rows,
    "load_audit": audit.load_audit_job,
    "trade_dedup": trades.trade_dedup,
    "resample_daily_bars": trades.resample_daily_bars_job,
    "daily_refresh": refresh.daily_refresh,
    "daily_refresh_summary": refresh.daily_refresh_summary,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m closingbell", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder holding one Parquet dataset per table (<table>.parquet)")
    parser.add_argument("--as-of", help="report or load date (yyyy-MM-dd; default: today in US Eastern time)")
    parser.add_argument("--workspace", help="folder for written tables; required by jobs that write")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if "workspace" in params:
        if not args.workspace:
            parser.error(f"{args.job} writes tables: name their folder with --workspace")
        kwargs["workspace"] = args.workspace
    spark = SparkSession.builder.appName(f"closingbell-{args.job}").getOrCreate()
    if "as_of" in params:
        kwargs["as_of"] = args.as_of or str(spark.range(1).select(market_date(F.current_timestamp())).first()[0])
    job(spark, args.source, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
