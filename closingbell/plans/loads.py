"""Loading landing objects and vendor responses into the price tables.

Every load is one scan of the landing table for all tickers and batches, one
keyed deduplication (``max_by`` on a priority struct) and one append. Keys
already stored are skipped, so running a load again appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from closingbell import schemas
from closingbell.functions.market import next_calendar_day
from closingbell.operators.dedup import keep_greatest, keep_latest
from closingbell.operators.quality import check_load_range as _check_load_range
from closingbell.plans.companies import ticker_universe
from closingbell.sources import landing, payloads
from closingbell.sources.sinks import read_landing_csv, write_landing_csv
from closingbell.sources.tables import Warehouse

HISTORY_START = "2019-12-31"
HISTORY_END = "2022-12-31"
DEFAULT_LOAD_DATE = "2023-01-31"
DEFAULT_BATCH = "2023-01-24"

EQUITY = schemas.names(schemas.EQUITY_COLUMNS)
CRYPTO = schemas.names(schemas.CRYPTO_COLUMNS)


def _date(value):
    return F.lit(value).cast("date")


def landing_rows(objects: DataFrame, kind: str) -> DataFrame:
    """Typed landing lines whose ticker comes from the object name (the cell is ignored)."""
    cols = EQUITY if kind == "equity" else CRYPTO
    parsed = landing.parse_price_objects(objects, kind)
    values = [c for c in cols if c != "ticker"]
    return parsed.select(
        "object_id", "uploaded_at", "batch", "is_history", "line_no", *values, F.col("name_ticker").alias("ticker")
    )


def high_water_marks(prices: DataFrame) -> DataFrame:
    """Newest non-NULL date per ticker, from prices or from a warehouse's marks, which already hold it."""
    if "last_loaded" in prices.columns:
        return prices.select("ticker", "last_loaded")
    return prices.groupBy("ticker").agg(F.max("date").alias("last_loaded"))


def history_backfill_rows(objects, prices, kind, start=HISTORY_START, end=HISTORY_END, universe=None):
    """History rows in [start, end] not yet stored; per key the newest object, then the later line."""
    cols = EQUITY if kind == "equity" else CRYPTO
    rows = landing_rows(objects, kind).where(F.col("is_history"))
    rows = rows.where(F.col("date").between(_date(start), _date(end)))
    if universe is not None:
        rows = rows.join(universe, "ticker", "left_semi")
    winners = keep_latest(rows, ["ticker", "date"], ["uploaded_at", "line_no"])
    # Only stored keys inside the window can collide; the date filter reaches the Parquet scan.
    stored = prices.where(F.col("date").between(_date(start), _date(end))).select("ticker", "date").distinct()
    return winners.join(stored, ["ticker", "date"], "left_anti").select(*cols)


def incremental_rows(objects, prices, kind, as_of=DEFAULT_LOAD_DATE):
    """Update rows after each ticker's high-water mark through ``as_of``.

    Per key the latest batch wins, then the latest upload, then the later line.
    A row after the ticker's newest stored date cannot be a stored key, so the
    high-water-mark filter is also the skip of stored keys.
    """
    cols = EQUITY if kind == "equity" else CRYPTO
    rows = landing_rows(objects, kind).where(F.col("batch").isNotNull())
    rows = rows.where(F.col("date").isNotNull() & (F.col("date") <= _date(as_of)))
    marks = high_water_marks(prices)
    fresh = rows.join(marks, "ticker", "left").where(
        F.col("last_loaded").isNull() | (F.col("date") > F.col("last_loaded"))
    )
    winners = keep_latest(fresh.drop("last_loaded"), ["ticker", "date"], ["batch", "uploaded_at", "line_no"])
    return winners.select(*cols)


def response_rows(responses: DataFrame, prices: DataFrame, kind: str, as_of=DEFAULT_LOAD_DATE) -> DataFrame:
    """Vendor response records the price table lacks: dated after the ticker's
    high-water mark and not after ``as_of``; per key the latest request wins
    (then the larger response_id, then the later record)."""
    cols = EQUITY if kind == "equity" else CRYPTO
    flat = payloads.flatten_equity_payload(responses) if kind == "equity" else payloads.flatten_crypto_payload(responses)
    rows = flat.where(F.col("date").isNotNull() & (F.col("date") <= _date(as_of)))
    fresh = rows.join(high_water_marks(prices), "ticker", "left").where(
        F.col("last_loaded").isNull() | (F.col("date") > F.col("last_loaded"))
    )
    winners = keep_latest(fresh.drop("last_loaded"), ["ticker", "date"], ["requested_at", "response_id", "record_no"])
    return winners.select(*cols)


def catch_up_range(universe: DataFrame, prices: DataFrame, as_of, history_start=HISTORY_START) -> DataFrame:
    """Per universe ticker: last_loaded, beg_date (the day after, or history_start) and end_date (as_of)."""
    marks = high_water_marks(prices.where(F.col("ticker").isNotNull()))
    return universe.join(marks, "ticker", "left").select(
        "ticker",
        "last_loaded",
        F.coalesce(next_calendar_day("last_loaded"), _date(history_start)).alias("beg_date"),
        _date(as_of).alias("end_date"),
    )


def stale_tickers(universe: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Universe tickers whose prices stop before ``as_of`` (or that have none)."""
    marks = high_water_marks(prices.where(F.col("ticker").isNotNull()))
    return (
        universe.join(marks, "ticker", "left")
        .where(F.col("last_loaded").isNull() | (F.col("last_loaded") < _date(as_of)))
        .select(
            "ticker",
            F.col("last_loaded").alias("last_date"),
            F.datediff(_date(as_of), F.col("last_loaded")).cast("int").alias("days_behind"),
        )
    )


def repaired_prices(prices: DataFrame) -> DataFrame:
    """One row per (ticker, date): NULL keys dropped, repeats resolved to the greatest adjClose."""
    keyed = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    return keep_greatest(keyed, ["ticker", "date"], ["adjClose"]).select(*prices.columns)


def rebuilt_prices(prices: DataFrame, objects: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """The complete equity table from stored rows, landing objects and unlanded responses.

    All three sources are unioned with a priority struct and each key keeps its
    first row in priority order: stored rows, then landing rows (updates before
    history, latest batch, latest upload, later line), then responses (latest
    request, larger response_id, later record). One shuffle on the key.
    """

    def prio(source, is_update, batch, stamp, seq, record=F.lit(0)):
        return F.struct(
            F.lit(3 - source).alias("p0"),
            is_update.cast("int").alias("p1"),
            batch.cast("date").alias("p2"),
            stamp.cast("timestamp").alias("p3"),
            seq.cast("long").alias("p4"),
            record.alias("p5"),
        ).alias("_prio")

    stored = repaired_prices(prices).select(*EQUITY, prio(1, F.lit(0), F.lit(None), F.lit(None), F.lit(None)))
    landed = landing_rows(objects, "equity").select(
        *EQUITY, prio(2, F.col("batch").isNotNull(), F.col("batch"), F.col("uploaded_at"), F.col("line_no"))
    )
    flat = payloads.flatten_equity_payload(responses).select(
        *EQUITY, prio(3, F.lit(0), F.lit(None), F.col("requested_at"), F.col("response_id"), F.col("record_no"))
    )
    rows = stored.unionByName(landed).unionByName(flat)
    rows = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & (F.col("date") <= _date(as_of)))
    return keep_latest(rows, ["ticker", "date"], ["_prio"]).select(*EQUITY)


def landed_equity_records(responses: DataFrame) -> DataFrame:
    """Equity response records with their batch: the US Eastern date of the request."""
    flat = payloads.flatten_equity_payload(responses)
    return flat.withColumn("batch", payloads.request_batch("requested_at"))


def landed_crypto_records(responses: DataFrame) -> DataFrame:
    flat = payloads.flatten_crypto_payload(responses)
    return flat.withColumn("batch", payloads.request_batch("requested_at"))


#: Where a landed record came from, behind its prices: what decides between records of one key.
RECORD_ORIGIN = [("requested_us", LongType()), ("response_id", LongType()), ("record_no", LongType())]


def land_equity_files(wh: Warehouse) -> DataFrame:
    """Writes the equity response records as CSV per (batch, ticker); returns what the files hold."""
    columns = [c for c in schemas.EQUITY_COLUMNS if c[0] != "ticker"] + RECORD_ORIGIN
    records = landed_equity_records(wh.base("price_responses")).withColumn("requested_us", F.unix_micros("requested_at"))
    write_landing_csv(records, wh.path("landing_equity"), schemas.names(columns))
    return read_landing_csv(wh.spark, wh.path("landing_equity"), schemas.struct(columns))


def landed_file_rows(files: DataFrame, objects: DataFrame, prices: DataFrame, as_of=DEFAULT_LOAD_DATE) -> DataFrame:
    """Rows of landed response files and update objects that the price table lacks.

    Rows count after their ticker's high-water mark through ``as_of``. Per key the
    latest batch wins, then a response over an object, then the latest of its kind:
    by request, response and record, or by upload and line.
    """

    def order(is_response, stamp, response, position):
        return F.struct(
            "batch", F.lit(is_response).alias("r"), stamp.alias("s"), response.alias("i"), position.cast("long").alias("p")
        ).alias("_order")

    responses = files.select(*EQUITY, order(1, F.col("requested_us"), F.col("response_id"), F.col("record_no")))
    updates = landing_rows(objects, "equity").where(F.col("batch").isNotNull()).select(
        *EQUITY, order(0, F.unix_micros("uploaded_at"), F.lit(None).cast("long"), F.col("line_no"))
    )
    rows = responses.unionByName(updates).where(F.col("date") <= _date(as_of))
    fresh = rows.join(high_water_marks(prices), "ticker", "left").where(
        F.col("last_loaded").isNull() | (F.col("date") > F.col("last_loaded"))
    )
    return keep_latest(fresh.drop("last_loaded"), ["ticker", "date"], ["_order"]).select(*EQUITY)


# ---------------------------------------------------------------- jobs


def equity_history_backfill(spark: SparkSession, source: str, workspace=None,
                            start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """One-time load of equity history objects for universe tickers; returns the rows appended."""
    wh = Warehouse(spark, source, workspace)
    universe = ticker_universe(wh.base("listing_pages"))
    rows = history_backfill_rows(wh.base("landing_objects"), wh.table("equity_bars"), "equity", start, end, universe)
    return wh.append(rows, "equity_bars")


def crypto_history_backfill(spark: SparkSession, source: str, workspace=None,
                            start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """One-time load of the crypto history object; returns the rows appended."""
    wh = Warehouse(spark, source, workspace)
    rows = history_backfill_rows(wh.base("landing_objects"), wh.table("crypto_bars"), "crypto", start, end)
    return wh.append(rows, "crypto_bars")


def equity_incremental_load(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE, workspace=None) -> DataFrame:
    """Appends the equity update rows the price table lacks; a rerun appends nothing."""
    wh = Warehouse(spark, source, workspace)
    rows = incremental_rows(wh.base("landing_objects"), wh.date_marks("equity_bars"), "equity", as_of)
    return wh.append(rows, "equity_bars")


def crypto_incremental_load(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE, workspace=None) -> DataFrame:
    """Appends the crypto update rows the crypto table lacks; a rerun appends nothing."""
    wh = Warehouse(spark, source, workspace)
    rows = incremental_rows(wh.base("landing_objects"), wh.date_marks("crypto_bars"), "crypto", as_of)
    return wh.append(rows, "crypto_bars")


def catch_up_range_job(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE,
                       history_start: str = HISTORY_START, workspace=None) -> DataFrame:
    """The range of dates still to load for every universe ticker."""
    wh = Warehouse(spark, source, workspace)
    return catch_up_range(ticker_universe(wh.base("listing_pages")), wh.date_marks("equity_bars"), as_of, history_start)


def check_load_range(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE,
                     history_start: str = HISTORY_START, workspace=None) -> DataFrame:
    """Tickers whose catch-up range starts after it ends, so the load skips them."""
    return _check_load_range(catch_up_range_job(spark, source, as_of, history_start, workspace))


def stale_tickers_job(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE, workspace=None) -> DataFrame:
    """Universe tickers whose stored prices stop before the as-of date."""
    wh = Warehouse(spark, source, workspace)
    return stale_tickers(ticker_universe(wh.base("listing_pages")), wh.date_marks("equity_bars"), as_of)


def latest_loaded_date(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """The newest stored date of each price table."""
    wh = Warehouse(spark, source, workspace)

    def mark(name):
        return wh.date_marks(name).agg(F.max("last_loaded").alias("latest_date")).select(
            F.lit(name).alias("table_name"), "latest_date"
        )

    return mark("equity_bars").unionByName(mark("crypto_bars"))


def latest_date_per_ticker(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """High-water mark and row count of every ticker in the equity table."""
    marks = Warehouse(spark, source, workspace).date_marks("equity_bars")
    return marks.select("ticker", F.col("last_loaded").alias("latest_date"), "row_count")


def prices_by_month(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """Stores the equity table in a folder for each month, so that reports read only the newest ones.

    Returns the months with their rows. Later rewrites of the table keep the folders.
    """
    wh = Warehouse(spark, source, workspace)
    stored = wh.replace(wh.table("equity_bars"), "equity_bars", by_month=True)
    return stored.groupBy(F.trunc("date", "month").alias("month")).agg(F.count("*").alias("row_count"))


def repair_equity_duplicates(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """Rewrites the equity table with one row per (ticker, date)."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(repaired_prices(wh.table("equity_bars")), "equity_bars")


def rebuild_price_table(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE, workspace=None) -> DataFrame:
    """Builds the complete equity table from all three sources and replaces it."""
    wh = Warehouse(spark, source, workspace)
    rows = rebuilt_prices(wh.table("equity_bars"), wh.base("landing_objects"), wh.base("price_responses"), as_of)
    return wh.replace(rows, "equity_bars")


def scan_landing_batch(spark: SparkSession, source: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """One day's equity update batch for all tickers, in one scan."""
    return landing.scan_landing_batch(Warehouse(spark, source).base("landing_objects"), batch)


def scan_equity_csv(spark: SparkSession, source: str) -> DataFrame:
    """Every equity landing object parsed with the fixed equity layout."""
    return landing.scan_equity_csv(Warehouse(spark, source).base("landing_objects"))


def scan_crypto_csv(spark: SparkSession, source: str) -> DataFrame:
    """Every crypto landing object parsed with the fixed crypto layout."""
    return landing.scan_crypto_csv(Warehouse(spark, source).base("landing_objects"))


def flatten_equity_payload(spark: SparkSession, source: str) -> DataFrame:
    """One row per daily record of every successful equity response."""
    flat = payloads.flatten_equity_payload(Warehouse(spark, source).base("price_responses"))
    return flat.drop("requested_at", "record_no")


def flatten_crypto_payload(spark: SparkSession, source: str) -> DataFrame:
    """One row per daily record of every successful crypto response."""
    flat = payloads.flatten_crypto_payload(Warehouse(spark, source).base("price_responses"))
    return flat.drop("requested_at", "record_no")


def land_equity_payloads(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """Writes equity response records as headed CSV per (batch, ticker) and reads them back."""
    return land_equity_files(Warehouse(spark, source, workspace)).select("batch", "ticker", *EQUITY[:-1])


def landed_prices_load(spark: SparkSession, source: str, as_of: str = DEFAULT_LOAD_DATE, workspace=None) -> DataFrame:
    """Lands the equity responses as CSV, then appends what all landed update files add to the price table."""
    wh = Warehouse(spark, source, workspace)
    rows = landed_file_rows(land_equity_files(wh), wh.base("landing_objects"), wh.date_marks("equity_bars"), as_of)
    return wh.append(rows, "equity_bars")


def land_crypto_payloads(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """Writes crypto response records as headed CSV per batch under ticker 'BTC' and reads them back."""
    wh = Warehouse(spark, source, workspace)
    values = [c for c in CRYPTO if c != "ticker"]
    path = wh.path("landing_crypto")
    write_landing_csv(landed_crypto_records(wh.base("price_responses")), path, values)
    schema = schemas.struct([c for c in schemas.CRYPTO_COLUMNS if c[0] != "ticker"])
    return read_landing_csv(spark, path, schema).select("batch", "ticker", *values)


# ---------------------------------------------------------------- result SQL
# Plain SQL statements of what some jobs return, over tables registered under
# their own names; the test suite runs them on DuckDB and compares.

TABLE_HIGH_WATER_MARKS_SQL = """
SELECT 'equity_bars' AS table_name, max(date) AS latest_date FROM equity_bars
UNION ALL SELECT 'crypto_bars', max(date) FROM crypto_bars
"""

TICKER_HIGH_WATER_MARKS_SQL = """
SELECT ticker, max(date) AS latest_date, count(*) AS row_count FROM equity_bars GROUP BY ticker
"""

ROWS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS date) AS month, count(*) AS row_count FROM equity_bars GROUP BY ALL
"""

ONE_ROW_PER_PRICE_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY adjClose DESC NULLS LAST, date DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, open DESC NULLS LAST, volume DESC NULLS LAST, adjHigh DESC NULLS LAST,
             adjLow DESC NULLS LAST, adjOpen DESC NULLS LAST, adjVolume DESC NULLS LAST,
             divCash DESC NULLS LAST, splitFactor DESC NULLS LAST) AS rn
  FROM equity_bars WHERE ticker IS NOT NULL AND date IS NOT NULL)
WHERE rn = 1
"""
