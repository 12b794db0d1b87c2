"""Data checks on the price tables and audits of the landing and request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import quality
from closingbell.sources import landing, payloads
from closingbell.sources.tables import Warehouse

DEFAULT_CHECK_DATE = "2023-01-13"
DEFAULT_FRESHNESS_DATE = "2023-01-31"


def restated_keys(prices: DataFrame) -> DataFrame:
    """Keys stored with two or more distinct rows (NULL equals NULL): versions and rows.

    Both steps are aggregations with map-side combining: repeated copies of a
    row collapse on each executor before any shuffle, so a key appended
    millions of times never lands whole in one task.
    """
    keyed = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    per_row = keyed.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Calendar dates strictly inside each ticker's history on which it has no row.

    The calendar is the set of dates on which any ticker has a row. Each
    ticker's span is expanded into calendar days with ``sequence``, kept where
    the market traded (equi-join on date) and dropped where the ticker has a
    row (anti-join on ticker and date); no pairwise or non-equi join is used.
    """
    keyed = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select("ticker", "date")
    have = keyed.distinct()
    calendar = keyed.select("date").distinct()
    spans = keyed.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    inner = spans.where(F.datediff("last", "first") > 1).select(
        "ticker", F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("date")
    )
    return inner.join(calendar, "date", "left_semi").join(have, ["ticker", "date"], "left_anti").select("ticker", "date")


def reject_rows(objects: DataFrame) -> DataFrame:
    return landing.reject_rows(objects)


def load_audit(objects: DataFrame, equity: DataFrame, crypto: DataFrame) -> DataFrame:
    """Per price landing object: data lines, rejected lines and keys it would add.

    Each object's lines are parsed once and folded into one row per
    (object, ticker, date) with its line and rejection counts; stored keys are
    matched on that small set (trimmed to the landed dates first), then
    everything is summed per object. Objects with a header only get zeros.
    """
    out = []
    for kind, prices in (("equity", equity), ("crypto", crypto)):
        width = len(landing.LAYOUTS[kind]) + 1
        objs = landing.price_objects(objects, kind)
        parsed = landing.bind_cells(landing.body_lines(objs), landing.LAYOUTS[kind])
        rejected = (F.col("n_cells") != width) | F.col("type_error")
        per_key = parsed.groupBy("object_id", F.col("name_ticker").alias("ticker"), "date").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(rejected).alias("bad")
        )
        landed_dates = per_key.where(F.col("date").isNotNull()).select("date").distinct()
        stored = (
            prices.select("ticker", "date")
            .join(landed_dates, "date", "left_semi")
            .distinct()
            .withColumn("stored", F.lit(True))
        )
        flagged = per_key.join(stored, ["ticker", "date"], "left")
        new_key = F.col("date").isNotNull() & F.col("stored").isNull()
        per_object = flagged.groupBy("object_id").agg(
            F.sum("lines").alias("data_lines"),
            F.sum("bad").alias("rejected_lines"),
            F.count_if(new_key).alias("new_keys"),
        )
        out.append(
            objs.select("object_id", "object_name")
            .join(per_object, "object_id", "left")
            .select(
                "object_id",
                "object_name",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("data_lines", "rejected_lines", "new_keys")],
            )
        )
    return out[0].unionByName(out[1])


def failed_requests(responses: DataFrame) -> DataFrame:
    """Failed vendor requests per (ticker, end_date), and whether a later request succeeded.

    One grouped aggregate with conditional aggregates; no self-join.
    """
    r = payloads.distinct_responses(responses)
    failed = F.col("http_status") != 200
    ok = F.col("http_status") == 200
    grouped = r.groupBy("ticker", F.col("end_date").try_cast("date").alias("end_date")).agg(
        F.count_if(failed).alias("failures"),
        F.max_by(F.col("http_status"), F.when(failed, F.struct("requested_at", "response_id"))).alias("last_status"),
        F.min(F.when(failed, F.col("requested_at"))).alias("first_failure"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_success"),
    )
    return grouped.where(F.col("failures") > 0).select(
        "ticker",
        "end_date",
        "failures",
        F.col("last_status").cast("int").alias("last_status"),
        F.coalesce(F.col("last_success") > F.col("first_failure"), F.lit(False)).alias("recovered"),
    )


# ---------------------------------------------------------------- jobs


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Equity rows with a NULL date, ticker or adjusted close."""
    return quality.check_not_null(Warehouse(spark, source).table("equity_bars"), ["date", "ticker", "adjClose"])


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Crypto dates stored in more than one row."""
    return quality.check_unique(Warehouse(spark, source).table("crypto_bars"), "date")


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """(date, ticker) keys of the equity table with more than one row."""
    return quality.duplicate_keys(Warehouse(spark, source).table("equity_bars"), ["date", "ticker"])


def freshness_check(spark: SparkSession, source: str, as_of: str = DEFAULT_FRESHNESS_DATE) -> DataFrame:
    """A row when the equity table has no data for the as-of date."""
    return quality.freshness(Warehouse(spark, source).table("equity_bars"), as_of)


def latest_row(spark: SparkSession, source: str) -> DataFrame:
    """One equity row carrying the newest date."""
    return quality.latest_row(Warehouse(spark, source).table("equity_bars"))


def quality_report(spark: SparkSession, source: str, as_of: str = DEFAULT_CHECK_DATE) -> DataFrame:
    """Failures of every price-table check, with severity."""
    wh = Warehouse(spark, source)
    return quality.quality_report(wh.table("equity_bars"), wh.table("crypto_bars"), as_of)


def restated_keys_job(spark: SparkSession, source: str) -> DataFrame:
    """Equity keys stored with conflicting values."""
    return restated_keys(Warehouse(spark, source).table("equity_bars"))


def missing_trading_days_job(spark: SparkSession, source: str) -> DataFrame:
    """Gaps in each ticker's history against the table's own market calendar."""
    return missing_trading_days(Warehouse(spark, source).table("equity_bars"))


def landing_reject_rows(spark: SparkSession, source: str, workspace=None) -> DataFrame:
    """Quarantines landing lines that do not fit their layout; returns the quarantine table."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(reject_rows(wh.base("landing_objects")), "landing_quarantine")


def load_audit_job(spark: SparkSession, source: str) -> DataFrame:
    """Per landing object: lines, rejected lines and new keys."""
    wh = Warehouse(spark, source)
    return load_audit(wh.base("landing_objects"), wh.table("equity_bars"), wh.table("crypto_bars"))


def failed_requests_job(spark: SparkSession, source: str) -> DataFrame:
    """Failed vendor requests and whether they were recovered."""
    return failed_requests(Warehouse(spark, source).base("price_responses"))


# ---------------------------------------------------------------- result SQL
# Plain SQL statements of what some checks return, over tables registered under
# their own names; the test suite runs them on DuckDB and compares.

NULL_KEY_ROWS_SQL = """
SELECT * FROM equity_bars WHERE date IS NULL OR ticker IS NULL OR adjClose IS NULL
"""

REPEATED_CRYPTO_DATES_SQL = """
SELECT date, count(*) AS row_count FROM crypto_bars
WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
"""

DUPLICATE_PRICE_KEYS_SQL = """
SELECT date, ticker, count(*) AS row_count FROM equity_bars
GROUP BY date, ticker HAVING count(*) > 1
"""

RESTATED_PRICE_KEYS_SQL = """
WITH versions AS (
  SELECT date, close, high, low, open, volume, adjClose, adjHigh, adjLow, adjOpen, adjVolume,
         divCash, splitFactor, ticker, count(*) AS n
  FROM equity_bars WHERE ticker IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
)
SELECT ticker, date, count(*) AS versions, sum(n) AS rows FROM versions
GROUP BY ticker, date HAVING count(*) >= 2
"""

MISSING_TRADING_DAYS_SQL = """
WITH k AS (SELECT DISTINCT ticker, date FROM equity_bars WHERE ticker IS NOT NULL AND date IS NOT NULL),
cal AS (SELECT DISTINCT date FROM k),
span AS (SELECT ticker, min(date) AS f, max(date) AS l FROM k GROUP BY ticker)
SELECT s.ticker, c.date FROM span s JOIN cal c ON c.date > s.f AND c.date < s.l
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = s.ticker AND k.date = c.date)
"""

FAILED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM price_responses),
f AS (
  SELECT ticker, CAST(end_date AS DATE) AS end_date, count(*) AS failures,
         arg_max(http_status, (requested_at, response_id)) AS last_status,
         min(requested_at) AS first_failure
  FROM r WHERE http_status <> 200 GROUP BY 1, 2
)
SELECT f.ticker, f.end_date, f.failures, f.last_status,
       EXISTS (SELECT 1 FROM r WHERE r.ticker = f.ticker AND CAST(r.end_date AS DATE) = f.end_date
               AND r.http_status = 200 AND r.requested_at > f.first_failure) AS recovered
FROM f
"""

PRICE_CHECKS_SQL = """
WITH e AS (SELECT * FROM equity_bars), c AS (SELECT * FROM crypto_bars)
SELECT 'equity_bars' AS table_name, 'not_null' AS "check", 'date' AS column_name, 'warn' AS severity,
       (SELECT count(*) FROM e WHERE date IS NULL) AS failures
UNION ALL SELECT 'equity_bars', 'not_null', 'ticker', 'warn', (SELECT count(*) FROM e WHERE ticker IS NULL)
UNION ALL SELECT 'equity_bars', 'not_null', 'adjClose', 'warn', (SELECT count(*) FROM e WHERE adjClose IS NULL)
UNION ALL SELECT 'equity_bars', 'duplicate_keys', 'date,ticker', 'error',
       (SELECT count(*) FROM (SELECT 1 FROM e GROUP BY date, ticker HAVING count(*) > 1))
UNION ALL SELECT 'equity_bars', 'freshness', 'date', 'error',
       (SELECT CASE WHEN max(date) IS NULL OR max(date) <> DATE '2023-01-13' THEN 1 ELSE 0 END FROM e)
UNION ALL SELECT 'crypto_bars', 'not_null', 'date', 'warn', (SELECT count(*) FROM c WHERE date IS NULL)
UNION ALL SELECT 'crypto_bars', 'unique', 'date', 'warn',
       (SELECT count(*) FROM (SELECT 1 FROM c WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))
UNION ALL SELECT 'crypto_bars', 'freshness', 'date', 'error',
       (SELECT CASE WHEN max(date) IS NULL OR max(date) <> DATE '2023-01-13' THEN 1 ELSE 0 END FROM c)
"""

STALE_TABLE_SQL = """
SELECT newest AS date, 'No Current Stock Data' AS result
FROM (SELECT max(date) AS newest FROM equity_bars)
WHERE newest IS NULL OR newest <> DATE '2023-01-31'
"""
