"""Equity returns table and the reports built on it."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import normalize_symbol
from closingbell.operators.dedup import keep_greatest
from closingbell.operators.ranking import best_worst, rank_within
from closingbell.operators.returns import with_returns
from closingbell.plans.companies import company_table
from closingbell.sources.tables import Warehouse

DEFAULT_REPORT_DATE = "2023-01-13"

#: Dates that the longest return of a day looks at: its own and the twenty before.
REPORT_DATES = 21
STOCK_DATA_COLUMNS = (
    schemas.names(schemas.EQUITY_COLUMNS) + schemas.names(schemas.COMPANY_COLUMNS) + schemas.RETURN_COLUMNS
)


def unique_prices(prices: DataFrame, price: str = "adjClose") -> DataFrame:
    """One row per (ticker, date): exact repeats once, restatements resolved to the
    greatest ``price`` then the other columns in table order, NULL lowest.

    The per-key aggregate combines copies map-side before its shuffle, so a
    key appended many times is collapsed on every executor first; the
    per-ticker window that follows moves one row per key.
    """
    return keep_greatest(prices, ["ticker", "date"], [price]).select(*prices.columns)


def join_companies(prices: DataFrame, companies: DataFrame, normalize: bool = True) -> DataFrame:
    """Left join of prices to companies on the vendor-form symbol.

    Unmatched prices keep NULL company columns; a repeated symbol multiplies
    rows. With ``normalize=False`` symbols must match literally, so share
    classes ('BRK.B' vs 'BRK-B') find no company.
    """
    key = normalize_symbol("Symbol") if normalize else F.col("Symbol")
    comp = companies.withColumn("_key", key)
    joined = prices.join(comp, prices["ticker"] == comp["_key"], "left")
    return joined.drop("_key")


def equity_returns(prices: DataFrame, companies: DataFrame, normalize: bool = True) -> DataFrame:
    """Price history with company columns and 1-, 5- and 20-row returns on adjClose.

    Returns are computed over the deduplicated price rows, before the join, so
    company rows can never shift a ticker's row offsets.

    Skew: copies of a key are combined map-side by the keyed aggregate before
    any shuffle, so each ticker's window then holds at most one row per
    calendar day. Even a ticker with a large share of all rows has a window
    bounded by the length of its history, not by the volume of the table.
    """
    with_ret = with_returns(unique_prices(prices), "adjClose")
    return join_companies(with_ret, companies, normalize).select(*STOCK_DATA_COLUMNS)


def prices_until(wh: Warehouse, as_of, days: int = 45) -> DataFrame:
    """Prices up to ``as_of``, with the newest REPORT_DATES dates of every ticker traded that day.

    Of a table stored by month only the folders of the last ``days`` days are read. Tickers
    with gaps or few prices there get earlier folders too, twice as many days at a time,
    until each has its dates or no older ones are stored.
    """
    if not wh.by_month("equity_bars"):
        return wh.table("equity_bars", until=as_of)
    last = date.fromisoformat(str(as_of))
    since = (last - timedelta(days=days)).replace(day=1)
    rows, marks = wh.table("equity_bars", since, last), wh.date_marks("equity_bars")
    while True:
        held = rows.groupBy("ticker").agg(F.max("date").alias("newest"), F.count_distinct("date").alias("dates"))
        few = held.where((F.col("newest") == F.lit(last)) & (F.col("dates") < REPORT_DATES))
        few = few.join(marks.where(F.col("first_date") < F.lit(since)), "ticker").select("ticker")
        if few.isEmpty():
            return rows
        days *= 2
        earlier = (since - timedelta(days=days)).replace(day=1)
        rows = rows.union(wh.table("equity_bars", earlier, since - timedelta(days=1)).join(few, "ticker", "left_semi").select(*rows.columns))
        since = earlier


def report_inputs(wh: Warehouse, as_of=None) -> DataFrame:
    """The stock data rows a report needs.

    Rows after ``as_of`` can never be a prior row of an ``as_of`` row, so the
    scan is cut there (the filter reaches the Parquet reader). Before it, the
    longest return needs a ticker's newest 21 dates, however many days they
    span; each map task drops older ones before the shuffle.
    """
    prices = wh.table("equity_bars") if as_of is None else prices_until(wh, as_of)
    if as_of is not None:
        newest = Window.partitionBy("ticker").orderBy(F.col("date").desc())
        prices = prices.withColumn("_age", F.dense_rank().over(newest)).where(F.col("_age") <= REPORT_DATES).drop("_age")
    companies = company_table(wh.base("listing_pages"), wh.base("cik_corrections"))
    return equity_returns(prices, companies)


def best_worst_history(stock_data: DataFrame) -> DataFrame:
    """Best and worst five for every date and horizon, as a long table."""
    longs = [
        F.struct(F.lit(h).alias("horizon"), F.col(f"{h}_percent_change").alias("value")) for h in schemas.HORIZONS
    ]
    cands = (
        stock_data.select("date", "ticker", "Symbol", F.explode(F.array(*longs)).alias("h"))
        .select("date", "ticker", "Symbol", "h.horizon", "h.value")
        .where(F.col("value").isNotNull())
    )
    # Each candidate is paired with both sides (ascending value for 'worst',
    # negated for 'best'), so one window ranks both and the input is read once.
    sides = F.explode(
        F.array(
            F.struct(F.lit("worst").alias("side"), F.col("value").alias("key")),
            F.struct(F.lit("best").alias("side"), (-F.col("value")).alias("key")),
        )
    )
    paired = cands.select("*", sides.alias("s")).select("*", "s.side", "s.key").drop("s")
    ties = [F.col("ticker").asc_nulls_first(), F.col("Symbol").asc_nulls_first()]
    ranked = rank_within(paired, ["horizon", "date", "side"], [F.col("key").asc(), *ties], 5)
    return ranked.select("horizon", "date", "side", F.col("rank").cast("int"), "ticker", "Symbol", "value")


def sector_daily_returns(stock_data: DataFrame) -> DataFrame:
    """Mean 1-day return and the number of stocks behind it, per sector and date."""
    r = F.col("oneday_percent_change")
    return stock_data.groupBy("GICS_Sector", "date").agg(
        F.count(r).alias("stocks"), F.avg(r).alias("mean_oneday")
    )


def sector_returns_by_horizon(stock_data: DataFrame) -> DataFrame:
    """Mean 1-, 5- and 20-day return per sector, date and horizon, with the number of stocks.

    The three horizons are unpivoted into rows before one grouped aggregate,
    so the table is scanned once; rows without a company form the NULL sector.
    """
    longs = [F.struct(F.lit(h).alias("horizon"), F.col(f"{h}_percent_change").alias("value")) for h in schemas.HORIZONS]
    rows = stock_data.select("GICS_Sector", "date", F.explode(F.array(*longs)).alias("h")).select(
        "GICS_Sector", "date", "h.horizon", "h.value"
    )
    return rows.groupBy("GICS_Sector", "date", "horizon").agg(
        F.count("value").alias("stocks"), F.avg("value").alias("mean_return")
    )


def return_quantiles(stock_data: DataFrame, accuracy: int = 10000) -> DataFrame:
    """1st, 50th and 99th percentile of the 1-day returns of each date (approximate, mergeable sketches)."""
    r = F.col("oneday_percent_change")
    q = F.percentile_approx(r, [0.01, 0.5, 0.99], accuracy)
    return (
        stock_data.where(r.isNotNull())
        .groupBy("date")
        .agg(F.count(r).alias("n"), q.alias("q"))
        .select("date", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))
    )


def unmatched_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Price tickers without a company under the normalized or the literal join."""
    per_ticker = prices.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("price_rows"))
    symbols = companies.select("Symbol").where(F.col("Symbol").isNotNull())
    norm = symbols.select(normalize_symbol("Symbol").alias("ticker")).distinct().withColumn("normalized_match", F.lit(True))
    lit = symbols.select(F.col("Symbol").alias("ticker")).distinct().withColumn("literal_match", F.lit(True))
    out = per_ticker.join(norm, "ticker", "left").join(lit, "ticker", "left").select(
        "ticker",
        "price_rows",
        F.coalesce("normalized_match", F.lit(False)).alias("normalized_match"),
        F.coalesce("literal_match", F.lit(False)).alias("literal_match"),
    )
    return out.where(~(F.col("normalized_match") & F.col("literal_match")))


def benchmark_relative_returns(prices: DataFrame, benchmark: str = schemas.BENCHMARK_TICKER) -> DataFrame:
    """Each stock's return next to the benchmark's return on the same date and horizon.

    One row per (ticker, date, horizon) with a non-NULL stock return: value,
    benchmark (NULL when the benchmark has no return that day) and excess =
    round(value - benchmark, 2). The benchmark side holds one row per date and
    horizon, so the join ships a calendar-sized table, not the price history.
    """
    with_ret = with_returns(unique_prices(prices), "adjClose")
    longs = [F.struct(F.lit(h).alias("horizon"), F.col(f"{h}_percent_change").alias("value")) for h in schemas.HORIZONS]
    rows = with_ret.select("ticker", "date", F.explode(F.array(*longs)).alias("h")).select(
        "ticker", "date", "h.horizon", "h.value"
    )
    rows = rows.where(F.col("value").isNotNull())
    bench = rows.where(F.col("ticker") == benchmark).select("date", "horizon", F.col("value").alias("benchmark"))
    return rows.join(bench, ["date", "horizon"], "left").select(
        "ticker", "date", "horizon", "value", "benchmark", F.round(F.col("value") - F.col("benchmark"), 2).alias("excess")
    )


# ---------------------------------------------------------------- jobs


def equity_returns_job(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Builds the stock data table (prices, company columns, three returns) and replaces it."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(report_inputs(wh), "stock_data")


def _report(spark, source, horizon, as_of, workspace):
    wh = Warehouse(spark, source, workspace)
    rows = best_worst(report_inputs(wh, as_of), f"{horizon}_percent_change", as_of)
    return wh.replace(rows, f"stock_best_worst_{horizon}")


def best_worst_oneday(spark: SparkSession, source: str, as_of: str = DEFAULT_REPORT_DATE, workspace=None) -> DataFrame:
    """The day's five worst and five best stocks by 1-day return; replaces the report table."""
    return _report(spark, source, "oneday", as_of, workspace)


def best_worst_fiveday(spark: SparkSession, source: str, as_of: str = DEFAULT_REPORT_DATE, workspace=None) -> DataFrame:
    """The day's five worst and five best stocks by 5-trading-day return; replaces the report table."""
    return _report(spark, source, "fiveday", as_of, workspace)


def best_worst_twentyday(spark: SparkSession, source: str, as_of: str = DEFAULT_REPORT_DATE, workspace=None) -> DataFrame:
    """The day's five worst and five best stocks by 20-trading-day return; replaces the report table."""
    return _report(spark, source, "twentyday", as_of, workspace)


def best_worst_history_job(spark: SparkSession, source: str) -> DataFrame:
    """Best and worst report for every stored date and all three horizons."""
    return best_worst_history(report_inputs(Warehouse(spark, source)))


def sector_daily_returns_job(spark: SparkSession, source: str) -> DataFrame:
    """Average 1-day return per sector and date."""
    return sector_daily_returns(report_inputs(Warehouse(spark, source)))


def return_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Spread of daily stock returns per date."""
    return return_quantiles(report_inputs(Warehouse(spark, source)))


def unmatched_tickers_job(spark: SparkSession, source: str) -> DataFrame:
    """Price tickers that find no company under either join rule."""
    wh = Warehouse(spark, source)
    companies = company_table(wh.base("listing_pages"), wh.base("cik_corrections"))
    return unmatched_tickers(wh.base("equity_bars"), companies)


def benchmark_relative_returns_job(spark: SparkSession, source: str) -> DataFrame:
    """Stock returns against the benchmark's return on the same date and horizon."""
    return benchmark_relative_returns(Warehouse(spark, source).table("equity_bars"))


def sector_returns_by_horizon_job(spark: SparkSession, source: str) -> DataFrame:
    """Mean return per sector, date and horizon."""
    return sector_returns_by_horizon(report_inputs(Warehouse(spark, source)))
