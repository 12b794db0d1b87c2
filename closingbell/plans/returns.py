"""Returns that follow changed prices, the companies of their day, and renamed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import market_date, normalize_symbol
from closingbell.operators.correlation import strongest_partners
from closingbell.operators.ranking import rank_within
from closingbell.operators.returns import with_returns
from closingbell.plans.companies import company_versions, symbol_changes
from closingbell.plans.equity import best_worst_history, report_inputs
from closingbell.plans.loads import rebuilt_prices, repaired_prices
from closingbell.plans.restatement import deliveries, restated_prices
from closingbell.sources.tables import Warehouse

KEY = ["ticker", "date"]
RETURNS = schemas.RETURN_COLUMNS
#: A price counts for the returns of its own row and of so many after it.
REACH = max(schemas.HORIZONS.values())


def stock_returns(prices: DataFrame) -> DataFrame:
    """The three returns of every row; ``prices`` has one row per (ticker, date)."""
    return with_returns(prices.select(*KEY, "adjClose"), "adjClose").drop("adjClose")


def changed_returns(before: DataFrame, after: DataFrame, stored: DataFrame) -> DataFrame:
    """Returns that differ between the stored ones, made from ``before``, and those of ``after``.

    Only tickers with a new or restated price are looked at, and of these only the rows
    that such a price reaches.
    """
    known = before.select(*KEY, F.col("adjClose").alias("old"), F.lit(True).alias("known"))
    compared = after.select(*KEY, "adjClose").join(known, KEY, "left")
    touched = compared.withColumn("touched", F.col("known").isNull() | ~F.col("old").eqNullSafe(F.col("adjClose"))).drop("old", "known")
    tickers = touched.where("touched").select("ticker").distinct()
    reached = F.max("touched").over(Window.partitionBy("ticker").orderBy("date").rowsBetween(-REACH, 0))
    fresh = with_returns(touched.join(tickers, "ticker", "left_semi").withColumn("reached", reached), "adjClose").where("reached")
    old = stored.select(*KEY, *(F.col(c).alias(f"old_{c}") for c in RETURNS), F.lit("changed").alias("change"))
    rows = fresh.select(*KEY, *(F.col(c).alias(f"new_{c}") for c in RETURNS)).join(old, KEY, "left")
    differs = F.col("change").isNull()
    for c in RETURNS:
        differs |= ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return rows.where(differs).select(
        *KEY, F.coalesce("change", F.lit("added")).alias("change"), *(f"old_{c}" for c in RETURNS), *(f"new_{c}" for c in RETURNS)
    )


def returns_with_companies(prices: DataFrame, versions: DataFrame) -> DataFrame:
    """Returns next to the company version that held on their date, by US Eastern dates.

    A ticker's versions travel together as one short list, latest first, and each price row
    takes the first that holds; so rows meet by ticker alone, not by ranges of dates.
    """
    facts = ["Symbol", "Security", "GICS_Sector", "GICS_Sub_Industry", "valid_from"]
    version = F.struct(
        (-F.unix_micros("valid_from")).alias("newest_first"), "url", *facts,
        market_date("valid_from").alias("begins"), market_date("valid_to").alias("ends"),
    )
    lists = versions.groupBy(normalize_symbol("Symbol").alias("ticker")).agg(F.sort_array(F.collect_list(version)).alias("versions"))
    rows = with_returns(prices.select(*KEY, "adjClose"), "adjClose").join(lists, "ticker", "left")
    holds = F.filter("versions", lambda x: (x["begins"] <= F.col("date")) & (x["ends"].isNull() | (x["ends"] > F.col("date"))))
    return rows.withColumn("fact", F.get(holds, 0)).select(*KEY, "adjClose", *(f"fact.{c}" for c in facts), *RETURNS)


def final_tickers(renames: DataFrame) -> DataFrame:
    """Where prices of each renamed ticker end up: ticker, since, ``until`` (the last date that it counts for), final, passes.

    ``renames`` has old, new and changed_at. Prices passed on once follow every later rename
    of the ticker they then have; each pass looks one rename further along all chains.
    """
    steps = renames.select(normalize_symbol("old").alias("ticker"), normalize_symbol("new").alias("final"), "changed_at")
    steps = steps.groupBy("ticker", "changed_at").agg(F.min("final").alias("final"))
    later = steps.select(F.col("ticker").alias("final"), F.col("final").alias("next"), F.col("changed_at").alias("next_at"))
    found = steps.select("ticker", market_date("changed_at").alias("until"), F.col("changed_at").alias("since"), "changed_at", "final", F.lit(1).alias("passes"))
    while True:
        onward = found.join(later, "final").where("next_at > changed_at")
        onward = onward.groupBy("ticker", "since").agg(F.min_by("next", "next_at").alias("next"), F.min("next_at").alias("next_at"))
        if onward.isEmpty():
            return found.drop("changed_at")
        found = found.join(onward, ["ticker", "since"], "left").select(
            "ticker", "until", "since", F.coalesce("next_at", "changed_at").alias("changed_at"), F.coalesce("next", "final").alias("final"),
            F.when(F.col("next").isNotNull(), F.col("passes") + 1).otherwise(F.col("passes")).alias("passes"),
        )


def continuous_prices(prices: DataFrame, renames: DataFrame) -> DataFrame:
    """Prices under the ticker that their company has now, with returns that run on across renames.

    Where a ticker then has several rows of one date, that passed on least often counts,
    of equal ones the smaller stored ticker's.
    """
    paths = final_tickers(renames).groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("since", "until", "passes", "final"))).alias("paths"))
    rows = prices.select(F.col("ticker").alias("stored_ticker"), "date", "adjClose")
    rows = rows.join(paths.withColumnRenamed("ticker", "stored_ticker"), "stored_ticker", "left")
    path = F.get(F.filter("paths", lambda x: x["until"] >= F.col("date")), 0)
    rows = rows.withColumn("path", path).select(
        F.coalesce("path.final", "stored_ticker").alias("ticker"), "date", "stored_ticker", "adjClose", F.coalesce("path.passes", F.lit(0)).alias("passes")
    )
    kept = rows.groupBy(*KEY).agg(F.min(F.struct("passes", "stored_ticker", "adjClose")).alias("row")).select(*KEY, "row.stored_ticker", "row.adjClose")
    return with_returns(kept, "adjClose")


def closest_peers(prices: DataFrame, min_days: int = 60, most: int = 5) -> DataFrame:
    """Per ticker the others whose daily returns correlate most with its own, over their common dates.

    ``prices`` has one row per (ticker, date). All pairs of tickers are compared, a block of
    them at a time; what is stored grows with the prices, not with the number of pairs.
    """
    prior = F.lag("adjClose").over(Window.partitionBy("ticker").orderBy("date"))
    daily = prices.select(F.col("ticker").alias("name"), F.unix_date("date").alias("day"), F.when(prior != 0, (F.col("adjClose") - prior) / prior).alias("value"))
    found = strongest_partners(daily.where("value is not null"), min_days, most)
    both = found.select(F.col("name").alias("ticker"), F.col("partner").alias("peer"), "correlation", F.col("common").alias("common_days"))
    return rank_within(both, ["ticker"], [F.desc("correlation"), F.asc("peer")], most).select("ticker", F.col("rank").cast("int"), "peer", "correlation", "common_days")


def report_follow_up(listings: DataFrame, prices: DataFrame, benchmark: str = schemas.BENCHMARK_TICKER) -> DataFrame:
    """How listed stocks did 1, 5 and 20 rows later, alone and against the benchmark, per report side.

    ``listings`` has horizon, side, date and ticker; ``prices`` one row per (ticker, date).
    """
    in_time = Window.partitionBy("ticker").orderBy("date")
    ahead = F.array(*(
        F.struct(F.lit(n).alias("days_after"), F.lead("date", n).over(in_time).alias("later_date"), F.lead("adjClose", n).over(in_time).alias("later"))
        for n in schemas.HORIZONS.values()
    ))
    rows = prices.select(*KEY, F.col("adjClose").alias("base"), ahead.alias("ahead"))
    unpriced = F.array(*(F.struct(F.lit(n).alias("days_after"), F.lit(None).cast("date").alias("later_date"), F.lit(None).cast("double").alias("later")) for n in schemas.HORIZONS.values()))
    listed = listings.select("horizon", "side", *KEY).join(rows, KEY, "left")
    listed = listed.select("horizon", "side", "date", "base", F.inline(F.coalesce("ahead", unpriced)))
    market = prices.where(F.col("ticker") == benchmark)
    begins = market.select("date", F.col("adjClose").alias("market_base"))
    ends = market.select(F.col("date").alias("later_date"), F.col("adjClose").alias("market_later"))
    found = listed.join(begins, "date", "left").join(ends, "later_date", "left")
    after = F.when(F.col("base") != 0, (F.col("later") - F.col("base")) / F.col("base") * 100)
    market_after = F.when(F.col("market_base") != 0, (F.col("market_later") - F.col("market_base")) / F.col("market_base") * 100)
    found = found.withColumn("after", after).withColumn("excess", F.col("after") - market_after)
    return found.groupBy("horizon", "side", "days_after").agg(
        F.count("*").alias("listings"), F.count("after").alias("followed"), F.count_if(F.col("after") > 0).alias("risen"),
        F.avg("after").alias("mean_after"), F.avg("excess").alias("mean_excess"),
    )


# ---------------------------------------------------------------- jobs


def refresh_returns(spark: SparkSession, source: str, as_of: str = "2023-01-31", workspace: str | None = None) -> DataFrame:
    """Takes in late and restated prices and brings the stored returns up to date; returns those that are new or changed.

    The stored returns are replaced before the prices: a run that stops in between finds
    the same prices to take in when it is repeated.
    """
    wh = Warehouse(spark, source, workspace)
    before = repaired_prices(wh.table("equity_bars"))
    objects, responses = wh.base("landing_objects"), wh.base("price_responses")
    rebuilt = rebuilt_prices(wh.table("equity_bars"), objects, responses, as_of)
    after = wh.replace(restated_prices(rebuilt, deliveries(objects, responses)).drop("replaced"), "equity_bars__restated")
    stored = wh.kept("stock_returns", lambda: stock_returns(before))
    changes = wh.replace(changed_returns(before, after, stored), "changed_returns")
    unchanged = stored.join(changes.select(*KEY), KEY, "left_anti")
    wh.replace(unchanged.unionByName(changes.select(*KEY, *(F.col(f"new_{c}").alias(c) for c in RETURNS))), "stock_returns")
    wh.replace(after, "equity_bars")
    return changes


def point_in_time_returns(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Every stock return next to the company facts known on its date."""
    wh = Warehouse(spark, source, workspace)
    return returns_with_companies(repaired_prices(wh.table("equity_bars")), company_versions(wh.base("listing_pages")))


def continuous_price_history(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Price histories joined across changed tickers, with their returns."""
    wh = Warehouse(spark, source, workspace)
    return continuous_prices(repaired_prices(wh.table("equity_bars")), symbol_changes(wh.base("listing_pages")))


def closest_peers_job(spark: SparkSession, source: str, min_days: int = 60) -> DataFrame:
    """The five stocks that move most closely with each."""
    prices = Warehouse(spark, source).table("equity_bars").select(*KEY, "adjClose")
    return closest_peers(repaired_prices(prices), min_days)


def report_follow_up_job(spark: SparkSession, source: str) -> DataFrame:
    """What became of the stocks in the best and worst reports of all dates."""
    wh = Warehouse(spark, source)
    return report_follow_up(best_worst_history(report_inputs(wh)), repaired_prices(wh.table("equity_bars")))


# ---------------------------------------------------------------- result SQL

CLOSEST_PEERS_SQL = """
WITH stored AS (SELECT ticker, date, max(adjClose) AS price FROM equity_bars
                WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
days AS (SELECT ticker, date, price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS r FROM stored),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.r, b.r) AS correlation, count(*) AS common_days
  FROM days a JOIN days b ON a.date = b.date AND a.ticker <> b.ticker WHERE a.r IS NOT NULL AND b.r IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT ticker, CAST(rank AS INTEGER), peer, correlation, common_days FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank FROM pairs)
WHERE rank <= 5
"""
