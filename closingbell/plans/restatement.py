"""Stored prices brought up to date: with later deliveries, and with later splits and dividends.

Daily loads only add rows. The vendor restates prices it delivered before, and
every split or dividend changes the adjusted prices of all earlier days; these
jobs apply both to the rows already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators.dedup import keep_latest
from closingbell.plans.loads import landing_rows, repaired_prices
from closingbell.sources import payloads
from closingbell.sources.tables import Warehouse

EQUITY = schemas.names(schemas.EQUITY_COLUMNS)
VALUES = [c for c in EQUITY if c not in ("ticker", "date")]


def readjusted_prices(prices: DataFrame) -> DataFrame:
    """Adjusted prices and volumes from raw ones, by the splits and dividends of later days.

    ``prices`` has one row per (ticker, date). A day with split factor s and dividend d after
    a close of p multiplies all earlier prices by (1 / s) * (1 - d * s / p); a missing or
    impossible split or dividend changes nothing. A ticker's windows hold one row per day.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    later_days = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("splitFactor") > 0, F.col("splitFactor")).otherwise(1.0)
    close_before = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(
        by_date.rowsBetween(Window.unboundedPreceding, -1)
    )
    payout = F.col("divCash") * F.col("_split")
    kept_part = F.when((F.col("divCash") > 0) & (payout < F.col("_before")), 1 - payout / F.col("_before")).otherwise(1.0)
    days = prices.withColumns({"_split": split, "_before": close_before}).withColumn("_factor", kept_part / F.col("_split"))
    days = days.withColumns({
        "_prices": F.coalesce(F.product("_factor").over(later_days), F.lit(1.0)),
        "_volumes": F.coalesce(F.product("_split").over(later_days), F.lit(1.0)),
    })
    adjusted = {f"adj{c.capitalize()}": F.col(c) * F.col("_prices") for c in ("close", "high", "low", "open")}
    adjusted["adjVolume"] = F.round(F.col("volume") * F.col("_volumes")).try_cast("long")
    return days.withColumns(adjusted).select(*prices.columns)


def deliveries(objects: DataFrame, responses: DataFrame) -> DataFrame:
    """Every delivered equity row with ``delivered``, which orders the deliveries of a key."""

    def order(stamp, is_response, number, position):
        return F.struct(
            F.col(stamp).alias("at"), F.lit(is_response).alias("r"), F.col(number).alias("n"), F.col(position).alias("p")
        ).alias("delivered")

    landed = landing_rows(objects, "equity").select(*EQUITY, order("uploaded_at", 0, "object_id", "line_no"))
    fetched = payloads.flatten_equity_payload(responses).select(*EQUITY, order("requested_at", 1, "response_id", "record_no"))
    return landed.unionByName(fetched)


def restated_prices(prices: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored rows with the values of their latest delivery, and ``replaced``: the values that changed.

    ``prices`` has one row per (ticker, date). A delivered NULL leaves the stored value, and
    keys that aren't stored yet are left to the loads.
    """
    latest = keep_latest(delivered, ["ticker", "date"], ["delivered"]).select(
        "ticker", "date", *[F.col(c).alias(f"new_{c}") for c in VALUES]
    )
    changes = F.array_compact(F.array(*[
        F.when(
            F.col(f"new_{c}").isNotNull() & ~F.col(f"new_{c}").eqNullSafe(F.col(c)),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("double").alias("old_value"),
                F.col(f"new_{c}").cast("double").alias("new_value"),
            ),
        )
        for c in VALUES
    ]))
    values = [F.coalesce(f"new_{c}", c).alias(c) if c in VALUES else F.col(c) for c in EQUITY]
    return prices.join(latest, ["ticker", "date"], "left").select(*values, changes.alias("replaced"))


# ---------------------------------------------------------------- jobs


def readjust_price_history(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Rewrites the equity table with adjusted prices that know all later splits and dividends."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(readjusted_prices(repaired_prices(wh.table("equity_bars"))), "equity_bars")


def restate_stored_prices(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Rewrites the equity table with restated values; logs and returns each value replaced.

    The comparison is stored once and feeds both tables. The log is written first: a run
    that stops in between logs its changes again when it is repeated, but never loses them.
    """
    wh = Warehouse(spark, source, workspace)
    delivered = deliveries(wh.base("landing_objects"), wh.base("price_responses"))
    compared = wh.replace(restated_prices(repaired_prices(wh.table("equity_bars")), delivered), "equity_bars__compared")
    log = wh.append(compared.select("ticker", "date", F.inline("replaced")), "replaced_values")
    wh.replace(compared.select(*EQUITY), "equity_bars")
    return log


# ---------------------------------------------------------------- result SQL

READJUSTED_PRICES_SQL = """
WITH stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY adjClose DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               open DESC NULLS LAST, volume DESC NULLS LAST, adjHigh DESC NULLS LAST, adjLow DESC NULLS LAST,
               adjOpen DESC NULLS LAST, adjVolume DESC NULLS LAST, divCash DESC NULLS LAST,
               splitFactor DESC NULLS LAST) AS rn
    FROM equity_bars WHERE ticker IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1),
days AS (
  SELECT *, CASE WHEN splitFactor > 0 THEN splitFactor ELSE 1 END AS s,
    last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM stored),
later AS (
  SELECT a.ticker, a.date, product(1 / b.s * CASE WHEN b.divCash > 0 AND b.divCash * b.s < b.p
                                             THEN 1 - b.divCash * b.s / b.p ELSE 1 END) AS f, product(b.s) AS v
  FROM days a JOIN days b ON a.ticker = b.ticker AND b.date > a.date GROUP BY ALL)
SELECT date, close, high, low, open, volume, close * coalesce(f, 1), high * coalesce(f, 1), low * coalesce(f, 1),
       open * coalesce(f, 1), CAST(round(volume * coalesce(v, 1)) AS BIGINT), divCash, splitFactor, ticker
FROM days LEFT JOIN later USING (ticker, date)
"""
