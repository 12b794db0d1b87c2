"""Market arithmetic and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The US equity market calendar date follows New York local time,
# daylight saving included.
MARKET_TIME_ZONE = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_change(price: Column | str, prior: Column | str) -> Column:
    """Simple return in percent, ((price - prior) / prior) * 100, rounded to two decimals.

    Halves round away from zero. NULL when either side is NULL or the prior
    price is zero, so a bad print is never ranked.
    """
    price, prior = _col(price), _col(prior)
    raw = F.when(prior != 0, ((price - prior) / prior) * 100)
    return F.round(raw, 2)


def normalize_symbol(c: Column | str) -> Column:
    """Listing symbol to the price vendor's form: every '.' becomes '-' ('BRK.B' -> 'BRK-B')."""
    return F.translate(_col(c), ".", "-")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Computed from the epoch microseconds (days since 1970-01-01), which is
    exact and much cheaper than a time-zone conversion.
    """
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def market_date(ts: Column | str) -> Column:
    """Calendar date of an instant in US Eastern time (04:00 UTC on 2023-01-05 is 2023-01-04)."""
    return F.to_date(F.convert_timezone(None, F.lit(MARKET_TIME_ZONE), _col(ts)))


def next_calendar_day(c: Column | str) -> Column:
    return F.date_add(_col(c), 1)


def landing_object_name(ticker: Column | str, batch: Column | str | None = None) -> Column:
    """Landing object name: '{T} Updated Data as of {yyyy-MM-dd}', or the history name without a batch."""
    ticker = _col(ticker)
    if batch is None:
        return F.format_string("%s Three Year Daily Price History", ticker)
    return F.format_string("%s Updated Data as of %s", ticker, F.date_format(_col(batch), "yyyy-MM-dd"))
