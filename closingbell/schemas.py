"""Column layouts of the market tables.

Prices are doubles and volumes longs: 32-bit floats would turn 125.07 into
125.0699996 and 32-bit volumes overflow above 2^31.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Equity daily price table, in the vendor's file order.
EQUITY_COLUMNS = [
    ("date", DateType()),
    ("close", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("open", DoubleType()),
    ("volume", LongType()),
    ("adjClose", DoubleType()),
    ("adjHigh", DoubleType()),
    ("adjLow", DoubleType()),
    ("adjOpen", DoubleType()),
    ("adjVolume", LongType()),
    ("divCash", DoubleType()),
    ("splitFactor", DoubleType()),
    ("ticker", StringType()),
]

# Crypto daily price table; crypto files run open/high/low/close.
CRYPTO_COLUMNS = [
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("volumeNotional", DoubleType()),
    ("tradesDone", LongType()),
    ("ticker", StringType()),
]

# Company dimension. 'SEC_Fillings' keeps the spelling the report consumers use.
COMPANY_COLUMNS = [
    ("Symbol", StringType()),
    ("Security", StringType()),
    ("SEC_Fillings", StringType()),
    ("GICS_Sector", StringType()),
    ("GICS_Sub_Industry", StringType()),
    ("Headquarters_Location", StringType()),
    ("Date_First_Added", DateType()),
    ("CIK", LongType()),
    ("Founded", StringType()),
]

RETURN_COLUMNS = ["oneday_percent_change", "fiveday_percent_change", "twentyday_percent_change"]
# Return horizon name -> number of trading rows back.
HORIZONS = {"oneday": 1, "fiveday": 5, "twentyday": 20}

BENCHMARK_TICKER = "SPY"
# The constant company row for the benchmark, in COMPANY_COLUMNS order.
BENCHMARK_COMPANY_ROW = ("SPY", "S&P 500", "N/A", "N/A", "N/A", "N/A", "1957-01-01", 0, "1957")

CRYPTO_TICKER = "BTC"
CRYPTO_PAIR = "btcusd"


def names(columns) -> list[str]:
    return [n for n, _ in columns]


def struct(columns) -> StructType:
    return StructType([StructField(n, t, True) for n, t in columns])


EQUITY_SCHEMA = struct(EQUITY_COLUMNS)
CRYPTO_SCHEMA = struct(CRYPTO_COLUMNS)
COMPANY_SCHEMA = struct(COMPANY_COLUMNS)
