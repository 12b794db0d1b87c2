"""Vendor price responses stored as JSON text.

Equity responses are a JSON array of flat daily records; crypto responses are
an array whose first element holds ``priceData``, the array of records. Fields
are matched by name (their order varies), read as text and typed with the same
parsers as landing CSV, so a JSON null, a missing field and an unparsable
value all become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import market_date
from closingbell.functions.parsing import parse_double, parse_leading_date, parse_truncated_long, parse_whole_long

EQUITY_FIELDS = [n for n in schemas.names(schemas.EQUITY_COLUMNS) if n != "ticker"]
CRYPTO_FIELDS = [n for n in schemas.names(schemas.CRYPTO_COLUMNS) if n != "ticker"]

_EQUITY_RECORD = "struct<" + ", ".join(f"`{f}`: string" for f in EQUITY_FIELDS) + ">"
_CRYPTO_RECORD = "struct<" + ", ".join(f"`{f}`: string" for f in CRYPTO_FIELDS) + ">"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Rows that share a response_id are copies; keep one."""
    return responses.dropDuplicates(["response_id"])


def successful(responses: DataFrame, crypto: bool) -> DataFrame:
    """Status-200 responses for the crypto pair, or for equities; copies removed."""
    is_pair = F.col("ticker") == schemas.CRYPTO_PAIR
    ok = (F.col("http_status") == 200) & (is_pair if crypto else ~is_pair)
    return distinct_responses(responses.where(ok))


def is_json_array(body: Column | str) -> Column:
    """Whether a body starts an array, after any white space."""
    return (F.col(body) if isinstance(body, str) else body).rlike(r"^\s*\[")


def _typed(record, fields, long_rule):
    """Typed value columns of a record struct whose fields are all text."""
    cols = []
    types = dict(schemas.EQUITY_COLUMNS if fields is EQUITY_FIELDS else schemas.CRYPTO_COLUMNS)
    for name in fields:
        cell = record[name]
        t = types[name].simpleString()
        if name == "date":
            cols.append(parse_leading_date(cell).alias(name))
        elif t == "bigint":
            cols.append(long_rule(cell).alias(name))
        else:
            cols.append(parse_double(cell).alias(name))
    return cols


def flatten_equity_rows(ok: DataFrame) -> DataFrame:
    """Explodes already-selected equity responses into typed daily records."""
    recs = ok.select(
        "response_id",
        "ticker",
        "requested_at",
        F.posexplode(F.from_json("body", f"array<{_EQUITY_RECORD}>")).alias("record_no", "rec"),
    )
    return recs.select("response_id", "record_no", "ticker", "requested_at", *_typed(F.col("rec"), EQUITY_FIELDS, parse_whole_long))


def flatten_equity_payload(responses: DataFrame) -> DataFrame:
    """One row per daily record of every successful equity response.

    Output: response_id, the record's position in it, the response's ticker,
    requested_at, then date and the 12 values. Empty arrays and error bodies give no rows.
    """
    return flatten_equity_rows(successful(responses, crypto=False).where(is_json_array("body")))


def request_batch(requested_at) -> Column:
    """The landing batch of a response: the US Eastern calendar date of the request."""
    return market_date(requested_at)


def flatten_crypto_payload(responses: DataFrame) -> DataFrame:
    """One row per record of ``body[0].priceData`` of every successful crypto response; ticker 'BTC'."""
    ok = successful(responses, crypto=True).where(is_json_array("body"))
    parsed = F.from_json("body", f"array<struct<priceData: array<{_CRYPTO_RECORD}>>>")
    recs = ok.select(
        "response_id",
        "requested_at",
        F.posexplode(F.get(parsed, 0)["priceData"]).alias("record_no", "rec"),
    )
    return recs.select(
        "response_id",
        "record_no",
        F.lit(schemas.CRYPTO_TICKER).alias("ticker"),
        "requested_at",
        *_typed(F.col("rec"), CRYPTO_FIELDS, parse_truncated_long),
    )
