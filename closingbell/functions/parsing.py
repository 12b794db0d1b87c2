"""Column expressions that turn raw text cells into typed values.

Every parser is a built-in Spark expression (regular expressions plus
``try_cast``), so parsing stays inside whole-stage code generation and a bad
cell becomes NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. 'NaN', 'Infinity', 'abc' and 'n/a' do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO calendar date at the start of the text ('2023-01-05T00:00:00.000Z').
LEADING_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_long(c: Column | str) -> Column:
    """Text to long; anything but a plain integer in range is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def parse_whole_long(c: Column | str) -> Column:
    """A whole number as a long, however it is written ('12.0' and '1.2E1' are 12); NULL with a fraction."""
    c = _col(c)
    exact = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,18)"))
    whole = (exact == F.floor(exact)) & (exact.cast("double") == c.try_cast("double"))
    return F.coalesce(parse_long(c), F.when(whole, exact.try_cast("long")))


def parse_truncated_long(c: Column | str) -> Column:
    """A plain number truncated toward zero to a long ('12.9' is 12)."""
    return parse_double(c).try_cast("long")


def parse_leading_date(c: Column | str) -> Column:
    """The leading yyyy-MM-dd of a text as a date; NULL when absent or invalid."""
    c = _col(c)
    head = F.regexp_extract(c, LEADING_DATE_PATTERN, 1)
    return F.when(head != "", head.try_cast("date"))


def parse_digits_long(c: Column | str) -> Column:
    """A run of digits ('0001048271') as a long, leading zeros dropped."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))


def empty_to_null(c: Column | str) -> Column:
    """Empty text is NULL; anything else is kept exactly as written."""
    c = _col(c)
    return F.when(c != "", c)
