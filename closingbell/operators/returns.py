"""Trading-row returns: the price n rows earlier for the same instrument.

Offsets count rows, not calendar days, so a missing day lengthens the horizon.
All three horizons share one window specification, which Catalyst turns into
a single exchange on the instrument, one sort and one Window node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.market import percent_change
from closingbell.schemas import HORIZONS


def return_column(name: str) -> str:
    return f"{name}_percent_change"


def with_returns(df: DataFrame, price: str, by: str = "ticker", order: str = "date", horizons=None) -> DataFrame:
    """Adds ``{horizon}_percent_change`` for each horizon over rows of ``by`` in ``order``."""
    horizons = horizons or HORIZONS
    w = Window.partitionBy(by).orderBy(order)
    priors = df.withColumns({f"_prior_{h}": F.lag(price, n).over(w) for h, n in horizons.items()})
    out = priors.withColumns(
        {return_column(h): percent_change(F.col(price), F.col(f"_prior_{h}")) for h in horizons}
    )
    return out.drop(*[f"_prior_{h}" for h in horizons])
