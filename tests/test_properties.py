"""Properties on generated inputs: order and partitioning do not matter, rounding, ranking."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import percent_change
from closingbell.operators.ranking import best_worst
from closingbell.plans.equity import equity_returns

from rowcheck import assert_same_rows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
EMPTY_COMPANIES = []

price = st.one_of(st.none(), st.just(0.0), st.floats(min_value=0.01, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)))
bar_rows = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "CC-C"]), st.integers(min_value=0, max_value=30), price),
    min_size=1,
    max_size=60,
)


def to_bars(rows):
    out = []
    for t, day, adj in rows:
        d = date(2024, 1, 1) + timedelta(days=day)
        out.append((d, adj, None, None, None, None, adj, None, None, None, None, 0.0, 1.0, t))
    return out


@SETTINGS
@given(rows=bar_rows, parts=st.integers(min_value=1, max_value=7), seed=st.integers(0, 1000))
def test_returns_do_not_depend_on_order_or_partitions(spark, rows, parts, seed):
    base = spark.createDataFrame(to_bars(rows), schemas.EQUITY_SCHEMA)
    comp = spark.createDataFrame(EMPTY_COMPANIES, schemas.COMPANY_SCHEMA)
    shuffled = base.orderBy(F.rand(seed)).repartition(parts)
    a = [tuple(r) for r in equity_returns(base, comp).collect()]
    b = [tuple(r) for r in equity_returns(shuffled, comp).collect()]
    assert_same_rows(a, b)


def half_up(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@SETTINGS
@given(pairs=st.lists(st.tuples(st.floats(0.01, 1e6, allow_nan=False), st.floats(0.01, 1e6, allow_nan=False)),
                      min_size=1, max_size=40))
def test_percent_change_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "p double, q double")
    got = [r.r for r in df.select(percent_change("p", "q").alias("r")).collect()]
    want = [half_up(((p - q) / q) * 100) for p, q in pairs]
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from([-5.0, -1.25, 0.0, 1.25, 3.5])), min_size=0, max_size=14),
       k=st.integers(1, 6))
def test_best_worst_matches_sorting(spark, values, k):
    day = date(2024, 1, 2)
    rows = [(day, f"T{i:02d}", f"S{i % 3}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "date date, ticker string, Symbol string, r double")
    got = [tuple(r) for r in best_worst(df, "r", day, k).collect()]
    cands = [r for r in rows if r[3] is not None]
    worst = sorted(cands, key=lambda r: (r[3], r[1], r[2]))[:k]
    best = sorted(cands, key=lambda r: (-r[3], r[1], r[2]))[:k]
    assert sorted(got) == sorted(worst + best)


trade_rows = st.lists(
    st.tuples(
        st.integers(1, 25),
        st.sampled_from(["AUSD", "BEUR"]),
        st.integers(0, 3 * 24 * 3600),
        st.sampled_from([-1.0, 0.0, 1.5, 2.0, 7.25]),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.0])),
        st.integers(0, 5 * 24 * 3600),
    ),
    min_size=1,
    max_size=50,
)
