"""Helpers shared by the tests: where the test tables are, and row comparison."""

import math
import os
from datetime import datetime, timezone
from decimal import Decimal


def data_dir(scale: str) -> str:
    """A folder of test tables; TEST_DATA_DIR names the folder that holds them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, "") if math.isnan(v) else (1, round(v, 4)))
        else:
            out.append((0, "") if v is None else (1, str(v)))
    return tuple(out)


def assert_same_rows(actual, expected, tol=1e-9):
    """Multiset equality of two lists of row tuples; floats within ``tol``."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert abs(x - y) <= tol, (ra, re_)
            else:
                assert x == y, (ra, re_)
