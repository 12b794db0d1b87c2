"""Correlation of every pair of series, block against block.

A block holds the series of up to about a thousand names. Two blocks are compared by
matrix products, and only the strongest partners of each name leave the task; so nothing is
stored or sent for each pair of names, or for each pair and date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Series, and values in them, that a block holds on average.
BLOCK_SERIES = 1_000
BLOCK_VALUES = 1_000_000
#: Where a variance is so small a part of the sum of squares, it is worked out anew from the values.
_DOUBTFUL = 1e-5


def _laid_out(block: pa.StructArray, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The series of a block as rows over ``dates``, and which of these dates they have."""
    _, days, values = block.flatten()
    at = np.repeat(np.arange(len(block)), np.diff(days.offsets.to_numpy())), np.searchsorted(dates, days.flatten().to_numpy())
    rows, known = np.zeros((len(block), len(dates))), np.zeros((len(block), len(dates)))
    rows[at], known[at] = values.flatten().to_numpy(), 1
    return rows, known


def _scaled(rows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Series around their own mean and within -1 to 1, which keeps sums of squares exact enough."""
    centred = (rows - rows.sum(1, keepdims=True) / known.sum(1, keepdims=True)) * known
    return centred / np.maximum(np.abs(centred).max(1, keepdims=True), np.finfo(float).tiny)


def correlations(a: pa.StructArray, b: pa.StructArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each series of ``a`` with each of ``b`` over their common dates, and how many these are.

    It is NaN with fewer than ``least`` common dates, and where either side does not vary on them.
    """
    dates = np.unique(np.concatenate([x.flatten()[1].flatten().to_numpy() for x in (a, b)]))
    (rows_a, known_a), (rows_b, known_b) = _laid_out(a, dates), _laid_out(b, dates)
    x, y = _scaled(rows_a, known_a), _scaled(rows_b, known_b)
    common = known_a @ known_b.T
    n = np.maximum(common, 1)
    sum_x, sum_y, squares_x, squares_y = x @ known_b.T, known_a @ y.T, (x * x) @ known_b.T, known_a @ (y * y).T
    var_x, var_y = squares_x - sum_x * sum_x / n, squares_y - sum_y * sum_y / n
    enough = common >= max(least, 2)
    sure = enough & (var_x > _DOUBTFUL * squares_x) & (var_y > _DOUBTFUL * squares_y)
    found = np.full(common.shape, np.nan)
    found[sure] = (x @ y.T - sum_x * sum_y / n)[sure] / np.sqrt(var_x[sure] * var_y[sure])
    for i, j in zip(*np.nonzero(enough & ~sure), strict=True):
        both = (known_a[i] * known_b[j]) > 0
        p, q = rows_a[i, both], rows_b[j, both]
        if p.min() < p.max() and q.min() < q.max():
            p, q = p - p.mean(), q - q.mean()
            p, q = p / np.abs(p).max(), q / np.abs(q).max()
            found[i, j] = p @ q / np.sqrt((p @ p) * (q @ q))
    return np.clip(found, -1, 1), common.astype(np.int64)


def strongest_partners(series: DataFrame, least: int, most: int) -> DataFrame:
    """For each name its ``most`` highest correlations in every block of others: name, partner, correlation, common.

    ``series`` has name, day (int) and value, one row per name and day. The best of all blocks are among these rows.
    """
    whole = series.groupBy("name").agg(F.collect_list("day").alias("days"), F.collect_list("value").alias("values"), F.min("value").alias("low"), F.max("value").alias("high"))
    whole = whole.where((F.size("days") >= least) & (F.col("low") < F.col("high")))
    size = series.groupBy("name").count().agg(F.count("*").alias("names"), F.coalesce(F.sum("count"), F.lit(0)).alias("values")).first()
    blocks = 1 + max(size["names"] // BLOCK_SERIES, size["values"] // BLOCK_VALUES)
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    packed = whole.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("name", "days", "values"))).alias("held"))
    packed = packed.repartitionById(blocks, "block")
    # Every task reads two blocks where they are; no block is copied for each other one.
    others = packed.select(F.col("block").alias("other"), F.col("held").alias("other_held"))
    pairs = packed.join(others.hint("shuffle_replicate_nl"), F.col("block") <= F.col("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].values for c in ("held", "other_held"))
                same = batch.column("block")[k] == batch.column("other")[k]
                found, common = correlations(a, b, least)
                if same:  # both halves are equal, to the last bit
                    found = np.triu(found, 1) + np.tril(found.T, -1)
                    np.fill_diagonal(found, np.nan)
                names = a.flatten()[0], b.flatten()[0]
                sides = [(*names, found, common)] + [(*names[::-1], found.T, common.T)] * (not same)
                for own, partners, values, days in sides:
                    best = np.argsort(-values, axis=1, kind="stable")[:, :most]  # NaN comes last; of equals, the smaller name first
                    row = np.repeat(np.arange(len(own)), best.shape[1])
                    best = best.ravel()
                    there = ~np.isnan(values[row, best])
                    row, best = row[there], best[there]
                    columns = [own.take(pa.array(row)), partners.take(pa.array(best)), pa.array(values[row, best]), pa.array(days[row, best])]
                    yield pa.RecordBatch.from_arrays(columns, ["name", "partner", "correlation", "common"])

    return pairs.select("block", "held", "other", "other_held").mapInArrow(compare, "name string, partner string, correlation double, common long")
