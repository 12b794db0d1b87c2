"""Hard negatives against scoring every row with every anchor, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell.llm import hard_negatives as search

SCHEMA = "vec_id long, label int, embedding array<float>, score string, chosen string"


def vectors():
    """Clusters of like vectors, ties, and rows that take no part."""
    pick = random.Random(9)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    found = [[x + pick.gauss(0, 0.2) for x in centres[k % 5]] for k in range(400)]
    rows = [(k, pick.randrange(3), x, "clash", "clash") for k, x in enumerate(found)]
    rows += [(1000 + k, k % 3, found[7], "clash", "clash") for k in range(60)]
    rows += [(2000, None, found[0]), (2010, 1, None), (2020, 1, [1.0, None]), (2030, 1, [math.nan] * 6), (2040, 1, [math.inf] * 6), (None, 1, found[1])]
    rows += [(2050, 1, [1.0, 2.0]), (2060, 1, []), (2070, 2, [0.0] * 6), (2080, 2, [1.0] * 9), rows[20], rows[31]]
    return [(*x, "clash", "clash")[:5] for x in rows]


def plain(rows, positives, negatives):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))]
    anchors = {}
    for i, label, v in sorted(usable, key=lambda x: (x[0], x[1])):
        if i % 10 == 0:
            anchors.setdefault(i, (label, v))
    for i, (label, v) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(v, other, strict=False)), j, kind) for j, kind, other in usable)
        for score, j, _ in [x for x in scored if x[2] == label and x[1] != i][:positives]:
            near = [(-s, n) for s, n, kind in scored if kind != label and 80 * -score <= 100 * -s <= 100 * -score]
            for rank, (found, n) in enumerate(near[:negatives], 1):
                yield i, j, rank, n, -score, found


@pytest.mark.parametrize(("anchors", "rows"), [(1024, 2048), (7, 50)])
def test_equals_scoring_everything(spark, monkeypatch, anchors, rows):
    monkeypatch.setattr(search, "ANCHORS", anchors)
    monkeypatch.setattr(search, "ROWS", rows)
    given = vectors()
    found = search.hard_negatives(spark.createDataFrame(given, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain(given, 3, 4))


def test_no_vectors(spark):
    assert search.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_bounds_spare_rows_outside_the_window():
    pick = np.random.default_rng(2)
    near = np.floor(256 * (np.eye(8)[0] + pick.normal(0, 0.01, (20, 8))))
    tree = search.anchor_tree(np.arange(20), np.zeros(20), near)
    others = np.floor(256 * np.concatenate((np.eye(8)[[0]] + pick.normal(0, 0.01, (30, 8)), -np.eye(8)[[0]] + pick.normal(0, 0.01, (30, 8)))))
    found = {k: (rows, scores) for k, rows, scores in tree.scores(others, lambda k: (30_000, np.inf))}
    assert all(set(rows) == set(range(30)) and (scores == others[rows] @ tree.vectors[k]).all() for k, (rows, scores) in found.items() if k)
