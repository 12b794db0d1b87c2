"""Hard negatives: rows of other labels that score nearly as high with an anchor as its own kind.

Anchors are taken in blocks. A block's anchors hang in a spanning tree of short edges: a
row's score with a child differs from its score with the parent by at most the edge's
length times the row's norm, so only rows whose bounds reach into the wanted window are
scored again. Each block meets every row, in two passes over the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.storage import stored

#: About so many anchors are searched for at once, against so many rows at a time.
ANCHORS, ROWS = 1024, 2048


@dataclass(frozen=True)
class AnchorTree:
    """Anchors in an order in which each comes after its parent; the first has none and is at distance 0."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    def scores(self, vectors: np.ndarray, window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per anchor the rows that may score within its window, and their exact scores."""
        norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9)
        least, most = np.empty((2, len(self.ids), len(vectors)))
        for k, anchor in enumerate(self.vectors):
            if k:
                reach = norms * self.distances[k] + 1e-3
                np.subtract(least[self.parents[k]], reach, out=least[k])
                np.add(most[self.parents[k]], reach, out=most[k])
            else:
                most[k] = norms * np.sqrt((anchor**2).sum()) + 1e-3
                least[k] = -most[k]
            low, high = window(k)
            near = np.flatnonzero((most[k] >= low) & (least[k] <= high))
            found = (vectors if len(near) == len(vectors) else vectors[near]) @ anchor
            least[k, near] = most[k, near] = found
            yield k, near, found


def anchor_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """The minimum spanning tree of the anchors by Euclidean distance, grown from the first."""
    size = len(ids)
    squares, parents, gaps = (vectors**2).sum(axis=1), np.zeros(size, np.int64), np.full(size, np.inf)
    order, left = [], np.ones(size, bool)
    newest = 0
    for _ in range(size):
        order.append(newest)
        left[newest] = False
        gap = np.maximum(squares + squares[newest] - 2 * (vectors @ vectors[newest]), 0)
        closer = left & (gap < gaps)
        gaps[closer], parents[closer] = gap[closer], newest
        newest = int(np.argmin(np.where(left, gaps, np.inf)))
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    gaps[0] = 0
    return AnchorTree(ids[order], labels[order], vectors[order], place[parents[order]], np.sqrt(gaps[order]))


class _Best:
    """The highest scores seen so far, at most ``most`` of them; of equal ones those of the smaller ids."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
            first = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[first], ids[first]


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole-numbered vectors of that width: shorter ones end in zeros, further components are left out."""
    sizes = np.diff(column.offsets.to_numpy())
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, kept = np.zeros((len(column), width)), place < width
    found[np.repeat(np.arange(len(column)), sizes)[kept], place[kept]] = np.floor(scale * column.flatten().to_numpy().astype(np.float64)[kept])
    return found


def _search(rows: DataFrame, tree: AnchorTree, scale: int, most: int, slots: np.ndarray, accept: Callable) -> DataFrame:
    """For each anchor and slot the best rows that ``accept``: anchor, slot, rank, vec_id, score.

    A slot wants scores between two bounds; ``slots`` has them by anchor, slot and end.
    """

    def run(batches):
        best = [[_Best(most) for _ in every] for every in slots]

        def window(k: int) -> tuple[float, float]:
            ends = [(max(low, x.least), high) for (low, high), x in zip(slots[k], best[k], strict=True) if low <= high]
            return min((x for x, _ in ends), default=np.inf), max((x for _, x in ends), default=-np.inf)

        for every in batches:
            for at in range(0, every.num_rows, ROWS):
                batch = every.slice(at, ROWS)
                ids, labels = (batch.column(x).to_numpy() for x in ("vec_id", "label"))
                for k, near, scores in tree.scores(_matrix(batch.column("embedding"), tree.vectors.shape[1], scale), window):
                    fits = accept(tree, k, ids[near], labels[near])
                    for (low, high), found in zip(slots[k], best[k], strict=True):
                        wanted = fits & (scores >= max(low, found.least)) & (scores <= high)
                        found.add(scores[wanted], ids[near][wanted])
        kept = [(tree.ids[k], slot, x) for k, every in enumerate(best) for slot, x in enumerate(every) if len(x.ids)]
        if kept:
            sizes = [len(x.ids) for _, _, x in kept]
            columns = [np.repeat([x[0] for x in kept], sizes), np.repeat([x[1] for x in kept], sizes)]
            columns += [np.concatenate([x.ids for _, _, x in kept]), np.concatenate([x.scores for _, _, x in kept]).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor", "slot", "vec_id", "score"])

    found = rows.mapInArrow(run, "anchor long, slot long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """Per anchor and positive the highest-scoring rows of other labels within a window below the positive's score.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    ``rows`` has vec_id, label and embedding; ``anchors`` is the condition that picks the
    anchors. Components count as ``floor(scale * x)`` and a score is the inner product, exact
    up to 2**53. Ties go to the smaller vec_id. An anchor's positives are its best rows of
    the same label and another vec_id; a negative's score is ``low`` to ``high`` percent of
    the positive's, so positives of negative scores have none.

    Rows with a null or non-finite value take no part. Repeated rows are found as often as
    they occur, but an anchor's id is searched for once, with its smallest label and vector.
    Vectors of unequal length are compared by the components that both have.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = F.coalesce(anchors, F.lit(False)).alias("chosen")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", chosen).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    known = stored(rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    blocks = known.count() // ANCHORS + 1
    rows = rows.select("vec_id", "label", "embedding")
    found = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        batch = known.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not batch.num_rows:
            continue
        vectors = batch.column("embedding").combine_chunks()
        width = max(len(x) for x in vectors)
        tree = anchor_tree(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(vectors, width, scale))

        every = np.full((len(tree.ids), 1, 2), [-np.inf, np.inf])
        same = _search(rows, tree, scale, positives, every, lambda tree, k, ids, labels: (labels == tree.labels[k]) & (ids != tree.ids[k]))
        same = stored(same.select("anchor", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        place, slots = {int(x): k for k, x in enumerate(tree.ids)}, np.full((len(tree.ids), positives, 2), [np.inf, -np.inf])
        for row in same.collect():
            slots[place[row.anchor], row.place - 1] = -(-low * row.positive_score // 100), high * row.positive_score // 100
        other = _search(rows, tree, scale, negatives, slots, lambda tree, k, ids, labels: labels != tree.labels[k])
        pairs = other.withColumn("place", F.col("slot") + 1).join(F.broadcast(same), ["anchor", "place"])
        found = found.union(stored(pairs.select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ), "negatives"))
    return found
