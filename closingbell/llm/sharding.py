"""Shards of near-equal bytes that keep documents with like metadata together, by a k-d tree.

Each node of the tree is cut along the dimension in which its documents differ most, at
the weighted median (or the quantile that fits its number of leaves). Medians come from
histograms that narrow down on the cut, so the driver sees only a fixed number of sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.storage import listed_join, stored

#: Bins of one histogram, and the part of a leaf by which a cut may miss its median.
BINS, TOLERANCE = 1024, 0.001
_SCALE = 30
#: Rows that are numbered in one task.
NUMBERED_ROWS = 200_000


@dataclass(frozen=True)
class Cut:
    """Documents whose key in a dimension is below ``at`` go left."""

    dimension: int
    at: int
    left: Cut | int
    right: Cut | int


def with_text_rank(df: DataFrame, column: str, name: str) -> DataFrame:
    """Adds the place of a string among all different ones of its column, from 0; null has -1.

    The strings are sorted over many tasks, and each task's places start after those before it.
    """
    texts = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    # The id holds the number of the sorted part above 33 bits, and the place in it below.
    texts = stored(texts.withColumn("_id", F.monotonically_increasing_id()), "ranks")
    part = F.shiftright("_id", 33).alias("_part")
    sizes = texts.groupBy(part).agg(F.count("*").alias("_texts"))
    before = F.sum("_texts").over(Window.orderBy("_part")) - F.col("_texts")
    texts = texts.select(column, part, "_id").join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = listed_join(df, stored(texts.select(column, place.alias(name)), "ranks"), [column], "left")
    return ranked.select(*df.columns, F.coalesce(name, F.lit(-1)).alias(name))


def _keys(dimensions: int) -> list[Column]:
    # The row's hash below the scaled value separates rows that are equal in a dimension.
    return [F.shiftleft(F.col(f"_d{k}"), 32) + F.col("_tie") for k in range(dimensions)]


def scaled(df: DataFrame, dimensions: list[Column], tie: Column) -> DataFrame:
    """Adds each dimension as an integer over its whole range, and the tie-breaking hash."""
    df = df.select("*", *(x.cast("double").alias(f"_v{k}") for k, x in enumerate(dimensions)))
    ends = df.agg(*(f(f"_v{k}").alias(f"{f.__name__}{k}") for k in range(len(dimensions)) for f in (F.min, F.max))).first()
    for k in range(len(dimensions)):
        low, high = ends[f"min{k}"], ends[f"max{k}"]
        value = F.lit(0) if low is None or high <= low else F.coalesce(F.floor((F.col(f"_v{k}") - low) / (high - low) * ((1 << _SCALE) - 1)), F.lit(0))
        df = df.withColumn(f"_d{k}", value.cast("long")).drop(f"_v{k}")
    return df.withColumn("_tie", F.pmod(tie, F.lit(1 << 32)))


def place(tree: Cut | int, dimensions: int) -> Column:
    """The leaf of a row, as one expression."""
    if isinstance(tree, int):
        return F.lit(tree)
    return F.when(_keys(dimensions)[tree.dimension] < tree.at, place(tree.left, dimensions)).otherwise(place(tree.right, dimensions))


def grow_tree(points: DataFrame, dimensions: int, leaves: int, weight: str = "size") -> Cut | int:
    """Cuts that part stored, scaled points into leaves 0 to ``leaves`` - 1 of near-equal weight."""
    total = points.agg(F.sum(weight)).first()[0] or 0
    if not total:
        return 0
    miss = TOLERANCE * total / leaves
    level = {0: leaves}  # nodes by their first leaf
    cuts: dict[tuple[int, int], tuple[int, int, int]] = {}

    def tree(first: int, count: int) -> Cut | int:
        if (first, count) not in cuts:
            return first
        dimension, at, left = cuts[first, count]
        return Cut(dimension, at, tree(first, left), tree(first + left, count - left))

    while any(count > 1 for count in level.values()):
        rows = points.withColumn("_node", place(tree(0, leaves), dimensions))
        ranges = [x(f"_d{k}").alias(f"{x.__name__}{k}") for k in range(dimensions) for x in (F.min, F.max)]
        nodes = {r["_node"]: r for r in rows.groupBy("_node").agg(F.sum(weight).alias("weight"), *ranges).collect()}
        search = {}
        for first, count in level.items():
            if count > 1 and first in nodes:
                r = nodes[first]
                widest = max(range(dimensions), key=lambda k: r[f"max{k}"] - r[f"min{k}"])
                search[first] = [widest, r[f"min{widest}"] << 32, (r[f"max{widest}"] + 1) << 32, 0, r["weight"] * (count // 2) / count]
        done = {}
        while search:
            bins = None
            for first, (dimension, low, high, _, _) in search.items():
                key, width = _keys(dimensions)[dimension], max(1, -(-(high - low) // BINS))
                offset = key - F.lit(low)
                number = F.when((key >= low) & (key < high), (offset - offset % F.lit(width)) / width).otherwise(-1).cast("int")
                case = F.col("_node") == first
                bins = F.when(case, number) if bins is None else bins.when(case, number)
            found = rows.withColumn("_bin", bins).where("_bin >= 0").groupBy("_node", "_bin").agg(F.sum(weight).alias("weight")).collect()
            for first, (dimension, low, high, below, wanted) in list(search.items()):
                width = max(1, -(-(high - low) // BINS))
                for r in sorted((r for r in found if r["_node"] == first), key=lambda r: r["_bin"]):
                    if below + r["weight"] >= wanted:
                        break
                    below += r["weight"]
                start = low + r["_bin"] * width
                if r["weight"] <= miss or width == 1:
                    nearer = wanted - below > below + r["weight"] - wanted
                    done[first] = dimension, start + width * nearer
                    del search[first]
                else:
                    search[first] = [dimension, start, start + width, below, wanted]
        following = {}
        for first, count in level.items():
            if count > 1 and first in done:
                cuts[first, count] = *done[first], count // 2
                following |= {first: count // 2, first + count // 2: count - count // 2}
        level = following
    return tree(0, leaves)


def numbered(df: DataFrame, group: str, order: list[str], rows: int) -> DataFrame:
    """Adds ``slot``: 0, 1, 2 and so on within each group, without one task seeing a whole group.

    ``order`` columns must tell apart all rows that are not interchangeable; the first is a hash.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(order[0]), F.lit(rows // NUMBERED_ROWS + 1)))
    counts = df.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")
    place_in_part = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    joined = df.withColumn("_place", place_in_part).join(counts.select(group, "_part", before.alias("_before")), [group, "_part"])
    return joined.withColumn("slot", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")


def described(docs: DataFrame) -> DataFrame:
    """Adds size (UTF-8 bytes of the text and 8 for its length), text_crc32 and a hash of the row's id and text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"size": (F.octet_length(text) + 8).cast("long"), "text_crc32": F.crc32(text.cast("binary")), "row_hash": F.xxhash64("doc_id", "text")})


def metadata_dimensions() -> list[Column]:
    """What documents of a shard have in common: source, language, length and age (doc_id)."""
    return [F.col("_source_rank"), F.col("_lang_rank"), F.log2("size"), F.col("doc_id")]


def _tree_of(points: DataFrame, shards: int) -> tuple[DataFrame, Column]:
    """The described documents with their scaled metadata, and the expression of their shard."""
    dimensions = metadata_dimensions()
    points = with_text_rank(with_text_rank(points, "source", "_source_rank"), "lang", "_lang_rank")
    points = scaled(points, dimensions, F.col("row_hash"))
    narrow = stored(points.select("size", "_tie", *(f"_d{k}" for k in range(len(dimensions)))), "points")
    return points, place(grow_tree(narrow, len(dimensions), shards), len(dimensions))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Adds shard and slot (gapless from 0 within a shard) to documents; shards are near-equal in bytes.

    ``docs`` has doc_id, source, lang and what :func:`described` adds; other columns pass
    through. Null metadata sort before all else; equal documents can part, and a document is
    never cut, so one that outweighs a shard leaves the others smaller. An empty table stays
    empty.
    """
    points, shard = _tree_of(docs, shards)
    placed = points.withColumn("shard", shard.cast("int"))
    helpers = [x for x in points.columns if x not in docs.columns]
    return numbered(placed.drop(*helpers), "shard", ["row_hash", "doc_id", "size"], docs.count())


def sharded_texts(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All columns of the documents, whatever their names, with shard and slot added; columns of these two names are replaced."""
    packed = docs.select("doc_id", "text", "source", "lang", F.struct(*(docs[c] for c in docs.columns if c not in ("shard", "slot"))).alias("document"))
    return shard_documents(described(packed), shards).select("document.*", "shard", "slot")
