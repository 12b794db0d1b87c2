"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every linked node; root is the smallest node that its links reach.

    ``links`` has two long columns ``a`` and ``b``; nulls and links of a node with
    itself are ignored, repeated links count once. Each pass points nodes at the
    smallest of their neighbours, so the number of passes grows with the logarithm
    of the longest chain and a node with many links is never gathered in one task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real")).where("real").select("a", "b").distinct(), "links")
    seen = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        outward = both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        nearest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(nearest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = stored(inward.distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b"), F.col("b")).distinct())
