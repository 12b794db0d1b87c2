"""Mixing sources to target shares, by apportioning equal blocks of words with the Sainte-Laguë method.

Everything here is DataFrame expressions. A source's documents are dealt over shards by
a hash, each shard's documents form one seeded order, and a shard's quota of blocks is
taken from the start of that order, again from the start once all are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.storage import listed_join, stored

#: Words of a block; a source's words miss its target by one block for rounding, and one for each shard that passes its limit.
BLOCK_WORDS = 32
#: A source of n times so many words is dealt over the square root of n shards. One task orders the
#: documents of a shard, and one apportions blocks to the shards of a source; both so stay small.
SHARD_WORDS = 50_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(cells: DataFrame, group: str, key: str, weight: str, seats: str) -> DataFrame:
    """Adds ``quota``: the seats of each group dealt to its cells by highest Sainte-Laguë quotients.

    ``seats`` is the same for all cells of a group. A cell's k-th seat has the quotient
    weight / (k - 1/2). Rounded shares are off by a few seats in all; only those few
    are settled by comparing quotients, ties by ``key``.
    """
    whole = Window.partitionBy(group)
    cells = cells.withColumn("_near", F.coalesce(F.floor(F.col(weight) * F.col(seats) / F.sum(weight).over(whole) + 0.5), F.lit(0)))
    cells = cells.withColumn("_missing", F.when(F.sum(weight).over(whole) > 0, F.col(seats) - F.sum("_near").over(whole)).otherwise(0).cast("int"))
    adding = F.col("_missing") > 0
    steps = F.when(F.col("_missing") == 0, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.abs("_missing")))
    tried = cells.where(F.col(weight) > 0).select(group, key, "_missing", weight, "_near", F.explode(steps).alias("_step"))
    number = F.when(adding, F.col("_near") + F.col("_step")).otherwise(F.col("_near") - F.col("_step") + 1)
    tried = tried.withColumn("_number", number).where("_number > 0")
    quotient = F.col(weight) / (F.col("_number") - 0.5)
    best = Window.partitionBy(group).orderBy(F.when(adding, -quotient).otherwise(quotient), key)
    moved = tried.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= F.abs("_missing"))
    moved = moved.groupBy(group, key).agg(F.sum(F.signum("_missing")).cast("long").alias("_moved"))
    settled = cells.join(moved, [group, key], "left")
    return settled.withColumn("quota", F.col("_near") + F.coalesce("_moved", F.lit(0))).drop("_near", "_missing", "_moved")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of source_key and source_size, one row per source.

    Sources in order of their key weigh ``weights``, repeating. Together they get
    ``share`` times all words; none gets more than ``most`` times its own, and what it
    can't take goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy("source_key")) - 1
    sizes = sizes.withColumn("_weight", F.get(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int")))
    sizes = sizes.withColumn("_limit", most * F.col("source_size")).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    rising = everything.orderBy("_full_at", "source_key")
    full = F.coalesce(F.sum("_limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - full) / F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    sizes = sizes.withColumn("_level", level)
    sizes = sizes.withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything))
    target = F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")))
    return sizes.withColumn("target", target).drop("_weight", "_limit", "_full_at", "_level")


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds source_size, target and taken (words that the mix takes) to documents with source, size and order_hash.

    ``order_hash`` is the seeded order of documents; rows equal in it and in size are
    interchangeable. Documents without a source are a source of their own, after all
    others. Sizes are words; documents of size 0 take nothing. No document is taken
    more than ``most`` times, rounded up. An empty table stays empty.
    """
    key = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))
    sized = sized.withColumn("source_key", key)
    sources = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = sources.withColumn("_seats", F.floor(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)).withColumn("_all", F.lit(0))
    sources = apportion(sources, "_all", "source_key", "target", "_seats").withColumnRenamed("quota", "_blocks")
    sources = sources.withColumn("_shards", F.greatest(F.lit(1), F.floor(F.sqrt(F.col("source_size") / SHARD_WORDS)))).drop("_all", "_seats")

    dealt = listed_join(sized, stored(sources, "sources"), ["source_key"], "inner").withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "order_hash"), "_shards"))
    cells = dealt.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"), F.first("_blocks").alias("_blocks"))
    cells = apportion(cells, "source_key", "shard", "shard_size", "_blocks")
    words = F.least(F.col("quota") * BLOCK_WORDS, F.floor(most * F.col("shard_size")))
    cells = cells.withColumn("_words", words).select("source_key", "shard", "shard_size", "_words")

    order = Window.partitionBy("source_key", "shard").orderBy("order_hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.join(cells, ["source_key", "shard"]).withColumn("_end", F.sum("size").over(order))
    rounds, rest = F.expr("coalesce(_words div nullif(shard_size, 0), 0)"), F.expr("coalesce(_words % nullif(shard_size, 0), 0)")
    partly = F.greatest(F.lit(0), F.least("_end", rest) - (F.col("_end") - F.col("size")))
    taken = (rounds * F.col("size") + partly).cast("long")
    return placed.withColumn("taken", taken).drop("source_key", "shard", "shard_size", "_shards", "_blocks", "_words", "_end")


def sized_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents with their size in words and their place in the seeded order."""
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("order_hash", F.xxhash64(F.lit(seed), "doc_id", "text"))


def mixed_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as many times as it is taken, to the nearest whole; columns stay the same.

    Columns of ``docs`` other than doc_id, text and source pass through, whatever their names.
    """
    packed = docs.select("doc_id", "text", "source", F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    mixed = mix_sources(sized_documents(packed, seed)).where("size > 0")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    copies = mixed.withColumn("times", times).where("times > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    return copies.select("document.*")
