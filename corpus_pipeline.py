"""Prepares the documents table for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents its predecessor kept and the folder of the
stored tables. Its result is written and read again before the next stage begins, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.llm import mixing, ngram_join, phrase_index, quality_model, sharding
from closingbell.llm.jobs import table
from closingbell.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject (score of at least 0.3)."""
    model = quality_model.fit_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_model.with_quality(docs, model, "_quality").where("_quality >= 0.3").drop("_quality")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return ngram_join.one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats passages of benchmark items."""
    return phrase_index.without_benchmark(docs, table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources at their target weights; a document appears as often as it is taken."""
    return mixing.mixed_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard, near-equal in bytes, and slot."""
    return sharding.sharded_texts(docs)


STAGES = [
    ("quality_classifier", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("source_mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; returns the last one's rows."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
