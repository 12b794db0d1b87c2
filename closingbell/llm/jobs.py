"""Corpus jobs over the stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm import byte_pairs, language, mixing, ngram_join, phrase_index, quality_model, quality_rules, secrets, sharding, substrings, token_alignment, warc
from closingbell.llm.storage import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    groups = ngram_join.near_duplicate_groups(table(spark, folder, "documents"), size=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 13-word passages of benchmark items."""
    found = phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        phrase_index.ids_digest(F.col("items")).alias("items_sha256"), "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, folder, "documents")
    sized = stored(mixing.sized_documents(docs).select("doc_id", "source", "size", "order_hash"), "sizes")
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard out of 24, near-equal in bytes, and a slot in it for every document."""
    docs = stored(sharding.described(table(spark, folder, "documents")).drop("text"), "described")
    return sharding.shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside a held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    scored = quality_model.with_quality(docs, model)
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the table of quality rules, with the counts behind it."""
    found = quality_rules.apply_rules(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads stored once."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by fixed patterns and by a grammar learned from them."""
    docs = table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_grammar(docs))
    known = F.filter("spans", lambda x: x["kind"] != "learned")
    counts = [F.size(F.array_remove(F.transform("spans", lambda x: x["kind"]), kind)) for kind in secrets.KINDS]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{kind}") for kind, others in zip(secrets.KINDS, counts, strict=True)]
    return found.select("doc_id", *counts[:3], F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"), counts[3])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those outside a held-out quarter."""
    docs = table(spark, folder, "documents")
    labelled = language.with_language(docs.select("doc_id", "text"), language.fit_languages(docs))
    return labelled.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that an earlier one holds."""
    return substrings.without_repeats(table(spark, folder, "documents")).drop("kept")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded with a byte-level vocabulary and decoded again."""
    spec = byte_pairs.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = byte_pairs.with_decoded(byte_pairs.with_tokens(table(spark, folder, "documents"), spec), spec)
    n_tokens = F.floor(F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def tokenizer_agreement(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.token_alignment(table(spark, folder, "documents"), byte_pairs.read_vocabulary(os.path.join(tokenizers, "byte_bpe_50k.json")), model.read())
