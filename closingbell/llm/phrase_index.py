"""Benchmark decontamination: a positional index of the corpus, searched for passages of test items.

The index is a table of segments. A segment covers some documents and holds, for each
term, the sorted positions at which it stands, so that segments are built and searched
independently and nothing is gathered across them. A passage is found by taking the
positions of its rarest term in the segment and intersecting them, shifted by the
term's offset, with the positions of the next rarest, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.storage import stored
from closingbell.llm.words import ALPHANUMERIC, SpanHasher, chunked, find_words

#: Test items are searched in blocks of about so many words, so that a task never holds more of them.
BLOCK_WORDS = 1_000_000

_SEGMENT = "doc_ids binary, text_hashes binary, missing_ids binary, word_offsets binary, terms binary, starts binary, positions binary, hits binary, found binary, near binary"


def _row(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in columns.values()], list(columns))


def build_index(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Segments with the positions of all words, or only of the terms in a sorted ``vocabulary`` of word hashes."""

    def index(batches):
        for batch, texts in chunked(batches):
            words = find_words(texts, ALPHANUMERIC)
            hashes = SpanHasher(texts.data, ALPHANUMERIC)(words.starts, words.ends)
            places = np.arange(len(hashes), dtype=np.uint32)
            if vocabulary is not None:
                known = vocabulary[np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                hashes, places = hashes[known], places[known]
            order = np.argsort(hashes, kind="stable")
            terms, starts = np.unique(hashes[order], return_index=True)
            ids = batch.column("doc_id").cast(pa.int64())
            nothing = np.empty(0, np.int64)
            yield _row(
                doc_ids=ids.fill_null(0).to_numpy(), text_hashes=batch.column("text_hash").to_numpy(), missing_ids=ids.is_null().to_numpy(zero_copy_only=False),
                word_offsets=words.of_text.astype(np.int64), terms=terms, starts=np.append(starts, len(order)).astype(np.int64), positions=places[order],
                hits=np.zeros((words.of_text[-1] + 7) // 8, np.uint8), found=nothing, near=nothing,
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(index, _SEGMENT)


@dataclass(frozen=True)
class Passages:
    """Windows of words: terms is a matrix with one row per window, of which the first ``lengths`` hold words."""

    items: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(items: list[int], words: list[np.ndarray], length: int) -> Passages:
        ids, rows, sizes = [np.empty(0, np.int64)], [np.empty((0, length), np.uint64)], [np.empty(0, np.int64)]
        for item, terms in zip(items, words, strict=True):
            if len(terms):
                size = min(length, len(terms))
                windows = np.unique(np.lib.stride_tricks.sliding_window_view(terms, size), axis=0)
                rows.append(np.pad(windows, ((0, 0), (0, length - size))))
                ids.append(np.full(len(windows), item))
                sizes.append(np.full(len(windows), size))
        return Passages(np.concatenate(ids), np.concatenate(rows), np.concatenate(sizes))


def _intersect(passages: Passages, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, offsets: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows (rows of ``passages``) that occur, their first positions, and whether every word stands in its place.

    With slack, words may stand that many places away from theirs.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    if not len(terms) or not len(passages.lengths):
        return none
    total = int(offsets[-1])
    at = np.minimum(np.searchsorted(terms, passages.terms), len(terms) - 1)
    used = np.arange(passages.terms.shape[1]) < passages.lengths[:, None]
    complete = np.flatnonzero(((terms[at] == passages.terms) | ~used).all(axis=1))
    at, used = at[complete], used[complete]
    frequency = np.where(used, np.diff(starts)[at], np.iinfo(np.int64).max)
    rarest = np.argsort(frequency, axis=1, kind="stable")
    if not len(complete):
        return none
    # Positions of all terms as one sorted list, so that one search tests any (term, position).
    postings = np.repeat(np.arange(len(terms), dtype=np.int64) * total, np.diff(starts)) + positions
    rows = np.arange(len(complete))
    first = rarest[:, 0]
    sizes = frequency[rows, first]
    window = np.repeat(rows, sizes)
    from_list = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = positions[np.repeat(starts[at[rows, first]], sizes) + from_list].astype(np.int64) - first[window]
    lengths = passages.lengths[complete]
    inside = (place >= 0) & (place + lengths[window] <= total)
    window, place = window[inside], place[inside]
    one_text = offsets[np.searchsorted(offsets, place, "right")] >= place + lengths[window]
    window, place = window[one_text], place[one_text]
    exact = np.ones(len(window), bool)
    for k in range(1, passages.terms.shape[1]):
        offset = rarest[window, k]
        wanted = at[window, offset] * total + place + offset
        beyond = k >= lengths[window]
        inexact = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        here = (postings[inexact] == wanted) | beyond
        close = here
        if slack:
            floor = at[window, offset] * total
            low = np.searchsorted(postings, np.maximum(wanted - slack, floor))
            close = here | (np.searchsorted(postings, np.minimum(wanted + slack, floor + total - 1), "right") > low)
        exact, window, place = (exact & here)[close], window[close], place[close]
    return complete[window], place, exact


def search(index: DataFrame, items: DataFrame, length: int, slack: int) -> DataFrame:
    """The segments, with all words marked that stand in a window of an item; ``items`` has item_id and words (hashes)."""
    rows = items.select("item_id", "words").toPandas()
    passages = Passages.of(rows["item_id"].tolist(), [np.frombuffer(x, np.uint64) for x in rows["words"]], length)

    def match(batches):
        for batch in batches:
            for segment in batch.to_pylist():
                read = {"terms": np.uint64, "positions": np.uint32, "hits": np.uint8, "missing_ids": bool}
                column = {k: np.frombuffer(v, read.get(k, np.int64)) for k, v in segment.items()}
                offsets = column["word_offsets"]
                window, place, exact = _intersect(passages, column["terms"], column["starts"], column["positions"], offsets, slack)
                text = np.searchsorted(offsets, place, "right") - 1
                marks = np.zeros(int(offsets[-1]) + 1, np.int64)
                np.add.at(marks, place[exact], 1)
                np.add.at(marks, (place + passages.lengths[window])[exact], -1)
                hits = np.packbits(np.cumsum(marks)[:-1] > 0) | column["hits"]
                pairs = np.stack((text, passages.items[window]), axis=1)
                column["found"] = np.unique(np.concatenate((column["found"].reshape(-1, 2), pairs[exact])), axis=0)
                column["near"] = np.unique(np.concatenate((column["near"].reshape(-1, 2), pairs[~exact])), axis=0)
                yield _row(**column | {"hits": hits})

    return index.mapInArrow(match, _SEGMENT)


def item_words(benchmark: DataFrame) -> DataFrame:
    """Word hashes of every item that has words."""

    def read(batches):
        for batch, texts in chunked(batches):
            words = find_words(texts, ALPHANUMERIC)
            hashes = SpanHasher(texts.data, ALPHANUMERIC)(words.starts, words.ends)
            cut = [hashes[a:b].tobytes() for a, b in zip(words.of_text[:-1], words.of_text[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id").cast(pa.int64()), pa.array(cut, pa.binary()), pa.array(words.counts.astype(np.int64))], ["item_id", "words", "n_words"])

    return benchmark.select("item_id", "text").mapInArrow(read, "item_id long, words binary, n_words long").where("n_words > 0")


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, slack: int = 2, percent: int = 5) -> DataFrame:
    """Per document how many of its words stand in passages of benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as a-z. A
    passage is ``length`` consecutive words of an item, or all words of a shorter one.
    Returns doc_id, text_hash, n_words, n_hit (words inside an exact occurrence), items
    (sorted ids of items that occur), near_items (ids of items of which a passage occurs
    only with words up to ``slack`` places off) and contaminated (any hit, and hits are at
    least ``percent`` of the words).

    Every row of ``docs`` gives one row, repeated rows too. Null and empty texts have no
    words. Items without text find nothing; item_ids that are null are counted as one item -1.
    """
    items = stored(item_words(benchmark).withColumn("item_id", F.coalesce("item_id", F.lit(-1))), "items")
    total = items.agg(F.sum("n_words")).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1
    vocabulary = None
    if blocks == 1:
        words = [np.frombuffer(x.words, np.uint64) for x in items.select("words").toLocalIterator()]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *words]))
    segments = stored(build_index(docs, vocabulary), "phrase-index")
    for block in range(blocks):
        segments = search(segments, items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block), length, slack)

    def report(batches):
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.frombuffer(row["word_offsets"], np.int64)
                marked = np.unpackbits(np.frombuffer(row["hits"], np.uint8))[: offsets[-1]]
                hits = np.diff(np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))[offsets])
                count = len(offsets) - 1
                lists = []
                for name in ("found", "near"):
                    pairs = np.frombuffer(row[name], np.int64).reshape(-1, 2)
                    lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(count + 1)).astype(np.int32)), pa.array(np.ascontiguousarray(pairs[:, 1]))))
                ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["missing_ids"], bool))
                columns = [ids, pa.array(np.frombuffer(row["text_hashes"], np.int64)), pa.array(np.diff(offsets)), pa.array(hits), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "n_hit", "items", "near_items"])

    found = segments.mapInArrow(report, "doc_id long, text_hash long, n_words long, n_hit long, items array<long>, near_items array<long>")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """The documents that are not contaminated, with all their columns; see :func:`contamination`."""
    flagged = stored(contamination(docs, benchmark, **options).where("contaminated").select(F.col("text_hash").alias("flagged_hash")).distinct(), "contaminated")
    return docs.join(flagged, F.xxhash64(docs["text"]) == flagged["flagged_hash"], "left_anti")


def ids_digest(ids: F.Column) -> F.Column:
    """SHA-256 of the ids sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.transform(ids, lambda x: x.cast("string"))), ","), 256)
