"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.boosting import BoostedTrees, fit
from closingbell.llm.words import SPACED, SpanHasher, Texts, WordRule, chunked, find_words, runs_of

#: Labelled rows that the trees are fitted on at most, taken by hash over all labels.
TRAINING_ROWS = 20_000

_LINES = WordRule(np.arange(256) != ord("\n"), SPACED.value)
#: Kinds of bytes whose share of the text is a statistic.
_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t\v\f\r",
    "line": b"\n", "stop": b".,;:?", "loud": b"!", "bar": b"|", "symbol": b"#$%&*<>=+@^~_\\/{}[]", "foreign": bytes(range(128, 256)),
}
STATISTICS = (*_KINDS, "words", "word_length", "line_words", "new_words", "new_runs", "new_lines", "capital_words", "symbol_ends")


def statistics(texts: Texts) -> np.ndarray:
    """A row of STATISTICS for each text; an empty text has zeros."""
    size = np.diff(texts.offsets)
    full = np.flatnonzero(size)
    out = np.zeros((len(texts), len(STATISTICS)))
    if not len(full):
        return out
    starts = texts.offsets[full]

    def share(member: np.ndarray) -> np.ndarray:
        return np.add.reduceat(member[texts.data], starts, dtype=np.int64) / size[full]

    for k, kind in enumerate(_KINDS.values()):
        member = np.zeros(256, np.uint8)
        member[list(kind)] = 1
        out[full, k] = share(member)
    words, lines = find_words(texts, SPACED), find_words(texts, _LINES)
    hasher = SpanHasher(texts.data, SPACED)
    hashes, line_hashes = hasher(words.starts, words.ends), hasher(lines.starts, lines.ends)
    runs, run_offsets = runs_of(words, hashes, 3)
    count = np.maximum(words.counts, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[words.of_text]) / count

    symbols = np.zeros(256, bool)
    symbols[list(b"#$%&*|<>!=+@^~_\\/{}[]")] = True
    capital = np.zeros(256, bool)
    capital[ord("A") : ord("Z") + 1] = True
    k = len(_KINDS)
    out[:, k] = np.log1p(words.counts)
    out[:, k + 1] = per_text(words.ends - words.starts)
    out[:, k + 2] = np.log1p(words.counts / np.maximum(lines.counts, 1))
    for column, values, offsets in ((k + 3, hashes, words.of_text), (k + 4, runs, run_offsets), (k + 5, line_hashes, lines.of_text)):
        for text in full:
            own = values[offsets[text] : offsets[text + 1]]
            out[text, column] = len(np.unique(own)) / max(1, len(own))
    out[:, k + 6] = per_text(capital[texts.data[words.starts]] & capital[texts.data[np.maximum(words.ends - 1, 0)]]) if len(words.starts) else 0
    out[:, k + 7] = per_text(symbols[texts.data[words.ends - 1]]) if len(words.starts) else 0
    return out


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept from training; rows without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted on at most ``most`` labelled documents outside the held-out fold.

    Labels without id or value are left out; of repeated labels the mean counts, rounded.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.round(F.avg("quality")).cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def measure(batches):
        for batch, texts in chunked(batches):
            columns = [pa.array(np.ascontiguousarray(x)) for x in statistics(texts).T]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *columns], ["quality", *STATISTICS])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(measure, "quality int, " + ", ".join(f"{x} double" for x in STATISTICS)).toPandas().sort_values(["quality", *STATISTICS])
    return fit(rows[list(STATISTICS)].to_numpy(), rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: BoostedTrees, name: str = "score") -> DataFrame:
    """The documents and, as last column, their score from 0 to 1; null and empty texts get one too."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(model.score(statistics(x)) for _, x in chunked([batch]))]))

    return docs.withColumn(name, rate("text"))
