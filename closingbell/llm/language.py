"""Language identification word by word, so that texts that switch language are seen as mixed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.crf import CHAIN_WORDS, Field, emissions, fit, marginals
from closingbell.llm.words import ALPHANUMERIC, SpanHasher, Texts, WordRule, Words, chunked, find_words

#: Documents of each language that the labels of words are learned from at most, by hash over all.
TRAINING_DOCUMENTS = 300
#: Runs of words of each of these documents that are learned from at most, evenly spread over the text.
TRAINING_PIECES = 12
#: What is predicted for texts without a letter.
UNDETERMINED = "und"

_SLOTS = 1 << 16
_PIECE = 8  # words of one language in a row at most, in the chains that are learned from
_RUNS = 24  # three-byte runs of a word at most; a whole number of characters in scripts of three bytes each
_LETTERS = WordRule(ALPHANUMERIC.member & ~np.isin(np.arange(256), list(b"0123456789")), ALPHANUMERIC.value)


def split_words(texts: Texts) -> Words:
    """All words; a long one, such as a sentence without spaces, is several that share each three-byte run out once."""
    words = find_words(texts, _LETTERS)
    parts = np.maximum(1, -((2 + words.starts - words.ends) // _RUNS))
    offsets = np.concatenate(([0], np.cumsum(parts)))
    starts = np.repeat(words.starts, parts) + _RUNS * (np.arange(offsets[-1]) - np.repeat(offsets[:-1], parts))
    return Words(starts, np.minimum(starts + _RUNS + 2, np.repeat(words.ends, parts)), offsets[words.of_text])


def word_features(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slots of each word's features: the word itself, its affixes, and all its three-byte runs; -1 fills the rest."""
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + k, ends)) for k in (1, 2, 3)] + [(np.maximum(ends - k, starts), ends) for k in (1, 2, 3)]
    out = np.full((len(starts), len(spans) + _RUNS), -1, np.int32)
    for kind, span in enumerate(spans):
        out[:, kind] = _slots(hasher, *span, kind)
    for k in range(_RUNS):
        here = np.flatnonzero(starts + k + 3 <= ends)
        out[here, len(spans) + k] = _slots(hasher, starts[here] + k, starts[here] + k + 3, len(spans))
    return out


def _slots(hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray, kind: int) -> np.ndarray:
    return (hasher(starts, ends) + np.uint64(kind * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(48)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    field: Field

    def shares(self, texts: Texts) -> np.ndarray:
        """Per text the mean chance of each language over its words; zeros without words."""
        words = split_words(texts)
        counts = words.counts
        out = np.zeros((len(texts), len(self.languages)))
        if not len(words.starts) or not self.languages:
            return out
        hasher = SpanHasher(texts.data, _LETTERS)
        _, first, which = np.unique(hasher(words.starts, words.ends), return_index=True, return_inverse=True)
        scores = emissions(self.field.weights, word_features(hasher, words.starts[first], words.ends[first]))
        chains = -(-counts // CHAIN_WORDS)
        text = np.repeat(np.arange(len(texts)), chains)
        start = words.of_text[text] + CHAIN_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains))
        for k in range(0, len(text), 4096):
            at = start[k : k + 4096, None] + np.arange(CHAIN_WORDS)
            used = at < words.of_text[text[k : k + 4096] + 1, None]
            chance, _ = marginals(np.where(used[:, :, None], scores[which[np.where(used, at, 0)]], 0), used, self.field.transitions)
            np.add.at(out, text[k : k + 4096], (chance * used[:, :, None]).sum(axis=1))
        return out / np.maximum(counts, 1)[:, None]


def spliced(pieces: dict[int, np.ndarray], chains: int, stay: float = 0.8, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Chains whose pieces come from texts of one or several languages: features and labels.

    Short pieces leave room at the end of a chain.
    """
    random = np.random.default_rng(seed)
    labels = sorted(pieces)
    turns = CHAIN_WORDS // _PIECE
    language = np.empty((chains, turns), np.int64)
    for k in range(turns):
        new = random.choice(labels, chains)
        language[:, k] = new if not k else np.where(random.random(chains) < stay, language[:, k - 1], new)
    width = next(iter(pieces.values())).shape[2]
    features = np.empty((chains, turns, _PIECE, width), np.int32)
    for label, own in pieces.items():
        here = language == label
        features[here] = own[random.integers(0, len(own), here.sum())]
    features, language = features.reshape(chains, CHAIN_WORDS, width), np.repeat(language, _PIECE, axis=1)
    order = np.argsort(features[:, :, 0] < 0, axis=1, kind="stable")
    return np.take_along_axis(features, order[:, :, None], axis=1), np.take_along_axis(language, order, axis=1)


def held_out(doc_id: Column) -> Column:
    """Whether a document's language is kept from training; rows without an id are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def fit_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS, chains: int = 5000, pieces_each: int = TRAINING_PIECES) -> LanguageModel:
    """Learns from the texts and languages of at most ``most`` documents per language outside the held-out part.

    Of each document at most ``pieces_each`` runs of words count, so that a long text has no more weight than others.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    chosen = known.groupBy("lang", F.pmod("order", F.lit(most)).alias("slot")).agg(F.min_by("doc_id", "order").alias("doc_id")).select("doc_id", "lang")
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")

    def cut(batches):
        for batch, texts in chunked(batches):
            words, hasher = split_words(texts), SpanHasher(texts.data, _LETTERS)
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                first, end = words.of_text[k : k + 2]
                starts = np.unique(np.linspace(first, max(first, end - _PIECE), pieces_each).astype(int)) if first < end else []
                at = np.add.outer(starts, np.arange(_PIECE)).astype(int)
                found = word_features(hasher, words.starts[np.minimum(at, end - 1)].ravel(), words.ends[np.minimum(at, end - 1)].ravel())
                found[at.ravel() >= end] = -1
                rows = [piece.tobytes() for piece in found.reshape(len(starts), _PIECE, found.shape[1])]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.binary())], ["lang", "piece"])

    rows = texts.mapInArrow(cut, "lang string, piece binary").toPandas().sort_values(["lang", "piece"])
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], Field(np.zeros((_SLOTS, 0)), np.zeros((0, 0))))
    pieces = {k: np.stack([np.frombuffer(x, np.int32).reshape(_PIECE, -1) for x in rows["piece"][rows["lang"] == lang]]) for k, lang in enumerate(languages)}
    features, labels = spliced(pieces, chains)
    return LanguageModel(languages, fit(features, labels, len(languages), _SLOTS))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred and score, the mean chance of that language over the words of the text.

    Null texts and texts without a letter are UNDETERMINED with score 0. Ties go to the
    language that sorts first. Repeated rows each get theirs. Columns of ``docs`` that have
    these two names are replaced.
    """

    def label(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch, chunk in chunked([pa.RecordBatch.from_arrays([texts], ["text"])]):
            shares = model.shares(chunk)
            best = shares.argmax(axis=1) if model.languages else None
            for k, text in enumerate(batch.column("text")):
                known = shares[k].any() and any(map(str.isalpha, text.as_py()))
                names.append(model.languages[best[k]] if known else UNDETERMINED)
                scores.append(min(1.0, float(shares[k, best[k]])) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_language", F.arrow_udf(label, "lang_pred string, score double")("text")).select("*", "_language.*").drop("_language")
