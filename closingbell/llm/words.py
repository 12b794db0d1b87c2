"""Words and word hashes of many texts at once, from the UTF-8 bytes that Arrow hands to a task."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what each byte adds to a word's hash."""

    member: np.ndarray
    value: np.ndarray


def _rule(separators: bytes) -> WordRule:
    member = np.ones(256, bool)
    member[list(separators)] = False
    value = _LETTER_VALUES.copy()
    value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    return WordRule(member, value)


#: Runs of anything but white space; A-Z hash like a-z.
SPACED = _rule(b" \t\n\v\f\r")
#: Runs of ASCII letters, digits and all characters beyond ASCII; A-Z hash like a-z.
ALPHANUMERIC = _rule(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of some texts, one after another; text i is at offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(every[ends[0] : ends[-1]], ends - ends[0])


def return_memory() -> None:
    """Hands freed memory back to the system; Python workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def chunked(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with at most that many bytes of text, or one row."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + most, "right")) - 1)
            offsets = texts.offsets[at : end + 1]
            yield batch.slice(at, end - at), Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            at = end
    batch = texts = offsets = None
    return_memory()


@dataclass(frozen=True)
class Words:
    """Words of some texts in order; those of text i are at of_text[i]:of_text[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)


def find_words(texts: Texts, rule: WordRule) -> Words:
    """Byte positions of all words; a word never crosses from one text into the next."""
    inside = rule.member[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside))[:-1] & ~edge[:-1]
    after = np.concatenate((inside, [False]))[1:] & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))


@functools.cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    steps = np.full((2, length), [[_BASE], [_BASE_INVERSE]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class SpanHasher:
    """64-bit hashes of any byte spans of some texts; equal bytes (by the rule's values) hash alike."""

    def __init__(self, data: np.ndarray, rule: WordRule):
        powers, self.inverse = _powers(CHUNK_BYTES + 1) if len(data) <= CHUNK_BYTES else _powers.__wrapped__(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(rule.value[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def runs_of(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of that many words in a text, and where each text's runs begin in them.

    A text of fewer words, but not none, has one run of all its words.
    """
    counts = words.counts
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(runs)))
    starts = np.arange(offsets[-1]) + np.repeat(words.of_text[:-1] - offsets[:-1], runs)
    left = np.repeat(words.of_text[1:], runs) - starts
    total = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((hashes, np.zeros(length, np.uint64)))
    for k in range(length):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + np.where(left > k, padded[starts + k], np.uint64(k + 1))
    return mix(total), offsets
