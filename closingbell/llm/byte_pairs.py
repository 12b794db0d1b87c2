"""Byte-pair encoding as a stream: tokens leave as soon as no later byte can change them.

A merge list looks ahead only so far. When more text arrives, the tokens before it can
change only through a chain of merges, each of a higher rank than the last and each next
to the one before; the longest such chain that the list allows, in bytes, is the
lookahead. All tokens that end further back are final, so a word of any length is
encoded with a buffer of fixed size.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from closingbell.llm.words import chunked

#: Characters of a text that are split into words at once.
WINDOW = 1 << 16
#: Bytes of a word that are merged at once, beyond the lookahead.
BLOCK = 1024
#: Words of up to so many bytes arrive at once and are merged without a queue.
SHORT = 64
#: The tokens of words seen before are kept until the words have so many characters together.
MEMORY_CHARACTERS = 5_000_000

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself where it is printable, else one from 256 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id; other strings stand for themselves."""
    letters = byte_letters()
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode()
    return found


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes before the end of a text later text can still change its tokens.

    When a merge of ``left`` and ``right`` happens or fails because of later text, the
    next token at that place is then ``left``, their union, or one that begins with
    either. Only a later merge that ends in such a token carries the change further.
    """
    parts = {left + right: left for left, right in merges}
    if len(parts) < len(merges) or any(len(x) > 1 and x not in parts for pair in merges for x in pair):
        raise ValueError("every token of the merge list must come from one earlier merge")
    born, reach = {}, {}
    for rank, (left, right) in enumerate(merges):
        if any(len(x) > 1 and x not in born for x in (left, right)):
            raise ValueError("every token of the merge list must come from one earlier merge")
        born[left + right] = rank
        beginning, furthest = right, reach.get(right, 0)
        while beginning in parts:
            beginning = parts[beginning]
            furthest = max(furthest, reach.get(beginning, 0))
        for token in (left, left + right):
            reach[token] = max(reach.get(token, 0), len(left) + furthest)
    return max(reach.values(), default=0)


class BytePairCoder:
    """Encodes texts into packed token ids and decodes them, holding one window of a text at a time."""

    def __init__(self, spec: str):
        """``spec`` is the JSON text of a byte-level BPE tokenizer without normalizer."""
        parsed = json.loads(spec)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        plain = parsed["normalizer"] is None and splitter["type"] == "ByteLevel" and not splitter["add_prefix_space"]
        if not plain or any(x[flag] for x in parsed["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only byte-level vocabularies without normalizer and with plain special tokens are supported")
        ids = dict(model["vocab"])
        letters = byte_letters()
        self.single = [0] * 256
        for letter, byte in letters.items():
            self.single[byte] = ids[letter]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.bytes_of = token_bytes(ids | self.special)
        self.parts = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.memory: dict[str, bytes] = {}
        self.remembered = 0
        self._learn_letters(Tokenizer.from_str(spec))

    def _learn_letters(self, library: Tokenizer) -> None:
        """Words end where the tokenizers library ends them, also at letters newer than its character tables."""
        known = regex.compile(r"[\p{L}\p{N}]")
        newer = [c for c in known.findall("".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))) if not c.isalnum()]
        ends = {end for _, (_, end) in library.pre_tokenizer.pre_tokenize_str("".join(f"a{c}1{c}\n" for c in newer))}
        unknown = [ord(c) for k, c in enumerate(newer) if 5 * k + 1 in ends and 5 * k + 3 in ends]
        firsts = [c for c, before in zip(unknown, [-1, *unknown]) if c != before + 1]
        lasts = [c for c, after in zip(unknown, [*unknown[1:], -1]) if c + 1 != after]
        others = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, lasts, strict=True)) or "\ud800"
        self.unknown = re.compile(f"[{others}]")
        self.words = regex.compile(_WORDS.format(letter=r"\p{L}", number=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
        exact = {"letter": rf"(?:(?![{others}])\p{{L}})", "number": rf"(?:(?![{others}])\p{{N}})", "other": rf"[^\s\p{{L}}\p{{N}}{others}]"}
        exact["other"] = rf"(?:{exact['other']}|[{others}])"
        self.careful_words = regex.compile(_WORDS.format(**exact))

    def merged(self, data: bytes) -> list[int]:
        """The tokens of some bytes: of all pairs that can merge that of the lowest rank goes first, then the leftmost."""
        ids = [self.single[b] for b in data]
        return self._merged_by_scan(ids) if len(ids) <= SHORT else self._merged_by_queue(ids)

    def _merged_by_scan(self, ids: list[int]) -> list[int]:
        rank_of, never = self.ranks.get, len(self.made)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            ids[at : at + 2] = [self.made[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _merged_by_queue(self, ids: list[int]) -> list[int]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(self.ranks[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, at, pair = heapq.heappop(queue)
            gone = after[at]
            if gone >= len(ids) or (ids[at], ids[gone]) != pair:
                continue
            ids[at], ids[gone] = self.made[rank], -1
            after[at] = after[gone]
            if after[at] < len(ids):
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(ids):
                    pair = ids[first], ids[after[first]]
                    if pair in self.ranks:
                        heapq.heappush(queue, (self.ranks[pair], first, pair))
        return [x for x in ids if x >= 0]

    def stable_tokens(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """The tokens of one word that arrives in pieces, each sent once no later byte can change it."""
        waiting = b""
        for piece in pieces:
            waiting += piece
            if len(waiting) < self.lookahead + BLOCK:
                continue
            done = 0
            for token in self.merged(waiting):
                if done + len(self.bytes_of[token]) > len(waiting) - self.lookahead:
                    break
                done += len(self.bytes_of[token])
                yield token
            waiting = waiting[done:]
        yield from self.merged(waiting)

    def _tokens(self, word: str) -> bytes:
        data = word.encode()
        if len(data) <= SHORT:
            return array("I", self.merged(data)).tobytes()
        return array("I", self.stable_tokens(data[k : k + BLOCK] for k in range(0, len(data), BLOCK))).tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        """Tokens of a text without special tokens; the last words of a window wait, as what follows may belong to them."""
        pattern, at, size = self.words, 0, WINDOW
        while at < len(text):
            words = pattern.findall(text, at, at + size)
            if at + size < len(text):
                words = words[:-3]
            if not words:
                size *= 2
                continue
            if pattern is self.words:
                fresh = set(words).difference(self.memory)
                if any(map(self.unknown.search, fresh)):
                    pattern = self.careful_words
                    continue
                if self.remembered > MEMORY_CHARACTERS:
                    self.memory, self.remembered, fresh = {}, 0, set(words)
                self.memory.update((word, self._tokens(word)) for word in fresh)
                self.remembered += sum(map(len, fresh))
                yield b"".join(map(self.memory.__getitem__, words))
            else:
                yield b"".join(map(self._tokens, words))
            at, size = at + sum(map(len, words)), WINDOW

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of the text as little-endian unsigned 32-bit integers, window by window."""
        at = 0
        for special in self.parts.finditer(text):
            yield from self._plain(text[at : special.start()])
            yield array("I", [self.special[special.group()]]).tobytes()
            at = special.end()
        yield from self._plain(text[at:])

    def decode(self, tokens: bytes) -> Iterator[str]:
        """The text of packed token ids, piece by piece; a character split between tokens waits for its last byte."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids = memoryview(tokens).cast("I")
        for at in range(0, len(ids), WINDOW):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + WINDOW])))
        yield state.decode(b"", final=True)


@functools.lru_cache(2)
def coder(spec: str) -> BytePairCoder:
    return BytePairCoder(spec)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; jobs send it to the tasks, so only the session's own machine needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and ``tokens``: the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the text of the tokenizer's JSON file. Strings of special tokens in a
    text become these tokens, as in the tokenizers library; none are added. Null and empty
    texts have no tokens. Every row is encoded, repeated ones too; other columns are not read.
    """

    def encode(batches):
        for batch, _ in chunked(batches):
            packed = [b"".join(coder(vocabulary).encode(x)) if x else b"" for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, tokens binary")


def with_decoded(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of ``with_tokens`` and ``text``, decoded from their tokens; no tokens give an empty text.

    Bytes that are no valid UTF-8, as when a text was cut between tokens, become U+FFFD.
    """

    def decode(batches):
        for batch, _ in chunked(batches, "tokens"):
            texts = ["".join(coder(vocabulary).decode(x or b"")) for x in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tokens"), pa.array(texts, pa.string())], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, text string")
