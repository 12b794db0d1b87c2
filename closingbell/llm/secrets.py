"""Secret scan: fixed patterns of credentials, and strings that look like them by a learned grammar."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.grammar import Automaton, learn

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "learned")
#: Strings of each kind that its grammar is learned from at most, by hash over all documents.
TRAINING_STRINGS = 500
#: Characters of a credential at least, with or without a telling name.
SHORTEST = 8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*")
#: Where a string starts that may be long enough for a credential; dots count only inside of one.
_LONG_STRING = re.compile(rf"(?=[A-Za-z0-9+/_=.-]{{{SHORTEST}}})" + _STRING.pattern)
#: Verdicts on strings of up to so many characters are kept, as words come again and again.
_KEPT_LENGTH = 64


def known_spans(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, kind, end and credential of all matches of the fixed patterns."""
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= SHORTEST:
            yield match.start(), 0, match.end(), match[2]
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            if len(match[0]) >= 16:
                yield match.start(), 1, match.end(), match[0]
    for match in _HEX.finditer(text):
        yield match.start(), 2, match.end(), match[0]


def candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, str]]:
    """Start and characters of all strings of at least SHORTEST characters, whatever these are.

    Of a string that overlaps taken spans (start, end), what these leave is looked at.
    """
    at = 0
    for start, end in [*sorted(taken), (len(text), len(text))]:
        for match in _LONG_STRING.finditer(text[at:start]) if at < start else ():
            if len(match[0]) >= SHORTEST:
                yield at + match.start(), match[0]
        at = max(at, end)


@dataclass(frozen=True)
class Grammar:
    """An automaton per kind of credential and one of ordinary strings.

    A string is a credential if one of the former explains it better, per character, than
    the latter does by ``margin`` and no worse than ``most`` of its own examples. Over the
    whole string it must also outweigh that only one string in ``rarity`` is a credential,
    so a short one has to be more telling per character than a long one.
    """

    kinds: dict[str, tuple[Automaton, float]]
    ordinary: Automaton
    margin: float = 0.1
    rarity: float = 10_000

    def accepts(self, text: str) -> bool:
        costs = ((automaton.cost_per_character(text), most) for automaton, most in self.kinds.values())
        likely = [cost for cost, most in costs if cost <= most]
        return bool(likely) and min(likely) + max(self.margin, math.log(self.rarity) / len(text)) <= self.ordinary.cost_per_character(text)

    def accepted(self, text: str) -> list[tuple[int, int]]:
        """Start and end of a string that is a credential, or else of those between its dots that are."""
        if self.accepts(text):
            return [(0, len(text))]
        found, start = [], 0
        for part in text.split(".") if "." in text else ():
            if len(part) >= SHORTEST and self.accepts(part):
                found.append((start, start + len(part)))
            start += len(part) + 1
        return found


def learn_grammar(docs: DataFrame, most: int = TRAINING_STRINGS) -> Grammar:
    """Learns each kind from the credentials that the fixed patterns label, and ordinary strings from the words around them.

    All documents are searched. The strings of a kind are dealt into ``most`` slots by hash, and the one with
    the smallest hash of each is used, so that the examples are as varied as all strings, however many there are.
    """

    def label(batches):
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                found = list(known_spans(text or ""))
                rows.update((KINDS[kind], value) for _, kind, _, value in found)
                if found:
                    rows.update(("ordinary", x) for x in _STRING.findall(text[: found[0][0]]) if len(x) >= SHORTEST)
            columns = list(zip(*sorted(rows), strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in columns], ["kind", "value"])

    strings = docs.select("text").mapInArrow(label, "kind string, value string").withColumn("order", F.xxhash64("value"))
    lowest = strings.groupBy("kind", F.pmod("order", F.lit(most)).alias("slot")).agg(F.min_by("value", "order").alias("value"))
    found: dict[str, list[str]] = {}
    for row in lowest.toLocalIterator():
        found.setdefault(row.kind, []).append(row.value)
    kinds = {}
    for kind in KINDS[:-1]:
        if len(found.get(kind, ())) >= 5:
            automaton = learn(found[kind])
            costs = sorted(map(automaton.cost_per_character, found[kind]))
            kinds[kind] = automaton, costs[int(0.95 * (len(costs) - 1))]
    return Grammar(kinds, learn(found.get("ordinary", ())))


def find_secrets(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then kind. Fixed patterns come first: a learned span never
    overlaps one of theirs. Null and empty texts have no spans; repeated rows each get a row.
    """

    def scan(batches):
        short = lru_cache(1 << 16)(grammar.accepted)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                spans = [(start, kind, end) for start, kind, end, _ in known_spans(text or "")]
                taken = [(start, end) for start, _, end in spans]
                for at, string in candidates(text or "", taken):
                    accepted = short if len(string) <= _KEPT_LENGTH else grammar.accepted
                    spans += [(at + start, 3, at + end) for start, end in accepted(string)]
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)])
            shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, shape)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
