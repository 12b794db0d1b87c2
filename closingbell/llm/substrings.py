"""Removal of repeated passages: every byte in a window that also occurs in an earlier document.

Windows with equal bytes choose the same anchor, their run of ANCHOR bytes with the
smallest hash. Only anchors that two documents share can belong to a repeated window. Most
of those always stand in the same passage, whose first document then holds all its
windows. Where passages around an anchor vary, only those whose longer common middle is
shared too can hold a repeated window. Where passages around a middle still vary, they travel
to its task, and suffix orders of parts of them are merged there to find equal windows.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.bwt import earliest_holders
from closingbell.llm.storage import listed_join, stored
from closingbell.llm.words import SpanHasher, Texts, WordRule, chunked, mix

ANCHOR = 24
#: Slots of the filters for anchors and middles; always 16 MB each, however large the corpus. Wrongly passed anchors only cost time.
FILTER_BITS = 27
#: Varying passages are split by where the anchor stands in a window, into so many with a longer common middle.
SPLIT = 2
#: Bytes of passages whose suffixes are merged at once.
MERGED_BYTES = 1_000_000
#: Bytes of text searched for anchors at once.
SEARCHED_BYTES = 250_000
#: Bytes of passages that a task holds to send equal ones once.
HELD_BYTES = 16_000_000

_LAST_ID = (1 << 63) - 1
_PLACE_BITS = np.uint64(31)
_LOW = np.uint64((1 << 32) - 1)
_BYTES = WordRule(np.ones(256, bool), mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1))


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(x).to_pylist() for x in columns), strict=True)


def passages(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """Runs of windows with one anchor: text, first window, end of the last window, place of the anchor."""
    hasher = SpanHasher(texts.data, _BYTES)
    size = len(texts.data)
    none = np.empty(0, np.int64)
    counts = np.maximum(np.diff(texts.offsets) - width + 1, 0)
    if not counts.any():
        return none, none, none, none, hasher
    places = np.arange(size - ANCHOR + 1)
    lowest = (hasher(places, places + ANCHOR) >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    span, covered = width - ANCHOR + 1, 1
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    anchor = (lowest & np.uint64((1 << 31) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(len(text)) + np.repeat(texts.offsets[:-1] - (np.cumsum(counts) - counts), counts)
    anchor = anchor[window]
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    last = np.concatenate((first[1:], [len(window)])) - 1
    return text[first], window[first], window[last] + width, anchor[first], hasher


def shared_hashes(docs: DataFrame, listed: Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Two bitmaps: slots of hashes that occur in at least two documents, and in at least two different passages.

    ``listed`` gives for some texts: text, hash (of an anchor or a middle) and the hash of the
    passage around it. They travel as 40 bits of the hash, packed by its first byte, with 32 of the passage's.
    """

    def pack(batches):
        for _, texts in chunked(batches, most=SEARCHED_BYTES):
            text, hashes, around = listed(texts)
            anchors = hashes >> np.uint64(24)
            part, found = anchors >> np.uint64(32), (anchors << np.uint64(32)) | (around & _LOW)
            order = np.lexsort((text, found, part))
            part, found, text = part[order], found[order], text[order]
            new = np.concatenate(([True], (np.diff(found) != 0) | (np.diff(text) != 0)))[: len(order)]
            part, found = part[new], found[new]
            cuts = np.searchsorted(part, np.arange(257, dtype=np.uint64))
            rows = [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(rows, pa.binary())], ["part", "anchors"])

    def find(batches):
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, anchors in zip(batch.column("part").to_pylist(), batch.column("anchors").to_pylist(), strict=True):
                held.setdefault(part, []).append(anchors)
        while held:
            part, packed = held.popitem()
            every = np.sort(np.frombuffer(b"".join(packed), np.uint64))
            anchors = every >> np.uint64(32)
            again = anchors[1:] == anchors[:-1]
            bits = []
            for wanted in (again, again & (every[1:] != every[:-1])):
                slots = np.zeros(1 << (FILTER_BITS - 8), bool)
                slots[anchors[1:][wanted] >> np.uint64(40 - FILTER_BITS)] = True
                bits.append(np.packbits(slots).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([x], pa.binary()) for x in bits)], ["part", "shared", "varied"])

    rows = docs.select("text").mapInArrow(pack, "part int, anchors binary").repartition("part").mapInArrow(find, "part int, shared binary, varied binary")
    bitmaps = np.zeros((2, 256, (1 << FILTER_BITS) // 2048), np.uint8)
    for row in rows.toLocalIterator():
        bitmaps[:, row.part] = np.frombuffer(row.shared, np.uint8), np.frombuffer(row.varied, np.uint8)
    return bitmaps.reshape(2, -1)


def _marked(bitmaps: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes have their slot set in each of the two bitmaps."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    at, bit = (slot >> np.uint64(3)).astype(np.int64), (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)
    shared, varied = ((bits[at] >> bit) & 1 == 1 for bits in bitmaps)
    return shared, varied


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Byte spans (doc_id, text_hash, span) of windows that also occur in a document with a smaller id.

    A span is its first byte times 2**32 plus its end.
    """
    context = docs.sparkSession.sparkContext

    def anchors(texts: Texts):
        text, start, end, place, hasher = passages(texts, width)
        return text, hasher(place, place + ANCHOR), hasher(start, end)

    anchor_maps = context.broadcast(shared_hashes(docs, anchors))

    def split(texts: Texts):
        """Passages with shared anchors that never vary, and the split ones that do, with the hashes of their middles."""
        text, start, end, place, hasher = passages(texts, width)
        shared, varied = _marked(anchor_maps.value, hasher(place, place + ANCHOR))
        fixed = shared & ~varied
        parts = []
        text_, start_, end_, place = text[varied], start[varied], end[varied], place[varied]
        cuts = [(width - ANCHOR + 1) * k // SPLIT for k in range(SPLIT + 1)]
        for k, (near, far) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            # Windows that begin from near to far - 1 bytes before the anchor all hold its next bytes and far - 1 - near fewer.
            low, high = np.maximum(start_, place - far + 1), np.minimum(end_, place - near + width)
            some = high - low >= width
            at = place[some]
            middle = mix(hasher(at - near, at - far + 1 + width) + np.uint64(k))
            parts.append((text_[some], low[some], high[some], middle))
        text_, start_, end_, middle = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys = mix(hasher(start_, end_) ^ middle)
        return (text[fixed], start[fixed], end[fixed], hasher(start[fixed], end[fixed])), (text_, start_, end_, keys), middle

    def middles(texts: Texts):
        _, (text, _, _, keys), middle = split(texts)
        return text, middle, keys

    middle_maps = context.broadcast(shared_hashes(docs, middles))

    def search(texts: Texts):
        """Shared passages that never vary around their anchor or middle, and those that do, with the hashes of their middles."""
        fixed, parts, middle = split(texts)
        shared, varied = _marked(middle_maps.value, middle)
        settled = shared & ~varied
        fixed = tuple(np.concatenate((x, y[settled])) for x, y in zip(fixed, parts, strict=True))
        return fixed, tuple(x[varied] for x in parts), middle[varied]

    def earliest(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Rows with the smallest id of each key."""
        order = np.lexsort((ids, keys))
        return order[np.concatenate(([True], np.diff(keys[order]) != 0))[: len(order)]]

    def fixed_holders(batches):
        for batch, texts in chunked(batches, most=SEARCHED_BYTES):
            (text, _, _, keys), _, _ = search(texts)
            ids = batch.column("doc_id").to_numpy()[text]
            one = earliest(keys, ids)
            yield pa.RecordBatch.from_arrays([pa.array(keys[one].view(np.int64)), pa.array(ids[one])], ["passage", "doc_id"])

    def cut(batches):
        held, size = [], 0

        def once():
            middle, keys, ids = (np.concatenate([x[k] for x in held]) for k in range(3))
            rows = [row for x in held for row in x[3]]
            one = earliest(keys, ids)
            columns = [pa.array(middle[one].view(np.int64)), pa.array(keys[one].view(np.int64)), pa.array(ids[one]), pa.array([rows[k] for k in one], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["middle", "passage", "doc_id", "bytes"])

        for batch, texts in chunked(batches, most=SEARCHED_BYTES):
            _, (text, start, end, keys), middle = search(texts)
            ids = batch.column("doc_id").to_numpy()[text]
            one = earliest(keys, ids)
            raw = texts.data.tobytes()
            held.append((middle[one], keys[one], ids[one], [raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]))
            size += int((end[one] - start[one]).sum())
            if size > HELD_BYTES:
                yield once()
                held, size = [], 0
        if held:
            yield once()

    def occur(batches):
        for batch, texts in chunked(batches, most=SEARCHED_BYTES):
            fixed, varied, _ = search(texts)
            text, start, end, keys = (np.concatenate(x) for x in zip(fixed, varied, strict=True))
            base = texts.offsets[text]
            columns = [keys.view(np.int64), batch.column("doc_id").to_numpy()[text], batch.column("text_hash").to_numpy()[text], ((start - base) << 32) + end - base]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["passage", "doc_id", "text_hash", "place"])

    def merge(batches):
        def settled(keys, holders, strings):
            found = earliest_holders(strings, np.array(holders), width)
            gone = [np.flatnonzero(np.diff(np.concatenate(([0], x < own, [0])).astype(np.int8))) for x, own in zip(found, holders, strict=True)]
            spans = [(x[::2] << 32) + x[1::2] + width - 1 for x in gone]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum([len(x) for x in spans]))).astype(np.int32)), pa.array(np.concatenate(spans)))
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(holders), lists], ["passage", "holder", "gone"])

        def alone(rows):
            keys, holders = ([row[k] for row in rows] for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(holders, pa.int64()), pa.array([[]] * len(rows), pa.list_(pa.int64()))], ["passage", "holder", "gone"])

        waiting, single, size = [], [], 0
        for _, group in itertools.groupby(_rows(batches, "middle", "passage", "doc_id", "bytes"), key=lambda row: row[0]):
            found = {}
            for _, passage, holder, string in group:
                found[passage] = min(holder, found.get(passage, (holder,))[0]), string
            rows = [(passage, *x) for passage, x in found.items()]
            if len(rows) == 1:
                single += rows
            else:
                waiting += rows
                size += sum(len(row[2]) for row in rows)
            if size > MERGED_BYTES:
                yield settled(*map(list, zip(*waiting, strict=True)))
                waiting, size = [], 0
            if len(single) > 10_000:
                yield alone(single)
                single = []
        if waiting:
            yield settled(*map(list, zip(*waiting, strict=True)))
        yield alone(single)

    named = docs.select("doc_id", "text")
    varied = named.mapInArrow(cut, "middle long, passage long, doc_id long, bytes binary").repartition("middle").sortWithinPartitions("middle")
    varied = varied.mapInArrow(merge, "passage long, holder long, gone array<long>")
    fixed = named.mapInArrow(fixed_holders, "passage long, doc_id long").groupBy("passage").agg(F.min("doc_id").alias("holder"))
    found = stored(fixed.withColumn("gone", F.array().cast("array<long>")).union(varied), "passages")
    spots = docs.select("doc_id", "text_hash", "text").mapInArrow(occur, "passage long, doc_id long, text_hash long, place long").join(found, "passage")
    first = F.shiftright("place", 32)
    # The passage's first holder loses only the windows that other passages show to be older.
    gone = F.when(F.col("doc_id") > F.col("holder"), F.array(F.col("place").bitwiseAND(F.lit(int(_LOW))) - first)).otherwise(F.col("gone"))
    return spots.select("doc_id", "text_hash", first.alias("first"), F.explode(gone).alias("within")).select("doc_id", "text_hash", (F.col("first") * ((1 << 32) + 1) + F.col("within")).alias("span"))


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and kept_sha256.

    A byte goes if any ``width``-byte window over it also starts in a document with a smaller
    doc_id; texts are UTF-8, so what is kept may end within a character. Documents without an
    id come after all others and don't affect each other, nor do rows with the same id. Null
    and empty texts lose nothing. Other columns are not read.
    """
    named = docs.select("doc_id", "text").withColumns({"_order": F.coalesce("doc_id", F.lit(_LAST_ID)), "text_hash": F.xxhash64("text")})
    copied = named.groupBy("text_hash").agg(F.min("_order").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows")
    marked = listed_join(named, stored(copied, "copies"), ["text_hash"], "left").withColumn("copy", F.coalesce(F.col("_order") > F.col("_first"), F.lit(False)))
    spans = repeated_spans(marked.where("not copy").select(F.col("_order").alias("doc_id"), "text_hash", "text"), width)
    spans = spans.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"))
    joined = marked.join(spans.withColumnRenamed("doc_id", "_order"), ["_order", "text_hash"], "left")

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, copy, spans in zip(*(batch.column(x) for x in ("doc_id", "text", "copy", "spans")), strict=True):
                raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.empty(0, np.uint8)
                marks = np.zeros(len(raw) + 1, np.int64)
                if spans.is_valid:
                    found = spans.values.to_numpy()
                    np.add.at(marks, found >> 32, 1)
                    np.add.at(marks, found & int(_LOW), -1)
                if copy.as_py() and len(raw) >= width:
                    marks[0] = 1
                gone = np.cumsum(marks)[:-1] > 0
                kept = raw[~gone].tobytes()
                rows.append((doc_id.as_py(), len(raw), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return joined.select("doc_id", "text", "copy", "spans").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
