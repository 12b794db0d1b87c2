"""Near duplicates: groups of documents whose word shingles overlap, found with several token orders.

Two sets of which the smaller part differs must share one of the first few tokens
of *any* common order of all tokens. One order finds candidates through a join on
those first tokens; a candidate pair must also share first tokens under the other
orders before the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.storage import listed_join, stored
from closingbell.llm.words import SPACED, SpanHasher, chunked, find_words, mix, runs_of

#: Seeds of the token orders: the first finds candidates, the others filter them.
ORDERS = (0x51ED270B, 0x2545F491, 0x6A09E667)
#: A shingle in more than one of so many documents is common; common ones come last in the first order.
COMMON_SHARE = 2000
_SKETCH_WORDS = 8
_SKETCH = [f"bits{k}" for k in range(_SKETCH_WORDS)]
_NO_ID, _LAST_ID = -(1 << 63), (1 << 63) - 1


def _shingle_sets(texts, size: int) -> Iterator[np.ndarray]:
    words = find_words(texts, SPACED)
    runs, offsets = runs_of(words, SpanHasher(texts.data, SPACED)(words.starts, words.ends), size)
    for k in range(len(texts)):
        yield np.unique(runs[offsets[k] : offsets[k + 1]])


def _prefix_length(size: int, percent: int) -> int:
    return size - (percent * size + 99) // 100 + 1


#: A token is crowded if more sets than this have it among their first tokens.
CROWDED = 20
#: Sets of more shingles than LONG take a tenth more first tokens than they need, others one in SPARE.
LONG, SPARE = 400, 50
#: Linked sets share so many first tokens that of long ones only about this many for each tenth are looked up.
KEPT = 500


def _first_tokens(shingles: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The tokens by which a set is looked up.

    Two linked sets share more first tokens than they take spare ones. Long sets share at
    least 0.08 of their size, of which a hash picks about 40 that both keep: the chance that
    it picks none is below that of two shingles with equal hashes.
    """
    size = len(shingles)
    length = min(size, _prefix_length(size, percent) + size // (10 if size > LONG else SPARE))
    first = shingles[np.argpartition(rank, length - 1)[:length]]
    return first if size <= KEPT else first[mix(first ^ np.uint64(0x3C6EF372)) < np.uint64(KEPT * (1 << 64) // size)]


def _firsts_in(shingles: np.ndarray, seed: int, percent: int) -> np.ndarray:
    """32-bit hashes of the first tokens in the order of that seed; two linked sets have one in common."""
    length = _prefix_length(len(shingles), percent)
    return np.partition(mix(shingles ^ np.uint64(seed)), length - 1)[:length].astype(np.uint32)


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, sorted, with their document counts.

    A shingle's counts come from tasks in which it is common, over all documents. No
    more than COMMON_SHARE times the mean set size can pass, whatever the input.
    """

    def count(batches):
        held, documents, totals = [], 0, (np.empty(0, np.uint64), np.empty(0, np.int64))

        def merge():
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            repeated = counts > 1
            every = np.concatenate((totals[0], tokens[repeated]))
            found, at = np.unique(every, return_inverse=True)
            held.clear()
            return found, np.bincount(at, np.concatenate((totals[1], counts[repeated])), len(found)).astype(np.int64)

        waiting = 0
        for _, texts in chunked(batches):
            for tokens in _shingle_sets(texts, size):
                held.append(tokens)
                documents += len(tokens) > 0
                waiting += len(tokens)
            if waiting > 2_000_000:
                totals, waiting = merge(), 0
        if held:
            totals = merge()
        common = totals[1] >= max(3, documents // COMMON_SHARE)
        yield pa.RecordBatch.from_arrays([pa.array(totals[0][common].view(np.int64)), pa.array(totals[1][common])], ["token", "documents"])

    least = max(3, docs.count() // COMMON_SHARE)
    rows = docs.select("text").mapInArrow(count, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents"))
    found = rows.where(F.col("documents") >= least).toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["documents"].to_numpy(np.int64)[order]


def shingle_profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document the key and size of its shingle set, a bit sketch of it, and its first tokens in the first order.

    A sketch holds for each slot whether an odd number of shingles fell there; two sets
    differ in at least as many shingles as their sketches in bits. ``parity`` has half to
    all as many slots as the set has shingles, ``bits0`` and so on are its fold to 512.
    ``other_firsts`` holds the first tokens in the other orders, as 32-bit hashes.
    """
    tokens, documents = common_shingles(docs, size)
    heat = np.ceil(np.log2(documents + 1)).astype(np.uint64)

    def profile(batches):
        for batch, texts in chunked(batches):
            keys, sizes, sketches, parities, others, firsts = [], [], [], [], [], []
            for shingles in _shingle_sets(texts, size):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    sketches.append(np.zeros(_SKETCH_WORDS, np.int64))
                    parities.append(None)
                    others.append(None)
                    firsts.append(np.empty(0, np.int64))
                    continue
                spread = mix(shingles)
                keys.append(int(mix(spread.sum(keepdims=True)).view(np.int64)[0]))
                slots = max(512, 1 << (len(shingles) // 2).bit_length())
                odd = (np.bincount((spread & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).astype(np.uint8)
                parities.append(np.packbits(odd).tobytes())
                others.append(b"".join(_firsts_in(shingles, seed, percent).tobytes() for seed in ORDERS[1:]))
                sketches.append(np.packbits(np.bitwise_xor.reduce(odd.reshape(-1, 512))).view(np.int64))
                rank = mix(shingles ^ np.uint64(ORDERS[0])) >> np.uint64(6)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, shingles), len(tokens) - 1)
                    rank |= np.where(tokens[at] == shingles, heat[at], np.uint64(0)) << np.uint64(58)
                firsts.append(_first_tokens(shingles, rank, percent).view(np.int64))
            bits = np.array(sketches)
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in firsts]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
                + [pa.array(np.ascontiguousarray(bits[:, k])) for k in range(_SKETCH_WORDS)]
                + [pa.array(parities, pa.binary()), pa.array(others, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts)))],
                ["doc_id", "text_hash", "set_key", "n_shingles", *_SKETCH, "parity", "other_firsts", "first_tokens"],
            )

    schema = "doc_id long, text_hash long, set_key long, n_shingles long, " + ", ".join(f"{x} long" for x in _SKETCH) + ", parity binary, other_firsts binary, first_tokens array<long>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(profile, schema)


def _may_link(left: str, right: str, percent: int):
    """Whether sizes and sketches leave room for the wanted overlap."""
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    differing = sum((F.bit_count(F.col(f"{left}.{x}").bitwiseXOR(F.col(f"{right}.{x}"))) for x in _SKETCH), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (differing * (100 + percent) <= (100 - percent) * (a + b))


def _pass_filters(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs that share first tokens in every other order and whose full sketches leave room for the wanted overlap."""

    @F.pandas_udf("boolean")
    def close(sizes: pd.Series, left: pd.Series, right: pd.Series, left_firsts: pd.Series, right_firsts: pd.Series) -> pd.Series:
        def test(size: int, a: bytes, b: bytes, *firsts: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            slots = min(len(x), len(y))
            differing = int(np.bitwise_count(np.bitwise_xor.reduce(x.reshape(-1, slots)) ^ np.bitwise_xor.reduce(y.reshape(-1, slots))).sum())
            if differing * (100 + percent) > (100 - percent) * size:
                return False
            orders = zip(*(np.frombuffer(x, np.uint32).reshape(len(ORDERS) - 1, -1) for x in firsts), strict=True)
            return all(len(np.intersect1d(x, y)) for x, y in orders)

        return pd.Series([test(*x) for x in zip(sizes, left, right, left_firsts, right_firsts, strict=True)], dtype=bool)

    def side(key: str, name: str) -> DataFrame:
        return sets.select(F.col("set_key").alias(key), *(F.col(x).alias(f"{name}_{x}") for x in ("n_shingles", "parity", "other_firsts")))

    joined = stored(pairs, "candidates").join(side("b", "right"), "b").join(side("a", "left"), "a")
    passed = close(F.col("left_n_shingles") + F.col("right_n_shingles"), "left_parity", "right_parity", "left_other_firsts", "right_other_firsts")
    return stored(joined.where(passed).select("a", "b"), "candidates")


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int, percent: int, repeated: bool) -> DataFrame:
    """Those of the stored candidate pairs whose sets overlap enough.

    Each set is built from one document; only where rows are ``repeated`` can it come twice.
    """
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    sources = stored(sets.join(wanted, "set_key").select("doc_id", "text_hash"), "sources")

    def gather(batches):
        for _, texts in chunked(batches):
            found = [x for x in _shingle_sets(texts, size) if len(x)]
            keys = [int(mix(mix(x).sum(keepdims=True)).view(np.int64)[0]) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["set_key", "shingles"])

    handles = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    texts = listed_join(handles, sources, ["doc_id", "text_hash"])
    gathered = texts.select("text").mapInArrow(gather, "set_key long, shingles binary")
    shingles = stored(gathered.dropDuplicates(["set_key"]) if repeated else gathered, "shingles")

    @F.pandas_udf("boolean")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: np.ndarray, b: np.ndarray) -> bool:
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pd.Series([test(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right, strict=True)], dtype=bool)

    left = shingles.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    return stored(pairs.join(right, "b").join(left, "a").where(overlap("left", "right")).select("a", "b"), "linked")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, group_key, component_id.

    Documents link when their sets of ``size``-word shingles (A-Z read as a-z, words
    split at white space) have a Jaccard similarity of at least ``percent`` in a
    hundred; group_key is the same for all that links reach, component_id is the smallest
    doc_id among them. A text of fewer words has one shingle of all its words. Null, empty
    and blank texts have none and no group_key, and link with nothing. Rows without a
    doc_id take part but have no component_id.
    Repeated rows each get their row; other columns are not read.

    Equal sets are compared once. Every set is first compared with the smallest and
    the largest set that hold one of its tokens, which joins groups of near copies in
    linear work; then all remaining candidates in different components are compared,
    so that no link between components is missed. Linked sets share one first token more
    than the spare ones, so a set with few crowded tokens is found through its others,
    and crowded tokens only pair up the sets that have many of them. These meet by the
    smallest set that holds their token: near copies share many tokens but few such sets,
    so a pair is found a few times and not once for every token.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(shingle_profiles(docs, size, percent), "profiles")
    sets = stored(
        profiles.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text_hash")).alias("source"),
            *(F.first(x).alias(x) for x in ("n_shingles", *_SKETCH, "parity", "other_firsts", "first_tokens")),
        ).select("set_key", "smallest", "source.*", "n_shingles", *_SKETCH, "parity", "other_firsts", "first_tokens"),
        "sets",
    )
    sketches = sets.select("set_key", "n_shingles", *_SKETCH)
    postings = sets.select(F.explode("first_tokens").alias("token"), "set_key")
    ends = postings.groupBy("token").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("holders")).where("low != high")
    shared = stored(postings.join(ends, "token"), "postings")

    hubs = shared.select(F.col("low").alias("a"), F.col("set_key").alias("b")).union(shared.select("high", "set_key")).where("a != b")
    hubs = hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = hubs.join(sketches.alias("l"), F.col("a") == F.col("l.set_key")).join(sketches.alias("r"), F.col("b") == F.col("r.set_key"))
    tested = _pass_filters(near.where(_may_link("l", "r", percent)).select("a", "b"), sets, percent)
    repeated = not profiles.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty()
    links = _linked(tested, docs, sets, size, percent, repeated)
    roots = stored(connected_components(links), "components")

    def rooted(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.join(roots.select(F.col("node").alias(key), F.col("root").alias(name)), key, "left").withColumn(name, F.coalesce(name, key))

    crowded = shared.where(F.col("holders") > CROWDED).groupBy("set_key").agg(F.count("*").alias("crowded"))
    spare = F.floor(percent * F.least("n_shingles", F.lit(LONG)) / 100 / SPARE)
    crowded = stored(crowded.join(sets.select("set_key", "n_shingles"), "set_key").where(F.col("crowded") > spare).select("set_key"), "crowded")
    few = shared.where(F.col("holders") <= CROWDED).select(F.col("token").alias("meeting"), "set_key", "low")
    many = shared.where(F.col("holders") > CROWDED).join(crowded, "set_key", "left_semi").select(F.col("low").alias("meeting"), "set_key", "low")
    members = rooted(rooted(few.union(many.distinct()), "set_key", "root"), "low", "hub")
    open_meetings = members.where("root != hub").select("meeting").distinct()
    members = stored(members.join(open_meetings, "meeting", "left_semi").join(sketches, "set_key"), "members")
    across = members.where("root != hub").alias("l").join(
        members.alias("r"),
        (F.col("l.meeting") == F.col("r.meeting")) & (F.col("l.root") != F.col("r.root"))
        & ((F.col("r.root") == F.col("r.hub")) | (F.col("l.set_key") < F.col("r.set_key"))) & _may_link("l", "r", percent),
    )
    rest = across.select(F.least("l.set_key", "r.set_key").alias("a"), F.greatest("l.set_key", "r.set_key").alias("b")).distinct()
    rest = _pass_filters(rest.join(tested, ["a", "b"], "left_anti"), sets, percent)
    if not rest.isEmpty():
        links = links.union(_linked(rest, docs, sets, size, percent, repeated))
        roots = stored(connected_components(links), "components")
    named = rooted(sets.select("set_key", "smallest"), "set_key", "root")
    linked = named.join(roots.select("root").distinct(), "root", "left_semi")
    ids = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = named.join(ids, "root", "left").select("set_key", F.col("root").alias("group_key"), F.coalesce("component_id", "smallest").alias("component_id"))
    found = profiles.select("doc_id", "text_hash", "n_shingles", "set_key").join(groups, "set_key", "left").drop("set_key")
    return found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    Among rows of one doc_id that of the smaller text hash stays, rows without an id come
    last, and of rows equal in both one stays. Texts without words all stay. Columns are
    returned as they were, whatever their names.
    """
    named = F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id")
    groups = stored(near_duplicate_groups(docs, size, percent).where("group_key is not null").select("group_key", named, "text_hash"), "groups")
    first = groups.groupBy("group_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    members = groups.groupBy("group_key", "doc_id", "text_hash").agg(F.count("*").alias("rows")).join(first, "group_key")
    leads = F.struct("doc_id", "text_hash") == F.col("first")
    apart = stored(members.where(~leads | (F.col("rows") > 1)).select("doc_id", "text_hash", leads.alias("leads")), "repeats")
    packed = docs.select(named, F.xxhash64("text").alias("text_hash"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    alone = listed_join(packed, apart.select("doc_id", "text_hash"), ["doc_id", "text_hash"], "left_anti")
    repeated = listed_join(packed, apart.where("leads").select("doc_id", "text_hash"), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    return alone.union(repeated).select("document.*")
