"""How two tokenizers cut the same texts: groups of tokens between shared boundaries, and which tokens go together.

Equal texts are tokenised once, and so are equal words where no token of either goes on
from a word into the next. Distinct texts are aligned in blocks, and each block lists
the pairs of tokens that it holds; the corpus-wide counts of these pairs then go back to
the blocks that need them, so no task ever holds the pairs of the whole corpus.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closingbell.llm.byte_pairs import token_bytes
from closingbell.llm.storage import stored
from closingbell.llm.words import chunked

#: Bytes of distinct texts whose token pairs are listed together.
BLOCK_BYTES = 16_000_000
#: Bytes of texts that are tokenised at once; a longer text is tokenised alone. Tokens take many times the memory of their text.
CHUNK_BYTES = 250_000
#: Characters of words whose tokens are remembered.
WORD_CHARACTERS = 1_000_000
#: Words that are tokenised as one text.
WORDS_TOGETHER = 200
#: Newly listed pairs that are held before equal ones are added up.
PAIRS = 500_000
#: A text that more than one in so many documents has is common; there are fewer than this many of them.
COMMON_SHARE = 1000

#: A single space between two words. Both tokenizers put one before what they encode.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers over the same texts, and the bytes of their tokens by id.

    The first is a byte-level one of the tokenizers library, the second a sentencepiece
    model that puts a space before each text. Words are ``separable`` if their tokens are the
    same alone and within a text.
    """

    first: Tokenizer
    second: sentencepiece.SentencePieceProcessor
    first_bytes: list[bytes]
    second_bytes: list[bytes]
    separable: bool

    @functools.cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(x) for x in every], np.int64) for every in (self.first_bytes, self.second_bytes))

    @property
    def link_type(self) -> type:
        """The smallest integers that hold any pair of tokens."""
        return np.uint32 if len(self.first_bytes) * len(self.second_bytes) < 1 << 32 else np.uint64

    @functools.cached_property
    def written(self) -> list[bytes]:
        """Each id as decimal text with what follows it: first tokenizer's inside and at the end of a group, then the second's."""
        sides = (self.first_bytes, (b",", b"|")), (self.second_bytes, (b",", b";"))
        return [b"%d%s" % (k, after) for every, marks in sides for k in range(len(every)) for after in marks]

    def words(self, text: str) -> list[str]:
        """Parts of a text, without the single spaces between them, whose tokens are together those of the text."""
        return _BETWEEN_WORDS.split(text) if self.separable else [text]

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of each text; None where their bytes are not those of a space and the text."""
        first = [x.ids for x in self.first.encode_batch_fast([f" {x}" for x in texts], add_special_tokens=False)]
        for text, a, b in zip(texts, first, self.second.encode(texts, num_threads=1), strict=True):
            data = f" {text}".encode()
            same = text and b"".join(map(self.first_bytes.__getitem__, a)) == data and b"".join(map(self.second_bytes.__getitem__, b)) == data
            yield (a, b) if same else None


@functools.lru_cache(2)
def tokenizer_pair(first_spec: str, second_model: bytes) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first = Tokenizer.from_str(first_spec)
    first.encode_special_tokens = True
    first.no_truncation()
    first.no_padding()
    parsed = json.loads(first_spec)
    second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
    pieces = [bytes([int(x[3:5], 16)]) if second.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(map(second.id_to_piece, range(len(second))))]
    first_bytes = token_bytes(parsed["model"]["vocab"] | {x["content"]: x["id"] for x in parsed["added_tokens"]})
    plain = not parsed.get("normalizer") and (parsed.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and all(x["special"] for x in parsed["added_tokens"])
    separable = plain and not any(re.search(r"\S ", x.decode(errors="replace")) for x in (*first_bytes, *pieces))
    return TokenizerPair(first, second, first_bytes, pieces, separable)


def align(pair: TokenizerPair, texts: list[tuple[str, ...]]) -> dict[str, tuple[int, int, int, bytes, bytes] | None]:
    """Of each word of some texts: n_a, n_b, n_groups, the groups as written, and all links; None where a tokenizer alters it.

    A link is ``a * size of the second vocabulary + b``. Words are aligned one after another,
    as all their tokens end with them.
    """
    every = list(pair.tokens([" ".join(x) for x in texts]))
    altered = [x for x, text in zip(texts, every, strict=True) if not text]
    found = dict.fromkeys(x[0] for x in altered if len(x) == 1)
    if single := [(x,) for text in altered if len(text) > 1 for x in text]:
        found |= align(pair, single)
    tokens = [x for x in every if x]
    if not tokens:
        return found
    words = [x for text, known in zip(texts, every, strict=True) if known for x in text]
    word_ends = np.cumsum([len(x.encode()) + 1 for x in words])
    ids = [np.fromiter(itertools.chain.from_iterable(text[side] for text in tokens), np.int64) for side in (0, 1)]
    ends = [np.cumsum(lengths[x]) for lengths, x in zip(pair.lengths, ids, strict=True)]

    cuts = np.sort(np.concatenate(ends), kind="stable")
    repeated = cuts[1:] == cuts[:-1]
    shared, cuts = cuts[1:][repeated], cuts[np.concatenate((~repeated, [True]))]
    group = [np.searchsorted(shared, x) for x in ends]
    last = [shared[g] == x for g, x in zip(group, ends, strict=True)]
    until = [np.searchsorted(x, shared, "right") for x in ends]
    written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    written[np.arange(len(ids[0])) + np.concatenate(([0], until[1]))[group[0]]] = 2 * ids[0] + last[0]
    written[np.arange(len(ids[1])) + until[0][group[1]]] = 2 * (len(pair.first_bytes) + ids[1]) + last[1]
    written = [pair.written[x] for x in written.tolist()]

    links = ids[0][np.searchsorted(ends[0], cuts)] * len(pair.second_bytes) + ids[1][np.searchsorted(ends[1], cuts)]
    links = links.astype(pair.link_type)
    *sizes, link_ends = (np.searchsorted(x, word_ends, "right") for x in (*ends, shared, cuts))
    at, start = 0, 0
    for word, n_a, n_b, n_groups, end in zip(words, *(np.diff(x, prepend=0).tolist() for x in sizes), link_ends.tolist(), strict=True):
        found[word] = n_a, n_b, n_groups, b"".join(written[at : at + n_a + n_b])[:-1], links[start:end].tobytes()
        at, start = at + n_a + n_b, end
    return found


def added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its weights."""
    found, at = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([x for _, x in counted])).astype(np.int64)


def aligned_texts(texts: DataFrame, first_spec: str, second_model: bytes) -> DataFrame:
    """Rows of distinct texts (text_key, copies, measures, groups_sha256, links) and, per block, of the pairs they link.

    A block's rows of pairs have no text_key; ``links`` holds the pairs and ``weights`` how
    often all documents link each.
    """
    schema = pa.schema(
        [("block", pa.string()), ("text_key", pa.binary()), ("copies", pa.int64()), *((x, pa.int64()) for x in _MEASURES)]
        + [("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("weights", pa.list_(pa.int64()))]
    )

    def rows(**columns) -> pa.RecordBatch:
        size = len(columns["block"])
        return pa.RecordBatch.from_arrays([pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(size, x.type) for x in schema], schema=schema)

    def run(batches):
        pair = tokenizer_pair(first_spec, second_model)
        block, size, held, known = uuid.uuid4().hex, 0, [], {}

        def listed() -> pa.RecordBatch:
            found, weights = added_up(held)
            return rows(block=[block], pairs=[found.astype(np.int64)], weights=[weights])

        for batch, data in chunked(batches, most=CHUNK_BYTES):
            texts = [pair.words(x or "") for x in batch.column("text").to_pylist()]
            if sum(map(len, known)) > WORD_CHARACTERS:
                known.clear()
            new = set(itertools.chain.from_iterable(texts)).difference(known)
            joined = [x for x in new if pair.separable and x and x == x.strip()]
            known |= align(pair, [*itertools.batched(joined, WORDS_TOGETHER), *((x,) for x in new.difference(joined))])
            measures, digests, links = np.zeros((4, len(texts)), np.int64), [""] * len(texts), [b""] * len(texts)
            for k, words in enumerate(texts):
                found = [known[x] for x in words]
                if all(found):
                    *sizes, groups, linked = zip(*found, strict=True)
                    digests[k], links[k] = hashlib.sha256(b";".join(groups)).hexdigest(), b"".join(linked)
                    measures[:, k] = *map(sum, sizes), len(links[k]) // np.dtype(pair.link_type).itemsize
            if measures.any():
                held.append(added_up([(np.frombuffer(b"".join(links), pair.link_type), np.repeat(batch.column("copies").to_numpy(), measures[3]))]))
                if sum(len(x) for x, _ in held[1:]) > max(PAIRS, len(held[0][0])):
                    held = [added_up(held)]
            yield rows(
                block=[block] * len(texts), text_key=batch.column("text_key"), copies=batch.column("copies"),
                groups_sha256=digests, links=links, **dict(zip(_MEASURES, measures, strict=True)),
            )
            size += len(data.data)
            if size >= BLOCK_BYTES and held:
                yield listed()
                block, size, held = uuid.uuid4().hex, 0, []
        if held:
            yield listed()

    columns = "block string, text_key binary, copies long, " + ", ".join(f"{x} long" for x in _MEASURES)
    return texts.select("text", "text_key", "copies").mapInArrow(run, f"{columns}, groups_sha256 string, links binary, pairs array<long>, weights array<long>")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """How often all documents link each pair of tokens (``pair``, ``links``), and whether no pair of its second token has more."""
    counts = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "weights")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.weights").alias("links"))
    counts = stored(counts.withColumn("b", F.col("pair") % second_size), "pairs")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, first_spec: str, second_model: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``first_spec`` is the JSON text of a byte-level BPE tokenizer, ``second_model`` a
    sentencepiece model. Both encode a space and the text; special tokens' strings are plain
    text. Places where tokens of both end cut them into groups; a link is a token of each
    whose bytes overlap. count_sum adds up how often the corpus links the pair of each link,
    and n_best counts the links whose pair is the most frequent of its second token, ties
    included. groups_sha256 is the digest of the groups' ids, written ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those that a tokenizer alters, have zeros and an empty
    digest. Repeated rows count as often as they occur; other columns are not read.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("text_key")
    texts = keyed.groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", key)
    aligned = stored(aligned_texts(texts, first_spec, second_model), "aligned")
    pair = tokenizer_pair(first_spec, second_model)
    second_size, code = len(pair.second_bytes), pair.link_type
    wanted = aligned.where("pairs is not null").select("block", F.explode("pairs").alias("pair"))
    counts = wanted.join(pair_counts(aligned, second_size), "pair")

    def sums(texts: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(pairs["pair"].to_numpy())
        known, links, best = (pairs[x].to_numpy()[order] for x in ("pair", "links", "best"))
        known, totals = known.astype(code), np.empty((2, len(texts)), np.int64)
        for k, linked in enumerate(texts["links"]):
            at = np.searchsorted(known, np.frombuffer(linked, code))
            totals[:, k] = np.count_nonzero(best[at]), links[at].sum()
        return pd.DataFrame({"text_key": texts["text_key"], "n_best": totals[0], "count_sum": totals[1]})

    linked = aligned.where("n_links > 0").select(F.col("block").alias("home"), "text_key", "links")
    summed = linked.groupBy("home").cogroup(counts.groupBy("block")).applyInPandas(sums, "text_key binary, n_best long, count_sum long")
    measured = aligned.where("text_key is not null").select("text_key", "copies", *_MEASURES, "groups_sha256")
    measured = stored(measured.join(summed, "text_key", "left").fillna(0, ["n_best", "count_sum"]), "measures")

    named = stored(keyed.select("doc_id", key), "text_keys")
    common = F.col("copies") * COMMON_SHARE > named.count()
    frequent = measured.where(common)
    rare = named.join(F.broadcast(frequent.select("text_key")), "text_key", "left_anti").join(measured.where(~common), "text_key")
    found = rare.unionByName(named.join(F.broadcast(frequent), "text_key"))
    return found.select("doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256")
