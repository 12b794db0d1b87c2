"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from closingbell.llm import crf, grammar, language, mixing, ngram_join, phrase_index, quality_model, quality_rules, secrets, sharding, substrings, warc
from closingbell.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, set_key string, score string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts():
    """Made-up documents: random words, near and exact copies, shared passages, and odd rows."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(400)]
    base = [[pick.choice(vocabulary) for _ in range(pick.randint(20, 160))] for _ in range(12)]
    found = [" ".join(x) for x in base]
    for x in base[:6]:
        for _ in range(6):
            copy = list(x)
            for _ in range(pick.randint(1, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            found.append(" ".join(copy))
    found += [found[0], found[0].upper(), " ".join(base[1] + base[2]), "one two three", "One two THREE", "one two", "", " \n\t", None, "é" * 80, "x" * 300 + "\n" + found[3]]
    found.append(" ".join(pick.choice(vocabulary) for _ in range(6000)))
    found.append(found[-1] + " end")
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 3 else None, None if k % 7 == 0 else f"s{k % 5 % 3}", None, "clash", "clash", "clash") for k, t in enumerate(texts())]
    rows += [rows[4], (None, rows[5][1], *rows[5][2:]), (3, "another text of the same id", *rows[5][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_text(rows):
    return sorted(tuple(map(str, r)) for r in rows)


def groups_of_all_pairs(plain, size, percent):
    """Compares every set with every other."""
    sets = []
    for _, text in plain:
        own = words(lower(text))
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [min((plain[k][0] for k, g in enumerate(group) if g == own and plain[k][0] is not None), default=None) for own in group]
    return [(i, len(s), None if i is None else low) for (i, _), s, low in zip(plain, sets, ids, strict=True)]


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_are_the_components_of_all_pairs(docs, plain, size, percent):
    found = ngram_join.near_duplicate_groups(docs, size, percent)
    assert as_text(found.select("doc_id", "n_shingles", "component_id").collect()) == as_text(groups_of_all_pairs(plain, size, percent))


def test_large_groups_of_near_copies_lose_no_link(spark):
    """Made-up copies around the threshold, more of them than make a token crowded, and no row twice."""
    pick = random.Random(21)
    vocabulary = [f"w{k}" for k in range(900)]
    texts = []
    for changes, copies in ((1, 60), (4, 70), (7, 50)):
        base = [pick.choice(vocabulary) for _ in range(150)]
        for _ in range(copies):
            copy = list(base)
            for at in pick.sample(range(150), pick.randint(0, changes)):
                copy[at] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    plain = list(enumerate(dict.fromkeys(texts)))
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(plain, "doc_id long, text string"), 4, 85)
    expected = groups_of_all_pairs(plain, 4, 85)
    assert len({x[2] for x in expected}) < len(plain) / 2
    assert as_text(found.select("doc_id", "n_shingles", "component_id").collect()) == as_text(expected)


def test_one_document_of_each_group_stays(docs, plain):
    kept = ngram_join.one_of_each_group(docs)
    groups = ngram_join.near_duplicate_groups(docs)
    wordless = groups.where("group_key is null").count()
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("group_key").where("group_key is not null").distinct().count() + wordless


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_benchmark_windows_that_occur(spark, docs, plain):
    source = words(plain[0][1] or "") + words(texts()[0])
    items = [(1, " ".join(source[:20])), (2, "One, two!"), (2, "three"), (3, None), (4, "..."), (5, " ".join(words(texts()[1])[5:18]))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        own = pattern.findall(lower(text))
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(item)
    expected = []
    for doc_id, text in plain:
        own, hit, found = pattern.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(own) - size + 1):
                if names := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        expected.append((doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = phrase_index.contamination(docs, benchmark)
    assert as_text(got.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()) == as_text(expected)
    flagged = sum(x[-1] for x in expected)
    assert flagged and phrase_index.without_benchmark(docs, benchmark).count() == len(plain) - flagged


def test_words_out_of_place_are_near_matches(spark):
    passage = [f"w{k}" for k in range(13)]
    moved = [*passage[:6], "other", *passage[6:]]
    docs = spark.createDataFrame([(1, " ".join(moved))], "doc_id long, text string")
    row = phrase_index.contamination(docs, spark.createDataFrame([(9, " ".join(passage))], "item_id long, text string")).first()
    assert (row.n_hit, row.near_items) == (0, [9])


def test_repeated_passages_go_from_later_documents(docs, plain):
    named = [((1 << 63) - 1 if i is None else i, i, (t or "").encode()) for i, t in plain]
    first = {}
    for order, _, raw in named:
        for k in range(len(raw) - 49):
            first[raw[k : k + 50]] = min(order, first.get(raw[k : k + 50], order))
    expected = []
    for order, doc_id, raw in named:
        gone = {k + x for k in range(len(raw) - 49) if first[raw[k : k + 50]] < order for x in range(50)}
        kept = bytes(x for k, x in enumerate(raw) if k not in gone)
        expected.append((doc_id, len(raw), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    assert as_text(substrings.without_repeats(docs).drop("kept").collect()) == as_text(expected)


def test_phrases_shorter_than_a_window_send_no_passages(spark, monkeypatch):
    kept = {}

    def counted(df, label, store=substrings.stored):
        rows = store(df, label)
        kept[label] = rows.count()
        return rows

    monkeypatch.setattr(substrings, "stored", counted)
    pick = random.Random(3)
    letters = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(80)]
    rows = [(k, letters[2 * k] + "a phrase of thirty common bytes"[:30] + letters[2 * k + 1]) for k in range(40)]
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.n_removed for r in found) == 0 and kept["passages"] == 0


def test_archives_give_back_every_payload(spark):
    seam = "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "u", seam * 9), (2, "u\r\nX: 1", None), (3, None, "é" * 1000), (3, None, "é" * 1000), (None, "x", "é" * 1000), (4, "x", "\r\n\r\n"), (5, "x", "é" * 1000), (6, "x", "\r\n"), (7, "", seam[4:])]
    expected = []
    for page, _, html in pages:
        raw = (html or "").encode()
        revisit = len(raw) > 1999 and page != 3
        expected.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    for most in (7, 64, 65536):
        assert as_text(warc.archive_round_trip(frame, most).collect()) == as_text(expected)
    assert warc.archive_round_trip(frame.limit(0)).count() == 0


def test_chunks_carry_the_digest_so_far(spark, tmp_path):
    """One byte of each archive is changed on purpose."""
    for name, text in (("short", "abc" * 20 + "!"), ("long", "abc" * 100 + "!")):
        folder, changed = tmp_path / name, tmp_path / f"{name}-changed"
        warc.write_archives(spark.createDataFrame([(1, "u", text)], "page_id long, url string, html string"), str(folder), 64)
        chunks = sorted((int(r.headers.get("WARC-Segment-Number", 1)), r.block, r.headers["X-Digest-So-Far"]) for r in warc.read_chunks(spark, str(folder)).collect())
        assert [x[2] for x in chunks] == ["sha256:" + hashlib.sha256("".join(x[1] for x in chunks[: k + 1]).encode()).hexdigest() for k in range(len(chunks))]
        changed.mkdir()
        for part in folder.glob("part-*"):
            (changed / part.name).write_bytes(part.read_bytes().replace(b"!", b"?"))
        with pytest.raises(Exception, match="digest is not the one stated"):
            warc.read_payloads(spark, str(changed)).collect()


def test_mix_meets_the_targets_of_all_sources(docs):
    mixed = mixing.mix_sources(mixing.sized_documents(docs.drop("size"))).cache()
    total = mixed.agg(F.sum("size")).first()[0]
    rows = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in rows) - 1.5 * total) < 1e-6
    assert all(abs(r.taken - r.target) <= 2 * mixing.BLOCK_WORDS and r.target <= 2 * r.size + 1e-6 for r in rows)
    assert mixed.where("taken > 2 * size").isEmpty()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_apportioned_seats_have_the_highest_quotients(spark):
    weights = [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", 0.4), ("e", 0.0)]
    for seats in (0, 1, 7, 10, 33):
        quotients = sorted(((w / (k - 0.5), key) for key, w in weights if w for k in range(1, seats + 1)), key=lambda x: (-x[0], x[1]))
        expected = collections.Counter(key for _, key in quotients[:seats])
        frame = spark.createDataFrame([("g", key, w, seats) for key, w in weights], "g string, key string, weight double, seats long")
        assert {r.key: r.quota for r in mixing.apportion(frame, "g", "key", "weight", "seats").collect()} == {key: expected[key] for key, _ in weights}


def test_shards_are_near_equal_and_slots_gapless(spark):
    pick = random.Random(1)
    rows = [(k, "y" * pick.randint(0, 400), pick.choice(["en", None]), pick.choice(["a", "a", "b", None])) for k in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = sharding.sharded_texts(frame, 7).groupBy("shard").agg(F.sum(F.octet_length("text") + 8).alias("bytes"), F.count("*").alias("rows"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    mean = sum(r.bytes for r in shards) / 7
    assert len(shards) == 7 and all(abs(r.bytes - mean) < 0.05 * mean and r.rows == r.slots == r.last + 1 for r in shards)


def test_names_rank_by_all_their_characters(spark):
    names = [f"https://example.org/{k % 40:03d}" for k in range(200)] + [None, "", "é"]
    frame = spark.createDataFrame([(x, 1) for x in names], "source string, other int").repartition(7)
    places = {x: k for k, x in enumerate(sorted({x for x in names if x is not None}))} | {None: -1}
    assert {(r.source, r.rank) for r in sharding.with_text_rank(frame, "source", "rank").collect()} == set(places.items())


def test_large_inputs_are_dealt_over_several_parts(docs, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 10)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    shards = sharding.sharded_texts(docs, 3).groupBy("shard").agg(F.count("*").alias("rows"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r.rows == r.slots == r.last + 1 for r in shards) and sum(r.rows for r in shards) == docs.count()
    mixed = mixing.mix_sources(mixing.sized_documents(docs.drop("size")))
    rows = mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= (2 + (r.size / 500) ** 0.5) * mixing.BLOCK_WORDS for r in rows)


def test_rule_counts(docs, plain):
    expected = []
    for doc_id, text in plain:
        own, runs, covered, seen, repeated = words(text), None, set(), set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        runs = collections.Counter(zip(own, own[1:], own[2:], strict=False))
        for k, run in enumerate(zip(own, own[1:], own[2:], strict=False)):
            covered |= {k, k + 1, k + 2} if runs[run] > 1 else set()
        expected.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered), len(own) < 50 or 2 * len(covered) > len(own)))
    found = quality_rules.apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert as_text(found.collect()) == as_text(expected)


def test_fixed_secrets_and_a_learned_one(spark):
    """All credentials are made up."""
    pick = random.Random(2)
    def key(n):
        return "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))

    rows = [(k, f"plain words here token = '{key(40)}' and building-block-number-{k} then") for k in range(60)]
    loose = key(40)
    rows += [(100, f"ééé password: abc AKIA{'Q7' * 8} {'0a' * 16}"), (101, f"see {loose} there"), (102, None), (103, "the-quick-brown-fox-2024 jumps")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.spans] for r in secrets.find_secrets(frame, secrets.learn_grammar(frame)).collect()}
    assert found[100] == [("access", 18, 38), ("hex", 39, 71)]
    assert found[101] == [("learned", 4, 44)]
    assert found[102] == found[103] == []


def test_long_and_dotted_secrets_are_found_whole(spark):
    """All credentials are made up."""
    pick = random.Random(8)
    def key(n):
        return "".join(pick.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))

    def spans(example):
        rows = [(k, f"the building-block-number-{k} has token = '{example()}' then") for k in range(200)]
        rows += [(900, f"see {key(3000)} there"), (901, f"see {key(40)}.{key(120)}.{key(43)}. Then"), (902, f"see ...{key(40)}"), (903, f"{key(40)}.{'0a' * 16}.{key(50)}")]
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        found = secrets.find_secrets(frame, secrets.learn_grammar(frame)).where("doc_id >= 900").orderBy("doc_id").collect()
        return [[tuple(x) for x in r.spans] for r in found]

    others = [[("learned", 7, 47)], [("learned", 0, 40), ("hex", 41, 73), ("learned", 74, 124)]]
    assert spans(lambda: key(40)) == [[("learned", 4, 3004)], [("learned", 4, 44), ("learned", 45, 165), ("learned", 166, 209)], *others]
    assert spans(lambda: ".".join(key(pick.randint(20, 150)) for _ in range(3)))[1] == [("learned", 4, 209)]


def test_secrets_of_letters_alone_and_short_ones_are_found(spark):
    """All credentials are made up."""
    pick = random.Random(12)
    def some(letters, n):
        return "".join(pick.choice(letters) for _ in range(n))

    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz"
    rows = [(k, f"{some('aeioulnrst', 9)} {some('aeioulnrst', 12)} token = '{some(mixed, 40)}' follows") for k in range(200)]
    letters, short = some(mixed, 40), "QzWxKvGhTyPm"
    rows += [(900, f"see {letters} there"), (901, f"see {short} there"), (902, f"see {some('aeioulnrst', 14)} there")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(frame, secrets.learn_grammar(frame)).where("doc_id >= 900").orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.spans] for r in found] == [[("learned", 4, 44)], [("learned", 4, 16)], []]


def test_grammar_examples_are_as_varied_as_all_strings(spark, monkeypatch):
    """The credentials are made up."""
    rows = [(f"{'0' if k % 10 == 0 else 'x'}-ordinary-{k} token={'A' if k % 10 == 0 else 'z'}{k:020d}",) for k in range(6000)]
    learned = []
    monkeypatch.setattr(secrets, "learn", lambda examples: learned.append(list(examples)) or grammar.learn(examples))
    secrets.learn_grammar(spark.createDataFrame(rows, "text string"), most=100)
    assert [len(x) for x in learned] == [100, 100]
    assert all(sum(x[0] in "0A" for x in examples) < 30 for examples in learned)


def test_automaton_prefers_its_own_format():
    learned = grammar.learn([f"ab-{k:04d}" for k in range(0, 10000, 37)])
    assert learned.cost_per_character("ab-1234") < 0.5 * learned.cost_per_character("1234-ab")


def test_quality_is_learned_on_held_out_documents(spark):
    pick = random.Random(4)
    rows = [(k, " ".join(("".join(pick.choice("abcdef") for _ in range(5)) + ("" if k % 2 else "$$$")) for _ in range(60)), k % 2) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_quality(frame.drop("quality"), frame.drop("text"))
    scored = quality_model.with_quality(frame, model).where(quality_model.held_out(F.col("doc_id")))
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("quality")).isEmpty() and not scored.isEmpty()


def test_chances_of_labels_are_those_of_all_paths():
    random_numbers = np.random.default_rng(5)
    scores, moves = random_numbers.normal(size=(2, 5, 3)), random_numbers.normal(size=(3, 3))
    used = np.arange(5) < np.array([[5], [3]])
    scores[~used] = 0
    chance, pairs = crf.marginals(scores, used, moves)
    expected, expected_pairs = np.zeros_like(chance), np.zeros_like(moves)
    for chain, length in enumerate(used.sum(axis=1)):
        paths = list(itertools.product(range(3), repeat=int(length)))
        weights = np.exp([sum(scores[chain, k, x] for k, x in enumerate(p)) + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        for path, weight in zip(paths, weights / weights.sum(), strict=True):
            for k, label in enumerate(path):
                expected[chain, k, label] += weight
            for a, b in itertools.pairwise(path):
                expected_pairs[a, b] += weight
    assert np.allclose(chance[used], expected[used]) and np.allclose(pairs, expected_pairs)


def test_fitting_in_blocks_changes_nothing(monkeypatch):
    random_numbers = np.random.default_rng(6)
    features, labels = random_numbers.integers(-1, 50, (40, crf.CHAIN_WORDS, 4)), random_numbers.integers(0, 3, (40, crf.CHAIN_WORDS))
    features[:, :, 0] = np.abs(features[:, :, 0])
    whole = crf.fit(features, labels, 3, 50)
    monkeypatch.setattr(crf, "BLOCK_NUMBERS", 1000)
    parts = crf.fit(features, labels, 3, 50)
    assert np.allclose(whole.weights, parts.weights) and np.allclose(whole.transitions, parts.transitions)


def test_language_of_words_in_context(spark):
    pick = random.Random(6)
    def make(letters):
        return " ".join("".join(pick.choice(letters) for _ in range(pick.randint(2, 8))) for _ in range(40))

    rows = [(k, make("abcdefg" if k % 2 else "efghijké"), "xx" if k % 2 else "yy") for k in range(300)] + [(900, None, "xx"), (901, "12 34 ...", "yy"), (902, "— “”", "yy")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.with_language(frame, language.fit_languages(frame)).where(language.held_out(F.col("doc_id")) | (F.col("doc_id") > 899)).collect()
    assert all(r.lang_pred == ("und" if r.doc_id > 899 else r.lang) and 0 <= r.score <= 1 for r in found)


def test_language_of_long_words_unspaced_runs_and_short_texts(spark):
    """All texts are made up."""
    pick = random.Random(7)
    def some(letters, n):
        return "".join(pick.choice(letters) for _ in range(n))

    def long_words(letters):
        return " ".join(f"{some('klmnop', 8)}{some(letters, 9)}{some('klmnop', 3)}" for _ in range(20))

    def unspaced(letters):
        return "。".join("今天" + some("山水火木", 4) + some(letters, 30) + "天今" for _ in range(3))

    kinds = {"aa": lambda: long_words("abcd"), "bb": lambda: long_words("efgh"), "cc": lambda: unspaced("東西南北"), "dd": lambda: unspaced("春夏秋冬"), "ee": lambda: f"{some('uvw', 5)} {some('uvw', 4)}"}
    rows = [(k, kinds[lang](), lang) for k, lang in enumerate(sorted(kinds) * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.with_language(frame, language.fit_languages(frame)).where(language.held_out(F.col("doc_id"))).collect()
    assert {r.lang for r in found} == set(kinds)
    assert [r for r in found if r.lang_pred != r.lang] == []


def test_empty_tables_give_empty_results(spark, empty):
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    results = [
        ngram_join.near_duplicate_groups(empty), ngram_join.one_of_each_group(empty), phrase_index.contamination(empty, items), substrings.without_repeats(empty),
        mixing.mixed_documents(empty), sharding.sharded_texts(empty.drop("size")), quality_rules.apply_rules(empty), secrets.find_secrets(empty, secrets.learn_grammar(empty)),
        quality_model.with_quality(empty, quality_model.fit_quality(empty, labels), "quality"), language.with_language(empty.drop("score"), language.fit_languages(empty)),
    ]
    assert [x.count() for x in results] == [0] * len(results)
