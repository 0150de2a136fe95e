"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import collections
import hashlib
import itertools
import math
import os
import random
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cinelytics.llm import (
    decontaminate,
    jobs,
    language_model,
    mixture,
    repeats,
    secrets,
    simhash,
    token_store,
    toxicity,
    url_lists,
    vector_search,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, position string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ti") for b in ("", "dan", "vor", "pel", "zim", "quo")]


def prose(seed: int, n: int) -> str:
    """Made-up words without meaning."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = prose(99, 60)
    long = prose(5, 30_000)
    return {
        1: prose(1, 80), 2: None, 3: "", 4: " \n\t ", 5: prose(1, 80), 6: long, 7: prose(7, 40) + " " + shared,
        8: shared + "\nÉté " + prose(8, 30), 9: "a" * 500, 10: prose(10, 80) + " x", 11: prose(10, 80) + " y",
        12: "one", 13: "  Two  words \n\n\n end  ", 14: "<|endoftext|>  odd", 15: long[1000:3000],
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", f"s{i % 3}" if i % 5 else None, len(t or ""), "clash", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trips_and_reads_ranges():
    rng = np.random.default_rng(0)
    for ids in (
        rng.integers(0, 50_000, 20_000), np.zeros(5), np.array([2**32 - 1, 0, 7]), np.arange(4097), rng.integers(0, 9, 4096),
    ):
        ids = ids.astype(np.uint32)
        packed = token_store.pack(ids)
        assert (token_store.unpack(packed) == ids).all()
        assert (token_store.unpack(packed, 2, 4100) == ids[2:4100]).all()


def test_token_store_holds_what_the_tokenizer_says(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_store(docs, str(tmp_path / "store"), file)
    found = {r.doc_id: r for r in token_store.read_documents(spark, str(tmp_path / "store")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(file)
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), doc_id
        start += len(ids)
    token_store.write_store(empty(spark), str(tmp_path / "none"), file)
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_token_store_keeps_the_training_order(spark, docs, tmp_path):
    mixture.mix(docs).write.parquet(str(tmp_path / "mix"))
    mixed = spark.read.parquet(str(tmp_path / "mix"))
    placed = mixture.place(docs).select("doc.doc_id", F.explode("positions").alias("at"))
    want = [r.doc_id for r in placed.orderBy("at", "doc_id").collect()]
    assert want != sorted(want)
    listed = corpus_pipeline.store_tokens(spark, mixed, "")
    assert [r.doc_id for r in listed.orderBy("start").collect()] == want


def test_repeats_match_a_scan_for_earlier_strings(spark, docs, texts):
    seen: set[bytes] = set()
    extra = [(None, texts[1]), (None, "x" + texts[7]), (7, texts[10] + "!"), (13, texts[13])]
    more = spark.createDataFrame(extra, "doc_id bigint, text string")
    found: dict = {}
    for r in repeats.remove_repeats(docs.select("doc_id", "text").union(more)).collect():
        found.setdefault((r.doc_id, r.n_bytes), []).append(r)
    in_order = sorted([*texts.items(), *extra], key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    assert sum(map(len, found.values())) == len(in_order)
    for doc_id, text in in_order:
        text = (text or "").encode()
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - 99):
            string = text[at : at + 100]
            if string in seen:
                covered[at : at + 100] = True
            seen.add(string)
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        assert any(r.kept == kept and sum(b - a for a, b in r.removed) == covered.sum() for r in found[doc_id, len(text)]), doc_id
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_texts_that_share_only_a_line_keep_it(spark):
    # Made-up texts around one line under 100 bytes; 32 bits of their chunks' hashes are equal.
    line = "Licensed under the terms of the example licence, version 2.0; see NOTICE for it"
    texts = [
        f"ltviwwybgqy avgwsyw lvwfebqyfziibbpiiyxy{line}wwknixchukhphvrzrsmihkxmvvlbunmugwlmkgzk",
        f"uf kvlzdydgukhkqpjkjnufjjpusdjhyazyfjzos{line}smuyvscgudzlgsmwshpglnbfdsigqubbdhl mdwh",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(docs).collect()} == dict(enumerate(texts))


def test_common_anchors_change_nothing(spark, monkeypatch):
    line = prose(3, 25)
    rows = [(i, f"{prose(i, 6)} {line} {prose(i + 500, 6)}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def digest():
        return {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in repeats.remove_repeats(docs).collect()}

    monkeypatch.setattr(repeats, "HOT_TIMES", 10**9)
    plain = digest()
    monkeypatch.setattr(repeats, "HOT_TIMES", 1)
    monkeypatch.setattr(repeats, "HOT_SHARE", 1)
    assert digest() == plain
    assert len(set(plain.values())) == 200


def test_simhash_groups_match_all_pairs(spark, docs, texts):
    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


def test_probes_of_fingerprints_are_not_broadcast(spark):
    nodes = spark.createDataFrame([(1, 7), (2, 3), (3, -1)], "node bigint, fp bigint")
    linked = simhash.links(nodes)
    assert {(r.a, r.b) for r in linked.collect()} == {(2, 1)}
    assert "Broadcast" not in linked._jdf.queryExecution().executedPlan().toString()


def test_unlike_rows_stay_whatever_their_id(spark):
    rows = [(None, prose(1, 90), "a"), (None, prose(2, 90), "b"), (4, prose(3, 90), "c"), (4, prose(4, 90), "d"), (5, prose(1, 90), "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect()) == ["b", "c", "d", "e"]
    assert simhash.keep_one_of_each(empty(spark)).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 4, 7])
def test_links_miss_no_pair_within_the_distance(spark, bits):
    rng = random.Random(bits)
    prints = [rng.getrandbits(64) for _ in range(20)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 8))) for p in prints for _ in range(6)]
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "node bigint, fp bigint")
    want = {(a, b) for a in range(len(prints)) for b in range(a) if 1 <= (prints[a] ^ prints[b]).bit_count() <= bits}
    assert {(r.a, r.b) for r in simhash.links(nodes, bits).collect()} == want


def test_long_chains_are_one_component(spark):
    chain = spark.range(1, 300).select((F.col("id") * 7 % 300).alias("x"), ((F.col("id") - 1) * 7 % 300).alias("y"))
    edges = chain.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    assert {r.root for r in simhash.components(edges).collect()} == {0}


def test_leaks_survive_substitutions_and_clean_documents_stay(spark):
    items = {i: prose(1000 + i, 15 + i) for i in range(8)}
    rows, want = [(100, None), (101, ""), (102, prose(5, 20_000))], set()
    for i, text in items.items():
        words = text.split()
        words[4], words[9] = "changed", "other"
        rows.append((i, f"{prose(i, 30)} {' '.join(words).upper()} {prose(i + 50, 30)}"))
        rows.append((50 + i, " ".join(words[:7]) + " " + prose(i + 90, 60)))
        want.add((i, i))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tests = spark.createDataFrame([*items.items(), (90, None), (91, "no match")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs.union(docs), tests).collect()} == want
    kept = decontaminate.without_leaks(docs, tests)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {i for i, _ in want}
    assert decontaminate.leaks(docs.limit(0), tests).count() == decontaminate.leaks(docs, tests.limit(0)).count() == 0


def test_leaks_of_items_of_any_length_match_all_windows(spark):
    rng = random.Random(7)
    items = {i: [f"w{i}x{k}" for k in range(1 + i % 20)] for i in range(60)}
    docs = {}
    for i, words in items.items():
        for copy in range(4):  # with up to three words changed
            changed = [w if k not in rng.sample(range(len(words)), min(len(words), copy)) else f"c{k}" for k, w in enumerate(words)]
            docs[i * 10 + copy] = prose(i, 20).split() + changed + prose(i + 1, rng.choice((0, 15))).split()

    def leaked(doc: list[str], item: list[str]) -> bool:
        size = min(len(item), 13)
        return any(
            sum(a == b for a, b in zip(doc[d : d + size], item[i : i + size])) >= 0.8 * size
            for i in range(len(item) - size + 1) for d in range(len(doc) - size + 1)
        )

    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert found == {(d, i) for d in docs for i in items if leaked(docs[d], items[i])}
    longer = decontaminate.leaks(table(docs, "doc_id"), table(items, "item_id"), least_words=5).collect()
    assert {(r.doc_id, r.item_id) for r in longer} == {(d, i) for d, i in found if len(items[i]) >= 5}


def test_every_mask_set_covers_all_substitutions():
    for length in range(1, 13):
        changed = length - math.ceil(0.8 * length)
        for places in itertools.combinations(range(length), changed):
            assert any(not set(mask) & set(places) for mask in decontaminate.short_masks(length)), (length, places)


def test_mixture_meets_targets_and_keeps_columns(spark, docs):
    rows = [(i, prose(i, 20 + i % 50), "abcd"[i % 4] if i % 9 else None) for i in range(900)] + [(900, prose(1, 300), "tiny")]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    placed = mixture.place(many).select("doc.source", "size", "source_size", "target", "passes", "positions").toPandas()
    by = placed.assign(taken=placed["size"] * placed.passes).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first", "size": "sum"}
    )
    assert (by.source_size == by["size"]).all() and by.target.sum() == pytest.approx(by["size"].sum())
    assert ((by.taken - by.target).abs() <= 40).drop("tiny").all() and by.target["tiny"] <= 900
    assert placed.passes.max() <= 3 and all(0 <= p <= 1 for ps in placed.positions for p in ps)
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixture.mix(empty(spark)).count() == 0


def test_words_taken_are_those_of_the_written_mix(spark, tmp_path):
    rows = [(i // 2, prose(i, i % 40), "abc"[i % 3] if i % 7 else None) for i in range(300)] + [(None, None, "tiny"), (7, prose(1, 9), "tiny")]
    many = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    many.write.parquet(str(tmp_path / "in" / "documents.parquet"))
    found = jobs.source_mixture(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "mix")).collect()
    mixed = spark.read.parquet(str(tmp_path / "mix"))
    in_mix = collections.Counter()
    for r in mixed.select("doc.doc_id", "doc.text").collect():
        in_mix[r.doc_id] += len((r.text or "").split())
    taken = collections.Counter()
    for r in found:
        taken[r.doc_id] += r.taken
        assert r.taken == r["size"] * len(r.positions)
    assert taken == in_mix and len(found) == len(rows)
    placed = mixture.place(many).select("doc.doc_id", "size", "source_size", "target", "positions").collect()
    assert sorted(map(repr, placed)) == sorted(repr(r) for r in spark.createDataFrame(found).select(placed[0].__fields__).collect())


def test_a_source_weighted_late_comes_late(spark):
    rows = [(i, prose(i, 20), "ab"[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    early_late = lambda rank: F.when(rank == 0, F.array(F.lit(3.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0), F.lit(4.0)))
    placed = mixture.place(docs, early_late).select("doc.source", F.explode("positions").alias("at")).toPandas()
    assert placed[placed.source == "b"]["at"].min() >= 0.5
    assert (placed[placed.source == "a"]["at"] < 0.5).mean() == pytest.approx(0.75, abs=0.03)


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: np.round(rng.normal(0, 0.3, 24), 2).tolist() for i in range(700)}
    vectors[3] = vectors[4] = vectors[50]
    odd = [(900, None), (950, [math.nan] * 24), (1000, [None] * 24), (1050, [math.inf] * 24), (1100, [0.5]), (None, [0.1] * 24)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 700, 50):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in vector_search.search(table, F.col("vec_id") % 50 == 0).collect()} == want
    assert vector_search.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_search_drops_candidates_before_the_last_dimensions():
    rng = np.random.default_rng(8)
    queries, columns = np.floor(256 * rng.normal(0, 0.125, (40, 64))), np.floor(256 * rng.normal(0, 0.125, (64, 4000)))
    scores = queries @ columns
    to_beat, left = np.sort(scores, axis=1)[:, -5], []
    found = vector_search.surviving(queries, columns, [slice(d, d + 8) for d in range(0, 64, 8)], to_beat, left)
    assert len(found[0]) == 200 and (found[2] == scores[found[0], found[1]]).all()
    assert left == sorted(left, reverse=True) and left[5] < 0.3 * scores.size and left[6] < 0.1 * scores.size


def test_language_model_counts_exactly_and_beats_independent_words(spark, docs, texts):
    rows = [(i, " ".join(f"{w} {w}x" for w in prose(i, 60).split())) for i in range(100, 400)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = {r.doc_id: r for r in language_model.score(both).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in [*texts.items(), *rows]}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = collections.Counter(w for i, t in tokens.items() if i not in held for w in t)
    whole = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for i, t in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known) == (i in held, len(t), sum(counts[w] > 0 for w in t))
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - whole for w in t))
    later = [found[i] for i in held if i >= 100]
    assert sum(r.score for r in later) > sum(r.base_score for r in later)
    assert language_model.score(both.limit(0)).count() == 0


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(2)
    one, two, total = language_model.normalised([rng.normal(0, 1, (30, 16)) for _ in range(3)] + [rng.normal(0, 1, 30)])
    sums = (10.0 ** (one[:, None] + two[None] + total[:, :, None])).sum(2)
    assert np.allclose(sums, 1, atol=1e-4)


def test_toxicity_is_learned_and_seen_through_disguises(spark):
    # Made-up insults: "grobnak" and "vilemort" mark toxic documents.
    bad = ["grobnak", "vilemort"]
    rows = [(i, prose(i, 60) + (f" {bad[i % 2]} {prose(i + 9, 5)} {bad[i // 2 % 2]}" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (500, None), (501, ""), (None, "text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    disguised = ["grobnak", "gr0bn4k", "g r o b n a k", "grooobnak", "plain kadan words"]
    asked = spark.createDataFrame([(i, f"{prose(i, 20)} {w} {prose(i + 7, 20)}") for i, w in enumerate(disguised)], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(asked, model).collect()}
    assert all(scores[i] >= 0.3 for i in range(4)) and scores[4] < 0.3, scores
    held = toxicity.score(docs, model).where(toxicity.held_out()).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in held if r.doc_id < 500)
    kept = toxicity.without_toxic(docs, model)
    assert {500, 501, None} <= {r.doc_id for r in kept.collect()}
    nothing = toxicity.train(docs.limit(0), labels)
    assert all(0 <= r.score <= 1 for r in toxicity.score(docs, nothing).collect())


def test_restoring_takes_time_in_proportion_to_a_token():
    rng = random.Random(9)
    model = np.log(np.random.default_rng(1).dirichlet(np.ones(toxicity.SYMBOLS), (toxicity.SYMBOLS,) * 2))
    for letters in ("abcdefghijklmnopqrstuvwxyz0123456789+/", "a b 1 0 "):
        token = "".join(rng.choice(letters) for _ in range(300))
        assert len(toxicity.restore(token, model)) > 100
        started = time.process_time()
        toxicity.restore(token * 100, model)
        short = time.process_time() - started
        toxicity.restore(token * 1000, model)
        assert time.process_time() - started - short < 25 * short


def test_every_disguise_is_decoded(spark):
    # Made-up insults: "grobnat" and the short "zug" mark toxic documents.
    rows = [(i, prose(i, 60) + (f" {('grobnat', 'zug')[i // 4 % 2]} {prose(i + 9, 5)}" if i % 4 == 0 else "")) for i in range(800)]
    rows += [(i, f"{prose(i, 20)} grobnat {prose(i, 20)} zug") for i in range(800, 840)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 800)) for i, _ in rows], "doc_id bigint, toxic int")
    scorer = toxicity.train(docs, labels).scorer()
    disguised = [
        "grobna7", "9robnat", "ggrobnaat", "g  r  o  b  n  a  t", "g r 0 b n @ t", "g/r/o/b/n/a/t", "g|r|o|b|n|a|t",
        "g, r, o, b, n, a, t", "zug", "zu9", "zuug", "z u g",
    ]
    scores = {w: scorer(f"{prose(1, 20)} {w} {prose(2, 20)}") for w in disguised}
    assert min(scores.values()) >= 0.3, scores
    assert scorer(f"{prose(1, 20)} kaddan so! {prose(2, 20)}") < 0.3


def test_urls_are_judged_by_the_list_of_their_day(spark):
    entries = spark.sql("""SELECT * FROM VALUES ('Bad.example', true, timestamp'2024-01-10'), ('bad.example', false, timestamp'2024-02-10'),
        ('ok.example/ads', true, timestamp'2024-01-01'), (null, true, timestamp'2024-01-01'), ('x', true, null) AS t(pattern, listed, at)""")
    captures = spark.sql("""SELECT *, 'clash' AS pattern FROM VALUES (1, 'http://a.bad.example/x', timestamp'2024-01-09'),
        (2, 'http://a.bad.example:80/x', timestamp'2024-01-10'), (3, 'HTTPS://BAD.example', timestamp'2024-02-10'),
        (4, 'http://ok.example/ads/1?q', timestamp'2024-03-01'), (5, 'http://ok.example/adsl', timestamp'2024-03-01'),
        (6, null, timestamp'2024-03-01'), (7, 'no url', null), (2, 'http://a.bad.example:80/x', timestamp'2024-01-10') AS t(page_id, url, fetched_at)""")
    found = url_lists.check_captures(captures, entries).collect()
    assert sorted(r.page_id for r in found if r.blocked) == [2, 2, 4] and len(found) == 8
    assert {r.pattern for r in found} == {None, "bad.example", "ok.example/ads"}
    assert url_lists.check_captures(captures.limit(0), entries).count() == 0


def test_secrets_are_told_from_digests(spark, docs):
    # Made-up values; none opens anything.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(digest(i), f"{prose(i, 4)} " + ('token = "' if i % 2 else "commit "), '" ' if i % 2 else " ", i % 2 == 1) for i in range(300)]
    findings = spark.createDataFrame([*rows, (None, "", "", True), ("x1", None, None, None)], "value string, before string, after string, is_secret boolean")
    asked = [(i, f'{prose(i, 30)} {"token = " if i % 2 else "commit "}{chr(34) * (i % 2)}{digest(i + 999)}{chr(34) * (i % 2)} {prose(i, 9)}') for i in range(1000, 1040)]
    found = secrets.scan(docs.select("doc_id", "text").union(spark.createDataFrame(asked, "doc_id bigint, text string")), findings)
    judged = {r.doc_id: r.is_secret for r in found.where("doc_id >= 1000").collect()}
    assert judged == {i: i % 2 == 1 for i in range(1000, 1040)}


def test_one_sided_or_missing_findings_name_no_secret(spark, docs):
    schema = "value string, before string, after string, is_secret boolean"
    asked = spark.createDataFrame([(1, 'token = "abc123def456ghi789"')], "doc_id bigint, text string")
    for rows in ([], [("abc", "x ", " ", False)], [("abc", "x ", " ", True)]):
        assert [r.is_secret for r in secrets.scan(asked, spark.createDataFrame(rows, schema)).collect()] == [False]
    both = spark.createDataFrame([("abc", "x ", " ", False), ("k9$x", 'key="', '"', True)], schema)
    assert secrets.scan(asked.limit(0), both).count() == 0 and secrets.scan(docs.union(docs), both).count() >= 0


def test_secrets_of_any_length_and_characters_are_judged(spark, docs):
    # Made-up values; none opens anything.
    rng = random.Random(4)
    password = lambda: "".join(rng.choice("abcdeXYZQ23456789&$#!") for _ in range(rng.randint(8, 20)))
    rows = [(password(), f"{prose(i, 4)} password = \"", '" ', True) for i in range(200)]
    rows += [(rng.choice(WORDS), f"{prose(i, 4)} " + ("note: ", "password: ")[i % 2], " ", False) for i in range(200)]
    findings = spark.createDataFrame(rows, "value string, before string, after string, is_secret boolean")
    lines = {
        'password = "Tr0ub4dor&3"': "Tr0ub4dor&3", 'token="s3cr3tPass12"': "s3cr3tPass12", "password=Zk4$fP9!qLw2#vT8@x": "Zk4$fP9!qLw2#vT8@x",
        "the password is 'X7&bQ2$c'.": "X7&bQ2$c", "Authorization: Bearer X7&bQ2$c": "X7&bQ2$c",
        "api_key: abcdefghijklmnopqrstuvwxyzabcdef": "abcdefghijklmnopqrstuvwxyzabcdef", "pin: 7": "7",
    }
    assert all(value in [line[a:b] for a, b in secrets.spans(line)] for line, value in lines.items())
    asked = [(1000 + i, f"{prose(i, 30)} {line} {prose(i, 9)}") for i, line in enumerate([*list(lines)[:4], "note: kadan", "password: lovor"])]
    found = secrets.scan(docs.select("doc_id", "text").union(spark.createDataFrame(asked, "doc_id bigint, text string")), findings)
    assert {r.doc_id for r in found.where("doc_id >= 1000 AND is_secret").collect()} == {1000, 1001, 1002, 1003}
