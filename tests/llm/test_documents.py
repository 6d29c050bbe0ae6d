"""Near-duplicates, quality, shards and mixing on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from ledgerlens.llm import mixing, near_documents, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def made_up_texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 80))) for _ in range(60)]
    for base in list(texts[:25]):
        for changes in (1, 2, 4, 8):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + [texts[0]] * 20 + [None, "", "  \n", "one", "ONE", "one two", "é è", "x " * 3000, "x " * 2000]


@pytest.mark.parametrize("size", [2, 5])
def test_near_documents_equal_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(near_documents, "BLOCK_BYTES", 4000)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, node int, component string")
    got = {r["doc_id"]: r for r in near_documents.near_duplicates(docs, size).collect()}
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) for i in range(len(texts))] == [
        (len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_lone_pairs_are_found_in_deep_nodes(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "SMALL_NODE", 1)  # so that every pair has to reach the last level
    rows = []
    for i in range(1000):  # each pair shares 80 of its 100 words
        words = [f"w{i}x{k}" for k in range(100)]
        rows += [(2 * i, " ".join(words[:90])), (2 * i + 1, " ".join(words[:80] + words[90:]))]
    got = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).where("kept").count()
    assert 1000 <= got <= 1005


def test_large_groups_of_near_copies_leave_their_nodes_early(spark, monkeypatch):
    rng, rows, carried = random.Random(6), [], []
    base = [f"w{k}" for k in range(200)]
    for i in range(1500):  # two thirds are copies of one text, each with changes of its own
        words = list(base) if i % 3 else [f"w{i}x{k}" for k in range(200)]
        for at in rng.sample(range(200), 8):
            words[at] = f"v{i}x{at}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    keep = near_documents.staged

    def counting(df, name):
        done = keep(df, name)
        if name == "nodes":
            carried.append(done.where("doc_id % 3 != 0").count())
        return done

    monkeypatch.setattr(near_documents, "staged", counting)
    got = near_documents.near_duplicates(docs, 1).groupBy("component_id").count().collect()
    assert sorted(r["count"] for r in got) == [1] * 500 + [1000]
    assert sum(carried) < 25 * 1000, carried


def test_documents_that_share_only_a_standard_passage_are_no_candidates(spark):
    # made-up texts: 100 near-copies of one text, and 30 others that share just half of their words with it
    passage = [f"standard{i}" for i in range(50)]
    copies = [passage + [f"own{i}" for i in range(50)] + [f"copy{n}"] for n in range(100)]
    others = [passage + [f"other{n}-{i}" for i in range(50)] for n in range(30)]
    rows = [(n, " ".join(words)) for n, words in enumerate(copies + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sketches = docs.mapInArrow(
        near_documents._sketches(1), "doc_id long, n_shingles long, print_a long, print_b long, least binary")
    groups = near_documents._candidate_groups(near_documents.staged(sketches, "sketches"), 0.8, 9)
    assert {r["node"] for r in groups.collect()} == set(range(100))


def test_documents_beside_a_large_node_are_linked_to_those_that_leave(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "PART_ROWS", 30)  # so that a node has several parts
    words = [f"w{i}" for i in range(100)]
    # made-up texts: near-copies of one text, some changed so much that they are similar to a part of the others only
    rows = [(n, " ".join(words[: 100 - n % 30] + [f"new{i}" for i in range(n % 30)])) for n in range(300)]
    got = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_links_to_many_leaders_shrink_to_about_one_per_document(spark):
    links = [(doc, leader) for doc in range(20, 320) for leader in range(100, 118)] + [(7, 8), (5, 5)]
    fewer = {tuple(r) for r in near_documents._without_detours(spark.createDataFrame(links, "a long, b long")).collect()}
    joined = near_documents.connected_components(spark.createDataFrame(list(fewer), "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in joined} == {7: 7, 8: 7} | {doc: 20 for doc in range(20, 320)}
    assert len(fewer) < 350


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (None, "m n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 3]


def test_near_documents_of_an_empty_table(spark):
    assert near_documents.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_quality_tells_held_out_texts_apart(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ra", "lo", "mi", "te", "su") for b in ("ne", "ka", "dor", "vi", "pel")]
    good = lambda: " ".join(rng.choices(words, k=40)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=40))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(600)]
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.7) for r in got.values())
    held_out = [(got[i]["predicted"], q) for i, _, q in rows if 400 <= i < 600]
    assert sum(p == q for p, q in held_out) >= 0.97 * len(held_out)
    assert got[900]["score"] == got[901]["score"]


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert quality.quality_scores(docs, spark.createDataFrame([], "doc_id long, quality int")).first()["score"] == 0.5


def test_shards_are_balanced_and_slots_have_no_gaps(spark):
    rng = random.Random(6)
    texts = ["t" * rng.randint(0, 300) + str(i) for i in range(3000)]
    texts += ["same text"] * 1500 + ["pair a", "pair a", None, "", "long" * 600]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.balanced_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[data].add(r["shard"])
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert max(map(len, slots.values())) < 1.03 * min(map(len, slots.values()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for text, s in groups.items() if text != b"same text")


def test_copies_share_a_shard_as_long_as_one_has_room(spark):
    rng = random.Random(7)
    copies = {"short": 700, "a-longer-text-" * 9: 500, "c" * 60: 500, "d" * 40: 300, "everywhere": 1400}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"{i} " * rng.randint(1, 40) for i in range(2500)]
    rows = sharding.balanced_shards(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), 5).collect()
    found, sizes = defaultdict(set), Counter()
    for r in rows:
        found[texts[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert {t for t, shards in found.items() if len(shards) > 1} == {"everywhere"}  # over a fifth of all rows
    assert len(rows) == len(texts) and max(sizes.values()) < 1.03 * min(sizes.values())


def test_shards_of_an_empty_table(spark):
    assert sharding.balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_mix_meets_the_targets(spark):
    rng = random.Random(7)
    sizes = {"a": 50, "b": 600, "c": 900, None: 300}
    rows = [(s, "w " * rng.randint(0, 12)) for s, n in sizes.items() for _ in range(n)] + [("b", None), ("d", None)]
    docs = spark.createDataFrame([(i, t, s, 9) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string, target int")
    got = sorted(tuple(r) for r in mixing.mix_sources(docs).collect())
    assert got == sorted(tuple(r) for r in mixing.mix_sources(docs.repartition(7)).collect())
    of_source, taken, target = Counter(), Counter(), {}
    for (doc_id, size, _, goal, copies, words), (source, text) in zip(got, rows):
        assert size == len(WORD.findall(text or "")) and words == size * copies and copies <= 3
        of_source[source] += size
        taken[source] += words
        target[source] = goal
    # a has weight 5 but stops at three times its size, d is empty; the others share the rest 2 : 1 : 2
    total, limit = sum(of_source.values()), 3 * of_source["a"]
    share = (total - limit) / 5
    assert target == pytest.approx({"a": limit, "b": 2 * share, "c": share, "d": 0, None: 2 * share})
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mixed_documents_may_lack_an_id(spark):
    rows = [(i if i % 3 else None, "one two three", "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert corpus_pipeline.mix_to_weights(spark, docs, "").where("doc_id is null").count() == 10


def test_mix_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
