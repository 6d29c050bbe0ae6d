"""Lexical search, runs of repeated words and encoding by joined halves; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm import  lexical_search, periodic_runs


def test_equal_documents_are_expanded_by_id(spark):
    docs = [(i, "Blue whale, blue sea", 7) for i in range(90, 0, -1)] + [(None, "whale", 7), (91, None, 7), (92, "", 7), (93, "--", 7)]
    docs += [(5, "Blue whale, blue sea", 7), (200, "whale " * 50_000, 7), (201, "BLUE whale", 7)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    items = [("a", "blue", 1), ("a", "whale!", 1), ("b", "nothing known", 1), ("c", None, 1), ("d", " ", 1), (None, "sea", 1)]
    items = spark.createDataFrame(items, "item_id string, text string, rank int")
    rows = lexical_search.best_documents(docs, items, 5).orderBy("item_id", "rank").collect()
    assert {r["item_id"] for r in rows} == {"a", None}
    for item in (None, "a"):
        own = [r for r in rows if r["item_id"] == item and r["doc_id"] != 200]
        assert [r["doc_id"] for r in own] == [1, 2, 3, 4, 5, 5][: len(own)] and len({r["score"] for r in own}) == 1
        assert [r["rank"] for r in rows if r["item_id"] == item] == [1, 2, 3, 4, 5]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def runs_by_trial(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Every stretch that repeats, found by comparing the words at each distance."""
    found = []
    for period in range(1, len(words)):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_length, min_repeats * period):
                if not any(words[start : at + period - q] == words[start + q : at + period] for q in range(1, period)):
                    found.append((start, period, length))
            at += at == start
    return sorted(found)


def repeating_words(rng: random.Random) -> list[str]:
    words = []
    while rng.random() < 0.8:
        words += rng.choices(["a", "b", "B", "c "], k=rng.randint(1, 6)) * rng.randint(1, 7)
    return words


@pytest.mark.parametrize(("min_length", "min_repeats"), [(6, 4), (2, 2), (1, 3), (9, 2)])
def test_runs_equal_trial_of_all_periods(min_length, min_repeats):
    rng, finder = random.Random(min_length), periodic_runs.RunFinder(min_length, min_repeats)
    for _ in range(150):
        texts = [repeating_words(rng) for _ in range(rng.randint(1, 5))]
        found = periodic_runs.text_runs([[w.encode() for w in t] for t in texts], finder)
        assert found == [runs_by_trial(t, min_length, min_repeats) for t in texts]


def test_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "no " * 5, "no " * 6, "x" + " y z" * 40_000 + " end"]
    texts += ["\t".join(repeating_words(rng)) for _ in range(100)]
    table = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string, n int")
    rows = periodic_runs.collapse_runs(table).collect()
    assert len(rows) == 2 * len(texts) and all(r["n"] == 1 for r in rows)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = [tuple(r) for r in row["runs"]]
        if len(words) > 1000:
            assert runs == [(1, 2, 80_000)] and row["collapsed"] == "x y z end"
            continue
        assert runs == runs_by_trial(words, 6, 4)
        dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(table.limit(0)).count() == 0
