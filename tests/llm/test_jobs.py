"""The jobs on whole tables, compared with plain Python; all rows are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib

import pytest

import corpus_pipeline

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = [a + b for a in ("ra", "lo", "mi", "te", "su") for b in ("ne", "ka", "dor", "vi", "pel", "")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A data folder, with its documents, embeddings and pages as Python rows."""
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("data"))
    good = lambda: " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(30)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(SYLLABLES[:10], k=30))
    texts = [good() if i % 3 else bad() for i in range(300)]
    texts += [texts[1]] * 5 + [None, "", " \n", "é 中 😀 Σ", "word " * 30_000]
    docs = [(i, t, rng.choice(["en", None]), rng.choice(["web", "web", "book", None])) for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(300)]
    vectors = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(150)]
    vectors += [[x + rng.gauss(0, 0.1) for x in vectors[i % 5]] for i in range(40)] + [vectors[0]] * 3
    vectors += [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] + [1.0] * 15]
    html = [rng.choice(["<p>same</p>", f"<p>{i}</p>", "", None, "é" * i]) for i in range(80)]
    urls = ["https://example.org/es/a", "http://EXAMPLE.org/en/12?x", "https://a.example.org", "https://x.com/de/#/fr/",
            "//x.com/fr/", "https://x.com/fr/1", "ftp://com/de/", "https://xcom/de/", "https://org?a/", None, "", "a://b.net/"]
    pages = [(i, urls[i % len(urls)], h) for i, h in enumerate(html)]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("embeddings", list(enumerate(vectors)), "vec_id long, embedding array<double>"),
        ("pages", pages, "page_id long, url string, html string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, vectors, pages


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def test_pipeline(spark, tables):
    folder, texts, _, _ = tables
    got = corpus_pipeline.run(spark, folder)
    assert "ids" in got.columns
    kept = {r["doc_id"] for r in got.select("doc_id").collect()}
    assert kept and not kept & set(range(300, 305))  # copies of document 1
    clean = {i for i in range(300) if i % 3}
    assert len(kept - clean) <= 5 and len(kept & clean) >= 0.5 * len(clean)
