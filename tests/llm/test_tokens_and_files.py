"""Tokens, token files, WARC archives and URL rules; texts and damage are made up for the tests."""

from __future__ import annotations

import fnmatch
import io
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import  url_rules, warc

PARTS = [" ", "  ", "\n", "\t", "a", "the", "'s", "'ll", " 12", "é", "ü", "中", "😀", "!", "...", "<|endoftext|>", "<|endof",
         "\r\n", "Hello", "ing", "\x00", "\x1c", "\x85", "a" * 40, "́", "x'S", "　", "Σ", "İ"]


def made_up_texts(n=400):
    rng = random.Random(8)
    return [None, "", " "] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)] + ["many words " * 5000]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/ c\r\nX: 1", None), (4, "u", ""), (5, "u", "é" * 3000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, first int")
    for least, revisits in ((0, {2: 1, 4: 3}), (1, {2: 1}), (10, {})):
        rows = warc.read_archives(warc.write_archives(table, least)).collect()
        assert len(rows) == len(pages) and not any(r["problem"] for r in rows)
        for r in rows:
            page = int(r["record_id"][10:-1])
            data = (pages[page - 1][2] or "").encode()
            assert (r["payload_bytes"], r["payload_digest"]) == (len(data), warc.digest(data))
            assert r["refers_to"] == (f"<urn:page:{revisits[page]}>" if page in revisits else None)
            assert r["payload"] == (None if page in revisits else data)


@pytest.mark.parametrize("zipped", [True, False])
def test_reader_recovers_after_damage(zipped):
    import gzip

    records = [warc.page_record(i, "u", bytes([65 + i]) * 500 + os.urandom(300), None, "2020-01-01T00:00:00Z") for i in range(6)]
    parts = [gzip.compress(r) if zipped else r for r in records]
    starts = np.cumsum([0, *map(len, parts)])
    # damage made up for the test: a changed byte, junk between records and a file that is cut off
    data = bytearray(b"".join(parts))
    data[starts[1] + len(parts[1]) // 2] ^= 0xFF
    data = bytes(data[: starts[4]]) + b"junk WARC/1.1 \x1f\x8b\x08" * 3 + bytes(data[starts[4] : -20])
    found = list(warc.salvage(io.BytesIO(data)))
    assert [r["record_id"] for r in found if "record_id" in r] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    gaps = [(r["start"], r["end"]) for r in found if r.get("problem")]
    assert gaps == [(starts[1], starts[2]), (starts[4], starts[4] + 51), (starts[5] + 51, len(data))]
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_automaton_equals_fnmatch():
    rng = random.Random(10)
    text = lambda symbols, n: "".join(rng.choices(symbols, k=rng.randint(0, n)))
    globs = [text("ab.*", 6).replace("**", "*") for _ in range(40)] + ["b" * 70 + "*a"]
    texts = [text("ab.", 12) for _ in range(300)] + ["b" * 75 + "a"]
    data = "".join(texts).encode()
    hits = url_rules.GlobAutomaton(globs).match(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))
    assert hits.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]


def test_url_rules(spark):
    rules = [url_rules.Rule("allow", "org"), url_rules.Rule("block", "a.org", "/x/")]
    cases = {
        "http://a.org/x/1": ("a.org", "/x/1", "a.org/x/", "block"), "HTTPS://B.A.ORG/x/?q": ("b.a.org", "/x/", "a.org/x/", "block"),
        "http://a.org/X/": ("a.org", "/X/", "org/", "allow"), "http://a.org": ("a.org", "", None, "unknown"),
        "http://com/a.org/x/": ("com", "/a.org/x/", None, "unknown"), "http://borg/": ("borg", "/", None, "unknown"),
        "a.org/x/": ("", "", None, "unknown"), "": ("", "", None, "unknown"), None: ("", "", None, "unknown"),
        "http://org/" + "y" * 5000 + "#f": ("org", "/" + "y" * 5000, "org/", "allow")}
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, "unknown").collect()}
    assert got == cases
