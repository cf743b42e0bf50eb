"""Ranked search against scores worked out document by document, on tables made up for the test."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def found(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    terms = [(i, found(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    df = Counter(w for _, t in terms for w in set(t))
    out = {}
    for item, text in items:
        scores = []
        for doc, own in terms:
            tf, m = Counter(own), 50 + 50 * len(own) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 20 * m)) for w in set(found(text)) if w in tf)
            scores += [(-score, doc is None, doc)] * (score > 0)
        out[item] = [(r, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return {i: rows for i, rows in out.items() if rows}


@pytest.mark.parametrize("stride, short", [(4096, 8), (16, 8), (16, 2), (7, 1000)])
def test_lists_are_walked_to_the_best(monkeypatch, stride, short):
    monkeypatch.setattr(search, "STRIDE", stride)
    monkeypatch.setattr(search, "SHORT", short)
    rng = np.random.default_rng(7)
    for _ in range(30):
        top, seen = np.zeros(0, np.int64), []
        for size in rng.integers(1, 300, 3):
            lists = [(np.flatnonzero(rng.random(size) < share), int(most)) for share, most in zip(rng.random(6) ** 2, rng.integers(1, 50, 6))]
            lists = [(d, rng.integers(0, most, len(d))) for d, most in lists if len(d)]
            if not lists:
                continue
            scores = np.zeros(size, np.int64)
            for docs, gains in lists:
                scores[docs] += gains
            seen = sorted([*seen, *scores[scores > 0].tolist()])[-5:]
            found, got, top = search.best_documents(lists, size, top, 5)
            assert top.tolist() == seen
            wanted = np.flatnonzero(scores >= (seen[0] if len(seen) == 5 else 1))
            assert found.tolist() == wanted.tolist() and got.tolist() == scores[wanted].tolist()


@pytest.mark.parametrize("block", [1 << 21, 1])
def test_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    rng = np.random.default_rng(6)
    words, share = [f"w{i}É" for i in range(300)], 1 / np.arange(1, 301)
    texts = [" ".join(rng.choice(words, rng.integers(1, 80), p=share / share.sum())) for _ in range(400)]
    texts += [None, "", " .,\n", "w1É, W2É! w3é", texts[0], "w9É " * 50_000] + [texts[7]] * 60
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[5])]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(8)] + [(8, "w0É w1É"), (9, "nowhere"), (10, None), (11, texts[7]), (None, "w200É")]
    got = {}
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, terms string, n int").repartition(3)
    for r in search.search(frame, spark.createDataFrame(items, "item_id long, text string"), 20).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert got == ranked(docs, items, 20)


def test_queries_in_blocks(spark, monkeypatch):
    docs = [(i, f"word{i} common") for i in range(30)]
    items = [(i, f"word{i} word{i + 1}") for i in range(20)] + [(0, "word5")]
    monkeypatch.setattr(search, "QUERY_BYTES", 100)
    rows = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3).collect()
    wanted = {i: {i, i + 1} for i in range(20)} | {0: {0, 1, 5}}
    assert {i: {r.doc_id for r in rows if r.item_id == i} for i in range(20)} == wanted


def test_empty_tables(spark):
    docs, items = [(1, "a b c")], [(1, "b c")]
    frames = [(spark.createDataFrame(d, "doc_id long, text string"), spark.createDataFrame(i, "item_id long, text string")) for d, i in ((docs, []), ([], items), ([], []))]
    assert [search.search(d, i, 5).count() for d, i in frames] == [0, 0, 0]
