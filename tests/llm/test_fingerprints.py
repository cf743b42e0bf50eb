"""SimHash groups against all pairs of small tables made up for the test."""

import re

import numpy as np
import pytest
import xxhash

from shoplens.llm import fingerprints


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest id reachable over links of at most 2 bits, for each id."""
    name, moved = {i: i for i in prints}, True
    while moved:
        moved = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and name[b] < name[a]:
                    name[a], moved = name[b], True
    return name


def test_groups_of_texts(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aBcdÉf"), 4)) for _ in range(500)]
    long = list(rng.choice(words, 900))
    texts = [" ".join(long), " ".join(long[:450] + ["new"] + long[450:]), " ".join(long).upper(), None, "", " \n\t", "one", "ONE two", "one\ttwo", "a\x1cb c d e", "x y z " * 70_000]
    texts += [" ".join(rng.choice(words, 30)) for _ in range(20)] + [" ".join(long)]
    rows = [(i, t, "other", "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in fingerprints.similar_texts(spark.createDataFrame(rows, "doc_id long, text string, print string, component string")).collect()}
    prints = {i: brute_print(t) for i, t in enumerate(texts)}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == groups(prints)


def test_links_are_those_within_the_radius(spark):
    rng = np.random.default_rng(4)
    base = [int(x) for x in rng.integers(0, 1 << 63, 12)] + [0, (1 << 64) - 1]
    near = [b ^ sum(1 << int(k) for k in rng.choice(64, size, replace=False)) for b in base for size in (1, 2, 3, 4, 5)]
    prints = dict(enumerate(dict.fromkeys(base + near + [near[1] ^ 1 << 63])))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints.values()]
    edges = [(r.u % (1 << 64), r.v % (1 << 64)) for r in fingerprints.links(spark.createDataFrame(signed, "print long")).collect()]
    assert all(0 < (u ^ v).bit_count() <= 2 for u, v in edges)
    by_edges = {i: i for i in prints}
    at = {p: i for i, p in prints.items()}
    for _ in prints:
        for u, v in edges:
            by_edges[at[u]] = by_edges[at[v]] = min(by_edges[at[u]], by_edges[at[v]])
    assert by_edges == groups(prints)
    with pytest.raises(ValueError):
        fingerprints.links(spark.createDataFrame(signed, "print long"), 3)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c"), (None, "d e f"), (5, "d e f"), (5, "d e f")]
    got = (tuple(r)[::2] for r in fingerprints.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.component_id)
    assert sorted(got, key=str) == [(5, 5), (5, 5), (None, 5)]
    assert fingerprints.similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
