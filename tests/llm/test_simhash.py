"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chainsignals.llm.components import connected_components
from chainsignals.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, radius):
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if bin(a ^ b).count("1") <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_equals_its_definition():
    for text in ["", " ", "One", "one Two", "A b c d e f\ng", "Été ÉTÉ été x", "a a a a a a"]:
        assert fingerprint(text.encode()) % (1 << 64) == slow_fingerprint(text), text


@pytest.mark.parametrize("cell", [3, 1 << 17])
def test_links_join_what_all_pairs_join(spark, cell):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    values = {0, (1 << 64) - 1}
    for s in seeds:
        for _ in range(5):
            s ^= 1 << rng.randrange(64)
            values |= {s, s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), s ^ (7 << rng.randrange(60))}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, cell)
    root = {r["node"]: r["root"] for r in connected_components(links).collect()}
    found, want = {}, slow_groups(sorted(values), 2)
    for v, s in zip(values, signed):
        found.setdefault(root.get(s, s), set()).add(v)
    groups = {}
    for v, r in want.items():
        groups.setdefault(r, set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    random.Random(1).shuffle(chain)
    links = [*chain, *((1000, i) for i in range(1001, 1100)), (5, 5), (7, 8)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, **{i: 1000 for i in range(1001, 1100)}}


def test_groups_of_odd_rows(odd_corpus, corpus):
    rows = near_duplicates(odd_corpus).collect()
    groups = sorted((r["doc_id"], r["component_id"]) for r in rows)
    assert groups == [(1, 1), (2, 2), (3, 2), (4, 2), (5, 5), (6, 6), (7, 7), (7, 7), (8, 8), (9, 9)]
    assert near_duplicates(corpus([])).count() == 0
