"""The manifest against building the same trees in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chainsignals.llm.merkle import fold, leaf_digest, manifest, siblings

FIELDS = ["doc_id", "source", "lang", "text"]


def joined(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def slow_leaf(*values):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(nodes):
    """The top of a tree, and the siblings of every node as one text."""
    beside, spans = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        tops, wider = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i, own in enumerate(spans[at : at + 16]):
                for leaf in own:
                    beside[leaf] += "".join(run[:i] + run[i + 1 :])
            tops.append(joined(*run))
            wider.append(sum(spans[at : at + 16], []))
        nodes, spans = tops, wider
    return nodes[0], beside


def slow_manifest(rows):
    groups = defaultdict(list)
    for i, t, lang, source in rows:
        groups[source].append(((i is not None, i), slow_leaf(i, source, lang, t)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [slow_tree([leaf for _, leaf in sorted(groups[s])]) for s in names]
    root, above = slow_tree([top for top, _ in trees])
    found = []
    for name, (top, beside), up in zip(names, trees, above):
        found += [(leaf, top, root, own + up) for (_, leaf), own in zip(sorted(groups[name]), beside)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [[1], [16], [17], [5000, 1, 16, 257], [2] * 40])
def test_proofs_equal_building_every_tree(corpus, sizes):
    rows = [(1000 * g + i, f"Text {i}", "en", f"s{g}") for g, n in enumerate(sizes) for i in range(n)]
    found = manifest(corpus(rows), FIELDS).withColumn("folded", fold(F.col("leaf"), F.col("path")))
    got = found.select("leaf", "subroot", "root", siblings(F.col("path")), "folded").collect()
    assert sorted(tuple(r)[:4] for r in got) == slow_manifest(rows)
    assert {r["folded"] for r in got} == {got[0]["root"]}


def test_manifest_of_odd_rows(odd_corpus, corpus):
    rows = [tuple(r) for r in odd_corpus.select("doc_id", "text", "lang", "source").collect()]
    more = [(None, "no id", "en", "a"), (None, None, None, None), (11, "x", "en", "Ä"), (12, "x", "en", "")]
    found = manifest(corpus([*rows, *more]), FIELDS, keep=["doc_id", "stratum", "k0"])
    assert found.columns == ["doc_id", "stratum", "k0", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", siblings(F.col("path"))).collect()
    assert sorted(map(tuple, got)) == slow_manifest([*rows, *more])
    assert manifest(corpus([]), FIELDS).count() == 0


def test_a_changed_row_leads_to_another_root(corpus):
    docs = corpus([(i, f"Text {i}", "en", "a") for i in range(40)])
    other = docs.withColumn("other", leaf_digest(*(F.lower(f) if f == "text" else F.col(f) for f in FIELDS)))
    found = manifest(other, FIELDS, keep=["other"])
    assert found.where(fold(F.col("other"), F.col("path")) == F.col("root")).count() == 0
