"""Sharding and mixing: places, balance, budgets and repeats."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainsignals.llm import interleaving
from chainsignals.llm.interleaving import assign_shards, shard_documents, write_shards
from chainsignals.llm.mixing import mix_sources, mixture_weights, relative_entropy, repeat_documents
from chainsignals.llm.ordering import running_sum


def mixed_rows(n=600):
    return [(i, f"text {i} " + "word " * (i % 7), "en", "big" if i % 2 else f"s{i % 5}") for i in range(n)]


def test_shards_have_equal_rows_and_each_source_in_proportion(corpus):
    rows = assign_shards(corpus(mixed_rows()), shards=8).collect()
    assert len(rows) == 600
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sources[r["stratum"]][r["shard"]] += 1
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(75)) for s in slots.values())
    for shares in sources.values():
        assert max(shares.values()) - min(shares[i] for i in range(8)) <= 2


def test_sources_of_one_row_are_not_gathered_in_one_slice(corpus, monkeypatch):
    largest = []

    def watched(df, *args, **kwargs):
        summed = running_sum(df, *args, **kwargs)
        if kwargs["name"] == "_place":
            slices = df if "_slice" in df.columns else df.withColumn("_slice", F.floor(F.col("_f") * 20))
            largest.append(max(r["count"] for r in slices.groupBy("_slice").count().collect()))
        return summed

    monkeypatch.setattr(interleaving, "running_sum", watched)
    rows = assign_shards(corpus([(i, f"text {i}", "en", f"s{i}") for i in range(400)]), shards=8).collect()
    assert largest[0] < 150
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(8) for i in range(50)]


def test_rows_without_an_id_are_not_gathered(corpus, monkeypatch):
    largest = {}

    def watched(df, *args, **kwargs):
        largest[kwargs["name"]] = max(r["count"] for r in df.groupBy("_slice").count().collect())
        return running_sum(df, *args, **kwargs)

    monkeypatch.setattr(interleaving, "running_sum", watched)
    docs = corpus([(None, "same text", "en", "a")] * 300 + [(None, f"text {i}", "en", "a") for i in range(300)])
    rows = shard_documents(docs, shards=4).collect()
    assert max(largest.values()) < 250 and len(largest) == 2
    assert Counter(r["shard"] for r in rows) == dict.fromkeys(range(4), 150)
    assert len({(r["shard"], r["slot"]) for r in rows}) == 600
    assert Counter(r["text"] for r in rows)["same text"] == 300


def test_shards_of_uneven_count_differ_by_one(corpus):
    counts = Counter(r["shard"] for r in assign_shards(corpus(mixed_rows(101)), shards=7).collect())
    assert sorted(counts.values()) == [14, 14, 14, 14, 15, 15, 15]


def test_shards_of_odd_rows(odd_corpus, corpus):
    rows = assign_shards(odd_corpus, shards=3).collect()
    assert len(rows) == 10
    empty = next(r for r in rows if r["doc_id"] == 2)
    assert (empty["size"], empty["text_crc32"]) == (16, 0)
    long = next(r for r in rows if r["doc_id"] == 5)
    text = ("Wörter über Wörter " * 4000).encode()
    assert (long["size"], long["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert assign_shards(corpus([]), shards=3).count() == 0


def test_sharded_documents_keep_rows_and_columns(odd_corpus, scratch, spark):
    sharded = shard_documents(odd_corpus, shards=4)
    assert set(sharded.columns) == {*odd_corpus.columns, "slot"}
    assert Counter(r["text"] for r in sharded.collect()) == Counter(r["text"] for r in odd_corpus.collect())
    assert len({(r["shard"], r["slot"]) for r in sharded.collect()}) == 10
    write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 10


def test_weights_meet_entropy_and_repeats():
    tokens = {"a": 700.0, "b": 200.0, "c": 100.0, "none": 0.0}
    assert mixture_weights(tokens) == pytest.approx({"a": 1 / 3, "b": 1 / 3, "c": 1 / 3})
    even = mixture_weights(tokens, target_entropy=0.9)
    assert relative_entropy(even) == pytest.approx(0.9, abs=1e-6)
    capped = mixture_weights(tokens, max_repeats=1.5)
    assert max(1000 * capped[k] / tokens[k] for k in capped) == pytest.approx(1.5, abs=1e-6)
    assert mixture_weights(tokens, target_entropy=0.1) == pytest.approx({"a": 0.7, "b": 0.2, "c": 0.1})
    assert mixture_weights(tokens, max_repeats=1, budget=5000) == pytest.approx({"a": 0.7, "b": 0.2, "c": 0.1})
    assert mixture_weights({}) == {}


def test_mixture_fills_each_budget_in_every_block(corpus):
    rows = mix_sources(corpus(mixed_rows()), max_repeats=2.0, block_tokens=500).collect()
    tokens, blocks = Counter(), defaultdict(Counter)
    for r in rows:
        tokens[r["stratum"]] += r["tokens"]
        blocks[r["block"]][r["stratum"]] += r["tokens"]
    source = Counter()
    for i, text, _, s in mixed_rows():
        source["=" + s] += len(text.split())
    weights = mixture_weights(dict(source), max_repeats=2.0)
    total = sum(source.values())
    for k, w in weights.items():
        assert tokens[k] == pytest.approx(w * total, abs=10)
        assert all(b[k] == pytest.approx(w * total / len(blocks), abs=20) for b in blocks.values())
    slots = defaultdict(list)
    for r in rows:
        slots[r["block"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    reads = Counter((r["doc_id"], r["pass"]) for r in rows)
    assert set(reads.values()) == {1}
    passes = Counter(r["doc_id"] for r in rows)
    assert max(passes.values()) <= 2


def test_documents_without_tokens_are_spread_over_all_blocks(corpus):
    rows = [(i, "" if i % 2 else "word " * 10, "en", "hot") for i in range(800)]
    rows += [(1000 + i, "word " * 10, "en", "small") for i in range(100)]
    order = mix_sources(corpus(rows), block_tokens=500).collect()
    blank = Counter(r["block"] for r in order if not r["tokens"] and r["pass"] == 1)
    assert sum(blank.values()) == 400 and len(blank) == 10
    assert max(blank.values()) < 80


def test_keep_all_reads_every_document(corpus, odd_corpus):
    docs = corpus(mixed_rows())
    order = mix_sources(docs, max_repeats=2.0, keep_all=True)
    read = Counter(r["doc_id"] for r in repeat_documents(docs, order).collect())
    assert sorted(read) == list(range(600)) and max(read.values()) == 2
    again = repeat_documents(odd_corpus, mix_sources(odd_corpus, max_repeats=1.0, keep_all=True))
    assert again.columns == odd_corpus.columns
    assert Counter(r["doc_id"] for r in again.collect()) == Counter(r["doc_id"] for r in odd_corpus.collect())
    assert mix_sources(corpus([]), target_entropy=0.9).count() == 0


def test_repeated_documents_keep_columns_of_any_name(corpus):
    docs = corpus(mixed_rows(40)).withColumns({n: F.lit(n) for n in ("_id", "_i", "_n", "_s", "_doc", "_source", "row")})
    order = mix_sources(docs, max_repeats=2.0, keep_all=True)
    again = repeat_documents(docs, order)
    assert again.columns == docs.columns
    assert {tuple(r)[-7:] for r in again.collect()} == {("_id", "_i", "_n", "_s", "_doc", "_source", "row")}


def test_too_many_sources_are_an_error(corpus):
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(corpus(mixed_rows(20)), max_sources=2)
