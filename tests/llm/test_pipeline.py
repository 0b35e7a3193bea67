"""Every stage of the corpus pipeline on a small corpus with odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from odd_rows import ODD
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(corpus, spark, scratch):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    text = lambda i: " ".join(f"{w}{(i * 7 + k) % 97}x" for k, w in enumerate(words * 4))
    item = "some question that a benchmark asks with more than thirteen words in its whole text"
    rows = [(100 + i, text(i), "en", "ab"[i % 2]) for i in range(60)]
    rows += [(300, text(0), "en", "a"), (301, item, "en", "a")]
    corpus([*rows, *ODD]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    kept = Counter(r["doc_id"] for r in out.collect())
    assert {*range(100, 160), 1, 5, 6, 7, 8} == set(kept)
    assert max(kept.values()) <= 2
    assert len({(r["shard"], r["slot"]) for r in out.collect()}) == sum(kept.values())


def test_language_stage_without_labels_keeps_texts_with_a_letter(corpus, spark, scratch):
    texts = ["some words", "漢字", "123 !", "", None]
    for lang, kept in ((None, {0, 1}), ("en", {0, 1})):
        docs = corpus([(i, t, lang, "a") for i, t in enumerate(texts)])
        found = corpus_pipeline.known_language(spark, docs, scratch)
        assert found.columns == docs.columns and {r["doc_id"] for r in found.collect()} == kept


def test_stages_judge_rows_without_or_with_shared_ids(corpus, spark, scratch):
    item = "some question that a benchmark asks with more than thirteen words in its whole text"
    clean = ["a text about rivers and the towns beside them", "quite another text about trains at night", "birds sing early in the cold spring"]
    rows = [(None, clean[0]), (None, clean[1]), (None, item), (4, clean[2]), (4, item), (4, clean[0]), (None, clean[0])]
    corpus(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == {(None, clean[0]): 1, (None, clean[1]): 1, (4, clean[2]): 1}


def test_language_stage_fills_missing_languages(corpus, spark, scratch):
    german, english = "der und ung schein ich groß und die", "the ring and other things of that nation"
    rows = [(i, f"{t} {i}", lang, "a") for i in range(40) for t, lang in ((german, "de"), (english, "en"))]
    rows += [(100, german, None, "a"), (101, english, None, "a"), (102, "les eaux que nous avons", "fr", "a")]
    found = corpus_pipeline.known_language(spark, corpus(rows), scratch)
    assert {r["doc_id"]: r["lang"] for r in found.where("doc_id >= 100").collect()} == {100: "de", 101: "en", 102: "fr"}


def test_columns_of_any_name_and_no_documents_pass_all_stages(corpus, spark, scratch):
    docs = corpus([(i, f"some text number {i} about {'abcdefgh'[i]} " * 3, "en", "ab"[i % 2]) for i in range(8)])
    named = {n: F.lit(n) for n in ("_id", "_i", "row", "id", "first", "bad", "_n")}
    for part, rows in (("some", docs.withColumns(named)), ("none", docs.where("false"))):
        rows.write.parquet(f"{scratch}/{part}/documents.parquet")
        spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{scratch}/{part}/benchmark.parquet")
        out = corpus_pipeline.run(spark, f"{scratch}/{part}")
        assert (out.count() > 0) == (part == "some")
        if part == "some":
            assert {tuple(r[n] for n in named) for r in out.collect()} == {tuple(named)}
