"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest hash in each window of consecutive k-grams. Two texts that share
a span of ``k + window - 1`` words share such a window, and both pick the same hash there. So joining
fingerprints misses no such span. With each fingerprint goes a digest of the words of its window, which
removes chance collisions. Matches of neighbouring windows then extend each other to the whole shared span.

Many benchmark items may share a passage, such as the same instructions, and many documents may repeat it.
Such passages are matched once for each document, not once for each item. Which items have them is looked up
once for each set of passages that occurs in documents.
"""

from __future__ import annotations

from hashlib import blake2b
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsignals.llm.text import map_texts, plain_words, read_corpus
from chainsignals.plans.workspace import materialize

#: Words in a k-gram for spans that are longer; a shorter span is one k-gram.
K = 5
WINDOWS = "key array<long>, words array<binary>, start array<int>, stop array<int>"


def kgram_hashes(words: list[bytes], k: int) -> np.ndarray:
    """A 64-bit hash for every run of k words."""
    each = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(0, len(words) - k + 1)
    mixed = np.full(n, k, np.uint64)
    for i in range(k):
        mixed = (mixed ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of each full window."""
    if len(hashes) < window:
        return np.empty(0, np.uint64)
    return np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)


def fingerprints(words: list[bytes], spans: list[int], wanted: np.ndarray | None = None) -> tuple[list, list, list, list]:
    """The fingerprint of every run of as many words as one of ``spans`` says: key, digest of the words, start, stop.

    ``wanted`` has a true value at the low bits of every key that is looked for; others are left out.
    """
    keys, digests, starts, stops = [], [], [], []
    for span in spans:
        k = min(K, span)
        least = window_minima(kgram_hashes(words, k), span - k + 1)
        at = np.arange(len(least))
        if wanted is not None:
            at = at[wanted[(least & np.uint64(len(wanted) - 1)).astype(np.int64)]]
        keys += least[at].view(np.int64).tolist()
        starts += at.tolist()
        stops += (at + span).tolist()
        digests += [blake2b(b" ".join(words[i : i + span]), digest_size=16).digest() for i in at.tolist()]
    return keys, digests, starts, stops


def passages_of(items: DataFrame) -> DataFrame:
    """Windows (key, words) with the ``passage`` they belong to: all windows that the same items have.

    A passage is named by its smallest window. Sets of items are told apart by their size and two sums of hashes.
    """
    item = F.xxhash64("item_id").cast("decimal(20,0)"), F.xxhash64(F.lit("x"), "item_id")
    shared = items.groupBy("key", "words").agg(F.count("*").alias("n"), F.sum(item[0]).alias("a"), F.bit_xor(item[1]).alias("b"))
    return shared.join(shared.groupBy("n", "a", "b").agg(F.min("words").alias("passage")), ["n", "a", "b"]).select("key", "words", "passage")


def shared_passages(docs: DataFrame, benchmark: DataFrame, span: int = 13, filter_bits: int = 20) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` as (doc_id, n_words, n_hit, passages), and the items with each passage.

    Shared are runs of ``span`` words or more, and whole items that have fewer. ``n_hit`` counts the words in them.
    The second table has (passage, item_id). Documents' fingerprints leave their task only if the low
    ``filter_bits`` bits of the key occur in the benchmark; that table of bits is all that is sent to every
    task, and it has a fixed size.
    """
    spark = docs.sparkSession
    each = F.inline(F.arrays_zip("key", "words", "start", "stop"))

    def of_item():
        def prints(text: bytes) -> tuple:
            words = plain_words(text)
            return fingerprints(words, [min(span, len(words))] if words else [])

        return prints

    items = materialize(
        map_texts(benchmark, "text", ["item_id"], WINDOWS, of_item).select("item_id", each)
        .select("item_id", "key", "words", (F.col("stop") - F.col("start")).alias("span")).distinct()
    )
    low = items.select(F.col("key").bitwiseAND((1 << filter_bits) - 1).alias("low")).distinct().toPandas()["low"]
    flags = np.zeros(1 << filter_bits, bool)
    flags[low.to_numpy(np.int64)] = True
    sent = spark.sparkContext.broadcast(np.packbits(flags))
    spans = sorted(r[0] for r in items.select("span").distinct().collect())

    def of_document():
        wanted = np.unpackbits(sent.value).astype(bool)

        def prints(text: bytes) -> tuple:
            words = plain_words(text)
            return len(words), *fingerprints(words, spans, wanted)

        return prints

    rows = materialize(map_texts(docs, "text", ["doc_id"], f"n_words long, {WINDOWS}", of_document))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    passages = materialize(passages_of(items))
    matches = rows.where(F.size("key") > 0).select("row", each).join(passages, ["key", "words"])
    n_hit = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], done["end"]))).alias("n"),
            F.greatest(s["stop"], done["end"]).alias("end"),
        ),
        lambda done: done["n"].cast("long"),
    )
    hit = matches.groupBy("row").agg(n_hit.alias("n_hit"), F.array_sort(F.collect_set("passage")).alias("passages"))
    found = rows.select("row", "doc_id", "n_words").join(hit, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("passages", F.array().cast("array<binary>")).alias("passages"),
    )
    named = passages.select(F.col("passage").alias("words")).distinct()
    return materialize(found), items.join(named, "words", "left_semi").select(F.col("words").alias("passage"), "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 13, one_in: int = 20, about=None) -> DataFrame:
    """Per row of ``docs``: how many words it shares with benchmark items, and which items.

    Columns: doc_id, n_words, n_hit (words inside a shared span), items (sorted item_ids as text)
    and contaminated (at least one word in ``one_in`` is hit). ``about`` may give other columns, made from
    ``items``, in its place; where many documents share long lists of items, they needn't be copied then. Null
    and blank texts have no words; null and blank items match nothing. Repeated rows are judged one by one, and
    items that share an item_id count once.
    """
    rows, members = shared_passages(docs, benchmark, span)
    about = about or [F.col("items")]
    hit = rows.where("n_hit > 0")
    ids = hit.select("passages").distinct().select("passages", F.explode("passages").alias("passage")).join(members, "passage")
    items = ids.groupBy("passages").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    told = hit.join(items.select("passages", *about), "passages")
    # Most documents have no passage; they don't take part in the join.
    clean = rows.where("n_hit = 0").withColumn("items", F.array().cast("array<string>")).select(*rows.columns, *about)
    return told.select(*clean.columns).unionByName(clean).drop("passages").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
    )


def benchmark_overlap(spark, root: str) -> DataFrame:
    """Documents of a corpus that repeat 13 words or more of a benchmark item."""
    about = [F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")]
    return contamination(read_corpus(spark, root), read_corpus(spark, root, "benchmark"), about=about)
