"""Mixing sources to target weights by temperature.

A source with share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``. An
exponent of 1 keeps the corpus as it is and 0 gives every source the same weight. The exponent is
found by bisection. The weights become a token budget for each source, and the budget is filled from
seeded permutations of the source: as many whole passes as fit, then the start of another. Each
source's stream is cut into the same number of blocks, so every block has the target mixture.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.llm.ordering import even_hash, running_sum
from chainsignals.llm.text import group_key, read_corpus
from chainsignals.plans.workspace import materialize


def tempered(shares: dict[str, float], exponent: float) -> dict[str, float]:
    """Weights that sum to 1, in proportion to the shares raised to the exponent."""
    top = max(shares.values(), default=1.0)
    raised = {k: (v / top) ** exponent for k, v in shares.items()}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def relative_entropy(weights: dict[str, float]) -> float:
    """Entropy of the weights over the most that so many sources can have, 1 for a single source."""
    if len(weights) < 2:
        return 1.0
    return -sum(w * math.log(w) for w in weights.values() if w) / math.log(len(weights))


def bisect_exponent(good: Callable[[float], bool], steps: int = 50) -> float:
    """The exponent in [0, 1] where ``good`` turns true; ``good`` holds from there up to 1."""
    low, high = 0.0, 1.0
    if good(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def mixture_weights(
    tokens: dict[str, float],
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: float | None = None,
    keep_all: bool = False,
) -> dict[str, float]:
    """Weight of every source that has tokens.

    ``target_entropy`` (0 to 1, see `relative_entropy`) asks for the weights nearest to the corpus
    that are at least so even. ``max_repeats`` bounds how often a source is read to fill ``budget``
    tokens (default: as many as there are), or with ``keep_all`` to read every source once at least.
    Where both can't hold, the repetition limit wins; where a budget needs more repeats even at the
    corpus's own shares, those shares are used.
    """
    tokens = {k: float(v) for k, v in tokens.items() if v > 0}
    total = sum(tokens.values())
    if not total:
        return {}
    shares = {k: v / total for k, v in tokens.items()}
    even = 0.0
    if target_entropy is not None:
        # Evenness falls as the exponent grows, so look for the last exponent that is even enough.
        even = 1 - bisect_exponent(lambda e: relative_entropy(tempered(shares, 1 - e)) >= target_entropy)

    def within(exponent: float) -> bool:
        weights = tempered(shares, exponent)
        boosts = [weights[k] / shares[k] for k in shares]
        return max(boosts) * (1 / min(boosts) if keep_all else (budget or total) / total) <= max_repeats

    least = 0.0 if max_repeats is None else bisect_exponent(within)
    return tempered(shares, max(even, least))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Per doc_id and source: rows and tokens, counted as runs of letters and digits or single signs."""
    tokens = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))
    return (
        docs.select(F.col("doc_id"), group_key("source").alias("stratum"), tokens.cast("long").alias("tokens"))
        .groupBy("doc_id", "stratum")
        .agg(F.sum("tokens").alias("tokens"))
    )


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    keep_all: bool = False,
    block_tokens: int = 1 << 20,
    seed: int = 17,
    max_sources: int = 100_000,
) -> DataFrame:
    """The training order of a mixture: one row for each time that a document is read.

    Columns: doc_id, stratum (the source with ``=`` before it, or an empty string for null),
    tokens, pass (from 1), block and slot (the place in the block, from 0).

    ``docs`` has doc_id, text and source. Rows that share a doc_id and a source count as one
    document, also where the doc_id is null. ``budget`` is in tokens; with ``keep_all`` it is instead the least that reads every
    document at least once. A document is read if its first token falls within its source's budget.
    Documents without tokens are read in the first pass. Only per-source totals reach the driver,
    and more than ``max_sources`` of them are an error. No rows give no rows.
    """
    counted = materialize(count_tokens(docs))
    totals = counted.groupBy("stratum").agg(F.sum("tokens").alias("all"), F.count("*").alias("rows"))
    found = totals.limit(max_sources + 1).collect()
    if len(found) > max_sources:
        raise ValueError(f"more than {max_sources} sources; merge small ones first")
    tokens = {r["stratum"]: r["all"] for r in found}
    weights = mixture_weights(tokens, target_entropy, max_repeats, budget, keep_all)
    everything = sum(r["all"] for r in found)
    size = budget or everything
    if keep_all and weights:
        size = max(r["all"] / weights[r["stratum"]] for r in found if r["all"])
    plan = [(r["stratum"], r["all"], max(1.0, weights.get(r["stratum"], 0) * size)) for r in found]
    spark = docs.sparkSession
    shares = spark.createDataFrame(plan, "stratum string, all long, share double")
    passes = F.greatest(F.lit(1), F.ceil(F.col("share") / F.greatest("all", F.lit(1)) - 1e-9).cast("int"))
    copies = (
        counted.join(shares, "stratum")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
        .withColumn("_u", even_hash(F.lit(seed), "pass", "doc_id"))
    )
    rows = sum(r["rows"] for r in found)
    streams = running_sum(copies, "tokens", "_u", ["doc_id"], ["stratum", "pass"], rows=rows, name="_end")
    start = (F.col("pass") - 1) * F.col("all") + F.col("_end") - F.col("tokens")
    # A document counts as one token at least, so that blocks without tokens are bounded too.
    blocks = max(1, math.ceil(max(size, rows) / block_tokens))
    # Documents without tokens take no room in the stream, so they are spread over all blocks.
    along = F.when(F.col("tokens") == 0, F.col("_u")).otherwise(F.col("_start") / F.col("share"))
    chosen = (
        streams.withColumn("_start", start)
        .where((F.col("_start") < F.col("share") - 1e-6) | ((F.col("tokens") == 0) & (F.col("pass") == 1)))
        .withColumn("block", F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("long"))
    )
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "_u"), "doc_id", "pass", "stratum")
    return chosen.select(
        "doc_id", "stratum", "tokens", "pass", "block", (F.row_number().over(shuffled) - 1).alias("slot")
    )


def repeat_documents(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as ``order`` (of `mix_sources`) reads them, with the same columns."""
    times = order.groupBy(F.col("doc_id").alias("_id"), F.col("stratum").alias("_s")).agg(F.count("*").alias("_n"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_doc"), group_key("source").alias("_source"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_source") == F.col("_s"))
    return rows.join(times, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n")))).select("row.*")


def temperature_mixture(spark, root: str) -> DataFrame:
    """Training order of a corpus at 95 % of full evenness between sources, none read over 4 times."""
    return mix_sources(read_corpus(spark, root), target_entropy=0.95, max_repeats=4.0)
