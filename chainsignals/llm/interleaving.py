"""Sharding by proportional stratified interleaving: every shard has the mixture of the whole.

Rows are shuffled within their source by a seeded hash and ranked there. Sorted by the fraction
``(rank - 1/2) / rows of the source``, the sources interleave in proportion all along the order, so
equal cuts of it hold each source's share, give or take a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsignals.llm.ordering import even_hash, range_slices, running_sum
from chainsignals.llm.text import group_key, read_corpus
from chainsignals.plans.workspace import materialize

#: What tells rows of a corpus apart; rows equal in all of these are interchangeable.
IDENTITY = ["doc_id", "text_crc32", "size", "stratum", "row_hash"]


#: Columns that sharding adds.
PLACE = ("shard", "slot")


def row_facts(docs: DataFrame, *more: Column) -> DataFrame:
    """Per row: doc_id, stratum (a key of the source), size and CRC-32 of the text, a hash of all columns, and ``more``.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's own fields. A null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id"),
        group_key("source").alias("stratum"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(*(c for c in docs.columns if c not in PLACE)).alias("row_hash"),
        *more,
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text, source): adds shard and slot to `row_facts`.

    Row counts of shards differ by one at most, and slots of a shard run from 0 without a gap. Rows
    with a null source form a stratum of their own. Repeated rows are placed one by one. Only the
    few numbers of `row_facts` are shuffled; texts stay where they are. No rows give no rows.
    """
    # The number tells equal rows apart, so that a large group of them can be cut.
    facts = materialize(row_facts(docs, F.monotonically_increasing_id().alias("_n")))
    total = facts.count()
    columns = [c for c in facts.columns if c != "_n"]
    if not total:
        return facts.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).drop("_n")
    one = facts.withColumns({"_one": F.lit(1).cast("long"), "_u": even_hash(F.lit(seed), "doc_id")})
    ties = [*IDENTITY, "_n"]
    cut = materialize(range_slices(one, ["_u", *ties], total))
    ranked = running_sum(cut, "_one", "_u", ties, ["stratum"], rows=total, name="_rank")
    counts = facts.groupBy("stratum").agg(F.count("*").alias("_rows"))
    fraction = ranked.join(counts, "stratum").withColumn("_f", (F.col("_rank") - 0.5) / F.col("_rows"))
    # Sources of equal size share their fractions, so slices are cut by the whole order.
    order = materialize(range_slices(fraction.select(*facts.columns, "_one", "_f", "_u"), ["_f", "_u", *ties], total))
    placed = running_sum(order, "_one", "_f", ["_u", *ties], rows=total, name="_place")
    place, shard = F.col("_place") - 1, F.col("shard")
    return (
        placed.withColumn("shard", F.floor(place * shards / total).cast("int"))
        .withColumn("slot", place - F.ceil(shard.cast("long") * total / shards))
        .select(*columns, "shard", "slot")
    )


def shard_documents(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` with shard and slot, which replace columns of those names.

    Texts are shuffled once. Rows are matched to their places by doc_id, which may be null, and by hashes of
    their content. Equal rows are shuffled as one, which then takes all of their places.
    """
    places = assign_shards(docs, shards, seed).select(F.struct(*IDENTITY).alias("same"), *PLACE)
    columns = [c for c in docs.columns if c not in PLACE]
    facts = row_facts(docs, F.struct(*columns).alias("row"))
    different = facts.select("row", F.struct(*IDENTITY).alias("id")).dropDuplicates(["id"])
    return different.join(places, F.col("id") == F.col("same")).select("row.*", *PLACE)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, in slot order within each file."""
    spread = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    spread.write.partitionBy("shard").parquet(path)


def interleaved_shards(spark, root: str) -> DataFrame:
    """Where each document of a corpus goes when it is cut into 40 shards of equal row counts."""
    placed = assign_shards(read_corpus(spark, root), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
