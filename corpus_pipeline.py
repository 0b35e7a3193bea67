"""From raw documents to training shards, stage by stage.

Each stage gets the documents that the one before kept, and returns those that it keeps. All but the
last return the same columns as they got. `run` saves every stage's result in the shared folder, so a
later stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.llm.interleaving import shard_documents
from chainsignals.llm.language_codes import identify_languages, train
from chainsignals.llm.mixing import mix_sources, repeat_documents
from chainsignals.llm.simhash import near_duplicates
from chainsignals.llm.text import read_corpus
from chainsignals.llm.winnowing import contamination
from chainsignals.plans.workspace import discard, work_dir


def identity() -> Column:
    """What a document is told by: its doc_id, which may be null or repeated, with a hash of its text."""
    return F.struct("doc_id", F.xxhash64("text"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any text in a language: null, empty, or no letter at all.

    Only the classifier's answer ``und`` rejects a document; an ambiguous or unlikely language doesn't.
    Documents without a ``lang`` get the language that was found, unless it is ambiguous. Where the corpus has no
    labels to learn languages from, every text with a letter stays as it is.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = identify_languages(rows, model, keep=["row"])
    known = F.coalesce("row.lang", F.when(~F.col("ambiguous"), F.col("lang_pred")))
    return found.where("lang_pred != 'und'").select(F.col("row").withField("lang", known).alias("row")).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Documents without a doc_id come first. Of rows that share a doc_id, those with different texts are
    different documents, and of rows with the same text one stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), identity().alias("id"))
    groups = near_duplicates(docs.select(identity().alias("doc_id"), "text"), shingle=3, radius=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first"))
    return rows.join(first, F.col("id") == F.col("first"), "left_semi").dropDuplicates(["id"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), identity().alias("id"))
    judged = contamination(docs.select(identity().alias("doc_id"), "text"), read_corpus(spark, root, "benchmark"))
    bad = judged.where("contaminated").select(F.col("doc_id").alias("bad"))
    return rows.join(bad, F.col("id") == F.col("bad"), "left_anti").select("row.*")


def evened_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of smaller sources, up to twice, to even out the mixture; all are kept."""
    return repeat_documents(docs, mix_sources(docs, max_repeats=2.0, keep_all=True))


def training_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each row its shard and its slot there; every shard has the mixture of the whole."""
    return shard_documents(docs, shards=40)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mixture", evened_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a corpus folder.

    A stage's table is removed when the next one is complete; the last one stays.
    """
    docs, before = read_corpus(spark, root), None
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
