"""Merkle manifest of a dataset: a digest for every row, and a proof that ties it to one root.

Rows are leaves. Within each source they are ranked, and every 16 consecutive nodes become one node
until a single one is left. The sources' nodes are joined in the same way, up to the root.

The rank's hexadecimal digits are grouped away one after the other. Each step nests the nodes below as
structs, so a block of 4,096 leaves becomes one nested row, whatever the size of its source. Block
digests are the leaves of the next, far smaller round, whose proofs come back as one more member of the
block's own group. The block is then unfolded, which gives every leaf its siblings without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.llm.ordering import range_slices
from chainsignals.llm.text import group_key
from chainsignals.plans.workspace import materialize

#: Nodes that are hashed together, as a number of bits: 16 nodes, one hexadecimal digit of the rank.
BITS = 4
#: Digits that are grouped away in one round: 16 ** 3 leaves form a block.
DIGITS = 3
#: Characters of a digest in hexadecimal.
WIDE = 64


def digest(*values: Column) -> Column:
    """SHA-256 of values that are joined without a border, in lower-case hexadecimal."""
    return F.sha2(F.concat(*values), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values in which each is told apart from its neighbours.

    A value counts as the number of its UTF-8 bytes, a colon and the value; null counts as a minus sign.
    """
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column) -> Column:
    """Digests of all siblings on a path as one text, from the leaf's level up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def ranked(rows: DataFrame, order: Sequence[str], total: int) -> DataFrame:
    """Add ``at``, each row's rank in its tree from 0, and ``n``, the tree's rows; no tree is gathered."""
    cut = materialize(range_slices(rows, ["tree", *order], total))
    sizes = cut.groupBy("tree", "_slice").agg(F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "tree", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(tree).alias("n")
    )
    inside = F.row_number().over(Window.partitionBy("tree", "_slice").orderBy(*order))
    return cut.join(starts, ["tree", "_slice"]).withColumn("at", F.col("_start") + inside - 1).drop("_slice", "_start")


def parent(kids: Column) -> Column:
    """Digest of up to 16 nodes; the only node of a tree stays as it is."""
    return F.when(F.col("n") == 1, kids[0]["hash"]).otherwise(F.sha2(F.array_join(kids["hash"], ""), 256)).alias("hash")


def group_digit(nodes: DataFrame, *fields: str) -> DataFrame:
    """Nodes (tree, n, at, hash) one level up, with the ``fields`` of those below nested as ``kids``."""
    digit = F.col("at").bitwiseAND((1 << BITS) - 1).alias("digit")
    grouped = nodes.groupBy("tree", "n", F.shiftright("at", BITS).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct(digit, "hash", *fields))).alias("kids")
    )
    above = F.ceil(F.col("n") / (1 << BITS)).cast("long").alias("n")
    return grouped.select("tree", above, "at", parent(F.col("kids")), "kids")


def step_beside(hashes: str, digit: str) -> Column:
    """The siblings before and after one of up to 16 digests that stand in one text."""
    at = F.col(digit) * WIDE
    return F.struct(
        F.substring(F.col(hashes), F.lit(1), at).alias("left"),
        F.substring(F.col(hashes), at + WIDE + 1, F.lit(WIDE << BITS)).alias("right"),
    )


def climb(nodes: DataFrame, largest: int, joined: bool = False) -> DataFrame:
    """For every node (tree, at, n, hash, item): item, subroot, root and path.

    ``largest`` is the node count of the largest tree. When each tree is down to one node, these
    subroots, ordered by tree, are the nodes of a last tree. ``joined`` says that this is the last one.
    """
    if largest <= 1:
        if joined:
            steps = F.array().cast("array<struct<left: string, right: string>>")
            return nodes.select("item", F.col("hash").alias("subroot"), F.col("hash").alias("root"), steps.alias("path"))
        trees = nodes.count()
        tops = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash", F.struct("item", "hash").alias("item"))
        last = climb(ranked(tops, ["name"], trees).drop("name"), trees, joined=True)
        return last.select("item.item", F.col("item.hash").alias("subroot"), "root", "path")

    lower = group_digit(nodes, "item")
    for _ in range(DIGITS - 2):
        lower = group_digit(lower, "kids")
    lower = materialize(lower)
    block = F.shiftright("at", BITS)
    tops = group_digit(lower).select("tree", "n", "at", "hash", F.struct("tree", "at").alias("item"))
    above = climb(tops, -(-largest // (1 << BITS * DIGITS)), joined)

    # A block's own members and the path above it meet in the last group.
    member = F.struct(F.col("at").bitwiseAND((1 << BITS) - 1).alias("digit"), "hash", "kids")
    way = F.struct("subroot", "root", "path")
    members = lower.select("tree", "n", block.alias("at"), member.alias("member"), F.lit(None).alias("way"))
    paths = above.select("item.tree", F.lit(None).alias("n"), "item.at", F.lit(None).alias("member"), way.alias("way"))
    blocks = members.unionByName(paths).groupBy("tree", "at").agg(
        F.array_sort(F.collect_list("member")).alias("kids"),
        F.first("way", ignorenulls=True).alias("way"),
        (F.max("n") > 1).alias("shared"),
    )
    none = F.array().cast("array<struct<left: string, right: string>>")
    found = blocks.select("way", "shared", none.alias("path"), "kids")
    for below in ["kids"] * (DIGITS - 1) + ["item"]:
        # A tree's only node is its top already, so there is no step above it.
        shared = F.col("shared") | (F.size("kids") > 1)
        each = found.select("way", shared.alias("shared"), "path", F.array_join("kids.hash", "").alias("hashes"), F.inline("kids"))
        step = F.when(F.col("shared"), F.array(step_beside("hashes", "digit"))).otherwise(none)
        found = each.select("way", "shared", F.concat(step, "path").alias("path"), F.col(below))
    return found.select("item", "way.subroot", "way.root", F.concat("path", "way.path").alias("path"))


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    keep: Sequence[str] = ("doc_id",),
    order: str = "doc_id",
    group: str = "source",
) -> DataFrame:
    """For every row of ``docs``: the columns in ``keep``, leaf, subroot, root and path.

    ``leaf`` is the `leaf_digest` of the ``fields``. ``path`` holds the siblings (left, right) at every
    level up to the ``root``, so `fold` tells whether a row is the one that the manifest was made for.
    ``subroot`` covers the row's ``group``. Leaves stand in the order of ``order``; a null comes first,
    and rows that share a value are ordered by their digests. Rows with a null group form one of their
    own, the first. Repeated rows are leaves of their own. Texts are read once, and only digests
    and kept columns are shuffled. No rows give no rows.
    """
    leaves = docs.select(
        group_key(group).alias("tree"),
        F.struct(F.col(order).alias("order"), leaf_digest(*(F.col(f) for f in fields)).alias("leaf")).alias("by"),
        F.struct(*(F.col(k).alias(f"k{i}") for i, k in enumerate(keep))).alias("item"),
    )
    leaves = materialize(leaves)
    largest = leaves.groupBy("tree").count().agg(F.max("count"), F.sum("count")).first()
    nodes = ranked(leaves, ["by"], largest[1] or 0)
    nodes = nodes.select("tree", "at", "n", F.col("by.leaf").alias("hash"), F.struct("by.leaf", "item").alias("item"))
    found = climb(nodes, largest[0] or 0)
    kept = [F.col(f"item.item.k{i}").alias(k) for i, k in enumerate(keep)]
    return found.select(*kept, "item.leaf", "subroot", "root", "path")
