"""SimHash near-duplicates by exact tiled comparison.

A fingerprint has 64 bits, and a bit is set if it is set in over half of the hashes of the text's
word shingles. Texts whose fingerprints differ in few bits are linked, and linked texts form groups.

All distinct fingerprints are compared, exactly, in tiles. A tile holds the fingerprints with the
same population counts in each 16-bit quarter. Two fingerprints within the radius have quarter
counts whose differences sum to the radius at most, so every other pair of tiles is skipped: about
99 in 100 for even fingerprints at radius 2. What remains is compared by numpy, an exclusive-or and
a bit count over blocks of bounded size. A large tile is cut into a grid, so no task compares more than
a fixed number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from chainsignals.llm.components import connected_components
from chainsignals.llm.text import blank_words, map_texts, read_corpus
from chainsignals.plans.workspace import materialize

#: Fingerprints of a tile that are compared with a batch of others at once.
BLOCK = 1024
#: Fingerprints on each side of a cell, so a cell compares up to the square of this number of pairs.
CELL = 1 << 17


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text, lower-cased in A-Z; 0 without words.

    Each run of ``shingle`` words counts as often as it occurs. A shorter text is one shingle.
    """
    words = blank_words(text.lower())
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    runs = [joined[s:e] for s, e in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, runs, repeat(seed))), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(runs)).view(">i8")[0])


def neighbour_steps(radius: int) -> list[tuple[int, int, int, int]]:
    """Differences of quarter counts within the radius, one of each pair of opposites, first none."""
    reach = range(-radius, radius + 1)
    steps = [s for s in product(reach, repeat=4) if sum(map(abs, s)) <= radius]
    return sorted(s for s in steps if s >= (0, 0, 0, 0))


def tile(quarters: list[Column]) -> Column:
    """One number for four counts of 0 to 16, with room for counts that a step has left out of range."""
    return sum((q + 64) * (1 << (8 * i)) for i, q in enumerate(quarters)).cast("long")


def star_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs within the radius join, at most one for each value.

    Values that are linked, however many pairs they form, are pointed at the smallest one.
    """
    i, j = np.nonzero(np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= radius)
    nodes, at = np.unique(np.concatenate([left[i], right[j]]), return_inverse=True)
    a, b = at[: len(i)], at[len(i) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links in rows (cell, guest, fp) sorted by cell and guest.

    A cell's own fingerprints come first and are kept; guests are compared with them as they pass.
    Memory holds one cell's own fingerprints and one batch.
    """
    current, own = None, np.empty(0, np.int64)
    for batch in batches:
        tiles, guests, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (guests[1:] != guests[:-1])) + 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for start, stop in zip([0, *cuts], [*cuts, len(tiles)]):
            if stop == start:
                continue
            if tiles[start] != current:
                current, own = tiles[start], np.empty(0, np.int64)
            part = values[start:stop]
            if not guests[start]:
                own = np.concatenate([own, part])
                continue
            for k in range(0, len(own), BLOCK):
                for m in range(0, len(part), 4 * BLOCK):
                    found.append(star_links(own[k : k + BLOCK], part[m : m + 4 * BLOCK], radius))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def fingerprint_links(fingerprints: DataFrame, radius: int, cell: int = CELL) -> DataFrame:
    """Links (a, b) that connect all distinct values of column fp within the radius of each other.

    The links join the same groups as all such pairs, but a group of n has about n links, not n². Each
    tile's own fingerprints and its guests, of which its own are some, are dealt to pieces of about ``cell``, and
    every two pieces meet in one cell.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fp", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    placed = fingerprints.select("fp", tile(quarters).alias("tile"))
    near = F.explode(F.array(*(F.col("tile") + sum(d << (8 * i) for i, d in enumerate(s)) for s in neighbour_steps(radius))))
    # One row for each of at most 17 ** 4 tiles.
    own = placed.groupBy("tile").agg(F.count("*").alias("own"))
    guests = own.select(near.alias("tile"), "own").groupBy("tile").agg(F.sum("own").alias("all"))
    pieces = lambda n: F.ceil(F.col(n) / cell).cast("int")
    grid = F.broadcast(own.join(guests, "tile").select("tile", pieces("own").alias("rows"), pieces("all").alias("columns")))

    def seats(at: DataFrame, guest: bool) -> DataFrame:
        piece = F.pmod(F.xxhash64("fp"), F.col("columns" if guest else "rows"))
        every = F.explode(F.sequence(F.lit(0), F.col("rows" if guest else "columns") - 1))
        dealt = at.join(grid, "tile").select("tile", "fp", piece.alias("mine"), every.alias("other"))
        row, column = ("other", "mine") if guest else ("mine", "other")
        number = F.shiftleft("tile", 32) + F.shiftleft(F.col(row).cast("long"), 16) + F.col(column)
        return dealt.select(number.alias("cell"), F.lit(guest).alias("guest"), "fp")

    visiting = placed.select("fp", near.alias("tile"))
    seated = seats(placed, False).union(seats(visiting, True))
    dealt = seated.repartition("cell").sortWithinPartitions("cell", "guest")
    return dealt.mapInArrow(lambda batches: compare_tiles(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row's doc_id and fp, and the smallest doc_id of its group as component_id.

    Two texts are linked if their fingerprints differ in at most ``radius`` bits; a group is all that
    links reach. Null and blank texts have fingerprint 0, which links like any other. Repeated rows
    stay and share a group. A null doc_id is never the smallest; a group without any other has a null
    component_id. No rows give no rows.
    """
    prints = materialize(map_texts(docs, "text", ["doc_id"], "fp long", lambda: lambda t: (fingerprint(t, shingle),)))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark, root: str) -> DataFrame:
    """Near-duplicate groups of a corpus: 3-word shingles, fingerprints up to 2 bits apart."""
    found = near_duplicates(read_corpus(spark, root), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
