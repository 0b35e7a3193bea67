"""Exact top-k search by inner product over an impact-ordered index.

Components are whole numbers, written as sums of powers of two. A posting says that a row has a power
in a dimension, and the power is its impact. The index keeps the postings of each block of rows in one
segment for each impact, largest first, as bits with the signs beside them.

A search adds up segments in that order, for many queries at once. What the remaining segments can
still add or take away is known at every step. The search stops as soon as this proves that few rows
can be among the best, and only those are scored exactly. Rows are never left out for any other reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.llm.text import read_corpus
from chainsignals.plans.workspace import materialize

#: Queries that are searched together, and rows that are scored at once.
QUERIES, ROWS = 8192, 1024
#: Components that a block of the index holds at most.
BLOCK = 1 << 20
BLOCKS = "cell long, row_block boolean, dims int, ids binary, signs binary, segments array<binary>"


def whole_vectors(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors of rows (id, vector), one pair for each length of vectors.

    Components are rounded down after scaling. Rows without an id, empty vectors, and those with a
    component that is null or not finite are left out.
    """
    lists = batch.column(1).cast(pa.list_(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False) * scale)
    ends = np.cumsum(sizes)
    named = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
    ids = pc.fill_null(batch.column(0), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    for size in np.unique(sizes[named & (sizes > 0)]):
        at = np.flatnonzero(named & (sizes == size))
        vectors = values[(ends[at] - size)[:, None] + np.arange(size)]
        good = np.isfinite(vectors).all(axis=1)
        if good.any():
            yield ids[at[good]], vectors[good].astype(np.int64)


def index_blocks(batches: Iterator[pa.RecordBatch], scale: float, row_block: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of rows (cell, id, vector) as rows of BLOCKS; see the module's text for the segments."""
    for batch in batches:
        cells = batch.column(0).to_numpy()
        for cell in np.unique(cells):
            part = batch.filter(pa.array(cells == cell)).select([1, 2])
            for ids, vectors in whole_vectors(part, scale):
                dims = vectors.shape[1]
                for at in range(0, len(ids), max(1, BLOCK // dims)):
                    some, whole = ids[at : at + max(1, BLOCK // dims)], vectors[at : at + max(1, BLOCK // dims)]
                    sizes = np.abs(whole)
                    bits = range(int(sizes.max()).bit_length() - 1, -1, -1)
                    columns = [
                        pa.array([cell], pa.int64()), pa.array([row_block]), pa.array([dims], pa.int32()),
                        pa.array([some.tobytes()]), pa.array([np.packbits(whole < 0).tobytes()]),
                        pa.array([[np.packbits(sizes >> b & 1).tobytes() for b in bits]], pa.list_(pa.binary())),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["cell", "row_block", "dims", "ids", "signs", "segments"])


class Block:
    """One block of the index: ids, and segments by falling impact."""

    def __init__(self, dims: int, ids: bytes, signs: bytes, segments: list[bytes]):
        self.ids = np.frombuffer(ids, np.int64)
        self.shape = (len(self.ids), dims)
        self.signs = 1 - 2 * self._bits(signs).astype(np.int8)
        self.segments = segments

    def _bits(self, packed: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=self.shape[0] * self.shape[1]).reshape(self.shape)

    def postings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each impact with a matrix of 1, -1 and 0: the signs where rows have a posting."""
        for i, packed in enumerate(self.segments):
            yield 1 << (len(self.segments) - 1 - i), self._bits(packed) * self.signs

    def vectors(self) -> np.ndarray:
        return sum((signed * np.int64(impact) for impact, signed in self.postings()), np.zeros(self.shape, np.int64))


class Best:
    """The k best rows that a set of queries has met, by falling score and then by rising id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.weights = vectors.astype(np.float64)
        self.reach = np.abs(self.weights).sum(axis=1)
        self.query, self.row, self.score = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), -np.inf)

    def search(self, block: Block) -> None:
        """Add a block's rows that are among the best."""
        segments = list(block.postings())
        for start in range(0, len(block.ids), ROWS):
            part = slice(start, start + ROWS)
            ids = block.ids[part]
            own = self.ids[:, None] == ids
            sums = np.zeros(own.shape)
            sums[own] = -np.inf
            possible = ~own
            for impact, signed in segments:
                sums += self.weights @ (signed[part].T * float(impact))
                # Rounding is far below this margin.
                rest = self.reach * ((impact - 1) + 1e-9 * impact)
                least = self.least
                if np.isinf(least).any() and len(ids) >= self.k:
                    kth = np.partition(sums, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
                    least = np.maximum(least, kth - rest)
                possible = sums >= (least - rest)[:, None]
                if possible.sum() <= 4 * self.k * len(self.ids) or impact == 1:
                    break
            query, row = np.nonzero(possible & ~own)
            self.add(query, ids[row], query_scores(self.vectors, query, segments, row + start))

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        query, row, score = (np.concatenate(x) for x in ((self.query, query), (self.row, row), (self.score, score)))
        order = np.lexsort((row, -score, query))
        query = query[order]
        first = np.searchsorted(query, query, side="left")
        kept = np.arange(len(query)) - first < self.k
        self.query, self.row, self.score = query[kept], row[order][kept], score[order][kept]
        full = (np.arange(len(query)) - first == self.k - 1)
        self.least[query[full]] = score[order][full]


def query_scores(vectors: np.ndarray, query: np.ndarray, segments: list[tuple[int, np.ndarray]], row: np.ndarray) -> np.ndarray:
    """Exact inner products of pairs of queries and rows, in bounded memory."""
    found = np.zeros(len(query), np.int64)
    for at in range(0, len(query), 1 << 14):
        part = slice(at, at + (1 << 14))
        whole = sum(signed[row[part]] * np.int64(impact) for impact, signed in segments)
        found[part] = np.einsum("ij,ij->i", vectors[query[part]], whole) if segments else 0
    return found


def search_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best rows (query_id, vec_id, score) in blocks sorted by cell and length, those of queries first."""
    place, asked, best = None, [], None

    def answer() -> Iterator[pa.RecordBatch]:
        if best is not None:
            columns = [pa.array(x) for x in (best.ids[best.query], best.row, best.score)]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    for batch in batches:
        for i in range(batch.num_rows):
            cell, row_block, dims, *data = (c[i].as_py() for c in batch.columns)
            if (cell, dims) != place:
                yield from answer()
                place, asked, best = (cell, dims), [], None
            block = Block(dims, *data)
            if not row_block:
                asked.append(block)
            elif asked:
                best = best or Best(np.concatenate([b.ids for b in asked]), np.concatenate([b.vectors() for b in asked]), k)
                best.search(block)
    yield from answer()


def best_products(
    rows: DataFrame, queries: DataFrame, k: int = 5, scale: float = 1.0, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: query_id, rank, vec_id and score.

    Both tables have an ``id``, a whole number, and a ``vector``. Scaled components are rounded down, so
    scores are whole numbers; they must fit in 63 bits. Equal scores rank by the smaller id, and rank 1 is the
    best. A query never finds rows of its own id. Only vectors of the same length are compared. Rows without an
    id, and vectors that are null, empty or hold a null or non-finite component, take no part. A row that
    occurs twice is found twice. Of queries that share an id, the one with the smallest vector counts.

    Queries are searched in groups of about 8,192. Each group meets every block of the index once, in as
    many cells as the session has shuffle partitions, and each cell passes on ``k`` rows a query.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, -(-queries.count() // QUERIES))
    cuts = max(1, -(-2 * parts // groups))

    def blocks(df: DataFrame, row_block: bool) -> DataFrame:
        at = F.pmod(F.xxhash64(F.col(id)), F.lit(cuts if row_block else groups))
        columns = df.select(at.alias("cell"), F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
        # Rows of a cell come together first, so that blocks are large however many cells there are.
        dealt = columns.repartition(parts, "cell").sortWithinPartitions("cell")
        return dealt.mapInArrow(lambda batches: index_blocks(batches, scale, row_block), BLOCKS)

    index = materialize(blocks(rows, True))
    asked = blocks(queries.groupBy(id).agg(F.min(vector).alias(vector)), False).withColumn("cell", F.col("cell") * cuts)
    every = lambda df, count, step: df.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).withColumn(
        "cell", F.col("cell") + F.col("to") * step
    ).drop("to")
    seated = every(index, groups, cuts).unionByName(every(asked, cuts, 1))
    order = ["cell", "dims", "row_block"]
    found = (
        seated.repartition(2 * parts, "cell")
        .sortWithinPartitions(*order)
        .mapInArrow(lambda batches: search_cells(batches, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    rows = read_corpus(spark, root, "embeddings").select("vec_id", "embedding")
    return best_products(rows, rows.where(F.col("vec_id") % 50 == 0), k=5, scale=256)
