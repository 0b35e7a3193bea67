"""Tables kept by streams as one folder for each micro-batch, and their compaction.

Spark may run a micro-batch again after a failure. Each batch therefore writes only the folder with
its own number, and a second run replaces just that. Earlier batches are never rewritten, so a write
that is interrupted anywhere can't lose them. Readers pick the newest row of each key.

Folders add up, so `compact` merges the earlier ones into a new folder. Readers take it in place of the
batches that it covers as soon as it is complete, and only then. Those batches stay on disk untouched,
so a reader that started before goes on undisturbed; `unread_folders` lists what can be removed later.

A table belongs to one stream checkpoint: a new checkpoint numbers its batches from 0 again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BATCH = "batch_id"
#: Where compacted batches are, below the table. Spark skips such names when it reads a whole folder.
MERGED = "_merged"
#: Rows of a compacted file.
FILE_ROWS = 5_000_000


def batch_writer(
    table: str, rows_of: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that saves ``rows_of(batch)`` as the batch's own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    return write


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` that hold a complete write."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    names = [s.getPath().getName() for s in files.listStatus(root) if s.isDirectory()]
    done = lambda name: files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    return sorted(n for n in names if done(n))


def _state(spark: SparkSession, table: str) -> tuple[str | None, int, list[int]]:
    """The newest compacted folder, the last batch in it, and the later batches in order."""
    merged = next(reversed(_folders(spark, f"{table}/{MERGED}")), None)
    last = int(merged.split("-")[0]) if merged else -1
    numbers = (int(n.removeprefix(f"{BATCH}=")) for n in _folders(spark, table) if n.startswith(f"{BATCH}="))
    return merged, last, sorted(n for n in numbers if n > last)


def _read(spark: SparkSession, table: str, schema: StructType, merged: str | None, last: int, batches: list[int]) -> DataFrame:
    found = spark.createDataFrame([], StructType([*schema.fields]).add(BATCH, LongType()))
    if batches:
        reader = spark.read.schema(found.schema).option("basePath", table)
        found = reader.parquet(*(f"{table}/{BATCH}={n}" for n in batches))
    if merged:
        older = spark.read.schema(schema).parquet(f"{table}/{MERGED}/{merged}")
        found = found.unionByName(older.withColumn(BATCH, F.lit(last).cast("long")))
    return found


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of all complete batches, with the number of their batch, or of the last one merged with it."""
    return _read(spark, table, schema, *_state(spark, table))


def newest(rows: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The row of each key from the newest batch that has one."""
    rest = [c for c in schema.fieldNames() if c not in keys]
    latest = F.max_by(F.struct(*rest), BATCH).alias("_row")
    found = rows.groupBy(*keys).agg(latest)
    return found.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in schema.fieldNames()])


def newest_rows(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """A table's row of each key from the newest batch that has one."""
    return newest(read_batches(spark, table, schema), schema, keys)


def compact(
    spark: SparkSession,
    table: str,
    schema: StructType,
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sort_by: Sequence[str] = (),
    caught_up: bool = False,
    file_rows: int = FILE_ROWS,
) -> None:
    """Merge earlier batches into one folder, whose number of files depends on its rows alone.

    ``merge`` turns the rows of several batches, with their ``batch_id``, into those that readers need. The
    stream can go on meanwhile, and may still run its newest batch again, so that one is left out. Say
    ``caught_up`` when the stream has ended without an error; then the newest batch is merged too. A run that is
    interrupted leaves a folder that is never read; run it again. Without new batches nothing happens.
    """
    merged, last, batches = _state(spark, table)
    earlier = batches if caught_up else batches[:-1]
    if not earlier:
        return
    rows = _read(spark, table, schema, merged, last, earlier)
    files = max(1, math.ceil(rows.count() / file_rows))
    found = merge(rows).select(*schema.fieldNames())
    spread = found.repartitionByRange(files, *sort_by).sortWithinPartitions(*sort_by) if sort_by else found.repartition(files)
    spread.write.parquet(f"{table}/{MERGED}/{earlier[-1]:012d}-{uuid.uuid4().hex[:12]}")


def unread_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders that readers no longer open; remove them when none that started before the compaction is left."""
    merged, last, _ = _state(spark, table)
    old = [f"{table}/{n}" for n in _folders(spark, table) if n.startswith(f"{BATCH}=") and int(n.removeprefix(f"{BATCH}=")) <= last]
    return old + [f"{table}/{MERGED}/{n}" for n in _folders(spark, f"{table}/{MERGED}") if n != merged]
