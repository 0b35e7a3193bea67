"""Running sums in a total order, with no group gathered in one task.

A window over a whole source would put that source in one task. Here rows are cut into slices by a
number that is spread evenly over [0, 1). Sums of whole slices give each slice its start, and a
window inside the slice gives the rest. There are about as many slices as rows in a slice, so both
steps stay near the square root of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def even_hash(*columns: Column) -> Column:
    """A double in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def range_slices(df: DataFrame, order: Sequence[str], rows: int) -> DataFrame:
    """Add ``_slice``: numbers of about equal ranges of the order, however many rows share its first columns.

    Save the result before it is read more than once, as borders come from a sample.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, min(math.isqrt(rows), max(least, rows >> 17)))
    return df.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id().cast("long"))


def running_sum(
    df: DataFrame,
    value: str,
    at: str,
    ties: Sequence[str],
    by: Sequence[str] = (),
    *,
    rows: int,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` up to and with this one.

    Rows are ordered by ``at``, which lies in [0, 1) and is spread evenly, and then by ``ties``.
    Rows equal in all of these come in any order. ``by`` holds no nulls. ``rows`` is the row count.
    ``df`` is read twice, so it should be a saved table. If it has slices of `range_slices`, those are
    used, and ``at`` may be uneven.
    """
    slices = max(1, math.isqrt(rows))
    cut = df if "_slice" in df.columns else df.withColumn("_slice", F.floor(F.col(at) * slices).cast("long"))
    keys = [*by, "_slice"]
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = (
        Window.partitionBy(*keys)
        .orderBy(at, *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        cut.join(starts, keys)
        .withColumn(name, F.col("_start") + F.sum(value).over(inside))
        .drop("_slice", "_start")
    )
