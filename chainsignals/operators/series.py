"""Order-dependent series operators: row index, next/previous values, forward smoothing.

A series is the rows sharing ``keys`` (for bars, ``symbol`` and ``interval``),
ordered by a unique ``order`` column. Distances are counted in rows, not time.

Nothing here puts a whole series into one task. Work is split into blocks:

* ``with_row_index`` numbers rows inside coarse time buckets and adds each
  bucket's offset from a small per-bucket count table.
* ``shift_by_index`` (lead/lag) works per index block; the one row that
  crosses a block edge is copied into the neighbouring block.
* ``forward_means`` computes the forward exponentially weighted mean with a
  blocked suffix scan. Weights ``d^(j-i)`` are measured from each block's
  start, so they stay within ``[2^-128, 1]`` for blocks of ``64 * halflife``
  rows; each priced row is also copied into the previous block so every
  block sees the next block's rows, beyond which the remaining weight is
  below ``2^-64`` of the row's own. The mean at a row is then read at the next
  priced row, with a small per-block table for lookups across block edges
  (long runs of missing prices).

The blocked scan is linear in the number of rows; a window frame reaching
``unboundedFollowing`` would be quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.numeric import clean_price

# Half-life grid (in rows) used to evaluate signals, from zero up to one week of hourly bars.
DEFAULT_HALFLIVES: tuple[float, ...] = (0, 1, 2, 4, 8, 12, 24, 48, 96, 168)

# Rows per index block for lead/lag and for the zero half-life lookup.
SHIFT_BLOCK = 4096
# Default time bucket for numbering rows: 30 days.
INDEX_BUCKET_SECONDS = 30 * 86400
# Blocks hold this many half-lives, which bounds the tail weight a block drops to 2^-64.
HALFLIVES_PER_BLOCK = 64


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def with_row_index(
    df: DataFrame,
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
    index: str = "i",
    bucket_seconds: int = INDEX_BUCKET_SECONDS,
) -> DataFrame:
    """Add a dense 0-based position ``index`` per series, in ascending ``order``.

    Rows are numbered within ``(keys, time bucket)`` windows, and each bucket
    adds the number of rows in earlier buckets of its series. The per-bucket
    count table has one row per series and bucket, so it stays small however
    long the series is. ``order`` must be unique within a series.
    """
    ks = _keys(keys)
    bucket = F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*ks, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*ks).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *ks, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*ks, "_bucket").orderBy(order)
    numbered = with_bucket.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, ks + ["_bucket"], "inner")
        .withColumn(index, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def shift_by_index(
    indexed: DataFrame,
    value: str,
    name: str,
    offset: int,
    keys: Sequence[str] = ("symbol", "interval"),
    index: str = "i",
    block: int = SHIFT_BLOCK,
) -> DataFrame:
    """Add ``name`` = ``value`` of the row ``offset`` (+1 or -1) positions away; NULL past the ends.

    Rows are grouped into index blocks of ``block`` rows; the first row of a
    block is also copied into the previous block (for +1) or the last row
    into the next block (for -1), so the shift never needs a whole series.
    """
    if offset not in (1, -1):
        raise ValueError("offset must be 1 or -1")
    ks = _keys(keys)
    i = F.col(index)
    k = F.floor(i / F.lit(block)).cast("long")
    if offset == 1:
        carry = (i % F.lit(block) == 0) & (k > 0)
        neighbour = k - 1
    else:
        carry = i % F.lit(block) == F.lit(block - 1)
        neighbour = k + 1
    blocks = F.when(carry, F.array(k, neighbour)).otherwise(F.array(k))
    spread = indexed.withColumn("_k", k).withColumn("_blk", F.explode(blocks))
    w = Window.partitionBy(*ks, "_blk").orderBy(index)
    shifted = F.lead(value, 1) if offset == 1 else F.lag(value, 1)
    return (
        spread.withColumn(name, shifted.over(w))
        .where(F.col("_blk") == F.col("_k"))
        .drop("_k", "_blk")
    )


def halflife_parameters(halflife: float) -> tuple[float, float, int, bool]:
    """``(halflife, d, block_rows, zero)`` for one half-life counted in rows.

    ``d = 2^(-1/h)`` is the per-row decay. A zero, negative or NaN half-life
    means no smoothing: the forward mean is the next present value (``zero``).
    Half-lives under 1/64 row are treated the same way, since every later row
    then weighs less than 2^-64 of the next one. An infinite half-life has no
    normalised weights and is rejected.
    """
    h = float(halflife)
    if math.isinf(h):
        raise ValueError("an infinite half-life has no forward mean")
    if math.isnan(h) or h <= 0 or h < 1.0 / HALFLIVES_PER_BLOCK:
        return h, 0.0, SHIFT_BLOCK, True
    d = 2.0 ** (-1.0 / h)
    block = max(1, math.ceil(HALFLIVES_PER_BLOCK * h))
    return h, d, block, False


def _grid_column(halflives: Sequence[float]) -> Column:
    params = [halflife_parameters(h) for h in halflives]
    return F.array(
        *[
            F.struct(
                F.lit(h).cast("double").alias("halflife"),
                F.lit(d).cast("double").alias("_d"),
                F.lit(b).cast("long").alias("_B"),
                F.lit(z).alias("_zero"),
            )
            for h, d, b, z in params
        ]
    )


def forward_means(
    indexed: DataFrame,
    price: str,
    halflives: Sequence[float],
    keys: Sequence[str] = ("symbol", "interval"),
    index: str = "i",
    carry: Sequence[str] = ("open_time",),
) -> DataFrame:
    """Forward exponentially weighted mean of later present prices, for several half-lives.

    For row ``t`` and decay ``d``: ``ema[t] = Σ d^(j-t-1) P[j] / Σ d^(j-t-1)``
    over later rows ``j`` whose price is present (NaN and infinities count as
    missing). The row's own price is not included; the last row gets NULL.
    With no smoothing (``zero``) it is the next present price.

    Returns ``keys, carry…, index, halflife, price (cleaned), ema``.
    """
    ks = _keys(keys)
    carry = [c for c in carry if c not in ks and c != index]
    base = indexed.select(*ks, *carry, index, clean_price(F.col(price)).alias("_p"))
    grid = base.withColumn("_g", F.explode(_grid_column(halflives))).select(
        *ks, *carry, index, "_p", "_g.*"
    )
    i, p = F.col(index), F.col("_p")
    k = F.floor(i / F.col("_B")).cast("long")
    copy_back = p.isNotNull() & (k > 0) & ~F.col("_zero")
    spread = grid.withColumn("_k", k).withColumn(
        "_blk", F.explode(F.when(copy_back, F.array(k, k - 1)).otherwise(F.array(k)))
    )
    weight = F.when(p.isNotNull(), F.pow(F.col("_d"), (i - F.col("_blk") * F.col("_B")).cast("double")))
    block_w = Window.partitionBy(*ks, "halflife", "_blk").orderBy(F.col(index).desc())
    running = block_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mean_from_here = F.when(
        p.isNotNull(),
        F.when(F.col("_zero"), p).otherwise(
            F.sum(weight * p).over(running) / F.sum(weight).over(running)
        ),
    )
    own = spread.withColumn("_a", mean_from_here).where(F.col("_blk") == F.col("_k"))
    later = block_w.rowsBetween(Window.unboundedPreceding, -1)
    looked_up = own.withColumn("_next_a", F.last("_a", ignorenulls=True).over(later))

    # For lookups across block edges: each block's first priced mean, from block totals alone
    # (weights from the block start cancel), and for every block the first one in a later block.
    later_blocks = _later_block_means(grid, ks, index)
    return looked_up.join(later_blocks, ks + ["halflife", "_blk"], "left").select(
        *ks,
        *carry,
        index,
        "halflife",
        F.col("_p").alias(price),
        F.coalesce("_next_a", "_later_a").alias("ema"),
    )


def _later_block_means(grid: DataFrame, ks: list[str], index: str) -> DataFrame:
    """Per ``(keys, halflife, block)``: the forward mean at the first priced row of any later block.

    The mean at a block's first priced row ``f`` is
    ``(S_k + d^B S_{k+1}) / (W_k + d^B W_{k+1})`` where ``S`` and ``W`` are the
    block's weighted price and weight totals measured from its own start, so
    it needs only one partial aggregate per block (no sort of the rows) and a
    window over the small table of blocks.
    """
    i, p = F.col(index), F.col("_p")
    k = F.floor(i / F.col("_B")).cast("long")
    w = F.when(p.isNotNull(), F.pow(F.col("_d"), (i - k * F.col("_B")).cast("double")))
    totals = grid.groupBy(*ks, "halflife", k.alias("_blk")).agg(
        F.sum(w * p).alias("_sn"),
        F.sum(w).alias("_sd"),
        F.min_by(p, F.when(p.isNotNull(), i)).alias("_first_p"),
        F.first("_d").alias("_d"),
        F.first("_B").alias("_B"),
        F.first("_zero").alias("_zero"),
    )
    by_block = Window.partitionBy(*ks, "halflife").orderBy("_blk")
    decay = F.pow(F.col("_d"), F.col("_B").cast("double"))
    nxt_sn = F.coalesce(F.lead("_sn").over(by_block), F.lit(0.0))
    nxt_sd = F.coalesce(F.lead("_sd").over(by_block), F.lit(0.0))
    first_a = F.when(F.col("_zero"), F.col("_first_p")).otherwise(
        F.when(F.col("_sd") > 0, (F.col("_sn") + decay * nxt_sn) / (F.col("_sd") + decay * nxt_sd))
    )
    after = Window.partitionBy(*ks, "halflife").orderBy(F.col("_blk").desc())
    return totals.withColumn("_first_a", first_a).select(
        *ks,
        "halflife",
        "_blk",
        F.last("_first_a", ignorenulls=True)
        .over(after.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_later_a"),
    )


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """``ln(numerator / denominator)``; NULL when either is NULL or the ratio is not positive."""
    ratio = F.try_divide(numerator, denominator)
    return F.when(ratio > 0, F.log(ratio))


def _indexed(df: DataFrame, order: str, keys: Sequence[str]) -> DataFrame:
    """Number the rows and checkpoint the result: the scans below read it more than once."""
    indexed = with_row_index(df, order=order, keys=keys)
    spark = indexed.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        return indexed
    return indexed.checkpoint(eager=True)


def target_family(
    bars: DataFrame,
    halflives: Sequence[float] = DEFAULT_HALFLIVES,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
    index: str | None = None,
) -> DataFrame:
    """Forward smoothed log-return targets ``ln(ema / price)`` for every row and half-life.

    Long form: ``keys…, order, halflife, target``. Series never influence each
    other, and a target depends only on the row's own price and later prices.
    ``index`` names the column of `with_row_index` where the bars are numbered already.
    """
    if index:
        indexed = bars.select(*keys, order, price, F.col(index).alias("i"))
    else:
        indexed = _indexed(bars.select(*keys, order, price), order, keys)
    means = forward_means(indexed, price, halflives, keys=keys, carry=(order,))
    return means.select(
        *keys, order, "halflife", log_ratio(F.col("ema"), F.col(price)).alias("target")
    )


def forward_ema(
    bars: DataFrame,
    halflife: float = 24,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
) -> DataFrame:
    """Forward exponentially weighted mean at one half-life: ``keys…, order, ema``."""
    indexed = _indexed(bars.select(*keys, order, price), order, keys)
    means = forward_means(indexed, price, [halflife], keys=keys, carry=(order,))
    return means.select(*keys, order, "ema")


def forward_target(
    bars: DataFrame,
    halflife: float = 24,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
) -> DataFrame:
    """Forward smoothed log-return target at one half-life: ``keys…, order, target``."""
    family = target_family(bars, [halflife], price=price, order=order, keys=keys)
    return family.select(*keys, order, "target")


def forward_return(
    bars: DataFrame,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
) -> DataFrame:
    """One-step forward log return to the next present price: ``keys…, order, fwd_return``."""
    family = target_family(bars, [0], price=price, order=order, keys=keys)
    return family.select(*keys, order, F.col("target").alias("fwd_return"))


def next_value(
    bars: DataFrame,
    value: str = "close",
    name: str = "next_close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
) -> DataFrame:
    """The immediately following row's value: ``keys…, order, value, name``; NULL on the last row."""
    indexed = with_row_index(bars.select(*keys, order, value), order=order, keys=keys)
    shifted = shift_by_index(indexed, value, name, 1, keys=keys)
    return shifted.select(*keys, order, value, name)


def one_step_returns(
    bars: DataFrame,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
) -> DataFrame:
    """Forward and backward one-step log returns from one row numbering: ``keys…, order, fwd_return, bwd_return``."""
    indexed = _indexed(bars.select(*keys, order, price), order, keys)
    ks = list(keys)
    fwd = forward_means(indexed, price, [0], keys=keys, carry=(order,)).select(
        *ks, "i", log_ratio(F.col("ema"), F.col(price)).alias("fwd_return")
    )
    shifted = shift_by_index(indexed, price, "_prev", -1, keys=keys)
    bwd = shifted.select(
        *ks, order, "i", log_ratio(clean_price(F.col(price)), clean_price(F.col("_prev"))).alias("bwd_return")
    )
    return bwd.join(fwd, ks + ["i"], "inner").select(*ks, order, "fwd_return", "bwd_return")


def backward_return(
    bars: DataFrame,
    price: str = "close",
    order: str = "open_time",
    keys: Sequence[str] = ("symbol", "interval"),
    keep_index: bool = False,
    index: str | None = None,
) -> DataFrame:
    """``ln(P[t] / P[t-1])`` against the immediately preceding row: ``keys…, order, bwd_return``.

    NULL on the first row, when either price is missing (NaN and infinities
    included), or when the ratio is not positive. With ``keep_index`` the
    dense 0-based position ``i`` is kept after ``order``. ``index`` names the
    column of `with_row_index` where the bars are numbered already.
    """
    if index:
        indexed = bars.select(*keys, order, price, F.col(index).alias("i"))
    else:
        indexed = with_row_index(bars.select(*keys, order, price), order=order, keys=keys)
    shifted = shift_by_index(indexed, price, "_prev", -1, keys=keys)
    ret = log_ratio(clean_price(F.col(price)), clean_price(F.col("_prev")))
    position = ["i"] if keep_index else []
    return shifted.select(*keys, order, *position, ret.alias("bwd_return"))
