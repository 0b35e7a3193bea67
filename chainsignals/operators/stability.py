"""Does a correlation last: over time, at a delay, and under resampling?

Signals come as ``signal, ts, value`` and targets as ``open_time, halflife, target``, with one row for each
time bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.operators import evaluation as E
from chainsignals.operators.robustness import complete_grid

#: Bars whose pairs are weighted in one task.
SLICE = 1024


def pairs(signals: DataFrame, targets: DataFrame) -> DataFrame:
    """``signal, ts, halflife, value, target`` where both value and target are present."""
    known = targets.where("target IS NOT NULL").select(F.col("open_time").alias("ts"), "halflife", "target")
    return signals.where("value IS NOT NULL").join(known, "ts").select("signal", "ts", "halflife", "value", "target")


def delayed_curves(
    signals: DataFrame, targets: DataFrame, bars: DataFrame, names: Sequence[str], delays: Sequence[int], halflives: Sequence[float]
) -> DataFrame:
    """``signal, delay, halflife, corr, n``: each signal against the targets of a bar ``delay`` bars later.

    ``bars`` has ``open_time`` and its position ``i`` in the series, so missing bars add no delay. Every
    combination has a row.
    """
    place = bars.select(F.col("open_time").alias("ts"), "i")
    moved = signals.join(place, "ts").select("signal", "value", "i", F.explode(F.array(*map(F.lit, delays))).alias("delay"))
    later = bars.select(F.col("i").alias("_i"), F.col("open_time").alias("ts"))
    shifted = moved.join(later, F.col("i") + F.col("delay") == F.col("_i")).select("signal", "delay", "ts", "value")
    curve = E.correlation_curve(shifted, targets, keys=("signal", "delay"))
    return complete_grid(curve, signal=names, delay=delays, halflife=halflives)


def pooled_correlation(days: Column) -> Column:
    """Pearson correlation of all pairs behind per-day moments, NULL if one side is constant.

    Days are pooled around their common mean, so pairs outside them have no part in it, not even by rounding.
    """
    total = lambda of: F.aggregate(days, F.lit(0.0), lambda s, d: s + of(d))
    n = total(lambda d: d["n"].cast("double"))
    mean_x, mean_y = (total(lambda d, m=m: d["n"] * d[m]) / n for m in ("mean_x", "mean_y"))

    def spread(sums: Column) -> Column:
        x, y = sums["mean_x"], sums["mean_y"]
        about = lambda inner, a, b: total(lambda d: d[inner] + d["n"] * (d[a[0]] - a[1]) * (d[b[0]] - b[1]))
        first, second = ("mean_x", x), ("mean_y", y)
        return about("xy", first, second) / F.sqrt(about("xx", first, first) * about("yy", second, second))

    # A list of one lets the means be computed once and used in all three sums.
    means = F.array(F.struct(mean_x.alias("mean_x"), mean_y.alias("mean_y")))
    found = F.transform(means, spread)[0]
    varies = (F.array_min(days["low_x"]) < F.array_max(days["high_x"])) & (F.array_min(days["low_y"]) < F.array_max(days["high_y"]))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.nanvl(found, F.lit(None).cast("double")))))


def rolling_correlation(
    signals: DataFrame, targets: DataFrame, bars: DataFrame, names: Sequence[str], halflives: Sequence[float], days: int = 90
) -> DataFrame:
    """``signal, halflife, day, corr, n`` over the pairs of each UTC day and the ``days - 1`` before it.

    Every day on which one of the ``bars`` opens has a row for each signal and half-life; ``n`` is 0 where
    there are no pairs. Pairs are summed up for each day first, so a window holds ``days`` rows at most.
    """
    x, y = "value", "target"
    daily = pairs(signals, targets).groupBy("signal", "halflife", F.to_date("ts").alias("day")).agg(
        F.struct(
            F.count("*").alias("n"), F.regr_avgx(y, x).alias("mean_x"), F.regr_avgy(y, x).alias("mean_y"),
            F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"), F.regr_sxy(y, x).alias("xy"),
            F.min(x).alias("low_x"), F.max(x).alias("high_x"), F.min(y).alias("low_y"), F.max(y).alias("high_y"),
        ).alias("sums")
    )
    grid = bars.select(F.to_date("open_time").alias("day")).distinct()
    for name, values in (("signal", names), ("halflife", map(float, halflives))):
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    number = F.unix_date("day")
    window = Window.partitionBy("signal", "halflife").orderBy(number).rangeBetween(1 - days, 0)
    found = grid.join(daily, ["signal", "halflife", "day"], "left").withColumn("held", F.collect_list("sums").over(window))
    n = F.aggregate("held", F.lit(0).cast("long"), lambda s, d: s + d["n"])
    return found.select("signal", "halflife", "day", pooled_correlation(F.col("held")).alias("corr"), n.alias("n"))


def resampled_sums(bars: int, length: int, resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from one slice of pairs (signal, i, halflife, x, y) to its part of every resample's sums.

    A resample draws enough blocks of ``length`` consecutive bars to cover ``bars``, all from one seeded
    stream, so every slice sees the same draws. A pair counts once for each block that holds its bar.
    """

    def sums(part: pd.DataFrame) -> pd.DataFrame:
        draws = np.random.default_rng(seed).integers(0, bars - length + 1, (resamples, -(-bars // length)))
        first = int(part["i"].iloc[0]) // SLICE * SLICE
        begin, end = (np.clip(draws + add - first, 0, SLICE) for add in (0, length))
        row = np.arange(resamples)[:, None] * (SLICE + 1)
        size = resamples * (SLICE + 1)
        change = np.bincount((row + begin).ravel(), minlength=size) - np.bincount((row + end).ravel(), minlength=size)
        weights = change.reshape(resamples, -1).cumsum(axis=1)[:, :SLICE].astype(float)
        found = []
        for halflife, rows in part.groupby("halflife"):
            x, y = rows["x"].to_numpy(), rows["y"].to_numpy()
            each = np.column_stack([np.ones(len(x)), x, y, x * x, y * y, x * y])
            table = pd.DataFrame(weights[:, rows["i"].to_numpy() - first] @ each, columns=["n", "sx", "sy", "xx", "yy", "xy"])
            table.insert(0, "resample", np.arange(resamples))
            table.insert(0, "halflife", halflife)
            found.append(table[table["n"] > 0])
        table = pd.concat(found)
        table.insert(0, "signal", part["signal"].iloc[0])
        return table

    return sums


def correlation_intervals(
    signals: DataFrame,
    targets: DataFrame,
    bars: DataFrame,
    length: int = 336,
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 11,
) -> DataFrame:
    """``signal, halflife, corr, n`` with ``lower`` and ``upper``, a block-bootstrap interval of ``corr``.

    Targets at long half-lives overlap, so single hours aren't independent. Each resample therefore draws blocks
    of ``length`` consecutive bars, every start being equally likely, and correlates their pairs. ``lower``
    and ``upper`` are percentiles of those correlations. Resamples in which a side is constant don't count. Both
    are NULL where ``corr`` is. ``bars`` has ``open_time`` and its position ``i``. Equal seeds give equal rows.

    Pairs are cut into slices of bars, and each task turns a slice into sums for every resample.
    """
    known = pairs(signals, targets).join(bars.select(F.col("open_time").alias("ts"), "i"), "ts")
    keys = ["signal", "halflife"]
    usual = known.groupBy(*keys).agg(
        F.avg("value").alias("mx"), F.avg("target").alias("my"), F.stddev_pop("value").alias("dx"), F.stddev_pop("target").alias("dy")
    )
    size = lambda d: F.when(F.col(d) > 0, F.col(d)).otherwise(1.0)
    level = known.join(usual, keys).select(
        *keys, "i", ((F.col("value") - F.col("mx")) / size("dx")).alias("x"), ((F.col("target") - F.col("my")) / size("dy")).alias("y")
    )
    count = bars.count()
    block = max(1, min(length, count))
    kinds = "signal string, halflife double, resample long, n double, sx double, sy double, xx double, yy double, xy double"
    parts = level.groupBy("signal", F.floor(F.col("i") / SLICE)).applyInPandas(resampled_sums(max(1, count), block, resamples, seed), kinds)
    sums = parts.groupBy(*keys, "resample").agg(*(F.sum(c).alias(c) for c in ("n", "sx", "sy", "xx", "yy", "xy")))

    def varies(square: str, total: str) -> Column:
        rest = F.col(square) - F.col(total) * F.col(total) / F.col("n")
        return F.when(rest > 1e-11 * F.col(square), rest)

    drawn = (F.col("xy") - F.col("sx") * F.col("sy") / F.col("n")) / F.sqrt(varies("xx", "sx") * varies("yy", "sy"))
    tail = (1 - confidence) / 2
    limits = sums.groupBy(*keys).agg(F.percentile(drawn, F.array(F.lit(tail), F.lit(1 - tail))).alias("limits"))
    curve = E.correlation_curve(signals, targets).join(limits, keys, "left")
    # Sums can differ in their last digits from run to run, so those are rounded off.
    bound = lambda at: F.when(F.col("corr").isNotNull(), F.round(F.col("limits")[at], 9))
    return curve.select(*keys, "corr", "n", bound(0).alias("lower"), bound(1).alias("upper"))
