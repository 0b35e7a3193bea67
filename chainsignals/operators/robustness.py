"""Checks on a signal's correlation: large events only, data held out, all signals together, other time scales.

Signals come as ``signal, ts, value`` and targets as ``open_time, halflife, target``. Both have one row per
time bucket, so they grow with the time span and not with the events behind them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.time import utc_timestamp
from chainsignals.operators.evaluation import WEAK

# Correlations closer than this count as equally strong.
TIE = 1e-9
# Eigenvalues of a correlation matrix below this mean linearly dependent columns.
DEPENDENT = 1e-10

# Bar label and truncation unit of each time scale.
SCALES = {"1m": "minute", "1h": "hour", "1d": "day"}


def complete_grid(curve: DataFrame, **axes: Sequence) -> DataFrame:
    """A row for every combination of the axes' values; those that the curve lacks have ``n`` 0, else NULLs."""
    spark = curve.sparkSession
    grid = spark.range(1).select(
        *(F.array(*(F.lit(float(v) if name == "halflife" else v) for v in values)).alias(name) for name, values in axes.items())
    )
    for name in axes:
        grid = grid.withColumn(name, F.explode(name))
    return grid.join(curve, list(axes), "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))


def largest_hours(sized: DataFrame, one_in: int = 10) -> DataFrame:
    """The largest tenth of each signal's hours by ``size``, ties included, with the smallest as ``min_usd``.

    Hours without a value are left out first. The rank of the limit is the number of hours divided by
    ``one_in``, rounded up.
    """
    present = sized.where(F.col("value").isNotNull())
    by_size = Window.partitionBy("signal").orderBy(F.col("size").desc())
    whole = Window.partitionBy("signal")
    ranked = present.withColumns(
        {"_rank": F.row_number().over(by_size), "_limit": F.ceil(F.count(F.lit(1)).over(whole) / F.lit(one_in))}
    )
    least = F.max(F.when(F.col("_rank") == F.col("_limit"), F.col("size"))).over(whole)
    return ranked.withColumn("min_usd", least).where("size >= min_usd").drop("_rank", "_limit")


def part_of(ts: Column | str, split: str | dt.datetime) -> Column:
    """``earlier`` for times before the split, else ``later``."""
    moment = F.col(ts) if isinstance(ts, str) else ts
    return F.when(moment < F.lit(utc_timestamp(split)), "earlier").otherwise("later")


def held_out_check(curve: DataFrame, names: Sequence[str], weak: float = WEAK) -> DataFrame:
    """Pick each signal's half-life on the earlier part and read its correlation on the later part.

    ``curve`` holds ``part, signal, halflife, corr, n``. The shortest half-life within `TIE` of the strongest
    earlier correlation is chosen. ``holds`` tells whether the later correlation has the same sign and is at
    least ``weak``. A signal without any earlier correlation has ``holds`` false and NULLs.
    """
    strength = F.abs("corr")
    earlier = curve.where("part = 'earlier' AND corr IS NOT NULL")
    top = F.max(strength).over(Window.partitionBy("signal"))
    chosen = (
        earlier.withColumn("_top", top)
        .where(strength >= F.col("_top") - TIE)
        .groupBy("signal")
        .agg(F.min_by(F.struct("halflife", "corr", "n"), "halflife").alias("_in"))
        .select("signal", "_in.halflife", F.col("_in.corr").alias("corr_in"), F.col("_in.n").alias("n_in"))
    )
    later = curve.where("part = 'later'").select(
        "signal", "halflife", F.col("corr").alias("corr_out"), F.col("n").alias("n_out")
    )
    listed = curve.sparkSession.createDataFrame([(n,) for n in names], "signal string")
    both = listed.join(chosen, "signal", "left").join(later, ["signal", "halflife"], "left")
    holds = (F.signum("corr_in") == F.signum("corr_out")) & (F.abs("corr_out") >= weak)
    return both.select(
        "signal",
        "halflife",
        "corr_in",
        "n_in",
        "corr_out",
        F.when(F.col("halflife").isNotNull(), F.coalesce("n_out", F.lit(0))).cast("long").alias("n_out"),
        F.coalesce(holds, F.lit(False)).alias("holds"),
    )


def combined_fit(
    signals: DataFrame, targets: DataFrame, names: Sequence[str], halflives: Sequence[float]
) -> DataFrame:
    """Least squares of the target on all named signals and an intercept, per half-life.

    Output: ``halflife, term, coef, r2, n``, a row per half-life and term. An hour takes part when it has a
    target and at least one signal; its other signals count as 0. ``coef`` and ``r2`` are NULL when the terms
    are linearly dependent, and ``r2`` also when the target is constant.

    Spark reduces the hours to means and covariances, one row per half-life; only the small system of
    equations on them is solved in Python.
    """
    present = signals.where(F.col("value").isNotNull() & F.col("signal").isin(list(names)))
    wide = present.groupBy("ts").agg(
        *(F.coalesce(F.max(F.when(F.col("signal") == name, F.col("value"))), F.lit(0.0)).alias(name) for name in names)
    )
    goal = targets.where(F.col("target").isNotNull()).select(F.col("open_time").alias("ts"), "halflife", "target")
    columns = [*names, "target"]
    moments = wide.join(goal, "ts", "inner").groupBy("halflife").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))).alias("covariances"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                coefs, r2 = [None] * len(columns), None
                if row.n:
                    coefs, r2 = _least_squares(np.asarray(row.means), np.asarray(row.covariances))
                terms = ["intercept", *names]
                yield pd.DataFrame({"halflife": row.halflife, "term": terms, "coef": coefs, "r2": r2, "n": row.n}).astype(
                    {"coef": "Float64", "r2": "Float64"}
                )

    return complete_grid(moments, halflife=halflives).mapInPandas(
        solve, "halflife double, term string, coef double, r2 double, n long"
    )


def _least_squares(means: np.ndarray, upper: np.ndarray) -> tuple[list[float | None], float | None]:
    """Intercept and slopes, and the share of variance explained, from means and covariances (target last)."""
    k = len(means)
    cov = np.zeros((k, k))
    cov[np.triu_indices(k)] = upper
    cov += np.triu(cov, 1).T
    spread = np.sqrt(np.diag(cov))
    scale, with_target = spread[:-1], cov[:-1, -1]
    if not (scale > 0).all():
        return [None] * k, None
    related = cov[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < DEPENDENT:
        return [None] * k, None
    slopes = np.linalg.solve(related, with_target / scale) / scale
    r2 = float(slopes @ with_target / cov[-1, -1]) if spread[-1] > 0 else None
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], r2


def at_scales(df: DataFrame, ts: str) -> DataFrame:
    """Each row once per time scale, with the scale's label as ``bucket`` and ``ts`` cut to its start as ``start``."""
    cuts = [F.struct(F.lit(label).alias("bucket"), F.date_trunc(unit, ts).alias("start")) for label, unit in SCALES.items()]
    return df.select("*", F.inline(F.array(*cuts)))
