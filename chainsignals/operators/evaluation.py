"""Signal evaluation: correlation curves over half-lives, return correlations, labels.

A signal that predicts the price shows its strongest correlation with the
forward smoothed target at some half-life strictly inside the grid; a signal
that merely describes the current move correlates with the backward return
and its correlation decays as the half-life grows.

All correlations are Pearson over complete pairs, computed from ``regr_*``
aggregates so a constant signal gives NULL rather than an error. Every
aggregate here groups by signal (and half-life), with map-side partial
aggregation, so no group is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.numeric import pearson

# Correlation thresholds: "weak" is the least correlation that counts, "strong" a clear one.
WEAK = 0.02
STRONG = 0.3
DECAY_TOLERANCE = 1e-9
# Correlations equal to this many decimal digits tie when locating the peak, so the last bits
# of floating-point noise (e.g. 0.9999999999999998 against 1.0) never pick a half-life.
PEAK_DIGITS = 12


def left_join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join in which a NULL key matches a NULL key; the keys come from ``left``."""
    other = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = [left[k].eqNullSafe(other[f"_r_{k}"]) for k in keys]
    return left.join(other, same, "left").drop(*(f"_r_{k}" for k in keys))


def correlation_curve(
    signals: DataFrame, targets: DataFrame, keys: Sequence[str] = ("signal",), series: Sequence[str] = ()
) -> DataFrame:
    """``keys…, halflife, corr, n`` from ``signals(keys…, ts, value)`` and ``targets(open_time, halflife, target)``.

    ``n`` counts hours where both value and target are non-NULL. ``keys`` name
    the signal: one column for named signals, or e.g. chain and project when
    the same signal is measured per venue. When the targets cover several bar
    series, ``series`` lists those of the ``keys`` that tell them apart.
    """
    ks = list(keys)
    t = targets.select(*series, F.col("open_time").alias("ts"), "halflife", "target")
    joined = signals.select(*ks, "ts", "value").join(t, [*series, "ts"], "inner")
    return joined.groupBy(*ks, "halflife").agg(
        pearson("value", "target").alias("corr"),
        F.regr_count("target", "value").alias("n"),
    )


def return_correlations(
    signals: DataFrame, returns: DataFrame, keys: Sequence[str] = ("signal",)
) -> DataFrame:
    """``keys…, corr_forward, corr_backward, n_forward, n_backward``.

    ``returns`` holds ``open_time, fwd_return, bwd_return`` of the bar series.
    """
    ks = list(keys)
    r = returns.select(F.col("open_time").alias("ts"), "fwd_return", "bwd_return")
    joined = signals.select(*ks, "ts", "value").join(r, "ts", "inner")
    return joined.groupBy(*ks).agg(
        pearson("value", "fwd_return").alias("corr_forward"),
        pearson("value", "bwd_return").alias("corr_backward"),
        F.regr_count("fwd_return", "value").alias("n_forward"),
        F.regr_count("bwd_return", "value").alias("n_backward"),
    )


def backward_correlations(
    signals: DataFrame, returns: DataFrame, keys: Sequence[str] = ("signal",)
) -> DataFrame:
    """``keys…, corr_backward`` from ``returns(open_time, bwd_return)`` of the bar series."""
    back = returns.select(F.col("open_time").alias("ts"), "bwd_return")
    joined = signals.select(*keys, "ts", "value").join(back, "ts", "inner")
    return joined.groupBy(*keys).agg(pearson("value", "bwd_return").alias("corr_backward"))


def lag_profile(signals: DataFrame, returns: DataFrame, max_lag: int = 24) -> DataFrame:
    """``signal, lag, corr, n``: correlation of each signal with the backward return ``lag - 1`` bars earlier.

    ``signals`` holds ``signal, ts, value``; ``returns`` holds ``open_time, i,
    bwd_return`` of one bar series, with ``i`` the dense bar position. Lag 1 pairs a signal with
    the return of its own bar (``ln(P[i] / P[i-1])``), lag ``k`` with
    ``ln(P[i-k+1] / P[i-k])``. A descriptive signal's correlation fades over
    the first lags; how fast tells how long it trails the price.

    Each signal row is copied once per lag and meets the return at its
    shifted position in one equi-join on the bar position, so no series is
    ever windowed in one task; the copies grow with signal rows times
    ``max_lag``, not with any group.
    """
    if max_lag < 1:
        raise ValueError("max_lag must be at least 1")
    pos = returns.select(F.col("open_time").alias("ts"), F.col("i").alias("_i"))
    lagged = (
        signals.select("signal", "ts", "value")
        .join(pos, "ts", "inner")
        .withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(max_lag))))
        .withColumn("_j", F.col("_i") - F.col("lag") + F.lit(1))
    )
    back = returns.select(F.col("i").alias("_j"), "bwd_return")
    joined = lagged.join(back, "_j", "inner")
    return joined.groupBy("signal", "lag").agg(
        pearson("value", "bwd_return").alias("corr"),
        F.regr_count("bwd_return", "value").alias("n"),
    )


def curve_shape(
    curve: DataFrame,
    tol: float = DECAY_TOLERANCE,
    names: Sequence[str] | None = None,
    keys: Sequence[str] = ("signal",),
) -> DataFrame:
    """``keys…, peak_halflife, peak_corr, decays`` per signal.

    Rows with NULL ``corr`` are ignored. The peak is the largest ``abs(corr)``,
    compared to ``PEAK_DIGITS`` decimals, ties going to the shorter half-life; ``decays`` is true when ``abs(corr)``
    never rises by more than ``tol`` from one half-life to the next. A signal
    without any non-NULL correlation gets a NULL peak and ``decays`` true.
    ``names`` lists signals that must get a row even when the curve has none
    (single ``signal`` key only). The window per signal spans one curve, a
    row per half-life, never the data behind it.
    """
    ks = list(keys)
    present = curve.where(F.col("corr").isNotNull())
    prev = F.lag(F.abs(F.col("corr"))).over(Window.partitionBy(*ks).orderBy("halflife"))
    stepped = present.withColumn("_rise", F.abs(F.col("corr")) - prev)
    shape = stepped.groupBy(*ks).agg(
        F.min_by(
            F.struct("halflife", "corr"),
            F.struct(
                (-F.round(F.abs(F.col("corr")), PEAK_DIGITS)).alias("a"), F.col("halflife").alias("h")
            ),
        ).alias("_peak"),
        F.coalesce(F.bool_and(F.coalesce(F.col("_rise") <= F.lit(tol), F.lit(True))), F.lit(True)).alias(
            "decays"
        ),
    )
    signals = curve.select(*ks)
    if names:
        if ks != ["signal"]:
            raise ValueError("names apply to the single 'signal' key")
        listed = curve.sparkSession.createDataFrame([(n,) for n in names], "signal string")
        signals = signals.unionByName(listed)
    signals = signals.distinct()
    return left_join_on(signals, shape, ks).select(
        *ks,
        F.col("_peak.halflife").alias("peak_halflife"),
        F.col("_peak.corr").alias("peak_corr"),
        F.coalesce(F.col("decays"), F.lit(True)).alias("decays"),
    )


def classify_signals(
    shape: DataFrame,
    returns: DataFrame,
    weak: float = WEAK,
    strong: float = STRONG,
    grid_min: float = 0.0,
    grid_max: float = 168.0,
    keys: Sequence[str] = ("signal",),
) -> DataFrame:
    """Label each signal ``predictive``, ``descriptive`` or ``inconclusive``.

    ``predictive``: the peak lies strictly inside the grid and ``abs(peak_corr) >= weak``.
    ``descriptive``: otherwise, when ``abs(corr_backward) >= strong`` and the curve
    decays or ``abs(corr_forward) < weak``. A signal without a peak, so without any correlation on
    its curve, is ``inconclusive``. Comparisons with NULL are false.
    Returns the shape and return columns together with ``label``.
    """
    joined = left_join_on(shape, returns, keys)
    h = F.col("peak_halflife")

    def true(c):
        return F.coalesce(c, F.lit(False))

    predictive = true((h > grid_min) & (h < grid_max) & (F.abs(F.col("peak_corr")) >= weak))
    descriptive = h.isNotNull() & true(F.abs(F.col("corr_backward")) >= strong) & (
        true(F.col("decays")) | true(F.abs(F.col("corr_forward")) < weak)
    )
    label = (
        F.when(predictive, F.lit("predictive"))
        .when(descriptive, F.lit("descriptive"))
        .otherwise(F.lit("inconclusive"))
    )
    return joined.withColumn("label", label)
