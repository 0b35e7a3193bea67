"""Jobs that ask whether the signals' correlations last: over time, at a delay, and under resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsignals.operators import series as S
from chainsignals.operators import signals as SG
from chainsignals.operators import stability as ST
from chainsignals.plans.evaluation_jobs import eval_bars, signals_for, targets_of
from chainsignals.plans.workspace import materialize

#: Delays in bars, from none to a week of hours.
DELAYS = (0, 1, 2, 4, 8, 12, 24, 48, 96, 168)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signals, their targets and the numbered evaluation bars, each saved once."""
    bars = materialize(S.with_row_index(eval_bars(spark, root)))
    return materialize(signals_for(spark, root, bars, SG.SIGNAL_NAMES)), materialize(targets_of(bars, index="i")), bars


def signal_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each signal with forward targets that start some bars later."""
    signals, targets, bars = _inputs(spark, root)
    return ST.delayed_curves(signals, targets, bars, SG.SIGNAL_NAMES, DELAYS, S.DEFAULT_HALFLIVES).select(
        "signal", "delay", "halflife", "corr", "n"
    )


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Each signal's correlation with the forward targets over the 90 days up to each day."""
    signals, targets, bars = _inputs(spark, root)
    return ST.rolling_correlation(signals, targets, bars, SG.SIGNAL_NAMES, S.DEFAULT_HALFLIVES)


def correlation_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How certain each point of the correlation curves is."""
    signals, targets, bars = _inputs(spark, root)
    return ST.correlation_intervals(signals, targets, bars)
