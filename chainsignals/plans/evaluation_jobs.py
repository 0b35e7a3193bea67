"""Signal and evaluation jobs: the four on-chain signals, their correlation curves and labels.

Targets and returns are always computed on the full hourly evaluation bar
series first and matched to signal hours afterwards, so which hours carry a
signal never changes a target. The evaluation series is materialized once
per job (a checkpoint in the shared folder): the signals, the targets and
the returns all read it, and the landed pages are parsed a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.functions.numeric import imbalance
from chainsignals.operators import bars as B
from chainsignals.operators import evaluation as E
from chainsignals.operators import series as S
from chainsignals.operators import signals as SG
from chainsignals.plans import bar_jobs, flow_jobs, mint_jobs
from chainsignals.plans.workspace import materialize, work_dir
from chainsignals.sources.sinks import read_dataset, write_dataset


def eval_bars(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation bar series (``symbol, interval, open_time, close``), materialized."""
    bars = bar_jobs.eval_closes(spark, root).select("symbol", "interval", "open_time", "close")
    return materialize(bars)


def closes(bars: DataFrame) -> DataFrame:
    return bars.select("open_time", "close")


def targets_of(bars: DataFrame, halflives=S.DEFAULT_HALFLIVES, index: str | None = None) -> DataFrame:
    """``open_time, halflife, target`` on the full series."""
    return S.target_family(bars, halflives, index=index).select("open_time", "halflife", "target")


def returns_of(bars: DataFrame) -> DataFrame:
    """``open_time, fwd_return, bwd_return`` on the full series."""
    return S.one_step_returns(bars).select("open_time", "fwd_return", "bwd_return")


def trade_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly normalised difference of WETH bought and sold USD on the DEX project."""
    return SG.trade_flow_imbalance(flow_jobs.swap_flow(spark, root))


def mint_volume_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly imbalance of out-of-range liquidity placed below versus above the price."""
    return SG.mint_volume_imbalance(mint_jobs.mints(spark, root), closes(bar_jobs.eval_closes(spark, root)))


def mint_price_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Hourly value-weighted mean log distance of mint middle prices from the bar close."""
    return SG.mint_price_consensus(mint_jobs.mints(spark, root), closes(bar_jobs.eval_closes(spark, root)))


def cex_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly normalised difference of exchange inflow and outflow USD for WETH."""
    return SG.cex_flow_imbalance(flow_jobs.flow_panel(spark, root))


def signal_frames(
    bar_closes: DataFrame,
    names: Sequence[str],
    swap_flow: DataFrame | None = None,
    mints: DataFrame | None = None,
    panel: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The named signals as ``(ts, value)`` frames from their source tables."""
    out = {}
    for n in names:
        if n == "trade_flow_imbalance":
            out[n] = SG.trade_flow_imbalance(swap_flow)
        elif n == "mint_volume_imbalance":
            out[n] = SG.mint_volume_imbalance(mints, bar_closes)
        elif n == "mint_price_consensus":
            out[n] = SG.mint_price_consensus(mints, bar_closes)
        elif n == "cex_flow_imbalance":
            out[n] = SG.cex_flow_imbalance(panel)
        else:
            raise ValueError(f"unknown signal {n!r}")
    return out


def signals_for(spark: SparkSession, root: str, bars: DataFrame, names: Sequence[str]) -> DataFrame:
    """The named signals on the bar hours; both mint signals read one saved copy of the mints."""
    needs = set(names)
    frames = signal_frames(
        closes(bars),
        names,
        swap_flow=flow_jobs.swap_flow(spark, root) if "trade_flow_imbalance" in needs else None,
        mints=materialize(mint_jobs.mints(spark, root)) if needs & {"mint_volume_imbalance", "mint_price_consensus"} else None,
        panel=flow_jobs.flow_panel(spark, root) if "cex_flow_imbalance" in needs else None,
    )
    return SG.align_to_bars(SG.signals_long(frames), closes(bars))


def signals_on_bars(spark: SparkSession, root: str, names=SG.SIGNAL_NAMES) -> DataFrame:
    """All named signals in long form, matched to the hourly bar of their bucket with its close."""
    return signals_for(spark, root, eval_bars(spark, root), names)


def signal_target_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every signal value beside the forward target at every grid half-life, written as the evaluation table."""
    path = out or work_dir(spark, "signal_target_panel")
    bars = eval_bars(spark, root)
    sig = signals_for(spark, root, bars, SG.SIGNAL_NAMES)
    targets = targets_of(bars).select(F.col("open_time").alias("ts"), "halflife", "target")
    panel = sig.join(targets, "ts", "inner").select("signal", "ts", "halflife", "value", "target")
    write_dataset(panel, path, partition_by=("signal",), sort_by=("ts", "halflife"))
    return read_dataset(spark, path).select("signal", "ts", "halflife", "value", "target")


def correlation_curve(spark: SparkSession, root: str, names=SG.SIGNAL_NAMES) -> DataFrame:
    """Pearson correlation of every signal with the forward target at each grid half-life."""
    bars = eval_bars(spark, root)
    sig = signals_for(spark, root, bars, names)
    return E.correlation_curve(sig, targets_of(bars)).select("signal", "halflife", "corr", "n")


def return_correlations(spark: SparkSession, root: str, names=SG.SIGNAL_NAMES) -> DataFrame:
    """Correlation of every signal with the forward and the backward one-bar return."""
    bars = eval_bars(spark, root)
    sig = signals_for(spark, root, bars, names)
    return E.return_correlations(sig, returns_of(bars)).select(
        "signal", "corr_forward", "corr_backward", "n_forward", "n_backward"
    )


def curve_shape(spark: SparkSession, root: str) -> DataFrame:
    """Peak half-life, peak correlation and monotonic decay of every signal's curve."""
    return E.curve_shape(correlation_curve(spark, root), names=SG.SIGNAL_NAMES)


def _labelled(
    sig: DataFrame, curve: DataFrame, bars: DataFrame, names: Sequence[str] | None, keys: Sequence[str]
) -> DataFrame:
    """Labels from saved signals, their saved curve and the numbered bars.

    The target at half-life 0 is the forward return, so its correlation is read off the curve.
    """
    forward = curve.where("halflife = 0").select(*keys, F.col("corr").alias("corr_forward"))
    backward = E.backward_correlations(sig, S.backward_return(bars, index="i"), keys)
    shape = E.curve_shape(curve, names=names, keys=keys)
    return E.classify_signals(shape, E.left_join_on(forward, backward, keys), keys=keys).select(
        *keys, "peak_halflife", "peak_corr", "decays", "corr_forward", "corr_backward", "label"
    )


def classify_signals(spark: SparkSession, root: str) -> DataFrame:
    """Label every signal predictive, descriptive or inconclusive."""
    bars = materialize(S.with_row_index(eval_bars(spark, root)))
    sig = materialize(signals_for(spark, root, bars, SG.SIGNAL_NAMES))
    curve = materialize(E.correlation_curve(sig, targets_of(bars, index="i")))
    return _labelled(sig, curve, bars, SG.SIGNAL_NAMES, ["signal"]).select("signal", "label")


def trade_flow_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation curve of the DEX trade-flow imbalance across the half-life grid."""
    return correlation_curve(spark, root, ("trade_flow_imbalance",))


def mint_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation curves of the two out-of-range mint signals."""
    return correlation_curve(spark, root, ("mint_volume_imbalance", "mint_price_consensus"))


def cex_flow_signal_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation curve of the exchange-flow imbalance from the hourly flow panel."""
    return correlation_curve(spark, root, ("cex_flow_imbalance",))


def signal_classification(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full evaluation: write the bar, swap-flow, mint and panel tables, then the curves and labels.

    Every later step reads the written tables, so each input is scanned and
    aggregated once however many signals and half-lives use it.
    """
    base = out or work_dir(spark, "signal_classification")
    bar_table = bar_jobs.price_bars(spark, root, out=f"{base}/bars")
    series = B.select_bars(bar_table, bar_jobs.EVAL_SYMBOL, bar_jobs.EVAL_INTERVAL, keep_keys=True)
    bars = materialize(S.with_row_index(series.select("symbol", "interval", "open_time", "close")))
    frames = signal_frames(
        closes(bars),
        SG.SIGNAL_NAMES,
        swap_flow=flow_jobs.hourly_swap_flow(spark, root, out=f"{base}/swap_flow"),
        mints=mint_jobs.out_of_range_mints(spark, root, out=f"{base}/mints"),
        panel=flow_jobs.hourly_flow_panel(spark, root, out=f"{base}/panel"),
    )
    sig = SG.align_to_bars(SG.signals_long(frames), closes(bars))
    write_dataset(sig, f"{base}/signals", sort_by=("signal", "ts"))
    sig = read_dataset(spark, f"{base}/signals")
    curve = E.correlation_curve(sig, targets_of(bars, index="i"))
    write_dataset(curve, f"{base}/curves", sort_by=("signal", "halflife"))
    curve = read_dataset(spark, f"{base}/curves")
    labelled = _labelled(sig, curve, bars, SG.SIGNAL_NAMES, ["signal"])
    write_dataset(labelled, f"{base}/labels", sort_by=("signal",))
    return read_dataset(spark, f"{base}/labels")


# A venue is one DEX project on one chain.
VENUE_KEYS = ("blockchain", "project")


def venue_trade_flow_curve(spark: SparkSession, root: str) -> DataFrame:
    """The trade-flow imbalance of every chain and project, each against the forward-target grid.

    One swap-flow aggregation covers all venues; each venue's hourly
    imbalance is matched to the evaluation bars and correlated with the
    targets in one ``groupBy(blockchain, project, halflife)``. Hot venues are
    already reduced to one row per hour before the join.
    """
    bars = eval_bars(spark, root)
    curve = E.correlation_curve(_venue_signals(spark, root, bars), targets_of(bars), keys=VENUE_KEYS)
    return curve.select(*VENUE_KEYS, "halflife", "corr", "n")


def _venue_signals(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    """``blockchain, project, ts, value``: each venue's hourly trade-flow imbalance on the bar hours."""
    venues = flow_jobs.swap_flow_all_venues(spark, root)
    sig = venues.select(
        *VENUE_KEYS,
        F.col("ts_hour").alias("ts"),
        imbalance("weth_bought_usd", "weth_sold_usd").alias("value"),
    )
    return sig.join(closes(bars).select(F.col("open_time").alias("ts")), "ts", "inner")


def venue_signal_classification(spark: SparkSession, root: str) -> DataFrame:
    """Label the trade-flow imbalance of every chain and project predictive, descriptive or inconclusive.

    The same curve shape and thresholds as the four-signal evaluation, keyed
    by venue. The venue signals are materialized once because the curve and
    the return correlations both read them.
    """
    bars = materialize(S.with_row_index(eval_bars(spark, root)))
    sig = materialize(_venue_signals(spark, root, bars))
    curve = materialize(E.correlation_curve(sig, targets_of(bars, index="i"), keys=VENUE_KEYS))
    return _labelled(sig, curve, bars, None, VENUE_KEYS)


def signal_lag_profile(spark: SparkSession, root: str, max_lag: int = 24) -> DataFrame:
    """Correlation of every signal with the backward one-bar return at lags 1 to ``max_lag`` bars.

    Lag 1 is the return of the signal's own bar; a signal that trails the
    price keeps a strong correlation over several lags, one that leads it
    does not. Returns are computed on the full bar series before matching.
    """
    bars = eval_bars(spark, root)
    sig = signals_for(spark, root, bars, SG.SIGNAL_NAMES)
    returns = S.backward_return(bars, keep_index=True).select("open_time", "i", "bwd_return")
    return E.lag_profile(sig, returns, max_lag).select("signal", "lag", "corr", "n")
