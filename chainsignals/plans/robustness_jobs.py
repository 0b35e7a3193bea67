"""Jobs that ask how far a signal's correlation can be trusted, over a landing root.

Each returns a row for every case it reports on, also for those without data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.functions.numeric import imbalance
from chainsignals.operators import bars as B
from chainsignals.operators import evaluation as E
from chainsignals.operators import flows as FL
from chainsignals.operators import robustness as R
from chainsignals.operators import series as S
from chainsignals.operators import signals as SG
from chainsignals.plans import bar_jobs, flow_jobs, mint_jobs
from chainsignals.plans.evaluation_jobs import closes, eval_bars, signal_frames, signals_for, targets_of
from chainsignals.plans.workspace import materialize, prepare_session
from chainsignals.sources.tables import read_tables

# Data from here on is held out when a half-life is chosen.
HELD_OUT_FROM = "2025-01-01"


def combined_signal_fit(spark: SparkSession, root: str) -> DataFrame:
    """What each of the four signals adds beside the others in explaining the forward target."""
    bars = eval_bars(spark, root)
    signals = signals_for(spark, root, bars, SG.SIGNAL_NAMES)
    return R.combined_fit(signals, targets_of(bars), SG.SIGNAL_NAMES, S.DEFAULT_HALFLIVES)


def high_conviction_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation curves over the tenth of each signal's hours with the largest flows or deposits."""
    bars = eval_bars(spark, root)
    prices = closes(bars)
    swaps = materialize(flow_jobs.swap_flow(spark, root))
    mints = materialize(mint_jobs.mints(spark, root))
    panel = materialize(flow_jobs.flow_panel(spark, root))
    signals = SG.align_to_bars(SG.signals_long(signal_frames(prices, SG.SIGNAL_NAMES, swaps, mints, panel)), prices)
    deposits = SG.mint_sides(mints, prices).select("ts_hour", F.col("below") + F.col("above"))
    sizes = SG.signals_long(
        {
            "trade_flow_imbalance": swaps.select("ts_hour", F.col("weth_bought_usd") + F.col("weth_sold_usd")),
            "mint_volume_imbalance": deposits,
            "mint_price_consensus": deposits,
            "cex_flow_imbalance": panel.select("timestamp", F.col("cex_in_usd") + F.col("cex_out_usd")),
        }
    )
    sized = signals.join(sizes.withColumnRenamed("value", "size"), ["signal", "ts"], "inner")
    kept = materialize(R.largest_hours(sized))
    limits = kept.groupBy("signal").agg(F.max("min_usd").alias("min_usd"))
    curve = E.correlation_curve(kept, targets_of(bars))
    full = R.complete_grid(curve, signal=SG.SIGNAL_NAMES, halflife=S.DEFAULT_HALFLIVES)
    return full.join(limits, "signal", "left").select("signal", "halflife", "min_usd", "corr", "n")


def out_of_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Each signal's best half-life on the earlier years, and whether it holds on later data.

    The two parts are separate bar series, so no earlier target sees a later price.
    """
    bars = eval_bars(spark, root)
    signals = signals_for(spark, root, bars, SG.SIGNAL_NAMES).withColumn("part", R.part_of("ts", HELD_OUT_FROM))
    parts = bars.withColumn("part", R.part_of("open_time", HELD_OUT_FROM))
    targets = S.target_family(parts, keys=("part",))
    curve = materialize(E.correlation_curve(signals, targets, keys=("part", "signal"), series=("part",)))
    return R.held_out_check(curve, SG.SIGNAL_NAMES)


def signal_scale_report(spark: SparkSession, root: str) -> DataFrame:
    """Correlation curves of the two flow imbalances at one-minute, hourly and daily buckets.

    Events are summed per minute once; hours and days add up those sums.
    """
    prepare_session(spark)
    trades, flows, pages = read_tables(spark, root, "dex_trades", "cex_flows", "minute_bar_pages")
    minutes = B.select_bars(B.clean_bars(pages), bar_jobs.EVAL_SYMBOL, "1m")
    prices = (
        R.at_scales(minutes.select("open_time", "close"), "open_time")
        .groupBy("bucket", "start")
        .agg(F.max_by("close", "open_time").alias("close"))
        .withColumnRenamed("start", "open_time")
    )
    targets = S.target_family(materialize(prices), keys=("bucket",))

    matched = FL.project_symbol_trades(
        trades, flow_jobs.CHAIN, flow_jobs.PROJECT, flow_jobs.SYMBOL, flow_jobs.SWAP_START, flow_jobs.SWAP_END
    )
    swaps = FL.swap_volume(matched, bucket="minute").select("ts_hour", "weth_bought_usd", "weth_sold_usd")
    exchanges = FL.exchange_flows(
        flows, chain=flow_jobs.CHAIN, start=flow_jobs.PANEL_START, end=flow_jobs.PANEL_END, bucket="minute"
    ).select("timestamp", F.coalesce("cex_in_usd", F.lit(0.0)), F.coalesce("cex_out_usd", F.lit(0.0)))
    sides = [
        df.toDF("ts", "plus", "minus").withColumn("signal", F.lit(name))
        for name, df in (("trade_flow_imbalance", swaps), ("cex_flow_imbalance", exchanges))
    ]
    sums = (
        R.at_scales(sides[0].unionByName(sides[1]), "ts")
        .groupBy("bucket", "signal", "start")
        .agg(F.sum("plus").alias("plus"), F.sum("minus").alias("minus"))
    )
    signals = sums.select("bucket", "signal", F.col("start").alias("ts"), imbalance("plus", "minus").alias("value"))
    curve = E.correlation_curve(signals, targets, keys=("bucket", "signal"), series=("bucket",))
    names = ("trade_flow_imbalance", "cex_flow_imbalance")
    return R.complete_grid(curve, bucket=tuple(R.SCALES), signal=names, halflife=S.DEFAULT_HALFLIVES).select(
        "bucket", "signal", "halflife", "corr", "n"
    )
