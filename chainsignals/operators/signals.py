"""On-chain signals, bucketed by UTC hour and matched to hourly price bars.

A bucket ``t`` covers ``[t, t + 1h)``, so its signal is known at the close of
the bar opening at ``t``. Signals are therefore priced with that bar's
*close*, and targets are computed on the full bar series before any signal is
matched to them (matching first would change the row distances the targets
are defined over).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsignals.functions.numeric import imbalance
from chainsignals.functions.time import time_bucket
from chainsignals.operators.liquidity import mid_price
from chainsignals.operators.series import log_ratio

SIGNAL_NAMES = (
    "trade_flow_imbalance",
    "mint_volume_imbalance",
    "mint_price_consensus",
    "cex_flow_imbalance",
)


def hourly_closes(bars: DataFrame) -> DataFrame:
    """``open_time, close`` of one clean bar series (select the symbol and interval first)."""
    return bars.select("open_time", "close")


def trade_flow_imbalance(swap_flow: DataFrame) -> DataFrame:
    """``ts_hour, imbalance`` with ``(bought - sold) / (bought + sold)`` USD; NULL on a NULL side or zero sum."""
    return swap_flow.select(
        "ts_hour", imbalance("weth_bought_usd", "weth_sold_usd").alias("imbalance")
    )


def cex_flow_imbalance(panel: DataFrame) -> DataFrame:
    """``timestamp, imbalance`` of exchange inflow versus outflow USD; positive means net inflow."""
    return panel.select("timestamp", imbalance("cex_in_usd", "cex_out_usd").alias("imbalance"))


def _mints_with_price(mints: DataFrame, closes: DataFrame) -> DataFrame:
    bucketed = mints.withColumn("ts_hour", time_bucket("block_time"))
    bars = closes.select(F.col("open_time").alias("ts_hour"), F.col("close").alias("_P"))
    return bucketed.join(bars, "ts_hour", "inner")


def mint_sides(mints: DataFrame, closes: DataFrame) -> DataFrame:
    """Per hour, liquidity placed below and above the price in USD: ``ts_hour, below, above``.

    ``below = Σ stable_amount`` and ``above = P · Σ token_amount`` with ``P`` the
    hour's bar close (NULL amounts count as 0). Hours without a bar are dropped.
    The mints are reduced to two sums per hour before meeting the bars.
    """
    per_hour = (
        mints.withColumn("ts_hour", time_bucket("block_time"))
        .groupBy("ts_hour")
        .agg(
            F.sum(F.coalesce("stable_amount", F.lit(0.0))).alias("_below"),
            F.sum(F.coalesce("token_amount", F.lit(0.0))).alias("_tokens"),
        )
    )
    bars = closes.select(F.col("open_time").alias("ts_hour"), F.col("close").alias("_P"))
    return per_hour.join(bars, "ts_hour", "inner").select(
        "ts_hour", F.col("_below").alias("below"), (F.col("_P") * F.col("_tokens")).alias("above")
    )


def mint_volume_imbalance(mints: DataFrame, closes: DataFrame) -> DataFrame:
    """Per hour, imbalance of liquidity placed below versus above the price: ``ts_hour, imbalance``."""
    return mint_sides(mints, closes).select("ts_hour", imbalance("below", "above").alias("imbalance"))


def mint_price_consensus(mints: DataFrame, closes: DataFrame) -> DataFrame:
    """Per hour, value-weighted mean of ``ln(mid price / P)`` over out-of-range mints.

    Weight ``w = stable_amount + P · token_amount`` (NULL amounts as 0). Mints
    whose log distance is NULL do not take part; NULL when no mint qualifies or
    the weights sum to 0. Hours without a bar are dropped.
    """
    priced = _mints_with_price(mints, closes)
    p = F.col("_P")
    w = F.coalesce("stable_amount", F.lit(0.0)) + p * F.coalesce("token_amount", F.lit(0.0))
    x = log_ratio(mid_price(), p)
    scored = priced.select("ts_hour", w.alias("_w"), x.alias("_x"))
    # Every hour with a bar and a mint gets a row, even when no mint qualifies.
    agg = scored.groupBy("ts_hour").agg(
        F.sum(F.when(F.col("_x").isNotNull(), F.col("_w") * F.col("_x"))).alias("_wx"),
        F.sum(F.when(F.col("_x").isNotNull(), F.col("_w"))).alias("_ws"),
    )
    return agg.select("ts_hour", F.try_divide("_wx", "_ws").alias("consensus"))


def signals_long(signals: Mapping[str, DataFrame]) -> DataFrame:
    """Stack named signal frames ``(ts, value)`` into ``signal, ts, value``."""
    frames = [
        df.select(F.lit(name).alias("signal"), F.col(df.columns[0]).alias("ts"), F.col(df.columns[1]).alias("value"))
        for name, df in signals.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def align_to_bars(signals: DataFrame, closes: DataFrame) -> DataFrame:
    """Match each ``(signal, ts, value)`` row to the bar opening at ``ts`` and add its ``close``.

    Rows without a bar are dropped.
    """
    bars = closes.select(F.col("open_time").alias("ts"), "close")
    return signals.join(bars, "ts", "inner").select("signal", "ts", "value", "close")
