"""Jobs that hold single trades and deposits against the price, over a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.functions.numeric import tick_price
from chainsignals.operators import bars as B
from chainsignals.operators import series as S
from chainsignals.operators import trades as T
from chainsignals.operators.crossings import reached_by
from chainsignals.plans import bar_jobs, mint_jobs
from chainsignals.plans.evaluation_jobs import eval_bars, targets_of
from chainsignals.plans.workspace import materialize, prepare_session
from chainsignals.sources.tables import read_table

#: Bar intervals that are used together, finer ones with a higher priority.
INTERVALS = {"1h": ("bar_pages", 0), "1m": ("minute_bar_pages", 1)}


def fine_and_coarse_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean hourly and one-minute bars of the evaluation symbol, with ``interval`` and ``priority``; saved."""
    prepare_session(spark)
    found = None
    for interval, (table, priority) in INTERVALS.items():
        bars = B.select_bars(B.clean_bars(read_table(spark, root, table)), bar_jobs.EVAL_SYMBOL, interval, keep_keys=True)
        part = bars.select("interval", F.lit(priority).alias("priority"), "open_time", "close_time", "low", "high", "close")
        found = part if found is None else found.unionByName(part)
    return materialize(found)


def trade_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each WETH trade's price against the last futures price before it."""
    bars = fine_and_coarse_bars(spark, root).select("close_time", "priority", "close")
    return T.price_gap(T.stable_prices(read_table(spark, root, "dex_trades")), bars)


def trader_markouts(spark: SparkSession, root: str) -> DataFrame:
    """How the price moves after each trader's WETH trades, at every half-life of the grid."""
    targets = targets_of(eval_bars(spark, root))
    return T.markouts(read_table(spark, root, "dex_trades"), targets, S.DEFAULT_HALFLIVES)


def mint_fill_times(spark: SparkSession, root: str) -> DataFrame:
    """When the price first reaches the range of each out-of-range liquidity deposit."""
    bars = fine_and_coarse_bars(spark, root)
    lower, upper = (tick_price(F.col(t), F.col("decimals_diff")) for t in ("tickLower", "tickUpper"))
    ranges = mint_jobs.mints(spark, root).select(
        "block_time", "pool", lower.alias("price_lower"), upper.alias("price_upper"), "token_amount", "stable_amount"
    )
    return reached_by(ranges, bars)
