"""Who trades where, how much at a time, and in which bursts.

Trades are summed up by day or by size before anything else, in tables that can be added up again for any
longer period or wider group. So busy venues and traders are spread over all tasks, and adding a day to a
month needs no earlier trades.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.time import time_bucket
from chainsignals.operators import flows as FL
from chainsignals.operators.trades import EVENT_KEY, positive

VENUE = ("blockchain", "project")
PERIODS = ("day", "week", "month")


def daily_traders(trades: DataFrame, precision: int = 12) -> DataFrame:
    """Sketches of the distinct takers of each venue and UTC day: ``blockchain, project, day, traders``.

    A sketch takes a few kilobytes at most, with 2^precision registers, however many traders there are.
    """
    taker = FL.address_column(trades, "taker")
    return trades.groupBy(*VENUE, time_bucket("block_time", "day").alias("day")).agg(
        F.hll_sketch_agg(taker, precision).alias("traders")
    )


def count_traders(daily: DataFrame, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Distinct traders of each venue and period: ``period, period_start, blockchain, project, n_traders``.

    ``daily`` comes from `daily_traders`. Counts are estimates; with 2^12 registers their standard error is
    about 1.6 %. Weeks start on Monday. Trades without a taker add no trader.
    """
    starts = F.array(*(F.struct(F.lit(p).alias("period"), time_bucket("day", p).alias("period_start")) for p in periods))
    each = daily.select(*VENUE, "traders", F.inline(starts))
    merged = each.groupBy("period", "period_start", *VENUE).agg(F.hll_union_agg("traders").alias("traders"))
    return merged.select("period", "period_start", *VENUE, F.hll_sketch_estimate("traders").alias("n_traders"))


def _growth(error: float) -> float:
    return (1 + error) / (1 - error)


def monthly_sizes(trades: DataFrame, error: float = 0.01) -> DataFrame:
    """How many trades of each venue and month have which size: ``blockchain, project, month, size, n``.

    ``size`` numbers ranges of USD amounts whose ends differ by so little that their middle is within
    ``error`` of every amount inside, relative to it. There are about a thousand ranges for nine orders of
    magnitude at 1 %. Only positive finite amounts count, and copies of an event count once.
    """
    usd = positive("amount_usd")
    priced = trades.dropDuplicates([*EVENT_KEY]).where(usd.isNotNull())
    size = F.ceil(F.ln(usd) / log(_growth(error))).cast("int")
    return priced.groupBy(*VENUE, time_bucket("block_time", "month").alias("month"), size.alias("size")).agg(
        F.count("*").alias("n")
    )


def size_quantiles(sizes: DataFrame, keys: Sequence[str], quantiles: Sequence[float], error: float = 0.01) -> DataFrame:
    """Trade sizes that given shares of trades don't exceed: the keys, ``n_trades, quantile, size_usd``.

    ``sizes`` comes from `monthly_sizes` with the same ``error``; ``keys`` may leave out any of its keys, whose
    trades are then taken together. Each result is within ``error`` of the true quantile.
    """
    merged = sizes.groupBy(*keys, "size").agg(F.sum("n").alias("n"))
    # A group has one row for each range of sizes, so these windows stay small.
    whole = Window.partitionBy(*keys)
    share = F.sum("n").over(whole.orderBy("size")) / F.sum("n").over(whole)
    reached = [F.min(F.when(F.col("share") >= q, F.col("size"))).alias(f"q{i}") for i, q in enumerate(quantiles)]
    found = merged.withColumn("share", share).groupBy(*keys).agg(F.sum("n").alias("n_trades"), *reached)
    growth = _growth(error)
    usd = lambda size: F.pow(F.lit(growth), size) * (2 / (growth + 1))
    rows = F.array(*(F.struct(F.lit(float(q)).alias("quantile"), usd(F.col(f"q{i}")).alias("size_usd")) for i, q in enumerate(quantiles)))
    return found.select(*keys, "n_trades", F.inline(rows))


def trade_sessions(trades: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of trades: ``blockchain, taker, first_trade, last_trade, n_trades, volume_usd``.

    A trader's next trade on the same chain belongs to the burst if it comes at most ``gap_minutes`` (up to a
    day) after the one before. Copies of an event count once, and trades without a taker are left out.
    ``volume_usd`` is NULL where no trade has a positive finite amount.

    Bursts are found within each day first. Only those that may go on across midnight, two at most for each
    trader and day, are then joined up, so a trader who never stops doesn't end up in one task.
    """
    if not 0 < gap_minutes <= 1440:
        raise ValueError("gap_minutes must be from 1 to 1440")
    who = ["blockchain", "taker"]
    single = trades.withColumn("taker", FL.address_column(trades, "taker")).where("taker IS NOT NULL").dropDuplicates([*EVENT_KEY])
    daily = single.groupBy(*who, time_bucket("block_time", "day").alias("day"), F.session_window("block_time", f"{gap_minutes} minutes")).agg(
        F.min("block_time").alias("first_trade"), F.max("block_time").alias("last_trade"),
        F.count("*").alias("n_trades"), F.sum(positive("amount_usd")).alias("volume_usd"),
    ).drop("session_window")
    gap, day = F.expr(f"INTERVAL '{gap_minutes}' MINUTE"), F.expr("INTERVAL '1' DAY")
    open_ended = (F.col("first_trade") <= F.col("day") + gap) | (F.col("last_trade") + gap >= F.col("day") + day)
    lasts = (F.unix_micros("last_trade") - F.unix_micros("first_trade")).cast("decimal(18,0)") / 1_000_000 + gap_minutes * 60
    joined = daily.where(open_ended).groupBy(*who, F.session_window("first_trade", F.make_interval(secs=lasts.cast("decimal(18,6)")))).agg(
        F.min("first_trade").alias("first_trade"), F.max("last_trade").alias("last_trade"),
        F.sum("n_trades").alias("n_trades"), F.sum("volume_usd").alias("volume_usd"),
    )
    return daily.where(~open_ended).drop("day").unionByName(joined.drop("session_window"))


def flow_cube(trades: DataFrame, symbol: str = "WETH", start="2022-01-01", end="2026-01-01") -> DataFrame:
    """Swap flow of a token by chain, project and UTC day, with every subtotal.

    Columns: ``blockchain, project, day``, each NULL where a row covers all of its values; ``all_chains,
    all_projects, all_days`` telling such rows from missing values; and the sums of `flows.swap_volume`.
    Subtotals are made from the daily sums, so trades aren't copied for them.
    """
    matched = FL.project_symbol_trades(trades, None, None, symbol, start, end)
    daily = FL.swap_volume(matched, VENUE, "day").withColumnRenamed("ts_hour", "day")
    total = lambda name, of: F.grouping(of).cast("boolean").alias(name)
    return daily.cube(*VENUE, "day").agg(
        total("all_chains", "blockchain"), total("all_projects", "project"), total("all_days", "day"),
        *(F.sum(c).alias(c) for c in FL.SWAP_FLOW_COLUMNS),
    )
