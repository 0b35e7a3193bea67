"""Single trades against the price: how far they are from it, and where it goes after them.

Trades are matched to bars by the hour, an ordinary equi-join, so a busy hour can be split between
tasks. Tables by the hour grow with the time span and not with the trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.numeric import clean_price
from chainsignals.functions.time import time_bucket
from chainsignals.operators.flows import address_column
from chainsignals.sources.tokens import STABLECOINS, WETH, stable_addresses

#: What tells events apart; rows that are equal in these are copies of one event.
EVENT_KEY = ("blockchain", "tx_hash", "evt_index")


def positive(c: Column | str) -> Column:
    """A number above zero and below infinity, else NULL."""
    return F.when(clean_price(c) > 0, clean_price(c))


def base_trades(trades: DataFrame, chain: str = "ethereum", base: str = WETH) -> DataFrame:
    """Trades of one chain with ``base`` on exactly one leg, copies of an event once.

    Adds ``side`` (1 where the base token was bought, -1 where it was sold) and ``other``, the address of the
    other leg.
    """
    bought, sold = (address_column(trades, f"token_{leg}_address") for leg in ("bought", "sold"))
    side = F.when(bought == base, 1).otherwise(-1)
    found = trades.where(F.col("blockchain") == chain).where((bought == base) != (sold == base))
    return found.withColumns({"side": side, "other": F.when(side == 1, sold).otherwise(bought)}).dropDuplicates([*EVENT_KEY])


def stable_prices(trades: DataFrame, chain: str = "ethereum", base: str = WETH, stables=STABLECOINS) -> DataFrame:
    """Trades of ``base`` against a stablecoin: ``tx_hash, evt_index, block_time, project, price``.

    The price is the stablecoin amount for one base token, NULL unless both amounts are positive and finite.
    """
    found = base_trades(trades, chain, base).where(F.col("other").isin(stable_addresses(stables)))
    bought, sold = positive("token_bought_amount"), positive("token_sold_amount")
    price = F.when(F.col("side") == 1, sold / bought).otherwise(bought / sold)
    return found.select("tx_hash", "evt_index", "block_time", "project", price.alias("price"))


def last_bar_before(events: DataFrame, bars: DataFrame, time: str = "block_time") -> DataFrame:
    """Add ``bar_time`` and ``bar_close``: the last bar that closed before each event, however old.

    ``bars`` has ``close_time, close`` and a ``priority``; of bars that close together, the one with the
    highest priority counts. Bars without a positive finite close are passed over. Every hour with an event
    gets a short list of bars: those that close in it, and the last one before it.
    """
    priced = bars.withColumn("close", positive("close")).where("close IS NOT NULL")
    bar = F.struct("close_time", "priority", "close")
    by_hour = priced.groupBy(time_bucket("close_time").alias("hour")).agg(F.array_sort(F.collect_list(bar)).alias("inside"))
    hours = events.select(time_bucket(time).alias("hour")).distinct().join(by_hour, "hour", "full")
    # One row an hour, so this window spans hours and never events.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.element_at("inside", -1), ignorenulls=True).over(before)
    empty = F.coalesce("inside", F.array().cast(by_hour.schema["inside"].dataType))
    lists = hours.select("hour", F.when(carried.isNotNull(), F.concat(F.array(carried), empty)).otherwise(empty).alias("_bars"))
    last = F.try_element_at(F.filter("_bars", lambda b: b["close_time"] < F.col(time)), F.lit(-1))
    found = events.withColumn("hour", time_bucket(time)).join(lists, "hour", "left").withColumn("_bar", last)
    return found.select(*events.columns, F.col("_bar.close_time").alias("bar_time"), F.col("_bar.close").alias("bar_close"))


def price_gap(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """`stable_prices` with the last bar before each trade, and the log distance ``gap`` of the two prices."""
    return last_bar_before(prices, bars).withColumn("gap", F.ln(F.col("price") / F.col("bar_close")))


def markouts(trades: DataFrame, targets: DataFrame, halflives: Sequence[float], chain: str = "ethereum", base: str = WETH) -> DataFrame:
    """How the price moves after each trader's trades: ``taker, halflife, n_trades, volume_usd, markout``.

    ``targets`` has ``open_time, halflife, target`` of hourly bars; a trade gets those of its own hour's bar.
    ``markout`` is the mean of side × target, weighted by USD. Only trades with a target and a positive,
    finite USD amount count, but every trader has a row for each half-life.

    Trades are summed for each trader and hour first, so half-lives multiply hours and not trades.
    """
    found = base_trades(trades, chain, base).where(F.col("taker").isNotNull())
    usd = positive("amount_usd")
    hourly = found.groupBy(address_column(trades, "taker").alias("taker"), time_bucket("block_time").alias("open_time")).agg(
        F.count(usd).alias("_n"), F.sum(usd).alias("_usd"), F.sum(usd * F.col("side")).alias("_signed")
    )
    known = targets.where("target IS NOT NULL").groupBy("open_time").agg(
        F.map_from_entries(F.collect_list(F.struct("halflife", "target"))).alias("_targets")
    )
    grid = F.explode(F.array(*(F.lit(float(h)) for h in halflives))).alias("halflife")
    each = hourly.join(known, "open_time", "left").select("taker", "_n", "_usd", "_signed", "_targets", grid)
    target = F.col("_targets")[F.col("halflife")]
    counts = target.isNotNull() & (F.col("_n") > 0)
    sums = each.groupBy("taker", "halflife").agg(
        F.coalesce(F.sum(F.when(counts, F.col("_n"))), F.lit(0)).alias("n_trades"),
        F.coalesce(F.sum(F.when(counts, F.col("_usd"))), F.lit(0.0)).alias("volume_usd"),
        F.sum(F.when(counts, F.col("_signed") * target)).alias("_moved"),
    )
    return sums.select("taker", "halflife", "n_trades", "volume_usd", F.try_divide("_moved", "volume_usd").alias("markout"))
