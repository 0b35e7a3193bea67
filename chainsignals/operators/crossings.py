"""When a price first reaches a range.

Bars are gathered into days, and days into months. For each of these the prices that its bars touched are
kept as separate stretches without a gap between bars. A range meets a stretch exactly if one of the bars
touches it, so a search looks at the rest of the first day, then at later days of that month, then at
later months, and goes down into the first one that fits. Each step is an equi-join with a list that the
calendar bounds, and no range is compared with a whole price series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsignals.functions.numeric import clean_price
from chainsignals.functions.time import time_bucket
from chainsignals.plans.workspace import materialize

#: Stretches of all months that are sent to every task; with more, the join is shuffled.
MAX_SENT = 100_000
STRETCHES = "array<struct<low: double, high: double>>"


def joined_stretches(stretches: Column) -> Column:
    """Stretches (low, high) as few as possible that cover the same prices, in rising order."""

    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["low"].alias("low"), F.greatest(last["high"], s["high"]).alias("high"))
        apart = (F.size(done) == 0) | (s["low"] > F.try_element_at(done, F.lit(-1))["high"])
        return F.when(apart, F.concat(done, F.array(s))).otherwise(
            F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(wider))
        )

    return F.aggregate(F.array_sort(stretches), F.array().cast(STRETCHES), add)


def meets(low: Column, high: Column) -> Column:
    """Whether prices from ``low`` to ``high`` touch the row's range."""
    return (low <= F.col("price_upper")) & (high >= F.col("price_lower"))


def first_fitting(parts: str, after: str) -> Column:
    """Start of the first of ``parts`` (start, stretches) later than ``after`` that touches the row's range."""
    fits = lambda p: (p["start"] > F.col(after)) & F.exists(p["stretches"], lambda s: meets(s["low"], s["high"]))
    return F.try_element_at(F.filter(parts, fits), F.lit(1))["start"]


def first_close(bars: str, since: str | None = None) -> Column:
    """Earliest close of ``bars`` (open_time, close_time, low, high) that touch the row's range, from ``since`` on."""

    def fits(b: Column) -> Column:
        touches = meets(b["low"], b["high"])
        return touches if since is None else touches & (b["open_time"] >= F.col(since))

    return F.array_min(F.transform(F.filter(bars, fits), lambda b: b["close_time"]))


def reached_by(ranges: DataFrame, bars: DataFrame, time: str = "block_time") -> DataFrame:
    """Every row of ``ranges`` (``price_lower, price_upper`` and a ``time``) with ``reached_by``.

    ``bars`` has ``interval, open_time, close_time, low, high``. A bar touches a range if its low is at most the
    upper and its high at least the lower price. ``reached_by`` is the earliest close of a touching bar, of any
    interval, that opens at or after the row's time, however much later; NULL if there is none, or if the row
    lacks a price. Bars without a low or a high touch nothing. Bars of one interval must not overlap. Repeated
    rows stay.
    """
    low, high = clean_price("low"), clean_price("high")
    usable = bars.select("interval", "open_time", "close_time", low.alias("low"), high.alias("high")).where("low <= high")
    day, month = time_bucket("open_time", "day"), time_bucket("start", "month")
    days = materialize(
        usable.groupBy("interval", day.alias("start"))
        .agg(F.collect_list(F.struct("open_time", "close_time", "low", "high")).alias("bars"))
        .withColumn("stretches", joined_stretches(F.transform("bars", lambda b: F.struct(b["low"].alias("low"), b["high"].alias("high")))))
    )
    part = F.struct("start", "stretches")
    months = materialize(
        days.groupBy("interval", month.alias("start"))
        .agg(F.array_sort(F.collect_list(part)).alias("days"))
        .withColumn("stretches", joined_stretches(F.flatten("days.stretches")))
    )
    # One row for each interval, with an entry for each month.
    all_months = materialize(months.groupBy("interval").agg(F.array_sort(F.collect_list(part)).alias("months")))
    sizes = all_months.select("interval", F.size(F.flatten("months.stretches")).alias("n")).collect()
    side = F.broadcast(all_months) if sum(r["n"] for r in sizes) <= MAX_SENT else all_months
    intervals = F.explode(F.array(*(F.lit(r["interval"]) for r in sizes)).cast("array<string>")).alias("interval")

    numbered = materialize(ranges.withColumn("_row", F.monotonically_increasing_id()))
    own = numbered.select("_row", "price_lower", "price_upper", F.col(time).alias("_time"), intervals).join(side, "interval")
    own = own.withColumns({"_day": time_bucket("_time", "day"), "_month": time_bucket("_time", "month")})

    def look(rows: DataFrame, table: DataFrame, column: str, at: str, **found: Column) -> DataFrame:
        side = table.select(F.col("interval").alias("_of"), F.col("start").alias("_start"), column)
        same = (F.col("interval") == F.col("_of")) & (F.col(at) == F.col("_start"))
        return rows.join(side, same, "left").withColumns(found).drop("_of", "_start", column)

    own = own.withColumn("_later", first_fitting("months", "_month")).drop("months")
    own = look(own, days, "bars", "_day", _close=first_close("bars", "_time"))
    own = look(own, months, "days", "_month", _next=first_fitting("days", "_day"))
    own = own.withColumn("_later", F.when(F.col("_next").isNull(), F.col("_later")))
    # A month that starts after the row's own is searched from its first day on.
    own = own.withColumn("_before", F.lit("0001-01-01").cast("timestamp"))
    own = look(own, months, "days", "_later", _next=F.coalesce("_next", first_fitting("days", "_before")))
    own = own.withColumn("_next", F.when(F.col("_close").isNull(), F.col("_next")))
    own = look(own, days, "bars", "_next", _close=F.coalesce("_close", first_close("bars")))
    first = own.groupBy("_row").agg(F.min("_close").alias("reached_by"))
    return numbered.join(first, "_row", "left").drop("_row")
