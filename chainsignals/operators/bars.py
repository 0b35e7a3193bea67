"""Price-bar operators: typing, de-duplication, selection and coverage checks.

A clean bar table has one row per ``(symbol, interval, open_time)``. Landed
pages overlap (a page often repeats the previous page's last bar) and re-runs
re-land pages under higher page numbers, so de-duplication keeps the bar from
the lowest ``page_no`` and then the lowest position within the page. That rule
depends only on the bars themselves, never on file or row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsignals.functions.numeric import clean_price, required, strict_double, strict_long
from chainsignals.functions.time import epoch_millis_to_timestamp, interval_seconds, time_bucket, utc_timestamp
from chainsignals.sources.bar_pages import explode_bar_pages, page_sizes
from chainsignals.sources.schemas import BAR_COLUMNS, BAR_DOUBLE_FIELDS, BAR_FIELDS, BAR_VALUE_FIELDS

SERIES_KEYS = ("symbol", "interval")
BAR_KEY = SERIES_KEYS + ("open_time",)


def type_bars(raw: DataFrame) -> DataFrame:
    """Type exploded bars: prices and volumes to double, ``n_trades`` to long, times to UTC.

    ``ignore`` stays the raw string. Any value that does not parse fails the job, and so does a bar
    without an open or close time. A null price, volume or count is missing data and stays NULL.
    """
    typed = {}
    for name in BAR_FIELDS:
        if name in BAR_DOUBLE_FIELDS:
            typed[name] = strict_double(name, name)
        elif name == "n_trades":
            typed[name] = strict_long(name, name)
        elif name in ("open_time", "close_time"):
            typed[name] = epoch_millis_to_timestamp(required(strict_long(name, name), name))
    return raw.withColumns(typed)


def first_landed(typed: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Keep, per ``(*keys, open_time)``, the row with the lowest ``(page_no, position)``.

    A grouped ``min_by`` over the remaining columns, ordered by
    ``(page_no, position)``. Its partial aggregate runs before the shuffle, so
    a page landed many times is collapsed to one copy per task before it
    moves, and a hot bar key never reaches one task with all its copies.
    Copies of the same page and position are identical, so the result does
    not depend on which one is kept. Columns keep their input order.
    """
    group = [*keys, "open_time"]
    rest = [c for c in typed.columns if c not in group]
    best = F.min_by(F.struct(*rest), F.struct("page_no", "position")).alias("_w")
    kept = typed.groupBy(*group).agg(best)
    return kept.select(*[F.col(c) if c in group else F.col(f"_w.{c}").alias(c) for c in typed.columns])


def dedup_bars(typed: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One bar per ``(*keys, open_time)``: the one from the lowest page, then lowest position."""
    return first_landed(typed, keys).select(*keys, "open_time", *BAR_VALUE_FIELDS)


def clean_bars(pages: DataFrame) -> DataFrame:
    """Landed pages to the clean bar table (``symbol, interval, open_time, …``)."""
    return dedup_bars(type_bars(explode_bar_pages(pages))).select(*BAR_COLUMNS)


def select_bars(
    bars: DataFrame,
    symbol: str,
    interval: str = "1h",
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Bars of one symbol and interval with ``start <= open_time <= end`` (bounds optional).

    Both bounds are inclusive, so a bar opening exactly at ``end`` is kept.
    On a table partitioned by symbol and interval the equality filters prune
    partitions.
    """
    cond = (F.col("symbol") == F.lit(symbol)) & (F.col("interval") == F.lit(interval))
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    if lo is not None:
        cond = cond & (F.col("open_time") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("open_time") <= F.lit(hi))
    out = bars.where(cond)
    if keep_keys:
        return out
    return out.select(*BAR_FIELDS)


def bar_dedup_report(typed: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Every open time that landed more than once, with the winning page and position.

    ``differs`` is true when any copy differs from the winner in a value field
    (NULL-safe comparison).
    """
    values = F.struct(*BAR_VALUE_FIELDS)
    grouped = typed.groupBy(*keys, "open_time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("page_no", "position")).alias("w"),
        # All copies are equal exactly when the smallest and largest value structs are.
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *keys,
        "open_time",
        "copies",
        F.col("w.page_no").alias("kept_page_no"),
        F.col("w.position").alias("kept_position"),
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differs"),
    )


def series_coverage(pages: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per bar series: span, clean bar count, expected count, missing bars, repeats and empty pages.

    ``expected`` is ``(last_open - first_open) / step + 1`` with the step taken
    from the interval label; ``landed`` counts bars before de-duplication.
    """
    typed = type_bars(explode_bar_pages(pages))
    clean = dedup_bars(typed, keys).groupBy(*keys).agg(
        F.min("open_time").alias("first_open"),
        F.max("open_time").alias("last_open"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    per_page = (
        page_sizes(pages)
        .groupBy(*keys)
        .agg(
            F.sum("n_bars").alias("landed"),
            F.count(F.when(F.col("n_bars") == 0, F.lit(1))).alias("empty_pages"),
        )
    )
    span = F.unix_micros("last_open") - F.unix_micros("first_open")
    step = interval_seconds(F.col("interval")) * F.lit(1_000_000)
    expected = (F.try_divide(span, step)).cast("long") + F.lit(1)
    return (
        clean.join(per_page, list(keys), "left")
        .select(
            *keys,
            "first_open",
            "last_open",
            F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
            expected.alias("expected"),
            (expected - F.coalesce("n_bars", F.lit(0))).alias("missing"),
            F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
            F.coalesce("empty_pages", F.lit(0)).cast("long").alias("empty_pages"),
        )
    )


# Largest relative distance at which a rolled-up bar still agrees with the downloaded one.
PRICE_TOLERANCE = 0.001
VOLUME_TOLERANCE = 0.01


def hours_from_minutes(minutes: DataFrame) -> DataFrame:
    """Clean minute bars rolled up per symbol and UTC hour: ``n_minutes`` and ``minute_`` prices and volume."""
    return minutes.groupBy("symbol", time_bucket("open_time").alias("open_time")).agg(
        F.count(F.lit(1)).alias("n_minutes"),
        F.min_by("open", "open_time").alias("minute_open"),
        F.max("high").alias("minute_high"),
        F.min("low").alias("minute_low"),
        F.max_by("close", "open_time").alias("minute_close"),
        F.sum("volume").alias("minute_volume"),
    )


def compare_rollup(rolled: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rolled-up hours beside the downloaded hourly bars, and whether they agree.

    Covers symbols that have both, from the hour of the first minute bar to that of the last, with a row for
    each hour that either side holds. A missing or non-finite value never agrees. ``rolled`` is read more
    than once; save it first.
    """
    fields = ("open", "high", "low", "close", "volume")
    bars = hourly.select("symbol", "open_time", *(F.col(f).alias(f"hour_{f}") for f in fields))
    spans = rolled.groupBy("symbol").agg(F.min("open_time").alias("_first"), F.max("open_time").alias("_last"))
    spans = spans.join(bars, "symbol", "left_semi")
    both = rolled.join(bars, ["symbol", "open_time"], "full").join(spans, "symbol", "inner")

    def near(field: str) -> Column:
        tolerance = VOLUME_TOLERANCE if field == "volume" else PRICE_TOLERANCE
        minute, hour = clean_price(f"minute_{field}"), clean_price(f"hour_{field}")
        return F.abs(minute - hour) <= F.abs(hour) * tolerance

    agrees = F.lit(True)
    for field in fields:
        agrees = agrees & F.coalesce(near(field), F.lit(False))
    return both.where(F.col("open_time").between(F.col("_first"), F.col("_last"))).select(
        "symbol",
        "open_time",
        F.coalesce("n_minutes", F.lit(0)).cast("long").alias("n_minutes"),
        *(f"minute_{f}" for f in fields),
        *(f"hour_{f}" for f in fields),
        agrees.alias("agrees"),
    )
