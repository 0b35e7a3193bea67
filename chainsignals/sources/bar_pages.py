"""Landed exchange price-bar pages.

A landed page is one response of a paginated price-bar ("kline") endpoint:
``symbol, interval, page_no, fetched_at, payload`` where ``payload`` is the raw
JSON text, an array of 12-element arrays. Pages are exploded on the executors;
the JSON is parsed with a declared schema in FAILFAST mode so an error body or
truncated page stops the job instead of silently turning into zero bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsignals.sources.schemas import BAR_FIELDS

_PAYLOAD_SCHEMA = "array<array<string>>"


def parse_payload(payload: F.Column) -> F.Column:
    """Parse a page payload into ``array<array<string>>``; malformed JSON fails the job.

    JSON numbers keep their written text (``1640995200000`` stays
    ``"1640995200000"``), quoted strings lose their quotes.
    """
    return _checked(payload, _parsed(payload))


def _parsed(payload: F.Column) -> F.Column:
    # The parser stops at the end of the first value. Inside an object in an array, text after the
    # page's own array is malformed instead of ignored.
    wrapped = F.concat(F.lit('[{"bars":'), payload, F.lit("}]"))
    schema = f"array<struct<bars: {_PAYLOAD_SCHEMA}>>"
    return F.from_json(wrapped, schema, {"mode": "FAILFAST"})[0]["bars"]


# A text, and an array that holds no other; of a page, only its outer array remains without them.
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BAR = r"\[[^\[\]]*+\]"
_PAGE = r"\A\s*+(?:0|\[[\s0,nul]*+\])\s*+\z"


def _checked(payload: F.Column, parsed: F.Column) -> F.Column:
    # The parser sees the payload inside an object, where it could close the array and add other keys.
    outline = F.regexp_replace(F.regexp_replace(payload, _TEXT, "0"), _BAR, "0")
    return F.when(
        payload.isNotNull() & (parsed.isNull() | ~payload.rlike(r"\A\s*+\[") | ~outline.rlike(_PAGE)),
        F.raise_error(F.lit("bar page payload is not a JSON array of arrays")),
    ).otherwise(parsed)


def _spread(pages: DataFrame, *columns: str) -> DataFrame:
    """Deal pages out to the cluster's tasks, however few files they landed in.

    A page is a single long text, so even a large landing may be one file, which a single task would parse.
    """
    return pages.select(*columns).hint("rebalance")


def explode_bar_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One untyped row per bar: ``symbol, interval, page_no, position`` and the twelve fields.

    ``position`` is the 0-based index of the bar within its page; repeats and
    overlaps between pages are kept. An empty page gives no rows. A bar that is
    not a 12-element array fails the job. ``keep`` names extra page columns
    (for example ``fetched_at``) to carry along.
    """
    # Parse in a projection of its own: the generator would otherwise evaluate the
    # parser twice per page (once for the check, once for the value).
    spread = _spread(pages, "symbol", "interval", "page_no", *keep, "payload")
    parsed = spread.select("*", _parsed(F.col("payload")).alias("_bars"))
    exploded = parsed.select(
        "symbol",
        "interval",
        "page_no",
        *keep,
        F.posexplode(_checked(F.col("payload"), F.col("_bars"))).alias("position", "bar"),
    )
    checked = F.when(
        F.col("bar").isNull() | (F.size("bar") != len(BAR_FIELDS)),
        F.raise_error(
            F.concat(
                F.lit("bar is not a 12-element array: "),
                F.coalesce(F.to_json(F.col("bar")), F.lit("null")),
            )
        ),
    ).otherwise(F.col("bar"))
    return exploded.select(
        "symbol",
        "interval",
        "page_no",
        *keep,
        F.col("position").cast("int").alias("position"),
        *[checked.getItem(i).alias(name) for i, name in enumerate(BAR_FIELDS)],
    )


def page_sizes(pages: DataFrame) -> DataFrame:
    """Number of bars in every landed page (``symbol, interval, page_no, n_bars``)."""
    return _spread(pages, "symbol", "interval", "page_no", "payload").select(
        "symbol", "interval", "page_no", F.size(parse_payload(F.col("payload"))).alias("n_bars")
    )
