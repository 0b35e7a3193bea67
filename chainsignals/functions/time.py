"""Time helpers: hour buckets, UTC literals, epoch milliseconds, bar intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}


def utc_timestamp(value: str | dt.datetime | None) -> dt.datetime | None:
    """Parse a time bound given as text or datetime into an aware UTC datetime.

    A zone-less value is read as UTC, which is how the on-chain tables record
    block times.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def time_bucket(c: Column | str, unit: str = "hour") -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day (session zone must be UTC)."""
    return F.date_trunc(unit, F.col(c) if isinstance(c, str) else c)


def epoch_millis_to_timestamp(c: Column) -> Column:
    """UTC instant from epoch milliseconds."""
    return F.timestamp_millis(c)


def interval_seconds(c: Column | str) -> Column:
    """Length in seconds of a bar interval label such as ``1m``, ``4h`` or ``1d``.

    Calendar months (``1M``) have no fixed length and give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    count = F.regexp_extract(col, r"^([0-9]+)([smhdw])$", 1)
    unit = F.regexp_extract(col, r"^([0-9]+)([smhdw])$", 2)
    seconds = F.when(unit == "s", F.lit(_UNIT_SECONDS["s"]))
    for name in ("m", "h", "d", "w"):
        seconds = seconds.when(unit == name, F.lit(_UNIT_SECONDS[name]))
    return F.when(count != "", count.cast("long") * seconds)
