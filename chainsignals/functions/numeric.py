"""Numeric expressions: strict parsing, decimal scaling, ratios and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Spark's own cast also reads suffixes such as the d of "12d", and white space around a number.
_NUMBERS = {
    "double": r"\A(?:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?))\z",
    "long": r"\A[+-]?[0-9]+\z",
}


def _strict(c: Column | str, type_name: str, field: str) -> Column:
    """Cast text to a number, failing the job on any non-NULL value that is not written as one.

    This does not depend on the session's ANSI setting: the check is explicit.
    """
    col = _col(c)
    parsed = col.try_cast(type_name)
    return F.when(
        col.isNotNull() & (parsed.isNull() | ~col.rlike(_NUMBERS[type_name])),
        F.raise_error(F.concat(F.lit(f"cannot parse {field} as {type_name}: "), col)),
    ).otherwise(parsed)


def strict_double(c: Column | str, field: str = "value") -> Column:
    """Decimal text to double; unparsable text fails the job."""
    return _strict(c, "double", field)


def strict_long(c: Column | str, field: str = "value") -> Column:
    """Integer text to long; unparsable text fails the job."""
    return _strict(c, "long", field)


def required(c: Column, field: str = "value") -> Column:
    """The column itself, failing the job where it is NULL."""
    return F.coalesce(c, F.raise_error(F.lit(f"{field} is missing")))


def clean_price(c: Column | str) -> Column:
    """A price with NaN and infinities treated as missing (NULL)."""
    col = _col(c)
    return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)


def pow10(c: Column | str) -> Column:
    """10 to the power of an integer column (NULL stays NULL)."""
    return F.pow(F.lit(10.0), _col(c).cast("double"))


def tick_price(tick: Column, decimals_diff: Column) -> Column:
    """Concentrated-liquidity price at a tick: 1.0001^tick scaled by 10^decimals_diff."""
    return F.pow(F.lit(1.0001), tick.cast("double")) * pow10(decimals_diff)


def imbalance(a: Column | str, b: Column | str) -> Column:
    """Normalised difference (a - b) / (a + b); NULL when either side is NULL or the sum is 0."""
    x, y = _col(a), _col(b)
    return F.try_divide(x - y, x + y)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both sides are non-NULL, as an aggregate.

    Built from ``regr_*`` aggregates and ``try_divide`` so a constant side or a
    single pair gives NULL instead of a division error.
    """
    xs, ys = _col(x), _col(y)
    sxy = F.regr_sxy(ys, xs)
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    return F.when(F.regr_count(ys, xs) >= 2, F.try_divide(sxy, F.sqrt(sxx * syy)))
