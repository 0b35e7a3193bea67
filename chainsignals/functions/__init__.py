"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from chainsignals.functions.addresses import address, normalize_address_literal
from chainsignals.functions.numeric import (
    clean_price,
    imbalance,
    pearson,
    pow10,
    strict_double,
    strict_long,
    tick_price,
)
from chainsignals.functions.time import (
    epoch_millis_to_timestamp,
    time_bucket,
    interval_seconds,
    utc_timestamp,
)

__all__ = [
    "address",
    "normalize_address_literal",
    "clean_price",
    "imbalance",
    "pearson",
    "pow10",
    "strict_double",
    "strict_long",
    "tick_price",
    "epoch_millis_to_timestamp",
    "time_bucket",
    "interval_seconds",
    "utc_timestamp",
]
