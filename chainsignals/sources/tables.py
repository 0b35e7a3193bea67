"""Readers for the landed tables and the chain/time-window scan.

A landing root holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Every reader applies the declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.functions.time import utc_timestamp
from chainsignals.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of one landed table under a landing root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def time_window(
    df: DataFrame,
    start: str | dt.datetime | None,
    end: str | dt.datetime | None,
    time_col: str = "block_time",
    date_col: str | None = None,
) -> DataFrame:
    """Keep rows with ``start <= time < end`` (either bound optional).

    When the table is partitioned by a date column, pass ``date_col`` so the
    same bounds also prune partitions; Spark does not derive a partition
    predicate from the timestamp predicate by itself.
    """
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(time_col) >= F.lit(lo))
        if date_col:
            cond = cond & (F.col(date_col) >= F.lit(lo.date()))
    if hi is not None:
        cond = cond & (F.col(time_col) < F.lit(hi))
        if date_col:
            cond = cond & (F.col(date_col) <= F.lit(hi.date()))
    return df.where(cond)


def scan_chain(
    events: DataFrame,
    chain: str | None,
    start: str | dt.datetime | None,
    end: str | dt.datetime | None,
    time_col: str = "block_time",
    chain_col: str = "blockchain",
) -> DataFrame:
    """One chain's events in the half-open window ``[start, end)``.

    Both predicates are plain comparisons with literals, so they reach the
    Parquet scan as pushed filters (and partition filters on ingested tables).
    """
    date_col = "block_date" if "block_date" in events.columns else None
    out = time_window(events, start, end, time_col=time_col, date_col=date_col)
    if chain is not None:
        out = out.where(F.col(chain_col) == F.lit(chain))
    return out
