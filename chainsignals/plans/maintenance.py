"""Incremental maintenance of saved tables: bar upserts and panel backfills.

Both jobs read the saved table and write the changed one to a new folder. The old table is never
touched, so a write that is interrupted loses nothing: run the job again, and switch readers to the new
folder when it is complete. Running a job again on its own result changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType, TimestampType

from chainsignals.functions.time import utc_timestamp
from chainsignals.operators import bars as B
from chainsignals.operators import flows as FL
from chainsignals.plans.workspace import prepare_session
from chainsignals.sources.bar_pages import explode_bar_pages
from chainsignals.sources.schemas import BAR_COLUMNS, BAR_TABLE
from chainsignals.sources.sinks import read_dataset, write_dataset

# The bar table keeps the provenance of each bar, so a later page can be ranked against it.
BAR_TABLE_COLUMNS = BAR_TABLE.fieldNames()


def ranked_bars(pages: DataFrame) -> DataFrame:
    """Clean bars of ``pages`` with the page number and position they came from."""
    typed = B.type_bars(explode_bar_pages(pages))
    return B.first_landed(typed).select(*BAR_TABLE_COLUMNS)


def write_bar_table(pages: DataFrame, path: str) -> None:
    """Build the bar table from landed pages, replacing any previous table at ``path``."""
    prepare_session(pages.sparkSession)
    write_dataset(ranked_bars(pages), path, partition_by=B.SERIES_KEYS, sort_by=("open_time",))


def _new_folder(path: str, out: str) -> str:
    if out.rstrip("/") == path.rstrip("/"):
        raise ValueError("write the changed table to another folder than the saved one")
    return out


def upsert_bar_pages(spark: SparkSession, path: str, pages: DataFrame, out: str) -> None:
    """Merge newly landed pages into the bar table at ``path``, and write the result to ``out``.

    For every ``(symbol, interval, open_time)`` the bar from the lowest page number, then lowest
    position, wins, whether it was landed earlier or now.
    """
    prepare_session(spark)
    existing = read_dataset(spark, path, BAR_TABLE).select(*BAR_TABLE_COLUMNS)
    merged = B.first_landed(existing.unionByName(ranked_bars(pages))).select(*BAR_TABLE_COLUMNS)
    write_dataset(merged, _new_folder(path, out), partition_by=B.SERIES_KEYS, sort_by=("open_time",))


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The bar table at ``path`` in the clean-bar column order."""
    return read_dataset(spark, path, BAR_TABLE).select(*BAR_COLUMNS)


# The saved panel: the panel columns plus the UTC month it is partitioned by.
PANEL_TABLE = StructType(
    [
        StructField(
            name,
            TimestampType()
            if name == "timestamp"
            else LongType()
            if name.endswith("_count") or name == "air_count_proxy"
            else DoubleType(),
        )
        for name in FL.PANEL_COLUMNS
    ]
    + [StructField("panel_month", DateType())]
)


def _with_panel_month(panel: DataFrame) -> DataFrame:
    return panel.withColumn("panel_month", F.trunc(F.to_date("timestamp"), "month"))


def write_panel(panel: DataFrame, path: str) -> None:
    """Save a flow panel partitioned by UTC month (720 hours at most), replacing any previous table."""
    write_dataset(_with_panel_month(panel), path, partition_by=("panel_month",), sort_by=("timestamp",))


def backfill_panel(
    spark: SparkSession,
    path: str,
    recomputed: DataFrame,
    start: str | dt.datetime,
    end: str | dt.datetime,
    out: str,
) -> None:
    """Write the panel at ``path`` to ``out``, with its hours in ``[start, end)`` from ``recomputed``.

    ``recomputed`` must be the panel computed over exactly that window. Saved hours in the window that
    it doesn't have are gone from the result, and hours outside the window stay as they are.
    """
    prepare_session(spark)
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    in_window = (F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi))
    kept = read_dataset(spark, path, PANEL_TABLE).where(~in_window).select(*FL.PANEL_COLUMNS)
    fresh = recomputed.where(in_window).select(*FL.PANEL_COLUMNS)
    write_panel(kept.unionByName(fresh), _new_folder(path, out))


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The saved panel in its column order."""
    return read_dataset(spark, path, PANEL_TABLE).select(*FL.PANEL_COLUMNS)
