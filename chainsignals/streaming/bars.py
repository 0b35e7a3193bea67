"""Streaming ingest of landed price-bar pages into the clean bar table.

Every micro-batch saves its clean bars with the page and position that they came from. Readers keep,
for each ``(symbol, interval, open_time)``, the bar from the lowest page and then the lowest position,
whichever batch landed it. Replaying a batch after a crash never doubles or loses a bar. A malformed
page fails the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainsignals.operators import bars as B
from chainsignals.plans.maintenance import ranked_bars
from chainsignals.plans.workspace import prepare_session
from chainsignals.sources.schemas import BAR_COLUMNS, BAR_PAGES, BAR_TABLE
from chainsignals.streaming.batches import batch_writer, compact, read_batches
from chainsignals.streaming.flows import read_landing, run_stream


def start_bar_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the bar table at ``table`` current from pages landing in ``landing``."""
    prepare_session(spark)
    pages = read_landing(spark, landing, BAR_PAGES, max_files_per_trigger)
    return run_stream(pages, "append", checkpoint, available_now, batch_writer(table, ranked_bars))


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """The streamed bar table in clean-bar column order."""
    return B.first_landed(read_batches(spark, table, BAR_TABLE)).select(*BAR_COLUMNS)


def compact_bars(spark: SparkSession, table: str, caught_up: bool = False) -> None:
    """Merge the streamed bar table's earlier batches. See `batches.compact`."""
    merge = lambda rows: B.first_landed(rows.drop("batch_id"))
    compact(spark, table, BAR_TABLE, merge, sort_by=("symbol", "interval", "open_time"), caught_up=caught_up)
