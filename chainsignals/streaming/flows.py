"""Streaming maintenance of the hourly swap-flow table and the hourly flow panel.

Event rows arrive as files in a landing folder, some of them long after their
block time. Each job is a stateful streaming aggregation in *update* mode
with no watermark: Spark keeps one running total per hour in its
checkpointed state store (state grows with the number of hours, not rows),
so a late row updates its hour and nothing is dropped for lateness. Every
micro-batch saves its updated hours in a folder of its own, and readers take the
newest row of each hour. Restarting from the checkpoint resumes after the last
committed file without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chainsignals.operators import flows as FL
from chainsignals.plans.workspace import prepare_session
from chainsignals.sources.schemas import CEX_FLOWS, DEX_TRADES, TOKEN_TRANSFERS
from chainsignals.sources.tokens import WETH
from chainsignals.streaming.batches import batch_writer, compact, newest, newest_rows

#: Parts of a stream's state on a small cluster, unless the session asks for fewer.
LEAST_STATE_PARTS = 24

SWAP_FLOW_TABLE = StructType(
    [
        StructField("ts_hour", TimestampType()),
        StructField("dex_volume_usd", DoubleType()),
        StructField("n_swaps", LongType()),
        StructField("weth_bought_usd", DoubleType()),
        StructField("weth_sold_usd", DoubleType()),
    ]
)

PANEL_TABLE = StructType(
    [StructField("token", StringType()), StructField("timestamp", TimestampType())]
    + [
        StructField(name, LongType() if name.endswith("_count") or name == "air_count_proxy" else DoubleType())
        for name in FL.PANEL_COLUMNS[1:]
    ]
)


def read_landing(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first; by default all there are at once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(
    rows: DataFrame, mode: str, checkpoint: str, available_now: bool, write, keeps_state: bool = False
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``write``; by default it ends when it has caught up.

    Every micro-batch opens and saves each part of a stream's state, even without new rows. State is therefore
    split by the cluster's cores, not by the size of a batch job. A checkpoint keeps its first number of parts.
    """
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if not keeps_state:
        return writer.start()
    spark, setting = rows.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    parts = max(LEAST_STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)
    try:
        # The stream takes a copy of the session's settings as it starts.
        spark.conf.set(setting, str(min(int(before), parts)))
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def start_swap_flow_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    chain: str = "ethereum",
    project: str = "uniswap",
    symbol: str = "WETH",
    start="2022-01-01",
    end="2026-01-01",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the hourly swap-flow table at ``table`` current from trades landing in ``landing``."""
    prepare_session(spark)
    trades = read_landing(spark, landing, DEX_TRADES, max_files_per_trigger)
    matched = FL.project_symbol_trades(trades, chain, project, symbol, start, end)
    hourly = FL.swap_volume(matched)

    write = batch_writer(table, lambda batch: batch.select(*SWAP_FLOW_TABLE.fieldNames()))
    return run_stream(hourly, "update", checkpoint, available_now, write, keeps_state=True)


def read_swap_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """The streamed swap-flow table, one row per hour."""
    return newest_rows(spark, table, SWAP_FLOW_TABLE, ["ts_hour"])


def compact_swap_flow(spark: SparkSession, table: str, caught_up: bool = False) -> None:
    """Merge the streamed swap-flow table's earlier batches. See `batches.compact`."""
    compact(spark, table, SWAP_FLOW_TABLE, lambda rows: newest(rows, SWAP_FLOW_TABLE, ["ts_hour"]), sort_by=("ts_hour",), caught_up=caught_up)


def start_flow_panel_stream(
    spark: SparkSession,
    transfers_landing: str,
    flows_landing: str,
    trades_landing: str,
    table: str,
    checkpoint: str,
    tokens=(WETH,),
    chain: str = "ethereum",
    start="2024-01-01",
    end="2026-01-01",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the hourly flow panel at ``table`` current from three landing folders.

    The three streams are projected onto the panel measures and unioned into
    one stateful aggregation, so an hour first seen from one source is later
    completed by the others; ratios are recomputed from the final sums on
    every update.
    """
    prepare_session(spark)
    toks = list(tokens)
    transfers = read_landing(spark, transfers_landing, TOKEN_TRANSFERS, max_files_per_trigger)
    flows = read_landing(spark, flows_landing, CEX_FLOWS, max_files_per_trigger)
    trades = read_landing(spark, trades_landing, DEX_TRADES, max_files_per_trigger)
    union = (
        FL.transfer_measures(transfers, toks, chain, start, end)
        .unionByName(FL.exchange_measures(flows, toks, chain, start, end))
        .unionByName(FL.dex_measures(trades, toks, chain, start, end))
    )
    sums = FL.aggregate_measures(union, FL.PANEL_MEASURES, keys=("token",))

    def panel_rows(batch: DataFrame) -> DataFrame:
        filled = batch.select(
            "token",
            "timestamp",
            *[
                F.coalesce(F.col(n), F.lit(0.0) if k == "sum" else F.lit(0).cast("long")).alias(n)
                for n, k in FL.PANEL_MEASURES
            ],
        )
        return FL.with_panel_ratios(filled).select(*PANEL_TABLE.fieldNames())

    return run_stream(sums, "update", checkpoint, available_now, batch_writer(table, panel_rows), keeps_state=True)


def read_panel_table(spark: SparkSession, table: str, token: str | None = WETH) -> DataFrame:
    """The streamed panel of one token, or of all with the token first for None."""
    df = newest_rows(spark, table, PANEL_TABLE, ["token", "timestamp"])
    if token is None:
        return df.select("token", *FL.PANEL_COLUMNS)
    return df.where(F.col("token") == F.lit(token)).select(*FL.PANEL_COLUMNS)


def compact_panel(spark: SparkSession, table: str, caught_up: bool = False) -> None:
    """Merge the streamed panel's earlier batches. See `batches.compact`."""
    keys = ["token", "timestamp"]
    compact(spark, table, PANEL_TABLE, lambda rows: newest(rows, PANEL_TABLE, keys), sort_by=keys, caught_up=caught_up)
