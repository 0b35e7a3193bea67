"""Exchange flows paired with the token transfers behind them, as both arrive.

An exchange flow is a transfer that somebody has labelled, so both tables hold the same event. They come
from different sources, and either may be first. A stream-to-stream join keeps each event until the other
side arrives, or until it has waited long enough.

Waiting is counted from when a row's file landed, not from its block time. State is then bounded by what
lands within the wait, and a row that is months old on arrival is matched like any other. Landed files
must keep the time at which they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructType, TimestampType

from chainsignals.operators.trades import EVENT_KEY
from chainsignals.plans.workspace import prepare_session
from chainsignals.sources.schemas import CEX_FLOWS, TOKEN_TRANSFERS
from chainsignals.streaming.batches import batch_writer, compact, read_batches
from chainsignals.streaming.flows import read_landing, run_stream

MATCH_TABLE = (
    StructType()
    .add("blockchain", StringType())
    .add("tx_hash", StringType())
    .add("evt_index", IntegerType())
    .add("block_time", TimestampType())
    .add("cex_name", StringType())
    .add("flow_type", StringType())
    .add("token_address", StringType())
    .add("amount", DoubleType())
    .add("amount_usd", DoubleType())
    .add("has_transfer", BooleanType())
    .add("transfer_amount", DoubleType())
    .add("transfer_usd", DoubleType())
)


def _arrivals(rows: DataFrame, landed: str, wait_hours: int) -> DataFrame:
    """Landed events with the time at which their file arrived; copies that arrive within the wait count once."""
    timed = rows.withColumn(landed, F.col("_metadata.file_modification_time"))
    return timed.withWatermark(landed, f"{wait_hours} hours").dropDuplicatesWithinWatermark([*EVENT_KEY])


def start_matched_flow_stream(
    spark: SparkSession,
    flows_landing: str,
    transfers_landing: str,
    table: str,
    checkpoint: str,
    wait_hours: int = 24,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of exchange flows with their token transfers current from two landing folders.

    A pair is saved when its second half arrives, if that lands at most ``wait_hours`` after the first. A flow
    that has waited in vain is saved without a transfer once later files have landed on both sides.
    """
    prepare_session(spark)
    flows = _arrivals(read_landing(spark, flows_landing, CEX_FLOWS, max_files_per_trigger), "flow_landed", wait_hours)
    transfers = _arrivals(read_landing(spark, transfers_landing, TOKEN_TRANSFERS, max_files_per_trigger), "transfer_landed", wait_hours)
    other = transfers.select(
        *(F.col(k).alias(f"_{k}") for k in EVENT_KEY), "transfer_landed",
        F.col("amount").alias("transfer_amount"), F.col("amount_usd").alias("transfer_usd"),
    )
    wait = F.expr(f"INTERVAL '{wait_hours}' HOUR")
    in_time = F.col("transfer_landed").between(F.col("flow_landed") - wait, F.col("flow_landed") + wait)
    same = [F.col(k) == F.col(f"_{k}") for k in EVENT_KEY]
    narrow = flows.select(*(c for c in MATCH_TABLE.fieldNames() if c in CEX_FLOWS.fieldNames()), "flow_landed")
    pairs = narrow.join(other, [*same, in_time], "left").withColumn("has_transfer", F.col("_tx_hash").isNotNull())
    write = batch_writer(table, lambda batch: batch.select(*MATCH_TABLE.fieldNames()))
    return run_stream(pairs, "append", checkpoint, available_now, write, keeps_state=True)


def matched_first(rows: DataFrame) -> DataFrame:
    """One row for each flow: one with a transfer, if there is any."""
    rest = [c for c in MATCH_TABLE.fieldNames() if c not in EVENT_KEY]
    best = F.max(F.struct("has_transfer", *(c for c in rest if c != "has_transfer"))).alias("_row")
    found = rows.groupBy(*EVENT_KEY).agg(best)
    return found.select(*EVENT_KEY, *(F.col(f"_row.{c}").alias(c) for c in rest))


def read_matched_flows(spark: SparkSession, table: str) -> DataFrame:
    """The streamed table, one row for each flow that has met its transfer or has waited in vain."""
    return matched_first(read_batches(spark, table, MATCH_TABLE))


def compact_matched_flows(spark: SparkSession, table: str, caught_up: bool = False) -> None:
    """Merge the streamed table's earlier batches. See `batches.compact`."""
    compact(spark, table, MATCH_TABLE, matched_first, sort_by=("block_time",), caught_up=caught_up)
