"""Streaming append of out-of-range mints.

Mint events stream in; pools and token metadata are static tables. Each
micro-batch keeps single-sided mints, joins them to the (small) target-pool
dimension, orients ticks and scales amounts, and saves them in a folder of its
own. A batch that runs again replaces that folder, so a restart neither loses
nor duplicates rows, while repeated input rows appear as often as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructType, TimestampType

from chainsignals.operators import liquidity as L
from chainsignals.plans.workspace import prepare_session
from chainsignals.sources.schemas import POOL_MINTS
from chainsignals.sources.tokens import STABLECOINS, WETH
from chainsignals.streaming.batches import batch_writer, compact, read_batches
from chainsignals.streaming.flows import read_landing, run_stream

_KINDS = {"block_time": TimestampType(), "pool": StringType(), "zero_to_one": BooleanType(), "token_amount": DoubleType(), "stable_amount": DoubleType()}
MINT_TABLE = StructType()
for _name in L.OUT_OF_RANGE_COLUMNS:
    MINT_TABLE.add(_name, _KINDS.get(_name, IntegerType()))


def start_mint_stream(
    spark: SparkSession,
    landing: str,
    pools: DataFrame,
    erc20: DataFrame,
    table: str,
    checkpoint: str,
    base: str = WETH,
    stables=STABLECOINS,
    chain: str = "ethereum",
    after="2022-01-01",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append oriented, scaled single-sided mints from ``landing`` to the mint table at ``table``."""
    prepare_session(spark)
    mints = read_landing(spark, landing, POOL_MINTS, max_files_per_trigger)
    target = L.target_pools(pools, erc20, base, stables, chain)
    out = L.orient_and_scale(L.join_mints_to_pools(L.single_sided_mints(mints, after), target))
    write = batch_writer(table, lambda batch: batch.select(*L.OUT_OF_RANGE_COLUMNS))
    return run_stream(out, "append", checkpoint, available_now, write)


def read_mints(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the streamed mint table."""
    return read_batches(spark, table, MINT_TABLE).select(*L.OUT_OF_RANGE_COLUMNS)


def compact_mints(spark: SparkSession, table: str, caught_up: bool = False) -> None:
    """Merge the streamed mint table's earlier batches. See `batches.compact`."""
    compact(spark, table, MINT_TABLE, sort_by=("block_time",), caught_up=caught_up)
