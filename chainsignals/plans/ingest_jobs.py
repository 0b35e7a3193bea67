"""Landing jobs: raw event tables to typed, address-normalised tables partitioned by chain and day.

Ingested tables let later jobs compare addresses with plain equality (which
Parquet can push down) and prune by ``blockchain`` and ``block_date``
partitions. Rows are range-partitioned on the block time before writing, so
each writer task covers a contiguous slice of time with balanced row counts:
a chain or day that dominates the data is split across tasks instead of
funnelling into one, and late-arriving rows land beside their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainsignals.functions.addresses import LOWER_CASE, address
from chainsignals.operators.flows import PANEL_COLUMNS, hourly_flow_panel
from chainsignals.plans.workspace import prepare_session, work_dir
from chainsignals.sources.schemas import ADDRESS_COLUMNS, TABLES, with_date_column
from chainsignals.sources.sinks import read_dataset, write_dataset
from chainsignals.sources.tables import read_table
from chainsignals.sources.tokens import WETH


def normalize_addresses(df: DataFrame, table: str) -> DataFrame:
    """The table's addresses and hashes as ``0x`` and lower-case hex digits, from text or bytes."""
    plain = {c: address(c, df.schema[c].dataType) for c in ADDRESS_COLUMNS[table]}
    return df.withColumns({c: form.alias(c, metadata=LOWER_CASE) for c, form in plain.items()})


def with_block_date(df: DataFrame, time_col: str = "block_time") -> DataFrame:
    """Insert ``block_date`` (UTC date of ``time_col``) right after ``time_col``."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == time_col:
            cols.append(F.to_date(F.col(time_col)).alias("block_date"))
    return df.select(*cols)


def ingested_columns(table: str, time_col: str = "block_time") -> list[str]:
    """Column order of an ingested event table: the landed columns with ``block_date`` after the time."""
    out = []
    for f in TABLES[table].fieldNames():
        out.append(f)
        if f == time_col:
            out.append("block_date")
    return out


def ingest_events(
    spark: SparkSession,
    root: str,
    table: str,
    out: str,
    time_col: str = "block_time",
    partition_by=("blockchain", "block_date"),
) -> DataFrame:
    """Land one raw event table as a typed table, replacing the previous one, and read it back."""
    prepare_session(spark)
    return land_events(read_table(spark, root, table), table, out, time_col, partition_by)


def land_events(
    raw: DataFrame,
    table: str,
    out: str,
    time_col: str = "block_time",
    partition_by=("blockchain", "block_date"),
) -> DataFrame:
    """`ingest_events` for rows from anywhere, whose addresses may be bytes."""
    typed = with_block_date(normalize_addresses(raw, table), time_col)
    write_dataset(typed, out, partition_by=partition_by, sort_by=(time_col,), cluster_by=time_col)
    schema = StructType()
    for f in with_date_column(TABLES[table], time_col):
        schema.add(f.name, f.dataType, metadata=LOWER_CASE if f.name in ADDRESS_COLUMNS[table] else None)
    return read_dataset(raw.sparkSession, out, schema).select(*ingested_columns(table, time_col))


def ingest_dex_trades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """DEX trades, typed, lower-case addresses, partitioned by chain and day."""
    return ingest_events(spark, root, "dex_trades", out or work_dir(spark, "dex_trades"))


def ingest_token_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Token transfers, typed, lower-case addresses, partitioned by chain and day."""
    return ingest_events(spark, root, "token_transfers", out or work_dir(spark, "token_transfers"))


def ingest_cex_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exchange flow events, typed, lower-case addresses, partitioned by chain and day."""
    return ingest_events(spark, root, "cex_flows", out or work_dir(spark, "cex_flows"))


def panel_from_exports(
    transfers: DataFrame, flows: DataFrame, trades: DataFrame, out: str, token: str = WETH
) -> DataFrame:
    """Land three exported event tables below ``out`` and build the hourly panel from what was landed.

    Landed addresses are in one form and days are partitions, so the panel's filters on token,
    chain and time are all done by the scan.
    """
    prepare_session(transfers.sparkSession)
    exports = {"token_transfers": transfers, "cex_flows": flows, "dex_trades": trades}
    landed = [land_events(df, name, f"{out}/{name}") for name, df in exports.items()]
    write_dataset(hourly_flow_panel(*landed, token), f"{out}/panel", sort_by=("timestamp",))
    return read_dataset(transfers.sparkSession, f"{out}/panel").select(*PANEL_COLUMNS)


def ingest_pool_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pool mints (partitioned by day), pool creations and token metadata with lower-case addresses.

    Returns the ingested mint table; ``pool_created`` and ``erc20_tokens`` are
    written beside it.
    """
    prepare_session(spark)
    base = out or work_dir(spark, "pool_events")
    for table in ("pool_created", "erc20_tokens"):
        write_dataset(normalize_addresses(read_table(spark, root, table), table), f"{base}/{table}")
    return ingest_events(
        spark, root, "pool_mints", f"{base}/pool_mints", time_col="evt_block_time", partition_by=("block_date",)
    )


INGEST_DEX_TRADES_SQL = """
SELECT blockchain, project, version, block_time AT TIME ZONE 'UTC' AS block_time,
       CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS block_date, block_number, lower(tx_hash) AS tx_hash,
       evt_index, lower(project_contract_address) AS project_contract_address, token_bought_symbol,
       token_sold_symbol, lower(token_bought_address) AS token_bought_address,
       lower(token_sold_address) AS token_sold_address, token_bought_amount, token_sold_amount,
       amount_usd, lower(taker) AS taker
FROM dex_trades
"""

INGEST_TOKEN_TRANSFERS_SQL = """
SELECT blockchain, block_time AT TIME ZONE 'UTC' AS block_time,
       CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS block_date, block_number, lower(tx_hash) AS tx_hash,
       evt_index, lower(contract_address) AS contract_address, lower(from_address) AS from_address,
       lower(to_address) AS to_address, amount_raw, amount, amount_usd
FROM token_transfers
"""

INGEST_CEX_FLOWS_SQL = """
SELECT blockchain, block_time AT TIME ZONE 'UTC' AS block_time,
       CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS block_date, block_number, lower(tx_hash) AS tx_hash,
       evt_index, cex_name, lower(token_address) AS token_address, token_symbol, flow_type, amount,
       amount_usd, lower(from_address) AS from_address, lower(to_address) AS to_address
FROM cex_flows
"""

INGEST_POOL_EVENTS_SQL = """
SELECT evt_block_time AT TIME ZONE 'UTC' AS evt_block_time,
       CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS block_date, evt_block_number,
       lower(evt_tx_hash) AS evt_tx_hash, evt_index, lower(contract_address) AS contract_address,
       lower(owner) AS owner, lower(sender) AS sender, tickLower, tickUpper, amount, amount0, amount1
FROM pool_mints
"""
