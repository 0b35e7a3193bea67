"""Hourly flow jobs over a landing root with ``dex_trades``, ``token_transfers`` and ``cex_flows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.operators import flows as FL
from chainsignals.plans.workspace import materialize, prepare_session, work_dir
from chainsignals.sources.sinks import read_dataset, write_dataset
from chainsignals.sources.tables import read_table, scan_chain
from chainsignals.sources.tokens import MAJOR_TOKENS, WETH

CHAIN = "ethereum"
PROJECT = "uniswap"
SYMBOL = "WETH"
SWAP_START, SWAP_END = "2022-01-01", "2026-01-01"
PANEL_START, PANEL_END = "2024-01-01", "2026-01-01"


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def chain_trades_window(spark: SparkSession, root: str) -> DataFrame:
    """One chain's DEX trades in ``[2022-01-01, 2026-01-01)``, all columns unchanged."""
    (trades,) = _read(spark, root, "dex_trades")
    return scan_chain(trades, CHAIN, SWAP_START, SWAP_END)


def project_weth_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades behind the swap-flow table, with which legs matched the symbol."""
    (trades,) = _read(spark, root, "dex_trades")
    matched = FL.project_symbol_trades(trades, CHAIN, PROJECT, SYMBOL, SWAP_START, SWAP_END)
    return matched.select("block_time", "tx_hash", "evt_index", "amount_usd", "bought_side", "sold_side")


def swap_flow(spark: SparkSession, root: str) -> DataFrame:
    """The hourly swap flow of the default venue, not written."""
    (trades,) = _read(spark, root, "dex_trades")
    return FL.hourly_swap_flow(trades, CHAIN, PROJECT, SYMBOL, SWAP_START, SWAP_END)


def hourly_swap_flow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly swap flow of WETH on Uniswap (Ethereum), written as the hourly table."""
    path = out or work_dir(spark, "hourly_swap_flow")
    write_dataset(swap_flow(spark, root), path, sort_by=("ts_hour",))
    return read_dataset(spark, path).select("ts_hour", *FL.SWAP_FLOW_COLUMNS)


def swap_flow_all_venues(spark: SparkSession, root: str) -> DataFrame:
    """The hourly swap flow of every chain and project in one job."""
    (trades,) = _read(spark, root, "dex_trades")
    return FL.swap_flow_all_venues(trades, SYMBOL, SWAP_START, SWAP_END).select(
        "blockchain", "project", "ts_hour", *FL.SWAP_FLOW_COLUMNS
    )


def transfer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly WETH transfer totals on Ethereum."""
    (transfers,) = _read(spark, root, "token_transfers")
    return FL.transfer_totals(transfers, WETH, CHAIN, PANEL_START, PANEL_END)


def exchange_flows_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly WETH exchange inflow and outflow on Ethereum."""
    (flows,) = _read(spark, root, "cex_flows")
    return FL.exchange_flows(flows, WETH, CHAIN, PANEL_START, PANEL_END)


def exchange_supply_path(spark: SparkSession, root: str) -> DataFrame:
    """Daily running total of each token moved onto each exchange: the change in supply ready for sale."""
    (flows,) = _read(spark, root, "cex_flows")
    daily = materialize(FL.daily_exchange_flow(flows, CHAIN))
    return FL.supply_path(daily, daily.agg(F.max("day")).first()[0])


def dex_token_flow(spark: SparkSession, root: str) -> DataFrame:
    """Hourly WETH units bought and sold across all DEX projects on Ethereum."""
    (trades,) = _read(spark, root, "dex_trades")
    return FL.dex_token_flow(trades, WETH, CHAIN, PANEL_START, PANEL_END)


def _aligned(spark: SparkSession, root: str, tokens=(WETH,)) -> DataFrame:
    transfers, flows, trades = _read(spark, root, "token_transfers", "cex_flows", "dex_trades")
    return FL.aligned_measures(transfers, flows, trades, list(tokens), CHAIN, PANEL_START, PANEL_END)


def panel_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The distinct hours present in any of the three hourly WETH aggregates."""
    return _aligned(spark, root).select("timestamp")


def aligned_panel(spark: SparkSession, root: str) -> DataFrame:
    """The twelve measures on the common timeline, missing values as 0."""
    return _aligned(spark, root).select("timestamp", *[n for n, _ in FL.PANEL_MEASURES])


def inflow_count_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of flow events that are inflows, truncating and fractional."""
    a = _aligned(spark, root)
    return a.select(
        "timestamp",
        FL.inflow_count_ratio(a, True).alias("air_count_proxy"),
        FL.inflow_count_ratio(a, False).alias("air_count_fraction"),
    )


def dex_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Net WETH bought on DEXs per panel hour."""
    return _aligned(spark, root).select("timestamp", FL.dex_net().alias("dex_net_amount"))


def p2p_transfer_share(spark: SparkSession, root: str) -> DataFrame:
    """Transfer USD not explained by exchange flows, and its share of all transfer USD."""
    return _aligned(spark, root).select(
        "timestamp",
        FL.p2p_residual().alias("p2p_transfer_usd_proxy"),
        FL.p2p_dominance().alias("p2p_dominance_proxy"),
    )


def flow_panel(spark: SparkSession, root: str) -> DataFrame:
    """The hourly WETH panel, not written."""
    transfers, flows, trades = _read(spark, root, "token_transfers", "cex_flows", "dex_trades")
    return FL.hourly_flow_panel(transfers, flows, trades, WETH, CHAIN, PANEL_START, PANEL_END)


def hourly_flow_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The hourly cross-venue WETH panel, written as the panel table."""
    path = out or work_dir(spark, "hourly_flow_panel")
    write_dataset(flow_panel(spark, root), path, sort_by=("timestamp",))
    return read_dataset(spark, path).select(*FL.PANEL_COLUMNS)


def flow_panel_all_tokens(spark: SparkSession, root: str, tokens=MAJOR_TOKENS) -> DataFrame:
    """The hourly panel for every major token at once, keyed by token."""
    transfers, flows, trades = _read(spark, root, "token_transfers", "cex_flows", "dex_trades")
    return FL.flow_panel(transfers, flows, trades, list(tokens), CHAIN, PANEL_START, PANEL_END)


def flow_panel_between(
    spark: SparkSession, root: str, start, end, token: str = WETH
) -> DataFrame:
    """The WETH panel restricted to ``[start, end)``, for backfills."""
    transfers, flows, trades = _read(spark, root, "token_transfers", "cex_flows", "dex_trades")
    return FL.hourly_flow_panel(transfers, flows, trades, token, CHAIN, start, end)


def panel_day_rollup(spark: SparkSession, root: str, tokens=MAJOR_TOKENS) -> DataFrame:
    """The cross-venue panel of every major token rolled up to UTC days, ratios from daily sums.

    Longer-horizon signals read days instead of hours; the rollup starts from
    the aligned hourly measures, so the three sources are scanned once.
    """
    return FL.daily_rollup(_aligned(spark, root, tokens))
