"""Liquidity-deposit jobs over a landing root with ``pool_mints``, ``pool_created`` and ``erc20_tokens``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsignals.operators import liquidity as L
from chainsignals.plans.workspace import prepare_session, work_dir
from chainsignals.sources.sinks import read_dataset, write_dataset
from chainsignals.sources.tables import read_table

CHAIN = "ethereum"
AFTER = "2022-01-01"


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare_session(spark)
    return [read_table(spark, root, n) for n in names]


def pool_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every created pool with symbol and decimals of both legs from Ethereum metadata."""
    pools, erc20 = _read(spark, root, "pool_created", "erc20_tokens")
    return L.pool_token_metadata(pools, erc20, CHAIN)


def stable_leg_flags(spark: SparkSession, root: str) -> DataFrame:
    """Which legs of every created pool are stablecoins (0/1)."""
    (pools,) = _read(spark, root, "pool_created")
    return L.stable_leg_flags(pools.select(F.lower("pool").alias("pool"), "token0", "token1")).select(
        "pool", "token0_is_stable", "token1_is_stable"
    )


def target_pools(spark: SparkSession, root: str) -> DataFrame:
    """Pools pairing WETH with exactly one stablecoin, with orientation and leg decimals."""
    pools, erc20 = _read(spark, root, "pool_created", "erc20_tokens")
    return L.target_pools(pools, erc20, chain=CHAIN)


def single_sided_mints(spark: SparkSession, root: str) -> DataFrame:
    """Mints after 2022-01-01 that deposit only one of the two tokens."""
    (mints,) = _read(spark, root, "pool_mints")
    return L.single_sided_mints(mints, AFTER).select(
        "evt_block_time", "evt_tx_hash", "evt_index", "contract_address",
        "tickLower", "tickUpper", "amount0", "amount1",
    )


def _matched(spark: SparkSession, root: str) -> DataFrame:
    mints, pools, erc20 = _read(spark, root, "pool_mints", "pool_created", "erc20_tokens")
    return L.mints_on_target_pools(mints, pools, erc20, chain=CHAIN, after=AFTER)


def mints_on_target_pools(spark: SparkSession, root: str) -> DataFrame:
    """Single-sided mints in target pools with the pools' attributes."""
    return _matched(spark, root)


def oriented_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Target-pool mint ticks oriented as stablecoin per WETH."""
    m = _matched(spark, root)
    t = L.oriented_ticks(m)
    return m.select("block_time", "pool", "zero_to_one", t["tickLower"].alias("tickLower"), t["tickUpper"].alias("tickUpper"))


def mint_decimals_diff(spark: SparkSession, root: str) -> DataFrame:
    """WETH decimals minus stablecoin decimals per target-pool mint."""
    m = _matched(spark, root)
    return m.select("block_time", "pool", "zero_to_one", L.decimals_diff().alias("decimals_diff"))


def scaled_mint_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Raw mint amounts scaled by decimals into WETH and stablecoin units."""
    m = _matched(spark, root)
    a = L.scaled_amounts()
    return m.select(
        "block_time", "pool", "zero_to_one",
        a["token_amount"].alias("token_amount"), a["stable_amount"].alias("stable_amount"),
    )


def mints(spark: SparkSession, root: str) -> DataFrame:
    """The out-of-range mint rows, not written."""
    mints_, pools, erc20 = _read(spark, root, "pool_mints", "pool_created", "erc20_tokens")
    return L.out_of_range_mints(mints_, pools, erc20, chain=CHAIN, after=AFTER)


def out_of_range_mints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Single-sided, oriented and scaled WETH/stablecoin mints, written as the mint table."""
    path = out or work_dir(spark, "out_of_range_mints")
    write_dataset(mints(spark, root), path, sort_by=("block_time",))
    return read_dataset(spark, path).select(*L.OUT_OF_RANGE_COLUMNS)


def liquidity_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """How much liquidity was deposited at each price range of every WETH/stablecoin pool."""
    mints_, pools = _read(spark, root, "pool_mints", "pool_created")
    return L.depth_profile(mints_, pools)


def tick_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stablecoin-per-WETH prices at the lower, upper and middle tick of every mint."""
    return L.tick_prices(mints(spark, root))
