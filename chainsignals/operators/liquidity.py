"""Concentrated-liquidity deposits ("mints") in WETH/stablecoin pools.

The pipeline narrows the pool dimension first (pools pairing the base token
with exactly one stablecoin), then matches mint events to those pools, keeps
single-sided deposits, orients ticks so they always quote stablecoin per base
token, and scales raw amounts by token decimals.

Raw amounts are 256-bit unsigned integers landed as digit text. They are
read as doubles, which holds every value up to 2^256 - 1 (a decimal type
would overflow past 38 digits); a digit string is zero exactly when its double
is zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.functions.addresses import address, normalize_address_literal
from chainsignals.functions.numeric import pow10, strict_double, tick_price
from chainsignals.functions.time import utc_timestamp
from chainsignals.sources.tokens import STABLECOINS, WETH, stable_addresses

OUT_OF_RANGE_COLUMNS = (
    "block_time",
    "pool",
    "fee",
    "zero_to_one",
    "tickLower",
    "tickUpper",
    "decimals_diff",
    "token_amount",
    "stable_amount",
)


def _raw_amount(c: str) -> F.Column:
    return strict_double(c, c)


def pool_token_metadata(pools: DataFrame, erc20: DataFrame, chain: str = "ethereum") -> DataFrame:
    """Every pool with symbol and decimals of both legs from one chain's token metadata.

    Addresses compare and come out lower-case. A leg without metadata keeps the
    pool with NULLs; a leg with several metadata rows multiplies the pool's rows.
    """
    meta = erc20.where(F.col("blockchain") == F.lit(chain)).select(
        address("contract_address").alias("_addr"), "symbol", "decimals"
    )
    base = pools.select(
        address("pool").alias("pool"),
        address("token0").alias("token0"),
        address("token1").alias("token1"),
        "fee",
    )
    m0 = meta.select(
        F.col("_addr").alias("token0"),
        F.col("symbol").alias("token0_symbol"),
        F.col("decimals").alias("token0_decimals"),
    )
    m1 = meta.select(
        F.col("_addr").alias("token1"),
        F.col("symbol").alias("token1_symbol"),
        F.col("decimals").alias("token1_decimals"),
    )
    return base.join(m0, "token0", "left").join(m1, "token1", "left").select(
        "pool",
        "token0",
        "token1",
        "fee",
        "token0_symbol",
        "token0_decimals",
        "token1_symbol",
        "token1_decimals",
    )


def stable_leg_flags(pools: DataFrame, stables=STABLECOINS) -> DataFrame:
    """Add ``token0_is_stable`` and ``token1_is_stable`` (0/1, never NULL) to pools.

    A membership test against the literal stablecoin set; addresses compare
    lower-case.
    """
    addrs = stable_addresses(stables)
    return pools.withColumns(
        {
            "token0_is_stable": F.coalesce(address("token0").isin(addrs), F.lit(False)).cast("int"),
            "token1_is_stable": F.coalesce(address("token1").isin(addrs), F.lit(False)).cast("int"),
        }
    )


def _pairs_with_stable(base: str) -> Column:
    """Whether a flagged pool pairs ``base`` with exactly one stablecoin."""
    b = F.lit(normalize_address_literal(base))
    return (F.col("token0_is_stable") + F.col("token1_is_stable") == 1) & (
        (address("token0") == b) | (address("token1") == b)
    )


def target_pools(
    pools: DataFrame,
    erc20: DataFrame,
    base: str = WETH,
    stables=STABLECOINS,
    chain: str = "ethereum",
) -> DataFrame:
    """Pools pairing ``base`` with exactly one stablecoin, with orientation and leg decimals.

    ``zero_to_one`` is true when token0 is not the stablecoin, i.e. token0 is
    the base token and prices quote token1 per token0.
    """
    flagged = stable_leg_flags(pool_token_metadata(pools, erc20, chain), stables)
    kept = flagged.where(_pairs_with_stable(base))
    return kept.select(
        "pool",
        "token0",
        "token1",
        "fee",
        "token0_decimals",
        "token1_decimals",
        (F.col("token0_is_stable") != 1).alias("zero_to_one"),
    )


def single_sided_mints(mints: DataFrame, after: str | dt.datetime | None = "2022-01-01") -> DataFrame:
    """Mints strictly after ``after`` that deposit only one of the two tokens.

    NULL amounts read as 0 for the test; the rows keep their original columns
    (NULL amounts stay NULL). A mint exactly at ``after``, with two positive
    amounts, or with none is dropped.
    """
    out = mints
    lo = utc_timestamp(after)
    if lo is not None:
        out = out.where(F.col("evt_block_time") > F.lit(lo))
    a0 = F.coalesce(_raw_amount("amount0"), F.lit(0.0))
    a1 = F.coalesce(_raw_amount("amount1"), F.lit(0.0))
    return out.where(((a0 == 0) & (a1 > 0)) | ((a1 == 0) & (a0 > 0)))


def join_mints_to_pools(mints: DataFrame, pools: DataFrame) -> DataFrame:
    """Inner match of mints to target pools by pool address (case-insensitive).

    Output: ``block_time, pool, fee, zero_to_one, tickLower, tickUpper, amount0,
    amount1, token0_decimals, token1_decimals``. The pool side is a narrowed
    dimension, which Spark broadcasts when its measured size allows, so a pool
    holding most mints does not land in a single join task.
    """
    m = mints.select(
        F.col("evt_block_time").alias("block_time"),
        address("contract_address").alias("pool"),
        "tickLower",
        "tickUpper",
        "amount0",
        "amount1",
    )
    p = pools.select("pool", "fee", "zero_to_one", "token0_decimals", "token1_decimals")
    return m.join(p, "pool", "inner").select(
        "block_time",
        "pool",
        "fee",
        "zero_to_one",
        "tickLower",
        "tickUpper",
        "amount0",
        "amount1",
        "token0_decimals",
        "token1_decimals",
    )


def oriented_ticks(df: DataFrame) -> dict[str, F.Column]:
    """Ticks quoting stablecoin per base token.

    Unchanged when ``zero_to_one``; otherwise ``(-tickUpper, -tickLower)``. Both
    new values come from the old ones, so they must be applied in one projection.
    """
    z = F.col("zero_to_one")
    return {
        "tickLower": F.when(z, F.col("tickLower")).otherwise(-F.col("tickUpper")),
        "tickUpper": F.when(z, F.col("tickUpper")).otherwise(-F.col("tickLower")),
    }


def decimals_diff() -> F.Column:
    """Base-token decimals minus stablecoin decimals, in either orientation."""
    z = F.col("zero_to_one")
    return F.when(z, F.col("token0_decimals") - F.col("token1_decimals")).otherwise(
        F.col("token1_decimals") - F.col("token0_decimals")
    )


def scaled_amounts() -> dict[str, F.Column]:
    """Raw amounts divided by ``10^decimals`` into base-token and stablecoin units."""
    z = F.col("zero_to_one")
    s0 = _raw_amount("amount0") / pow10("token0_decimals")
    s1 = _raw_amount("amount1") / pow10("token1_decimals")
    return {
        "token_amount": F.when(z, s0).otherwise(s1),
        "stable_amount": F.when(z, s1).otherwise(s0),
    }


def mints_on_target_pools(
    mints: DataFrame,
    pools: DataFrame,
    erc20: DataFrame,
    base: str = WETH,
    stables=STABLECOINS,
    chain: str = "ethereum",
    after="2022-01-01",
) -> DataFrame:
    """Single-sided mints in target pools, with pool attributes attached."""
    return join_mints_to_pools(
        single_sided_mints(mints, after), target_pools(pools, erc20, base, stables, chain)
    )


def orient_and_scale(matched: DataFrame) -> DataFrame:
    """Apply tick orientation, decimals difference and amount scaling in one projection."""
    ticks = oriented_ticks(matched)
    amounts = scaled_amounts()
    return matched.select(
        "block_time",
        "pool",
        "fee",
        "zero_to_one",
        ticks["tickLower"].alias("tickLower"),
        ticks["tickUpper"].alias("tickUpper"),
        decimals_diff().alias("decimals_diff"),
        amounts["token_amount"].alias("token_amount"),
        amounts["stable_amount"].alias("stable_amount"),
    )


def out_of_range_mints(
    mints: DataFrame,
    pools: DataFrame,
    erc20: DataFrame,
    base: str = WETH,
    stables=STABLECOINS,
    chain: str = "ethereum",
    after="2022-01-01",
) -> DataFrame:
    """Single-sided deposits in base/stablecoin pools, oriented and scaled to token units."""
    return orient_and_scale(
        mints_on_target_pools(mints, pools, erc20, base, stables, chain, after)
    )


def tick_prices(oriented: DataFrame) -> DataFrame:
    """Stablecoin-per-base prices at the lower, upper and middle tick of each mint.

    ``price = 1.0001^tick * 10^decimals_diff``; NULL when ``decimals_diff`` is NULL.
    """
    dd = F.col("decimals_diff")
    return oriented.select(
        "block_time",
        "pool",
        tick_price(F.col("tickLower"), dd).alias("price_lower"),
        tick_price(F.col("tickUpper"), dd).alias("price_upper"),
        mid_price().alias("price_mid"),
    )


def mid_price() -> F.Column:
    """Middle-tick price of an oriented mint row."""
    mid_tick = (F.col("tickLower").cast("double") + F.col("tickUpper").cast("double")) / 2
    return tick_price(mid_tick, F.col("decimals_diff"))


def depth_profile(mints: DataFrame, pools: DataFrame, base: str = WETH, stables=STABLECOINS) -> DataFrame:
    """Liquidity deposited at each tick range of every base/stablecoin pool.

    Output: ``pool, tick_from, tick_to, n_mints, liquidity``, one row per stretch between neighbouring
    tick boundaries that some mint covers. All mints count, one- and two-sided; copies of one event
    count once, and mints with an empty range are dropped.

    A mint adds its liquidity at its lower tick and takes it away at its upper one, so the depth is a
    running sum over a pool's boundaries. Mints are summed per pool and tick before the window, and a pool
    has at most about 1.8 million ticks however many mints it gets.
    """
    sides = (
        stable_leg_flags(pools, stables)
        .where(_pairs_with_stable(base))
        .select(address("pool").alias("pool"), (F.col("token0_is_stable") != 1).alias("zero_to_one"))
        .distinct()
    )
    events = mints.select(
        "evt_tx_hash",
        "evt_index",
        address("contract_address").alias("pool"),
        "tickLower",
        "tickUpper",
        F.col("amount").cast("decimal(38,0)").alias("_amount"),
    )
    # Most mints are in other pools, so those go before the copies are looked for.
    matched = events.join(sides, "pool", "inner").dropDuplicates(["evt_tx_hash", "evt_index"])
    ticks = oriented_ticks(matched)
    ranges = matched.select("pool", "_amount", ticks["tickLower"].alias("_lo"), ticks["tickUpper"].alias("_hi"))
    edges = ranges.where("_lo < _hi").select(
        "pool",
        F.inline(
            F.array(
                F.struct(F.col("_lo").alias("tick_from"), F.lit(1).alias("_n"), F.col("_amount").alias("_change")),
                F.struct(F.col("_hi").alias("tick_from"), F.lit(-1).alias("_n"), (-F.col("_amount")).alias("_change")),
            )
        ),
    )
    per_tick = edges.groupBy("pool", "tick_from").agg(F.sum("_n").alias("_n"), F.sum("_change").alias("_change"))
    by_tick = Window.partitionBy("pool").orderBy("tick_from")
    so_far = by_tick.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tick.select(
        "pool",
        "tick_from",
        F.lead("tick_from").over(by_tick).alias("tick_to"),
        F.sum("_n").over(so_far).alias("n_mints"),
        F.sum("_change").over(so_far).cast("decimal(38,0)").alias("liquidity"),
    ).where("n_mints > 0")
