"""Out-of-range mints: orientation, decimals and scaling on pools and mints built here."""

from __future__ import annotations

import datetime as dt

from chainsignals.operators import liquidity as L
from chainsignals.sources.schemas import ERC20_TOKENS, POOL_CREATED, POOL_MINTS
from chainsignals.sources.tables import read_tables
from chainsignals.sources.tokens import DAI, USDC, USDT, WBTC, WETH

T = dt.datetime(2024, 1, 1)
LOOKALIKE = "0x9900c6aa2b9ef90fdf5a5a5b2e0bc7bd93afbba0"
MAX_UINT256 = str(2**256 - 1)


def _erc20(spark):
    rows = [
        ("ethereum", WETH, "WETH", 18),
        ("ethereum", USDC, "USDC", 6),
        ("ethereum", USDT, "USDT", 6),
        ("ethereum", DAI, "DAI", 18),
        ("ethereum", WBTC, "WBTC", 8),
        ("arbitrum", USDC, "USDC", 9),
    ]
    return spark.createDataFrame(rows, ERC20_TOKENS)


def _pools(spark):
    rows = [
        ("0xb0", USDC, WETH, 500),
        ("0xb1", WETH.upper().replace("0X", "0x"), USDT, 3000),
        ("0xb2", DAI, WETH, 3000),
        ("0xb3", USDC, USDT, 100),
        ("0xb4", WBTC, WETH, 3000),
        ("0xb5", LOOKALIKE, USDC, 10000),
    ]
    return spark.createDataFrame([(p, a, b, f, 10, T, 1) for p, a, b, f in rows], POOL_CREATED)


def _mint(pool, lo, hi, a0, a1, t=dt.datetime(2024, 5, 1)):
    return (t, 1, "0xtx", 0, pool, "0xo", "0xs", lo, hi, "1", a0, a1)


def test_orientation_decimals_and_scaling(spark):
    mints = spark.createDataFrame(
        [
            _mint("0xB0", 199000, 199600, "0", "2000000000000000000"),
            _mint("0xb1", -201000, -200400, None, "5000000000"),
            _mint("0xb2", -76000, -75400, "3000000000000000000000", "0"),
            _mint("0xb0", 1, 2, "5", "5"),
            _mint("0xb0", 1, 2, "0", None),
            _mint("0xb0", 1, 2, "0", "7", t=dt.datetime(2022, 1, 1)),
            _mint("0xb3", 1, 2, "0", "7"),
            _mint("0xb4", 1, 2, "0", "7"),
            _mint("0xb5", 1, 2, "0", "7"),
            _mint("0xb2", 10, 20, MAX_UINT256, "0"),
        ],
        POOL_MINTS,
    )
    out = L.out_of_range_mints(mints, _pools(spark), _erc20(spark)).orderBy("pool", "tickLower").collect()
    got = [(r["pool"], r["zero_to_one"], r["tickLower"], r["tickUpper"], r["decimals_diff"], r["token_amount"], r["stable_amount"]) for r in out]
    assert got == [
        ("0xb0", False, -199600, -199000, 12, 2.0, 0.0),
        ("0xb1", True, -201000, -200400, 12, None, 5000.0),
        ("0xb2", False, -20, -10, 0, 0.0, float(2**256 - 1) / 1e18),
        ("0xb2", False, 75400, 76000, 0, 0.0, 3000.0),
    ]
    prices = L.tick_prices(L.out_of_range_mints(mints, _pools(spark), _erc20(spark))).collect()
    for r in prices:
        assert r["price_lower"] <= r["price_mid"] <= r["price_upper"]


def test_missing_and_duplicate_metadata(spark):
    erc20 = _erc20(spark).unionByName(spark.createDataFrame([("ethereum", USDC.upper().replace("0X", "0x"), "usdc", 6)], ERC20_TOKENS))
    meta = L.pool_token_metadata(_pools(spark), erc20)
    assert meta.where("pool = '0xb0'").count() == 2
    lookalike = meta.where("pool = '0xb5'").collect()[0]
    assert lookalike["token0_symbol"] is None and lookalike["token0_decimals"] is None
    flags = {r["pool"]: (r["token0_is_stable"], r["token1_is_stable"]) for r in L.stable_leg_flags(_pools(spark)).collect()}
    assert flags["0xb3"] == (1, 1) and flags["0xb4"] == (0, 0) and flags["0xb1"] == (0, 1)


def test_mirrored_pool_changes_only_orientation(spark):
    pools = spark.createDataFrame([("0xc0", WETH, USDC, 500, 10, T, 1), ("0xc1", USDC, WETH, 500, 10, T, 1)], POOL_CREATED)
    mints = spark.createDataFrame(
        [_mint("0xc0", 100, 200, "0", "3000000"), _mint("0xc1", -200, -100, "3000000", "0")], POOL_MINTS
    )
    rows = {r["pool"]: r for r in L.out_of_range_mints(mints, pools, _erc20(spark)).collect()}
    a, b = rows["0xc0"], rows["0xc1"]
    assert a["zero_to_one"] and not b["zero_to_one"]
    for c in ("tickLower", "tickUpper", "token_amount", "stable_amount"):
        assert a[c] == b[c]
    assert a["decimals_diff"] == b["decimals_diff"] == 12


def test_depth_profile_by_hand(spark):
    rows = [
        ("0xB0", "a", 0, -20, 0, "5"),  # token0 is the stablecoin: ticks turn to 0..20
        ("0xb0", "b", 0, -10, 0, "7"),
        ("0xb0", "b", 0, -10, 0, "7"),  # a copy
        ("0xb0", "c", 0, -50, -40, "100000000000000000000000000000000001"),
        ("0xb0", "d", 0, 10, 10, "9"),  # an empty range
        ("0xb1", "e", 0, 0, 10, "1"),
        ("0xb1", "e", 1, 10, 20, "1"),
        ("0xb3", "f", 0, 0, 10, "1"),  # two stablecoins
    ]
    mints = spark.createDataFrame([(T, 1, tx, i, pool, "o", "s", lo, hi, a, "1", "0") for pool, tx, i, lo, hi, a in rows], POOL_MINTS)
    got = sorted(tuple(r) for r in L.depth_profile(mints, _pools(spark)).collect())
    assert got == [
        ("0xb0", 0, 10, 2, 12),
        ("0xb0", 10, 20, 1, 5),
        ("0xb0", 40, 50, 1, 10**35 + 1),
        ("0xb1", 0, 10, 1, 1),
        ("0xb1", 10, 20, 1, 1),
    ]


def test_depth_profile_keeps_the_whole_liquidity(spark, sf001):
    """Per pool, depth times width adds up to the liquidity times range width of its mints."""
    mints, pools = read_tables(spark, sf001, "pool_mints", "pool_created")
    got = {}
    for r in L.depth_profile(mints, pools).collect():
        got[r["pool"]] = got.get(r["pool"], 0) + (r["tick_to"] - r["tick_from"]) * int(r["liquidity"])
    want = {}
    for r in mints.dropDuplicates(["evt_tx_hash", "evt_index"]).collect():
        pool = r["contract_address"].lower()
        if pool in got and r["tickLower"] < r["tickUpper"]:
            want[pool] = want.get(pool, 0) + (r["tickUpper"] - r["tickLower"]) * int(r["amount"])
    assert got and got == want
