"""Trades against bars: every case compared with a plain search. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from chainsignals.operators import trades as T
from chainsignals.sources.tokens import DAI, USDC, WBTC, WETH

T0 = dt.datetime(2024, 1, 1)
TRADES = (
    "blockchain string, tx_hash string, evt_index int, block_time timestamp, project string, token_bought_address string, "
    "token_sold_address string, token_bought_amount double, token_sold_amount double, amount_usd double, taker string"
)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def made_up_trades(rng, count=400):
    rows = []
    for i in range(count):
        legs = rng.choice([(WETH, USDC), (DAI, WETH), (WETH.upper().replace("0X", "0x"), USDC), (WETH, WETH), (USDC, DAI), (WBTC, WETH)])
        amounts = [rng.choice([None, 0.0, -1.0, math.inf, math.nan, *[rng.uniform(1, 9) for _ in range(9)]]) for _ in range(3)]
        chain = rng.choice(["ethereum"] * 9 + ["base"])
        taker = rng.choice([None, "0xAA", "0xaa", "0xbb", "0xcc"])
        rows.append((chain, f"t{i}", 0, at(rng.randrange(-3600, 40 * 3600)), "uniswap", *legs, *amounts, taker))
    return rows + rows[:50]


def usable(x):
    return x is not None and 0 < x < math.inf


def test_price_gap_equals_a_plain_search(spark):
    rng = random.Random(1)
    rows = made_up_trades(rng)
    bars = [(at(3600 * h), 0, rng.choice([None, math.nan, -1.0, 5.0 + h])) for h in range(30)]
    bars += [(at(60 * m), 1, 100.0 + m) for m in range(600, 700)]
    rows += [("ethereum", f"edge{k}", 1, at(3600 * 11 + k), "x", WETH, USDC, 1.0, 2.0, 1.0, "a") for k in (-1, 0, 1)]
    prices = T.stable_prices(spark.createDataFrame(rows, TRADES))
    found = T.price_gap(prices, spark.createDataFrame(bars, "close_time timestamp, priority int, close double"))
    assert found.columns == ["tx_hash", "evt_index", "block_time", "project", "price", "bar_time", "bar_close", "gap"]
    want = {}
    for chain, tx, _, time, _, bought, sold, n_bought, n_sold, _, _ in rows:
        legs = {bought.lower(), sold.lower()}
        if chain != "ethereum" or WETH not in legs or not legs & {USDC, DAI}:
            continue
        price = None
        if usable(n_bought) and usable(n_sold):
            price = n_sold / n_bought if bought.lower() == WETH else n_bought / n_sold
        bar = max((b for b in bars if b[0] < time and usable(b[2])), default=(None, None, None))
        gap = math.log(price / bar[2]) if price and bar[2] else None
        want[tx] = (price, bar[0], bar[2], gap)
    got = {r["tx_hash"]: (r["price"], r["bar_time"], r["bar_close"], r["gap"]) for r in found.collect()}
    assert got.keys() == want.keys() and found.count() == len(want)
    for tx in want:
        assert got[tx][1] == want[tx][1], tx
        assert got[tx][::2] == pytest.approx(want[tx][::2]) and got[tx][3] == pytest.approx(want[tx][3]), tx


def test_markouts_equal_plain_sums(spark):
    rng = random.Random(2)
    rows = made_up_trades(rng)
    targets = {(h, k): rng.choice([None, rng.gauss(0, 1)]) for h in range(30) for k in (0.0, 4.0)}
    frame = spark.createDataFrame([(at(3600 * h), k, t) for (h, k), t in targets.items()], "open_time timestamp, halflife double, target double")
    found = T.markouts(spark.createDataFrame(rows, TRADES), frame, [0, 4, 9]).collect()
    want = {}
    for chain, _, _, time, _, bought, sold, _, _, usd, taker in dict((r[1], r) for r in rows).values():
        bought, sold = bought.lower() == WETH, sold.lower() == WETH
        if chain != "ethereum" or taker is None or bought == sold:
            continue
        for k in (0.0, 4.0, 9.0):
            sums = want.setdefault((taker.lower(), k), [0, 0.0, 0.0])
            target = targets.get(((time - T0) // dt.timedelta(hours=1), k))
            if usable(usd) and target is not None:
                sums[0] += 1
                sums[1] += usd
                sums[2] += usd * target * (1 if bought else -1)
    got = {(r["taker"], r["halflife"]): (r["n_trades"], r["volume_usd"], r["markout"]) for r in found}
    assert got.keys() == want.keys() and len(found) == len(want)
    for key, (n, usd, moved) in want.items():
        assert got[key] == pytest.approx((n, usd, moved / usd if n else None)), key
