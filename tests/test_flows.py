"""Hourly flows: hand-computed cases on rows built here, and laws on the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chainsignals.operators import flows as FL
from chainsignals.operators import signals as SG
from chainsignals.plans import flow_jobs
from chainsignals.sources.schemas import CEX_FLOWS, DEX_TRADES, TOKEN_TRANSFERS
from chainsignals.sources.tokens import USDC, WETH
from helpers import assert_same_rows

H = dt.datetime(2024, 3, 1, 10, 0)
LOOKALIKE = "0x9900c6aa2b9ef90fdf5a5a5b2e0bc7bd93afbba0"


def _trade(sym_b, sym_s, addr_b, addr_s, usd, t=H, amount_b=1.0, amount_s=2.0, chain="ethereum", project="uniswap"):
    return (chain, project, "3", t, 1, "0xab", 0, "0xpool", sym_b, sym_s, addr_b, addr_s, amount_b, amount_s, usd, "0xtaker")


def test_swap_flow_both_legs_and_nulls(spark):
    rows = [
        _trade("WETH", "USDC", WETH, USDC, 100.0),
        _trade("USDC", "WETH", USDC, WETH, 40.0),
        _trade("WETH", "WETH", WETH, WETH, 10.0),
        _trade(" WETH ", "USDC", WETH, USDC, 999.0),
        _trade("WETH", "USDC", WETH, USDC, 5.0, t=dt.datetime(2026, 1, 1)),
        _trade("WETH", "USDC", WETH, USDC, None, t=H + dt.timedelta(hours=1)),
        _trade(None, "USDC", WETH, USDC, 7.0),
    ]
    trades = spark.createDataFrame(rows, DEX_TRADES)
    got = {r["ts_hour"]: r for r in FL.hourly_swap_flow(trades).collect()}
    first = got[H]
    assert (first["dex_volume_usd"], first["n_swaps"], first["weth_bought_usd"], first["weth_sold_usd"]) == (
        150.0,
        3,
        110.0,
        50.0,
    )
    second = got[H + dt.timedelta(hours=1)]
    assert (second["dex_volume_usd"], second["n_swaps"], second["weth_bought_usd"], second["weth_sold_usd"]) == (
        None,
        1,
        None,
        0.0,
    )
    assert len(got) == 2
    imb = {r["ts_hour"]: r["imbalance"] for r in SG.trade_flow_imbalance(FL.hourly_swap_flow(trades)).collect()}
    assert abs(imb[H] - 0.375) < 1e-12 and imb[H + dt.timedelta(hours=1)] is None


def test_panel_hand_cases(spark):
    h = [H + dt.timedelta(hours=k) for k in range(5)]

    def transfer(t, usd):
        return ("ethereum", t, 1, "0xab", 0, WETH.upper().replace("0X", "0x"), "0xa", "0xb", "1", 1.0, usd)

    def flow(t, kind, usd):
        return ("ethereum", t, 1, "0xab", 0, "ex", WETH, "WETH", kind, 1.0, usd, "0xa", "0xb")

    transfers = spark.createDataFrame([transfer(h[0], 1000.0), transfer(h[1], 100.0)], TOKEN_TRANSFERS)
    flows = spark.createDataFrame(
        [flow(h[0], "Inflow", 100.0)] * 3
        + [flow(h[0], "Outflow", 100.0), flow(h[1], "Inflow", 250.0), flow(h[2], "Outflow", 50.0)]
        + [flow(h[3], "inflow", 70.0)],
        CEX_FLOWS,
    )
    trades = spark.createDataFrame(
        [_trade("WETH", "USDC", WETH, USDC, 5.0, t=h[4]), _trade("WETH", "USDC", LOOKALIKE, USDC, 5.0, t=h[4])],
        DEX_TRADES,
    )
    panel = {r["timestamp"]: r for r in FL.hourly_flow_panel(transfers, flows, trades).collect()}
    assert sorted(panel) == h
    frac = {
        r["timestamp"]: r["f"]
        for r in FL.aligned_measures(transfers, flows, trades)
        .select("timestamp", FL.inflow_count_ratio(None, False).alias("f"))
        .collect()
    }
    assert (panel[h[0]]["air_count_proxy"], frac[h[0]]) == (0, 0.75)
    assert (panel[h[0]]["p2p_transfer_usd_proxy"], panel[h[0]]["p2p_dominance_proxy"]) == (600.0, 0.6)
    assert (panel[h[1]]["air_count_proxy"], panel[h[1]]["p2p_transfer_usd_proxy"], panel[h[1]]["p2p_dominance_proxy"]) == (1, -150.0, -1.5)
    assert (panel[h[2]]["air_count_proxy"], panel[h[2]]["p2p_transfer_usd_proxy"], panel[h[2]]["p2p_dominance_proxy"]) == (0, -50.0, None)
    assert (panel[h[3]]["air_count_proxy"], panel[h[3]]["cex_in_count"], panel[h[3]]["p2p_dominance_proxy"]) == (None, 0, None)
    assert (panel[h[4]]["dex_trade_count"], panel[h[4]]["dex_buy_amount"], panel[h[4]]["air_count_proxy"]) == (1, 1.0, None)


def test_all_token_panel_weth_rows_equal_single_panel(spark, sf001):
    single = flow_jobs.flow_panel(spark, sf001).toPandas()
    multi = flow_jobs.flow_panel_all_tokens(spark, sf001).where(F.col("token") == WETH).drop("token").toPandas()
    assert_same_rows(multi, single)
    tokens = {r["token"] for r in flow_jobs.flow_panel_all_tokens(spark, sf001).select("token").distinct().collect()}
    assert WETH in tokens and len(tokens) > 1


def test_all_venue_swap_flow_contains_single_venue(spark, sf001):
    single = flow_jobs.swap_flow(spark, sf001).toPandas()
    multi = (
        flow_jobs.swap_flow_all_venues(spark, sf001)
        .where((F.col("blockchain") == "ethereum") & (F.col("project") == "uniswap"))
        .drop("blockchain", "project")
        .toPandas()
    )
    assert_same_rows(multi, single)


def test_imbalances_are_bounded(spark, sf001):
    tf = SG.trade_flow_imbalance(flow_jobs.swap_flow(spark, sf001))
    cx = SG.cex_flow_imbalance(flow_jobs.flow_panel(spark, sf001))
    for df in (tf, cx):
        bad = df.where((F.col("imbalance") < -1 - 1e-12) | (F.col("imbalance") > 1 + 1e-12)).count()
        assert bad == 0


def test_panel_scans_each_source_once_with_pushed_filters(spark, sf001):
    plan = flow_jobs.flow_panel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3
    assert "PushedFilters: [IsNotNull(block_time), IsNotNull(blockchain)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_rollup_equals_summed_hourly_panel(spark, sf001):
    hourly = flow_jobs.flow_panel_all_tokens(spark, sf001).toPandas()
    hourly["day"] = hourly["timestamp"].dt.normalize()
    measures = [name for name, _ in FL.PANEL_MEASURES]
    want = hourly.groupby(["token", "day"], as_index=False)[measures].sum()
    want["active_hours"] = hourly.groupby(["token", "day"]).size().values
    got = flow_jobs.panel_day_rollup(spark, sf001).toPandas()
    assert list(got.columns) == list(FL.DAY_PANEL_COLUMNS)
    assert_same_rows(got, want, columns=["token", "day", "active_hours", *measures])


def test_day_rollup_ratios_from_daily_sums(spark):
    day = dt.datetime(2024, 3, 1)
    cols = ["total_transfer_amount", "total_transfer_usd", "transfer_count", "cex_in_amount", "cex_out_amount",
            "cex_in_usd", "cex_out_usd", "cex_in_count", "cex_out_count", "dex_buy_amount", "dex_sell_amount",
            "dex_trade_count"]
    schema = "token string, timestamp timestamp, " + ", ".join(
        f"{c} {'long' if c.endswith('count') else 'double'}" for c in cols
    )
    rows = [
        (WETH, day, 1.0, 100.0, 1, 0.0, 0.0, 0.0, 0.0, 3, 0, 2.0, 1.0, 1),
        (WETH, day + dt.timedelta(hours=5), 1.0, 300.0, 2, 0.0, 0.0, 40.0, 60.0, 0, 1, 0.0, 0.5, 2),
        (WETH, day + dt.timedelta(days=1), 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0, 0, 1.0, 0.0, 1),
    ]
    got = {r["day"]: r for r in FL.daily_rollup(spark.createDataFrame(rows, schema)).collect()}
    first = got[day.date()]
    assert first["active_hours"] == 2 and first["cex_in_count"] == 3 and first["cex_out_count"] == 1
    assert first["air_count_proxy"] == 0.75
    assert first["dex_net_amount"] == 0.5
    assert first["p2p_transfer_usd_proxy"] == 300.0 and first["p2p_dominance_proxy"] == 0.75
    second = got[(day + dt.timedelta(days=1)).date()]
    assert second["air_count_proxy"] is None and second["p2p_dominance_proxy"] is None


def test_exchange_supply_fills_days_and_counts_copies_once(spark):
    def flow(day, tx, kind, amount, cex="Kiosk", token="0xAb", chain="ethereum"):
        when = dt.datetime(2021, 5, day, 23, 59)
        return (chain, when, 1, tx, 0, cex, token, "T", kind, amount, None, "0x1", "0x2")

    rows = [
        flow(1, "a", "Inflow", 10.0), flow(1, "a", "Inflow", 10.0), flow(1, "b", "Outflow", 4.0, token="0xaB"),
        flow(3, "c", "Outflow", None), flow(3, "d", "inflow", 99.0), flow(4, "e", "Inflow", 1.0, cex="kiosk"),
        flow(9, "f", "Inflow", 1.0, chain="base"), flow(9, "g", "Executed", 1.0),
    ]
    daily = FL.daily_exchange_flow(spark.createDataFrame(rows, CEX_FLOWS))
    got = sorted(tuple(r) for r in FL.supply_path(daily, dt.date(2021, 5, 4)).collect())
    day = [dt.date(2021, 5, d) for d in range(1, 6)]
    assert got == [
        ("Kiosk", "0xab", day[0], 2, 6.0, 6.0),
        ("Kiosk", "0xab", day[1], 0, 0.0, 6.0),
        ("Kiosk", "0xab", day[2], 1, 0.0, 6.0),
        ("Kiosk", "0xab", day[3], 0, 0.0, 6.0),
        ("kiosk", "0xab", day[3], 1, 1.0, 1.0),
    ]
