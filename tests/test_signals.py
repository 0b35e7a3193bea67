"""Signals and their correlations on hand-made rows, with values worked out by hand or numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from chainsignals.operators import evaluation as E
from chainsignals.operators import flows as FL
from chainsignals.operators import series as S
from chainsignals.operators import signals as SG
from chainsignals.operators.liquidity import tick_prices
from chainsignals.plans import ingest_jobs

HOUR = [dt.datetime(2024, 5, 1, h) for h in range(8)]
MINTS = "block_time timestamp, pool string, tickLower int, tickUpper int, decimals_diff int, token_amount double, stable_amount double"


@pytest.fixture()
def closes(spark):
    return spark.createDataFrame([(HOUR[0], 2000.0), (HOUR[1], 1000.0), (HOUR[2], 500.0)], "open_time timestamp, close double")


def test_tick_prices(spark):
    rows = [(HOUR[0], "p", -6932, 6932, 12, None, None), (HOUR[0], "q", 0, 10, None, None, None)]
    low, null = tick_prices(spark.createDataFrame(rows, MINTS)).orderBy("pool").collect()
    assert low["price_lower"] == pytest.approx(0.5e12, rel=1e-4)
    assert low["price_mid"] == pytest.approx(1e12)
    assert low["price_upper"] == pytest.approx(2e12, rel=1e-4)
    assert (null["price_lower"], null["price_mid"], null["price_upper"]) == (None, None, None)


def test_mint_signals(spark, closes):
    part = dt.timedelta(minutes=30)
    rows = [
        (HOUR[0] + part, "p", 0, 0, 3, 1.0, None),  # 1 token at 2000, middle price 1000
        (HOUR[0], "p", 0, 0, 4, None, 6000.0),  # 6000 stable, middle price 10000
        (HOUR[1], "p", 0, 0, 3, 0.0, 0.0),  # no value
        (HOUR[2], "p", 0, 0, None, 2.0, None),  # no price
        (HOUR[5], "p", 0, 0, 3, 1.0, None),  # no bar
    ]
    mints = spark.createDataFrame(rows, MINTS)
    volume = {r["ts_hour"]: r["imbalance"] for r in SG.mint_volume_imbalance(mints, closes).collect()}
    assert volume == {HOUR[0]: pytest.approx(0.5), HOUR[1]: None, HOUR[2]: -1.0}
    consensus = {r["ts_hour"]: r["consensus"] for r in SG.mint_price_consensus(mints, closes).collect()}
    want = (2000 * math.log(0.5) + 8000 * 0 + 6000 * math.log(5)) / 8000
    assert consensus == {HOUR[0]: pytest.approx(want), HOUR[1]: None, HOUR[2]: None}


def test_flow_imbalances_have_the_stated_sign(spark):
    panel = spark.createDataFrame([(HOUR[0], 30.0, 10.0), (HOUR[1], 0.0, 0.0)], "timestamp timestamp, cex_in_usd double, cex_out_usd double")
    assert [r["imbalance"] for r in SG.cex_flow_imbalance(panel).orderBy("timestamp").collect()] == [0.5, None]
    swaps = spark.createDataFrame([(HOUR[0], 30.0, 10.0)], "ts_hour timestamp, weth_bought_usd double, weth_sold_usd double")
    assert SG.trade_flow_imbalance(swaps).first()["imbalance"] == 0.5


def test_signals_get_the_close_of_their_bar(spark, closes):
    long = spark.createDataFrame([("s", HOUR[1], 1.0), ("s", HOUR[7], 1.0)], "signal string, ts timestamp, value double")
    assert [tuple(r) for r in SG.align_to_bars(long, closes).collect()] == [("s", HOUR[1], 1.0, 1000.0)]


def test_return_correlations_and_curve_on_some_hours(spark):
    """Signals exist on every second hour only; returns still come from neighbouring bars."""
    prices = [100.0, 110.0, 99.0, 120.0, 118.0, 130.0, 90.0, 95.0]
    bars = spark.createDataFrame([("X", "1h", h, p) for h, p in zip(HOUR, prices)], "symbol string, interval string, open_time timestamp, close double")
    at, values = [0, 2, 4, 6], [1.0, 3.0, -2.0, 0.5]
    sig = spark.createDataFrame([("s", HOUR[i], v) for i, v in zip(at, values)], "signal string, ts timestamp, value double")
    ahead = [math.log(prices[i + 1] / prices[i]) for i in at]
    back = [math.log(prices[i] / prices[i - 1]) for i in at[1:]]
    found = E.return_correlations(sig, S.one_step_returns(bars)).first()
    assert found["corr_forward"] == pytest.approx(np.corrcoef(values, ahead)[0, 1])
    assert found["corr_backward"] == pytest.approx(np.corrcoef(values[1:], back)[0, 1])
    assert (found["n_forward"], found["n_backward"]) == (4, 3)
    curve = E.correlation_curve(sig, S.target_family(bars, [0])).first()
    assert curve["corr"] == pytest.approx(np.corrcoef(values, ahead)[0, 1])
    alone = E.backward_correlations(sig, S.backward_return(bars)).first()
    assert alone["corr_backward"] == pytest.approx(found["corr_backward"])


def test_unnamed_venue_is_labelled_like_others(spark):
    keys = ["blockchain", "project"]
    rows = [(c, None, h, r, 9) for c in ("a", None) for h, r in ((0.0, 0.1), (4.0, 0.5), (168.0, 0.2))]
    curve = spark.createDataFrame(rows, "blockchain string, project string, halflife double, corr double, n long")
    returns = spark.createDataFrame([("a", None, 0.1, 0.4), (None, None, 0.1, 0.4)], "blockchain string, project string, corr_forward double, corr_backward double")
    found = E.classify_signals(E.curve_shape(curve, keys=keys), returns, keys=keys).collect()
    assert sorted((str(r["blockchain"]), r["peak_halflife"], r["corr_backward"], r["label"]) for r in found) == [
        ("None", 4.0, 0.4, "predictive"), ("a", 4.0, 0.4, "predictive"),
    ]


def test_ingested_tables_filter_in_the_scan(spark, data_dir, scratch):
    """Addresses in mixed case are landed in lower case; token and day then reach the Parquet scan."""
    root = f"{data_dir}/sf0.001"
    raw = FL.transfer_totals(spark.read.parquet(f"{root}/token_transfers.parquet"), start="2024-02-01", end="2024-03-01")
    landed = ingest_jobs.ingest_token_transfers(spark, root, out=f"{scratch}/transfers")
    totals = FL.transfer_totals(landed, start="2024-02-01", end="2024-03-01")
    assert sorted(map(str, totals.collect())) == sorted(map(str, raw.collect()))
    default = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    plan = FL.transfer_totals(landed, start="2024-02-01", end="2024-03-01")._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", default)
    scan = plan.split("PartitionFilters: ")[1]
    assert "EqualTo(contract_address,0x" in scan.split("PushedFilters: ")[1]
    assert "block_date" in scan.split("PushedFilters: ")[0]
    # A table that only has such a date column may still hold addresses in mixed case.
    mixed = spark.read.parquet(f"{root}/token_transfers.parquet").selectExpr("*", "to_date(block_time) AS block_date")
    totals = FL.transfer_totals(mixed, start="2024-02-01", end="2024-03-01")
    assert sorted(map(str, totals.collect())) == sorted(map(str, raw.collect()))
    count = landed.count()
    assert ingest_jobs.ingest_token_transfers(spark, root, out=f"{scratch}/transfers").count() == count


def test_bytes_land_as_lower_case_text(spark, scratch):
    """A made-up transfer whose addresses are bytes."""
    row = (HOUR[0], "ethereum", bytes.fromhex("AB01"), bytes.fromhex("00ff"), None, b"\x01", "1")
    kinds = "block_time timestamp, blockchain string, contract_address binary, from_address binary, to_address binary, tx_hash binary, amount_raw string"
    found = ingest_jobs.normalize_addresses(spark.createDataFrame([row], kinds), "token_transfers").first()
    assert (found["contract_address"], found["from_address"], found["to_address"], found["tx_hash"]) == ("0xab01", "0x00ff", None, "0x01")


@pytest.mark.parametrize("bucket,count", [("minute", 3), ("hour", 2), ("day", 1)])
def test_flows_by_other_buckets(spark, bucket, count):
    times = [HOUR[0], HOUR[0] + dt.timedelta(minutes=1), HOUR[1]]
    kinds = "blockchain string, block_time timestamp, contract_address string, amount double, amount_usd double"
    rows = spark.createDataFrame([("ethereum", t, "0xAA", 1.0, 2.0) for t in times], kinds)
    totals = FL.transfer_totals(rows, "0xaa", bucket=bucket).collect()
    assert len(totals) == count and sum(r["total_transfer_usd"] for r in totals) == 6.0
