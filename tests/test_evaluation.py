"""Correlation curves, return correlations, curve shapes and labels."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from chainsignals.operators import evaluation as E
from chainsignals.plans import bar_jobs, evaluation_jobs
from chainsignals.operators import series as S

T0 = dt.datetime(2024, 1, 1)


def _curve(spark, rows):
    return spark.createDataFrame(rows, "signal string, halflife double, corr double, n long")


def test_pearson_matches_numpy_and_handles_degenerate_input(spark):
    rng = random.Random(3)
    n = 300
    closes = [(T0 + dt.timedelta(hours=i), 100 + rng.random()) for i in range(n)]
    sig_rows = []
    for i in range(n):
        sig_rows.append(("noisy", T0 + dt.timedelta(hours=i), rng.gauss(0, 1) if i % 5 else None))
        sig_rows.append(("constant", T0 + dt.timedelta(hours=i), 1.5))
    sig_rows.append(("single", T0 + dt.timedelta(hours=1), 2.0))
    signals = spark.createDataFrame(sig_rows, "signal string, ts timestamp, value double")
    targets = spark.createDataFrame(
        [(t, 0.0, None if i % 7 == 0 else rng.gauss(0, 1)) for i, (t, _) in enumerate(closes)],
        "open_time timestamp, halflife double, target double",
    )
    got = {r["signal"]: r for r in E.correlation_curve(signals, targets).collect()}
    assert got["constant"]["corr"] is None
    assert got["single"]["corr"] is None and got["single"]["n"] == 1
    tmap = {r["open_time"]: r["target"] for r in targets.collect()}
    pairs = [(r["value"], tmap[r["ts"]]) for r in signals.where("signal = 'noisy'").collect()]
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    want = np.corrcoef(np.array(pairs).T)[0, 1]
    assert got["noisy"]["n"] == len(pairs)
    assert math.isclose(got["noisy"]["corr"], want, rel_tol=1e-9)


def test_curve_shape_and_labels(spark):
    curve = _curve(
        spark,
        [
            ("peaked", 0.0, 0.01, 10),
            ("peaked", 24.0, 0.10, 10),
            ("peaked", 168.0, 0.04, 10),
            ("decaying", 0.0, 0.05, 10),
            ("decaying", 24.0, 0.03, 10),
            ("decaying", 168.0, 0.01, 10),
            ("edge", 0.0, 0.03, 10),
            ("edge", 24.0, 0.05, 10),
            ("edge", 168.0, 0.09, 10),
            ("tie", 1.0, -0.2, 10),
            ("tie", 2.0, 0.2, 10),
            ("tie", 3.0, None, 10),
            ("empty", 0.0, None, 1),
        ],
    )
    shape = {r["signal"]: r for r in E.curve_shape(curve, names=["peaked", "missing"]).collect()}
    assert shape["peaked"]["peak_halflife"] == 24.0 and not shape["peaked"]["decays"]
    assert shape["decaying"]["decays"] and shape["decaying"]["peak_halflife"] == 0.0
    assert (shape["tie"]["peak_halflife"], shape["tie"]["peak_corr"]) == (1.0, -0.2)
    assert shape["empty"]["peak_halflife"] is None and shape["empty"]["decays"]
    assert shape["missing"]["peak_halflife"] is None and shape["missing"]["decays"]
    returns = spark.createDataFrame(
        [("peaked", 0.0, 0.0, 10, 10), ("decaying", 0.01, 0.6, 10, 10), ("edge", 0.05, 0.1, 10, 10), ("empty", None, None, 0, 0)],
        "signal string, corr_forward double, corr_backward double, n_forward long, n_backward long",
    )
    labels = {r["signal"]: r["label"] for r in E.classify_signals(E.curve_shape(curve), returns).collect()}
    assert labels["peaked"] == "predictive"
    assert labels["decaying"] == "descriptive"
    assert labels["edge"] == "inconclusive"
    assert labels["empty"] == "inconclusive"


@pytest.mark.parametrize("job", [evaluation_jobs.correlation_curve])
def test_correlation_curve_on_landed_tables(spark, sf001, job):
    curve = job(spark, sf001).collect()
    assert len(curve) == 40
    for r in curve:
        assert r["corr"] is None or -1 - 1e-9 <= r["corr"] <= 1 + 1e-9


def test_lag_profile_matches_brute_force(spark):
    rng = random.Random(11)
    n = 200
    prices = [100.0 + rng.random() for _ in range(n)]
    prices[17] = None  # a missing close: its own and the next return are NULL
    bars = spark.createDataFrame(
        [("ETHUSDT", "1h", T0 + dt.timedelta(hours=i), p) for i, p in enumerate(prices)],
        "symbol string, interval string, open_time timestamp, close double",
    )
    returns = S.backward_return(bars, keep_index=True).select("open_time", "i", "bwd_return")
    sig_rows = []
    for i in range(n):
        if i % 3:
            sig_rows.append(("a", T0 + dt.timedelta(hours=i), rng.gauss(0, 1) if i % 11 else None))
        sig_rows.append(("b", T0 + dt.timedelta(hours=i), 0.5))
    sig_rows.append(("late", T0 + dt.timedelta(hours=n + 5), 1.0))  # no bar at this hour
    signals = spark.createDataFrame(sig_rows, "signal string, ts timestamp, value double")
    got = {(r["signal"], r["lag"]): r for r in E.lag_profile(signals, returns, max_lag=6).collect()}

    def back(i):
        if i < 1 or prices[i] is None or prices[i - 1] is None:
            return None
        return math.log(prices[i] / prices[i - 1])

    for lag in range(1, 7):
        pairs = []
        for _, ts, v in (r for r in sig_rows if r[0] == "a"):
            i = int((ts - T0).total_seconds() // 3600)
            j = i - lag + 1
            r = back(j) if j >= 0 else None
            if v is not None and r is not None:
                pairs.append((v, r))
        want = np.corrcoef(np.array(pairs).T)[0, 1]
        assert got[("a", lag)]["n"] == len(pairs)
        assert math.isclose(got[("a", lag)]["corr"], want, rel_tol=1e-9)
        assert got[("b", lag)]["corr"] is None
    assert not any(k[0] == "late" for k in got)
    want_b = sum(1 for i in range(n) if i - 5 >= 0 and back(i - 5) is not None)
    assert got[("b", 6)]["n"] == want_b


def test_a_signal_without_a_curve_is_inconclusive(spark):
    shape = spark.createDataFrame([("late", None, None, True)], "signal string, peak_halflife double, peak_corr double, decays boolean")
    returns = spark.createDataFrame([("late", None, 1.0)], "signal string, corr_forward double, corr_backward double")
    assert E.classify_signals(shape, returns).first()["label"] == "inconclusive"


def test_correlation_curve_by_venue_keys(spark):
    rows = [
        ("ethereum", "uniswap", T0 + dt.timedelta(hours=i), float(i)) for i in range(5)
    ] + [("arbitrum", "uniswap", T0 + dt.timedelta(hours=i), float(-i)) for i in range(5)]
    signals = spark.createDataFrame(rows, "blockchain string, project string, ts timestamp, value double")
    targets = spark.createDataFrame(
        [(T0 + dt.timedelta(hours=i), 1.0, float(2 * i)) for i in range(5)],
        "open_time timestamp, halflife double, target double",
    )
    got = {
        (r["blockchain"], r["project"]): (r["corr"], r["n"])
        for r in E.correlation_curve(signals, targets, keys=("blockchain", "project")).collect()
    }
    assert math.isclose(got[("ethereum", "uniswap")][0], 1.0)
    assert math.isclose(got[("arbitrum", "uniswap")][0], -1.0)
    assert got[("ethereum", "uniswap")][1] == 5


def test_curve_shape_and_labels_by_venue_keys(spark):
    keys = ("blockchain", "project")
    curve = spark.createDataFrame(
        [
            ("ethereum", "uniswap", 0.0, 0.01, 10),
            ("ethereum", "uniswap", 24.0, 0.10, 10),
            ("ethereum", "uniswap", 168.0, 0.04, 10),
            ("ethereum", "curve", 0.0, 0.05, 10),
            ("ethereum", "curve", 24.0, 0.03, 10),
            ("arbitrum", "uniswap", 0.0, None, 1),
        ],
        "blockchain string, project string, halflife double, corr double, n long",
    )
    returns = spark.createDataFrame(
        [("ethereum", "uniswap", 0.0, 0.0), ("ethereum", "curve", 0.01, 0.5)],
        "blockchain string, project string, corr_forward double, corr_backward double",
    )
    shape = E.curve_shape(curve, keys=keys)
    got = {(r["blockchain"], r["project"]): r for r in E.classify_signals(shape, returns, keys=keys).collect()}
    assert got[("ethereum", "uniswap")]["peak_halflife"] == 24.0
    assert got[("ethereum", "uniswap")]["label"] == "predictive"
    assert got[("ethereum", "curve")]["decays"] is True
    assert got[("ethereum", "curve")]["label"] == "descriptive"
    assert got[("arbitrum", "uniswap")]["peak_halflife"] is None
    assert got[("arbitrum", "uniswap")]["label"] == "inconclusive"
    with pytest.raises(ValueError):
        E.curve_shape(curve, names=["x"], keys=keys)


def test_lag_one_equals_backward_return_correlation(spark, sf001):
    profile = {
        r["signal"]: r for r in evaluation_jobs.signal_lag_profile(spark, sf001, max_lag=2).where("lag = 1").collect()
    }
    returns = {r["signal"]: r for r in evaluation_jobs.return_correlations(spark, sf001).collect()}
    assert set(profile) <= set(returns)
    for name, row in profile.items():
        assert row["n"] == returns[name]["n_backward"]
        want = returns[name]["corr_backward"]
        assert (row["corr"] is None and want is None) or math.isclose(row["corr"], want, rel_tol=1e-9)


def test_venue_curve_contains_the_single_venue_report(spark, sf001):
    venue = {
        r["halflife"]: (r["corr"], r["n"])
        for r in evaluation_jobs.venue_trade_flow_curve(spark, sf001)
        .where("blockchain = 'ethereum' AND project = 'uniswap'")
        .collect()
    }
    report = {r["halflife"]: (r["corr"], r["n"]) for r in evaluation_jobs.trade_flow_signal_report(spark, sf001).collect()}
    assert venue.keys() == report.keys()
    for h, (corr, n) in report.items():
        assert venue[h][1] == n
        assert (corr is None and venue[h][0] is None) or math.isclose(venue[h][0], corr, rel_tol=1e-9)


def test_peak_ignores_floating_point_noise_in_ties(spark):
    curve = _curve(
        spark,
        [
            ("two_points", 0.0, -0.9999999999999998, 2),
            ("two_points", 2.0, -1.0000000000000002, 2),
            ("two_points", 24.0, -1.0, 2),
            ("clear", 0.0, 0.5, 9),
            ("clear", 2.0, 0.5 + 1e-9, 9),
        ],
    )
    got = {r["signal"]: r for r in E.curve_shape(curve).collect()}
    assert got["two_points"]["peak_halflife"] == 0.0
    assert got["clear"]["peak_halflife"] == 2.0
