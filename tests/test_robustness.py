"""Checks on correlations: combined fit, largest hours, held-out data and time scales."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from chainsignals.operators import evaluation as E
from chainsignals.operators import robustness as R
from chainsignals.operators.signals import SIGNAL_NAMES
from chainsignals.plans import evaluation_jobs, robustness_jobs
from chainsignals.sources.tables import read_tables

T0 = dt.datetime(2024, 1, 1)


def _signals(spark, rows):
    return spark.createDataFrame(rows, "signal string, ts timestamp, value double")


def _hour(i):
    return T0 + dt.timedelta(hours=i)


def test_combined_fit_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    n = 200
    x = rng.normal(size=(n, 2)) * [1.0, 1e6]
    y = 3.0 + 2.0 * x[:, 0] - 4e-6 * x[:, 1] + rng.normal(size=n)
    rows = []
    for i in range(n):
        rows.append(("a", _hour(i), None if i % 5 == 0 else float(x[i, 0])))
        if i % 7:
            rows.append(("b", _hour(i), float(x[i, 1])))
    targets = spark.createDataFrame(
        [(_hour(i), 1.0, None if i % 11 == 0 else float(y[i])) for i in range(n)],
        "open_time timestamp, halflife double, target double",
    )
    got = R.combined_fit(_signals(spark, rows), targets, ["a", "b"], [1, 2]).collect()
    used = [i for i in range(n) if i % 11 and (i % 5 or i % 7)]
    design = np.array([[1.0, x[i, 0] if i % 5 else 0.0, x[i, 1] if i % 7 else 0.0] for i in used])
    want, residual, *_ = np.linalg.lstsq(design, y[used], rcond=None)
    r2 = 1 - residual[0] / ((y[used] - y[used].mean()) ** 2).sum()
    fitted = {r["term"]: r for r in got if r["halflife"] == 1.0}
    assert np.allclose([fitted[t]["coef"] for t in ("intercept", "a", "b")], want, rtol=1e-8)
    assert all(r["n"] == len(used) and math.isclose(r["r2"], r2, rel_tol=1e-9) for r in fitted.values())
    # No targets at half-life 2: the rows are there, without a fit.
    empty = [r for r in got if r["halflife"] == 2.0]
    assert len(empty) == 3 and all(r["coef"] is None and r["r2"] is None and r["n"] == 0 for r in empty)


@pytest.mark.parametrize("second", [lambda v: 2 * v + 1, lambda v: 5.0])
def test_dependent_signals_have_no_coefficients(spark, second):
    values = [0.3, 1.1, -0.7, 2.0, 0.9]
    rows = [("a", _hour(i), v) for i, v in enumerate(values)] + [("b", _hour(i), second(v)) for i, v in enumerate(values)]
    targets = spark.createDataFrame(
        [(_hour(i), 0.0, float(i * i)) for i in range(5)], "open_time timestamp, halflife double, target double"
    )
    got = R.combined_fit(_signals(spark, rows), targets, ["a", "b"], [0]).collect()
    assert [(r["coef"], r["r2"], r["n"]) for r in got] == [(None, None, 5)] * 3


def test_constant_target_has_coefficients_but_no_r2(spark):
    rows = [("a", _hour(i), float(i % 3)) for i in range(6)]
    targets = spark.createDataFrame(
        [(_hour(i), 0.0, 0.25) for i in range(6)], "open_time timestamp, halflife double, target double"
    )
    got = {r["term"]: r for r in R.combined_fit(_signals(spark, rows), targets, ["a"], [0]).collect()}
    assert (got["intercept"]["coef"], got["a"]["coef"], got["a"]["r2"]) == (0.25, 0.0, None)


def test_largest_hours_keep_ties_and_skip_missing_values(spark):
    # 11 hours with a value: the limit is the second largest size, which three hours share.
    sizes = [100, 90, 90, 90, 50, 40, 30, 20, 10, 5, 1]
    rows = [("a", _hour(i), 0.5, float(s)) for i, s in enumerate(sizes)]
    rows += [("a", _hour(50), None, 1000.0), ("b", _hour(0), 0.1, 7.0)]
    kept = R.largest_hours(spark.createDataFrame(rows, "signal string, ts timestamp, value double, size double"))
    got = sorted((r["signal"], r["size"], r["min_usd"]) for r in kept.collect())
    assert got == [("a", 90.0, 90.0)] * 3 + [("a", 100.0, 90.0), ("b", 7.0, 7.0)]


def test_held_out_check(spark):
    curve = spark.createDataFrame(
        [
            # Half-lives 4 and 8 tie; the shorter one is taken, and its sign holds.
            ("earlier", "tied", 2.0, 0.1, 9), ("earlier", "tied", 4.0, -0.3, 8), ("earlier", "tied", 8.0, 0.3, 7),
            ("later", "tied", 4.0, -0.02, 6), ("later", "tied", 8.0, 0.9, 5),
            ("earlier", "flips", 0.0, 0.2, 4), ("later", "flips", 0.0, -0.2, 3),
            ("earlier", "weak", 0.0, 0.2, 4), ("later", "weak", 0.0, 0.019, 3),
            ("earlier", "gone", 1.0, 0.2, 4),
            ("earlier", "flat", 0.0, None, 4), ("later", "flat", 0.0, 0.5, 4),
        ],
        "part string, signal string, halflife double, corr double, n long",
    )
    got = {r[0]: tuple(r)[1:] for r in R.held_out_check(curve, ["tied", "flips", "weak", "gone", "flat", "absent"]).collect()}
    assert got == {
        "tied": (4.0, -0.3, 8, -0.02, 6, True),
        "flips": (0.0, 0.2, 4, -0.2, 3, False),
        "weak": (0.0, 0.2, 4, 0.019, 3, False),
        "gone": (1.0, 0.2, 4, None, 0, False),
        "flat": (None, None, None, None, None, False),
        "absent": (None, None, None, None, None, False),
    }


def test_scale_report_matches_pandas_at_half_life_zero(spark, data_dir):
    """Each bucket's signal comes from its summed USD, and its price is its latest minute's close."""
    root = f"{data_dir}/sf0.01"
    report = robustness_jobs.signal_scale_report(spark, root).toPandas()
    assert len(report) == 60
    got = report[report.halflife == 0].set_index(["bucket", "signal"])

    trades, flows = (df.toPandas() for df in read_tables(spark, root, "dex_trades", "cex_flows"))
    bars = robustness_jobs.B.clean_bars(read_tables(spark, root, "minute_bar_pages")[0])
    bars = bars.where("symbol = 'ETHUSDT'").select("open_time", "close").toPandas().set_index("open_time").sort_index()
    weth = robustness_jobs.FL.WETH
    trades = trades[
        (trades.blockchain == "ethereum") & (trades.project == "uniswap") & (trades.block_time >= "2022-01-01")
        & (trades.block_time < "2026-01-01") & ((trades.token_bought_symbol == "WETH") | (trades.token_sold_symbol == "WETH"))
    ]
    flows = flows[
        (flows.blockchain == "ethereum") & (flows.token_address.str.lower() == weth)
        & (flows.block_time >= "2024-01-01") & (flows.block_time < "2026-01-01")
    ]

    def side(df, mask):
        return df.amount_usd.where(mask, 0.0)

    both = {
        "trade_flow_imbalance": (trades, side(trades, trades.token_bought_symbol == "WETH"), side(trades, trades.token_sold_symbol == "WETH"), 1),
        "cex_flow_imbalance": (flows, side(flows, flows.flow_type == "Inflow"), side(flows, flows.flow_type == "Outflow"), 0),
    }
    for label, freq in (("1m", "min"), ("1h", "h"), ("1d", "D")):
        price = bars.close.groupby(bars.index.floor(freq)).last()
        target = np.log(price.shift(-1) / price)
        for name, (df, plus, minus, at_least) in both.items():
            start = df.block_time.dt.floor(freq)
            p, m = (v.groupby(start).sum(min_count=at_least) for v in (plus, minus))
            pairs = pd.concat([(p - m) / (p + m).where(p + m != 0), target], axis=1, join="inner").dropna()
            row = got.loc[(label, name)]
            assert row["n"] == len(pairs)
            if len(pairs) > 2:
                assert math.isclose(row["corr"], np.corrcoef(pairs.T.to_numpy())[0, 1], rel_tol=1e-7, abs_tol=1e-9)


def test_later_data_never_changes_the_choice(spark, data_dir):
    """Half-life and earlier correlation equal those found when the later bars are not there at all."""
    root = f"{data_dir}/sf0.01"
    bars = evaluation_jobs.eval_bars(spark, root)
    signals = evaluation_jobs.signals_for(spark, root, bars, SIGNAL_NAMES)
    before = bars.where("open_time < '2025-01-01'")
    curve = E.correlation_curve(signals, evaluation_jobs.targets_of(before)).toPandas()
    got = robustness_jobs.out_of_sample_report(spark, root).collect()
    assert sorted(r["signal"] for r in got) == sorted(SIGNAL_NAMES)
    for row in got:
        own = curve[curve.signal == row["signal"]].sort_values("halflife")
        best = own[own["corr"].abs() >= own["corr"].abs().max() - 1e-9].iloc[0]
        assert (row["halflife"], row["n_in"]) == (best.halflife, best.n)
        assert math.isclose(row["corr_in"], best["corr"], rel_tol=1e-9)


def test_largest_hours_report_covers_every_signal(spark, data_dir):
    rows = robustness_jobs.high_conviction_report(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 40
    assert all(r["n"] > 0 and r["min_usd"] > 0 for r in rows)
