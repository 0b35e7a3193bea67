"""Lasting correlations against plain loops. All values are made up."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from chainsignals.operators import stability as ST

T0 = dt.datetime(2024, 1, 1)
HALFLIVES = (0.0, 4.0)


def hour(i):
    return T0 + dt.timedelta(hours=i)


@pytest.fixture(scope="module")
def made_up(spark):
    """Signals, targets and bars of 60 days with holes; signal ``flat`` is constant and ``none`` has no rows."""
    rng = random.Random(6)
    hours = sorted(rng.sample(range(24 * 60), 1000))
    value = {("up", h): rng.choice([None, *[rng.gauss(5, 1)] * 9]) for h in hours if h % 5}
    value |= {("flat", h): 2.5 for h in hours}
    value["up", next(h for h in hours if h % 5)] = 1e12
    target = {(h, k): None if h > hours[-8] else (value.get(("up", h)) or 0) % 7 * 0.1 + rng.gauss(0, 0.3) for h in hours for k in HALFLIVES}
    frames = (
        spark.createDataFrame([(s, hour(h), v) for (s, h), v in value.items()], "signal string, ts timestamp, value double"),
        spark.createDataFrame([(hour(h), k, t) for (h, k), t in target.items()], "open_time timestamp, halflife double, target double"),
        spark.createDataFrame([(hour(h), i) for i, h in enumerate(hours)], "open_time timestamp, i long"),
    )
    return frames, value, target, hours


def slow_corr(found):
    found = [(a, b) for a, b in found if a is not None and b is not None]
    x, y = np.array(found, float).reshape(-1, 2).T
    if len(found) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None, len(found)
    return float(np.corrcoef(x, y)[0, 1]), len(found)


def test_delays_count_bars(made_up):
    frames, value, target, hours = made_up
    rows = ST.delayed_curves(*frames, ["up", "flat", "none"], [0, 3], HALFLIVES).collect()
    got = {(r["signal"], r["delay"], r["halflife"]): (r["corr"], r["n"]) for r in rows}
    assert len(got) == len(rows) == 12
    for (s, d, k), found in got.items():
        want = slow_corr([(value.get((s, h)), target[hours[i + d], k]) for i, h in enumerate(hours[: len(hours) - d])])
        assert found == pytest.approx(want, abs=1e-9), (s, d, k)


def test_rolling_windows_equal_their_own_pairs(made_up):
    frames, value, target, hours = made_up
    rows = ST.rolling_correlation(*frames, ["up", "flat", "none"], HALFLIVES, days=7).collect()
    days = sorted({hour(h).date() for h in hours})
    assert len(rows) == len({(r["signal"], r["halflife"], r["day"]) for r in rows}) == 6 * len(days)
    for r in rows:
        held = [h for h in hours if 0 <= (r["day"] - hour(h).date()).days < 7]
        want = slow_corr([(value.get((r["signal"], h)), target[h, r["halflife"]]) for h in held])
        assert (r["corr"], r["n"]) == pytest.approx(want, abs=1e-9), r


def test_intervals_equal_resampling_in_a_loop(made_up, monkeypatch):
    frames, value, target, hours = made_up
    signals = frames[0].where("value < 1e6")
    monkeypatch.setattr(ST, "SLICE", 300)
    rows = ST.correlation_intervals(signals, *frames[1:], length=90, resamples=200, seed=3)
    got = {(r["signal"], r["halflife"]): r for r in rows.collect()}
    assert sorted(got) == [(s, k) for s in ("flat", "up") for k in HALFLIVES]
    starts = np.random.default_rng(3).integers(0, 1000 - 90 + 1, (200, 12))
    for k in HALFLIVES:
        assert got["flat", k]["lower"] is None and got["flat", k]["n"] > 900
        drawn = []
        for draw in starts:
            at = [hours[i] for s in draw for i in range(s, s + 90)]
            drawn.append(slow_corr([(v if (v := value.get(("up", h))) and v < 1e6 else None, target[h, k]) for h in at])[0])
        r = got["up", k]
        assert (r["lower"], r["upper"]) == pytest.approx(tuple(np.quantile(drawn, [0.025, 0.975])), abs=1e-8)
        assert r["lower"] < r["corr"] < r["upper"]
