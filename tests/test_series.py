"""Row index, shifts and forward smoothing against direct formulas on small series built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from chainsignals.operators import series as S

T0 = dt.datetime(2024, 1, 1)


def _bars(spark, series: dict[str, list], step_hours: int = 1, gaps=()):
    rows = []
    for sym, prices in series.items():
        hour = 0
        for i, p in enumerate(prices):
            while hour in gaps:
                hour += 1
            rows.append((sym, "1h", T0 + dt.timedelta(hours=hour * step_hours), None if p is None else float(p)))
            hour += 1
    return spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, close double")


def _missing(p):
    return p is None or math.isnan(p) or math.isinf(p)


def brute_ema(prices, h):
    """Forward mean by its definition: weights d^(j-t-1) over later present prices."""
    d = 0.0 if (h != h or h <= 0) else 2.0 ** (-1.0 / h)
    out = []
    for t in range(len(prices)):
        later = [(j, prices[j]) for j in range(t + 1, len(prices)) if not _missing(prices[j])]
        if not later:
            out.append(None)
            continue
        j0 = later[0][0]
        if d == 0:
            out.append(later[0][1])
            continue
        w = [d ** (j - j0) for j, _ in later]
        out.append(sum(wi * p for wi, (_, p) in zip(w, later)) / sum(w))
    return out


def brute_target(prices, h):
    out = []
    for p, e in zip(prices, brute_ema(prices, h)):
        if _missing(p) or e is None or e / p <= 0:
            out.append(None)
        else:
            out.append(math.log(e / p))
    return out


def _collect(df, value):
    rows = df.orderBy("symbol", "open_time").collect()
    out = {}
    for r in rows:
        out.setdefault(r["symbol"], []).append(r[value])
    return out


def _assert_close(got, want, tol=1e-12):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and math.isclose(g, w, rel_tol=tol, abs_tol=tol), (g, w)


@pytest.mark.parametrize(
    "prices,h,expected",
    [
        ([100, 110, 121, 110], 1, [0.123481, 0.064539, -0.095310, None]),
        ([100, 110, 121, 110], 0, [0.095310, 0.095310, -0.095310, None]),
        ([100, 110, 121, 110], -5, [0.095310, 0.095310, -0.095310, None]),
        ([100, 110, None, 120], 1, [0.113329, 0.087011, None, None]),
        ([100, 110, None, 120], 0, [0.095310, 0.087011, None, None]),
        ([100], 1, [None]),
    ],
)
def test_target_hand_computed(spark, prices, h, expected):
    got = _collect(S.forward_target(_bars(spark, {"A": prices}), h), "target")["A"]
    assert [None if g is None else round(g, 6) for g in got] == expected


def test_targets_match_definition_across_blocks_and_missing_runs(spark):
    rng = random.Random(7)
    a = []
    for i in range(1500):
        r = rng.random()
        if 300 < i < 700:
            a.append(None)
        elif r < 0.05:
            a.append(None)
        elif r < 0.06:
            a.append(float("nan"))
        elif r < 0.065:
            a.append(float("inf"))
        else:
            a.append(100 * math.exp(rng.gauss(0, 0.1)))
    b = [50 + i % 7 for i in range(400)]
    grid = [0, 0.01, 0.3, 1, 2, 24, 168, 1000]
    fam = S.target_family(_bars(spark, {"A": a, "B": b}), grid)
    rows = fam.orderBy("symbol", "halflife", "open_time").collect()
    got = {}
    for r in rows:
        got.setdefault((r["symbol"], r["halflife"]), []).append(r["target"])
    for sym, prices in (("A", a), ("B", b)):
        for h in grid:
            _assert_close(got[(sym, float(h))], brute_target(prices, h), tol=1e-10)


def test_series_are_independent(spark):
    a = [100 + (i * 37) % 11 for i in range(300)]
    b = [10 + (i * 13) % 5 for i in range(200)]
    together = _collect(S.forward_target(_bars(spark, {"A": a, "B": b}), 24), "target")
    alone = _collect(S.forward_target(_bars(spark, {"A": a}), 24), "target")
    _assert_close(together["A"], alone["A"], tol=0)


def test_target_laws(spark):
    prices = [100 * (1.01 ** ((i * 7) % 13)) for i in range(200)]
    base = _collect(S.forward_target(_bars(spark, {"A": prices}), 8), "target")["A"]
    constant = _collect(S.forward_target(_bars(spark, {"A": [42.0] * 50}), 8), "target")["A"]
    assert all(abs(t) < 1e-12 for t in constant[:-1]) and constant[-1] is None
    scaled = _collect(S.forward_target(_bars(spark, {"A": [3.5 * p for p in prices]}), 8), "target")["A"]
    _assert_close(scaled, base, tol=1e-9)
    changed = list(prices)
    changed[:100] = [p * 2 for p in prices[:100]]
    after = _collect(S.forward_target(_bars(spark, {"A": changed}), 8), "target")["A"]
    _assert_close(after[100:], base[100:], tol=0)


def test_zero_halflife_is_forward_return(spark):
    prices = [100, None, 105, 103, None, None, 110, 90]
    df = _bars(spark, {"A": prices})
    t0 = _collect(S.forward_target(df, 0), "target")["A"]
    fr = _collect(S.forward_return(df), "fwd_return")["A"]
    assert t0 == fr


def test_row_index_is_dense_over_gaps_and_buckets(spark):
    prices = list(range(1, 400))
    df = _bars(spark, {"A": prices, "B": prices[:50]}, gaps={5, 6, 7, 200})
    idx = S.with_row_index(df, bucket_seconds=3600 * 24)
    got = _collect(idx, "i")
    assert got["A"] == list(range(len(prices)))
    assert got["B"] == list(range(50))


def test_shifts_cross_block_edges(spark):
    prices = [float(i) for i in range(1, 30)]
    prices[9] = None
    df = S.with_row_index(_bars(spark, {"A": prices}))
    nxt = S.shift_by_index(df, "close", "next", 1, block=4)
    prv = S.shift_by_index(df, "close", "prev", -1, block=4)
    assert _collect(nxt, "next")["A"] == prices[1:] + [None]
    assert _collect(prv, "prev")["A"] == [None] + prices[:-1]


def test_backward_return(spark):
    prices = [100, 110, None, 120, 0, 50]
    got = _collect(S.backward_return(_bars(spark, {"A": prices})), "bwd_return")["A"]
    want = [None, math.log(1.1), None, None, None, None]
    _assert_close(got, want)


def test_next_value_is_immediate_neighbour(spark):
    prices = [1.0, None, 3.0]
    got = S.next_value(_bars(spark, {"A": prices})).orderBy("open_time").collect()
    assert [r["next_close"] for r in got] == [None, 3.0, None]


def test_infinite_halflife_rejected():
    with pytest.raises(ValueError):
        S.halflife_parameters(float("inf"))
