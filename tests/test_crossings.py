"""First crossings against looking at every bar. All prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from chainsignals.operators.crossings import reached_by

T0 = dt.datetime(2024, 1, 30)
RANGES = "block_time timestamp, price_lower double, price_upper double, interval string"
BARS = "interval string, open_time timestamp, close_time timestamp, low double, high double"


def made_up_bars(rng, interval, step, count, first=0):
    price, rows = 100.0, []
    for i in range(first, first + count):
        start = T0 + i * step
        # Some jumps leave prices between two bars that no bar touches.
        price *= math.exp(rng.gauss(0, 0.01)) * rng.choice([1] * 30 + [1.2, 0.85])
        low, high = price * 0.998, price * 1.002
        if rng.random() < 0.05:
            low = rng.choice([None, math.nan])
        if rng.random() > 0.1:
            rows.append((interval, start, start + step - dt.timedelta(milliseconds=1), low, high))
    return rows


def test_fill_times_equal_looking_at_every_bar(spark):
    rng = random.Random(4)
    bars = made_up_bars(rng, "1h", dt.timedelta(hours=1), 24 * 70) + made_up_bars(rng, "1m", dt.timedelta(minutes=1), 3000, 50_000)
    ranges = []
    for _ in range(500):
        low = 100 * math.exp(rng.gauss(0, 0.5))
        time = T0 + dt.timedelta(seconds=rng.randrange(-40 * 86400, 75 * 86400))
        ranges.append((rng.choice([time, time.replace(minute=0, second=0)]), low, low * rng.choice([1.0, 1.001, 1.1]), "x"))
    ranges += [(T0, None, 5.0, "x"), (T0, 1.0, None, "x"), (T0, 0.0, math.inf, "x"), (T0, 0.0, math.inf, "x"), (None, 0.0, 9e9, "x")]
    found = reached_by(spark.createDataFrame(ranges, RANGES), spark.createDataFrame(bars, BARS))
    assert found.columns == ["block_time", "price_lower", "price_upper", "interval", "reached_by"]
    want = []
    for time, low, high, x in ranges:
        hits = [
            b[2] for b in bars
            if None not in (time, low, high, b[3]) and b[1] >= time and b[3] <= high and b[4] >= low
        ]
        want.append((time, low, high, x, min(hits, default=None)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert len({w[4] for w in want}) > 50
