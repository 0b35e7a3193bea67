"""Venues and their traders: every result compared with a plain count. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from chainsignals.operators import venues as V
from chainsignals.plans import venue_jobs
from helpers import assert_same_rows, duckdb_result

T0 = dt.datetime(2024, 1, 30)
TRADES = "blockchain string, project string, tx_hash string, evt_index int, block_time timestamp, taker string, amount_usd double"


@pytest.fixture(scope="module")
def rows():
    """Trades over five days in two months, with missing values and repeated rows."""
    rng = random.Random(3)
    found = []
    for i in range(3000):
        venue = rng.choice([("ethereum", "uniswap")] * 6 + [("base", "uniswap"), ("ethereum", None)])
        usd = rng.choice([None, 0.0, -5.0, math.nan, math.inf] + [rng.lognormvariate(6, 3)] * 20)
        taker = rng.choice([None, "0xAA", "0xaa", *(f"0x{n:x}" for n in range(300, 400))])
        time = T0 + dt.timedelta(minutes=rng.randrange(5 * 1440))
        found.append((*venue, f"t{i}", 0, time, taker, usd))
    return found + found[:100]


def test_traders_are_counted_by_day_week_and_month(spark, rows):
    got = V.count_traders(V.daily_traders(spark.createDataFrame(rows, TRADES))).collect()
    want = {}
    for chain, project, _, _, time, taker, _ in rows:
        day = dt.datetime(time.year, time.month, time.day)
        for period, start in ("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)):
            want.setdefault((period, start, chain, project), set()).update({taker.lower()} if taker else ())
    assert {tuple(r)[:4] for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        assert r["n_traders"] == pytest.approx(len(want[tuple(r)[:4]]), rel=0.05), r


def test_many_traders_stay_within_the_stated_error(spark):
    trades = spark.range(200_000).selectExpr(
        "'ethereum' blockchain", "'uniswap' project", "timestamp'2024-01-01' + make_dt_interval(id % 28) block_time", "hex(id % 50000) taker"
    )
    (month,) = V.count_traders(V.daily_traders(trades), ["month"]).collect()
    assert month["n_traders"] == pytest.approx(50_000, rel=0.05)


@pytest.mark.parametrize("keys", [["blockchain", "project", "month"], ["blockchain"], []])
def test_size_quantiles_are_within_the_stated_error(spark, rows, keys):
    at = (0.0, 0.5, 0.9, 0.99, 1.0)
    got = V.size_quantiles(V.monthly_sizes(spark.createDataFrame(rows, TRADES)), keys, at).collect()
    groups = {}
    for chain, project, _, _, time, _, usd in {r[2]: r for r in rows}.values():
        if usd is not None and 0 < usd < math.inf:
            named = {"blockchain": chain, "project": project, "month": dt.datetime(time.year, time.month, 1)}
            groups.setdefault(tuple(named[k] for k in keys), []).append(usd)
    assert len(got) == len(groups) * len(at)
    for r in got:
        sizes = sorted(groups[tuple(r[k] for k in keys)])
        true = next(x for i, x in enumerate(sizes, 1) if i / len(sizes) >= r["quantile"])
        assert r["n_trades"] == len(sizes) and r["size_usd"] == pytest.approx(true, rel=0.0101), r


@pytest.mark.parametrize("gap", [1, 30, 700, 1440])
def test_sessions_equal_a_plain_walk(spark, rows, gap):
    got = V.trade_sessions(spark.createDataFrame(rows, TRADES), gap).collect()
    want, last = [], {}
    for chain, _, _, _, time, taker, usd in sorted({r[2]: r for r in rows}.values(), key=lambda r: r[4]):
        if taker is None:
            continue
        who = chain, taker.lower()
        if who not in last or time - last[who][3] > dt.timedelta(minutes=gap):
            last[who] = [*who, time, time, 0, None]
            want.append(last[who])
        last[who][3] = time
        last[who][4] += 1
        if usd is not None and 0 < usd < math.inf:
            last[who][5] = (last[who][5] or 0) + usd
    order = lambda rows: sorted((tuple(r) for r in rows), key=lambda r: r[:3])
    got, want = order(got), order(want)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[5] for r in got] == [None if r[5] is None else pytest.approx(r[5]) for r in want]


def test_gap_must_fit_into_a_day(spark, rows):
    with pytest.raises(ValueError, match="gap_minutes"):
        V.trade_sessions(spark.createDataFrame(rows[:1], TRADES), 1441)


def test_flow_cube_equals_sql(spark, sf001):
    assert_same_rows(venue_jobs.flow_cube(spark, sf001).toPandas(), duckdb_result(sf001, venue_jobs.FLOW_CUBE_SQL))


@pytest.mark.parametrize("job", [venue_jobs.venue_traders, venue_jobs.trade_size_quantiles, venue_jobs.swap_sessions, venue_jobs.flow_cube])
def test_odd_and_empty_tables(spark, odd, scratch, job):
    assert job(spark, odd).count() > 0
    spark.read.parquet(f"{odd}/dex_trades.parquet").where("false").write.parquet(f"{scratch}/dex_trades.parquet")
    rows = job(spark, scratch).count()
    assert rows <= 1  # the grand total of no trades may stand alone
