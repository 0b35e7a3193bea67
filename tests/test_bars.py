"""Bar pages: explode, strict typing, de-duplication, coverage, against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chainsignals.operators import bars as B
from chainsignals.sources.bar_pages import explode_bar_pages, page_sizes
from chainsignals.sources.schemas import BAR_PAGES

MALFORMED = "not a JSON array of arrays|MALFORMED_RECORD_IN_PARSING"


def _python_bars(root):
    pages = pq.read_table(f"{root}/bar_pages.parquet").to_pylist()
    out = []
    for p in pages:
        for pos, bar in enumerate(json.loads(p["payload"])):
            out.append((p["symbol"], p["interval"], p["page_no"], pos, bar))
    return pages, out


def _pages(spark, rows):
    t = dt.datetime(2026, 1, 1)
    data = [(s, i, n, t, payload) for s, i, n, payload in rows]
    return spark.createDataFrame(data, BAR_PAGES)


def test_explode_and_dedup_match_python(spark, sf001):
    pages, bars = _python_bars(sf001)
    exploded = explode_bar_pages(spark.read.parquet(f"{sf001}/bar_pages.parquet"))
    assert exploded.count() == len(bars)
    best = {}
    for sym, itv, page, pos, bar in bars:
        key = (sym, itv, int(bar[0]))
        if key not in best or (page, pos) < best[key][0]:
            best[key] = ((page, pos), bar)
    clean = B.clean_bars(spark.read.parquet(f"{sf001}/bar_pages.parquet")).collect()
    assert len(clean) == len(best)
    for r in clean:
        key = (r["symbol"], r["interval"], int(r["open_time"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        bar = best[key][1]
        assert r["close"] == float(bar[4])
        assert r["volume"] == float(bar[5])
        assert r["n_trades"] == int(bar[8])
        assert r["ignore"] == str(bar[11])


def test_dedup_report_matches_python(spark, sf001):
    _, bars = _python_bars(sf001)
    groups = {}
    for sym, itv, page, pos, bar in bars:
        groups.setdefault((sym, itv, int(bar[0])), []).append(((page, pos), [str(x) for x in bar[1:]]))
    want = {}
    for k, copies in groups.items():
        if len(copies) < 2:
            continue
        copies.sort()
        winner = copies[0][1]
        vals = [[float(v) if i not in (5, 7, 10) else v for i, v in enumerate(c[1])] for c in copies]
        differs = any(v != vals[0] for v in vals[1:])
        want[k] = (len(copies), copies[0][0][0], copies[0][0][1], differs)
        assert winner is not None
    got = B.bar_dedup_report(B.type_bars(explode_bar_pages(spark.read.parquet(f"{sf001}/bar_pages.parquet"))))
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        k = (r["symbol"], r["interval"], int(r["open_time"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
        assert (r["copies"], r["kept_page_no"], r["kept_position"], r["differs"]) == want[k]


def test_empty_page_gives_no_rows(spark):
    df = _pages(spark, [("X", "1h", 0, "[]")])
    assert explode_bar_pages(df).count() == 0


GOOD_BAR = [1640995200000, "1.0", "2.0", "0.5", "1.5", "3", 1640998799999, "4", 5, "1", "2", "0"]


def test_pages_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    rows = [("X", "1h", n, json.dumps([GOOD_BAR] * 3)) for n in range(40)]
    _pages(spark, rows).coalesce(1).write.parquet(f"{scratch}/pages")
    pages = spark.read.parquet(f"{scratch}/pages")
    assert pages.rdd.getNumPartitions() == 1
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    try:
        spark.conf.set(setting, "1b")  # these pages are tiny
        for bars in (explode_bar_pages(pages), page_sizes(pages)):
            tasks = bars.select("page_no", F.spark_partition_id().alias("task")).collect()
            assert {r["page_no"] for r in tasks} == set(range(40)) and len({r["task"] for r in tasks}) > 1
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize(
    "payload,message",
    [
        # Made-up malformed responses.
        ('{"code": -1121, "msg": "Invalid symbol."}', MALFORMED),
        ('[[1640995200000, "1.0"', MALFORMED),
        ('[[1640995200000, "1.0", "2.0"]]', "not a 12-element array"),
        ("[null]", "not a 12-element array: null"),
        (json.dumps([GOOD_BAR]) + '{"code": -1}', MALFORMED),
        (json.dumps([GOOD_BAR]) + " [1]", MALFORMED),
        (json.dumps([GOOD_BAR]) + " later", MALFORMED),
        (json.dumps([GOOD_BAR]) + "]", MALFORMED),
        ("", MALFORMED),
        ('[],"code":[1]', MALFORMED),
        ('[]],"code":[[1]', MALFORMED),
        ("[],[1]", MALFORMED),
        ('[]}] [{"bars":[]', MALFORMED),
    ],
)
def test_malformed_payload_fails(spark, payload, message):
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        explode_bar_pages(_pages(spark, [("X", "1h", 0, payload)])).collect()


@pytest.mark.parametrize("field,text,kind", [(4, "abc", "double"), (4, "12d", "double"), (2, " 1", "double"), (8, "5L", "long"), (8, "5.0", "long")])
def test_unparsable_number_fails(spark, field, text, kind):
    bar = [*GOOD_BAR[:field], text, *GOOD_BAR[field + 1 :]]
    df = _pages(spark, [("X", "1h", 0, json.dumps([bar]))])
    with pytest.raises(PySparkException, match=f"cannot parse .* as {kind}: {text}"):
        B.type_bars(explode_bar_pages(df)).collect()


@pytest.mark.parametrize("field,text,message", [(4, "12\n", "cannot parse close"), (0, None, "open_time is missing"), (6, None, "close_time is missing")])
def test_odd_numbers_and_missing_times_fail(spark, field, text, message):
    bar = [*GOOD_BAR[:field], text, *GOOD_BAR[field + 1 :]]
    with pytest.raises((PySparkException, Py4JJavaError), match=message):
        B.type_bars(explode_bar_pages(_pages(spark, [("X", "1h", 0, json.dumps([bar]))]))).collect()


def test_missing_prices_and_texts_with_brackets_are_read(spark):
    bar = [*GOOD_BAR[:4], None, *GOOD_BAR[5:11], 'a "b] [c\\']
    row = B.type_bars(explode_bar_pages(_pages(spark, [("X", "1h", 0, json.dumps([bar, GOOD_BAR]))]))).first()
    assert row["close"] is None and row["ignore"] == 'a "b] [c\\'


def test_numbers_in_other_forms_are_read(spark):
    bar = [*GOOD_BAR[:1], "NaN", "-Infinity", "1e3", ".5", *GOOD_BAR[5:]]
    row = B.type_bars(explode_bar_pages(_pages(spark, [("X", "1h", 0, f" {json.dumps([bar])} ")]))).first()
    assert str(row["open"]) == "nan" and (row["high"], row["low"], row["close"]) == (float("-inf"), 1000.0, 0.5)


def test_series_of_empty_pages_has_no_coverage_row(spark):
    pages = _pages(spark, [("X", "1h", 0, json.dumps([GOOD_BAR])), ("X", "1h", 1, "[]"), ("Y", "1h", 0, "[]")])
    found = [(r["symbol"], r["n_bars"], r["empty_pages"]) for r in B.series_coverage(pages).collect()]
    assert found == [("X", 1, 1)]


def test_lowest_page_then_position_wins_regardless_of_order(spark):
    def bar(t, close):
        return [t, "1", "2", "0.5", close, "3", t + 3599999, "4", 5, "1", "2", "0"]

    t = 1640995200000
    rows = [
        ("X", "1h", 3, json.dumps([bar(t, "30")])),
        ("X", "1h", 1, json.dumps([bar(t + 3600000, "11"), bar(t, "10"), bar(t, "12")])),
        ("X", "1h", 2, json.dumps([bar(t, "20")])),
    ]
    for order in (rows, rows[::-1]):
        clean = B.clean_bars(_pages(spark, order)).orderBy("open_time").collect()
        assert [r["close"] for r in clean] == [10.0, 11.0]


def test_select_bars_inclusive_bounds(spark):
    def bar(t):
        return [t, "1", "2", "0.5", "1", "3", t + 3599999, "4", 5, "1", "2", "0"]

    start = 1640995200000
    payload = json.dumps([bar(start - 3600000), bar(start), bar(start + 3600000)])
    clean = B.clean_bars(_pages(spark, [("X", "1h", 0, payload)]))
    got = B.select_bars(clean, "X", "1h", "2022-01-01", "2022-01-01 01:00").count()
    assert got == 2
    assert B.select_bars(clean, "X", "1d").count() == 0


def test_coverage(spark, sf001):
    cov = {(r["symbol"], r["interval"]): r for r in B.series_coverage(spark.read.parquet(f"{sf001}/bar_pages.parquet")).collect()}
    pages, bars = _python_bars(sf001)
    for (sym, itv), r in cov.items():
        opens = {int(b[0]) for s, i, _, _, b in bars if (s, i) == (sym, itv)}
        step = 3600000 if itv == "1h" else 86400000
        assert r["n_bars"] == len(opens)
        assert r["expected"] == (max(opens) - min(opens)) // step + 1
        assert r["missing"] == r["expected"] - r["n_bars"]
        assert r["landed"] == sum(1 for s, i, _, _, _ in bars if (s, i) == (sym, itv))
        assert r["empty_pages"] == sum(1 for p in pages if (p["symbol"], p["interval"]) == (sym, itv) and p["payload"].strip() == "[]")


def test_repeated_page_collapses_before_the_shuffle(spark):
    def bar(t, close):
        return [t, "1", "2", "0.5", close, "3", t + 3599999, "4", 5, "1", "2", "0"]

    t = 1640995200000
    page = json.dumps([bar(t + k * 3600000, str(10 + k)) for k in range(3)])
    # The same page landed many times (a hot key), plus one later page overlapping it.
    rows = [("X", "1h", 1, page)] * 200 + [("X", "1h", 2, json.dumps([bar(t, "99")]))]
    clean = B.clean_bars(_pages(spark, rows))
    assert [r["close"] for r in clean.orderBy("open_time").collect()] == [10.0, 11.0, 12.0]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def test_rollup_is_compared_hour_by_hour(spark):
    start = dt.datetime(2024, 1, 1)

    def bar(symbol, minutes, o, h, lo, c, v):
        return (symbol, start + dt.timedelta(minutes=minutes), o, h, lo, c, v)

    schema = "symbol string, open_time timestamp, open double, high double, low double, close double, volume double"
    minutes = [
        bar("A", 59, 3.0, 4.0, 2.0, 100.0, 5.0), bar("A", 0, 50.0, 101.0, 1.0, 3.0, 5.0),
        bar("A", 120, 1.0, 1.0, 1.0, 1.0, 1.0), bar("A", 240, 1.0, 1.0, 1.0, 1.0, 1.0),
        bar("only_minutes", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    hourly = [
        bar("A", -60, 1.0, 1.0, 1.0, 1.0, 1.0),  # before the first minute bar
        bar("A", 0, 50.04, 101.0, 1.0, 100.0, 10.1), bar("A", 60, 1.0, 1.0, 1.0, 1.0, 1.0),
        bar("A", 120, 1.0, 1.0, 1.0, 1.0011, 1.0), bar("only_hours", 0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    rolled = B.hours_from_minutes(spark.createDataFrame(minutes, schema))
    got = sorted(tuple(r) for r in B.compare_rollup(rolled, spark.createDataFrame(hourly, schema)).collect())
    none, ones = (None,) * 5, (1.0,) * 5
    hour = [start + dt.timedelta(hours=h) for h in range(5)]
    assert got == [
        ("A", hour[0], 2, 50.0, 101.0, 1.0, 100.0, 10.0, 50.04, 101.0, 1.0, 100.0, 10.1, True),
        ("A", hour[1], 0, *none, *ones, False),
        ("A", hour[2], 1, *ones, 1.0, 1.0, 1.0, 1.0011, 1.0, False),
        ("A", hour[4], 1, *ones, *none, False),
    ]
