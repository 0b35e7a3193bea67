"""Incremental jobs equal full rebuilds and are idempotent."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainsignals.operators import bars as B
from chainsignals.operators import flows as FL
from chainsignals.plans import flow_jobs
from chainsignals.plans.maintenance import (
    backfill_panel,
    read_bar_table,
    read_panel,
    upsert_bar_pages,
    write_bar_table,
    write_panel,
)
from chainsignals.sources.tables import read_table
from helpers import assert_same_rows


def test_bar_upsert_equals_full_rebuild(spark, sf001, scratch):
    pages = read_table(spark, sf001, "bar_pages")
    cutoff = dt.datetime(2026, 2, 3, 1, tzinfo=dt.timezone.utc)
    path = f"{scratch}/bars"
    write_bar_table(pages.where(F.col("fetched_at") < F.lit(cutoff)), path)
    later = pages.where(F.col("fetched_at") >= F.lit(cutoff))
    assert later.count() > 0
    upsert_bar_pages(spark, path, later, f"{path}-2")
    full = B.clean_bars(pages).toPandas()
    assert_same_rows(read_bar_table(spark, f"{path}-2").toPandas(), full)
    upsert_bar_pages(spark, f"{path}-2", later, f"{path}-3")
    assert_same_rows(read_bar_table(spark, f"{path}-3").toPandas(), full)
    with pytest.raises(ValueError, match="another folder"):
        upsert_bar_pages(spark, path, later, path)


def test_panel_backfill_equals_full_panel(spark, sf001, scratch):
    early = F.col("block_time") < F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    tr, fl, td = (read_table(spark, sf001, n).where(early) for n in ("token_transfers", "cex_flows", "dex_trades"))
    path = f"{scratch}/panel"
    write_panel(FL.hourly_flow_panel(tr, fl, td), path)
    full = flow_jobs.flow_panel(spark, sf001).toPandas()
    for _ in range(2):
        recomputed = flow_jobs.flow_panel_between(spark, sf001, "2024-07-01", "2026-01-01")
        saved, path = path, f"{path}-next"
        backfill_panel(spark, saved, recomputed, "2024-07-01", "2026-01-01", path)
        assert_same_rows(read_panel(spark, path).toPandas(), full)


def test_backfill_empties_a_month(spark, sf001, scratch):
    panel = flow_jobs.flow_panel_between(spark, sf001, "2024-01-01", "2024-04-01")
    write_panel(panel, f"{scratch}/panel")
    none = panel.where("false")
    backfill_panel(spark, f"{scratch}/panel", none, "2024-02-01", "2024-03-01", f"{scratch}/next")
    months = {r["timestamp"].month for r in read_panel(spark, f"{scratch}/next").collect()}
    assert months == {1, 3}
