"""Each job against the SQL statement of its result, run in DuckDB over the same landed tables.

Runs on the regular tables and on the odd copy, which adds NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from chainsignals.plans import bar_jobs, ingest_jobs
from helpers import assert_same_rows, duckdb_result

CASES = [
    (bar_jobs.bar_pages_exploded, bar_jobs.BAR_PAGES_EXPLODED_SQL),
    (bar_jobs.typed_bars, bar_jobs.TYPED_BARS_SQL),
    (bar_jobs.price_bars, bar_jobs.PRICE_BARS_SQL),
    (bar_jobs.bars_for_symbol, bar_jobs.BARS_FOR_SYMBOL_SQL),
    (bar_jobs.bar_dedup, bar_jobs.BAR_DEDUP_SQL),
    (bar_jobs.bar_row_index, bar_jobs.BAR_ROW_INDEX_SQL),
    (bar_jobs.next_bar_close, bar_jobs.NEXT_BAR_CLOSE_SQL),
    (bar_jobs.forward_return, bar_jobs.FORWARD_RETURN_SQL),
    (bar_jobs.backward_return, bar_jobs.BACKWARD_RETURN_SQL),
    (bar_jobs.bar_series_coverage, bar_jobs.BAR_SERIES_COVERAGE_SQL),
    (bar_jobs.forward_ema, bar_jobs.FORWARD_EMA_SQL),
    (bar_jobs.forward_target, bar_jobs.FORWARD_TARGET_SQL),
    (bar_jobs.target_family, bar_jobs.TARGET_FAMILY_SQL),
    (bar_jobs.multi_symbol_target_family, bar_jobs.MULTI_SYMBOL_TARGET_FAMILY_SQL),
    (ingest_jobs.ingest_pool_events, ingest_jobs.INGEST_POOL_EVENTS_SQL),
]

INGEST_CASES = [
    (ingest_jobs.ingest_dex_trades, ingest_jobs.INGEST_DEX_TRADES_SQL),
    (ingest_jobs.ingest_token_transfers, ingest_jobs.INGEST_TOKEN_TRANSFERS_SQL),
    (ingest_jobs.ingest_cex_flows, ingest_jobs.INGEST_CEX_FLOWS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, root_name, job, sql):
    root = f"{data_dir}/{root_name}"
    got = job(spark, root).toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns)
    assert len(want) > 0
    assert_same_rows(got, want)


@pytest.mark.parametrize("job,sql", INGEST_CASES, ids=[c[0].__name__ for c in INGEST_CASES])
def test_ingest_matches_sql(spark, data_dir, job, sql):
    """Ingest writes one partition per chain and day, so it is checked on the smallest tables."""
    root = f"{data_dir}/sf0.001"
    got = job(spark, root).toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)
