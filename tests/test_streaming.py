"""Streaming jobs, fed file by file with a restart in between, end equal to the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from chainsignals.operators import bars as B
from chainsignals.plans import flow_jobs, mint_jobs
from chainsignals.sources.tables import read_table
from chainsignals.streaming.bars import compact_bars, read_bars, start_bar_stream
from chainsignals.streaming.flows import (
    compact_panel,
    compact_swap_flow,
    read_panel_table,
    read_swap_flow_table,
    start_flow_panel_stream,
    start_swap_flow_stream,
)
from chainsignals.streaming import batches, flows
from chainsignals.streaming.mints import compact_mints, read_mints, start_mint_stream
from helpers import assert_same_rows

PIECES = 3


def _land(df, landing, pieces):
    """Write ``df`` as ``PIECES`` files in row order; return a function landing a range of them."""
    tagged = df.withColumn("_piece", (F.monotonically_increasing_id() % PIECES).cast("int"))

    def land(ids):
        for p in ids:
            tagged.where(F.col("_piece") == p).drop("_piece").write.mode("append").parquet(landing)

    return land


def _run_twice(start, land, compact):
    """Land pieces one by one, and compact the table whenever the stream has caught up."""
    for piece in range(PIECES):
        land([piece])
        start().awaitTermination()
        compact()
    start().awaitTermination()


def test_swap_flow_stream_equals_batch(spark, sf001, scratch):
    land = _land(read_table(spark, sf001, "dex_trades"), f"{scratch}/landing", PIECES)
    _run_twice(lambda: start_swap_flow_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"), land, lambda: compact_swap_flow(spark, f"{scratch}/table"))
    assert_same_rows(read_swap_flow_table(spark, f"{scratch}/table").toPandas(), flow_jobs.swap_flow(spark, sf001).toPandas())


def test_panel_stream_equals_batch(spark, sf001, scratch):
    names = ("token_transfers", "cex_flows", "dex_trades")
    lands = [_land(read_table(spark, sf001, n), f"{scratch}/{n}", PIECES) for n in names]

    def land(ids):
        ids = list(ids)
        for f in lands:
            f(ids)

    def start():
        return start_flow_panel_stream(
            spark, *(f"{scratch}/{n}" for n in names), f"{scratch}/table", f"{scratch}/ckpt"
        )

    _run_twice(start, land, lambda: compact_panel(spark, f"{scratch}/table"))
    assert_same_rows(read_panel_table(spark, f"{scratch}/table").toPandas(), flow_jobs.flow_panel(spark, sf001).toPandas())


def test_bar_stream_equals_batch(spark, sf001, scratch):
    pages = read_table(spark, sf001, "bar_pages")
    land = _land(pages, f"{scratch}/landing", PIECES)
    _run_twice(lambda: start_bar_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"), land, lambda: compact_bars(spark, f"{scratch}/table"))
    assert_same_rows(read_bars(spark, f"{scratch}/table").toPandas(), B.clean_bars(pages).toPandas())


def test_mint_stream_equals_batch_as_multiset(spark, sf001, scratch):
    land = _land(read_table(spark, sf001, "pool_mints"), f"{scratch}/landing", PIECES)
    pools, erc20 = read_table(spark, sf001, "pool_created"), read_table(spark, sf001, "erc20_tokens")
    _run_twice(
        lambda: start_mint_stream(spark, f"{scratch}/landing", pools, erc20, f"{scratch}/table", f"{scratch}/ckpt"),
        land,
        lambda: compact_mints(spark, f"{scratch}/table"),
    )
    assert_same_rows(read_mints(spark, f"{scratch}/table").toPandas(), mint_jobs.mints(spark, sf001).toPandas())


def test_interrupted_batch_is_replaced_on_restart(spark, sf001, scratch, monkeypatch):
    """A batch fails when half of its hours are written; the restarted stream still equals the batch job."""
    land = _land(read_table(spark, sf001, "dex_trades"), f"{scratch}/landing", PIECES)
    whole = batches.batch_writer

    def start():
        return start_swap_flow_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt")

    def broken(table, rows_of):
        def write(batch, batch_id):
            whole(table, lambda b: rows_of(b).where("hour(ts_hour) < 12"))(batch, batch_id)
            raise OSError("the disk went away")

        return write

    land([0])
    start().awaitTermination()
    land(range(1, PIECES))
    monkeypatch.setattr(flows, "batch_writer", broken)
    with pytest.raises(StreamingQueryException, match="the disk went away"):
        start().awaitTermination()
    monkeypatch.setattr(flows, "batch_writer", whole)
    start().awaitTermination()
    assert_same_rows(read_swap_flow_table(spark, f"{scratch}/table").toPandas(), flow_jobs.swap_flow(spark, sf001).toPandas())


def test_state_is_not_split_by_the_size_of_batch_jobs(spark, sf001, scratch):
    """A session set up for a large batch job starts a stream; its state has as many parts as suit the cluster."""
    _land(read_table(spark, sf001, "dex_trades"), f"{scratch}/landing", PIECES)([0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "60")
        stream = start_swap_flow_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stream.awaitTermination()
    parts = max(flows.LEAST_STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)
    assert stream.lastProgress.stateOperators[0].numShufflePartitions == parts < 60


ROWS = StructType().add("k", LongType()).add("v", LongType())


def _write_batches(spark, table, numbers):
    """Batch n sets v to n for the keys from n on; each batch has several files."""
    for n in numbers:
        rows = spark.range(n, 40, numPartitions=3).select(F.col("id").alias("k"), F.lit(n).cast("long").alias("v"))
        batches.batch_writer(table, lambda b: b)(rows, n)


def _merge(rows):
    return batches.newest(rows, ROWS, ["k"])


def _newest(spark, table):
    return sorted(tuple(r) for r in batches.newest_rows(spark, table, ROWS, ["k"]).collect())


def test_files_to_read_do_not_grow_with_batches(spark, scratch):
    table, files = f"{scratch}/table", []
    for start in (0, 4, 8):
        _write_batches(spark, table, range(start, start + 4))
        want = [(k, min(k, start + 3)) for k in range(40)]
        assert _newest(spark, table) == want
        batches.compact(spark, table, ROWS, _merge, ["k"])
        assert _newest(spark, table) == want
        files.append(len(batches.read_batches(spark, table, ROWS).inputFiles()))
        batches.compact(spark, table, ROWS, _merge, ["k"])
        assert len(batches.read_batches(spark, table, ROWS).inputFiles()) == files[-1] and _newest(spark, table) == want
    assert files == [4, 4, 4]
    assert len(batches.unread_folders(spark, table)) == 11 + 2
    batches.compact(spark, table, ROWS, _merge, ["k"], caught_up=True)
    assert len(batches.read_batches(spark, table, ROWS).inputFiles()) == 1 and _newest(spark, table) == want
    _write_batches(spark, table, [12])
    assert _newest(spark, table) == [(k, min(k, 12)) for k in range(40)]


def test_interrupted_compaction_and_batch_are_not_read(spark, scratch):
    table = f"{scratch}/table"
    assert batches.read_batches(spark, table, ROWS).count() == 0
    _write_batches(spark, table, range(3))
    want, reader = _newest(spark, table), batches.newest_rows(spark, table, ROWS, ["k"])
    # A compaction that stopped before it was complete, with rows that were made up for this test.
    half = f"{table}/{batches.MERGED}/{1:012d}-half"
    spark.createDataFrame([(1, 99)], ROWS).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert _newest(spark, table) == want
    batches.compact(spark, table, ROWS, _merge, ["k"])
    assert _newest(spark, table) == want == sorted(map(tuple, reader.collect()))
    # The newest batch runs again with other rows, and those replace its first ones.
    batches.batch_writer(table, lambda b: b)(spark.createDataFrame([(7, 70)], ROWS), 2)
    assert _newest(spark, table) == [(k, 70 if k == 7 else min(k, 1)) for k in range(40)]
