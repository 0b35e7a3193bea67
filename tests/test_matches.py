"""Exchange flows meet their transfers whichever lands first, late or twice."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest

from chainsignals.sources.schemas import CEX_FLOWS, TOKEN_TRANSFERS
from chainsignals.streaming.matches import compact_matched_flows, read_matched_flows, start_matched_flow_stream

HOUR = 3600
START = 1_700_000_000


@pytest.fixture
def stream(spark, scratch):
    """A function that lands events at a given hour, and one that runs the stream and reads its table."""

    def land(kind, hour, *events):
        """Each event is (transaction, amount, year of its block); all are made up for these tests."""
        schema, folder = {"flow": (CEX_FLOWS, f"{scratch}/flows"), "transfer": (TOKEN_TRANSFERS, f"{scratch}/transfers")}[kind]
        given = [{"blockchain": "ethereum", "tx_hash": tx, "evt_index": 1, "amount": amount, "block_time": datetime(year, 1, 1)} for tx, amount, year in events]
        before = set(Path(folder).glob("*.parquet"))
        rows = [tuple(g.get(c) for c in schema.fieldNames()) for g in given]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for file in set(Path(folder).glob("*.parquet")) - before:
            os.utime(file, (START + hour * HOUR,) * 2)

    def run():
        start_matched_flow_stream(spark, f"{scratch}/flows", f"{scratch}/transfers", f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
        found = read_matched_flows(spark, f"{scratch}/table").collect()
        return {r["tx_hash"]: (r["amount"], r["transfer_amount"]) for r in found}

    return land, run


def test_either_side_may_land_first(stream):
    land, run = stream
    land("flow", 0, ("a", 1.0, 2024), ("b", 2.0, 2024))
    land("transfer", 0, ("b", 2.5, 2024), ("c", 3.5, 2024))
    assert run() == {"b": (2.0, 2.5)}
    land("flow", 5, ("c", 3.0, 2024))
    land("transfer", 5, ("a", 1.5, 2024))
    assert run() == {"a": (1.0, 1.5), "b": (2.0, 2.5), "c": (3.0, 3.5)}


def test_old_blocks_are_matched_and_waiting_ends(spark, scratch, stream):
    land, run = stream
    land("flow", 0, ("a", 1.0, 2024), ("alone", 9.0, 2024))
    land("transfer", 0, ("a", 1.5, 2024))
    run()
    # Blocks from years before those that have been seen.
    land("flow", 20, ("old", 4.0, 2019))
    land("transfer", 21, ("old", 4.5, 2019), ("unlabelled", 7.0, 2019))
    assert run() == {"a": (1.0, 1.5), "old": (4.0, 4.5)}
    # Copies land again when their events have left the state, and the transfer comes too late.
    land("flow", 100, ("a", 1.0, 2024))
    land("transfer", 100, ("alone", 9.5, 2024))
    want = {"a": (1.0, 1.5), "old": (4.0, 4.5), "alone": (9.0, None)}
    assert run() == want
    land("flow", 200, ("last", 5.0, 2024))
    land("transfer", 200, ("last", 5.5, 2024))
    want["last"] = (5.0, 5.5)
    assert run() == want
    compact_matched_flows(spark, f"{scratch}/table", caught_up=True)
    assert run() == want


def test_copies_give_one_row(spark, scratch, stream):
    land, run = stream
    land("flow", 0, *[("a", 1.0, 2024)] * 3)
    land("transfer", 0, *[("a", 1.5, 2024)] * 3)
    assert run() == {"a": (1.0, 1.5)}
    written = [spark.read.parquet(str(p)).count() for p in Path(f"{scratch}/table").glob("batch_id=*")]
    assert sum(written) == 1
