"""Work folders: only those named in this process can be removed."""

from __future__ import annotations

import os

import pytest

from chainsignals.plans.workspace import discard, work_dir


def test_only_own_work_folders_are_removed(spark, scratch):
    path, other = work_dir(spark, "numbers"), f"{scratch}/numbers"
    spark.range(3).write.parquet(path)
    spark.range(3).write.parquet(other)
    discard(spark, path)
    local = path.removeprefix("file:")
    assert not os.path.exists(local)
    for kept in (path, other, os.path.dirname(path)):
        with pytest.raises(ValueError, match="isn't a work folder"):
            discard(spark, kept)
    assert spark.read.parquet(other).count() == 3
