"""Session settings and the shared folder jobs write into.

Jobs cut lineage and save intermediate tables under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder. Only a local-mode session without that setting gets a
private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time and microsecond Parquet timestamps.

    Hour buckets and date partitions are defined in UTC, so the session zone
    must be UTC whatever the caller configured.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Read from ``spark.checkpoint.dir``. In local mode with no setting, a
    private folder is created; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="chainsignals-")
    sc.setCheckpointDir(folder)
    return folder


#: Folders that `work_dir` has named in this process.
_named: set[str] = set()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    path = f"{shared_dir(spark)}/chainsignals/{name}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that nothing reads any more.

    Only a folder that `work_dir` named in this process can be removed, and only once.
    """
    if path not in _named:
        raise ValueError(f"{path} isn't a work folder of this run")
    _named.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used before overwriting a table the plan reads from, and between
    iterations of incremental jobs. Executors lost afterwards cannot force a
    recomputation from the original inputs. Spark removes a checkpoint that no
    DataFrame needs any more if spark.cleaner.referenceTracking.cleanCheckpoints is true.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
