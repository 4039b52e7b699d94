"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because feed times are UTC instants and calendar days
are UTC days. Jobs that write intermediate or published tables do so under a shared folder: the
cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh folder of
its own, since there the local disk is the only storage the executors share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Folders of snapshots are listed by as many tasks as a shuffle has, not by a task each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.conf.get("spark.sql.shuffle.partitions"))
    # JSON objects may repeat a key; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``, with its scheme.

    A local-mode session without a checkpoint folder gets a new one (and it becomes the session's
    checkpoint folder). A cluster session without one is an error: executors must share storage.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmart-"))
    return _checkpoint_dir(spark)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path for one run of a job, under the shared folder; Spark's writers create it."""
    return f"{shared_dir(spark).rstrip('/')}/feedmart-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
