"""Changelog sinks for streaming results that update earlier rows.

Each micro-batch writes the rows it changed into its own folder ``epoch=<id>``; a replayed
micro-batch rewrites the same folder, so replays are idempotent. The current result is the newest
row per key across epochs (a mergeable aggregate, see ``newest_per_key``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.latest import newest_per_key


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")

    return write


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Newest row per key over all epochs of a changelog (without the epoch column)."""
    log = spark.read.parquet(path)
    columns = [c for c in log.columns if c != "epoch"]
    return newest_per_key(log, keys, [F.col("epoch")], columns=columns)


def rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled, checkpointed incrementally)
    rather than in executor memory; applies to queries started afterwards.

    A micro-batch adds only its changes to the checkpoint, not a copy of the state's files. Checksum files of
    Spark's own are left out, as the file systems that hold checkpoints verify what they store."""
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
