"""Landing raw snapshots as JSON and reading them back.

Snapshots are landed as JSON Lines partitioned by ``batch_id`` (one folder per run), so landed
files split across tasks and a rerun replaces only its own runs' folders (dynamic partition
overwrite). Explicit nulls are written, so every field is visible in every record.

Reading accepts both JSON Lines folders and indented JSON array files; array files need
``multiLine``, which makes each file one task. Damaged files are reported by name instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.spread import spread

CORRUPT = "_corrupt_record"


def _by_snapshot(df: DataFrame) -> DataFrame:
    """Deal rows by run: a run's folder is written by one task, or by several if it is large."""
    sizes = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return spread(df, "batch_id", sizes, F.xxhash64(*df.columns))


def land_snapshots(records: DataFrame, root: str, feed: str) -> str:
    """Write ``records`` under ``root/feed/batch_id=<id>/``, replacing only those runs."""
    path = f"{root.rstrip('/')}/{feed}"
    (
        _by_snapshot(records)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("batch_id")
        .json(path)
    )
    return path


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed JSON Lines snapshots of one feed, with the explicit record schema."""
    return spark.read.schema(schema).json(path)


def quarantine(rejected: DataFrame, root: str) -> str:
    """Write rejected responses with their reasons under ``root/quarantine``, by run."""
    return write_by_run(rejected, f"{root.rstrip('/')}/quarantine")


def write_by_run(rows: DataFrame, path: str) -> str:
    """Write rows as Parquet by run; a rerun replaces only its own runs' folders."""
    (
        _by_snapshot(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    return path


def scan_snapshot_files(
    spark: SparkSession, folder: str, schema: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of JSON array snapshot files with an explicit schema (no inference).

    Returns the records with ``source_file`` (the file name), and the damaged files with the records
    that could still be read: those whose text is not a complete JSON array. A damaged file's
    placeholder row (every field NULL) is left out; records of intact files are all kept, repeats
    included."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(folder)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    fields = [f.name for f in schema.fields]
    placeholder = F.col(CORRUPT).isNotNull()
    for name in fields:
        placeholder = placeholder & F.col(name).isNull()
    damaged = (
        raw.where(F.col(CORRUPT).isNotNull())
        .groupBy("source_file")
        .agg(F.count_if(~placeholder).alias("records_read"))
    )
    rows = raw.where(~placeholder).select(*fields, "source_file")
    return rows, damaged


def scan_evolving(spark: SparkSession, folder: str, known: T.StructType) -> DataFrame:
    """Landed JSON Lines snapshots whose records gained fields over time, as one table.

    Columns of ``known`` keep their types. All files are searched for further fields, which become
    further columns; where a record lacks a field, it is NULL."""
    names = {name.lower() for name in known.fieldNames()}
    further = [field for field in spark.read.json(folder).schema if field.name.lower() not in names]
    whole = T.StructType([*known.fields, *further])
    return spark.read.schema(whole).json(folder).select(*["`" + name.replace("`", "``") + "`" for name in whole.fieldNames()])


def evolve_schema(snapshots: list[DataFrame]) -> DataFrame:
    """Union snapshots whose records gained or lost fields over time: columns are matched by
    name, and a field absent from a snapshot is NULL in its rows."""
    merged = snapshots[0]
    for df in snapshots[1:]:
        merged = merged.unionByName(df, allowMissingColumns=True)
    return merged
