"""Runs of consecutive equal values in an ordered series (gaps and islands).

Used for validity histories: each entity's snapshots are ordered, and consecutive snapshots with
equal tracked values (NULL equal to NULL) form one run. The window partitions by entity, and an
entity's series is bounded by the number of snapshots taken, not by data volume, because input is
first reduced to one row per entity and snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs_of_equal(
    series: DataFrame, entity: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Collapse an ordered series into runs.

    ``series`` holds one row per entity and ``order`` value. Returns one row per run: the entity
    columns, the run's ``values``, ``valid_from`` (first ``order`` value of the run), ``valid_to``
    (first ``order`` value of the next run, NULL for the last), ``snapshots`` (rows in the run)
    and ``is_current`` (true for the last run)."""
    by_entity = Window.partitionBy(*entity).orderBy(order)
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.lag(v).over(by_entity))
    changed = F.when(F.lag(order).over(by_entity).isNull(), True).otherwise(~same)
    numbered = series.withColumn("_starts", changed.cast("int")).withColumn(
        "_run", F.sum("_starts").over(by_entity.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = numbered.groupBy(*entity, "_run").agg(
        F.min(order).alias("valid_from"),
        F.count(F.lit(1)).alias("snapshots"),
        *[F.first(v, ignorenulls=False).alias(v) for v in values],
    )
    by_run = Window.partitionBy(*entity).orderBy("_run")
    return runs.select(
        *entity,
        *values,
        "valid_from",
        F.lead("valid_from").over(by_run).alias("valid_to"),
        "snapshots",
        F.lead("valid_from").over(by_run).isNull().alias("is_current"),
    )
