"""Newest row per key.

Implemented as an aggregate of ``max(struct(order..., row))`` rather than a ranking window: the
aggregate runs a partial (map-side) step, so a key holding a large share of all rows is reduced
on every input partition before the shuffle, and no single task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: Sequence[Column],
    then_smallest: Sequence[Column] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``newest`` tuple; remaining ties go to the
    smallest ``then_smallest`` tuple, then to the smallest whole row (so the pick is deterministic).

    NULL order values rank below every other value. Returns ``columns`` (default: all).
    """
    columns = list(columns or df.columns)
    newest_names = [f"_newest{i}" for i in range(len(newest))]
    small_names = [f"_small{i}" for i in range(len(then_smallest))]
    staged = df.select(
        *[F.col(k) for k in keys if k not in columns],
        *[F.col(c) for c in columns],
        *[c.alias(n) for c, n in zip(newest, newest_names)],
        *[c.alias(n) for c, n in zip(then_smallest, small_names)],
    )
    row = F.struct(*[F.col(c) for c in columns]).alias("row")
    if not then_smallest:
        picked = staged.groupBy(*keys).agg(
            F.max(F.struct(*[F.col(n) for n in newest_names], row)).alias("_pick")
        )
        return picked.select("_pick.row.*")
    per_order = staged.groupBy(*keys, *newest_names).agg(
        F.min(F.struct(*[F.col(n) for n in small_names], row)).alias("_first")
    )
    picked = per_order.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(n) for n in newest_names], F.col("_first"))).alias("_pick")
    )
    return picked.select("_pick._first.row.*")
