"""A warehouse whose facts and dimensions are stored in matching parts by entity key.

Tables that share a key are bucketed alike on it, so each part of a fact joins the same part of its
dimension without a shuffle. Facts lie in folders by the month of their snapshots and are ordered by
``date_key`` in every file. Loading a snapshot rewrites its month: the month's other snapshots are kept as
they are, so a repeated load changes nothing, and no small files pile up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.identity import dense_identity_counted
from feedmart.operators.spread import spread
from feedmart.plans.star import STAR_TABLES_SQL
from feedmart.plans.warehouse import DIMENSIONS, FACTS, IDENTITY_HIGH, Warehouse
from feedmart.session import written

#: The entity key of each table that is stored in parts.
KEYS = {
    "content_dim": "content_key",
    "news_dim": "article_key",
    "engagement_fact": "content_key",
    "news_fact": "article_key",
    "crypto_price_fact": "crypto_key",
}
PARTS = 8
MONTH = "batch_month"


class ClusteredWarehouse(Warehouse):
    """Warehouse tables in ``parts`` parts by entity key. All loads of one warehouse must name as many parts."""

    def __init__(self, spark: SparkSession, location: str, parts: int = PARTS):
        super().__init__(spark, location)
        self.parts = parts

    def _dimension_layout(self, name: str) -> str:
        return f"CLUSTERED BY ({KEYS[name]}) INTO {self.parts} BUCKETS " if name in KEYS else ""

    def _fact_layout(self, name: str) -> tuple[str, str]:
        identity, ddl = FACTS[name]
        return (
            f"{identity} BIGINT, {ddl}, batch_id STRING, {MONTH} STRING",
            f"PARTITIONED BY ({MONTH}) CLUSTERED BY ({KEYS[name]}) SORTED BY (date_key) INTO {self.parts} BUCKETS "
            "OPTIONS ('partitionOverwriteMode' 'dynamic') ",
        )

    def _part(self, name: str) -> Column:
        """The part that Spark's writer puts a row in."""
        return F.pmod(F.hash(KEYS[name]), F.lit(self.parts))

    def _insert_missing(self, name: str, missing: DataFrame) -> None:
        if name in KEYS:
            # One file for each part, not one for each part and task.
            missing = missing.repartition(self.parts, KEYS[name])
        super()._insert_missing(name, missing)

    def load_facts(self, name: str, rows: DataFrame) -> None:
        """Replace the snapshots present in ``rows`` (fact columns plus batch_id) in their months."""
        identity, table = FACTS[name][0], f"fact.{name}"
        highest = self._identity_high(table)
        numbered, added, counts = dense_identity_counted(rows, identity, start=highest + 1)
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{IDENTITY_HIGH}' = '{highest + added}')")
        stored = self.read(table)
        snapshots = written(rows.select("batch_id").distinct(), "snapshots")
        months = [r[0] for r in snapshots.select(F.substring("batch_id", 1, 6)).distinct().collect()]
        # Kept rows are set aside first, as a table can't be read while it is overwritten.
        kept = written(stored.where(F.col(MONTH).isin(months)).join(snapshots, "batch_id", "left_anti"), "kept-facts")
        whole = numbered.withColumn(MONTH, F.substring("batch_id", 1, 6)).select(stored.columns).unionByName(kept)
        whole = whole.withColumn("place_", F.concat(MONTH, F.lit("/"), self._part(name)))
        sizes = rows.select(F.substring("batch_id", 1, 6).alias(MONTH), KEYS[name]).unionByName(kept.select(MONTH, KEYS[name]))
        sizes = sizes.groupBy(F.concat(MONTH, F.lit("/"), self._part(name)).alias("place_")).agg(F.count(F.lit(1)).alias("rows"))
        spread(whole, "place_", sizes, F.col(identity), self.least_rows).select(stored.columns).write.insertInto(table, overwrite=True)
        counts.unpersist()

    def parts_of_keys(self) -> DataFrame:
        """For each table in parts: its rows, its different keys, and the keys found in more than one part."""
        found = None
        for name, key in KEYS.items():
            table = f"{'dim' if name in DIMENSIONS else 'fact'}.{name}"
            part = F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1)
            keys = self.read(table).select(key, part.alias("part")).groupBy(key)
            keys = keys.agg(F.count(F.lit(1)).alias("rows"), (F.min("part") < F.max("part")).alias("split"))
            row = keys.select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.count(F.lit(1)).alias("entity_keys"),
                F.count_if("split").alias("split_keys"),
            )
            found = row if found is None else found.unionByName(row)
        return found


# Reference SQL (DuckDB).
CLUSTER_WAREHOUSE_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"""
SELECT '{'dim' if name in DIMENSIONS else 'fact'}.{name}' AS table_name, (SELECT count(*) FROM {name})::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT {entity} FROM {raw}))::BIGINT AS entity_keys, 0::BIGINT AS split_keys"""
    for name, entity, raw in (
        ("content_dim", "post_id", "raw_posts"),
        ("news_dim", "title, source_name", "raw_articles"),
        ("engagement_fact", "post_id", "raw_posts"),
        ("news_fact", "title, source_name", "raw_articles"),
        ("crypto_price_fact", "coin_id", "raw_coins"),
    )
)
