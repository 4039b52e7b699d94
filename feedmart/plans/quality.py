"""Audits of the star against the warehouse DDL: foreign keys, primary keys and column rules.

Parquet tables accept, but never enforce, keys, NOT NULL, text widths and decimal ranges, so the
audits count violations instead. Each audit reduces a table with one aggregation and turns the
counters into rows; foreign keys are checked after reducing facts to distinct key values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import money
from feedmart.functions.measures import plain_money
from feedmart.plans.star import STAR_TABLES, STAR_TABLES_SQL

# Declared foreign keys: (fact, column, dimension).
FOREIGN_KEYS = (
    ("engagement_fact", "content_key", "content_dim"),
    ("engagement_fact", "date_key", "date_dim"),
    ("news_fact", "article_key", "news_dim"),
    ("news_fact", "date_key", "date_dim"),
    ("crypto_price_fact", "crypto_key", "crypto_dim"),
    ("crypto_price_fact", "date_key", "date_dim"),
)

# Declared primary keys of the dimensions.
PRIMARY_KEYS = (
    ("date_dim", "date_key"),
    ("content_dim", "content_key"),
    ("news_dim", "article_key"),
    ("crypto_dim", "crypto_key"),
)

# Warehouse DDL rules: (table, column, rule, limit). 'max_length' limits are VARCHAR widths in
# characters; 'fits_decimal' limits are DECIMAL precisions at scale 2.
COLUMN_RULES = (
    ("date_dim", "full_date", "not_null", None),
    ("content_dim", "post_id", "max_length", 50),
    ("content_dim", "title", "max_length", 500),
    ("content_dim", "subreddit", "max_length", 100),
    ("content_dim", "author", "max_length", 100),
    ("content_dim", "content_type", "max_length", 50),
    ("news_dim", "title", "max_length", 500),
    ("news_dim", "description", "max_length", 1000),
    ("news_dim", "source_name", "max_length", 200),
    ("news_dim", "author", "max_length", 200),
    ("news_dim", "category", "max_length", 50),
    ("news_dim", "country", "max_length", 10),
    ("crypto_dim", "coin_id", "max_length", 50),
    ("crypto_dim", "symbol", "max_length", 10),
    ("crypto_dim", "name", "max_length", 100),
    ("date_dim", "month_name", "max_length", 20),
    ("date_dim", "day_name", "max_length", 20),
    ("crypto_price_fact", "current_price", "fits_decimal", 19),
    ("crypto_price_fact", "price_change_24h", "fits_decimal", 19),
    ("crypto_price_fact", "price_change_percentage_24h", "fits_decimal", 11),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: fact rows whose value has no dimension row, and NULL values."""
    parts = []
    for fact, column, dim in FOREIGN_KEYS:
        values = star[fact].groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        keys = star[dim].select(F.col(column).alias("_key")).distinct().withColumn("_hit", F.lit(True))
        joined = values.join(keys, values[column] == keys["_key"], "left")
        parts.append(
            joined.agg(
                F.coalesce(
                    F.sum(F.when(F.col(column).isNotNull() & F.col("_hit").isNull(), F.col("rows"))),
                    F.lit(0),
                ).alias("orphans"),
                F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("rows"))), F.lit(0)).alias(
                    "nulls"
                ),
            ).select(
                F.lit(fact).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("orphans").cast("bigint").alias("orphans"),
                F.col("nulls").cast("bigint").alias("nulls"),
            )
        )
    return _union(parts)


def audit_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: rows, distinct non-NULL keys, keys on several rows and NULL keys."""
    parts = []
    for table, key in PRIMARY_KEYS:
        per_key = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        known = F.col(key).isNotNull()
        parts.append(
            per_key.agg(
                F.sum("c").alias("row_count"),
                F.count_if(known).alias("distinct_keys"),
                F.count_if(known & (F.col("c") > 1)).alias("repeated_keys"),
                F.coalesce(F.sum(F.when(~known, F.col("c"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ("row_count", "distinct_keys", "repeated_keys", "null_keys")
                ],
            )
        )
    return _union(parts)


def _violation(column: str, rule: str, limit) -> F.Column:
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.length(c) > limit
    raw = F.col(column)
    if column == "current_price":
        present = raw.getField("long").isNotNull() | raw.getField("double").isNotNull()
        return present & money(raw, limit).isNull()
    return raw.isNotNull() & plain_money(raw, limit).isNull()


def broken_columns(table: str, rules: tuple[str, ...] = ("not_null", "max_length")) -> F.Column:
    """The columns of a star table's row that break a rule of the given kinds."""
    found = [
        F.when(F.coalesce(_violation(c, rule, limit), F.lit(False)), F.lit(c))
        for t, c, rule, limit in COLUMN_RULES
        if t == table and rule in rules
    ]
    return F.array_compact(F.array(*found).cast("array<string>"))


def audit_columns(star: dict[str, DataFrame], raw_coins: DataFrame) -> DataFrame:
    """Per DDL rule: the number of rows that break it (zero counts included). Decimal ranges are
    checked on the raw values the price fact rounds."""
    sources = dict(star)
    sources["crypto_price_fact"] = raw_coins
    parts = []
    for table in dict.fromkeys(t for t, *_ in COLUMN_RULES):
        rules = [r for r in COLUMN_RULES if r[0] == table]
        counts = sources[table].agg(
            *[
                F.count_if(_violation(c, rule, limit)).alias(f"v{i}")
                for i, (t, c, rule, limit) in enumerate(rules)
            ]
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.lit(limit).cast("int").alias("max_value"),
                        F.col(f"v{i}").cast("bigint").alias("violations"),
                    )
                    for i, (t, c, rule, limit) in enumerate(rules)
                ]
            )
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), rows.alias("r")).select(
                "table_name", "r.column_name", "r.rule", "r.max_value", "r.violations"
            )
        )
    return _union(parts)


# Reference SQL (DuckDB).
AUDIT_FOREIGN_KEYS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"""
SELECT '{fact}' AS table_name, '{col}' AS column_name,
       count(*) FILTER (WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (
         SELECT {col} FROM {dim} WHERE {col} IS NOT NULL))::BIGINT AS orphans,
       count(*) FILTER (WHERE f.{col} IS NULL)::BIGINT AS nulls
FROM {fact} f"""
    for fact, col, dim in FOREIGN_KEYS
)

AUDIT_PRIMARY_KEYS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(c), 0)::BIGINT AS row_count,
       count(*) FILTER (WHERE {key} IS NOT NULL)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE {key} IS NOT NULL AND c > 1)::BIGINT AS repeated_keys,
       coalesce(sum(c) FILTER (WHERE {key} IS NULL), 0)::BIGINT AS null_keys
FROM (SELECT {key}, count(*) AS c FROM {table} GROUP BY {key})"""
    for table, key in PRIMARY_KEYS
)


def _rule_sql(table: str, column: str, rule: str, limit) -> str:
    if rule == "not_null":
        cond = f"{column} IS NULL"
        source = table
    elif rule == "max_length":
        cond = f"length({column}) > {limit}"
        source = table
    else:
        source = "raw_coins"
        if column == "current_price":
            cond = (
                "(current_price.long IS NOT NULL OR current_price['double'] IS NOT NULL) AND "
                f"coalesce(try_cast(current_price.long AS DECIMAL({limit},2)), "
                f"try_cast(CAST(current_price['double'] AS VARCHAR) AS DECIMAL({limit},2))) IS NULL"
            )
        else:
            cond = (
                f"{column} IS NOT NULL AND "
                f"try_cast(CAST({column} AS VARCHAR) AS DECIMAL({limit},2)) IS NULL"
            )
    limit_sql = "NULL::INTEGER" if limit is None else f"{limit}::INTEGER"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"{limit_sql} AS max_value, count(*) FILTER (WHERE {cond})::BIGINT AS violations "
        f"FROM {source}"
    )


AUDIT_COLUMNS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(_rule_sql(*r) for r in COLUMN_RULES)

ASSIGN_FACT_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{fact}' AS fact_table, (range + 1)::BIGINT AS fact_id "
    f"FROM range((SELECT count(*) FROM {raw}))"
    for fact, raw in (
        ("engagement_fact", "raw_posts"),
        ("news_fact", "raw_articles"),
        ("crypto_price_fact", "raw_coins"),
    )
)

LOAD_WRITTEN_STAR_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{space}.{table}' AS table_name, count(*) FILTER (WHERE NOT ({bad}))::BIGINT AS loaded_rows, "
    f"count(*) FILTER (WHERE {bad})::BIGINT AS rejected_rows FROM {table}"
    for space, table, bad in (
        (
            "fact" if table.endswith("_fact") else "dim",
            table,
            " OR ".join(
                f"{c} IS NULL" if rule == "not_null" else f"coalesce(length({c}) > {limit}, false)"
                for t, c, rule, limit in COLUMN_RULES
                if t == table and rule != "fits_decimal"
            )
            or "false",
        )
        for table in STAR_TABLES
    )
)
