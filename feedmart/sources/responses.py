"""Fetched feed responses: classification, record extraction, counts and schema discovery.

A response body is parsed once into a VARIANT. Records are unnested with ``posexplode`` over the
record array, so their array position is kept (the per-request cap keeps the first positions),
and fields are read with ``try_variant_get``, which tells an absent key (SQL NULL) from an
explicit JSON null (a variant null). All of it stays in JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.time import EXTRACTION_FORMAT

OK_STATUS = 200
# Record arrays of each feed's response body.
RECORD_PATHS = {"reddit": "$.data.children", "news": "$.articles", "crypto": "$"}
# Characters kept of a post body.
SELFTEXT_CHARS = 500
REJECT_REASONS = ("status", "not_json", "no_records")


def parsed(responses: DataFrame) -> DataFrame:
    """Add ``doc``: the body as a VARIANT, or NULL unless it is one complete JSON value.

    Spark's parser stops after the first value. So the body is parsed as the first element of an
    array that ends with the body's own digest: text after the value, a second value or a bracket too
    many would leave another array or none."""
    seal = F.md5(F.col("body"))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), seal, F.lit('"]')))
    # An explode of one element keeps the optimizer from repeating the parse in every expression.
    sealed = responses.withColumn("pair_", F.explode(F.array(F.try_variant_get(pair, "$", "array<variant>"))))
    whole = (F.size("pair_") == 2) & (F.try_variant_get(F.col("pair_")[1], "$", "string") == F.md5("body"))
    return sealed.withColumn("doc", F.when(whole, F.col("pair_")[0])).drop("pair_")


def record_array(feed: Column | str = "feed", doc: Column | str = "doc") -> Column:
    """The response's record array as ``array<variant>``; NULL when absent or not an array."""
    d = F.col(doc) if isinstance(doc, str) else doc
    f = F.col(feed) if isinstance(feed, str) else feed
    return (
        F.when(f == "reddit", F.try_variant_get(d, RECORD_PATHS["reddit"], "array<variant>"))
        .when(f == "news", F.try_variant_get(d, RECORD_PATHS["news"], "array<variant>"))
        .when(f == "crypto", F.try_variant_get(d, RECORD_PATHS["crypto"], "array<variant>"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``records`` (the record array) and ``reason`` (NULL for a usable response).

    Reasons, first that applies: 'status' (not 200), 'not_json' (NULL or not one valid JSON
    value), 'no_records' (a forum body without an array at data.children, or a coin body that is
    not an array). A news body without an articles array is usable and has no records."""
    p = parsed(responses).withColumn("records", record_array())
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != OK_STATUS), F.lit("status"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(F.col("feed").isin("reddit", "crypto") & F.col("records").isNull(), F.lit("no_records"))
    )
    return p.withColumn("reason", reason)


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, each with the reason."""
    return (
        classify(responses)
        .where(F.col("reason").isNotNull())
        .select("response_id", "feed", "batch_id", "scope", "status", "reason")
    )


def ingest_report(responses: DataFrame) -> DataFrame:
    """Per response: records in its array before any cap, and 'ok', 'empty' or 'rejected'."""
    c = classify(responses)
    count = F.when(
        F.col("reason").isNull(), F.coalesce(F.size("records"), F.lit(0))
    ).cast("int")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(count == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return c.select(
        "response_id", "feed", "batch_id", "scope", count.alias("records"), outcome.alias("outcome")
    )


def in_scope(responses: DataFrame, feed_scopes: DataFrame, feed: str, match_country: bool) -> DataFrame:
    """Responses of ``feed`` whose scope (and country) equal, ignoring case, an active scope;
    carries the scope's ``max_records``. The scope table is small and fixed, so the join
    broadcasts on its file statistics."""
    keys = ["_scope", "_country"] if match_country else ["_scope"]
    scopes = (
        feed_scopes.where((F.col("feed") == feed) & F.col("active"))
        .select(
            F.lower("scope").alias("_scope"),
            F.lower("country").alias("_country"),
            F.col("max_records"),
        )
        .groupBy(*keys)
        .agg(F.max("max_records").alias("max_records"))
    )
    cond = F.lower(responses["scope"]) == scopes["_scope"]
    if match_country:
        cond = cond & (F.lower(responses["country"]) == scopes["_country"])
    return responses.where(F.col("feed") == feed).join(scopes, cond).drop(*keys)


def _elements(usable: DataFrame) -> DataFrame:
    """One row per record within the cap, with its position."""
    return usable.select(
        "*", F.posexplode("records").alias("pos", "elem")
    ).where(F.col("pos") < F.col("max_records"))


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _present(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def _stamp() -> Column:
    return F.date_format("fetched_at", EXTRACTION_FORMAT)


def extract_posts(responses: DataFrame, feed_scopes: DataFrame) -> DataFrame:
    """Post records of usable in-scope forum responses (first ``max_records`` per response).

    Score, ratio and comments are 0 when the key is absent and NULL when it is null; the post
    body is '' when absent, NULL when null, else its first 500 characters."""
    usable = classify(in_scope(responses, feed_scopes, "reddit", False)).where(
        F.col("reason").isNull()
    )
    d = F.try_variant_get(F.col("elem"), "$.data", "variant")

    def defaulted(path: str, kind: str, default) -> Column:
        return F.when(~_present(d, path), F.lit(default)).otherwise(
            F.try_variant_get(d, path, kind)
        )

    body = F.when(~_present(d, "$.selftext"), F.lit("")).otherwise(
        F.substring(_text(d, "$.selftext"), 1, SELFTEXT_CHARS)
    )
    return _elements(usable).select(
        _text(d, "$.id").alias("post_id"),
        _text(d, "$.title").alias("title"),
        _text(d, "$.author").alias("author"),
        _text(d, "$.subreddit").alias("subreddit"),
        defaulted("$.score", "int", 0).cast("int").alias("score"),
        defaulted("$.upvote_ratio", "double", 0.0).cast("double").alias("upvote_ratio"),
        defaulted("$.num_comments", "int", 0).cast("int").alias("num_comments"),
        F.try_variant_get(d, "$.created_utc", "double").alias("created_utc"),
        body.alias("selftext"),
        _text(d, "$.url").alias("url"),
        _stamp().alias("extraction_date"),
        "batch_id",
    )


def extract_articles(responses: DataFrame, feed_scopes: DataFrame) -> DataFrame:
    """Article records of usable in-scope news responses, tagged with the requested category
    and country (lower case); a body without an articles array gives no rows."""
    usable = classify(in_scope(responses, feed_scopes, "news", True)).where(
        F.col("reason").isNull() & F.col("records").isNotNull()
    )
    e = F.col("elem")
    return _elements(usable).select(
        _text(e, "$.title").alias("title"),
        _text(e, "$.description").alias("description"),
        _text(e, "$.source.name").alias("source_name"),
        _text(e, "$.author").alias("author"),
        _text(e, "$.publishedAt").alias("published_at"),
        _text(e, "$.url").alias("url"),
        F.lower("scope").alias("category"),
        F.lower("country").alias("country"),
        _stamp().alias("extraction_date"),
        "batch_id",
    )


COIN_NUMBERS = (
    "current_price",
    "market_cap",
    "price_change_24h",
    "price_change_percentage_24h",
    "total_volume",
)


def extract_coins(responses: DataFrame, feed_scopes: DataFrame) -> DataFrame:
    """Coin records of in-scope coin responses; a run with any unusable in-scope response gives
    no coins at all. Numbers, whole or fractional, become DECIMAL(38,12)."""
    c = classify(in_scope(responses, feed_scopes, "crypto", False))
    failed = c.where(F.col("reason").isNotNull()).select("batch_id").distinct()
    usable = c.where(F.col("reason").isNull()).join(failed, "batch_id", "left_anti")
    e = F.col("elem")
    cols = {name: F.try_variant_get(e, f"$.{name}", "decimal(38,12)") for name in COIN_NUMBERS}
    return _elements(usable).select(
        _text(e, "$.id").alias("coin_id"),
        _text(e, "$.symbol").alias("symbol"),
        _text(e, "$.name").alias("name"),
        cols["current_price"].alias("current_price"),
        cols["market_cap"].alias("market_cap"),
        F.try_variant_get(e, "$.market_cap_rank", "int").alias("market_cap_rank"),
        cols["price_change_24h"].alias("price_change_24h"),
        cols["price_change_percentage_24h"].alias("price_change_percentage_24h"),
        cols["total_volume"].alias("total_volume"),
        _text(e, "$.last_updated").alias("last_updated"),
        _stamp().alias("extraction_date"),
        "batch_id",
    )


def _json_type(value: Column) -> Column:
    """JSON type of a value. Integer literals parse to integer types, or beyond 64 bits to a DECIMAL
    without a fraction; literals with a fraction or exponent to shorter DECIMALs or DOUBLE."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | t.rlike(r"^DECIMAL\((19|2\d|3\d),0\)$"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "decimal")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise(F.lower(t))
    )


def discover_feed_schema(responses: DataFrame) -> DataFrame:
    """Per feed, top-level record field and JSON type: records holding it and the first
    snapshot where it appeared. Records come from every usable response, uncapped."""
    spark = responses.sparkSession
    usable = classify(responses).where(F.col("reason").isNull() & F.col("records").isNotNull())
    recs = usable.select("feed", "batch_id", F.explode("records").alias("elem")).select(
        "feed",
        "batch_id",
        F.when(
            F.col("feed") == "reddit", F.try_variant_get("elem", "$.data", "variant")
        ).otherwise(F.col("elem")).alias("rec"),
    )
    fields = recs.lateralJoin(spark.tvf.variant_explode(F.col("rec").outer()).alias("f"))
    return (
        fields.where(F.col("f.key").isNotNull())
        .groupBy("feed", F.col("f.key").alias("field"), _json_type(F.col("f.value")).alias("json_type"))
        .agg(F.count(F.lit(1)).alias("records"), F.min("batch_id").alias("first_batch"))
    )


# Reference SQL (DuckDB).
CLASSIFIED_RESPONSES_SQL = """(
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
         WHEN feed = 'reddit' AND coalesce(json_type(body, '$.data.children'), '') <> 'ARRAY'
           THEN 'no_records'
         WHEN feed = 'crypto' AND json_type(body) <> 'ARRAY' THEN 'no_records'
    END AS reason,
    CASE feed WHEN 'reddit' THEN '$.data.children' WHEN 'news' THEN '$.articles' ELSE '$' END
      AS record_path
  FROM feed_responses)"""

REJECTED_RESPONSES_SQL = f"""
SELECT response_id, feed, batch_id, scope, status, reason
FROM {CLASSIFIED_RESPONSES_SQL}
WHERE reason IS NOT NULL
"""

INGEST_REPORT_SQL = f"""
SELECT response_id, feed, batch_id, scope, records,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN records = 0 THEN 'empty' ELSE 'ok' END
         AS outcome
FROM (SELECT *,
             CASE WHEN reason IS NULL THEN
               CASE WHEN json_type(body, record_path) = 'ARRAY'
                    THEN json_array_length(body, record_path) ELSE 0 END
             END::INTEGER AS records
      FROM {CLASSIFIED_RESPONSES_SQL})
"""

_STAMP_SQL = "strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f')"


def _elements_sql(feed: str, path: str, scope_keys: str, join: str) -> str:
    return f"""(
  SELECT e.*, unnest(json_extract(e.body, '{path}[*]')) AS elem,
         generate_subscripts(json_extract(e.body, '{path}[*]'), 1) AS pos
  FROM (SELECT r.*, s.mx FROM {CLASSIFIED_RESPONSES_SQL} r
        JOIN (SELECT {scope_keys}, max(max_records) AS mx FROM feed_scopes
              WHERE feed = '{feed}' AND active GROUP BY ALL) s ON {join}
        WHERE r.feed = '{feed}' AND r.reason IS NULL) e)"""


def _int_sql(expr: str, kind: str = "INTEGER") -> str:
    return f"try_cast(trunc(try_cast({expr} AS DOUBLE)) AS {kind})"


def _defaulted_sql(elem: str, path: str, kind: str, default: str) -> str:
    value = (
        _int_sql(f"json_extract_string({elem}, '{path}')")
        if kind == "INTEGER"
        else f"try_cast(json_extract_string({elem}, '{path}') AS {kind})"
    )
    return f"CASE WHEN json_extract({elem}, '{path}') IS NULL THEN {default} ELSE {value} END"


EXTRACT_REDDIT_POSTS_SQL = f"""
SELECT json_extract_string(elem, '$.data.id') AS post_id,
       json_extract_string(elem, '$.data.title') AS title,
       json_extract_string(elem, '$.data.author') AS author,
       json_extract_string(elem, '$.data.subreddit') AS subreddit,
       {_defaulted_sql('elem', '$.data.score', 'INTEGER', '0')} AS score,
       {_defaulted_sql('elem', '$.data.upvote_ratio', 'DOUBLE', '0.0')} AS upvote_ratio,
       {_defaulted_sql('elem', '$.data.num_comments', 'INTEGER', '0')} AS num_comments,
       try_cast(json_extract_string(elem, '$.data.created_utc') AS DOUBLE) AS created_utc,
       CASE WHEN json_extract(elem, '$.data.selftext') IS NULL THEN ''
            ELSE left(json_extract_string(elem, '$.data.selftext'), 500) END AS selftext,
       json_extract_string(elem, '$.data.url') AS url,
       {_STAMP_SQL} AS extraction_date, batch_id
FROM {_elements_sql('reddit', '$.data.children', 'lower(scope) AS sc', 'lower(r.scope) = s.sc')}
WHERE pos <= mx
"""

EXTRACT_NEWS_ARTICLES_SQL = f"""
SELECT json_extract_string(elem, '$.title') AS title,
       json_extract_string(elem, '$.description') AS description,
       json_extract_string(elem, '$.source.name') AS source_name,
       json_extract_string(elem, '$.author') AS author,
       json_extract_string(elem, '$.publishedAt') AS published_at,
       json_extract_string(elem, '$.url') AS url,
       lower(scope) AS category, lower(country) AS country,
       {_STAMP_SQL} AS extraction_date, batch_id
FROM {_elements_sql('news', '$.articles', 'lower(scope) AS sc, lower(country) AS co',
                    'lower(r.scope) = s.sc AND lower(r.country) = s.co')}
WHERE pos <= mx
"""


def _decimal_sql(field: str) -> str:
    return f"try_cast(json_extract_string(elem, '$.{field}') AS DECIMAL(38,12))"


EXTRACT_COIN_PRICES_SQL = f"""
WITH failed AS (
  SELECT DISTINCT r.batch_id FROM {CLASSIFIED_RESPONSES_SQL} r
  JOIN (SELECT DISTINCT lower(scope) AS sc FROM feed_scopes WHERE feed = 'crypto' AND active) s
    ON lower(r.scope) = s.sc
  WHERE r.feed = 'crypto' AND r.reason IS NOT NULL)
SELECT json_extract_string(elem, '$.id') AS coin_id,
       json_extract_string(elem, '$.symbol') AS symbol,
       json_extract_string(elem, '$.name') AS name,
       {_decimal_sql('current_price')} AS current_price,
       {_decimal_sql('market_cap')} AS market_cap,
       {_int_sql("json_extract_string(elem, '$.market_cap_rank')")} AS market_cap_rank,
       {_decimal_sql('price_change_24h')} AS price_change_24h,
       {_decimal_sql('price_change_percentage_24h')} AS price_change_percentage_24h,
       {_decimal_sql('total_volume')} AS total_volume,
       json_extract_string(elem, '$.last_updated') AS last_updated,
       {_STAMP_SQL} AS extraction_date, batch_id
FROM {_elements_sql('crypto', '$', 'lower(scope) AS sc', 'lower(r.scope) = s.sc')}
WHERE pos <= mx AND batch_id NOT IN (SELECT batch_id FROM failed)
"""

DISCOVER_FEED_SCHEMA_SQL = f"""
WITH recs AS (
  SELECT feed, batch_id,
         unnest(CASE feed WHEN 'reddit' THEN json_extract(body, '$.data.children[*].data')
                          WHEN 'news' THEN json_extract(body, '$.articles[*]')
                          ELSE json_extract(body, '$[*]') END) AS rec
  FROM {CLASSIFIED_RESPONSES_SQL}
  WHERE reason IS NULL AND json_type(body, record_path) = 'ARRAY')
SELECT feed, j.key AS field,
       CASE j.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                   WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE lower(j.type) END
         AS json_type,
       count(*)::BIGINT AS records, min(batch_id) AS first_batch
FROM recs, json_each(recs.rec) AS j
WHERE json_type(recs.rec) = 'OBJECT'
GROUP BY ALL
"""
