"""Near-duplicate headlines: pairs of articles whose title word sets are near copies.

An exact set-similarity join. Words are ordered by global frequency, rare first. Two sets of Jaccard
similarity t or more that share at least l words share l among the first |s| - ceil(t |s|) + l words of each.
So sets meet on every choice of l words from there, three for usual titles, and every candidate is verified
with its exact Jaccard index: nothing is missed or approximated. Three words of a title seldom occur together in
an unrelated one, also where millions of titles share a small vocabulary. Equal word sets are compared once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.text import WORD_SEPARATOR
from feedmart.operators.latest import newest_per_key
from feedmart.plans.latest import newest_order
from feedmart.session import written

SIMILARITY = 0.8
# Slack for the floating-point product in the prefix length, so no pair at the threshold is lost.
EPSILON = 1e-9
# Sets of more words than this meet on two words, since the choices of three would be too many.
LONG_TITLE = 50


def word_set(text: str) -> F.Column:
    words = F.split(F.lower(F.col(text)), WORD_SEPARATOR)
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def headline_sets(raw_articles: DataFrame) -> DataFrame:
    """Each article (url) with the word set of its newest title; NULL and wordless titles out."""
    latest = newest_per_key(raw_articles, ["url"], newest_order(), columns=["url", "title"])
    return (
        latest.where(F.col("title").isNotNull())
        .select("url", word_set("title").alias("words"))
        .where(F.size("words") > 0)
    )


def _met_words(size: F.Column, threshold: float) -> F.Column:
    """How many words two sets must have in common to meet, if the larger one has `size` words."""
    most = F.when(size > LONG_TITLE, 2).otherwise(3)
    return F.least(most, F.ceil(size * F.lit(threshold) - F.lit(EPSILON))).cast("int")


def _choices(words: F.Column, count: int) -> F.Column:
    """Hashes of all choices of `count` of the words, which are in one order for all sets."""

    def further(chosen: list[F.Column], after: F.Column) -> F.Column:
        rest = F.slice(words, after + 1, F.size(words))
        if len(chosen) == count - 1:
            return F.transform(rest, lambda word: F.xxhash64(*chosen, word))
        return F.flatten(F.transform(rest, lambda word, i: further([*chosen, word], after + i + 1)))

    return further([], F.lit(0))


def _signatures(titles: DataFrame, threshold: float) -> DataFrame:
    """`title`, its number of words `n`, and a row for every `signature` on which it meets others."""
    tokens = titles.select("title", F.explode("words").alias("word"))
    freq = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = (
        tokens.join(freq, "word")
        .groupBy("title")
        .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ranked"))
        .select("title", F.size("ranked").alias("n"), F.col("ranked.word").alias("ranked"))
    )
    n = F.col("n")
    # A set also meets larger ones, which may ask for another number of words.
    larger = F.sequence(n, F.floor(n / F.lit(threshold) + F.lit(EPSILON)).cast("int"))
    met = F.explode(F.array_distinct(F.transform(larger, lambda size: _met_words(size, threshold))))
    first = n - F.ceil(n * F.lit(threshold) - F.lit(EPSILON)) + F.col("met")
    rare = ranked.select("title", "n", "ranked", met.alias("met")).select(
        "title", "n", "met", F.slice("ranked", F.lit(1), first.cast("int")).alias("rare")
    )
    chosen = F.when(F.col("met") == 1, _choices(F.col("rare"), 1)).when(F.col("met") == 2, _choices(F.col("rare"), 2))
    return rare.select("title", "n", F.explode(chosen.otherwise(_choices(F.col("rare"), 3))).alias("signature"))


def similar_titles(titles: DataFrame, threshold: float) -> DataFrame:
    """Pairs `a` < `b` of `title` whose `words` are similar, with their similarity."""
    met = _signatures(titles, threshold)
    a = met.select("signature", F.col("title").alias("a"), F.col("n").alias("n_a"))
    b = met.select("signature", F.col("title").alias("b"), F.col("n").alias("n_b"))
    candidates = (
        a.join(b, "signature")
        .where(
            (F.col("a") < F.col("b"))
            & (F.col("n_b") >= F.col("n_a") * F.lit(threshold) - F.lit(EPSILON))
            & (F.col("n_a") >= F.col("n_b") * F.lit(threshold) - F.lit(EPSILON))
        )
        .select("a", "b")
        .distinct()
    )
    similarity = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    return (
        candidates.join(titles.select(F.col("title").alias("a"), F.col("words").alias("wa")), "a")
        .join(titles.select(F.col("title").alias("b"), F.col("words").alias("wb")), "b")
        .select("a", "b", similarity.cast("double").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def near_duplicate_headlines(raw_articles: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    docs = written(headline_sets(raw_articles).withColumn("words", F.array_sort("words")), "headlines")
    titles = written(docs.select("words").distinct().withColumn("title", F.monotonically_increasing_id()), "titles")
    members = docs.join(titles, "words").select("url", "title")
    a = members.select(F.col("url").alias("first"), F.col("title").alias("a"))
    b = members.select(F.col("url").alias("second"), F.col("title").alias("b"))
    near = similar_titles(titles, threshold).join(a, "a").join(b, "b")
    same = a.join(b, (F.col("a") == F.col("b")) & (F.col("first") < F.col("second"))).withColumn("similarity", F.lit(1.0))
    return near.unionByName(same).select(
        F.least("first", "second").alias("url_a"), F.greatest("first", "second").alias("url_b"), "similarity"
    )


# Reference SQL (DuckDB): every pair compared, as a brute-force check.
NEAR_DUPLICATE_HEADLINES_SQL = r"""
WITH l AS (
  SELECT url, title FROM (
    SELECT url, title, row_number() OVER (
      PARTITION BY url
      ORDER BY batch_id DESC,
               CASE WHEN regexp_matches(extraction_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$')
                    THEN try_cast(extraction_date AS TIMESTAMP) END DESC NULLS LAST,
               title DESC NULLS LAST) AS rn
    FROM raw_articles) WHERE rn = 1 AND title IS NOT NULL),
w AS (
  SELECT url, list_distinct(list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{Nd}]+'),
                                        lambda x: x <> '')) AS ws
  FROM l)
SELECT a.url AS url_a, b.url AS url_b,
       len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) AS similarity
FROM w a JOIN w b ON a.url < b.url
WHERE len(a.ws) > 0 AND len(b.ws) > 0
  AND len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) >= 0.8
"""

