"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from feedmart.functions import keyword_sentiment, parse_instant, surrogate_key
from feedmart.functions.keys import hash32_key
from feedmart.functions.measures import money, whole_number


def test_composite_keys_keep_parts_apart(spark):
    df = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), (None, "x"), ("x", None), (None, None)], "t string, s string"
    )
    keys = [r.k for r in df.select(surrogate_key("t", "s").alias("k")).collect()]
    assert len(set(keys)) == 5
    assert all(k is not None and k >= 0 for k in keys)


def test_wide_keys_separate_what_31_bit_hashes_merge(spark):
    df = spark.createDataFrame([("p9244",), ("p127386",)], "post_id string")
    wide = {r.k for r in df.select(surrogate_key("post_id").alias("k")).collect()}
    narrow = {r.k for r in df.select(hash32_key("post_id").alias("k")).collect()}
    assert len(wide) == 2
    assert len(narrow) == 1


def test_instants_are_strict_iso(spark):
    texts = [
        "2024-03-01T23:30:00-02:00",
        "2024-01-05T10:00:00Z",
        "2024-01-05T10:00:00.250Z",
        "2024-02-30T10:00:00Z",
        "2024-01-05",
        "unknown",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_instant("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2024, 3, 2, 1, 30)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 0)
    assert got[2] == dt.datetime(2024, 1, 5, 10, 0, 0, 250000)
    assert got[3:] == [None] * 5


def test_sentiment_is_a_case_sensitive_substring(spark):
    texts = ["positive outlook", "negative, then positive", "negative", "Positive", "nonpositive", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.s for r in df.select(keyword_sentiment("d").alias("s")).collect()]
    assert got == [1, 1, -1, 0, 1, 0]


def test_money_rounds_half_away_from_zero_from_shortest_form(spark):
    rows = [
        ((1.005, None),),
        ((None, 42000),),
        ((41000.555, None),),
        ((-2.375, None),),
        ((0.00001234, None),),
        ((None, None),),
    ]
    df = spark.createDataFrame(rows, "v struct<double: double, long: bigint>")
    got = [r.m for r in df.select(money("v", 19).alias("m")).collect()]
    text = [None if g is None else str(g) for g in got]
    assert text == ["1.01", "42000.00", "41000.56", "-2.38", "0.00", None]


def test_volume_drops_fractions(spark):
    rows = [((None, 1500),), ((2500.7, None),), ((None, 5_000_000_000),)]
    df = spark.createDataFrame(rows, "v struct<double: double, long: bigint>")
    got = [r.w for r in df.select(whole_number("v").alias("w")).collect()]
    assert got == [1500, 2500, 5_000_000_000]
