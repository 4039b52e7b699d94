"""Draws, license scans and ranked search against brute force. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.llm import importance, jobs, licenses, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
# Columns with the names that the operators use themselves.
DOCS = "doc_id long, text string, rank string, score string, weight string, text_ string, matches string, n_words string"
FOLDERS = pytest.mark.parametrize("table", ["sf0001", "odd"])


def documents(spark, texts):
    return spark.createDataFrame([(i, t, *["clash"] * 6) for i, t in enumerate(texts)], DOCS)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def odd_texts():
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "漢字" * 90, "x" * 70, "MIT", "License", "ſ"]
    texts = [None, "", " \n\t", "...", "one", "MIT\x00License", "mit-license mit license, MIT LICENSE", "w1 " * 3000]
    texts += [chance.choice([" ", ", ", "\n"]).join(chance.choices(vocabulary, k=chance.randrange(1, 80))) for _ in range(150)]
    return texts + texts[-30:]


def draw(texts, target, percent=5, least=20):
    """texts: pairs of key and text. The n_features, weight, score and rank of each, as a multiset with its key."""

    def buckets(text):
        held = words(text)
        return [zlib.crc32(" ".join(held[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(held) - n + 1)]

    found = [(key, buckets(text), len(words(text))) for key, text in texts]
    s, t = Counter(b for _, held, _ in found for b in held), Counter(b for text in target for b in buckets(text))
    size, aim = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in s}
    rows = []
    for key, held, count in found:
        weight = sum(gain[b] for b in held)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), count))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0], 0)) for r in rows)


def drawn(frame):
    return sorted((*r[:4], r[4] or 0) for r in frame.collect())


@FOLDERS
def test_draw_of_given_documents(spark, table, request):
    folder = request.getfixturevalue(table)
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = draw([tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in items.collect()])
    assert drawn(jobs.benchmark_like_documents(spark, folder)) == want


def test_draw_of_odd_texts(spark):
    texts = odd_texts()
    docs, target = documents(spark, texts), ["w1 w2 w3", None, "", "É x"]
    found = importance.resample(docs, documents(spark, target), percent=40)
    assert drawn(found) == draw(list(enumerate(texts)), target, percent=40)
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert importance.resample(docs, docs.limit(0), percent=100).where("rank is not null").count() == sum(len(words(t)) >= 20 for t in texts)
    repeated = importance.resample(docs.withColumn("doc_id", F.lit(None).cast("string")), docs, percent=50)
    able = sum(len(words(t)) >= 20 for t in texts)
    assert sorted(r[0] for r in repeated.where("rank is not null").select("rank").collect()) == list(range(1, able // 2 + 1))


@pytest.mark.parametrize("k", [0, 1, 2, 500, 1999, 2000])
def test_kth_smallest(spark, k):
    chance = random.Random(k)
    values = [(chance.randrange(300), chance.choice("abc")) for _ in range(2000)]
    rows = spark.createDataFrame(values, "a long, b string").select(F.struct("a", "b").alias("value"))
    found = importance.kth_smallest(rows, "value", k, pivots=4)
    assert (found is None) if not k else rows.select(found).first()[0] == sorted(values)[k - 1]


def licensed(text):
    """Number of words, places of the phrases, and their labels."""
    held = words(text)
    found = [(i, label) for i in range(len(held)) for label, phrase in licenses.FAMILIES if held[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(held), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


@FOLDERS
def test_license_phrases_of_given_documents(spark, table, request):
    folder = request.getfixturevalue(table)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.license_scan(spark, folder).collect()
    assert sorted((r[0], str(r[1:6])) for r in found) == sorted((r.doc_id, str(licensed(r.text))) for r in texts)


def test_licenses_of_odd_texts(spark):
    texts = odd_texts()
    found = {r[0]: tuple(r)[1:6] for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [licensed(t) for t in texts]
    assert licenses.find_licenses(documents(spark, texts).limit(0)).count() == 0


def test_matches_inside_others_do_not_count(spark):
    cases = {
        "SPDX-License-Identifier: Apache-2.0": ("", "apache-2.0", 1.0),
        "// Licensed under the Apache License,\n// Version 2.0 (the License)": ("apache", "apache,apache-2.0", 0.9),
        "GNU Lesser General Public License v3": ("gpl", "gpl,lgpl-3.0", 0.8),
        "see the general public license": ("gpl", "gpl", 0.5),
        "CC BY-NC-SA 4.0, not CC-BY 4.0": ("", "cc-by-4.0,cc-by-nc-sa-4.0", 0.8),
        "MIT License. " * 4000 + "Mozilla Public License 2.0": ("mit", "mit,mpl-2.0", 0.8),
        "permission is denied, submit licenses": ("", "", 0.0),
    }
    rows = licenses.find_licenses(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [(r.base_labels, r.labels, r.score) for r in rows] == list(cases.values())


def test_every_signature_needs_its_keyword(spark):
    """Each rule matches some text that holds its keyword as a word: the simplest text that its pattern allows."""
    for rule in licenses.signatures():
        simple = rule["pattern"]
        simple = simple.replace("v?", "")
        while re.search(r"\(\?:[^()]*\)\??", simple):
            simple = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], simple)
        options = [o.replace("[sc]", "s").strip() for o in simple.split("|")]
        assert any(re.fullmatch(rule["pattern"], re.sub(" +", " ", o)) and rule["keyword"] in o.split() for o in options), rule


def best(texts, queries, k=10):
    held = [(key, Counter(words(text))) for key, text in texts]
    size, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df, rows = Counter(term for _, c in held for term in c), []
    for item, text in queries:
        found = []
        for key, c in held:
            m = 10 + 90 * sum(c.values()) * size // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text)) & set(c)
            )
            found += [(-score, key)] * (score > 0)
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@FOLDERS
def test_search_of_given_documents(spark, table, request):
    folder = request.getfixturevalue(table)
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    want = best(*([tuple(r) for r in t.collect()] for t in (docs.select("doc_id", "text"), items.select("item_id", "text"))))
    assert sorted(map(tuple, jobs.benchmark_search(spark, folder).collect())) == want


@pytest.mark.parametrize("postings,few", [(1 << 20, 32), (50, 1), (700, 4)])
def test_search_of_odd_texts(spark, monkeypatch, postings, few):
    """Slices and intervals of any size give the same result, in one task, with many equal scores."""
    monkeypatch.setattr(search, "SLICE", postings)
    monkeypatch.setattr(search, "FEW", few)
    texts, asked = odd_texts(), ["w1 w2 w3", None, "", "É x unknown", "MIT license", "w1 w1"]
    docs = documents(spark, texts).coalesce(1)
    queries = documents(spark, asked).withColumnRenamed("doc_id", "item_id")
    for size in (4 << 20, 8):
        found = search.best_texts(docs, queries, k=7, block_bytes=size)
        assert sorted(map(tuple, found.collect())) == best(list(enumerate(texts)), list(enumerate(asked)), 7)
    assert search.best_texts(docs.limit(0), queries).count() == search.best_texts(docs, queries.limit(0)).count() == 0
