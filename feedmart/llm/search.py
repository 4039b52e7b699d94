"""Ranked lexical search: the best texts for each query, by BM25 in whole numbers.

Tasks index slices of the texts. Each term of the queries has a posting list of texts and impacts in each
slice, and sparse tables tell the highest impact of any stretch of a list at once. A query starts with one
interval that holds all texts of the slice; the sum of its terms' highest impacts there bounds every score
inside. The interval of the highest bound is opened first: the text where its greatest impact lies is
scored, and the stretches on both sides become intervals of their own. Intervals that can't reach the
query's k-th best score so far are never opened. Texts of like length lie side by side in a slice, as their
impacts, and so the bounds, are alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feedmart.llm.words import LETTERS, hash_all, pieces, text_bytes, word_spans
from feedmart.session import written

#: Postings of a slice; a sparse table takes 4 bytes a posting for each doubling of the longest list.
SLICE = 1 << 20
#: Intervals of so few texts are scored outright, and so many intervals of each query are opened at a time.
FEW, WIDTH = 32, 8


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of each text's first one, with their number last."""
    data, offsets = text_bytes(column)
    data = LETTERS[data]
    starts, ends, firsts = word_spans(data, offsets)
    return hash_all(data, starts, ends), firsts


def _stretches(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of several stretches, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Queries:
    """The distinct terms of each query, as places in the sorted vocabulary of all queries."""

    def __init__(self, column: pa.Array):
        words, firsts = terms(column)
        self.vocabulary, places = np.unique(words, return_inverse=True)
        size = max(1, len(self.vocabulary))
        owner = np.repeat(np.arange(len(column)), np.diff(firsts))
        query, self.term = np.divmod(np.unique(owner * size + places), size)
        self.first = np.searchsorted(query, np.arange(len(column) + 1))
        self.count = np.diff(self.first)

    def occurrences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of each term's occurrences in each text, and the number of all its words."""
        words, firsts = terms(column)
        places = np.searchsorted(self.vocabulary, words)
        places[places == len(self.vocabulary)] = 0
        known = self.vocabulary[places] == words if len(self.vocabulary) else np.zeros(len(words), bool)
        owner = np.repeat(np.arange(len(column)), np.diff(firsts))[known]
        pairs, counts = np.unique(owner * max(1, len(self.vocabulary)) + places[known], return_counts=True)
        text, term = np.divmod(pairs, max(1, len(self.vocabulary)))
        return text, term, counts, np.diff(firsts)


class Slice:
    """Posting lists over texts in order of length, with tables of the highest impact of any stretch."""

    def __init__(self, queries: Queries, text: np.ndarray, term: np.ndarray, impact: np.ndarray, lengths: np.ndarray):
        self.queries, self.size = queries, len(lengths)
        self.text = np.argsort(lengths, kind="stable")
        place = np.empty_like(self.text)
        place[self.text] = np.arange(self.size)
        keys = term * self.size + place[text]
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order]
        longest = int(np.bincount(term).max(initial=1))
        self.highest = [np.arange(len(keys), dtype=np.int32)]
        for half in (1 << k for k in range(longest.bit_length() - 1)):
            left, right = self.highest[-1][:-half], self.highest[-1][half:]
            self.highest.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def _postings(self, query: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval and each term of its query: the interval, and the term's postings there."""
        counts = self.queries.count[query]
        owner = np.repeat(np.arange(len(query)), counts)
        base = self.queries.term[_stretches(self.queries.first[query], counts)] * self.size
        low, high = np.searchsorted(self.keys, base + begin[owner]), np.searchsorted(self.keys, base + end[owner])
        filled = high > low
        return owner[filled], low[filled], high[filled]

    def bounds(self, query: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of the terms' highest impacts in each interval, and the place of the greatest of them."""
        owner, low, high = self._postings(query, begin, end)
        level = np.frexp(high - low)[1] - 1
        best = np.empty(len(low), np.int64)
        for k in np.unique(level):
            use = np.flatnonzero(level == k)
            left, right = self.highest[k][low[use]], self.highest[k][high[use] - (1 << int(k))]
            best[use] = np.where(self.impact[left] >= self.impact[right], left, right)
        bound, split = np.zeros((2, len(query)), np.int64)
        np.add.at(bound, owner, self.impact[best])
        order = np.argsort(self.impact[best], kind="stable")
        split[owner[order]] = self.keys[best[order]] % self.size
        return bound, split

    def scores(self, query: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, place and score of all texts in the intervals that hold a term."""
        owner, low, high = self._postings(query, begin, end)
        posting = _stretches(low, high - low)
        cells = np.repeat(query[owner], high - low) * self.size + self.keys[posting] % self.size
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        total = np.add.reduceat(self.impact[posting[order]], first) if len(first) else np.empty(0, np.int64)
        return *np.divmod(cells[first], self.size), total

    def search(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, text and score of all texts that may be among a query's best. `best` holds the highest
        scores found for each query, lowest first, and takes in those found here."""
        query = np.flatnonzero(self.queries.count)
        begin, end = np.zeros(len(query), np.int64), np.full(len(query), self.size)
        bound, split = self.bounds(query, begin, end)
        found = [np.empty((3, 0), np.int64)]
        while True:
            open_ = np.flatnonzero((bound >= best[query, 0]) & (bound > 0))
            if not len(open_):
                break
            open_ = open_[np.lexsort((-bound[open_], query[open_]))]
            turn = np.arange(len(open_)) - np.searchsorted(query[open_], query[open_])
            now, later = open_[turn < WIDTH], open_[turn >= WIDTH]
            few = end[now] - begin[now] <= FEW
            q, a, b, s = query[now], begin[now], end[now], split[now]
            scored = np.array(self.scores(q, np.where(few, a, s), np.where(few, b, s + 1)))
            found.append(scored[:, scored[2] >= best[scored[0], 0]])
            _raise(best, found[-1][0], found[-1][2])
            q, a, b, s = q[~few], a[~few], b[~few], s[~few]
            parts = np.concatenate((q, q)), np.concatenate((a, s + 1)), np.concatenate((s, b))
            parts = [p[parts[2] > parts[1]] for p in parts]
            new = (*parts, *self.bounds(*parts))
            query, begin, end, bound, split = (np.concatenate((x[later], y)) for x, y in zip((query, begin, end, bound, split), new))
        query, place, score = np.concatenate(found, axis=1)
        last = score >= best[query, 0]
        return query[last], self.text[place[last]], score[last]


def _first_of_each(query: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """The first `count` rows of each query in the given order, which sorts by query first."""
    turn = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[turn < count]


def _raise(best: np.ndarray, query: np.ndarray, score: np.ndarray) -> None:
    """Take new scores into each query's highest ones."""
    top = _first_of_each(query, np.lexsort((-score, query)), best.shape[1])
    rows, at = np.unique(query[top], return_inverse=True)
    new = np.zeros((len(rows), best.shape[1]), best.dtype)
    new[at, np.arange(len(top)) - np.searchsorted(query[top], query[top])] = score[top]
    best[rows] = np.sort(np.concatenate((best[rows], new), axis=1))[:, -best.shape[1] :]


def _statistics(texts: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """How many texts hold a word, all their words, and the texts that hold each term of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value[1]
        counts = np.zeros(len(queries.vocabulary) + 2, np.int64)
        for whole in batches:
            for batch in pieces(whole, "text_"):
                _, term, _, lengths = queries.occurrences(batch.column("text_"))
                counts[:-2] += np.bincount(term, minlength=len(counts) - 2)
                counts[-2:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    counts = np.zeros(len(shared.value[1].vocabulary) + 2, np.int64)
    for term, n in texts.select("text_").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _search_block(texts: DataFrame, shared, k: int, schema: StructType) -> DataFrame:
    """The best texts of each slice for each query, and some that only seemed to be among them."""
    held, length, df = _statistics(texts, shared)
    weights = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value
        best = np.zeros((len(names), k), np.int64)

        def searched(parts: list[tuple]) -> pa.RecordBatch:
            shift = np.cumsum([0] + [len(p[0]) for p in parts])
            keys = pa.concat_arrays([p[0] for p in parts])
            text = np.concatenate([p[1] + by for p, by in zip(parts, shift)])
            term, count, lengths = (np.concatenate([p[i] for p in parts]) for i in (2, 3, 4))
            norm = 10 + 90 * lengths * held // max(1, length)
            impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[text]))
            query, text, score = Slice(queries, text, term, impact, lengths).search(best)
            rank = pc.rank(keys, null_placement="at_end", tiebreaker="first").to_numpy()
            top = _first_of_each(query, np.lexsort((rank[text], -score, query)), k)
            return pa.RecordBatch.from_arrays(
                [pa.array(query[top].astype(np.int32)), names.take(pa.array(query[top])), keys.take(pa.array(text[top])), pa.array(score[top])],
                schema.names,
            )

        parts, postings = [], 0
        for whole in batches:
            for batch in pieces(whole, "text_"):
                parts.append((batch.column(0), *queries.occurrences(batch.column("text_"))))
                postings += len(parts[-1][1])
                if postings > SLICE:
                    yield searched(parts)
                    parts, postings = [], 0
        if parts:
            yield searched(parts)

    return texts.mapInArrow(run, schema)


def best_texts(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    k: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """For each row of `queries`, its `k` best rows of `docs`: `query_key`, `rank` from 1, `key`, `score`.

    Equal scores go to the smaller key, null keys last. Texts without a term of the query are never listed,
    so null and empty texts and queries find nothing. Repeated rows count each, on both sides. Queries are
    searched in blocks of about `block_bytes` of text, each sent to all tasks and released afterwards."""
    spark = docs.sparkSession
    texts = docs.select(docs[key], docs[text].alias("text_"))
    asked = queries.select(queries[query_key], queries[query_text].cast("string").alias("text_")).where("text_ is not null")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text_"))).first()[0] or 0) // block_bytes
    schema = StructType([StructField("query_", IntegerType()), queries.schema[query_key], docs.schema[key], StructField("score", LongType())])
    schema = StructType([StructField(name, f.dataType) for name, f in zip(("query_", "asked_", "key_", "score"), schema)])
    order = Window.partitionBy("query_").orderBy(F.desc("score"), F.asc_nulls_last("key_"))
    found = None
    for i in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("text_"), F.lit(blocks)) == i).toArrow().combine_chunks()
        names, column = (table[c].combine_chunks() for c in table.column_names)
        shared = spark.sparkContext.broadcast((names, Queries(column)))
        hits = _search_block(texts, shared, k, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = written(hits, "found-texts")
        shared.unpersist()
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("asked_").alias(query_key), "rank", F.col("key_").alias(key), "score")
