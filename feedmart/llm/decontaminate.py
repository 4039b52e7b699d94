"""Find benchmark items inside training texts with a BM25 index and block-max WAND.

The items, cut into segments of at most `CELL` words, are the indexed documents; every passage of two
cells of every text is a query. Term weights are divided by the segment's own total, so a score is the
share of the segment that a passage holds; how rare a term is counts over all items. The largest weight of each term, over all segments and per
block of segments, bounds what a passage can reach; most passages and blocks are left out by these
bounds alone, and only the rest are scored. Each hit is then verified by shared word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedmart.llm.words import LOWER, hash_all, pieces, text_bytes, windows, word_spans
from feedmart.session import written

CELL = 48
BLOCKS = 16
K1, B = 1.2, 0.75
PLAIN = LOWER.copy()
PLAIN[[i for i in range(33, 127) if not chr(i).isalnum()]] = 32


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words without ASCII punctuation."""
    data, offsets = text_bytes(column)
    plain = PLAIN[data]
    starts, ends, firsts = word_spans(plain, offsets)
    return hash_all(plain, starts, ends), firsts


def held(part: np.ndarray, words: np.ndarray, size: int) -> float | None:
    """The share of a part's runs of `size` words that a text holds too; a shorter part is one run."""
    size = min(size, len(part))
    return float(np.isin(windows(part, size), windows(words, size)).mean()) if size else None


def _split(column: pa.Array) -> list[np.ndarray]:
    words, firsts = _words(column)
    return [words[a:b] for a, b in zip(firsts, firsts[1:])]


def _segments(questions: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """The cells of each question, with its number."""
    return [(i, q[a : a + CELL]) for i, q in enumerate(questions) for a in range(0, len(q), CELL)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments per term of each block of items; under the term 0, all segments and their words."""
    for batch in batches:
        blocks = batch.column("block_").to_numpy()
        cells = _segments(_split(batch.column("q_")))
        for block in np.unique(blocks):
            own = [c for i, c in cells if blocks[i] == block]
            terms, counts = np.unique(np.concatenate([np.unique(c) for c in own] or [np.empty(0, np.uint64)]), return_counts=True)
            terms, counts = np.append(terms, np.uint64(0)).view(np.int64), np.append(counts, len(own))
            words = np.append(np.zeros(len(terms) - 1, np.int64), sum(map(len, own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(terms), block, np.int64)), pa.array(terms), pa.array(counts), pa.array(words)], ["block_", "term", "n", "words"]
            )


class ItemIndex:
    """Inverted index of one block of items, with term maxima per block of segments.

    `terms` are the block's sorted terms and `df` the segments of all items that hold each; `total` and
    `mean` are the number of all segments and their mean length."""

    def __init__(self, questions: pa.Array, answers: pa.Array, terms: np.ndarray, df: np.ndarray, total: int, mean: float):
        self.questions, self.answers = _split(questions), _split(answers)
        segments = _segments(self.questions)
        self.item = np.array([i for i, _ in segments], np.int64)
        lengths = np.array([len(s) for _, s in segments], float)
        owner = np.repeat(np.arange(len(segments)), lengths.astype(int))
        flat = np.concatenate([s for _, s in segments]) if segments else np.empty(0, np.uint64)
        self.terms, at = terms, np.searchsorted(terms, flat)
        pairs, tf = np.unique(at * max(1, len(segments)) + owner, return_counts=True)
        term, segment = np.divmod(pairs, max(1, len(segments)))
        idf = np.log(1 + (total - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, mean))
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[segment])
        weight /= np.bincount(segment, weight, len(segments))[segment]
        # Segments of like largest weight share a block, so that short ones don't keep all blocks open.
        largest = np.zeros(len(segments))
        np.maximum.at(largest, segment, weight)
        rank = np.argsort(np.argsort(largest, kind="stable"))
        self.item = self.item[np.argsort(rank)]
        self.width = -(-max(1, len(segments)) // BLOCKS)
        block, self.place = np.divmod(rank[segment], self.width)
        order = np.lexsort((term, block))
        term, block, self.place, self.weight = term[order], block[order], self.place[order], weight[order]
        self.start = np.searchsorted(block * len(self.terms) + term, np.arange(BLOCKS * len(self.terms) + 1))
        self.block_max = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.block_max, (term, block), self.weight)

    def search(self, passage: np.ndarray, term: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Passages, items and scores of at least `least`, from the sorted distinct terms of each passage."""
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(first):
            return
        numbers = passage[first]
        row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(passage))))
        reach = np.add.reduceat(self.block_max[term], first) >= least * 0.999
        for block in np.flatnonzero(reach.any(axis=0)):
            used = reach[row, block]
            at, start = row[used], block * len(self.terms) + term[used]
            counts = self.start[start + 1] - self.start[start]
            postings = np.repeat(self.start[start] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            cells = np.repeat(at, counts) * self.width + self.place[postings]
            found, where = np.unique(cells, return_inverse=True) if self.width * len(first) > 1 << 24 else (None, cells)
            scores = np.bincount(where, self.weight[postings])
            good = np.flatnonzero(scores >= least)
            at, place = np.divmod(good if found is None else found[good], self.width)
            yield numbers[at], self.item[block * self.width + place], scores[good]


def _hits(index: ItemIndex, words: np.ndarray, firsts: np.ndarray, least: float) -> Iterator[tuple]:
    at = np.searchsorted(index.terms, words)
    at[at == len(index.terms)] = 0
    known = index.terms[at] == words
    lengths = np.diff(firsts)
    first_cell = np.concatenate(([0], np.cumsum(-(-lengths // CELL))))
    owner = np.repeat(np.arange(len(lengths)), lengths)[known]
    cell = first_cell[owner] + (np.flatnonzero(known) - firsts[owner]) // CELL
    earlier = cell > first_cell[owner]
    keys = np.unique(np.concatenate((cell, cell[earlier] - 1)) * len(index.terms) + np.concatenate((at[known], at[known][earlier])))
    for passages, items, scores in index.search(*np.divmod(keys, len(index.terms)), least):
        docs = np.searchsorted(first_cell, passages, "right") - 1
        yield from zip(docs.tolist(), items.tolist(), scores.tolist())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    least: float = 0.6,
    overlap: float = 0.5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Every pair of a text and a benchmark item that it holds: `key`, `item_key`, `score`,
    `question_overlap`, `answer_overlap`.

    A pair counts when a passage scores at least `least` for a segment of the item, and the text holds
    at least the share `overlap` of the question's 5-word sequences and, if there is an answer, of its
    3-word sequences. Items are indexed in blocks of about `block_bytes` of text. One block at a time is
    sent to all tasks, and its pairs are written, so that any number of items can be searched. Null and empty texts and items match nothing;
    repeated rows and items are found each, pairs of equal keys once per row."""
    spark = docs.sparkSession
    answers = F.col(answer) if answer else F.lit(None)
    known = items.select(F.col(item_key), F.col(question).cast("string").alias("q_"), answers.cast("string").alias("a_")).where("q_ is not null")
    size = known.agg(F.sum(F.octet_length("q_") + F.coalesce(F.octet_length("a_"), F.lit(0)))).first()[0] or 0
    blocks = 1 + size // block_bytes
    names = (key, item_key, "score", "question_overlap", "answer_overlap")
    schema = StructType([docs.schema[key], items.schema[item_key], *[StructField(n, DoubleType()) for n in names[2:]]])
    texts = docs.select(docs[key], docs[text].alias("text_"))
    known = known.withColumn("block_", F.pmod(F.xxhash64("q_"), F.lit(blocks)))
    counted = known.select("block_", "q_").mapInArrow(_term_counts, "block_ long, term long, n long, words long")
    counted = written(counted.groupBy("block_", "term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")), "item-terms")
    everywhere = counted.groupBy("term").agg(F.sum("n").alias("df"), F.sum("words").alias("words"))
    sizes = everywhere.where("term = 0").first()
    total, mean = (sizes.df, sizes.words / max(1, sizes.df)) if sizes else (0, 0.0)
    terms = written(counted.where("term <> 0").select("block_", "term").join(everywhere, "term").select("block_", "term", "df"), "item-terms")
    found = None
    for i in range(blocks):
        table = known.where(F.col("block_") == i).toArrow().combine_chunks()
        columns = [table[c].combine_chunks() for c in (item_key, "q_", "a_")]
        own = terms.where(F.col("block_") == i).toArrow()
        names_, df = own["term"].to_numpy().view(np.uint64), own["df"].to_numpy()
        order = np.argsort(names_)
        shared = spark.sparkContext.broadcast((columns[0], ItemIndex(columns[1], columns[2], names_[order], df[order], total, mean)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            keys, index = shared.value
            for whole in batches:
                for batch in pieces(whole, "text_", 8 << 20):
                    words, firsts = _words(batch.column("text_"))
                    pairs: dict[tuple[int, int], float] = {}
                    if len(index.terms) and len(words):
                        for doc, item, score in _hits(index, words, firsts, least):
                            pairs[doc, item] = max(score, pairs.get((doc, item), 0.0))
                    rows = []
                    for (doc, item), score in sorted(pairs.items()):
                        own = words[firsts[doc] : firsts[doc + 1]]
                        q, a = held(index.questions[item], own, 5), held(index.answers[item], own, 3)
                        if q >= overlap and (a is None or a >= overlap):
                            rows.append((doc, item, min(score, 1.0), q, a))
                    docs_, items_, *numbers = zip(*rows) if rows else ([],) * 5
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(docs_, pa.int64())),
                            keys.take(pa.array(items_, pa.int64())),
                            *[pa.array(x, pa.float64()) for x in numbers],
                        ],
                        list(names),
                    )

        part = written(texts.mapInArrow(run, schema), "leaks")
        shared.unpersist()
        found = part if found is None else found.unionByName(part)
    return found
