"""A bigram language model in Elias-Fano tries, trained and queried over the whole corpus.

Texts are encoded once into blocks: a list of word hashes, frequent ones first, and, per word, its place in that list.
Blocks first learn how often their words occur in all training texts. Then each block asks about its
distinct word pairs. A pair is a 64-bit code whose upper part stands for its context and whose lower part
for the word in that context. Codes are dealt to shards by their lower part, so the successors of a
frequent context are spread over all shards. A shard stores the quantised smoothed probabilities of all
pairs seen in training in a trie, and answers every block by successor search inside the context.
Probabilities are smoothed with the base distribution of single words:
p(w | v) = (c(v w) + strength * p(w)) / (c(v) + strength). A block works out those of unseen pairs itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from feedmart.llm.words import hashed_words, mix, pack, pieces, unpack
from feedmart.session import written

#: Stands for the end of a text, and for its beginning as a context.
END = np.uint64(0x5851F42D4C957F2D)
CONTEXT_BITS = 24
LOWER_BITS = np.uint64(64 - CONTEXT_BITS)
LOWER = np.uint64((1 << (64 - CONTEXT_BITS)) - 1)
#: Steps of a stored log10 probability. They are rounded down, so no probability exceeds 1.
STEPS = 1 << 26


def codes(context: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of n-grams: the context's group above, the word in that very context below."""
    return (mix(context) >> LOWER_BITS << LOWER_BITS) | (mix(words + mix(context ^ END)) & LOWER)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as positive integers, down to about 1e-63."""
    return (1 + np.ceil(-np.log10(np.minimum(probabilities, 1.0)) * STEPS)).clip(1, 2**32 - 1).astype(np.uint32)


def restore(found: np.ndarray) -> np.ndarray:
    """Log10 probabilities."""
    return (1.0 - found) / STEPS


class Ones:
    """A row of bits that finds its n-th one."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    def select(self, n: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.before, n, "right") - 1
        rest, word, place = n - self.before[at], self.words[at], at * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower = np.bitwise_count(word & np.uint64((1 << width) - 1))
            up = rest >= lower
            rest, place = rest - lower * up, place + width * up
            word = np.where(up, word >> np.uint64(width), word)
        return place


class EliasFano:
    """A sorted array of integers: low bits stored plainly, high bits as the places of ones in a bit row."""

    def __init__(self, values: np.ndarray, limit: int):
        self.size = len(values)
        self.shift = np.uint64(min(63, max(0, (limit // max(1, self.size)).bit_length() - 1)))
        self.mask = (np.uint64(1) << self.shift) - np.uint64(1)
        width = next(w for w in (8, 16, 32, 64) if self.shift <= w)
        self.low = (values & self.mask).astype(f"u{width // 8}")
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros((int(high[-1] if self.size else 0) + self.size + 64) // 64 * 64, bool)
        bits[high + np.arange(self.size)] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones, self.zeros = Ones(words), Ones(~words)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return ((self.ones.select(at) - at).astype(np.uint64) << self.shift) | self.low[at].astype(np.uint64)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part: the ones before the zero that ends the part below."""
        zero = np.minimum(high, self.zeros.before[-1]) - 1
        return np.where(zero < 0, 0, self.zeros.select(np.maximum(zero, 0)) - zero)

    def find(self, values: np.ndarray, begin: np.ndarray | int = 0, end: np.ndarray | int | None = None) -> np.ndarray:
        """The place of each value between `begin` and `end`, or -1."""
        high, low = (values >> self.shift).astype(np.int64), (values & self.mask).astype(self.low.dtype)
        first = np.maximum(self._below(high), begin)
        last = stop = np.minimum(self._below(high + 1), self.size if end is None else end)
        while (first < last).any():
            middle = (first + last) // 2
            less = (first < last) & (self.low[np.minimum(middle, self.size - 1)] < low)
            first, last = np.where(less, middle + 1, first), np.where(less, last, np.minimum(middle, last))
        inside = first < stop
        inside[inside] = self.low[first[inside]] == low[inside]
        return np.where(inside, first, -1)


class Trie:
    """Contexts, monotone pointers to their successors, successors, and a quantised value for each."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        contexts, starts = np.unique(grams >> LOWER_BITS, return_index=True)
        self.contexts = EliasFano(contexts, 1 << CONTEXT_BITS)
        self.pointers = EliasFano(np.append(starts, len(grams)).astype(np.uint64), max(1, len(grams)))
        owner = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(starts, len(grams))))
        #: Successors count on from one context to the next, which keeps the level sorted.
        self.successors = EliasFano((owner << LOWER_BITS) | (grams & LOWER), max(1, len(contexts)) << int(LOWER_BITS))
        self.values = values

    def search(self, grams: np.ndarray) -> np.ndarray:
        """Values of codes, 0 for unseen ones."""
        out = np.zeros(len(grams), self.values.dtype)
        context = self.contexts.find(grams >> LOWER_BITS)
        known = np.flatnonzero(context >= 0)
        context = context[known]
        begin, end = self.pointers[context].astype(np.int64), self.pointers[context + 1].astype(np.int64)
        at = self.successors.find((context.astype(np.uint64) << LOWER_BITS) | (grams[known] & LOWER), begin, end)
        out[known[at >= 0]] = self.values[at[at >= 0]]
        return out


def _encode(docs: DataFrame, key: str, text: str, held_out: Column) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in pieces(whole, "text_"):
                words, firsts = hashed_words(batch.column("text_"))
                flat = np.insert(words, firsts[1:], END)
                vocabulary, places = np.unique(flat, return_inverse=True)
                # Frequent words get the small numbers, which pack best.
                frequent = np.argsort(-np.bincount(places), kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]),
                        pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0)),
                        pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("held_")),
                        pa.array([pack(np.diff(firsts).astype(np.int64) + 1)]),
                        pa.array([pack(vocabulary[frequent])]),
                        pa.array([pack(np.argsort(frequent)[places].astype(np.uint32))]),
                    ],
                    ["block", "keys", "held", "lengths", "vocabulary", "places"],
                )
                number += 1

    schema = StructType(
        [
            StructField("block", LongType()),
            StructField("keys", ArrayType(docs.schema[key].dataType)),
            StructField("held", ArrayType(BooleanType())),
            *[StructField(n, BinaryType()) for n in ("lengths", "vocabulary", "places")],
        ]
    )
    rows = docs.select(docs[key], docs[text].alias("text_"), held_out.alias("held_"))
    return rows.mapInArrow(run, schema)


class Block:
    """One block of texts, unpacked, with its vocabulary sorted."""

    def __init__(self, row: dict):
        stored = unpack(row["vocabulary"], np.uint64)
        order = np.argsort(stored)
        self.vocabulary = stored[order]
        self.places = np.argsort(order)[unpack(row["places"], np.uint32)]
        self.lengths = unpack(row["lengths"], np.int64)
        self.train = np.repeat(~np.array(row["held"], bool), self.lengths)

    def pairs(self) -> None:
        """Find the sorted codes of all word pairs, the pair of each token, and the two words of each pair."""
        self.before = np.empty_like(self.places)
        self.before[1:] = self.places[:-1]
        self.before[:1] = np.searchsorted(self.vocabulary, END)
        pairs, at = np.unique(self.before * len(self.vocabulary) + self.places, return_inverse=True)
        context, word = np.divmod(pairs, len(self.vocabulary))
        self.grams, first, place = np.unique(codes(self.vocabulary[context], self.vocabulary[word]), return_index=True, return_inverse=True)
        self.pair, self.context, self.word = place[at], context[first], word[first]


def _dealt(grams: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """The shards that codes belong to, with the places of their codes in order."""
    shard = (grams & LOWER) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    names, starts = np.unique(shard[order], return_index=True)
    return list(zip(names.tolist(), np.split(order, starts[1:])))


def _gathered(grams: np.ndarray, shards: int, replies: list[dict], kind: type) -> np.ndarray:
    """The replies of all shards, in the order of the codes."""
    out, places = np.zeros(len(grams), kind), dict(_dealt(grams, shards))
    for reply in replies:
        out[places[reply["shard"]]] = unpack(reply["found"], kind)
    return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _messages(block: int, grams: np.ndarray, shards: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each shard that has codes of the block, so never more rows than codes."""
    for shard, own in _dealt(grams, shards):
        data = {"codes": pack(np.diff(grams[own], prepend=np.uint64(0)))} | {n: pack(c[own].astype(np.uint64)) for n, c in columns.items()}
        yield pa.RecordBatch.from_pylist([{"shard": shard, "block": block} | data], ASKED if len(columns) == 1 else ASKED_PAIRS)


ASKED = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())])
ASKED_PAIRS = ASKED.append(pa.field("contexts", pa.binary())).append(pa.field("words", pa.binary()))


def _codes(asked: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(unpack(c.as_py(), np.uint64), dtype=np.uint64) for c in asked["codes"]]


def _numbers(asked: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([unpack(c.as_py(), np.uint64) for c in asked[name]]).astype(np.int64)


def _count_words(asked: pa.Table) -> pa.Table:
    """Add up one shard's words over all blocks, and tell each block the counts of its own."""
    codes_ = _codes(asked)
    words, at = np.unique(np.concatenate(codes_), return_inverse=True)
    totals = np.zeros(len(words), np.int64)
    np.add.at(totals, at, _numbers(asked, "counts"))
    replies = [pack(totals[part]) for part in np.split(at, np.cumsum([len(c) for c in codes_])[:-1])]
    first = np.arange(len(codes_)) == 0
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "found": pa.array(replies, pa.binary()),
            "tokens": pa.array(np.where(first, totals.sum(), 0), pa.int64()),
            "words": pa.array(np.where(first, (totals > 0).sum(), 0), pa.int64()),
        }
    )


def score_texts(
    docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", strength: float = 20.0, shards_per_block: float = 1.0
) -> DataFrame:
    """Score every whole text with a model of the texts that `held_out` leaves for training.

    Returns per row `key`, `held_out`, `n_tokens` (words and one end), `n_known` (seen in training),
    `train_tokens`, `base_score` (smoothed single words) and `score`, both log10 probabilities of the
    text. A null or empty text is one end. Counts come from all training texts; repeated rows count
    each. An empty table gives an empty result."""
    blocks = written(_encode(docs, key, text, F.coalesce(held_out, F.lit(False))), "lm-blocks")
    shards = max(8, int(blocks.count() * shards_per_block))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            counts = np.bincount(block.places[block.train], minlength=len(block.vocabulary))
            yield from _messages(row["block"], block.vocabulary, shards, counts=counts)

    asked = blocks.mapInArrow(ask_words, "shard int, block long, codes binary, counts binary")
    answer = "block long, shard int, found binary"
    counted = written(asked.groupBy("shard").applyInArrow(_count_words, f"{answer}, tokens long, words long"), "lm-words")
    totals = counted.agg(F.sum("tokens"), F.sum("words")).first()
    n, v = int(totals[0] or 0), int(totals[1] or 0)

    def share(counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (n + 0.5 * (v + 1))

    def smoothed(pairs: np.ndarray | int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (pairs + strength * share(words)) / (contexts + strength)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            block.pairs()
            known = _gathered(block.vocabulary, shards, row["word_replies"], np.int64)
            counts = np.bincount(block.pair[block.train], minlength=len(block.grams))
            # Only pairs that the block learns from need the counts of their words.
            contexts, words = known[block.context] * (counts > 0), known[block.word] * (counts > 0)
            yield from _messages(row["block"], block.grams, shards, counts=counts, contexts=contexts, words=words)

    def answer_pairs(asked: pa.Table) -> pa.Table:
        """Build one shard's trie from all training texts, and search it for each block."""
        codes_, counts = _codes(asked), _numbers(asked, "counts")
        seen = counts > 0
        grams, first, at = np.unique(np.concatenate(codes_)[seen], return_index=True, return_inverse=True)
        sums = np.bincount(at, counts[seen], len(grams))
        trie = Trie(grams, quantise(smoothed(sums, _numbers(asked, "contexts")[seen][first], _numbers(asked, "words")[seen][first])))
        found = pa.array([pack(trie.search(c)) for c in codes_], pa.binary())
        return pa.table({"block": asked["block"], "shard": asked["shard"], "found": found})

    def replies(answers: DataFrame, name: str) -> DataFrame:
        return answers.groupBy("block").agg(F.collect_list(F.struct("shard", "found")).alias(name))

    informed = blocks.join(replies(counted, "word_replies"), "block")
    # Both uses of the informed blocks have the same columns and run in one query, so they share one shuffle.
    asked = informed.mapInArrow(ask_pairs, "shard int, block long, codes binary, counts binary, contexts binary, words binary")
    answers = asked.groupBy("shard").applyInArrow(answer_pairs, answer)
    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds = [BooleanType(), LongType(), LongType(), LongType(), DoubleType(), DoubleType()]
    schema = StructType([docs.schema[key], *[StructField(a, b) for a, b in zip(names, kinds)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(_rows([batch.drop_columns(["keys"])])):
                block = Block(row)
                block.pairs()
                known = _gathered(block.vocabulary, shards, row["word_replies"], np.int64)
                found = _gathered(block.grams, shards, row["pair_replies"], np.uint32)
                unseen = np.log10(smoothed(0, known[block.context], known[block.word]))
                model = np.where(found > 0, restore(found), unseen)
                starts = np.concatenate(([0], np.cumsum(block.lengths)[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("keys")[i].values,
                        batch.column("held")[i].values,
                        pa.array(block.lengths),
                        pa.array(np.add.reduceat(known[block.places] > 0, starts, dtype=np.int64)),
                        pa.array(np.full(len(block.lengths), n)),
                        pa.array(np.add.reduceat(np.log10(share(known))[block.places], starts)),
                        pa.array(np.add.reduceat(model[block.pair], starts)),
                    ],
                    [key, *names],
                )

    return informed.join(replies(answers, "pair_replies"), "block").mapInArrow(run, schema)
