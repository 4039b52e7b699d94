"""Draw the texts that look most like a target corpus: importance resampling over hashed word runs.

Every run of one to three words falls into a bucket by its CRC-32. How much more often the target fills
a bucket than the corpus does is the bucket's gain, and a text weighs the sum of its gains. Gumbel noise
that depends on the key alone turns the highest weights into a random draw without replacement.

The draw sorts only what it takes. A distributed quickselect finds the last key that belongs to it: random
pivots cut the candidates, one exact count says in which part the k-th key lies, and the search goes on
there. Winners alone are then sorted, by ranges of keys, and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.words import LETTERS, pieces, text_bytes, word_spans
from feedmart.session import written

LONGEST_RUN = 3
#: Words of more bytes get their checksum one by one.
SHORT = 40
POSITION_BITS = 33


def _through(table: np.ndarray, sums: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
    """Apply a linear step to checksums: one lookup for each of their four bytes, from `start` on."""
    out = table.take(start + (sums & 255))
    for byte in range(1, 4):
        out ^= table.take(start + ((sums >> 8 * byte & 255) + 256 * byte))
    return out


def _zero_tables() -> tuple[np.ndarray, np.ndarray]:
    """What 0, 1, ... `SHORT` zero bytes do to a checksum, and what 2^k of them do."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0xEDB88320), one >> 1)
    places = (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).ravel()
    few, doubled = [places], [one[places & 255] ^ (places >> 8)]
    while len(few) <= SHORT:
        few.append(_through(doubled[0], few[-1]))
    while len(doubled) < 40:
        doubled.append(_through(doubled[-1], doubled[-1]))
    return np.concatenate(few), np.array(doubled)


ZEROS, DOUBLED_ZEROS = _zero_tables()


def followed(sums: np.ndarray, following: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of both parts and the length of the second."""
    out = _through(ZEROS, sums, np.minimum(lengths, SHORT) << 10)
    long = np.flatnonzero(lengths > SHORT)
    for k in range(int(lengths.max(initial=0) - SHORT).bit_length() if len(long) else 0):
        use = long[(lengths[long] - SHORT) >> k & 1 == 1]
        out[use] = _through(DOUBLED_ZEROS[k], out[use])
    return out ^ following


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word: one byte of all words at a time, longest words first."""
    order = np.argsort((SHORT + 1 - np.minimum(lengths, SHORT + 1)).astype(np.uint8), kind="stable")
    at, size = starts[order], lengths[order]
    sums = np.full(len(order), 0xFFFFFFFF, np.uint32)
    step, shorter = DOUBLED_ZEROS[0, :256], -size
    begin = int(np.count_nonzero(size > SHORT))
    for i in range(int(size[begin]) if begin < len(size) else 0):
        part = slice(begin, int(np.searchsorted(shorter, -i)) if i else len(size))
        state = sums[part]
        sums[part] = step[(state ^ data[at[part] + i]) & 255] ^ (state >> 8)
    sums = ~sums
    for i in range(begin):
        sums[i] = zlib.crc32(data[at[i] : at[i] + size[i]].tobytes())
    out = np.empty_like(sums)
    out[order] = sums
    return out


def run_buckets(column: pa.Array, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For runs of 1, 2 and 3 words, the bucket of the run that starts at each word; and each text's first
    word, with the number of words last. Runs that would leave their text have no meaning."""
    data, offsets = text_bytes(column)
    data = LETTERS[data]
    starts, ends, firsts = word_spans(data, offsets)
    lengths = ends - starts
    runs = [checksums(data, starts, lengths)]
    spaced = followed(np.full(len(starts), zlib.crc32(b" "), np.uint32), runs[0], lengths)
    for size in range(1, LONGEST_RUN):
        longer = runs[-1].copy()
        count = max(0, len(starts) - size)
        longer[:count] = followed(longer[:count], spaced[size:], lengths[size:] + 1)
        runs.append(longer)
    return [run % np.uint32(buckets) for run in runs], firsts


def _stops(firsts: np.ndarray, size: int) -> np.ndarray:
    """For each text, the word after the last one that starts a run of `size` words."""
    return np.maximum(firsts[:-1], firsts[1:] - size + 1)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Each task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in pieces(whole, "text_"):
                runs, firsts = run_buckets(batch.column("text_"), buckets)
                for size, found in enumerate(runs, 1):
                    inside = np.ones(len(found), bool)
                    for k in range(1, size):
                        inside[np.maximum(firsts[1:] - k, 0)[firsts[1:] >= k]] = False
                    counts += np.bincount(found[inside], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    for bucket, runs in texts.mapInArrow(run, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares that target and corpus have in each bucket, in thousandths."""
    corpus_size, target_size = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    ratios = ((t + 1.0) * corpus_size / ((s + 1.0) * target_size) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str) -> DataFrame:
    """`key`, `n_words`, `n_features` and `weight` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text_"):
                runs, firsts = run_buckets(batch.column("text_"), len(gains))
                features, weight = np.zeros((2, batch.num_rows), np.int64)
                for size, found in enumerate(runs, 1):
                    sums = np.concatenate(([0], np.cumsum(gains[found])))
                    stops = _stops(firsts, size)
                    features += stops - firsts[:-1]
                    weight += sums[stops] - sums[firsts[:-1]]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (np.diff(firsts), features, weight))], names)

    names = [key, "n_words", "n_features", "weight"]
    schema = StructType([docs.schema[key], *[StructField(name, LongType()) for name in names[1:]]])
    return docs.select(docs[key], docs[text].alias("text_")).mapInArrow(run, schema)


def _value(value: tuple, order: Column, schema: StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(value, schema)])


def kth_smallest(rows: DataFrame, order: str, k: int, pivots: int = 32) -> Column | None:
    """The k-th smallest value (from 1) of the struct column `order`, as a literal; None if k is 0.

    Each round takes up to `pivots` random values from the candidates, counts exactly how many
    candidates lie between, and at, these values, and keeps the part that holds the k-th."""
    if k < 1:
        return None
    schema = rows.schema[order].dataType
    place, left, turn = F.col(order), rows, 0
    while True:
        turn += 1
        chance = F.xxhash64(F.lit(turn), place)
        picked = left.groupBy(F.pmod(chance, F.lit(pivots))).agg(F.min_by(place, F.xxhash64(chance)).alias("value"))
        values = [_value(r, place, schema) for r in picked.agg(F.array_sort(F.collect_set("value"))).first()[0]]
        cuts = F.array(*values)
        part = F.size(F.filter(cuts, lambda cut: cut < place)).alias("part")
        counts = left.groupBy(part, F.exists(cuts, lambda cut: cut == place).alias("at_cut")).count()
        for part, at_cut, count in sorted(map(tuple, counts.collect())):
            if count >= k:
                break
            k -= count
        if at_cut:
            return values[part]
        if part:
            left = left.where(place > values[part - 1])
        if part < len(values):
            left = left.where(place < values[part])


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their `rank` from 1 in the given order: sorted by ranges, each range counted once."""
    placed = written(rows.orderBy(*order).withColumn("at_", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("range_", F.shiftright("at_", POSITION_BITS))
    earlier = Window.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("range_").count().select("range_", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before_"))
    position = F.col("at_") - F.shiftleft("range_", POSITION_BITS)
    return placed.join(F.broadcast(before), "range_").withColumn("rank", F.col("before_") + position + 1).drop("at_", "range_", "before_")


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    buckets: int = 10_000,
) -> DataFrame:
    """Per row of `docs`: `key`, `n_features`, `weight`, `score`, and `rank` if the row is drawn.

    `percent` of the texts of at least `least_words` words are drawn, those of the highest scores; equal
    scores go to the smaller key, null keys last. A null or empty text has no features and weight 0, and
    so has every text if there is no target. Repeated rows count each. A seed draws the same rows again."""
    gains = bucket_gains(*(bucket_counts(t.select(t[c].alias("text_")), buckets) for t, c in ((docs, text), (target, target_text))))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    order = F.struct((-F.col("score")).alias("score"), F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))
    scored = written(weigh(docs, gains, key, text).withColumn("score", F.col("weight") + noise), "scored").withColumn("order_", order)
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    last = kth_smallest(able, "order_", drawn)
    won = (F.col("n_words") >= least_words) & (F.col("order_") <= last) if last is not None else F.lit(False)
    columns = [key, "n_features", "weight", "score"]
    winners = ranked(scored.where(won), ["order_", "weight", "n_features"])
    # Rows that repeat the last key may be more than the draw has room for.
    places = winners.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))
    return places.unionByName(scored.where(~won).select(*columns, F.lit(None).cast("long").alias("rank")))
