"""Exact Jaccard join of texts by their word shingles, grouped into classes of linked texts.

Equal sets are joined first and stand for one. Shingles are ordered from rare to frequent; similar sets
must share one of the first few, so only those enter the index. The lists of the index are sorted by set
size and hold each set's position, and whole stretches that size or position rule out are skipped.

Relations between sets spare the rest. First each set is compared with a few neighbours of its lists;
sets found similar form a class. A later set then derives its answers from its class: only lists that
still hold several classes are searched, and only for pairs between classes. Every pair that could link
two classes is compared in full, so no link between classes is lost, while a group of thousands of near
copies needs a number of comparisons in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedmart.llm.words import hashed_words, mix, pack, pieces, unpack, windows
from feedmart.operators.graph import linked_components
from feedmart.session import written

#: Shingle frequencies are counted in so many cells; any order keeps the join exact.
CELLS = 1 << 20
SLICE = 1 << 14
#: Shingles of all texts per shard of the index, and bits of the map of wanted sets.
SHARD = 5_000_000
BITS = 1 << 26
#: Similar sets must share more than one in so many of their shingles among the indexed ones.
SHARED = 20
#: Sets that each set is first compared with, at most.
PICKS = 8


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; all words as one if there are fewer; none without words."""
    words, firsts = hashed_words(column)
    runs = windows(words, size)
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield windows(words[a:b], b - a) if b > a else np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One number for a set: sums of mixed members, which do not depend on their order."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA0761D6478BD642F))) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _read_sets(docs: DataFrame, key: str, text: str, size: int) -> tuple[DataFrame, np.ndarray]:
    """Per row its key, set and set size; and how often shingles of each cell occur in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        names = [key, "set", "n_shingles", "slice", "cells"]
        for whole in batches:
            for batch in pieces(whole, "text_"):
                ids, sizes, every = [], [], []
                for s in shingle_sets(batch.column("text_"), size):
                    ids.append(set_id(s) if len(s) else None)
                    sizes.append(len(s))
                    every.append(s)
                cells += np.bincount((np.concatenate(every) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
                none = pa.nulls(batch.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none, pa.nulls(batch.num_rows, pa.binary())], names
                )
        parts = CELLS // SLICE
        yield pa.RecordBatch.from_arrays(
            [
                pa.nulls(parts, key_type),
                pa.nulls(parts, pa.int64()),
                pa.nulls(parts, pa.int64()),
                pa.array(range(parts), pa.int32()),
                pa.array([pa.compress(c.tobytes(), "zstd", asbytes=True) for c in cells.reshape(parts, SLICE)], pa.binary()),
            ],
            names,
        )

    key_type = to_arrow_type(docs.schema[key].dataType)
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, set long, n_shingles long, slice int, cells binary"
    both = written(docs.select(docs[key], docs[text].alias("text_")).mapInArrow(run, schema), "shingle-sets")

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(pa.decompress(c.as_py(), SLICE * 8, "zstd", asbytes=True), np.int64) for c in group["cells"])
        return pa.table({"slice": group["slice"][:1], "cells": pa.array([total.tobytes()], pa.binary())})

    sums = both.where("slice is not null").select("slice", "cells").groupBy("slice").applyInArrow(add, "slice int, cells binary")
    cells = np.zeros((CELLS // SLICE, SLICE), np.int64)
    for row in sums.collect():
        cells[row["slice"]] = np.frombuffer(row["cells"], np.int64)
    return both.where("slice is null").select(key, "set", "n_shingles"), cells.ravel()


def _index(docs: DataFrame, text: str, size: int, percent: int, cells: np.ndarray, shards: int) -> DataFrame:
    """The lists of shingles that more than one set has in front: `shingle`, `set`, `size`, `position`."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(cells, 2**32 - 1).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for whole in batches:
            for batch in pieces(whole, "text_"):
                rows: dict[int, tuple[np.ndarray, int]] = {}
                for s in shingle_sets(batch.column("text_"), size):
                    if len(s) and (own := set_id(s)) not in rows:
                        front = len(s) - -(-percent * len(s) // 100) + 1 + len(s) // SHARED
                        rank = (often[(s % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(32)) | (s >> np.uint64(32))
                        rows[own] = s[np.argsort(rank, kind="stable")[:front]], len(s)
                if not rows:
                    continue
                fronts = [f for f, _ in rows.values()]
                lengths = np.array([len(f) for f in fronts])
                shingles = np.concatenate(fronts)
                place = np.arange(len(shingles)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                owner = np.repeat(np.arange(len(rows), dtype=np.uint32), lengths)
                order = np.lexsort((shingles, shingles % np.uint64(shards)))
                shingles, owner, place = shingles[order], owner[order], place[order].astype(np.uint32)
                cuts = np.searchsorted(shingles % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64))
                ids, sizes = np.array(list(rows), np.int64), np.array([n for _, n in rows.values()], np.int64)
                for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        sets, at = np.unique(owner[a:b], return_inverse=True)
                        parts = (np.diff(shingles[a:b], prepend=np.uint64(0)), at.astype(np.uint32), place[a:b], ids[sets], sizes[sets])
                        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *[pa.array([pack(x)]) for x in parts]], names)

    def merge(group: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for row in group.to_pylist():
            at = unpack(row["owner"], np.uint32)
            found = (np.cumsum(unpack(row["shingles"], np.uint64), dtype=np.uint64), unpack(row["sets"], np.int64)[at],
                     unpack(row["sizes"], np.int64)[at], unpack(row["place"], np.uint32).astype(np.int64))
            for column, values in zip(columns, found):
                column.append(values)
        shingle, sets, sizes, place = map(np.concatenate, columns)
        order = np.lexsort((sets, shingle))
        shingle, sets, sizes, place = shingle[order], sets[order], sizes[order], place[order]
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (sets[1:] != sets[:-1]))
        shingle, sets, sizes, place = shingle[new], sets[new], sizes[new], place[new]
        same = np.append(False, shingle[1:] == shingle[:-1])
        several = same | np.append(same[1:], False)
        return pa.table({"shingle": shingle.view(np.int64)[several], "set": sets[several], "size": sizes[several], "position": place[several]})

    names = ["shard", "shingles", "owner", "place", "sets", "sizes"]
    entries = docs.select(docs[text].alias("text_")).mapInArrow(
        run, "shard int, shingles binary, owner binary, place binary, sets binary, sizes binary"
    )
    return entries.groupBy("shard").applyInArrow(merge, "shingle long, set long, size long, position long")


def _promising(lists: DataFrame, percent: int) -> DataFrame:
    """Leave out sets that share too few of their first shingles with any others to be similar to one.

    Of two similar sets' first shingles, more than one in `SHARED` of the smaller set are common to both.
    Sets that fall away shorten lists, which can rule out more; any number of rounds leaves every link.
    Adds `common`, the first shingles left, and `most`, the shingles that a partner can share at most if
    its own first shingles reach as far in the common order."""
    by_set, by_shingle = Window.partitionBy("set"), Window.partitionBy("shingle")
    for _ in range(2):
        lists = lists.withColumn("common", F.count(F.lit(1)).over(by_set)).where(f"common > size div {SHARED}")
        lists = lists.withColumn("sets", F.count(F.lit(1)).over(by_shingle)).where("sets > 1")
    # First shingles that no other set has among its own are missing from partners whose first ones reach as far.
    front = F.expr(f"size - ceil({percent} * size / 100) + 1 + size div {SHARED}")
    return written(lists.drop("sets").withColumn("most", F.col("size") - front + F.col("common")), "promising-lists")


def _neighbours(lists: DataFrame, percent: int) -> DataFrame:
    """A few pairs for each set: the set of a list that has most in common with others, and a random one."""
    by_shingle = Window.partitionBy("shingle")
    centre = F.max(F.struct(F.col("common") / F.col("size"), F.struct("set", "size").alias("n"))).over(by_shingle)
    beside = F.lag(F.struct("set", "size")).over(by_shingle.orderBy(F.xxhash64("shingle", "set")))
    near = lists.withColumns({"centre": centre, "beside": beside})
    near = near.select("shingle", "set", "size", F.explode(F.array("centre.n", "beside")).alias("n"))
    near = near.where(f"set <> n.set and 100 * least(size, n.size) >= {percent} * greatest(size, n.size)")
    picks = [f(F.struct(F.xxhash64("shingle", "n.set", F.lit(i)), "n.set"))["set"] for i in range(PICKS // 2) for f in (F.min, F.max)]
    chosen = near.groupBy("set").agg(F.array(*picks).alias("near")).select("set", F.explode("near").alias("near"))
    return chosen.select(F.least("set", "near").alias("a"), F.greatest("set", "near").alias("b")).distinct()


def _between_classes(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different classes that sizes, positions and common first shingles allow."""
    several = lists.groupBy("shingle").agg(F.min("class").alias("c"), F.max("class").alias("d")).where("c <> d").select("shingle")
    left = lists.join(several, "shingle")
    # Sets of these sizes share a least number of shingles, so one of them lies among the first
    # size - least + 1 of either set. `most` holds for the set whose first shingles end first, so for one of both.
    enough = f">= {percent} * (x.size + y.size)"
    least = f"((x.size + y.size) * {percent} + {99 + percent}) div {100 + percent}"
    fits = (
        f"x.shingle = y.shingle and x.set < y.set and x.class <> y.class and (100 + {percent}) * greatest(x.most, y.most) {enough}"
        f" and x.position <= x.size - ({least}) and y.position <= y.size - ({least})"
    )
    pairs = left.alias("x").join(left.alias("y"), F.expr(fits)).groupBy(F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    counted = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.first("x.size").alias("s"),
        F.first("y.size").alias("t"),
        F.max("x.position").alias("i"),
        F.max("y.position").alias("j"),
    )
    # Shingles before the last common one that aren't common are missing from the other set.
    reach = f"(100 + {percent}) * (n + least(s - i, t - j) - 1) >= {percent} * (s + t)"
    return counted.where(reach).select("a", "b")


def _members(docs: DataFrame, text: str, size: int, lists: DataFrame) -> DataFrame:
    """`set` and `shingles` of the sets in `lists`, read from the texts again.

    A bitmap of fixed size tells which texts may be needed, so that no others are sent on."""
    bit = F.pmod("set", F.lit(BITS)) + 1
    marks = lists.groupBy(F.bitmap_bucket_number(bit).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    wanted = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in marks.toLocalIterator():
        wanted[row["b"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for whole in batches:
            for batch in pieces(whole, "text_"):
                found: dict[int, bytes] = {}
                for s in shingle_sets(batch.column("text_"), size):
                    if len(s) and marked[(at := (own := set_id(s)) % BITS) >> 3] >> (at & 7) & 1:
                        found[own] = s.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["set", "shingles"])

    members = docs.select(docs[text].alias("text_")).mapInArrow(run, "set long, shingles binary")
    return members.groupBy("set").agg(F.first("shingles").alias("shingles"))


def _similar(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` of sets whose shingles are similar enough, compared in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = members.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    y = members.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def similar_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: `key`, `n_shingles` and `component_id`, the smallest key reachable over links.

    Two texts link when their sets of `size`-word shingles share at least `percent` per cent of their
    union. Texts without words have no shingles and link with nothing, so their component is their own
    key. Repeated rows and equal texts link with each other."""
    sets, cells = _read_sets(docs, key, text, size)
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    lists = _promising(written(_index(docs, text, size, percent, cells, 8 + total // SHARD), "shingle-lists"), percent)
    members = written(_members(docs, text, size, lists), "shingle-members")

    first = written(_neighbours(lists, percent), "first-pairs")
    links = written(_similar(first, members, percent), "first-links")
    classes = linked_components(links, "a", "b").select(F.col("node").alias("set"), "component")
    placed = lists.join(classes, "set", "left").withColumn("class", F.coalesce("component", "set")).drop("component")
    pairs = written(_between_classes(written(placed, "classed-lists"), percent).join(first, ["a", "b"], "left_anti"), "more-pairs")
    links = links.union(written(_similar(pairs, members, percent), "more-links"))
    final = linked_components(links, "a", "b").select(F.col("node").alias("set"), "component")
    joined = written(sets.join(final, "set", "left").withColumn("class", F.coalesce("component", "set")).select(key, "n_shingles", "class"), "set-classes")
    smallest = joined.where("class is not null").groupBy("class").agg(F.min(key).alias("first_"))
    return joined.join(smallest, "class", "left").select(key, "n_shingles", F.coalesce("first_", key).alias("component_id"))
