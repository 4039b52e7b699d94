"""Quality filtering with a learned decision list over text statistics.

`text_statistics` measures every whole text. `learn_rules` fits an ordered list of short threshold
conjunctions to labelled statistics by sequential covering: a rule is grown condition by condition on
two thirds of the rows left, pruned on the other third, and the rows it covers are removed before the
next one. `decision` turns the list into one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.llm.words import SPACE, hash_all, mix, pieces, text_bytes, windows, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTER = (np.arange(256) & 0xC0) != 0x80
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars_all", "n_short_words")
#: Statistics that conditions may test, as ratios, so that they don't just follow a text's length.
RATIOS = {
    "symbol_share": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word": ("word_chars", "n_words"),
    "short_share": ("n_short_words", "n_words"),
}
Rule = tuple[tuple[str, bool, float], ...]


def _counts(column: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets)
    hashes = hash_all(data, starts, ends, fold=False)
    n_words = np.diff(firsts)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    owner = np.repeat(np.arange(len(n_words)), n_words)
    repeated = np.zeros(len(hashes), bool)
    if len(hashes) >= 5:
        whole = owner[4:] == owner[: len(owner) - 4]
        keys = mix(windows(hashes, 5) + owner[: len(owner) - 4].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))[whole]
        _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        found = np.flatnonzero(whole)[counts[at] > 1]
        for i in range(5):
            repeated[found + i] = True
    lines, repeats = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
    raw = data.tobytes()
    for i in np.flatnonzero(n_words):
        filled = [x for x in raw[offsets[i] : offsets[i + 1]].split(b"\n") if x.strip()]
        lines[i], repeats[i] = len(filled), len(filled) - len(set(filled))
    short = np.bincount(owner[(ends - starts) <= 2], minlength=len(n_words))
    return [
        n_words, total(CHARACTER[data] & ~SPACE[data]), total(SYMBOLS[data]), repeats,
        np.bincount(owner[repeated], minlength=len(n_words)), lines, total(CHARACTER[data]), short,
    ]


def text_statistics(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The named columns and the counts of `COUNTS` for the whole text of every row; all 0 for null or empty.

    `n_repeat_words` counts words in 5-word windows that occur twice or more in the text, the first
    included; `n_dup_lines` counts lines with a word that equal an earlier line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text_", 4 << 20):
                counts = [pa.array(c.astype(np.int64)) for c in _counts(batch.column("text_"))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], [*columns, *COUNTS])

    schema = StructType([*[docs.schema[c] for c in columns], *[StructField(c, LongType()) for c in COUNTS]])
    return docs.select(*columns, docs[text].alias("text_")).mapInArrow(run, schema)


def with_ratios(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({k: F.coalesce(F.try_divide(a, b), F.lit(0.0)) for k, (a, b) in RATIOS.items()})


def _holds(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    return reduce(np.logical_and, [(values[n] > t) if up else (values[n] <= t) for n, up, t in rule], np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the largest information gain until the rule covers only bad rows."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, choice = 1e-9, None
        for name, column in values.items():
            order = np.argsort(column[inside], kind="stable")
            v, b = column[inside][order], bad[inside][order]
            cuts = np.flatnonzero(v[1:] > v[:-1])
            below_p, below_n = np.cumsum(b)[cuts], np.cumsum(~b)[cuts]
            for up, cp, cn in ((False, below_p, below_n), (True, p - below_p, n - below_n)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(cp > 0, cp * (np.log2(cp / (cp + cn)) - np.log2(p / (p + n))), 0.0)
                if len(gain) and gain.max() > best:
                    at = int(gain.argmax())
                    best, choice = gain[at], (name, up, float((v[cuts[at]] + v[cuts[at] + 1]) / 2))
        if choice is None:
            break
        rule = (*rule, choice)
        inside = _holds(rule, values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """The shortest front part of the rule with the best precision on rows it wasn't grown on."""

    def precision(part: Rule) -> tuple[float, int]:
        hit = _holds(part, values)
        return (bad[hit].sum() + 1) / (hit.sum() + 2), int(hit.sum())

    scored = [(precision(rule[:k]), -k) for k in range(1, len(rule) + 1)]
    (value, support), k = max(scored, default=((0.0, 0), 0))
    return rule[:-k] if k else (), value, support


def learn_rules(
    labelled: DataFrame, label: str = "quality", sample: int = 50_000, precision: float = 0.9, conditions: int = 4, seed: int = 1
) -> list[Rule]:
    """Learn when to reject a text, from rows of `label` (0: bad) with the columns of `with_ratios`.

    Fitting takes the `sample` rows that come first in a seeded order, which bounds what reaches the
    driver; rows without a label are left out. Without any bad row there is no rule."""
    rows = labelled.where(F.col(label).isNotNull())
    names = [*RATIOS, "n_words"]
    order = F.xxhash64(*names, F.lit(seed))
    table = rows.select(F.col(label).alias("label_"), *names, order.alias("order_")).orderBy("order_", "label_").limit(sample).toArrow()
    values = {n: table[n].to_numpy().astype(float) for n in names}
    bad = table["label_"].to_numpy() == 0
    rules: list[Rule] = []
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    while bad[left & ~held].any():
        grow, prune = left & ~held, left & held
        grown = _grow({n: v[grow] for n, v in values.items()}, bad[grow], conditions)
        rule, value, support = _prune(grown, {n: v[prune] for n, v in values.items()}, bad[prune])
        if not rule or value < precision or support < 5:
            break
        rules.append(rule)
        left &= ~_holds(rule, values)
    return rules


def decision(rules: list[Rule]) -> Column:
    """An ordered conditional expression: false for the first rule that holds, true if none does."""
    out = None
    for rule in rules:
        holds = reduce(Column.__and__, [(F.col(n) > t) if up else (F.col(n) <= t) for n, up, t in rule])
        out = F.when(holds, False) if out is None else out.when(holds, False)
    return F.lit(True) if out is None else out.otherwise(True)


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def verdict(rules: list[Rule]) -> Column:
    """Whether base and learned rules keep a row of `with_ratios`."""
    return ~base_failed() & decision(rules)


def fit_to_labels(measured: DataFrame, labels: DataFrame, key: str = "doc_id", **options) -> list[Rule]:
    """Learn from the labelled rows that the base rules let pass; see `learn_rules`.

    Labels of unknown documents are ignored, and so are those that contradict each other."""
    known = labels.where("quality is not null").groupBy(F.col(key).alias("k_"))
    known = known.agg(F.min("quality").alias("quality"), F.max("quality").alias("most_")).where("quality = most_")
    return learn_rules(measured.where(~base_failed()).join(known, F.col(key) == F.col("k_")), **options)
