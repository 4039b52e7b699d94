"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An unseen one scores by the
longest of its character n-grams that training has seen, from `LONGEST` characters down to one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedmart.session import written

WORD = regex.compile(r"\p{L}+")
LONGEST = 5
#: Unseen words whose scores a task remembers before it starts afresh.
REMEMBERED = 500_000


class WordModel:
    """Log frequencies per language of words, and of the n-grams of those words."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: i for i, lang in enumerate(self.languages)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place)))
        grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place)))
        for lang, word, n in counts:
            words[word][place[lang]] += n
        for word, row in words.items():
            for gram in self.grams(word):
                grams[gram] += row
        self.words = self._logs(words)
        self.grams_by_size = self._logs(grams)

    @staticmethod
    def grams(word: str) -> set[str]:
        marked = f" {word} "
        return {marked[i : i + n] for n in range(1, LONGEST + 1) for i in range(len(marked) - n + 1)}

    @staticmethod
    def _logs(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        if not table:
            return {}
        rows = np.array(list(table.values()))
        logs = np.log((rows + 0.1) / (rows.sum(axis=0) + 0.1 * len(rows)))
        logs -= logs.mean(axis=1, keepdims=True)
        return dict(zip(table, logs.astype(np.float32)))

    def back_off(self, word: str) -> np.ndarray:
        marked = f" {word} "
        for n in range(LONGEST, 0, -1):
            found = [g for i in range(len(marked) - n + 1) if (g := self.grams_by_size.get(marked[i : i + n])) is not None]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages), np.float32)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 6_000, vocabulary: int = 15_000) -> WordModel:
    """Count words per language in labelled texts.

    The fit takes about `sample` whole texts of each language, drawn by a hash of the text, and keeps the
    `vocabulary` most frequent words of each; both bound the model whatever the size of the corpus, and rare
    languages learn as well as frequent ones."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("t_"), F.col(lang).alias("l_"))
    sizes = known.groupBy("l_").agg(F.count(F.lit(1)).alias("texts"))
    drawn = F.pmod(F.xxhash64("t_"), F.lit(1 << 40)) * F.col("texts") < F.lit(float(sample)) * (1 << 40)
    known = known.join(F.broadcast(sizes), "l_").where(drawn)
    words = known.select("l_", F.explode(F.split(F.lower("t_"), r"[^\p{L}]+")).alias("w_")).where("w_ <> ''")
    counts = written(words.groupBy("l_", "w_").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    turn = F.row_number().over(Window.partitionBy("l_").orderBy(F.desc("n"), "w_"))
    kept = counts.withColumn("turn_", turn).where(F.col("turn_") <= vocabulary).select("w_").distinct()
    return WordModel([tuple(row) for row in counts.join(kept, "w_", "left_semi").select("l_", "w_", "n").collect()])


def identify(docs: DataFrame, model: WordModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: `key`, `lang_pred` and `score`, the share of the best language (0 to 1) by the mean
    evidence of a word, counted for up to 20 words. `und` with score 0 for a null text and one without
    letters. Of equal languages the first in the order of their names wins."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, len(model.languages)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, width = shared.value
        known = dict(zip(model.words, range(len(model.words))))
        rows = np.zeros((len(known) + REMEMBERED, width), np.float32)
        if known:
            rows[: len(known)] = np.array(list(model.words.values()))
        first = len(known)
        places = dict(known)

        def judge(value: str | None) -> tuple[str, float]:
            nonlocal places
            words = WORD.findall(value.lower()) if value else []
            if not words or not width:
                return "und", 0.0
            total, at = np.zeros(width), 0
            while at < len(words):
                part = words[at : at + 100_000]
                new = [w for w in set(part) if w not in places]
                if len(places) + len(new) > first + REMEMBERED:
                    places = dict(known)
                    new = [w for w in set(part) if w not in places]
                for w in new:
                    rows[len(places)] = model.back_off(w)
                    places[w] = len(places)
                total += rows[np.fromiter(map(places.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=np.float64)
                at += len(part)
            best = int(total.argmax())
            margins = (total - total[best]) * (min(len(words), 20) / len(words))
            return model.languages[best], float(1 / np.exp(margins).sum())

        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column("text_")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [key, "lang_pred", "score"],
            )

    schema = StructType([docs.schema[key], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(docs[key], docs[text].alias("text_")).mapInArrow(run, schema)


def remainder(key: str, parts: int) -> Column:
    """crc32 of a key as text, modulo `parts`: a split that every run and system can repeat."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts
