"""Token counts of whole texts for a byte-level BPE tokenizer file.

Huge texts are encoded as overlapping chunks with offsets. Where two neighbouring encodings both
start a word piece (the unit that BPE never merges across), everything after that point depends only
on the text after it, so the encodings are spliced there. If an overlap holds no common start, it is
doubled until it does or until one chunk covers the other. Memory is thus bounded by the chunk size,
not by the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from feedmart.llm.words import pieces

#: A space between white space and white space (or the end) may join the run before it.
JOINED_SPACE = re.compile(r"(?<=\s) (?!\S)")
#: Word counts remembered by a task before it starts afresh; about 100 bytes each.
REMEMBERED = 500_000
ENCODED_AT_ONCE = 2_000


class Encoded:
    """The tokens of text[begin:end]: their starts in the text, and which of them start a word piece."""

    def __init__(self, tokenizer: Tokenizer, text: str, begin: int, end: int):
        found = tokenizer.encode(text[begin:end], add_special_tokens=False)
        self.begin, self.end = begin, end
        self.length = len(found.ids)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        self.first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        self.starts = np.array([a for a, _ in found.offsets], np.int64)[self.first] + begin

    def tokens_before(self, position: int) -> int:
        return int(self.first[np.searchsorted(self.starts, position)])


def count_long(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of one text, from overlapping chunks spliced at common word-piece starts.

    The last characters of a chunk decide nothing, as the text after them could still change their
    pieces: a special string may be cut, or a run of white space may go on."""
    margin = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    left = Encoded(tokenizer, text, 0, min(len(text), chunk))
    total, cut = 0, 0
    while left.end < len(text):
        begin, wide = left.end - overlap, overlap
        right = Encoded(tokenizer, text, begin, min(len(text), begin + chunk))
        while True:
            common = np.intersect1d(left.starts, right.starts)
            common = common[(common > cut) & (common < left.end - margin)]
            if len(common) or left.end == len(text):
                break
            wide *= 2
            left = Encoded(tokenizer, text, left.begin, min(len(text), begin + wide))
            if left.end > right.end:
                right = Encoded(tokenizer, text, begin, min(len(text), left.end + overlap))
        if not len(common):
            break
        at = int(common[0])
        total += left.tokens_before(at) - left.tokens_before(cut)
        left, cut = right, at
    return total + left.length - left.tokens_before(cut)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether a space after a word always starts a new piece, as in plain byte-level tokenizers."""
    kind = str(tokenizer.pre_tokenizer)
    return tokenizer.normalizer is None and kind.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in kind


class WordCounts:
    """Numbers of tokens of texts, cut before spaces that follow a word; each new word is encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def sizes(self, parts: list[str]) -> Iterator[int]:
        for i in range(0, len(parts), ENCODED_AT_ONCE):
            yield from map(len, self.tokenizer.encode_batch_fast(parts[i : i + ENCODED_AT_ONCE], add_special_tokens=False))

    def count(self, texts: list[str]) -> list[int]:
        split = [text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({word for _, *rest in split for word in rest}.difference(self.known))
        self.known.update(zip(new, self.sizes([" " + word for word in new])))
        heads = self.sizes([head for head, *_ in split])
        return [head + sum(map(self.known.__getitem__, rest)) for head, (_, *rest) in zip(heads, split)]


def count_tokens(
    docs: DataFrame,
    tokenizer_json: str,
    key: str = "doc_id",
    text: str = "text",
    chunk: int = 65_536,
    overlap: int = 1_024,
) -> DataFrame:
    """Per row of `docs`: `key`, `n_bytes` (UTF-8) and `n_tokens` of the whole text.

    `tokenizer_json` is the content of a tokenizers file. No begin, end or other special token is
    added; special strings inside a text count as the library counts them by default. A null or empty
    text has 0 of both; repeated rows are counted each. Texts of up to `chunk` characters are cut
    before spaces that follow a word, where a piece always starts, so that a word seen before need
    not be encoded again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core; more threads in each only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        by_word = _splits_at_spaces(tokenizer)
        counts = WordCounts(tokenizer)

        def count(value: str) -> int:
            if len(value) > chunk:
                return count_long(tokenizer, value, chunk, overlap)
            return len(tokenizer.encode(value, add_special_tokens=False)) if value else 0

        for whole in batches:
            for batch in pieces(whole, "text_", 4 << 20):
                column = batch.column("text_")
                lengths = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                texts = [t or "" for t in column.to_pylist()]
                plain = [i for i, t in enumerate(texts) if by_word and t and len(t) <= chunk and not JOINED_SPACE.search(t)]
                known = dict(zip(plain, counts.count([texts[i] for i in plain])))
                found = pa.array([known[i] if i in known else count(t) for i, t in enumerate(texts)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), lengths, found], [key, "n_bytes", "n_tokens"])

    schema = StructType([docs.schema[key], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return docs.select(docs[key], docs[text].alias("text_")).mapInArrow(run, schema)
