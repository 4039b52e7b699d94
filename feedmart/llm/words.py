"""Words of whole Arrow batches as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D); A-Z count as a-z. Texts are
UTF-8, so no byte of a longer character is ever taken for white space or a letter. A null text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters, digits and the bytes of longer characters stay, A-Z as a-z; every other byte is a space.
LETTERS = np.where(np.array([i > 127 or chr(i).isalnum() for i in range(256)]), LOWER, 32).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words are hashed in stretches of so many bytes, which bounds the tables of powers.
STRETCH = 1 << 18


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts, with the end of the last one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each text's first word, with the number of words last."""
    word = ~SPACE[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = word[heads], word[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(2 * STRETCH, x, np.uint64)) for x in (BASE, INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def hash_all(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, taken from running sums. fold: A-Z as a-z."""
    powers, inverses = _powers()
    letters = LOWER if fold else np.arange(256, dtype=np.uint8)
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        begin = starts[at]
        if ends[at] - begin > STRETCH:
            out[at] = xxhash.xxh3_64_intdigest(letters[data[begin : ends[at]]].tobytes())
            at += 1
            continue
        to = int(np.searchsorted(starts, begin + STRETCH))
        to -= bool(ends[to - 1] - starts[to - 1] > STRETCH)
        part = letters[data[begin : ends[to - 1]]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        first, last = starts[at:to] - begin, ends[at:to] - begin
        out[at:to] = (sums[last] - sums[first]) * inverses[first]
        at = to
    return mix(out)


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the index of each text's first one, with their number last."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets)
    return hash_all(data, starts, ends), firsts


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words of one array; texts that lie side by side share windows."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = (out + words[i : i + count]) * np.uint64(BASE)
        out ^= out >> np.uint64(31)
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has one row or at most about `size` bytes of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, as the upper ones are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], size * width, "zstd", asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, size).T).view(kind).ravel()
