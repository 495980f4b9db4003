"""Vectorised hashing of words and word shingles over Arrow string columns.

Words are maximal runs of bytes other than ASCII white space. Every word of a
slice of texts is hashed in a few numpy passes over the column's own byte
buffer, so no Python string is made per word. Slices hold half a megabyte of
text (one text is never split), which bounds a task's memory: the passes need up
to 40 times a slice, and a worker keeps part of that until it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_SHINGLE_FACTORS = _SEED.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def at_least(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                values = np.full(size, base, dtype=np.uint64)
                values[0] = 1
                setattr(self, name, np.cumprod(values, dtype=np.uint64))


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    _POWERS.at_least(n)
    return _POWERS.up[:n], _POWERS.down[:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive (start row, slice) pairs of about ``limit`` bytes; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = True, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice in order, and the offsets of each text's words.

    ``lower`` folds A-Z only; ``separators`` marks the byte values between words.
    """
    data, offsets = _buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~separators[data]
    first = np.zeros(len(data), dtype=bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & inside)
    words = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), words
    _POWERS.at_least(len(data))
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    codes = codes[data]
    codes *= _POWERS.up[:len(data)]
    codes[~inside] = 0
    return mix(np.add.reduceat(codes, starts) * _POWERS.down[starts]), words


class Lines(NamedTuple):
    """The lines of a slice of texts that hold any hashed byte."""

    hashes: np.ndarray
    numbers: np.ndarray  # from 0 in each text, counting empty lines too
    words: np.ndarray
    sizes: np.ndarray  # hashed bytes
    offsets: np.ndarray  # of each text's lines


def line_hashes(texts: pa.Array, ignored: np.ndarray = _SPACE) -> Lines:
    """Hash every line, A-Z folded and the byte values marked in ``ignored`` left out."""
    data, offsets = _buffer(texts)
    none = np.zeros(0, np.int64)
    ends = data == 10
    first = np.zeros(len(data), dtype=bool)
    first[1:] = ends[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~ends)
    if not len(starts):
        return Lines(np.zeros(0, np.uint64), none, none, none, np.zeros(len(texts) + 1, np.int64))
    _POWERS.at_least(len(data) + 1)
    kept = ~(ignored[data] | ends)
    before = np.cumsum(kept) - kept  # hashed bytes so far: ignored ones don't move the others
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    codes = codes[data] * _POWERS.up[before]
    codes[~kept] = 0
    hashes = mix(np.add.reduceat(codes, starts) * _POWERS.down[before[starts]])
    space = _SPACE[data]
    word_starts = ~space
    word_starts[1:] &= space[:-1] | first[1:]
    words = np.add.reduceat(word_starts.astype(np.int64), starts)
    sizes = np.add.reduceat(kept.astype(np.int64), starts)
    newlines = np.concatenate([[0], np.cumsum(ends)])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    numbers = newlines[starts] - newlines[offsets[owner]]
    full = sizes > 0
    return Lines(hashes[full], numbers[full], words[full], sizes[full], np.searchsorted(starts[full], offsets))


def word_codes(texts: pa.Array, words: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
    """Each text as one byte (1 to 255) per word, from its words' hashes, with a zero byte before every line that has words."""
    data, offsets = _buffer(texts)
    inside = ~_SPACE[data]
    first = np.zeros(len(data), dtype=bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    line = np.cumsum(data == 10)[first & inside]
    opens = np.ones(len(words), dtype=bool)
    opens[1:] = line[1:] != line[:-1]
    opens[word_offsets[:-1][word_offsets[:-1] < len(words)]] = True
    lines = np.concatenate([[0], np.cumsum(opens)])
    codes = np.zeros(len(words) + lines[-1], np.uint8)
    codes[np.arange(len(words)) + lines[1:]] = words % np.uint64(255) + np.uint64(1)
    ends = (word_offsets + lines[word_offsets]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(codes)])


def smallest_hashes(hashes: np.ndarray, offsets: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of each text in each of ``parts`` classes of hashes, and the offsets of each text's hashes."""
    texts = len(offsets) - 1
    found = np.full(texts * parts, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(found, np.repeat(np.arange(texts), np.diff(offsets)) * parts + (hashes % np.uint64(parts)).astype(np.int64), hashes)
    full = found != np.iinfo(np.uint64).max
    return found[full], np.concatenate([[0], np.cumsum(full)])[::parts]


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the offsets of each text's shingles.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(made)])
    if not len(words):
        return np.zeros(0, np.uint64), out_offsets
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k:k + len(words)] * _SHINGLE_FACTORS[k]
    position = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    keep = position < np.repeat(made, counts)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[row]:offsets[row + 1]]
        total[offsets[row]] = np.sum(np.append(own * _SHINGLE_FACTORS[:len(own)], _SHINGLE_FACTORS[size + len(own)]))
    return mix(total[keep]), out_offsets


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column of one list per text; unsigned hashes are stored as signed ones."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their offsets."""
    parts = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    joined = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return joined, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
