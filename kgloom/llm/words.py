"""Word and shingle hashes of text columns, computed on whole Arrow buffers.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``.  Their
64-bit hashes come from one polynomial prefix sum over the text buffer, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
SLICE_BYTES = 1 << 23
SHINGLE_WORDS = 5

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD, _BACKWARD = _powers(_BASE, CHUNK_BYTES), _powers(_BASE_INVERSE, CHUNK_BYTES)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``max_bytes`` of text each, one row at least."""
    lengths = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, nulls as empty, and each text's start (and the last end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, each word's start and end there, and the position of each text's first word (and the total)."""
    content, offsets = text_buffer(texts)
    if not len(content):
        return content, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    letters = ~_SPACES[content]
    edges = np.ones(len(content) + 1, bool)
    edges[1:-1] = letters[1:] != letters[:-1]
    edges[offsets] = True
    cuts = np.flatnonzero(edges)
    inside = letters[cuts[:-1]]
    starts, ends = cuts[:-1][inside], cuts[1:][inside]
    return content, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (and the total).

    ``fold_case`` reads A-Z as a-z.
    """
    content, starts, ends, first_words = word_spans(texts)
    hashes = np.empty(len(starts), np.uint64)
    values = _VALUES[fold_case]
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_BYTES - 1, "right")))
        span = int(ends[last - 1] - base)
        fits = span < CHUNK_BYTES
        forward = _FORWARD[:span] if fits else _powers(_BASE, span)
        backward = _BACKWARD if fits else _powers(_BASE_INVERSE, 1)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(values[content[base : base + span]] * forward, out=sums[1:])
        at = starts[first:last] - base
        hashes[first:last] = (sums[ends[first:last] - base] - sums[at]) * backward[at]
        first = last
    return mix(hashes), first_words


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words; a shorter text is one shingle, an empty one none."""
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k : k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if stop - start >= size:
            found = np.sort(rolled[start : stop - size + 1])
            out.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif stop > start:
            whole = np.array([stop - start], np.uint64)
            for k in range(start, stop):
                whole = whole * _BASE + words[k : k + 1]
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
