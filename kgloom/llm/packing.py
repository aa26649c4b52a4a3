"""Packing of tokenised documents into training sequences of one length.

Long documents fill whole sequences.  For what is left of each document, all
shallow combinations of lengths that fill a sequence are enumerated, and
non-negative least squares tells how often each is wanted to use up the
histogram of lengths.  What the rounded counts leave over fills the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.tokenizer import encoder
from kgloom.llm.words import slices

BINS, DEPTH, STEPS = 32, 4, 300
END_ID = 0
#: Bytes of token ids that a task packs together.
CHUNK_BYTES = 1 << 25

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "ids array<int>"
)


@cache
def combinations(bins: int = BINS, depth: int = DEPTH) -> np.ndarray:
    """All ways to fill ``bins`` with up to ``depth`` parts, one a column: how often each size 1..bins occurs."""

    def parts(left: int, most: int, depth: int) -> Iterator[list[int]]:
        if left == 0:
            yield []
        elif depth:
            for part in range(min(left, most), 0, -1):
                yield from ([part, *rest] for rest in parts(left - part, part, depth - 1))

    return np.array([np.bincount(p, minlength=bins + 1)[1:] for p in parts(bins, bins, depth)], float).T


def repeat_counts(histogram: np.ndarray, columns: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative ``x`` that brings ``columns @ x`` close to ``histogram`` (accelerated projected gradients)."""
    gram, target = columns.T @ columns, columns.T @ histogram
    pace = 1 / np.linalg.norm(columns, 2) ** 2
    x = ahead = np.zeros(columns.shape[1])
    speed = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - pace * (gram @ ahead - target))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, x, speed = new + (speed - 1) / faster * (new - x), new, faster
    return x


def pack(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold each token of documents with these lengths once.

    Every sequence but the last is full.
    """
    sequences, bins = [], [[] for _ in range(BINS)]
    for doc, length in enumerate(lengths):
        whole = length - length % size
        sequences += ([(doc, at, size)] for at in range(0, whole, size))
        if length > whole:
            bins[-(-(length - whole) * BINS // size) - 1].append((doc, whole, length - whole))
    columns = combinations()
    counts = repeat_counts(np.array([len(b) for b in bins], float), columns)
    combined = []
    for k in np.argsort(-counts, kind="stable"):
        wanted = round(counts[k])
        if not wanted:
            break
        used = [(b, int(n)) for b, n in enumerate(columns[:, k]) if n]
        for _ in range(min(wanted, *(len(bins[b]) // n for b, n in used))):
            combined.append([bins[b].pop() for b, n in used for _ in range(n)])
    rest = [piece for b in bins for piece in b]  # the longest are taken first

    def fill(sequence: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        room = size - sum(length for _, _, length in sequence)
        while room and rest:
            doc, start, length = rest.pop()
            taken = min(room, length)
            sequence.append((doc, start, taken))
            if taken < length:
                rest.append((doc, start + taken, length - taken))
            room -= taken
        return sequence

    short = []
    for sequence in combined:
        full = fill(sequence)
        (sequences if sum(length for _, _, length in full) == size else short).append(full)
    while rest:
        last = fill([])
        (sequences if sum(length for _, _, length in last) == size else short).append(last)
    # Without leftovers, gaps remain: the shortest-filled combinations are taken apart to close the others.
    while len(short) > 1:
        rest = short.pop()
        while rest and short:
            full = fill(short.pop())
            (sequences if sum(length for _, _, length in full) == size else short).append(full)
        if rest:
            short.append(fill([]))
    return sequences + short


def _packed(ids: list, tokens: list[bytes], size: int, first: int) -> tuple[int, pa.RecordBatch]:
    sequences = pack([len(t) // 4 for t in tokens], size)
    rows, contents = [], []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for doc, start, length in sequence:
            content = memoryview(tokens[doc])[4 * start : 4 * (start + length)]
            contents.append(content)
            rows.append(
                (ids[doc], start, length, zlib.crc32(content), len(tokens[doc]) // 4, number, offset)
            )
            offset += length
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
    ends = np.cumsum([0, *(len(c) // 4 for c in contents)]).astype(np.int32)
    values = pa.array(np.frombuffer(b"".join(contents), np.int32))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    batch = pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), values)], names)
    return first + len(sequences), batch


def pack_documents(docs: DataFrame, id_col: str, text_col: str, definition: str, size: int = 1024) -> DataFrame:
    """Pack all documents into sequences of ``size`` token ids: one row for each piece of a document.

    Columns: ``doc_id``; ``start``, the ids of the document before the piece;
    ``length``; ``ids_crc32`` of the ids as little-endian 32-bit numbers;
    ``doc_tokens``, the document's ids with the closing 0; ``sequence_id`` and
    ``offset``, where the piece lies; and its ``ids``.  ``definition`` is the
    text of a byte-level BPE tokenizer file.

    Each task packs its own share of the rows, some megabytes at a time, so
    nothing is shuffled; only the last sequence of a share may need padding.
    Null texts count as empty ones and have the closing id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, END_ID.to_bytes(4, "little")
        number = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids += part.column("doc_id").to_pylist()
                new = [encode(text or "") + end for text in part.column("text").to_pylist()]
                tokens += new
                held += sum(map(len, new))
                if held >= CHUNK_BYTES:
                    number, packed = _packed(ids, tokens, size, number)
                    yield packed
                    ids, tokens, held = [], [], 0
        if tokens:
            yield _packed(ids, tokens, size, number)[1]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)
