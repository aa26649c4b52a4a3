"""Benchmark passages in documents, by random walks that turn edit distance into Hamming distance.

A walk reads words one after another; at each step a random bit of the word
that it stands on says whether it stays there or moves on.  Walks over two texts
with a few edits between them soon fall in step again after each edit, and then
read the same words at the same steps.  So a few sampled steps of a walk make a
key that a copy shares with its item: windows of the documents are looked up by
their keys, over enough walks and samples to reach ``TARGET_RECALL``.  Exact edit
distance decides about what is found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import mix, slices, text_buffer, word_hashes

MOST_EDITED = 0.25
#: Least share of copies found that have as many edits as they may; copies without edits are always found.
TARGET_RECALL = 0.99
#: Walks, the steps of each, and the samples taken from each.
WALKS, STEPS, SAMPLES = 4, 12, 6
#: Items of fewer words are sampled at two steps, longer ones at three.
LONG_WORDS = 8
#: Items of fewer words turn up by chance and condemn no document.
TELLING_WORDS = 8
#: Characters of scripts that put no spaces between words, and the least first byte that they have in UTF-8.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
UNSPACED_BYTE = 0xE0
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 1 << 24
#: Window starts, pairs of places, and words around them, that are looked at together.
STARTS, PAIRS, AROUND = 1 << 15, 1 << 18, 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Sample(NamedTuple):
    """A walk, and the steps at which it is sampled after its first word; walk 0 moves on at every step."""

    walk: int
    steps: tuple[int, ...]


def _samples(later_steps: int) -> list[Sample]:
    rng = np.random.default_rng(later_steps)
    steps = lambda: tuple(sorted(rng.choice(np.arange(1, STEPS), later_steps, replace=False).tolist()))
    return [Sample(walk, steps()) for walk in range(1, WALKS + 1) for _ in range(SAMPLES)]


_SHORT, _LONG = _samples(1), _samples(2)


class Keys(NamedTuple):
    """Sorted keys of the items' windows, their items, and where the windows start in them."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray


class Index(NamedTuple):
    """The items' words one after another, where each item starts, and its windows.

    ``openings`` marks the first words of windows, ``members`` the words of each item.
    """

    ids: list[int]
    words: np.ndarray
    first: np.ndarray
    windows: dict[Sample, Keys]
    openings: np.ndarray
    members: np.ndarray


class Hit(NamedTuple):
    item_id: int
    start_word: int
    end_word: int
    edits: int


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes as of ``word_hashes``; each character of a script written without spaces is a word."""
    content, _ = text_buffer(texts)
    if (content >= UNSPACED_BYTE).any():
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 ")
    return word_hashes(texts)


def most_edits(lengths: np.ndarray) -> np.ndarray:
    """How many words of items of these lengths may be edited."""
    return np.floor(MOST_EDITED * lengths).astype(np.int64)


def _marks(keys: np.ndarray) -> np.ndarray:
    """A table in which the low bits of each key are marked; its size is a power of two."""
    marks = np.zeros(1 << max(16, (8 * len(keys)).bit_length()), bool)
    marks[keys & np.uint64(len(marks) - 1)] = True
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return marks[keys & np.uint64(len(marks) - 1)]


def _walk(
    words: np.ndarray, starts: np.ndarray, samples: Collection[Sample]
) -> Iterator[tuple[Sample, np.ndarray, list[np.ndarray]]]:
    """For each sample, the keys of the windows at ``starts``, and the places whose words are in them."""
    words = np.concatenate((words, np.zeros(STEPS, np.uint64)))
    random = mix(words + _BASE)
    for walk in sorted({sample.walk for sample in samples}):
        moves = random >> np.uint64((walk - 1) * STEPS) if walk else ~random | random
        places = [starts]
        for step in range(STEPS - 1):
            at = places[-1]
            places.append(at + ((moves[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64))
        for sample in samples:
            if sample.walk == walk:
                read = [starts, *(places[step] for step in sample.steps)]
                keys = words[starts]
                for at in read[1:]:
                    keys = keys * _BASE + words[at]
                yield sample, keys, read


def _owned(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    return mix(words + items.astype(np.uint64) * _BASE)


def _samples_for(words: int) -> list[Sample]:
    """The samples that find items of so many words; an item that may not be edited is read straight through."""
    if not most_edits(np.array(words)):
        return [Sample(0, tuple(range(1, words)))]
    return _LONG if words >= LONG_WORDS else _SHORT


def build_index(item_ids: list[int], texts: list[str]) -> Index:
    words, first = word_sequence(pa.array(texts, pa.string()))
    lengths = np.diff(first)
    items = np.repeat(np.arange(len(lengths)), lengths)
    wanted: dict[tuple[Sample, ...], list[int]] = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        wanted.setdefault(tuple(_samples_for(length)), []).append(length)
    windows = {}
    for samples, sizes in wanted.items():
        starts = np.flatnonzero(np.isin(lengths[items], sizes))
        for sample, keys, read in _walk(words, starts, samples):
            # A word read twice says no more than once, and a window ends with its item.
            good = read[-1] < first[items[starts] + 1]
            for before, after in zip(read, read[1:]):
                good &= before < after
            order = np.flatnonzero(good)[np.argsort(keys[good], kind="stable")]
            owners = items[starts[order]]
            windows[sample] = Keys(keys[order], owners, starts[order] - first[owners], _marks(keys[order]))
    return Index(item_ids, words, first, windows, _marks(words), _marks(_owned(words, items)))


def _promising(
    index: Index, words: np.ndarray, items: np.ndarray, begins: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Whether enough words around each place, between ``first`` and ``last``, are the item's."""
    lengths = index.first[items + 1] - index.first[items]
    most = most_edits(lengths)
    low, high = np.maximum(first, begins - most), np.minimum(last, begins + lengths + most)
    sizes = np.maximum(0, high - low)
    ends, enough = np.cumsum(sizes), np.zeros(len(items), bool)
    start = 0
    while start < len(items):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + AROUND, "right")))
        part = slice(start, stop)
        owners = np.repeat(np.arange(start, stop), sizes[part])
        at = np.arange(len(owners)) + before - (ends - sizes)[owners] + low[owners]
        theirs = _marked(index.members, _owned(words[at], items[owners]))
        enough[part] = np.bincount(owners[theirs] - start, minlength=stop - start) >= (lengths - most)[part]
        start = stop
    return enough


def _candidates(index: Index, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Texts, items that may stand in them, and the word of the text at which the item would start without edits."""
    lengths = np.diff(index.first)
    # A text, an item and a place as one number; a copy without its beginning may start before its text.
    before = int(lengths.max(initial=0))
    shape = len(first), len(lengths), len(words) + before
    met = [np.zeros(0, np.int64)]
    for base in range(0, len(words), STARTS):
        part = words[base : base + STARTS + STEPS]
        starts = np.flatnonzero(_marked(index.openings, part[:STARTS]))
        docs = np.searchsorted(first, base + starts, "right") - 1
        for sample, keys, _ in _walk(part, starts, index.windows):
            windows = index.windows[sample]
            passed = np.flatnonzero(_marked(windows.seen, keys))
            low = np.searchsorted(windows.keys, keys[passed], "left")
            counts = np.searchsorted(windows.keys, keys[passed], "right") - low
            ends = np.cumsum(counts)
            for start in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
                pairs = np.arange(start, min(start + PAIRS, int(ends[-1])))
                which = np.searchsorted(ends, pairs, "right")
                window = low[which] + pairs - (ends - counts)[which]
                begins = base + starts[passed[which]] - windows.offsets[window] + before
                met.append(np.unique(np.ravel_multi_index((docs[passed[which]], windows.items[window], begins), shape)))
    docs, items, begins = np.unravel_index(np.unique(np.concatenate(met)), shape)
    begins = begins - before
    good = _promising(index, words, items, begins, first[docs], first[docs + 1])
    yield from zip(docs[good].tolist(), items[good].tolist(), (begins - first[docs])[good].tolist())


def edit_distance(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into some stretch of ``window``, and where that ends."""
    costs = np.zeros(len(window) + 1, np.int64)
    places = np.arange(len(window) + 1)
    for word in item:
        new = np.empty_like(costs)
        new[0] = costs[0] + 1
        new[1:] = np.minimum(costs[:-1] + (window != word), costs[1:] + 1)
        costs = np.minimum.accumulate(new - places) + places  # insertions, from left to right
    return int(costs.min()), int(costs.argmin())


def _confirm(words: np.ndarray, item_id: int, item: np.ndarray, start: int) -> Hit | None:
    """The item in the words around the place where it should start, if no more of it is edited than may be."""
    if start >= 0 and np.array_equal(words[start : start + len(item)], item):
        return Hit(item_id, start, start + len(item), 0)
    most = int(most_edits(len(item)))
    if not most:
        return None
    low, high = max(0, start - most), min(len(words), start + len(item) + most)
    window = words[low:high]
    there = np.sort(window)
    if not len(there) or (there[np.searchsorted(there[:-1], item)] == item).sum() < len(item) - most:
        return None
    edits, end = edit_distance(item, window)
    if edits > most:
        return None
    _, length = edit_distance(item[::-1], window[:end][::-1])
    return Hit(item_id, low + end - length, low + end, edits)


def find_items(index: Index, texts: pa.Array) -> list[list[Hit]]:
    """For each text, the items that stand in it, each at its closest place."""
    words, first = word_sequence(texts)
    found: list[dict[int, Hit]] = [{} for _ in range(len(texts))]
    for doc, which, start in _candidates(index, words, first):
        best = found[doc].get(which)
        if best and best.edits == 0:
            continue
        item = index.words[index.first[which] : index.first[which + 1]]
        hit = _confirm(words[first[doc] : first[doc + 1]], index.ids[which], item, start)
        if hit and (best is None or (hit.edits, hit.start_word) < (best.edits, best.start_word)):
            found[doc][which] = hit
    return [sorted(hits.values()) for hits in found]


def _indexes(benchmark: DataFrame, id_col: str, text_col: str, least_words: int = 1) -> Iterator[Index]:
    """Indexes of blocks of the benchmark's items of enough words, each small enough to send to every task."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("text is not null")
    blocks = math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        _, first = word_sequence(pa.array([r.text for r in part], pa.string()))
        part = [r for r, words in zip(part, np.diff(first)) if words >= least_words]
        yield build_index([-1 if r.id is None else r.id for r in part], [r.text for r in part])


def _searching(index: Index, answer: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (answer(part, index) for part in slices(batch, "text"))

    return run


def find_benchmark_items(
    docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str
) -> DataFrame:
    """``(doc_id, item_id, start_word, end_word, edits)`` for each benchmark item in each document that holds it.

    A quarter of an item's words may be changed, left out or added, so items of
    fewer than four words must stand there word for word.  Unedited copies are
    always found, others with a probability of ``TARGET_RECALL`` or more.  Case
    and white space don't count.  In scripts without spaces between words, such
    as Chinese, each character counts as a word.  Null texts hold nothing; an
    item without an id has id -1.
    """
    names = ["doc_id", *Hit._fields]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def answer(part: pa.RecordBatch, index: Index) -> pa.RecordBatch:
        hits = find_items(index, part.column("text"))
        out = [(i, *hit) for i, found in zip(part.column("doc_id").to_pylist(), hits) for hit in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in out], pa.int64()) for k in range(len(names))], names
        )

    schema = ", ".join(f"{n} long" for n in names)
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_col, item_text_col):
        found = found.union(rows.mapInArrow(_searching(index, answer), schema))
    return found


def drop_contaminated(
    docs: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    item_col: str,
    item_text_col: str,
    least_words: int = TELLING_WORDS,
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item of ``least_words`` or more; see ``find_benchmark_items``.

    Shorter items, such as a bare "Yes", stand in many texts that never saw the benchmark.
    """

    def answer(part: pa.RecordBatch, index: Index) -> pa.RecordBatch:
        clean = pa.array([not hits for hits in find_items(index, part.column("text"))], pa.bool_())
        return pa.RecordBatch.from_struct_array(pc.filter(part.column("row"), clean))

    rows = docs
    for index in _indexes(benchmark, item_col, item_text_col, least_words):
        packed = rows.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
        rows = packed.mapInArrow(_searching(index, answer), docs.schema)
    return rows
