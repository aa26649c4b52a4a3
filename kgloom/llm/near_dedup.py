"""Near-duplicate documents: b-bit MinHash signatures, band candidates, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.components import connected_components
from kgloom.llm.words import mix, shingle_hashes, slices, word_hashes
from kgloom.session import work_dir

BANDS, BAND_ROWS, KEPT_BITS = 40, 5, 2
HASHES = BANDS * BAND_ROWS
#: Shingles of the documents that one comparison task holds from each of its two blocks.
BLOCK_SHINGLES = 300_000
#: Standard errors that an estimate may lie below the wanted similarity.
SLACK = 4.5

_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_FLIPS = mix(np.arange(HASHES + 1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of non-empty sets, a row for each set."""
    flat = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.empty((HASHES, len(sets)), np.uint32)
    for k in range(HASHES):
        minima[k] = np.minimum.reduceat((flat ^ _FLIPS[k]) * _MULTIPLIERS[k], starts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), 1)
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[row::BAND_ROWS])
    planes = [np.packbits((minima >> np.uint32(bit)) & np.uint32(1), axis=0) for bit in range(KEPT_BITS)]
    return keys.T.view(np.int64), np.concatenate(planes).T


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_hashes(*word_hashes(part.column("text")))
            full = np.array([len(s) > 0 for s in sets], bool)
            columns = {
                "id": part.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                "set_b": pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
            }
            if full.any():
                keys, bits = _signatures([s for s in sets if len(s)])
                at = np.concatenate(([0], np.cumsum(full)))
                keys = pa.ListArray.from_arrays(pa.array(at * BANDS, pa.int32()), pa.array(keys.ravel()))
                packed = iter(map(bytes, np.ascontiguousarray(bits)))
                bits = pa.array([next(packed) if f else None for f in full], pa.binary())
            else:
                keys, bits = pa.nulls(len(sets), pa.list_(pa.int64())), pa.nulls(len(sets), pa.binary())
            yield pa.RecordBatch.from_pydict(columns | {"keys": keys, "bits": bits})


def matches_needed(similarity: float) -> int:
    """Equal low-bit groups of two signatures below which a pair can't reach ``similarity``.

    Two different minima agree in their low bits by chance; the count expected
    at ``similarity`` is corrected for that, less ``SLACK`` standard errors.
    """
    equal = similarity + (1 - similarity) / 2**KEPT_BITS
    return math.floor(HASHES * equal - SLACK * math.sqrt(HASHES * equal * (1 - equal)))


def compare_blocks(similarity: float, table: pa.Table) -> pa.Table:
    """Links between the documents of one block, or between those of two, enough to connect what is similar.

    Signatures rule pairs out, whole shingle sets confirm the rest; a pair
    that earlier links already connect is left out.
    """
    table = table.combine_chunks()
    ids, side = table.column("id").to_numpy(), table.column("block").to_numpy()
    across = len(np.unique(side)) > 1
    texts = table.column("text").chunk(0)
    sets = shingle_hashes(*word_hashes(texts))
    sizes = np.array([len(s) for s in sets])
    width = -(-HASHES // 8)
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(len(ids), KEPT_BITS, width)
    group, needed, out = np.arange(len(ids)), matches_needed(similarity), []
    for x in range(len(ids) - 1):
        rest = slice(x + 1, None)
        wanted = (group[rest] != group[x]) & (
            np.minimum(sizes[rest], sizes[x]) >= similarity * np.maximum(sizes[rest], sizes[x])
        )
        if across:
            wanted &= side[rest] != side[x]
        others = np.flatnonzero(wanted) + x + 1
        if len(others):
            unequal = np.bitwise_or.reduce(bits[others] ^ bits[x], axis=1)
            others = others[HASHES - np.bitwise_count(unequal).sum(axis=1, dtype=np.int64) >= needed]
        if not len(others):
            continue
        flat = np.concatenate([sets[y] for y in others])
        at = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
        common = np.add.reduceat(sets[x][at] == flat, np.cumsum([0, *sizes[others][:-1]]), dtype=np.int64)
        linked = others[common >= similarity * (sizes[others] + sizes[x] - common) - 1e-9]
        for y in linked:
            if group[y] != group[x]:
                out.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, similarity: float = 0.75) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row: the
    size of its set, the smallest id that links lead to, and whether that is
    its own.  A-Z count as a-z; words are parted by ASCII white space; a text
    of fewer than five words is one shingle.

    Documents with equal sets are one from the start.  Signatures of the
    others meet in bands; whoever shares a band with others lands in a cluster
    with them, and clusters are compared in blocks of bounded size, so a group
    of near copies that holds much of the corpus is spread over many tasks.
    A pair at the wanted similarity shares no band with probability 2e-5.

    Null and empty texts have no shingles and no links.  Rows without an id
    are kept, with a null component.  Rows that repeat an id share its result.
    """
    work_dir(docs.sparkSession)
    described = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_describe, "id long, n long, set_a long, set_b long, keys array<long>, bits binary")
        .checkpoint()
    )
    same = ["n", "set_a", "set_b"]
    filled = described.where("n > 0 and id is not null")
    classes = filled.groupBy(*same).agg(F.min("id").alias("first_id"))
    firsts = filled.join(classes.withColumnRenamed("first_id", "id"), [*same, "id"], "left_semi")

    banded = firsts.select("id", F.explode("keys").alias("key"))
    heads = banded.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    met = banded.join(heads, "key").where("id != head").select("id", "head").distinct()
    clusters = connected_components(met, "id", "head")

    members = clusters.join(firsts, clusters["node"] == firsts["id"]).select("component", "id", "n", "bits")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    placed = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "component", "id", "bits", "block",
            F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"),
        )
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    links = (
        placed.join(texts, "id")
        .groupBy("component", "left_block", "right_block")
        .applyInArrow(lambda table: compare_blocks(similarity, table), "a long, b long")
    )
    linked = connected_components(links, "a", "b")

    reached = classes.join(linked, classes["first_id"] == linked["node"], "left").select(
        *same, F.coalesce("component", "first_id").alias("reached")
    )
    return (
        described.drop("keys", "bits")
        .join(reached, same, "left")
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("reached", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
