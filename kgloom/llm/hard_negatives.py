"""Hard negatives for contrastive training: other-label items that an anchor scores close to its positives.

Scores are exact inner products, made of table look-ups.  An anchor's
components are taken eight at a time, and the sums of all subsets of the eight
are tabulated.  A candidate is kept as bit planes: a byte of a plane holds one
bit of each of eight components, and so names the subset to look up.  Shifting
and adding the planes' sums gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgloom.session import fresh_location

POSITIVES, NEGATIVES = 5, 10
#: Scores of negatives, in percent of the positive's.
LEAST_SCORE, MOST_SCORE = 30, 90

SCALE = 256
#: Larger components count as this, so that no score overflows.
MOST_COMPONENT = 1 << 24

#: Candidates and anchors that meet in one task, about, and anchors with tables at a time.
CANDIDATES, ANCHORS, TABLES = 4096, 1024, 64


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: sums over the subsets of each eight components; bit k of a subset is component k."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), np.int64)
    for component in range(8):
        sums = np.concatenate([sums, sums + groups[:, component, None]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``[plane, vector, group]``: bytes with one bit of each eight components; the last plane holds the signs."""
    bits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(vectors >> k & 1, axis=1, bitorder="little") for k in range(bits)])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[anchor, candidate]``: exact inner products of anchors and the candidates behind ``planes``."""
    out = np.empty((len(anchors), planes.shape[1]), np.int64)
    for start in range(0, len(anchors), TABLES):
        sums = subset_sums(anchors[start : start + TABLES])
        total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
        for k in reversed(range(len(planes))):
            total <<= 1
            for group, subsets in enumerate(planes[k].T):
                # In two's complement, the highest bit counts negative.
                (np.subtract if k == len(planes) - 1 else np.add)(total, sums[group][subsets], out=total)
        out[start : start + TABLES] = total.T
    return out


def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as rows, filled up with zeros to a multiple of eight components."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _scored(anchors: pa.Table, candidates: pa.Table, same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each anchor's position, with ids and scores of candidates of its own label, or of all others, best first."""
    if not anchors.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    vectors, others = _matrix(anchors), _matrix(candidates)
    width = max(vectors.shape[1], others.shape[1])
    vectors, others = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, others))
    planes, anchor_labels = bit_planes(others), anchors["label"].to_numpy()
    for label in np.unique(anchor_labels):
        mine, at = np.flatnonzero((labels == label) == same_label), np.flatnonzero(anchor_labels == label)
        found = scores(vectors[at], planes[:, mine])
        for anchor, row in zip(at, found):
            order = np.argsort(-row, kind="stable")
            yield int(anchor), ids[mine[order]], row[order]


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out, anchor_ids = [], anchors["vec_id"].to_pylist()
        for anchor, ids, found in _scored(anchors, candidates, same_label=True):
            others = np.flatnonzero(ids[: count + 1] != anchor_ids[anchor])[:count]
            out += ((anchor_ids[anchor], *row) for row in zip(ids[others].tolist(), found[others].tolist()))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return best


def _negatives(count: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out, anchor_ids, positives = [], anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist()
        for anchor, ids, found in _scored(anchors, candidates, same_label=False):
            rising = -found
            for positive in positives[anchor]:
                score = positive["positive_score"]
                start = np.searchsorted(rising, -(most * score // 100))
                end = min(start + count, np.searchsorted(rising, -least * score // 100, "right"))
                key = (anchor_ids[anchor], positive["positive_id"], score)
                out += ((*key, *row) for row in zip(ids[start:end].tolist(), found[start:end].tolist()))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return best


def _table(rows: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    return pa.table(dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T)))


def quantised(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, anchor: Column) -> DataFrame:
    """``(vec_id, label, vector, anchor)`` of the rows that take part, with whole numbers as components."""
    whole = lambda x: F.floor(F.greatest(F.lit(-MOST_COMPONENT), F.least(F.lit(MOST_COMPONENT), x.cast("double") * SCALE)))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite))
    row = F.struct("label", F.transform("vector", lambda x: whole(x).cast("int")).alias("vector"), "anchor")
    return rows.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def mine_negatives(
    vectors: DataFrame,
    id_col: str,
    label_col: str,
    vector_col: str,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST_SCORE,
    most: int = MOST_SCORE,
) -> DataFrame:
    """Training triples: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Rows for which ``anchor`` holds are compared with all rows.  Positives
    are the best ``positives`` rows of the anchor's label; for each, the best
    ``negatives`` rows of other labels with ``least`` to ``most`` percent of
    its score follow.  Components are multiplied by 256 and rounded down, and
    scores are exact.  Ties go to the smaller id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Of rows with the same id, the one with the
    smallest label and vector counts.  Shorter vectors are filled up with
    zeros, and components beyond 65,536 count as that.  Anchors without
    positives, and positives without negatives, have no rows.
    """
    spark = vectors.sparkSession
    location = fresh_location(spark, "vectors")
    quantised(vectors, id_col, label_col, vector_col, anchor).write.parquet(location)
    # Read anew for each side of a join, so that Spark tells their columns apart.
    rows = lambda: spark.read.parquet(location)
    anchors = lambda: rows().where("anchor").drop("anchor")
    # Anchors and candidates are dealt into blocks, and each two blocks meet in a task.  A candidate is copied once
    # for about a thousand anchors, which is little beside scoring it a thousand times.
    blocks, slots = anchors().count() // ANCHORS + 1, rows().count() // CANDIDATES + 1
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    candidates = lambda: rows().drop("anchor").withColumn("slot", deal(slots, 0)).withColumn("block", every(blocks))
    met = lambda chosen: (
        chosen.withColumn("block", deal(blocks, 1)).withColumn("slot", every(slots)).groupBy("block", "slot")
        .cogroup(candidates().groupBy("block", "slot"))
    )
    near = met(anchors()).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    far = met(anchors().join(near, "vec_id")).applyInArrow(
        _negatives(negatives, least, most),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
