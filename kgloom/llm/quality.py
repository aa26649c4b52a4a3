"""Document quality: random-indexing word vectors, pooled, scored by a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import mix, slices, word_hashes
from kgloom.session import work_dir

#: Word vectors are kept by hash, in a table of fixed size.
WORDS, DIMENSIONS, ENTRIES = 1 << 14, 32, 4
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 256, 0.01, 1e-4
#: Labelled documents that the network is fitted on at most.
TRAINING_ROWS = 20_000
FEATURES = 2 * DIMENSIONS + 2


class Network(NamedTuple):
    """Two layers over standardised features; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def _rows(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(WORDS - 1)).astype(np.int64)


def context_counts(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the random index vectors of each word's neighbours, a row for each word hash.

    An index vector has ``ENTRIES`` entries of 1 or -1, drawn by the word's hash.
    """
    table = np.zeros(WORDS * DIMENSIONS)
    inner = np.ones(max(0, len(words) - 1), bool)
    breaks = offsets[1:-1]
    inner[breaks[(breaks > 0) & (breaks < len(words))] - 1] = False
    left, rows, drawn = np.flatnonzero(inner), _rows(words) * DIMENSIONS, mix(words + np.uint64(1))
    for k in range(ENTRIES):
        bits = drawn >> np.uint64(8 * k)
        place = (bits & np.uint64(DIMENSIONS - 1)).astype(np.int64)
        sign = 1.0 - 2.0 * ((bits >> np.uint64(7)) & np.uint64(1))
        table += np.bincount(rows[left] + place[left + 1], sign[left + 1], len(table))
        table += np.bincount(rows[left + 1] + place[left], sign[left], len(table))
    return table.reshape(WORDS, DIMENSIONS)


def word_vectors(docs: DataFrame, text_col: str) -> np.ndarray:
    """Unit vectors of all words of a corpus from the words next to them, a row for each word hash.

    Every task sums up its share in a table of fixed size; the tables are
    added by Spark.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((WORDS, DIMENSIONS))
        for batch in batches:
            for part in slices(batch, "text"):
                table += context_counts(*word_hashes(part.column("text"), fold_case=False))
        used = np.flatnonzero(table.any(axis=1))
        columns = [pa.array(used), *(pa.array(c) for c in table[used].astype(np.int64).T)]
        yield pa.RecordBatch.from_arrays(columns, ["word", *names])

    names = [f"v{k}" for k in range(DIMENSIONS)]
    sums = (
        docs.select(F.col(text_col).cast("string").alias("text"))
        .mapInArrow(run, ", ".join(f"{n} long" for n in ["word", *names]))
        .groupBy("word")
        .agg(*(F.sum(n).cast("double").alias(n) for n in names))
        .toPandas()
    )
    vectors = np.zeros((WORDS, DIMENSIONS), np.float32)
    vectors[sums["word"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool(vectors: np.ndarray, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of each text: mean and spread of its words' vectors, its length and its share of distinct words."""
    out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    both = np.hstack([vectors, vectors * vectors])
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if end > start:
            distinct, counts = np.unique(words[start:end], return_counts=True)
            sums = (counts / (end - start)).astype(np.float32) @ both[_rows(distinct)]
            out[k, : 2 * DIMENSIONS] = sums
            out[k, 2 * DIMENSIONS :] = np.log1p(end - start), len(distinct) / (end - start)
    mean, square = out[:, :DIMENSIONS], out[:, DIMENSIONS : 2 * DIMENSIONS]
    out[:, DIMENSIONS : 2 * DIMENSIONS] = np.sqrt(np.maximum(0, square - mean * mean))
    return out


def _logits(network: Network, features: np.ndarray) -> np.ndarray:
    inner = np.tanh((features - network.mean) / network.scale @ network.first + network.first_bias)
    return (inner @ network.second + network.second_bias) / network.temperature


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest; with no rows, it answers 0.5."""
    rng = np.random.default_rng(0)
    if not len(labels):
        return Network(0.0, 1.0, np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    held = np.arange(len(labels)) % 5 == 4
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x, y = ((features - mean) / scale)[~held], labels[~held].astype(float)
    weights = [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(x))
        for at in range(0, len(order), BATCH):
            rows, step = order[at : at + BATCH], step + 1
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (_sigmoid(inner @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - inner**2)
            slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for w, slope, (m, v) in zip(weights, slopes, moments):
                slope = slope + DECAY * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                pace = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                w -= pace * m / (np.sqrt(v) + 1e-8)
    network = Network(mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    logits, truth = _logits(network, features[held]), labels[held]
    temperatures = np.geomspace(0.25, 8, 60)
    losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).sum() for t in temperatures]
    return network._replace(temperature=float(temperatures[int(np.argmin(losses))]) if held.any() else 1.0)


def features_of(docs: DataFrame, id_col: str, text_col: str, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, features)`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                pooled = pool(vectors, *word_hashes(part.column("text"), fold_case=False))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), FEATURES)
                lists = lists.cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, features array<float>")


def train(features: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> Network:
    """Fit a network on labelled documents: all, or ``TRAINING_ROWS`` drawn by the hash of their ids."""
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    rows = (
        features.join(known.where("label is not null"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .select("features", "label")
        .limit(TRAINING_ROWS)
        .toPandas()
    )
    return fit(np.array(rows["features"].tolist(), np.float32).reshape(-1, FEATURES), rows["label"].to_numpy(int))


def score_documents(
    docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id_col: str, label_col: str
) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row: the probability that its text is labelled 1, and whether it is 0.5.

    Only texts are scored; ids serve to find the labels to learn from.  Null
    texts count as empty ones, which get a score like any other.  Without
    labels, every score is 0.5.
    """
    work_dir(docs.sparkSession)
    features = features_of(docs, id_col, text_col, word_vectors(docs, text_col)).checkpoint()
    network = train(features, labels, label_id_col, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy().reshape(-1, FEATURES)
            scores = pa.array(_sigmoid(_logits(network, x)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = features.mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(
    docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, label_id_col: str, label_col: str
) -> DataFrame:
    """``docs`` without the rows whose text scores below 0.5; see ``score_documents``."""
    vectors = word_vectors(docs, text_col)
    network = train(features_of(docs, id_col, text_col, vectors), labels, label_id_col, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = pool(vectors, *word_hashes(part.column("text"), fold_case=False))
                good = pa.array(_sigmoid(_logits(network, x)) >= 0.5)
                yield pa.RecordBatch.from_struct_array(pc.filter(part.column("row"), good))

    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    return packed.mapInArrow(run, docs.schema)
