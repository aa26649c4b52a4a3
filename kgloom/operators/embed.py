"""Sparse text embeddings of bands, and the bands closest to free-text questions.

A text's embedding has one coordinate per distinct word, weighted by how rare
the word is among all bands, more if it names a genre or country, and scaled
to unit length.  Needing no model files, it compares texts by what they share.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.functions.text import is_valid_id
from kgloom.operators.ranking import top_k
from kgloom.operators.solutions import band_values
from kgloom.operators.vectors import best_products, in_blocks
from kgloom.session import stored

#: How much more a word of a genre or country label weighs than another of equal rarity.
LABEL_BOOST = 4.0
#: Words in more than this share of the texts are marked as common.
COMMON_SHARE = 0.3
#: Bands, and sets of asked words, that are compared in one task, and the words that it looks at together.
BLOCK_ROWS, WORDS = 20_000, 512


def words_of(text: Column) -> Column:
    """The distinct lower-case words of a text: runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))


def band_descriptions(band_rows: DataFrame, band_texts: DataFrame) -> DataFrame:
    """``id, name, text, labels`` per band: its first name, all that is said of it, and its genres and countries."""
    values = band_values(band_rows)
    names = band_rows.where(is_valid_id("id")).groupBy("id").agg(F.min_by("name", "ord").alias("name"))
    said = band_texts.where("description is not null").groupBy("band_id").agg(
        F.array_sort(F.collect_set("description")).alias("descriptions")
    )
    labels = F.concat_ws(", ", "genres", "countries")
    return (
        names.join(values, "id", "left")
        .join(said, F.col("id") == said["band_id"], "left")
        .select("id", "name", F.concat_ws(". ", "names", labels, "descriptions").alias("text"), labels.alias("labels"))
    )


def word_weights(bands: DataFrame) -> DataFrame:
    """``word, weight, common`` for every word of the bands' texts."""
    total = bands.count()
    seen = bands.select(F.explode(words_of(F.col("text"))).alias("word"), "labels")
    counts = seen.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    labels = bands.select("labels").distinct().select(F.explode(words_of(F.col("labels"))).alias("word")).distinct()
    return counts.join(labels.withColumn("label", F.lit(LABEL_BOOST)), "word", "left").select(
        "word",
        (F.log1p(F.lit(total) / F.col("n")) * F.coalesce("label", F.lit(1.0))).alias("weight"),
        (F.col("n") > COMMON_SHARE * total).alias("common"),
    )


def embed_words(texts: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """``key, words, weights``: each text's unit vector, its words in order; words without a weight don't count."""
    known = texts.select(key, F.explode("words").alias("word")).join(weights.select("word", "weight"), "word")
    held = known.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("held"))
    norm = F.sqrt(F.aggregate("held.weight", F.lit(0.0), lambda total, w: total + w * w))
    held = held.withColumn("norm", norm)
    return held.select(key, F.col("held.word").alias("words"), F.transform("held.weight", lambda w: w / F.col("norm")).alias("weights"))


def _matrix(words: pa.ChunkedArray, wanted: pa.Array) -> np.ndarray:
    """A row per list of words that marks which of the ``wanted`` are in it."""
    found = pc.index_in(pc.list_flatten(words), value_set=wanted)
    there = pc.is_valid(found)
    marked = np.zeros((len(words), len(wanted)))
    rows = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
    marked[rows[there.to_numpy()], found.filter(there).to_numpy()] = 1
    return marked


def _closest_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` bands of a block closest to each set of asked words."""

    def best(bands: pa.Table, asked: pa.Table) -> pa.Table:
        bands = bands.take(pc.sort_indices(bands["id"]))
        words = pa.table({"word": pc.list_flatten(asked["words"]), "weight": pc.list_flatten(asked["weights"])})
        words = words.group_by("word").aggregate([("weight", "min")])
        norms, asked_norms = bands["norm"].to_numpy(), asked["norm"].to_numpy()

        def cosines(part: slice) -> np.ndarray:
            these = asked["words"].slice(part.start, part.stop - part.start)
            total = np.zeros((len(these), len(norms)))
            for start in range(0, len(words), WORDS):
                some = words.slice(start, WORDS)
                wanted = some["word"].combine_chunks()
                total += (_matrix(these, wanted) * some["weight_min"].to_numpy() ** 2) @ _matrix(bands["held"], wanted).T
            return total / norms / asked_norms[part, None]

        of, at, found = best_products(cosines, len(asked), len(bands), k, 1e-9)
        columns = [asked["asked"].take(pa.array(of)), bands["id"].take(pa.array(at)), pa.chunked_array([found])]
        return pa.table(columns, names=["asked", "id", "score"])

    return best


def shortest_vectors(bands: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``id, norm, held``: for each set of asked words, ``held``, the ``k`` bands with the shortest vectors that hold it.

    ``weights`` has ``word, weight, wanted``; ``wanted`` repeats the word if it is asked for.
    """
    words = bands.select("id", F.explode(words_of(F.col("text"))).alias("word")).join(weights, "word")
    held = words.groupBy("id").agg(
        F.round(F.sqrt(F.sum(F.col("weight") * F.col("weight"))), 9).alias("norm"),
        F.array_sort(F.collect_set("wanted")).alias("held"),
    )
    return top_k(held.where(F.size("held") > 0), ["norm", "id"], k, per=["held"]).drop("rank")


def closest_bands(questions: DataFrame, bands: DataFrame, k: int = 10) -> DataFrame:
    """``question_id, rank, id, name, score``: the ``k`` bands with the most similar text for each question.

    Scores are cosines over all known words of a question; each distinct set
    of words is answered once.  Of the bands that hold the same ones of all
    asked words, those with the shortest vectors are closest to any question,
    so only the first ``k`` of them are compared, in blocks.  Bands that share
    no word score 0 and fill up short lists by id.  Questions that share no
    word with any band have no rows.
    """
    weights = stored(word_weights(bands).select("word", "weight"), "word-weights")
    asked = questions.select("question_id", F.explode(words_of(F.col("text"))).alias("word")).join(weights, "word")
    asked = asked.groupBy("question_id").agg(F.array_sort(F.collect_set(F.struct("word", "weight"))).alias("known"))
    asked = stored(asked.withColumn("asked", F.concat_ws(" ", "known.word")), "asked-words")
    sets = asked.select(
        "asked", F.col("known.word").alias("words"), F.col("known.weight").alias("weights"),
        F.sqrt(F.aggregate("known.weight", F.lit(0.0), lambda total, w: total + w * w)).alias("norm"),
    ).dropDuplicates(["asked"])

    wanted = asked.select(F.explode("known.word").alias("word")).distinct().withColumn("wanted", F.col("word"))
    marked = stored(weights.join(wanted, "word", "left"), "marked-words")
    nearest = stored(shortest_vectors(bands, stored(weights.join(wanted, "word", "left"), "marked-words"), k), "nearest-bands")
    blocks = lambda df, rows: df.count() // rows + 1
    near, sets_met = in_blocks(nearest, sets, blocks(nearest, BLOCK_ROWS), blocks(sets, BLOCK_ROWS), "id", "asked")
    scores = near.groupBy("ib", "qb").cogroup(sets_met.groupBy("ib", "qb")).applyInArrow(
        _closest_of_block(k), "asked string, id string, score double"
    )

    first_ids = [r.id for r in bands.select("id").orderBy("id").limit(k).collect()]
    fillers = sets.select("asked", F.explode(F.array(*map(F.lit, first_ids)).cast("array<string>")).alias("id"))
    every = scores.unionByName(fillers.withColumn("score", F.lit(0.0)))
    scored = every.groupBy("asked", "id").agg(F.round(F.max("score"), 9).alias("score"))
    best = top_k(scored, [F.col("score").desc(), F.col("id")], k, per=["asked"])
    return (
        asked.select("question_id", "asked")
        .join(best, "asked")
        .join(bands.select("id", "name"), "id")
        .select("question_id", F.col("rank").cast("int").alias("rank"), "id", "name", "score")
    )
