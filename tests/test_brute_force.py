"""Jobs without reference SQL checked against plain-Python versions of the same rule."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kgloom.operators import embed
from kgloom.plans import catalog
from rows import bands


def test_search_keys_are_unicode_lower_case(spark, sf001, data_root):
    for base in (sf001, os.path.join(data_root, "odd")):
        if not os.path.isdir(base):
            continue
        rows = pq.read_table(os.path.join(base, "art_rows.parquet"), columns=["ord", "name", "movement"]).to_pylist()
        want = {
            r["ord"]: (
                None if r["name"] is None else r["name"].lower(),
                None if r["movement"] is None else r["movement"].lower(),
            )
            for r in rows
        }
        got = {r.ord: (r.name_lower, r.movement_lower) for r in catalog.add_search_keys(spark, base).collect()}
        assert got == want


def test_question_search_matches_plain_cosine(spark):
    rows = [
        (1, "a", "The Ones", "rock", "France", 1990, None, None),
        (2, "b", "Two", "jazz", "Spain", None, None, None),
        (3, "c", "Three. Four", None, None, None, None, None),
    ]
    texts = spark.createDataFrame(
        [(1, "a", "Loud guitars"), (2, "b", None), (3, None, "guitars")],
        "text_id long, band_id string, description string",
    )
    described = embed.band_descriptions(bands(spark, rows), texts)
    words = {r.id: set(re.findall(r"\w+", r.text.lower())) for r in described.collect()}
    weight = {r.word: r.weight for r in embed.word_weights(described).collect()}
    asked = {1: {"rock", "guitars"}, 2: {"three"}}
    questions = spark.createDataFrame(
        [(1, " ROCK guitars? "), (2, "three"), (3, None), (4, "nothing known")], "question_id long, text string"
    )
    norm = lambda ws: math.sqrt(sum(weight[w] ** 2 for w in ws))
    got = embed.closest_bands(questions, described).collect()
    assert {r.question_id for r in got} == {1, 2} and {r.name for r in got} == {"The Ones", "Two", "Three. Four"}
    for r in got:
        both = asked[r.question_id] & words[r.id]
        want = sum(weight[w] ** 2 for w in both) / norm(asked[r.question_id]) / norm(words[r.id])
        assert r.score == pytest.approx(want, abs=1e-8)


def test_common_words_count_in_questions(spark):
    """Most bands play rock, and it still ranks them."""
    places = ["Czech Republic", "France", "Spain"]
    rows = [
        (n, f"b{n:02}", f"Band {n % 5}", "jazz" if n % 4 == 0 else "rock", places[n % 3], None, None, None)
        for n in range(24)
    ]
    texts = spark.createDataFrame([], "text_id long, band_id string, description string")
    described = embed.band_descriptions(bands(spark, rows), texts)
    words = {r.id: set(re.findall(r"\w+", r.text.lower())) for r in described.collect()}
    weights = {r.word: r for r in embed.word_weights(described).collect()}
    assert weights["rock"].common and not weights["jazz"].common
    asked = {1: "rock from Czech Republic", 2: "a rock band", 3: "jazz or rock", 4: "band", 5: "rock 3"}
    questions = spark.createDataFrame(list(asked.items()), "question_id long, text string")
    norm = lambda ws: math.sqrt(sum(weights[w].weight ** 2 for w in ws))
    want = []
    for number, text in asked.items():
        known = set(text.lower().split()) & set(weights)
        cosine = lambda ws: sum(weights[w].weight ** 2 for w in known & ws) / norm(known) / norm(ws)
        ranked = sorted((-round(cosine(ws), 9), band) for band, ws in words.items())
        want += [(number, rank, band) for rank, (_, band) in enumerate(ranked[:7], 1)]
    got = embed.closest_bands(questions, described, k=7).collect()
    assert sorted((r.question_id, r.rank, r.id) for r in got) == want


def test_bands_with_the_same_asked_words_are_compared_once(spark):
    rows = [(n, f"b{n:03}", f"Band {n}", "rock" if n % 2 else "jazz", "Spain", None, None, None) for n in range(120)]
    texts = spark.createDataFrame([], "text_id long, band_id string, description string")
    described = embed.band_descriptions(bands(spark, rows), texts)
    asked = F.when(F.col("word").isin("rock", "jazz"), F.col("word")).alias("wanted")
    found = embed.shortest_vectors(described, embed.word_weights(described).select("word", "weight", asked), 4)
    assert sorted((r.held, r.id) for r in found.collect()) == [
        ([label], f"b{n:03}") for label, first in (("jazz", 0), ("rock", 1)) for n in range(first, first + 8, 2)
    ]


def test_embeddings_are_one_unit_vector_per_text(spark):
    texts = spark.createDataFrame([(1, ["b", "a", "x"]), (2, ["b"]), (3, ["x"])], "id long, words array<string>")
    weights = spark.createDataFrame([("a", 3.0), ("b", 4.0)], "word string, weight double")
    found = {r.id: (r.words, r.weights) for r in embed.embed_words(texts, "id", weights).collect()}
    assert found == {1: (["a", "b"], pytest.approx([0.6, 0.8])), 2: (["b"], [1.0])}


def test_substring_matching_matches_python(spark):
    import random

    from kgloom.operators.matching import contains_pairs

    rng = random.Random(7)
    # Random strings made up for the test, over a small alphabet so that matches are common.
    alphabet = "abcAB %_.çÇ"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)] + [None]
    terms = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(60)] + [None]
    vdf = spark.createDataFrame([(v,) for v in values], "v string")
    tdf = spark.createDataFrame([(t,) for t in terms], "t string")
    want = {
        (v, t)
        for v in set(values) - {None}
        for t in set(terms) - {None}
        if t.lower() in v.lower()
    }
    assert {(r.v, r.t) for r in contains_pairs(vdf, "v", tdf, "t").collect()} == want


def test_influence_weights_solve_the_network_equations(spark):
    import numpy as np

    from kgloom.plans.influence import influences, network_weights

    # Made-up links: a cycle, a hub, bands without influencers, repeats, a self-link and missing ends.
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "a"), ("e", "f"), ("d", "a"), ("g", "g")]
    rows = [*links, (None, "a"), ("a", None), ("", "b")]
    pairs = sorted({(b, i) for b, i in links if b != i})
    ids = sorted({x for p in pairs for x in p})
    at, n = {x: i for i, x in enumerate(ids)}, len(ids)
    passed = np.full((n, n), 1 / n)
    for band in {b for b, _ in pairs}:
        named = [i for b, i in pairs if b == band]
        passed[:, at[band]] = 0
        passed[[at[i] for i in named], at[band]] = 1 / len(named)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = network_weights(influences(spark.createDataFrame(rows, "band_id string, influencer_id string"))).collect()
    assert {r.id for r in got} == set(ids)
    for r in got:
        assert r.score == pytest.approx(want[at[r.id]], rel=1e-3)
    nobody = spark.createDataFrame([], "band_id string, influencer_id string")
    assert network_weights(influences(nobody)).collect() == []
