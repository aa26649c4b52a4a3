"""Exact and near duplicates against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb

from kgloom.llm import jobs
from kgloom.llm.components import connected_components
from kgloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kgloom.llm.near_dedup import near_duplicates


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_duplicates_match_sql(spark, data_root):
    odd = os.path.join(data_root, "odd")
    folder = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")
    path = os.path.join(folder, "documents.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS FROM '{path}'")
        want = db.execute(jobs.EXACT_DUPLICATES_SQL).fetchall()
    assert rows_of(jobs.exact_duplicates(spark, folder)) == sorted(want, key=repr)


def test_exact_duplicates_with_a_crowded_filter(docs_of):
    """A filter far too small sends all rows to the exact comparison and changes nothing."""
    texts = [f"text {k % 700}" for k in range(1000)]
    found = rows_of(exact_duplicates(docs_of(texts), "doc_id", "text", filter_bits=64))
    assert found == rows_of(exact_duplicates(docs_of(texts), "doc_id", "text"))
    kept = {text: k for k, text in enumerate(texts)}
    assert found == sorted(
        (
            (k, kept[t], 2 if k % 700 < 300 else 1, kept[t] == k, hashlib.sha256(t.encode()).hexdigest())
            for k, t in enumerate(texts)
        ),
        key=repr,
    )


def test_dropping_exact_duplicates_keeps_one_row_and_all_columns(odd_docs, no_docs):
    kept = drop_exact_duplicates(odd_docs, "doc_id", "text")
    assert kept.columns == odd_docs.columns
    rows = kept.select("doc_id", "text").collect()
    assert len({r.text or "" for r in rows}) == len(rows) == 7
    assert {r.doc_id for r in rows} == {2, 3, 5, 6, 7, 8, None}
    assert drop_exact_duplicates(no_docs, "doc_id", "text").count() == 0
    assert exact_duplicates(no_docs, "doc_id", "text").count() == 0


def test_unrepeated_rows_are_not_shuffled(docs_of):
    plan = drop_exact_duplicates(docs_of(["a", "b"]), "doc_id", "text")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "SortMergeJoin" not in plan


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def components(sets):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(x) for x in range(len(sets))]


def test_near_duplicates_match_all_pairs(docs_of, prose):
    """Chains of edits, copies in capitals, short texts, and a passage shared by otherwise different texts."""
    rng, texts = random.Random(5), []
    shared = prose(99, 60)
    for k in range(40):
        words = prose(k, rng.randint(3, 200)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 8)):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
            texts.append(rng.choice([" ", "\n"]).join(words).upper())
        texts.append(prose(1000 + k, 20) + " " + shared)
    sets = [shingles(t) for t in texts]
    want = components(sets)
    found = rows_of(near_duplicates(docs_of(texts), "doc_id", "text"))
    assert found == sorted(((k, len(sets[k]), c, c == k) for k, c in enumerate(want)), key=repr)


def test_large_groups_are_compared_in_blocks(docs_of, prose, monkeypatch):
    monkeypatch.setattr("kgloom.llm.near_dedup.BLOCK_SHINGLES", 1000)
    base, texts = prose(7, 100).split(), []
    for k in range(120):
        words = list(base)
        words[k % 100] = f"own{k}"
        texts.append(" ".join(words))
    found = near_duplicates(docs_of(texts), "doc_id", "text").collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs, "doc_id", "text").collect()
    found = {(r.doc_id, r.n_shingles > 0, r.component_id, r.kept) for r in rows}
    assert found == {
        (1, False, 1, True), (2, False, 2, True), (3, False, 3, True), (4, True, 4, True), (5, True, 4, False),
        (6, True, 6, True), (7, True, 7, True), (8, True, 8, True), (None, True, None, True), (None, False, None, True),
    }
    assert near_duplicates(no_docs, "doc_id", "text").count() == 0


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 700)] + [(7, 699)]
    odd = [(None, 3), (4, None), (5, 5), (101, 100)]
    found = dict(connected_components(spark.createDataFrame(chain + star + odd, "a long, b long"), "a", "b").collect())
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(500, 700)]}
