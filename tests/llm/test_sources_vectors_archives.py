"""Source audits, hard negatives and web archives against plain Python and SQL; all texts and vectors are made up."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgloom.llm import hard_negatives, jobs, source_divergence, warc
from oracle import assert_matches, duck


def test_audit_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if os.path.isdir(path):
            assert_matches(jobs.audit_sources(spark, path), duck(path), jobs.AUDIT_SOURCES_SQL)


@pytest.fixture
def plain_audit():
    """The audit in plain Python, over rows of (lang, source, text)."""

    def audit(rows, min_documents):
        letters = lambda c: c if c > "\x7f" or c.isalpha() else " "
        lower = lambda c: c.lower() if c <= "\x7f" else c
        split = [(a or "", b or "", "".join(lower(letters(c)) for c in t or "").split(" ")) for a, b, t in rows]
        out = []
        for lang in {r[0] for r in split}:
            docs = [(source, [w for w in words if w]) for a, source, words in split if a == lang]
            terms = {w for _, ws in docs for w in ws}
            terms = sorted(t for t in terms if sum(t in ws for _, ws in docs) >= min_documents)
            share = {}
            for source in [*{s for s, _ in docs}, None]:
                words = [w for s, ws in docs if source in (s, None) for w in ws]
                counts = [words.count(t) for t in terms]
                share[source] = [1 + 10**9 * (n + 5) // (sum(counts) + 5 * len(terms)) for n in counts], counts
            whole = share.pop(None)[0]
            for source, (mine, counts) in share.items():
                pairs = [(-sum(abs(a - b) for a, b in zip(mine, o)), s) for s, (o, _) in share.items() if s != source]
                more = [(q - p, t) for p, q, t, n in zip(mine, whole, terms, counts) if n and p > q]
                for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:50])):
                    out += [(lang, source, part, item, -value, k) for k, (value, item) in enumerate(found, 1)]
        return sorted(out)

    return audit


def test_audit_of_many_sources_and_odd_rows(spark, prose, plain_audit):
    rng = random.Random(1)
    words = prose(1, 90).split() + ["Élan", "élan", "naïve", "中文"]
    rows = [("aa", f"s{rng.randint(0, 80):02}", " ".join(rng.choices(words, k=6))) for _ in range(700)]
    # Sources without text, without kept terms, alone in their language, and null everywhere.
    rows += [("aa", "empty", ""), ("aa", None, None), (None, None, "one"), ("b", "x", "Rare"), ("b", "y", "words-1")]
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], "lang string, source string, text string, term string, n int")
    found = source_divergence.audit_sources(docs, "lang", "source", "text", min_documents=3)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, 3)
    assert source_divergence.audit_sources(docs.where("false"), "lang", "source", "text").count() == 0


def test_words_of_long_texts_are_split_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "PART_BYTES", 8)
    text = "a bc, DEF " + "x" * 50 + " é" * 9 + "  end"
    words = [w for part in source_divergence._words(pa.py_buffer(text.encode())) for w in part]
    assert words == text.replace(",", " ").lower().encode().split()


def test_hard_negatives_match_plain_scores(spark):
    rng = random.Random(2)
    near = [[rng.gauss(0, 0.1) for _ in range(20)] for _ in range(4)]
    vectors = [(k, k % 4, [x + rng.gauss(0, 0.05) for x in near[k % 4 if k % 3 else 0]]) for k in range(300)]
    vectors += [(300 + k, 1, vectors[0][2]) for k in range(3)]  # ties
    odd = [(400, None, [0.1] * 20), (401, 1, None), (402, 1, [None, 0.1]), (403, 1, [math.nan]), (404, 2, [math.inf])]
    odd += [(None, 1, [0.5] * 20), (405, 1, []), (406, 2, [0.2, 3e38]), (407, 2, [-3e38, 0.1])]
    whole = {
        i: (label, [math.floor(max(min(256 * float(np.float32(x)), 1 << 24), -1 << 24)) for x in v])
        for i, label, v in vectors + odd[-3:]
    }
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    want = []
    for anchor in [i for i in whole if i % 10 == 0]:
        best = sorted((-score(anchor, i), i) for i in whole if i != anchor and whole[i][0] == whole[anchor][0])[:5]
        for p, positive in best:
            others = sorted((-score(anchor, i), i) for i in whole if whole[i][0] != whole[anchor][0])
            fit = [(n, i) for n, i in others if -30 * p <= -100 * n <= -90 * p][:10]
            want += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    rows = [(*row, 0, 1) for row in vectors + vectors[:20] + odd]
    table = spark.createDataFrame(rows, "vec_id long, label int, v array<float>, block int, slot int").repartition(3)
    mine = lambda df: hard_negatives.mine_negatives(df, "vec_id", "label", "v", F.col("vec_id") % 10 == 0)
    assert want and sorted(map(tuple, mine(table).collect())) == sorted(want)
    assert mine(table.where("false")).count() == 0


def test_table_scores_are_exact():
    rng = np.random.default_rng(0)
    anchors, others = rng.integers(-(1 << 24), 1 << 24, (70, 16)), rng.integers(-300, 300, (50, 16))
    assert (hard_negatives.scores(anchors, hard_negatives.bit_planes(others)) == anchors @ others.T).all()


def test_blocks_give_the_same_negatives(spark, monkeypatch, data_root):
    path = os.path.join(data_root, "sf0.001")
    whole = sorted(map(tuple, jobs.mine_negatives(spark, path).collect()))
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 2)
    assert sorted(map(tuple, jobs.mine_negatives(spark, path).collect())) == whole


@pytest.fixture
def pages(spark):
    """Made-up pages: repeated, short, empty and null payloads, odd URLs, and missing or negative ids."""
    same, short = "<p>" + "same page " * 20, "x" * 99
    rows = [(5, "http://a.org/ü?q=1 2\n", same), (3, None, same), (9, "http://b.org", same), (-2, "", "é" * 50)]
    rows += [(1, "u", short), (2, "u", short), (10, "u", None), (11, "u", ""), (None, "u", same), (12, "u", "\r\n\r\nWARC/1.1\r\n")]
    rows += [(100 + k, f"http://c.org/{k}", f"page {k} " * 40) for k in range(40)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "id long, url string, html string, archive string")


def test_archives_give_pages_back(pages):
    archives = warc.archive_pages(pages, "id", "url", "html", most_records=7)
    read = {r.record_id: r for r in warc.read_archives(archives).collect()}
    rows = pages.collect()
    assert len(read) == len(rows) and archives.agg(F.sum("records")).first()[0] == len(rows)
    for row in rows:
        payload, got = (row.html or "").encode(), read[row.id]
        assert (got.payload_bytes, got.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        repeats = row.id in (5, 9, None)
        assert (got.record_type, got.refers_to) == (("revisit", 3) if repeats else ("response", None))
        assert got.payload == (None if repeats else payload)
    assert read[5].url == "http://a.org/%C3%BC?q=12" and read[3].url == "about:blank"
    assert warc.read_archives(warc.archive_pages(pages.where("false"), "id", "url", "html")).count() == 0


def test_members_can_be_read_alone(pages):
    from pyarrow.fs import FileSystem

    for archive, index, records in warc.archive_pages(pages.where("id >= 100"), "id", "url", "html").collect():
        files, path = FileSystem.from_uri(archive)
        _, index_path = FileSystem.from_uri(index)
        entries = [line.split() for line in open(index_path)]
        assert len(entries) == records
        for uri, offset, length in reversed(entries):
            record = warc.read_member(files, path, int(offset), int(length))
            assert record.headers["WARC-Record-ID"] == uri and record.block.startswith(b"HTTP/1.1 200 OK")
        whole = gzip.decompress(open(path, "rb").read())
        assert len(list(warc.read_records(io.BytesIO(whole)))) == records


def test_one_stream_becomes_many_members():
    records = [warc.page_record(k, "http://a.org", b"text " * k, "0", "2026-01-01T00:00:00Z") for k in range(5)]
    out = io.BytesIO()
    source = io.BytesIO(gzip.compress(b"".join(map(warc.record_bytes, records))))
    entries = list(warc.normalise_stream(source, out, {2: 1}))
    kinds = []
    for _, offset, length in entries:
        # Exactly one member: nothing is left after its end.
        member = zlib.decompressobj(31)
        text = member.decompress(out.getvalue()[offset : offset + length])
        assert member.eof and not member.unused_data
        kinds.append(next(warc.read_records(io.BytesIO(text))).headers["WARC-Type"])
    assert kinds == ["response", "response", "revisit", "response", "response"]
    assert sum(length for *_, length in entries) == len(out.getvalue())


def test_pages_job_follows_its_rules(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(path, "pages.parquet")).select("page_id", "html").collect()
    first = {}
    for row in sorted(rows):
        first.setdefault(row.html or "", row.page_id)
    want = []
    for row in rows:
        payload, refers = (row.html or "").encode(), first[row.html or ""]
        again = refers != row.page_id and len(payload) >= 100
        kind = ("revisit", refers) if again else ("response", None)
        want.append((row.page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    assert sorted(map(tuple, jobs.archive_pages(spark, path).collect())) == sorted(want)
