"""The corpus operators applied to the tables of a folder: one row for each document, page or conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.llm import (
    chat,
    decontaminate,
    exact_dedup,
    hard_negatives,
    near_dedup,
    packing,
    pii,
    quality,
    secret_scan,
    source_divergence,
    token_counts,
    tokenizer,
    url_filter,
    warc,
)
from kgloom.sources.tables import read_table

EXACT_DUPLICATES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM d WINDOW w AS (PARTITION BY text)
"""

AUDIT_SOURCES_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS r, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
  FROM documents),
w AS (
  SELECT r, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM d),
t AS (
  SELECT r, lang, source, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS n
  FROM w GROUP BY ALL),
k AS (SELECT lang, term, sum(n) AS total FROM t GROUP BY ALL HAVING count(*) >= 30),
c AS (SELECT lang, source, term, sum(n) AS n FROM t SEMI JOIN k USING (lang, term) GROUP BY ALL),
l AS (SELECT lang, count(*) AS v, sum(total) AS size FROM k GROUP BY lang),
s AS (
  SELECT lang, source, coalesce(v, 0) AS v, l.size AS lang_size, coalesce(c.size, 0) AS size
  FROM (SELECT DISTINCT lang, source FROM d) LEFT JOIN l USING (lang)
  LEFT JOIN (SELECT lang, source, sum(n) AS size FROM c GROUP BY ALL) AS c USING (lang, source)),
p AS (
  SELECT lang, source, term, coalesce(n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // (size + 5 * v) AS p,
    1 + 1000000000::HUGEINT * (total + 5) // (lang_size + 5 * v) AS q
  FROM s JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
f AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(o.v, 0) AS value
  FROM s AS a JOIN s AS b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
    SELECT x.lang, x.source AS one, y.source AS other, sum(abs(x.p - y.p)) AS v
    FROM p AS x JOIN p AS y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) AS o
  ON o.lang = a.lang AND o.one = a.source AND o.other = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM f)
WHERE part = 'pair' OR rank <= 50
"""


def find_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that stand in documents: a row for each document and item."""
    docs, benchmark = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return decontaminate.find_benchmark_items(docs, "doc_id", "text", benchmark, "item_id", "text")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"), "doc_id", "text")


def scan_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, base_dir, "documents"), "doc_id", "text")
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    written = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS)),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from: two thirds of them by the checksum of the id; the rest is held out."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learnt from two thirds of the labels."""
    labels = training_labels(read_table(spark, base_dir, "labels"))
    docs = read_table(spark, base_dir, "documents")
    scored = quality.score_documents(docs, "doc_id", "text", labels, "doc_id", "quality")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict; hosts are judged by the labels of the documents their pages show."""
    pages, labels = read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "labels")
    shown = pages.select(
        url_filter.url_host(F.col("url")).alias("host"),
        F.regexp_extract(url_filter.url_path(F.col("url")), "^/[a-z]+/([0-9]{1,18})", 1).alias("shown"),
    ).where("shown != ''")
    outcomes = shown.join(labels, shown["shown"].cast("long") == labels["doc_id"]).select("host", "quality")
    reputation = url_filter.host_reputation(outcomes, "host", "quality")
    return url_filter.judge_urls(pages, "page_id", "url", reputation)


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    pieces = tokenizer.vocabulary(tokenizer.definition())
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), "doc_id", "text", pieces)


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(read_table(spark, base_dir, "documents"), "doc_id", "text")
    written = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "iban")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, "doc_id", "text", tokenizer.definition()).drop("ids")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = chat.read_turns(row["formatted"])
            learnt = "".join(chat.unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"])
            out.append(
                {
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                    "loss_chars": len(learnt),
                    "loss_sha256": sha256(learnt),
                    "formatted_chars": len(row["formatted"]),
                }
            )
        yield pa.RecordBatch.from_pylist(out)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and read each back: its turns, and the text under its loss mask."""
    typed = turns.withColumn("content", chat.text_parts(F.col("text")))
    formatted = chat.format_conversations(typed, "conv_id", "turn", "role", "content")
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of similar ones that it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), "doc_id", "text")


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, and the terms that each of them prefers."""
    return source_divergence.audit_sources(read_table(spark, base_dir, "documents"), "lang", "source", "text")


def mine_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh takes the next label, as a wrong one would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_negatives(vectors, "vec_id", "label", "embedding", F.col("vec_id") % 100 == 0)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from normalised web archives, repeated payloads as references."""
    archives = warc.archive_pages(read_table(spark, base_dir, "pages"), "page_id", "url", "html")
    return warc.read_archives(archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
