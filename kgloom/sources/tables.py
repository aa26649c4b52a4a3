"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps the scan free of inference and lets the
Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAND_ROWS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("refresh_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("award", T.StringType()),
    ]
)

ART_ROWS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("refresh_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in ["id", "name", "type", "creator", "movement", "country", "date", "material", "location"]
    ]
)

STATEMENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["s", "p", "o", "o_kind", "lang"]]
)

QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

COMPARE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("t1", T.StringType()),
        T.StructField("t2", T.StringType()),
    ]
)

SEED_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("seed", T.StringType()),
    ]
)

INFLUENCE_LINKS = T.StructType(
    [T.StructField("ord", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ["band_id", "influencer_id", "band", "influenced_by", "genre"]]
)

ENTITY_VECTORS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS = {
    "band_rows": BAND_ROWS,
    "art_rows": ART_ROWS,
    "kg_statements": STATEMENTS,
    "kg_terms": STATEMENTS,
    "questions": QUESTIONS,
    "compare_requests": COMPARE_REQUESTS,
    "seed_requests": SEED_REQUESTS,
    "influence_links": INFLUENCE_LINKS,
    "entity_vectors": ENTITY_VECTORS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source graph: entity statements and vocabulary statements together."""
    return read_table(spark, base_dir, "kg_statements").unionByName(read_table(spark, base_dir, "kg_terms"))
