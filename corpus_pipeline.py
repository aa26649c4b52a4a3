"""A training corpus from raw documents: good ones, once each, without benchmark items, packed into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.llm import decontaminate, exact_dedup, jobs, near_dedup, packing, quality, tokenizer
from kgloom.session import fresh_location
from kgloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = jobs.training_labels(read_table(spark, base_dir, "labels"))
    return quality.keep_good(docs, "doc_id", "text", labels, "doc_id", "quality")


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    found = near_dedup.near_duplicates(docs, "doc_id", "text")
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    benchmark = read_table(spark, base_dir, "benchmark")
    return decontaminate.drop_contaminated(docs, "text", benchmark, "item_id", "text")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer.definition())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each writes its rows to the shared work folder for the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        location = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return STAGES[-1][1](spark, docs, base_dir)
