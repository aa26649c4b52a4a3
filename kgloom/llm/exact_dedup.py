"""Exact duplicates of texts: a two-pass Bloom filter lets unrepeated rows through without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.session import work_dir

#: Size of the filter, and with it the most that is broadcast (an eighth of it in bytes).  A filter that is too small
#: for the corpus lets more rows through to the exact comparison; it never changes the result.
FILTER_BITS = 1 << 27
PROBES = 2


def _positions(text: Column, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), text), F.lit(filter_bits)) + 1 for seed in range(PROBES)]


def _repeated(rows: DataFrame, filter_bits: int) -> DataFrame:
    """``rows`` with ``repeated``: false only if no other row can have the same ``text``.

    The first pass counts the rows at each filter position and keeps the
    positions that more than one reached, as bitmaps; the second looks up the
    positions of each row.
    """
    probes = _positions(F.col("text"), filter_bits)
    crowded = rows.select(F.explode(F.array(*probes)).alias("at")).groupBy("at").count().where("count > 1")
    bitmaps = crowded.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")
    )
    for k, at in enumerate(probes):
        bit = F.bitmap_bit_position(at)
        byte = F.conv(F.hex(F.substring(F.col("bitmap"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        rows = (
            rows.withColumn("bucket", F.bitmap_bucket_number(at))
            .join(F.broadcast(bitmaps), "bucket", "left")
            .withColumn(f"hit_{k}", F.getbit(F.coalesce(byte, F.lit(0)), (bit % 8).cast("int")) == 1)
            .drop("bucket", "bitmap")
        )
    hits = [F.col(f"hit_{k}") for k in range(PROBES)]
    return rows.withColumn("repeated", hits[0] & hits[1]).drop(*(f"hit_{k}" for k in range(PROBES)))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For every row, which of the rows with the same text stays: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    The largest id of a group stays.  Null texts count as empty ones.  A null
    id is smaller than any other; rows that repeat both id and text are all
    marked as kept (``drop_exact_duplicates`` leaves one of them).
    """
    work_dir(docs.sparkSession)
    rows = (
        _repeated(_rows(docs, id_col, text_col).drop("row"), filter_bits)
        .select("id", F.sha2("text", 256).alias("text_sha256"), "repeated")
        .checkpoint()
    )
    several = rows.where("repeated")
    groups = several.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = rows.where("not repeated").select("text_sha256", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long"))
    return (
        alone.union(several.join(groups, "text_sha256").select("text_sha256", "id", "keep_id", "group_size"))
        .toDF("text_sha256", "doc_id", "keep_id", "group_size")
        .select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str, text_col: str, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each text, that of the largest id; null texts count as empty ones.

    Rows whose text can't repeat pass straight through; each task keeps one
    row of a group before the others are shuffled.
    """
    rows = _repeated(_rows(docs, id_col, text_col), filter_bits)
    firsts = (
        rows.where("repeated")
        .groupBy(F.sha2("text", 256).alias("text_sha256"))
        .agg(F.max_by("row", F.struct("id")).alias("row"))
    )
    return rows.where("not repeated").select("row").union(firsts.select("row")).select("row.*")
