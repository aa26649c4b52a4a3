"""Top-k helpers with a total order.

Per-group top-k is ``row_number() <= k`` over a window; Spark plans it as a
``WindowGroupLimit`` that already cuts each group to ``k`` rows before the
shuffle, so a hot group never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order: list[Column | str], k: int, per: list[str] | None = None, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows by ``order`` (per group when ``per`` is given), with a 1-based rank.

    Without groups the rows are cut with ``orderBy().limit(k)``, planned as
    a distributed take-ordered, and only those ``k`` rows are ranked.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def share_of_max(df: DataFrame, facet: str = "facet", value: str = "value") -> DataFrame:
    """Adds ``share``: each value as a percentage of the largest in its facet, half up to one decimal."""
    from kgloom.functions.text import percent_half_up

    w = Window.partitionBy(facet)
    return df.withColumn("share", percent_half_up(F.col(value), F.max(value).over(w)))


def dense_sequence(df: DataFrame, order: list[str], out_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without gathering them in one task.

    Rows are range-partitioned on ``order``; each partition numbers its rows
    locally, and a per-partition count (one row per partition) gives the
    offsets.  ``order`` must be a total order (no ties).
    """
    from kgloom.session import work_dir

    # Without a partition count, adaptive execution merges small neighbouring
    # ranges, which keeps them in order.  The range bounds come from a sample;
    # pinning the partitioned rows in the shared checkpoint folder keeps local
    # numbers and offsets consistent even if a lost executor forces a
    # recomputation.
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    parted = ranged.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition, so the offsets table is bounded by the partition count.
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")
