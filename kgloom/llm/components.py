"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.session import work_dir


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another; the component is its smallest node.

    Every round hangs larger neighbours on the smallest one seen, so the
    number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is only ever grouped by a minimum and joined, never
    gathered.  Each round is kept in the shared checkpoint folder.  Links with
    a null end and links of a node to itself say nothing.
    """
    work_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before, now = None, _mark(edges)
    while before != now:
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        roots = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        hung = (
            both.where("v > u")
            .join(roots, "u")
            .select(F.col("v").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        lowest = hung.groupBy("high").agg(F.min("low").alias("root"))
        edges = (
            hung.join(lowest, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
            .where("high != low")
            .distinct()
            .checkpoint()
        )
        before, now = now, _mark(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
