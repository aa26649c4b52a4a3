"""Case-insensitive substring matching between two columns of text.

Search terms are matched against distinct values (countries, genres, names),
never against raw rows, through a 3-gram index: every value is cut into its
overlapping 3-grams (1- and 2-grams for short terms), each term looks up only
the values holding its *rarest* gram (an equi-join), and those candidates are
verified with ``contains``.  The work is the total length of the values plus
the postings of each term's rarest gram, not values times terms.  The index
holds numbers in place of values, and what it is joined with is as small as
the terms, so it is seldom moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.session import stored

GRAM = 3


def contains_pairs(values: DataFrame, value_col: str, terms: DataFrame, term_col: str) -> DataFrame:
    """Pairs ``(value, term)`` where ``lower(value)`` contains ``lower(term)``.

    NULL values and NULL terms never match; an empty term matches every value.
    Matching is literal: ``%``, ``_`` and ``.`` have no special meaning.
    The result has the columns ``value_col`` and ``term_col``.
    """
    v, t = (
        df.select(F.col(col).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
        .withColumn(f"{name}l", F.lower(name))
        for df, col, name in ((values, value_col, "_v"), (terms, term_col, "_t"))
    )
    return _gram_join(v, t).select(F.col("_v").alias(value_col), F.col("_t").alias(term_col))


def _grams(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with a row for each of its runs of one to three characters: ``_g``, and its length ``_n``.

    The text is split once, as cutting substrings out of it counts its characters from the start each time.
    """
    split = texts.where(F.col(text) != "").withColumn("_c", F.split(F.col(text), ""))
    placed = split.select("*", F.posexplode("_c").alias("_at", "_x"))
    after = [F.get("_c", F.col("_at") + k) for k in range(1, GRAM)]
    runs = F.array("_x", *(F.concat("_x", *after[:k]) for k in range(1, GRAM)))
    return placed.select("*", F.posexplode(runs).alias("_n", "_g")).where("_g is not null").withColumn("_n", F.col("_n") + 1)


def _gram_join(v: DataFrame, t: DataFrame) -> DataFrame:
    """Candidates through each term's rarest gram, verified with ``contains``."""
    # A value is a number here; should two values have the same one, both are verified.
    v = stored(v.withColumn("_k", F.xxhash64("_v")), "searched-values")
    # Terms use grams of length min(3, length); empty terms match every value.
    term_grams = _grams(t, "_tl").where(F.col("_n") == F.least(F.size("_c"), F.lit(GRAM))).select("_t", "_tl", "_g")
    wanted = stored(term_grams.select("_g").distinct(), "wanted-grams")
    postings = _grams(v, "_vl").select("_k", "_vl", "_g")
    freq = postings.join(wanted, "_g").groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))
    rarest = term_grams.join(freq, "_g", "left").groupBy("_t", "_tl").agg(
        F.min(F.struct(F.coalesce("_f", F.lit(0)).alias("_f"), "_g")).alias("_m")
    )
    rarest = stored(rarest.where("_m._f > 0").select("_t", "_tl", "_m._g"), "rarest-grams")
    # Far more values hold a term's gram than the term, so they are sorted out before anything is moved.
    holds = F.col("_vl").contains(F.col("_tl"))
    hits = postings.join(rarest, "_g").where(holds).drop("_vl").join(v, "_k").where(holds).select("_v", "_t").distinct()
    # The terms are distinct, so the side of the empty one has one row at most.
    return hits.unionByName(v.join(F.broadcast(t.where("_tl = ''")), F.length("_tl") == 0).select("_v", "_t"))
