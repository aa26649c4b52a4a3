"""Edge cases of the column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from kgloom.functions.dates import decade, decade_label, leading_year
from kgloom.functions.text import clean_text, percent_half_up, scrub_text, shorten, shown_label, trunc_mean


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_shown_label(spark):
    assert _one(spark, shown_label, None) == "Unknown"
    assert _one(spark, shown_label, "") == "Unknown"
    assert _one(spark, shown_label, "http://kg.example/entity/Q9#frag_ment") == "frag ment"
    assert _one(spark, shown_label, "http://kg.example/entity/") == ""
    assert _one(spark, shown_label, "Dune_Sea") == "Dune Sea"
    assert _one(spark, shown_label, "HTTP/a/b") == "HTTP/a/b"


def test_clean_and_scrub(spark):
    assert _one(spark, clean_text, "\t a\r\nb \n") == "a  b"
    assert _one(spark, clean_text, None) is None
    assert _one(spark, scrub_text, ' "x"\ty \n') == "x \ty"
    assert _one(spark, scrub_text, "\ta ") == "\ta"


def test_shorten(spark):
    assert _one(spark, lambda c: shorten(c, 5), "abcdef") == "abcde..."
    assert _one(spark, lambda c: shorten(c, 5), "abcde") == "abcde"
    assert _one(spark, lambda c: shorten(c, 5), "") == "Unknown"


def test_years_and_decades(spark):
    assert _one(spark, leading_year, "-0500-01-01T00:00:00Z") == -500
    assert _one(spark, leading_year, "1872-01-01T00:00:00Z") == 1872
    assert _one(spark, leading_year, "N/A") is None
    assert _one(spark, leading_year, "99999999999-01-01") is None
    assert _one(spark, leading_year, "http://kg.example/.well-known/genid/1") is None
    assert _one(spark, decade, -501, "int") == -510
    assert _one(spark, lambda c: decade_label(decade(c)), 1979, "int") == "1970s"


def test_percentages_round_half_up_exactly(spark):
    rows = spark.createDataFrame([(1, 16), (1, 8), (2, 3), (0, 5), (3, 0)], "a long, b long")
    got = [r.p for r in rows.select(percent_half_up("a", "b").alias("p")).collect()]
    assert got == [6.3, 12.5, 66.7, 0.0, 0.0]


def test_truncated_mean(spark):
    rows = spark.createDataFrame([(3939, 2), (-3, 2), (0, 0)], "t long, n long")
    assert [r.m for r in rows.select(trunc_mean("t", "n").alias("m")).collect()] == [1969, -1, None]
