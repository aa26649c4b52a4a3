"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from kgloom.sources.tables import ART_ROWS, BAND_ROWS, COMPARE_REQUESTS, SEED_REQUESTS

T0 = dt.datetime(2026, 1, 1)


def bands(spark, rows, refresh_id=1):
    """``rows``: (ord, id, name, genre, country, start_year, member, award)."""
    full = [(o, refresh_id, T0, i, n, g, c, y, m, a) for (o, i, n, g, c, y, m, a) in rows]
    return spark.createDataFrame(full, BAND_ROWS)


def arts(spark, rows):
    """``rows``: (ord, id, name, type, creator, movement, country, date)."""
    full = [(o, 1, T0, i, n, t, cr, mv, co, d, None, None) for (o, i, n, t, cr, mv, co, d) in rows]
    return spark.createDataFrame(full, ART_ROWS)


def requests(spark, rows):
    """``rows``: (request_id, mode, t1, t2)."""
    return spark.createDataFrame([(r, T0, m, a, b) for (r, m, a, b) in rows], COMPARE_REQUESTS)


def seeds(spark, rows):
    """``rows``: (request_id, domain, seed)."""
    return spark.createDataFrame([(r, T0, d, s) for (r, d, s) in rows], SEED_REQUESTS)


# A small band extract (names, genres and places made up for the tests).
F1_BANDS = [
    (1, "b1", "Alder", "rock", "United Kingdom", 1962, "Ann", "Gold"),
    (2, "b1", "Alder", "rock", "United Kingdom", 1962, "Bo", "Gold"),
    (3, "b1", "Alder", "pop rock", "United Kingdom", 1962, "Ann", None),
    (4, "b2", "Birch", "rock", "United Kingdom", 1975, None, None),
    (5, "b3", "Cedar", "jazz", "United Kingdom", 1979, None, None),
    (6, "b3", "Cedar", "jazz", "United States", 1979, None, None),
    (7, "b4", "Dune_Sea", "rock", "United States", None, None, None),
    (8, "b5", "Alder", "blues", "United States", 1990, None, None),
    (9, "b6", "Elm", None, "United States", 2001, None, None),
    (10, "b7", "Fir", "rock", None, 2010, None, None),
]

# A small artwork extract (made up for the tests); material and location are NULL.
F2_ARTS = [
    (1, "a1", "Harbour", "painting", "Ada", "Impressionism", "France", "1872-01-01T00:00:00Z"),
    (2, "a1", "Harbour", "painting", "Ada", "Realism", "France", "1872-01-01T00:00:00Z"),
    (3, "a2", "Harbour at Night", "painting", "Ada", None, "France", None),
    (4, "a3", "Field", "drawing", "Ben", "Impressionism", None, "1905-01-01T00:00:00Z"),
    (5, "a4", "Torso", "sculpture", None, None, "Greece", "-0500-01-01T00:00:00Z"),
    (6, "a5", "Mask", "sculpture", None, "Cubism", "Spain", None),
    (7, "", "Orphan", "print", "Ben", "Realism", "Italy", None),
]
