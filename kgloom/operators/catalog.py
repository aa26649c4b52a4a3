"""Catalog projections: defaults, id checks, first-row deduplication, search keys.

A catalog keeps one whole row per entity: the one with the smallest list
position (``ord``).  ``min`` over a struct led by ``ord`` picks it in a single
aggregation with map-side partial aggregation, so a band holding a third of
all rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.functions.text import NO_DATE, UNKNOWN, is_valid_id, or_unknown, scrub_text

ART_TEXT_FIELDS = ["name", "type", "creator", "movement", "country", "material", "location"]
ART_FIELDS = ["name", "type", "creator", "movement", "country", "date", "material", "location"]
BAND_FIELDS = ["name", "genre", "country"]


def first_per_key(df: DataFrame, key: str, order: str = "ord") -> DataFrame:
    """One whole row per ``key``: the one with the smallest ``order``.

    NULL keys form one group.  Columns and their order are kept.
    """
    others = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.min(F.struct(order, *others)).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}") for c in df.columns])


def dedup_first(rows: DataFrame, key: str = "id", order: str = "ord") -> DataFrame:
    """The first row per id in list order, all columns unchanged."""
    return first_per_key(rows, key, order)


def distinct_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct projected solutions; NULLs compare equal."""
    return rows.select(*cols).distinct()


def drop_invalid_ids(rows: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose id is neither NULL nor empty; white-space ids stay."""
    return rows.where(is_valid_id(key))


def fill_art_defaults(art_rows: DataFrame) -> DataFrame:
    """Catalog columns of artwork rows with defaults for missing values.

    NULL id becomes empty; NULL text fields ``Unknown``; NULL date ``N/A``.
    """
    return art_rows.select(
        "ord",
        F.coalesce("id", F.lit("")).alias("id"),
        *[or_unknown(c).alias(c) if c != "date" else F.coalesce("date", F.lit(NO_DATE)).alias("date") for c in ART_FIELDS],
    )


def band_catalog(band_rows: DataFrame) -> DataFrame:
    """The band catalog: one row per valid id from its smallest-ord row.

    NULL name, genre or country becomes ``Unknown``; ``year`` is the start
    year's decimal text or ``N/A``.  Columns: ``id, ord, name, genre, country, year``.
    """
    first = first_per_key(
        band_rows.where(is_valid_id("id")).select("id", "ord", "name", "genre", "country", "start_year"), "id"
    )
    return first.select(
        "id",
        "ord",
        *[or_unknown(c).alias(c) for c in BAND_FIELDS],
        F.coalesce(F.col("start_year").cast("string"), F.lit(NO_DATE)).alias("year"),
    )


def artwork_catalog(art_rows: DataFrame) -> DataFrame:
    """The artwork catalog: one row per valid id from its smallest-ord row.

    NULL text fields become ``Unknown`` and a NULL date ``N/A``; values are
    otherwise as delivered.  Columns: ``id, ord`` and the eight fields.
    """
    first = first_per_key(art_rows.where(is_valid_id("id")).select("id", "ord", *ART_FIELDS), "id")
    return first.select(
        "id",
        "ord",
        *[F.coalesce(c, F.lit(NO_DATE)).alias(c) if c == "date" else or_unknown(c).alias(c) for c in ART_FIELDS],
    )


def curated_artworks(art_rows: DataFrame) -> DataFrame:
    """The curated artwork catalog used by the statistics and dense triples.

    Defaults first (NULL id read as empty), then the smallest-ord row per id,
    then name and creator scrubbed of quotes and line breaks, then empty ids
    dropped.  Columns: ``id, ord`` and the eight fields.
    """
    filled = fill_art_defaults(art_rows)
    first = first_per_key(filled, "id")
    return first.select(
        "id",
        "ord",
        *[scrub_text(c).alias(c) if c in ("name", "creator") else F.col(c) for c in ART_FIELDS],
    ).where(F.col("id") != "")


def add_search_keys(df: DataFrame, cols: list[str] = ("name", "movement")) -> DataFrame:
    """Adds ``<col>_lower`` for each column: the locale-independent lower case."""
    return df.withColumns({f"{c}_lower": F.lower(c) for c in cols})


__all__ = [
    "UNKNOWN",
    "first_per_key",
    "dedup_first",
    "distinct_rows",
    "drop_invalid_ids",
    "fill_art_defaults",
    "band_catalog",
    "artwork_catalog",
    "curated_artworks",
    "add_search_keys",
]
