"""Graph solutions of the band extract.

The triple graph keeps, per band, the *set* of its cleaned values for each
property; it forgets which values came from the same extract row.  A graph
pattern over a band therefore yields every combination of its values.  These
functions build that view straight from the extract rows: the distinct rows of
values, one aggregation by band id (only distinct values travel through the
shuffles, which keeps the hot band cheap), then explodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.functions.text import UNKNOWN, clean_text, is_valid_id, shown_label


#: The sets of a band's values and the columns that they come from.
VALUE_SETS = {"names": "name", "genres": "genre", "countries": "country", "years": "start_year"}


def band_values(band_rows: DataFrame, sets: Sequence[str] = tuple(VALUE_SETS)) -> DataFrame:
    """Per valid band id, the sets of its cleaned names, genres, countries and years.

    Columns: ``id, names, genres, countries, years`` (arrays without NULLs), or
    ``id`` and those of them that ``sets`` names.  Spark leaves unused sets out
    by itself, but still moves their columns, as rows are grouped by them.
    """
    columns = [VALUE_SETS[name] for name in sets]
    # The sets of many bands are collected by sorting all rows.  Members, awards and refreshes repeat
    # a band's values over many rows, so repeats are dropped first.  Spark would take a plain
    # distinct out again, as sets don't need it; rows that are counted stay grouped.
    return (
        band_rows.where(is_valid_id("id"))
        .groupBy("id", *columns)
        .agg(F.count(F.lit(1)).alias("repeats"))
        .where("repeats > 0")
        .groupBy("id")
        .agg(*(F.collect_set(c if c == "start_year" else clean_text(c)).alias(name) for name, c in zip(sets, columns)))
    )


def band_solutions(band_rows: DataFrame, genre_required: bool = True) -> DataFrame:
    """One row per band and combination of its distinct name, genre, country and year.

    Name and genre are required (a band without them gives no rows unless
    ``genre_required`` is off, when a missing genre gives one NULL); country and
    year are optional and give one NULL when missing.  Columns:
    ``id, name, genre, country, year``.
    """
    vals = band_values(band_rows)
    genre_gen = F.explode("genres") if genre_required else F.explode_outer("genres")
    return (
        vals.select("id", "genres", "countries", "years", F.explode("names").alias("name"))
        .select("id", "name", "countries", "years", genre_gen.alias("genre"))
        .select("id", "name", "genre", "years", F.explode_outer("countries").alias("country"))
        .select("id", "name", "genre", "country", F.explode_outer("years").alias("year"))
    )


def shown_solutions(band_rows: DataFrame) -> DataFrame:
    """Band solutions with display columns added.

    Adds ``band`` (shown name), ``location`` (shown country, ``Unknown`` when
    missing) and ``genre_shown``.  Display labels are computed once per
    distinct value of a band, before its values are combined.
    """
    vals = band_values(band_rows)

    def pairs(col: str) -> F.Column:
        return F.transform(col, lambda v: F.struct(v.alias("raw"), shown_label(v).alias("shown")))

    exploded = (
        vals.select("id", pairs("genres").alias("g"), pairs("countries").alias("c"), "years",
                    F.explode(pairs("names")).alias("n"))
        .select("id", "n", "c", "years", F.explode("g").alias("g"))
        .select("id", "n", "g", "years", F.explode_outer("c").alias("c"))
        .select("id", "n", "g", "c", F.explode_outer("years").alias("year"))
    )
    return exploded.select(
        "id",
        F.col("n.raw").alias("name"),
        F.col("g.raw").alias("genre"),
        F.col("c.raw").alias("country"),
        "year",
        F.col("n.shown").alias("band"),
        F.coalesce(F.col("c.shown"), F.lit(UNKNOWN)).alias("location"),
        F.col("g.shown").alias("genre_shown"),
    )


def art_values(art_rows: DataFrame) -> DataFrame:
    """Per valid artwork id, the sets of its cleaned names, creators and movements.

    Columns: ``id, names, creators, movements`` (arrays without NULLs).
    """
    return (
        art_rows.where(is_valid_id("id"))
        .groupBy("id")
        .agg(
            F.collect_set(clean_text("name")).alias("names"),
            F.collect_set(clean_text("creator")).alias("creators"),
            F.collect_set(clean_text("movement")).alias("movements"),
        )
    )


def artworks_by_movement(art_rows: DataFrame, movement: str, k: int = 100, year_from=None, year_to=None) -> DataFrame:
    """Artworks of one movement (exact, case-sensitive) with creator, date and country.

    Graph solutions per artwork having the movement: each combination of its
    distinct name, creator (both required), date (``Unknown`` when missing;
    empty or ``N/A`` dates do not count) and country (``Unknown`` when
    missing).  Optional ``year_from`` / ``year_to`` keep dates whose leading
    year lies in the range.  The first ``k`` distinct rows by name, creator,
    date, country, id.  Columns: ``id, name, creator, date, country``.
    """
    from kgloom.functions.dates import leading_year

    date = F.col("date")
    valid_date = F.when(date.isNotNull() & (date != "") & (date != "N/A"), clean_text(date))
    members = art_rows.where(is_valid_id("id") & (clean_text("movement") == movement)).select("id").distinct()
    vals = (
        art_rows.join(members, "id", "left_semi")
        .groupBy("id")
        .agg(
            F.collect_set(clean_text("name")).alias("names"),
            F.collect_set(clean_text("creator")).alias("creators"),
            F.collect_set(valid_date).alias("dates"),
            F.collect_set(clean_text("country")).alias("countries"),
        )
    )
    rows = (
        vals.select("id", "creators", "dates", "countries", F.explode("names").alias("name"))
        .select("id", "name", "dates", "countries", F.explode("creators").alias("creator"))
        .select("id", "name", "creator", "countries", F.explode_outer("dates").alias("date"))
        .select("id", "name", "creator", "date", F.explode_outer("countries").alias("country"))
    )
    if year_from is not None or year_to is not None:
        y = leading_year("date")
        if year_from is not None:
            rows = rows.where(y >= year_from)
        if year_to is not None:
            rows = rows.where(y <= year_to)
    rows = rows.select(
        "id", "name", "creator", F.coalesce("date", F.lit("Unknown")).alias("date"),
        F.coalesce("country", F.lit("Unknown")).alias("country"),
    ).distinct()
    return rows.orderBy("name", "creator", "date", "country", "id").limit(k)
