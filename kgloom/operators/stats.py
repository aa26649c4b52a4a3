"""Ranked statistics over catalogs and graph values.

Results use one long shape, ``(facet, rank, label, value)``, so several
facets come from one scan: the facet columns are unpivoted, counted with a
single partial-plus-final aggregation and ranked per facet with a
``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgloom.functions.dates import decade, decade_label
from kgloom.functions.text import UNKNOWN, clean_text, is_valid_id
from kgloom.operators.catalog import first_per_key
from kgloom.operators.ranking import top_k


def unpivot_values(df: DataFrame, cols: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """``(*id_cols, facet, label)`` rows, one per column value; NULLs dropped."""
    ids = id_cols or []
    return df.unpivot(ids, cols, "facet", "label").where(F.col("label").isNotNull())


def top_facet_values(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """Top ``k`` values per column by row count, ties by label.

    Columns: ``facet, rank, label, value``.
    """
    counts = unpivot_values(df.select(*cols), cols).groupBy("facet", "label").agg(F.count(F.lit(1)).alias("value"))
    ranked = top_k(counts, [F.col("value").desc(), F.col("label")], k, per=["facet"])
    return ranked.select("facet", F.col("rank").cast("int"), "label", "value")


def facet_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per value of each column: ``facet, label, value``."""
    return unpivot_values(df.select(*cols), cols).groupBy("facet", "label").agg(F.count(F.lit(1)).alias("value"))


def entity_values(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``(id, facet, label)`` of cleaned non-NULL values per valid id."""
    clean = rows.where(is_valid_id("id")).select("id", *[clean_text(c).alias(c) for c in cols])
    return unpivot_values(clean, cols, ["id"]).distinct()


def top_entity_values(rows: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """Top ``k`` values per column by number of entities holding them.

    Columns: ``facet, rank, label, value``.
    """
    counts = entity_values(rows, cols).groupBy("facet", "label").agg(F.count(F.lit(1)).alias("value"))
    ranked = top_k(counts, [F.col("value").desc(), F.col("label")], k, per=["facet"])
    return ranked.select("facet", F.col("rank").cast("int"), "label", "value")


def facet_values(band_rows: DataFrame) -> DataFrame:
    """Available genres, countries (as delivered) and decades (``1970s``): ``facet, value``."""
    genres = band_rows.select(F.lit("genre").alias("facet"), F.col("genre").alias("value"))
    countries = band_rows.select(F.lit("country").alias("facet"), F.col("country").alias("value"))
    decades = band_rows.where(F.col("start_year").isNotNull()).select(
        F.lit("decade").alias("facet"), decade_label(decade("start_year")).alias("value")
    )
    return genres.unionByName(countries).unionByName(decades).where(F.col("value").isNotNull()).distinct()


def _band_facets(band_rows: DataFrame) -> DataFrame:
    """``id, facet, label``: each band's distinct genres, countries and founding years, on any of its rows."""
    as_text = band_rows.withColumn("start_year", F.col("start_year").cast("string"))
    return entity_values(as_text, ["genre", "country", "start_year"])


def _holding(
    bands: DataFrame, facets: DataFrame, genre: str | None, country: str | None, founded: int | None
) -> DataFrame:
    """Those ``bands`` that hold every value set: a genre, a country, and a founding year in the decade ``founded``."""
    label, year = F.col("label"), F.col("label").try_cast("int")
    for facet, wanted, holds in (
        ("genre", genre, label == genre),
        ("country", country, label == country),
        ("start_year", founded, decade(year) == founded),
    ):
        if wanted is not None:
            bands = bands.join(facets.where((F.col("facet") == facet) & holds).select("id"), "id", "left_semi")
    return bands


def faceted_stats(
    band_rows: DataFrame, genre: str | None, country: str | None, k: int = 15, founded: int | None = None
) -> DataFrame:
    """Band statistics under optional filters, combined by AND: exact genre and country, and decade (like 1970).

    Rows: ``total`` (label NULL), top ``k`` genres and countries by number of
    selected bands holding them, and selected bands per decade (ascending).
    Columns: ``facet, rank, label, value``.
    """
    vals = _band_facets(band_rows)
    selected = _holding(vals.select("id").distinct(), vals, genre, country, founded)
    sel = vals.join(selected, "id", "left_semi")
    total = selected.agg(
        F.lit("total").alias("facet"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.count(F.lit(1)).alias("value"),
    )
    gc = sel.where(F.col("facet").isin("genre", "country")).groupBy("facet", "label").agg(
        F.count(F.lit(1)).alias("value")
    )
    gc = top_k(gc, [F.col("value").desc(), F.col("label")], k, per=["facet"]).select(
        "facet", F.col("rank").cast("int"), "label", "value"
    )
    dec = (
        sel.where(F.col("facet") == "start_year")
        .select("id", decade(F.col("label").cast("int")).alias("decade"))
        .distinct()
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("value"))
    )
    # One row per decade: ranking them all is a window over an aggregate.
    dec = dec.withColumn("facet", F.lit("decade")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("facet").orderBy("decade"))
    )
    dec = dec.select("facet", F.col("rank").cast("int"), decade_label("decade").alias("label"), "value")
    return total.unionByName(gc).unionByName(dec)


def top_list_bands(
    band_rows: DataFrame,
    list_col: str,
    k: int = 15,
    genre: str | None = None,
    country: str | None = None,
    founded: int | None = None,
) -> DataFrame:
    """Bands with the most distinct values of ``list_col`` (members or awards), filtered as in ``faceted_stats``.

    ``<list_col>s`` is the sorted distinct non-NULL texts as delivered;
    name, genre and country come from the smallest-ord row.  Ties by id.
    Columns: ``rank, id, name, genre, country, <list_col>s_count, <list_col>s``.
    """
    plural = f"{list_col}s"
    valid = _holding(band_rows.where(is_valid_id("id")), _band_facets(band_rows), genre, country, founded)
    counts = valid.groupBy("id").agg(F.count_distinct(list_col).alias(f"{plural}_count"))
    best = F.broadcast(top_k(counts, [F.col(f"{plural}_count").desc(), F.col("id")], k))  # k rows
    chosen = valid.join(best.select("id"), "id", "left_semi")
    lists = chosen.groupBy("id").agg(F.sort_array(F.collect_set(list_col)).alias(plural))
    first = first_per_key(chosen.select("id", "ord", "name", "genre", "country"), "id")
    out = lists.join(first, "id").join(best, "id")
    return out.select(
        F.col("rank").cast("int"),
        "id",
        *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("name", "genre", "country")],
        F.col(f"{plural}_count").cast("int"),
        plural,
    )


def approx_faceted_counts(band_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bands per genre and per country (HyperLogLog++).

    Every value appears once; estimates keep within a few percent.  Columns:
    ``facet, value, bands``.
    """
    vals = unpivot_values(band_rows.where(is_valid_id("id")).select("id", "genre", "country"), ["genre", "country"], ["id"])
    return vals.groupBy("facet", F.col("label").alias("value")).agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("bands")
    )


def stats_by_filter(band_rows: DataFrame, k: int = 15) -> DataFrame:
    """Total, most awarded and largest bands under every combination of genre, country and decade filters.

    A filter that isn't set is NULL.  A band passes if it holds every value
    set, on whichever rows.  The lists hold the ids of the ``k`` passing bands
    with most distinct awards or members, ties by id; bands with none are left
    out.  Columns: ``genre, country, decade, total_bands, top_awarded_bands,
    bands_with_most_members``.
    """
    filters = ["genre", "country", "decade"]
    bands = (
        band_rows.where(is_valid_id("id"))
        .groupBy("id")
        .agg(
            F.collect_set(clean_text("genre")).alias("genres"),
            F.collect_set(clean_text("country")).alias("countries"),
            F.collect_set(decade("start_year").cast("int")).alias("decades"),
            F.size(F.collect_set("award")).alias("awards"),
            F.size(F.collect_set("member")).alias("members"),
        )
    )
    for values, name in (("genres", "genre"), ("countries", "country"), ("decades", "decade")):
        unset = F.array(F.lit(None).cast("int" if name == "decade" else "string"))
        bands = bands.withColumn(name, F.explode(F.concat(values, unset))).drop(values)
    totals = bands.groupBy(*filters).agg(F.count(F.lit(1)).alias("total"))
    listed = bands.select(
        *filters,
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("list"), F.col(c).alias("size")) for c in ("awards", "members")])
        ).alias("l"),
    ).select(*filters, "id", "l.*")
    best = top_k(listed.where("size > 0"), [F.col("size").desc(), F.col("id")], k, per=[*filters, "list"])
    # Grouping, unlike a join, takes filters that are not set as equal.
    both = totals.unionByName(best.select(*filters, "list", "rank", "id"), allowMissingColumns=True)

    def ids(name: str) -> Column:
        found = F.collect_list(F.when(F.col("list") == name, F.struct("rank", "id")))
        return F.sort_array(found)["id"]

    return both.groupBy(*filters).agg(
        F.max("total").alias("total_bands"),
        ids("awards").alias("top_awarded_bands"),
        ids("members").alias("bands_with_most_members"),
    )
