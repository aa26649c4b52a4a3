"""Catalog, triple and per-row cleaning jobs over the band and artwork extracts.

Each job takes ``(spark, base_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.dates import decade, leading_year
from kgloom.functions.text import is_valid_id, scrub_text, shorten, shown_label
from kgloom.operators import catalog as cat
from kgloom.operators import triples as tr
from kgloom.sources.tables import read_table


def _bands(spark, base_dir):
    return read_table(spark, base_dir, "band_rows")


def _arts(spark, base_dir):
    return read_table(spark, base_dir, "art_rows")


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artwork rows projected to catalog columns with ``Unknown`` / ``N/A`` defaults."""
    return cat.fill_art_defaults(_arts(spark, base_dir))


def drop_invalid_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artwork rows whose id is neither NULL nor empty."""
    return cat.drop_invalid_ids(_arts(spark, base_dir))


def dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole band row per id (NULL and empty ids included): the smallest ord."""
    return cat.dedup_first(_bands(spark, base_dir))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct band solutions without list position and refresh bookkeeping."""
    return cat.distinct_rows(_bands(spark, base_dir), ["id", "name", "genre", "country", "start_year", "member", "award"])


def band_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct triples of the band graph."""
    return tr.band_triples(_bands(spark, base_dir))


def artwork_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct triples of the artwork graph."""
    return tr.artwork_triples(_arts(spark, base_dir))


def artwork_triples_dense(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense triples of the curated artwork catalog, defaults stored as values."""
    return tr.artwork_triples_dense(cat.curated_artworks(_arts(spark, base_dir)))


def catalog_from_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The artwork catalog rebuilt from the artwork triple graph."""
    return tr.catalog_from_triples(tr.artwork_triples(_arts(spark, base_dir)))


def profile_loads(band_rows: DataFrame, art_rows: DataFrame) -> DataFrame:
    """Raw rows, distinct ids and rows with a year or date, per extract."""

    def one(df, domain, year_col):
        return df.agg(
            F.lit(domain).alias("domain"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.count(year_col).alias("with_year"),
        )

    return one(band_rows, "music", "start_year").unionByName(one(art_rows, "art", "date"))


def load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of each extract: raw rows, distinct ids, rows carrying a year or date."""
    return profile_loads(_bands(spark, base_dir), _arts(spark, base_dir))


def scrub_artwork_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artwork names and creators scrubbed of quotes and line breaks."""
    return _arts(spark, base_dir).select("ord", scrub_text("name").alias("name"), scrub_text("creator").alias("creator"))


def clean_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels of raw band names, genres and countries."""
    return _bands(spark, base_dir).select("ord", *[shown_label(c).alias(c) for c in ("name", "genre", "country")])


def add_search_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case search keys of artwork name and movement."""
    return cat.add_search_keys(_arts(spark, base_dir).select("ord", "name", "movement")).select(
        "ord", "name_lower", "movement_lower"
    )


def derive_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and decade of each artwork date text."""
    y = leading_year("date")
    return _arts(spark, base_dir).select("ord", y.alias("year"), decade(y).alias("decade"))


def shorten_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artwork creator and country shortened to display widths 20 and 15."""
    return _arts(spark, base_dir).select(
        "ord", shorten("creator", 20).alias("creator_label"), shorten("country", 15).alias("country_label")
    )


def count_store(band_rows: DataFrame, art_rows: DataFrame, above: int = 100) -> DataFrame:
    """Catalogued entities per domain and in total, flagged as populated above ``above``."""
    music = band_rows.where(is_valid_id("id")).agg(F.lit("music").alias("domain"), F.countDistinct("id").alias("items"))
    art = art_rows.where(is_valid_id("id")).agg(F.lit("art").alias("domain"), F.countDistinct("id").alias("items"))
    both = music.unionByName(art)
    total = both.agg(F.lit("total").alias("domain"), F.sum("items").cast("long").alias("items"))
    out = both.unionByName(total)
    return out.select("domain", "items", (F.col("items") > above).alias("populated"))


def store_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogued entities per domain and in total."""
    return count_store(_bands(spark, base_dir), _arts(spark, base_dir))


def recent_rows(rows: DataFrame, years: int | None, as_of_year: int, year_col: str = "start_year") -> DataFrame:
    """Rows founded in the last ``years`` years as of ``as_of_year``, or with no year.

    There is no upper bound.  ``years`` of 0 or None keeps every row.
    """
    if not years:
        return rows
    y = F.col(year_col)
    return rows.where(y.isNull() | (y >= F.lit(as_of_year - years)))


def filter_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band rows founded since 2006 (20 years as of 2026) or with no year."""
    return recent_rows(_bands(spark, base_dir), 20, 2026)


# Reference SQL (DuckDB dialect) for the jobs above.

_CLEAN = r"regexp_replace(regexp_replace({c}, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g')"


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


def _shown(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE replace(CASE WHEN contains({c}, 'http') "
        f"THEN regexp_extract(regexp_extract({c}, '[^/]*$'), '[^#]*$') ELSE {c} END, '_', ' ') END"
    )


FILL_DEFAULTS_SQL = """
SELECT ord, coalesce(id, '') AS id, coalesce(name, 'Unknown') AS name, coalesce(type, 'Unknown') AS type,
  coalesce(creator, 'Unknown') AS creator, coalesce(movement, 'Unknown') AS movement,
  coalesce(country, 'Unknown') AS country, coalesce(date, 'N/A') AS date,
  coalesce(material, 'Unknown') AS material, coalesce(location, 'Unknown') AS location
FROM art_rows
"""

DROP_INVALID_IDS_SQL = "SELECT * FROM art_rows WHERE id IS NOT NULL AND id <> ''"

DEDUP_FIRST_SQL = """
SELECT ord, refresh_id, fetched_at, id, name, genre, country, start_year, member, award FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM band_rows) WHERE rn = 1
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT id, name, genre, country, start_year, member, award FROM band_rows"

BAND_TRIPLES_SQL = f"""
WITH r AS (SELECT * FROM band_rows WHERE id IS NOT NULL AND id <> ''),
t AS (
  SELECT id AS s, 'rdf:type' AS p, 'schema:MusicGroup' AS o, 'iri' AS o_kind FROM r
  UNION ALL SELECT id, 'schema:name', {_clean('name')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:genre', {_clean('genre')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:location', {_clean('country')}, 'string' FROM r
  UNION ALL SELECT id, 'dbo:activeYearsStartYear', CAST(start_year AS VARCHAR), 'integer' FROM r
  UNION ALL SELECT id, 'schema:member', {_clean('member')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:award', {_clean('award')}, 'string' FROM r)
SELECT DISTINCT s, p, o, o_kind, CAST(NULL AS VARCHAR) AS lang FROM t WHERE o IS NOT NULL
"""

_ART_TRIPLES_CTE = f"""
WITH r AS (SELECT * FROM art_rows WHERE id IS NOT NULL AND id <> ''),
t AS (
  SELECT id AS s, 'rdf:type' AS p, 'schema:VisualArtwork' AS o, 'iri' AS o_kind FROM r
  UNION ALL SELECT id, 'schema:name', {_clean('name')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:artform', {_clean('type')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:creator', {_clean('creator')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:artMovement', {_clean('movement')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:locationCreated', {_clean('country')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:dateCreated', CASE WHEN date <> '' AND date <> 'N/A' THEN {_clean('date')} END,
    'string' FROM r
  UNION ALL SELECT id, 'schema:material', {_clean('material')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:contentLocation', {_clean('location')}, 'string' FROM r),
g AS (SELECT DISTINCT s, p, o, o_kind, CAST(NULL AS VARCHAR) AS lang FROM t WHERE o IS NOT NULL)
"""

ARTWORK_TRIPLES_SQL = _ART_TRIPLES_CTE + "SELECT * FROM g"

CATALOG_FROM_TRIPLES_SQL = _ART_TRIPLES_CTE + """
SELECT s AS id,
  coalesce(min(o) FILTER (WHERE p = 'schema:name'), 'Unknown') AS name,
  coalesce(min(o) FILTER (WHERE p = 'schema:artform'), 'Unknown') AS type,
  coalesce(min(o) FILTER (WHERE p = 'schema:creator'), 'Unknown') AS creator,
  coalesce(min(o) FILTER (WHERE p = 'schema:artMovement'), 'Unknown') AS movement,
  coalesce(min(o) FILTER (WHERE p = 'schema:locationCreated'), 'Unknown') AS country,
  coalesce(min(o) FILTER (WHERE p = 'schema:dateCreated'), 'N/A') AS date,
  coalesce(min(o) FILTER (WHERE p = 'schema:material'), 'Unknown') AS material,
  coalesce(min(o) FILTER (WHERE p = 'schema:contentLocation'), 'Unknown') AS location
FROM g GROUP BY s HAVING bool_or(p = 'rdf:type')
"""

CURATED_ARTWORKS_SQL = r"""
WITH f AS (
  SELECT ord, coalesce(id, '') AS id, coalesce(name, 'Unknown') AS name, coalesce(type, 'Unknown') AS type,
    coalesce(creator, 'Unknown') AS creator, coalesce(movement, 'Unknown') AS movement,
    coalesce(country, 'Unknown') AS country, coalesce(date, 'N/A') AS date,
    coalesce(material, 'Unknown') AS material, coalesce(location, 'Unknown') AS location
  FROM art_rows),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM f) WHERE rn = 1),
cur AS (
  SELECT id, ord,
    regexp_replace(regexp_replace(name, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS name, type,
    regexp_replace(regexp_replace(creator, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS creator,
    movement, country, date, material, location
  FROM d WHERE id <> '')
"""

ARTWORK_TRIPLES_DENSE_SQL = CURATED_ARTWORKS_SQL + """
, t AS (
  SELECT id AS s, 'rdf:type' AS p, 'schema:VisualArtwork' AS o, 'iri' AS o_kind FROM cur
  UNION ALL SELECT id, 'schema:name', name, 'string' FROM cur
  UNION ALL SELECT id, 'schema:artform', type, 'string' FROM cur
  UNION ALL SELECT id, 'schema:creator', creator, 'string' FROM cur
  UNION ALL SELECT id, 'schema:artMovement', movement, 'string' FROM cur
  UNION ALL SELECT id, 'schema:locationCreated', country, 'string' FROM cur
  UNION ALL SELECT id, 'schema:dateCreated', CASE WHEN date <> 'N/A' THEN date END, 'string' FROM cur
  UNION ALL SELECT id, 'schema:material', material, 'string' FROM cur
  UNION ALL SELECT id, 'schema:contentLocation', location, 'string' FROM cur)
SELECT DISTINCT s, p, o, o_kind, CAST(NULL AS VARCHAR) AS lang FROM t WHERE o IS NOT NULL
"""

LOAD_PROFILE_SQL = """
SELECT 'music' AS domain, count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids, count(start_year) AS with_year
FROM band_rows
UNION ALL
SELECT 'art', count(*), count(DISTINCT id), count(date) FROM art_rows
"""

SCRUB_ARTWORK_TEXT_SQL = r"""
SELECT ord,
  regexp_replace(regexp_replace(name, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS name,
  regexp_replace(regexp_replace(creator, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS creator
FROM art_rows
"""

CLEAN_LABELS_SQL = f"""
SELECT ord, {_shown('name')} AS name, {_shown('genre')} AS genre, {_shown('country')} AS country FROM band_rows
"""

DERIVE_YEARS_SQL = r"""
WITH y AS (SELECT ord, TRY_CAST(nullif(regexp_extract(date, '^(-?[0-9]+)', 1), '') AS INTEGER) AS year FROM art_rows)
SELECT ord, year, CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM y
"""

SHORTEN_LABELS_SQL = """
SELECT ord,
  CASE WHEN creator IS NULL OR creator = '' THEN 'Unknown'
       WHEN length(creator) > 20 THEN substring(creator, 1, 20) || '...' ELSE creator END AS creator_label,
  CASE WHEN country IS NULL OR country = '' THEN 'Unknown'
       WHEN length(country) > 15 THEN substring(country, 1, 15) || '...' ELSE country END AS country_label
FROM art_rows
"""

STORE_COUNTS_SQL = """
WITH c AS (
  SELECT 'music' AS domain, count(DISTINCT id) AS items FROM band_rows WHERE id IS NOT NULL AND id <> ''
  UNION ALL
  SELECT 'art', count(DISTINCT id) FROM art_rows WHERE id IS NOT NULL AND id <> ''),
a AS (SELECT * FROM c UNION ALL SELECT 'total', CAST(sum(items) AS BIGINT) FROM c)
SELECT domain, items, items > 100 AS populated FROM a
"""

FILTER_RECENT_SQL = "SELECT * FROM band_rows WHERE start_year IS NULL OR start_year >= 2006"


def artworks_by_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 100 artworks of the movement ``Impressionism`` with creator, date and country."""
    from kgloom.operators.solutions import artworks_by_movement as by_movement

    return by_movement(_arts(spark, base_dir), "Impressionism", 100)


ARTWORKS_BY_MOVEMENT_SQL = f"""
WITH v AS (
  SELECT id, {_clean('name')} AS name, {_clean('creator')} AS creator, {_clean('movement')} AS movement,
    CASE WHEN date <> '' AND date <> 'N/A' THEN {_clean('date')} END AS date, {_clean('country')} AS country
  FROM art_rows WHERE id IS NOT NULL AND id <> ''),
a AS (SELECT DISTINCT id FROM v WHERE movement = 'Impressionism'),
n AS (SELECT DISTINCT id, name FROM v WHERE name IS NOT NULL),
c AS (SELECT DISTINCT id, creator FROM v WHERE creator IS NOT NULL),
d AS (SELECT DISTINCT id, date FROM v WHERE date IS NOT NULL),
k AS (SELECT DISTINCT id, country FROM v WHERE country IS NOT NULL),
rows AS (
  SELECT DISTINCT a.id, n.name, c.creator, coalesce(d.date, 'Unknown') AS date, coalesce(k.country, 'Unknown') AS country
  FROM a JOIN n ON n.id = a.id JOIN c ON c.id = a.id LEFT JOIN d ON d.id = a.id LEFT JOIN k ON k.id = a.id)
SELECT * FROM rows ORDER BY name, creator, date, country, id LIMIT 100
"""
