"""Statistics and question-answering jobs over the band and artwork extracts.

Each job takes ``(spark, base_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators import questions as qs
from kgloom.operators import stats as st
from kgloom.operators.catalog import artwork_catalog
from kgloom.operators.ranking import share_of_max as add_share
from kgloom.sources.tables import read_table

AS_OF_YEAR = 2026


def top_catalog_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten movements, countries and creators of the artwork catalog, ``Unknown`` counted."""
    catalog = artwork_catalog(read_table(spark, base_dir, "art_rows"))
    return st.top_facet_values(catalog, ["movement", "country", "creator"], 10)


def top_graph_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten movements and countries by number of artworks holding them in the graph."""
    return st.top_entity_values(read_table(spark, base_dir, "art_rows"), ["movement", "country"], 10)


def top_band_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries ranked by number of bands, top ten."""
    top = st.top_entity_values(read_table(spark, base_dir, "band_rows"), ["country"], 10)
    return top.select("rank", F.col("label").alias("country"), F.col("value").alias("bands"))


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available genres, countries and decades for filtering band statistics."""
    return st.facet_values(read_table(spark, base_dir, "band_rows"))


def faceted_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band statistics for genre ``rock`` and country ``United States``."""
    return st.faceted_stats(read_table(spark, base_dir, "band_rows"), "rock", "United States", 15)


def top_awarded_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 bands with most distinct awards."""
    return st.top_list_bands(read_table(spark, base_dir, "band_rows"), "award", 15)


def largest_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 bands with most distinct members."""
    return st.top_list_bands(read_table(spark, base_dir, "band_rows"), "member", 15)


def share_of_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each artwork facet count as a percentage of the largest count in its facet."""
    catalog = artwork_catalog(read_table(spark, base_dir, "art_rows"))
    counts = st.facet_counts(catalog, ["movement", "country", "creator"])
    return add_share(counts).select("facet", "label", "value", "share")


def approx_faceted_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct bands per genre and per country."""
    return st.approx_faceted_counts(read_table(spark, base_dir, "band_rows"))


def genre_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 15 genres for countries containing ``united``, founded since 2006 or undated."""
    band_rows = read_table(spark, base_dir, "band_rows")
    intent = spark.range(1).select(F.lit("united").alias("location"), F.lit(20).alias("years"))
    top = qs.genre_counts_for_intents(band_rows, intent, AS_OF_YEAR, 15)
    return top.select(F.col("rank").cast("int"), "genre", "count")


def extract_intents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location and number of years parsed from every question."""
    return qs.extract_intents(read_table(spark, base_dir, "questions")).select(
        "question_id", "location", "years", "valid"
    )


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top 15 genres for the place and period of every question."""
    return qs.answer_questions(
        read_table(spark, base_dir, "questions"), read_table(spark, base_dir, "band_rows"), AS_OF_YEAR, 15
    )


# Reference SQL (DuckDB dialect) for the jobs above.

_CLEAN = r"regexp_replace(regexp_replace({c}, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g')"


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


def _shown(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE replace(CASE WHEN contains({c}, 'http') "
        f"THEN regexp_extract(regexp_extract({c}, '[^/]*$'), '[^#]*$') ELSE {c} END, '_', ' ') END"
    )


_ART_CATALOG_CTE = """
ac AS (
  SELECT id, ord, coalesce(name, 'Unknown') AS name, coalesce(type, 'Unknown') AS type,
    coalesce(creator, 'Unknown') AS creator, coalesce(movement, 'Unknown') AS movement,
    coalesce(country, 'Unknown') AS country, coalesce(date, 'N/A') AS date,
    coalesce(material, 'Unknown') AS material, coalesce(location, 'Unknown') AS location
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM art_rows
        WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)
"""

_FACET_COUNTS_CTE = """,
fc AS (
  SELECT 'movement' AS facet, movement AS label, count(*) AS value FROM ac GROUP BY movement
  UNION ALL SELECT 'country', country, count(*) FROM ac GROUP BY country
  UNION ALL SELECT 'creator', creator, count(*) FROM ac GROUP BY creator)
"""

TOP_CATALOG_VALUES_SQL = "WITH " + _ART_CATALOG_CTE + _FACET_COUNTS_CTE + """
SELECT facet, CAST(rnk AS INTEGER) AS rank, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value DESC, label) AS rnk FROM fc) WHERE rnk <= 10
"""

SHARE_OF_MAX_SQL = "WITH " + _ART_CATALOG_CTE + _FACET_COUNTS_CTE + """,
mx AS (SELECT facet, max(value) AS m FROM fc GROUP BY facet)
SELECT fc.facet, label, value, ((2000 * value + m) // (2 * m)) / 10.0 AS share FROM fc JOIN mx ON fc.facet = mx.facet
"""

TOP_GRAPH_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT id, 'movement' AS facet, {_clean('movement')} AS label FROM art_rows
    WHERE id IS NOT NULL AND id <> '' AND movement IS NOT NULL
  UNION SELECT DISTINCT id, 'country', {_clean('country')} FROM art_rows
    WHERE id IS NOT NULL AND id <> '' AND country IS NOT NULL),
c AS (SELECT facet, label, count(*) AS value FROM v GROUP BY facet, label)
SELECT facet, CAST(rnk AS INTEGER) AS rank, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value DESC, label) AS rnk FROM c) WHERE rnk <= 10
"""

TOP_BAND_COUNTRIES_SQL = f"""
WITH v AS (SELECT DISTINCT id, {_clean('country')} AS country FROM band_rows
           WHERE id IS NOT NULL AND id <> '' AND country IS NOT NULL),
c AS (SELECT country, count(*) AS bands FROM v GROUP BY country)
SELECT CAST(rnk AS INTEGER) AS rank, country, bands FROM (
  SELECT *, row_number() OVER (ORDER BY bands DESC, country) AS rnk FROM c) WHERE rnk <= 10
"""

FACET_VALUES_SQL = """
SELECT DISTINCT 'genre' AS facet, genre AS value FROM band_rows WHERE genre IS NOT NULL
UNION SELECT DISTINCT 'country', country FROM band_rows WHERE country IS NOT NULL
UNION SELECT DISTINCT 'decade', CAST(CAST(floor(start_year / 10) * 10 AS INTEGER) AS VARCHAR) || 's'
  FROM band_rows WHERE start_year IS NOT NULL
"""

FACETED_STATS_SQL = f"""
WITH v AS (
  SELECT id, {_clean('genre')} AS genre, {_clean('country')} AS country, start_year
  FROM band_rows WHERE id IS NOT NULL AND id <> ''),
sel AS (SELECT id FROM v GROUP BY id HAVING bool_or(genre = 'rock') AND bool_or(country = 'United States')),
g AS (SELECT DISTINCT v.id, genre FROM v JOIN sel ON v.id = sel.id WHERE genre IS NOT NULL),
c AS (SELECT DISTINCT v.id, country FROM v JOIN sel ON v.id = sel.id WHERE country IS NOT NULL),
d AS (SELECT DISTINCT v.id, CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade
      FROM v JOIN sel ON v.id = sel.id WHERE start_year IS NOT NULL),
gc AS (SELECT 'genre' AS facet, genre AS label, count(*) AS value FROM g GROUP BY genre
       UNION ALL SELECT 'country', country, count(*) FROM c GROUP BY country),
dc AS (SELECT decade, count(*) AS value FROM d GROUP BY decade)
SELECT 'total' AS facet, 1 AS rank, CAST(NULL AS VARCHAR) AS label, count(*) AS value FROM sel
UNION ALL
SELECT facet, CAST(rnk AS INTEGER), label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value DESC, label) AS rnk FROM gc) WHERE rnk <= 15
UNION ALL
SELECT 'decade', CAST(row_number() OVER (ORDER BY decade) AS INTEGER), CAST(decade AS VARCHAR) || 's', value FROM dc
"""


def _top_list_sql(col: str) -> str:
    plural = f"{col}s"
    return f"""
WITH b AS (SELECT * FROM band_rows WHERE id IS NOT NULL AND id <> ''),
l AS (SELECT id, list_sort(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL)) AS {plural} FROM b GROUP BY id),
l2 AS (SELECT id, coalesce({plural}, []) AS {plural}, CAST(len(coalesce({plural}, [])) AS INTEGER) AS n FROM l),
f AS (SELECT id, coalesce(name, 'Unknown') AS name, coalesce(genre, 'Unknown') AS genre,
        coalesce(country, 'Unknown') AS country
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM b) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, id) AS rnk FROM l2)
SELECT CAST(rnk AS INTEGER) AS rank, r.id, f.name, f.genre, f.country, n AS {plural}_count, {plural}
FROM r JOIN f ON r.id = f.id WHERE rnk <= 15
"""


TOP_AWARDED_BANDS_SQL = _top_list_sql("award")
LARGEST_BANDS_SQL = _top_list_sql("member")

_SOLUTIONS_CTE = f"""
v AS (
  SELECT id, {_clean('name')} AS name, {_clean('genre')} AS genre, {_clean('country')} AS country,
    start_year AS year
  FROM band_rows WHERE id IS NOT NULL AND id <> ''),
vn AS (SELECT DISTINCT id, name FROM v WHERE name IS NOT NULL),
vg AS (SELECT DISTINCT id, genre FROM v WHERE genre IS NOT NULL),
vc AS (SELECT DISTINCT id, country FROM v WHERE country IS NOT NULL),
vy AS (SELECT DISTINCT id, year FROM v WHERE year IS NOT NULL),
sol AS (
  SELECT vn.id, vn.name, vg.genre, vc.country, vy.year
  FROM vn JOIN vg ON vn.id = vg.id LEFT JOIN vc ON vn.id = vc.id LEFT JOIN vy ON vn.id = vy.id)
"""

GENRE_TRENDS_SQL = "WITH " + _SOLUTIONS_CTE + f""",
c AS (SELECT genre, count(*) AS n FROM sol
      WHERE contains(lower(country), 'united') AND (year IS NULL OR year >= 2006) GROUP BY genre),
r AS (SELECT {_shown('genre')} AS shown, n, row_number() OVER (ORDER BY n DESC, {_shown('genre')}, genre) AS rnk
      FROM c)
SELECT CAST(rnk AS INTEGER) AS rank, shown AS genre, n AS count FROM r WHERE rnk <= 15
"""

# Words and blanks of each question take turns in w; ends are where "in the last" or nothing follows.
_INTENTS_CTE = r"""
q AS (SELECT question_id, lower(text) AS t, regexp_extract_all(lower(text), '\s+|\S+') AS w FROM questions),
e AS (
  SELECT *, list_filter(range(1, len(w) + 2), lambda k:
    k > len(w) OR coalesce(w[k] = 'in' AND w[k + 2] = 'the' AND starts_with(w[k + 4], 'last'), false)) AS ends
  FROM q),
asked AS (
  SELECT *, list_transform(
    list_filter(range(1, len(w) - 1), lambda k: regexp_matches(w[k], '\b(in|from)$')),
    lambda k: array_to_string(w[k + 2 : list_min(list_filter(ends, lambda x: x > k + 2)) - 1], '')) AS runs
  FROM e),
i AS (
  SELECT question_id,
    trim(list_filter(runs, lambda x: NOT regexp_matches(x, '[^a-z\s]'))[1], ' ' || chr(9) || chr(10) || chr(13)) AS location,
    TRY_CAST(nullif(regexp_extract(t, 'last\s+([0-9]+)\s+years', 1), '') AS INTEGER) AS years
  FROM asked)
"""

EXTRACT_INTENTS_SQL = "WITH " + _INTENTS_CTE + """
SELECT question_id, location, years, location IS NOT NULL AS valid FROM i
"""

ANSWER_QUESTIONS_SQL = "WITH " + _SOLUTIONS_CTE + "," + _INTENTS_CTE + f""",
di AS (SELECT DISTINCT location, years FROM i WHERE location IS NOT NULL),
c AS (
  SELECT di.location, di.years, sol.genre, count(*) AS n
  FROM di JOIN sol ON contains(lower(sol.country), di.location)
    AND (coalesce(di.years, 0) <= 0 OR sol.year IS NULL OR sol.year >= 2026 - di.years)
  GROUP BY di.location, di.years, sol.genre),
r AS (SELECT *, {_shown('genre')} AS shown,
        row_number() OVER (PARTITION BY location, years ORDER BY n DESC, {_shown('genre')}, genre) AS rnk FROM c),
l AS (SELECT location, years, list(shown ORDER BY rnk) AS genres, list(n ORDER BY rnk) AS counts
      FROM r WHERE rnk <= 15 GROUP BY location, years)
SELECT i.question_id, i.location IS NOT NULL AS valid, i.location,
  CASE WHEN i.location IS NULL THEN NULL WHEN i.years > 0 THEN 'Last ' || CAST(i.years AS VARCHAR) || ' years'
       ELSE 'All time' END AS time_frame,
  coalesce(l.genres, CAST([] AS VARCHAR[])) AS genres, coalesce(l.counts, CAST([] AS BIGINT[])) AS counts
FROM i LEFT JOIN l ON i.location = l.location AND i.years IS NOT DISTINCT FROM l.years
"""


def band_stats_by_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """The band dashboard prepared for every combination of its genre, country and decade filters."""
    return st.stats_by_filter(read_table(spark, base_dir, "band_rows"))


BAND_STATS_BY_FILTER_SQL = r"""
WITH b AS (
  SELECT id, regexp_replace(regexp_replace(genre, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS genre,
    regexp_replace(regexp_replace(country, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS country,
    CAST(floor(start_year / 10.0) * 10 AS INTEGER) AS decade, award, member
  FROM band_rows WHERE id <> ''),
n AS (SELECT id, count(DISTINCT award) AS awards, count(DISTINCT member) AS members FROM b GROUP BY id),
g AS (SELECT id, genre FROM b WHERE genre IS NOT NULL UNION SELECT id, NULL FROM b),
c AS (SELECT id, country FROM b WHERE country IS NOT NULL UNION SELECT id, NULL FROM b),
d AS (SELECT id, decade FROM b WHERE decade IS NOT NULL UNION SELECT id, NULL FROM b)
SELECT genre, country, decade, count(*) AS total_bands,
  coalesce(list(id ORDER BY awards DESC, id) FILTER (awards > 0), [])[1:15] AS top_awarded_bands,
  coalesce(list(id ORDER BY members DESC, id) FILTER (members > 0), [])[1:15] AS bands_with_most_members
FROM n JOIN g USING (id) JOIN c USING (id) JOIN d USING (id) GROUP BY genre, country, decade
"""
