"""Load, refresh, curation and export jobs that write to a store.

A store is a folder (local or on a shared file system) holding
``catalog/music``, ``catalog/art``, ``catalog/art_curated`` (versioned
snapshots), ``graph`` (the triple set, partitioned by predicate), ``stats``,
``reports`` (of loads), ``refreshes`` (a report row per run) and
``comparisons``.  The library functions take the input
DataFrame and the store location; the ``(spark, base_dir)`` jobs read the
input tables and use a new store under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgloom.functions.text import NO_DATE, is_valid_id, or_unknown
from kgloom.operators import catalog as cat
from kgloom.operators import stats as st
from kgloom.operators import triples as tr
from kgloom.plans.compare import comparison_log_rows, name_overlaps
from kgloom.session import fresh_location
from kgloom.sources import store as so
from kgloom.sources.tables import read_table

BAND_CATALOG_COLUMNS = ["id", "ord", "name", "genre", "country", "year"]
EXPORT_COLUMNS = ["id", "name", "genre", "country", "year"]


def _paths(store: str) -> dict[str, str]:
    base = store.rstrip("/")
    return {
        "music": f"{base}/catalog/music",
        "art": f"{base}/catalog/art",
        "art_curated": f"{base}/catalog/art_curated",
        "graph": f"{base}/graph",
        "stats": f"{base}/stats",
        "reports": f"{base}/reports",
        "refreshes": f"{base}/refreshes",
        "comparisons": f"{base}/comparisons",
    }


def load_music(band_rows: DataFrame, store: str) -> DataFrame:
    """Load a band extract: every valid row into the graph, the first row per band into the catalog.

    Replaces the stored band catalog, merges the triples as a set union and
    appends a report (raw rows, distinct ids, rows with a year).  Returns
    the stored catalog: ``id, ord, name, genre, country, year``.
    """
    spark = band_rows.sparkSession
    paths = _paths(store)
    valid = cat.drop_invalid_ids(band_rows)
    so.write_catalog(cat.band_catalog(valid), paths["music"])
    so.merge_triples(tr.band_triples(valid), paths["graph"])
    report = band_rows.agg(
        F.lit("music").alias("domain"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count("start_year").alias("with_year"),
    ).withColumn("loaded_at", F.current_timestamp())
    so.append_log(report, paths["reports"])
    return so.read_snapshot(spark, paths["music"]).select(*BAND_CATALOG_COLUMNS)


def load_art(art_rows: DataFrame, store: str) -> DataFrame:
    """Load an artwork extract: valid rows into the graph, the first row per artwork into the catalog.

    Returns the stored catalog: ``id, ord`` and the eight fields.
    """
    spark = art_rows.sparkSession
    paths = _paths(store)
    valid = cat.drop_invalid_ids(art_rows)
    so.write_catalog(cat.artwork_catalog(valid), paths["art"])
    so.merge_triples(tr.artwork_triples(valid), paths["graph"])
    report = art_rows.agg(
        F.lit("art").alias("domain"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.count("date").alias("with_year"),
    ).withColumn("loaded_at", F.current_timestamp())
    so.append_log(report, paths["reports"])
    return so.read_snapshot(spark, paths["art"]).select("id", "ord", *cat.ART_FIELDS)


def curate_art(art_rows: DataFrame, store: str, k: int = 10) -> DataFrame:
    """Curate an artwork extract into a searchable catalog, dense triples and facet statistics.

    Writes the curated catalog (with lower-case search keys), merges one
    triple per catalog field plus a class triple per artwork into the graph,
    and replaces the statistics table with the top ``k`` movements,
    countries and creators.  Returns the stored curated catalog.
    """
    spark = art_rows.sparkSession
    paths = _paths(store)
    curated = cat.add_search_keys(cat.curated_artworks(art_rows))
    so.write_catalog(curated, paths["art_curated"])
    stored = so.read_snapshot(spark, paths["art_curated"])
    so.merge_triples(tr.artwork_triples_dense(stored.drop("name_lower", "movement_lower")), paths["graph"])
    so.write_stats(st.top_facet_values(stored, ["movement", "country", "creator"], k), paths["stats"])
    return stored.select("id", *cat.ART_FIELDS, "name_lower", "movement_lower")


REFRESHED_BANDS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("refresh_id", T.IntegerType()),
        T.StructField("ord", T.LongType()),
        *(T.StructField(c, T.StringType()) for c in ("name", "genre", "country", "year")),
        T.StructField("first_run", T.IntegerType()),
    ]
)
RUN_ITEMS = "refresh_id int, items long"


def band_entries(rows: DataFrame) -> DataFrame:
    """Every row of a band extract as a catalog entry of the run that delivered it."""
    return rows.select(
        "id",
        F.col("refresh_id").cast("int").alias("refresh_id"),
        "ord",
        *[or_unknown(c).alias(c) for c in ("name", "genre", "country")],
        F.coalesce(F.col("start_year").cast("string"), F.lit(NO_DATE)).alias("year"),
        F.col("refresh_id").cast("int").alias("first_run"),
    )


def upsert_bands(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Per id, the entry of its latest run, there the one with the smallest ``ord``; and its first run.

    Entries without a run are older than all others.  The order in which runs
    are applied, and how often, makes no difference.
    """
    values = ["name", "genre", "country", "year"]
    every = stored.select(*REFRESHED_BANDS.names).unionByName(entries)
    best = every.groupBy("id").agg(
        F.max(F.struct("refresh_id", (-F.col("ord")).alias("back"), *values)).alias("entry"),
        F.min("first_run").alias("first_run"),
    )
    return best.select(
        "id", "entry.refresh_id", (-F.col("entry.back")).alias("ord"), *(f"entry.{c}" for c in values), "first_run"
    )


def refresh_report(items: DataFrame, catalog: DataFrame, domain: str = "music") -> DataFrame:
    """One report row per refresh run: its rows, the bands it brought first, and the catalog's size then."""
    first = catalog.groupBy(F.col("first_run").alias("refresh_id")).agg(F.count(F.lit(1)).alias("new_bands"))
    # One row per run, so the running total is a window over a small aggregate.
    running = Window.partitionBy("domain").orderBy("refresh_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        first.join(items, "refresh_id", "full")
        .withColumn("domain", F.lit(domain))
        .withColumn("new_bands", F.coalesce("new_bands", F.lit(0)))
        .withColumn("catalog_size", F.sum("new_bands").over(running).cast("long"))
        .where("items is not null")
        .select("domain", "refresh_id", F.lit("success").alias("status"), "items", "new_bands", "catalog_size")
    )


def refresh_store(band_rows: DataFrame, store: str) -> DataFrame:
    """Apply the refresh runs of a band extract, one or many, to a store that may hold earlier ones.

    A run upserts the catalog by band: its smallest-ord row replaces what
    earlier runs delivered, bands it lacks keep their entry, and an older run
    applied late never replaces newer values.  The graph grows by the runs'
    triples; nothing is deleted from it.  Because later runs win whatever the
    order, all runs of the extract are applied in one pass.  The stored report
    keeps one row per run.  Applying the same rows again, after a stop or by
    mistake, changes neither store nor report.  Returns the report.
    """
    spark = band_rows.sparkSession
    paths = _paths(store)
    valid = band_rows.where(is_valid_id("id"))
    stored = so.read_snapshot(spark, paths["music"], REFRESHED_BANDS)
    for field in REFRESHED_BANDS:
        if field.name not in stored.columns:  # a catalog loaded as a whole knows no runs
            stored = stored.withColumn(field.name, F.lit(None).cast(field.dataType))
    so.write_catalog(upsert_bands(stored, band_entries(valid)), paths["music"])
    so.merge_triples(tr.band_triples(valid), paths["graph"])
    items = valid.groupBy(F.col("refresh_id").cast("int").alias("refresh_id")).agg(F.count(F.lit(1)).alias("items"))
    earlier = so.read_snapshot(spark, paths["refreshes"], T.StructType.fromDDL(RUN_ITEMS))
    kept = earlier.select("refresh_id", "items").join(items, "refresh_id", "left_anti")
    catalog = so.read_snapshot(spark, paths["music"])
    so.write_snapshot(refresh_report(kept.unionByName(items), catalog), paths["refreshes"])
    return so.read_snapshot(spark, paths["refreshes"])


def merge_runs(band_rows: DataFrame, store: str) -> DataFrame:
    """Merge every refresh run's band triples into the stored graph, runs in ascending order.

    A merge is a set union, so merging the runs one after another stores
    exactly the union of their triples: it is merged in one pass (one
    anti-join against the store, one append).  The last run is then merged
    again, which adds nothing.  Weekly operation merges one run at a time
    with :func:`refresh_store`.  Returns the stored triple set.
    """
    spark = band_rows.sparkSession
    location = _paths(store)["graph"]
    valid = band_rows.where(is_valid_id("id"))
    latest = valid.agg(F.max("refresh_id")).first()[0]
    so.merge_triples(tr.band_triples(valid), location)
    if latest is not None:
        so.merge_triples(tr.band_triples(valid.where(F.col("refresh_id") == latest)), location)
    return so.read_graph_store(spark, location)


def export_ntriples(triples: DataFrame, location: str) -> DataFrame:
    """Write the N-Triples lines of a set of distinct triples as text files; returns the written lines."""
    so.export_text(tr.ntriples_lines(triples), location)
    return triples.sparkSession.read.text(location).select(F.col("value").alias("line"))


# Jobs over the input tables, each with a new store in the shared work folder.


def _store(spark: SparkSession) -> str:
    return fresh_location(spark, "store")


def load_music_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the band extract into a new store and return the stored band catalog."""
    return load_music(read_table(spark, base_dir, "band_rows"), _store(spark))


def load_art_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the artwork extract into a new store and return the stored artwork catalog."""
    return load_art(read_table(spark, base_dir, "art_rows"), _store(spark))


def curate_art_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the artwork extract into a new store and return the curated catalog."""
    return curate_art(read_table(spark, base_dir, "art_rows"), _store(spark))


def refresh_store_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all refresh runs of the band extract to a new store; returns the run report."""
    return refresh_store(read_table(spark, base_dir, "band_rows"), _store(spark))


def write_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the band catalog twice to one location and read back the current snapshot."""
    catalog = cat.band_catalog(read_table(spark, base_dir, "band_rows"))
    location = fresh_location(spark, "band-catalog")
    so.write_catalog(catalog, location)
    so.write_catalog(catalog, location)
    return so.read_snapshot(spark, location).select(*BAND_CATALOG_COLUMNS)


def merge_triples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every refresh run's band triples into a new graph store; returns the stored set."""
    return merge_runs(read_table(spark, base_dir, "band_rows"), _store(spark))


def export_ntriples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the band triple graph as N-Triples text files; returns the lines."""
    triples = tr.band_triples(read_table(spark, base_dir, "band_rows"))
    return export_ntriples(triples, fresh_location(spark, "ntriples"))


def export_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the band catalog as CSV files; returns each band's CSV record."""
    catalog = cat.band_catalog(read_table(spark, base_dir, "band_rows")).select(*EXPORT_COLUMNS)
    so.export_csv(catalog, fresh_location(spark, "csv"))
    return so.csv_records(catalog, "id", EXPORT_COLUMNS)


def export_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the band catalog as JSON Lines files; returns each band's JSON text."""
    catalog = cat.band_catalog(read_table(spark, base_dir, "band_rows")).select(*EXPORT_COLUMNS)
    so.export_json(catalog, fresh_location(spark, "json"))
    return so.json_records(catalog, "id", EXPORT_COLUMNS)


def log_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append one log row per comparison request to a new comparison log and read it back."""
    rows = comparison_log_rows(
        read_table(spark, base_dir, "compare_requests"), name_overlaps(read_table(spark, base_dir, "band_rows"))
    )
    location = _paths(_store(spark))["comparisons"]
    so.append_log(rows, location)
    return spark.read.parquet(location).select("request_id", "ts", "mode", "t1", "t2", "overlap")


def write_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the top ten movements, countries and creators of the curated catalog; read them back."""
    curated = cat.curated_artworks(read_table(spark, base_dir, "art_rows"))
    location = fresh_location(spark, "stats")
    so.write_stats(st.top_facet_values(curated, ["movement", "country", "creator"], 10), location)
    return so.read_snapshot(spark, location).select("facet", "rank", "label", "value")


# Reference SQL (DuckDB dialect) for the jobs above, stating the stored or returned rows.

_CLEAN = r"regexp_replace(regexp_replace({c}, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g')"

BAND_CATALOG_SQL = """
SELECT id, ord, coalesce(name, 'Unknown') AS name, coalesce(genre, 'Unknown') AS genre,
  coalesce(country, 'Unknown') AS country, coalesce(CAST(start_year AS VARCHAR), 'N/A') AS year
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM band_rows
      WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
"""

LOAD_MUSIC_SQL = BAND_CATALOG_SQL
WRITE_CATALOG_SQL = BAND_CATALOG_SQL

LOAD_ART_SQL = """
SELECT id, ord, coalesce(name, 'Unknown') AS name, coalesce(type, 'Unknown') AS type,
  coalesce(creator, 'Unknown') AS creator, coalesce(movement, 'Unknown') AS movement,
  coalesce(country, 'Unknown') AS country, coalesce(date, 'N/A') AS date,
  coalesce(material, 'Unknown') AS material, coalesce(location, 'Unknown') AS location
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM art_rows
      WHERE id IS NOT NULL AND id <> '') WHERE rn = 1
"""

_CURATED_CTE = r"""
WITH f AS (
  SELECT ord, coalesce(id, '') AS id, coalesce(name, 'Unknown') AS name, coalesce(type, 'Unknown') AS type,
    coalesce(creator, 'Unknown') AS creator, coalesce(movement, 'Unknown') AS movement,
    coalesce(country, 'Unknown') AS country, coalesce(date, 'N/A') AS date,
    coalesce(material, 'Unknown') AS material, coalesce(location, 'Unknown') AS location
  FROM art_rows),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM f) WHERE rn = 1),
cur AS (
  SELECT id, regexp_replace(regexp_replace(name, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS name, type,
    regexp_replace(regexp_replace(creator, '["\n\r]', ' ', 'g'), '^ +| +$', '', 'g') AS creator,
    movement, country, date, material, location
  FROM d WHERE id <> '')
"""

CURATE_ART_SQL = _CURATED_CTE + """
SELECT *, lower(name) AS name_lower, lower(movement) AS movement_lower FROM cur
"""

WRITE_STATS_SQL = _CURATED_CTE + """,
fc AS (
  SELECT 'movement' AS facet, movement AS label, count(*) AS value FROM cur GROUP BY movement
  UNION ALL SELECT 'country', country, count(*) FROM cur GROUP BY country
  UNION ALL SELECT 'creator', creator, count(*) FROM cur GROUP BY creator)
SELECT facet, CAST(rnk AS INTEGER) AS rank, label, value FROM (
  SELECT *, row_number() OVER (PARTITION BY facet ORDER BY value DESC, label) AS rnk FROM fc) WHERE rnk <= 10
"""

REFRESH_STORE_SQL = """
WITH v AS (SELECT * FROM band_rows WHERE id IS NOT NULL AND id <> ''),
items AS (SELECT refresh_id, count(*) AS items FROM v GROUP BY refresh_id),
first AS (SELECT id, min(refresh_id) AS refresh_id FROM v GROUP BY id),
new AS (SELECT refresh_id, count(*) AS n FROM first GROUP BY refresh_id),
r AS (SELECT i.refresh_id, i.items, coalesce(new.n, 0) AS new_bands FROM items i LEFT JOIN new USING (refresh_id))
SELECT 'music' AS domain, CAST(refresh_id AS INTEGER) AS refresh_id, 'success' AS status, CAST(items AS BIGINT) AS items,
  CAST(new_bands AS BIGINT) AS new_bands,
  CAST(sum(new_bands) OVER (ORDER BY refresh_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS catalog_size
FROM r
"""

_BAND_TRIPLES_CTE = f"""
WITH r AS (SELECT * FROM band_rows WHERE id IS NOT NULL AND id <> ''),
t AS (
  SELECT id AS s, 'rdf:type' AS p, 'schema:MusicGroup' AS o, 'iri' AS o_kind FROM r
  UNION ALL SELECT id, 'schema:name', {_CLEAN.format(c='name')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:genre', {_CLEAN.format(c='genre')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:location', {_CLEAN.format(c='country')}, 'string' FROM r
  UNION ALL SELECT id, 'dbo:activeYearsStartYear', CAST(start_year AS VARCHAR), 'integer' FROM r
  UNION ALL SELECT id, 'schema:member', {_CLEAN.format(c='member')}, 'string' FROM r
  UNION ALL SELECT id, 'schema:award', {_CLEAN.format(c='award')}, 'string' FROM r),
g AS (SELECT DISTINCT s, p, o, o_kind, CAST(NULL AS VARCHAR) AS lang FROM t WHERE o IS NOT NULL)
"""

MERGE_TRIPLES_SQL = _BAND_TRIPLES_CTE + "SELECT * FROM g"

EXPORT_NTRIPLES_SQL = _BAND_TRIPLES_CTE + r"""
, x AS (SELECT *,
    CASE WHEN p LIKE 'rdf:%' THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#' || substr(p, 5)
         WHEN p LIKE 'schema:%' THEN 'http://schema.org/' || substr(p, 8)
         WHEN p LIKE 'dbo:%' THEN 'http://dbpedia.org/ontology/' || substr(p, 5) ELSE p END AS pi,
    CASE WHEN o LIKE 'schema:%' THEN 'http://schema.org/' || substr(o, 8) ELSE o END AS oi
  FROM g)
SELECT DISTINCT '<' || s || '> <' || pi || '> ' ||
  CASE WHEN o_kind = 'iri' THEN '<' || oi || '>'
       WHEN o_kind = 'integer' THEN '"' || o || '"^^<http://www.w3.org/2001/XMLSchema#integer>'
       ELSE '"' || replace(replace(o, '\', '\\'), '"', '\"') || '"' END || ' .' AS line
FROM x
"""


def _csv(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
    )


EXPORT_CSV_SQL = f"""
WITH c AS ({BAND_CATALOG_SQL})
SELECT id, {_csv('id')} || ',' || {_csv('name')} || ',' || {_csv('genre')} || ',' || {_csv('country')} || ','
  || {_csv('year')} AS record
FROM c
"""
