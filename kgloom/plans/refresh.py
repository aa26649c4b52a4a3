"""Weekly refresh of the music and the art catalog together, with a report of what each run changed.

A run is applied to a store that may hold earlier and later ones: entries are
upserted by id, the graph grows by the run's triples, and nothing is deleted.
What a run changes is found by comparing digests of entries, before anything
is written, and put down first.  A run that was stopped is applied again from
its start: the stores take the same rows once, and the report keeps what was
put down.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.text import NO_DATE, is_valid_id, or_unknown
from kgloom.operators import triples as tr
from kgloom.operators.catalog import ART_FIELDS
from kgloom.session import fresh_location
from kgloom.sources import store as so
from kgloom.sources.tables import read_table


class Domain(NamedTuple):
    name: str
    #: Catalog columns and the columns of the extract that they come from.
    fields: dict[str, str]
    triples: Callable[[DataFrame], DataFrame]


DOMAINS = [
    Domain("music", {"name": "name", "genre": "genre", "country": "country", "year": "start_year"}, tr.band_triples),
    Domain("art", {field: field for field in ART_FIELDS}, tr.artwork_triples),
]

COUNTS = ["items", "new_ids", "changed_ids", "catalog_size", "new_triples"]
REPORT = "domain string, refresh_id int, status string, logged_at timestamp, " + ", ".join(f"{c} long" for c in COUNTS)
STARTED, SUCCESS = "started", "success"


def _paths(store: str, domain: Domain) -> tuple[str, str, str]:
    """Catalog and graph of a domain, and the log of all runs."""
    base = store.rstrip("/")
    return f"{base}/catalog/{domain.name}", f"{base}/graph_{domain.name}", f"{base}/run_reports"


def _values(domain: Domain) -> list[Column]:
    filled = lambda name, c: F.coalesce(F.col(c).cast("string"), F.lit(NO_DATE)) if name in ("year", "date") else or_unknown(c)
    return [filled(name, c).alias(name) for name, c in domain.fields.items()]


def catalog_entries(rows: DataFrame, domain: Domain) -> DataFrame:
    """Per id, the entry of its latest run among ``rows``: there the row with the smallest ``ord``."""
    entries = rows.select("id", F.col("refresh_id").cast("int").alias("refresh_id"), "ord", *_values(domain))
    digest = F.sha2(F.to_json(F.struct(*domain.fields)), 256)
    return latest_entries(entries.withColumn("digest", digest), domain)


def latest_entries(entries: DataFrame, domain: Domain) -> DataFrame:
    """Per id, the entry of the latest run; there the one with the smallest ``ord``."""
    best = F.max(F.struct("refresh_id", (-F.col("ord")).alias("back"), *domain.fields, "digest")).alias("entry")
    kept = entries.groupBy("id").agg(best)
    return kept.select("id", "entry.refresh_id", (-F.col("entry.back")).alias("ord"), *(f"entry.{c}" for c in domain.fields), "entry.digest")


def _stored_catalog(like: DataFrame, location: str) -> DataFrame:
    return so.read_snapshot(like.sparkSession, location, like.schema)


def _apply(rows: DataFrame, entries: DataFrame, domain: Domain, store: str) -> None:
    catalog, graph, _ = _paths(store, domain)
    so.write_catalog(latest_entries(_stored_catalog(entries, catalog).unionByName(entries), domain), catalog)
    so.merge_triples(domain.triples(rows), graph)


def load_runs(rows: dict[str, DataFrame], store: str) -> None:
    """Apply any number of runs at once, without a report, as when a store is first filled.

    Later runs win in whatever order they come, so one pass stores what
    applying them one after another would.  ``rows`` has an extract by domain.
    """
    for domain in DOMAINS:
        valid = rows[domain.name].where(is_valid_id("id"))
        _apply(valid, catalog_entries(valid, domain), domain, store)


def _count_changes(rows: DataFrame, entries: DataFrame, new_triples: DataFrame, domain: Domain, store: str) -> DataFrame:
    """One row with what applying ``rows`` of one run will change."""
    stored = _stored_catalog(entries, _paths(store, domain)[0])
    known = stored.select("id", F.col("refresh_id").alias("known_run"), F.col("digest").alias("known_digest"))
    compared = entries.join(known, "id", "left")
    is_new = F.col("known_digest").isNull()
    wins = (F.col("refresh_id") >= F.col("known_run")) & (F.col("digest") != F.col("known_digest"))
    one = F.lit(1).cast("long")
    parts = [
        rows.select(one.alias("items")),
        compared.select(*(F.when(is_new, one).alias(c) for c in ("new_ids", "catalog_size")), F.when(wins, one).alias("changed_ids")),
        stored.select(one.alias("catalog_size")),
        new_triples.select(one.alias("new_triples")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS))


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """One row for each domain and run: what the run changed when it was first applied, and whether it finished."""
    location = _paths(store, DOMAINS[0])[2]
    log = spark.read.schema(REPORT).parquet(location) if so.path_exists(spark, location) else spark.createDataFrame([], REPORT)
    first = F.min(F.struct("logged_at", *COUNTS)).alias("first")
    runs = log.groupBy("domain", "refresh_id").agg(F.max("status").alias("status"), first)
    return runs.select("domain", "refresh_id", "status", *(f"first.{c}" for c in COUNTS))


def refresh_run(rows: dict[str, DataFrame], run: int, store: str) -> DataFrame:
    """Apply one refresh run to the music and art stores; returns the run's report, a row for each domain.

    ``rows`` has an extract by domain; only rows of ``run`` with an id count.
    An id's smallest-``ord`` row replaces its entry unless a later run
    delivered that, so a run may come late; ids that the run lacks keep their
    entries.  The report says how many rows the run had, how many ids were
    new, how many entries changed, how many ids the catalog then held, and
    how many triples the graph gained.  Applying a run again changes neither
    the stores nor the report.
    """
    spark = rows[DOMAINS[0].name].sparkSession
    for domain in DOMAINS:
        _, graph, log = _paths(store, domain)
        of_run = (F.col("domain") == domain.name) & (F.col("refresh_id") == run)
        known = {r.status for r in read_reports(spark, store).where(of_run).select("status").collect()}
        valid = rows[domain.name].where(is_valid_id("id") & (F.col("refresh_id") == run))
        entries = catalog_entries(valid, domain)
        logged = lambda counts, status: so.append_log(
            counts.select(
                F.lit(domain.name).alias("domain"), F.lit(run).cast("int").alias("refresh_id"),
                F.lit(status).alias("status"), F.current_timestamp().alias("logged_at"), *COUNTS,
            ),
            log,
        )
        if not known:
            logged(_count_changes(valid, entries, so.unstored_triples(domain.triples(valid), graph), domain, store), STARTED)
        _apply(valid, entries, domain, store)
        if SUCCESS not in known:
            logged(read_reports(spark, store).where(of_run), SUCCESS)
    return read_reports(spark, store).where(F.col("refresh_id") == run)


def refresh_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the latest refresh run of both extracts to a store that holds all earlier ones; returns its report."""
    rows = {"music": read_table(spark, base_dir, "band_rows"), "art": read_table(spark, base_dir, "art_rows")}
    runs = [df.where(is_valid_id("id")).agg(F.max("refresh_id")).first()[0] for df in rows.values()]
    store = fresh_location(spark, "store")
    if runs == [None, None]:
        return read_reports(spark, store)
    run = max(r for r in runs if r is not None)
    load_runs({name: df.where(F.col("refresh_id") < run) for name, df in rows.items()}, store)
    return refresh_run(rows, run, store)


_CLEAN = r"regexp_replace(regexp_replace({c}, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g')"
_ART_ENTRY = ", ".join(
    f"coalesce({c}, '{'N/A' if c == 'date' else 'Unknown'}')" for c in ART_FIELDS
)
_ART_VALUES = ", ".join(
    "{'c': '%s', 'v': %s}" % (c, f"CASE WHEN {c} NOT IN ('', 'N/A') THEN {_CLEAN.format(c=c)} END" if c == "date" else _CLEAN.format(c=c))
    for c in ART_FIELDS
)
_BAND_VALUES = ", ".join(
    "{'c': '%s', 'v': %s}" % (c, _CLEAN.format(c=c)) for c in ("name", "genre", "country", "member", "award")
)

REFRESH_RUN_REPORT_SQL = f"""
WITH v AS (
  SELECT 'music' AS domain, refresh_id, ord, id,
    [coalesce(name, 'Unknown'), coalesce(genre, 'Unknown'), coalesce(country, 'Unknown'),
     coalesce(CAST(start_year AS VARCHAR), 'N/A')] AS entry,
    [{_BAND_VALUES}, {{'c': 'start_year', 'v': CAST(start_year AS VARCHAR)}}, {{'c': 'class', 'v': ''}}] AS vals
  FROM band_rows WHERE id <> ''
  UNION ALL SELECT 'art', refresh_id, ord, id, [{_ART_ENTRY}], [{_ART_VALUES}, {{'c': 'class', 'v': ''}}]
  FROM art_rows WHERE id <> ''),
r AS (SELECT max(refresh_id) AS run FROM v),
w AS (SELECT v.*, run, refresh_id < run AS earlier FROM v, r),
now AS (SELECT domain, id, arg_min(entry, [run - refresh_id, ord]) AS entry FROM w GROUP BY ALL),
old AS (SELECT domain, id, arg_min(entry, [run - refresh_id, ord]) AS entry FROM w WHERE earlier GROUP BY ALL),
c AS (
  SELECT now.domain, count(*) AS catalog_size, count(*) FILTER (old.id IS NULL) AS new_ids,
    count(*) FILTER (old.entry <> now.entry) AS changed_ids
  FROM now LEFT JOIN old ON old.domain = now.domain AND old.id = now.id GROUP BY now.domain),
t AS (
  SELECT domain, id, x.c, x.v, bool_or(earlier) AS known FROM (SELECT domain, id, earlier, unnest(vals) AS x FROM w)
  WHERE x.v IS NOT NULL GROUP BY ALL)
SELECT d.domain, CAST(run AS INTEGER) AS refresh_id, 'success' AS status,
  (SELECT count(*) FROM w WHERE w.domain = d.domain AND NOT earlier) AS items, coalesce(new_ids, 0) AS new_ids,
  coalesce(changed_ids, 0) AS changed_ids, coalesce(catalog_size, 0) AS catalog_size,
  (SELECT count(*) FROM t WHERE t.domain = d.domain AND NOT known) AS new_triples
FROM (VALUES ('music'), ('art')) AS d(domain), r LEFT JOIN c ON c.domain = d.domain
WHERE run IS NOT NULL
"""
