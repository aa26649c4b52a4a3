"""Extraction jobs over the source graph (entity statements plus vocabulary statements).

Each job takes ``(spark, base_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators import extract as ex
from kgloom.sources.tables import read_graph, read_table


def entities_with(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands with their required genre and country objects."""
    return ex.entities_with(read_graph(spark, base_dir))


def with_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands with a genre, its optional English label and an optional country."""
    return ex.with_optional(read_graph(spark, base_dir))


def labels_in_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands with their English names."""
    return ex.labels_in_language(read_graph(spark, base_dir))


def labels_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subject labelled in the first of en, ro, fr, de, else by its bare id."""
    return ex.labels_with_fallback(read_graph(spark, base_dir))


def extract_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw band rows extracted from the source graph."""
    return ex.extract_bands(read_graph(spark, base_dir))


def extract_artworks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw artwork rows extracted from the source graph."""
    return ex.extract_artworks(read_graph(spark, base_dir))


def extract_popular_artworks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artworks with a creator and more than three sitelinks, labelled with fallback."""
    return ex.extract_popular_artworks(read_graph(spark, base_dir))


def genre_terms(requests: DataFrame) -> DataFrame:
    """Distinct lower-cased, non-empty terms of genre-mode comparison requests: ``term``."""
    g = requests.where(F.col("mode") == "genre")
    t = g.select(F.lower("t1").alias("term")).unionByName(g.select(F.lower("t2").alias("term")))
    return t.where(F.col("term").isNotNull() & (F.col("term") != "")).distinct()


def bands_by_genre_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 bands per genre-mode term, found through English genre labels."""
    terms = genre_terms(read_table(spark, base_dir, "compare_requests"))
    return ex.bands_by_genre_term(read_graph(spark, base_dir), terms)


# Reference SQL (DuckDB dialect) for the jobs above.

_G = """
WITH allg AS (SELECT DISTINCT * FROM (SELECT * FROM kg_statements UNION ALL SELECT * FROM kg_terms)),
g AS (SELECT * FROM allg WHERE o IS NOT NULL),
bands AS (SELECT DISTINCT s FROM g WHERE p = 'http://kg.example/prop/direct/P31'
          AND o = 'http://kg.example/entity/Q215380'),
lab AS (SELECT s, o AS label, lang FROM g WHERE p = 'http://kg.example/schema/label' AND lang IS NOT NULL)
"""


def _prop(code: str) -> str:
    return f"(SELECT s, o FROM g WHERE p = 'http://kg.example/prop/direct/{code}')"


ENTITIES_WITH_SQL = _G + f"""
SELECT DISTINCT b.s, x.o AS genre, y.o AS country
FROM bands b JOIN {_prop('P136')} x ON x.s = b.s JOIN {_prop('P495')} y ON y.s = b.s
"""

WITH_OPTIONAL_SQL = _G + f"""
SELECT DISTINCT b.s, x.o AS genre, l.label AS genre_label, y.o AS country
FROM bands b JOIN {_prop('P136')} x ON x.s = b.s
LEFT JOIN lab l ON l.s = x.o AND l.lang = 'en'
LEFT JOIN {_prop('P495')} y ON y.s = b.s
"""

LABELS_IN_LANGUAGE_SQL = _G + """
SELECT DISTINCT b.s, l.label AS name FROM bands b JOIN lab l ON l.s = b.s AND l.lang = 'en'
"""

_PREF = """
pref AS (SELECT s, arg_min(label, (list_position(['en', 'ro', 'fr', 'de'], lang), label)) AS label,
           arg_min(lang, (list_position(['en', 'ro', 'fr', 'de'], lang), label)) AS lang
         FROM lab WHERE lang IN ('en', 'ro', 'fr', 'de') GROUP BY s)
"""

LABELS_WITH_FALLBACK_SQL = _G + "," + _PREF + """
SELECT d.s, coalesce(pref.label, regexp_extract(d.s, '[^/]*$')) AS label, pref.lang
FROM (SELECT DISTINCT s FROM allg) d LEFT JOIN pref ON pref.s = d.s
"""

EXTRACT_BANDS_SQL = _G + "," + _PREF + f""",
en AS (SELECT s, min(label) AS label FROM lab WHERE lang = 'en' GROUP BY s),
sel AS (SELECT s FROM bands WHERE s IN (SELECT s FROM {_prop('P136')}) AND s IN (SELECT s FROM {_prop('P495')})
        AND s IN (SELECT s FROM {_prop('P571')})),
nm AS (SELECT sel.s, coalesce(pref.label, regexp_extract(sel.s, '[^/]*$')) AS name FROM sel LEFT JOIN pref ON pref.s = sel.s),
ge AS (SELECT x.s, coalesce(pref.label, regexp_extract(x.o, '[^/]*$')) AS genre FROM {_prop('P136')} x
       LEFT JOIN pref ON pref.s = x.o),
co AS (SELECT x.s, coalesce(pref.label, regexp_extract(x.o, '[^/]*$')) AS country FROM {_prop('P495')} x
       LEFT JOIN pref ON pref.s = x.o),
yr AS (SELECT s, TRY_CAST(nullif(regexp_extract(o, '^(-?[0-9]+)(-|$)', 1), '') AS INTEGER) AS start_year
       FROM {_prop('P571')}),
me AS (SELECT x.s, en.label AS member FROM {_prop('P527')} x JOIN en ON en.s = x.o),
aw AS (SELECT x.s, en.label AS award FROM {_prop('P166')} x JOIN en ON en.s = x.o)
SELECT DISTINCT nm.s AS id, nm.name, ge.genre, co.country, yr.start_year, me.member, aw.award
FROM nm JOIN ge ON ge.s = nm.s JOIN co ON co.s = nm.s JOIN yr ON yr.s = nm.s
LEFT JOIN me ON me.s = nm.s LEFT JOIN aw ON aw.s = nm.s
"""

_ARTS = """
arts AS (SELECT DISTINCT s, o AS cls FROM g WHERE p = 'http://kg.example/prop/direct/P31' AND o IN (
  'http://kg.example/entity/Q3305213', 'http://kg.example/entity/Q860861', 'http://kg.example/entity/Q93184',
  'http://kg.example/entity/Q11060274'))
"""

EXTRACT_ARTWORKS_SQL = _G + "," + _ARTS + f""",
en AS (SELECT s, label FROM lab WHERE lang = 'en'),
nm AS (SELECT DISTINCT a.s, en.label AS name FROM (SELECT DISTINCT s FROM arts) a JOIN en ON en.s = a.s),
ty AS (SELECT DISTINCT a.s, en.label AS type FROM arts a JOIN en ON en.s = a.cls),
cr AS (SELECT x.s, en.label AS v FROM {_prop('P170')} x JOIN en ON en.s = x.o),
mo AS (SELECT x.s, en.label AS v FROM {_prop('P135')} x JOIN en ON en.s = x.o),
co AS (SELECT x.s, en.label AS v FROM {_prop('P495')} x JOIN en ON en.s = x.o),
ma AS (SELECT x.s, en.label AS v FROM {_prop('P186')} x JOIN en ON en.s = x.o),
lo AS (SELECT x.s, en.label AS v FROM {_prop('P276')} x JOIN en ON en.s = x.o),
da AS (SELECT s, o AS v FROM {_prop('P571')})
SELECT DISTINCT nm.s AS id, nm.name, ty.type, cr.v AS creator, mo.v AS movement, co.v AS country, da.v AS date,
  ma.v AS material, lo.v AS location
FROM nm JOIN ty ON ty.s = nm.s
LEFT JOIN cr ON cr.s = nm.s LEFT JOIN mo ON mo.s = nm.s LEFT JOIN co ON co.s = nm.s
LEFT JOIN da ON da.s = nm.s LEFT JOIN ma ON ma.s = nm.s LEFT JOIN lo ON lo.s = nm.s
"""

_PREF_ART = """
pa AS (SELECT s, arg_min(label, (list_position(['en', 'ro', 'fr'], lang), label)) AS label
       FROM lab WHERE lang IN ('en', 'ro', 'fr') GROUP BY s)
"""


def _fb(code: str, name: str) -> str:
    return (
        f"{name} AS (SELECT x.s, coalesce(pa.label, regexp_extract(x.o, '[^/]*$')) AS v FROM {_prop(code)} x "
        f"LEFT JOIN pa ON pa.s = x.o WHERE x.o IS NOT NULL)"
    )


EXTRACT_POPULAR_ARTWORKS_SQL = _G + "," + _ARTS + "," + _PREF_ART + f""",
pop AS (SELECT DISTINCT s FROM g WHERE p = 'http://kg.example/schema/sitelinks' AND TRY_CAST(o AS INTEGER) > 3),
base AS (SELECT DISTINCT a.s FROM arts a JOIN pop ON pop.s = a.s WHERE a.s IN (SELECT s FROM {_prop('P170')})),
nm AS (SELECT base.s, coalesce(pa.label, regexp_extract(base.s, '[^/]*$')) AS name FROM base LEFT JOIN pa ON pa.s = base.s),
ty AS (SELECT a.s, coalesce(pa.label, regexp_extract(a.cls, '[^/]*$')) AS type FROM arts a LEFT JOIN pa ON pa.s = a.cls),
{_fb('P170', 'cr')}, {_fb('P135', 'mo')}, {_fb('P495', 'co')}, {_fb('P186', 'ma')}, {_fb('P276', 'lo')},
da AS (SELECT s, o AS v FROM {_prop('P571')})
SELECT DISTINCT nm.s AS id, nm.name, ty.type, cr.v AS creator, mo.v AS movement, co.v AS country, da.v AS date,
  ma.v AS material, lo.v AS location
FROM nm JOIN ty ON ty.s = nm.s JOIN cr ON cr.s = nm.s
LEFT JOIN mo ON mo.s = nm.s LEFT JOIN co ON co.s = nm.s
LEFT JOIN da ON da.s = nm.s LEFT JOIN ma ON ma.s = nm.s LEFT JOIN lo ON lo.s = nm.s
"""

BANDS_BY_GENRE_TERM_SQL = _G + f""",
terms AS (SELECT DISTINCT lower(t) AS term FROM (SELECT t1 AS t FROM compare_requests WHERE mode = 'genre'
          UNION ALL SELECT t2 FROM compare_requests WHERE mode = 'genre') WHERE t IS NOT NULL AND t <> ''),
en AS (SELECT s, label FROM lab WHERE lang = 'en'),
bg AS (SELECT x.s, x.o AS g FROM {_prop('P136')} x JOIN bands b ON b.s = x.s),
m AS (SELECT DISTINCT t.term, bg.s, gl.label AS genre
      FROM terms t JOIN en gl ON contains(lower(gl.label), lower(t.term))
      JOIN bg ON bg.g = gl.s),
rows AS (
  SELECT DISTINCT m.term, m.s AS id, n.label AS name, m.genre, c.label AS country,
    TRY_CAST(nullif(regexp_extract(y.o, '^(-?[0-9]+)', 1), '') AS INTEGER) AS start_year
  FROM m LEFT JOIN en n ON n.s = m.s
  LEFT JOIN {_prop('P495')} cx ON cx.s = m.s LEFT JOIN en c ON c.s = cx.o
  LEFT JOIN {_prop('P571')} y ON y.s = m.s),
rk AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY id NULLS FIRST, name NULLS FIRST, genre NULLS FIRST,
         country NULLS FIRST, start_year NULLS FIRST) AS rnk FROM rows)
SELECT term, id, name, genre, country, start_year FROM rk WHERE rnk <= 20
"""


def multilingual_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog of bands and artworks in English, Romanian and French."""
    return ex.multilingual_catalog(read_graph(spark, base_dir))


MULTILINGUAL_CATALOG_SQL = """
WITH g AS (SELECT DISTINCT s, p, o, lang FROM (FROM kg_statements UNION ALL FROM kg_terms) WHERE o IS NOT NULL),
lab AS (SELECT s, lang, min(o) AS label FROM g WHERE p = 'http://kg.example/schema/label' GROUP BY s, lang),
wanted AS (SELECT unnest(['en', 'ro', 'fr']) AS lang),
cls AS (SELECT s AS id, regexp_extract(o, '[^/]*$') AS q FROM g WHERE p = 'http://kg.example/prop/direct/P31'
        AND starts_with(o, 'http://kg.example/entity/')),
e AS (SELECT DISTINCT id, 'music' AS domain FROM cls WHERE q = 'Q215380' UNION
      SELECT DISTINCT id, 'art' FROM cls WHERE q IN ('Q3305213', 'Q860861', 'Q93184', 'Q11060274')),
v AS (SELECT domain, id, o AS iri, CASE WHEN p LIKE '%/P495' THEN 'country' ELSE 'style' END AS part
      FROM e JOIN g ON g.s = e.id
      WHERE p = 'http://kg.example/prop/direct/P495' OR p = 'http://kg.example/prop/direct/'
        || CASE WHEN domain = 'music' THEN 'P136' ELSE 'P135' END
      UNION SELECT domain, id, id, 'name' FROM e),
t AS (SELECT domain, id, part, w.lang, iri, arg_min(label, CASE lab.lang WHEN w.lang THEN 0 WHEN 'en' THEN 1
          WHEN 'ro' THEN 2 WHEN 'fr' THEN 3 ELSE 4 END) AS label, coalesce(bool_or(lab.lang = w.lang), false) AS own
      FROM v CROSS JOIN wanted w LEFT JOIN lab ON lab.s = iri
        AND (lab.lang IN ('en', 'ro', 'fr') OR (lab.lang = 'de' AND domain = 'music'))
      GROUP BY ALL),
u AS (SELECT *, coalesce(label, regexp_extract(iri, '[^/]*$')) AS text FROM t)
SELECT domain, id, lang, max(text) FILTER (part = 'name') AS name, bool_or(own) FILTER (part = 'name') AS translated,
  coalesce(list_sort(list(DISTINCT text) FILTER (part = 'style')), []) AS styles,
  coalesce(list_sort(list(DISTINCT text) FILTER (part = 'country')), []) AS countries
FROM u GROUP BY domain, id, lang
"""
