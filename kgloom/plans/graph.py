"""Relationship-graph jobs over the artwork catalog and the influence links.

Each job takes ``(spark, base_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.operators import graph as gr
from kgloom.operators.catalog import artwork_catalog
from kgloom.sources.tables import read_table

AS_OF_YEAR = 2026


def _catalog(spark, base_dir):
    return artwork_catalog(read_table(spark, base_dir, "art_rows"))


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist, movement and country nodes in order of first appearance."""
    return gr.graph_nodes(_catalog(spark, base_dir))


def graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct artist-movement and artist-country edges."""
    return gr.graph_edges(_catalog(spark, base_dir))


def graph_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 nodes and how many of their edges stay inside that head."""
    cat = _catalog(spark, base_dir)
    return gr.graph_head(gr.first_nodes(cat, 100), gr.graph_edges(cat), 100)


def graph_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """The artist-and-movement subgraph with node degrees."""
    cat = _catalog(spark, base_dir)
    return gr.graph_by_kind(gr.node_labels(cat), gr.graph_edges(cat), ["artist", "movement"])


def find_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per art request, the first node whose label contains the seed."""
    seeds = read_table(spark, base_dir, "seed_requests").where(F.col("domain") == "art")
    return gr.find_nodes(gr.graph_nodes(_catalog(spark, base_dir)), seeds)


def node_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hop neighbours of every node and their count."""
    cat = _catalog(spark, base_dir)
    return gr.node_neighbours(gr.node_labels(cat), gr.graph_edges(cat))


def node_artworks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node, the artworks carrying its label: total, first ten names, remainder."""
    cat = _catalog(spark, base_dir)
    return gr.node_artworks(gr.node_labels(cat), cat, 10)


def influence_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed band-to-influencer graph with groups and link counts."""
    return gr.influence_graph(read_table(spark, base_dir, "influence_links"))


def band_influences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bands from countries containing ``united`` founded since 1996 or undated, with their influencers."""
    return gr.band_influences(
        read_table(spark, base_dir, "band_rows"), read_table(spark, base_dir, "influence_links"), "united", 30, AS_OF_YEAR
    )


# Reference SQL (DuckDB dialect) for the jobs above.

_GRAPH_CTE = """
WITH ac AS (
  SELECT id, ord, coalesce(name, 'Unknown') AS name, coalesce(nullif(creator, ''), 'Unknown') AS creator,
    coalesce(nullif(movement, ''), 'Unknown') AS movement, coalesce(nullif(country, ''), 'Unknown') AS country
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ord) AS rn FROM art_rows
        WHERE id IS NOT NULL AND id <> '') WHERE rn = 1),
kept AS (SELECT * FROM ac WHERE NOT (creator = 'Unknown' AND movement = 'Unknown')),
occ AS (
  SELECT 'artist' AS kind, creator AS label, ord, 0 AS pos FROM kept WHERE creator <> 'Unknown'
  UNION ALL SELECT 'movement', movement, ord, 1 FROM kept WHERE movement <> 'Unknown'
  UNION ALL SELECT 'country', country, ord, 2 FROM kept WHERE country <> 'Unknown'),
fst AS (SELECT kind, label, arg_min(ord, (ord, pos)) AS first_ord, arg_min(pos, (ord, pos)) AS pos
        FROM occ GROUP BY kind, label),
nodes AS (SELECT kind, label, row_number() OVER (ORDER BY first_ord, pos) AS seq, first_ord FROM fst),
edges AS (
  SELECT DISTINCT creator AS src, movement AS dst, 'movement' AS kind FROM kept
    WHERE creator <> 'Unknown' AND movement <> 'Unknown'
  UNION SELECT DISTINCT creator, country, 'country' FROM kept WHERE creator <> 'Unknown' AND country <> 'Unknown'),
ends AS (
  SELECT 'artist' AS kind, src AS label, kind AS other_kind, dst AS other_label FROM edges
  UNION ALL SELECT kind, dst, 'artist', src FROM edges)
"""

GRAPH_NODES_SQL = _GRAPH_CTE + "SELECT kind, label, CAST(seq AS BIGINT) AS seq, first_ord FROM nodes"

GRAPH_EDGES_SQL = _GRAPH_CTE + "SELECT src, dst, kind FROM edges"

GRAPH_HEAD_SQL = _GRAPH_CTE + """,
head AS (SELECT * FROM nodes WHERE seq <= 100),
deg AS (SELECT e.kind, e.label, count(*) AS d FROM ends e
        JOIN head h1 ON h1.kind = e.kind AND h1.label = e.label
        JOIN head h2 ON h2.kind = e.other_kind AND h2.label = e.other_label GROUP BY e.kind, e.label)
SELECT h.kind, h.label, CAST(h.seq AS BIGINT) AS seq, CAST(coalesce(d, 0) AS BIGINT) AS head_degree
FROM head h LEFT JOIN deg ON deg.kind = h.kind AND deg.label = h.label
"""

GRAPH_BY_KIND_SQL = _GRAPH_CTE + """,
deg AS (SELECT kind, label, count(*) AS d FROM ends
        WHERE kind IN ('artist', 'movement') AND other_kind IN ('artist', 'movement') GROUP BY kind, label)
SELECT n.kind, n.label, CAST(coalesce(d, 0) AS BIGINT) AS degree
FROM nodes n LEFT JOIN deg ON deg.kind = n.kind AND deg.label = n.label WHERE n.kind IN ('artist', 'movement')
"""

FIND_NODES_SQL = _GRAPH_CTE + """,
m AS (SELECT r.request_id, n.kind, n.label, n.seq,
        row_number() OVER (PARTITION BY r.request_id ORDER BY n.seq) AS rnk
      FROM seed_requests r JOIN nodes n ON contains(lower(n.label), lower(r.seed))
      WHERE r.domain = 'art' AND r.seed IS NOT NULL AND r.seed <> '')
SELECT request_id, kind, label, CAST(seq AS BIGINT) AS seq FROM m WHERE rnk = 1
"""

NODE_NEIGHBOURS_SQL = _GRAPH_CTE + """,
nb AS (SELECT kind, label, list_sort(list(DISTINCT other_kind || ':' || other_label)) AS l FROM ends GROUP BY kind, label)
SELECT n.kind, n.label, CAST(len(coalesce(l, CAST([] AS VARCHAR[]))) AS BIGINT) AS neighbour_count,
  coalesce(l, CAST([] AS VARCHAR[])) AS neighbours
FROM nodes n LEFT JOIN nb ON nb.kind = n.kind AND nb.label = n.label
"""

NODE_ARTWORKS_SQL = _GRAPH_CTE + """,
carried AS (
  SELECT 'artist' AS kind, creator AS label, ord, name FROM ac
  UNION ALL SELECT 'movement', movement, ord, name FROM ac
  UNION ALL SELECT 'country', country, ord, name FROM ac),
hits AS (SELECT c.*, row_number() OVER (PARTITION BY c.kind, c.label ORDER BY c.ord) AS rnk
         FROM carried c JOIN nodes n ON n.kind = c.kind AND n.label = c.label)
SELECT kind, label, count(*) AS total, list(name ORDER BY ord) FILTER (WHERE rnk <= 10) AS first_names,
  CAST(greatest(count(*) - 10, 0) AS BIGINT) AS remainder
FROM hits GROUP BY kind, label
"""

INFLUENCE_GRAPH_SQL = """
WITH ok AS (SELECT * FROM influence_links WHERE band IS NOT NULL AND band <> ''
            AND influenced_by IS NOT NULL AND influenced_by <> ''),
e AS (
  SELECT band AS name, ord, 0 AS pos, coalesce(genre, 'Unknown') AS grp, 1 AS o, 0 AS i FROM ok
  UNION ALL SELECT influenced_by, ord, 1, 'Influencer', 0, 1 FROM ok)
SELECT name, arg_min(grp, (ord, pos)) AS grp, CAST(sum(o) AS BIGINT) AS out_links, CAST(sum(i) AS BIGINT) AS in_links
FROM e GROUP BY name
"""

BAND_INFLUENCES_SQL = r"""
WITH v AS (
  SELECT id, regexp_replace(regexp_replace(name, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS name,
    regexp_replace(regexp_replace(country, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS country, start_year
  FROM band_rows WHERE id IS NOT NULL AND id <> ''),
b AS (SELECT id, min(name) AS name,
        bool_or(contains(lower(country), 'united')) AS has_c,
        count(start_year) = 0 OR bool_or(start_year >= 1996) AS recent
      FROM v GROUP BY id),
sel AS (SELECT id, name FROM b WHERE has_c AND recent),
inf AS (SELECT l.band_id AS id, list_sort(list(DISTINCT d.name)) AS influencers
        FROM influence_links l JOIN b d ON d.id = l.influencer_id AND d.name IS NOT NULL
        GROUP BY l.band_id)
SELECT sel.id, sel.name, coalesce(influencers, CAST([] AS VARCHAR[])) AS influencers
FROM sel LEFT JOIN inf ON inf.id = sel.id
"""
