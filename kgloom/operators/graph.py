"""Relationship graphs derived from the artwork catalog and the influence links.

The artwork graph has artist, movement and country nodes keyed by kind and
exact label, numbered by first appearance in catalog order, and undirected
artist-movement and artist-country edges.  The influence graph is directed,
from a band to each of its influencers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.functions.text import UNKNOWN, clean_text, is_valid_id
from kgloom.operators.matching import contains_pairs
from kgloom.operators.ranking import dense_sequence, top_k

NODE_FIELDS = [("artist", "creator", 0), ("movement", "movement", 1), ("country", "country", 2)]


def kept_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a known creator or movement; the others add no node, not even their country.

    Empty values are unknown ones.
    """
    known = lambda c: F.when(F.col(c) != "", F.col(c)).otherwise(UNKNOWN)
    rows = catalog.withColumns({c: known(c) for _, c, _ in NODE_FIELDS})
    return rows.where((F.col("creator") != UNKNOWN) | (F.col("movement") != UNKNOWN))


def node_occurrences(catalog: DataFrame) -> DataFrame:
    """``(kind, label, ord, pos)`` of every known value in kept rows."""
    parts = [
        F.struct(F.lit(kind).alias("kind"), F.col(col).alias("label"), F.lit(pos).alias("pos"))
        for kind, col, pos in NODE_FIELDS
    ]
    return (
        kept_rows(catalog)
        .select("ord", F.explode(F.array(*parts)).alias("n"))
        .select("n.kind", "n.label", "ord", "n.pos")
        .where(F.col("label") != UNKNOWN)
    )


def node_labels(catalog: DataFrame) -> DataFrame:
    """Distinct nodes in no order: ``kind, label``."""
    return node_occurrences(catalog).select("kind", "label").distinct()


def _first_seen(catalog: DataFrame) -> DataFrame:
    return (
        node_occurrences(catalog)
        .groupBy("kind", "label")
        .agg(F.min(F.struct("ord", "pos")).alias("f"))
        .select("kind", "label", F.col("f.ord").alias("first_ord"), F.col("f.pos").alias("pos"))
    )


def graph_nodes(catalog: DataFrame) -> DataFrame:
    """Distinct nodes with ``seq`` by first appearance and the ``first_ord`` row.

    Columns: ``kind, label, seq, first_ord``.
    """
    return dense_sequence(_first_seen(catalog), ["first_ord", "pos"]).select("kind", "label", "seq", "first_ord")


def first_nodes(catalog: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of :func:`graph_nodes`, without numbering the others."""
    first = top_k(_first_seen(catalog), [F.col("first_ord"), F.col("pos")], n)
    return first.select("kind", "label", F.col("rank").cast("long").alias("seq"), "first_ord")


def graph_edges(catalog: DataFrame) -> DataFrame:
    """Distinct artist-movement and artist-country edges of kept rows.

    Columns: ``src`` (artist), ``dst``, ``kind`` (of ``dst``).
    """
    rows = kept_rows(catalog).where(F.col("creator") != UNKNOWN)
    parts = [
        F.struct(F.col("movement").alias("dst"), F.lit("movement").alias("kind")),
        F.struct(F.col("country").alias("dst"), F.lit("country").alias("kind")),
    ]
    return (
        rows.select(F.col("creator").alias("src"), F.explode(F.array(*parts)).alias("e"))
        .select("src", "e.dst", "e.kind")
        .where(F.col("dst") != UNKNOWN)
        .distinct()
    )


def edge_ends(edges: DataFrame) -> DataFrame:
    """Both ends of every edge: ``kind, label, other_kind, other_label``."""
    fwd = edges.select(
        F.lit("artist").alias("kind"), F.col("src").alias("label"),
        F.col("kind").alias("other_kind"), F.col("dst").alias("other_label"),
    )
    back = edges.select(
        F.col("kind").alias("kind"), F.col("dst").alias("label"),
        F.lit("artist").alias("other_kind"), F.col("src").alias("other_label"),
    )
    return fwd.unionByName(back)


def graph_head(nodes: DataFrame, edges: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` nodes and the number of their edges that stay inside the head.

    Columns: ``kind, label, seq, head_degree``.
    """
    head = nodes.where(F.col("seq") <= n).select("kind", "label", "seq")
    ends = edge_ends(edges)
    other = head.select(F.col("kind").alias("other_kind"), F.col("label").alias("other_label"))
    inside = ends.join(head.select("kind", "label"), ["kind", "label"], "left_semi").join(
        other, ["other_kind", "other_label"], "left_semi"
    )
    deg = inside.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("head_degree"))
    return head.join(deg, ["kind", "label"], "left").select(
        "kind", "label", "seq", F.coalesce("head_degree", F.lit(0)).cast("long").alias("head_degree")
    )


def graph_by_kind(nodes: DataFrame, edges: DataFrame, kinds: list[str]) -> DataFrame:
    """Nodes of the chosen kinds with their degree inside that subgraph.

    Columns: ``kind, label, degree``.
    """
    chosen = nodes.where(F.col("kind").isin(*kinds)).select("kind", "label")
    ends = edge_ends(edges).where(F.col("kind").isin(*kinds) & F.col("other_kind").isin(*kinds))
    deg = ends.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("degree"))
    return chosen.join(deg, ["kind", "label"], "left").select(
        "kind", "label", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def find_nodes(nodes: DataFrame, requests: DataFrame, term_col: str = "seed") -> DataFrame:
    """Per request, the node with the smallest ``seq`` whose label contains the term, ignoring case.

    NULL or empty terms find nothing.  Columns: ``request_id, kind, label, seq``.
    """
    r = requests.select("request_id", F.col(term_col).alias("term")).where(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    pairs = contains_pairs(nodes.select("label"), "label", r.select("term"), "term")
    best = (
        pairs.join(nodes, "label")
        .groupBy("term")
        .agg(F.min(F.struct("seq", "kind", "label")).alias("m"))
        .select("term", "m.kind", "m.label", "m.seq")
    )
    return r.join(best, "term").select("request_id", "kind", "label", "seq")


def node_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sorted distinct ``kind:label`` neighbours of every node and their count.

    Columns: ``kind, label, neighbour_count, neighbours``.
    """
    ends = edge_ends(edges).select(
        "kind", "label", F.concat(F.col("other_kind"), F.lit(":"), F.col("other_label")).alias("nb")
    )
    lists = ends.groupBy("kind", "label").agg(F.sort_array(F.collect_set("nb")).alias("neighbours"))
    out = nodes.select("kind", "label").join(lists, ["kind", "label"], "left")
    nb = F.coalesce("neighbours", F.array().cast("array<string>"))
    return out.select("kind", "label", F.size(nb).cast("long").alias("neighbour_count"), nb.alias("neighbours"))


def node_artworks(nodes: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Per node, the catalog artworks carrying its label: total, first ``k`` names, remainder.

    Skipped catalog rows count too.  Columns: ``kind, label, total,
    first_names, remainder``.
    """
    parts = [F.struct(F.lit(kind).alias("kind"), F.col(col).alias("label")) for kind, col, _ in NODE_FIELDS]
    carried = catalog.select("ord", "id", "name", F.explode(F.array(*parts)).alias("n")).select(
        "n.kind", "n.label", "ord", "id", "name"
    )
    hits = carried.join(nodes.select("kind", "label"), ["kind", "label"])
    totals = hits.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("total"))
    first = (
        top_k(hits, [F.col("ord"), F.col("id")], k, per=["kind", "label"])
        .groupBy("kind", "label")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "name"))).alias("_f"))
        .select("kind", "label", F.col("_f.name").alias("first_names"))
    )
    return totals.join(first, ["kind", "label"]).select(
        "kind",
        "label",
        "total",
        "first_names",
        F.greatest(F.col("total") - F.lit(k), F.lit(0)).cast("long").alias("remainder"),
    )


def influence_graph(links: DataFrame) -> DataFrame:
    """Directed band-to-influencer graph: each node's group and link counts.

    Links need a non-empty band and influencer name; repeats count each time.
    A node's group comes from its first appearance (``ord``, band before
    influencer): the row's genre (or ``Unknown``) as a band, ``Influencer``
    otherwise.  Columns: ``name, grp, out_links, in_links``.
    """
    ok = links.where(
        F.col("band").isNotNull() & (F.col("band") != "") & F.col("influenced_by").isNotNull()
        & (F.col("influenced_by") != "")
    )
    parts = [
        F.struct(F.col("band").alias("name"), F.lit(0).alias("pos"),
                 F.coalesce("genre", F.lit(UNKNOWN)).alias("grp"), F.lit(1).alias("out_n"), F.lit(0).alias("in_n")),
        F.struct(F.col("influenced_by").alias("name"), F.lit(1).alias("pos"),
                 F.lit("Influencer").alias("grp"), F.lit(0).alias("out_n"), F.lit(1).alias("in_n")),
    ]
    ends = ok.select("ord", F.explode(F.array(*parts)).alias("e")).select("ord", "e.*")
    return ends.groupBy("name").agg(
        F.min(F.struct("ord", "pos", "grp")).alias("f"),
        F.sum("out_n").cast("long").alias("out_links"),
        F.sum("in_n").cast("long").alias("in_links"),
    ).select("name", F.col("f.grp").alias("grp"), "out_links", "in_links")


def band_influences(
    band_rows: DataFrame, links: DataFrame, country: str, years: int | None, as_of_year: int
) -> DataFrame:
    """Bands of a country (substring, ignoring case) from the last ``years`` years, with their influencers.

    A band qualifies with a matching country and either no year or a year at
    least ``as_of_year - years``.  Influencers are shown by their display name
    (smallest cleaned name); ids without one are ignored.  Columns:
    ``id, name, influencers``.
    """
    valid = band_rows.where(is_valid_id("id"))
    vals = valid.groupBy("id").agg(
        F.min(clean_text("name")).alias("name"),
        F.collect_set(clean_text("country")).alias("countries"),
        F.collect_set("start_year").alias("years"),
    )
    has_country = F.exists("countries", lambda c: F.lower(c).contains(F.lower(F.lit(country))))
    if years:
        cutoff = as_of_year - years
        recent = (F.size("years") == 0) | F.exists("years", lambda y: y >= F.lit(cutoff))
    else:
        recent = F.lit(True)
    selected = vals.where(has_country & recent).select("id", "name")
    display = vals.where(F.col("name").isNotNull()).select(F.col("id").alias("influencer_id"), F.col("name").alias("iname"))
    infl = (
        links.select(F.col("band_id").alias("id"), "influencer_id")
        .join(selected.select("id"), "id", "left_semi")
        .join(display, "influencer_id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("iname")).alias("influencers"))
    )
    return selected.join(infl, "id", "left").select(
        "id", "name", F.coalesce("influencers", F.array().cast("array<string>")).alias("influencers")
    )
