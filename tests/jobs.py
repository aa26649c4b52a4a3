"""The jobs that have reference SQL, with the SQL that states their result."""

from __future__ import annotations

from kgloom.plans import catalog, compare, extract, graph, influence, loads, refresh, stats

# name: (job taking (spark, base_dir), DuckDB SQL over the tables as views)
JOBS_WITH_SQL = {
    "cohort_by_country": (compare.cohort_by_country, compare.COHORT_BY_COUNTRY_SQL),
    "cohort_by_genre": (compare.cohort_by_genre, compare.COHORT_BY_GENRE_SQL),
    "cohort_diversity": (compare.cohort_diversity, compare.COHORT_DIVERSITY_SQL),
    "cohort_top_values": (compare.cohort_top_values, compare.COHORT_TOP_VALUES_SQL),
    "cohort_year_summary": (compare.cohort_year_summary, compare.COHORT_YEAR_SUMMARY_SQL),
    "cohort_decades": (compare.cohort_decades, compare.COHORT_DECADES_SQL),
    "cohort_peak_decade": (compare.cohort_peak_decade, compare.COHORT_PEAK_DECADE_SQL),
    "cohort_rare_share": (compare.cohort_rare_share, compare.COHORT_RARE_SHARE_SQL),
    "cohort_winners": (compare.cohort_winners, compare.COHORT_WINNERS_SQL),
    "cohort_overlap": (compare.cohort_overlap, compare.COHORT_OVERLAP_SQL),
    "common_values": (compare.common_values, compare.COMMON_VALUES_SQL),
    "exclusive_values": (compare.exclusive_values, compare.EXCLUSIVE_VALUES_SQL),
    "compare_periods": (compare.compare_periods, compare.COMPARE_PERIODS_SQL),
    "country_scene_profiles": (compare.country_scene_profiles, compare.COUNTRY_SCENE_PROFILES_SQL),
    "fill_defaults": (catalog.fill_defaults, catalog.FILL_DEFAULTS_SQL),
    "drop_invalid_ids": (catalog.drop_invalid_ids, catalog.DROP_INVALID_IDS_SQL),
    "dedup_first": (catalog.dedup_first, catalog.DEDUP_FIRST_SQL),
    "distinct_rows": (catalog.distinct_rows, catalog.DISTINCT_ROWS_SQL),
    "band_triples": (catalog.band_triples, catalog.BAND_TRIPLES_SQL),
    "artwork_triples": (catalog.artwork_triples, catalog.ARTWORK_TRIPLES_SQL),
    "artwork_triples_dense": (catalog.artwork_triples_dense, catalog.ARTWORK_TRIPLES_DENSE_SQL),
    "catalog_from_triples": (catalog.catalog_from_triples, catalog.CATALOG_FROM_TRIPLES_SQL),
    "load_profile": (catalog.load_profile, catalog.LOAD_PROFILE_SQL),
    "scrub_text": (catalog.scrub_artwork_text, catalog.SCRUB_ARTWORK_TEXT_SQL),
    "clean_labels": (catalog.clean_labels, catalog.CLEAN_LABELS_SQL),
    "derive_years": (catalog.derive_years, catalog.DERIVE_YEARS_SQL),
    "shorten_labels": (catalog.shorten_labels, catalog.SHORTEN_LABELS_SQL),
    "store_counts": (catalog.store_counts, catalog.STORE_COUNTS_SQL),
    "filter_recent": (catalog.filter_recent, catalog.FILTER_RECENT_SQL),
    "artworks_by_movement": (catalog.artworks_by_movement, catalog.ARTWORKS_BY_MOVEMENT_SQL),
    "top_catalog_values": (stats.top_catalog_values, stats.TOP_CATALOG_VALUES_SQL),
    "top_graph_values": (stats.top_graph_values, stats.TOP_GRAPH_VALUES_SQL),
    "top_band_countries": (stats.top_band_countries, stats.TOP_BAND_COUNTRIES_SQL),
    "facet_values": (stats.facet_values, stats.FACET_VALUES_SQL),
    "faceted_stats": (stats.faceted_stats, stats.FACETED_STATS_SQL),
    "top_awarded_bands": (stats.top_awarded_bands, stats.TOP_AWARDED_BANDS_SQL),
    "largest_bands": (stats.largest_bands, stats.LARGEST_BANDS_SQL),
    "share_of_max": (stats.share_of_max, stats.SHARE_OF_MAX_SQL),
    "genre_trends": (stats.genre_trends, stats.GENRE_TRENDS_SQL),
    "influence_flows": (influence.influence_flows, influence.INFLUENCE_FLOWS_SQL),
    "band_stats_by_filter": (stats.band_stats_by_filter, stats.BAND_STATS_BY_FILTER_SQL),
    "multilingual_catalog": (extract.multilingual_catalog, extract.MULTILINGUAL_CATALOG_SQL),
    "extract_intents": (stats.extract_intents, stats.EXTRACT_INTENTS_SQL),
    "answer_questions": (stats.answer_questions, stats.ANSWER_QUESTIONS_SQL),
    "graph_nodes": (graph.graph_nodes, graph.GRAPH_NODES_SQL),
    "graph_edges": (graph.graph_edges, graph.GRAPH_EDGES_SQL),
    "graph_head": (graph.graph_head, graph.GRAPH_HEAD_SQL),
    "graph_by_kind": (graph.graph_by_kind, graph.GRAPH_BY_KIND_SQL),
    "find_nodes": (graph.find_nodes, graph.FIND_NODES_SQL),
    "node_neighbours": (graph.node_neighbours, graph.NODE_NEIGHBOURS_SQL),
    "node_artworks": (graph.node_artworks, graph.NODE_ARTWORKS_SQL),
    "influence_graph": (graph.influence_graph, graph.INFLUENCE_GRAPH_SQL),
    "band_influences": (graph.band_influences, graph.BAND_INFLUENCES_SQL),
    "entities_with": (extract.entities_with, extract.ENTITIES_WITH_SQL),
    "with_optional": (extract.with_optional, extract.WITH_OPTIONAL_SQL),
    "labels_in_language": (extract.labels_in_language, extract.LABELS_IN_LANGUAGE_SQL),
    "labels_with_fallback": (extract.labels_with_fallback, extract.LABELS_WITH_FALLBACK_SQL),
    "extract_bands": (extract.extract_bands, extract.EXTRACT_BANDS_SQL),
    "extract_artworks": (extract.extract_artworks, extract.EXTRACT_ARTWORKS_SQL),
    "extract_popular_artworks": (extract.extract_popular_artworks, extract.EXTRACT_POPULAR_ARTWORKS_SQL),
    "bands_by_genre_term": (extract.bands_by_genre_term, extract.BANDS_BY_GENRE_TERM_SQL),
    "load_music": (loads.load_music_job, loads.LOAD_MUSIC_SQL),
    "load_art": (loads.load_art_job, loads.LOAD_ART_SQL),
    "curate_art": (loads.curate_art_job, loads.CURATE_ART_SQL),
    "refresh_store": (loads.refresh_store_job, loads.REFRESH_STORE_SQL),
    "refresh_run_report": (refresh.refresh_run_report, refresh.REFRESH_RUN_REPORT_SQL),
    "write_catalog": (loads.write_catalog_job, loads.WRITE_CATALOG_SQL),
    "merge_triples": (loads.merge_triples_job, loads.MERGE_TRIPLES_SQL),
    "export_ntriples": (loads.export_ntriples_job, loads.EXPORT_NTRIPLES_SQL),
    "export_csv": (loads.export_csv_job, loads.EXPORT_CSV_SQL),
    "write_stats": (loads.write_stats_job, loads.WRITE_STATS_SQL),
    "log_comparison": (loads.log_comparison_job, compare.LOG_COMPARISON_SQL),
}
