"""Jobs over the input tables, each taking ``(spark, base_dir)`` and returning one DataFrame.

* ``compare``: cohort tagging and two-sided comparison reports, periods, country profiles.
* ``catalog``: catalogs, triples, cleaning and per-row derivations.
* ``recommend``: catalog search and seed-driven or all-band recommendations.
* ``stats``: facet statistics and question answering.
* ``graph``: artwork relationship graph and band influence graph.
* ``extract``: patterns over the source graph with language fallback.
* ``loads``: loads, curation, refresh runs and exports into a store.
* ``vectors``: cosine search over embeddings and text embeddings.

Reference SQL (DuckDB) stating what a job returns sits beside it as a constant.
"""
