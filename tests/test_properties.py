"""Properties that must hold whatever the data: equivalent strategies, idempotence, round trips."""

from __future__ import annotations

import csv
import glob
import io
import json
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kgloom.operators import matching
from kgloom.operators.catalog import band_catalog
from kgloom.operators.ranking import dense_sequence
from kgloom.operators.solutions import band_values
from kgloom.operators.stats import approx_faceted_counts
from kgloom.plans import compare, loads
from kgloom.session import fresh_location
from kgloom.sources import store as so
from kgloom.sources.tables import  read_table
from oracle import rows_of_spark
from rows import F1_BANDS, bands


def _same(a, b):
    from collections import Counter

    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_gram_index_agrees_with_comparing_every_pair(spark, sf001):
    rows = read_table(spark, sf001, "band_rows")
    seeds = read_table(spark, sf001, "seed_requests").select(F.col("seed").alias("t"))
    # Short and empty terms made up for the test, next to the typed seeds.
    extra = spark.createDataFrame([("",), ("a",), ("Ro",), ("%",), ("_",), ("zz",)], "t string")
    terms = seeds.unionByName(extra)
    every = rows.select("name").distinct().join(terms.distinct(), F.lower("name").contains(F.lower("t")))
    assert every.count() > 0
    assert _same(matching.contains_pairs(rows, "name", terms, "t"), every)


def test_dense_sequence_numbers_like_row_number(spark, sf001):
    df = read_table(spark, sf001, "band_rows").select("ord")
    seq = dense_sequence(df, ["ord"], partitions=5)
    ref = df.withColumn("seq", F.row_number().over(Window.orderBy("ord")).cast("long"))
    assert _same(seq.select("ord", "seq"), ref)


def test_only_columns_of_wanted_values_are_read(spark, sf001):
    rows = read_table(spark, sf001, "band_rows")
    some = band_values(rows, ["genres", "countries"])
    assert "ReadSchema: struct<id:string,genre:string,country:string>" in some._jdf.queryExecution().executedPlan().toString()
    in_order = lambda values: values.select("id", F.array_sort("genres"), F.array_sort("countries"))
    assert _same(in_order(some), in_order(band_values(rows)))


def test_repeated_band_rows_are_dropped_before_values_are_collected(spark, sf001):
    plan = band_values(read_table(spark, sf001, "band_rows"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2, plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of_spark(compare.cohort_diversity(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of_spark(compare.cohort_diversity(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(three) == sorted(seventeen)


def test_catalog_snapshot_replaces_whole_table(spark):
    location = fresh_location(spark, "catalog")
    so.write_catalog(band_catalog(bands(spark, F1_BANDS)), location)
    so.write_catalog(band_catalog(bands(spark, F1_BANDS[:3])), location)
    assert [r.id for r in so.read_snapshot(spark, location).collect()] == ["b1"]


def test_replaced_snapshots_leave_no_rows(spark):
    location = fresh_location(spark, "catalog")
    so.write_catalog(band_catalog(bands(spark, F1_BANDS)), location)
    so.write_catalog(band_catalog(bands(spark, F1_BANDS[:3])), location)
    assert spark.read.option("recursiveFileLookup", "true").parquet(location).count() == 1


def stored_state(spark, store):
    """Catalog, graph and refresh report of a store, as sets of rows."""
    paths = loads._paths(store)
    tables = [so.read_snapshot(spark, paths[t]) for t in ("music", "refreshes")] + [so.read_graph_store(spark, paths["graph"])]
    return [sorted(map(tuple, t.select(*sorted(t.columns)).collect()), key=repr) for t in tables]


def test_refresh_runs_give_one_store_in_any_order(spark, sf0001):
    """All runs at once, one by one with a replay of an old one, and in reverse."""
    rows = read_table(spark, sf0001, "band_rows").where("refresh_id <= 4").checkpoint()
    stores = []
    for steps in ([rows], [rows.where(F.col("refresh_id") == r) for r in (1, 2, 3, 1, 4)],
                  [rows.where("refresh_id > 2"), rows.where("refresh_id <= 2")]):
        store = fresh_location(spark, "refreshed")
        for step in steps:
            loads.refresh_store(step, store)
        stores.append(stored_state(spark, store))
    assert stores[0] == stores[1] == stores[2]


def test_refresh_keeps_bands_that_a_run_lacks(spark):
    store = fresh_location(spark, "refreshed")
    loads.refresh_store(bands(spark, [(1, "b1", "Old", "rock", None, None, None, None)], refresh_id=1), store)
    loads.refresh_store(bands(spark, [(2, "b2", "New", None, None, 1990, None, None)], refresh_id=2), store)
    catalog, report, graph = stored_state(spark, store)
    assert len(catalog) == len(report) == 2 and {"Old", "New"} <= {value for triple in graph for value in triple}


def test_refresh_after_a_stop_between_catalog_and_graph(spark, sf0001, monkeypatch):
    rows = read_table(spark, sf0001, "band_rows").where("refresh_id <= 2").checkpoint()
    whole, stopped = fresh_location(spark, "whole"), fresh_location(spark, "stopped")
    loads.refresh_store(rows, whole)
    with monkeypatch.context() as broken:
        broken.setattr(so, "merge_triples", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.refresh_store(rows, stopped)
    loads.refresh_store(rows, stopped)
    assert stored_state(spark, whole) == stored_state(spark, stopped)


def test_csv_export_parses_back(spark, sf001):
    catalog = band_catalog(read_table(spark, sf001, "band_rows")).select(*loads.EXPORT_COLUMNS)
    location = fresh_location(spark, "csv")
    so.export_csv(catalog, location)
    parsed = []
    for path in sorted(glob.glob(os.path.join(location.replace("file:", ""), "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == loads.EXPORT_COLUMNS
            parsed.extend(tuple(r) for r in reader)
    assert sorted(parsed) == sorted(tuple(r) for r in catalog.collect())
    records = {r.id: r.record for r in so.csv_records(catalog, "id", loads.EXPORT_COLUMNS).collect()}
    for row in catalog.collect():
        assert tuple(next(csv.reader(io.StringIO(records[row.id])))) == tuple(row)


def test_json_export_parses_back(spark, sf001):
    catalog = band_catalog(read_table(spark, sf001, "band_rows")).select(*loads.EXPORT_COLUMNS)
    records = so.json_records(catalog, "id", loads.EXPORT_COLUMNS).collect()
    got = sorted(tuple(json.loads(r.json)[c] for c in loads.EXPORT_COLUMNS) for r in records)
    assert got == sorted(tuple(r) for r in catalog.collect())


def test_result_documents_are_read_line_by_line(spark, tmp_path):
    # Made-up documents: one with a line per solution, in many blocks, one on a single line and one that is cut off.
    solution = lambda n: {"x": {"type": "literal", "value": f"{n}, }}]}}}}"}} if n % 3 else {}
    head, solutions = '{"head":{"vars":["x"]},"results":{"bindings":[', [json.dumps(solution(n)) for n in range(500)]
    (tmp_path / "lines.json").write_text(head + "\n" + "\n,".join(solutions) + "\n]}}")
    (tmp_path / "a single line.json").write_text(head + ",".join(solutions[:5]) + "]}}")
    (tmp_path / "cut.json").write_text(head + "\n" + solutions[1] + "\n,{")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = so.read_bindings(spark, str(tmp_path), ["x"])
        tasks = found.where("file like '%lines.json'").select(F.spark_partition_id()).distinct().count()
        got = sorted((os.path.basename(r.file), r.pos, r.x) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
    value = lambda n: solution(n).get("x", {}).get("value")
    assert got == [("a%20single%20line.json", n, value(n)) for n in range(5)] + [("lines.json", n, value(n)) for n in range(500)]


def test_approximate_distinct_counts_within_bound(spark, sf001):
    rows = read_table(spark, sf001, "band_rows")
    approx = {(r.facet, r.value): r.bands for r in approx_faceted_counts(rows).where(F.col("facet") == "genre").collect()}
    raw = rows.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("genre").isNotNull())
    truth = {("genre", r.genre): r.n for r in raw.groupBy("genre").agg(F.countDistinct("id").alias("n")).collect()}
    assert set(approx) == set(truth)
    assert all(abs(approx[k] - truth[k]) <= max(0.05 * truth[k], 2) for k in truth)


def test_answers_read_bands_and_questions_once(spark, sf0001):
    from kgloom.plans.stats import answer_questions

    # Both are read when they are counted and parsed; what is left works on those results.
    left = answer_questions(spark, sf0001).inputFiles()
    assert not [file for file in left if "band_rows" in file or "questions" in file]


def test_filters_and_columns_reach_the_scan(spark, sf001):
    from kgloom.plans import catalog

    recent = catalog.filter_recent(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(start_year),GreaterThanOrEqual(start_year,2006))]" in recent
    years = catalog.derive_years(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ord:bigint,date:string>" in years
    valid = catalog.drop_invalid_ids(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(id)" in valid and "Not(EqualTo(id,))" in valid
