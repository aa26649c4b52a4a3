"""Refresh runs of both domains: replayed, stopped half-way and late ones; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kgloom.plans import refresh
from kgloom.sources import store as so
from kgloom.sources.tables import ART_ROWS, BAND_ROWS
from oracle import rows_of_spark
from rows import T0

BANDS = [
    # ord, run, id, name, genre, country, year
    (1, 1, "b1", "Alder", "rock", None, 1962), (2, 1, "b2", "Birch", "jazz", "France", None), (3, 1, None, "Lost", None, None, None),
    (4, 2, "b1", "Alder", "pop", None, 1962), (5, 2, "b3", "Cedar", "folk", "Spain", 1990), (6, 2, "b3", "Cedar II", "folk", "Spain", 1990),
    (7, 3, "b1", "Alder", "pop", None, 1962), (8, 3, "b2", "Birch", "jazz\n", "Italy", None), (9, 3, "b2", "Birch", "jazz", "Italy", None),
]
ARTS = [(1, 1, "a1", "Harbour", "Ada", "N/A"), (2, 2, "a1", "Harbour", "Ada", None), (3, 2, "a2", "Field", "Ben", "1905")]


@pytest.fixture
def extracts(spark):
    bands = [(o, run, T0, i, n, g, c, y, None, None) for o, run, i, n, g, c, y in BANDS]
    arts = [(o, run, T0, i, n, "print", cr, None, None, d, None, None) for o, run, i, n, cr, d in ARTS]
    return {"music": spark.createDataFrame(bands, BAND_ROWS), "art": spark.createDataFrame(arts, ART_ROWS)}


def contents(spark, store):
    """Everything that a store holds, order aside."""
    found = []
    for domain in refresh.DOMAINS:
        catalog, graph, _ = refresh._paths(store, domain)
        found += [sorted(map(repr, so.read_snapshot(spark, catalog).collect())), sorted(map(repr, so.read_graph_store(spark, graph).collect()))]
    return found


def counts(report):
    return {r.domain: (r.status, *(r[c] for c in refresh.COUNTS)) for r in report.collect()}


def test_runs_are_reported_one_by_one(spark, extracts, tmp_path):
    store = str(tmp_path / "store")
    got = [counts(refresh.refresh_run(extracts, run, store)) for run in (1, 2, 3)]
    assert [r["music"] for r in got] == [("success", 2, 2, 0, 2, 8), ("success", 3, 1, 1, 3, 7), ("success", 3, 0, 1, 3, 1)]
    # A date delivered as N/A is no date, so leaving it out changes nothing.
    assert [r["art"] for r in got] == [("success", 1, 1, 0, 1, 4), ("success", 2, 1, 0, 2, 5), ("success", 0, 0, 0, 2, 0)]
    before, reports = contents(spark, store), sorted(rows_of_spark(refresh.read_reports(spark, store)))
    refresh.refresh_run(extracts, 2, store)
    assert contents(spark, store) == before
    assert sorted(rows_of_spark(refresh.read_reports(spark, store))) == reports and len(reports) == 6


def test_late_runs_never_replace_newer_entries(spark, extracts, tmp_path):
    in_order, late, at_once = (str(tmp_path / name) for name in ("in-order", "late", "at-once"))
    for run in (1, 2, 3):
        refresh.refresh_run(extracts, run, in_order)
    for run in (1, 3):
        refresh.refresh_run(extracts, run, late)
    report = counts(refresh.refresh_run(extracts, 2, late))
    assert report["music"] == ("success", 3, 1, 0, 3, 6)  # b3 is new; b1 keeps what run 3 brought
    refresh.load_runs(extracts, at_once)
    assert contents(spark, late) == contents(spark, in_order) == contents(spark, at_once)


@pytest.mark.parametrize("step", ["write_catalog", "merge_triples"])
def test_a_stopped_run_is_finished_with_the_same_report(spark, extracts, tmp_path, monkeypatch, step):
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    for store in (whole, stopped):
        refresh.refresh_run(extracts, 1, store)
    want = counts(refresh.refresh_run(extracts, 2, whole))
    calls, work = [], getattr(so, step)

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return work(*args)

    with monkeypatch.context() as patch:
        patch.setattr(so, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_run(extracts, 2, stopped)
    half = refresh.read_reports(spark, stopped).where("refresh_id = 2")
    assert {r.domain: r.status for r in half.collect()} == {"music": "success", "art": "started"}
    assert counts(refresh.refresh_run(extracts, 2, stopped)) == want
    assert contents(spark, stopped) == contents(spark, whole)


def test_a_run_without_rows_is_reported(spark, extracts, tmp_path):
    nothing = {name: df.where(F.lit(False)) for name, df in extracts.items()}
    assert counts(refresh.refresh_run(nothing, 9, str(tmp_path / "store"))) == dict.fromkeys(("music", "art"), ("success", 0, 0, 0, 0, 0))
