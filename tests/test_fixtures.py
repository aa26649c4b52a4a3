"""Hand-worked examples that pin the odd but deliberate semantics of the operators."""

from __future__ import annotations
from kgloom.operators import graph as gr
from kgloom.operators import questions as qs
from kgloom.operators import stats as st
from kgloom.operators.catalog import artwork_catalog, band_catalog
from kgloom.plans.compare import compare_report
from rows import F1_BANDS, F2_ARTS, arts, bands, requests


def test_country_comparison_report(spark):
    report = {
        r["side"]: r
        for r in compare_report(
            requests(spark, [(1, "country", "united kingdom", "united states")]), bands(spark, F1_BANDS)
        ).collect()
    }
    uk, us = report[1], report[2]
    assert (uk.total_bands, uk.distinct_bands, uk.diversity_score) == (4, 3, 75.0)
    assert (us.total_bands, us.distinct_bands, us.diversity_score) == (3, 3, 100.0)
    assert uk.top_distribution == ["rock (2)", "jazz (1)", "pop rock (1)"]
    assert us.top_distribution == ["blues (1)", "jazz (1)", "rock (1)"]
    assert (uk.avg_founded_year, uk.era_range) == (1969, "1962 - 1979")
    assert (us.avg_founded_year, us.era_range) == (1984, "1979 - 1990")
    assert uk.decade_breakdown == ["1960s: 2", "1970s: 2"]
    assert us.decade_breakdown == ["1970s: 1", "1990s: 1"]
    assert uk.most_productive_decade == "1960s (2 bands)"
    assert us.most_productive_decade == "1970s (1 bands)"
    assert (uk.genre_uniqueness, us.genre_uniqueness) == (0.0, 0.0)
    assert (uk.overlap, uk.shared_bands) == (3, 1)
    assert uk.common_values == ["jazz", "rock"]
    assert uk.exclusive_values == ["pop rock"] and us.exclusive_values == ["blues"]
    assert (uk.more_prolific, uk.oldest_scene, uk.more_diverse) == (
        "united kingdom", "united kingdom", "united states"
    )


def test_empty_and_missing_sides(spark):
    reqs = requests(spark, [(1, "country", "atlantis", "united states"), (2, "country", "atlantis", None)])
    rows = {(r.request_id, r.side): r for r in compare_report(reqs, bands(spark, F1_BANDS)).collect()}
    assert rows[(1, 1)].total_bands == 0 and rows[(1, 1)].diversity_score == 0.0
    assert rows[(1, 1)].avg_founded_year is None and rows[(1, 1)].top_distribution == []
    assert rows[(1, 2)].total_bands == 3
    assert rows[(1, 1)].overlap == 0 and rows[(1, 1)].more_diverse is None
    assert rows[(2, 2)].term is None and rows[(2, 2)].total_bands == 0


def test_genre_trends_keep_undated(spark):
    intent = spark.createDataFrame([("united states", 40)], "location string, years int")
    top = qs.genre_counts_for_intents(bands(spark, F1_BANDS), intent, 2025)
    assert sorted((r.genre, r["count"]) for r in top.collect()) == [("blues", 1), ("rock", 1)]


def test_missing_repeated_and_empty_questions_are_answered(spark):
    # Questions made up for the test.
    asked = [(1, "Top genres in united states"), (1, "Top genres in united states"), (2, None), (None, ""), (3, "Music from nowhere")]
    questions = spark.createDataFrame(asked, "question_id long, text string")
    rows = F1_BANDS + [(11, None, "Gorse", "rock", "United States", 1980, None, None), (12, "b8", None, "rock", "United States", 1980, None, None)]
    got = [tuple(r) for r in qs.answer_questions(questions, bands(spark, rows), 2026).collect()]
    states = (1, True, "united states", "All time", ["blues", "jazz", "rock"], [1, 1, 1])
    nothing = (False, None, None, [], [])
    assert sorted(got, key=str) == sorted([states, states, (2, *nothing), (None, *nothing), (3, True, "nowhere", "All time", [], [])], key=str)


def test_relationship_graph(spark):
    cat = artwork_catalog(arts(spark, F2_ARTS))
    nodes = [r.label for r in gr.graph_nodes(cat).orderBy("seq").collect()]
    assert nodes == ["Ada", "Impressionism", "France", "Ben", "Cubism", "Spain"]
    edges = sorted((r.src, r.dst) for r in gr.graph_edges(cat).collect())
    assert edges == [("Ada", "France"), ("Ada", "Impressionism"), ("Ben", "Impressionism")]
    nb = {r.label: r.neighbour_count for r in gr.node_neighbours(gr.graph_nodes(cat), gr.graph_edges(cat)).collect()}
    assert nb["Cubism"] == 0 and nb["Spain"] == 0


def test_question_parsing(spark):
    # Questions made up for the test.
    texts = [
        (1, "styles in United Kingdom in the last 20 years", "united kingdom", 20),
        (2, "influences from United States", "united states", None),
        (3, "trends in Germany last 10 years", None, 10),
        (4, "rock bands from UK in the 70s", None, None),
        (5, "bands in rock from France", "rock from france", None),
        (6, "bands in France in the last 0 years", "france", 0),
        (7, "bands in Germany?", None, None),
    ]
    df = spark.createDataFrame([(i, t) for i, t, _, _ in texts], "question_id long, text string")
    got = {r.question_id: (r.location, r.years) for r in qs.extract_intents(df).collect()}
    assert got == {i: (loc, y) for i, _, loc, y in texts}


def test_period_comparison_edges(spark):
    from kgloom.plans.compare import period_report

    reqs = requests(spark, [(1, "time", "1960-1979", "1980-1970"), (2, "time", " 1970-1979", "rock")])
    got = {(r.request_id, r.side): (r.total_bands, r.diversity_score, r.avg_founded_year)
           for r in period_report(reqs, bands(spark, F1_BANDS)).collect()}
    # 1960-1979: Alder (rock, pop rock), Birch, and Cedar in two countries:
    # five solutions, three genres, mean (1962 * 2 + 1975 + 1979 * 2) / 5.
    assert got[(1, 1)] == (5, 60.0, 1971)
    assert got[(1, 2)] == (0, 0.0, None)
    assert got[(2, 1)] == (0, 0.0, None) and got[(2, 2)] == (0, 0.0, None)


def test_every_request_is_compared(spark):
    """Stray modes compare all bands with all bands."""
    asked = requests(spark, [(1, "genre", "rock", "pop"), (2, "decade", "x", "y"), (3, "time", "1970-1979", None)])
    report = compare_report(asked, bands(spark, F1_BANDS)).collect()
    assert sorted({(r.request_id, r.side) for r in report}) == [(k, side) for k in (1, 2, 3) for side in (1, 2)]


def test_band_statistics_take_all_filters(spark):
    """A band holds its values on any of its rows."""
    rows = bands(
        spark,
        [
            (1, "a", "A", "rock", "France", 1971, "m1", "w1"),
            (2, "a", "A", "jazz", None, 1985, "m2", None),
            (3, "b", "B", "rock", "France", 1985, "m1", None),
            (4, "c", "C", "jazz", "France", None, "m1", "w1"),
        ],
    )

    def total(**filters):
        wanted = {"genre": None, "country": None} | filters
        return st.faceted_stats(rows, **wanted).where("facet = 'total'").first().value

    assert [total(), total(founded=1980), total(founded=1970), total(genre="jazz", founded=1970)] == [3, 2, 1, 1]
    top = lambda **filters: [r.id for r in st.top_list_bands(rows, "member", **filters).orderBy("rank").collect()]
    assert top() == ["a", "b", "c"]
    assert top(founded=1980, genre="rock") == ["a", "b"] and top(genre="jazz", country="France") == ["a", "c"]
