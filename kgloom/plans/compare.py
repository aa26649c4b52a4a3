"""Cohort comparison jobs over the band extract and a table of comparison requests.

Each job takes ``(spark, base_dir)``, reads ``compare_requests`` and
``band_rows`` from ``base_dir`` and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.dates import decade
from kgloom.functions.text import percent_half_up, shown_label, trunc_mean
from kgloom.operators import cohorts as co
from kgloom.operators.solutions import band_solutions, shown_solutions
from kgloom.session import stored
from kgloom.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requests, their sides and the shown band solutions."""
    requests = read_table(spark, base_dir, "compare_requests")
    return requests, co.request_sides(requests), shown_solutions(read_table(spark, base_dir, "band_rows"))


def _counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The requests, their sides and the counts of each side's solutions."""
    requests, sides, solutions = _inputs(spark, base_dir)
    values = co.materialize(co.value_counts(solutions))
    return requests, sides, co.cohort_counts(values, co.term_matches(values, sides))


def _cohort_rows(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    """The solutions on each side of every request of one mode."""
    sides = co.request_sides(read_table(spark, base_dir, "compare_requests").where(F.col("mode") == mode))
    solutions = stored(shown_solutions(read_table(spark, base_dir, "band_rows")), "solutions")
    # Each solution gives a row for every request that takes it in, so they are dealt evenly over all cores.
    dealt = solutions.repartition(4 * spark.sparkContext.defaultParallelism)
    return co.cohort_rows(co.tag_cohorts(dealt, sides, (mode,)), sides)


def cohort_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band solutions tagged with every country-mode term their country contains."""
    return _cohort_rows(spark, base_dir, "country")


def cohort_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band solutions tagged with every genre-mode term their genre contains."""
    return _cohort_rows(spark, base_dir, "genre")


def cohort_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and diversity of each side of every country or genre request."""
    _, sides, solutions = _inputs(spark, base_dir)
    solutions = co.materialize(solutions)
    values = co.value_counts(solutions)
    matches = co.materialize(co.term_matches(values, sides))
    profile = co.side_profile(co.cohort_counts(values, matches), sides)
    bands = co.distinct_bands(co.band_sets(solutions, matches), sides)
    return profile.join(bands, ["request_id", "side"]).select(
        "request_id", "side", "term", "total_bands", "distinct_bands", "diversity_score"
    )


def cohort_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most frequent pivot values of each side."""
    _, sides, counts = _counts(spark, base_dir)
    return co.top_values(counts, sides, 3)


def cohort_year_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean founding year and year range of each side."""
    _, sides, counts = _counts(spark, base_dir)
    p = co.side_profile(counts, sides)
    return p.select("request_id", "side", "avg_founded_year", "oldest", "newest", "era_range")


def cohort_decades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per founding decade of each side."""
    _, sides, counts = _counts(spark, base_dir)
    return co.decade_counts(counts, sides)


def cohort_peak_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest founding decade of each side."""
    _, sides, counts = _counts(spark, base_dir)
    return co.peak_decades(counts, sides)


def cohort_rare_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rare pivot values (under 5% of the side's rows) of each side."""
    _, sides, counts = _counts(spark, base_dir)
    return co.rare_shares(counts, sides)


def cohort_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which side is more diverse, more prolific and older, per request."""
    requests, sides, counts = _counts(spark, base_dir)
    return co.winners(co.side_profile(counts, sides), requests)


def cohort_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name-pair overlap and shared bands per request."""
    _, sides, solutions = _inputs(spark, base_dir)
    solutions = co.materialize(solutions)
    between = co.materialize(co.value_overlaps(solutions))
    matches = co.materialize(co.term_matches(between, sides))
    shared = co.shared_bands(co.band_sets(solutions, matches), sides)
    return co.overlaps(between, matches, sides).join(shared, "request_id")


def common_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five pivot values found on both sides, per request."""
    _, sides, counts = _counts(spark, base_dir)
    return co.common_values(counts, sides, 5)


def exclusive_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three pivot values per side that the other side lacks."""
    _, sides, counts = _counts(spark, base_dir)
    return co.exclusive_values(counts, sides, 3)


def compare_report(requests: DataFrame, band_rows: DataFrame) -> DataFrame:
    """The full two-sided report, one row per request and side.

    Requests in modes other than ``country`` and ``genre`` compare all bands
    with all bands.
    Scalars: size, distinct bands, diversity, mean year, era, peak decade,
    rare share, overlap and shared bands.  Lists: top three values, decades
    as ``1970s: N`` in ascending order, common and exclusive values.  The
    winners are repeated on both rows of a request.  An empty side has zeros
    and NULLs; its lists are empty.
    """
    sides = co.request_sides(requests, other_modes_all=True)
    solutions = co.materialize(shown_solutions(band_rows))
    values = co.materialize(co.value_counts(solutions))
    matches = co.materialize(co.term_matches(values, sides))
    counts = co.materialize(co.cohort_counts(values, matches))
    bands = co.materialize(co.band_sets(solutions, matches))
    key = ["request_id", "side"]
    prof = co.side_profile(counts, sides)
    top = (
        co.top_values(counts, sides, 3)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "label"))).alias("_t"))
        .select(*key, F.col("_t.label").alias("top_distribution"))
    )
    dec = (
        co.decade_counts(counts, sides)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("decade", "label", "count"))).alias("_d"))
        .select(
            *key,
            F.transform("_d", lambda d: F.concat(d["label"], F.lit(": "), d["count"].cast("string"))).alias(
                "decade_breakdown"
            ),
        )
    )
    peak = co.peak_decades(counts, sides).select(*key, F.col("label").alias("most_productive_decade"))
    rare = co.rare_shares(counts, sides).select(*key, "genre_uniqueness")
    ov = co.overlaps(co.value_overlaps(solutions), matches, sides)
    sets = co.materialize(co.value_sets(counts, sides))
    common = (
        co.common_values(counts, sides, 5, sets)
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_c"))
        .select("request_id", F.col("_c.value").alias("common_values"))
    )
    excl = (
        co.exclusive_values(counts, sides, 3, sets)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_e"))
        .select(*key, F.col("_e.value").alias("exclusive_values"))
    )
    win = co.winners(prof, requests)
    empty = F.array().cast("array<string>")
    out = (
        prof.join(top, key, "left")
        .join(dec, key, "left")
        .join(peak, key, "left")
        .join(rare, key, "left")
        .join(co.distinct_bands(bands, sides), key, "left")
        .join(ov, "request_id", "left")
        .join(co.shared_bands(bands, sides), "request_id", "left")
        .join(common, "request_id", "left")
        .join(excl, key, "left")
        .join(win, "request_id", "left")
    )
    return out.select(
        "request_id",
        "side",
        "term",
        "total_bands",
        "distinct_bands",
        "diversity_score",
        F.coalesce("top_distribution", empty).alias("top_distribution"),
        "avg_founded_year",
        "era_range",
        F.coalesce("decade_breakdown", empty).alias("decade_breakdown"),
        "most_productive_decade",
        "genre_uniqueness",
        F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap"),
        F.coalesce("shared_bands", F.lit(0)).cast("long").alias("shared_bands"),
        F.coalesce("common_values", empty).alias("common_values"),
        F.coalesce("exclusive_values", empty).alias("exclusive_values"),
        "more_diverse",
        "more_prolific",
        "oldest_scene",
    )


def compare_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full comparison report for every request."""
    return compare_report(read_table(spark, base_dir, "compare_requests"), read_table(spark, base_dir, "band_rows"))


def parse_period(col: str) -> tuple:
    """Start and end of an inclusive ``A-B`` year range with ``A <= B``; NULLs otherwise."""
    m = F.regexp_extract(F.col(col), r"^([0-9]+)-([0-9]+)$", 0)
    lo = F.regexp_extract(F.col(col), r"^([0-9]+)-([0-9]+)$", 1).try_cast("int")
    hi = F.regexp_extract(F.col(col), r"^([0-9]+)-([0-9]+)$", 2).try_cast("int")
    ok = (m != "") & lo.isNotNull() & hi.isNotNull() & (lo <= hi)
    return F.when(ok, lo), F.when(ok, hi)


def period_report(requests: DataFrame, band_rows: DataFrame) -> DataFrame:
    """Size, genre diversity and mean year of two founding periods per time-mode request.

    Solutions are first reduced to counts per ``(year, shown genre)``; each
    period is expanded into its years, clipped to the years present, and
    joined on the year, so no range join or row-level fan-out is needed.
    """
    sols = band_solutions(band_rows).where(F.col("year").isNotNull())
    by_year = sols.groupBy("year", shown_label("genre").alias("genre_shown")).agg(F.count(F.lit(1)).alias("c"))
    # The smallest and largest years present: two numbers that clip each period.
    first_year, last_year = by_year.agg(F.min("year"), F.max("year")).first()
    reqs = requests.where(F.col("mode") == "time")
    sides = reqs.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("t1").alias("t")),
                F.struct(F.lit(2).alias("side"), F.col("t2").alias("t")),
            )
        ).alias("s"),
    ).select("request_id", "s.side", "s.t")
    lo, hi = parse_period("t")
    periods = sides.select("request_id", "side", lo.alias("lo"), hi.alias("hi"))
    if first_year is None:
        first_year, last_year = 0, -1
    years = (
        periods.where(F.col("lo").isNotNull())
        .select("lo", "hi")
        .distinct()
        .where((F.col("hi") >= F.lit(first_year)) & (F.col("lo") <= F.lit(last_year)))
        .select(
            "lo",
            "hi",
            F.explode(
                F.sequence(F.greatest("lo", F.lit(first_year)), F.least("hi", F.lit(last_year)))
            ).alias("year"),
        )
    )
    per_period = (
        years.join(by_year, "year")
        .groupBy("lo", "hi")
        .agg(
            F.sum("c").alias("n"),
            F.countDistinct("genre_shown").alias("g"),
            F.sum(F.col("year") * F.col("c")).alias("sy"),
        )
    )
    j = periods.join(per_period, ["lo", "hi"], "left")
    n = F.coalesce("n", F.lit(0)).cast("long")
    return j.select(
        "request_id",
        F.col("side").cast("int").alias("side"),
        n.alias("total_bands"),
        percent_half_up(F.coalesce("g", F.lit(0)), n).alias("diversity_score"),
        trunc_mean("sy", "n").alias("avg_founded_year"),
    )


def compare_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare two founding-year periods for each time-mode request."""
    return period_report(read_table(spark, base_dir, "compare_requests"), read_table(spark, base_dir, "band_rows"))


def scene_profiles(band_rows: DataFrame) -> DataFrame:
    """Every country's scene at once: size, distinct bands, diversity, mean year, peak decade."""
    sols = shown_solutions(band_rows).where(F.col("country").isNotNull())
    base = sols.groupBy("location").agg(
        F.count(F.lit(1)).alias("total_bands"),
        F.countDistinct("id").alias("distinct_bands"),
        F.countDistinct("genre_shown").alias("g"),
        F.sum("year").alias("sy"),
        F.count("year").alias("ny"),
    )
    dec = (
        sols.where(F.col("year").isNotNull())
        .groupBy("location", decade("year").alias("decade"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("location")
        .agg(F.max(F.struct("c", (-F.col("decade")).alias("neg"))).alias("best"))
        .select("location", (-F.col("best.neg")).cast("int").alias("peak_decade"))
    )
    return base.join(dec, "location", "left").select(
        F.col("location").alias("country"),
        "total_bands",
        "distinct_bands",
        percent_half_up("g", "total_bands").alias("diversity_score"),
        trunc_mean("sy", "ny").alias("avg_founded_year"),
        "peak_decade",
    )


def country_scene_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every country's music scene at once."""
    return scene_profiles(read_table(spark, base_dir, "band_rows"))


def name_overlaps(band_rows: DataFrame) -> DataFrame:
    """Name pairs between any two countries or genres, written once for all comparisons of these bands."""
    return co.materialize(co.value_overlaps(shown_solutions(band_rows)))


def comparison_log_rows(requests: DataFrame, between: DataFrame) -> DataFrame:
    """One log row per request: ``request_id, ts, mode, t1, t2, overlap``.

    ``between`` are the :func:`name_overlaps` of the bands.  Modes other than
    ``country`` and ``genre`` compare all solutions with all.
    """
    sides = co.request_sides(requests, other_modes_all=True)
    return requests.join(co.overlaps(between, co.term_matches(between, sides), sides), "request_id", "left").select(
        "request_id",
        F.col("requested_at").alias("ts"),
        "mode",
        "t1",
        "t2",
        F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap"),
    )


# Reference SQL (DuckDB dialect) stating what the cohort jobs return.  Each is
# a plain relational statement over the input tables registered as views;
# tests compare the Spark jobs with them.

BAND_SOLUTIONS_SQL = r"""
v AS (
  SELECT id,
    regexp_replace(regexp_replace(name, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS name,
    regexp_replace(regexp_replace(genre, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS genre,
    regexp_replace(regexp_replace(country, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS country,
    start_year AS year
  FROM band_rows WHERE id IS NOT NULL AND id <> ''),
vn AS (SELECT DISTINCT id, name FROM v WHERE name IS NOT NULL),
vg AS (SELECT DISTINCT id, genre FROM v WHERE genre IS NOT NULL),
vc AS (SELECT DISTINCT id, country FROM v WHERE country IS NOT NULL),
vy AS (SELECT DISTINCT id, year FROM v WHERE year IS NOT NULL),
sol0 AS (
  SELECT vn.id, vn.name, vg.genre, vc.country, vy.year
  FROM vn JOIN vg ON vn.id = vg.id LEFT JOIN vc ON vn.id = vc.id LEFT JOIN vy ON vn.id = vy.id),
sol AS (
  SELECT *,
    CASE WHEN name IS NULL OR name = '' THEN 'Unknown' ELSE replace(CASE WHEN contains(name, 'http')
      THEN regexp_extract(regexp_extract(name, '[^/]*$'), '[^#]*$') ELSE name END, '_', ' ') END AS band,
    CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE replace(CASE WHEN contains(country, 'http')
      THEN regexp_extract(regexp_extract(country, '[^/]*$'), '[^#]*$') ELSE country END, '_', ' ') END AS location,
    CASE WHEN genre IS NULL OR genre = '' THEN 'Unknown' ELSE replace(CASE WHEN contains(genre, 'http')
      THEN regexp_extract(regexp_extract(genre, '[^/]*$'), '[^#]*$') ELSE genre END, '_', ' ') END AS genre_shown
  FROM sol0)
"""

COHORT_ROWS_SQL = (
    "WITH "
    + BAND_SOLUTIONS_SQL
    + r""",
sides AS (
  SELECT request_id, 1 AS side, mode, t1 AS term FROM compare_requests WHERE mode IN ('country', 'genre')
  UNION ALL
  SELECT request_id, 2 AS side, mode, t2 AS term FROM compare_requests WHERE mode IN ('country', 'genre')),
crows AS (
  SELECT s.request_id, s.side, s.mode, s.term, sol.*,
    CASE WHEN s.mode = 'country' THEN sol.genre_shown ELSE sol.location END AS piv
  FROM sides s JOIN sol ON s.term IS NOT NULL AND (
    (s.mode = 'country' AND contains(lower(sol.country), lower(s.term)))
    OR (s.mode = 'genre' AND contains(lower(sol.genre), lower(s.term)))))
"""
)

COHORT_BY_COUNTRY_SQL = COHORT_ROWS_SQL + r"""
SELECT request_id, side, term AS target, id, band, location, genre_shown AS genre, year
FROM crows WHERE mode = 'country'
"""

COHORT_BY_GENRE_SQL = COHORT_ROWS_SQL + r"""
SELECT request_id, side, term AS target, id, band, location, genre_shown AS genre, year
FROM crows WHERE mode = 'genre'
"""

COHORT_DIVERSITY_SQL = COHORT_ROWS_SQL + r"""
, st AS (SELECT request_id, side, count(*) AS n, count(DISTINCT id) AS ids, count(DISTINCT piv) AS pv
         FROM crows GROUP BY request_id, side)
SELECT s.request_id, s.side, s.term, CAST(coalesce(n, 0) AS BIGINT) AS total_bands,
  CAST(coalesce(ids, 0) AS BIGINT) AS distinct_bands,
  CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE ((2000 * pv + n) // (2 * n)) / 10.0 END AS diversity_score
FROM sides s LEFT JOIN st ON s.request_id = st.request_id AND s.side = st.side
"""

COHORT_TOP_VALUES_SQL = COHORT_ROWS_SQL + r"""
, pc AS (SELECT request_id, side, piv, count(*) AS c FROM crows GROUP BY request_id, side, piv),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id, side ORDER BY c DESC, piv) AS rnk FROM pc)
SELECT request_id, side, CAST(rnk AS INTEGER) AS rank, piv AS value, CAST(c AS BIGINT) AS count,
  piv || ' (' || CAST(c AS VARCHAR) || ')' AS label
FROM rk WHERE rnk <= 3
"""

COHORT_YEAR_SUMMARY_SQL = COHORT_ROWS_SQL + r"""
, st AS (SELECT request_id, side, sum(year) AS sy, count(year) AS ny, min(year) AS lo, max(year) AS hi
         FROM crows GROUP BY request_id, side)
SELECT s.request_id, s.side,
  CASE WHEN ny > 0 THEN CAST(trunc(sy / ny) AS INTEGER) END AS avg_founded_year,
  CAST(lo AS INTEGER) AS oldest, CAST(hi AS INTEGER) AS newest,
  CASE WHEN lo IS NOT NULL THEN CAST(lo AS VARCHAR) || ' - ' || CAST(hi AS VARCHAR) END AS era_range
FROM sides s LEFT JOIN st ON s.request_id = st.request_id AND s.side = st.side
"""

COHORT_DECADES_SQL = COHORT_ROWS_SQL + r"""
SELECT request_id, side, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
  CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS label, CAST(count(*) AS BIGINT) AS count
FROM crows WHERE year IS NOT NULL GROUP BY ALL
"""

COHORT_PEAK_DECADE_SQL = COHORT_ROWS_SQL + r"""
, dc AS (SELECT request_id, side, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS c
         FROM crows WHERE year IS NOT NULL GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id, side ORDER BY c DESC, decade) AS rnk FROM dc)
SELECT s.request_id, s.side, rk.decade, CAST(rk.c AS BIGINT) AS count,
  CASE WHEN rk.decade IS NOT NULL THEN CAST(rk.decade AS VARCHAR) || 's (' || CAST(rk.c AS VARCHAR) || ' bands)' END
    AS label
FROM sides s LEFT JOIN rk ON s.request_id = rk.request_id AND s.side = rk.side AND rk.rnk = 1
"""

COHORT_RARE_SHARE_SQL = COHORT_ROWS_SQL + r"""
, st AS (SELECT request_id, side, count(*) AS n, count(year) AS ny FROM crows GROUP BY request_id, side),
pc AS (SELECT request_id, side, piv, count(*) AS c FROM crows GROUP BY request_id, side, piv),
rr AS (SELECT pc.request_id, pc.side, sum(CASE WHEN 20 * c < n THEN 1 ELSE 0 END) AS rare, count(*) AS pv, max(ny) AS ny
       FROM pc JOIN st ON pc.request_id = st.request_id AND pc.side = st.side GROUP BY pc.request_id, pc.side)
SELECT s.request_id, s.side,
  CAST(CASE WHEN coalesce(ny, 0) > 0 THEN rare ELSE 0 END AS BIGINT) AS rare_values,
  CASE WHEN coalesce(ny, 0) > 0 THEN ((2000 * rare + pv) // (2 * pv)) / 10.0 ELSE 0.0 END AS genre_uniqueness
FROM sides s LEFT JOIN rr ON s.request_id = rr.request_id AND s.side = rr.side
"""

COHORT_WINNERS_SQL = COHORT_ROWS_SQL + r"""
, st AS (SELECT request_id, side, count(*) AS n, count(DISTINCT piv) AS pv, sum(year) AS sy, count(year) AS ny
         FROM crows GROUP BY request_id, side),
sc AS (SELECT request_id, side, n, ((2000 * pv + n) // (2 * n)) / 10.0 AS score,
         CASE WHEN ny > 0 THEN CAST(trunc(sy / ny) AS INTEGER) END AS mean FROM st)
SELECT r.request_id,
  CASE WHEN a.score > b.score THEN r.t1 ELSE r.t2 END AS more_diverse,
  CASE WHEN a.n > b.n THEN r.t1 ELSE r.t2 END AS more_prolific,
  CASE WHEN a.mean IS NOT NULL AND b.mean IS NOT NULL AND a.mean < b.mean THEN r.t1 ELSE r.t2 END AS oldest_scene
FROM compare_requests r
JOIN sc a ON a.request_id = r.request_id AND a.side = 1
JOIN sc b ON b.request_id = r.request_id AND b.side = 2
"""

COHORT_OVERLAP_SQL = COHORT_ROWS_SQL + r"""
, nc AS (SELECT request_id, side, band, count(*) AS c FROM crows GROUP BY ALL),
ov AS (SELECT a.request_id, sum(a.c * b.c) AS overlap FROM nc a JOIN nc b
       ON a.request_id = b.request_id AND a.band = b.band AND a.side = 1 AND b.side = 2 GROUP BY a.request_id),
ids AS (SELECT DISTINCT request_id, side, id FROM crows),
sh AS (SELECT a.request_id, count(*) AS shared FROM ids a JOIN ids b
       ON a.request_id = b.request_id AND a.id = b.id AND a.side = 1 AND b.side = 2 GROUP BY a.request_id)
SELECT r.request_id, CAST(coalesce(overlap, 0) AS BIGINT) AS overlap, CAST(coalesce(shared, 0) AS BIGINT) AS shared_bands
FROM compare_requests r LEFT JOIN ov ON r.request_id = ov.request_id LEFT JOIN sh ON r.request_id = sh.request_id
WHERE r.mode IN ('country', 'genre')
"""

_PIVOT_SETS_SQL = r"""
, pv AS (SELECT DISTINCT request_id, side, piv FROM crows),
both_sides AS (SELECT request_id FROM pv GROUP BY request_id HAVING count(DISTINCT side) = 2),
flags AS (SELECT request_id, piv AS value, bool_or(side = 1) AS in1, bool_or(side = 2) AS in2
          FROM pv WHERE request_id IN (SELECT request_id FROM both_sides) GROUP BY request_id, piv)
"""

COMMON_VALUES_SQL = COHORT_ROWS_SQL + _PIVOT_SETS_SQL + r"""
, rk AS (SELECT request_id, value, row_number() OVER (PARTITION BY request_id ORDER BY value) AS rnk
         FROM flags WHERE in1 AND in2)
SELECT request_id, CAST(rnk AS INTEGER) AS rank, value FROM rk WHERE rnk <= 5
"""

EXCLUSIVE_VALUES_SQL = COHORT_ROWS_SQL + _PIVOT_SETS_SQL + r"""
, ex AS (SELECT request_id, CASE WHEN in1 THEN 1 ELSE 2 END AS side, value FROM flags WHERE in1 <> in2),
rk AS (SELECT *, row_number() OVER (PARTITION BY request_id, side ORDER BY value) AS rnk FROM ex)
SELECT request_id, side, CAST(rnk AS INTEGER) AS rank, value FROM rk WHERE rnk <= 3
"""

COMPARE_PERIODS_SQL = (
    "WITH "
    + BAND_SOLUTIONS_SQL
    + r""",
sides AS (
  SELECT request_id, 1 AS side, t1 AS t FROM compare_requests WHERE mode = 'time'
  UNION ALL
  SELECT request_id, 2 AS side, t2 AS t FROM compare_requests WHERE mode = 'time'),
per AS (
  SELECT request_id, side,
    TRY_CAST(regexp_extract(t, '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS lo,
    TRY_CAST(regexp_extract(t, '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS hi
  FROM sides),
st AS (
  SELECT p.request_id, p.side, count(*) AS n, count(DISTINCT genre_shown) AS g, sum(year) AS sy
  FROM per p JOIN sol ON p.lo IS NOT NULL AND p.hi IS NOT NULL AND p.lo <= p.hi AND sol.year BETWEEN p.lo AND p.hi
  GROUP BY p.request_id, p.side)
SELECT s.request_id, s.side, CAST(coalesce(n, 0) AS BIGINT) AS total_bands,
  CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE ((2000 * g + n) // (2 * n)) / 10.0 END AS diversity_score,
  CASE WHEN n > 0 THEN CAST(trunc(sy / n) AS INTEGER) END AS avg_founded_year
FROM sides s LEFT JOIN st ON s.request_id = st.request_id AND s.side = st.side
"""
)

COUNTRY_SCENE_PROFILES_SQL = (
    "WITH "
    + BAND_SOLUTIONS_SQL
    + r""",
c AS (SELECT * FROM sol WHERE country IS NOT NULL),
base AS (SELECT location, count(*) AS n, count(DISTINCT id) AS ids, count(DISTINCT genre_shown) AS g,
           sum(year) AS sy, count(year) AS ny FROM c GROUP BY location),
dc AS (SELECT location, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS k
       FROM c WHERE year IS NOT NULL GROUP BY ALL),
pk AS (SELECT location, decade, row_number() OVER (PARTITION BY location ORDER BY k DESC, decade) AS rnk FROM dc)
SELECT b.location AS country, CAST(n AS BIGINT) AS total_bands, CAST(ids AS BIGINT) AS distinct_bands,
  ((2000 * g + n) // (2 * n)) / 10.0 AS diversity_score,
  CASE WHEN ny > 0 THEN CAST(trunc(sy / ny) AS INTEGER) END AS avg_founded_year,
  pk.decade AS peak_decade
FROM base b LEFT JOIN pk ON b.location = pk.location AND pk.rnk = 1
"""
)

LOG_COMPARISON_SQL = (
    "WITH "
    + BAND_SOLUTIONS_SQL
    + r""",
sides AS (
  SELECT request_id, mode, 1 AS side, t1 AS term FROM compare_requests
  UNION ALL
  SELECT request_id, mode, 2 AS side, t2 AS term FROM compare_requests),
crows AS (
  SELECT s.request_id, s.side, sol.band
  FROM sides s JOIN sol ON
    (s.mode = 'country' AND contains(lower(sol.country), lower(s.term)))
    OR (s.mode = 'genre' AND contains(lower(sol.genre), lower(s.term)))
    OR s.mode NOT IN ('country', 'genre')),
nc AS (SELECT request_id, side, band, count(*) AS c FROM crows GROUP BY ALL),
ov AS (SELECT a.request_id, sum(a.c * b.c) AS overlap FROM nc a JOIN nc b
       ON a.request_id = b.request_id AND a.band = b.band AND a.side = 1 AND b.side = 2 GROUP BY a.request_id)
SELECT r.request_id, r.requested_at AS ts, r.mode, r.t1, r.t2, CAST(coalesce(overlap, 0) AS BIGINT) AS overlap
FROM compare_requests r LEFT JOIN ov ON r.request_id = ov.request_id
"""
)
