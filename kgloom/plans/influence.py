"""Jobs over the influence network: how influence travels between countries, and who weighs most in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgloom.functions.dates import decade
from kgloom.functions.text import clean_text, is_valid_id
from kgloom.operators.catalog import first_per_key
from kgloom.session import work_dir
from kgloom.sources.tables import read_table

#: Share of its weight that a band passes on to its influencers.
DAMPING = 0.85
#: Ranking ends when no band's weight grows by more than this share in a step.
TOLERANCE = 1e-5
STEPS_PER_CHECKPOINT = 5


def influences(links: DataFrame) -> DataFrame:
    """Distinct pairs ``band_id, influencer_id``, without bands that name themselves."""
    valid = is_valid_id("band_id") & is_valid_id("influencer_id") & (F.col("band_id") != F.col("influencer_id"))
    return links.where(valid).select("band_id", "influencer_id").distinct()


def influence_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence links between countries by founding decade of the influenced band.

    A link counts for each pair of a country of the influencer and one of the
    influenced band.
    """
    rows = read_table(spark, base_dir, "band_rows").where(is_valid_id("id"))
    countries = rows.select("id", clean_text("country").alias("country")).where("country is not null").distinct()
    founded = rows.groupBy("id").agg(decade(F.min("start_year")).cast("int").alias("decade"))
    sources = countries.select(F.col("id").alias("influencer_id"), F.col("country").alias("from_country"))
    targets = countries.join(founded, "id").select(
        F.col("id").alias("band_id"), F.col("country").alias("to_country"), "decade"
    )
    return (
        influences(read_table(spark, base_dir, "influence_links"))
        .join(targets, "band_id")
        .join(sources, "influencer_id")
        .groupBy("from_country", "to_country", "decade")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.countDistinct("band_id").alias("bands"),
            F.countDistinct("influencer_id").alias("influencers"),
        )
    )


INFLUENCE_FLOWS_SQL = r"""
WITH l AS (SELECT DISTINCT band_id, influencer_id FROM influence_links
           WHERE band_id <> '' AND influencer_id <> '' AND band_id <> influencer_id),
c AS (SELECT DISTINCT id, regexp_replace(regexp_replace(country, '[\r\n]', ' ', 'g'), '^\s+|\s+$', '', 'g') AS country
      FROM band_rows WHERE id <> '' AND country IS NOT NULL),
y AS (SELECT id, CAST(floor(min(start_year) / 10.0) * 10 AS INTEGER) AS decade FROM band_rows GROUP BY id)
SELECT f.country AS from_country, t.country AS to_country, y.decade, count(*) AS links,
  count(DISTINCT band_id) AS bands, count(DISTINCT influencer_id) AS influencers
FROM l JOIN c f ON f.id = influencer_id JOIN c t ON t.id = band_id JOIN y ON y.id = band_id GROUP BY ALL
"""


def network_weights(pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of every band of ``pairs`` (see :func:`influences`): ``id, score``; the scores sum to 1.

    Each band starts with one unit and passes ``damping`` of what it received
    last on to its influencers in equal parts; a band's weight is the sum of
    all it received.  What bands without influencers hold would be spread
    evenly, which only scales the weights, so scaling their sum to 1 settles it.
    """
    work_dir(pairs.sparkSession)
    shares = pairs.join(
        pairs.groupBy("band_id").agg((F.lit(damping) / F.count(F.lit(1))).alias("share")), "band_id"
    ).checkpoint()
    ends = F.explode(F.array("band_id", "influencer_id")).alias("id")
    weights = pairs.select(ends).distinct().select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("last"))
    growth = 1.0
    while growth > tolerance:
        for _ in range(STEPS_PER_CHECKPOINT):
            passed = (
                shares.join(weights.where("last > 0"), shares["band_id"] == weights["id"])
                .groupBy(F.col("influencer_id").alias("id"))
                .agg(F.sum(F.col("share") * F.col("last")).alias("received"))
            )
            received = F.coalesce("received", F.lit(0.0))
            weights = weights.join(passed, "id", "left").select(
                "id", (F.col("total") + received).alias("total"), received.alias("last")
            )
        weights = weights.checkpoint()
        growth = weights.agg(F.max(F.col("last") / F.col("total"))).first()[0] or 0.0
    whole = weights.agg(F.sum("total")).first()[0]
    return weights.select("id", (F.col("total") / F.lit(whole)).alias("score"))


def rank_influencers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every band of the influence network with its weight, where being named by influential bands counts more."""
    pairs = influences(read_table(spark, base_dir, "influence_links"))
    influenced = pairs.groupBy(F.col("influencer_id").alias("id")).agg(F.count(F.lit(1)).alias("influenced"))
    names = first_per_key(read_table(spark, base_dir, "band_rows").select("id", "ord", "name"), "id").drop("ord")
    return (
        network_weights(pairs)
        .join(names, "id", "left")
        .join(influenced, "id", "left")
        .select("id", "name", "score", F.coalesce("influenced", F.lit(0)).cast("long").alias("influenced"))
    )
