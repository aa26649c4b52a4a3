"""URL filtering: explicit rules first, then host reputation by empirical Bayes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.session import work_dir

#: (verdict, host and path): the host and its subdomains, for paths that start with the path.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
LEVELS = ("everywhere", "suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands after ``://`` up to ``/ ? #``, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _levels(host: Column) -> list[Column]:
    """The names under which a host's outcomes are pooled, from all hosts to the host itself."""
    return [F.lit(""), F.substring_index(host, ".", -1), F.substring_index(host, ".", -2), host]


def _spread(counts: DataFrame) -> float:
    """Prior weight, in outcomes, of the parents' rates: how little the children differ from them (method of moments).

    ``counts`` has ``good`` of ``n`` outcomes for each child and its parent's ``rate``.
    """
    chance = F.col("rate") * (1 - F.col("rate"))
    gap = F.col("good") / F.col("n") - F.col("rate")
    seen, expected, more = counts.agg(
        F.sum(F.col("n") * gap * gap), F.sum(chance), F.sum(chance * (F.col("n") - 1))
    ).first()
    correlation = (seen - expected) / more if more else 0.5
    return 1 / min(max(correlation, 0.001), 0.9) - 1


def host_reputation(outcomes: DataFrame, host_col: str, good_col: str) -> DataFrame:
    """Beta posteriors of good pages: ``(level, name, a, b)`` for all pages, suffixes, registered domains and hosts.

    Each level's rate is the prior mean of the next, with a weight learnt from
    how much the next level varies.  Outcomes that are null are left out; with
    none at all, the result has no rows.
    """
    spark = outcomes.sparkSession
    work_dir(spark)
    rows = outcomes.select(F.col(host_col).alias("of"), F.col(good_col).cast("double").alias("good"))
    hosts = (
        rows.where("of is not null and good is not null")
        .groupBy("of")
        .agg(F.sum("good").alias("good"), F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    good, n = hosts.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    schema = "level string, name string, a double, b double"
    if not n:
        return spark.createDataFrame([], schema)
    found = spark.createDataFrame([(LEVELS[0], "", 1 + good, 1 + n - good)], schema)
    names, parents = _levels(F.col("of")), None
    for level, parent, name in zip(LEVELS[1:], names, names[1:]):
        counts = hosts.groupBy(parent.alias("parent"), name.alias("name")).agg(
            F.sum("good").alias("good"), F.sum("n").alias("n")
        )
        if parents is None:
            counts = counts.withColumn("rate", F.lit((1 + good) / (2 + n)))
        else:
            counts = counts.join(parents, "parent")
        weight = _spread(counts)
        own = counts.select(
            F.lit(level).alias("level"),
            "name",
            (weight * F.col("rate") + F.col("good")).alias("a"),
            (weight * (1 - F.col("rate")) + F.col("n") - F.col("good")).alias("b"),
        )
        parents = own.select(F.col("name").alias("parent"), (F.col("a") / (F.col("a") + F.col("b"))).alias("rate"))
        found = found.union(own)
    return found


def judge_urls(
    pages: DataFrame,
    id_col: str,
    url_col: str,
    reputation: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    least_good: float = 0.5,
    errors: float = 1.64,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_rate, good_bound)`` for every page.

    The longest fitting rule decides.  Without one, a page is blocked if even
    the upper bound of its host's rate of good pages (mean and ``errors``
    standard deviations of the posterior) stays below ``least_good``.  A host
    without outcomes takes its registered domain's posterior, then its
    suffix's, then that of all pages; with no outcomes anywhere, pages are
    allowed.  Null and malformed URLs have an empty host.
    """
    judged = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    hosts = judged.select("host").distinct()
    known = (
        hosts.select("host", F.posexplode(F.array(*_levels(F.col("host")))).alias("depth", "name"))
        .withColumn("level", F.element_at(F.array(*map(F.lit, LEVELS)), F.col("depth") + 1))
        .join(reputation, ["level", "name"])
        .groupBy("host")
        .agg(F.max_by(F.struct("a", "b"), "depth").alias("at"))
        .select("host", "at.a", "at.b")
    )
    total = F.col("a") + F.col("b")
    rate = F.col("a") / total
    bound = rate + errors * F.sqrt(rate * (1 - rate) / (total + 1))
    return (
        judged.join(known, "host", "left")
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.rule").alias("rule"),
            F.coalesce(
                F.col("fit.verdict"), F.when(bound < least_good, F.lit("block")).otherwise(F.lit("allow"))
            ).alias("verdict"),
            rate.alias("good_rate"),
            bound.alias("good_bound"),
        )
    )
