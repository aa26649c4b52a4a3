"""Natural-language questions: intent extraction and genre trends per place and period.

Questions are parsed word by word into a location and a number of years.  Answers come from band solutions pre-aggregated per
(country, genre, year); each distinct intent matches the country vocabulary,
not the rows, so many questions about the same place cost one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.functions.text import shown_label
from kgloom.operators.cohorts import materialize
from kgloom.operators.matching import contains_pairs
from kgloom.operators.ranking import top_k
from kgloom.operators.solutions import band_solutions

# Years: N of the first "last N years".
YEARS_PATTERN = r"(?U)last\s+([0-9]+)\s+years"


def place_asked_for(text: F.Column) -> F.Column:
    """The place that a lower-case question names after "in" or "from"; NULL if it names none.

    The text is taken apart into words and the blanks between them.  A place
    runs from the word after "in" or "from" to the next "in the last", or to
    the end.  The first such run that has only letters a-z is the place.
    """
    parts = F.regexp_extract_all(text, F.lit(r"(?U)\s+|\S+"), F.lit(0))
    size = F.size(parts)
    # Words and blanks take turns, so the next word is two parts on; get() is NULL beyond the end.
    period = lambda at: (
        (F.get(parts, at) == "in") & (F.get(parts, at + 2) == "the") & F.get(parts, at + 4).startswith("last")
    )
    positions = F.sequence(F.lit(0), size)
    stops = F.filter(positions, lambda at: (at == size) | F.coalesce(period(at), F.lit(False)))
    leads = F.filter(positions, lambda at: (at + 2 < size) & F.get(parts, at).rlike(r"(?U)\b(in|from)$"))

    def run_after(lead: F.Column) -> F.Column:
        stop = F.array_min(F.filter(stops, lambda at: at > lead + 2))
        return F.array_join(F.slice(parts, lead + 3, stop - lead - 2), "")

    runs = F.filter(F.transform(leads, run_after), lambda run: ~run.rlike(r"(?U)[^a-z\s]"))
    return F.regexp_replace(F.get(runs, F.lit(0)), r"(?U)^\s+|\s+$", "")


def extract_intents(questions: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``location``, ``years`` and ``valid`` parsed from the lower-cased text.

    ``location`` is NULL when no place is named; ``years`` is NULL when absent
    or beyond 32 bits.
    """
    t = F.lower(F.col(text_col))
    years = F.nullif(F.regexp_extract(t, YEARS_PATTERN, 1), F.lit("")).try_cast("int")
    return questions.withColumns({"location": place_asked_for(t), "years": years}).withColumn(
        "valid", F.col("location").isNotNull()
    )


def time_frame(years: str = "years") -> F.Column:
    """``Last N years`` when N > 0, else ``All time``."""
    y = F.col(years)
    return F.when(y > 0, F.format_string("Last %d years", y)).otherwise(F.lit("All time"))


def genre_counts_for_intents(band_rows: DataFrame, intents: DataFrame, as_of_year: int, k: int = 15) -> DataFrame:
    """Top ``k`` genres per distinct ``(location, years)`` intent.

    Solutions whose raw country contains the location (ignoring case) and,
    when ``years > 0``, whose year is NULL or at least ``as_of_year - years``
    are counted per raw genre; ranked by count descending, then shown genre.
    Columns: ``location, years, rank, genre, count``.
    """
    sols = band_solutions(band_rows).where(F.col("country").isNotNull())
    # Places are matched with these countries before the counts are joined, so the counts are read twice.
    pre = materialize(sols.groupBy("country", "genre", "year").agg(F.count(F.lit(1)).alias("c")))
    distinct_intents = intents.select("location", "years").where(F.col("location").isNotNull()).distinct()
    pairs = contains_pairs(
        pre.select("country"), "country", distinct_intents.select("location"), "location"
    )
    matched = (
        distinct_intents.join(pairs, "location")
        .join(pre, "country")
        .where(
            (F.coalesce(F.col("years"), F.lit(0)) <= 0)
            | F.col("year").isNull()
            | (F.col("year") >= F.lit(as_of_year) - F.col("years"))
        )
    )
    per_genre = matched.groupBy("location", "years", "genre").agg(F.sum("c").alias("count"))
    per_genre = per_genre.withColumn("shown", shown_label("genre"))
    ranked = top_k(per_genre, [F.col("count").desc(), F.col("shown"), F.col("genre")], k, per=["location", "years"])
    return ranked.select("location", "years", "rank", F.col("shown").alias("genre"), F.col("count").cast("long"))


def answer_questions(questions: DataFrame, band_rows: DataFrame, as_of_year: int, k: int = 15) -> DataFrame:
    """Top genres for the place and period of every question.

    Columns: ``question_id, valid, location, time_frame, genres, counts``;
    invalid questions get NULL ``time_frame`` and empty lists.
    """
    # Matching reads the places several times; each question is parsed once.
    intents = materialize(extract_intents(questions).select("question_id", "valid", "location", "years"))
    top = genre_counts_for_intents(band_rows, intents, as_of_year, k)
    lists = (
        top.groupBy("location", "years")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "genre", "count"))).alias("_l"))
        .select(
            F.col("location").alias("_loc"),
            F.col("years").alias("_yrs"),
            F.col("_l.genre").alias("genres"),
            F.col("_l.count").alias("counts"),
        )
    )
    cond = (F.col("location") == F.col("_loc")) & F.col("years").eqNullSafe(F.col("_yrs"))
    j = intents.join(lists, cond, "left")
    return j.select(
        "question_id",
        "valid",
        "location",
        F.when(F.col("valid"), time_frame("years")).alias("time_frame"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("counts", F.array().cast("array<bigint>")).alias("counts"),
    )
