"""Extraction from the source graph: graph patterns as joins over predicate slices.

A statement whose object is NULL carries no value: it neither satisfies a
required property nor adds a value, and a label without text is no label.

The source graph is a table of statements ``(s, p, o, o_kind, lang)``.  A
graph pattern becomes a semi-join on the class, an equi-join on the subject
per required property, a left join per optional one, and a label lookup per
entity column.  Per-subject values are first gathered into small arrays so
that a subject with many values (the hot band) never meets a many-to-many
join; its combinations are produced by explodes at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgloom.operators.matching import contains_pairs
from kgloom.operators.ranking import top_k


@dataclass(frozen=True)
class Vocabulary:
    """IRIs of the source graph: entity and property namespaces, label and sitelink predicates."""

    entity: str = "http://kg.example/entity/"
    prop: str = "http://kg.example/prop/direct/"
    label: str = "http://kg.example/schema/label"
    sitelinks: str = "http://kg.example/schema/sitelinks"

    def p(self, code: str) -> str:
        return self.prop + code

    def q(self, code: str) -> str:
        return self.entity + code


DEFAULT_VOCABULARY = Vocabulary()

# Source classes and properties.
BAND_CLASS = "Q215380"
ARTWORK_CLASSES = ("Q3305213", "Q860861", "Q93184", "Q11060274")
INSTANCE_OF, GENRE, COUNTRY, INCEPTION, MEMBER, AWARD = "P31", "P136", "P495", "P571", "P527", "P166"
CREATOR, MOVEMENT, MATERIAL, LOCATION = "P170", "P135", "P186", "P276"

# Label languages in order of preference.
BAND_LANGS = ("en", "ro", "fr", "de")
ART_LANGS = ("en", "ro", "fr")


def last_segment(col: str | Column) -> Column:
    """The part of an IRI after its last ``/``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)


def inception_year(col: str | Column) -> Column:
    """The signed integer before the first ``-`` after an optional leading ``-``; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^(-?[0-9]+)(-|$)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def leading_signed_digits(col: str | Column) -> Column:
    """The integer of the leading signed digits of a text; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def prop_slice(graph: DataFrame, vocab: Vocabulary, code: str) -> DataFrame:
    """``(s, o)`` of one property; a statement with a NULL object carries no value and is skipped."""
    return graph.where((F.col("p") == vocab.p(code)) & F.col("o").isNotNull()).select("s", "o")


def class_members(graph: DataFrame, vocab: Vocabulary, classes: tuple[str, ...]) -> DataFrame:
    """``(s, cls)`` of subjects that are instances of one of the classes."""
    iris = [vocab.q(c) for c in classes]
    return (
        graph.where((F.col("p") == vocab.p(INSTANCE_OF)) & F.col("o").isin(*iris))
        .select("s", F.col("o").alias("cls"))
        .distinct()
    )


def labels(graph: DataFrame, vocab: Vocabulary, lang: str | None = None) -> DataFrame:
    """``(s, label, lang)`` of label statements with a language and a text (only ``lang`` when given)."""
    g = graph.where((F.col("p") == vocab.label) & F.col("lang").isNotNull() & F.col("o").isNotNull())
    if lang is not None:
        g = g.where(F.col("lang") == lang)
    return g.select("s", F.col("o").alias("label"), "lang").distinct()


def preferred_labels(graph: DataFrame, vocab: Vocabulary, langs: tuple[str, ...]) -> DataFrame:
    """``(s, label, lang)``: the label in the first available language, smallest text within it."""
    order = F.array(*[F.lit(x) for x in langs])
    ls = labels(graph, vocab).where(F.col("lang").isin(*langs))
    pref = F.array_position(order, F.col("lang")).alias("pref")
    best = ls.groupBy("s").agg(F.min(F.struct(pref, "label", "lang")).alias("m"))
    return best.select("s", F.col("m.label").alias("label"), F.col("m.lang").alias("lang"))


def _gather(base: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Join per-subject value sets to ``base`` (one row per ``s``) as arrays."""
    out = base
    for name, df in parts.items():
        arr = df.groupBy("s").agg(F.collect_set("value").alias(name))
        out = out.join(arr, "s", "left")
    return out


def _explode_all(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """Explode each array column in turn; an empty or missing array gives one NULL."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.explode_outer(c))
    return out.select(*keep, *cols)


def entities_with(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Bands with their required genre and country objects as columns: ``s, genre, country``."""
    bands = class_members(graph, vocab, (BAND_CLASS,)).select("s").distinct()
    g = prop_slice(graph, vocab, GENRE).withColumnRenamed("o", "value")
    c = prop_slice(graph, vocab, COUNTRY).withColumnRenamed("o", "value")
    base = bands.join(g.select("s").distinct(), "s", "left_semi").join(c.select("s").distinct(), "s", "left_semi")
    gathered = _gather(base, {"genre": g, "country": c})
    return _explode_all(gathered, ["genre", "country"], ["s"]).where(
        F.col("genre").isNotNull() & F.col("country").isNotNull()
    )


def with_optional(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Bands with a required genre, the genre's optional English label and an optional country.

    Columns: ``s, genre, genre_label, country``.
    """
    bands = class_members(graph, vocab, (BAND_CLASS,)).select("s").distinct()
    g = prop_slice(graph, vocab, GENRE).join(bands, "s", "left_semi").distinct()
    en = labels(graph, vocab, "en").select(F.col("s").alias("o"), F.col("label").alias("genre_label"))
    gl = g.join(en, "o", "left").select("s", F.col("o").alias("genre"), "genre_label")
    c = prop_slice(graph, vocab, COUNTRY).withColumnRenamed("o", "value")
    countries = c.groupBy("s").agg(F.collect_set("value").alias("country"))
    out = gl.join(countries, "s", "left").withColumn("country", F.explode_outer("country"))
    return out.select("s", "genre", "genre_label", "country").distinct()


def labels_in_language(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, lang: str = "en") -> DataFrame:
    """Bands with each distinct label in one language; bands without one are left out: ``s, name``."""
    bands = class_members(graph, vocab, (BAND_CLASS,)).select("s").distinct()
    return labels(graph, vocab, lang).join(bands, "s", "left_semi").select("s", F.col("label").alias("name")).distinct()


def labels_with_fallback(
    graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, langs: tuple[str, ...] = BAND_LANGS
) -> DataFrame:
    """Every subject labelled in the first available language, else by its bare id: ``s, label, lang``."""
    subjects = graph.select("s").distinct()
    best = preferred_labels(graph, vocab, langs)
    out = subjects.join(best, "s", "left")
    return out.select("s", F.coalesce("label", last_segment("s")).alias("label"), "lang")


def _described(
    graph: DataFrame, vocab: Vocabulary, classes: tuple[str, ...], properties: dict[str, str]
) -> DataFrame:
    """Instances of the classes: ``s``, the classes as ``type``, and the objects of each property as an array.

    One pass over the statements, grouped by subject once.  ``properties``
    gives the predicate of each column.
    """
    is_class = (F.col("p") == vocab.p(INSTANCE_OF)) & F.col("o").isin(*map(vocab.q, classes))
    wanted = is_class | F.col("p").isin(*properties.values())
    return (
        graph.where(wanted & F.col("o").isNotNull() & F.col("s").isNotNull())
        .groupBy("s")
        .agg(
            F.collect_set(F.when(is_class, F.col("o"))).alias("type"),
            *[F.collect_set(F.when(F.col("p") == iri, F.col("o"))).alias(c) for c, iri in properties.items()],
        )
        .where(F.size("type") > 0)
    )


def _label_sets(graph: DataFrame, vocab: Vocabulary, langs: tuple[str, ...]) -> DataFrame:
    """``(labelled, preferred, english)``: the label in the first of ``langs`` there is, and all English ones."""
    order = F.array_position(F.array(*map(F.lit, langs)), F.col("lang"))
    return (
        graph.where((F.col("p") == vocab.label) & F.col("lang").isin("en", *langs) & F.col("o").isNotNull())
        .groupBy(F.col("s").alias("labelled"))
        .agg(
            F.min(F.when(order > 0, F.struct(order.alias("at"), F.col("o").alias("label")))).alias("first"),
            F.collect_set(F.when(F.col("lang") == "en", F.col("o"))).alias("english"),
        )
        .select("labelled", F.col("first.label").alias("preferred"), "english")
    )


def _with_texts(entities: DataFrame, names: DataFrame, shown: dict[str, Column]) -> DataFrame:
    """``s`` with an array of texts per column of ``shown``, which says how an object ``o`` is shown.

    All objects of all columns, and the subject itself as ``name``, meet the labels in one join.
    """

    def objects(column: str) -> Column:
        there = F.array("s") if column == "name" else F.col(column)
        return F.transform(there, lambda o: F.struct(F.lit(column).alias("c"), o.alias("o")))

    found = entities.select("s", F.explode(F.concat(*map(objects, shown))).alias("x")).select("s", "x.c", "x.o")
    found = found.join(names, found["o"] == names["labelled"], "left")
    return found.groupBy("s").agg(
        *[F.array_distinct(F.flatten(F.collect_set(F.when(F.col("c") == c, v)))).alias(c) for c, v in shown.items()]
    )


def _preferred() -> Column:
    """An object's preferred label, else the end of its IRI."""
    return F.array(F.coalesce("preferred", last_segment("o")))


BAND_PROPERTIES = {"genre": GENRE, "country": COUNTRY, "start_year": INCEPTION, "member": MEMBER, "award": AWARD}


def extract_bands(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Raw band rows: bands with genre, country and inception, optional English members and awards.

    A year that can't be read is still a value of the band, NULL.
    Columns: ``id, name, genre, country, start_year, member, award``.
    """
    bands = _described(graph, vocab, (BAND_CLASS,), {c: vocab.p(code) for c, code in BAND_PROPERTIES.items()})
    for required in ("genre", "country", "start_year"):
        bands = bands.where(F.size(required) > 0)
    english = F.when(F.size("english") > 0, F.array(F.array_min("english")))
    shown = {"name": _preferred(), "genre": _preferred(), "country": _preferred(), "member": english, "award": english}
    texts = _with_texts(bands, _label_sets(graph, vocab, BAND_LANGS), shown | {"start_year": F.array("o")})
    texts = texts.withColumn("start_year", F.array_distinct(F.transform("start_year", inception_year)))
    cols = ["name", "genre", "country", "start_year", "member", "award"]
    return _explode_all(texts, cols, ["s"]).withColumnRenamed("s", "id").distinct()


ART_PROPERTIES = {
    "creator": CREATOR,
    "movement": MOVEMENT,
    "country": COUNTRY,
    "date": INCEPTION,
    "material": MATERIAL,
    "location": LOCATION,
}
ART_COLUMNS = ["name", "type", "creator", "movement", "country", "date", "material", "location"]


def extract_artworks(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Raw artwork rows of the four classes with English name and type, six optional values.

    Columns: ``id, name, type, creator, movement, country, date, material, location``.
    """
    works = _described(graph, vocab, ARTWORK_CLASSES, {c: vocab.p(code) for c, code in ART_PROPERTIES.items()})
    shown = dict.fromkeys(ART_COLUMNS, F.col("english")) | {"date": F.array("o")}
    texts = _with_texts(works, _label_sets(graph, vocab, ("en",)), shown)
    texts = texts.where((F.size("name") > 0) & (F.size("type") > 0))
    return _explode_all(texts, ART_COLUMNS, ["s"]).withColumnRenamed("s", "id").distinct()


def extract_popular_artworks(
    graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, above: int = 3
) -> DataFrame:
    """Artworks of the four classes with a creator and more than ``above`` sitelinks.

    Labels fall back through English, Romanian and French, then the bare id.
    Columns as :func:`extract_artworks`.
    """
    properties = {c: vocab.p(code) for c, code in ART_PROPERTIES.items()} | {"sitelinks": vocab.sitelinks}
    works = _described(graph, vocab, ARTWORK_CLASSES, properties).where(
        (F.size("creator") > 0) & F.exists("sitelinks", lambda n: n.try_cast("int") > above)
    )
    shown = {c: _preferred() for c in ART_COLUMNS} | {"date": F.array("o")}
    texts = _with_texts(works, _label_sets(graph, vocab, ART_LANGS), shown)
    return _explode_all(texts, ART_COLUMNS, ["s"]).withColumnRenamed("s", "id").distinct()


def bands_by_genre_term(
    graph: DataFrame, terms: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, k: int = 20
) -> DataFrame:
    """Per term, up to ``k`` bands of genres whose English label contains it, ignoring case.

    Name, genre and country are English labels (NULL when absent); country
    and start year (leading signed digits of the inception) are optional.
    Columns: ``term, id, name, genre, country, start_year``.
    """
    bands = class_members(graph, vocab, (BAND_CLASS,)).select("s").distinct()
    genre_of = prop_slice(graph, vocab, GENRE).join(bands, "s", "left_semi")
    en = labels(graph, vocab, "en").select("s", "label")
    genre_labels = genre_of.select(F.col("o").alias("g")).distinct().join(en.withColumnRenamed("s", "g"), "g")
    pairs = contains_pairs(genre_labels.select("label"), "label", terms, "term")
    matched = (
        pairs.join(genre_labels, "label")
        .select("term", "g", F.col("label").alias("genre"))
        .join(genre_of.select("s", F.col("o").alias("g")), "g")
        .select("term", "s", "genre")
    )
    names = en.groupBy("s").agg(F.collect_set("label").alias("name"))
    countries = (
        prop_slice(graph, vocab, COUNTRY)
        .join(en.withColumnRenamed("s", "o"), "o", "left")
        .groupBy("s")
        .agg(
            F.collect_list(F.struct(F.col("label").alias("v"))).alias("_c"),
        )
        .select("s", F.array_distinct(F.col("_c.v")).alias("country"))
    )
    years = (
        prop_slice(graph, vocab, INCEPTION)
        .groupBy("s")
        .agg(F.collect_list(F.struct(leading_signed_digits("o").alias("v"))).alias("_y"))
        .select("s", F.array_distinct(F.col("_y.v")).alias("start_year"))
    )
    rows = matched.join(names, "s", "left").join(countries, "s", "left").join(years, "s", "left")
    rows = _explode_all(rows, ["name", "country", "start_year"], ["term", "s", "genre"])
    rows = rows.select("term", F.col("s").alias("id"), "name", "genre", "country", "start_year").distinct()
    order = [F.col(c).asc_nulls_first() for c in ("id", "name", "genre", "country", "start_year")]
    return top_k(rows, order, k, per=["term"]).select("term", "id", "name", "genre", "country", "start_year")


def multilingual_catalog(graph: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Bands and artworks with name, styles and countries in each of :data:`ART_LANGS`.

    A text missing in a language is taken from the first preferred language
    that has it, else from the end of the IRI.  Columns: ``domain, id, lang,
    name, translated, styles, countries``.
    """
    texts = labels(graph, vocab).groupBy("s").agg(
        *[F.min(F.when(F.col("lang") == lang, F.col("label"))).alias(lang) for lang in BAND_LANGS]
    )

    def text(iri: str, lang: str) -> Column:
        """The text of ``iri`` in ``lang``, beside the columns of ``texts``."""
        german = F.when(F.col("domain") == "music", F.col("de"))
        return F.coalesce(lang, *ART_LANGS, german, last_segment(iri))

    music, art = ((vocab.q(BAND_CLASS),), tuple(map(vocab.q, ARTWORK_CLASSES)))
    domain = F.when(F.col("o").isin(*music), "music").when(F.col("o").isin(*art), "art")
    entities = prop_slice(graph, vocab, INSTANCE_OF).select(domain.alias("domain"), F.col("s").alias("id"))
    entities = entities.where("domain is not null").distinct()
    described = graph.where(F.col("p").isin(*map(vocab.p, (GENRE, MOVEMENT, COUNTRY))) & F.col("o").isNotNull())
    objects = (
        described.select(F.col("s").alias("id"), "p", "o")
        .distinct()
        .join(entities, "id")
        .where((F.col("p") == vocab.p(COUNTRY)) | ((F.col("p") == vocab.p(GENRE)) == (F.col("domain") == "music")))
    )
    named = objects.join(texts, objects["o"] == texts["s"], "left")
    is_country = F.col("p") == vocab.p(COUNTRY)
    values = named.groupBy("domain", "id").agg(
        *[F.collect_set(F.when(~is_country, text("o", lang))).alias(f"styles_{lang}") for lang in ART_LANGS],
        *[F.collect_set(F.when(is_country, text("o", lang))).alias(f"countries_{lang}") for lang in ART_LANGS],
    )
    none = F.array().cast("array<string>")
    versions = [
        F.struct(
            F.lit(lang).alias("lang"),
            text("id", lang).alias("name"),
            F.col(lang).isNotNull().alias("translated"),
            *[F.sort_array(F.coalesce(f"{c}_{lang}", none)).alias(c) for c in ("styles", "countries")],
        )
        for lang in ART_LANGS
    ]
    return (
        entities.join(values, ["domain", "id"], "left")
        .join(texts, F.col("id") == texts["s"], "left")
        .select("domain", "id", F.explode(F.array(*versions)).alias("v"))
        .select("domain", "id", "v.*")
    )
