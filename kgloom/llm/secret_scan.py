"""Secrets in texts: known patterns, and candidate strings whose characters look random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Whole runs of key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

#: Character classes from narrow to wide, and the bits per character from which a window counts as random.
CLASSES = (("[0-9a-f]+", 3.2), ("[0-9A-F]+", 3.2), ("[A-Z0-9]+", 3.6), (".+", 3.8))
WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: A word as names have them: evenly written, or a single letter on its own.
WORD = r"[A-Z]?[a-z]{2,15}+(?![a-z])|[A-Z]{2,15}+(?![A-Z])|(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z])"
#: Random-looking strings that are no secrets: UUIDs, placeholders, alphabets written out, names, and paths of names.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|dummy|xxxx|0123456789|abcdefgh",
    rf"^(?:{WORD}|[+/_=-])++$",
    rf"^(?=[^/]*+/)(?:{WORD}|[0-9]{{1,4}}+(?![0-9])|[+/_=-])++$",
)


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """``array<struct<start, end, value>>`` of a pattern's matches, in characters; ``value`` is the wanted group."""
    starts = F.aggregate(
        F.zip_with(
            F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda gap, match: F.struct(
                F.char_length(gap).alias("gap"), F.coalesce(F.char_length(match), F.lit(-1)).alias("size")
            ),
        ),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("found")),
        lambda state, step: F.struct(
            (state["at"] + step["gap"] + step["size"]).alias("at"),
            F.when(
                step["size"] >= 0,
                F.array_append(
                    state["found"],
                    F.struct(
                        (state["at"] + step["gap"]).alias("start"),
                        (state["at"] + step["gap"] + step["size"]).alias("end"),
                    ),
                ),
            )
            .otherwise(state["found"])
            .alias("found"),
        ),
        lambda state: state["found"],
    )
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    located = F.zip_with(
        starts,
        values,
        lambda at, value: F.struct(at["start"].alias("start"), at["end"].alias("end"), value.alias("value")),
    )
    return F.when(text.rlike(pattern), located).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    )


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` neighbouring characters of ``value``.

    Counts are carried from window to window: one character enters, one
    leaves.  A shorter value has none (0).
    """
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    place = lambda at: F.position(F.substring(value, at, F.lit(1)), F.lit(ALPHABET))

    def step(state: Column, at: Column) -> Column:
        enters, leaves = place(at), F.when(at > window, place(at - window)).otherwise(0)
        more = F.element_at(state["counts"], enters + 1)
        less = F.when(leaves > 0, F.element_at(state["counts"], leaves + 1) + F.when(enters == leaves, 1).otherwise(0))
        total = (
            state["total"]
            + weight(more + 1)
            - weight(more)
            + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0))
        )
        entropy = F.when(at >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(
            F.transform(
                state["counts"],
                lambda n, k: n
                + F.when(k == enters, 1).otherwise(0)
                - F.when((k == leaves) & (leaves > 0), 1).otherwise(0),
            ).alias("counts"),
            total.alias("total"),
            F.greatest(state["most"], entropy).alias("most"),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.char_length(value), F.lit(1))),
        F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(0.0).alias("most"),
        ),
        step,
        lambda state: state["most"],
    )


def _looks_random(value: Column) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(f"^{pattern}$"), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return value.rlike("[A-Za-z]") & ~allowed & (window_entropy(value) >= least)


def find_secrets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, secrets)`` for every row: ``array<struct<start, kind, end>>`` in order, in characters.

    Kinds: 0 a value of six or more characters given to a name like
    ``password``; 1 an access key id; 2 a long hexadecimal string; 3 another
    string with a window of random-looking characters, unless it is on the
    allow-list or overlaps one of the others.  Null texts have none.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    kinds = [
        F.filter(_located(F.col("text"), ASSIGN, 2), lambda m: F.char_length(m["value"]) >= 6),
        _located(F.col("text"), ACCESS),
        _located(F.col("text"), HEX),
    ]
    spans = lambda matches, kind: F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    )
    known = rows.select(
        "doc_id", "text", F.concat(*(spans(m, k) for k, m in enumerate(kinds))).alias("known")
    )
    overlaps = lambda m: F.exists("known", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    more = F.filter(
        _located(F.col("text"), CANDIDATE), lambda m: ~overlaps(m) & _looks_random(m["value"])
    )
    return known.select("doc_id", F.array_sort(F.concat("known", spans(more, 3))).alias("secrets"))
