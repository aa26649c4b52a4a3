"""How far the sources of a corpus differ in their choice of words, and by which words.

The occurrences of each term in each source form a sparse matrix.  It is cut
into tiles of 64 sources by 64 terms, each a quadtree whose all-zero quadrants
have no node.  Two sources are compared by walking both trees together: where
neither has a node, every term costs the same, so the price of all those terms
is a product; only cells that one of them fills are visited.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgloom.llm.words import slices
from kgloom.session import fresh_location

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that a term that a source never uses is rare there, not impossible.
SMOOTHING = 5
SHARES = 1_000_000_000

#: Sources, and terms, along the side of a quadtree; a power of two.
DEPTH = 6
SIDE = 1 << DEPTH
#: Quadtrees walked at once, and terms compared in one task; both only bound memory.
SQUARES = 4
STRIPE_TERMS = 1024

#: Terms that a task holds before it passes their counts on, and bytes of a text split into words at once.
HELD_TERMS = 500_000
PART_BYTES = 1 << 22

#: Bytes of UTF-8 text: letters in lower case and all of non-ASCII characters stay, others part the words.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

# The quadrants of two trees that lie in the same columns: row half on the left and on the right, and column half.
LEFT_HALF, RIGHT_HALF, COLUMN_HALF = np.indices((2, 2, 2)).reshape(3, 8)


class Quadtree(NamedTuple):
    """Squares of a sparse matrix, side by side.

    ``children[level][node, 2 * lower half + right half]`` is the node of that
    quadrant one level down, or -1 if the quadrant is all zero.  The last row
    answers for node -1.  Nodes of the lowest level are positions in ``values``.
    """

    roots: np.ndarray
    children: list[np.ndarray]
    values: np.ndarray


def quadtree(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, squares: int) -> Quadtree:
    """The quadtree of distinct cells with ``rows`` under ``SIDE`` and ``columns`` under ``squares * SIDE``."""
    codes = columns >> DEPTH
    for bit in reversed(range(DEPTH)):
        codes = codes << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
    order = np.argsort(codes)
    nodes, children = codes[order], []
    for _ in range(DEPTH):
        parents, at = np.unique(nodes >> 2, return_inverse=True)
        below = np.full((len(parents) + 1, 4), -1)
        below[at, nodes & 3] = np.arange(len(nodes))
        children.append(below)
        nodes = parents
    roots = np.full(squares, -1)
    roots[nodes] = np.arange(len(nodes))
    return Quadtree(roots, children[::-1], np.append(values[order], 0))


def differences(left: Quadtree, right: Quadtree, left_zero: np.ndarray, right_zero: np.ndarray) -> np.ndarray:
    """For each row on the left and on the right, how much their distance exceeds that of two all-zero rows.

    A zero cell of a row has the value that the row has in ``left_zero`` or
    ``right_zero``.  Within one tree, only pairs with the left row first count.
    """
    a, b = left.roots, right.roots
    rows = others = np.zeros(len(a), np.int64)
    for above, beside in zip(left.children, right.children):
        a = above[a][:, 2 * LEFT_HALF + COLUMN_HALF]
        b = beside[b][:, 2 * RIGHT_HALF + COLUMN_HALF]
        rows, others = 2 * rows[:, None] + LEFT_HALF, 2 * others[:, None] + RIGHT_HALF
        filled = (a >= 0) | (b >= 0)
        if left is right:
            filled &= rows <= others
        a, b, rows, others = a[filled], b[filled], rows[filled], others[filled]
    zero, other_zero = left_zero[rows], right_zero[others]
    excess = np.abs(np.where(a >= 0, left.values[a], zero) - np.where(b >= 0, right.values[b], other_zero))
    # Sums stay far below 2 ** 53, so adding them as floating-point numbers is exact.
    sums = np.bincount(rows * SIDE + others, excess - np.abs(zero - other_zero), SIDE * SIDE)
    return sums.astype(np.int64).reshape(SIDE, SIDE)


def _words(text: pa.Buffer) -> Iterator[list[bytes]]:
    """The terms of a text in order, part by part."""
    start, size = 0, PART_BYTES
    while start < len(text):
        part = text[start : start + size].to_pybytes().translate(TERM_BYTES)
        # The last word of a part may go on, so the next part starts with it.
        end = len(part) if start + size >= len(text) else part.rfind(b" ") + 1
        yield part[:end].split()
        start, size = start + end, PART_BYTES if end else 2 * size


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; the empty term stands for the source itself."""
    counts = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> pa.RecordBatch:
        langs, sources, terms, occurrences, documents = [], [], [], [], []
        for (lang, source), (found, held) in counts.items():
            langs += [lang] * len(held)
            sources += [source] * len(held)
            terms += held
            occurrences += map(found.__getitem__, held)
            documents += held.values()
        counts.clear()
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary())]
        columns += [pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "occurrences", "documents"])

    held_terms = 0
    for batch in batches:
        for part in slices(batch, "text"):
            groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
            for group, text in zip(groups, part.column("text")):
                found, held = counts[group]
                before, terms = len(held), {b""}
                for words in _words(text.as_buffer()):
                    found.update(words)
                    terms.update(words)
                held.update(terms)
                held_terms += len(held) - before
                if held_terms >= HELD_TERMS:
                    yield flush()
                    held_terms = 0
    yield flush()


def _share(count: str, all_counts: str) -> Column:
    """A smoothed share in billionths, in exact arithmetic, one at least; NULL if a language has no terms."""
    return F.expr(
        f"1 + (cast({SHARES} as decimal(10,0)) * ({count} + {SMOOTHING}))"
        f" div nullif({all_counts} + {SMOOTHING} * terms, 0)"
    )


def _compare_tile(table: pa.Table) -> pa.Table:
    """The sources of two tiles compared over some terms; rows without a term introduce the sources."""
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    is_source = pc.is_null(table["term"])
    sources, cells = table.filter(is_source), table.filter(pc.invert(is_source))
    terms = cells["term"].combine_chunks().dictionary_encode()
    # Terms that many sources use come first, so that the other squares are nearly empty.
    codes = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    columns = np.argsort(np.argsort(-np.bincount(codes), kind="stable"))[codes]
    numbers, shares = cells["number"].to_numpy(), cells["share"].to_numpy()
    zeros, names, known = np.zeros((2, SIDE), np.int64), np.full((2, SIDE), None), np.zeros((2, SIDE), bool)
    for side, tile in enumerate((first, second)):
        inside = pc.equal(pc.shift_right(sources["number"], DEPTH), tile)
        at = sources.filter(inside)["number"].to_numpy() - tile * SIDE
        zeros[side, at] = sources.filter(inside)["share"].to_numpy()
        names[side, at] = sources.filter(inside)["source"].to_pylist()
        known[side, at] = True
    excess = np.zeros((SIDE, SIDE), np.int64)
    for start in range(0, len(terms.dictionary), SQUARES * SIDE):
        trees = []
        for tile in (first,) if first == second else (first, second):
            inside = (columns >= start) & (columns < start + SQUARES * SIDE) & (numbers >> DEPTH == tile)
            trees.append(quadtree(numbers[inside] - tile * SIDE, columns[inside] - start, shares[inside], SQUARES))
        excess += differences(trees[0], trees[-1], *zeros)
    pairs = known[0][:, None] & known[1]
    rows, others = np.nonzero(np.triu(pairs, 1) if first == second else pairs)
    return pa.table(
        {
            "lang": pa.array([table["lang"][0].as_py()] * len(rows), pa.string()),
            "source": pa.array(names[0][rows], pa.string()),
            "other": pa.array(names[1][others], pa.string()),
            "apart": np.abs(zeros[0][rows] - zeros[1][others]),
            "excess": excess[rows, others],
        }
    )


def count_terms(docs: DataFrame, lang_col: str, source_col: str, text_col: str, min_documents: int) -> DataFrame:
    """``(lang, term, source, occurrences, total, leads)`` of the terms in enough documents of their language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case.
    Each source also has a row with an empty term.  ``total`` counts the
    term in the whole language; one row of each term there ``leads``.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counted = rows.mapInArrow(
        _count_terms, "lang string, source string, term binary, occurrences long, documents long"
    ).withColumn("term", F.col("term").cast("string"))
    # Dealt out by term once: the counts by source and those of the whole language both keep to that.
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    term = Window.partitionBy("lang", "term")
    return (
        sums.agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
        .withColumn("total", F.sum("occurrences").over(term))
        .withColumn("leads", (F.col("source") == F.min("source").over(term)) & (F.col("term") != ""))
        .withColumn("documents", F.sum("documents").over(term))
        .where((F.col("documents") >= min_documents) | (F.col("term") == ""))
        .drop("documents")
    )


def _pairs(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Every two sources of a language, each way round, with the sum of their differences over all terms."""
    stripes = F.floor(F.col("terms") / STRIPE_TERMS) + 1
    used = cells.select("lang", "source", "term", "number", "share", "tiles", F.pmod(F.xxhash64("term"), stripes).alias("stripe"))
    introduced = sources.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), "number", F.col("unused").alias("share"), "tiles",
        F.explode(F.sequence(F.lit(0).cast("long"), stripes - 1)).alias("stripe"),
    )
    tile = F.shiftright("number", DEPTH)
    tiled = used.unionByName(introduced).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    tiled = tiled.select(
        "lang", F.least(tile, "met").alias("first"), F.greatest(tile, "met").alias("second"), "stripe", "source", "term",
        "number", "share",
    )
    compared = (
        tiled.groupBy("lang", "first", "second", "stripe")
        .applyInArrow(_compare_tile, "lang string, source string, other string, apart long, excess long")
        .groupBy("lang", "source", "other")
        .agg(F.max("apart").alias("apart"), F.sum("excess").alias("excess"))
        .join(sources.select("lang", "terms").distinct(), "lang")
    )
    one_way = lambda a, b: F.struct(F.col(a).alias("source"), F.col(b).alias("item"))
    return compared.select(
        "lang",
        F.explode(F.array(one_way("source", "other"), one_way("other", "source"))).alias("pair"),
        (F.col("excess") + F.col("apart") * F.col("terms")).alias("value"),
    ).select("lang", "pair.*", F.lit("pair").alias("part"), "value")


def audit_sources(
    docs: DataFrame, lang_col: str, source_col: str, text_col: str, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS
) -> DataFrame:
    """How sources differ within each language: ``(lang, source, part, item, value, rank)``.

    Part ``pair`` ranks all other sources of the language by the sum of the
    differences of both sources' term shares; part ``term`` ranks the ``top``
    terms that the source uses more than its language does.  Shares are
    smoothed, in billionths, and all arithmetic is exact.  Terms count from
    ``min_documents`` documents of a language on.

    Null languages, sources and texts count as empty ones; every row is a
    document, repeated ones too.  A language without terms has pairs of
    value 0, a source alone in its language none.  Ties go to the item that
    comes first in UTF-8.  Texts of any length are split part by part.
    """
    spark = docs.sparkSession
    location = fresh_location(spark, "terms")
    count_terms(docs, lang_col, source_col, text_col, min_documents).write.parquet(location)
    cells = spark.read.parquet(location)
    langs = cells.groupBy("lang").agg(
        F.count_if("leads").alias("terms"), F.countDistinct("source").alias("n"),
        F.sum("occurrences").alias("lang_size"),
    )
    sources = cells.groupBy("lang", "source").agg(F.sum("occurrences").alias("size")).join(langs, "lang").select(
        "lang", "source", "terms", "size", "lang_size",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("number"),
        (F.floor((F.col("n") - 1) / SIDE) + 1).alias("tiles"),
        F.coalesce(_share("0", "size"), F.lit(0)).alias("unused"),
    )
    # Written, so that Spark knows its size when it decides how to join it.
    location = fresh_location(spark, "sources")
    sources.write.parquet(location)
    sources = spark.read.parquet(location)
    cells = cells.where("term != ''").join(sources, ["lang", "source"]).withColumn("share", _share("occurrences", "size"))
    telling = cells.withColumn("value", F.col("share") - _share("total", "lang_size")).where("value > 0")
    telling = telling.select("lang", "source", F.col("term").alias("item"), F.lit("term").alias("part"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = telling.withColumn("rank", rank).where(F.col("rank") <= top)
    ranked = ranked.unionByName(_pairs(cells, sources).withColumn("rank", rank))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
