"""Storage of catalogs, triple graphs, statistics, logs and exports as Parquet, JSON, CSV or text.

A table that is *replaced* (a catalog snapshot, a statistics table) is written
to a new version folder under its location, and readers take the latest
version whose write committed (it has a ``_SUCCESS`` marker); an interrupted
write leaves an uncommitted folder that readers ignore.  Once a version has
committed, earlier ones that this process wrote are removed; those of other
processes, which may still be read, are left to their owner.  A table that *grows* (the triple graph, logs) only
receives appends, and a merge appends exactly the rows not yet stored, so
re-running it adds nothing.  Paths may be local or on any Hadoop file
system.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_PREFIX = "snapshot-"
TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "lang"]
TRIPLE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRIPLE_COLUMNS])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def _new_version_name() -> str:
    return f"{SNAPSHOT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Version folders that this process wrote.
_written: set[str] = set()


def write_snapshot(df: DataFrame, location: str) -> str:
    """Write ``df`` as the new current version of the table at ``location``; returns its folder.

    ``df`` may read the version it replaces; a DataFrame of that version
    can't be read afterwards.
    """
    folder = f"{location.rstrip('/')}/{_new_version_name()}"
    df.write.mode("errorifexists").parquet(folder)
    for replaced in [f for f in _written if f.rpartition("/")[0] == folder.rpartition("/")[0]]:
        fs, path = _fs(df.sparkSession, replaced)
        fs.delete(path, True)
        _written.discard(replaced)
    _written.add(folder)
    return folder


def current_snapshot(spark: SparkSession, location: str) -> str | None:
    """Folder of the latest committed version at ``location``, or None."""
    for name in reversed(list_dirs(spark, location, SNAPSHOT_PREFIX)):
        folder = f"{location.rstrip('/')}/{name}"
        if committed(spark, folder):
            return folder
    return None


def read_snapshot(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of the table at ``location``; empty (with ``schema``) when none exists."""
    folder = current_snapshot(spark, location)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot under {location}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def write_catalog(df: DataFrame, location: str) -> str:
    """Replace the catalog at ``location`` as a whole with ``df``."""
    return write_snapshot(df, location)


def write_stats(df: DataFrame, location: str) -> str:
    """Replace the statistics table at ``location`` with ``df``."""
    return write_snapshot(df, location)


def read_graph_store(spark: SparkSession, location: str) -> DataFrame:
    """The stored triple set (empty when nothing is stored yet)."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], TRIPLE_SCHEMA)
    return spark.read.schema(TRIPLE_SCHEMA).parquet(location).select(*TRIPLE_COLUMNS)


def unstored_triples(triples: DataFrame, location: str) -> DataFrame:
    """The distinct triples that the stored graph lacks (``lang`` compared NULL-safe)."""
    spark = triples.sparkSession
    new = triples.select(*TRIPLE_COLUMNS).distinct()
    if path_exists(spark, location):
        # The stored files are listed when the plan is made, so the append
        # never reads its own output, and a retried task reads the same files.
        stored = read_graph_store(spark, location)
        cond = [new[c].eqNullSafe(stored[c]) for c in TRIPLE_COLUMNS]
        new = new.join(stored, cond, "left_anti")
    return new


def append_triples(new: DataFrame, location: str) -> None:
    """Append triples that the stored graph lacks, partitioned by predicate."""
    new.write.mode("append").partitionBy("p").parquet(location)


def merge_triples(triples: DataFrame, location: str) -> None:
    """Add ``triples`` to the stored graph as a set union, partitioned by predicate.

    Only triples not yet stored are appended, so merging the same triples
    again adds nothing and nothing is deleted.
    """
    append_triples(unstored_triples(triples, location), location)


def append_log(df: DataFrame, location: str) -> None:
    """Append rows to a Parquet log; earlier rows stay."""
    df.write.mode("append").parquet(location)


def export_text(lines: DataFrame, location: str, column: str = "line") -> None:
    """Write one text line per row into a new folder."""
    lines.select(column).write.mode("errorifexists").text(location)


# CSV options for exports that standard readers parse back exactly: quotes
# doubled, quoting only where needed, no trimming, empty fields bare.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def csv_field(col: str) -> F.Column:
    """The CSV text of one field: quoted with inner quotes doubled when it holds a comma, quote, CR or LF."""
    c = F.col(col).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def csv_records(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per row, ``key`` and ``record``: the row's CSV text without a line terminator."""
    return df.select(key, F.concat_ws(",", *[csv_field(c) for c in cols]).alias("record"))


def export_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` as CSV files with a header line into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(location)


def json_records(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per row, ``key`` and ``json``: one JSON object per line, NULL fields written as null."""
    return df.select(key, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def export_json(df: DataFrame, location: str) -> None:
    """Write ``df`` as JSON Lines into a new folder, NULL fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(location)


def read_catalog(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan JSON records (one object per line, any number of files) with a declared schema."""
    return spark.read.schema(schema).json(location)


# One value of a query-result binding.
BINDING_VALUE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("xml:lang", T.StringType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("head", T.StructType([T.StructField("vars", T.ArrayType(T.StringType()))])),
        T.StructField(
            "results",
            T.StructType([T.StructField("bindings", T.ArrayType(T.MapType(T.StringType(), BINDING_VALUE)))]),
        ),
    ]
)


#: The first and last lines of a document that has every solution on a line of its own.
HEAD_LINE, LAST_LINE = r'^\s*\{.*"bindings"\s*:\s*\[\s*$', r"^\s*\]\s*\}\s*\}\s*$"


def _solutions_by_line(lines: DataFrame, extra: list[str]) -> DataFrame:
    """``extra, file, pos, b`` from the lines that hold a solution, numbered per block of a file and then across blocks."""
    rows = lines.where("kind = 'solution'").withColumn("at", F.monotonically_increasing_id())
    sizes = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file.
    before = F.broadcast(sizes.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("file", "block").orderBy("at")) - 1
    numbered = rows.withColumn("place", place).join(before, ["file", "block"])
    return numbered.select(*extra, "file", (F.col("before") + F.col("place")).alias("pos"), _solution("text").alias("b"))


def _solution(text: str) -> F.Column:
    return F.from_json(text, T.MapType(T.StringType(), BINDING_VALUE))


def read_bindings(
    spark: SparkSession, location: str, variables: list[str], types: dict[str, str] | None = None
) -> DataFrame:
    """One row per solution of a folder of standard JSON query-result documents.

    Each file holds one document; ``pos`` is the 0-based position of the
    solution in its document and ``file`` the document's path.  An unbound
    variable is NULL; ``types`` casts variables (e.g. ``{"year": "int"}``), and
    a value that isn't of its type is NULL.
    Partition folders (``key=value``) become columns as usual.

    Documents with every solution on a line of its own are read line by line,
    by many tasks if they are large; any other must fit into a task's memory.
    """
    types = types or {}
    lines = spark.read.text(location)
    extra = [c for c in lines.columns if c != "value"]
    kind = F.when(F.col("value").rlike(HEAD_LINE), "head").when(F.col("value").rlike(LAST_LINE), "last").otherwise("solution")
    lines = lines.select(
        *extra, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        kind.alias("kind"), F.regexp_replace("value", r"^\s*,|,\s*$", "").alias("text"),
    )
    count = lambda of: F.count(F.when(of, 1))
    whole = lines.groupBy("file").agg(
        count(F.col("kind") == "head").alias("heads"), count(F.col("kind") == "last").alias("lasts"),
        count((F.col("kind") == "solution") & _solution("text").isNull()).alias("others"),
    )
    paths = [r.file for r in whole.where("heads != 1 or lasts != 1 or others > 0").select("file").collect()]
    rows = _solutions_by_line(lines.where(~F.col("file").isin(paths)) if paths else lines, extra)
    if paths:
        reader = spark.read.schema(RESULTS_SCHEMA).option("multiLine", "true").option("basePath", location)
        docs = reader.json([unquote(path) for path in paths])
        kinds = dict(lines.dtypes)
        rows = rows.unionByName(docs.select(
            *[F.col(c).cast(kinds[c]).alias(c) for c in extra],
            F.col("_metadata.file_path").alias("file"),
            F.posexplode("results.bindings").alias("pos", "b"),
        ))
    values = []
    for v in variables:
        value = F.col("b").getItem(v).getField("value")
        values.append((value.try_cast(types[v]) if v in types else value).alias(v))
    return rows.select(*extra, "file", F.col("pos").cast("long").alias("pos"), *values)
