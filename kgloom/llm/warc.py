"""Web archives (WARC 1.1): writing pages, making every record readable by itself, and reading them back.

An archive is first written as one gzip stream, as crawlers without an index
leave them: to reach a record, all before it must be inflated.  Normalising
inflates such a stream once, writes every record as a gzip member of its own
and puts an index of their offsets beside the archive.  On the way, records
whose payload is stored elsewhere become references to it.

Archives are files, so they are read and written by tasks through Arrow's file
systems (local, HDFS, S3 and others, by the folder's URI).  Each attempt of a
task writes files of its own, and the tables returned here name those that
count; what a lost task left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgloom.llm.words import slices
from kgloom.session import fresh_location

#: An archive ends after this many bytes of payload or this many records.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 1 << 30, 50_000
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Parts that the records of one payload are dealt into when all look up the record they repeat.
SALTS = 32
GZIP_LEVEL = 6

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, position long, record_id long, payload_bytes long, payload_digest string"
ARCHIVES = "archive string, index string, records long"
READ = (
    "record_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to long"
)
#: The id of a record without a number.
NO_NUMBER = uuid.UUID(int=1 << 64)


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record_uri(number: int | None) -> str:
    """The record id that stands for a number, which any reader of archives takes as a UUID."""
    return f"<{(NO_NUMBER if number is None else uuid.UUID(int=number % (1 << 64))).urn}>"


def record_number(uri: str | None) -> int | None:
    """The number that a record id stands for, None for none."""
    value = uuid.UUID(uri.strip("<>")).int if uri else NO_NUMBER.int
    return None if value == NO_NUMBER.int else value - (value >> 63 << 64)


def record_bytes(record: Record) -> bytes:
    """A record as it stands in an archive."""
    lines = [f"{name}: {value}\r\n" for name, value in (record.headers | {"Content-Length": len(record.block)}).items()]
    return b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", record.block, b"\r\n\r\n"])


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record of a web archive: {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield Record(headers, stream.read(int(headers["Content-Length"])))


def page_record(number: int | None, url: str | None, payload: bytes, digest: str, date: str) -> Record:
    """A page as the response to a request for it."""
    target = quote(re.sub(r"\s", "", url or ""), safe="!#$%&'()*+,/:;=?@[]~") or "about:blank"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_uri(number),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return Record(headers, http.encode() + payload)


def revisit(record: Record, refers_to: int) -> Record:
    """The record without its payload, which is that of another record."""
    headers = {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_uri(refers_to)}
    return Record(record.headers | headers, record.block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n")


def _path(folder: str, name: str) -> tuple[str, FileSystem, str]:
    """A file's URI, and its file system and path there."""
    uri = f"{folder.rstrip('/')}/{name}"
    return uri, *FileSystem.from_uri(uri)


def _write_archives(
    folder: str, date: str, most_bytes: int, most_records: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        rows = (row for batch in batches for part in slices(batch, "payload") for row in part.to_pylist())
        row, number = next(rows, None), 0
        while row:
            name = f"{task.partitionId():06}-{number:04}-{task.taskAttemptId()}.warc.gz"
            uri, files, path = _path(folder, name)
            written, size, number = [], 0, number + 1
            with files.open_output_stream(path, compression=None) as out:
                with gzip.GzipFile("", "wb", GZIP_LEVEL, out, mtime=0) as stream:
                    while row and len(written) < most_records and size < most_bytes:
                        payload = row["payload"].encode()
                        digest = hashlib.sha256(payload).hexdigest()
                        stream.write(record_bytes(page_record(row["id"], row["url"], payload, digest, date)))
                        written.append((uri, len(written), row["id"], len(payload), digest))
                        size += len(payload)
                        row = next(rows, None)
            columns = zip(["archive", "position", "record_id", "payload_bytes", "payload_digest"], zip(*written))
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_pydict({n: pa.array(v, t) for (n, v), t in zip(columns, types)})

    return write


def write_archives(
    pages: DataFrame,
    id_col: str,
    url_col: str,
    payload_col: str,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    most_bytes: int = ARCHIVE_BYTES,
    most_records: int = ARCHIVE_RECORDS,
) -> DataFrame:
    """Write a response record for every page, each archive one gzip stream; returns the records' places.

    Null payloads count as empty ones.  Pages without a URL have the target
    ``about:blank``; pages without an id keep none.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    places = f"{folder.rstrip('/')}/places"
    rows.mapInArrow(_write_archives(folder, date, most_bytes, most_records), RECORDS).write.parquet(places)
    return pages.sparkSession.read.parquet(places)


def find_repeats(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``records`` with ``refers_to``: the smallest id with the same payload, NULL for that record itself.

    Payloads under ``min_bytes`` are never referred to, nor are records
    without an id.  Only places and digests are moved, never payloads.
    """
    large = F.col("payload_bytes") >= min_bytes
    firsts = records.where(large).groupBy("payload_digest").agg(F.min("record_id").alias("first_id"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1 and first_id is not null").drop("n")
    # One payload may stand in a third of all records, so the records that look it up are dealt into parts.
    firsts = firsts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<long>")))
    found = records.withColumn("salt", F.pmod("position", F.lit(SALTS))).join(firsts, ["payload_digest", "salt"], "left")
    refers = large & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    return found.withColumn("refers_to", F.when(refers, F.col("first_id"))).drop("salt", "first_id")


def normalise_stream(source: BinaryIO, out: BinaryIO, refers_to: dict[int, int]) -> Iterator[tuple[str, int, int]]:
    """Rewrite a compressed archive with each record as a gzip member; yields record ids, offsets and lengths.

    ``source`` is inflated once, from start to end, and one record is held at
    a time.  ``refers_to`` names, by position, the records whose payload
    another record has.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        for position, record in enumerate(read_records(io.BufferedReader(stream, 1 << 20))):
            target = refers_to.get(position)
            member = gzip.compress(record_bytes(record if target is None else revisit(record, target)), GZIP_LEVEL, mtime=0)
            out.write(member)
            yield record.headers["WARC-Record-ID"], offset, len(member)
            offset += len(member)


def _normalise(folder: str) -> Callable[[pa.Table], pa.Table]:
    def normalise(records: pa.Table) -> pa.Table:
        archive = records["archive"][0].as_py()
        places = zip(records["position"].to_pylist(), records["refers_to"].to_pylist())
        refers_to = {position: target for position, target in places if target is not None}
        name = f"{archive.rpartition('/')[2].removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}"
        uri, files, path = _path(folder, f"{name}.warc.gz")
        index_uri, _, index_path = _path(folder, f"{name}.offsets")
        source_files, source_path = FileSystem.from_uri(archive)
        count = 0
        with (
            source_files.open_input_stream(source_path, compression=None) as source,
            files.open_output_stream(path, compression=None) as out,
            files.open_output_stream(index_path, compression=None) as index,
        ):
            for entry in normalise_stream(source, out, refers_to):
                index.write("{} {} {}\n".format(*entry).encode())
                count += 1
        return pa.table({"archive": [uri], "index": [index_uri], "records": [count]})

    return normalise


def normalise_archives(records: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives that ``records`` lie in; returns the new archives with their indexes.

    ``records`` has a row for each record with ``archive``, ``position`` and
    ``refers_to``.  An index has a line for each record: its id, and offset
    and length of its member.
    """
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    done = f"{folder.rstrip('/')}/archives"
    places = records.select("archive", "position", "refers_to")
    # The rows are few and small beside the archives that they stand for, so Spark is told how many tasks to run.
    places = places.repartition(places.select("archive").distinct().count() or 1, "archive")
    places.groupBy("archive").applyInArrow(_normalise(folder), ARCHIVES).write.parquet(done)
    return records.sparkSession.read.parquet(done)


def read_member(files: FileSystem, path: str, offset: int, length: int) -> Record:
    """One record of a normalised archive; nothing else is inflated."""
    with files.open_input_file(path) as archive:
        return next(read_records(io.BytesIO(gzip.decompress(archive.read_at(length, offset)))))


def _row(record: Record) -> dict:
    headers = record.headers
    http, _, payload = record.block.partition(b"\r\n\r\n")
    whole = headers["WARC-Type"] == "response"
    length = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
    return {
        "record_id": record_number(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "url": headers.get("WARC-Target-URI"),
        "payload": payload if whole else None,
        "payload_bytes": len(payload) if whole else int(length[1]),
        "payload_digest": hashlib.sha256(payload).hexdigest() if whole else headers["WARC-Payload-Digest"].partition(":")[2],
        "refers_to": record_number(headers.get("WARC-Refers-To")),
    }


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
    schema, held_bytes = pa.schema(zip(names, types)), 1 << 24
    for archive, index in (row for batch in batches for row in zip(*batch.to_pydict().values())):
        files, path = FileSystem.from_uri(archive)
        index_files, index_path = FileSystem.from_uri(index)
        with files.open_input_file(path) as members, index_files.open_input_stream(index_path) as entries:
            rows, size = [], 0
            for entry in io.TextIOWrapper(entries, "utf-8"):
                _, offset, length = entry.split()
                member = gzip.decompress(members.read_at(int(length), int(offset)))
                rows.append(_row(next(read_records(io.BytesIO(member)))))
                size += len(member)
                if size >= held_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of normalised archives, found by their indexes.

    A revisit has no payload; size and digest are those of the record it
    refers to.
    """
    return archives.select("archive", "index").repartition(archives.count() or 1).mapInArrow(_read_archives, READ)


def archive_pages(pages: DataFrame, id_col: str, url_col: str, payload_col: str, **options) -> DataFrame:
    """Write pages to archives, normalise these with repeated payloads stored once, and return the new archives.

    The archives lie in the session's shared work folder.
    """
    spark = pages.sparkSession
    streams = write_archives(pages, id_col, url_col, payload_col, fresh_location(spark, "crawl"), **options)
    return normalise_archives(find_repeats(streams), fresh_location(spark, "archives"))
