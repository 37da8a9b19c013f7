"""WARC archives: write pages, turn whole-file gzip streams into one member per record, read by offset.

An archive compressed as a single gzip stream can only be read from its start. The normaliser inflates
such a file once, from start to end in small pieces, writes every record as a gzip member of its
own and a sidecar index of their offsets. Any record can then be read alone.

Archives are written by the tasks, straight into a folder that all executors see (a mounted path or
any store that Arrow knows). Each file gets its final name only when complete, so a task that is
repeated replaces the file as a whole.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import ensure_checkpoint_dir, materialize

PIECE = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string"
RECORD_SCHEMA = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match(r"file:/", path):
        path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if "://" not in path else fs.FileSystem.from_uri(path)


class _Archive:
    """A file that is written under a passing name and gets its own when closed."""

    def __init__(self, path: str):
        self.store, self.path = _store(path)
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.passing = f"{self.path}.{uuid.uuid4().hex}"
        self.file = self.store.open_output_stream(self.passing, compression=None)

    def close(self) -> None:
        self.file.close()
        self.store.move(self.passing, self.path)


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or record_id, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 1) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the archives as (archive, records).

    Each partition becomes one archive, compressed as one gzip stream. Of pages with equal payloads of
    at least ``least_bytes`` bytes, the one with the largest page_id is a response and the others are revisits
    of it. A null html is an empty payload. Pages without id are written as responses.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("payload")).withColumn("sha", F.sha1("payload"))
    alike = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    originals = materialize(alike.where("n > 1").select("sha", "original"))
    rows = rows.join(originals, "sha", "left").select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("original"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, records, stream = None, 0, zlib.compressobj(level, wbits=31)
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        for batch in batches:
            for page_id, url, payload, original in zip(*(c for c in batch.columns)):
                archive = archive or _Archive(path)
                refers_to = f"urn:page:{original.as_py()}" if original.is_valid else None
                archive.file.write(stream.compress(record(f"urn:page:{page_id.as_py()}", url.as_py(), payload.as_py(), refers_to, date)))
                records += 1
        if archive:
            archive.file.write(stream.flush())
            archive.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["archive", "records"])

    return materialize(rows.mapInArrow(written, "archive string, records long"))


class _Inflated:
    """The content of a gzip file of one or more members, read forwards in pieces."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.inflate, self.held = file, zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Hold at least one byte more; False at the end of the file."""
        while True:
            data = self.inflate.unconsumed_tail or self.inflate.unused_data or self.file.read(PIECE)
            if not data:
                return False
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
            if piece := self.inflate.decompress(data, PIECE):
                self.held += piece
                return True

    def header(self) -> bytes | None:
        """The lines up to the next empty one, or None at the end; empty lines before them are skipped."""
        while True:
            self.held = self.held.lstrip(b"\r\n")
            if (end := self.held.find(b"\r\n\r\n")) >= 0:
                head, self.held = self.held[: end + 4], self.held[end + 4 :]
                return head
            if not self.more():
                if self.held:
                    raise EOFError("an archive ends within a record's header")
                return None

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size:
            if not self.held and not self.more():
                raise EOFError("an archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def fields(head: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite each archive with one gzip member per record, and return the index of all records.

    An archive is read once and in order by one task, whatever its size, holding a piece of it at
    a time. Beside each new file lies its index, ``.idx``: tab-separated offset, length, type and id.
    """

    def rewrite(path: str) -> None:
        store, inner = _store(path)
        name = path.rpartition("/")[2]
        target, index = _Archive(f"{folder}/{name}"), _Archive(f"{folder}/{name}.idx")
        offset = 0
        with store.open_input_stream(inner, compression=None) as file:
            source = _Inflated(file)
            while head := source.header():
                named = fields(head)
                member = zlib.compressobj(level, wbits=31)
                length = target.file.write(member.compress(head))
                for piece in source.pieces(int(named["content-length"])):
                    length += target.file.write(member.compress(piece))
                length += target.file.write(member.compress(b"\r\n\r\n") + member.flush())
                index.file.write(f"{folder}/{name}\t{offset}\t{length}\t{named['warc-type']}\t{named['warc-record-id'].strip('<>')}\n".encode())
                offset += length
        target.close()
        index.close()

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rewrite(path)
            yield batch

    spark = archives.sparkSession
    names = archives.select("archive")
    done = materialize(names.repartition(max(1, names.count()), "archive").mapInArrow(rewritten, "archive string"))
    if done.isEmpty():
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).option("sep", "\t").option("quote", "").csv(f"{folder}/*.idx")


def read_records(index: DataFrame, task_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of an index by their offsets: RECORD_SCHEMA, payloads included.

    A response's size and digest are those of the payload read. A revisit has no payload; its size and digest
    are those that its header gives.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for entry in batch.slice(start, 64).to_pylist():
                    if entry["archive"] != path:
                        path = entry["archive"]
                        store, inner = _store(path)
                        file = store.open_input_file(inner)
                    rows.append(_parsed(zlib.decompress(file.read_at(entry["length"], entry["offset"]), 31)))
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds: dict[str, Callable[[], pa.DataType]] = {"string": pa.string, "long": pa.int64, "binary": pa.binary}
    schema = pa.schema([(name, kinds[kind]()) for name, kind in (column.split() for column in RECORD_SCHEMA.split(", "))])
    total = index.agg(F.sum("length")).first()[0] or 0
    near = F.floor(F.col("offset") / task_bytes)
    spread = index.repartition(1 + total // task_bytes, "archive", near).sortWithinPartitions("archive", "offset")
    return spread.mapInArrow(read, RECORD_SCHEMA)


def _parsed(data: bytes) -> dict[str, object]:
    head, _, rest = data.partition(b"\r\n\r\n")
    named = fields(head)
    http, _, payload = rest[: int(named["content-length"])].partition(b"\r\n\r\n")
    revisit = named["warc-type"] == "revisit"
    return {
        "record_id": named["warc-record-id"].strip("<>"),
        "url": named.get("warc-target-uri"),
        "record_type": named["warc-type"],
        "refers_to": named["warc-refers-to"].strip("<>") if revisit else None,
        "payload_bytes": int(fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": named["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
        "payload": None if revisit else payload,
    }


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives beside the session's other working tables."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
