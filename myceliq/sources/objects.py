"""Copies of files within or between object stores and file systems, made by Spark tasks.

Every task streams its files itself, so nothing passes through the driver. A copy is written under a draft name
and then moved to its place. A task that runs twice, or dies half-way, therefore never leaves part of a file at a
target; at most a draft named ``<target>.<id>.draft`` stays behind.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize

CHUNK = 8 << 20


@lru_cache(maxsize=64)
def _store(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/")


def located(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    uri = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):/+(.*)", location, re.DOTALL)
    if not uri:
        return fs.LocalFileSystem(), location
    scheme, rest = uri.groups()
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest}"
    host, _, path = rest.partition("/")
    store, top = _store(scheme, host)
    return store, f"{top.rstrip('/')}/{path}"


def copy_file(source: str, target: str) -> tuple[str, int | None]:
    """Copy one file unless the target has its size already: ('copied', 'kept' or 'missing', bytes)."""
    (source_store, source_path), (target_store, target_path) = located(source), located(target)
    found, there = source_store.get_file_info(source_path), target_store.get_file_info(target_path)
    if found.type != fs.FileType.File:
        return "missing", None
    if there.type == fs.FileType.File and there.size == found.size:
        return "kept", found.size
    if target_store.type_name in ("local", "hdfs"):  # object stores have no folders
        target_store.create_dir(target_path.rpartition("/")[0], recursive=True)
    draft = f"{target_path}.{uuid.uuid4().hex}.draft"
    with source_store.open_input_stream(source_path) as read, target_store.open_output_stream(draft) as written:
        shutil.copyfileobj(read, written, CHUNK)
    target_store.move(draft, target_path)
    return "copied", found.size


def copy_objects(plan: DataFrame, tasks: int | None = None) -> DataFrame:
    """Carry out a copy plan (source, target) now: (source, target, status, bytes) of every target.

    Files whose target has the same size are kept, so a second run copies nothing. A target with several sources gets the
    first of them in order. Rows with a null on either side are skipped. ``tasks`` is the number of tasks that share the
    files; by default Spark's number of shuffle partitions.
    """

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                status, size = copy_file(row["source"], row["target"])
                yield pa.RecordBatch.from_pylist([row | {"status": status, "bytes": size}], schema=result)

    result = pa.schema([("source", pa.string()), ("target", pa.string()), ("status", pa.string()), ("bytes", pa.int64())])
    one_each = plan.where("source is not null").groupBy("target").agg(F.min("source").alias("source")).where("target is not null")
    tasks = tasks or int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = one_each.select("source", "target").repartition(tasks, "target")
    return materialize(dealt.mapInArrow(copied, "source string, target string, status string, bytes long"))
