"""Shared plumbing of the continuous jobs.

Every stream reads files with an explicit schema, processes each micro-batch in
``foreachBatch`` and writes that batch's results to a folder named after the batch id with
overwrite, so a batch replayed after a restart replaces its own output instead of adding to
it. Offsets and state live in a checkpoint folder under the job's work folder, which sits in
the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from myceliq.functions.lineage import ensure_checkpoint_dir


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/streams/{job}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm_path, fs = _fs_path(spark, path)
    return bool(fs.exists(jvm_path))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream with an explicit schema.

    ``path`` is a table folder (new files are picked up as they land) or a single file, which
    is then streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm_path, fs = _fs_path(spark, path)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], folder: str, name: str, output_mode: str = "append") -> None:
    """Run ``stream`` over all input available now, calling ``handle`` per micro-batch, and wait."""
    query = (
        stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, folder: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows for ``table``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of ``table`` (empty with ``schema`` when none were written)."""
    path = f"{folder}/{table}"
    schema = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
    jvm_path, fs = _fs_path(spark, path)
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
