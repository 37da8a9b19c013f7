"""Lineage cuts for results that several branches of a job reuse.

A reused intermediate (for example suppressed detections feeding matching, curves and the
confusion matrix) is written once as Parquet into the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back, instead of being recomputed per branch. Writing a
table computes the input once (``Dataset.checkpoint`` without a cache computes it twice: once
to count, once to save), lets later scans prune columns and push filters, and shortens
recovery when an executor is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

#: Folders written since the innermost ``only_result`` job began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; if none is configured, one in the warehouse, which all executors share."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the checkpoint folder now and continue from the written copy."""
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(folder)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job`` with its result written at once, and the tables that ``materialize`` wrote on the way removed.

    For jobs whose working tables are large and whose result is small.
    """

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        outer, written = _written.get(), []
        _written.set(written)
        try:
            result = job(*args, **kwargs)
            _written.set(outer)
            return materialize(result)
        finally:
            _written.set(outer)
            if written:
                spark = SparkSession.active()
                for folder in written:
                    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return run
