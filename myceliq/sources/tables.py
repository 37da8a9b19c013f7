"""Typed readers for the service's tables.

Every table is read with an explicit schema so that a job never depends on schema
inference, and so that Catalyst can prune columns and push filters into the Parquet scan.
A table folder holds one ``<name>.parquet`` dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLASS_COUNT = T.ArrayType(
    T.StructType([T.StructField("class", T.IntegerType()), T.StructField("count", T.IntegerType())])
)
POLYGON = T.ArrayType(
    T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
)


SCHEMAS: dict[str, T.StructType] = {
    "image_catalog": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("image_name", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("version", T.StringType()),
            T.StructField("labelfile", T.StringType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("split", T.StringType()),
            T.StructField("class_count", CLASS_COUNT),
            T.StructField("date_time", T.TimestampNTZType()),
            T.StructField("is_trained", T.IntegerType()),
            T.StructField("is_feedback", T.IntegerType()),
            T.StructField("app_batch_id", T.StringType()),
        ]
    ),
    "gt_boxes": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("label_idx", T.IntegerType()),
            T.StructField("cls", T.IntegerType()),
            T.StructField("xc", T.DoubleType()),
            T.StructField("yc", T.DoubleType()),
            T.StructField("w", T.DoubleType()),
            T.StructField("h", T.DoubleType()),
            T.StructField("polygon", POLYGON),
        ]
    ),
    "candidates": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("cand_idx", T.IntegerType()),
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("xc", T.DoubleType()),
            T.StructField("yc", T.DoubleType()),
            T.StructField("w", T.DoubleType()),
            T.StructField("h", T.DoubleType()),
            T.StructField("obj", T.FloatType()),
            T.StructField("scores", T.ArrayType(T.FloatType())),
        ]
    ),
    "feedback_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("raw", T.StringType()),
        ]
    ),
    "label_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "usecases": T.StructType(
        [
            T.StructField("idusecases", T.LongType()),
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("order_usecase", T.IntegerType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("model_date", T.TimestampNTZType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("model_img", T.IntegerType()),
            T.StructField("model_batch", T.IntegerType()),
            T.StructField("model_epochs", T.IntegerType()),
            T.StructField("model_size", T.StringType()),
        ]
    ),
    "usecase_classes": T.StructType(
        [
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("id_class", T.IntegerType()),
            T.StructField("order_class", T.IntegerType()),
            T.StructField("class_name", T.StringType()),
        ]
    ),
    "class_names": T.StructType(
        [T.StructField("id_class", T.IntegerType()), T.StructField("class_name", T.StringType())]
    ),
    "al_batches": T.StructType(
        [
            T.StructField("id_batch", T.LongType()),
            T.StructField("id_usecase", T.LongType()),
            T.StructField("client", T.StringType()),
            T.StructField("usecase", T.StringType()),
            T.StructField("execution_date", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "training_runs": T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("experiment", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("start_time", T.TimestampNTZType()),
            T.StructField("end_time", T.TimestampNTZType()),
            T.StructField("model_name", T.StringType()),
            T.StructField("model_version", T.IntegerType()),
            T.StructField("stage", T.StringType()),
            T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
    "run_metrics": T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("key", T.StringType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("logged_at", T.TimestampNTZType()),
        ]
    ),
    "emission_log": T.StructType(
        [
            T.StructField("reading_id", T.LongType()),
            T.StructField("timestamp", T.TimestampNTZType()),
            T.StructField("logged_at", T.TimestampNTZType()),
            T.StructField("source", T.StringType()),
            T.StructField("project_name", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("duration", T.DoubleType()),
            T.StructField("emissions", T.DoubleType()),
            T.StructField("emissions_rate", T.DoubleType()),
            T.StructField("cpu_power", T.DoubleType()),
            T.StructField("gpu_power", T.DoubleType()),
            T.StructField("ram_power", T.DoubleType()),
            T.StructField("energy_consumed", T.DoubleType()),
            T.StructField("gpu_model", T.StringType()),
            T.StructField("country_iso_code", T.StringType()),
            T.StructField("cloud_region", T.StringType()),
        ]
    ),
    "crop_scores": T.StructType(
        [
            T.StructField("crop_id", T.LongType()),
            T.StructField("classifier", T.StringType()),
            T.StructField("image_id", T.LongType()),
            T.StructField("cand_idx", T.IntegerType()),
            T.StructField("cls", T.IntegerType()),
            T.StructField("logits", T.ArrayType(T.FloatType())),
        ]
    ),
    "detector_outputs": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("stage", T.StringType()),
            T.StructField("view", T.IntegerType()),
            T.StructField("layer", T.IntegerType()),
            T.StructField("anchor", T.IntegerType()),
            T.StructField("gy", T.IntegerType()),
            T.StructField("gx", T.IntegerType()),
            T.StructField("scale", T.DoubleType()),
            T.StructField("flip", T.StringType()),
            T.StructField("input_width", T.IntegerType()),
            T.StructField("input_height", T.IntegerType()),
            T.StructField("xc", T.DoubleType()),
            T.StructField("yc", T.DoubleType()),
            T.StructField("w", T.DoubleType()),
            T.StructField("h", T.DoubleType()),
            T.StructField("obj", T.FloatType()),
            T.StructField("scores", T.ArrayType(T.FloatType())),
        ]
    ),
    "mask_outputs": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("part", T.StringType()),
            T.StructField("idx", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("cls", T.IntegerType()),
            T.StructField("conf", T.DoubleType()),
            T.StructField("x1", T.DoubleType()),
            T.StructField("y1", T.DoubleType()),
            T.StructField("x2", T.DoubleType()),
            T.StructField("y2", T.DoubleType()),
            T.StructField("data", T.ArrayType(T.FloatType())),
        ]
    ),
    "stored_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("format", T.StringType()),
            T.StructField("orientation", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).image_catalog``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Append (or with ``mode`` overwrite) rows of a known table, cast to its schema and column order."""
    schema = SCHEMAS[name]
    df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(mode).parquet(table_path(root, name))
