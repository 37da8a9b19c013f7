"""Continuous serving and energy jobs: object counts per tenant and class as candidates
arrive, and daily emissions kept up to date with a bound on lateness.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from myceliq.operators import predict
from myceliq.operators.catalog import TENANT
from myceliq.sources.tables import SCHEMAS, read_table, table_path
from myceliq.streaming.runner import file_stream, read_batches, run_batches, work_folder, write_batch

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("client", T.StringType()),
        T.StructField("usecase", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)


def object_counts(spark: SparkSession, candidates_path: str, usecases: DataFrame, usecase_classes: DataFrame, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Serving detections per tenant and class name over the candidate stream.

    An image's candidates arrive together; each micro-batch suppresses its images and writes
    their named detections. An image scored again later repeats its rows exactly and so gives
    the same detections, which the final count keeps once (by image and detection index).
    """
    stream = file_stream(spark, candidates_path, SCHEMAS["candidates"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dets = predict.serving_detections(batch, usecases, usecase_classes)
        named = dets.select("image_id", "det_idx", *TENANT, F.coalesce("name", F.col("cls").cast("string")).alias("name"))
        write_batch(named, folder, "detections", batch_id)

    run_batches(stream, handle, folder, "object_counts")
    dets = read_batches(spark, folder, "detections", DETECTION_SCHEMA).dropDuplicates(["image_id", "det_idx"])
    return dets.groupBy(*TENANT, "name").agg(
        F.count_distinct("image_id").alias("images"), F.count(F.lit(1)).alias("detections")
    )


def stream_object_counts(spark: SparkSession, root: str) -> DataFrame:
    """Serving detection counts per tenant and class name from the folder's candidate stream."""
    return object_counts(
        spark, table_path(root, "candidates"), read_table(spark, root, "usecases"), read_table(spark, root, "usecase_classes"),
        work_folder(spark, "object_counts"),
    )


COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("readings", T.LongType()),
        T.StructField("emissions", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
    ]
)
MARK_SCHEMA = T.StructType([T.StructField("max_ts", T.TimestampNTZType())])
LATE_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("horizon", T.TimestampNTZType()),
    ]
)


def mark_late(readings: DataFrame, carried: DataFrame, delay: dt.timedelta) -> DataFrame:
    """Flag readings whose calendar day ended before (largest timestamp logged earlier) - delay.

    "Earlier" is the order (logged_at, reading_id), continued from ``carried`` (one row with
    the largest timestamp of previous micro-batches, possibly null). The exclusive running
    maximum is computed per logged_at hour and then across hours, so no single task sees the
    whole batch.
    """
    hour = F.date_trunc("hour", F.col("logged_at").cast("timestamp")).cast("timestamp_ntz")
    df = readings.withColumn("_hour", hour)
    order = [F.col("logged_at"), F.col("reading_id")]
    inner = Window.partitionBy("_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.max("timestamp").over(inner))
    tops = df.groupBy("_hour").agg(F.max("timestamp").alias("_top"))
    earlier = tops.withColumn("_before", F.max("_top").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)))
    df = df.join(earlier.select("_hour", "_before"), "_hour").withColumn("_prior", F.greatest("_within", "_before"))
    df = df.withColumn("_one", F.lit(1)).join(F.broadcast(carried.withColumn("_one", F.lit(1))), "_one").drop("_one")
    horizon = F.greatest("_prior", "max_ts") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    day_end = F.date_add(F.to_date("timestamp"), 1).cast("timestamp_ntz")
    return df.withColumn("horizon", horizon).withColumn("late", F.coalesce(day_end < F.col("horizon"), F.lit(False))).drop(
        "_hour", "_within", "_before", "_prior", "max_ts"
    )


def daily_emissions_stream(spark: SparkSession, readings_path: str, folder: str, delay: dt.timedelta = dt.timedelta(days=1), files_per_batch: int | None = None) -> DataFrame:
    """Daily emissions per source over the reading stream; late readings are dropped and reported.

    Each micro-batch continues the running maximum timestamp of earlier batches (stored per
    batch), writes per-(source, day) partial sums of counted readings and the late readings;
    the result adds the partial sums up.
    """
    stream = file_stream(spark, readings_path, SCHEMAS["emission_log"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = read_batches(spark, folder, "marks", MARK_SCHEMA).filter(F.col("batch_id") < batch_id)
        carried = marks.agg(F.max("max_ts").alias("max_ts"))
        flagged = mark_late(batch, carried, delay).persist()
        counted = flagged.filter(~F.col("late")).groupBy("source", F.to_date("timestamp").alias("day")).agg(
            F.count(F.lit(1)).alias("readings"), F.sum("emissions").alias("emissions"), F.sum("energy_consumed").alias("energy")
        )
        write_batch(counted, folder, "counted", batch_id)
        write_batch(flagged.filter("late").select(*LATE_SCHEMA.fieldNames()), folder, "late", batch_id)
        write_batch(batch.agg(F.max("timestamp").alias("max_ts")), folder, "marks", batch_id)
        flagged.unpersist()

    run_batches(stream, handle, folder, "emissions")
    parts = read_batches(spark, folder, "counted", COUNTED_SCHEMA)
    return parts.groupBy("source", "day").agg(
        F.sum("readings").alias("readings"), F.sum("emissions").alias("emissions"), F.sum("energy").alias("energy")
    )


# Reference SQL (DuckDB) stating what stream_emissions returns with a one-day delay, over the tables as views.
STREAM_EMISSIONS_SQL = """
WITH r AS (
  SELECT *, max(timestamp) OVER (ORDER BY logged_at, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM emission_log
)
SELECT source, CAST(timestamp AS DATE) AS day, count(*) AS readings, sum(emissions) AS emissions,
       sum(energy_consumed) AS energy
FROM r
WHERE prior IS NULL OR CAST(CAST(timestamp AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) >= prior - INTERVAL 1 DAY
GROUP BY source, CAST(timestamp AS DATE)
"""


def stream_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Daily emissions per source from the folder's reading stream, tolerating one day of lateness."""
    return daily_emissions_stream(spark, table_path(root, "emission_log"), work_folder(spark, "emissions"))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dropped as late by ``daily_emissions_stream``."""
    return read_batches(spark, folder, "late", LATE_SCHEMA)
