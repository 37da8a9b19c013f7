"""Continuous feedback jobs: ingest and audit correction requests, keep the latest correction
per image, and track each tenant's pending feedback backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from myceliq.functions.feedback import DECODED_FEEDBACK_SQL, decode_requests
from myceliq.operators import catalog as cat
from myceliq.operators.catalog import CATALOG_COLUMNS, CATALOG_KEY, TENANT, UPDATABLE
from myceliq.sources.tables import SCHEMAS, table_path
from myceliq.streaming.runner import exists, file_stream, read_batches, run_batches, work_folder, write_batch

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("usecase", T.StringType()),
        T.StructField("image_name", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("audited_at", T.TimestampNTZType()),
    ]
)
STAMPED = UPDATABLE + ["date_time"]


def _stamped_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with, per updatable field, the event_id that last set it (null: original)."""
    return catalog.select(*CATALOG_COLUMNS, *[F.lit(None).cast("bigint").alias(f"_e_{c}") for c in STAMPED])


def apply_events(state: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply accepted events to a stamped catalog; a field changes only for a newer event_id.

    Applying micro-batches one after another therefore gives the same catalog as applying
    all events at once in event_id order, whatever order the batches arrive in.
    """
    aggs = [F.max_by(F.struct(F.col(c).alias("v"), F.col("event_id").alias("e")), F.when(F.col(c).isNotNull(), F.col("event_id"))).alias(f"_n_{c}") for c in UPDATABLE]
    aggs.append(F.max_by(F.struct(F.col("received_at").alias("v"), F.col("event_id").alias("e")), "event_id").alias("_n_date_time"))
    upd = accepted.groupBy(*CATALOG_KEY).agg(*aggs)
    joined = state.join(upd, CATALOG_KEY, "left")

    def newer(c):
        return F.col(f"_n_{c}.e").isNotNull() & (F.col(f"_n_{c}.e") > F.coalesce(F.col(f"_e_{c}"), F.lit(-(2**62))))

    kept = joined.select(
        *[F.when(newer(c), F.col(f"_n_{c}.v")).otherwise(F.col(c)).alias(c) if c in STAMPED else F.col(c) for c in CATALOG_COLUMNS],
        *[F.when(newer(c), F.col(f"_n_{c}.e")).otherwise(F.col(f"_e_{c}")).alias(f"_e_{c}") for c in STAMPED],
    )
    fresh = upd.join(state.select(*CATALOG_KEY), CATALOG_KEY, "left_anti").select(
        F.lit(None).cast("bigint").alias("image_id"), *TENANT, "image_name",
        F.col("_n_path.v").alias("path"), F.col("_n_version.v").alias("version"), F.col("_n_labelfile.v").alias("labelfile"),
        F.lit(None).cast("int").alias("width"), F.lit(None).cast("int").alias("height"), F.lit(None).cast("string").alias("split"),
        F.col("_n_class_count.v").alias("class_count"), F.col("_n_date_time.v").alias("date_time"),
        F.lit(0).alias("is_trained"), F.lit(1).alias("is_feedback"), F.col("_n_app_batch_id.v").alias("app_batch_id"),
        *[F.col(f"_n_{c}.e").alias(f"_e_{c}") for c in STAMPED],
    )
    return kept.unionByName(fresh)


# Hash buckets of the catalog key. A micro-batch rewrites only the buckets its events touch,
# so at large scale use enough buckets that one bucket is a small slice of the catalog.
BUCKETS = 64
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def catalog_bucket(buckets: int = BUCKETS):
    """Hash bucket of the catalog key; catalog versions are written per bucket."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in CATALOG_KEY]), F.lit(buckets)).cast("int")


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    return [p for p in paths if exists(spark, p)]


def _bucket_paths(folder: str, latest: dict[int, int], buckets) -> list[str]:
    """Folder of each committed bucket's newest version."""
    return [f"{folder}/catalog/v={latest[b]}/_bucket={b}" for b in buckets if b in latest]


def _latest_versions(spark: SparkSession, folder: str, before: int | None = None) -> dict[int, int]:
    commits = read_batches(spark, folder, "catalog_commits", COMMIT_SCHEMA)
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    # One row per bucket: bounded by the bucket count, whatever the catalog size.
    return {r["bucket"]: r["version"] for r in commits.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def ingest_feedback(
    spark: SparkSession, events_path: str, catalog_path: str, folder: str, files_per_batch: int | None = None, buckets: int = BUCKETS
) -> str:
    """Run the ingest stream over the events available now; returns the work folder.

    Per micro-batch: audit rows (with payload and time), quarantined failures, the copy plan
    of accepted events, and new versions of the catalog buckets its events touch, written
    under ``catalog/v=<batch_id>/_bucket=<b>`` from each bucket's previous committed version.
    The first batch writes the whole updated catalog as the first version of every bucket.
    Versions are
    recorded in ``catalog_commits`` only after they are complete, and a replayed batch
    rewrites exactly its own outputs, so a batch rewrites only what it changes.
    """
    stream = file_stream(spark, events_path, SCHEMAS["feedback_events"], files_per_batch)
    base = _stamped_catalog(spark.read.schema(SCHEMAS["image_catalog"]).parquet(catalog_path))
    state_schema = base.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch).withColumn("audited_at", F.localtimestamp())
        decoded = decoded.persist()
        audit = decoded.select(*[f.name for f in AUDIT_SCHEMA.fields])
        write_batch(audit, folder, "audit", batch_id)
        write_batch(audit.filter(F.col("status") == "Failure"), folder, "quarantine", batch_id)
        accepted = decoded.filter(F.col("status") == "Success")
        write_batch(cat.feedback_file_routes(accepted), folder, "copy_plan", batch_id)
        latest = _latest_versions(spark, folder, before=batch_id)
        if not latest:
            # First batch: the whole catalog, updated, becomes the first version of every bucket.
            touched = list(range(buckets))
            state = base
        else:
            touched = sorted(r[0] for r in accepted.select(catalog_bucket(buckets)).distinct().collect())
            paths = _existing(spark, _bucket_paths(folder, latest, touched))
            state = spark.read.schema(state_schema).parquet(*paths) if paths else spark.createDataFrame([], state_schema)
        changed = apply_events(state, accepted).withColumn("_bucket", catalog_bucket(buckets))
        changed.write.mode("overwrite").partitionBy("_bucket").parquet(f"{folder}/catalog/v={batch_id}")
        commits = spark.createDataFrame([(batch_id, b) for b in touched], "version int, bucket int")
        write_batch(commits, folder, "catalog_commits", batch_id)
        decoded.unpersist()

    run_batches(stream, handle, folder, "feedback_ingest")
    return folder


def current_catalog(spark: SparkSession, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """The newest committed catalog written by ``ingest_feedback``: each bucket's latest version."""
    paths = _existing(spark, _bucket_paths(folder, _latest_versions(spark, folder), range(buckets)))
    return spark.read.parquet(*paths).select(*CATALOG_COLUMNS)


def audit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every audited event of the ingest stream."""
    return read_batches(spark, folder, "audit", AUDIT_SCHEMA)


# Reference SQL (DuckDB) stating what feedback_ingest_stream returns, over the tables as views.
FEEDBACK_INGEST_STREAM_SQL = f"""
SELECT event_id, status, reason, client, usecase, image_name FROM ({DECODED_FEEDBACK_SQL})
"""


def feedback_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final audit of the ingest stream over the folder's feedback events: one row per event."""
    folder = ingest_feedback(spark, table_path(root, "feedback_events"), table_path(root, "image_catalog"), work_folder(spark, "feedback_ingest"))
    return audit_table(spark, folder).select("event_id", "status", "reason", "client", "usecase", "image_name")


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("usecase", T.StringType()),
        T.StructField("image_name", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("class_count", SCHEMAS["image_catalog"]["class_count"].dataType),
        T.StructField("events", T.LongType()),
    ]
)


def latest_feedback(spark: SparkSession, events_path: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Newest accepted correction per (client, usecase, image_name), kept by a stateful aggregation.

    The aggregation runs in update mode; each micro-batch writes the keys it changed, and the
    final table takes each key's row from its latest batch.
    """
    events = file_stream(spark, events_path, SCHEMAS["feedback_events"], files_per_batch)
    accepted = decode_requests(events).filter(F.col("status") == "Success")
    latest = accepted.groupBy(*CATALOG_KEY).agg(
        F.max_by(F.struct("event_id", "received_at", "class_count"), "event_id").alias("_l"),
        F.count(F.lit(1)).alias("events"),
    ).select(*CATALOG_KEY, "_l.event_id", "_l.received_at", "_l.class_count", "events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, "latest", batch_id)

    run_batches(latest, handle, folder, "latest_feedback", output_mode="update")
    rows = read_batches(spark, folder, "latest", LATEST_SCHEMA)
    return rows.groupBy(*CATALOG_KEY).agg(F.max_by(F.struct(*[f.name for f in LATEST_SCHEMA.fields[3:]]), "batch_id").alias("_r")).select(
        *CATALOG_KEY, "_r.*"
    )


# Reference SQL (DuckDB) stating what latest_feedback_per_image returns, over the tables as views.
LATEST_FEEDBACK_PER_IMAGE_SQL = f"""
SELECT client, usecase, image_name, max(event_id) AS event_id, arg_max(received_at, event_id) AS received_at,
       arg_max_null(class_count, event_id) AS class_count, count(*) AS events
FROM ({DECODED_FEEDBACK_SQL}) WHERE status = 'Success'
GROUP BY client, usecase, image_name
"""


def latest_feedback_per_image(spark: SparkSession, root: str) -> DataFrame:
    """Newest accepted correction per image key over the folder's feedback events."""
    return latest_feedback(spark, table_path(root, "feedback_events"), work_folder(spark, "latest_feedback"))


PENDING_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("usecase", T.StringType()),
        T.StructField("image_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
CLEARED_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("usecase", T.StringType()),
        T.StructField("cleared_at", T.TimestampNTZType()),
    ]
)


def feedback_backlog(spark: SparkSession, events_path: str, batches_path: str, folder: str) -> DataFrame:
    """Pending feedback per tenant: distinct images of accepted events newer than the tenant's
    latest Finished batch; signal when more than one image is pending.

    Both streams append their micro-batches to tables; the backlog is an aggregation over
    them, so no tenant's pending images are ever held in one place.
    """
    events = file_stream(spark, events_path, SCHEMAS["feedback_events"])
    accepted = decode_requests(events).filter(F.col("status") == "Success").select(*PENDING_SCHEMA.fieldNames())
    run_batches(accepted, lambda b, i: write_batch(b, folder, "pending", i), folder, "backlog_events")
    finished = file_stream(spark, batches_path, SCHEMAS["al_batches"]).filter(F.col("status") == "Finished").select(
        *TENANT, F.col("execution_date").alias("cleared_at")
    )
    run_batches(finished, lambda b, i: write_batch(b, folder, "cleared", i), folder, "backlog_batches")
    pending = read_batches(spark, folder, "pending", PENDING_SCHEMA)
    cleared = read_batches(spark, folder, "cleared", CLEARED_SCHEMA).groupBy(*TENANT).agg(F.max("cleared_at").alias("cleared_at"))
    df = pending.join(cleared, TENANT, "left")
    open_ = F.col("cleared_at").isNull() | (F.col("received_at") > F.col("cleared_at"))
    per = df.groupBy(*TENANT).agg(
        F.max("cleared_at").alias("cleared_at"),
        F.count_distinct(F.when(open_, F.col("image_name"))).alias("backlog"),
    )
    return per.select(*TENANT, "cleared_at", "backlog", (F.col("backlog") > 1).alias("signal"))


# Reference SQL (DuckDB) stating what feedback_backlog_stream returns, over the tables as views.
FEEDBACK_BACKLOG_STREAM_SQL = f"""
WITH s AS (SELECT * FROM ({DECODED_FEEDBACK_SQL}) WHERE status = 'Success'),
c AS (SELECT client, usecase, max(execution_date) AS cleared_at FROM al_batches WHERE status = 'Finished' GROUP BY ALL)
SELECT s.client, s.usecase, max(c.cleared_at) AS cleared_at,
       CAST(count(DISTINCT CASE WHEN c.cleared_at IS NULL OR s.received_at > c.cleared_at THEN s.image_name END) AS BIGINT) AS backlog,
       count(DISTINCT CASE WHEN c.cleared_at IS NULL OR s.received_at > c.cleared_at THEN s.image_name END) > 1 AS signal
FROM s LEFT JOIN c ON s.client = c.client AND s.usecase = c.usecase
GROUP BY s.client, s.usecase
"""


def feedback_backlog_stream(spark: SparkSession, root: str) -> DataFrame:
    """Pending feedback per tenant from the folder's feedback events and batch log."""
    return feedback_backlog(spark, table_path(root, "feedback_events"), table_path(root, "al_batches"), work_folder(spark, "feedback_backlog"))
