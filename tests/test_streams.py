"""Streaming feedback ingestion agrees with the batch upsert, whatever order events arrive in."""

import tempfile

from pyspark.sql import functions as F

from myceliq.operators import catalog as cat
from myceliq.operators.catalog import CATALOG_COLUMNS
from myceliq.sources.tables import SCHEMAS
from myceliq.streaming import feedback
from tests.compare import assert_same_rows


def test_stream_of_shuffled_files_matches_batch_upsert(spark, sf001):
    events = spark.read.schema(SCHEMAS["feedback_events"]).parquet(f"{sf001}/feedback_events.parquet")
    catalog = spark.read.schema(SCHEMAS["image_catalog"]).parquet(f"{sf001}/image_catalog.parquet")
    work = tempfile.mkdtemp(prefix="ingest-")
    # Four files whose event ids interleave, so micro-batches do not arrive in event_id order.
    events.repartition(4, F.xxhash64("event_id")).write.parquet(f"{work}/events")
    folder = feedback.ingest_feedback(spark, f"{work}/events", f"{sf001}/image_catalog.parquet", f"{work}/out", files_per_batch=1)
    commits = feedback.read_batches(spark, folder, "catalog_commits", feedback.COMMIT_SCHEMA)
    assert commits.select("version").distinct().count() == 4
    # A batch writes only the buckets its events touch.
    assert commits.count() < 4 * feedback.BUCKETS
    streamed = feedback.current_catalog(spark, folder)
    expected = cat.upsert_images(catalog, cat.accepted_feedback(events)).select(*CATALOG_COLUMNS)
    assert_same_rows(streamed.toPandas(), expected.toPandas())
    audit = feedback.audit_table(spark, folder)
    assert audit.count() == events.count()
    assert audit.select("event_id").distinct().count() == events.count()
