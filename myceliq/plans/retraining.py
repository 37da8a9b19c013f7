"""Retraining jobs: coverage, gates, queue, class priority and the daily decision.

Each job takes a SparkSession and the folder holding the service's tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.operators import active, catalog as cat, runs, versions
from myceliq.plans.catalog import CATALOG_UPSERT_SQL
from myceliq.sources.commits import opened
from myceliq.sources.tables import Tables


# Reference SQL (DuckDB) stating what class_coverage returns, over the tables as views.
CLASS_COVERAGE_SQL = """
SELECT client, usecase, e."class" AS "class",
       CAST(count(*) FILTER (WHERE is_feedback = 1) AS BIGINT) AS feedback_images,
       CAST(count(*) AS BIGINT) AS images,
       CAST(coalesce(sum(e."count"), 0) AS BIGINT) AS instances
FROM (SELECT client, usecase, is_feedback, unnest(class_count) AS e FROM image_catalog)
GROUP BY ALL
"""


def class_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and class id: feedback images, images and instances."""
    return active.class_coverage(Tables(spark, root).image_catalog)


# Reference SQL (DuckDB) stating what readiness_gates returns, over the tables as views.
READINESS_GATES_SQL = """
WITH cov AS (
  SELECT client, usecase, e."class" AS cls,
         count(*) FILTER (WHERE is_feedback = 1) AS fb, count(*) AS imgs, coalesce(sum(e."count"), 0) AS inst
  FROM (SELECT client, usecase, is_feedback, unnest(class_count) AS e FROM image_catalog) GROUP BY ALL
), base AS (
  SELECT u.client, u.usecase,
         (SELECT count(*) FROM image_catalog c WHERE c.client = u.client AND c.usecase = u.usecase) AS total_images,
         (SELECT count(*) FROM usecase_classes k WHERE k.client = u.client AND k.usecase = u.usecase) AS registered
  FROM usecases u
), checks AS (
  SELECT b.client, b.usecase,
         bool_and(cov.fb <= 0 OR cov.fb >= b.total_images * 0.1) AS g_new,
         bool_and(cov.imgs >= b.total_images / nullif(b.registered, 0) * 0.5) AS g_img,
         bool_and(cov.inst >= (SELECT sum(c2.inst) FROM cov c2 WHERE c2.client = b.client AND c2.usecase = b.usecase)
                               / nullif(b.registered, 0) * 0.2) AS g_ins
  FROM base b JOIN cov ON cov.client = b.client AND cov.usecase = b.usecase
  GROUP BY b.client, b.usecase
)
SELECT b.client, b.usecase, CAST(b.total_images AS BIGINT) AS total_images, CAST(b.registered AS BIGINT) AS registered,
       b.registered > 0 AND coalesce(c.g_new, true) AS new_images,
       b.registered > 0 AND coalesce(c.g_img, true) AS image_balance,
       b.registered > 0 AND coalesce(c.g_ins, true) AS instance_balance,
       b.registered > 0 AND coalesce(c.g_new, true) AND coalesce(c.g_img, true) AS ready
FROM base b LEFT JOIN checks c ON c.client = b.client AND c.usecase = b.usecase
"""


def readiness_gates(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: the three data gates and readiness."""
    t = Tables(spark, root)
    return active.readiness_gates(t.image_catalog, t.usecases, t.usecase_classes)


# Reference SQL (DuckDB) stating what feedback_classes returns, over the tables as views.
FEEDBACK_CLASSES_SQL = """
SELECT k.client, k.usecase, k.id_class, k.class_name,
       CAST(count(*) AS BIGINT) AS images
FROM usecase_classes k JOIN image_catalog c ON c.client = k.client AND c.usecase = k.usecase AND c.is_feedback = 1
WHERE list_contains(list_transform(c.class_count, lambda e: e."class"), k.id_class)
GROUP BY k.client, k.usecase, k.id_class, k.class_name
"""


def feedback_classes(spark: SparkSession, root: str) -> DataFrame:
    """Registered classes of each tenant that occur in its feedback images."""
    t = Tables(spark, root)
    return active.feedback_classes(t.image_catalog, t.usecase_classes)


# Reference SQL (DuckDB) stating what feedback_counts returns, over the tables as views.
FEEDBACK_COUNTS_SQL = """
SELECT u.client, u.usecase,
       CAST((SELECT count(*) FROM image_catalog c
             WHERE c.client = u.client AND c.usecase = u.usecase AND c.is_feedback = 1) AS BIGINT) AS feedback
FROM usecases u
"""


def feedback_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feedback images per registered tenant, 0 when none."""
    t = Tables(spark, root)
    return cat.feedback_counts(t.image_catalog, t.usecases)


# Reference SQL (DuckDB) stating what retrain_queue returns, over the tables as views.
RETRAIN_QUEUE_SQL = """
WITH q AS (
  SELECT u.idusecases, u.client, u.usecase, u.order_usecase,
         CASE WHEN (SELECT max(execution_date) FROM al_batches a WHERE a.client = u.client AND a.usecase = u.usecase) IS NULL THEN 0
              ELSE CAST(date_diff('second', (SELECT max(execution_date) FROM al_batches a
                                             WHERE a.client = u.client AND a.usecase = u.usecase),
                                  TIMESTAMP '2026-07-01 00:00:00') AS BIGINT) END AS wait_seconds
  FROM usecases u
  WHERE (SELECT count(*) FROM image_catalog c WHERE c.client = u.client AND c.usecase = u.usecase AND c.is_feedback = 1) > 1
    AND (NOT EXISTS (SELECT 1 FROM al_batches a WHERE a.client = u.client AND a.usecase = u.usecase)
         OR EXISTS (SELECT 1 FROM image_catalog c WHERE c.client = u.client AND c.usecase = u.usecase
                    AND c.date_time > (SELECT max(execution_date) FROM al_batches a
                                       WHERE a.client = u.client AND a.usecase = u.usecase)))
)
SELECT *, CAST(row_number() OVER (ORDER BY wait_seconds DESC, order_usecase, idusecases) AS INTEGER) AS rank FROM q
"""


def retrain_queue(spark: SparkSession, root: str, now: dt.datetime = active.DEFAULT_NOW) -> DataFrame:
    """Tenants waiting for retraining, longest wait first."""
    t = Tables(spark, root)
    return active.retrain_queue(t.image_catalog, t.usecases, t.al_batches, now)


# Reference SQL (DuckDB) stating what latest_class_metrics returns, over the tables as views.
LATEST_CLASS_METRICS_SQL = """
WITH r AS (
  SELECT experiment, arg_max(run_id, (start_time, run_id)) AS run_id
  FROM training_runs WHERE status = 'FINISHED' GROUP BY experiment
), m AS (
  SELECT run_id, split_part(key, '/', 1) AS metric, substr(key, strpos(key, '/') + 1) AS class_name, step,
         arg_max(value, (logged_at, value)) AS value
  FROM run_metrics WHERE strpos(key, '/') > 0 AND run_id IN (SELECT run_id FROM r)
  GROUP BY ALL
), one AS (
  SELECT run_id, class_name, metric, arg_max(value, step) AS value
  FROM m WHERE metric IN ('precision', 'recall', 'map50') GROUP BY ALL
)
SELECT r.experiment, r.run_id, o.class_name,
       max(o.value) FILTER (WHERE o.metric = 'precision') AS precision,
       max(o.value) FILTER (WHERE o.metric = 'recall') AS recall,
       max(o.value) FILTER (WHERE o.metric = 'map50') AS map50
FROM r JOIN one o USING (run_id)
GROUP BY r.experiment, r.run_id, o.class_name
"""


def latest_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and mAP50 of each experiment's newest finished run."""
    t = Tables(spark, root)
    return active.latest_class_metrics(t.training_runs, t.run_metrics)


# Reference SQL (DuckDB) stating what priority_classes returns, over the tables as views.
PRIORITY_CLASSES_SQL = f"""
WITH lcm AS ({LATEST_CLASS_METRICS_SQL}), t AS (
  SELECT experiment, class_name, coalesce(precision, 0) AS p, coalesce(recall, 0) AS r, coalesce(map50, 0) AS m,
         coalesce(precision, 0) + coalesce(recall, 0) + coalesce(map50, 0) AS total
  FROM lcm
), o AS (
  SELECT *, row_number() OVER w AS position, lag(p) OVER w AS pp, lag(r) OVER w AS pr, lag(m) OVER w AS pm
  FROM t WINDOW w AS (PARTITION BY experiment ORDER BY total DESC, class_name ASC)
), f AS (
  SELECT *, position > 1 AND ((pp - p >= 0.1)::INT + (pr - r >= 0.1)::INT + (pm - m >= 0.1)::INT) >= 2 AS trails FROM o
)
SELECT experiment, class_name, CAST(position AS INTEGER) AS position, total,
       coalesce(bool_or(trails) OVER (PARTITION BY experiment ORDER BY total DESC, class_name ASC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS flagged
FROM f
"""


def priority_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes trailing their predecessor on two metrics, and every class after them."""
    return active.priority_classes(latest_class_metrics(spark, root))


# Reference SQL (DuckDB) stating what retrain_decisions returns, over the tables as views.
DAILY_RETRAIN_DECISION_SQL = f"""
WITH fb AS ({FEEDBACK_COUNTS_SQL}), q AS ({RETRAIN_QUEUE_SQL}), pc AS ({PRIORITY_CLASSES_SQL}),
fc AS ({FEEDBACK_CLASSES_SQL}), rg AS ({READINESS_GATES_SQL}),
hit AS (
  SELECT DISTINCT fc.client, fc.usecase FROM fc
  JOIN pc ON pc.experiment = fc.client || '_' || fc.usecase AND pc.class_name = fc.class_name
  WHERE pc.flagged
), d AS (
  SELECT u.client, u.usecase, CAST(coalesce(fb.feedback, 0) AS BIGINT) AS feedback, q.wait_seconds, q.rank,
         h.client IS NOT NULL AS prio, rg.ready
  FROM usecases u
  LEFT JOIN fb ON fb.client = u.client AND fb.usecase = u.usecase
  LEFT JOIN q ON q.client = u.client AND q.usecase = u.usecase
  LEFT JOIN hit h ON h.client = u.client AND h.usecase = u.usecase
  LEFT JOIN rg ON rg.client = u.client AND rg.usecase = u.usecase
)
SELECT client, usecase, feedback, rank IS NOT NULL AS queued, CAST(wait_seconds AS BIGINT) AS wait_seconds,
       CAST(rank AS INTEGER) AS rank,
       CASE WHEN feedback <= 1 THEN 'Skipped' WHEN prio THEN 'Train' WHEN ready THEN 'Train' ELSE 'Skipped' END AS decision,
       CASE WHEN feedback <= 1 THEN 'few_feedback' WHEN prio THEN 'priority' WHEN ready THEN 'ready' ELSE 'not_ready' END AS reason
FROM d
"""


def decide(t: Tables, batches: DataFrame, now: dt.datetime, images: DataFrame | None = None) -> DataFrame:
    """For every tenant at ``now``: queue position, feedback count and the retrain decision, from the catalog or other ``images``."""
    images = t.image_catalog if images is None else images
    return active.retrain_decision(
        t.usecases,
        cat.feedback_per_tenant(images),
        active.retrain_queue(images, t.usecases, batches, now),
        active.priority_classes(active.latest_class_metrics(t.training_runs, t.run_metrics)),
        active.feedback_classes(images, t.usecase_classes),
        active.readiness_gates(images, t.usecases, t.usecase_classes),
    )


def retrain_decisions(spark: SparkSession, root: str, now: dt.datetime = active.DEFAULT_NOW, folder: str | None = None) -> DataFrame:
    """Decide for every tenant at ``now`` whether to retrain, and log a Pending batch for the next one in the queue if it should.

    Decisions and batch log are committed together to ``folder``. Asked again for the same time, it
    returns what was decided then.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "retraining")
    step = f"decide {now.isoformat()}"
    if not store.done(step):
        batches = store.read("al_batches", t.al_batches)
        decisions = materialize(decide(t, batches, now))
        pending = active.pending_batch_rows(decisions, t.usecases, batches, now)
        store.commit(step, added={"decisions": decisions.withColumn("step", F.lit(step))}, replaced={"al_batches": batches.unionByName(pending)})
    return store.read("decisions").where(F.col("step") == step).drop("step")


# Reference SQL (DuckDB) stating what retrain_pending_batch returns at the default clock, over the tables as views.
RETRAIN_PENDING_BATCH_SQL = f"""
WITH d AS ({DAILY_RETRAIN_DECISION_SQL})
SELECT CAST((SELECT coalesce(max(id_batch), 0) FROM al_batches) + 1 AS BIGINT) AS id_batch, u.idusecases AS id_usecase,
       d.client, d.usecase, TIMESTAMP '2026-07-01 00:00:00' AS execution_date, 'Pending' AS status
FROM d JOIN usecases u ON u.client = d.client AND u.usecase = d.usecase
WHERE d.rank = 1 AND d.decision = 'Train'
"""


def retrain_pending_batch(spark: SparkSession, root: str, now: dt.datetime = active.DEFAULT_NOW) -> DataFrame:
    """The Pending al_batches row to append for the next tenant when it should train."""
    t = Tables(spark, root)
    return active.pending_batch_rows(decide(t, t.al_batches, now), t.usecases, t.al_batches, now)


# Reference SQL (DuckDB) stating what batch_close returns with its default outcomes, over the tables as views.
BATCH_CLOSE_SQL = """
WITH o AS (SELECT DISTINCT client, usecase FROM al_batches WHERE status = 'Pending')
SELECT o.client, o.usecase, 'Finished' AS logged_status,
       CAST((SELECT count(*) FROM image_catalog c
             WHERE c.client = o.client AND c.usecase = o.usecase AND c.is_feedback = 1 AND c.is_trained = 0) AS BIGINT) AS marked
FROM o
"""


def batch_close(
    spark: SparkSession, root: str, outcomes: DataFrame | None = None, now: dt.datetime = active.DEFAULT_NOW, folder: str | None = None
) -> DataFrame:
    """Close batches (by default every Pending one, Finished and promoted); report per outcome.

    The image catalog, the batch log and the tenants' model versions are committed to ``folder`` as one new
    version, which later calls go on from. Batches closed before at the same time with the same outcomes are only reported.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "retraining")
    images, batches, usecases = (store.read(name, getattr(t, name)) for name in ("image_catalog", "al_batches", "usecases"))
    outcomes = active.default_outcomes(batches) if outcomes is None else outcomes
    closed = outcomes.agg(F.count(F.lit(1)), F.sum(F.xxhash64("client", "usecase", "status", "promoted").cast("decimal(38)"))).first()
    step = f"close {now.isoformat()} {closed[0]} {closed[1]}"
    if not store.done(step):
        report, appended, catalog = active.close_batches(images, batches, usecases, outcomes, now)
        report = materialize(report)
        finished = report.where("logged_status = 'Finished'").select("client", "usecase")
        tenants = runs.promoted_usecases(usecases, runs.production_runs(t.training_runs), finished)
        store.commit(
            step,
            added={"closed_batches": report.withColumn("step", F.lit(step))},
            replaced={"image_catalog": catalog, "al_batches": batches.unionByName(appended), "usecases": tenants},
        )
    return store.read("closed_batches").where(F.col("step") == step).drop("step")


# Reference SQL (DuckDB) stating what nightly_retraining returns at the default clock, over the tables as views.
NIGHTLY_RETRAINING_SQL = f"""
WITH image_catalog AS ({CATALOG_UPSERT_SQL.replace("image_catalog", "main.image_catalog")}), d AS ({DAILY_RETRAIN_DECISION_SQL}),
f AS (SELECT client, usecase, count(*) AS feedback, count(*) FILTER (is_trained = 0) AS untrained FROM image_catalog WHERE is_feedback = 1 GROUP BY ALL)
SELECT client, usecase, rank, TIMESTAMP '2026-07-01 00:00:00' + to_days(rank - 1) AS night, decision, reason,
       CASE WHEN decision = 'Train' THEN 'Finished' ELSE 'Skipped' END AS logged_status,
       CASE WHEN decision = 'Train' THEN untrained ELSE 0 END AS marked,
       f.feedback - CASE WHEN decision = 'Train' THEN untrained ELSE 0 END AS feedback_left
FROM d JOIN f USING (client, usecase) WHERE queued
"""


def nightly_retraining(spark: SparkSession, root: str, now: dt.datetime = active.DEFAULT_NOW, folder: str | None = None) -> DataFrame:
    """Apply all feedback, then give every tenant in the retraining queue one night from ``now`` on, in the order of the queue.

    A tenant that should train counts as trained with a promoted model: its feedback becomes training data, and its dataset is stored as version
    V-<now>. The others are skipped. Catalog, batch log, model versions and datasets are committed to ``folder`` together.
    Asked again for the same time, the job only returns what it did then.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "retraining")
    step = f"nights from {now.isoformat()}"
    if not store.done(step):
        catalog, batches, usecases = (store.read(name, getattr(t, name)) for name in ("image_catalog", "al_batches", "usecases"))
        catalog = materialize(cat.upsert_images(catalog, cat.accepted_feedback(t.feedback_events)))
        queued = materialize(decide(t, batches, now, catalog).where("queued").select(*cat.TENANT, "rank", "decision", "reason"))
        trained = F.col("decision") == "Train"
        outcomes = queued.select(*cat.TENANT, F.when(trained, "Finished").otherwise("Skipped").alias("status"), trained.alias("promoted"))
        # Every tenant has one night and closing it changes the tenant's own rows only, so all nights are closed at once.
        report, _, closed = active.close_batches(catalog, batches, usecases, outcomes, now)
        closed = materialize(closed)
        left = closed.groupBy(*cat.TENANT).agg(F.count_if(F.col("is_feedback") == 1).alias("feedback_left"))
        night = (F.lit(now).cast("timestamp_ntz") + F.make_dt_interval(days=F.col("rank") - 1)).alias("night")
        nights = materialize(queued.join(report, cat.TENANT).join(left, cat.TENANT).select(*cat.TENANT, "rank", night, "decision", "reason", "logged_status", "marked", "feedback_left"))
        last = batches.agg(F.coalesce(F.max("id_batch"), F.lit(0))).first()[0]
        rows = nights.join(usecases.select(*cat.TENANT, F.col("idusecases").alias("id_usecase")), cat.TENANT)
        rows = rows.withColumnsRenamed({"night": "execution_date", "logged_status": "status"}).withColumn("id_batch", F.col("rank") + F.lit(last).cast("long"))
        finished = nights.where("logged_status = 'Finished'").select(*cat.TENANT)
        datasets = versions.dataset_parts(closed.join(finished, cat.TENANT, "left_semi"), t.gt_boxes, f"{now:%Y%m%dT%H%M%S}")
        store.commit(
            step,
            added={"nights": nights.withColumn("step", F.lit(step)), **versions.new_versions(store, datasets)},
            replaced={
                "image_catalog": closed,
                "al_batches": batches.unionByName(rows.select(batches.columns)),
                "usecases": runs.promoted_usecases(usecases, runs.production_runs(t.training_runs), finished),
            },
        )
    return store.read("nights").where(F.col("step") == step).drop("step")
