"""Active-learning decisions: which tenants retrain, and in what order.

All operators decide for every tenant in one plan. Class statistics come from the
catalog's class_count arrays (global class ids), registered classes from usecase_classes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.ranking import global_row_number
from myceliq.functions.text import tenant_name
from myceliq.operators.catalog import TENANT, feedback_per_tenant

DEFAULT_NOW = dt.datetime(2026, 7, 1, 0, 0, 0)


def class_entries(catalog: DataFrame) -> DataFrame:
    """One row per class_count entry: client, usecase, is_feedback, class, count."""
    return catalog.select(*TENANT, "is_feedback", F.explode("class_count").alias("_e")).select(
        *TENANT, "is_feedback", F.col("_e.class").alias("class"), F.col("_e.count").alias("count")
    )


def class_coverage(catalog: DataFrame) -> DataFrame:
    """Per tenant and class id: feedback images, images and instances from class_count entries.

    Each entry counts once (even with count 0, or a class listed twice in one image).
    """
    return class_entries(catalog).groupBy(*TENANT, "class").agg(
        F.count_if(F.col("is_feedback") == 1).alias("feedback_images"),
        F.count(F.lit(1)).alias("images"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("instances"),
    )


def readiness_gates(
    catalog: DataFrame,
    usecases: DataFrame,
    usecase_classes: DataFrame,
    new_rate: float = 0.1,
    image_rate: float = 0.5,
    instance_rate: float = 0.2,
) -> DataFrame:
    """The three data gates and readiness (new-image share and image balance) per tenant."""
    totals = catalog.groupBy(*TENANT).agg(F.count(F.lit(1)).alias("total_images"))
    registered = usecase_classes.groupBy(*TENANT).agg(F.count(F.lit(1)).alias("registered"))
    cov = class_coverage(catalog)
    base = (
        usecases.select(*TENANT)
        .join(totals, TENANT, "left")
        .join(registered, TENANT, "left")
        .select(
            *TENANT,
            F.coalesce(F.col("total_images"), F.lit(0)).cast("bigint").alias("total_images"),
            F.coalesce(F.col("registered"), F.lit(0)).cast("bigint").alias("registered"),
        )
    )
    per_class = cov.join(base, TENANT, "inner").withColumn(
        "total_instances", F.sum("instances").over(Window.partitionBy(*TENANT))
    )
    checks = per_class.groupBy(*TENANT).agg(
        F.bool_and(
            (F.col("feedback_images") <= 0) | (F.col("feedback_images") >= F.col("total_images") * F.lit(new_rate))
        ).alias("_new"),
        F.bool_and(F.col("images") >= F.try_divide(F.col("total_images"), F.col("registered")) * F.lit(image_rate)).alias("_img"),
        F.bool_and(F.col("instances") >= F.try_divide(F.col("total_instances"), F.col("registered")) * F.lit(instance_rate)).alias("_ins"),
    )
    df = base.join(checks, TENANT, "left")
    has_classes = F.col("registered") > 0
    new_images = has_classes & F.coalesce(F.col("_new"), F.lit(True))
    image_balance = has_classes & F.coalesce(F.col("_img"), F.lit(True))
    instance_balance = has_classes & F.coalesce(F.col("_ins"), F.lit(True))
    return df.select(
        *TENANT,
        "total_images",
        "registered",
        new_images.alias("new_images"),
        image_balance.alias("image_balance"),
        instance_balance.alias("instance_balance"),
        (new_images & image_balance).alias("ready"),
    )


def feedback_classes(catalog: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Registered classes of each tenant occurring in at least one of its feedback images."""
    hits = (
        catalog.filter(F.col("is_feedback") == 1)
        .select(*TENANT, F.explode(F.array_distinct(F.transform("class_count", lambda e: e["class"]))).alias("id_class"))
        .groupBy(*TENANT, "id_class")
        .agg(F.count(F.lit(1)).alias("images"))
    )
    return usecase_classes.select(*TENANT, "id_class", "class_name").join(hits, TENANT + ["id_class"], "inner")


def retrain_queue(catalog: DataFrame, usecases: DataFrame, batches: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Tenants waiting for retraining at ``now``, longest wait first.

    A tenant qualifies with more than one feedback image and either no batch at all (wait 0)
    or an image newer than its latest batch (wait = whole seconds since that batch).
    """
    fb = feedback_per_tenant(catalog)
    newest_image = catalog.groupBy(*TENANT).agg(F.max("date_time").alias("_newest"))
    last_batch = batches.groupBy(*TENANT).agg(F.max("execution_date").alias("_last"))
    now_col = F.lit(now).cast("timestamp_ntz")
    df = (
        usecases.select("idusecases", *TENANT, "order_usecase")
        .join(fb, TENANT, "left")
        .join(last_batch, TENANT, "left")
        .join(newest_image, TENANT, "left")
        .filter(F.coalesce(F.col("feedback"), F.lit(0)) > 1)
        .filter(F.col("_last").isNull() | (F.col("_newest") > F.col("_last")))
        .withColumn(
            "wait_seconds",
            F.when(F.col("_last").isNull(), F.lit(0)).otherwise(
                F.timestamp_diff("SECOND", F.col("_last"), now_col)
            ).cast("bigint"),
        )
    )
    ranked = global_row_number(
        df, [F.col("wait_seconds").desc(), F.col("order_usecase").asc(), F.col("idusecases").asc()], "rank"
    )
    return ranked.select("idusecases", *TENANT, "order_usecase", "wait_seconds", "rank")


def latest_metric_values(run_metrics: DataFrame) -> DataFrame:
    """One value per (run_id, key, step): the latest logged_at wins, then the greater value."""
    return run_metrics.groupBy("run_id", "key", "step").agg(
        F.max_by("value", F.struct("logged_at", "value")).alias("value"),
        F.max("logged_at").alias("logged_at"),
    )


def latest_finished_runs(training_runs: DataFrame) -> DataFrame:
    """Per experiment, its FINISHED run with the latest start_time (ties: greatest run_id)."""
    return (
        training_runs.filter(F.col("status") == "FINISHED")
        .groupBy("experiment")
        .agg(F.max_by("run_id", F.struct("start_time", "run_id")).alias("run_id"))
    )


PER_CLASS_METRICS = ["precision", "recall", "map50"]


def latest_class_metrics(training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Class-by-metric table (precision, recall, map50) of each experiment's newest finished run."""
    runs = latest_finished_runs(training_runs)
    metrics = (
        run_metrics.filter(F.instr("key", "/") > 0)
        .join(runs, "run_id", "left_semi")
        .withColumn("_metric", F.substring_index("key", "/", 1))
        .filter(F.col("_metric").isin(PER_CLASS_METRICS))
        .withColumn("class_name", F.expr("substring(key, instr(key, '/') + 1)"))
    )
    latest = metrics.groupBy("run_id", "_metric", "class_name", "step").agg(
        F.max_by("value", F.struct("logged_at", "value")).alias("value")
    )
    one = latest.groupBy("run_id", "class_name", "_metric").agg(F.max_by("value", "step").alias("value"))
    wide = one.groupBy("run_id", "class_name").pivot("_metric", PER_CLASS_METRICS).agg(F.first("value"))
    return runs.join(wide, "run_id", "inner").select("experiment", "run_id", "class_name", *PER_CLASS_METRICS)


def priority_classes(class_metrics: DataFrame, gap: float = 0.1, min_metrics: int = 2) -> DataFrame:
    """Flag classes trailing the previous one by ``gap`` on ``min_metrics`` metrics, and all after."""
    m = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in PER_CLASS_METRICS}
    df = class_metrics.withColumn("total", m["precision"] + m["recall"] + m["map50"])
    w = Window.partitionBy("experiment").orderBy(F.col("total").desc(), F.col("class_name").asc())
    for c in PER_CLASS_METRICS:
        df = df.withColumn(f"_prev_{c}", F.lag(m[c]).over(w))
    drops = sum(
        (F.when(F.col(f"_prev_{c}") - m[c] >= F.lit(gap), 1).otherwise(0) for c in PER_CLASS_METRICS), F.lit(0)
    )
    df = df.withColumn("position", F.row_number().over(w)).withColumn(
        "_trails", (F.col("position") > 1) & (drops >= min_metrics)
    )
    flagged = F.max(F.col("_trails").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1
    return df.select("experiment", "class_name", "position", "total", flagged.alias("flagged"))


def retrain_decision(
    usecases: DataFrame,
    feedback: DataFrame,
    queue: DataFrame,
    priority: DataFrame,
    fb_classes: DataFrame,
    gates: DataFrame,
) -> DataFrame:
    """Per tenant: Train for 'priority' or 'ready', else Skipped ('few_feedback', 'not_ready')."""
    flagged = priority.filter("flagged").select(F.col("experiment"), "class_name").distinct()
    fb_named = fb_classes.select(*TENANT, "class_name").withColumn("experiment", tenant_name(F.col("client"), F.col("usecase")))
    hit = fb_named.join(flagged, ["experiment", "class_name"], "left_semi").select(*TENANT).distinct().withColumn("_priority", F.lit(True))
    df = (
        usecases.select(*TENANT)
        .join(feedback, TENANT, "left")
        .join(queue.select(*TENANT, "wait_seconds", "rank"), TENANT, "left")
        .join(hit, TENANT, "left")
        .join(gates.select(*TENANT, "ready"), TENANT, "left")
    )
    fbc = F.coalesce(F.col("feedback"), F.lit(0)).cast("bigint")
    decision = F.when(fbc <= 1, "Skipped").when(F.col("_priority"), "Train").when(F.col("ready"), "Train").otherwise("Skipped")
    reason = (
        F.when(fbc <= 1, "few_feedback").when(F.col("_priority"), "priority").when(F.col("ready"), "ready").otherwise("not_ready")
    )
    return df.select(
        *TENANT,
        fbc.alias("feedback"),
        F.col("rank").isNotNull().alias("queued"),
        F.col("wait_seconds").cast("bigint").alias("wait_seconds"),
        F.col("rank").cast("int").alias("rank"),
        decision.alias("decision"),
        reason.alias("reason"),
    )


def pending_batch_rows(decisions: DataFrame, usecases: DataFrame, batches: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The Pending batch row to append for the rank-1 tenant when its decision is Train."""
    top = batches.agg(F.coalesce(F.max("id_batch"), F.lit(0)).alias("_top"))
    chosen = decisions.filter((F.col("rank") == 1) & (F.col("decision") == "Train")).join(
        usecases.select("idusecases", *TENANT), TENANT, "inner"
    )
    return (
        chosen.withColumn("_one", F.lit(1))
        .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one")
        .select(
            (F.col("_top") + 1).cast("bigint").alias("id_batch"),
            F.col("idusecases").alias("id_usecase"),
            *TENANT,
            F.lit(now).cast("timestamp_ntz").alias("execution_date"),
            F.lit("Pending").alias("status"),
        )
    )


def default_outcomes(batches: DataFrame) -> DataFrame:
    """Every tenant with a Pending batch, closed as Finished with a promoted model."""
    return (
        batches.filter(F.col("status") == "Pending")
        .select(*TENANT)
        .distinct()
        .withColumn("status", F.lit("Finished"))
        .withColumn("promoted", F.lit(True))
    )


def close_batches(
    catalog: DataFrame, batches: DataFrame, usecases: DataFrame, outcomes: DataFrame, now: dt.datetime = DEFAULT_NOW
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Close batches: returns (report, appended batch rows, next catalog state).

    A Finished outcome without a promoted model is logged as Skipped. A logged Finished
    turns the tenant's untrained feedback images (is_feedback 1, is_trained 0) into trained
    training images, including images that arrived during training.
    """
    logged = outcomes.withColumn(
        "logged_status",
        F.when((F.col("status") == "Finished") & ~F.coalesce(F.col("promoted"), F.lit(False)), F.lit("Skipped")).otherwise(F.col("status")),
    )
    finished = logged.filter(F.col("logged_status") == "Finished").select(*TENANT).distinct().withColumn("_fin", F.lit(True))
    target = (F.col("is_feedback") == 1) & (F.col("is_trained") == 0)
    marked = (
        catalog.filter(target)
        .join(finished, TENANT, "left_semi")
        .groupBy(*TENANT)
        .agg(F.count(F.lit(1)).alias("marked"))
    )
    report = logged.join(marked, TENANT, "left").select(
        *TENANT,
        "logged_status",
        F.when(F.col("logged_status") == "Finished", F.coalesce(F.col("marked"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("marked"),
    )
    top = batches.agg(F.coalesce(F.max("id_batch"), F.lit(0)).alias("_top"))
    ranked = global_row_number(logged, [F.col("client").asc(), F.col("usecase").asc(), F.col("logged_status").asc()], "_k")
    appended = (
        ranked.join(usecases.select("idusecases", *TENANT), TENANT, "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one")
        .select(
            (F.col("_top") + F.col("_k")).cast("bigint").alias("id_batch"),
            F.col("idusecases").alias("id_usecase"),
            *TENANT,
            F.lit(now).cast("timestamp_ntz").alias("execution_date"),
            F.col("logged_status").alias("status"),
        )
    )
    flagged = catalog.join(finished, TENANT, "left").withColumn("_hit", F.coalesce(F.col("_fin"), F.lit(False)) & target)
    next_catalog = flagged.withColumns(
        {
            "is_feedback": F.when(F.col("_hit"), F.lit(0)).otherwise(F.col("is_feedback")),
            "is_trained": F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("is_trained")),
        }
    ).select(*catalog.columns)
    return report, appended, next_catalog
