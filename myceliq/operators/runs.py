"""Training-run analytics: fitness per epoch, early stopping, the model registry and emissions.

run_metrics holds one row per logged (run_id, key, step) value; a value logged twice counts
once, the latest logged_at winning, then the greater value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.text import tenant_name
from myceliq.operators.active import latest_metric_values
from myceliq.operators.catalog import TENANT

MAP50 = "metrics/mAP_0.5"
MAP = "metrics/mAP_0.5:0.95"


def epoch_fitness(run_metrics: DataFrame) -> DataFrame:
    """Per run and step holding both mAP values (non-NaN): fitness = 0.1 mAP50 + 0.9 mAP50-95."""
    vals = latest_metric_values(run_metrics.filter(F.col("key").isin(MAP50, MAP)))
    wide = vals.groupBy("run_id", "step").agg(
        F.max(F.when(F.col("key") == MAP50, F.col("value"))).alias("map50"),
        F.max(F.when(F.col("key") == MAP, F.col("value"))).alias("map"),
    )
    ok = F.col("map50").isNotNull() & F.col("map").isNotNull() & ~F.isnan("map50") & ~F.isnan("map")
    return wide.filter(ok).select("run_id", "step", (0.1 * F.col("map50") + 0.9 * F.col("map")).alias("fitness"))


def best_epochs(run_metrics: DataFrame) -> DataFrame:
    """Per run: the latest epoch of maximal fitness, that fitness and the number of fitness epochs."""
    fit = epoch_fitness(run_metrics)
    return fit.groupBy("run_id").agg(
        F.max_by("step", F.struct("fitness", "step")).cast("int").alias("best_epoch"),
        F.max("fitness").alias("fitness"),
        F.count(F.lit(1)).alias("epochs"),
    )


def early_stop(run_metrics: DataFrame, patience: int = 100) -> DataFrame:
    """Per run: epochs and the first epoch at least ``patience`` past the latest record (ties reset)."""
    fit = epoch_fitness(run_metrics)
    w = Window.partitionBy("run_id").orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    record = F.coalesce(F.col("fitness") >= F.max("fitness").over(before), F.lit(True))
    df = fit.withColumn("_rec", F.when(record, F.col("step"))).withColumn("_best", F.max("_rec").over(upto))
    stop = F.min(F.when(F.col("step") - F.col("_best") >= patience, F.col("step"))) if patience > 0 else F.lit(None)
    return df.groupBy("run_id").agg(F.count(F.lit(1)).alias("epochs"), stop.cast("int").alias("stop_epoch"))


def running_loss(run_metrics: DataFrame) -> DataFrame:
    """Per run and epoch: the mean of all values logged for each training loss within the epoch, and their sum."""
    parts = {f"{part}_loss": F.avg(F.when(F.col("key") == f"train/{part}_loss", F.col("value"))) for part in ("box", "obj", "cls")}
    logged = run_metrics.filter(F.col("key").isin([f"train/{part}" for part in parts]))
    means = logged.groupBy("run_id", F.col("step").alias("epoch")).agg(*[mean.alias(part) for part, mean in parts.items()])
    return means.withColumn("loss", sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(0.0)))


def production_runs(training_runs: DataFrame) -> DataFrame:
    """Per experiment, its Production registry entry with the highest version (newest start, run_id)."""
    prod = training_runs.filter(F.col("stage") == "Production")
    key = F.struct("model_version", "start_time", "run_id")
    return prod.groupBy("experiment").agg(F.max_by(F.struct("run_id", "model_name", "model_version", "end_time"), key).alias("_r")).select(
        "experiment", "_r.run_id", "_r.model_name", "_r.model_version", "_r.end_time"
    )


def update_models(usecases: DataFrame, production: DataFrame) -> DataFrame:
    """Tenants whose experiment has a Production run get its version (as text) and end time."""
    upd = production.select(F.col("experiment").alias("_exp"), F.col("model_version").alias("_ver"), F.col("end_time").alias("_end"))
    df = usecases.withColumn("_exp", tenant_name(F.col("client"), F.col("usecase"))).join(upd, "_exp", "left")
    return df.select(
        "idusecases", *TENANT,
        F.when(F.col("_ver").isNotNull(), F.col("_ver").cast("string")).otherwise(F.col("model_version")).alias("model_version"),
        F.when(F.col("_ver").isNotNull(), F.coalesce(F.col("_end"), F.col("model_date"))).otherwise(F.col("model_date")).alias("model_date"),
        "model_name",
    )


def training_footprint(readings: DataFrame, training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Energy, carbon and time of every run with readings, late and repeated ones included, next to its best fitness."""
    spent = readings.where("run_id is not null").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("duration").alias("duration"), F.sum("emissions").alias("emissions"), F.sum("energy_consumed").alias("energy")
    )
    known = training_runs.select("run_id", "experiment", "status")
    return spent.join(known, "run_id", "left").join(best_epochs(run_metrics).select("run_id", "fitness"), "run_id", "left").select(
        "run_id", "experiment", "status", "readings", "duration", "emissions", "energy", "fitness"
    )


def promotions(training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per experiment, its newest finished run against its Production run, and whether the new one is fitter and takes over."""
    newest = F.max_by("run_id", F.struct("start_time", "run_id")).alias("challenger")
    both = training_runs.where("status = 'FINISHED'").groupBy("experiment").agg(newest)
    both = both.join(production_runs(training_runs).select("experiment", F.col("run_id").alias("production")), "experiment", "left")
    for run in ("challenger", "production"):
        best = best_epochs(run_metrics).select(F.col("run_id").alias(run), F.col("fitness").alias(f"{run}_fitness"))
        both = both.join(best, run, "left")
    fitter = F.col("production_fitness").isNull() | (F.col("challenger_fitness") > F.col("production_fitness"))
    promote = ~F.col("challenger").eqNullSafe(F.col("production")) & F.col("challenger_fitness").isNotNull() & fitter
    return both.select("experiment", "challenger", "production", "challenger_fitness", "production_fitness", promote.alias("promote"))


def promoted_registry(training_runs: DataFrame, decided: DataFrame) -> DataFrame:
    """All training runs; those promoted are in Production under a version above all others of their experiment."""
    version = training_runs.groupBy("experiment").agg((F.coalesce(F.max("model_version"), F.lit(0)) + 1).alias("_version"))
    new = decided.where("promote").select("experiment", F.col("challenger").alias("run_id")).join(version, "experiment").drop("experiment")
    changed = {"stage": F.lit("Production"), "model_version": F.col("_version"), "model_name": F.coalesce("model_name", "experiment")}
    both = training_runs.join(new, "run_id", "left")
    return both.select(*[F.when(F.col("_version").isNotNull(), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in training_runs.columns])


def promoted_usecases(usecases: DataFrame, production: DataFrame, finished: DataFrame) -> DataFrame:
    """All tenants with every column; those ``finished`` get the version and date of their Production model."""
    done = finished.distinct().withColumn("_done", F.lit(True))
    new = update_models(usecases, production).select("idusecases", F.col("model_version").alias("_version"), F.col("model_date").alias("_date"))
    both = usecases.join(done, TENANT, "left").join(new, "idusecases", "left")
    changed = {"model_version": "_version", "model_date": "_date"}
    return both.select(*[F.when(F.col("_done"), F.col(changed[c])).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in usecases.columns])


def model_history_rows(usecases: DataFrame, production: DataFrame) -> DataFrame:
    """The (tenant, version, date) pairs that ``update_models`` replaces, for the history table."""
    upd = production.select(F.col("experiment").alias("_exp"), F.col("model_version").alias("_ver"))
    return (
        usecases.withColumn("_exp", tenant_name(F.col("client"), F.col("usecase")))
        .join(upd, "_exp", "inner")
        .select(*TENANT, "model_version", "model_date")
    )


def route_table(usecases: DataFrame, production: DataFrame) -> DataFrame:
    """Serving routes '<client>_<usecase>' to model; newest Production models replace or add routes."""
    existing = usecases.filter(F.col("model_name").isNotNull()).select(
        tenant_name(F.col("client"), F.col("usecase")).alias("name"), F.col("model_name").alias("model"), F.lit(1).alias("_rank")
    )
    new = production.filter(F.col("model_name").isNotNull()).select(
        F.col("experiment").alias("name"), F.col("model_name").alias("model"), F.lit(0).alias("_rank")
    )
    both = existing.unionByName(new)
    best = both.groupBy("name").agg(F.min_by(F.struct("model", "_rank"), F.struct("_rank", "model")).alias("_b"))
    return best.select("name", F.col("_b.model").alias("model"), F.when(F.col("_b._rank") == 0, "registry").otherwise("catalog").alias("origin"))


def clone_runs(training_runs: DataFrame, run_metrics: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Latest value of every metric of a source's Production run, copied to a target experiment."""
    prod = production_runs(training_runs)
    if pairs is None:
        pairs = prod.select(F.col("experiment").alias("source"), F.concat(F.col("experiment"), F.lit("_COPY")).alias("target"))
    src = pairs.distinct().join(prod.select(F.col("experiment").alias("source"), "run_id"), "source")
    params = training_runs.select("run_id", "params")
    latest = run_metrics.join(src.select("run_id").distinct(), "run_id", "left_semi").groupBy("run_id", "key").agg(
        F.max_by("value", F.struct("step", "logged_at", "value")).alias("value")
    )
    return src.join(latest, "run_id").join(params, "run_id", "left").select(
        F.col("target").alias("target_experiment"), F.col("run_id").alias("source_run_id"), "key", "value", "params"
    )


def search_leaders(training_runs: DataFrame, fitness: DataFrame, k: int = 5) -> DataFrame:
    """Per experiment, the top ``k`` finished trials by best fitness (earliest run first on ties),
    with weights fitness - min + 1e-6 and the weighted mean of every numeric 'hyp.' setting."""
    runs = training_runs.filter(F.col("status") == "FINISHED").select("run_id", "experiment", "start_time", "params")
    df = runs.join(fitness.select("run_id", "fitness"), "run_id")
    w = Window.partitionBy("experiment").orderBy(F.col("fitness").desc(), "start_time", "run_id")
    top = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    top = top.withColumn("weight", F.col("fitness") - F.min("fitness").over(Window.partitionBy("experiment")) + F.lit(1e-6))
    settings = top.select("experiment", "weight", F.explode("params").alias("param", "_v")).filter(F.col("param").startswith("hyp.")).withColumn(
        "_x", F.col("_v").try_cast("double")
    ).filter(F.col("_x").isNotNull())
    mean = settings.groupBy("experiment", "param").agg((F.sum(F.col("_x") * F.col("weight")) / F.sum("weight")).alias("weighted_mean"))
    leaders = top.groupBy("experiment").agg(
        F.max_by("run_id", F.struct(-F.col("rank"))).alias("best_run"),
        F.max("fitness").alias("best_fitness"),
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "run_id"))), lambda s: s["run_id"]).alias("leaders"),
    )
    return leaders.join(mean, "experiment", "left")


def compare_variants(training_runs: DataFrame, fitness: DataFrame, run_metrics: DataFrame, images: DataFrame, floor: float = 0.0) -> DataFrame:
    """Accuracy and seconds per image per experiment and variant (weights file and input size).

    Each epoch of a run goes through all training and validation ``images`` of its tenant.

    passes is true when every non-null best mAP50-95 of the variant's runs exceeds ``floor``.
    """
    maps = latest_metric_values(run_metrics.filter(F.col("key") == MAP))
    best_map = maps.join(fitness.select("run_id", F.col("step").alias("_best")), "run_id").filter(F.col("step") == F.col("_best")).select(
        "run_id", F.col("value").alias("map50_95")
    )
    runs = training_runs.filter(F.col("status") == "FINISHED").select(
        "run_id", "experiment", F.col("params")["weights"].alias("weights"), F.col("params")["imgsz"].alias("imgsz"),
        (F.unix_micros(F.col("end_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp"))).alias("_us"),
    )
    epochs = maps.groupBy("run_id").agg(F.count(F.lit(1)).alias("_epochs"))
    passed = images.where("split in ('train', 'val')").groupBy(tenant_name(F.col("client"), F.col("usecase")).alias("experiment"))
    passed = passed.agg(F.count(F.lit(1)).alias("_images"))
    df = runs.join(best_map, "run_id", "left").join(epochs, "run_id", "left").join(passed, "experiment", "left")
    return df.groupBy("experiment", "weights", "imgsz").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("map50_95").alias("map50_95"),
        F.avg(F.col("_us") / 1e6 / F.col("_epochs") / F.col("_images")).alias("seconds_per_image"),
        F.coalesce(F.bool_and(F.when(F.col("map50_95").isNotNull(), F.col("map50_95") > floor)), F.lit(True)).alias("passes"),
    )


def best_fitness_steps(run_metrics: DataFrame) -> DataFrame:
    """run_id, best step and its fitness (see ``best_epochs``)."""
    return best_epochs(run_metrics).select("run_id", F.col("best_epoch").alias("step"), "fitness")


def emission_ledger(readings: DataFrame) -> DataFrame:
    """One (timestamp, source, emission, energy, duration) ledger from serving and training readings."""
    return readings.select(
        "reading_id", "timestamp", "source", "project_name", "run_id",
        F.col("emissions").alias("emission"), F.col("energy_consumed").alias("energy"), "duration",
        F.to_date("timestamp").alias("day"),
    )


def daily_emissions(readings: DataFrame) -> DataFrame:
    """Readings, duration, emissions and energy per source and calendar day."""
    return readings.groupBy("source", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("duration").alias("duration"),
        F.sum("emissions").alias("emissions"),
        F.sum("energy_consumed").alias("energy"),
    )
