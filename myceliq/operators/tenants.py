"""Setting up new tenants from existing ones.

All functions take ``pairs`` of (src_client, src_usecase, dst_client, dst_usecase).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.text import slashes, tenant_name
from myceliq.operators.catalog import clone_model_name
from myceliq.operators.runs import production_runs

SOURCE, TARGET = ["src_client", "src_usecase"], ["dst_client", "dst_usecase"]


def clone_summary(pairs: DataFrame, usecases: DataFrame, catalog: DataFrame, training_runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """What each distinct pair's target gets: model name, number of images, Production run and number of its metrics."""
    models = usecases.groupBy(F.col("client").alias("src_client"), F.col("usecase").alias("src_usecase")).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("model_name")).alias("source_model")
    )
    images = catalog.where("is_feedback = 0").groupBy(F.col("client").alias("src_client"), F.col("usecase").alias("src_usecase")).agg(F.count(F.lit(1)).alias("images"))
    metrics = run_metrics.groupBy("run_id").agg(F.count_distinct("key").alias("metrics"))
    production = production_runs(training_runs).select("experiment", "run_id").join(metrics, "run_id", "left")
    both = pairs.distinct().join(models, SOURCE, "left").join(images, SOURCE, "left")
    both = both.withColumn("experiment", tenant_name(F.col("src_client"), F.col("src_usecase"))).join(production, "experiment", "left")
    return both.select(
        F.col("src_client").alias("source_client"), F.col("src_usecase").alias("source_usecase"), F.col("dst_client").alias("client"), F.col("dst_usecase").alias("usecase"),
        "source_model", clone_model_name(F.col("dst_client"), F.col("dst_usecase")).alias("model_name"),
        F.coalesce("images", F.lit(0)).alias("images"), "run_id", F.coalesce("metrics", F.lit(0)).alias("metrics"),
    )


def cloned_catalog_rows(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Catalog rows of the targets: the sources' images without feedback. They have no image_id yet, and their paths still point at the source."""
    rows = catalog.where("is_feedback = 0").withColumnsRenamed({"client": "src_client", "usecase": "src_usecase"}).join(pairs.distinct(), SOURCE)
    new = {"image_id": F.lit(None).cast("long"), "client": F.col("dst_client"), "usecase": F.col("dst_usecase")}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in catalog.columns])


def clone_copy_plan(catalog: DataFrame, summary: DataFrame, model_folder: str) -> DataFrame:
    """(source, target, kind) of the image, label and model files that targets need.

    Files below '/<client>/<usecase>/' go to the same place below the target's folder. Files that lie elsewhere can serve both tenants
    and stay where they are. Models are ``model_folder``/<model name>.pt.
    """
    paths = F.explode(F.map_from_arrays(F.array(F.lit("image"), F.lit("label")), F.array(F.col("path"), slashes(F.col("labelfile"))))).alias("kind", "source")
    files = catalog.where("is_feedback = 0").select(F.col("client").alias("source_client"), F.col("usecase").alias("source_usecase"), paths)
    files = files.join(summary.select("source_client", "source_usecase", "client", "usecase"), ["source_client", "source_usecase"])
    old, new = (F.concat(F.lit("/"), F.col(c), F.lit("/"), F.col(u), F.lit("/")) for c, u in (("source_client", "source_usecase"), ("client", "usecase")))
    place = F.position(old, F.col("source"))
    moved = F.concat(F.substring("source", F.lit(1), place - 1), new, F.substring("source", place + F.length(old), F.length("source")))
    files = files.where(place > 0).select("source", moved.alias("target"), "kind")
    model = [F.concat(F.lit(f"{model_folder.rstrip('/')}/"), F.col(c), F.lit(".pt")).alias(side) for c, side in (("source_model", "source"), ("model_name", "target"))]
    return files.unionAll(summary.where("source_model is not null").select(*model, F.lit("model"))).distinct()


def cloned_runs(summary: DataFrame, training_runs: DataFrame, run_metrics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New rows of training_runs and run_metrics: each source's Production run under the target's experiment, with its latest metrics.

    The run is finished and in Production, with a version above all others of the experiment. Its id follows from the
    source run and the experiment.
    """
    experiment = tenant_name(F.col("client"), F.col("usecase"))
    new = summary.where("run_id is not null").select("run_id", experiment.alias("_experiment"), F.col("model_name").alias("_model")).distinct()
    new = new.withColumn("_run", F.md5(F.concat_ws(" ", "run_id", "_experiment")))
    versions = training_runs.groupBy(F.col("experiment").alias("_experiment")).agg(F.max("model_version").alias("_version"))
    changed = {
        "run_id": F.col("_run"), "experiment": F.col("_experiment"), "model_name": F.col("_model"), "status": F.lit("FINISHED"), "stage": F.lit("Production"),
        "model_version": F.coalesce("_version", F.lit(0)) + 1,
    }
    copied = training_runs.join(new, "run_id").join(versions, "_experiment", "left")
    runs = copied.select(*[changed.get(c, F.col(c)).alias(c) for c in training_runs.columns])
    last = run_metrics.groupBy("run_id", "key").agg(F.max_by(F.struct("step", "value", "logged_at"), F.struct("step", "logged_at", "value")).alias("last"))
    metrics = last.join(new, "run_id").select(F.col("_run").alias("run_id"), "key", "last.*")
    return runs, metrics.select(run_metrics.columns)
