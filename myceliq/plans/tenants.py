"""Jobs that set up tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.functions.text import tenant_name
from myceliq.operators import tenants
from myceliq.plans.catalog import PLAN_CLONE_NAMES_SQL
from myceliq.plans.runs import PRODUCTION_RUNS_SQL
from myceliq.sources.commits import opened
from myceliq.sources.tables import Tables

# Reference SQL (DuckDB) stating what clone_tenant returns with its default pairs, over the tables as views.
CLONE_TENANT_SQL = f"""
WITH p AS (SELECT DISTINCT client, usecase, usecase || '_COPY' AS copy FROM usecases),
names AS ({PLAN_CLONE_NAMES_SQL.replace("FROM usecases", "FROM (SELECT DISTINCT client, usecase || '_COPY' AS usecase FROM usecases)")}),
r AS ({PRODUCTION_RUNS_SQL})
SELECT p.client AS source_client, p.usecase AS source_usecase, p.client, p.copy AS usecase,
       (SELECT CASE WHEN count(*) = 1 THEN max(model_name) END FROM usecases u WHERE u.client = p.client AND u.usecase = p.usecase) AS source_model,
       n.new_name AS model_name,
       (SELECT count(*) FROM image_catalog i WHERE i.client = p.client AND i.usecase = p.usecase AND i.is_feedback = 0) AS images,
       r.run_id,
       (SELECT count(DISTINCT key) FROM run_metrics m WHERE m.run_id = r.run_id) AS metrics
FROM p JOIN names n ON n.client = p.client AND n.usecase = p.copy LEFT JOIN r ON r.experiment = p.client || '_' || p.usecase
"""


def clone_tenant(
    spark: SparkSession, root: str, pairs: DataFrame | None = None, folder: str | None = None, step: str = "clone", model_folder: str = "models"
) -> DataFrame:
    """Set up tenants from existing ones and return what each got; by default every tenant is copied to '<usecase>_COPY'.

    One commit to ``folder`` holds all of it: the next image_catalog, usecases, training_runs and run_metrics, the serving ``routes`` and the
    ``file_copies`` that ``sources.objects.copy_objects`` carries out. Models are copied and routed only where the source has one. A ``step``
    that was committed before only reports what it did then.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "tenants")
    if not store.done(step):
        catalog, usecases, runs, metrics = (store.read(name, getattr(t, name)) for name in ("image_catalog", "usecases", "training_runs", "run_metrics"))
        if pairs is None:
            pairs = usecases.select(
                F.col("client").alias("src_client"), F.col("usecase").alias("src_usecase"),
                F.col("client").alias("dst_client"), F.concat("usecase", F.lit("_COPY")).alias("dst_usecase"),
            )
        summary = materialize(tenants.clone_summary(pairs, usecases, catalog, runs, metrics))
        served = summary.where("source_model is not null").select("client", "usecase", "model_name").distinct()
        renamed = usecases.join(served.withColumnRenamed("model_name", "_new"), ["client", "usecase"], "left")
        new_runs, new_metrics = tenants.cloned_runs(summary, runs, metrics)
        new = {"image_catalog": tenants.cloned_catalog_rows(catalog, pairs), "training_runs": new_runs, "run_metrics": new_metrics}
        # Tables that the folder doesn't have yet start as a copy of the input.
        begun = {name: getattr(t, name).unionByName(rows) for name, rows in new.items() if not store.has(name)}
        added = {name: rows for name, rows in new.items() if name not in begun}
        added["routes"] = served.select(tenant_name(F.col("client"), F.col("usecase")).alias("name"), F.col("model_name").alias("model"))
        added["file_copies"] = tenants.clone_copy_plan(catalog, summary, model_folder)
        added["clones"] = summary.withColumn("step", F.lit(step))
        begun["usecases"] = renamed.withColumn("model_name", F.coalesce("_new", "model_name")).select(usecases.columns)
        store.commit(step, added=added, replaced=begun)
    return store.read("clones").where(F.col("step") == step).drop("step")
