"""Training-run and registry jobs, and the emission report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.operators import runs
from myceliq.sources.commits import opened
from myceliq.sources.tables import Tables


# Reference SQL (DuckDB) stating what best_epochs returns, over the tables as views.
BEST_EPOCHS_SQL = """
WITH v AS (
  SELECT run_id, key, step, arg_max(value, (logged_at, value)) AS value
  FROM run_metrics WHERE key IN ('metrics/mAP_0.5', 'metrics/mAP_0.5:0.95') GROUP BY ALL
), f AS (
  SELECT run_id, step, 0.1 * max(value) FILTER (WHERE key = 'metrics/mAP_0.5')
                       + 0.9 * max(value) FILTER (WHERE key = 'metrics/mAP_0.5:0.95') AS fitness
  FROM v GROUP BY run_id, step
)
SELECT run_id, CAST(arg_max(step, (fitness, step)) AS INTEGER) AS best_epoch, max(fitness) AS fitness, CAST(count(*) AS BIGINT) AS epochs
FROM f WHERE fitness IS NOT NULL AND NOT isnan(fitness) GROUP BY run_id
"""


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the epoch with the best fitness."""
    return runs.best_epochs(Tables(spark, root).run_metrics)


# Reference SQL (DuckDB) stating what early_stop returns, over the tables as views.
EARLY_STOP_SQL = """
WITH v AS (
  SELECT run_id, key, step, arg_max(value, (logged_at, value)) AS value
  FROM run_metrics WHERE key IN ('metrics/mAP_0.5', 'metrics/mAP_0.5:0.95') GROUP BY ALL
), f AS (
  SELECT run_id, step, 0.1 * max(value) FILTER (WHERE key = 'metrics/mAP_0.5')
                       + 0.9 * max(value) FILTER (WHERE key = 'metrics/mAP_0.5:0.95') AS fitness
  FROM v GROUP BY run_id, step
), g AS (SELECT * FROM f WHERE fitness IS NOT NULL AND NOT isnan(fitness)),
p AS (
  SELECT run_id, step, fitness,
         max(fitness) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM g
), r AS (
  SELECT run_id, step,
         max(CASE WHEN before_max IS NULL OR fitness >= before_max THEN step END)
           OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM p
)
SELECT run_id, CAST(count(*) AS BIGINT) AS epochs, CAST(min(step) FILTER (WHERE step - best >= 100) AS INTEGER) AS stop_epoch
FROM r GROUP BY run_id
"""


def early_stop(spark: SparkSession, root: str, patience: int = 100) -> DataFrame:
    """Per run, the epoch at which training would stop."""
    return runs.early_stop(Tables(spark, root).run_metrics, patience)


def running_loss(spark: SparkSession, root: str) -> DataFrame:
    """Running mean of each training loss and their sum."""
    return runs.running_loss(Tables(spark, root).run_metrics)


# Reference SQL (DuckDB) stating what production_runs returns, over the tables as views.
PRODUCTION_RUNS_SQL = """
SELECT experiment, arg_max(run_id, (model_version, start_time, run_id)) AS run_id,
       arg_max(model_name, (model_version, start_time, run_id)) AS model_name,
       arg_max(model_version, (model_version, start_time, run_id)) AS model_version,
       arg_max(end_time, (model_version, start_time, run_id)) AS end_time
FROM training_runs WHERE stage = 'Production' GROUP BY experiment
"""


def production_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run behind each experiment's Production model."""
    return runs.production_runs(Tables(spark, root).training_runs)


# Reference SQL (DuckDB) stating what update_models returns, over the tables as views.
UPDATE_MODELS_SQL = f"""
WITH p AS ({PRODUCTION_RUNS_SQL})
SELECT u.idusecases, u.client, u.usecase,
       CASE WHEN p.model_version IS NOT NULL THEN CAST(p.model_version AS VARCHAR) ELSE u.model_version END AS model_version,
       CASE WHEN p.model_version IS NOT NULL THEN coalesce(p.end_time, u.model_date) ELSE u.model_date END AS model_date,
       u.model_name
FROM usecases u LEFT JOIN p ON u.client || '_' || u.usecase = p.experiment
"""


def update_models(spark: SparkSession, root: str) -> DataFrame:
    """usecases with serving versions and dates from the newest Production models."""
    t = Tables(spark, root)
    return runs.update_models(t.usecases, runs.production_runs(t.training_runs))


# Reference SQL (DuckDB) stating what route_table_refresh returns, over the tables as views.
ROUTE_TABLE_REFRESH_SQL = f"""
WITH p AS ({PRODUCTION_RUNS_SQL}), routes AS (
  SELECT client || '_' || usecase AS name, model_name AS model, 1 AS r FROM usecases WHERE model_name IS NOT NULL
  UNION ALL
  SELECT experiment, model_name, 0 FROM p WHERE model_name IS NOT NULL
)
SELECT name, arg_min(model, (r, model)) AS model, CASE WHEN min(r) = 0 THEN 'registry' ELSE 'catalog' END AS origin
FROM routes GROUP BY name
"""


def route_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The serving route table rebuilt from the catalog and the registry."""
    t = Tables(spark, root)
    return runs.route_table(t.usecases, runs.production_runs(t.training_runs))


def clone_runs(spark: SparkSession, root: str) -> DataFrame:
    """Production run metrics and parameters copied to '<experiment>_COPY'."""
    t = Tables(spark, root)
    return runs.clone_runs(t.training_runs, t.run_metrics)


def search_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Best trials per experiment and the fitness-weighted mean of their hyperparameters."""
    t = Tables(spark, root)
    return runs.search_leaders(t.training_runs, runs.best_epochs(t.run_metrics), k)


def compare_variants(spark: SparkSession, root: str, floor: float = 0.0) -> DataFrame:
    """Accuracy and seconds per image per weights file and input size."""
    t = Tables(spark, root)
    return runs.compare_variants(t.training_runs, runs.best_fitness_steps(t.run_metrics), t.run_metrics, t.image_catalog, floor)


# Reference SQL (DuckDB) stating what emission_daily_report returns, over the tables as views.
EMISSION_DAILY_REPORT_SQL = """
SELECT source, CAST("timestamp" AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       sum(duration) AS duration, sum(emissions) AS emissions, sum(energy_consumed) AS energy
FROM emission_log GROUP BY ALL
"""


def emission_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings, duration, carbon and energy per source and calendar day."""
    return runs.daily_emissions(Tables(spark, root).emission_log)


# Reference SQL (DuckDB) stating what training_footprint returns, over the tables as views.
TRAINING_FOOTPRINT_SQL = f"""
WITH b AS ({BEST_EPOCHS_SQL}), e AS (
  SELECT run_id, count(*) AS readings, sum(duration) AS duration, sum(emissions) AS emissions, sum(energy_consumed) AS energy
  FROM emission_log WHERE run_id IS NOT NULL GROUP BY run_id
)
SELECT e.run_id, r.experiment, r.status, e.readings, e.duration, e.emissions, e.energy, b.fitness
FROM e LEFT JOIN training_runs r USING (run_id) LEFT JOIN b USING (run_id)
"""


def training_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Energy, carbon and best accuracy of every metered training run."""
    t = Tables(spark, root)
    return runs.training_footprint(t.emission_log, t.training_runs, t.run_metrics)


# Reference SQL (DuckDB) stating what promote_models returns, over the tables as views.
PROMOTE_MODELS_SQL = f"""
WITH b AS ({BEST_EPOCHS_SQL}), p AS ({PRODUCTION_RUNS_SQL}), c AS (
  SELECT experiment, arg_max(run_id, (start_time, run_id)) AS challenger FROM training_runs WHERE status = 'FINISHED' GROUP BY experiment
)
SELECT c.experiment, c.challenger, p.run_id AS production, bc.fitness AS challenger_fitness, bp.fitness AS production_fitness,
       c.challenger IS DISTINCT FROM p.run_id AND bc.fitness IS NOT NULL AND coalesce(bp.fitness < bc.fitness, true) AS promote
FROM c LEFT JOIN p USING (experiment) LEFT JOIN b bc ON bc.run_id = c.challenger LEFT JOIN b bp ON bp.run_id = p.run_id
"""


def promote_models(spark: SparkSession, root: str, step: str = "promote", folder: str | None = None) -> DataFrame:
    """Decide per experiment whether its newest model replaces the one in Production, and commit the next registry to ``folder``.

    A ``step`` that was committed before only reports what it decided then.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "registry")
    if not store.done(step):
        registry = store.read("training_runs", t.training_runs)
        decided = materialize(runs.promotions(registry, t.run_metrics))
        store.commit(step, added={"promotions": decided.withColumn("step", F.lit(step))}, replaced={"training_runs": runs.promoted_registry(registry, decided)})
    return store.read("promotions").where(F.col("step") == step).drop("step")
