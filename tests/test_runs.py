"""Training runs and pooled models on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from myceliq.operators import predict, runs
from myceliq.plans import runs as jobs
from myceliq.sources.commits import Commits
from myceliq.sources.tables import SCHEMAS, Tables

START = dt.datetime(2026, 5, 1)


def metrics(spark, rows):
    return spark.createDataFrame([(run, key, step, value, START + dt.timedelta(seconds=i)) for i, (run, key, step, value) in enumerate(rows)], SCHEMAS["run_metrics"])


def test_losses_are_averaged_within_an_epoch(spark):
    logged = [("a", "train/box_loss", 0, 4.0), ("a", "train/box_loss", 0, 2.0), ("a", "train/obj_loss", 0, 1.0), ("a", "train/box_loss", 1, 0.5), ("a", "x/lr0", 1, 9.0), ("a", "val/box_loss", 1, 9.0)]
    got = sorted(map(tuple, runs.running_loss(metrics(spark, logged)).collect()))
    assert got == [("a", 0, 3.0, 1.0, None, 4.0), ("a", 1, 0.5, None, None, 0.5)]


def test_variants_are_timed_per_image(spark):
    logged = [("a", key, step, value) for step, value in enumerate((0.5, 0.7)) for key in (runs.MAP, runs.MAP50)]
    run = ("a", "c_u", "FINISHED", START, START + dt.timedelta(seconds=60), None, None, None, {"weights": "s.pt", "imgsz": "640"})
    image = {f.name: None for f in SCHEMAS["image_catalog"].fields}
    images = [image | {"image_id": i, "client": "c", "usecase": "u", "split": split} for i, split in enumerate(("train", "train", "val", None))]
    values = metrics(spark, logged)
    got = runs.compare_variants(
        spark.createDataFrame([run], SCHEMAS["training_runs"]), runs.best_fitness_steps(values), values, spark.createDataFrame(images, SCHEMAS["image_catalog"]), floor=0.6
    ).first()
    assert (got.runs, got.map50_95, got.seconds_per_image, got.passes) == (1, 0.7, 10.0, True)


def test_pooled_models_keep_all_candidates(spark):
    # Two models see the same object; one of them has a very high candidate number and 1,200 objects of its own.
    big = 1 << 30
    rows = [(1, big, "c", "u", "2", 50.0, 50.0, 20.0, 20.0, 0.9, [1.0, 0.0]), (1, 0, "c", "u", None, 51.0, 50.0, 20.0, 20.0, 0.8, [1.0, 0.0])]
    rows += [(1, i, "c", "u", "2", 100.0 * i, 500.0, 20.0, 20.0, 0.5, [0.0, 1.0]) for i in range(1, 1201)]
    got = predict.ensemble(spark.createDataFrame(rows, SCHEMAS["candidates"])).collect()
    assert len(got) == 1201
    first = min(got, key=lambda r: r.det_idx)
    assert (first.cand_idx, first.model, first.model_version, first.cls) == (big, 1, "2", 0)


def test_promoted_models_stay(spark, sf001, tmp_path):
    folder = str(tmp_path / "registry")
    first = jobs.promote_models(spark, sf001, folder=folder)
    chosen = {r.experiment: r.challenger for r in first.where("promote").collect()}
    assert chosen
    store = Commits(spark, folder)
    now = {r.experiment: r.run_id for r in runs.production_runs(store.read("training_runs")).collect()}
    assert chosen.items() <= now.items()
    changed = store.read("training_runs").drop("params").exceptAll(Tables(spark, sf001).training_runs.drop("params"))
    assert changed.count() == len(chosen)
    assert jobs.promote_models(spark, sf001, "again", folder).where(F.col("promote")).count() == 0
