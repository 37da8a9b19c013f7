"""Commits over several tables and dataset versions: interrupted, repeated and continued."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from myceliq.operators import versions
from myceliq.plans import catalog, datasets, retraining
from myceliq.sources.commits import Commits
from myceliq.sources.tables import Tables


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_step_that_dies_leaves_the_last_commit(spark, folder, monkeypatch):
    store = Commits(spark, folder)
    store.commit("first", added={"log": spark.range(2)}, replaced={"state": spark.range(3)})
    # The second table of this step cannot be written.
    broken = spark.range(5).select(F.raise_error(F.lit("made up to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up to fail"):
        store.commit("second", added={"log": spark.range(4)}, replaced={"state": broken})
    with monkeypatch.context() as patched:
        patched.setattr(Commits, "_publish", lambda *_: (_ for _ in ()).throw(OSError("made up: lost before the commit")))
        with pytest.raises(OSError):
            store.commit("second", added={"log": spark.range(4)}, replaced={"state": spark.range(5)})
    again = Commits(spark, folder)
    assert not again.done("second")
    assert (again.read("log").count(), again.read("state").count()) == (2, 3)
    for _ in range(2):
        again.commit("second", added={"log": spark.range(4)}, replaced={"state": spark.range(5)})
        assert (again.read("log").count(), again.read("state").count()) == (6, 5)


def test_versions_keep_unchanged_parts_once(spark, folder):
    images = spark.createDataFrame(
        [(1, "a_b", "Ü x", "p/1", "train"), (2, "a_b", "Ü x", "p/2", None), (3, "c", "d", "p/3", "val")],
        "image_id long, client string, usecase string, path string, split string",
    )
    labels = spark.createDataFrame([(1, 0, 0.5), (1, 1, None), (3, 0, 0.25)], "image_id long, label_idx int, xc double")
    store = Commits(spark, folder)
    first = versions.dataset_parts(images, labels, "1")
    versions.store_versions(store, first)
    held = rows(versions.restore_versions(store))
    assert [len(r.labels or []) for r in versions.restore_versions(store).orderBy("image_id").collect()] == [2, 0, 1]
    moved = images.withColumn("path", F.when(F.col("image_id") == 3, "q/3").otherwise(F.col("path")))
    second = versions.dataset_parts(moved, labels.where("label_idx = 0"), "2")
    versions.store_versions(store, second)
    assert store.read("parts").count() == 5  # image 2 is the same in both versions
    assert rows(versions.restore_versions(store).where("tag like '%V-1'")) == held
    files = len(store._files())
    versions.store_versions(store, first.unionByName(second))
    assert len(store._files()) == files
    with pytest.raises(ValueError, match="a_b_Ü x_V-1"):
        versions.store_versions(store, versions.dataset_parts(images.where("image_id = 1"), labels, "1"))
    plan = {(r.client, r.path, r.action) for r in versions.mirror_plan(store, "1", "2").collect()}
    assert plan == {("a_b", "p/1", "replace"), ("c", "p/3", "remove"), ("c", "q/3", "add")}
    assert versions.restore_versions(store, spark.createDataFrame([("none",)], "tag string")).count() == 0


def test_restored_tags_and_mirror_of_the_tables(spark, sf001, folder):
    images = Tables(spark, sf001).image_catalog
    old = images.where("date_time < timestamp_ntz'2026-04-01'").count()
    plan = datasets.dataset_snapshot(spark, sf001, folder)
    assert {r.action for r in plan.select("action").distinct().collect()} == {"add"}
    tag = images.where("date_time is null").select(F.concat_ws("_", "client", "usecase", F.lit("V-2"))).first()[0]
    got = datasets.restore_dataset(spark, sf001, [tag, "unknown"], folder)
    assert got.count() == images.where(F.concat_ws("_", "client", "usecase", F.lit("V-2")) == tag).count()
    assert datasets.restore_dataset(spark, sf001, folder=folder).count() == old


def test_closing_batches_goes_on_from_the_last_commit(spark, sf001, folder):
    t = Tables(spark, sf001)
    before = t.al_batches.count()
    decided = rows(retraining.retrain_decisions(spark, sf001, folder=folder))
    store = Commits(spark, folder)
    trained = retraining.retrain_pending_batch(spark, sf001).count()
    assert store.read("al_batches").count() == before + trained
    report = retraining.batch_close(spark, sf001, folder=folder).collect()
    waiting = (F.col("is_feedback") == 1) & (F.col("is_trained") == 0)
    assert store.read("al_batches").count() == before + trained + len(report)
    assert store.read("image_catalog").where(waiting).count() == t.image_catalog.where(waiting).count() - sum(r.marked for r in report)
    assert store.read("usecases").columns == t.usecases.columns
    assert store.read("usecases").exceptAll(t.usecases).count() <= len(report)
    files = len(store._files())
    assert sorted(retraining.batch_close(spark, sf001, folder=folder).collect()) == sorted(report)
    assert rows(retraining.retrain_decisions(spark, sf001, folder=folder)) == decided
    assert len(store._files()) == files
    later = retraining.batch_close(spark, sf001, now=dt.datetime(2026, 7, 2), folder=folder)
    assert {r.marked for r in later.collect()} == {0}


def test_corrections_are_applied_once(spark, sf001, folder):
    first = catalog.catalog_upsert(spark, sf001, folder)
    assert rows(first) == rows(catalog.catalog_upsert(spark, sf001, folder))
    assert len(Commits(spark, folder)._files()) == 1
