"""Manifests, file copies and cloned tenants on storage."""

import os

from myceliq.plans import datasets, tenants
from myceliq.sources import objects
from myceliq.sources.commits import Commits
from myceliq.sources.tables import Tables
from tests.compare import assert_same_rows, duckdb_result


def written(folder, files):
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)


def test_load_dataset_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        assert_same_rows(datasets.load_dataset(spark, root).toPandas(), duckdb_result(root, datasets.LOAD_DATASET_SQL))


def test_copies_are_made_once(spark, tmp_path):
    top = str(tmp_path)
    written(top, {"from/a é.txt": "one", "from/b": "three", "to/b": "old"})
    plan = [(f"{top}/from/a é.txt", f"file://{top}/to/new/a"), (f"file:{top}/from/b", f"{top}/to/b"), (f"{top}/from/c", f"{top}/to/c"), (None, f"{top}/to/d")]
    plan = spark.createDataFrame(plan + plan[:1], "source string, target string")
    for status in ("copied", "kept"):
        got = sorted((os.path.basename(r.target), r.status, r.bytes) for r in objects.copy_objects(plan).collect())
        assert got == [("a", status, 3), ("b", status, 5), ("c", "missing", None)]
    assert sorted(f for _, _, files in os.walk(f"{top}/to") for f in files if not f.endswith(".crc")) == ["a", "b"]
    with open(f"{top}/to/b", encoding="utf-8") as file:
        assert file.read() == "three"


def test_clone_tenant_commits_all_tables(spark, sf001, odd_dir, tmp_path):
    folder = str(tmp_path / "state")
    first = tenants.clone_tenant(spark, sf001, folder=folder).toPandas()
    assert_same_rows(first, duckdb_result(sf001, tenants.CLONE_TENANT_SQL))
    assert_same_rows(tenants.clone_tenant(spark, odd_dir).toPandas(), duckdb_result(odd_dir, tenants.CLONE_TENANT_SQL))
    store, t = Commits(spark, folder), Tables(spark, sf001)
    catalog = store.read("image_catalog")
    assert catalog.count() == t.image_catalog.count() + first["images"].sum()
    assert catalog.exceptAll(t.image_catalog).where("usecase not like '%_COPY' or image_id is not null").isEmpty()
    assert store.read("run_metrics").count() == t.run_metrics.count() + first["metrics"].sum()
    runs = store.read("training_runs").join(t.training_runs, "run_id", "left_anti")
    assert runs.count() == first["run_id"].count() == runs.where("stage = 'Production' and status = 'FINISHED' and experiment like '%_COPY'").count()
    copies = store.read("file_copies")
    assert copies.where("kind = 'image' and (target not like '%_COPY/%' or source like '%_COPY/%')").isEmpty() and copies.where("kind = 'image'").count() > 0
    assert copies.where("kind = 'model'").count() == first[first["source_model"].notna()][["source_model", "model_name"]].drop_duplicates().shape[0]
    # The next clone goes on from the tables of the first, which stay as they are.
    pair = spark.createDataFrame([(*first.loc[0, ["client", "usecase"]], "new", "plant")], "src_client string, src_usecase string, dst_client string, dst_usecase string")
    for _ in range(2):
        second = tenants.clone_tenant(spark, sf001, pair, folder, step="second").first()
        assert store.read("image_catalog").count() == catalog.count() + second.images
    assert (second.images, second.client) == (first.loc[0, "images"], "new")
