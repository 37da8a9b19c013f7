"""Changes in the store that follow from copying corrected files."""

from myceliq.operators import catalog
from myceliq.plans import datasets


def test_only_unused_feedback_files_go(spark):
    routes = spark.createDataFrame(
        [
            (1, "c/u/feedback/images/a.png", "s3://b/in/old.png", "c/u/feedback/labels/a.txt", None),
            (2, "c/u/feedback/images/a.png", "s3://b/in/a.png", "c/u/feedback/labels/a.txt", "s3://b/in/a.txt"),
            (3, "c/u/feedback/images/same.png", "s3://b/c/u/feedback/images/same.png", None, None),
        ],
        "event_id long, image_dst string, image_src string, label_dst string, label_src string",
    )
    files = "path string, labelfile string"
    before = spark.createDataFrame([("s3://b/c/u/feedback/images/a.png", "s3://b/c/u/feedback\\labels/was.txt"), ("s3://b/c/u/feedback/images/used.png", None), ("s3://b/c/u/images/z.png", None), (None, None)], files)
    after = spark.createDataFrame([("s3://b/in/a.png", "s3://b/in/a.txt"), ("s3://b/c/u/feedback/images/used.png", None)], files)
    got = {r.target: (r.source, r.action) for r in catalog.mirror_changes(routes, before, after).collect()}
    assert got == {
        "c/u/feedback/images/a.png": ("s3://b/in/a.png", "replace"),
        "c/u/feedback/labels/a.txt": ("s3://b/in/a.txt", "add"),
        "c/u/feedback/labels/was.txt": (None, "remove"),
    }


def test_each_file_changes_once(spark, odd_dir):
    changes = datasets.manifest_diff(spark, odd_dir)
    assert 0 < changes.count() == changes.select("target").distinct().count()
