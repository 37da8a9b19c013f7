"""Detections of images that two tenants share, and label corrections in the next training set."""

from myceliq.operators import predict
from myceliq.plans import datasets
from myceliq.sources.tables import SCHEMAS


def table(spark, name, rows):
    columns = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SCHEMAS[name])


def test_detections_are_named_by_their_own_tenant(spark):
    box = dict(image_id=1, usecase="u", yc=10.0, w=8.0, h=8.0, obj=1.0, scores=[0.9])
    candidates = table(spark, "candidates", [dict(box, cand_idx=0, client="a", xc=10.0), dict(box, cand_idx=1, client="b", xc=90.0)])
    usecases = table(spark, "usecases", [dict(client=c, usecase="u", model_name="m") for c in "ab"])
    classes = table(spark, "usecase_classes", [dict(client=c, usecase="u", id_class=10, order_class=0, class_name=f"of {c}") for c in "ab"])
    images = table(spark, "image_catalog", [dict(image_id=1, width=100, height=20)])
    dets = predict.serving_detections(candidates, usecases, classes)
    assert {(r.x1, r.name) for r in dets.collect()} == {(6.0, "of a"), (86.0, "of b")}
    (record,) = predict.prediction_records(predict.route_requests(candidates, usecases), images, dets).collect()
    assert record.count_detection == {"of a": 1, "of b": 1} and len(record.result) == 2


def test_corrections_replace_labels_and_background_images_stay(spark):
    image = dict(client="c", usecase="u", split="train")
    images = table(spark, "image_catalog", [dict(image, image_id=i) for i in (1, 2, 3, 4)] + [dict(image, image_id=5, split=None)])
    label = dict(cls=0, xc=0.5, yc=0.5, w=0.1, h=0.1)
    labels = table(spark, "gt_boxes", [dict(label, image_id=i, label_idx=k) for i in (1, 2, 3, 5) for k in (1, 0)])
    corrections = spark.createDataFrame([(1, "0 0.2 0.2 0.1 0.1"), (2, "")], "image_id long, body string")
    classes = table(spark, "usecase_classes", [dict(client="c", usecase="u", id_class=10, order_class=0, class_name="x")])
    rows = datasets.training_rows(datasets.merged_labels(images, labels, corrections), classes).collect()
    assert sorted((r.image_id, r.label_idx, r.xc, r.source) for r in rows) == [
        (1, 0, 0.2, "feedback"), (2, None, None, "feedback"), (3, 0, 0.5, "base"), (4, None, None, "base"),
    ]
