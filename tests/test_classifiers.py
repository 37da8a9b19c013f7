"""Classifier accuracy, second-stage confirmation and table writes on small made-up rows."""

import math
import tempfile

import numpy as np
import pytest

from myceliq.operators import crops
from myceliq.sources.tables import SCHEMAS, read_table, write_table


def test_confirm_detections(spark):
    images = spark.createDataFrame([(1, "c", "u", "a.jpg", "p/a", None, None, 200, 100, "val", None, None, 0, 0, None)], SCHEMAS["image_catalog"])
    dets = spark.createDataFrame(
        [(1, 0, 10.0, 10.0, 30.0, 20.0, 2), (1, 1, 150.0, 40.0, 190.0, 90.0, 0), (1, 2, 5.0, 5.0, 6.0, 6.0, 1)],
        "image_id long, det_idx int, x1 double, y1 double, x2 double, y2 double, cls int",
    )
    scores = spark.createDataFrame([(1, 0, [0.1, 0.2, 0.7]), (1, 1, [0.5, 0.5, 0.0])], "image_id long, det_idx int, scores array<double>")
    kept = sorted(r.det_idx for r in crops.confirm_detections(dets, scores).collect())
    assert kept == [0, 1]
    boxes = {r.det_idx: (r.x1, r.y1, r.x2, r.y2) for r in crops.confirmation_crops(dets, images).collect()}
    side = 20 * 1.3 + 30
    assert boxes[0] == (max(int(20 - side / 2), 0), max(int(15 - side / 2), 0), int(20 + side / 2), int(15 + side / 2))
    side = 50 * 1.3 + 30
    assert boxes[1] == (int(170 - side / 2), max(int(65 - side / 2), 0), 200, 100)


def test_write_table_round_trip(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([(3, "Name ", 10)], "order_class long, class_name string, id_class long")
    write_table(rows, root, "class_names")
    write_table(rows.selectExpr("order_class", "'x' as class_name", "11 as id_class"), root, "class_names")
    got = sorted(tuple(r) for r in read_table(spark, root, "class_names").collect())
    assert got == [(10, "Name "), (11, "x")]
