"""Crop plans against the padding rule restated in plain Python, with boxes past the edges."""

import numpy as np
import pytest

from myceliq.operators import crops
from myceliq.sources.tables import SCHEMAS


def plan(xc, yc, w, h, width, height, gain, pad, square=False):
    if square:
        w = h = max(w, h)
    w, h = w * gain + pad, h * gain + pad
    raw = np.array([xc - w / 2, yc - h / 2, xc + w / 2, yc + h / 2]).astype(int)
    return [int(np.clip(raw[0], 0, width)), int(np.clip(raw[1], 0, height)), int(np.clip(raw[2], 0, width)), int(np.clip(raw[3], 0, height))]


@pytest.fixture(scope="module")
def images(spark):
    rows = [
        (1, "c", "u", "pic one.JPG", "s3://b/pic one.JPG", None, None, 100, 80, "train", None, None, 0, 0, None),
        (2, "c", "u", "b.png", "s3://b/b.png", None, None, 5, 5, "train", None, None, 0, 0, None),
        (3, "c", "u", "n.png", "s3://b/n.png", None, None, None, 5, "train", None, None, 0, 0, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["image_catalog"])


def test_label_crops(spark, images):
    # Boxes made up for the test: inside, past the right edge, on a tiny image, without a size.
    boxes = [(1, 0, 2, 0.5, 0.5, 0.2, 0.25), (1, 1, 0, 0.98, 0.1, 0.3, 0.3), (2, 0, 1, 0.5, 0.5, 1.0, 1.0), (3, 0, 0, 0.5, 0.5, 0.1, 0.1), (1, 2, 0, None, 0.5, 0.1, 0.1)]
    labels = spark.createDataFrame([(*b, None) for b in boxes], SCHEMAS["gt_boxes"])
    got = {(r.image_id, r.label_idx): r for r in crops.label_crops(labels, images).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0)}
    sizes = {1: (100, 80), 2: (5, 5)}
    for (img, idx, cls, xc, yc, w, h) in boxes[:3]:
        W, H = sizes[img]
        r = got[(img, idx)]
        assert [r.x1, r.y1, r.x2, r.y2] == plan(xc * W, yc * H, w * W, h * H, W, H, 1.2, 3)
        assert r.crop_file.startswith(f"classifier/{cls}/c_u_")
    assert got[(1, 0)].crop_file == "classifier/2/c_u_pic one_0.jpg"


def test_detection_crops(spark, images):
    dets = spark.createDataFrame(
        [(1, 0, 10.0, 10.0, 30.0, 20.0, "spore"), (1, 1, 50.0, 40.0, 60.0, 45.0, "spore"), (1, 2, 90.0, 70.0, 120.0, 90.0, "yeast")],
        "image_id long, det_idx int, x1 double, y1 double, x2 double, y2 double, name string",
    )
    for square in (False, True):
        got = {r.det_idx: r for r in crops.detection_crops(dets, images, square=square).collect()}
        for d in dets.collect():
            r = got[d.det_idx]
            want = plan((d.x1 + d.x2) / 2, (d.y1 + d.y2) / 2, d.x2 - d.x1, d.y2 - d.y1, 100, 80, 1.02, 10, square)
            assert [r.x1, r.y1, r.x2, r.y2] == want
        assert got[1].crop_file == "crops/spore/pic one.jpg"
        assert got[0].crop_file == "crops/spore/pic one2.jpg"
        assert got[2].crop_file == "crops/yeast/pic one.jpg"
