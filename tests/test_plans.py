"""Image size plans and drawing plans against plain Python restatements, with odd sizes."""

import math

import pytest

from myceliq.operators import overlays, standardize
from myceliq.sources.tables import SCHEMAS

# Made-up image sizes: landscape, portrait, tiny, exactly the training size, huge, unsized.
SIZES = [(4032, 3024), (480, 1000), (7, 9), (640, 400), (5000, 5000), (None, 10)]


@pytest.fixture(scope="module")
def images(spark):
    rows = [(i, "c", "u", f"im {i}.jpg", f"p/{i}", None, None, w, h, "train", None, None, 0, 0, None) for i, (w, h) in enumerate(SIZES)]
    return spark.createDataFrame(rows, SCHEMAS["image_catalog"])


def expected(mode, w, h):
    if mode == "serving":
        r = min(1024 / w, 1024 / h)
        return int(w * r), int(h * r), (0, 0, w, h)
    if mode == "training":
        r = 640 / max(w, h)
        return (math.ceil(w * r), math.ceil(h * r), (0, 0, w, h)) if r != 1 else (w, h, (0, 0, w, h))
    if mode == "preview":
        r = 1920 / max(w, h)
        return (int(w * r), int(h * r), (0, 0, w, h)) if r < 1 else (w, h, (0, 0, w, h))
    m = min(w, h)
    return 224, 224, ((w - m) // 2, (h - m) // 2, m, m)


@pytest.mark.parametrize("mode", sorted(standardize.DEFAULT_SIZES))
def test_size_plan(images, mode):
    got = {r.image_id: r for r in standardize.size_plan(images, mode).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    for i, (w, h) in enumerate(SIZES[:5]):
        nw, nh, crop = expected(mode, w, h)
        r = got[i]
        assert (r.new_width, r.new_height) == (nw, nh), (mode, i)
        assert (r.crop_x, r.crop_y, r.crop_w, r.crop_h) == crop


def test_overlay_plan(spark, images):
    dets = spark.createDataFrame(
        [(0, 0, 10.7, 20.2, 30.9, 40.5, 0.876, 3, "spore"), (2, 0, -1.0, 0.0, 6.5, 8.9, 0.5, 25, None), (5, 0, 1.0, 1.0, 2.0, 2.0, 0.9, 0, "x")],
        "image_id long, det_idx int, x1 double, y1 double, x2 double, y2 double, conf double, cls int, name string",
    )
    plain = {r.image_id: r for r in overlays.overlay_plan(dets, images).collect()}
    assert set(plain) == {0, 2}
    assert (plain[0].x1, plain[0].y1, plain[0].x2, plain[0].y2) == (10, 20, 30, 40)
    assert (plain[0].colour, plain[0].line_width, plain[0].label) == ("FF0000", 1, "spore 0.88")
    assert (plain[2].x1, plain[2].label) == (-1, "25 0.50")
    turned = {r.image_id: r for r in overlays.overlay_plan(dets, images, rotate=True, class_colours=["00FF00", "0000FF", "FFFF00"]).collect()}
    assert (turned[0].x1, turned[0].y1, turned[0].x2, turned[0].y2) == (4031 - 30, 3023 - 40, 4031 - 10, 3023 - 20)
    assert (turned[0].colour, turned[2].colour) == ("00FF00", "0000FF")
    assert turned[0].line_width == max(round((4032 + 3024 + 3) / 2 * 0.003), 2) and turned[2].line_width == 2
