"""Polygon filling, overlap resolution and pixel IoU against per-pixel brute force."""

import numpy as np
import pytest
from pyspark.sql import types as T

from myceliq.operators import masks
from myceliq.plans import masks as mask_jobs
from myceliq.sources.tables import SCHEMAS

W, H = 40, 30

# Small polygons built for the test, in normalized coordinates of a 40 x 30 image.
POLYGONS = {
    0: [(0.1, 0.1), (0.5, 0.1), (0.5, 0.5), (0.1, 0.5)],  # square
    1: [(0.2, 0.2), (0.9, 0.2), (0.9, 0.9), (0.6, 0.9), (0.6, 0.5), (0.2, 0.5)],  # concave L
    2: [(0.3, 0.3), (0.45, 0.3), (0.45, 0.42), (0.3, 0.42)],  # small, inside both above
    3: [(0.0, 0.6), (0.3, 0.95), (0.3, 0.6), (0.0, 0.95)],  # self-crossing bow tie
    4: [(-0.2, -0.1), (0.15, -0.1), (0.15, 0.2), (-0.2, 0.2)],  # past the top-left edge
    5: [(0.8, 0.7), (1.3, 0.7), (1.05, 1.4)],  # past the bottom-right edge
    6: [(0.5, 0.5), (0.7, 0.5), (0.9, 0.5)],  # collinear, no area
    7: [(0.1, 0.1), (0.2, 0.2)],  # too few points
    8: [(0.61, 0.1), (0.63, 0.1), (0.63, 0.11), (0.61, 0.11)],  # smaller than a pixel
    9: [(0.2, 0.6), (0.2, 0.6), (0.28, 0.75), (0.12, 0.75)],  # repeated vertex
}


def inside(poly_px, px, py):
    hit = False
    n = len(poly_px)
    for i in range(n):
        (x0, y0), (x1, y1) = poly_px[i], poly_px[(i + 1) % n]
        if (y0 > py) != (y1 > py) and px < x0 + (py - y0) * (x1 - x0) / (y1 - y0):
            hit = not hit
    return hit


def brute_mask(poly):
    pts = [(int(x * W), int(y * H)) for x, y in poly]
    m = np.zeros((H, W), dtype=bool)
    if len(pts) < 3:
        return m
    for y in range(H):
        for x in range(W):
            m[y, x] = inside(pts, x + 0.5, y + 0.5)
    return m


def runs_to_masks(rows):
    out = {}
    for r in rows:
        m = out.setdefault(r["label_idx"], np.zeros((H, W), dtype=bool))
        assert not m[r["y"], r["x_start"] : r["x_end"]].any(), "runs of one mask overlap"
        m[r["y"], r["x_start"] : r["x_end"]] = True
    return out


@pytest.fixture(scope="module")
def tables(spark):
    boxes = [
        (1, idx, idx % 3, 0.5, 0.5, 0.1, 0.1, [{"x": x, "y": y} for x, y in poly]) for idx, poly in POLYGONS.items()
    ]
    boxes.append((1, 20, 0, 0.5, 0.5, 0.2, 0.2, None))  # box label without a polygon
    boxes.append((2, 0, 0, 0.5, 0.5, 0.2, 0.2, [{"x": 0.1, "y": 0.1}, {"x": 0.9, "y": 0.1}, {"x": 0.5, "y": 0.9}]))
    labels = spark.createDataFrame(boxes, SCHEMAS["gt_boxes"])
    catalog = SCHEMAS["image_catalog"]
    images = spark.createDataFrame(
        [(1, "c", "u", "a.jpg", "p/a.jpg", None, None, W, H, "train", None, None, 0, 0, None),
         (2, "c", "u", "b.jpg", "p/b.jpg", None, None, None, H, "train", None, None, 0, 0, None)],
        catalog,
    )
    return labels, images


def test_rasterize_matches_brute_force(tables):
    labels, images = tables
    runs = masks.rasterize(masks.pixel_polygons(labels, images)).filter("image_id = 1").collect()
    got = runs_to_masks([r.asDict() for r in runs])
    for idx, poly in POLYGONS.items():
        want = brute_mask(poly)
        have = got.get(idx, np.zeros((H, W), dtype=bool))
        assert (have == want).all(), (idx, np.argwhere(have != want)[:5])
    assert 20 not in got and 7 not in got


def test_image_without_size_has_no_runs(tables):
    labels, images = tables
    assert masks.rasterize(masks.pixel_polygons(labels, images)).filter("image_id = 2").count() == 0


def test_resolve_overlaps_smaller_wins(tables):
    labels, images = tables
    runs = masks.rasterize(masks.pixel_polygons(labels, images))
    visible = masks.resolve_overlaps(runs).collect()
    numbered = {r["label_idx"]: r["obj"] for r in masks.number_by_area(runs).collect()}
    brute = {idx: brute_mask(poly) for idx, poly in POLYGONS.items()}
    brute = {k: v for k, v in brute.items() if v.any()}
    order = sorted(brute, key=lambda k: (-brute[k].sum(), k))
    assert {k: i + 1 for i, k in enumerate(order)} == numbered
    want = np.zeros((H, W), dtype=int)
    for k in order:
        want[brute[k]] = numbered[k]
    have = np.zeros((H, W), dtype=int)
    for r in visible:
        assert r["obj"] == numbered[r["label_idx"]]
        assert (have[r["y"], r["x_start"] : r["x_end"]] == 0).all()
        have[r["y"], r["x_start"] : r["x_end"]] = r["obj"]
    assert (have == want).all()


def test_overlaps_are_painted_many_image_rows_at_once(spark):
    rng = np.random.default_rng(4)
    runs = [(i % 3, i % 40, y, int(x), int(x + w)) for i in range(120) for y in range(3) for x, w in [rng.integers(1, 30, 2)]]
    runs = list({r[:3]: r for r in runs}.values())
    areas = {}
    for image, label, _, x0, x1 in runs:
        areas[image, label] = areas.get((image, label), 0) + x1 - x0
    want = {}
    for image, label, y, x0, x1 in sorted(runs, key=lambda r: (-areas[r[:2]], r[1])):
        want |= {(image, y, x): label for x in range(x0, x1)}
    frame = spark.createDataFrame(runs, "image_id long, label_idx int, y int, x_start int, x_end int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        shown = masks.resolve_overlaps(frame).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pixels = [((r.image_id, r.y, x), r.label_idx) for r in shown for x in range(r.x_start, r.x_end)]
    assert len(pixels) == len(want) and dict(pixels) == want
    ends = {(r.image_id, r.y, r.x_end, r.obj) for r in shown}
    assert not any((r.image_id, r.y, r.x_start, r.obj) in ends for r in shown)


def test_spans_on_each_other_take_no_work_per_pair():
    # 200,000 spans around one place have 40 billion pairs.
    n = 200_000
    last = masks._highest(np.arange(n), 2 * n - np.arange(n), 2 * n)
    assert (last == np.r_[np.arange(n), np.arange(n)[::-1]]).all()


def test_pixel_iou_matches_brute_force(tables):
    labels, images = tables
    runs = masks.rasterize(masks.pixel_polygons(labels, images)).filter("image_id = 1")
    pairs = {(r["a_label"], r["b_label"]): r for r in masks.mask_overlap_join(runs, runs, tile=8).collect()}
    brute = {idx: brute_mask(poly) for idx, poly in POLYGONS.items()}
    for a, ma in brute.items():
        for b, mb in brute.items():
            inter = int((ma & mb).sum())
            if inter == 0:
                assert (a, b) not in pairs
                continue
            r = pairs[(a, b)]
            union = int((ma | mb).sum())
            assert (r["inter"], r["union"]) == (inter, union)
            assert r["iou"] == pytest.approx(inter / union)


def test_mask_jobs_run_on_odd_tables(spark, odd_dir):
    runs = mask_jobs.rasterize_polygons(spark, odd_dir)
    assert runs.filter("x_start >= x_end or x_start < 0").count() == 0
    pairs = mask_jobs.mask_overlap_join(spark, odd_dir)
    assert pairs.filter("iou <= 0 or iou > 1 or a_label >= b_label").count() == 0
    visible = mask_jobs.resolve_mask_overlaps(spark, odd_dir)
    assert visible.filter("visible > area").count() == 0
    assert T.IntegerType() == visible.schema["obj"].dataType


def test_assemble_masks_matches_numpy(spark):
    rng = np.random.default_rng(2)
    c, mh, mw = 3, 6, 8
    proto = rng.normal(size=(c, mh, mw)).astype(np.float32)
    # Made-up detections on a 64 x 48 input: one box cut mid-cell, one covering all, one empty.
    dets = [(0, [2.0, -1.0, 0.5], 5.0, 3.0, 41.0, 30.5), (1, [-0.5, 1.5, 1.0], 0.0, 0.0, 64.0, 48.0), (2, [1.0, 1.0, 1.0], 10.0, 10.0, 10.0, 20.0)]
    ddf = spark.createDataFrame(
        [(1, i, [float(v) for v in cf], x1, y1, x2, y2, 64.0, 48.0) for i, cf, x1, y1, x2, y2 in dets],
        "image_id long, det_idx int, coef array<double>, x1 double, y1 double, x2 double, y2 double, in_w double, in_h double",
    )
    pdf = spark.createDataFrame([(1, c, mh, mw, [float(v) for v in proto.ravel()])], "image_id long, c int, mh int, mw int, proto array<double>")
    got = {}
    for r in masks.assemble_masks(ddf, pdf).collect():
        m = got.setdefault(r.det_idx, np.zeros((mh, mw), dtype=bool))
        m[r.y, r.x_start : r.x_end] = True
    for i, cf, x1, y1, x2, y2 in dets:
        prob = 1 / (1 + np.exp(-(np.asarray(cf, dtype=np.float32) @ proto.reshape(c, -1)))).reshape(mh, mw)
        bx1, bx2, by1, by2 = x1 * mw / 64, x2 * mw / 64, y1 * mh / 48, y2 * mh / 48
        want = np.zeros((mh, mw), dtype=bool)
        for y in range(mh):
            for x in range(mw):
                want[y, x] = prob[y, x] > 0.5 and bx1 <= x < bx2 and by1 <= y < by2
        assert (got.get(i, np.zeros((mh, mw), dtype=bool)) == want).all(), i
    assert 2 not in got
