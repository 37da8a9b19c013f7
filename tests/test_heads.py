"""Head decoding, test-time view merging and copy plans against plain restatements."""

import numpy as np
import pytest

from myceliq.operators import catalog, heads


def sig(v):
    return 1 / (1 + np.exp(-v))


def test_decode_head(spark):
    rng = np.random.default_rng(0)
    # Made-up head of two layers: (stride, ny, nx, anchors in pixels).
    layers = [(8, 2, 3, [(10.0, 13.0), (16.0, 30.0)]), (16, 1, 2, [(30.0, 61.0), (62.0, 45.0)])]
    layer_rows = [(i, s, ny, nx, [{"w": w, "h": h} for w, h in a]) for i, (s, ny, nx, a) in enumerate(layers)]
    ldf = spark.createDataFrame(layer_rows, "layer int, stride int, ny int, nx int, anchors array<struct<w:double,h:double>>")
    rows, want = [], {}
    offset = 0
    for i, (s, ny, nx, a) in enumerate(layers):
        for k in range(len(a)):
            for gy in range(ny):
                for gx in range(nx):
                    raw = rng.normal(size=8)
                    rows.append((7, i, k, gy, gx, [float(v) for v in raw]))
                    idx = offset + (k * ny + gy) * nx + gx
                    p = sig(raw)
                    want[idx] = ((p[0] * 2 - 0.5 + gx) * s, (p[1] * 2 - 0.5 + gy) * s, (p[2] * 2) ** 2 * a[k][0], (p[3] * 2) ** 2 * a[k][1], p[4], list(p[5:]))
        offset += len(a) * ny * nx
    head = spark.createDataFrame(rows, "image_id long, layer int, anchor int, gy int, gx int, raw array<double>")
    got = {r.cand_idx: r for r in heads.decode_head(head, ldf).collect()}
    assert sorted(got) == list(range(offset))
    for idx, (xc, yc, w, h, obj, scores) in want.items():
        r = got[idx]
        assert (r.xc, r.yc, r.w, r.h, r.obj) == pytest.approx((xc, yc, w, h, obj), rel=1e-12)
        assert r.scores == pytest.approx(scores, rel=1e-12)


def test_merge_augmented(spark):
    # Made-up views of one 64 x 48 input: 21 candidates per view (one unit per layer part).
    rows = []
    views = [(0, 1.0, None), (1, 0.83, "lr"), (2, 0.67, None)]
    for v, s, f in views:
        for i in range(21):
            rows.append((1, v, s, f, 64.0, 48.0, i, float(i + 1), float(2 * i + 1), 3.0, 4.0, 0.5, [0.1]))
    df = spark.createDataFrame(rows, "image_id long, view int, scale double, flip string, in_w double, in_h double, cand_idx int, xc double, yc double, w double, h double, obj double, scores array<double>")
    got = heads.merge_augmented(df).orderBy("cand_idx").collect()
    want = []
    for v, s, f in views:
        for i in range(21):
            if v == 0 and i >= 20:
                continue
            if v == 2 and i < 16:
                continue
            x, y = (i + 1) / s, (2 * i + 1) / s
            if f == "lr":
                x = 64.0 - x
            want.append((x, y, 3.0 / s, 4.0 / s))
    assert [r.cand_idx for r in got] == list(range(len(want)))
    for r, w in zip(got, want):
        assert (r.xc, r.yc, r.w, r.h) == pytest.approx(w)


def test_copy_plan(spark):
    listing = spark.createDataFrame([("s3://a/feedback/x.jpg",), ("s3://a/feedback/sub/y.jpg",), ("s3://a/other/z.jpg",)], "path string")
    got = sorted(tuple(r) for r in catalog.copy_plan(listing, "s3://a/feedback/", "s3://b/train/").collect())
    assert got == [("s3://a/feedback/sub/y.jpg", "s3://b/train/sub/y.jpg"), ("s3://a/feedback/x.jpg", "s3://b/train/x.jpg")]


def test_score_images_with_a_supplied_model(spark):
    from myceliq.operators import scoring

    # A made-up model: one candidate per 4 bytes of content, at a position set by the byte values.
    def load_model():
        def model(contents):
            return [[(float(b[i]), float(b[i + 1]), 2.0, 3.0, 0.5, [0.25, 0.75]) for i in range(0, len(b) - 1, 4)] for b in contents]

        return model

    routed = spark.createDataFrame(
        [(1, "c", "u", "v1", bytes([1, 2, 3, 4, 5, 6, 7, 8])), (2, "c", "u", None, bytes([9, 9])), (3, "d", "u", "v2", b"")],
        "image_id long, client string, usecase string, model_version string, content binary",
    )
    got = sorted((r.image_id, r.cand_idx, r.xc, r.yc, r.model_version) for r in scoring.score_images(routed, load_model).collect())
    assert got == [(1, 0, 1.0, 2.0, "v1"), (1, 1, 5.0, 6.0, "v1"), (2, 0, 9.0, 9.0, None)]
