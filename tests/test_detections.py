"""Suppression and matching against plain Python restatements, over whole tables."""

import numpy as np
import pandas as pd
import pytest

from myceliq.plans import predictions


def iou(a, b):
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return 0.0 if union == 0 else inter / union


def greedy(rows, thr, agnostic, max_det):
    rows = sorted(rows, key=lambda r: (-r["conf"], r["cand_idx"], r["cls"]))
    kept = []
    for r in rows:
        box = (r["x1"], r["y1"], r["x2"], r["y2"])
        if any((agnostic or k["cls"] == r["cls"]) and iou(box, (k["x1"], k["y1"], k["x2"], k["y2"])) > thr for k in kept):
            continue
        kept.append(r)
        if len(kept) == max_det:
            break
    return kept


def selected(cands, conf, multi_label):
    cands = cands.drop_duplicates(subset=["image_id", "cand_idx", "client", "usecase", "model_version", "xc", "yc", "w", "h", "obj"])
    out = []
    for r in cands.itertuples(index=False):
        obj = float(r.obj)
        if not obj > conf:
            continue
        scores = [float(s) for s in r.scores]
        choices = range(len(scores)) if multi_label else [int(np.argmax(scores))]
        for c in choices:
            cf = obj * scores[c]
            if cf > conf:
                out.append(dict(image_id=r.image_id, cand_idx=r.cand_idx, cls=c, conf=cf, client=r.client, usecase=r.usecase,
                                x1=r.xc - r.w / 2, y1=r.yc - r.h / 2, x2=r.xc + r.w / 2, y2=r.yc + r.h / 2))
    return pd.DataFrame(out)


@pytest.fixture(scope="module")
def cands(sf001):
    return pd.read_parquet(f"{sf001}/candidates.parquet")


def keyed(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df[cols].itertuples(index=False))


def test_command_line_suppression_matches_greedy(spark, sf001, cands):
    sel = selected(cands, 0.25, False)
    expected = []
    for _, g in sel.groupby("image_id"):
        expected += greedy(g.to_dict("records"), 0.45, False, 1000)
    expected = pd.DataFrame(expected)
    actual = predictions.suppress_boxes(spark, sf001).toPandas()
    cols = ["image_id", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2"]
    assert keyed(actual, cols) == keyed(expected, cols)


def test_serving_suppression_matches_greedy(spark, sf001, cands):
    usecases = pd.read_parquet(f"{sf001}/usecases.parquet")
    served = usecases[usecases.model_name.notna()][["client", "usecase"]].drop_duplicates()
    routed = cands.merge(served, on=["client", "usecase"])
    sel = selected(routed, 0.45, False)
    expected = []
    for _, g in sel.groupby("image_id"):
        for i, r in enumerate(greedy(g.to_dict("records"), 0.25, True, 10000)):
            expected.append({**r, "det_idx": i})
    expected = pd.DataFrame(expected)
    actual = predictions.serving_detections(spark, sf001).toPandas()
    cols = ["image_id", "det_idx", "cls", "conf", "x1", "y1", "x2", "y2"]
    assert keyed(actual, cols) == keyed(expected, cols)
