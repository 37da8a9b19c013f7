"""Jobs over raw model outputs against plain Python on the test tables."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from myceliq.operators import predict
from myceliq.plans import detectors, predictions
from myceliq.sources.tables import Tables


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_merged_views(spark, folder):
    cells = table(folder, "detector_outputs")
    cells = cells[cells.stage == "decoded"].drop_duplicates(["image_id", "view", "layer", "anchor", "gy", "gx"])
    want = defaultdict(list)
    for r in cells.sort_values(["view", "layer", "anchor", "gy", "gx"]).itertuples():
        if (r.view, r.layer) in ((0, 2), (2, 0)):
            continue
        x, y = r.xc / r.scale, r.yc / r.scale
        want[r.image_id].append((r.input_width - x if r.flip == "lr" else x, r.input_height - y if r.flip == "ud" else y, r.w / r.scale, r.h / r.scale, r.obj))
    got = detectors.merge_augmented(spark, folder).toPandas().sort_values(["image_id", "cand_idx"])
    assert set(got.image_id) == set(want)
    for image, rows in got.groupby("image_id"):
        assert list(rows.cand_idx) == list(range(len(want[image])))
        np.testing.assert_allclose(rows[["xc", "yc", "w", "h", "obj"]].to_numpy(float), np.array(want[image], float))


def test_classifier_accuracy(spark, folder):
    crops = table(folder, "crop_scores").dropna(subset=["cls"]).drop_duplicates(["classifier", "crop_id"])
    want = defaultdict(list)
    for r in crops.itertuples():
        logits, truth = np.asarray(r.logits, float), int(r.cls)
        order = sorted(range(len(logits)), key=lambda c: (-logits[c], c))
        figures = (order[0] == truth, truth in order[:5], math.log(np.exp(logits - logits.max()).sum()) + logits.max() - logits[truth])
        want[r.classifier, truth].append(figures)
        want[r.classifier, -1].append(figures)
    got = {(r.classifier, r.truth): (r.top1, r.top5, r.loss, r.samples) for r in detectors.classification_accuracy(spark, folder).collect()}
    assert set(got) == set(want)
    for key, figures in want.items():
        np.testing.assert_allclose(got[key], (*np.mean(np.array(figures, float), axis=0), len(figures)), rtol=1e-6)


def test_confirmed_detections(spark, folder):
    second = table(folder, "crop_scores").sort_values("crop_id", ascending=False)
    best = {(r.image_id, r.cand_idx): int(np.argmax(r.logits)) for r in second[second.classifier == "second-stage"].itertuples()}
    found = predictions.suppress_boxes(spark, folder).collect()
    want = sorted((r.image_id, r.cand_idx, r.cls) for r in found if best.get((r.image_id, r.cand_idx)) == r.cls)
    got = detectors.confirm_detections(spark, folder).collect()
    assert want and sorted((r.image_id, r.cand_idx, r.cls) for r in got) == want


def test_assembled_masks(spark, folder):
    outputs = table(folder, "mask_outputs").drop_duplicates(["image_id", "part", "idx"]).sort_values("idx")
    want = {}
    for image, parts in outputs.groupby("image_id"):
        layers = parts[parts.part == "prototype"]
        height, width = int(layers.height.iloc[0]), int(layers.width.iloc[0])
        basis = np.stack(layers.data.to_list()).astype(float)
        for r in parts[parts.part == "detection"].itertuples():
            mask = (np.asarray(r.data, float) @ basis > 0).reshape(height, width)
            ys, xs = np.mgrid[:height, :width]
            mask &= (xs >= r.x1 * width) & (xs < r.x2 * width) & (ys >= r.y1 * height) & (ys < r.y2 * height)
            if mask.any():
                want[image, r.idx] = (r.cls, int(mask.sum()), int((xs * mask).sum()), int((ys * mask).sum()))
    got = defaultdict(lambda: [0, 0, 0, 0])
    for r in detectors.assemble_masks(spark, folder).collect():
        run = range(r.x_start, r.x_end)
        sums = got[r.image_id, r.det_idx]
        sums[0] = r.cls
        for i, value in enumerate((len(run), sum(run), len(run) * r.y), 1):
            sums[i] += value
    assert {k: tuple(v) for k, v in got.items()} == want


def test_mask_accuracy_and_loss_cover_all_images(spark, folder):
    t = Tables(spark, folder)
    rows = detectors.evaluate_masks(spark, folder).collect()
    assert sum(r.images for r in rows if r.cls == -1) == t.mask_outputs.select("image_id").distinct().count()
    assert all(0 <= r[f"{kind}_map50_95"] <= r[f"{kind}_map50"] <= 1 for r in rows for kind in ("box", "mask"))
    losses = detectors.detection_loss(spark, folder).collect()
    assert {r.image_id for r in losses} == {r[0] for r in t.detector_outputs.where("stage = 'raw'").select("image_id").distinct().collect()}
    assert all(r.obj_loss > 0 and math.isclose(r.loss, r.box_loss + r.obj_loss + r.cls_loss) for r in losses)


def test_counting_error(spark, folder):
    catalog, classes = table(folder, "image_catalog"), table(folder, "usecase_classes").drop_duplicates()
    routed = {(r.image_id, r.client, r.usecase) for r in predictions.route_requests(spark, folder).collect() if r.status == "routed"}
    t = Tables(spark, folder)
    own = t.candidates.join(t.image_catalog.select("image_id", "client", "usecase"), ["image_id", "client", "usecase"], "left_semi")
    detected = defaultdict(int)
    for r in predict.serving_detections(own, t.usecases, t.usecase_classes).collect():
        detected[r.image_id, r.cls] += 1
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in catalog[(catalog.is_feedback == 1) & catalog.class_count.notna()].itertuples():
        if (r.image_id, r.client, r.usecase) in routed:
            for c in classes[(classes.client == r.client) & (classes.usecase == r.usecase)].itertuples():
                corrected = sum(int(e["count"] or 0) for e in r.class_count if e["class"] == c.id_class)
                found = detected[r.image_id, c.order_class]
                sums = want[r.client, r.usecase, c.id_class, c.class_name]
                for i, value in enumerate((1, corrected, found, abs(found - corrected))):
                    sums[i] += value
    got = {tuple(r[:4]): tuple(r[4:]) for r in detectors.counting_error(spark, folder).collect()}
    assert got == {k: (n, a, b, pytest.approx(error / n)) for k, (n, a, b, error) in want.items()}
