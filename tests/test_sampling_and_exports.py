"""Sampling, splitting and fingerprinting of datasets, and the forms in which detections leave the library."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from myceliq.operators import dataset, geometry, predict, runs, suppress
from tests.test_review import BOX, IMAGES, overlap

CANDIDATES = "image_id long, cand_idx int, client string, usecase string, model_version string, xc double, yc double, w double, h double, obj float, scores array<float>"


def catalog(spark, n, tenants=("u",)):
    return spark.createDataFrame([(i, "c", tenants[i % len(tenants)], "train", 100, 50) for i in range(n)], IMAGES).withColumns(
        {"path": F.format_string("p/%d.png", "image_id"), "image_name": F.format_string("%d.png", "image_id")}
    )


def test_draws_follow_the_weights(spark):
    images = catalog(spark, 3000, ("u", "Ü"))
    # One image has half of its tenant's weight, many have next to none, and some none or an unknown one.
    heavy = {0: 1000.0, 1: 0.001, 2: 0.0, 4: None}
    weights = spark.createDataFrame([(i, heavy.get(i, 1000 / 1498 if i % 2 == 0 else 1e-9 if i > 1500 else 1.0)) for i in range(3000)], "image_id long, weight double")
    drawn = dataset.weighted_resample(weights, images, draws=20_000, seed=1)
    got = defaultdict(Counter)
    for r in drawn.collect():
        got[r.usecase][r.image_id] += 1
    assert [got[u].total() for u in ("u", "Ü")] == [20_000, 20_000]
    assert got["u"][0] == pytest.approx(10_000, abs=300) and not {2, 4} & set(got["u"])
    assert sum(n for i, n in got["Ü"].items() if i > 1500) < 50
    rest = [n for i, n in got["u"].items() if i]
    assert len(rest) > 1490 and max(rest) < 30
    assert drawn.select("usecase", "draw").distinct().count() == 40_000
    each = dataset.weighted_resample(weights, images)
    assert each.where("usecase = 'u'").count() == 1498


def test_splits_and_shards_hold_every_image_once(spark):
    images = catalog(spark, 10_000)
    labels = spark.createDataFrame([(i, n, 0, 0.5, 0.5, 0.1, 0.1) for i in range(0, 10_000, 100) for n in (1, 0)], "image_id long, label_idx int, cls int, xc double, yc double, w double, h double")
    split = {r.image_id: r.split for r in dataset.split_dataset(images, labels, (0.7, 0.3, 0.0), seed=4).collect()}
    shares = Counter(split.values())
    assert len(split) == 10_000 and set(shares) == {"train", "val"} and shares["val"] == pytest.approx(3000, abs=100)
    few = dataset.split_dataset(images.where("image_id < 500").repartition(5), labels, (0.7, 0.3, 0.0), seed=4, annotated_only=True).collect()
    assert {r.image_id: r.split for r in few} == {i: split[i] for i in range(0, 500, 100)}
    packed = dataset.shard_dataset(images, labels, shards=4).collect()
    assert sorted(r.image_id for r in packed) == list(range(10_000))
    assert all(n == pytest.approx(2500, abs=200) for n in Counter(r.shard for r in packed).values())
    assert all([x.label_idx for x in r.labels] == ([0, 1] if r.image_id % 100 == 0 else []) for r in packed)


def test_fingerprints_change_with_any_file(spark):
    images = catalog(spark, 50)
    prints = [images, images.repartition(7), images.where("image_id != 3"), images.unionAll(images.limit(1)), images.withColumn("path", F.when(F.col("image_id") == 3, "p/x").otherwise(F.col("path")))]
    prints = [dataset.dataset_fingerprint(rows).first().fingerprint for rows in prints]
    assert prints[0] == prints[1] and len(set(prints)) == 4


def test_merged_boxes_are_means_of_their_voters(spark):
    rng = random.Random(8)
    rows = [(i % 3, i, "c", "u", None, rng.uniform(20, 40), rng.uniform(20, 40), 20.0, 20.0, rng.choice((0.5, 0.75, 1.0)), [rng.choice((0.25, 1.0)), 0.5]) for i in range(60)]
    rows.append((0, 60, "c", "u", None, 500.0, 500.0, 20.0, 20.0, 1.0, [1.0, 0.0]))  # nobody else votes for this one
    cands = spark.createDataFrame(rows, CANDIDATES)
    voters = [(r[0], int(r[10][1] > r[10][0]), r[9] * max(r[10]), (r[5] - 10, r[6] - 10, r[5] + 10, r[6] + 10)) for r in rows]
    voters = [v for v in voters if v[2] > 0.25]
    want = {}
    for kept in predict.suppress_boxes(cands).collect():
        near = [v for v in voters if v[:2] == (kept.image_id, kept.cls) and overlap(v[3], (kept.x1, kept.y1, kept.x2, kept.y2)) > 0.45]
        if len(near) > 1:
            want[kept.image_id, kept.cand_idx] = [len(near)] + [sum(v[2] * v[3][k] for v in near) / sum(v[2] for v in near) for k in range(4)]
    got = {(r.image_id, r.cand_idx): [r.voters, r.x1, r.y1, r.x2, r.y2] for r in predict.merge_boxes(cands).collect()}
    assert got.keys() == want.keys() and len(want) > 3
    assert all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("block", [1, 300, 1 << 16])
def test_suppression_in_blocks_matches_plain_loops(monkeypatch, block):
    monkeypatch.setattr(suppress, "BLOCK_PAIRS", block)
    rng = np.random.default_rng(block)
    corners = rng.uniform(0, 30, (90, 2))
    boxes, groups = np.c_[corners, corners + 15], rng.integers(0, 2, 90)
    boxes[5, 2:] = boxes[5, :2]  # no area
    near = [[j for j in range(90) if groups[i] == groups[j] and (i == j or overlap(boxes[i], boxes[j]) > 0.4)] for i in range(90)]
    want = []
    for i in range(90):
        if not set(near[i]) & set(want):
            want.append(i)
    for most in (10, 90):
        voters = []
        assert suppress.greedy_keep(boxes, groups, 0.4, most, voters).tolist() == want[:most]
        assert [v.tolist() for v in voters] == [near[i] for i in want[:most]]


def test_detections_as_label_lines_and_coco_records(spark):
    images = catalog(spark, 2)
    dets = spark.createDataFrame(
        [(1, 1, 1, 0.123456789, 10.0, 10.0, 30.0, 20.0, "c", "u"), (1, 0, 7, 1.0, 0.0, 0.0, 100.0 / 3, 50.0, "c", "u")],
        f"image_id long, det_idx int, cls int, conf double, {BOX}, client string, usecase string",
    )
    (row,) = predict.label_lines(dets, images).collect()
    assert row.lines == ["7 0.166667 0.5 0.333333 1 1", "1 0.2 0.3 0.2 0.2 0.123457"]
    assert predict.label_lines(dets, images, with_conf=False).first().lines[1] == "1 0.2 0.3 0.2 0.2"
    classes = spark.createDataFrame([("c", "u", 41, 1, "x"), ("c", "other", 10, 7, "y")], "client string, usecase string, id_class int, order_class int, class_name string")
    records = {r.det_idx: (r.image_id, r.category_id, r.bbox, r.score) for r in predict.coco_results(dets, classes).collect()}
    assert records == {1: ("1", 41, [10.0, 10.0, 20.0, 10.0], 0.12346), 0: ("1", 7, [0.0, 0.0, 33.333, 50.0], 1.0)}


def test_boxes_return_from_the_model_input(spark):
    boxes = spark.createDataFrame([(1, 0, 10.0, 5.0, 30.0, 20.0), (1, 1, -5.0, 0.0, 120.0, 60.0)], f"image_id long, cand_idx int, {BOX}")
    plan = spark.createDataFrame([(1, 6.4, 0.0, 160.0, 100, 50)], "image_id long, ratio double, left double, top double, width int, height int")
    inside = geometry.to_model_input(boxes, plan)
    assert (inside.where("cand_idx = 0").first().in_x1, inside.where("cand_idx = 0").first().in_y1) == (64.0, 192.0)
    back = {r.cand_idx: (r.x1, r.y1, r.x2, r.y2) for r in geometry.restore_coordinates(inside.select("image_id", "cand_idx", "in_x1", "in_y1", "in_x2", "in_y2"), plan).collect()}
    assert back[0] == pytest.approx((10, 5, 30, 20)) and back[1] == pytest.approx((0, 0, 100, 50))


def test_search_leaders_weigh_settings_by_fitness(spark):
    trials = [("a", "e", "FINISHED", "2026-01-01", {"hyp.lr0": "1", "epochs": "9"}), ("b", "e", "FINISHED", "2026-01-02", {"hyp.lr0": "4"}), ("c", "e", "FAILED", "2026-01-02", {"hyp.lr0": "100"}), ("d", "e", "FINISHED", "2026-01-03", {"hyp.lr0": "x"})]
    trials = spark.createDataFrame(trials, "run_id string, experiment string, status string, start_time string, params map<string,string>")
    fitness = spark.createDataFrame([("a", 0.2), ("b", 0.5), ("c", 0.9), ("d", 0.5)], "run_id string, fitness double")
    (row,) = runs.search_leaders(trials, fitness, k=3).collect()
    assert (row.best_run, row.leaders, row.param) == ("b", ["b", "d", "a"], "hyp.lr0")
    assert row.weighted_mean == pytest.approx((1e-6 + 4 * 0.300001) / 0.300002)
