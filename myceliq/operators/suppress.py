"""Greedy non-maximum suppression, one image per group.

Greedy suppression is sequential: a box is dropped only by a box that was itself kept, so it
cannot be written as a join ("drop a box that overlaps a better one" is wrong). Everything
before the fold (class choice, thresholds, corner conversion, deduplication) runs as native
expressions; the fold itself runs per image in NumPy through ``applyInPandas``. An image's
candidate count is bounded by the detector's output grid, so a group never grows with the
table, and candidates are shuffled once, by image_id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Preset:
    """Suppression settings: confidence and IoU thresholds, class handling and caps."""

    conf: float
    iou: float
    agnostic: bool
    max_det: int
    multi_label: bool = False
    max_candidates: int | None = 30000


# The three presets of the service: serving API, command line, and validation.
SERVING = Preset(conf=0.45, iou=0.25, agnostic=True, max_det=10000, max_candidates=None)
COMMAND_LINE = Preset(conf=0.25, iou=0.45, agnostic=False, max_det=1000)
# Candidates of several models together: as many as they are.
POOLED = replace(COMMAND_LINE, max_det=2**31 - 1, max_candidates=None)
VALIDATION = Preset(conf=0.001, iou=0.6, agnostic=False, max_det=300, multi_label=True)

BOX_COLS = ["x1", "y1", "x2", "y2"]
KERNEL_IN = ["image_id", "cand_idx", "cls", "conf", *BOX_COLS]
KERNEL_OUT = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("cand_idx", T.IntegerType()),
        T.StructField("cls", T.IntegerType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
    ]
)
MERGED_OUT = T.StructType(KERNEL_OUT.fields + [T.StructField("voters", T.LongType())])


#: Pairs of boxes compared at once.
BLOCK_PAIRS = 1 << 16


def _overlapping(rows: np.ndarray, boxes: np.ndarray, groups: np.ndarray, iou: float) -> np.ndarray:
    """For each box of ``rows``, which boxes (x1, y1, x2, y2) of its group have an IoU > ``iou`` with it; an IoU is 0 where the union is 0."""
    x1, y1, x2, y2 = boxes.T
    bx1, by1, bx2, by2 = boxes[rows].T[:, :, None]
    inter = np.clip(np.minimum(bx2, x2) - np.maximum(bx1, x1), 0, None) * np.clip(np.minimum(by2, y2) - np.maximum(by1, y1), 0, None)
    union = (bx2 - bx1) * (by2 - by1) + (x2 - x1) * (y2 - y1) - inter
    ratio = np.divide(inter, union, out=np.zeros_like(inter), where=union != 0)
    return (ratio > iou) & (groups[rows][:, None] == groups)


def greedy_keep(boxes: np.ndarray, groups: np.ndarray, iou: float, max_det: int, voters: list[np.ndarray] | None = None) -> np.ndarray:
    """Indices kept by greedy suppression of rows already sorted by priority.

    A row is kept unless its IoU with an already kept row of the same group is > ``iou``;
    at most ``max_det`` rows are kept, in priority order. For each kept row, the rows of its group that
    overlap it that much, itself included, are added to ``voters``. Rows that are still alive are
    compared in blocks, so an image takes a few array operations, not some for every kept row.
    """
    n = len(boxes)
    alive = np.ones(n, dtype=bool)
    keep: list[int] = []
    start = 0
    while len(keep) < max_det:
        rows = start + np.flatnonzero(alive[start:])[: max(1, BLOCK_PAIRS // max(n, 1))]
        if not len(rows):
            break
        for i, near in zip(rows.tolist(), _overlapping(rows, boxes, groups, iou)):
            if alive[i]:
                keep.append(i)
                alive[near] = False
                if voters is not None:
                    near[i] = True
                    voters.append(np.flatnonzero(near))
                if len(keep) >= max_det:
                    break
        start = rows[-1] + 1
    return np.asarray(keep, dtype=np.int64)


ORDER_COLS = ["image_id", "conf", "cand_idx", "cls", *BOX_COLS]


def _image_result(cols: dict, lo: int, hi: int, preset: Preset, merge: bool, carried: Sequence[str]) -> dict:
    """Suppress one image's rows ``lo:hi`` (already sorted by priority; repeats adjacent)."""
    idx = np.arange(lo, hi)
    if hi - lo > 1:
        same_as_prev = np.ones(hi - lo - 1, dtype=bool)
        for c in [*ORDER_COLS[1:], *carried]:
            v = cols[c][lo:hi]
            same_as_prev &= v[1:] == v[:-1]
        idx = idx[np.concatenate(([True], ~same_as_prev))]
    if preset.max_candidates is not None:
        idx = idx[: preset.max_candidates]
    boxes = np.stack([cols[c][idx] for c in BOX_COLS], axis=1).astype(np.float64)
    cls = cols["cls"][idx]
    groups = np.zeros(len(idx), dtype=np.int64) if preset.agnostic else cls.astype(np.int64)
    votes: list[np.ndarray] | None = [] if merge else None
    keep = greedy_keep(boxes, groups, preset.iou, preset.max_det, votes)
    out = {
        "image_id": cols["image_id"][idx][keep],
        "det_idx": np.arange(len(keep), dtype=np.int32),
        "cand_idx": cols["cand_idx"][idx][keep],
        "cls": cls[keep],
        "conf": cols["conf"][idx][keep],
        **{c: cols[c][idx][keep] for c in carried},
    }
    kept_boxes = boxes[keep].copy()
    if merge:
        conf = cols["conf"][idx].astype(np.float64)
        for r, near in enumerate(votes):
            w = conf[near]
            kept_boxes[r] = (w[:, None] * boxes[near]).sum(axis=0) / w.sum()
        out["voters"] = np.array([len(near) for near in votes], dtype=np.int64)
    for j, c in enumerate(BOX_COLS):
        out[c] = kept_boxes[:, j]
    if merge:
        mask = out["voters"] > 1
        out = {k: v[mask] for k, v in out.items()}
    return out


def _suppress_partitions(preset: Preset, merge: bool, names: list[str], carried: Sequence[str]):
    """mapInPandas kernel over a partition sorted by image then priority.

    An image's rows may span two Arrow batches, so the last image of each batch is carried
    over to the next one; every other image is complete and is suppressed at once.
    """

    def flush(frame: pd.DataFrame, upto: int | None):
        cols = {c: frame[c].to_numpy() for c in ORDER_COLS}
        cols |= {c: frame[c].to_numpy(dtype=object, na_value=None) for c in carried}
        ids = cols["image_id"]
        n = len(ids) if upto is None else upto
        if n == 0:
            return None
        starts = np.concatenate(([0], np.flatnonzero(ids[1:n] != ids[: n - 1]) + 1))
        ends = np.concatenate((starts[1:], [n]))
        parts = [_image_result(cols, lo, hi, preset, merge, carried) for lo, hi in zip(starts, ends)]
        if not parts:
            return None
        return pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in names})

    def run(batches):
        carry = None
        for batch in batches:
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if len(frame) == 0:
                continue
            ids = frame["image_id"].to_numpy()
            last_start = int(np.flatnonzero(ids == ids[-1])[0])
            out = flush(frame, last_start)
            carry = frame.iloc[last_start:].reset_index(drop=True)
            if out is not None and len(out):
                yield out
        if carry is not None and len(carry):
            out = flush(carry, None)
            if out is not None and len(out):
                yield out

    return run


def suppress(candidates: DataFrame, preset: Preset, merge: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Greedy suppression per image over selected candidates.

    ``candidates`` carries image_id, cand_idx, cls, conf and corners x1..y2 (one row per
    candidate and class). Exact repeats are removed first. Rows are visited by conf
    descending, then cand_idx, then cls; det_idx numbers kept rows per image in that order.
    With ``merge`` each kept box becomes the confidence-weighted mean of the candidates of its
    group with IoU > the threshold (itself included), and boxes with a single voter are dropped. ``carried`` names text columns that kept rows bring along.

    The rows are shuffled once by image_id and sorted within partitions, so one Python call
    handles many images and no image is split across tasks.
    """
    schema = T.StructType((MERGED_OUT if merge else KERNEL_OUT).fields + [T.StructField(c, T.StringType()) for c in carried])
    slim = candidates.select(
        F.col("image_id").cast("long"),
        F.col("cand_idx").cast("int"),
        F.col("cls").cast("int"),
        F.col("conf").cast("double"),
        *[F.col(c).cast("double") for c in BOX_COLS],
        *carried,
    )
    ordered = slim.repartition("image_id").sortWithinPartitions(
        "image_id", F.col("conf").desc(), "cand_idx", "cls", *BOX_COLS, *carried
    )
    return ordered.mapInPandas(_suppress_partitions(preset, merge, schema.fieldNames(), carried), schema)
