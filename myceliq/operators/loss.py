"""Detection loss per image from raw head outputs, as a validation figure.

Each image is scored as its own batch. Labels are assigned to layers, anchors and grid cells
(including the nearer neighbour cells); the head row of each assigned cell gives a predicted
box whose complete IoU with the label drives the box term and the objectness target. The
objectness term covers every cell of every layer, weighted per layer; the class term covers
the assigned cells when the model has several classes. Everything is a join and a grouped
mean over native columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myceliq.functions.boxes import overlap_metrics
from myceliq.operators.anchors import DEFAULT_ANCHORS, SIZE, STRIDES, THR, assign_targets

# Objectness weight of each layer of a three-layer head, finest first.
BALANCE = (4.0, 1.0, 0.4)
# Gains of the box, objectness and class terms.
GAINS = {"box": 0.05, "obj": 1.0, "cls": 0.5}

CELL = ["image_id", "layer", "anchor", "gy", "gx"]


def bce_with_logits(x: Column, t: Column) -> Column:
    """Binary cross-entropy of logit ``x`` against target ``t`` (numerically stable form)."""
    return F.greatest(x, F.lit(0.0)) - x * t + F.log1p(F.exp(-F.abs(x)))


def _sig(v: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-v))


def detection_loss(
    head: DataFrame, labels: DataFrame, nc: int | None = None, anchors=DEFAULT_ANCHORS, strides=STRIDES, size: int = SIZE,
    thr: float = THR, gains: dict | None = None, balance=BALANCE,
) -> DataFrame:
    """Box, objectness and class loss per image (image_id, box_loss, obj_loss, cls_loss, loss).

    ``head``: one row per image, layer, anchor and cell (gy, gx) with ``raw`` = (tx, ty, tw,
    th, objectness, class logits...). Without ``nc`` an image has as many classes as its rows have logits. ``labels``: image_id, label_idx, cls and the normalized
    centre box (xc, yc, w, h). The class gain is scaled by nc / 80 and the objectness gain by
    (size / 640)^2, as a training run does. A cell assigned to several labels takes the
    largest IoU as its objectness target.
    """
    g = {**GAINS, **(gains or {})}
    classes = F.size("raw") - 5 if nc is None else F.lit(nc)
    per_layer = len(anchors) // len(strides)
    boxes = labels.dropna(subset=["xc", "yc", "w", "h"]).select("image_id", "label_idx", "cls", "xc", "yc", "w", "h")
    targets = assign_targets(boxes, anchors, strides, size, thr).join(boxes, ["image_id", "label_idx"])
    stride = F.element_at(F.array(*[F.lit(float(s)) for s in strides]), F.col("layer") + 1)
    aw = F.element_at(F.array(*[F.lit(float(a[0])) for a in anchors]), F.col("layer") * per_layer + F.col("anchor") + 1) / stride
    ah = F.element_at(F.array(*[F.lit(float(a[1])) for a in anchors]), F.col("layer") * per_layer + F.col("anchor") + 1) / stride
    n = F.lit(float(size)) / stride
    t = targets.select(
        "image_id", "label_idx", "cls", "layer", "anchor", F.col("gj").alias("gy"), F.col("gi").alias("gx"),
        (F.col("xc") * n - F.col("gi")).alias("_tx"), (F.col("yc") * n - F.col("gj")).alias("_ty"),
        (F.col("w") * n).alias("_tw"), (F.col("h") * n).alias("_th"), aw.alias("_aw"), ah.alias("_ah"),
    )
    m = t.join(head, CELL)
    px = _sig(F.col("raw")[0]) * 2 - 0.5
    py = _sig(F.col("raw")[1]) * 2 - 0.5
    pw = F.pow(_sig(F.col("raw")[2]) * 2, 2) * F.col("_aw")
    ph = F.pow(_sig(F.col("raw")[3]) * 2, 2) * F.col("_ah")
    m = m.withColumns(
        {
            "p_x1": px - pw / 2, "p_y1": py - ph / 2, "p_x2": px + pw / 2, "p_y2": py + ph / 2,
            "t_x1": F.col("_tx") - F.col("_tw") / 2, "t_y1": F.col("_ty") - F.col("_th") / 2,
            "t_x2": F.col("_tx") + F.col("_tw") / 2, "t_y2": F.col("_ty") + F.col("_th") / 2,
        }
    ).withColumn("_ciou", overlap_metrics("p_", "t_")["ciou"])
    logits = F.slice("raw", F.lit(6), classes)
    cls_sum = F.aggregate(
        F.transform(logits, lambda v, i: bce_with_logits(v.cast("double"), F.when(i == F.col("cls"), 1.0).otherwise(0.0))),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    per_layer_terms = m.groupBy("image_id", "layer").agg(
        F.avg(1 - F.col("_ciou")).alias("_box"), (F.sum(cls_sum / classes) / F.count(F.lit(1))).alias("_cls"), F.max(classes).alias("_nc"),
    )
    tobj = m.groupBy(*CELL).agg(F.max(F.greatest(F.col("_ciou"), F.lit(0.0))).alias("_tobj"))
    weight = F.element_at(F.array(*[F.lit(float(b)) for b in balance]), F.col("layer") + 1)
    obj = head.join(tobj, CELL, "left").groupBy("image_id", "layer").agg(
        F.avg(bce_with_logits(F.col("raw")[4].cast("double"), F.coalesce(F.col("_tobj"), F.lit(0.0)))).alias("_obj")
    ).withColumn("_obj", F.col("_obj") * weight)
    per_image = obj.join(per_layer_terms, ["image_id", "layer"], "left").groupBy("image_id").agg(
        (F.coalesce(F.sum("_box"), F.lit(0.0)) * g["box"]).alias("box_loss"),
        (F.sum("_obj") * g["obj"] * (size / 640) ** 2).alias("obj_loss"),
        F.coalesce(F.sum(F.when(F.col("_nc") > 1, F.col("_cls") * F.col("_nc") / 80)) * g["cls"], F.lit(0.0)).alias("cls_loss"),
    )
    return per_image.withColumn("loss", F.col("box_loss") + F.col("obj_loss") + F.col("cls_loss"))
