"""Column expressions for box geometry.

Boxes are kept as flat double columns so that every expression stays inside whole-stage
code generation. Centre form is (xc, yc, w, h); corner form is (x1, y1, x2, y2).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def corners(xc: Column, yc: Column, w: Column, h: Column) -> dict[str, Column]:
    """Centre box to corners: x1 = xc - w/2, y1 = yc - h/2, x2 = xc + w/2, y2 = yc + h/2."""
    return {
        "x1": xc - w / 2,
        "y1": yc - h / 2,
        "x2": xc + w / 2,
        "y2": yc + h / 2,
    }


def with_corners(df, xc="xc", yc="yc", w="w", h="h"):
    """Add x1, y1, x2, y2 computed from the centre columns."""
    cs = corners(F.col(xc), F.col(yc), F.col(w), F.col(h))
    return df.withColumns(cs)


def intersection(a: str, b: str) -> Column:
    """Overlap area of boxes with corner columns prefixed ``a`` and ``b`` (e.g. ``a_x1``)."""
    iw = F.least(F.col(f"{a}x2"), F.col(f"{b}x2")) - F.greatest(F.col(f"{a}x1"), F.col(f"{b}x1"))
    ih = F.least(F.col(f"{a}y2"), F.col(f"{b}y2")) - F.greatest(F.col(f"{a}y1"), F.col(f"{b}y1"))
    return F.greatest(iw, F.lit(0.0)) * F.greatest(ih, F.lit(0.0))


def area(p: str) -> Column:
    return (F.col(f"{p}x2") - F.col(f"{p}x1")) * (F.col(f"{p}y2") - F.col(f"{p}y1"))


def iou(a: str, b: str) -> Column:
    """Plain IoU with no epsilon: intersection / union, 0 when the union is 0."""
    inter = intersection(a, b)
    union = area(a) + area(b) - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def overlap_metrics(a: str, b: str, eps: float = 1e-7) -> dict[str, Column]:
    """IoU, GIoU, DIoU and CIoU with ``eps`` added to the denominators."""
    inter = intersection(a, b)
    wa = F.col(f"{a}x2") - F.col(f"{a}x1")
    ha = F.col(f"{a}y2") - F.col(f"{a}y1")
    wb = F.col(f"{b}x2") - F.col(f"{b}x1")
    hb = F.col(f"{b}y2") - F.col(f"{b}y1")
    union = wa * ha + wb * hb - inter + F.lit(eps)
    iou_ = inter / union
    cw = F.greatest(F.col(f"{a}x2"), F.col(f"{b}x2")) - F.least(F.col(f"{a}x1"), F.col(f"{b}x1"))
    ch = F.greatest(F.col(f"{a}y2"), F.col(f"{b}y2")) - F.least(F.col(f"{a}y1"), F.col(f"{b}y1"))
    c_area = cw * ch + F.lit(eps)
    giou = iou_ - (c_area - union) / c_area
    c2 = cw * cw + ch * ch + F.lit(eps)
    dx = F.col(f"{b}x1") + F.col(f"{b}x2") - F.col(f"{a}x1") - F.col(f"{a}x2")
    dy = F.col(f"{b}y1") + F.col(f"{b}y2") - F.col(f"{a}y1") - F.col(f"{a}y2")
    rho2 = (dx * dx + dy * dy) / 4
    diou = iou_ - rho2 / c2
    v = F.lit(4 / math.pi**2) * F.pow(F.atan(wb / (hb + F.lit(eps))) - F.atan(wa / (ha + F.lit(eps))), 2)
    alpha = v / (v - iou_ + F.lit(1 + eps))
    ciou = diou - alpha * v
    return {"iou": iou_, "giou": giou, "diou": diou, "ciou": ciou}


def prefixed(df, prefix: str, cols=("x1", "y1", "x2", "y2")):
    """Rename corner columns to ``<prefix>x1`` ... for a self-describing join."""
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in cols})
