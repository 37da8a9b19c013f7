"""Geometry of annotation tables: box forms, polygons, overlap pairs and letterbox plans.

Everything is a native column expression over whole label or detection tables; arrays appear
only inside single rows (polygon outlines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.boxes import corners, overlap_metrics
from myceliq.functions.spatial import overlapping_pairs
from myceliq.operators.catalog import TENANT

STRIDE = 32
DEFAULT_SIZE = 640


def image_sizes(images: DataFrame) -> DataFrame:
    """image_id, width and height of catalog images with both sides known."""
    return images.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("image_id", "width", "height")


def label_corners(labels: DataFrame, images: DataFrame) -> DataFrame:
    """Label boxes (normalized centre form) as pixel corners of their image; no clipping."""
    df = labels.join(image_sizes(images), "image_id", "inner")
    w = F.col("width").cast("double")
    h = F.col("height").cast("double")
    c = corners(F.col("xc"), F.col("yc"), F.col("w"), F.col("h"))
    return df.select(
        "image_id", "label_idx", "cls",
        (c["x1"] * w).alias("x1"), (c["y1"] * h).alias("y1"), (c["x2"] * w).alias("x2"), (c["y2"] * h).alias("y2"),
    )


def polygon_bounds(labels: DataFrame, images: DataFrame) -> DataFrame:
    """Pixel bounds of polygon labels, over all points and over the points inside the image."""
    df = labels.filter(F.size("polygon") > 0).join(image_sizes(images), "image_id", "inner")
    pts = F.transform(
        "polygon",
        lambda p: F.struct((p["x"] * F.col("width")).alias("x"), (p["y"] * F.col("height")).alias("y")),
    )
    df = df.withColumn("_pts", pts).withColumn(
        "_in",
        F.filter(
            "_pts",
            lambda p: (p["x"] >= 0) & (p["x"] <= F.col("width")) & (p["y"] >= 0) & (p["y"] <= F.col("height")),
        ),
    )

    def bound(arr, axis, fn):
        return fn(F.transform(arr, lambda p: p[axis]))

    has_in = F.size("_in") > 0
    return df.select(
        "image_id", "label_idx",
        bound("_pts", "x", F.array_min).alias("all_x1"), bound("_pts", "y", F.array_min).alias("all_y1"),
        bound("_pts", "x", F.array_max).alias("all_x2"), bound("_pts", "y", F.array_max).alias("all_y2"),
        *[
            F.when(has_in, bound("_in", ax, fn)).otherwise(F.lit(0.0)).alias(name)
            for name, ax, fn in [
                ("in_x1", "x", F.array_min), ("in_y1", "y", F.array_min),
                ("in_x2", "x", F.array_max), ("in_y2", "y", F.array_max),
            ]
        ],
    )


def resample_polygons(labels: DataFrame, n: int = 1000) -> DataFrame:
    """Each polygon closed and resampled to ``n`` points by vertex index (not arc length)."""
    df = labels.filter(F.size("polygon") > 0).select(
        "image_id", "label_idx", F.concat("polygon", F.slice("polygon", 1, 1)).alias("_q"), F.size("polygon").alias("_k")
    )
    df = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    t = F.col("i") * F.col("_k") / F.lit(float(n - 1))
    j = F.least(F.floor(t), F.col("_k") - 1).cast("int")
    df = df.withColumn("_t", t).withColumn("_j", j)
    a = F.element_at("_q", F.col("_j") + 1)
    b = F.element_at("_q", F.col("_j") + 2)
    f = F.col("_t") - F.col("_j")
    return df.select(
        "image_id", "label_idx", F.col("i").cast("int").alias("i"),
        (a["x"] + f * (b["x"] - a["x"])).alias("x"), (a["y"] + f * (b["y"] - a["y"])).alias("y"),
    )


def box_overlap_join(
    label_boxes: DataFrame, cand_boxes: DataFrame, images: DataFrame, min_iou: float = 0.5, counted: DataFrame | None = None
) -> DataFrame:
    """Label/candidate pairs of the same image with IoU, GIoU, DIoU and CIoU; IoU >= ``min_iou``.

    Pairs come from the grid join of ``functions.spatial``, never from all pairs of an image. ``counted`` is the
    table that ``label_boxes`` were worked out from, if there is one: its rows are cheaper to count.
    """
    a = label_boxes.select("image_id", "label_idx", *[F.col(c).alias(f"a_{c}") for c in ["x1", "y1", "x2", "y2"]])
    b = cand_boxes.select("image_id", "cand_idx", *[F.col(c).alias(f"b_{c}") for c in ["x1", "y1", "x2", "y2"]])
    pairs = overlapping_pairs(a, b, image_sizes(images), counted=counted)
    m = overlap_metrics("a_", "b_")
    out = pairs.select("image_id", "label_idx", "cand_idx", *[m[k].alias(k) for k in ["iou", "giou", "diou", "ciou"]])
    return out.filter(F.col("iou") >= F.lit(min_iou))


def letterbox_plan(images: DataFrame, usecases: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Per image: resize ratio, new size and padding into the tenant's square model input.

    size = the tenant's model_img (640 if none); sizes round half to even; padding is taken
    modulo ``stride`` and split with the odd pixel going right or bottom.
    """
    sizes = usecases.groupBy(*TENANT).agg(F.max("model_img").alias("_size"))
    df = images.filter((F.col("width") > 0) & (F.col("height") > 0)).join(sizes, TENANT, "left")
    size = F.coalesce(F.col("_size"), F.lit(DEFAULT_SIZE)).cast("double")
    r = F.least(size / F.col("height"), size / F.col("width"))
    df = df.withColumn("_s", size).withColumn("ratio", r)
    df = df.withColumn("new_w", F.bround(F.col("width") * F.col("ratio"), 0).cast("int")).withColumn(
        "new_h", F.bround(F.col("height") * F.col("ratio"), 0).cast("int")
    )
    dw = F.pmod(F.col("_s") - F.col("new_w"), F.lit(float(stride)))
    dh = F.pmod(F.col("_s") - F.col("new_h"), F.lit(float(stride)))
    return df.select(
        "image_id", "ratio", "new_w", "new_h",
        F.bround(dw / 2 - 0.1, 0).cast("int").alias("left"), F.bround(dw / 2 + 0.1, 0).cast("int").alias("right"),
        F.bround(dh / 2 - 0.1, 0).cast("int").alias("top"), F.bround(dh / 2 + 0.1, 0).cast("int").alias("bottom"),
    )


def to_model_input(boxes: DataFrame, plan: DataFrame) -> DataFrame:
    """Pixel corners mapped into the padded model input: scaled by ratio, shifted by padding."""
    df = boxes.join(plan.select("image_id", "ratio", "left", "top"), "image_id", "inner")
    return df.select(
        "image_id", "cand_idx",
        (F.col("x1") * F.col("ratio") + F.col("left")).alias("in_x1"),
        (F.col("y1") * F.col("ratio") + F.col("top")).alias("in_y1"),
        (F.col("x2") * F.col("ratio") + F.col("left")).alias("in_x2"),
        (F.col("y2") * F.col("ratio") + F.col("top")).alias("in_y2"),
    )


def restore_coordinates(boxes: DataFrame, plan: DataFrame) -> DataFrame:
    """Model-input corners (in_x1..in_y2) mapped back to image pixels and clipped to the image."""
    df = boxes.join(plan.select("image_id", "ratio", "left", "top", "width", "height"), "image_id", "inner")

    def back(c, pad, hi):
        v = (F.col(c) - F.col(pad)) / F.col("ratio")
        return F.least(F.greatest(v, F.lit(0.0)), F.col(hi).cast("double"))

    return df.select(
        "*",
        back("in_x1", "left", "width").alias("x1"), back("in_y1", "top", "height").alias("y1"),
        back("in_x2", "left", "width").alias("x2"), back("in_y2", "top", "height").alias("y2"),
    ).drop("ratio", "left", "top", "width", "height")
