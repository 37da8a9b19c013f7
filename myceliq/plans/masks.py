"""Mask jobs over the polygon labels of segmentation tenants.

Polygons become pixel runs per image row; overlap resolution and pixel IoU work on the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myceliq.operators import masks
from myceliq.sources.tables import Tables


def polygon_runs(spark: SparkSession, root: str, downsample: int = 1) -> DataFrame:
    """Pixel runs of every polygon label, partitioned by image."""
    t = Tables(spark, root)
    return masks.rasterize(masks.pixel_polygons(t.gt_boxes, t.image_catalog, downsample))


def rasterize_polygons(spark: SparkSession, root: str, downsample: int = 1) -> DataFrame:
    """Label polygons filled into runs (image_id, label_idx, cls, y, x_start, x_end)."""
    return polygon_runs(spark, root, downsample)


def resolve_mask_overlaps(spark: SparkSession, root: str, downsample: int = 1) -> DataFrame:
    """Each image's overlap mask as visible runs: objects numbered by descending area, the
    smaller object owning a shared pixel; with each object's area and visible pixels."""
    visible = masks.resolve_overlaps(polygon_runs(spark, root, downsample))
    per_object = Window.partitionBy("image_id", "label_idx")
    shown = F.sum(F.col("x_end") - F.col("x_start")).over(per_object).cast("long")
    return visible.select("image_id", "y", "x_start", "x_end", "obj", "label_idx", "area", shown.alias("visible"))


def mask_overlap_join(spark: SparkSession, root: str, downsample: int = 1) -> DataFrame:
    """Pixel IoU between the label masks of one image, for each pair that shares a pixel."""
    runs = polygon_runs(spark, root, downsample)
    pairs = masks.mask_overlap_join(runs, runs, keep=("cls",)).filter(F.col("a_label") < F.col("b_label"))
    return pairs.select("image_id", "a_label", "b_label", "a_cls", "b_cls", "a_area", "b_area", "inter", "union", "iou")
