"""Crop plans: padded pixel rectangles around labels or detections, for a classification set.

A crop is planned as integer corners in its source image and a file name in a folder named
after its class; cutting the pixels is left to an image tool reading the plan. Labels use a
gain of 1.2 and 3 pixels of padding on each side length; detections a gain of 1.02 and 10
pixels, optionally squared to their longer side first. Corners are truncated toward zero and
then clipped to the image, so a crop can be empty at an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.text import tenant_name
from myceliq.operators.catalog import TENANT
from myceliq.operators.geometry import image_sizes

# (gain, pad) of label crops and of detection crops.
LABEL_PADDING = (1.2, 3.0)
DETECTION_PADDING = (1.02, 10.0)


def _stem(name: Column) -> Column:
    return F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1)


def crop_corners(xc: Column, yc: Column, w: Column, h: Column, width: Column, height: Column, gain: float, pad: float, square: bool) -> list[Column]:
    """Clipped integer corners (x1, y1, x2, y2) of a pixel centre box grown by gain and pad."""
    if square:
        w = h = F.greatest(w, h)
    w = w * gain + pad
    h = h * gain + pad
    raw = [xc - w / 2, yc - h / 2, xc + w / 2, yc + h / 2]
    limits = [width, height, width, height]
    return [
        F.least(F.greatest(v.cast("long"), F.lit(0)), lim.cast("long")).cast("int").alias(n)
        for v, lim, n in zip(raw, limits, ["x1", "y1", "x2", "y2"])
    ]


def label_crops(labels: DataFrame, images: DataFrame, root: str = "classifier") -> DataFrame:
    """One crop per label: '<root>/<cls>/<tenant>_<image stem>_<label_idx>.jpg'."""
    sizes = image_sizes(images).join(images.select("image_id", "image_name", "path", *TENANT), "image_id")
    df = labels.dropna(subset=["xc", "yc", "w", "h"]).join(sizes, "image_id")
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    gain, pad = LABEL_PADDING
    box = crop_corners(F.col("xc") * W, F.col("yc") * H, F.col("w") * W, F.col("h") * H, W, H, gain, pad, False)
    name = F.concat_ws("_", tenant_name(F.col("client"), F.col("usecase")), _stem(F.col("image_name")), F.col("label_idx").cast("string"))
    out = df.select(
        "image_id", "path", "label_idx", "cls", *box,
        F.concat(F.lit(f"{root}/"), F.col("cls").cast("string"), F.lit("/"), name, F.lit(".jpg")).alias("crop_file"),
    )
    return out.withColumn("empty", (F.col("x2") <= F.col("x1")) | (F.col("y2") <= F.col("y1")))


def detection_crops(dets: DataFrame, images: DataFrame, root: str = "crops", square: bool = False) -> DataFrame:
    """One crop per detection: '<root>/<class name>/<image stem><n>.jpg'.

    ``dets`` carries image_id, det_idx, name and pixel corners x1..y2. Within an image and
    class the least confident detection (highest det_idx) takes the bare stem and the next
    ones the suffixes 2, 3, ..., as a numbered save into one folder does.
    """
    sizes = image_sizes(images).join(images.select("image_id", "image_name", "path"), "image_id")
    df = dets.join(sizes, "image_id")
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    gain, pad = DETECTION_PADDING
    xc, yc = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2
    bw, bh = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    box = crop_corners(xc, yc, bw, bh, W, H, gain, pad, square)
    nth = F.row_number().over(Window.partitionBy("image_id", "name").orderBy(F.col("det_idx").desc()))
    suffix = F.when(nth == 1, F.lit("")).otherwise(nth.cast("string"))
    name = F.concat(F.lit(f"{root}/"), F.col("name"), F.lit("/"), _stem(F.col("image_name")), suffix, F.lit(".jpg"))
    out = df.select("image_id", "path", "det_idx", "name", *box, name.alias("crop_file"))
    return out.withColumn("empty", (F.col("x2") <= F.col("x1")) | (F.col("y2") <= F.col("y1")))


# (gain, pad) of the square crops a second-stage classifier confirms detections on.
CONFIRM_PADDING = (1.3, 30.0)


def confirmation_crops(dets: DataFrame, images: DataFrame) -> DataFrame:
    """Square crops (longer side x 1.3 + 30 px, clipped) a second classifier reads per detection."""
    df = dets.join(image_sizes(images), "image_id")
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    gain, pad = CONFIRM_PADDING
    xc, yc = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2
    box = crop_corners(xc, yc, F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"), W, H, gain, pad, True)
    return df.select("image_id", "det_idx", *box)


def confirm_detections(dets: DataFrame, crop_scores: DataFrame) -> DataFrame:
    """Detections whose class the second classifier's best score on their crop agrees with.

    ``crop_scores`` holds (image_id, det_idx, scores); a detection without scores is dropped.
    Ties in the scores go to the lower class.
    """
    best = F.array_sort(F.transform("scores", lambda s, i: F.struct((-s.cast("double")).alias("neg"), i.alias("cls"))))[0]["cls"]
    verdicts = crop_scores.select("image_id", "det_idx", best.cast("int").alias("_confirmed"))
    return dets.join(verdicts, ["image_id", "det_idx"]).filter(F.col("cls") == F.col("_confirmed")).drop("_confirmed")
