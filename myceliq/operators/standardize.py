"""Size plans for standardizing images before serving, training, preview and classification.

Each mode turns an image's (oriented) size into the size it is resized to, and for centre
crops the square cut first. The plan is a native projection per image; resampling pixels is
left to an image tool reading it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default target size per mode: serving fit, training input, preview cap, classifier crop.
DEFAULT_SIZES = {"serving": 1024, "training": 640, "preview": 1920, "center_crop": 224}


def oriented_size(images: DataFrame, orientation: Column | None = None) -> DataFrame:
    """image_id with width and height after EXIF orientation (6 and 8 swap the sides)."""
    df = images.filter((F.col("width") > 0) & (F.col("height") > 0))
    turn = F.lit(False) if orientation is None else orientation.isin(6, 8)
    return df.select(
        "image_id",
        F.when(turn, F.col("height")).otherwise(F.col("width")).cast("int").alias("width"),
        F.when(turn, F.col("width")).otherwise(F.col("height")).cast("int").alias("height"),
    )


def size_plan(images: DataFrame, mode: str, size: int | None = None, orientation: Column | None = None) -> DataFrame:
    """Resize (and crop) plan of every sized image for one mode.

    serving: scale min(size/w, size/h), sides truncated (small images grow).
    training: scale size / longer side, sides rounded up, unchanged at scale 1.
    preview: shrink to size on the longer side only when larger, sides truncated.
    center_crop: the centred square of the shorter side, resized to size x size.
    """
    size = size or DEFAULT_SIZES[mode]
    df = oriented_size(images, orientation)
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    s = F.lit(float(size))
    zero = F.lit(0)
    if mode == "serving":
        r = F.least(s / w, s / h)
        nw, nh = F.floor(w * r), F.floor(h * r)
        crop = (zero, zero, F.col("width"), F.col("height"))
    elif mode == "training":
        r = s / F.greatest(w, h)
        nw = F.when(r != 1, F.ceil(w * r)).otherwise(w)
        nh = F.when(r != 1, F.ceil(h * r)).otherwise(h)
        crop = (zero, zero, F.col("width"), F.col("height"))
    elif mode == "preview":
        r0 = s / F.greatest(w, h)
        r = F.least(r0, F.lit(1.0))
        nw = F.when(r0 < 1, F.floor(w * r0)).otherwise(w)
        nh = F.when(r0 < 1, F.floor(h * r0)).otherwise(h)
        crop = (zero, zero, F.col("width"), F.col("height"))
    elif mode == "center_crop":
        m = F.least(F.col("width"), F.col("height"))
        r = s / m
        nw = nh = s
        crop = (F.floor((F.col("width") - m) / 2), F.floor((F.col("height") - m) / 2), m, m)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.select(
        "image_id", F.lit(mode).alias("mode"), "width", "height",
        crop[0].cast("int").alias("crop_x"), crop[1].cast("int").alias("crop_y"),
        crop[2].cast("int").alias("crop_w"), crop[3].cast("int").alias("crop_h"),
        r.alias("scale"), nw.cast("int").alias("new_width"), nh.cast("int").alias("new_height"),
    )
