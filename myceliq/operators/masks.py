"""Mask tables: polygon labels as pixel runs, overlap resolution and pixel IoU.

A mask is stored as runs: one row per image row ``y`` and maximal horizontal span
``[x_start, x_end)`` of pixels. Runs grow with the outline length times the object height,
never with the pixel count, and two masks overlap exactly where two runs of the same row do.

Filling follows the pixel-centre rule: pixel (x, y) belongs to a polygon when its centre
(x + 0.5, y + 0.5) lies inside by the even-odd rule. Vertices are first scaled to pixels and
truncated to integers. An edge counts for the rows whose centre line lies in
``[min(y0, y1), max(y0, y1))``, so a vertex shared by two edges is never counted twice and
horizontal edges never count.

Polygons are hash-partitioned by image once. Later steps (crossings per row, the numbering of an
image's objects, the join of two masks of one image) are keyed by image first and reuse that
partitioning without another shuffle. Only the painting of shared pixels deals out single image rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from myceliq.functions.groups import whole_groups

RUN_KEYS = ["image_id", "label_idx"]

RESOLVED = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x_start", T.IntegerType()),
        T.StructField("x_end", T.IntegerType()),
        T.StructField("obj", T.IntegerType()),
        T.StructField("label_idx", T.IntegerType()),
        T.StructField("area", T.LongType()),
    ]
)


def pixel_polygons(labels: DataFrame, images: DataFrame, downsample: int = 1) -> DataFrame:
    """Polygon labels with integer pixel vertices and the (downsampled) mask size.

    Rows without a polygon of at least three points, or whose image has no usable size,
    are left out. The result is hash-partitioned by image_id.
    """
    sizes = images.select(
        "image_id",
        F.floor(F.col("width") / downsample).cast("int").alias("mask_w"),
        F.floor(F.col("height") / downsample).cast("int").alias("mask_h"),
        "width",
        "height",
    ).filter((F.col("mask_w") > 0) & (F.col("mask_h") > 0))
    polys = labels.filter(F.size("polygon") >= 3).select("image_id", "label_idx", "cls", "polygon")
    df = polys.join(sizes, "image_id")

    def trunc(p):
        # Pixel coordinates truncated toward zero, as an integer cast does.
        return F.struct(
            ((p["x"] * F.col("width")).cast("int") / downsample).alias("x"),
            ((p["y"] * F.col("height")).cast("int") / downsample).alias("y"),
        )

    df = df.select("image_id", "label_idx", "cls", "mask_w", "mask_h", F.transform("polygon", trunc).alias("vertices"))
    return df.dropna(subset=["vertices"]).repartition("image_id")


def rasterize(polygons: DataFrame) -> DataFrame:
    """Pixel runs (image_id, label_idx, cls, y, x_start, x_end) of ``pixel_polygons`` rows.

    Runs are clipped to the mask; x_end is exclusive.
    """
    n = F.size("vertices")
    edges = F.transform(
        "vertices",
        lambda p, i: F.struct(
            p["x"].alias("x0"),
            p["y"].alias("y0"),
            F.element_at("vertices", (i + 1) % n + 1)["x"].alias("x1"),
            F.element_at("vertices", (i + 1) % n + 1)["y"].alias("y1"),
        ),
    )
    df = polygons.select("image_id", "label_idx", "cls", "mask_w", "mask_h", F.explode(edges).alias("e"))
    df = df.filter(F.col("e.y0") != F.col("e.y1"))
    lo = F.least("e.y0", "e.y1")
    hi = F.greatest("e.y0", "e.y1")
    # Rows whose centre line y + 0.5 lies in [lo, hi), clipped to the mask.
    first = F.greatest(F.ceil(lo - 0.5), F.lit(0)).cast("int")
    last = F.least(F.ceil(hi - 0.5) - 1, F.col("mask_h") - 1).cast("int")
    df = df.withColumn("_first", first).withColumn("_last", last).filter(F.col("_first") <= F.col("_last"))
    df = df.withColumn("y", F.explode(F.sequence("_first", "_last")))
    yc = F.col("y") + 0.5
    cross = F.col("e.x0") + (yc - F.col("e.y0")) * (F.col("e.x1") - F.col("e.x0")) / (F.col("e.y1") - F.col("e.y0"))
    rows = df.groupBy("image_id", "label_idx", "cls", "mask_w", "y").agg(F.array_sort(F.collect_list(cross)).alias("_c"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.floor(F.size("_c") / 2).cast("int") - 1),
        lambda k: F.struct(F.element_at("_c", 2 * k + 1).alias("a"), F.element_at("_c", 2 * k + 2).alias("b")),
    )
    runs = rows.filter(F.size("_c") >= 2).select("image_id", "label_idx", "cls", "mask_w", "y", F.explode(pairs).alias("_r"))
    x_start = F.greatest(F.ceil(F.col("_r.a") - 0.5), F.lit(0)).cast("int")
    x_end = F.least(F.ceil(F.col("_r.b") - 0.5), F.col("mask_w")).cast("int")
    runs = runs.select("image_id", "label_idx", "cls", F.col("y").cast("int"), x_start.alias("x_start"), x_end.alias("x_end"))
    return runs.filter(F.col("x_start") < F.col("x_end"))


def mask_areas(runs: DataFrame, keys: list[str] = RUN_KEYS) -> DataFrame:
    """Pixel count per mask."""
    return runs.groupBy(*keys).agg(F.sum(F.col("x_end") - F.col("x_start")).cast("long").alias("area"))


def number_by_area(runs: DataFrame) -> DataFrame:
    """Object numbers 1..n per image by descending area (ties: lower label_idx first)."""
    areas = mask_areas(runs)
    order = Window.partitionBy("image_id").orderBy(F.col("area").desc(), F.col("label_idx"))
    return areas.withColumn("obj", F.row_number().over(order).cast("int"))


def _highest(lo: np.ndarray, hi: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the last span [lo, hi) that covers it, or -1.

    A span is the union of two blocks whose length is a power of two. Blocks are passed on to their halves,
    longest first, so the work doesn't depend on how many spans lie on each other.
    """
    last = np.full(n, -1)
    spans = np.arange(len(lo))
    level = np.frexp(hi - lo)[1] - 1
    for power in range(level.max(initial=0), -1, -1):
        of = level == power
        np.maximum.at(last, lo[of], spans[of])
        np.maximum.at(last, hi[of] - (1 << power), spans[of])
        if power:
            half = 1 << power - 1
            last[half:] = np.maximum(last[half:], last[:-half])
    return last


def _paint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Visible runs of rows sorted by image, y and object: a shared pixel goes to the highest object number."""
    for batch in whole_groups(batches, ["image_id", "y"]):
        image, y, starts, ends, objs = (batch.column(c).to_numpy() for c in ("image_id", "y", "x_start", "x_end", "obj"))
        # All image rows are laid one behind the other on one line, with a gap between them.
        line = np.cumsum(np.r_[0, (image[1:] != image[:-1]) | (y[1:] != y[:-1])]) * (int(ends.max()) + 1)
        cuts = np.unique(np.r_[line + starts, line + ends])
        owner = _highest(np.searchsorted(cuts, line + starts), np.searchsorted(cuts, line + ends), len(cuts))
        seg = np.flatnonzero(owner >= 0)
        owner = owner[seg]
        # Join neighbouring segments with the same owner into one run.
        new_run = np.r_[True, (seg[1:] != seg[:-1] + 1) | (objs[owner[1:]] != objs[owner[:-1]])]
        heads = np.flatnonzero(new_run)
        tails = np.r_[heads[1:], len(seg)] - 1
        owner = owner[heads]
        spans = {"x_start": cuts[seg[heads]] - line[owner], "x_end": cuts[seg[tails] + 1] - line[owner]}
        shown = batch.take(pa.array(owner))
        columns = [pa.array(spans[c].astype(np.int32)) if c in spans else shown.column(c) for c in RESOLVED.fieldNames()]
        yield pa.RecordBatch.from_arrays(columns, RESOLVED.fieldNames())


def resolve_overlaps(runs: DataFrame) -> DataFrame:
    """One overlap mask per image: objects numbered by descending area, smaller on top.

    Returns the visible runs (image_id, y, x_start, x_end, obj, label_idx, area). Pixels are shared within an
    image row only, so the rows are dealt out one by one, and each Python call paints many at once.
    """
    numbered = runs.join(number_by_area(runs).select("image_id", "label_idx", "obj", "area"), RUN_KEYS)
    slim = numbered.select(*(F.col(f.name).cast(f.dataType) for f in RESOLVED.fields))
    return slim.repartition("image_id", "y").sortWithinPartitions("image_id", "y", "obj").mapInArrow(_paint, RESOLVED)


def mask_overlap_join(a: DataFrame, b: DataFrame, tile: int = 64, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pixel intersection, union and IoU of every pair of masks of one image that share a pixel.

    ``a`` and ``b`` are run tables (image_id, label_idx, y, x_start, x_end). Each run is
    binned into ``tile``-pixel tiles of its row; runs meet in the tile that holds the start
    of their overlap, so a pair of runs is counted once and a row never pairs all its runs.
    Pairs that share no pixel have IoU 0 and are not listed. Per-mask columns named in
    ``keep`` (for example the class) are carried as ``a_<name>`` and ``b_<name>``.
    """

    def tiled(df: DataFrame, side: str) -> DataFrame:
        t = F.sequence(F.floor(F.col("x_start") / tile), F.floor((F.col("x_end") - 1) / tile))
        return df.select(
            "image_id", "y", F.col("label_idx").alias(f"{side}_label"),
            F.col("x_start").alias(f"{side}_x0"), F.col("x_end").alias(f"{side}_x1"), F.explode(t).alias("_tile"),
        )

    joined = tiled(a, "a").join(tiled(b, "b"), ["image_id", "y", "_tile"])
    ix0 = F.greatest("a_x0", "b_x0")
    ix1 = F.least("a_x1", "b_x1")
    joined = joined.filter((ix0 < ix1) & (F.floor(ix0 / tile) == F.col("_tile")))
    inter = joined.groupBy("image_id", "a_label", "b_label").agg(F.sum(ix1 - ix0).cast("long").alias("inter"))
    def info(df: DataFrame, side: str) -> DataFrame:
        return mask_areas(df, [*RUN_KEYS, *keep]).select(
            "image_id", F.col("label_idx").alias(f"{side}_label"), *[F.col(k).alias(f"{side}_{k}") for k in keep],
            F.col("area").alias(f"{side}_area"),
        )

    area_a = info(a, "a")
    area_b = info(b, "b")
    out = inter.join(area_a, ["image_id", "a_label"]).join(area_b, ["image_id", "b_label"])
    union = F.col("a_area") + F.col("b_area") - F.col("inter")
    return out.select(
        "image_id", "a_label", "b_label", *[f"{side}_{k}" for k in keep for side in ("a", "b")],
        "a_area", "b_area", "inter", union.alias("union"),
        (F.col("inter") / union).alias("iou"),
    )


ASSEMBLED = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("x_start", T.IntegerType()),
        T.StructField("x_end", T.IntegerType()),
    ]
)


def _assemble_image(dets: pd.DataFrame, protos: pd.DataFrame) -> pd.DataFrame:
    """Mask runs of one image's detections on its prototype grid."""
    if dets.empty or protos.empty:
        return pd.DataFrame({f.name: pd.Series(dtype="int64") for f in ASSEMBLED.fields})
    p = protos.iloc[0]
    c, mh, mw = int(p["c"]), int(p["mh"]), int(p["mw"])
    basis = np.asarray(p["proto"], dtype=np.float32).reshape(c, mh * mw)
    coef = np.stack([np.asarray(v, dtype=np.float32) for v in dets["coef"]])
    prob = 1.0 / (1.0 + np.exp(-(coef @ basis))).reshape(len(dets), mh, mw)
    sx = mw / dets["in_w"].to_numpy(dtype=float)
    sy = mh / dets["in_h"].to_numpy(dtype=float)
    x1, x2 = dets["x1"].to_numpy() * sx, dets["x2"].to_numpy() * sx
    y1, y2 = dets["y1"].to_numpy() * sy, dets["y2"].to_numpy() * sy
    cols = np.arange(mw)[None, None, :]
    rows = np.arange(mh)[None, :, None]
    inside = (cols >= x1[:, None, None]) & (cols < x2[:, None, None]) & (rows >= y1[:, None, None]) & (rows < y2[:, None, None])
    keep = (prob > 0.5) & inside
    edges = np.diff(np.pad(keep.astype(np.int8), ((0, 0), (0, 0), (1, 1))), axis=2)
    k, y, xs = np.nonzero(edges == 1)
    _, _, xe = np.nonzero(edges == -1)
    return pd.DataFrame(
        {
            "image_id": dets["image_id"].iloc[0],
            "det_idx": dets["det_idx"].to_numpy()[k],
            "y": y,
            "x_start": xs,
            "x_end": xe,
        }
    )


def assemble_masks(dets: DataFrame, protos: DataFrame) -> DataFrame:
    """Instance masks of detections as runs on the prototype grid of their image.

    ``dets``: image_id, det_idx, coef (mask coefficients), x1..y2 (box in model-input
    pixels), in_w, in_h (model input size). ``protos``: image_id, c, mh, mw and ``proto``
    (c x mh x mw values, row-major). A pixel belongs to a detection's mask when the sigmoid of
    its coefficients times the prototypes exceeds 0.5 and the pixel lies in the box scaled to
    the grid (half-open on the right and bottom). One image's detections and prototypes form
    one pandas group, so the prototypes are never copied per detection.
    """
    slim = dets.select("image_id", "det_idx", "coef", "x1", "y1", "x2", "y2", "in_w", "in_h")
    return slim.groupBy("image_id").cogroup(protos.groupBy("image_id")).applyInPandas(_assemble_image, ASSEMBLED)
