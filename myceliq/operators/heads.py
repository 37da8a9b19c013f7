"""Raw detector outputs: decoding grid predictions and merging test-time views.

A detector head predicts, per layer, anchor and grid cell, offsets (tx, ty, tw, th), an
objectness logit and class logits. Decoding turns one such row into a candidate box in pixels
of the model input, numbered as the detector flattens its outputs (layer by layer, then
anchor, row, column). Test-time augmentation scores flipped and rescaled views of an image;
merging maps their candidates back to the original frame and drops the layers each view is
worst at (the coarsest layer of the full-size view and the finest of the smallest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def decode_head(head: DataFrame, layers: DataFrame) -> DataFrame:
    """Candidates (image_id, cand_idx, xc, yc, w, h, obj, scores) from raw head rows.

    ``head``: image_id, layer, anchor, gy, gx and ``raw`` (tx, ty, tw, th, objectness, class
    logits...). ``layers``: layer, stride, ny, nx and ``anchors`` (array of (w, h) in pixels).
    Centres are (2 sigmoid(t) - 0.5 + cell) x stride and sides (2 sigmoid(t))^2 x anchor.
    """
    sizes = layers.select("layer", "stride", "ny", "nx", F.size("anchors").alias("na"), "anchors")
    before = Window.orderBy("layer").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum(F.col("na") * F.col("ny") * F.col("nx")).over(before), F.lit(0)))
    df = head.join(F.broadcast(offsets), "layer")

    def sig(i: int):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw")[i].cast("double")))

    anchor = F.element_at("anchors", F.col("anchor") + 1)
    index = F.col("_offset") + (F.col("anchor") * F.col("ny") + F.col("gy")) * F.col("nx") + F.col("gx")
    logits = F.slice("raw", 6, 1 << 20)
    return df.select(
        "image_id", index.cast("int").alias("cand_idx"),
        ((sig(0) * 2 - 0.5 + F.col("gx")) * F.col("stride")).alias("xc"),
        ((sig(1) * 2 - 0.5 + F.col("gy")) * F.col("stride")).alias("yc"),
        (F.pow(sig(2) * 2, 2) * anchor["w"]).alias("w"),
        (F.pow(sig(3) * 2, 2) * anchor["h"]).alias("h"),
        sig(4).alias("obj"),
        F.transform(logits, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v.cast("double")))).alias("scores"),
    )


def merge_augmented(cands: DataFrame, layers: int = 3) -> DataFrame:
    """Candidates of all views of an image in the original frame, edge layers dropped.

    ``cands``: image_id, view (0 = full size, last = smallest), scale, flip ('lr', 'ud' or
    null), in_w, in_h (model input size of the original), cand_idx (position in the view's
    output) and xc, yc, w, h, obj, scores. A view's candidates are 4^(layers-1) + ... + 1
    equal parts by layer; the first view loses its last part, the last view its first 4^(layers-1)
    parts. Candidates are renumbered view after view.
    """
    g = sum(4**x for x in range(layers))
    per_view = Window.partitionBy("image_id", "view")
    last_view = F.max("view").over(Window.partitionBy("image_id"))
    df = cands.withColumn("_n", F.count(F.lit(1)).over(per_view)).withColumn("_last", last_view)
    unit = F.floor(F.col("_n") / g)
    keep = (
        F.when(F.col("view") == 0, F.col("cand_idx") < F.col("_n") - unit)
        .when(F.col("view") == F.col("_last"), F.col("cand_idx") >= unit * (4 ** (layers - 1)))
        .otherwise(F.lit(True))
    )
    return pooled_views(df.filter(keep), ["cand_idx"])


def merge_views(cells: DataFrame, views: int = 3, layers: int = 3) -> DataFrame:
    """Candidates of all views of an image in the original frame, from the cells that found something.

    ``cells`` has the columns of ``merge_augmented`` with layer (0 finest), anchor, gy and gx instead of cand_idx.
    The full-size view (0) loses its coarsest layer and the last, the smallest, its finest. A repeated cell counts once.
    """
    place = ["view", "layer", "anchor", "gy", "gx"]
    edge = (F.col("view") == 0) & (F.col("layer") == layers - 1) | (F.col("view") == views - 1) & (F.col("layer") == 0)
    return pooled_views(cells.filter(~edge).dropDuplicates(["image_id", *place]), place[1:])


def pooled_views(df: DataFrame, order: list[str]) -> DataFrame:
    """Map the candidates of all views back to the original frame and number them view after view in ``order``."""
    x = F.col("xc") / F.col("scale")
    y = F.col("yc") / F.col("scale")
    df = df.select(
        "image_id", "view", *order,
        F.when(F.col("flip") == "lr", F.col("in_w") - x).otherwise(x).alias("xc"),
        F.when(F.col("flip") == "ud", F.col("in_h") - y).otherwise(y).alias("yc"),
        (F.col("w") / F.col("scale")).alias("w"), (F.col("h") / F.col("scale")).alias("h"), "obj", "scores",
    )
    nth = F.row_number().over(Window.partitionBy("image_id").orderBy("view", *order))
    return df.select("image_id", (nth - 1).cast("int").alias("cand_idx"), "xc", "yc", "w", "h", "obj", "scores")
