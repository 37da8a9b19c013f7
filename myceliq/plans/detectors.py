"""Jobs over raw outputs of the detectors, segmentation models and crop classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.operators import crops, heads, loss, masks, predict
from myceliq.operators import evaluate as ev
from myceliq.sources.tables import Tables

#: Side in pixels of the stretched input whose raw outputs are kept for validation.
RAW_INPUT = 192


def merge_augmented(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of images scored in several views, pooled in the frame of the unscaled input."""
    cells = Tables(spark, root).detector_outputs.where("stage = 'decoded'")
    return heads.merge_views(cells.withColumnsRenamed({"input_width": "in_w", "input_height": "in_h"}))


def augmentation_gain(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per tenant from the full-size view alone ('single') and from all test-time views ('merged')."""
    t = Tables(spark, root)
    cells = t.detector_outputs.where("stage = 'decoded'").withColumnsRenamed({"input_width": "in_w", "input_height": "in_h"})
    sizes = cells.groupBy("image_id").agg(F.max("in_w").alias("width"), F.max("in_h").alias("height"))
    images = materialize(t.image_catalog.drop("width", "height", "split").join(sizes, "image_id").withColumn("split", F.lit("val")))
    labels = materialize(ev.val_labels(t.gt_boxes, images))
    place = ["layer", "anchor", "gy", "gx"]
    single = heads.pooled_views(cells.where("view = 0").dropDuplicates(["image_id", *place]), place)
    scores = []
    for method, candidates in (("single", single), ("merged", heads.merge_views(cells))):
        dets = materialize(predict.eval_detections(candidates.join(images.select("image_id", "client", "usecase"), "image_id")))
        scores.append(ev.mean_precision(dets, labels, images).withColumn("method", F.lit(method)))
    return scores[0].unionByName(scores[1]).select("client", "usecase", "method", "images", "labels", "map50", "map50_95")


def detection_loss(spark: SparkSession, root: str) -> DataFrame:
    """Box, objectness and class loss of every image with raw detector outputs."""
    t = Tables(spark, root)
    cells = t.detector_outputs.where("stage = 'raw'").dropDuplicates(["image_id", "layer", "anchor", "gy", "gx"])
    raw = F.concat(F.array("xc", "yc", "w", "h", F.col("obj").cast("double")), F.col("scores").cast("array<double>"))
    head = materialize(cells.select("image_id", "layer", "anchor", "gy", "gx", raw.alias("raw")))
    labels = t.gt_boxes.join(head.select("image_id").distinct(), "image_id", "left_semi")
    return loss.detection_loss(head, labels, size=RAW_INPUT)


def mask_runs(outputs: DataFrame) -> DataFrame:
    """Pixel runs (image_id, det_idx, y, x_start, x_end) of the detections in ``outputs``, on their prototype grid."""
    found = outputs.where("part = 'detection'").select("image_id", F.col("idx").alias("det_idx"), F.col("data").alias("coef"), "x1", "y1", "x2", "y2", F.lit(1).alias("in_w"), F.lit(1).alias("in_h"))
    layers = F.sort_array(F.collect_list(F.struct("idx", "data")))
    grids = outputs.where("part = 'prototype'").groupBy("image_id", F.col("height").alias("mh"), F.col("width").alias("mw"))
    grids = grids.agg(F.count(F.lit(1)).alias("c"), F.flatten(F.transform(layers, lambda layer: layer["data"])).alias("proto"))
    return masks.assemble_masks(found, grids)


def distinct_outputs(t: Tables) -> DataFrame:
    """Segmentation outputs, each once."""
    return t.mask_outputs.dropDuplicates(["image_id", "part", "idx"])


def assemble_masks(spark: SparkSession, root: str) -> DataFrame:
    """The mask of every segmented detection as pixel runs, with its class and confidence."""
    outputs = distinct_outputs(Tables(spark, root))
    found = outputs.where("part = 'detection'").select("image_id", F.col("idx").alias("det_idx"), "cls", "conf")
    return mask_runs(outputs).join(found, ["image_id", "det_idx"])


def evaluate_masks(spark: SparkSession, root: str) -> DataFrame:
    """Box and mask accuracy of the segmented images per tenant and class, both measured on the prototype grid."""
    t = Tables(spark, root)
    outputs = materialize(distinct_outputs(t))
    grid = outputs.where("part = 'prototype'").groupBy("image_id").agg(F.max("width").alias("width"), F.max("height").alias("height"))
    images = materialize(t.image_catalog.drop("width", "height", "split").join(grid, "image_id").withColumn("split", F.lit("val")))
    shapes = t.gt_boxes.join(grid.select("image_id"), "image_id", "left_semi")
    corners = [(F.col(c) * F.col(side)).alias(c) for c, side in (("x1", "width"), ("y1", "height"), ("x2", "width"), ("y2", "height"))]
    found = outputs.where("part = 'detection'").select("image_id", F.col("idx").alias("det_idx"), "cls", "conf", *corners)
    label_runs = masks.rasterize(masks.pixel_polygons(shapes, images))
    return ev.evaluate_masks(found, materialize(mask_runs(outputs)), ev.val_labels(shapes, images), materialize(label_runs), images)


def classification_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Top-1 and top-5 accuracy and cross-entropy of each crop classifier, overall (truth -1) and per class."""
    crops_ = Tables(spark, root).crop_scores.where("cls is not null").dropDuplicates(["classifier", "crop_id"])
    return ev.classification_accuracy(crops_.select("classifier", F.col("logits").alias("scores"), F.col("cls").alias("truth")), ("classifier",))


def confirm_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections of the command-line preset that the second-stage classifier gives the same class."""
    t = Tables(spark, root)
    # A detection cropped twice is judged by its first crop.
    second = t.crop_scores.where("classifier = 'second-stage'").groupBy("image_id", F.col("cand_idx").alias("det_idx"))
    second = second.agg(F.min_by("logits", "crop_id").alias("scores"))
    scored = t.candidates.join(second.select("image_id").distinct(), "image_id", "left_semi")
    found = predict.suppress_boxes(scored).withColumnRenamed("cand_idx", "det_idx")
    return crops.confirm_detections(found, second).withColumnRenamed("det_idx", "cand_idx")


def counting_error(spark: SparkSession, root: str) -> DataFrame:
    """How far automatic object counts are from the counts users corrected, per tenant and class."""
    t = Tables(spark, root)
    return predict.counting_error(t.image_catalog, t.candidates, t.usecases, t.usecase_classes)
