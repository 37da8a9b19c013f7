"""Scoring post-processing: candidate selection, routing, suppression and response records.

Raw candidates carry a centre box in pixels, an objectness and one probability per model
class. Selection, corner conversion and thresholds are native expressions evaluated before
the single shuffle by image_id that suppression needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.boxes import corners
from myceliq.operators.catalog import TENANT
from myceliq.operators.suppress import COMMAND_LINE, POOLED, SERVING, VALIDATION, Preset, suppress

RAW_COLUMNS = ["image_id", "cand_idx", "client", "usecase", "model_version", "xc", "yc", "w", "h", "obj", "scores"]


def candidate_corners(df: DataFrame) -> DataFrame:
    """Add x1, y1, x2, y2 from the centre box."""
    return df.withColumns(corners(F.col("xc"), F.col("yc"), F.col("w"), F.col("h")))


def select_candidates(
    candidates: DataFrame,
    conf: float = 0.25,
    multi_label: bool = False,
    classes: Iterable[int] | None = None,
    cap: int | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Candidates passing objectness and class confidence, as best class or every passing class.

    Returns image_id, cand_idx, client, usecase, cls, conf and corners. With ``cap`` only the
    ``cap`` most confident rows per image are kept (ties: lower cand_idx, then lower cls).
    """
    obj = F.col("obj").cast("double")
    df = candidates.filter(obj > F.lit(conf))
    if multi_label:
        df = df.select("*", F.posexplode("scores").alias("cls", "_score")).withColumn(
            "conf", obj * F.col("_score").cast("double")
        )
    else:
        best = F.array_position(F.col("scores"), F.array_max("scores")) - 1
        df = df.withColumn("cls", best.cast("int")).withColumn(
            "conf", obj * F.try_element_at(F.col("scores"), (F.col("cls") + 1)).cast("double")
        )
    df = df.filter(F.col("conf") > F.lit(conf))
    if classes is not None:
        df = df.filter(F.col("cls").isin(list(classes)))
    df = candidate_corners(df).select(
        "image_id", "cand_idx", *TENANT, *keep, F.col("cls").cast("int"), "conf", "x1", "y1", "x2", "y2"
    )
    if cap is not None:
        w = Window.partitionBy("image_id").orderBy(F.col("conf").desc(), "cand_idx", "cls")
        df = df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cap).drop("_r")
    return df


def routable(candidates: DataFrame, usecases: DataFrame) -> DataFrame:
    """Candidates of tenants that have a serving model (model_name not null)."""
    served = usecases.filter(F.col("model_name").isNotNull()).select(*TENANT)
    return candidates.join(served, TENANT, "left_semi")


def rejected_tenants(candidates: DataFrame, usecases: DataFrame) -> DataFrame:
    """Tenants whose candidates are rejected for lack of a model, with their candidate count."""
    served = usecases.filter(F.col("model_name").isNotNull()).select(*TENANT)
    return candidates.join(served, TENANT, "left_anti").groupBy(*TENANT).agg(F.count(F.lit(1)).alias("candidates"))


def detections(candidates: DataFrame, preset: Preset, carried: Sequence[str] = ()) -> DataFrame:
    """Candidates selected and suppressed with ``preset``; one row per kept detection, with its ``carried`` columns."""
    selected = select_candidates(candidates, preset.conf, preset.multi_label)
    return suppress(selected, preset, carried=carried)


def class_names(usecase_classes: DataFrame) -> DataFrame:
    """Per tenant and model index (cls), the registered class name."""
    return usecase_classes.groupBy(*TENANT, F.col("order_class").alias("cls")).agg(F.min("class_name").alias("name"))


def serving_detections(candidates: DataFrame, usecases: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Detections of routed requests with the serving preset (class-agnostic), named by the tenant whose model found them."""
    dets = detections(routable(candidates, usecases), SERVING, carried=TENANT)
    return dets.join(class_names(usecase_classes), TENANT + ["cls"], "left").select(
        "image_id", "det_idx", "x1", "y1", "x2", "y2", "conf", "cls", "name", *TENANT
    )


def suppress_boxes(candidates: DataFrame, preset: Preset = COMMAND_LINE) -> DataFrame:
    """Per-class greedy suppression with the command-line preset."""
    return detections(candidates, preset).select("image_id", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2")


def eval_detections(candidates: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Multi-label, per-class suppression with the validation preset."""
    dets = detections(candidates, VALIDATION, carried)
    return dets.select("image_id", "det_idx", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2", *carried)


def merge_boxes(candidates: DataFrame, preset: Preset = COMMAND_LINE) -> DataFrame:
    """Kept boxes replaced by the confidence-weighted mean of their voters (at least two)."""
    selected = select_candidates(candidates, preset.conf, preset.multi_label)
    return suppress(selected, preset, merge=True).select(
        "image_id", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2", "voters"
    )


def autolabel(candidates: DataFrame, label_boxes: DataFrame, preset: Preset = COMMAND_LINE) -> DataFrame:
    """Suppression with known labels added as candidates of confidence 1.

    ``label_boxes`` carries image_id, label_idx, cls and pixel corners; each label becomes a
    candidate with cand_idx = -1 - label_idx. Images without candidates keep their labels.
    """
    selected = select_candidates(candidates, preset.conf, preset.multi_label).select(
        "image_id", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2"
    )
    labels = label_boxes.select(
        "image_id",
        (F.lit(-1) - F.col("label_idx")).cast("int").alias("cand_idx"),
        "cls",
        F.lit(1.0).alias("conf"),
        "x1", "y1", "x2", "y2",
    )
    return suppress(selected.unionByName(labels), preset).select("image_id", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2")


def ensemble(candidates: DataFrame, preset: Preset = POOLED, model_col: str = "model_version") -> DataFrame:
    """Pool all candidates of every model that scored an image, then suppress once.

    Each image's models (distinct ``model_col`` values) are numbered in ``model``; a null one counts as ''.
    """
    candidates = candidates.withColumn(model_col, F.coalesce(F.col(model_col), F.lit("")))
    models = candidates.select("image_id", model_col).distinct().withColumn(
        "model", F.dense_rank().over(Window.partitionBy("image_id").orderBy(model_col)) - 1
    )
    selected = select_candidates(candidates, preset.conf, preset.multi_label, keep=[model_col])
    kept = suppress(selected, preset, carried=[model_col]).join(models, ["image_id", model_col])
    return kept.select("image_id", "det_idx", "model", "cand_idx", "cls", "conf", "x1", "y1", "x2", "y2", model_col)


def route_requests(candidates: DataFrame, usecases: DataFrame) -> DataFrame:
    """Each scored (image, tenant) with the tenant's model, 'routed' or 'rejected'."""
    per = usecases.groupBy(*TENANT).agg(F.count(F.lit(1)).alias("_n"), F.first("model_name", ignorenulls=True).alias("_model"))
    df = candidates.select("image_id", *TENANT).distinct().join(per, TENANT, "left")
    model = F.when(F.col("_n") == 1, F.col("_model"))
    return df.select(
        "image_id", *TENANT, model.alias("model_name"),
        F.when(model.isNotNull(), F.lit("routed")).otherwise(F.lit("rejected")).alias("status"),
    )


def counting_error(images: DataFrame, candidates: DataFrame, usecases: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Detected against corrected object counts per tenant and registered class, over images whose counts users corrected.

    Only images that the tenant's own model scored are compared. A class without entry or detection counts 0 there.
    """
    keys = ["image_id", *TENANT]
    routed = route_requests(candidates, usecases).where("status = 'routed'").select(*keys)
    corrected = images.where("is_feedback = 1 and class_count is not null").join(routed, keys, "left_semi").select(*keys, "class_count")
    found = serving_detections(candidates.join(corrected, keys, "left_semi"), usecases, usecase_classes)
    found = found.groupBy(*keys, F.col("cls").alias("order_class")).agg(F.count(F.lit(1)).alias("_detected"))
    classes = usecase_classes.select(*TENANT, "id_class", "order_class", "class_name").distinct()
    entries = F.filter("class_count", lambda entry: entry["class"] == F.col("id_class"))
    total = F.aggregate(entries, F.lit(0).cast("long"), lambda sum_, entry: sum_ + F.coalesce(entry["count"], F.lit(0)))
    both = corrected.join(classes, TENANT).withColumn("_corrected", total).join(found, [*keys, "order_class"], "left")
    detected = F.coalesce("_detected", F.lit(0))
    return both.groupBy(*TENANT, "id_class", "class_name").agg(
        F.count(F.lit(1)).alias("images"), F.sum("_corrected").alias("corrected"), F.sum(detected).alias("detected"),
        F.avg(F.abs(detected - F.col("_corrected"))).alias("mean_abs_error"),
    )


def count_objects(dets: DataFrame) -> DataFrame:
    """Per image with detections: total and a map of class name (or decimal cls) to count."""
    key = F.coalesce(F.col("name"), F.col("cls").cast("string"))
    per = dets.groupBy("image_id", key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("image_id").agg(
        F.sum("_n").cast("bigint").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("_k", F.col("_n").cast("int")))).alias("counts"),
    )


def prediction_records(routes: DataFrame, images: DataFrame, dets: DataFrame) -> DataFrame:
    """One response record per routed image: size, counts per class name and named boxes.

    An image that several tenants sent has one record, under the first of them by name.
    """
    boxes = dets.groupBy("image_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("det_idx", "x1", "y1", "x2", "y2", "conf", "cls", "name"))),
            lambda s: F.struct(
                s["x1"].alias("xmin"), s["y1"].alias("ymin"), s["x2"].alias("xmax"), s["y2"].alias("ymax"),
                s["conf"].alias("confidence"), s["cls"].alias("class"), s["name"].alias("name"),
            ),
        ).alias("result")
    )
    empty_result = F.array().cast(
        "array<struct<xmin:double,ymin:double,xmax:double,ymax:double,confidence:double,class:int,name:string>>"
    )
    found = F.transform("result", lambda box: F.coalesce(box["name"], box["class"].cast("string")))
    counts = F.map_from_entries(
        F.transform(F.array_distinct(found), lambda name: F.struct(name, F.size(F.filter(found, lambda other: other == name))))
    )
    tenants = routes.filter(F.col("status") == "routed").groupBy("image_id").agg(F.min(F.struct(*TENANT)).alias("tenant"))
    return (
        tenants.join(images.select("image_id", "width", "height"), "image_id", "left")
        .join(boxes, "image_id", "left")
        .withColumn("result", F.coalesce("result", empty_result))
        .select("image_id", "width", "height", counts.alias("count_detection"), "result", "tenant.*")
    )


def top_classes(candidates: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` classes of each distinct candidate by softmax of its scores."""
    df = candidates.dropDuplicates(RAW_COLUMNS)
    total = F.aggregate(F.col("scores"), F.lit(0.0), lambda acc, s: acc + F.exp(s.cast("double")))
    probs = F.transform(F.col("scores"), lambda s, i: F.struct((-F.exp(s.cast("double"))).alias("neg"), i.alias("cls")))
    ranked = F.slice(F.array_sort(probs), 1, k)
    return df.select("image_id", "cand_idx", total.alias("_total"), F.posexplode(ranked).alias("_pos", "_e")).select(
        "image_id", "cand_idx", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_e.cls").cast("int").alias("cls"),
        (-F.col("_e.neg") / F.col("_total")).alias("prob"),
    )


def clip_boxes(candidates: DataFrame, images: DataFrame) -> DataFrame:
    """Distinct candidates' corners clamped to [0, width] and [0, height]."""
    sizes = images.filter(F.col("width").isNotNull() & F.col("height").isNotNull()).select("image_id", "width", "height")
    df = candidate_corners(candidates.dropDuplicates(RAW_COLUMNS)).join(sizes, "image_id", "inner")

    def clamp(c, hi):
        return F.least(F.greatest(F.col(c), F.lit(0.0)), F.col(hi).cast("double"))

    return df.select(
        "image_id", "cand_idx",
        clamp("x1", "width").alias("x1"), clamp("y1", "height").alias("y1"),
        clamp("x2", "width").alias("x2"), clamp("y2", "height").alias("y2"),
    )


def general_format(v):
    """A number with up to 6 significant digits and no trailing zeros, as C's '%g' prints it."""
    text = F.format_string("%.6g", v)
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(text, r"\.(e|$)", "$1")


def label_lines(dets: DataFrame, images: DataFrame, with_conf: bool = True) -> DataFrame:
    """Per image, normalized label text lines 'cls xc yc w h [conf]' in det_idx order ('%g')."""
    sizes = images.filter((F.col("width") > 0) & (F.col("height") > 0)).select("image_id", "width", "height")
    df = dets.join(sizes, "image_id", "inner")
    w = F.col("width").cast("double")
    h = F.col("height").cast("double")
    nums = [
        ((F.col("x1") + F.col("x2")) / 2) / w,
        ((F.col("y1") + F.col("y2")) / 2) / h,
        (F.col("x2") - F.col("x1")) / w,
        (F.col("y2") - F.col("y1")) / h,
    ]
    if with_conf:
        nums.append(F.col("conf"))
    line = F.concat_ws(" ", F.col("cls").cast("string"), *[general_format(v) for v in nums])
    return df.groupBy("image_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("det_idx", line.alias("line")))), lambda s: s["line"]).alias("lines")
    )


def coco_results(dets: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """COCO result records of ``dets``, which carry their tenant: global category id, top-left box to 3 decimals, score to 5."""
    ids = usecase_classes.groupBy(*TENANT, F.col("order_class").alias("cls")).agg(F.min("id_class").alias("_id"))
    df = dets.join(ids, TENANT + ["cls"], "left")
    bbox = F.array(
        F.bround(F.col("x1"), 3), F.bround(F.col("y1"), 3),
        F.bround(F.col("x2") - F.col("x1"), 3), F.bround(F.col("y2") - F.col("y1"), 3),
    )
    return df.select(
        F.col("image_id").cast("string").alias("image_id"), "det_idx",
        F.coalesce(F.col("_id"), F.col("cls")).cast("int").alias("category_id"),
        bbox.alias("bbox"), F.bround(F.col("conf"), 5).alias("score"), *TENANT,
    )
