"""Scoring jobs: routing, candidate selection, suppression presets and response records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.operators import crops, geometry, overlays, predict
from myceliq.operators.catalog import TENANT
from myceliq.sources.tables import Tables


# Reference SQL (DuckDB) stating what route_requests returns, over the tables as views.
ROUTE_REQUESTS_SQL = """
WITH t AS (SELECT DISTINCT image_id, client, usecase FROM candidates),
m AS (SELECT client, usecase, count(*) AS n, max(model_name) AS model_name FROM usecases GROUP BY ALL)
SELECT t.image_id, t.client, t.usecase, CASE WHEN m.n = 1 THEN m.model_name END AS model_name,
       CASE WHEN m.n = 1 AND m.model_name IS NOT NULL THEN 'routed' ELSE 'rejected' END AS status
FROM t LEFT JOIN m USING (client, usecase)
"""


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each scored image with its tenant's model, routed or rejected."""
    t = Tables(spark, root)
    return predict.route_requests(t.candidates, t.usecases)


# Reference SQL (DuckDB) stating what select_candidates returns with its defaults, over the tables as views.
SELECT_CANDIDATES_SQL = """
WITH b AS (
  SELECT image_id, cand_idx, CAST(obj AS DOUBLE) AS obj, scores,
         list_position(scores, list_max(scores)) - 1 AS cls
  FROM (SELECT DISTINCT * FROM candidates) WHERE CAST(obj AS DOUBLE) > 0.25
), c AS (
  SELECT image_id, cand_idx, CAST(cls AS INTEGER) AS cls, obj * CAST(scores[cls + 1] AS DOUBLE) AS conf FROM b
)
SELECT image_id, cand_idx, cls, conf FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY conf DESC, cand_idx, cls) AS r FROM c WHERE conf > 0.25
) WHERE r <= 30000
"""


def select_candidates(spark: SparkSession, root: str, conf: float = 0.25, multi_label: bool = False, classes=None) -> DataFrame:
    """Distinct candidates passing the thresholds, at most 30000 per image."""
    cands = Tables(spark, root).candidates.dropDuplicates(predict.RAW_COLUMNS)
    return predict.select_candidates(cands, conf, multi_label, classes, cap=30000).select("image_id", "cand_idx", "cls", "conf")


def serving_detections(spark: SparkSession, root: str) -> DataFrame:
    """Final named detections of routed requests with the serving preset."""
    t = Tables(spark, root)
    return predict.serving_detections(t.candidates, t.usecases, t.usecase_classes).select(
        "image_id", "det_idx", "x1", "y1", "x2", "y2", "conf", "cls", "name"
    )


# Reference SQL (DuckDB) stating what rejected_requests returns, over the tables as views.
REJECTED_REQUESTS_SQL = """
SELECT client, usecase, count(*) AS candidates FROM candidates c
WHERE NOT EXISTS (
  SELECT 1 FROM usecases u WHERE u.client = c.client AND u.usecase = c.usecase AND u.model_name IS NOT NULL
)
GROUP BY client, usecase
"""


def rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    """Tenants whose scoring requests were rejected for lack of a model, with candidate counts."""
    t = Tables(spark, root)
    return predict.rejected_tenants(t.candidates, t.usecases)


def suppress_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Per-class greedy suppression with the command-line preset."""
    return predict.suppress_boxes(Tables(spark, root).candidates)


def eval_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detections for evaluation with the validation preset."""
    return predict.eval_detections(Tables(spark, root).candidates)


def count_objects(spark: SparkSession, root: str) -> DataFrame:
    """Serving detections per image and class name."""
    return predict.count_objects(serving_detections(spark, root))


def prediction_records(spark: SparkSession, root: str) -> DataFrame:
    """One response record per routed image."""
    t = Tables(spark, root)
    dets = serving_detections(spark, root)
    return predict.prediction_records(predict.route_requests(t.candidates, t.usecases), t.image_catalog, dets).select(
        "image_id", "width", "height", "count_detection", "result"
    )


# Reference SQL (DuckDB) stating what top_classes returns, over the tables as views.
TOP_CLASSES_SQL = """
WITH d AS (
  SELECT image_id, cand_idx, scores, row_number() OVER () AS row_id
  FROM (SELECT DISTINCT * FROM candidates)
), e AS (
  SELECT image_id, cand_idx, row_id, scores,
         list_sum(list_transform(scores, lambda s: exp(CAST(s AS DOUBLE)))) AS total,
         unnest(generate_series(1, len(scores))) AS i
  FROM d
), r AS (
  SELECT image_id, cand_idx, CAST(i - 1 AS INTEGER) AS cls, exp(CAST(scores[i] AS DOUBLE)) / total AS prob,
         CAST(row_number() OVER (PARTITION BY row_id ORDER BY exp(CAST(scores[i] AS DOUBLE)) DESC, i) AS INTEGER) AS rank
  FROM e
)
SELECT image_id, cand_idx, rank, cls, prob FROM r WHERE rank <= 5
"""


def top_classes(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top ``k`` classes of each candidate by softmax."""
    return predict.top_classes(Tables(spark, root).candidates, k)


def merge_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Kept boxes merged with their overlapping candidates (confidence-weighted)."""
    return predict.merge_boxes(Tables(spark, root).candidates)


def autolabel(spark: SparkSession, root: str) -> DataFrame:
    """Suppression with known labels added as candidates of confidence 1."""
    t = Tables(spark, root)
    labels = geometry.label_corners(t.gt_boxes, t.image_catalog).dropna()
    return predict.autolabel(t.candidates, labels)


def ensemble_models(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of every model version that scored an image, pooled and suppressed once."""
    return predict.ensemble(Tables(spark, root).candidates)


# Reference SQL (DuckDB) stating what clip_boxes returns, over the tables as views.
CLIP_BOXES_SQL = """
SELECT d.image_id, d.cand_idx,
       least(greatest(d.xc - d.w / 2, 0), c.width) AS x1, least(greatest(d.yc - d.h / 2, 0), c.height) AS y1,
       least(greatest(d.xc + d.w / 2, 0), c.width) AS x2, least(greatest(d.yc + d.h / 2, 0), c.height) AS y2
FROM (SELECT DISTINCT * FROM candidates) d JOIN image_catalog c USING (image_id)
WHERE c.width IS NOT NULL AND c.height IS NOT NULL
"""


def clip_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Candidate corners clamped to their image."""
    t = Tables(spark, root)
    return predict.clip_boxes(t.candidates, t.image_catalog)


def write_labels(spark: SparkSession, root: str, with_conf: bool = True) -> DataFrame:
    """Serving detections as normalized label lines per image."""
    t = Tables(spark, root)
    return predict.label_lines(serving_detections(spark, root), t.image_catalog, with_conf)


def export_coco(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation detections as COCO result records."""
    t = Tables(spark, root)
    dets = predict.eval_detections(t.candidates, carried=TENANT)
    return predict.coco_results(dets, t.usecase_classes).select("image_id", "det_idx", "category_id", "bbox", "score")


def restore_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate boxes mapped into each tenant's letterboxed model input and back to image pixels."""
    t = Tables(spark, root)
    plan = geometry.letterbox_plan(t.image_catalog, t.usecases)
    boxes = predict.candidate_corners(t.candidates.dropDuplicates(predict.RAW_COLUMNS)).select(
        "image_id", "cand_idx", "x1", "y1", "x2", "y2"
    )
    sized = plan.join(t.image_catalog.select("image_id", "width", "height"), "image_id")
    model_space = geometry.to_model_input(boxes, sized)
    return geometry.restore_coordinates(model_space, sized).select(
        "image_id", "cand_idx", "x1", "y1", "x2", "y2", F.col("in_x1"), F.col("in_y1"), F.col("in_x2"), F.col("in_y2")
    )


def detection_crops(spark: SparkSession, root: str, square: bool = False) -> DataFrame:
    """Crop plan of serving detections: one padded, clipped crop per detection, filed by class name."""
    t = Tables(spark, root)
    dets = predict.serving_detections(t.candidates, t.usecases, t.usecase_classes)
    named = dets.withColumn("name", F.coalesce(F.col("name"), F.col("cls").cast("string")))
    return crops.detection_crops(named, t.image_catalog, square=square)


def render_overlays(spark: SparkSession, root: str) -> DataFrame:
    """Drawing plan of serving review images: a 1-pixel red rectangle per detection, turned 180 degrees."""
    t = Tables(spark, root)
    dets = predict.serving_detections(t.candidates, t.usecases, t.usecase_classes)
    return overlays.overlay_plan(dets, t.image_catalog, rotate=True)
