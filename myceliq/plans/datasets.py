"""Dataset jobs: audit, statistics, splits, sampling weights, anchors and training-set builds."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.lineage import ensure_checkpoint_dir, materialize
from myceliq.operators import anchors, augment, crops, dataset, geometry, standardize, versions
from myceliq.operators import catalog as cat
from myceliq.operators.catalog import TENANT
from myceliq.sources import manifests
from myceliq.sources.commits import Commits, opened
from myceliq.sources.tables import Tables

FIRST_VERSION = dt.datetime(2026, 4, 1)


# Reference SQL (DuckDB) stating what dataset_audit returns, over the tables as views.
DATASET_AUDIT_SQL = """
WITH i AS (
  SELECT c.*, greatest((SELECT count(*) FROM usecase_classes k WHERE k.client = c.client AND k.usecase = c.usecase), 1) AS nc
  FROM image_catalog c WHERE split IS NOT NULL
), s AS (
  SELECT i.client, i.usecase, i.split, i.image_id,
    CASE WHEN i.width IS NULL OR i.height IS NULL OR i.width < 10 OR i.height < 10
           OR EXISTS (SELECT 1 FROM gt_boxes b WHERE b.image_id = i.image_id AND (
                b.xc IS NULL OR b.yc IS NULL OR b.w IS NULL OR b.h IS NULL
                OR b.xc < 0 OR b.yc < 0 OR b.w < 0 OR b.h < 0 OR b.xc > 1 OR b.yc > 1 OR b.w > 1 OR b.h > 1
                OR b.cls < 0 OR b.cls >= i.nc)) THEN 'corrupt'
         WHEN EXISTS (SELECT 1 FROM gt_boxes b WHERE b.image_id = i.image_id) THEN 'found'
         WHEN i.labelfile IS NULL THEN 'missing' ELSE 'empty' END AS status,
    (SELECT count(*) - count(DISTINCT (b.cls, b.xc, b.yc, b.w, b.h)) FROM gt_boxes b WHERE b.image_id = i.image_id) AS dup
  FROM i
)
SELECT client, usecase, split,
       CAST(count(*) FILTER (WHERE status = 'found') AS BIGINT) AS found,
       CAST(count(*) FILTER (WHERE status = 'missing') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE status = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE status = 'corrupt') AS BIGINT) AS corrupt,
       CAST(count(*) FILTER (WHERE status IN ('missing', 'empty')) AS BIGINT) AS backgrounds,
       CAST(count(*) AS BIGINT) AS total,
       CAST(sum(dup) AS BIGINT) AS duplicates
FROM s GROUP BY ALL
"""


def dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Found, missing, empty and corrupt images per tenant and split."""
    t = Tables(spark, root)
    return dataset.dataset_audit(t.image_catalog, t.gt_boxes, t.usecase_classes)


# Reference SQL (DuckDB) stating what image_audit returns, over the tables as views.
IMAGE_AUDIT_SQL = """
WITH i AS (
  SELECT c.*, greatest((SELECT count(*) FROM usecase_classes k WHERE k.client = c.client AND k.usecase = c.usecase), 1) AS nc
  FROM image_catalog c WHERE split IS NOT NULL
), p AS (
  SELECT image_id, count(*) AS n,
         bool_or(xc IS NULL OR yc IS NULL OR w IS NULL OR h IS NULL) AS has_null,
         bool_or(xc < 0 OR yc < 0 OR w < 0 OR h < 0) AS has_neg,
         bool_or(xc > 1 OR yc > 1 OR w > 1 OR h > 1) AS has_above,
         min(cls) AS cmin, max(cls) AS cmax
  FROM gt_boxes GROUP BY image_id
), r AS (
  SELECT i.image_id, i.client, i.usecase, i.split, i.labelfile, p.n,
         CASE WHEN i.width IS NULL OR i.height IS NULL THEN 'size_missing'
              WHEN i.width < 10 OR i.height < 10 THEN 'size_under_10'
              WHEN p.has_null THEN 'null_coordinate'
              WHEN p.has_neg THEN 'negative_value'
              WHEN p.has_above THEN 'coordinate_above_1'
              WHEN p.cmin < 0 THEN 'class_below_0'
              WHEN p.cmax >= i.nc THEN 'class_not_registered' END AS reason
  FROM i LEFT JOIN p USING (image_id)
)
SELECT image_id, client, usecase, split,
       CASE WHEN reason IS NOT NULL THEN 'corrupt' WHEN coalesce(n, 0) > 0 THEN 'found'
            WHEN labelfile IS NULL THEN 'missing' ELSE 'empty' END AS status,
       reason
FROM r
"""


def image_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-image audit status with the first failing reason."""
    t = Tables(spark, root)
    return dataset.image_status(t.image_catalog, t.gt_boxes, t.usecase_classes)


# Reference SQL (DuckDB) stating what dedupe_labels returns, over the tables as views.
DEDUPE_LABELS_SQL = """
SELECT image_id, CAST(count(DISTINCT (cls, xc, yc, w, h)) AS BIGINT) AS kept,
       CAST(count(*) - count(DISTINCT (cls, xc, yc, w, h)) AS BIGINT) AS removed
FROM gt_boxes GROUP BY image_id
"""


def dedupe_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label rows kept and removed per image after removing exact repeats."""
    return dataset.dedupe_labels(Tables(spark, root).gt_boxes)


# Reference SQL (DuckDB) stating what pair_label_files returns, over the tables as views.
PAIR_LABEL_FILES_SQL = """
WITH e AS (
  SELECT image_id, labelfile, split,
         CASE WHEN strpos(path, '/images/') > 0 THEN
           regexp_extract(path, '^(.*)/images/(.*)$', 1) || '/labels/' || regexp_extract(path, '^(.*)/images/(.*)$', 2)
         END AS swapped
  FROM image_catalog
)
SELECT image_id,
       CASE WHEN regexp_matches(swapped, '[.][^./]*$') THEN regexp_replace(swapped, '[.][^./]*$', '.txt')
            ELSE swapped || '.txt' END AS expected,
       coalesce(replace(labelfile, chr(92), '/') =
                CASE WHEN regexp_matches(swapped, '[.][^./]*$') THEN regexp_replace(swapped, '[.][^./]*$', '.txt')
                     ELSE swapped || '.txt' END, false) AS matches,
       split IS NULL AS unsplit
FROM e
"""


def pair_label_files(spark: SparkSession, root: str) -> DataFrame:
    """Expected label path per image and whether the recorded one matches."""
    return dataset.pair_label_files(Tables(spark, root).image_catalog)


# Reference SQL (DuckDB) stating what filter_labels returns with its defaults, over the tables as views.
FILTER_LABELS_SQL = """
SELECT image_id, label_idx, cls, xc, yc, w, h FROM gt_boxes
"""


def filter_labels(spark: SparkSession, root: str, min_items: int = 0, include=None, exclude=None, single_class: bool = False) -> DataFrame:
    """Training-label filter."""
    return dataset.filter_labels(Tables(spark, root).gt_boxes, min_items, include, exclude, single_class)


def split_dataset(spark: SparkSession, root: str, weights=(0.9, 0.1, 0.0), seed: int = 0, annotated_only: bool = False) -> DataFrame:
    """Seeded train/val/test assignment per image."""
    t = Tables(spark, root)
    return dataset.split_dataset(t.image_catalog, t.gt_boxes, weights, seed, annotated_only)


# Reference SQL (DuckDB) stating what dataset_stats returns, over the tables as views.
DATASET_STATS_SQL = """
WITH imgs AS (SELECT image_id, client, usecase, split FROM image_catalog WHERE split IS NOT NULL),
rows AS (SELECT g.image_id, g.cls, i.client, i.usecase, i.split FROM gt_boxes g JOIN imgs i USING (image_id)),
per_cls AS (
  SELECT client, usecase, split, cls, count(*) AS instances, count(DISTINCT image_id) AS images FROM rows GROUP BY ALL
),
splits AS (SELECT client, usecase, split, count(*) AS n_images FROM imgs GROUP BY ALL),
grid AS (
  SELECT DISTINCT s.client, s.usecase, s.split, u.order_class AS cls
  FROM splits s JOIN usecase_classes u ON s.client = u.client AND s.usecase = u.usecase
),
labelled AS (SELECT client, usecase, split, count(*) AS instances, count(DISTINCT image_id) AS images FROM rows GROUP BY ALL)
SELECT g.client, g.usecase, g.split, g.cls,
       CAST(coalesce(p.instances, 0) AS BIGINT) AS instances, CAST(coalesce(p.images, 0) AS BIGINT) AS images,
       CAST(NULL AS BIGINT) AS unlabelled
FROM grid g LEFT JOIN per_cls p
  ON g.client = p.client AND g.usecase = p.usecase AND g.split = p.split AND g.cls = p.cls
UNION ALL
SELECT s.client, s.usecase, s.split, -1,
       CAST(coalesce(l.instances, 0) AS BIGINT), CAST(coalesce(l.images, 0) AS BIGINT),
       CAST(s.n_images - coalesce(l.images, 0) AS BIGINT)
FROM splits s LEFT JOIN labelled l ON s.client = l.client AND s.usecase = l.usecase AND s.split = l.split
"""


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Instances and images per tenant, split and registered class."""
    t = Tables(spark, root)
    return dataset.dataset_stats(t.image_catalog, t.gt_boxes, t.usecase_classes)


# Reference SQL (DuckDB) stating what label_histograms returns, over the tables as views.
LABEL_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT c.client, c.usecase, t.variable, t.v
  FROM gt_boxes b JOIN image_catalog c USING (image_id),
       LATERAL (VALUES ('xc', b.xc), ('yc', b.yc), ('w', b.w), ('h', b.h)) AS t(variable, v)
)
SELECT client, usecase, variable, CAST(least(floor(v * 50), 49) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS count
FROM v WHERE v >= 0 AND v <= 1 GROUP BY ALL
"""


def label_histograms(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histograms of label centre and size per tenant."""
    t = Tables(spark, root)
    return dataset.label_histograms(t.gt_boxes, t.image_catalog, bins)


# Reference SQL (DuckDB) stating what class_weights returns, over the tables as views.
CLASS_WEIGHTS_SQL = """
WITH t AS (
  SELECT DISTINCT c.client, c.usecase,
         greatest((SELECT count(*) FROM usecase_classes k WHERE k.client = c.client AND k.usecase = c.usecase), 1) AS nc
  FROM image_catalog c WHERE c.split = 'train'
), g AS (SELECT client, usecase, nc, unnest(range(CAST(nc AS BIGINT))) AS cls FROM t),
n AS (
  SELECT g.client, g.usecase, g.cls,
         (SELECT count(*) FROM gt_boxes b JOIN image_catalog c USING (image_id)
          WHERE c.split = 'train' AND c.client = g.client AND c.usecase = g.usecase AND b.cls = g.cls) AS labels
  FROM g
)
SELECT client, usecase, CAST(cls AS INTEGER) AS cls, CAST(labels AS BIGINT) AS labels,
       (1.0 / greatest(labels, 1)) / sum(1.0 / greatest(labels, 1)) OVER (PARTITION BY client, usecase) AS weight
FROM n
"""


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency class weights per tenant."""
    t = Tables(spark, root)
    return dataset.class_weights(t.gt_boxes, t.image_catalog, t.usecase_classes)


def weighted_resample(spark: SparkSession, root: str, draws: int | None = None, seed: int = 0) -> DataFrame:
    """Training images drawn with replacement in proportion to a per-image weight.

    The weight of an image is the sum of its labels' class weights, so that images rich in
    rare classes are drawn more often.
    """
    t = Tables(spark, root)
    weights = dataset.class_weights(t.gt_boxes, t.image_catalog, t.usecase_classes)
    per_image = dataset.image_weights(t.gt_boxes, t.image_catalog, weights)
    return dataset.weighted_resample(per_image, t.image_catalog, draws, seed)


# Reference SQL (DuckDB) stating what aspect_batches returns with its defaults, over the tables as views.
ASPECT_BATCHES_SQL = """
WITH i AS (
  SELECT image_id, client, usecase, CAST(height AS DOUBLE) / CAST(width AS DOUBLE) AS ar
  FROM image_catalog WHERE split = 'train' AND width > 0 AND height > 0
), p AS (
  SELECT *, CAST(floor((row_number() OVER (PARTITION BY client, usecase ORDER BY ar, image_id) - 1) / 16) AS INTEGER) AS batch
  FROM i
), b AS (
  SELECT client, usecase, batch, min(ar) AS lo, max(ar) AS hi FROM p GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN hi < 1 THEN hi ELSE 1.0 END AS sh,
            CASE WHEN hi < 1 THEN 1.0 WHEN lo > 1 THEN 1 / lo ELSE 1.0 END AS sw
  FROM b
)
SELECT p.image_id, p.client, p.usecase, p.batch,
       CAST(ceil(s.sh * 640 / 32 + 0.0) * 32 AS INTEGER) AS height_px,
       CAST(ceil(s.sw * 640 / 32 + 0.0) * 32 AS INTEGER) AS width_px
FROM p JOIN s ON p.client = s.client AND p.usecase = s.usecase AND p.batch = s.batch
"""


def aspect_batches(spark: SparkSession, root: str) -> DataFrame:
    """Aspect-ratio batches of training images with padded input shapes."""
    return dataset.aspect_batches(Tables(spark, root).image_catalog)


def shard_dataset(spark: SparkSession, root: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shuffled shards of training images packed with their labels."""
    t = Tables(spark, root)
    return dataset.shard_dataset(t.image_catalog, t.gt_boxes, shards, seed)


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """A hash of each tenant's image listing."""
    return dataset.dataset_fingerprint(Tables(spark, root).image_catalog)


# Reference SQL (DuckDB) stating what flatten_names returns, over the tables as views.
FLATTEN_NAMES_SQL = """
WITH n AS (
  SELECT image_id, regexp_extract(path, '([^/]*)$', 1) AS base,
         row_number() OVER (PARTITION BY client, usecase, regexp_extract(path, '([^/]*)$', 1) ORDER BY image_id) AS k
  FROM image_catalog
)
SELECT image_id,
       CASE WHEN k = 1 THEN base
            WHEN contains(base, '.') THEN regexp_extract(base, '^(.*)\\.[^.]*$', 1) || CAST(k AS VARCHAR) || '.' || regexp_extract(base, '\\.([^.]*)$', 1)
            ELSE base || CAST(k AS VARCHAR) END AS target
FROM n
"""


def flatten_names(spark: SparkSession, root: str) -> DataFrame:
    """Flat, collision-free file names per tenant."""
    return dataset.flatten_names(Tables(spark, root).image_catalog)


# Reference SQL (DuckDB) stating what image_listing returns, over the tables as views.
IMAGE_LISTING_SQL = """
WITH n AS (SELECT image_id, regexp_extract(path, '([^/]*)$', 1) AS name FROM image_catalog)
SELECT image_id, lower(regexp_extract(name, '\\.([^.]*)$', 1)) AS suffix,
       lower(regexp_extract(name, '\\.([^.]*)$', 1)) IN ('bmp','dng','jpeg','jpg','mpo','png','tif','tiff','webp','pfm') AS supported
FROM n
"""


def image_listing(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files with a supported image suffix."""
    return dataset.image_listing(Tables(spark, root).image_catalog)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded label files parsed into one row per object."""
    files = Tables(spark, root).label_files.select("path", "body")
    return dataset.parse_label_text(files).select("path", "line_no", "cls", "xc", "yc", "w", "h", "tokens")


# Reference SQL (DuckDB) stating what anchor_fit returns, over the tables as views.
ANCHOR_FIT_SQL = """
WITH l AS (
  SELECT c.client, c.usecase, b.image_id, b.label_idx,
         b.w * 640 * c.width / greatest(c.width, c.height) AS lw, b.h * 640 * c.height / greatest(c.width, c.height) AS lh
  FROM gt_boxes b JOIN image_catalog c USING (image_id)
  WHERE b.w > 0 AND b.h > 0 AND c.width > 0 AND c.height > 0
), a AS (SELECT * FROM (VALUES (10, 13), (16, 30), (33, 23), (30, 61), (62, 45), (59, 119), (116, 90), (156, 198), (373, 326)) t(aw, ah)),
f AS (
  SELECT l.client, l.usecase, l.lw, l.lh,
         max(least(l.lw / a.aw, a.aw / l.lw, l.lh / a.ah, a.ah / l.lh)) AS best,
         count(*) FILTER (WHERE least(l.lw / a.aw, a.aw / l.lw, l.lh / a.ah, a.ah / l.lh) > 0.25) AS above
  FROM l, a GROUP BY l.client, l.usecase, l.lw, l.lh, l.image_id, l.label_idx
)
SELECT client, usecase, CAST(count(*) AS BIGINT) AS labels, avg(CAST(best > 0.25 AS DOUBLE)) AS bpr,
       avg(CAST(above AS DOUBLE)) AS aat, CAST(count(*) FILTER (WHERE lw < 3 OR lh < 3) AS BIGINT) AS tiny
FROM f GROUP BY ALL
"""


def anchor_fit(spark: SparkSession, root: str) -> DataFrame:
    """How well the default anchors fit each tenant's labels."""
    t = Tables(spark, root)
    return anchors.anchor_fit(t.gt_boxes, t.image_catalog)


def fit_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Nine learned anchors per tenant."""
    t = Tables(spark, root)
    return anchors.fit_anchors(t.gt_boxes, t.image_catalog)


def refine_anchors(spark: SparkSession, root: str, generations: int = 1000) -> DataFrame:
    """Anchor sets evolved per tenant; the best is adopted if it raises recall."""
    t = Tables(spark, root)
    return anchors.refine_anchors(t.gt_boxes, t.image_catalog, generations=generations)


# Reference SQL (DuckDB) stating what assign_targets returns, over the tables as views; the
# anchor list is the library's default anchors, three per layer of strides 8, 16 and 32.
ASSIGN_TARGETS_SQL = """
WITH a AS (
  SELECT image_id, label_idx, xc, yc, w, h, unnest([__ANCHORS__]) AS a
  FROM gt_boxes WHERE w > 0 AND h > 0
), k AS (
  SELECT *, 640.0 / a.stride AS n FROM a
  WHERE greatest(w * 640 / a.aw, a.aw / (w * 640), h * 640 / a.ah, a.ah / (h * 640)) < 4
), g AS (
  SELECT *, xc * n AS gx, yc * n AS gy FROM k
), o AS (
  SELECT *, unnest([
    {'ox': 0, 'oy': 0, 'ok': true},
    {'ox': 1, 'oy': 0, 'ok': ((gx % 1.0) + 1.0) % 1.0 < 0.5 AND gx > 1},
    {'ox': 0, 'oy': 1, 'ok': ((gy % 1.0) + 1.0) % 1.0 < 0.5 AND gy > 1},
    {'ox': -1, 'oy': 0, 'ok': (((n - gx) % 1.0) + 1.0) % 1.0 < 0.5 AND n - gx > 1},
    {'ox': 0, 'oy': -1, 'ok': (((n - gy) % 1.0) + 1.0) % 1.0 < 0.5 AND n - gy > 1}
  ]) AS f FROM g
)
SELECT image_id, label_idx, a.layer AS layer, a.anchor AS anchor, f.ox AS ox, f.oy AS oy,
       CAST(least(greatest(floor(gx - f.ox), 0), CAST(n AS INTEGER) - 1) AS INTEGER) AS gi,
       CAST(least(greatest(floor(gy - f.oy), 0), CAST(n AS INTEGER) - 1) AS INTEGER) AS gj
FROM o WHERE f.ok
""".replace(
    "__ANCHORS__",
    ", ".join(
        f"{{'layer': {i // 3}, 'anchor': {i % 3}, 'stride': {anchors.STRIDES[i // 3]}.0, 'aw': {w}.0, 'ah': {h}.0}}"
        for i, (w, h) in enumerate(anchors.DEFAULT_ANCHORS)
    ),
)


def assign_targets(spark: SparkSession, root: str) -> DataFrame:
    """Labels paired with anchors and grid cells of each output layer."""
    return anchors.assign_targets(Tables(spark, root).gt_boxes)


# Reference SQL (DuckDB) stating what convert_boxes returns, over the tables as views.
CONVERT_BOXES_SQL = """
SELECT b.image_id, b.label_idx,
       (b.xc - b.w / 2) * c.width AS x1, (b.yc - b.h / 2) * c.height AS y1,
       (b.xc + b.w / 2) * c.width AS x2, (b.yc + b.h / 2) * c.height AS y2
FROM gt_boxes b JOIN image_catalog c USING (image_id)
WHERE c.width IS NOT NULL AND c.height IS NOT NULL
"""


def convert_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Label boxes in pixel corner form."""
    t = Tables(spark, root)
    return geometry.label_corners(t.gt_boxes, t.image_catalog).drop("cls")


# Reference SQL (DuckDB) stating what polygon_bounds returns, over the tables as views.
POLYGON_BOUNDS_SQL = """
WITH p AS (
  SELECT g.image_id, g.label_idx, c.width, c.height,
         list_transform(g.polygon, lambda q: {'x': q.x * c.width, 'y': q.y * c.height}) AS pts
  FROM gt_boxes g JOIN image_catalog c USING (image_id)
  WHERE len(g.polygon) > 0 AND c.width IS NOT NULL AND c.height IS NOT NULL
), q AS (
  SELECT *, list_filter(pts, lambda t: t.x >= 0 AND t.x <= width AND t.y >= 0 AND t.y <= height) AS inside FROM p
)
SELECT image_id, label_idx,
       list_min(list_transform(pts, lambda t: t.x)) AS all_x1, list_min(list_transform(pts, lambda t: t.y)) AS all_y1,
       list_max(list_transform(pts, lambda t: t.x)) AS all_x2, list_max(list_transform(pts, lambda t: t.y)) AS all_y2,
       CASE WHEN len(inside) > 0 THEN list_min(list_transform(inside, lambda t: t.x)) ELSE 0.0 END AS in_x1,
       CASE WHEN len(inside) > 0 THEN list_min(list_transform(inside, lambda t: t.y)) ELSE 0.0 END AS in_y1,
       CASE WHEN len(inside) > 0 THEN list_max(list_transform(inside, lambda t: t.x)) ELSE 0.0 END AS in_x2,
       CASE WHEN len(inside) > 0 THEN list_max(list_transform(inside, lambda t: t.y)) ELSE 0.0 END AS in_y2
FROM q
"""


def polygon_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Pixel bounds of polygon labels."""
    t = Tables(spark, root)
    return geometry.polygon_bounds(t.gt_boxes, t.image_catalog)


# Reference SQL (DuckDB) stating what resample_polygons returns with n = 1000, over the tables as views.
RESAMPLE_POLYGONS_SQL = """
WITH q AS (
  SELECT image_id, label_idx, len(polygon) AS k, list_concat(polygon, [polygon[1]]) AS q
  FROM gt_boxes WHERE len(polygon) > 0
), s AS (
  SELECT *, unnest(generate_series(0, 999)) AS i FROM q
), t AS (
  SELECT *, CAST(i * k AS DOUBLE) / CAST(999 AS DOUBLE) AS t FROM s
), j AS (
  SELECT *, CAST(least(floor(t), k - 1) AS INTEGER) AS j FROM t
)
SELECT image_id, label_idx, CAST(i AS INTEGER) AS i,
       q[j + 1].x + (t - j) * (q[j + 2].x - q[j + 1].x) AS x,
       q[j + 1].y + (t - j) * (q[j + 2].y - q[j + 1].y) AS y
FROM j
"""


def resample_polygons(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Polygon outlines resampled to ``n`` points."""
    return geometry.resample_polygons(Tables(spark, root).gt_boxes, n)


# Reference SQL (DuckDB) stating what box_overlap_join returns, over the tables as views.
BOX_OVERLAP_JOIN_SQL = """
WITH l AS (
  SELECT b.image_id, b.label_idx,
         (b.xc - b.w / 2) * c.width AS ax1, (b.yc - b.h / 2) * c.height AS ay1,
         (b.xc + b.w / 2) * c.width AS ax2, (b.yc + b.h / 2) * c.height AS ay2
  FROM gt_boxes b JOIN image_catalog c USING (image_id)
  WHERE c.width IS NOT NULL AND c.height IS NOT NULL
    AND b.xc IS NOT NULL AND b.yc IS NOT NULL AND b.w IS NOT NULL AND b.h IS NOT NULL
), k AS (
  SELECT image_id, cand_idx, xc - w / 2 AS bx1, yc - h / 2 AS by1, xc + w / 2 AS bx2, yc + h / 2 AS by2
  FROM (SELECT DISTINCT * FROM candidates)
), p AS (
  SELECT l.image_id, l.label_idx, k.cand_idx, ax1, ay1, ax2, ay2, bx1, by1, bx2, by2,
         greatest(least(ax2, bx2) - greatest(ax1, bx1), 0) * greatest(least(ay2, by2) - greatest(ay1, by1), 0) AS inter,
         greatest(ax2, bx2) - least(ax1, bx1) AS cw, greatest(ay2, by2) - least(ay1, by1) AS ch
  FROM l JOIN k USING (image_id)
), q AS (
  SELECT *, (ax2 - ax1) * (ay2 - ay1) + (bx2 - bx1) * (by2 - by1) - inter + 1e-7 AS uni FROM p
), r AS (
  SELECT *, inter / uni AS iou, cw * ch + 1e-7 AS c_area, cw * cw + ch * ch + 1e-7 AS c2,
         ((bx1 + bx2 - ax1 - ax2) * (bx1 + bx2 - ax1 - ax2) + (by1 + by2 - ay1 - ay2) * (by1 + by2 - ay1 - ay2)) / 4 AS rho2,
         4 / (pi() * pi()) * pow(atan((bx2 - bx1) / ((by2 - by1) + 1e-7)) - atan((ax2 - ax1) / ((ay2 - ay1) + 1e-7)), 2) AS v
  FROM q
)
SELECT image_id, label_idx, cand_idx, iou, iou - (c_area - uni) / c_area AS giou, iou - rho2 / c2 AS diou,
       iou - rho2 / c2 - v / (v - iou + (1 + 1e-7)) * v AS ciou
FROM r WHERE iou >= 0.5
"""


def box_overlap_join(spark: SparkSession, root: str, min_iou: float = 0.5) -> DataFrame:
    """Label/candidate pairs with IoU, GIoU, DIoU and CIoU."""
    from myceliq.operators import predict

    t = Tables(spark, root)
    labels = geometry.label_corners(t.gt_boxes, t.image_catalog).dropna()
    cands = predict.candidate_corners(t.candidates.dropDuplicates(predict.RAW_COLUMNS)).select("image_id", "cand_idx", "x1", "y1", "x2", "y2")
    return geometry.box_overlap_join(labels, cands, t.image_catalog, min_iou, counted=t.gt_boxes)


# Reference SQL (DuckDB) stating what letterbox_plan returns, over the tables as views.
LETTERBOX_PLAN_SQL = """
WITH s AS (SELECT client, usecase, max(model_img) AS size FROM usecases GROUP BY ALL),
r AS (
  SELECT c.image_id, c.width, c.height, CAST(coalesce(s.size, 640) AS DOUBLE) AS size,
         least(coalesce(s.size, 640) / c.height, coalesce(s.size, 640) / c.width) AS ratio
  FROM image_catalog c LEFT JOIN s USING (client, usecase) WHERE c.width > 0 AND c.height > 0
), n AS (
  SELECT *, CAST(round_even(width * ratio, 0) AS INTEGER) AS new_w, CAST(round_even(height * ratio, 0) AS INTEGER) AS new_h FROM r
)
SELECT image_id, ratio, new_w, new_h,
       CAST(round_even(((size - new_w) % 32) / 2 - 0.1, 0) AS INTEGER) AS "left",
       CAST(round_even(((size - new_w) % 32) / 2 + 0.1, 0) AS INTEGER) AS "right",
       CAST(round_even(((size - new_h) % 32) / 2 - 0.1, 0) AS INTEGER) AS top,
       CAST(round_even(((size - new_h) % 32) / 2 + 0.1, 0) AS INTEGER) AS bottom
FROM n
"""


def letterbox_plan(spark: SparkSession, root: str) -> DataFrame:
    """Resize ratio, new size and padding per image."""
    t = Tables(spark, root)
    return geometry.letterbox_plan(t.image_catalog, t.usecases)


def box_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of label box area per tenant and class."""
    t = Tables(spark, root)
    labels = geometry.label_corners(t.gt_boxes, t.image_catalog).dropna()
    return anchors.box_size_quantiles(labels, t.image_catalog)


def corrected_label_files(label_files: DataFrame, usecase_classes: DataFrame, images: DataFrame) -> DataFrame:
    """(image_id, body) of the uploaded label files of catalogued images, with model indices as classes.

    Files that already use model indices count as they are. An empty file says that its image shows nothing.
    """
    files = cat.remap_label_files(label_files, usecase_classes).filter(F.col("status") != "rejected")
    paths = images.select("image_id", F.translate("labelfile", "\\", "/").alias("path"))
    return files.join(paths, "path").select("image_id", F.col("new_body").alias("body")).distinct()


def merged_labels(images: DataFrame, labels: DataFrame, corrections: DataFrame, seed: int = 0) -> DataFrame:
    """Labels of the next training set; images that show nothing have one row without a label.

    ``corrections`` (image_id, body) replace the ``labels`` of their image and bring new images into the set.
    """
    columns = ["label_idx", "cls", "xc", "yc", "w", "h"]
    corrected = corrections.select("image_id", F.lit("feedback").alias("source")).distinct()
    assigned = dataset.split_dataset(images.filter(F.col("split").isNull()), labels, seed=seed).withColumnRenamed("split", "_new")
    members = (
        images.join(corrected, "image_id", "left")
        .filter(F.col("split").isNotNull() | F.col("source").isNotNull())
        .join(assigned, "image_id", "left")
        .select("image_id", *TENANT, F.coalesce("split", "_new").alias("split"), F.coalesce("source", F.lit("base")).alias("source"))
    )
    new = dataset.parse_label_text(corrections).withColumnRenamed("line_no", "label_idx").select("image_id", *columns)
    old = labels.join(corrected, "image_id", "left_anti").select("image_id", *columns)
    merged = members.join(old.unionByName(new), "image_id", "left")
    return merged.select("image_id", *TENANT, "split", *columns, "source")


def merge_feedback(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Next training set: feedback labels replace an image's base labels; new images are split."""
    t = Tables(spark, root)
    # Corrections are read by three branches; remap their files once.
    corrections = materialize(corrected_label_files(t.label_files, t.usecase_classes, t.image_catalog))
    return merged_labels(t.image_catalog, t.gt_boxes, corrections, seed)


def training_rows(merged: DataFrame, usecase_classes: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Valid labels, each once under its lowest label_idx, and images without labels, in ``shards`` parts."""
    nc = dataset.registered_counts(usecase_classes)
    valid = merged.join(nc, TENANT, "left").filter(
        F.col("label_idx").isNull()
        | (F.col("cls") >= 0) & (F.col("cls") < F.greatest(F.coalesce("nc", F.lit(0)), F.lit(1)))
        & F.col("xc").between(0, 1) & F.col("yc").between(0, 1) & F.col("w").between(0, 1) & F.col("h").between(0, 1)
    )
    label = ["image_id", "cls", "xc", "yc", "w", "h"]
    rows = valid.groupBy(*TENANT, "split", *label, "source").agg(F.min("label_idx").alias("label_idx"))
    shard = F.floor(dataset.uniform(seed, F.col("image_id"), "shard") * shards).cast("int")
    return rows.select(*TENANT, "split", shard.alias("shard"), "image_id", "label_idx", *label[1:], "source")


def training_set_build(spark: SparkSession, root: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Merged, filtered (valid classes, deduplicated) and sharded training rows per tenant."""
    return training_rows(merge_feedback(spark, root, seed), Tables(spark, root).usecase_classes, shards, seed)


def stored_datasets(spark: SparkSession, root: str, folder: str | None = None, before: dt.datetime = FIRST_VERSION) -> Commits:
    """Store two versions of every tenant's dataset: V-1 as catalogued ``before`` a date, then V-2 with all images."""
    t = Tables(spark, root)
    store = opened(spark, folder, "datasets")
    versions.store_versions(store, versions.dataset_parts(t.image_catalog.where(F.col("date_time") < F.lit(before)), t.gt_boxes, "1"))
    versions.store_versions(store, versions.dataset_parts(t.image_catalog, t.gt_boxes, "2"))
    return store


def dataset_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store each tenant's dataset as tagged versions and plan how a copy of the first becomes the second."""
    return versions.mirror_plan(stored_datasets(spark, root, folder), "1", "2")


# Reference SQL (DuckDB) stating what restore_dataset returns, over the tables as views.
RESTORE_DATASET_SQL = """
SELECT client || '_' || usecase || '_V-1' AS tag, image_id, path, split,
       (SELECT count(*) FROM gt_boxes g WHERE g.image_id = c.image_id) AS labels
FROM image_catalog c WHERE date_time < TIMESTAMP '2026-04-01 00:00:00'
"""


def restore_dataset(spark: SparkSession, root: str, tags: list[str] | None = None, folder: str | None = None) -> DataFrame:
    """The images of tagged versions as they were stored, by default the first version of every tenant, with their label counts."""
    store = stored_datasets(spark, root, folder)
    if tags is None:
        wanted = store.read("members").where(F.col("tag").endswith("_V-1")).select("tag")
    else:
        wanted = spark.createDataFrame([(tag,) for tag in tags], "tag string")
    images = versions.restore_versions(store, wanted)
    return images.select("tag", "image_id", "image.path", "image.split", F.coalesce(F.size("labels"), F.lit(0)).cast("long").alias("labels"))


def manifest_diff(spark: SparkSession, root: str) -> DataFrame:
    """What copying all accepted corrections changes in the store: (target, source, action) of files to add, replace and remove.

    Only files in feedback folders that no image uses any more, once the corrections are applied, are to be removed.
    """
    t = Tables(spark, root)
    accepted = materialize(cat.accepted_feedback(t.feedback_events))
    return cat.mirror_changes(cat.feedback_file_routes(accepted), t.image_catalog, cat.upsert_images(t.image_catalog, accepted))


# Reference SQL (DuckDB) stating what load_dataset returns, over the tables as views.
LOAD_DATASET_SQL = """
WITH c AS (SELECT client, usecase, count(DISTINCT order_class) AS classes FROM usecase_classes GROUP BY ALL),
i AS (SELECT DISTINCT client, usecase, split, path FROM image_catalog WHERE split IN ('train', 'val') AND path IS NOT NULL),
ok AS (SELECT client, usecase FROM i GROUP BY ALL HAVING count(DISTINCT split) = 2)
SELECT client, usecase, split, path,
       CASE WHEN contains(path, '/images/') THEN
         CASE WHEN regexp_matches(path, '\\.[^./]*$') THEN regexp_replace(regexp_replace(path, '^(.*)/images/', '\\1/labels/'), '\\.[^./]*$', '.txt')
              ELSE regexp_replace(path, '^(.*)/images/', '\\1/labels/') || '.txt' END END AS label_path,
       CAST(classes AS INTEGER) AS classes
FROM i JOIN ok USING (client, usecase) JOIN c USING (client, usecase)
WHERE regexp_matches(lower(path), '\\.(bmp|dng|jpeg|jpg|mpo|png|tif|tiff|webp|pfm)$')
"""


def load_dataset(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write every tenant's dataset as a manifest with list files, then load all manifests from storage.

    Gives each image with its split, expected label path and the dataset's number of classes. ``folder`` must be new; by default it lies in the
    checkpoint folder. ``sources.manifests.load_manifests`` also says why a manifest was rejected.
    """
    t = Tables(spark, root)
    folder = folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/manifests-{uuid.uuid4().hex}"
    images, _ = manifests.load_manifests(spark, manifests.write_manifests(t.image_catalog, t.usecase_classes, folder))
    return images.select("client", "usecase", "split", "path", dataset.expected_label(F.col("path")).alias("label_path"), "classes")


# Reference SQL (DuckDB) stating what extract_crops returns, over the tables as views.
EXTRACT_CROPS_SQL = """
WITH b AS (
  SELECT g.image_id, c.path, g.label_idx, g.cls, c.client, c.usecase, c.image_name,
         CAST(c.width AS DOUBLE) AS W, CAST(c.height AS DOUBLE) AS H,
         g.xc * c.width AS cx, g.yc * c.height AS cy,
         (g.w * c.width) * 1.2 + 3 AS bw, (g.h * c.height) * 1.2 + 3 AS bh
  FROM gt_boxes g JOIN image_catalog c USING (image_id)
  WHERE c.width IS NOT NULL AND c.height IS NOT NULL
    AND g.xc IS NOT NULL AND g.yc IS NOT NULL AND g.w IS NOT NULL AND g.h IS NOT NULL
), k AS (
  SELECT *,
    CAST(least(greatest(trunc(cx - bw / 2), 0), trunc(W)) AS INTEGER) AS x1,
    CAST(least(greatest(trunc(cy - bh / 2), 0), trunc(H)) AS INTEGER) AS y1,
    CAST(least(greatest(trunc(cx + bw / 2), 0), trunc(W)) AS INTEGER) AS x2,
    CAST(least(greatest(trunc(cy + bh / 2), 0), trunc(H)) AS INTEGER) AS y2
  FROM b
)
SELECT image_id, path, label_idx, cls, x1, y1, x2, y2,
       'classifier/' || cls || '/' || client || '_' || usecase || '_'
         || regexp_extract(image_name, '^(.*?)(\\.[^.]*)?$', 1) || '_' || label_idx || '.jpg' AS crop_file,
       (x2 <= x1) OR (y2 <= y1) AS empty
FROM k
"""


def extract_crops(spark: SparkSession, root: str) -> DataFrame:
    """Crop plan of a classification set: one padded, clipped crop per label, filed by class."""
    t = Tables(spark, root)
    return crops.label_crops(t.gt_boxes, t.image_catalog)


def augment_plan(spark: SparkSession, root: str, seed: int = 0, epoch: int = 0, size: int = 640) -> DataFrame:
    """Per training image and epoch: mosaic tiles, warp matrix, flips, colour gains and mixup partner."""
    return augment.sample_plan(Tables(spark, root).image_catalog, seed, epoch, size)


def augment_training_set(
    spark: SparkSession, root: str, seed: int = 0, epoch: int = 0, size: int = 640, cutout_p: float = 0.0, replicate: bool = False
) -> DataFrame:
    """Labels of one epoch of augmented training samples (mosaic, warp, mixup, flips).

    Cutout (with probability ``cutout_p``) and replication of small objects are off by default,
    as in the training recipe.
    """
    t = Tables(spark, root)
    plan = materialize(augment.sample_plan(t.image_catalog, seed, epoch, size))
    out = augment.augmented_labels(plan, t.image_catalog, t.gt_boxes, size)
    if cutout_p > 0:
        out = augment.cutout(out, augment.cutout_patches(plan, seed, cutout_p), size)
    if replicate:
        out = augment.replicate_small(out, seed, size)
    return out


# Reference SQL (DuckDB) stating what standardize_images returns, over the tables as views.
STANDARDIZE_IMAGES_SQL = """
WITH i AS (
  SELECT image_id, width, height, CAST(width AS DOUBLE) AS w, CAST(height AS DOUBLE) AS h
  FROM image_catalog WHERE width > 0 AND height > 0
)
SELECT image_id, 'serving' AS mode, width, height, 0 AS crop_x, 0 AS crop_y, width AS crop_w, height AS crop_h,
       least(1024 / w, 1024 / h) AS scale,
       CAST(floor(w * least(1024 / w, 1024 / h)) AS INTEGER) AS new_width,
       CAST(floor(h * least(1024 / w, 1024 / h)) AS INTEGER) AS new_height
FROM i
UNION ALL
SELECT image_id, 'training', width, height, 0, 0, width, height, 640 / greatest(w, h),
       CAST(CASE WHEN 640 / greatest(w, h) <> 1 THEN ceil(w * (640 / greatest(w, h))) ELSE w END AS INTEGER),
       CAST(CASE WHEN 640 / greatest(w, h) <> 1 THEN ceil(h * (640 / greatest(w, h))) ELSE h END AS INTEGER)
FROM i
UNION ALL
SELECT image_id, 'preview', width, height, 0, 0, width, height, least(1920 / greatest(w, h), 1.0),
       CAST(CASE WHEN 1920 / greatest(w, h) < 1 THEN floor(w * (1920 / greatest(w, h))) ELSE w END AS INTEGER),
       CAST(CASE WHEN 1920 / greatest(w, h) < 1 THEN floor(h * (1920 / greatest(w, h))) ELSE h END AS INTEGER)
FROM i
UNION ALL
SELECT image_id, 'center_crop', width, height,
       CAST(floor((width - least(width, height)) / 2.0) AS INTEGER),
       CAST(floor((height - least(width, height)) / 2.0) AS INTEGER),
       least(width, height), least(width, height), 224 / least(w, h), 224, 224
FROM i
"""


def standardize_images(spark: SparkSession, root: str) -> DataFrame:
    """Size plans of every catalogued image for serving, training, preview and classifier crops."""
    images = Tables(spark, root).image_catalog
    plans = [standardize.size_plan(images, mode) for mode in standardize.DEFAULT_SIZES]
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


def copy_paste_objects(spark: SparkSession, root: str, seed: int = 0, p: float = 0.5) -> DataFrame:
    """Objects that copy-paste augmentation adds to each training image with polygon labels."""
    t = Tables(spark, root)
    train = t.image_catalog.filter(F.col("split") == "train")
    return augment.copy_paste(t.gt_boxes, train, seed, p)
