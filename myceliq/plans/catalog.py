"""Catalog jobs: feedback audit and upsert, routes, class registration and model lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myceliq.functions.feedback import DECODED_FEEDBACK_SQL
from myceliq.operators import catalog as cat
from myceliq.sources.commits import opened
from myceliq.sources.tables import Tables


# Reference SQL (DuckDB) stating what feedback_audit returns, over the tables as views.
FEEDBACK_AUDIT_SQL = f"""
SELECT event_id, status, reason, client, usecase, image_name FROM ({DECODED_FEEDBACK_SQL})
"""


def feedback_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per correction request (batch form of the ingest stream)."""
    return cat.feedback_audit(Tables(spark, root).feedback_events)


# Reference SQL (DuckDB) stating what catalog_upsert returns, over the tables as views.
CATALOG_UPSERT_SQL = f"""
WITH ok AS (SELECT * FROM ({DECODED_FEEDBACK_SQL}) WHERE status = 'Success'), up AS (
  SELECT client, usecase, image_name,
         arg_max(path, event_id) FILTER (WHERE path IS NOT NULL) AS path,
         arg_max(version, event_id) FILTER (WHERE version IS NOT NULL) AS version,
         arg_max(labelfile, event_id) FILTER (WHERE labelfile IS NOT NULL) AS labelfile,
         arg_max(class_count, event_id) FILTER (WHERE class_count IS NOT NULL) AS class_count,
         arg_max(app_batch_id, event_id) FILTER (WHERE app_batch_id IS NOT NULL) AS app_batch_id,
         arg_max(received_at, event_id) AS date_time
  FROM ok GROUP BY client, usecase, image_name
)
SELECT c.image_id, c.client, c.usecase, c.image_name, coalesce(u.path, c.path) AS path,
       coalesce(u.version, c.version) AS version, coalesce(u.labelfile, c.labelfile) AS labelfile,
       c.width, c.height, c.split, coalesce(u.class_count, c.class_count) AS class_count,
       coalesce(u.date_time, c.date_time) AS date_time, c.is_trained, c.is_feedback,
       coalesce(u.app_batch_id, c.app_batch_id) AS app_batch_id
FROM image_catalog c LEFT JOIN up u ON c.client = u.client AND c.usecase = u.usecase AND c.image_name = u.image_name
UNION ALL
SELECT NULL, u.client, u.usecase, u.image_name, u.path, u.version, u.labelfile, NULL, NULL, NULL,
       u.class_count, u.date_time, 0, 1, u.app_batch_id
FROM up u
WHERE NOT EXISTS (
  SELECT 1 FROM image_catalog c WHERE c.client = u.client AND c.usecase = u.usecase AND c.image_name = u.image_name
)
"""


def catalog_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Next image catalog after applying every accepted correction in arrival order.

    It is committed to ``folder`` as a new version that later calls go on from. Without new events nothing is written.
    """
    t = Tables(spark, root)
    store = opened(spark, folder, "catalog")
    events = t.feedback_events.agg(F.count("event_id"), F.max("event_id")).first()
    step = f"apply {events[0]} events up to {events[1]}"
    if not store.done(step):
        catalog = cat.upsert_images(store.read("image_catalog", t.image_catalog), cat.accepted_feedback(t.feedback_events))
        store.commit(step, replaced={"image_catalog": catalog})
    return store.read("image_catalog")


# Reference SQL (DuckDB) stating what feedback_file_routes returns, over the tables as views.
FEEDBACK_FILE_ROUTES_SQL = f"""
SELECT event_id, path AS image_src,
       client || '/' || usecase || '/feedback/images/' || regexp_extract(path, '([^/]*)$', 1) AS image_dst,
       replace(labelfile, chr(92), '/') AS label_src,
       client || '/' || usecase || '/feedback/labels/' || regexp_extract(replace(labelfile, chr(92), '/'), '([^/]*)$', 1) AS label_dst
FROM ({DECODED_FEEDBACK_SQL})
WHERE status = 'Success' AND coalesce(lower(to_copy_text) <> 'false', true)
"""


def feedback_file_routes(spark: SparkSession, root: str) -> DataFrame:
    """Copy plan of accepted feedback images and label files."""
    return cat.feedback_file_routes(cat.accepted_feedback(Tables(spark, root).feedback_events))


# Reference SQL (DuckDB) stating what class_dictionary returns, over the tables as views.
CLASS_DICTIONARY_SQL = """
SELECT client, usecase, CAST(count(*) AS INTEGER) AS nc,
       map_from_entries(list({'k': id_class, 'v': order_class})) AS id_to_index,
       list(class_name ORDER BY order_class, id_class, class_name) AS names
FROM usecase_classes GROUP BY client, usecase
"""


def class_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: global id to model index and names in model-index order."""
    return cat.class_dictionary(Tables(spark, root).usecase_classes)


# Kept lines of each uploaded label file with their tokens and a code: 0 registered id,
# 1 id below 10, 2 not an integer or not registered (DuckDB subquery used by the statements below).
LABEL_LINE_CODES_SQL = """
WITH f AS (
  SELECT path, client, usecase,
         list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')),
                     lambda l: regexp_matches(l, '\\S')) AS lines
  FROM label_files
), x AS (
  SELECT path, client, usecase, lines, unnest(generate_series(1, len(lines))) AS i FROM f
), y AS (
  SELECT x.*, regexp_split_to_array(regexp_replace(lines[i], '^\\s+|\\s+$', '', 'g'), '\\s+') AS toks FROM x
), z AS (
  SELECT y.*, toks[1] AS tok, TRY_CAST(toks[1] AS BIGINT) AS num FROM y
)
SELECT z.path, z.i, z.toks, k.order_class,
       CASE WHEN NOT regexp_full_match(tok, '[+-]?[0-9]+') OR num IS NULL THEN 2
            WHEN num < 10 THEN 1
            WHEN k.order_class IS NULL THEN 2 ELSE 0 END AS code
FROM z LEFT JOIN usecase_classes k ON k.client = z.client AND k.usecase = z.usecase AND k.id_class = z.num
"""

# Reference SQL (DuckDB) stating what remap_label_files returns, over the tables as views.
REMAP_LABEL_FILES_SQL = f"""
WITH per AS (
  SELECT path, arg_min(code, i) FILTER (WHERE code > 0) AS kind,
         string_agg(CAST(order_class AS VARCHAR) || CASE WHEN len(toks) > 1 THEN ' ' || array_to_string(toks[2:], ' ') ELSE '' END,
                    chr(10) ORDER BY i) AS remapped
  FROM ({LABEL_LINE_CODES_SQL}) GROUP BY path
)
SELECT f.path,
       CASE WHEN p.kind = 1 THEN 'unchanged' WHEN p.kind = 2 THEN 'rejected' ELSE 'remapped' END AS status,
       CASE WHEN p.kind = 1 THEN f.body WHEN p.kind IS NULL THEN coalesce(p.remapped, '') END AS new_body
FROM label_files f LEFT JOIN per p ON f.path = p.path
"""

# Reference SQL (DuckDB) stating what rejected_label_files returns, over the tables as views.
REJECTED_LABEL_FILES_SQL = f"""
SELECT path, CAST(min(i) - 1 AS INTEGER) AS offending_line
FROM ({LABEL_LINE_CODES_SQL}) c
WHERE code > 0
GROUP BY path
HAVING arg_min(code, i) = 2
"""


def remap_label_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded label files rewritten to model indices, with a per-file status."""
    t = Tables(spark, root)
    return cat.remap_label_files(t.label_files, t.usecase_classes).select("path", "status", "new_body")


def rejected_label_files(spark: SparkSession, root: str) -> DataFrame:
    """Rejected label files with the 0-based number of their offending line."""
    t = Tables(spark, root)
    return cat.remap_label_files(t.label_files, t.usecase_classes).filter("status = 'rejected'").select("path", "offending_line")


# Reference SQL (DuckDB) stating what register_classes returns, over the tables as views.
REGISTER_CLASSES_SQL = """
WITH new AS (
  SELECT DISTINCT class_name FROM usecase_classes u
  WHERE NOT EXISTS (SELECT 1 FROM class_names c WHERE c.class_name = u.class_name)
)
SELECT id_class, class_name FROM class_names
UNION ALL
SELECT CAST((SELECT coalesce(max(id_class), 0) FROM class_names) + row_number() OVER (ORDER BY class_name) AS INTEGER),
       class_name
FROM new
"""


def register_classes(spark: SparkSession, root: str) -> DataFrame:
    """The global class list extended with names tenants use but the list lacks."""
    t = Tables(spark, root)
    return cat.register_classes(t.class_names, t.usecase_classes)


# Reference SQL (DuckDB) stating what register_usecases returns, over the tables as views.
REGISTER_USECASES_SQL = f"""
WITH new AS (
  SELECT DISTINCT client, usecase FROM ({DECODED_FEEDBACK_SQL}) d
  WHERE status = 'Success' AND NOT EXISTS (SELECT 1 FROM usecases u WHERE u.client = d.client AND u.usecase = d.usecase)
)
SELECT CAST((SELECT coalesce(max(idusecases), 0) FROM usecases) + row_number() OVER (ORDER BY client, usecase) AS BIGINT) AS idusecases,
       client, usecase,
       CAST((SELECT coalesce(max(order_usecase), 0) FROM usecases) + row_number() OVER (ORDER BY client, usecase) AS INTEGER)
         AS order_usecase
FROM new
"""


def register_usecases(spark: SparkSession, root: str) -> DataFrame:
    """Tenants in accepted feedback with no usecases row, numbered after the existing ones."""
    t = Tables(spark, root)
    return cat.register_usecases(t.usecases, cat.accepted_feedback(t.feedback_events))


# Reference SQL (DuckDB) stating what assign_classes returns, over the tables as views.
ASSIGN_CLASSES_SQL = f"""
WITH s AS (SELECT * FROM ({DECODED_FEEDBACK_SQL}) WHERE status = 'Success'),
u AS (SELECT client, usecase, unnest(class_count) AS e FROM s),
p AS (SELECT DISTINCT client, usecase, e."class" AS id_class FROM u WHERE e."class" IS NOT NULL),
q AS (
  SELECT p.* FROM p
  WHERE EXISTS (SELECT 1 FROM usecases x WHERE x.client = p.client AND x.usecase = p.usecase)
    AND NOT EXISTS (SELECT 1 FROM usecase_classes k WHERE k.client = p.client AND k.usecase = p.usecase AND k.id_class = p.id_class)
),
n AS (SELECT q.*, c.class_name FROM q LEFT JOIN class_names c ON c.id_class = q.id_class),
top AS (SELECT client, usecase, max(order_class) AS top FROM usecase_classes GROUP BY ALL)
SELECT n.client, n.usecase, n.id_class,
       CASE WHEN n.class_name IS NOT NULL THEN 'added' ELSE 'unknown_class' END AS status,
       CASE WHEN n.class_name IS NOT NULL THEN CAST(coalesce(t.top, -1) + row_number() OVER (
         PARTITION BY n.client, n.usecase, n.class_name IS NOT NULL ORDER BY n.id_class) AS INTEGER) END AS order_class,
       n.class_name
FROM n LEFT JOIN top t ON t.client = n.client AND t.usecase = n.usecase
"""


def assign_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes seen in a tenant's accepted feedback but not registered for it."""
    t = Tables(spark, root)
    return cat.assign_classes(t.usecase_classes, t.class_names, cat.accepted_feedback(t.feedback_events), t.usecases)


# Reference SQL (DuckDB) stating what select_images returns, over the tables as views.
SELECT_IMAGES_SQL = """
SELECT image_id, client, usecase, image_name, path, labelfile, is_feedback
FROM image_catalog WHERE is_feedback IN (1, 0)
"""


def select_images(spark: SparkSession, root: str, flags=(1, 0), client: str | None = None, usecase: str | None = None) -> DataFrame:
    """Catalog rows filtered by feedback flag and optionally by tenant."""
    return cat.select_images(Tables(spark, root).image_catalog, flags, client, usecase)


# Reference SQL (DuckDB) stating what model_info returns, over the tables as views.
MODEL_INFO_SQL = """
SELECT c.client, c.usecase, u.model_version, u.model_date,
       CAST(count(*) AS BIGINT) AS total, CAST(coalesce(sum(c.is_feedback), 0) AS BIGINT) AS feedback
FROM image_catalog c JOIN usecases u ON c.client = u.client AND c.usecase = u.usecase
GROUP BY c.client, c.usecase, u.model_version, u.model_date, u.idusecases
"""


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """Total and feedback images per tenant with images, with its model version and date."""
    t = Tables(spark, root)
    return cat.model_info(t.image_catalog, t.usecases)


# Reference SQL (DuckDB) stating what lookup_models returns, over the tables as views.
LOOKUP_MODELS_SQL = """
WITH t AS (SELECT DISTINCT client, usecase FROM candidates),
m AS (SELECT t.client, t.usecase, count(u.idusecases) AS matches, max(u.model_name) AS model_name
      FROM t LEFT JOIN usecases u ON u.client = t.client AND u.usecase = t.usecase GROUP BY t.client, t.usecase)
SELECT client, usecase, CAST(matches AS BIGINT) AS matches,
       CASE WHEN matches = 0 THEN 'unknown' WHEN matches > 1 THEN 'ambiguous'
            WHEN model_name IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       CASE WHEN matches = 1 THEN model_name END AS model_name
FROM m
"""


def lookup_models(spark: SparkSession, root: str) -> DataFrame:
    """The model of every tenant that sent scoring requests."""
    t = Tables(spark, root)
    return cat.lookup_models(t.candidates, t.usecases)


# Reference SQL (DuckDB) stating what model_history returns, over the tables as views.
MODEL_HISTORY_SQL = """
WITH v AS (
  SELECT client, usecase, version,
         CAST(coalesce(TRY_CAST(regexp_extract(version, '^([0-9]+)', 1) AS BIGINT), 0) AS BIGINT) AS number,
         CAST(count(*) AS BIGINT) AS images
  FROM image_catalog WHERE version IS NOT NULL GROUP BY client, usecase, version
)
SELECT client, usecase, version, number,
       CAST(row_number() OVER (PARTITION BY client, usecase ORDER BY number DESC, version DESC) AS INTEGER) AS rank, images
FROM v
"""


def model_history(spark: SparkSession, root: str) -> DataFrame:
    """Model versions seen per tenant, newest first by integer value."""
    return cat.model_history(Tables(spark, root).image_catalog)


# Reference SQL (DuckDB) stating what clone_images returns with its default pairs, over the tables as views.
CLONE_IMAGES_SQL = """
SELECT image_id AS source_image_id, client, usecase || '_COPY' AS usecase, image_name, path, labelfile, class_count,
       is_trained, is_feedback
FROM image_catalog WHERE is_feedback = 0
"""


def clone_images(spark: SparkSession, root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Non-feedback images copied to target tenants (default: every tenant to '<usecase>_COPY')."""
    images = Tables(spark, root).image_catalog
    return cat.clone_images(images, cat.default_clone_pairs(images) if pairs is None else pairs)


# Reference SQL (DuckDB) stating what plan_clone_names returns, over the tables as views.
PLAN_CLONE_NAMES_SQL = """
WITH n AS (
  SELECT client, usecase,
         CASE WHEN contains(usecase, 'SPORE_')
              THEN 'model_' || left(client, 3) || '_' || split_part(usecase, '_', 1) || '_'
                   || left(split_part(usecase, '_', 2), 3) || right(split_part(usecase, '_', 2), 2)
              ELSE 'model_' || left(client, 3) || '_' || left(usecase, 3) || right(usecase, 2) END AS new_name
  FROM usecases
)
SELECT client, usecase, new_name, count(*) OVER (PARTITION BY new_name) > 1 AS collides FROM n
"""


def plan_clone_names(spark: SparkSession, root: str) -> DataFrame:
    """Model name each tenant would get when cloned, with collisions flagged."""
    return cat.plan_clone_names(Tables(spark, root).usecases)
