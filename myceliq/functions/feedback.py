"""Decoding of correction requests.

A request body is a JSON object with image_name, path, version, labelfile, client, usecase
and class_count, plus the optional date_time, to_copy and app_batch_id. Some senders encode
the object twice (a JSON string holding the JSON text). Everything here is a native column
expression, so decoding runs inside the scan stage with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myceliq.sources.tables import CLASS_COUNT

REQUIRED_FIELDS = ["image_name", "path", "version", "labelfile", "client", "usecase", "class_count"]
OPTIONAL_FIELDS = ["date_time", "to_copy", "app_batch_id"]


JSON_SPACE = " \t\r\n"


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing else.

    The parser ignores what follows a value, so the text is read as the first of two array elements.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce(F.size(pair.cast("array<variant>")) == 2, F.lit(False))


def unwrap(raw: Column) -> Column:
    """The JSON object text of a request: decode once, and once more if that gave a string."""
    return F.when(is_json(raw) & F.btrim(raw, F.lit(JSON_SPACE)).startswith('"'), F.get_json_object(raw, "$")).otherwise(raw)


def is_object(text: Column) -> Column:
    """True when ``text`` is a valid JSON object."""
    return is_json(text) & F.btrim(text, F.lit(JSON_SPACE)).startswith("{")


def field(text: Column, name: str) -> Column:
    """Value of a top-level field as text; null when absent or JSON null."""
    return F.get_json_object(text, f"$.{name}")


def decode_requests(events: DataFrame) -> DataFrame:
    """Decode ``raw`` into typed payload columns and a validation verdict.

    Adds: status ('Success' or 'Failure'), reason (null, 'malformed' or 'missing:<field>'),
    the payload's string fields as sent, class_count as an array of (class, count),
    date_time, to_copy (true unless the payload says false) and app_batch_id.
    """
    obj = unwrap(F.col("raw"))
    df = events.withColumn("_obj", F.when(is_object(obj), obj))
    missing = F.coalesce(
        *[F.when(field(F.col("_obj"), n).isNull(), F.lit(f"missing:{n}")) for n in REQUIRED_FIELDS]
    )
    reason = F.when(F.col("_obj").isNull(), F.lit("malformed")).otherwise(missing)
    cols = {n: field(F.col("_obj"), n) for n in ["image_name", "path", "version", "labelfile", "client", "usecase", "app_batch_id"]}
    cols["class_count"] = F.from_json(field(F.col("_obj"), "class_count"), CLASS_COUNT)
    cols["payload_date_time"] = F.try_to_timestamp(field(F.col("_obj"), "date_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    cols["to_copy"] = F.coalesce(F.lower(field(F.col("_obj"), "to_copy")) != F.lit("false"), F.lit(True))
    cols["reason"] = reason
    df = df.withColumns(cols)
    return df.withColumn("status", F.when(F.col("reason").isNull(), F.lit("Success")).otherwise(F.lit("Failure"))).drop("_obj")


# Reference SQL (DuckDB) stating what decode_requests returns for each feedback event, as a
# subquery that the SQL statements of the feedback jobs build on.
DECODED_FEEDBACK_SQL = """
SELECT *, CASE WHEN reason IS NULL THEN 'Success' ELSE 'Failure' END AS status
FROM (
  SELECT *,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN image_name IS NULL THEN 'missing:image_name' WHEN path IS NULL THEN 'missing:path'
              WHEN version IS NULL THEN 'missing:version' WHEN labelfile IS NULL THEN 'missing:labelfile'
              WHEN client IS NULL THEN 'missing:client' WHEN usecase IS NULL THEN 'missing:usecase'
              WHEN cc_text IS NULL THEN 'missing:class_count' END AS reason
  FROM (
    SELECT event_id, received_at, j,
           json_extract_string(j, '$.image_name') AS image_name, json_extract_string(j, '$.path') AS path,
           json_extract_string(j, '$.version') AS version, json_extract_string(j, '$.labelfile') AS labelfile,
           json_extract_string(j, '$.client') AS client, json_extract_string(j, '$.usecase') AS usecase,
           json_extract_string(j, '$.app_batch_id') AS app_batch_id, json_extract_string(j, '$.to_copy') AS to_copy_text,
           json_extract_string(j, '$.class_count') AS cc_text,
           from_json(json_extract(j, '$.class_count'), '[{"class": "INTEGER", "count": "INTEGER"}]') AS class_count
    FROM (
      SELECT event_id, received_at, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
      FROM (
        SELECT event_id, received_at,
               CASE WHEN NOT json_valid(raw) THEN NULL
                    WHEN json_type(raw) = 'VARCHAR' THEN json_extract_string(raw, '$')
                    ELSE raw END AS t
        FROM feedback_events
      )
    )
  )
)
"""
