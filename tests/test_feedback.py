"""Feedback decoding, audit and catalog upsert against a plain-Python restatement."""

import datetime as dt
import json

import pandas as pd

from myceliq.functions.feedback import decode_requests
from myceliq.operators import catalog as cat
from myceliq.operators.catalog import CATALOG_COLUMNS
from myceliq.sources.tables import SCHEMAS
from tests.compare import assert_same_rows

REQUIRED = ["image_name", "path", "version", "labelfile", "client", "usecase", "class_count"]
T0 = dt.datetime(2026, 3, 1, 8, 0)


def payload(**kw):
    base = {"image_name": "new 1.jpg", "path": "s3://b/c1/new 1.jpg", "version": "3", "labelfile": "c1\\\\new 1.txt",
            "client": "c1", "usecase": "u1", "class_count": [{"class": 10, "count": 2}]}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


# Made-up correction requests, several of them deliberately broken.
RAWS = [
    json.dumps(payload()),
    json.dumps(json.dumps(payload(image_name="a.jpg", path="s3://b/a2.jpg", app_batch_id="b9"))),  # encoded twice
    '{"image_name": "x.jpg", "path": "p"',  # truncated
    json.dumps(payload(labelfile=...)),  # missing labelfile
    json.dumps(payload(path=..., version=...)),  # first missing field is path
    json.dumps(payload(class_count=None)),  # null class_count
    "[1, 2]",  # not an object
    json.dumps("hello"),  # a string that is not JSON
    json.dumps(payload()),  # replay of the first event
    json.dumps(payload(client=" c1", image_name="a.jpg")),  # client with a leading space: another tenant
    "\n\t" + json.dumps(payload()) + "\r\n",  # white space around the object
    json.dumps(payload()) + " and more",  # text after the object
    json.dumps(payload()).replace('"', "'"),  # single quotes
    json.dumps(payload(image_name="a.jpg", version="4", class_count=[])),  # second update of the duplicated key
]


def decode(raw):
    try:
        v = json.loads(raw)
        if isinstance(v, str):
            v = json.loads(v)
    except ValueError:
        return "Failure", "malformed", {}
    if not isinstance(v, dict):
        return "Failure", "malformed", {}
    for f in REQUIRED:
        if v.get(f) is None:
            return "Failure", f"missing:{f}", v
    return "Success", None, v


def test_audit_and_upsert(spark):
    events = spark.createDataFrame(
        [(i + 1, T0 + dt.timedelta(hours=i), raw) for i, raw in enumerate(RAWS)], SCHEMAS["feedback_events"]
    )
    row = dict(image_id=100, client="c1", usecase="u1", image_name="a.jpg", path="s3://b/a.jpg", version="1", labelfile="l/a.txt",
               width=10, height=12, split="train", class_count=[{"class": 10, "count": 1}], date_time=T0 - dt.timedelta(days=9),
               is_trained=1, is_feedback=0, app_batch_id="b0")
    other = dict(row, image_id=102, image_name="b.jpg")
    rows = [row, dict(row, image_id=101), other]
    catalog = spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in rows], SCHEMAS["image_catalog"])

    audit = {r.event_id: r for r in decode_requests(events).collect()}
    keyed = [dict(r) for r in rows]
    for i, raw in enumerate(RAWS):
        status, reason, v = decode(raw)
        a = audit[i + 1]
        assert (a.status, a.reason) == (status, reason), (i, raw)
        assert (a.client, a.usecase, a.image_name) == (v.get("client"), v.get("usecase"), v.get("image_name"))
        if status != "Success":
            continue
        key = (v["client"], v["usecase"], v["image_name"])
        targets = [r for r in keyed if (r["client"], r["usecase"], r["image_name"]) == key]
        if not targets:
            fresh = dict(image_id=None, client=key[0], usecase=key[1], image_name=key[2], path=None, version=None, labelfile=None,
                         width=None, height=None, split=None, class_count=None, date_time=None, is_trained=0, is_feedback=1, app_batch_id=None)
            keyed.append(fresh)
            targets = [fresh]
        for r in targets:
            for f in ["path", "version", "labelfile", "class_count", "app_batch_id"]:
                if v.get(f) is not None:
                    r[f] = v[f]
            r["date_time"] = T0 + dt.timedelta(hours=i)
    got = cat.upsert_images(catalog, cat.accepted_feedback(events)).select(*CATALOG_COLUMNS).toPandas()
    want = pd.DataFrame([{c: r[c] for c in CATALOG_COLUMNS} for r in keyed])
    for df in (got, want):
        df["class_count"] = df["class_count"].map(lambda cc: None if cc is None else json.dumps([{"class": int(e["class"]), "count": int(e["count"])} for e in cc]))
    assert_same_rows(got, want)
    assert len(got) == 5
