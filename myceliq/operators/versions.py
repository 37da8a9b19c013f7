"""Tagged versions of datasets, in which unchanged images are stored once.

An image with its labels is a part, known by a hash of its content. A version lists its parts under a tag;
parts that an earlier version brought in are only listed. A tag never changes once stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.functions.text import tenant_name
from myceliq.operators.catalog import TENANT
from myceliq.sources.commits import Commits

MEMBER = ["tag", "image_id", "signature"]


def dataset_parts(images: DataFrame, labels: DataFrame, version: str) -> DataFrame:
    """(tag, image_id, signature, image, labels) of each tenant's images: the catalog row and all label rows of each."""
    label = F.struct(*[c for c in labels.columns if c != "image_id"])
    boxes = labels.groupBy("image_id").agg(F.sort_array(F.collect_list(label)).alias("labels"))
    parts = images.select("image_id", F.struct("*").alias("image")).join(boxes, "image_id", "left")
    tag = F.concat(tenant_name(F.col("image.client"), F.col("image.usecase")), F.lit(f"_V-{version}"))
    return parts.select(tag.alias("tag"), "image_id", F.sha2(F.to_json(F.struct("image", "labels")), 256).alias("signature"), "image", "labels")


def new_versions(store: Commits, parts: DataFrame) -> dict[str, DataFrame]:
    """The rows that ``store`` lacks of the versions in ``parts``, by table, to be added in one commit; none if all are stored.

    Tags that are stored already must have the same content.
    """
    parts = materialize(parts)
    members = parts.select(*MEMBER)
    kept = store.read("members", members.limit(0)).join(members.select("tag").distinct(), "tag", "left_semi")
    tags = kept.select("tag").distinct()
    again = members.join(tags, "tag", "left_semi")
    changed = again.exceptAll(kept).unionAll(kept.exceptAll(again)).select("tag").distinct().take(5)
    if changed:
        raise ValueError(f"stored before with other content: {', '.join(sorted(row['tag'] for row in changed))}")
    new = materialize(members.join(tags, "tag", "left_anti"))
    if new.isEmpty():
        return {}
    content = parts.join(tags, "tag", "left_anti").select("signature", "image", "labels").dropDuplicates(["signature"])
    return {"members": new, "parts": content.join(store.read("parts", content.limit(0)).select("signature"), "signature", "left_anti")}


def store_versions(store: Commits, parts: DataFrame) -> None:
    """Store the versions in ``parts``, all in one commit. Nothing is written for tags that are stored already."""
    new = new_versions(store, parts)
    if new:
        names = new["members"].agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*MEMBER))).first()
        store.commit(f"store versions {names[0]} {names[1]}", added=new)


def restore_versions(store: Commits, tags: DataFrame | None = None) -> DataFrame:
    """(tag, image_id, signature, image, labels) as stored, of all versions or those in ``tags`` (tag). Unknown tags give no row."""
    members = store.read("members")
    if tags is not None:
        members = members.join(tags.select("tag").distinct(), "tag", "left_semi")
    return members.join(store.read("parts"), "signature").select(*MEMBER, "image", "labels")


def mirror_plan(store: Commits, old: str, new: str) -> DataFrame:
    """What turns a copy of each tenant's version ``old`` into ``new``: files to add, replace and remove.

    A file is known by its path. It is replaced if its image or labels differ; equal files are left out.
    """
    wanted = F.regexp_extract("tag", r"^(?s)(.*)_V-([^_]*)$", 2)
    files = restore_versions(store).select(wanted.alias("version"), *[f"image.{c}" for c in TENANT], "image.path", "image_id", "signature")
    states = files.where(F.col("version").isin(old, new)).groupBy(*TENANT, "path")
    # Two images may share a path, so the state of a file is that of all of them.
    before, after = (F.sort_array(F.collect_set(F.when(F.col("version") == v, F.col("signature")))) for v in (old, new))
    plan = states.agg(before.alias("before"), after.alias("after"))
    action = F.when(F.size("before") == 0, "add").when(F.size("after") == 0, "remove").otherwise("replace")
    return plan.where("before != after").select(*TENANT, "path", action.alias("action"))
