"""Catalog and feedback operators.

The catalog tables are keyed by tenant, a (client, usecase) pair compared exactly. A
mutation never updates a table in place: it returns the next state of the table as a new
DataFrame, which a job writes as a new version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.feedback import decode_requests
from myceliq.functions.ranking import global_row_number
from myceliq.functions.text import basename, leading_number, slashes

TENANT = ["client", "usecase"]
CATALOG_KEY = ["client", "usecase", "image_name"]
CATALOG_COLUMNS = [
    "image_id", "client", "usecase", "image_name", "path", "version", "labelfile", "width", "height",
    "split", "class_count", "date_time", "is_trained", "is_feedback", "app_batch_id",
]
UPDATABLE = ["path", "version", "labelfile", "class_count", "app_batch_id"]


def feedback_audit(events: DataFrame) -> DataFrame:
    """One audit row per event: event_id, status, reason, client, usecase, image_name."""
    return decode_requests(events).select("event_id", "status", "reason", "client", "usecase", "image_name")


def accepted_feedback(events: DataFrame) -> DataFrame:
    """Decoded events whose status is 'Success'."""
    return decode_requests(events).filter(F.col("status") == "Success")


def latest_per_key(accepted: DataFrame) -> DataFrame:
    """Fold successful events per catalog key in event_id order.

    Each updatable field takes the value of the latest event that supplied it (non-null);
    date_time takes the received_at of the key's latest event.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("event_id"))).alias(c) for c in UPDATABLE
    ]
    aggs.append(F.max_by("received_at", "event_id").alias("date_time"))
    return accepted.groupBy(*CATALOG_KEY).agg(*aggs)


def upsert_images(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Next catalog state after applying accepted events (see ``latest_per_key``).

    Existing rows keep flags, size and split; every row holding an updated key changes.
    Unknown keys are inserted with is_feedback 1, is_trained 0 and no id, size or split.
    """
    upd = latest_per_key(accepted).withColumnsRenamed({c: f"_u_{c}" for c in UPDATABLE + ["date_time"]})
    joined = catalog.join(upd, CATALOG_KEY, "left")
    updated = joined.select(
        *[
            F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c) if c in UPDATABLE + ["date_time"] else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )
    inserted = (
        upd.join(catalog.select(*CATALOG_KEY), CATALOG_KEY, "left_anti")
        .select(
            F.lit(None).cast("bigint").alias("image_id"),
            "client",
            "usecase",
            "image_name",
            F.col("_u_path").alias("path"),
            F.col("_u_version").alias("version"),
            F.col("_u_labelfile").alias("labelfile"),
            F.lit(None).cast("int").alias("width"),
            F.lit(None).cast("int").alias("height"),
            F.lit(None).cast("string").alias("split"),
            F.col("_u_class_count").alias("class_count"),
            F.col("_u_date_time").alias("date_time"),
            F.lit(0).alias("is_trained"),
            F.lit(1).alias("is_feedback"),
            F.col("_u_app_batch_id").alias("app_batch_id"),
        )
    )
    return updated.unionByName(inserted)


def feedback_file_routes(accepted: DataFrame) -> DataFrame:
    """Copy plan of accepted events with to_copy not false, into '<client>/<usecase>/feedback/'."""
    label_src = slashes(F.col("labelfile"))
    prefix = F.concat(F.col("client"), F.lit("/"), F.col("usecase"), F.lit("/feedback/"))
    return accepted.filter(F.col("to_copy")).select(
        "event_id",
        F.col("path").alias("image_src"),
        F.concat(prefix, F.lit("images/"), basename(F.col("path"))).alias("image_dst"),
        label_src.alias("label_src"),
        F.concat(prefix, F.lit("labels/"), basename(label_src)).alias("label_dst"),
    )


def class_dictionary(usecase_classes: DataFrame) -> DataFrame:
    """Per tenant: nc, id_to_index (global id to model index) and names in model-index order."""
    return usecase_classes.groupBy(*TENANT).agg(
        F.count(F.lit(1)).cast("int").alias("nc"),
        F.map_from_entries(F.collect_list(F.struct("id_class", "order_class"))).alias("id_to_index"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("order_class", "id_class", "class_name"))),
            lambda s: s["class_name"],
        ).alias("names"),
    )


_INT_TOKEN = r"^[+-]?[0-9]+$"


def remap_label_files(label_files: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Rewrite label files from global class ids to model indices, all or nothing per file.

    Lines are split on '\\n' with a trailing '\\r' dropped and blank lines skipped. The first
    offending line decides: a first token below 10 leaves the file unchanged; a non-integer
    or unregistered id rejects it. Adds status, new_body and offending_line (0-based among
    kept lines, null when none).
    """
    maps = class_dictionary(usecase_classes).select(*TENANT, "id_to_index")
    df = label_files.join(maps, TENANT, "left").withColumn(
        "_m", F.coalesce(F.col("id_to_index"), F.create_map().cast("map<int,int>"))
    )
    lines = F.filter(
        F.transform(F.split(F.col("body"), "\n"), lambda l: F.regexp_replace(l, "\r$", "")),
        lambda l: l.rlike(r"\S"),
    )
    df = df.withColumn("_toks", F.transform(lines, lambda l: F.split(F.regexp_replace(l, r"^\s+|\s+$", ""), r"\s+")))

    def code(t):
        tok = t.getItem(0)
        num = tok.try_cast("bigint")
        return (
            F.when(~tok.rlike(_INT_TOKEN) | num.isNull(), F.lit(2))
            .when(num < 10, F.lit(1))
            .when(num.try_cast("int").isNull(), F.lit(2))
            .when(~F.map_contains_key(F.col("_m"), num.try_cast("int")), F.lit(2))
            .otherwise(F.lit(0))
        )

    df = df.withColumn("_codes", F.transform(F.col("_toks"), code))
    first = F.array_position(F.transform(F.col("_codes"), lambda c: c > 0), True)
    df = df.withColumn("_first", first).withColumn(
        "_kind", F.when(F.col("_first") > 0, F.try_element_at(F.col("_codes"), F.col("_first").cast("int")))
    )
    remapped = F.array_join(
        F.transform(
            F.col("_toks"),
            lambda t: F.array_join(
                F.concat(
                    F.array(F.try_element_at(F.col("_m"), t.getItem(0).try_cast("int")).cast("string")),
                    F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
                ),
                " ",
            ),
        ),
        "\n",
    )
    status = F.when(F.col("_kind") == 1, F.lit("unchanged")).when(F.col("_kind") == 2, F.lit("rejected")).otherwise(F.lit("remapped"))
    return df.select(
        "path",
        status.alias("status"),
        F.when(F.col("_kind") == 1, F.col("body")).when(F.col("_kind").isNull(), remapped).alias("new_body"),
        F.when(F.col("_first") > 0, F.col("_first") - 1).cast("int").alias("offending_line"),
    )


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, no shuffle)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def register_classes(class_names: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """The global class list plus names used by tenants but missing from it.

    New names get ids max(id_class) + 1, + 2, ... in ascending name order.
    """
    new = usecase_classes.select("class_name").distinct().join(class_names.select("class_name"), "class_name", "left_anti")
    top = class_names.agg(F.coalesce(F.max("id_class"), F.lit(0)).alias("_top"))
    ranked = global_row_number(new, [F.col("class_name").asc()], "_k")
    added = with_scalars(ranked, top).select(
        (F.col("_top") + F.col("_k")).cast("int").alias("id_class"), "class_name"
    )
    return class_names.select("id_class", "class_name").unionByName(added)


def register_usecases(usecases: DataFrame, accepted: DataFrame) -> DataFrame:
    """Tenants in accepted feedback with no usecases row, with the next global order and id."""
    new = accepted.select(*TENANT).distinct().join(usecases.select(*TENANT), TENANT, "left_anti")
    top = usecases.agg(
        F.coalesce(F.max("idusecases"), F.lit(0)).alias("_top_id"),
        F.coalesce(F.max("order_usecase"), F.lit(0)).alias("_top_order"),
    )
    ranked = global_row_number(new, [F.col("client").asc(), F.col("usecase").asc()], "_k")
    return with_scalars(ranked, top).select(
        (F.col("_top_id") + F.col("_k")).cast("bigint").alias("idusecases"),
        "client",
        "usecase",
        (F.col("_top_order") + F.col("_k")).cast("int").alias("order_usecase"),
    )


def assign_classes(
    usecase_classes: DataFrame, class_names: DataFrame, accepted: DataFrame, usecases: DataFrame
) -> DataFrame:
    """Classes in a tenant's accepted feedback not yet registered for it.

    Known ids are 'added' with the tenant's next model indices in ascending id order; other
    ids are 'unknown_class' with no name or index.
    """
    pairs = (
        accepted.select(*TENANT, F.inline(F.coalesce(F.col("class_count"), F.array().cast("array<struct<class:int,count:int>>"))))
        .select(*TENANT, F.col("class").alias("id_class"))
        .filter(F.col("id_class").isNotNull())
        .distinct()
        .join(usecases.select(*TENANT).distinct(), TENANT, "left_semi")
        .join(usecase_classes.select(*TENANT, "id_class"), TENANT + ["id_class"], "left_anti")
        .join(class_names.select("id_class", "class_name"), "id_class", "left")
    )
    top = usecase_classes.groupBy(*TENANT).agg(F.max("order_class").alias("_top"))
    return (
        pairs.withColumn("_known", F.col("class_name").isNotNull())
        .withColumn("_k", F.row_number().over(Window.partitionBy(*TENANT, "_known").orderBy("id_class")))
        .join(top, TENANT, "left")
        .select(
            *TENANT,
            "id_class",
            F.when(F.col("_known"), F.lit("added")).otherwise(F.lit("unknown_class")).alias("status"),
            F.when(F.col("_known"), F.coalesce(F.col("_top"), F.lit(-1)) + F.col("_k")).cast("int").alias("order_class"),
            "class_name",
        )
    )


def select_images(catalog: DataFrame, flags: Iterable[int] = (1, 0), client: str | None = None, usecase: str | None = None) -> DataFrame:
    """Catalog rows whose is_feedback is in ``flags``, optionally of one tenant."""
    df = catalog.filter(F.col("is_feedback").isin(list(flags)))
    if client is not None:
        df = df.filter(F.col("client") == client)
    if usecase is not None:
        df = df.filter(F.col("usecase") == usecase)
    return df.select("image_id", "client", "usecase", "image_name", "path", "labelfile", "is_feedback")


def feedback_per_tenant(catalog: DataFrame) -> DataFrame:
    """Catalog rows with is_feedback = 1 counted per tenant (tenants with none are absent)."""
    return catalog.groupBy(*TENANT).agg(F.count_if(F.col("is_feedback") == 1).alias("feedback"))


def feedback_counts(catalog: DataFrame, usecases: DataFrame) -> DataFrame:
    """Feedback images of every registered tenant, 0 when there are none."""
    return (
        usecases.select(*TENANT)
        .join(feedback_per_tenant(catalog), TENANT, "left")
        .select(*TENANT, F.coalesce(F.col("feedback"), F.lit(0)).cast("bigint").alias("feedback"))
    )


def model_info(catalog: DataFrame, usecases: DataFrame) -> DataFrame:
    """Total and feedback images per tenant with images, with its current model version and date."""
    per = catalog.groupBy(*TENANT).agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("is_feedback"), F.lit(0)).cast("bigint").alias("feedback"),
    )
    return per.join(usecases.select(*TENANT, "model_version", "model_date"), TENANT, "inner").select(
        *TENANT, "model_version", "model_date", "total", "feedback"
    )


def lookup_models(requests: DataFrame, usecases: DataFrame) -> DataFrame:
    """Resolve each requesting tenant to exactly one usecases row: ok, no_model, unknown or ambiguous."""
    tenants = requests.select(*TENANT).distinct()
    per = usecases.groupBy(*TENANT).agg(
        F.count(F.lit(1)).alias("matches"), F.first("model_name", ignorenulls=True).alias("_model"),
        F.count("model_name").alias("_named"),
    )
    df = tenants.join(per, TENANT, "left").withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("matches") == 0, F.lit("unknown"))
        .when(F.col("matches") > 1, F.lit("ambiguous"))
        .when(F.col("_named") == 1, F.lit("ok"))
        .otherwise(F.lit("no_model"))
    )
    return df.select(
        *TENANT, "matches", status.alias("status"), F.when(status == "ok", F.col("_model")).alias("model_name")
    )


def model_history(catalog: DataFrame) -> DataFrame:
    """Versions seen per tenant, ranked by their leading integer, newest first."""
    per = catalog.filter(F.col("version").isNotNull()).groupBy(*TENANT, "version").agg(F.count(F.lit(1)).alias("images"))
    per = per.withColumn("number", leading_number(F.col("version")))
    w = Window.partitionBy(*TENANT).orderBy(F.col("number").desc(), F.col("version").desc())
    return per.select(*TENANT, "version", "number", F.row_number().over(w).alias("rank"), "images")


def default_clone_pairs(catalog: DataFrame) -> DataFrame:
    """Every catalog tenant to the same client with usecase + '_COPY'."""
    return catalog.select(
        F.col("client").alias("src_client"),
        F.col("usecase").alias("src_usecase"),
        F.col("client").alias("dst_client"),
        F.concat(F.col("usecase"), F.lit("_COPY")).alias("dst_usecase"),
    ).distinct()


def clone_images(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Non-feedback rows of each source tenant copied to its target tenant; paths unchanged.

    ``pairs`` has src_client, src_usecase, dst_client, dst_usecase.
    """
    src = catalog.filter(F.col("is_feedback") == 0).withColumnsRenamed({"client": "src_client", "usecase": "src_usecase"})
    return src.join(pairs.distinct(), ["src_client", "src_usecase"], "inner").select(
        F.col("image_id").alias("source_image_id"),
        F.col("dst_client").alias("client"),
        F.col("dst_usecase").alias("usecase"),
        "image_name", "path", "labelfile", "class_count", "is_trained", "is_feedback",
    )


def clone_model_name(client, usecase):
    """Model name a cloned tenant gets; prefixes and suffixes count characters."""
    parts = F.split(usecase, "_", -1)
    t0 = F.try_element_at(parts, F.lit(1))
    t1 = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    spore = F.concat(F.lit("model_"), F.left(client, F.lit(3)), F.lit("_"), t0, F.lit("_"), F.left(t1, F.lit(3)), F.right(t1, F.lit(2)))
    plain = F.concat(F.lit("model_"), F.left(client, F.lit(3)), F.lit("_"), F.left(usecase, F.lit(3)), F.right(usecase, F.lit(2)))
    return F.when(F.instr(usecase, "SPORE_") > 0, spore).otherwise(plain)


def plan_clone_names(usecases: DataFrame) -> DataFrame:
    """The model name each tenant would get when cloned, flagging names shared by several rows."""
    df = usecases.select(*TENANT, clone_model_name(F.col("client"), F.col("usecase")).alias("new_name"))
    shared = df.groupBy("new_name").agg(F.count(F.lit(1)).alias("_n"))
    return df.join(shared, "new_name", "left").select(*TENANT, "new_name", (F.col("_n") > 1).alias("collides"))


def copy_plan(listing: DataFrame, src: str, dst: str, path_col: str = "path") -> DataFrame:
    """(source, target) of every listed object under prefix ``src``, rewritten to prefix ``dst``."""
    under = listing.filter(F.col(path_col).startswith(src))
    return under.select(F.col(path_col).alias("source"), F.concat(F.lit(dst), F.substring(F.col(path_col), len(src) + 1, 1 << 30)).alias("target"))


def _used_files(catalog: DataFrame) -> DataFrame:
    """(target) of every image and label file that catalog rows name, as a key without the store's address."""
    files = catalog.select(F.explode(F.array(F.col("path"), slashes(F.col("labelfile")))).alias("file")).where("file is not null")
    return files.select(_store_key("file").alias("target")).distinct()


def _store_key(column: str):
    return F.regexp_replace(column, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/", "")


def mirror_changes(routes: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(target, source, action) of the files that differ once ``routes`` are copied and catalog ``before`` has become ``after``.

    A target that exists is replaced unless it is its own source; the latest event decides on the source. A file of a
    feedback folder is removed if neither a route nor a row of ``after`` needs it.
    """
    pairs = F.explode(F.array(*[F.struct(F.col(f"{kind}_dst").alias("target"), F.col(f"{kind}_src").alias("source")) for kind in ("image", "label")]))
    wanted = routes.select("event_id", pairs.alias("file")).select("event_id", "file.*").where("target is not null and source is not null")
    wanted = wanted.groupBy("target").agg(F.max_by("source", F.struct("event_id", "source")).alias("source"))
    listed = _used_files(before)
    copied = wanted.where(F.col("target") != _store_key("source")).join(listed.withColumn("_there", F.lit(True)), "target", "left")
    copied = copied.select("target", "source", F.when(F.col("_there"), "replace").otherwise("add").alias("action"))
    unused = listed.where(F.col("target").contains("/feedback/")).join(_used_files(after), "target", "left_anti").join(wanted, "target", "left_anti")
    return copied.unionAll(unused.select("target", F.lit(None).cast("string"), F.lit("remove")))
