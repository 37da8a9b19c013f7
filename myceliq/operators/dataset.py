"""Dataset audit and preparation over whole label tables.

Labels are one row per object (image_id, label_idx, cls, xc, yc, w, h in normalized centre
form). Per-image work stays inside one image's rows; per-tenant orderings use bucketed
running totals so that a dominant tenant is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.functions.prefix import running_sums
from myceliq.functions.text import basename, file_stem, file_suffix, slashes
from myceliq.operators.catalog import TENANT

BOX = ["xc", "yc", "w", "h"]
IMAGE_SUFFIXES = ["bmp", "dng", "jpeg", "jpg", "mpo", "png", "tif", "tiff", "webp", "pfm"]


def registered_counts(usecase_classes: DataFrame) -> DataFrame:
    """Registered classes per tenant (nc)."""
    return usecase_classes.groupBy(*TENANT).agg(F.count(F.lit(1)).alias("nc"))


def image_status(images: DataFrame, labels: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Per labelled-split image: status (found, missing, empty, corrupt) and the first failing reason."""
    imgs = images.filter(F.col("split").isNotNull()).join(registered_counts(usecase_classes), TENANT, "left").withColumn(
        "nc", F.greatest(F.coalesce(F.col("nc"), F.lit(0)), F.lit(1))
    )
    null_coord = F.greatest(*[F.col(c).isNull().cast("int") for c in BOX]) == 1
    negative = F.least(*[F.col(c) for c in BOX]) < 0
    above = F.greatest(*[F.col(c) for c in BOX]) > 1
    per = labels.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(null_coord.cast("int")).alias("_null"),
        F.max(negative.cast("int")).alias("_neg"),
        F.max(above.cast("int")).alias("_above"),
        F.min("cls").alias("_cmin"),
        F.max("cls").alias("_cmax"),
    )
    df = imgs.join(per, "image_id", "left")
    reason = (
        F.when(F.col("width").isNull() | F.col("height").isNull(), "size_missing")
        .when((F.col("width") < 10) | (F.col("height") < 10), "size_under_10")
        .when(F.col("_null") == 1, "null_coordinate")
        .when(F.col("_neg") == 1, "negative_value")
        .when(F.col("_above") == 1, "coordinate_above_1")
        .when(F.col("_cmin") < 0, "class_below_0")
        .when(F.col("_cmax") >= F.col("nc"), "class_not_registered")
    )
    status = (
        F.when(reason.isNotNull(), "corrupt")
        .when(F.coalesce(F.col("_rows"), F.lit(0)) > 0, "found")
        .when(F.col("labelfile").isNull(), "missing")
        .otherwise("empty")
    )
    return df.select("image_id", *TENANT, "split", status.alias("status"), reason.alias("reason"))


def duplicate_rows(labels: DataFrame) -> DataFrame:
    """Per image: rows and distinct (cls, box) rows, nulls equal to each other."""
    return (
        labels.groupBy("image_id", "cls", *BOX)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("image_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("kept"))
    )


def dataset_audit(images: DataFrame, labels: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Found, missing, empty, corrupt, backgrounds, total and duplicate label rows per tenant and split."""
    status = image_status(images, labels, usecase_classes)
    dups = duplicate_rows(labels).select("image_id", (F.col("rows") - F.col("kept")).alias("_dup"))
    df = status.join(dups, "image_id", "left")
    counts = {s: F.count_if(F.col("status") == s).alias(s) for s in ["found", "missing", "empty", "corrupt"]}
    out = df.groupBy(*TENANT, "split").agg(*counts.values(), F.coalesce(F.sum("_dup"), F.lit(0)).cast("bigint").alias("duplicates"))
    return out.select(
        *TENANT, "split", "found", "missing", "empty", "corrupt",
        (F.col("missing") + F.col("empty")).alias("backgrounds"),
        (F.col("found") + F.col("missing") + F.col("empty") + F.col("corrupt")).alias("total"),
        "duplicates",
    )


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """Per image with labels: distinct rows kept and repeated rows removed."""
    return duplicate_rows(labels).select("image_id", "kept", (F.col("rows") - F.col("kept")).alias("removed"))


def deduplicated_labels(labels: DataFrame) -> DataFrame:
    """Labels with repeated rows removed, keeping the lowest label_idx of each group."""
    return labels.groupBy("image_id", "cls", *BOX).agg(F.min("label_idx").alias("label_idx"), F.first("polygon").alias("polygon")).select(
        "image_id", "label_idx", "cls", *BOX, "polygon"
    )


def expected_label(path: Column) -> Column:
    """Label path of an image: its last '/images/' turned into '/labels/' and its suffix into 'txt'; null without such a folder."""
    swapped = F.regexp_replace(path, r"^(.*)/images/(.*)$", "$1/labels/$2")
    with_txt = F.when(swapped.rlike(r"\.[^./]*$"), F.regexp_replace(swapped, r"\.[^./]*$", ".txt")).otherwise(F.concat(swapped, F.lit(".txt")))
    return F.when(F.instr(path, "/images/") > 0, with_txt)


def pair_label_files(images: DataFrame) -> DataFrame:
    """Expected label path of each image, whether the recorded one matches, and unsplit images."""
    df = images.withColumn("expected", expected_label(F.col("path")))
    return df.select(
        "image_id", "expected",
        F.coalesce(slashes(F.col("labelfile")) == F.col("expected"), F.lit(False)).alias("matches"),
        F.col("split").isNull().alias("unsplit"),
    )


def filter_labels(labels: DataFrame, min_items: int = 0, include=None, exclude=None, single_class: bool = False) -> DataFrame:
    """Drop sparse images, keep chosen classes (compared as integers), optionally merge classes."""
    df = labels
    if min_items > 0:
        keep = labels.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_items)
        df = df.join(keep.select("image_id"), "image_id", "left_semi")
    if include is not None:
        df = df.filter(F.col("cls").isin(list(include)))
    if exclude:
        df = df.filter(~F.col("cls").isin(list(exclude)))
    cls = F.lit(0).cast("int") if single_class else F.col("cls")
    return df.select("image_id", "label_idx", cls.alias("cls"), *BOX)


def uniform(seed: int, key: Column, purpose: str) -> Column:
    """A reproducible draw in [0, 1) from a hash of seed, key and purpose."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def split_dataset(images: DataFrame, labels: DataFrame, weights=(0.9, 0.1, 0.0), seed: int = 0, annotated_only: bool = False) -> DataFrame:
    """train, val or test per image from seeded weights; depends only on seed and image_id."""
    df = images.select("image_id")
    if annotated_only:
        df = df.join(labels.select("image_id"), "image_id", "left_semi")
    total = sum(weights)
    c1 = weights[0] / total
    c2 = (weights[0] + weights[1]) / total
    u = uniform(seed, F.col("image_id"), "split")
    split = F.when(u < c1, "train").when(u < c2, "val").otherwise("test")
    return df.select("image_id", split.alias("split"))


def dataset_stats(images: DataFrame, labels: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Instances and images per tenant, split and registered class (zeros included); cls -1 totals."""
    imgs = images.filter(F.col("split").isNotNull()).select("image_id", *TENANT, "split")
    rows = labels.select("image_id", "cls").join(imgs, "image_id")
    per_image = rows.groupBy(*TENANT, "split", "cls", "image_id").agg(F.count(F.lit(1)).alias("_n"))
    per_cls = per_image.groupBy(*TENANT, "split", "cls").agg(F.sum("_n").alias("instances"), F.count(F.lit(1)).alias("images"))
    splits = imgs.groupBy(*TENANT, "split").agg(F.count(F.lit(1)).alias("_images"))
    grid = splits.join(usecase_classes.select(*TENANT, F.col("order_class").alias("cls")).distinct(), TENANT)
    cls_rows = grid.join(per_cls, [*TENANT, "split", "cls"], "left").select(
        *TENANT, "split", "cls",
        F.coalesce(F.col("instances"), F.lit(0)).cast("bigint").alias("instances"),
        F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
        F.lit(None).cast("bigint").alias("unlabelled"),
    )
    labelled = rows.groupBy(*TENANT, "split", "image_id").agg(F.count(F.lit(1)).alias("_n")).groupBy(*TENANT, "split").agg(
        F.sum("_n").alias("instances"), F.count(F.lit(1)).alias("images")
    )
    totals = splits.join(labelled, [*TENANT, "split"], "left").select(
        *TENANT, "split", F.lit(-1).alias("cls"),
        F.coalesce(F.col("instances"), F.lit(0)).cast("bigint").alias("instances"),
        F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
        (F.col("_images") - F.coalesce(F.col("images"), F.lit(0))).cast("bigint").alias("unlabelled"),
    )
    return cls_rows.unionByName(totals)


def label_histograms(labels: DataFrame, images: DataFrame, bins: int = 50) -> DataFrame:
    """Per tenant, variable (xc, yc, w, h) and bin: label count; values outside [0, 1] left out."""
    df = labels.join(images.select("image_id", *TENANT), "image_id")
    df = df.select(*TENANT, F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("v")) for c in BOX])).alias("_e"))
    df = df.select(*TENANT, "_e.variable", "_e.v").filter((F.col("v") >= 0) & (F.col("v") <= 1))
    b = F.least(F.floor(F.col("v") * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(*TENANT, "variable", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))


def train_labels_in_range(labels: DataFrame, images: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Labels of training images with 0 <= cls < nc, with the tenant and its nc (at least 1)."""
    train = images.filter(F.col("split") == "train").select("image_id", *TENANT)
    nc = registered_counts(usecase_classes)
    return (
        labels.select("image_id", "cls").join(train, "image_id").join(nc, TENANT, "left")
        .withColumn("nc", F.greatest(F.coalesce(F.col("nc"), F.lit(0)), F.lit(1)))
        .filter((F.col("cls") >= 0) & (F.col("cls") < F.col("nc")))
    )


def class_weights(labels: DataFrame, images: DataFrame, usecase_classes: DataFrame) -> DataFrame:
    """Inverse-frequency weights per tenant and class, normalized to 1 (an absent class counts as 1)."""
    tenants = images.filter(F.col("split") == "train").select(*TENANT).distinct().join(
        registered_counts(usecase_classes), TENANT, "left"
    ).withColumn("nc", F.greatest(F.coalesce(F.col("nc"), F.lit(0)), F.lit(1)))
    grid = tenants.select(*TENANT, F.explode(F.sequence(F.lit(0), F.col("nc") - 1)).alias("cls"))
    counts = train_labels_in_range(labels, images, usecase_classes).groupBy(*TENANT, "cls").agg(F.count(F.lit(1)).alias("labels"))
    df = grid.join(counts, [*TENANT, "cls"], "left").withColumn("labels", F.coalesce(F.col("labels"), F.lit(0)).cast("bigint"))
    inv = 1.0 / F.greatest(F.col("labels"), F.lit(1)).cast("double")
    return df.withColumn("_inv", inv).select(
        *TENANT, F.col("cls").cast("int"), "labels", (F.col("_inv") / F.sum("_inv").over(Window.partitionBy(*TENANT))).alias("weight")
    )


def image_weights(labels: DataFrame, images: DataFrame, weights: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per training image of weighted tenants: sum of class weight * (1 - class AP)^2 over its labels.

    Class AP is map50_95 of ``summary`` (the tenant row when the class has none, else 0);
    without a summary every AP is 0 and the weight is the sum of class weights.
    """
    if summary is None:
        w = weights.select(*TENANT, "cls", F.col("weight").alias("_w"))
    else:
        tenant_ap = summary.filter(F.col("cls") == -1).select(*TENANT, F.col("map50_95").alias("_tap"))
        class_ap = summary.filter(F.col("cls") >= 0).select(*TENANT, "cls", F.col("map50_95").alias("_cap"))
        w = (
            weights.join(class_ap, [*TENANT, "cls"], "left").join(tenant_ap, TENANT, "left")
            .withColumn("_ap", F.coalesce(F.col("_cap"), F.col("_tap"), F.lit(0.0)))
            .select(*TENANT, "cls", (F.col("weight") * F.pow(1 - F.col("_ap"), 2)).alias("_w"))
        )
    train = images.filter(F.col("split") == "train").select("image_id", *TENANT).join(weights.select(*TENANT).distinct(), TENANT, "left_semi")
    per = labels.select("image_id", "cls").join(train, "image_id").join(w, [*TENANT, "cls"], "inner").groupBy("image_id").agg(
        F.sum("_w").alias("_sum")
    )
    return train.join(per, "image_id", "left").select("image_id", F.coalesce(F.col("_sum"), F.lit(0.0)).alias("weight"))


def weighted_resample(weights: DataFrame, images: DataFrame, draws: int | None = None, seed: int = 0) -> DataFrame:
    """Per tenant, draws with replacement in proportion to image weight (default: one per image).

    Weights are counted in millionths of the tenant's mean weight, so that the images' intervals lie end to end and every draw hits exactly one.
    The line of intervals is cut into as many equal pieces as the tenant has images, and draws meet the intervals of their piece. With one
    draw per image that is about one draw for each piece, so the work grows in proportion to the images, however uneven the weights are.
    """
    df = weights.join(images.select("image_id", *TENANT), "image_id").filter(F.col("weight") > 0)
    mean = df.groupBy(*TENANT).agg(F.avg("weight").alias("_mean"))
    df = df.join(mean, TENANT).select("image_id", *TENANT, F.greatest(F.round(F.col("weight") / F.col("_mean") * 1_000_000).cast("long"), F.lit(1)).alias("_w"))
    df = materialize(running_sums(df, TENANT, F.shiftright("image_id", 10), [F.col("image_id")], {"_end": F.col("_w")}))
    totals = df.groupBy(*TENANT).agg(F.sum("_w").alias("_total"), F.count(F.lit(1)).alias("_images"))
    totals = totals.withColumn("_piece", F.expr("(_total - 1) div _images + 1"))
    pieces = F.explode(F.expr("sequence((_end - _w) div _piece, (_end - 1) div _piece)")).alias("_b")
    spans = df.join(totals, TENANT).select("image_id", *TENANT, (F.col("_end") - F.col("_w")).alias("_start"), "_end", pieces)
    n = F.lit(draws) if draws is not None else F.col("_images")
    chunk = 100_000
    picks = totals.select(*TENANT, "_total", "_piece", n.alias("_n")).filter("_n > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk).cast("int"))).alias("_c")
    ).repartition(*TENANT, "_c")
    picks = picks.select(
        *TENANT, "_total", "_piece",
        F.explode(F.sequence(F.col("_c").cast("long") * chunk, F.least((F.col("_c").cast("long") + 1) * chunk, F.col("_n")) - 1)).alias("draw"),
    )
    u = uniform(seed, F.concat_ws("\u0001", *[F.col(c) for c in TENANT], F.col("draw").cast("string")), "resample")
    picks = picks.withColumn("_at", F.least(F.floor(u * F.col("_total")), F.col("_total") - 1)).withColumn("_b", F.expr("_at div _piece"))
    hit = picks.join(spans, [*TENANT, "_b"]).filter("_at >= _start and _at < _end")
    return hit.select(*TENANT, F.col("draw").cast("bigint"), "image_id")


def aspect_batches(images: DataFrame, batch: int = 16, size: int = 640, stride: int = 32, pad: float = 0.0) -> DataFrame:
    """Training images grouped per tenant into batches of similar aspect ratio, with padded shapes."""
    df = images.filter(
        (F.col("split") == "train") & (F.col("width") > 0) & (F.col("height") > 0)
    ).select("image_id", *TENANT, (F.col("height") / F.col("width")).alias("ar"))
    bucket = F.least(F.greatest(F.floor(F.log2("ar") * 64) + 2048, F.lit(0)), F.lit(4095))
    df = running_sums(df, TENANT, bucket, [F.col("ar"), F.col("image_id")], {"_pos": F.lit(1)})
    df = df.withColumn("batch", F.floor((F.col("_pos") - 1) / batch).cast("int"))
    shape = df.groupBy(*TENANT, "batch").agg(F.min("ar").alias("lo"), F.max("ar").alias("hi"))
    sh = F.when(F.col("hi") < 1, F.col("hi")).otherwise(F.lit(1.0))
    sw = F.when(F.col("hi") < 1, F.lit(1.0)).when(F.col("lo") > 1, 1 / F.col("lo")).otherwise(F.lit(1.0))
    sh = F.when((F.col("hi") >= 1) & (F.col("lo") > 1), F.lit(1.0)).otherwise(sh)

    def px(s):
        return (F.ceil(s * size / stride + pad) * stride).cast("int")

    shape = shape.select(*TENANT, "batch", px(sh).alias("height_px"), px(sw).alias("width_px"))
    return df.join(shape, [*TENANT, "batch"]).select("image_id", *TENANT, "batch", "height_px", "width_px")


def shard_dataset(images: DataFrame, labels: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Training images of each tenant shuffled into ``shards`` shards, each packed with its labels."""
    train = images.filter(F.col("split") == "train").select("image_id", *TENANT, "path", "width", "height")
    packed = labels.groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("label_idx", "cls", *BOX))).alias("labels")
    )
    u = uniform(seed, F.col("image_id"), "shard")
    return train.join(packed, "image_id", "left").select(
        *TENANT, F.floor(u * shards).cast("int").alias("shard"), u.alias("order"), "image_id", "path", "width", "height",
        F.coalesce(F.col("labels"), F.array().cast(packed.schema["labels"].dataType)).alias("labels"),
    )


def dataset_fingerprint(images: DataFrame) -> DataFrame:
    """Order-independent hash of each tenant's image listing (paths and names)."""
    h1 = F.xxhash64(F.lit("a"), F.col("path"), F.col("image_name"))
    h2 = F.xxhash64(F.lit("b"), F.col("path"), F.col("image_name"))
    per = images.groupBy(*TENANT).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.shiftrightunsigned(h1, 32)).alias("_hi"),
        F.sum(h1.bitwiseAND(F.lit(0xFFFFFFFF))).alias("_lo"),
        F.bit_xor(h2).alias("_x"),
    )
    text = F.concat_ws(":", F.col("files").cast("string"), F.col("_hi").cast("string"), F.col("_lo").cast("string"), F.col("_x").cast("string"))
    return per.select(*TENANT, "files", F.sha2(text, 256).alias("fingerprint"))


def flatten_names(images: DataFrame) -> DataFrame:
    """Collision-free flat file names per tenant: repeats of a base name get 2, 3, ... before the suffix."""
    base = basename(F.col("path"))
    df = images.select("image_id", *TENANT, base.alias("_base"))
    # Position of the image among same-named files of its tenant, counted in buckets of 1024
    # consecutive ids so a name repeated across many folders never lands in one task.
    df = running_sums(df, [*TENANT, "_base"], F.shiftright(F.col("image_id"), 10), [F.col("image_id")], {"_k": F.lit(1)})
    k = F.col("_k")
    suffix = F.when(F.instr("_base", ".") > 0, F.concat(F.lit("."), file_suffix(F.col("_base")))).otherwise(F.lit(""))
    target = F.when(k == 1, F.col("_base")).otherwise(F.concat(file_stem(F.col("_base")), k.cast("string"), suffix))
    return df.select("image_id", target.alias("target"))


def image_listing(images: DataFrame) -> DataFrame:
    """Catalog files with their lower-cased suffix and whether it is a supported image format."""
    name = basename(F.col("path"))
    suffix = F.lower(file_suffix(name))
    return images.select("image_id", suffix.alias("suffix"), suffix.isin(IMAGE_SUFFIXES).alias("supported"))


def parse_label_text(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per kept line of label text: line_no, cls, xc, yc, w, h and tokens.

    A file with any line of more than six tokens is read as polygons: every line's points
    are boxed by their bounds.
    """
    lines = F.filter(F.transform(F.split(F.col(body), "\n"), lambda l: F.regexp_replace(l, "\r$", "")), lambda l: l.rlike(r"\S"))
    toks = F.transform(lines, lambda l: F.split(F.regexp_replace(l, r"^\s+|\s+$", ""), r"\s+"))
    df = files.withColumn("_toks", toks).withColumn("_poly", F.exists("_toks", lambda t: F.size(t) > 6))
    df = df.select("*", F.posexplode("_toks").alias("line_no", "_t")).withColumn(
        "_v", F.transform("_t", lambda s: s.try_cast("double"))
    )
    v = F.col("_v")
    n = F.size(v)
    pairs = F.floor((n - 1) / 2).cast("int")
    px = F.transform(F.sequence(F.lit(0), F.greatest(pairs - 1, F.lit(0))), lambda i: F.try_element_at(v, 2 * i + 2))
    py = F.transform(F.sequence(F.lit(0), F.greatest(pairs - 1, F.lit(0))), lambda i: F.try_element_at(v, 2 * i + 3))
    x0, x1 = F.array_min(px), F.array_max(px)
    y0, y1 = F.array_min(py), F.array_max(py)
    poly = F.col("_poly") & (pairs > 0)

    def val(i):
        return F.try_element_at(v, F.lit(i))

    cls = F.when(val(1).isNotNull() & ~F.isnan(val(1)), val(1).try_cast("int"))
    return df.select(
        *[c for c in files.columns if c != body],
        F.col("line_no").cast("int"),
        cls.alias("cls"),
        F.when(poly, (x0 + x1) / 2).when(~F.col("_poly"), val(2)).alias("xc"),
        F.when(poly, (y0 + y1) / 2).when(~F.col("_poly"), val(3)).alias("yc"),
        F.when(poly, x1 - x0).when(~F.col("_poly"), val(4)).alias("w"),
        F.when(poly, y1 - y0).when(~F.col("_poly"), val(5)).alias("h"),
        n.cast("int").alias("tokens"),
    )
