"""Readers for third-party annotation formats, normalized into label rows.

Every reader returns rows ``(image, cls, xc, yc, w, h)``: the image's identity in the source
(a file name or label path), the class index and a centre box normalized by the image size.
Documents that describe many images (COCO, GeoJSON, sequence JSON) are read one document per
row and exploded; their joins (annotation to image, to category) are keyed by the document
first, so independent files never meet. Per-image files (VOC XML, drone text) are read line-
or record-wise in parallel. Rounding follows each format's converter: five decimals for COCO
and corner CSV, six for drone text and GeoJSON, none for VOC and sequence JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_COLS = ["image", "cls", "xc", "yc", "w", "h"]

VOC_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("size", T.StructType([T.StructField("width", T.DoubleType()), T.StructField("height", T.DoubleType())])),
        T.StructField(
            "object",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("name", T.StringType()),
                        T.StructField("difficult", T.IntegerType()),
                        T.StructField(
                            "bndbox",
                            T.StructType([T.StructField(c, T.DoubleType()) for c in ["xmin", "ymin", "xmax", "ymax"]]),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def _file_stem(path: Column) -> Column:
    return F.regexp_extract(F.try_url_decode(path), r"([^/]+?)(\.[^./]*)?$", 1)


def _clip(v: Column, hi: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0.0)), hi)


def corners_to_labels(x1: Column, y1: Column, x2: Column, y2: Column, width: Column, height: Column, clip: bool, digits: int | None) -> list[Column]:
    """Normalized centre box of pixel corners, optionally clipped to the image and rounded."""
    if clip:
        x1, x2 = _clip(x1, width), _clip(x2, width)
        y1, y2 = _clip(y1, height), _clip(y2, height)
    box = [((x1 + x2) / 2) / width, ((y1 + y2) / 2) / height, (x2 - x1) / width, (y2 - y1) / height]
    if digits is not None:
        box = [F.bround(b, digits) for b in box]
    return [b.alias(n) for b, n in zip(box, ["xc", "yc", "w", "h"])]


def import_coco(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """COCO instances files: class is the category's position in the file, boxes clipped, 5 decimals."""
    docs = spark.read.json(paths, multiLine=True).select(
        F.col("_metadata.file_path").alias("_doc"), "images", "annotations", "categories"
    )
    images = docs.select("_doc", F.explode("images").alias("i")).select(
        "_doc", F.col("i.id").alias("_img"), F.col("i.file_name").alias("image"),
        F.col("i.width").cast("double").alias("_w"), F.col("i.height").cast("double").alias("_h"),
    )
    cats = docs.select("_doc", F.posexplode("categories").alias("cls", "c")).select("_doc", "cls", F.col("c.id").alias("_cat"))
    anns = docs.select("_doc", F.explode("annotations").alias("a")).select(
        "_doc", F.col("a.image_id").alias("_img"), F.col("a.category_id").alias("_cat"),
        *[F.col("a.bbox")[i].cast("double").alias(n) for i, n in enumerate(["_x", "_y", "_bw", "_bh"])],
    )
    df = anns.join(images, ["_doc", "_img"]).join(cats, ["_doc", "_cat"])
    box = corners_to_labels(F.col("_x"), F.col("_y"), F.col("_x") + F.col("_bw"), F.col("_y") + F.col("_bh"), F.col("_w"), F.col("_h"), True, 5)
    return df.select("image", F.col("cls").cast("int"), *box)


def import_voc(spark: SparkSession, paths: str | list[str], names: list[str]) -> DataFrame:
    """Pascal VOC XML: known classes only, difficult objects dropped, centre shifted by -1 px."""
    xml = spark.read.format("xml").option("rowTag", "annotation").schema(VOC_SCHEMA).load(paths)
    classes = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, cls int")
    objs = xml.select(
        F.col("filename").alias("image"), F.col("size.width").alias("_w"), F.col("size.height").alias("_h"),
        F.explode("object").alias("o"),
    ).filter(F.coalesce(F.col("o.difficult"), F.lit(0)) != 1)
    df = objs.join(F.broadcast(classes), F.col("o.name") == F.col("name"))
    b = "o.bndbox."
    x = (F.col(b + "xmin") + F.col(b + "xmax")) / 2.0 - 1
    y = (F.col(b + "ymin") + F.col(b + "ymax")) / 2.0 - 1
    return df.select(
        "image", "cls",
        (x / F.col("_w")).alias("xc"), (y / F.col("_h")).alias("yc"),
        ((F.col(b + "xmax") - F.col(b + "xmin")) / F.col("_w")).alias("w"),
        ((F.col(b + "ymax") - F.col(b + "ymin")) / F.col("_h")).alias("h"),
    )


CORNER_CSV_SCHEMA = "image string, x1 double, y1 double, x2 double, y2 double, class string, image_width double, image_height double"


def import_corner_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless corner CSV (image, x1, y1, x2, y2, class, width, height): one class, 5 decimals."""
    df = spark.read.csv(paths, schema=CORNER_CSV_SCHEMA)
    w, h = F.col("image_width"), F.col("image_height")
    nx1, ny1, nx2, ny2 = F.col("x1") / w, F.col("y1") / h, F.col("x2") / w, F.col("y2") / h
    return df.select(
        "image", F.lit(0).alias("cls"),
        F.bround((nx1 + nx2) / 2, 5).alias("xc"), F.bround((ny1 + ny2) / 2, 5).alias("yc"),
        F.bround(nx2 - nx1, 5).alias("w"), F.bround(ny2 - ny1, 5).alias("h"),
    )


def corner_csv_images(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The distinct images a corner CSV lists, as './images/<name>' entries."""
    return spark.read.csv(paths, schema=CORNER_CSV_SCHEMA).select(F.concat(F.lit("./images/"), "image").alias("path")).distinct()


def import_drone_txt(spark: SparkSession, files: str | list[str] | DataFrame, sizes: DataFrame, image_from: str = "stem") -> DataFrame:
    """Drone text annotations ('x,y,w,h,score,class,...' per line, one file per image).

    Rows whose fifth field is '0' (ignored regions) are dropped; class is the sixth field
    minus one; the box is normalized by the image size from ``sizes`` (image, width, height),
    six decimals. ``image`` is the file stem, or the folder name with ``image_from='folder'``.

    ``files`` are paths, or a table of files (path, content). A folder with one small file per image takes
    longer to list and open than to read, so large sets are better kept as a table.
    """
    if isinstance(files, DataFrame):
        # Paths read from storage come URL-encoded, those of a table as they are.
        path = F.replace(F.url_encode("path"), F.lit("%2F"), F.lit("/"))
        lines = files.select(path.alias("_path"), F.explode(F.split("content", "\r\n|\r|\n")).alias("value"))
    else:
        lines = spark.read.text(files).select(F.col("_metadata.file_path").alias("_path"), "value")
    lines = lines.select("_path", F.split(F.trim("value"), ",").alias("f"))
    lines = lines.filter((F.size("f") >= 6) & (F.trim(F.col("f")[4]) != "0"))
    if image_from == "folder":
        image = F.try_url_decode(F.regexp_extract("_path", r"([^/=]+)/[^/]+$", 1))
    else:
        image = _file_stem(F.col("_path"))
    v = [F.trim(F.col("f")[i]).try_cast("int") for i in range(6)]
    df = lines.select(image.alias("image"), *[c.alias(f"_v{i}") for i, c in enumerate(v)]).join(sizes, "image")
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    return df.select(
        "image", (F.col("_v5") - 1).alias("cls"),
        F.bround((F.col("_v0") + F.col("_v2") / 2) / w, 6).alias("xc"), F.bround((F.col("_v1") + F.col("_v3") / 2) / h, 6).alias("yc"),
        F.bround(F.col("_v2") / w, 6).alias("w"), F.bround(F.col("_v3") / h, 6).alias("h"),
    )


def import_geojson(spark: SparkSession, paths: str | list[str], sizes: DataFrame, class_map: dict[int, int]) -> DataFrame:
    """GeoJSON features with 'x1,y1,x2,y2' pixel bounds, an image file and a type id.

    Features with empty or malformed bounds, images missing from ``sizes`` (image, width,
    height) and types that ``class_map`` does not map to an index >= 0 are dropped. Boxes are
    clipped and given with six decimals.
    """
    feats = spark.read.json(paths, multiLine=True).select(F.explode("features").alias("f"))
    p = "f.properties."
    parts = F.split(F.col(p + "bounds_imcoords"), ",")
    nums = F.transform(parts, lambda s: F.trim(s).try_cast("int"))
    df = feats.select(F.col(p + "image_id").alias("image"), F.col(p + "type_id").cast("int").alias("_type"), nums.alias("_b"))
    df = df.filter((F.size("_b") == 4) & F.forall("_b", lambda v: v.isNotNull()))
    mapping = spark.createDataFrame([(int(k), int(v)) for k, v in class_map.items() if int(v) >= 0], "_type int, cls int")
    df = df.join(F.broadcast(mapping), "_type").join(sizes, "image")
    w, h = F.col("width").cast("double"), F.col("height").cast("double")
    box = corners_to_labels(*[F.col("_b")[i].cast("double") for i in range(4)], w, h, True, 6)
    return df.select("image", "cls", *box)


def import_sequence_json(spark: SparkSession, paths: str | list[str], width: float = 1920.0, height: float = 1200.0) -> DataFrame:
    """Sequence JSON: images and sequence folders found by array position, fixed frame size.

    ``image`` is the label path '<sequence folder>/<image name without its 3-letter suffix>txt';
    boxes are top-left (x, y, w, h) in pixels of a ``width`` x ``height`` frame; no clipping.
    """
    docs = spark.read.json(paths, multiLine=True).select(
        F.col("_metadata.file_path").alias("_doc"), "images", "seq_dirs", "annotations"
    )
    anns = docs.select("_doc", "images", "seq_dirs", F.explode("annotations").alias("a"))
    img = F.element_at("images", F.col("a.image_id").cast("int") + 1)
    name = img["name"]
    folder = F.element_at("seq_dirs", img["sid"].cast("int") + 1)
    label = F.concat(F.col("_folder"), F.lit("/"), F.expr("substring(a_name, 1, length(a_name) - 3)"), F.lit("txt"))
    df = anns.select("a", name.alias("a_name"), folder.alias("_folder"))
    bx = [F.col("a.bbox")[i].cast("double") for i in range(4)]
    return df.select(
        label.alias("image"), F.col("a.category_id").cast("int").alias("cls"),
        ((bx[0] + bx[2] / 2) / width).alias("xc"), ((bx[1] + bx[3] / 2) / height).alias("yc"),
        (bx[2] / width).alias("w"), (bx[3] / height).alias("h"),
    )


def scan_class_folders(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Classification set from '<root>/<class>/<file>' paths: the folder names, sorted, give the index.

    The class table is the distinct folder names (bounded by the class count) and is the only
    part ordered globally.
    """
    df = listing.select(F.col(path_col).alias("path"), F.regexp_extract(path_col, r"([^/]+)/[^/]+$", 1).alias("class_name"))
    names = df.select("class_name").distinct()
    ranked = names.select("class_name", (F.dense_rank().over(Window.orderBy("class_name")) - 1).cast("int").alias("cls"))
    return df.join(ranked, "class_name").select("path", "class_name", "cls")
