"""Annotation importers on small made-up files, including records each format must drop."""

import json
import os
import tempfile

import pytest

from myceliq.sources import annotations as A


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def rows(df):
    return sorted((r.image, r.cls, r.xc, r.yc, r.w, r.h) for r in df.collect())


def approx_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert g[2:] == pytest.approx(w[2:], abs=1e-9)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="annotations-")


def test_coco(spark, folder):
    # Made-up COCO file: categories out of id order, a box past the right edge.
    doc = {
        "images": [{"id": 7, "file_name": "a.jpg", "width": 200, "height": 100}],
        "annotations": [
            {"id": 1, "image_id": 7, "category_id": 30, "bbox": [10, 20, 40, 30]},
            {"id": 2, "image_id": 7, "category_id": 5, "bbox": [180, 0, 50, 10]},
        ],
        "categories": [{"id": 30, "name": "x"}, {"id": 5, "name": "y"}],
    }
    write(folder, "coco/a.json", json.dumps(doc))
    approx_rows(
        rows(A.import_coco(spark, f"{folder}/coco")),
        [("a.jpg", 0, 0.15, 0.35, 0.2, 0.3), ("a.jpg", 1, 0.95, 0.05, 0.1, 0.1)],
    )


def test_voc(spark, folder):
    # Made-up VOC files: one difficult object, one unknown class, one file with a single object.
    write(folder, "voc/a.xml", """<annotation><filename>a.jpg</filename><size><width>100</width><height>50</height></size>
<object><name>dog</name><difficult>0</difficult><bndbox><xmin>10</xmin><ymin>10</ymin><xmax>30</xmax><ymax>20</ymax></bndbox></object>
<object><name>cat</name><difficult>1</difficult><bndbox><xmin>1</xmin><ymin>1</ymin><xmax>2</xmax><ymax>2</ymax></bndbox></object>
<object><name>bird</name><difficult>0</difficult><bndbox><xmin>1</xmin><ymin>1</ymin><xmax>2</xmax><ymax>2</ymax></bndbox></object>
</annotation>""")
    write(folder, "voc/b.xml", """<annotation><filename>b.jpg</filename><size><width>10</width><height>10</height></size>
<object><name>cat</name><difficult>0</difficult><bndbox><xmin>0</xmin><ymin>0</ymin><xmax>10</xmax><ymax>10</ymax></bndbox></object>
</annotation>""")
    got = rows(A.import_voc(spark, f"{folder}/voc", ["cat", "dog"]))
    approx_rows(got, [("a.jpg", 1, 19 / 100, 14 / 50, 0.2, 0.2), ("b.jpg", 0, 0.4, 0.4, 1.0, 1.0)])


def test_corner_csv(spark, folder):
    write(folder, "sku/train.csv", "a.jpg,10,20,30,60,obj,100,200\na.jpg,0,0,100,200,obj,100,200\nb.jpg,5,5,15,15,obj,20,20\n")
    approx_rows(
        rows(A.import_corner_csv(spark, f"{folder}/sku")),
        [("a.jpg", 0, 0.2, 0.2, 0.2, 0.2), ("a.jpg", 0, 0.5, 0.5, 1.0, 1.0), ("b.jpg", 0, 0.5, 0.5, 0.5, 0.5)],
    )
    assert sorted(r.path for r in A.corner_csv_images(spark, f"{folder}/sku").collect()) == ["./images/a.jpg", "./images/b.jpg"]


def test_drone_txt(spark, folder):
    # Made-up drone annotations: an ignored region (score 0) and a short line.
    write(folder, "drone/img1.txt", "10,20,30,40,1,4,0,0\n0,0,5,5,0,1,0,0\n1,2,3\n")
    sizes = spark.createDataFrame([("img1", 100, 200)], "image string, width int, height int")
    approx_rows(rows(A.import_drone_txt(spark, f"{folder}/drone", sizes)), [("img1", 3, 0.25, 0.2, 0.3, 0.2)])


def test_drone_txt_from_a_table_of_files(spark):
    # Made-up drone annotations, with a file name that looks URL-encoded.
    files = spark.createDataFrame([("a/img 1%20+.txt", "10,20,30,40,1,4,0,0\r\n0,0,5,5,0,1,0,0\n1,2,3\n"), ("img2.txt", None)], "path string, content string")
    sizes = spark.createDataFrame([("img 1%20+", 100, 200), ("img2", 100, 200)], "image string, width int, height int")
    approx_rows(rows(A.import_drone_txt(spark, files, sizes)), [("img 1%20+", 3, 0.25, 0.2, 0.3, 0.2)])


def test_geojson(spark, folder):
    # Made-up features: good, empty bounds, malformed bounds, unmapped type, image absent.
    feats = [
        {"properties": {"bounds_imcoords": "10,10,50,30", "image_id": "1.tif", "type_id": 11}},
        {"properties": {"bounds_imcoords": "", "image_id": "1.tif", "type_id": 11}},
        {"properties": {"bounds_imcoords": "1,2,3", "image_id": "1.tif", "type_id": 11}},
        {"properties": {"bounds_imcoords": "1,2,3,4", "image_id": "1.tif", "type_id": 99}},
        {"properties": {"bounds_imcoords": "1,2,3,4", "image_id": "2.tif", "type_id": 11}},
        {"properties": {"bounds_imcoords": "90,0,120,10", "image_id": "1.tif", "type_id": 12}},
    ]
    write(folder, "geo/x.geojson", json.dumps({"type": "FeatureCollection", "features": feats}))
    sizes = spark.createDataFrame([("1.tif", 100, 50)], "image string, width int, height int")
    got = rows(A.import_geojson(spark, f"{folder}/geo", sizes, {11: 0, 12: 1, 99: -1}))
    approx_rows(got, [("1.tif", 0, 0.3, 0.4, 0.4, 0.4), ("1.tif", 1, 0.95, 0.1, 0.1, 0.2)])


def test_sequence_json(spark, folder):
    doc = {
        "images": [{"name": "f0.jpg", "sid": 1}, {"name": "f1.jpg", "sid": 0}],
        "seq_dirs": ["seqA", "seqB"],
        "annotations": [{"image_id": 1, "bbox": [960, 600, 192, 120], "category_id": 2}, {"image_id": 0, "bbox": [-10, 0, 20, 10], "category_id": 0}],
    }
    write(folder, "seq/a.json", json.dumps(doc))
    got = rows(A.import_sequence_json(spark, f"{folder}/seq"))
    approx_rows(got, [("seqA/f1.txt", 2, 0.55, 0.55, 0.1, 0.1), ("seqB/f0.txt", 0, 0.0, 5 / 1200, 20 / 1920, 10 / 1200)])


def test_class_folders(spark):
    listing = spark.createDataFrame([("r/zeta/1.jpg",), ("r/alpha/2.png",), ("r/alpha/3.jpg",)], "path string")
    got = sorted(tuple(r) for r in A.scan_class_folders(listing).collect())
    assert got == [("r/alpha/2.png", "alpha", 0), ("r/alpha/3.jpg", "alpha", 0), ("r/zeta/1.jpg", "zeta", 1)]
