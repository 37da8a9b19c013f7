"""Drawing plans for review images: one rectangle and label per detection.

The plan holds integer corners, colour, line width and label text per detection, optionally
in the coordinates of the image turned by 180 degrees (as the serving API returns review
images). Painting is left to an image tool reading the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVING_COLOUR = "FF0000"


def overlay_plan(dets: DataFrame, images: DataFrame, rotate: bool = False, class_colours: Sequence[str] = (), line_width: int | None = None) -> DataFrame:
    """Rectangles of ``dets`` (image_id, det_idx, x1..y2, conf, cls, name) on their images.

    Corners are truncated to integers. With ``class_colours`` (hex RGB) a class gets the
    one at its index, beginning anew after the last, else all are red. The line width defaults to 1, or with
    ``class_colours`` to max(round((w + h + 3) / 2 * 0.003), 2) as the annotator sizes it. With
    ``rotate`` corners are given in the image turned by 180 degrees.
    """
    sizes = images.filter((F.col("width") > 0) & (F.col("height") > 0)).select("image_id", "image_name", "width", "height")
    df = dets.join(sizes, "image_id")
    x1, y1, x2, y2 = [F.col(c).cast("int") for c in ("x1", "y1", "x2", "y2")]
    if rotate:
        W, H = F.col("width") - 1, F.col("height") - 1
        x1, y1, x2, y2 = W - x2, H - y2, W - x1, H - y1
    colour = F.get(F.array(*map(F.lit, class_colours)), F.pmod(F.col("cls"), F.lit(len(class_colours)))) if class_colours else F.lit(SERVING_COLOUR)
    if line_width is not None:
        width = F.lit(line_width)
    elif class_colours:
        width = F.greatest(F.round((F.col("width") + F.col("height") + 3) / 2 * 0.003), F.lit(2)).cast("int")
    else:
        width = F.lit(1)
    label = F.concat_ws(" ", F.coalesce(F.col("name"), F.col("cls").cast("string")), F.format_number(F.col("conf"), 2))
    return df.select(
        "image_id", "image_name", "det_idx", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"),
        colour.alias("colour"), width.alias("line_width"), label.alias("label"),
    )
