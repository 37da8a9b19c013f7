"""Scoring routed images with a detector supplied by the caller.

Inference is the one step that needs a model, so the library takes it as a callable: a
``load_model()`` that returns ``model(contents) -> list of candidate lists`` (one list per
image, each candidate (xc, yc, w, h, obj, scores) in pixels of the original image). The model
is loaded once per task and called on whole Arrow batches of images; the candidates come out
as the table the suppression jobs read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.sources.tables import SCHEMAS

Candidate = tuple[float, float, float, float, float, Sequence[float]]
Model = Callable[[list[bytes]], list[list[Candidate]]]

OUTPUT = SCHEMAS["candidates"]


def score_images(routed: DataFrame, load_model: Callable[[], Model], content_col: str = "content") -> DataFrame:
    """Raw candidates of every routed image (image_id, client, usecase, model_version, content)."""
    names = OUTPUT.fieldNames()

    def run(batches):
        model = load_model()
        for pdf in batches:
            outputs = model(list(pdf[content_col]))
            rows = []
            for meta, cands in zip(pdf.itertuples(index=False), outputs):
                for idx, (xc, yc, w, h, obj, scores) in enumerate(cands):
                    rows.append((meta.image_id, idx, meta.client, meta.usecase, meta.model_version, float(xc), float(yc), float(w), float(h), float(obj), [float(s) for s in scores]))
            yield pd.DataFrame(rows, columns=names)

    slim = routed.select("image_id", "client", "usecase", F.col("model_version").cast("string"), F.col(content_col))
    return slim.mapInPandas(run, OUTPUT)
