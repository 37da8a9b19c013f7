"""Label review, accuracy gained by more views, and nights of retraining."""

import random

import pytest
from pyspark.sql import functions as F
from myceliq.operators import versions
from myceliq.plans import retraining
from myceliq.sources.commits import Commits
from myceliq.sources.tables import Tables

BOX = "x1 double, y1 double, x2 double, y2 double"
IMAGES = "image_id long, client string, usecase string, split string, width int, height int"


def overlap(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    both = max(w, 0) * max(h, 0)
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both)


def plain_doubts(dets, labels):
    """(agreed, confused, missed, extra) of one image's [(number, class, box)]."""
    chosen = {}
    for number, cls, box in dets:
        best = max(((overlap(box, b), -i, c) for i, c, b in labels), default=(0, 0, 0))
        if best[0] > 0.45:
            chosen.setdefault(-best[1], []).append((best[0], -number, cls == best[2]))
    same = [max(found)[2] for found in chosen.values()]
    return sum(same), len(same) - sum(same), len(labels) - len(same), len(dets) - len(same)


def test_nights_are_committed_whole_and_once(spark, odd_dir, tmp_path, monkeypatch):
    folder = str(tmp_path / "state")
    store, t = Commits(spark, folder), Tables(spark, odd_dir)
    with monkeypatch.context() as patched:
        patched.setattr(Commits, "_publish", lambda *_: (_ for _ in ()).throw(OSError("made up: lost before the commit")))
        with pytest.raises(OSError):
            retraining.nightly_retraining(spark, odd_dir, folder=folder)
    assert not store.has("image_catalog") and not store.has("members")
    first = sorted(map(str, retraining.nightly_retraining(spark, odd_dir, folder=folder).collect()))
    tables = store._tables()
    assert sorted(map(str, retraining.nightly_retraining(spark, odd_dir, folder=folder).collect())) == first
    assert store._tables() == tables
    batches = store.read("al_batches")
    assert batches.count() == t.al_batches.count() + len(first) == batches.select("id_batch").distinct().count() + t.al_batches.count() - t.al_batches.select("id_batch").distinct().count()
    trained = store.read("nights").where("decision = 'Train'")
    stored = versions.restore_versions(store)
    assert stored.select("tag").distinct().count() == trained.count() > 0
    assert stored.where(F.size("labels") > 0).count() > 0 and stored.where("image.is_feedback = 1 and image.is_trained = 0").isEmpty()
