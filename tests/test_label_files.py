"""Label-file remapping and parsing against plain-Python restatements of their rules."""

import math
import re

import pytest

from myceliq.operators import catalog as cat
from myceliq.operators import dataset
from myceliq.sources.tables import SCHEMAS

# Made-up label files of tenant (c, u), whose registered ids are 10 -> 0, 12 -> 1, 15 -> 2.
FILES = {
    "ok.txt": "10 0.5 0.5 0.2 0.2\r\n12 0.1 0.2 0.3 0.4\r\n\r\n   \n15\t0.9 0.9 0.1 0.1",
    "below.txt": "12 0.1 0.1 0.1 0.1\n3 0.2 0.2 0.2 0.2\n99 0.1 0.1 0.1 0.1\n",
    "unknown.txt": "10 0.1 0.1 0.1 0.1\n11 0.2 0.2 0.2 0.2\n",
    "word.txt": "x1 0.1 0.1 0.1 0.1\n",
    "empty.txt": "",
    "poly.txt": "10 0.1 0.2 0.3 0.4 0.2 0.6\n12 0.5 0.5 0.7\n15 0.2 0.2 0.4 abc 0.3 0.1 0.5 0.5\n",
    "short.txt": "10 0.5 0.5\n+12 0.1 0.1 0.2 0.2\n",
}
REGISTERED = {10: 0, 12: 1, 15: 2}


def kept_lines(body):
    lines = [line[:-1] if line.endswith("\r") else line for line in body.split("\n")]
    return [line for line in lines if line.strip()]


def remap(body):
    lines = kept_lines(body)
    for line in lines:
        tok = line.split()[0]
        if not re.fullmatch(r"[+-]?[0-9]+", tok):
            return "rejected", None
        v = int(tok)
        if v < 10:
            return "unchanged", body
        if v not in REGISTERED:
            return "rejected", None
    return "remapped", "\n".join(" ".join([str(REGISTERED[int(line.split()[0])])] + line.split()[1:]) for line in lines)


def number(tok):
    try:
        return float(tok)
    except ValueError:
        return None


def parse(body):
    toks = [line.split() for line in kept_lines(body)]
    poly = any(len(t) > 6 for t in toks)
    out = []
    for i, t in enumerate(toks):
        v = [number(x) for x in t]
        cls = int(v[0]) if v[0] is not None and not math.isnan(v[0]) else None
        if poly:
            pairs = (len(v) - 1) // 2
            xs = [v[2 * k + 1] for k in range(pairs) if v[2 * k + 1] is not None]
            ys = [v[2 * k + 2] for k in range(pairs) if v[2 * k + 2] is not None]
            if pairs and xs and ys:
                box = ((min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2, max(xs) - min(xs), max(ys) - min(ys))
            else:
                box = (None, None, None, None)
        else:
            box = tuple(v[k] if k < len(v) else None for k in range(1, 5))
        out.append((i, cls, *box, len(t)))
    return out


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([(p, "c", "u", b) for p, b in FILES.items()], SCHEMAS["label_files"])


def test_remap_label_files(spark, files):
    classes = spark.createDataFrame(
        [("c", "u", i, o, f"n{i}") for i, o in REGISTERED.items()] + [("c", "v", 11, 0, "other tenant")], SCHEMAS["usecase_classes"]
    )
    got = {r.path: (r.status, r.new_body) for r in cat.remap_label_files(files, classes).collect()}
    assert got == {p: remap(b) for p, b in FILES.items()}


def test_parse_label_text(files):
    got = {}
    for r in dataset.parse_label_text(files.select("path", "body")).collect():
        got.setdefault(r.path, []).append((r.line_no, r.cls, r.xc, r.yc, r.w, r.h, r.tokens))
    for p, body in FILES.items():
        want = parse(body)
        have = sorted(got.get(p, []))
        assert len(have) == len(want), p
        for a, b in zip(have, want):
            assert a[:2] == b[:2] and a[6] == b[6], (p, a, b)
            for x, y in zip(a[2:6], b[2:6]):
                assert (x is None and y is None) or x == pytest.approx(y), (p, a, b)
