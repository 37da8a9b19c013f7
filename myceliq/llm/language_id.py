"""Language identification with bit-sliced Bloom filters of n-grams.

All languages share one filter. A cell holds one bit per language, so looking up an n-gram
returns the set of all languages that contain it, with a few memory reads. A text's language is the one
that contains most of its n-grams, after taking off the hits that a filter so full gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.llm.text_blocks import mixed, row_blocks, text_bytes

UNKNOWN = "und"
GRAM_BYTES = 5
HASHES = 3


def grams(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of GRAM_BYTES bytes within each text, and the number per text."""
    data, offsets = text_bytes(block)
    counts = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
    size = max(0, len(data) - GRAM_BYTES + 1)
    values = np.zeros(size, np.uint64)
    for i in range(GRAM_BYTES):
        values |= data[i : i + size].astype(np.uint64) << np.uint64(8 * i)
    inside = np.zeros(size + 1, np.int8)
    np.add.at(inside, np.minimum(offsets[:-1][counts > 0], size), 1)
    np.add.at(inside, np.minimum((offsets[:-1] + counts)[counts > 0], size), -1)
    return mixed(values[np.cumsum(inside[:-1]) > 0]), counts


@dataclass(frozen=True)
class LanguageFilter:
    """One bit per language in each cell, and how full each language's slice is."""

    languages: tuple[str, ...]
    cells: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray], bits: int = 20) -> LanguageFilter:
        """A filter of 2**bits cells with the n-gram hashes of each language; up to 64 languages."""
        if len(members) > 64:
            raise ValueError("a cell has bits for 64 languages")
        width = next(kind for kind in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(kind).itemsize * 8 >= len(members))
        cells = np.zeros(1 << bits, width)
        for i, hashes in enumerate(members.values()):
            for places in cls._places(hashes, len(cells)):
                cells[places] |= width(1 << i)
        return cls(tuple(members), cells)

    @staticmethod
    def _places(hashes: np.ndarray, cells: int) -> Iterator[np.ndarray]:
        for i in range(HASHES):
            yield ((hashes >> np.uint64(21 * i)) & np.uint64(cells - 1)).astype(np.int64)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the bits of all languages that contain it."""
        found = np.full(len(hashes), -1).astype(self.cells.dtype)
        for places in self._places(hashes, len(self.cells)):
            found &= self.cells[places]
        return found

    def shares(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Per text and language, the share of its n-grams that the language contains, chance hits taken off."""
        found = self.lookup(hashes)
        ends = np.r_[0, np.cumsum(counts)]
        shares = np.empty((len(counts), len(self.languages)))
        for i in range(len(self.languages)):
            own = (found >> i) & 1
            hits = np.diff(np.r_[0, np.cumsum(own, dtype=np.int64)][ends])
            chance = ((self.cells >> i) & 1).mean() ** HASHES
            shares[:, i] = (hits / np.maximum(counts, 1) - chance) / max(1e-9, 1 - chance)
        return np.maximum(shares, 0)


def train(labelled: DataFrame, documents: int = 8000, least_share: float = 0.02, per_language: int = 50_000) -> LanguageFilter:
    """A filter from the texts of ``labelled`` (doc_id, text, lang).

    About ``documents`` rows are drawn by a hash of their id. A language gets the n-grams found in at least
    ``least_share`` of its drawn texts, at most ``per_language`` of them, the commonest first; stray
    words of other languages stay out. Rows without text or language are left out.
    """
    labelled = labelled.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"), "lang").where("lang is not null and text is not null")
    total = labelled.select("lang").count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(min(1 << 20, documents * (1 << 20) // max(1, total)))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                hashes, counts = grams(block.column("text"))
                ends = np.r_[0, np.cumsum(counts)]
                own = [np.unique(hashes[a:b]) for a, b in zip(ends, ends[1:])]
                langs = block.column("lang").take(pa.array(np.repeat(np.arange(len(own)), [len(o) for o in own])))
                yield pa.RecordBatch.from_arrays([langs, pa.array(np.concatenate(own).view(np.int64))], ["lang", "gram"])

    drawn = labelled.where(part)
    texts = {r["lang"]: r["count"] for r in drawn.groupBy("lang").count().collect()}
    common = drawn.mapInArrow(distinct, "lang string, gram long").groupBy("lang", "gram").count()
    enough = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, least_share * n))) if texts else F.lit(None)
    common = common.where(F.col("count") >= enough[F.col("lang")]) if texts else common
    members = {}
    for lang in sorted(texts):
        best = common.where(F.col("lang") == lang).orderBy(F.desc("count"), "gram").select("gram").limit(per_language).toArrow()
        members[lang] = best.column("gram").to_numpy().view(np.uint64)
    return LanguageFilter.build(members)


def identify(docs: DataFrame, model: LanguageFilter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text.

    ``score`` is the winner's part of the n-gram shares of all languages, 0 to 1. A null text or one
    without letters is ``und`` with score 0, as is any text if the model knows no language. With no
    known n-gram the first language wins, with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                lettered = block.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                shares = np.zeros((block.num_rows, 1))
                if model.languages:
                    shares = model.shares(*grams(block.column("text")))
                best = np.where(lettered & bool(model.languages), shares.argmax(axis=1), len(names) - 1)
                score = np.where(lettered, shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12), 0.0)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.lower(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predicted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
