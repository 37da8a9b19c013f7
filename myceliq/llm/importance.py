"""Importance resampling: select the documents that look like a target sample.

Two generative models over hashed words and word pairs, one of the target texts and one of the
whole raw corpus, give each document the log ratio of its probabilities under both. Documents are
then sampled without replacement in proportion to weights made of it: Gumbel noise is added to
each log weight and the k highest stay.

The ratio is averaged over a document's features, so that weights compare texts of any length, and
multiplied by ``sharpness``. The sharper, the fewer documents unlike the target are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.llm.text_blocks import mixed, row_blocks, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 18


def features(block: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of the texts, row by row, and the number per row."""
    data, offsets = text_bytes(block)
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(block)), np.diff(first))
    paired = np.empty((len(words), 2), np.uint64)
    paired[:, 0] = words
    paired[:, 1] = words
    if len(words) > 1:
        same = row[1:] == row[:-1]
        paired[:-1, 1] = np.where(same, mixed(words[:-1] * np.uint64(3) + words[1:]), words[:-1])
    return (paired.ravel() & np.uint64(buckets - 1)).astype(np.int64), 2 * np.diff(first)


def feature_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts. What reaches the driver is one number per bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in row_blocks(batch, "text"):
                total += np.bincount(features(block.column("text"), buckets)[0], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(counted, "bucket long, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 3.0) -> np.ndarray:
    """Per bucket, the log ratio of its probability in target and raw text.

    Raw counts are scaled to the size of the target sample, and both get ``smoothing`` more, so
    that features too rare to tell have a ratio near zero.
    """
    expected = raw * (target.sum() / max(1, raw.sum()))
    return np.log((target + smoothing) / (expected + smoothing)).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray, sharpness: float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, log_weight) of every row; a null text or one without words gets the mean of an unknown word, 0."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                buckets, counts = features(block.column("text"), len(ratios))
                sums = np.diff(np.r_[0, np.cumsum(ratios[buckets], dtype=np.float64)][np.r_[0, np.cumsum(counts)]])
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sharpness * sums / np.maximum(counts, 1))], ["doc_id", "log_weight"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, log_weight double")


def gumbel(key: str, seed: int) -> Column:
    """Gumbel noise that depends on a column's value and the seed only, so a recomputed task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The k-th largest value of a one-column table, or None if it has no more than k.

    Each pass counts the values in equal bins and goes on within the one that holds the k-th, so
    the driver sees a few thousand counts at a time, whatever the size of the table.
    """
    bins = 4096
    value = F.col(values.columns[0])
    low, high, rows = values.agg(F.min(value), F.max(value), F.count(value)).first()
    if k >= rows:
        return None
    while low < high:
        place = F.least(F.floor((value - low) / (high - low) * bins), F.lit(bins - 1))
        inside = values.where(value.between(low, high)).groupBy(place.alias("bin")).agg(F.count(value).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(inside.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def resample(docs: DataFrame, target: DataFrame, share: float, sharpness: float = 200.0, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, log_weight) of the sampled rows: about ``share`` of ``docs``, those most like ``target`` first.

    The raw model counts all of ``docs``. Rows with equal ids and texts are drawn together, so a tie
    in the last place can add a few. Without target texts all weights are alike.
    """
    raw = feature_counts(docs, text_column)
    ratios = log_ratios(feature_counts(target, text_column), raw)
    drawn = materialize(log_weights(docs, ratios, sharpness, id_column, text_column).withColumn("key", F.col("log_weight") + gumbel("doc_id", seed)))
    least = kth_largest(drawn.select("key"), round(share * drawn.count()))
    return (drawn if least is None else drawn.where(F.col("key") >= least)).select("doc_id", "log_weight")
