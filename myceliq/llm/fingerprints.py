"""SimHash near-duplicate documents, found by hashing Hamming balls.

Two fingerprints within a distance r have a value between them that is within half of r of
both. So every fingerprint emits all values that near to it, and fingerprints that emit the same
value meet. A 64-bit ball of radius 2 has 2,081 values. To emit far fewer, the fingerprint is
first cut into two halves: one of them holds at most half of the differing bits, so balls of
radius 1 around each half (33 values) suffice, and pairs that meet there are verified on all 64 bits.
Where many distinct fingerprints meet in one value, comparing them all would grow with the
square of their number. Those fingerprints emit the full ball instead. All that share a
value of it are near each other by construction, so each is linked to one of them only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.llm.components import connected_components
from myceliq.llm.text_blocks import majority_bits, row_blocks

XXHASH_SEED = 42
CROWD = 64


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row: the SimHash of its word shingles, as a long.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Shingles
    are joined by spaces and hashed by XXH64 with seed 42, repeats included; a text with fewer
    words is one shingle. A bit is set if over half of the hashes have it set. A null text or
    one without words gets 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                hashes, counts = [], []
                for text in block.column("text").to_pylist():
                    words = (text or "").encode().lower().split()
                    if len(words) > shingle_words:
                        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                        count = len(words) - shingle_words + 1
                    else:
                        shingles, count = [b" ".join(words)], min(1, len(words))
                    if count:
                        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(XXHASH_SEED)), np.uint64, count))
                    counts.append(count)
                prints = majority_bits(np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.array(counts))
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def ball(bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks over the lowest ``bits`` bits with at most ``radius`` set, and how many each sets."""
    masks = [(sum(1 << b for b in flips), n) for n in range(radius + 1) for flips in combinations(range(bits), n)]
    return np.array([m for m, _ in masks], np.uint64), np.array([n for _, n in masks], np.int8)


def half_ball_keys(radius: int) -> Callable[[np.ndarray], np.ndarray]:
    """For each fingerprint, the values around either half at which all within ``radius`` meet it."""
    masks, _ = ball(32, (radius // 2 + 1) // 2)

    def keys(prints: np.ndarray) -> np.ndarray:
        halves = [(prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF) for side in (0, 1)]
        return np.concatenate([(half[:, None] ^ masks) | np.uint64(side << 32) for side, half in enumerate(halves)], axis=1)

    return keys


def keyed_prints(prints: DataFrame, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(key, fingerprint) for every key that ``keys`` gives the distinct fingerprints of ``prints``; rows of one key follow each other in order."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(start, 4096).to_numpy().view(np.uint64)
                found = keys(own)
                columns = (found.ravel(), np.repeat(own, found.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "fingerprint"])

    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    return distinct.mapInArrow(keyed, "key long, fingerprint long").repartition("key").sortWithinPartitions("key", "fingerprint")


def near_links(prints: DataFrame, radius: int, keys: Callable[[np.ndarray], np.ndarray], crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``radius`` bits of each other.

    ``keys`` gives a row of 64-bit keys per fingerprint, of which two near fingerprints share at
    least one. Up to ``crowd`` fingerprints of a key are compared with each other and every near pair
    is returned. The members of fuller keys are linked through their full balls: connected, but
    not by every pair.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = own = np.zeros(0, np.int64)
        for batch in with_end(batches):
            if batch is not None:
                key = np.concatenate([key, batch.column("key").to_numpy()])
                own = np.concatenate([own, batch.column("fingerprint").to_numpy()])
            if not len(key):
                continue
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            done = len(key) if batch is None else starts[-1]
            size = np.repeat(sizes, sizes)[:done]
            left = (np.repeat(starts + sizes, sizes) - np.arange(len(key)))[:done]  # rows of the key from here on
            crowded = own[:done][size > crowd]
            a, b = [crowded], [np.full(len(crowded), -1, np.int64)]
            rows = np.flatnonzero((left > 1) & (size <= crowd))
            crowds = [np.ones(len(crowded), bool)]
            step = 1
            while len(rows):
                one, other = own[rows], own[rows + step]
                near = np.bitwise_count((one ^ other).view(np.uint64)) <= radius
                a.append(one[near])
                b.append(other[near])
                crowds.append(np.zeros(int(near.sum()), bool))
                step += 1
                rows = rows[left[rows] > step]
            columns = [pa.array(np.concatenate(x)) for x in (a, b, crowds)]
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "crowded"])
            # An open key keeps one member more than a crowd, enough to know it as one later. All others were reported.
            key, own = key[done:], own[done:]
            if len(key) > crowd + 1:
                flagged = own[: len(own) - crowd - 1]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (flagged, np.full(len(flagged), -1), np.ones(len(flagged), bool))], ["a", "b", "crowded"])
                key, own = key[-crowd - 1 :], own[-crowd - 1 :]

    found = materialize(keyed_prints(prints, keys).mapInArrow(compared, "a long, b long, crowded boolean").distinct())
    crowded = found.where("crowded").select(F.col("a").alias("fingerprint")).distinct()
    return found.where("not crowded").select("a", "b").unionAll(ball_links(crowded, radius))


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def ball_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect distinct fingerprints within ``radius`` bits: at each value near them, all to one.

    Of two fingerprints at distance r, some value lies within r // 2 of one and within the rest of
    r of the other. So the one chosen at a value must be within r // 2 of it. At most as many
    fingerprints share a value as a ball has members.
    """
    inner = radius // 2
    masks, flips = ball(64, radius - inner)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.column(0).slice(start, 256).to_numpy().view(np.uint64)
                columns = ((own[:, None] ^ masks).ravel().view(np.int64), np.repeat(own, len(masks)).view(np.int64), np.tile(flips <= inner, len(own)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "b", "inner"])

    values = prints.mapInArrow(spread, "value long, b long, inner boolean")
    chosen = F.min(F.when(F.col("inner"), F.col("b"))).over(Window.partitionBy("value"))
    return values.withColumn("a", chosen).where("a != b").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: its group of near duplicates by SimHash.

    Rows whose fingerprints differ in at most ``radius`` bits are linked; component_id is the smallest
    doc_id that can be reached over links, the own one included. The fingerprint is given as 16
    hexadecimal digits. Texts without words have fingerprint zero and are linked like any others.
    Rows with a null id are kept and grouped, but name a group only if all of its ids are null.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_column, text_column))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = materialize(connected_components(near_links(classes, radius, half_ball_keys(radius))))
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(groups, "root").select(F.col("node").alias("fingerprint"), "component_id")
    classes = materialize(classes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(classes, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
