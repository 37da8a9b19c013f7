"""Removal of passages that an earlier document has too, by seeding and extending matches.

Every run of ``window`` words holds an anchor: the short word sequence in it with the lowest hash.
Equal windows have equal anchors at equal places, so documents that share a passage meet at its anchors, about
one for every five words. From a common anchor a match is extended both ways, as far as whole windows that hold
the anchor agree. The matches of neighbouring anchors join up to the maximal repeats.

No pairs are made. At an anchor each window goes to the lowest id that has it, and repeats that can be told from
the texts of one block stay there. What is left of a passage that a great many documents share is a
row for each block. An anchor with many different surroundings is split: its windows are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.llm.text_blocks import joined_blocks, mixed, row_blocks, slices, spaced_words, span_hashes, text_bytes, word_spans

BLOCK_BYTES = 2 << 20
ANCHOR_WORDS = 5
#: An anchor with more than about this share of all surroundings is split, so few more than 1 / HOT_SHARE of them are.
HOT_SHARE = 1 / 2000
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of a window's hash that are sent along with its anchor's.
HASH_BYTES = 5
#: ``at`` holds the tag in its upper half and the first word in its lower one; ``count`` is null where ``windows`` tells it.
SEED_FIELDS = "key long, doc_id long, at long, count int, windows binary"
REPEAT_FIELDS = "doc_id long, tag int, start int, count int"


class Surroundings:
    """The anchors of a block of texts, each with the run of windows that have it as theirs."""

    def __init__(self, block: pa.RecordBatch, window: int) -> None:
        data, offsets = text_bytes(block.column("text"))
        starts, ends = word_spans(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        words = span_hashes(data, starts, ends)
        grams = span_hashes(words, np.arange(max(0, len(words) - ANCHOR_WORDS + 1)), np.arange(ANCHOR_WORDS, max(ANCHOR_WORDS, len(words) + 1)))
        places = lowest_places(grams, window - ANCHOR_WORDS + 1)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))[: len(places)]
        first = np.flatnonzero(np.arange(len(places)) + window <= bounds[row + 1])
        place = places[first]
        begins = np.flatnonzero(np.r_[len(place) > 0, place[1:] != place[:-1]]) if len(place) else np.zeros(0, np.int64)
        self.first = first[begins]
        self.count = np.diff(np.r_[begins, len(place)])
        self.anchor = grams[place[begins]]
        self.words = words
        self.row = row[self.first]
        self.start = self.first - bounds[self.row]
        self.doc = block.column("doc_id").to_numpy()[self.row]
        self.tag = block.column("tag").to_numpy()[self.row]
        self.all = mixed(self.anchor * ODD + span_hashes(words, self.first, self.first + self.count + window - 1))
        order = np.lexsort((self.doc, self.all))
        heads = np.flatnonzero(np.r_[True, self.all[order][1:] != self.all[order][:-1]]) if len(order) else order
        lowest = np.repeat(self.doc[order][heads], np.diff(np.r_[heads, len(order)]))
        self.repeated = np.zeros(len(order), bool)
        self.repeated[order] = self.doc[order] > lowest


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its lowest one, the first of several."""
    size, place = 1, np.arange(len(values))
    while size < width:
        step = min(size, width - size)
        left, right = place[: len(place) - step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        size += step
    return place


def split_anchors(texts: DataFrame, window: int, share: float = HOT_SHARE) -> np.ndarray:
    """Anchors that hold over ``share`` of all surroundings, in order.

    A block reports what holds a tenth of that share in it, so an anchor's reports add up to nine tenths of the truth at least.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            found = Surroundings(block, window)
            anchors, counts = np.unique(found.anchor[~found.repeated], return_counts=True)
            total = counts.sum()
            often = counts > total * share / 10
            columns = np.r_[anchors[often].view(np.int64), 0], np.r_[counts[often], total], np.r_[np.zeros(often.sum(), bool), True]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "count", "all"])

    reports = materialize(texts.mapInArrow(reported, "anchor long, count long, all boolean"))
    total = reports.where("all").agg(F.sum("count")).first()[0] or 0
    counts = reports.where("not all").groupBy("anchor").agg(F.sum("count").alias("count"))
    hot = counts.where(F.col("count") > total * share * 0.9).collect()
    return np.sort(np.array([r["anchor"] for r in hot], np.int64).view(np.uint64))


def seeds(texts: DataFrame, window: int, split: np.ndarray) -> DataFrame:
    """A row for each anchor with the hashes of its windows, and rows without hashes for repeats found within a block."""

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            found = Surroundings(block, window)
            known = np.flatnonzero(found.repeated)
            if len(known):
                # Windows follow each other from anchor to anchor, so repeats of a text run together.
                next_to = (found.first[known][1:] == (found.first + found.count)[known][:-1]) & (found.row[known][1:] == found.row[known][:-1])
                heads = np.flatnonzero(np.r_[True, ~next_to])
                counts = np.add.reduceat(found.count[known], heads)
                known = known[heads]
                yield rows(mixed(found.doc[known].astype(np.uint64)), found, known, 0, counts, None)
            open_ones = np.flatnonzero(~found.repeated)
            apart = np.isin(found.anchor[open_ones], split)
            whole, parted = open_ones[~apart], open_ones[apart]
            if len(whole):
                yield rows(found.anchor[whole], found, whole, 0, found.count[whole], hashes(found, whole, 0, found.count[whole]))
            if len(parted):
                counts = found.count[parted]
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                parted = np.repeat(parted, counts)
                ones = np.ones(len(parted), np.int64)
                windows = span_hashes(found.words, found.first[parted] + step, found.first[parted] + step + window)
                yield rows(mixed(found.anchor[parted] * ODD + windows), found, parted, step, ones, hashes(found, parted, step, ones))

    def hashes(found: Surroundings, chosen: np.ndarray, step: np.ndarray | int, counts: np.ndarray) -> pa.Array:
        first = np.repeat(found.first[chosen] + step, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        short = np.ascontiguousarray(span_hashes(found.words, first, first + window, seed=1).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
        offsets = HASH_BYTES * np.r_[0, np.cumsum(counts)]
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(short)])

    def rows(key: np.ndarray, found: Surroundings, chosen: np.ndarray, step: np.ndarray | int, counts: np.ndarray, windows: pa.Array | None) -> pa.RecordBatch:
        at = (found.tag[chosen].astype(np.int64) << 32) | (found.start[chosen] + step)
        known = windows is None
        windows = pa.nulls(len(chosen), pa.binary()) if known else windows
        counts = pa.array(counts.astype(np.int32)) if known else pa.nulls(len(chosen), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(found.doc[chosen]), pa.array(at), counts, windows], ["key", "doc_id", "at", "count", "windows"])

    return texts.mapInArrow(seeded, SEED_FIELDS)


def extended(seeded: DataFrame) -> DataFrame:
    """(doc_id, tag, start, count): runs of windows, by their first words, that a lower id has too."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_keys(batches):
            known = group.filter(pc.is_null(group.column("windows")))
            if known.num_rows:
                yield rows(known.column("doc_id").to_numpy(), known.column("at").to_numpy(), 0, known.column("count").to_numpy())
            key = group.column("key").to_numpy()
            heads = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            met = np.repeat(np.diff(np.r_[heads, len(key)]) > 1, np.diff(np.r_[heads, len(key)]))
            group = group.filter(pa.array(met & group.column("windows").is_valid().to_numpy(zero_copy_only=False)))
            if not group.num_rows:
                continue
            data, offsets = text_bytes(group.column("windows"))
            short = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
            short[:, :HASH_BYTES] = data.reshape(-1, HASH_BYTES)
            counts = np.diff(offsets) // HASH_BYTES
            row = np.repeat(np.arange(len(counts)), counts)
            window = mixed(group.column("key").to_numpy().view(np.uint64)[row] * ODD + short.view(np.uint64).ravel())
            doc = group.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, window))
            heads = np.flatnonzero(np.r_[True, window[order][1:] != window[order][:-1]])
            repeated = np.zeros(len(order), bool)
            repeated[order] = doc[order] > np.repeat(doc[order][heads], np.diff(np.r_[heads, len(order)]))
            place = np.flatnonzero(repeated)
            if not len(place):
                continue
            heads = np.flatnonzero(np.r_[True, (place[1:] != place[:-1] + 1) | (row[place][1:] != row[place][:-1])])
            first = place[heads]
            step = first - (offsets // HASH_BYTES)[row[first]]
            yield rows(doc[first], group.column("at").to_numpy()[row[first]], step, np.diff(np.r_[heads, len(place)]).astype(np.int32))

    def rows(doc: np.ndarray, at: np.ndarray, step: np.ndarray | int, counts: np.ndarray) -> pa.RecordBatch:
        columns = [doc, (at >> 32).astype(np.int32), ((at & 0xFFFFFFFF) + step).astype(np.int32), counts]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "tag", "start", "count"])

    return seeded.repartition("key").sortWithinPartitions("key").mapInArrow(repeats, REPEAT_FIELDS)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches that end where a key ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch.column("key").to_numpy()
        if not len(key):
            continue
        if waiting and waiting[-1].column("key")[-1].as_py() != key[0]:
            yield joined(waiting)
            waiting = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield joined([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield joined(waiting)


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def remove_repeats(docs: DataFrame, window: int = 13, split_share: float = HOT_SHARE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text, repeats) of every row: its text without the passages that a lower id has too.

    Words are runs of characters other than ASCII white space. A word goes if it lies in ``window`` consecutive
    words that also occur in a row with a lower id, as the texts were given. Kept words are joined by one space.
    ``repeats`` lists the maximal runs of removed words as start and end, counted in words.

    A null text counts as empty, and a text shorter than the window stays. Rows with the same id never
    remove words from each other. Rows with a null id are kept as they are and remove nothing. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("tag", F.hash("text"))
    named = texts.where("doc_id is not null and text is not null")
    found = extended(seeds(named, window, split_anchors(named, window, split_share)))
    found = found.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "count")).alias("found"))
    marked = texts.join(found, ["doc_id", "tag"], "left").select("doc_id", "text", "found.start", "found.count")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                data, offsets = text_bytes(block.column("text"))
                starts, ends = word_spans(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                edges = np.zeros(len(starts) + 1, np.int64)
                rows = pc.list_parent_indices(block.column("start")).to_numpy()
                first = bounds[rows] + pc.list_flatten(block.column("start")).to_numpy()
                np.add.at(edges, first, 1)
                np.add.at(edges, first + pc.list_flatten(block.column("count")).to_numpy() + window - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spaced, places = spaced_words(data, starts[~gone], ends[~gone])
                removed = np.r_[0, np.cumsum(gone)][bounds]
                kept = places[bounds - removed]
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                new = np.r_[True, row[1:] != row[:-1]] if len(row) else gone
                heads = np.flatnonzero(gone & (new | ~np.r_[False, gone[:-1]])) if len(row) else np.zeros(0, np.int64)
                tails = np.flatnonzero(gone & np.r_[new[1:] | ~gone[1:], True]) + 1 if len(row) else heads
                spans = pa.StructArray.from_arrays([pa.array((x - bounds[row[heads]]).astype(np.int32)) for x in (heads, tails)], ["start", "end"])
                columns = [
                    block.column("doc_id"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(removed)),
                    slices(spaced, kept[:-1], np.maximum(kept[1:] - 1, kept[:-1])),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(heads, bounds).astype(np.int32)), spans),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text", "repeats"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string, repeats array<struct<start: int, end: int>>")
