"""Sorted rows handed to Python in batches that never cut a group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, which are sorted by the ``keys`` (whole numbers, no nulls), with all rows of one key in one batch.

    Only the last group of a batch waits for the next one, so memory follows the batch size and the largest group.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys])
        first = np.r_[last is not None and bool((values[:, 0] != last).any()), (values[:, 1:] != values[:, :-1]).any(axis=0)]
        last = values[:, -1]
        starts = np.flatnonzero(first)
        if len(starts):
            yield from _joined([*held, batch.slice(0, starts[-1])])
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    yield from _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    return pa.Table.from_batches(batches).combine_chunks().to_batches() if batches else []
