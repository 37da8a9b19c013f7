"""Texts as NumPy byte arrays, cut into blocks of bounded size.

Arrow hands a task up to ten thousand texts at once, whatever their length. Operators that
expand every byte to eight or more work block by block, so that their memory follows the block
size and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_LANES = np.uint64(0x0001000100010001)
_LANE_MAX = 0xFFFF


def row_blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` take about ``block_bytes``; a longer text gets its own slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined_blocks(batches: Iterable[pa.RecordBatch], column: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches gathered or cut to about ``block_bytes`` of text, for work that is done once per distinct word of a block."""
    waiting, held = [], 0
    for batch in batches:
        for block in row_blocks(batch, column, block_bytes):
            waiting.append(block)
            held += block.column(column).nbytes
            if held >= block_bytes:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, held = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offset of each row, ends included; a null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than those ``between`` words, ASCII white space by default; runs end with their row."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = between[data]
    starts = ~space[1:-1] & space[:-2]
    ends = ~space[1:-1] & space[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts[inner] |= ~between[data[inner]]
    ends[inner - 1] |= ~between[data[inner - 1]]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after another with a space behind each, and where each starts, with the end of all."""
    sizes = ends - starts
    places = np.r_[0, np.cumsum(sizes + 1)]
    spaced = np.full(places[-1], 32, np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spaced[within + np.repeat(places[:-1], sizes)] = data[within + np.repeat(starts, sizes)]
    return spaced, places


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A string column of data[start:end] for each span."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())


@lru_cache(maxsize=4)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    codes = random.integers(1, 1 << 63, 256, dtype=np.uint64)
    base = int(random.integers(1, 1 << 60)) * 8 + 5
    up = np.full(size + 1, np.uint64(base))
    down = np.full(size + 1, np.uint64(pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return codes, np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, from one running sum over all values.

    Bytes are looked up in a random table; 64-bit values are taken as they are.
    """
    size = max(BLOCK_BYTES, 1 << max(0, int(len(values) - 1).bit_length()))
    codes, up, down = _powers(seed, size)
    terms = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((codes[values] if values.dtype == np.uint8 else values) * up[: len(values)], out=terms[1:])
    return mixed((terms[ends] - terms[starts]) * down[starts])


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit value per row: a bit is set if more than half of the row's hashes have it set.

    ``hashes`` holds the rows one after another, ``counts`` how many each has; a row without
    any gets zero. Four bits are counted at once in 16-bit lanes, over pieces too short to overflow.
    """
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    sizes = counts[full].astype(np.int64)
    pieces = -(-sizes // _LANE_MAX)
    first = np.cumsum(pieces) - pieces
    row = np.repeat(np.arange(len(full)), pieces)
    starts = (np.cumsum(sizes) - sizes)[row] + _LANE_MAX * (np.arange(len(row)) - first[row])
    ones = np.empty((len(full), 64), np.uint64)
    for shift in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        for lane in range(4):
            ones[:, shift + 16 * lane] = np.add.reduceat((lanes >> np.uint64(16 * lane)) & np.uint64(_LANE_MAX), first)
    over_half = 2 * ones > sizes[:, None].astype(np.uint64)
    result[full] = np.packbits(over_half, axis=1, bitorder="little").view("<u8").ravel()
    return result
