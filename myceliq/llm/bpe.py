"""Byte-level BPE encoding and decoding of whole texts.

The pieces that a block of a partition's texts consists of are encoded together. An index maps
each pair of neighbouring tokens to all of its positions in those pieces. Merge ranks are then
applied in ascending order, each at all of its positions at once, and the lists of the pairs
that a merge creates are updated. A merge only creates pairs of higher rank, so one pass over
the active ranks encodes everything.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.llm.text_blocks import joined_blocks

#: How a byte-level BPE splits text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A text can first be cut at its spaces, and each distinct part split once, unless a space stands between other white space.
PARTS = re.compile(" [^ ]*|[^ ]+")
ENCLOSED_SPACE = re.compile(r"\s (?:\s|\Z)")
BLOCK_BYTES = 10 << 20
_ADDED = "\0"  # marks a part that is an added token
_NONE = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = count(256)
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and added tokens of a tokenizer description in JSON."""

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        model = tokenizer["model"]
        if model["type"] != "BPE" or (tokenizer.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or tokenizer.get("normalizer"):
            raise ValueError("not a byte-level BPE tokenizer without normalizer")
        characters = _byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        self.size = 1 + max([*ids.values(), *self.added.values()])
        self.of_byte = np.array([ids[c] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left, self.right, self.merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges), strict=True))
        pairs = self.left * self.size + self.right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.tokens = [b""] * self.size
        for token, number in ids.items():
            self.tokens[number] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, number in self.added.items():
            self.tokens[number] = token.encode()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or the largest integer if it never does."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.by_pair[at], _NONE)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pieces one after another, and where each piece begins, the end included."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    # One border position (-1) before each piece and one at the end keep merges inside a piece.
    begins = np.cumsum(sizes + 1) - sizes
    symbol = np.full(int(sizes.sum()) + len(pieces) + 1, -1, np.int64)
    inside = np.ones(len(symbol), bool)
    inside[begins - 1] = inside[-1] = False
    symbol[inside] = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)

    positions: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def index(at: np.ndarray) -> None:
        rank = vocabulary.ranks(symbol[at], symbol[after[at]])
        found = rank != _NONE
        at, rank = at[found], rank[found]
        if len(at) > 64:
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            groups = zip(rank[np.r_[0, cuts]].tolist(), np.split(at, cuts), strict=True)
        else:
            groups = zip(rank.tolist(), at[:, None], strict=True)
        for r, some in groups:
            if r not in positions:
                heapq.heappush(active, r)
            positions[r].append(some)

    index(np.flatnonzero(inside))
    while active:
        rank = heapq.heappop(active)
        lists = positions.pop(rank)
        at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
        if left == right and len(at) > 1:
            # Of a run such as "aaaa" every second position merges, from the left.
            start = np.r_[True, after[at[:-1]] != at[1:]]
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0]
        if not len(at):
            continue
        taken = after[at]
        rest = after[taken]
        symbol[at], symbol[taken] = vocabulary.merged[rank], -2
        after[at], before[rest] = rest, at
        index(np.concatenate([before[at], at]))
    kept = symbol >= 0
    return symbol[kept].astype(np.int32), np.r_[np.cumsum(kept)[begins - 1], int(kept.sum())]


def gathered(values: np.ndarray, begins: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[begins[i]:begins[i + 1]] for each i of ``which``, one after another, and their lengths."""
    sizes = begins[which + 1] - begins[which]
    shift = begins[which] - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], sizes


def encode_parts(parts: list[str], split: Callable[[str], list[str]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all parts one after another, and where each begins, the end included."""
    added = {part: vocabulary.added[part[1:]] for part in parts if part[:1] == _ADDED and part[1:] in vocabulary.added}
    # A word with or without its space before is one piece.
    cut = [(part,) if part.isalpha() or part[1:].isalpha() and part[0] == " " or part in added else split(part) for part in parts]
    ends = np.cumsum([0, *map(len, cut)])
    number: dict[str, int] = defaultdict(count().__next__)
    which = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, ends[-1])
    ids, begins = merge_pieces([b"\0" if piece in added else piece.encode() for piece in number], vocabulary)
    for part, token in added.items():
        ids[begins[number[part]]] = token
    ids, sizes = gathered(ids, begins, which)
    return ids, np.r_[0, np.cumsum(sizes)][ends]


def encode(docs: DataFrame, description: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) of every row: the token ids of its whole text, an empty array for a null one.

    ``description`` is the tokenizer's JSON text. Added tokens that occur in a text become their own
    ids; no others are inserted.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(description)
        split = regex.compile(PIECES).findall
        added = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None

        def parts(text: str) -> list[str]:
            if added and added.search(text):
                cut = added.split(text)
                return [x for i, part in enumerate(cut) for x in ([_ADDED + part] if i % 2 else parts(part))]
            return split(text) if ENCLOSED_SPACE.search(text) else PARTS.findall(text)

        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            number: dict[str, int] = defaultdict(count().__next__)
            rows = []
            for text in block.column("text").to_pylist():
                found = parts(text or "")
                rows.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
            ids, begins = encode_parts(list(number), split, vocabulary)
            for start in range(0, len(rows), 256):
                some = rows[start : start + 256]
                tokens, sizes = gathered(ids, begins, np.concatenate(some))
                ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, some)])]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([block.column("doc_id").slice(start, len(some)), lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, description: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that its ids stand for; bytes that are no UTF-8 become U+FFFD.

    Ids outside of the vocabulary are skipped; null ids give an empty text.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Vocabulary(description).tokens
        data = np.frombuffer(b"".join(tokens), np.uint8)
        begins = np.cumsum([0, *map(len, tokens), 0])  # the last one stands for unknown ids
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                some = batch.slice(start, 64)
                lists = some.column("ids")
                ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                known = (ids >= 0) & (ids < len(tokens))
                ids[~known] = len(tokens)
                text, sizes = gathered(data, begins, ids)
                rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
                ends = np.r_[0, np.cumsum(sizes)][rows]
                texts = [text[a:b].tobytes().decode("utf-8", "replace") for a, b in pairwise(ends)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")
