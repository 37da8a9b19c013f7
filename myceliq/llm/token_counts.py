"""Exact token counts of every prefix of a text, for a SentencePiece BPE vocabulary.

The tokens of a prefix are the tokens of a shorter prefix and one more. Which one is settled by
whether BPE would keep it beside the last token before it, so one pass over a text gives the count at
every position. Budget and truncation questions are then answered from the stored counts alone.
No token spans a space after another character, so each distinct word is worked out once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.llm.text_blocks import joined_blocks

SPACE = "▁"  # stands for a space in the vocabulary
#: A space begins a new part. No token holds a line feed, so it is a part of its own.
PARTS = re.compile(" *[^ \n]+| +|\n")
BLOCK_BYTES = 32 << 20


def _leftmost_merges(spaces: int, runs: set[int]) -> int:
    """How many tokens are left of some spaces if always the leftmost pair merges that forms one of ``runs``."""
    own = [1] * spaces
    while at := next((i + 1 for i, (a, b) in enumerate(zip(own, own[1:])) if a + b in runs), 0):
        own[at - 1 : at + 1] = [own[at - 1] + own[at]]
    return len(own)


class PrefixCounter:
    """Token counts after each character of a text.

    ``model`` is the serialized SentencePiece model: BPE with byte fallback and no other normalization
    than a space put before the text. Other models are refused with a ValueError.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(vocabulary.vocab_size())
        usual = [i for i in every if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        pieces = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in usual}
        spaces = {p: s for p, s in pieces.items() if not p.strip(SPACE)}
        runs = {len(p): s for p, s in spaces.items() if len(p) > 1}
        words = sorted((p for p in pieces if p not in spaces or len(p) == 1), key=lambda p: -pieces[p])
        self.longest_run = max(runs, default=1)
        self.short_runs = [_leftmost_merges(n, set(runs)) for n in range(self.longest_run)]
        lowest = min(s for p, s in pieces.items() if p not in spaces)
        if (
            vocabulary.encode(" ﬁ  ", out_type=str) != [SPACE * 2, "ﬁ", SPACE * 2]
            or not any(map(vocabulary.is_byte, every))
            or any(SPACE in p.lstrip(SPACE) or "\n" in p or (p[:2] == SPACE * 2 and p not in spaces) for p in pieces)
            or any(self.run(n) != len(vocabulary.encode(" " * (n - 1))) for n in range(2, 3 * self.longest_run))
            or len(set(runs.values())) > 1
            or any(s >= lowest for s in runs.values())
        ):
            raise ValueError("not a BPE vocabulary with byte fallback, plain spaces and no pieces across words")
        #: Rank by priority of merging: single characters come first as they need no merge.
        words.sort(key=lambda p: len(p) > 1)
        self.rank = {p: i for i, p in enumerate(words)}
        self.pieces = words
        #: The rank of each token, and -1 for what only ends one.
        self.found = {p[-n:]: -1 for p in words for n in range(1, len(p))} | self.rank
        self.halves = [self._halves(p) for p in words]
        self.beside: dict[int, bool] = {}
        self.word, self.counts, self.last, self.lone, self.steps = "", [0], [-1], [False], []

    def run(self, spaces: int) -> int:
        """The number of tokens of so many spaces on their own."""
        return spaces // self.longest_run + self.short_runs[spaces % self.longest_run]

    def _halves(self, piece: str) -> tuple[int, int]:
        """The two tokens that BPE merges last to form a piece; a single character has none."""
        own = [self.rank[c] for c in piece if c in self.rank]
        while len(own) > 2:
            merges = [self.rank.get(self.pieces[a] + self.pieces[b], len(self.pieces)) for a, b in zip(own, own[1:])]
            at = merges.index(min(merges))
            if merges[at] == len(self.pieces):
                break
            own[at : at + 2] = [merges[at]]
        return (own[0], own[1]) if len(own) == 2 else (self.rank[piece], self.rank[piece])

    def stay(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens beside each other, undoing their merges from the latest to the earliest."""
        limit = len(self.pieces)
        while True:
            joined = self.rank.get(self.pieces[left] + self.pieces[right])
            if joined is not None and joined < limit:
                return False
            # The later of the two was not there yet; between equals, the left one merges first.
            side = 0 if left > right else 1
            whole = (left, right)[side]
            if self.halves[whole] == (whole, whole):
                side = 1 - side
                whole = (left, right)[side]
                if self.halves[whole] == (whole, whole):
                    return True
            limit = whole + side
            if side == 0:
                left = self.halves[whole][1]
            else:
                right = self.halves[whole][0]

    def _advance(self, word: str) -> None:
        """Bring the state to this word: the count, last token and first token after each of its characters.

        What the word before it has in common with it is kept, so words are best taken in sorted order.
        """
        counts, last, lone, steps = self.counts, self.last, self.lone, self.steps
        end = 0
        for old, new in zip(self.word, word):
            if old != new:
                break
            end += 1
        del counts[end + 1 :], last[end + 1 :], lone[end + 1 :], steps[end:]
        self.word = word
        found, beside, radix = self.found.get, self.beside, len(self.pieces)
        for end in range(end + 1, len(word) + 1):
            start = end - 1
            while start >= 0 and (token := found(word[start:end])) is not None:
                if token >= 0:
                    if (before := last[start]) < 0:
                        break
                    key = before * radix + token
                    if (kept := beside.get(key)) is None:
                        kept = beside[key] = self.stay(before, token)
                    if kept:
                        break
                start -= 1
            else:
                token = -1  # no token holds this character: it becomes bytes, which merge with nothing
                start = end - 1
            counts.append(counts[start] + (1 if token >= 0 else len(word[start].encode())))
            last.append(token)
            lone.append(lone[start] if start else word[:end] == SPACE)
            steps.append((counts[end] - counts[end - 1]) & 255)

    def changes(self, part: str) -> bytes:
        """How the count changes with each character of a part, one signed byte each."""
        word = part.lstrip(" ")
        spaces = len(part) - len(word)
        self._advance(SPACE * bool(spaces) + word)
        if spaces < 2:
            return bytes(self.steps)
        # Spaces join each other after all else, from the left.
        run = [self.run(n) for n in range(spaces + 1)]
        counts = run + [c - own + run[spaces - 1 + own] for c, own in zip(self.counts[2:], self.lone[2:])]
        return np.diff(counts).astype(np.int8).tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The changes over each text, with the space that the tokenizer puts before it; each distinct part is counted once."""
        number: dict[str, int] = defaultdict(count().__next__)
        rows = []
        for text in texts:
            found = PARTS.findall(" " + text.replace(SPACE, " ")) if text else []
            rows.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
        parts = list(number)
        changes = [b""] * len(parts)
        for part in sorted(parts):
            changes[number[part]] = self.changes(part)
        return [b"".join(map(changes.__getitem__, row.tolist())) for row in rows]


def prefix_counts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, changes) of every row, for its whole text; a null text counts as empty.

    ``changes`` holds the count at every prefix: one signed byte per character, before them one for
    the space that the tokenizer puts before a text. ``tokens_at`` and ``longest_prefix`` read it.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model)
        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            changes = counter(block.column("text").to_pylist())
            totals = [int(np.frombuffer(c, np.int8).sum(dtype=np.int64)) for c in changes]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(changes, pa.binary())], ["doc_id", "n_bytes", "n_tokens", "changes"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(counted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, changes binary")


def tokens_at(changes: bytes, characters: int) -> int:
    """The number of tokens of the first ``characters`` characters of a text."""
    return int(np.frombuffer(changes, np.int8)[: characters + 1].sum(dtype=np.int64)) if characters > 0 else 0


def longest_prefix(changes: bytes, budget: int) -> int:
    """The number of characters of the longest prefix with at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64)
    counts[:1] = 0
    return int(np.flatnonzero(counts <= budget)[-1]) if len(counts) and budget >= 0 else 0
