"""Removal of repeated lines, near copies included.

Lines are normalised to their lower-case words without digits and punctuation. Equal ones form a class. Classes whose
edit similarity is high enough are linked, and of each connected group only the first occurrence in the corpus stays.

The search for similar lines misses none. Lines of n and m words with similarity s share at least s / 2 * (n + m) words,
so their rarest words can't all differ: with all words in one fixed order, rare ones first, they share one of the first
n - s / (2 - s) * n + 1 of each. Every line is therefore listed under these words. At the first word that two lines share,
all words before it are known to differ. The later it comes in either line, the fewer differences are left for the rest, and the
closer the lengths must be. So members of a word are ordered by length, each is compared with those of fitting length only, and a
signature of the words from there on, wider the more of them may differ, rules out nearly all that aren't similar. What is left is
compared word by word.

Many near copies of one line would give a number of pairs that grows with the square of their number. So under one
word, each line is first linked with a few lines like it only. After that, lines of different groups alone are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from myceliq.functions.lineage import materialize, only_result
from myceliq.llm.components import connected_components
from myceliq.llm.text_blocks import mixed, row_blocks, span_hashes, text_bytes, word_spans

PIECE_WORDS = 4096
#: Text that is listed under its words at once.
LISTED_BYTES = 4 << 20
#: Words are dealt to so many groups, each of which one task compares at a time.
BUCKETS = 1024
#: Pairs of lines that are compared at once.
COMPARED_PAIRS = 1 << 19
#: Partners that a line gets under one key before lines of one group are told apart from others.
MOST_PARTNERS = 8
#: Lines that got so many are compared with the rest of their word at once, unless this takes more comparisons for each line of the word.
MOST_COMPARED = 256
#: Words are counted by the first bits of their hash.
COUNTED_BITS = 20
#: So many of these counts are in a row of a table.
COUNTS_IN_ROW = 1 << 12
#: Each byte of a text, with a space for those that are in no word.
IN_WORDS = np.array([b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)], np.uint8)
#: Signatures consist of so many 64-bit numbers. Those of unlike lines differ in about half their bits, so each width tells such
#: lines apart while no more words may differ than MOST_APART says.
WIDTHS = np.array([1, 2, 3, 4, 6, 8, 12, 16])
MOST_APART = [21, 48, 77, 106, 165, 225, 346]
#: A line under one of its words, which ``key`` and bucket stand for; words that share both only add comparisons. ``extent`` holds
#: its number of words and, in the last PLACE_BITS bits, how many of them are rarer.
#: Numbers that don't fit are given as the largest that do, which rules out fewer lines. Signatures of over 128 bits go on in ``more``.
MEMBER = {"key": "short", "hash": "long", "extent": "int", "s0": "long", "s1": "long"}
KINDS = {"short": np.int16, "int": np.int32, "long": np.int64}
PLACE_BITS = 12
MOST_PLACE, MOST_WORDS = (1 << PLACE_BITS) - 1, (1 << 31 - PLACE_BITS) - 1
#: Lines whose words are sorted at once, and the bits that tell words apart then.
SORTED_LINES = 1 << 20
WORD_BITS = 44


def _lower(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"))


def line_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and number of each line of a block, the place of its first word (and the end), and the hashes of all words."""
    data, offsets = text_bytes(block.column("text"))
    breaks = np.flatnonzero(data == 10)
    row = np.r_[np.arange(block.num_rows), np.searchsorted(offsets, breaks, "right") - 1]
    order = np.argsort(row, kind="stable")
    row, lines = row[order], np.r_[offsets[:-1], breaks + 1][order]  # a line begins with its text or after a break
    starts, ends = word_spans(IN_WORDS[data], offsets)
    number = np.arange(len(lines)) - np.searchsorted(row, row)
    return row, number, np.searchsorted(starts, np.r_[lines, len(data)]), span_hashes(data, starts, ends)


def line_hashes(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, line, hash, counts) of each line with at least ``least_words`` words; ``line`` counts from 0.

    Rows with ``counts``, and no line, tell how many words there are by the first COUNTED_BITS bits of their hash. Each holds COUNTS_IN_ROW
    numbers; ``hash`` is its place among such rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, ids = np.zeros(1 << COUNTED_BITS, np.int64), None
        for batch in batches:
            ids = batch.column("doc_id").type
            for block in row_blocks(batch, "text"):
                row, number, first, words = line_words(block)
                np.add.at(counts, (words >> np.uint64(64 - COUNTED_BITS)).view(np.int64), 1)
                long = np.flatnonzero(np.diff(first) >= least_words)
                hashes = span_hashes(words, first[:-1][long], first[1:][long], seed=1)
                columns = [block.column("doc_id").take(pa.array(row[long])), pa.array(number[long].astype(np.int32)), pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(long), pa.binary())], ["doc_id", "line", "hash", "counts"])
        met = np.flatnonzero(counts.reshape(-1, COUNTS_IN_ROW).any(1))
        if len(met):
            columns = [pa.nulls(len(met), ids), pa.nulls(len(met), pa.int32()), pa.array(met), packed(counts.reshape(-1, COUNTS_IN_ROW)[met].ravel(), np.arange(len(met) + 1) * COUNTS_IN_ROW)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "hash", "counts"])

    return _lower(docs).mapInArrow(hashed, f"doc_id {kind}, line int, hash long, counts binary")


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the bytes of the values between each two of ``ends``. Spark copies them much faster than lists."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows of a ``packed`` column."""
    return np.concatenate([np.zeros(0, kind), *(text_bytes(chunk)[0].view(kind) for chunk in column.chunks)])


def word_ranks(docs: DataFrame) -> np.ndarray:
    """For the first COUNTED_BITS bits of a word's hash, how frequent such words are in all texts: 0 for the rarest, up to 255.

    Instead of texts, ``docs`` may be their ``line_hashes``.
    """

    def added(table: pa.Table) -> pa.Table:
        counts = unpacked(table["counts"], np.int64).reshape(-1, COUNTS_IN_ROW).sum(0)
        return pa.table([table["hash"][:1], packed(counts, np.array([0, COUNTS_IN_ROW]))], ["hash", "counts"])

    hashed = docs if "counts" in docs.columns else line_hashes(docs, 1)
    counts = hashed.where("line is null").select("hash", "counts").groupBy("hash").applyInArrow(added, "hash long, counts binary").toArrow()
    ranks = np.zeros(((1 << COUNTED_BITS) // COUNTS_IN_ROW, COUNTS_IN_ROW), np.uint8)
    n = unpacked(counts["counts"], np.int64).reshape(-1, COUNTS_IN_ROW)
    ranks[counts["hash"].to_numpy()] = np.minimum(255, 10 * np.log2(np.maximum(1, n)))
    return ranks.ravel()


def signature_level(extent: np.ndarray, similarity: float) -> np.ndarray:
    """Which of WIDTHS tells a member from unlike lines of its length."""
    return np.searchsorted(MOST_APART, (1 - similarity) * 2 * (extent >> PLACE_BITS) - (extent & MOST_PLACE))


def folded(signatures: np.ndarray, width: int) -> np.ndarray:
    """The signatures with ``width`` numbers: each further one joins that without its highest bit."""
    signatures = signatures.copy()
    for i in range(signatures.shape[1] - 1, width - 1, -1):
        signatures[:, i - (1 << i.bit_length() - 1)] ^= signatures[:, i]
    return signatures[:, :width]


def further(level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the numbers of each signature after its first two begin, and how many they are."""
    n = np.maximum(0, WIDTHS[level] - 2)
    return np.cumsum(n) - n, n


def signatures(words: np.ndarray, top: np.ndarray, told: np.ndarray, left: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First two numbers, and all further ones, of the signatures of the ``left`` words from each place ``told`` on.

    ``top`` is the highest level of the line of each word.
    """
    begin, n = further(level)
    first, more = np.empty((len(told), 2), np.uint64), np.empty(n.sum(), np.uint64)
    bits, number = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(WIDTHS[-1] - 1)

    def since(bits: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        before = np.zeros(len(bits) + 1, np.uint64)
        np.bitwise_xor.accumulate(bits, out=before[1:])
        return before[start] ^ before[end]

    odd = bits * (number & np.uint64(1))
    first[:, 1] = since(odd, told, told + left)
    first[:, 0] = since(bits, told, told + left)
    first[:, 0] ^= np.where(level > 0, first[:, 1], np.uint64(0))
    first[level == 0, 1] = 0
    wider = np.flatnonzero(level > 1)
    for highest in np.unique(top[told[wider]]):
        rows, mine = np.flatnonzero(top == highest), wider[top[told[wider]] == highest]
        start = np.searchsorted(rows, told[mine])
        wide = np.empty((len(mine), WIDTHS[highest]), np.uint64)
        place = folded(np.eye(WIDTHS[-1], dtype=np.uint64), WIDTHS[highest]).argmax(1)[number[rows].view(np.int64)]
        for i in range(WIDTHS[highest]):
            wide[:, i] = since(bits[rows] * (place == i), start, start + left[mine])
        for own in range(highest, 1, -1):
            wide = folded(wide, WIDTHS[own])
            chosen = level[mine] == own
            first[mine[chosen]] = wide[chosen, :2]
            more[begin[mine[chosen], None] + np.arange(WIDTHS[own] - 2)] = wide[chosen, 2:]
    return first, more


def keyed_lines(docs: DataFrame, least_words: int, similarity: float, hashed: DataFrame | None = None) -> DataFrame:
    """Each line under those of its rarest words of which similar lines share one: a row per ``bucket`` of words and block of text, with the ``packed`` columns of MEMBER.

    A word that is repeated in a line counts as another word each time. The signature holds for groups of words whether
    the line has an odd number of them from the listed word on, so two lines differ there in at most as many bits as
    they have words of their own.
    """
    ranks = word_ranks(docs if hashed is None else hashed)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text", LISTED_BYTES):
                _, _, first, words = line_words(block)
                long = np.flatnonzero(np.diff(first) >= least_words)
                hashes, distinct = np.unique(span_hashes(words, first[:-1][long], first[1:][long], seed=1), return_index=True)
                ranked = ranks[words >> np.uint64(64 - COUNTED_BITS)].astype(np.uint64) << np.uint64(WORD_BITS - 8) | words >> np.uint64(72 - WORD_BITS)
                for at in range(0, len(distinct), SORTED_LINES):
                    chosen = long[distinct[at : at + SORTED_LINES]]
                    yield listed(hashes[at : at + SORTED_LINES], ranked, first[:-1][chosen], np.diff(first)[chosen])

    def listed(hashes: np.ndarray, words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        starts = np.cumsum(sizes) - sizes
        line, index = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum())
        words = np.sort(line.astype(np.uint64) << np.uint64(WORD_BITS) | words[np.repeat(begins - starts, sizes) + index])
        new = np.r_[True, words[1:] != words[:-1]]
        repeat = index - np.maximum.accumulate(np.where(new, index, 0))
        words &= np.uint64((1 << WORD_BITS) - 1)
        own = mixed(words + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        n_told = np.floor(sizes - sizes * similarity / (2 - similarity) + 1e-6).astype(np.int64) + 1
        place = np.arange(n_told.sum()) - np.repeat(np.cumsum(n_told) - n_told, n_told)
        told, size = np.repeat(starts, n_told) + place, np.repeat(sizes, n_told)
        # A word that all texts have once only is shared by no lines.
        shared = words[told] >> np.uint64(WORD_BITS - 8) > 0
        told, place, size = told[shared], place[shared], size[shared]
        extent = np.minimum(size, MOST_WORDS) << PLACE_BITS | np.minimum(place, MOST_PLACE)
        level, bucket = signature_level(extent, similarity), (own[told] >> np.uint64(7)).astype(np.int64) % BUCKETS
        order = np.argsort(bucket << 35 | level << 31 | extent)
        told, level, bucket, extent, left = told[order], level[order], bucket[order].astype(np.int32), extent[order], (size - place)[order]
        top = np.repeat(signature_level(np.minimum(sizes, MOST_WORDS) << PLACE_BITS, similarity), sizes)
        first, more = signatures(own, top, told, left, level)
        ends = np.r_[np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
        values = ((own[told] >> np.uint64(48)).astype(np.uint16).view(np.int16), hashes.view(np.int64)[line[told]], extent.astype(np.int32), *first.T.copy().view(np.int64))
        lists = [packed(column, ends) for column in values]
        lists.append(packed(more, np.r_[further(level)[0], len(more)][ends]))
        return pa.RecordBatch.from_arrays([pa.array(bucket[ends[:-1]]), *lists], ["bucket", *MEMBER, "more"])

    return _lower(docs).mapInArrow(keyed, "bucket int, " + ", ".join(f"{name} binary" for name in [*MEMBER, "more"]))


def common_words(one: list[str], other: list[str]) -> int:
    """The length of the longest common word sequence.

    Words that both begin or end with are common. For the rest, one bit per word of ``one`` says whether the sequence could still grow there, so a word of
    ``other`` takes a few operations on whole numbers. Very long lines are compared piece by piece.
    """
    pieces = -(-max(len(one), len(other)) // PIECE_WORDS)
    common = 0
    for i in range(pieces):
        left, right = (words[len(words) * i // pieces : len(words) * (i + 1) // pieces] for words in (one, other))
        same = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
        left, right, common = left[same:], right[same:], common + same
        same = next((i for i, (a, b) in enumerate(zip(reversed(left), reversed(right))) if a != b), min(len(left), len(right)))
        left, right, common = left[: len(left) - same], right[: len(right) - same], common + same
        places: dict[str, int] = {}
        for place, word in enumerate(left):
            places[word] = places.get(word, 0) | 1 << place
        free = every = (1 << len(left)) - 1
        for word in right:
            met = free & places.get(word, 0)
            free = free + met | free - met
        common += len(left) - (free & every).bit_count()
    return common


def edit_similarity(one: list[str], other: list[str]) -> float:
    """Twice the length of the longest common word sequence over the words of both: 1 if equal, 0 if nothing is shared."""
    return 2 * common_words(one, other) / (len(one) + len(other)) if one and other else float(one == other)


def _similar(similarity: float, one: Column, other: Column) -> Column:
    """Whether two normalised lines are that similar. Words that only one of them has are in no common sequence; without these, most similar lines are equal."""

    def similar(a: list[str], b: list[str]) -> bool:
        if not a or not b:
            return a == b
        n = len(a) + len(b)
        if 2 * sum(map(eq, a, b)) / n >= similarity:
            return True
        in_a, in_b = set(a), set(b)
        a, b = [word for word in a if word in in_b], [word for word in b if word in in_a]
        return 2 * min(len(a), len(b)) / n >= similarity and (a == b or 2 * common_words(a, b) / n >= similarity)

    @F.pandas_udf(BooleanType())
    def checked(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([similar((a or "").split(), (b or "").split()) for a, b in zip(one, other)], dtype=bool)

    return checked(one, other)


class Members:
    """Lines listed under words, those of one word together and by length, with the pairs among them that can be similar."""

    def __init__(self, table: pa.Table, similarity: float) -> None:
        columns = {name: self.values(name, table[name]) for name in table.column_names if name != "bucket"}
        more = columns.pop("more", None)
        level = signature_level(columns["extent"].astype(np.int64), similarity)
        level = np.minimum(level, 1) if more is None else level
        begin, n = further(level)
        # By hash among lines of one length, so that near copies get the same partners under each of their words.
        by_length = columns["key"].astype(np.int64) << 31 - PLACE_BITS | columns["extent"] >> PLACE_BITS
        hash_bits = 17 + PLACE_BITS  # what keys of 16 bits and lengths leave of a number
        order = np.argsort(by_length << hash_bits | columns["hash"] >> 64 - hash_bits & (1 << hash_bits) - 1, kind="stable")
        member = np.stack([columns[name][order].astype(np.int64) for name in ("key", "hash", "extent")])
        order = order[np.r_[True, (member[:, 1:] != member[:, :-1]).any(0)][: len(order)]]
        self.columns = {name: values[order] for name, values in columns.items()}
        self.similarity = similarity
        extent = self.columns["extent"].astype(np.int64)
        self.words, self.place = extent >> PLACE_BITS, extent & MOST_PLACE
        self.left = (1 - similarity) * self.words - self.place + 5e-7  # of two members: how many words may still differ
        self.more, self.begin, self.n_more, self.level = more, begin[order], n[order], level[order]
        self.signatures = self.by_width()
        key = self.columns["key"]
        self.starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        self.group = np.repeat(np.arange(len(self.starts)), np.diff(np.r_[self.starts, len(key)]))
        self.by_length = self.group << 32 | self.words

    @staticmethod
    def values(name: str, column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_binary(column.type):
            return unpacked(column, KINDS[MEMBER.get(name, "long")])
        return column.combine_chunks().to_numpy(zero_copy_only=False)

    def by_width(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of WIDTHS the signatures of all members that have so many numbers, and where a member's is."""
        first, found = np.stack([self.columns[name].view(np.uint64) for name in ("s0", "s1")], 1), []
        for level in range(len(MOST_APART), -1, -1):
            wide = self.level >= level
            own = self.level[wide] == level
            signature = np.empty((len(own), WIDTHS[level]), np.uint64)
            signature[own, :2] = first[self.level == level, : WIDTHS[level]]
            if level > 1 and own.any():
                signature[own, 2:] = self.more.view(np.uint64)[self.begin[self.level == level, None] + np.arange(WIDTHS[level] - 2)]
            if found:
                signature[~own] = folded(found[-1][0], WIDTHS[level])
            found.append((signature, np.cumsum(wide) - 1))
        return found[::-1]

    def further_numbers(self, rows: np.ndarray) -> pa.Array:
        """What the signatures of ``rows`` have beyond 128 bits."""
        ends = np.r_[0, np.cumsum(self.n_more[rows])]
        at = np.arange(ends[-1]) + np.repeat(self.begin[rows] - ends[:-1], self.n_more[rows])
        return packed(at[:0] if self.more is None else self.more[at], ends)

    def left_over(self, full: np.ndarray) -> np.ndarray:
        """Which members are in pairs that the rows ``full`` left out, or may be if there is too much to compare under their word."""
        stop, end, group = self.stopped[full], self.after(full), self.group[full]
        many = np.bincount(group, end - stop, len(self.starts)) > MOST_COMPARED * np.bincount(self.group, minlength=len(self.starts))
        found, few = many[self.group], ~many[group]
        for one, other, _ in self.pairs(full[few], stop[few], end[few]):
            found[one] = found[other] = True
        return found

    def after(self, rows: np.ndarray) -> np.ndarray:
        """For each of ``rows`` the end of the members of its word that aren't too long to be similar."""
        most = np.floor(2 * (self.words[rows] - self.place[rows] + 1e-6) / self.similarity) - self.words[rows]
        return np.searchsorted(self.by_length, self.group[rows] << 32 | np.clip(most, 0, (1 << 32) - 1).astype(np.int64), "right")

    def before(self, rows: np.ndarray) -> np.ndarray:
        """For each of ``rows`` the first member of its word that isn't too short to be similar."""
        least = np.ceil(self.words[rows] * self.similarity / (2 - self.similarity) - 1e-6).astype(np.int64)
        return np.searchsorted(self.by_length, self.group[rows] << 32 | least, "left")

    def near(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs can be similar if their word is the first that they share."""
        signature, left = self.signatures[0][0][:, 0], self.left[one] + self.left[other]
        fit = np.flatnonzero(np.bitwise_count(signature[one] ^ signature[other]) <= left)
        one, other, left = one[fit], other[fit], left[fit]
        least = self.similarity / 2 * (self.words[one] + self.words[other]) - 1e-6
        near = (self.words[one] - self.place[one] >= least) & (self.words[other] - self.place[other] >= least)
        levels = np.where(near, np.minimum(self.level[one], self.level[other]), 0)
        for level in np.unique(levels[levels > 0]):
            (signature, at), pair = self.signatures[level], np.flatnonzero(levels == level)
            near[pair] = np.bitwise_count(signature[at[one[pair]]] ^ signature[at[other[pair]]]).sum(1) <= left[pair]
        return fit[near]

    def pairs(self, rows: np.ndarray, begin: np.ndarray, end: np.ndarray, most: float = np.inf) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of each of ``rows`` with the members from ``begin`` to ``end``, and the rows that stopped early as they had ``most`` partners.

        ``stopped`` tells where these are to go on.
        """
        found, reach = np.zeros(len(self.words), np.int64), 16
        self.stopped = np.zeros(len(self.words), np.int64)
        while len(rows):
            stop = np.minimum(end, begin + reach)
            total = np.r_[0, np.cumsum(np.maximum(0, stop - begin))]
            at = 0
            while at < len(rows):
                to = max(at + 1, int(np.searchsorted(total, total[at] + COMPARED_PAIRS, "right")) - 1)
                one = np.repeat(np.arange(at, to), np.diff(total[at : to + 1]))
                other = begin[one] + np.arange(total[at], total[to]) - total[one]
                one = rows[one]
                near = self.near(one, other)
                found += np.bincount(one[near], minlength=len(found))
                yield one[near], other[near], rows[:0]
                at = to
            open_rows = stop < end
            full = open_rows & (found[rows] >= most)
            self.stopped[rows[full]] = stop[full]
            yield rows[:0], rows[:0], rows[full]
            more = open_rows & ~full
            rows, begin, end, reach = rows[more], stop[more], end[more], min(2 * reach, COMPARED_PAIRS)


def met_lines(keyed: DataFrame, similarity: float, most: int = MOST_PARTNERS) -> DataFrame:
    """(hash, partner) of lines of ``keyed`` that share a word and can be similar.

    A line that gets ``most`` partners under one word soon gets no more there. It and the others that it can be similar to are given too, without a partner.
    """

    def met(table: pa.Table) -> pa.Table:
        members = Members(table, similarity)
        rows = np.arange(len(members.words))
        one, other, full = map(np.concatenate, zip((rows[:0],) * 3, *members.pairs(rows, rows + 1, members.after(rows), most)))
        crowded = np.flatnonzero(members.left_over(full))
        own = members.columns["hash"]
        columns = [pa.array(np.r_[own[one], own[crowded]]), pa.concat_arrays([pa.array(own[other]), pa.nulls(len(crowded), pa.int64())])]
        columns.append(pa.concat_arrays([pa.nulls(len(one), pa.int32()), pa.array(np.full(len(crowded), table["bucket"][0].as_py(), np.int32))]))
        for name in MEMBER:
            if name != "hash":
                values = pa.array(members.columns[name][crowded])
                columns.append(pa.concat_arrays([pa.nulls(len(one), values.type), values]))
        columns.append(pa.concat_arrays([pa.nulls(len(one), pa.binary()), members.further_numbers(crowded)]))
        return pa.table(columns, ["hash", "partner", "bucket", *(name for name in MEMBER if name != "hash"), "more"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in MEMBER.items() if name != "hash")
    return keyed.groupBy("bucket").applyInArrow(met, f"hash long, partner long, bucket int, {kinds}, more binary")


def pairs_between_groups(members: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of lines with a common word and different roots that can be similar; ``members`` are those of ``met_lines`` with a root.

    Members outside the largest group of their word are compared with all others of the word.
    """

    def between(table: pa.Table) -> pa.Table:
        members = Members(table, similarity)
        _, root = np.unique(members.columns["root"], return_inverse=True)
        shares, n = np.unique(members.group << 32 | root, return_counts=True)
        shares = shares[np.lexsort((n, shares >> 32))]
        main = (shares & 0xFFFFFFFF)[np.r_[np.flatnonzero(np.diff(shares >> 32)), len(shares) - 1]]  # the last of each word is the largest
        rows = np.flatnonzero(root != main[members.group])
        a, b = [rows[:0]], [rows[:0]]
        for one, other, _ in members.pairs(rows, members.before(rows), members.after(rows)):
            apart = root[one] != root[other]
            a.append(one[apart])
            b.append(other[apart])
        a, b = (members.columns["hash"][np.concatenate(x)] for x in (a, b))
        return pa.table([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return members.groupBy("bucket").applyInArrow(between, "a long, b long").distinct()


@F.pandas_udf(ArrayType(StringType()))
def _lines_at(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The lines of each text at ``places``, as they are compared: lower-case words with spaces between them."""
    in_words = IN_WORDS.tobytes()

    def chosen(text: str | None, places: np.ndarray) -> list[str | None]:
        lines = (text or "").split("\n")
        return [lines[i].lower().encode().translate(in_words).decode() if i < len(lines) else None for i in places]

    return pd.Series([chosen(t, p) for t, p in zip(texts, places)], dtype=object)


@only_result
def repeated_lines(docs: DataFrame, least_words: int = 8, similarity: float = 0.8, least_equal_words: int = 2) -> DataFrame:
    """(doc_id, line) of every line to remove: all but the first occurrence of each group of like lines.

    The first is the one with the smallest doc_id, then the smallest line number. Lines with fewer than ``least_words``
    words are like equal ones only, those with fewer than ``least_equal_words`` like none.
    """
    least_words = max(least_words, least_equal_words)
    hashed = materialize(line_hashes(docs, least_equal_words))
    lines = hashed.where("line is not null").drop("counts")
    classes = materialize(lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")))
    met = materialize(met_lines(keyed_lines(docs, least_words, similarity, hashed), similarity))
    pairs = met.where("partner is not null").select(F.col("hash").alias("a"), F.col("partner").alias("b"))
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    crowded = met.where("partner is null").drop("partner")

    # The texts of the lines to compare are read anew, as only few lines have a partner.
    needed = pairs.select(F.col("a").alias("hash")).unionAll(pairs.select("b")).unionAll(crowded.select("hash")).distinct()
    needed = classes.join(needed, "hash").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.line", "hash")).alias("lines"))
    texts = docs.select("doc_id", "text").join(needed, "doc_id").select("doc_id", F.col("lines.hash").alias("hash"), _lines_at("text", "lines.line").alias("text"))
    texts = texts.select("doc_id", F.explode(F.arrays_zip("hash", "text")).alias("at")).select("doc_id", "at.*").dropDuplicates(["doc_id", "hash"])
    texts = materialize(texts.select("hash", "text"))

    def alike(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("hash").alias(c), F.col("text").alias(f"{c}_text")) for c in ("a", "b"))
        return pairs.join(a, "a").join(b, "b").where(_similar(similarity, F.col("a_text"), F.col("b_text"))).select("a", "b")

    def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        for c in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")), c, "left")
        return pairs.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")

    # One partner for each line connects most groups. Only pairs that are still in different groups then can add to them.
    roots = materialize(connected_components(alike(pairs.groupBy("b").agg(F.min("a").alias("a")))))
    others = materialize(alike(apart(pairs, roots)))
    if not others.isEmpty():
        roots = materialize(connected_components(others.unionAll(roots.select("node", "root"))))
    if not crowded.isEmpty():
        grouped = crowded.join(roots, F.col("hash") == F.col("node"), "left").withColumn("root", F.coalesce("root", "hash")).drop("node")
        others = alike(pairs_between_groups(grouped, similarity))
        roots = materialize(connected_components(others.unionAll(roots.select("node", "root"))))

    # A class that is like no other is a group of its own.
    grouped = classes.join(roots.withColumnRenamed("node", "hash"), "hash", "left").where("n > 1 or root is not null")
    grouped = materialize(grouped.select("hash", "first", F.coalesce("root", "hash").alias("root")))
    repeated = materialize(grouped.join(grouped.groupBy("root").agg(F.min("first").alias("kept")), "root").select("hash", "kept"))
    return lines.join(repeated, "hash").where(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, removed: pd.Series) -> pd.Series:
    def rest(text: str | None, lines: np.ndarray | None) -> str | None:
        if text is None or lines is None:
            return text
        gone = set(lines.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, r) for t, r in zip(texts, removed)], dtype=object)


def remove_repeated_lines(docs: DataFrame, least_words: int = 8, similarity: float = 0.8, least_equal_words: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with repeated lines cut from the text, and how many as ``n_removed_lines``.

    Near copies are removed from ``least_words`` words on, exact repeats from ``least_equal_words`` on. Every row stays, with an empty text
    if nothing is left of it. Null texts stay null, rows without id are not touched. Rows that share an id
    lose the lines found in either.
    """
    removed = repeated_lines(docs.where("doc_id is not null"), least_words, similarity, least_equal_words)
    removed = removed.groupBy(F.col("doc_id").alias("_removed_from")).agg(F.collect_set("line").alias("_removed_lines"))
    joined = docs.join(removed, F.col("doc_id") == F.col("_removed_from"), "left")
    hit = F.col("_removed_lines").isNotNull()
    text = F.when(hit, _without(F.when(hit, F.col("text")), F.col("_removed_lines"))).otherwise(F.col("text"))
    count = F.when(hit, F.size("_removed_lines")).otherwise(0)
    return joined.withColumns({"text": text, "n_removed_lines": count}).select(*(c for c in docs.columns if c != "n_removed_lines"), "n_removed_lines")
