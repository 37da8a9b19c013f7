"""Collocations: phrases whose words stand together far more often than by chance.

Every prefix of words keys a stripe, an associative counter of the words that follow it. Stripes
are merged elementwise, and one table of merged stripes gives all that a score needs: the
extensions of a phrase, the totals of its parts, and the largest count among its extensions,
which tells whether a longer phrase absorbs it. A stripe is stored by entry, a row for each prefix with
its next word, so that the stripe of a very frequent word is spread over many tasks.

A phrase can only be frequent if all pairs of neighbouring words in it are. Pairs are counted first, by their hashes, and
stripes hold only phrases that a bit filter of the frequent pairs lets through. The filter has a
fixed size. It passes some phrases too many when it fills up, which costs time, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize
from myceliq.llm.text_blocks import joined_blocks, mixed, slices, spaced_words, span_hashes, text_bytes, word_spans

BLOCK_BYTES = 1 << 19
LONGEST = 5
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
BETWEEN = BREAK.copy()
BETWEEN[[9, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bits of one row of a filter: what Spark's bitmap aggregate holds.
BITMAP = 1 << 15


class Pieces:
    """The words of a block of texts, with a hash of each that depends on its language, and how many follow it in its piece."""

    def __init__(self, block: pa.RecordBatch) -> None:
        data, offsets = text_bytes(block.column("text"))
        self.data = LOWER[data]
        self.starts, self.ends = word_spans(self.data, offsets, BETWEEN)
        row = np.searchsorted(offsets, self.starts, "right") - 1
        piece = np.cumsum(BREAK[self.data], dtype=np.int32)[self.starts]
        last = np.flatnonzero(np.r_[(row[1:] != row[:-1]) | (piece[1:] != piece[:-1]), np.ones(min(1, len(row)), bool)])
        self.left = np.repeat(last, np.diff(np.r_[-1, last])) - np.arange(len(row)) + 1
        langs = block.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[row]
        names, offsets = text_bytes(self.langs)
        seeds = span_hashes(names, offsets[:-1], offsets[1:], seed=1)
        self.words = mixed(span_hashes(self.data, self.starts, self.ends) + seeds[self.lang])

    def marks(self, first: np.ndarray, size: int) -> np.ndarray:
        """A hash of the phrase of ``size`` words from each of the words ``first`` on."""
        return span_hashes(self.words, first, first + size)


def frequent_pairs(docs: DataFrame, least: int) -> DataFrame:
    """The marks of all pairs of neighbouring words that occur ``least`` times, and of few others, if any."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            pieces = Pieces(block)
            marks, count = np.unique(pieces.marks(np.flatnonzero(pieces.left > 1), 2), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(count)], ["mark", "a"])

    return docs.mapInArrow(counted, "mark long, a long").groupBy("mark").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def stripes(docs: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(lang, phrase, size, a): how often each phrase of up to LONGEST words occurs within the pieces of the texts.

    A phrase is counted only if all pairs of neighbouring words in it pass the bit filter ``pairs``. The stripe of the
    empty prefix comes first: a phrase of size 0 for each language, with the number of all its words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in joined_blocks(batches, "text", BLOCK_BYTES):
            pieces = Pieces(block)
            total = np.bincount(pieces.lang, minlength=len(pieces.langs))
            yield rows(pieces.langs, pa.array([""] * len(total), pa.string()), 0, total)
            first = np.flatnonzero(pieces.left > 1)
            passes = np.zeros(len(pieces.words), bool)
            passes[first] = has(pairs, pieces.marks(first, 2))
            first = np.arange(len(passes))
            for size in range(1, LONGEST + 1):
                if size > 1:
                    first = first[(pieces.left[first] >= size)]
                    first = first[passes[first + size - 2]]
                _, index, count = np.unique(pieces.marks(first, size), return_index=True, return_counts=True)
                chosen = first[index]
                each = (chosen[:, None] + np.arange(size)).ravel()
                spaced, places = spaced_words(pieces.data, pieces.starts[each], pieces.ends[each])
                yield rows(pieces.langs.take(pa.array(pieces.lang[chosen])), slices(spaced, places[:-1:size], places[size::size] - 1), size, count)

    def rows(lang: pa.Array, phrase: pa.Array, size: int, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(count), size, np.int32)), pa.array(count.astype(np.int64))], ["lang", "phrase", "size", "a"])

    entries = docs.mapInArrow(counted, "lang string, phrase string, size int, a long")
    return entries.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a"))


def bit_filter(marks: DataFrame, bits: int) -> np.ndarray:
    """A filter of 2**bits bits in which every mark sets one. The driver gets its 2**bits / 8 bytes at most."""
    cell = F.shiftrightunsigned("mark", 64 - bits)
    filled = marks.groupBy((cell / BITMAP).cast("long").alias("bucket")).agg(F.bitmap_construct_agg(cell % BITMAP).alias("bitmap"))
    cells = np.zeros((max(1, (1 << bits) // BITMAP), BITMAP // 8), np.uint8)
    for bucket, bitmap in filled.toLocalIterator():
        cells[bucket] = np.frombuffer(bitmap, np.uint8)
    return cells.ravel()


def has(cells: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bit of each mark is set."""
    cell = marks >> np.uint64(64 - (len(cells) * 8).bit_length() + 1)
    return (cells[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_phrases(docs: DataFrame, least: int, filter_bits: int = 26) -> DataFrame:
    """(lang, phrase, size, a) of all phrases of up to LONGEST words that occur ``least`` times, and of the empty one."""
    docs = docs.select("lang", "text")
    pairs = bit_filter(frequent_pairs(docs, least), filter_bits)
    return materialize(stripes(docs, pairs).where((F.col("a") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, least: int = 100, absorbed_percent: int = 100, top: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the ``top`` phrases of two to five words of each language.

    Texts are put in lower case (A-Z), and cut into pieces at the characters .,;:!? and line ends; spaces and
    tabs part words. A phrase occurs a times and its language has n words. Cut into two parts that occur l and r times, its
    score is 1000 * a * n / (l * r), rounded down; the cut with the lowest score counts, the first of several.
    Phrases rarer than ``least`` are left out, as are those inside a longer frequent phrase that has at
    least ``absorbed_percent`` of their occurrences. Ties go by a, then by phrase.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each time. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    phrases = frequent_phrases(texts, least)
    candidates = phrases.where("size > 1")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    parts = [F.expr(f"substring_index(phrase, ' ', {k})") for k in ("k", "k - size")]
    cuts = cuts.select("lang", "phrase", "size", "a", "k", parts[0].alias("first"), parts[1].alias("rest"))
    counts = phrases.where("size > 0")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    cuts = cuts.join(phrases.where("size = 0").select("lang", F.col("a").alias("n")), "lang")
    score = F.expr("(cast(a as decimal(38)) * 1000 * n) div (cast(l as decimal(38)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = candidates.where("size > 2")
    shorter = [F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")]
    longer = longer.select("lang", "a", F.explode(F.array(*shorter)).alias("phrase"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(absorbed, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed_percent} * a")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
