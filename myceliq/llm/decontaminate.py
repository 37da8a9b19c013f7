"""Documents that hold benchmark items, found by SimHash fingerprints of item-sized windows.

A window as long as an item is fingerprinted and compared with the items' fingerprints. Cut into more
blocks than bits may differ, two near fingerprints share at least one block, so a join on blocks finds
all within the radius. What is found is then verified by the weighted similarity of its
shingles. A window without any shingle in common with an item has similarity zero, so only windows
that hold one of an item's shingles at its place are fingerprinted; nothing is lost by that. Everything runs as
built-in functions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize

SHINGLE_WORDS = 5
RADIUS = 15
#: Up to so many item shingles are sent to every executor, about 30 bytes each; more are joined by a shuffle.
BROADCAST_SHINGLES = 500_000


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case; a text that begins with another character has an empty word first."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def shingles(words: Column, make: str) -> Column:
    """Each run of SHINGLE_WORDS words, hashed by ``xxhash64`` or joined by ``concat_ws``."""
    joined = (lambda *w: F.concat_ws(" ", *w)) if make == "concat_ws" else F.xxhash64
    places = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(places, lambda i: joined(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))))


def fingerprint(hashes: Column) -> Column:
    """The SimHash of an array of hashes: a bit is set if over half of them have it set."""

    def bit(i: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def blocks(print_: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 numbered blocks."""
    width = 64 // (RADIUS + 1)
    value = lambda i: F.struct(i.alias("block"), F.call_function("shiftrightunsigned", print_, i * width).bitwiseAND(F.lit((1 << width) - 1)).alias("bits"))
    return F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), value)


def similarity(one: Column, other: Column) -> Column:
    """The part of two texts' distinct shingles that both have, each weighted by its length."""
    weight = lambda found: F.aggregate(found, F.lit(0), lambda n, s: n + F.length(s))
    return weight(F.array_intersect(one, other)) / weight(F.array_union(one, other))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, start_word, similarity) for each benchmark item that a document holds, its best window.

    Whole texts are searched. Words are compared without case, punctuation and white space. Null texts and items
    with fewer than five words match nothing. Rows that share an id are one document.
    """
    items = benchmark.select("item_id", F.filter(words(F.col("text")), lambda w: w != "").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = materialize(items.select("item_id", F.size("words").alias("size"), shingles(F.col("words"), "xxhash64").alias("hashes"), shingles(F.col("words"), "concat_ws").alias("item_shingles")))
    places = items.select("size", F.posexplode("hashes").alias("offset", "hash")).distinct()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    hashes = texts.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.posexplode(shingles(F.col("words"), "xxhash64")).alias("place", "hash"))
    windows = hashes.join(places, "hash").select("doc_id", "size", (F.col("place") - F.col("offset")).alias("start")).distinct()
    windows = materialize(windows.groupBy("doc_id").agg(F.collect_set(F.struct("size", "start")).alias("windows")))

    held = texts.join(windows, "doc_id").select("doc_id", words(F.col("text")).alias("words"), F.explode("windows").alias("w"))
    start = F.greatest(F.lit(0), F.least(F.col("w.start"), F.size("words") - F.col("w.size")))
    held = held.select("doc_id", F.col("w.size").alias("size"), start.alias("start_word"), F.slice("words", start + 1, F.col("w.size")).alias("words"))
    held = materialize(held.select("doc_id", "size", "start_word", shingles(F.col("words"), "concat_ws").alias("shingles"), fingerprint(shingles(F.col("words"), "xxhash64")).alias("print")))

    items = items.select("item_id", "size", "item_shingles", fingerprint(F.col("hashes")).alias("item_print"))
    by_block = items.select("item_id", "size", "item_shingles", "item_print", F.explode(blocks(F.col("item_print"))).alias("b"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    met = held.select("*", F.explode(blocks(F.col("print"))).alias("b")).join(by_block, ["size", "b"]).where(near)
    found = met.withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.place")).alias("start_word"), "best.similarity")
