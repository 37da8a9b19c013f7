"""A Merkle manifest of a dataset: one hash that stands for all rows, and for every row a witness that it is among them.

Rows are appended in order. The witness of a leaf starts empty; each time the subtree it lies in is joined with a sibling,
the sibling's hash is added to the witnesses on the other side. Subtrees that wait for a sibling stay open, with
their partial witnesses. A task appends aligned blocks of 2**BLOCK_BITS leaves. The roots of the blocks
are then appended in the same way, as leaves of the tree above, until one root is left, and extend the witnesses in
their blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from myceliq.functions.lineage import materialize

BLOCK_BITS = 10
STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in order, each as its number of bytes in UTF-8, a colon and the value; a null is a dash."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def placed(nodes: DataFrame) -> DataFrame:
    """Add ``place``, counted from 0 by ``rank`` within each ``tree``, and ``leaves``, the number of nodes in the tree.

    Nodes are sorted over all tasks; only the sizes of each tree's share in each partition are added up in one place.
    """
    ordered = nodes.repartitionByRange("tree", "rank").sortWithinPartitions("tree", "rank").drop("rank")
    # The id numbers the rows of a partition in their order. Written once, as ranges can differ if computed anew.
    ordered = materialize(ordered.withColumn("line", F.monotonically_increasing_id())).withColumn("part", F.shiftright("line", 33))
    shares = ordered.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("tree").orderBy("part")) - F.col("size")
    shares = shares.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(Window.partitionBy("tree")).alias("leaves"))
    return ordered.join(shares, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def append(leaves: Sequence[str], height: int | None) -> tuple[list[list[tuple[str, str]]], str]:
    """The witness of each leaf, and the root of their tree.

    A node without a sibling is hashed alone. With a ``height`` the root is lifted to it that way, else the tree ends at its
    first single node. A witness lists for each level the hashes to the left and to the right, one of them or both empty.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in leaves]
    waiting: list[tuple[int, str, range]] = []

    def join() -> None:
        level, right, after = waiting.pop()
        _, left, before = waiting.pop()
        for leaf in before:
            witnesses[leaf].append(("", right))
        for leaf in after:
            witnesses[leaf].append((left, ""))
        waiting.append((level + 1, digest(left + right), range(before.start, after.stop)))

    for place, leaf in enumerate(leaves):
        waiting.append((0, leaf, range(place, place + 1)))
        while len(waiting) > 1 and waiting[-2][0] == waiting[-1][0]:
            join()
    while len(waiting) > 1 or (height is not None and waiting[0][0] < height):
        level, alone, below = waiting[-1]
        if len(waiting) > 1 and waiting[-2][0] == level:
            join()
            continue
        for leaf in below:
            witnesses[leaf].append(("", ""))
        waiting[-1] = (level + 1, digest(alone), below)
    return witnesses, waiting[0][1]


def witnessed(nodes: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``witness`` and ``top``, the root of the node's tree, to nodes with ``tree``, ``place``, ``leaves`` and ``leaf``.

    A witness has an entry for each level of the tree, from below.
    """
    size = 1 << block_bits

    def appended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size):
            witnesses, top = append(block.column("leaf").to_pylist(), block_bits if block.column("leaves")[0].as_py() > size else None)
            steps = [step for witness in witnesses for step in witness]
            sides = pa.StructArray.from_arrays([pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)], ["before", "after"])
            depth = len(witnesses[0])
            ends = pa.array([depth * i for i in range(len(witnesses) + 1)], pa.int32())
            yield pa.RecordBatch.from_arrays([*block.columns, pa.ListArray.from_arrays(ends, sides), pa.array([top] * len(witnesses))], [*block.schema.names, "witness", "top"])

    block = (F.col("place") / size).cast("long")
    fields = StructType([*nodes.schema.fields, StructField("witness", STEPS), StructField("top", StringType())])
    inside = materialize(nodes.repartition("tree", block).sortWithinPartitions("tree", "place").mapInArrow(appended, fields))
    roots = inside.where((F.col("place") % size == 0) & (F.col("leaves") > size))
    if roots.isEmpty():
        return inside
    above = witnessed(roots.select("tree", block.alias("place"), F.ceil(F.col("leaves") / size).alias("leaves"), F.col("top").alias("leaf")), block_bits)
    above = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), F.col("top").alias("root"))
    joined = inside.withColumn("block", block).join(above, ["tree", "block"], "left")
    whole = {"witness": F.concat("witness", F.coalesce("rest", F.array().cast(STEPS))), "top": F.coalesce("root", "top")}
    return joined.withColumns(whole).drop("block", "rest", "root")


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The nodes, sorted by tree and place, as one batch for each block of ``size`` places of a tree."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        owners = list(zip(batch.column("tree").to_pylist(), pc.divide(batch.column("place"), size).to_pylist()))
        starts = [i for i, owner in enumerate(owners) if owner != (owners[i - 1] if i else current)]
        for start, end in zip([0, *starts], [*starts, len(owners)]):
            if start in starts and waiting:
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting = []
            if end > start:
                waiting.append(batch.slice(start, end - start))
        current = owners[-1] if owners else current
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", block_bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that have their own hash in the column ``leaf``.

    The rows of each ``group`` form a tree in ``order``, then by their hash. The roots of these trees, in the
    order of their groups and a null group first, form the tree of the whole dataset. Two consecutive
    nodes become the hash of both, the last of an odd number that of itself, and a tree of one leaf is that leaf.

    All columns are kept, but for those named like a new one. Repeated rows are leaves of their own. An empty
    table gives no rows, so no root either.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    nodes = rows.select(tree, F.struct(*order, leaf).alias("rank"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row"))
    trees = materialize(witnessed(placed(nodes), block_bits).select("tree", "row", "witness", F.col("top").alias("subroot")))
    tops = trees.groupBy("tree").agg(F.first("subroot").alias("leaf"))
    forest = witnessed(placed(tops.select(F.lit("all").alias("tree"), F.col("tree").alias("rank"), "leaf", F.col("tree").alias("name"))), block_bits)
    forest = materialize(forest.select(F.col("name").alias("tree"), F.col("witness").alias("above"), F.col("top").alias("root")))
    return trees.join(forest, "tree").select("row.*", "subroot", "root", F.concat("witness", "above").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to: that of the dataset if the leaf is in it."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All hashes of a witness in one string, from below and from left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")
