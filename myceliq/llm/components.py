"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): nodes are connected if their roots are equal.

    Each pass sends every node to the lowest of its neighbours and itself in a random order, then
    keeps only the links between different targets. The order is drawn anew for each pass, so long
    chains shrink by a constant share too, and the number of passes grows with the logarithm of
    the longest chain. A node's neighbours are only ever reduced to a minimum, never gathered.
    Links with a null end and links from a node to itself are ignored. The root is some node of
    the component, not the smallest.
    """
    links = materialize(links.select("a", "b").where("a != b"))
    passes: list[DataFrame] = []
    while not links.isEmpty():
        place = [F.struct(F.xxhash64(c, F.lit(len(passes))).alias("h"), F.col(c).alias("n")) for c in ("a", "b")]
        ends = links.select("a", place[0].alias("own"), place[1].alias("other"))
        ends = ends.unionAll(links.select("b", place[1], place[0]))
        lowest = F.least(F.min("own"), F.min("other"))["n"]
        hops = materialize(ends.groupBy(F.col("a").alias("node")).agg(lowest.alias("root")))
        passes.append(hops)
        first, second = (hops.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b"))
        moved = links.join(first, "a").join(second, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = materialize(moved.where("a != b").distinct())
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = passes.pop()
    for hops in reversed(passes):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = hops.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots
