"""Ordering helpers that stay distributed.

``global_row_number`` numbers the rows of a DataFrame 1..n in a total order without a
window over the whole table (which Spark runs in a single task). The table is range
partitioned and sorted, each partition numbers its own rows, and a per-partition offset
table (one row per partition, so its size is bounded by the partition count) is broadcast
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from myceliq.functions.lineage import materialize


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    part = "_rn_part"
    local = "_rn_local"
    sorted_df = df.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    # Written once: computed anew in each branch, the ranges and so the partition ids could differ.
    numbered = materialize(sorted_df.withColumn(local, F.row_number().over(Window.partitionBy(part).orderBy(*order))))
    sizes = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("_rn_size"))
    offsets = sizes.withColumn(
        "_rn_offset",
        F.coalesce(
            F.sum("_rn_size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(part, "_rn_offset")
    return (
        numbered.join(F.broadcast(offsets), part)
        .withColumn(name, (F.col("_rn_offset") + F.col(local)).cast("int"))
        .drop(part, local, "_rn_offset")
    )

