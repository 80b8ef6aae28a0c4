"""Rank a whole DataFrame in a global order without a single-partition window.

``rank().over(Window.orderBy(...))`` moves every row into one task. Here the
rows are range-partitioned on the sort key, so equal keys always share a
partition and partition ``i`` holds only keys before those of ``i + 1``, then
sorted within each partition. ``monotonically_increasing_id`` then encodes
each row's partition and position in that sorted order; the row number is the
position plus the row counts of all earlier partitions. Those counts are one
row per partition, so the join that adds them is a broadcast whose size the
partition number bounds. The sorted rows are checkpointed: a lost executor
can't number them anew. Tied rows take the smallest row number of their key
through a window partitioned by the sort key.

Where many rows share few values, rank the values instead, with the number of
rows of each as its weight, and join the ranks to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import prepare_checkpoints

SortKey = tuple[str, bool, bool]  # (column, ascending, nulls_first)

_POSITION_BITS = 33


def _sort_column(name: str, ascending: bool, nulls_first: bool) -> Column:
    c = F.col(name)
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def global_rank(df: DataFrame, order: Sequence[SortKey], rank_col: str,
                num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows strictly earlier in ``order``.

    With ``weight``, a row counts as that many; no two rows may then tie.
    """
    spark = df.sparkSession
    prepare_checkpoints(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [_sort_column(*k) for k in order]
    keys = [k[0] for k in order]
    ordered = (df.repartitionByRange(max(1, n), *sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_id", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright(F.col("_id"), _POSITION_BITS))
               .withColumn("_before", F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1))
               .checkpoint())
    size = F.lit(1)
    if weight:
        size = F.col(weight)
        in_part = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ordered = ordered.withColumn("_before", F.sum(weight).over(in_part) - size)
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_part").agg(F.max(F.col("_before") + size).alias("_size"))
               .select("_part", F.coalesce(F.sum("_size").over(earlier_parts), F.lit(0)).alias("_offset")))
    numbered = (ordered.join(F.broadcast(offsets), "_part")
                .withColumn("_row", F.col("_offset") + F.col("_before") + 1))
    rank = F.col("_row") if weight else F.min("_row").over(Window.partitionBy(*keys))
    return numbered.withColumn(rank_col, rank.cast("bigint")).drop("_id", "_part", "_before", "_offset", "_row")
