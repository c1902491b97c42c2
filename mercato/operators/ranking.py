"""Ranking without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row
into one task.  :func:`global_row_number` gives the same exact numbers with
the work spread over many tasks:

1. Range-partition the rows by the sort order and sort each partition.
   The order must be total (end it with a unique column), so equal sort
   values are split across partitions and a huge tie cannot pin one task.
2. Tag each row with its partition and position, and write the result to
   the shared checkpoint folder.  Range bounds come from sampling, so the
   tagged rows are materialised once and every later step reads the same
   rows in the same places.  The input is written first as well (unless the
   caller already did), because sampling reads the input in a job of its
   own and would otherwise recompute whatever aggregate produced it.
3. Count rows per partition (one row per partition, a bounded table),
   turn the counts into starting offsets and broadcast them.

:func:`top_k_per_group` keeps the best ``k`` rows of every group with a
``row_number() <= k`` filter.  Spark plans that as a partial group limit
on every task before the shuffle (``WindowGroupLimit``), so each task
sends at most ``k`` rows per group and a group holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import checkpointed

_PART = "_rank_part"
_POS = "_rank_pos"


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by``, which must be a total order.

    Pass ``materialize_input=False`` when ``df`` is already checkpointed or
    read from files.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = checkpointed(df) if materialize_input else df
    tagged = checkpointed(
        base.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    sizes = tagged.groupBy(_PART).agg(F.count("*").alias("_rank_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).alias("_rank_offset"))
    return (
        tagged.join(F.broadcast(offsets), _PART, "inner")
        .withColumn(name, F.col("_rank_offset") + F.col(_POS) + 1)
        .drop(_PART, _POS, "_rank_offset")
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a total order within the group)."""
    within = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(within)).where(F.col(name) <= k)


def sort_small_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a result whose size is bounded by a small domain (months, categories, payment methods).

    Such a result fits one partition at any data size, so it is sorted in
    one task instead of through a range-partitioning shuffle and its
    sampling job.
    """
    return df.coalesce(1).sortWithinPartitions(*order_by)
