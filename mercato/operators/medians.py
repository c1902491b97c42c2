"""Exact medians per group, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, width: float) -> DataFrame:
    """Per group of ``keys``, the median of ``value`` as a double; for an even number, the mean of the middle two.

    Values are counted in bins of ``width`` first.  The counts tell which bins
    hold the middle, and only these are sorted, each by itself.  ``rows`` is read
    twice; its values are not null.
    """
    binned = rows.select(*keys, F.col(value).cast("double").alias("_v")).withColumn("_bin", F.floor(F.col("_v") / width))
    group = Window.partitionBy(*keys)
    counts = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_n"))
    counts = counts.withColumns(
        {"_upto": F.sum("_n").over(group.orderBy("_bin")), "_all": F.sum("_n").over(group)}
    ).withColumns({"_low": F.floor((F.col("_all") + 1) / 2), "_high": F.floor((F.col("_all") + 2) / 2)})
    before = F.col("_upto") - F.col("_n")
    middle = counts.where((before < F.col("_high")) & (F.col("_upto") >= F.col("_low")))
    middle = middle.select(*keys, "_bin", "_low", "_high", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, "_bin").orderBy("_v")) + F.col("_before")
    ranked = binned.join(middle, [*keys, "_bin"]).withColumn("_place", place)
    return ranked.where(F.col("_place").between(F.col("_low"), F.col("_high"))).groupBy(*keys).agg(F.avg("_v").alias("median"))
