"""Days, weeks and months without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(periods: DataFrame, period: str, step: str = "1 day") -> DataFrame:
    """Add the missing periods between the first and the last; numbers there are 0, other columns null.

    ``periods`` has one row per period (a date column), so the window that looks
    for the next one sees no more rows than the calendar has periods.
    """
    interval = F.expr(f"interval {step}")
    spread = periods.withColumns({"_own": F.col(period), "_next": F.lead(period).over(Window.orderBy(period))})
    until = F.coalesce((F.col("_next") - interval).cast("date"), F.col("_own"))
    spread = spread.withColumn(period, F.explode(F.sequence("_own", until, interval)))
    given = F.col("_own") == F.col(period)
    numbers = {name for name, dtype in periods.dtypes if dtype in ("bigint", "int", "double")}

    def value(name: str) -> Column:
        return F.when(given, F.col(name)).otherwise(F.lit(0) if name in numbers else F.lit(None)).alias(name)

    return spread.select(*[F.col(c) if c == period else value(c) for c in periods.columns])


def so_far(period: str):
    """Window over all periods up to the current one, for running sums over filled periods."""
    return Window.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
