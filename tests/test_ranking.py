"""The distributed ranking operators agree with Spark's plain windows, including heavy ties."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.ranking import global_row_number, top_k_per_group


def _tied(spark, rows: int = 5000):
    # Made-up revenues: a third of the rows share one value, plus nulls and negatives.
    return spark.range(rows).select(
        F.format_string("p%05d", (F.col("id") * 7919) % rows).alias("prod_id"),
        F.when(F.col("id") % 3 == 0, F.lit(10.0))
        .when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise((F.col("id") % 97) - 5.0)
        .alias("revenue"),
        (F.col("id") % 4).cast("string").alias("grp"),
    )


def test_global_row_number_matches_single_partition_window(spark):
    df = _tied(spark)
    order = [F.col("revenue").desc_nulls_first(), F.col("prod_id").asc_nulls_last()]
    ours = global_row_number(df, order, "rn", partitions=7).select("prod_id", "rn")
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).select("prod_id", "rn")
    assert dict(ours.dtypes)["rn"] == "bigint"
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, plain.collect()))


def test_global_row_number_is_gapless_on_one_partition(spark):
    df = _tied(spark, 50)
    ranks = sorted(
        r.rn for r in global_row_number(df, [F.col("prod_id")], "rn", partitions=1).collect()
    )
    assert ranks == list(range(1, 51))


def test_top_k_per_group_matches_window(spark):
    df = _tied(spark)
    order = [F.col("revenue").desc_nulls_last(), F.col("prod_id")]
    ours = top_k_per_group(df, ["grp"], order, 3, "rank")
    w = Window.partitionBy("grp").orderBy(*order)
    plain = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    key = ["grp", "rank", "prod_id", "revenue"]
    assert sorted(map(tuple, ours.select(*key).collect())) == sorted(map(tuple, plain.select(*key).collect()))


def test_top_k_per_group_limits_each_task_before_the_shuffle(spark):
    df = _tied(spark)
    ranked = top_k_per_group(df, ["grp"], [F.col("revenue").desc_nulls_last(), F.col("prod_id")], 3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan

