"""Weekly demand per product category, forecast from past sales.

All categories share the growth of the marketplace, which is far less noisy than
their own sales.  So the forecast is a line through the marketplace's last weeks,
shared out by what each category sold in the past, where old sales count less.
How fast the past fades and how much of the growth goes on is settled by a
backtest: the last weeks before the forecast are forecast from those before
them, and the settings with the least error win.

Forecasts are medians, which miss by the least on average: a category that sells
an item every third week has a forecast of none for each week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators import transforms as tf
from mercato.session import checkpointed, new_run_dir
from mercato.sources.tables import Tables, on_tables, store_table

SPLIT = dt.date(2018, 6, 4)
WEEKS = 12
SIMPLE_WEEKS = 8
#: Settings tried by the backtest: weeks until a sale counts half, and share of the past growth that goes on.
HALF_LIVES = (13, 26, 52)
GROWTH_SHARES = (0.0, 0.5, 1.0)
#: The marketplace's line runs through so many weeks.
TREND_WEEKS = 26


def weekly_sales(t: Tables) -> DataFrame:
    """Items sold per category and week (its Monday), over delivered orders with a purchase time."""
    sold = tf.categorized_items(t, "order_purchase_ts").where(F.col("order_purchase_ts").isNotNull())
    week = F.date_trunc("week", F.col("order_purchase_ts").cast("date")).cast("date").alias("week_start")
    return sold.groupBy("prod_catg_nm", week).agg(F.count("*").alias("items"))


def _weeks_before(origin: dt.date) -> Column:
    """Age of a week at ``origin``: 1 for the week just before it."""
    return F.datediff(F.lit(origin), F.col("week_start")) / 7


def market_line(sales: DataFrame, origin: dt.date) -> tuple[float, float]:
    """All categories' sales in the week of ``origin`` and their growth per week, by a line through the last weeks.

    The slope is the median over all pairs of weeks and the height the median
    over weeks, so a promotion or an outage moves neither.  One number a week reaches the driver.
    """
    age = _weeks_before(origin)
    found = sales.where((age >= 1) & (age <= TREND_WEEKS)).groupBy(age.cast("int").alias("age")).agg(F.sum("items").alias("n"))
    sold = {r.age: r.n for r in found.collect()}
    if not sold:
        return 0.0, 0.0
    weeks = [(-age, sold.get(age, 0)) for age in range(1, max(sold) + 1)]
    slope = median([(m - n) / (y - x) for (x, n), (y, m) in combinations(weeks, 2)] or [0.0])
    return median(n - slope * x for x, n in weeks), slope


def forecasts(sales: DataFrame, origin: dt.date, weeks: int, settings: Sequence[tuple[float, float]]) -> DataFrame:
    """Forecast of ``weeks`` weeks from ``origin`` on for every category sold before it, for each setting.

    Only sales before ``origin`` are used.  Columns: prod_catg_nm, week_start,
    half_life, growth_share, forecast_items.
    """
    past = sales.where(_weeks_before(origin) >= 1)
    height, slope = market_line(past, origin)
    weight = [F.sum(F.col("items") * F.pow(F.lit(0.5), _weeks_before(origin) / h)) for h, _ in settings]
    weights = past.groupBy("prod_catg_nm").agg(F.array(*weight).alias("w"))
    totals = weights.agg(F.array(*[F.sum(F.col("w")[k]) for k in range(len(settings))])).first()[0]
    options = [
        F.struct(
            F.lit(float(half_life)).alias("half_life"),
            F.lit(float(growth)).alias("growth_share"),
            (F.col("w")[k] / F.lit(totals[k])).alias("share"),
        )
        for k, (half_life, growth) in enumerate(settings)
    ]
    shares = weights.select("prod_catg_nm", F.explode(F.array(*options)).alias("o")).select("prod_catg_nm", "o.*")
    ahead = shares.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    # The line's height belongs to the first week; without growth, sales stay at it.
    market = F.greatest(F.lit(0.0), F.lit(float(height)) + F.lit(float(slope)) * F.col("growth_share") * F.col("_ahead"))
    return ahead.select(
        "prod_catg_nm",
        F.date_add(F.lit(origin), F.col("_ahead") * 7).alias("week_start"),
        "half_life",
        "growth_share",
        # Sales of a week scatter around their mean; half of all weeks sell no more than about this many.
        F.floor(F.col("share") * market + F.lit(1 / 3)).cast("double").alias("forecast_items"),
    )


def simple_forecast(sales: DataFrame, origin: dt.date, weeks: int = WEEKS) -> DataFrame:
    """Every week gets the category's mean over the eight weeks before ``origin``: what a forecast has to beat."""
    age = _weeks_before(origin)
    recent = F.coalesce(F.sum(F.when(age <= SIMPLE_WEEKS, F.col("items"))), F.lit(0)) / SIMPLE_WEEKS
    means = sales.where(age >= 1).groupBy("prod_catg_nm").agg(recent.alias("forecast_items"))
    week = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    return means.withColumn("_ahead", week).select(
        "prod_catg_nm", F.date_add(F.lit(origin), F.col("_ahead") * 7).alias("week_start"), "forecast_items"
    )


def _with_error(forecast: DataFrame, sales: DataFrame, *keys: str) -> DataFrame:
    """Distance between forecast and items sold (0 if none), summed per ``keys``."""
    joined = forecast.join(sales, ["prod_catg_nm", "week_start"], "left")
    missed = F.abs(F.col("forecast_items") - F.coalesce("items", F.lit(0)))
    return joined.groupBy(*keys).agg(F.sum(missed).alias("error"))


def best_setting(sales: DataFrame, origin: dt.date, weeks: int = WEEKS) -> tuple[float, float]:
    """The half-life and growth share that would have forecast the ``weeks`` weeks before ``origin`` best."""
    settings = [(h, g) for h in HALF_LIVES for g in GROWTH_SHARES]
    tried = forecasts(sales, origin - dt.timedelta(weeks=weeks), weeks, settings)
    errors = _with_error(tried, sales, "half_life", "growth_share").orderBy("error", "half_life", "growth_share")
    best = errors.first()
    return (best.half_life, best.growth_share) if best else (float(HALF_LIVES[-1]), 0.0)


@on_tables
def category_demand_forecast(
    t: Tables, origin: dt.date = SPLIT, weeks: int = WEEKS, out: str | None = None
) -> DataFrame:
    """Items that each category will sell in each of the ``weeks`` weeks from ``origin`` (a Monday) on.

    Writes ``<out>/forecast`` and ``<out>/metrics``: the error of this forecast
    and of the simple one in the weeks that have been sold by now.
    """
    root = out.rstrip("/") if out else new_run_dir(t.spark, "demand_forecast")
    sales = checkpointed(weekly_sales(t))
    past = sales.where(F.col("week_start") < F.lit(origin))
    forecast = forecasts(past, origin, weeks, [best_setting(past, origin, weeks)])
    store_table(forecast.select("prod_catg_nm", "week_start", "forecast_items").coalesce(1), f"{root}/forecast")
    written = t.spark.read.parquet(f"{root}/forecast")
    errors = [
        _with_error(df, sales).select(F.lit(name).alias("forecast"), "error")
        for name, df in (("fitted", written), ("simple", simple_forecast(past, origin, weeks)))
    ]
    store_table(errors[0].union(errors[1]).coalesce(1), f"{root}/metrics")
    return written
