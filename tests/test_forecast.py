"""The demand forecast: past only, better than the simple one, and a line that a promotion does not bend."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from mercato.plans import forecast
from mercato.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_beats_the_simple_forecast(spark, data_dir, folder):
    out = tempfile.mkdtemp(prefix="forecast-", dir="/tmp")
    found = forecast.category_demand_forecast(Tables.read(spark, f"{data_dir}/{folder}"), out=out)
    assert found.groupBy("prod_catg_nm").count().where("count <> 12").count() == 0
    assert found.where("forecast_items < 0 or isnan(forecast_items) or forecast_items is null").count() == 0
    errors = {r.forecast: r.error for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert errors["fitted"] <= errors["simple"]


def test_later_sales_change_nothing(spark, sf01):
    t = Tables.read(spark, sf01)
    past = t.replace(purchase_orders=t.purchase_orders.where(F.col("order_purchase_ts") < F.lit("2018-06-04").cast("timestamp_ntz")))
    key = ["prod_catg_nm", "week_start"]
    both = [forecast.category_demand_forecast(x).orderBy(*key).collect() for x in (t, past)]
    assert both[0] == both[1]


def test_line_and_shares_on_made_up_sales(spark):
    origin = dt.date(2018, 6, 4)
    rows = []
    for age in range(1, 41):
        week = origin - dt.timedelta(weeks=age)
        rows += [("a", week, 3 * (200 - age) + (900 if age == 7 else 0)), ("b", week, 200 - age)]
    sales = spark.createDataFrame(rows, "prod_catg_nm string, week_start date, items long")
    assert forecast.market_line(sales, origin) == (pytest.approx(800), pytest.approx(4))
    found = forecast.forecasts(sales, origin, 2, [(1000, 1.0), (1000, 0.0)]).where("prod_catg_nm = 'b'")
    assert all(r.forecast_items == pytest.approx(197, abs=5) for r in found.collect())
    assert forecast.forecasts(sales.limit(0), origin, 2, [(13, 1.0)]).count() == 0
    assert forecast.best_setting(sales.limit(0), origin) == (52.0, 0.0)
