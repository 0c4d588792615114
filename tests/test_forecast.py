"""Demand forecasts against what was sold, and against a plain average."""

from __future__ import annotations

import datetime as dt

from starforge.plans import forecast
from starforge.session import pin
from starforge.sources.raw import read_raw_table

from conftest import data_dir


def test_error_is_near_or_below_that_of_a_plain_average(spark):
    weekly = pin(forecast.weekly_units(*(read_raw_table(spark, data_dir("sf0.01"), t) for t in ("shop_orders", "shop_order_items", "shop_products"))))
    error, plain = forecast.forecast_errors(forecast.forecast_units(weekly), weekly)
    assert 0 < error <= 1.1 * plain


def test_later_weeks_are_not_learned_from_and_new_categories_get_a_forecast(spark):
    monday = dt.date(2018, 6, 25)
    rows = [("steady", monday - dt.timedelta(weeks=i), 10) for i in range(40)] + [("new", monday, 8)]
    later = [("steady", dt.date(2018, 7, 2), 999), ("later", dt.date(2018, 7, 9), 5)]
    found = forecast.forecast_units(spark.createDataFrame(rows + later, "category string, week_start date, units bigint")).collect()
    assert {(r["category"], r["units"]) for r in found} == {("steady", 10.0), ("new", 1.0)} and len(found) == 16
    assert {r["week_start"] for r in found} == {dt.date(2018, 7, 2) + dt.timedelta(weeks=i) for i in range(8)}
