"""Weekly demand of each product category, forecast from its own history."""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import keep_first
from starforge.plans.trusted import measured_products
from starforge.session import stored
from starforge.sources.raw import read_raw_table

FIRST_WEEK, WEEKS = dt.date(2018, 7, 2), 8
#: weeks over which the level may be averaged; each category takes what would have served it best so far
SPANS = (4, 8, 12, 20)

log = logging.getLogger(__name__)


def weekly_units(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per category and week (from Monday); repeated rows count once, unmeasured products not at all."""
    units = keep_first(items.select("order_id", "order_item_id", "product_id", "line_no"), ["order_id", "order_item_id"], "line_no")
    categories = broadcast_if_small(measured_products(products).select("product_id", F.col("product_category_name").alias("category")))
    weeks = orders.select("order_id", F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
    return units.join(categories, "product_id").join(weeks, "order_id").groupBy("category", "week_start").agg(
        F.count(F.lit(1)).alias("units"))


def _forecaster(first_week: dt.date, weeks: int):
    ahead = [first_week + dt.timedelta(weeks=i) for i in range(weeks)]

    def run(history: pd.DataFrame) -> pd.DataFrame:
        """One category: at most one row a week."""
        known = {week: units for week, units in zip(history["week_start"], history["units"])}
        length = (first_week - min(known)).days // 7
        units = np.array([known.get(first_week - dt.timedelta(weeks=length - i), 0) for i in range(length)], float)
        # what each span would have forecast at earlier weeks, against what came
        origins = range(max(SPANS), length - weeks + 1)
        errors = [sum(np.abs(units[o:o + weeks] - units[o - span:o].mean()).sum() for o in origins) for span in SPANS]
        span = SPANS[int(np.argmin(errors))] if len(origins) >= weeks else weeks
        level = units[-span:].sum() / span
        return pd.DataFrame({"category": history["category"].iloc[0], "week_start": ahead, "units": level})
    return run


def forecast_units(weekly: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """Units of each category in the ``weeks`` from ``first_week`` on, learned only from the weeks before.

    Categories are fitted in parallel, each from one row a week.
    """
    return weekly.where(F.col("week_start") < F.lit(first_week)).groupBy("category").applyInPandas(
        _forecaster(first_week, weeks), "category string, week_start date, units double")


def forecast_errors(forecast: DataFrame, weekly: DataFrame, first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> tuple[float, float]:
    """Summed absolute error of a forecast, and that of each category's mean over as many weeks before."""
    before = F.lit(first_week) - F.expr(f"INTERVAL {7 * weeks} DAY")
    plain = weekly.where((F.col("week_start") < F.lit(first_week)) & (F.col("week_start") >= before)).groupBy("category").agg(
        (F.sum("units") / weeks).alias("plain"))
    actual = weekly.withColumnRenamed("units", "actual")
    rows = forecast.join(actual, ["category", "week_start"], "left").join(plain, "category", "left").na.fill(0)
    return rows.agg(F.sum(F.abs(F.col("units") - F.col("actual"))), F.sum(F.abs(F.col("plain") - F.col("actual")))).first()


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast eight weeks of units per category; the log compares its error with a plain average's."""
    weekly = stored(weekly_units(*(read_raw_table(spark, raw_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products"))),
                    "weekly-units")
    forecast = stored(forecast_units(weekly), "forecast")
    log.info("absolute error %s, of a plain average %s", *forecast_errors(forecast, weekly))
    return forecast
