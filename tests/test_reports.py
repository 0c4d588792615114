"""Customer scores, the sales cube, open orders and the quarantine, worked out by hand on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.quality import ConstraintViolation
from starforge.plans import quarantine, reports
from starforge.sources.layers import read_layer, read_manifest

from test_golden import build  # the hand-worked fixture


def test_equal_values_score_alike_and_the_worst_scores_one(spark):
    rows = [(1, 1, 1, "0"), (2, 2, 1, "0"), (3, 3, 1, "0"), (4, 4, 1, "7"), (5, 4, 9, "8")]
    totals = spark.createDataFrame(rows, "customer_key int, last_purchase int, orders int, paid string")
    found = {r["customer_key"]: (r["recency"], r["frequency"], r["monetary"]) for r in reports.scored_customers(totals).collect()}
    assert found == {1: (1, 1, 1), 2: (2, 1, 1), 3: (3, 1, 1), 4: (4, 1, 4), 5: (4, 5, 5)}


def test_open_orders_wait_for_one_thing_at_a_time(spark):
    rows = [  # status, purchased, approved, shipped, delivered, promised, all in January
        ("shipped", 1, 2, 3, 5, 4), (" Canceled", 1, None, None, None, 9), ("delivered ", 1, 1, 1, None, 9),
        ("created", 2, None, None, None, 3), ("delivered", 4, None, 3, 4, 1), ("approved", 6, 5, None, None, 9)]
    time = lambda day: day and f"2018-01-0{day} 12:00:00"
    names = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
             "order_estimated_delivery_date")
    orders = spark.createDataFrame([(r[0], *map(time, r[1:])) for r in rows], "order_status string, " + ", ".join(f"{n} string" for n in names))
    found = reports.open_orders_by_day(orders.withColumns({n: F.col(n).cast("timestamp_ntz") for n in names}))
    # to approve, to ship, in transit, overdue at the end of days 1 to 6
    assert [tuple(r)[1:] for r in found.orderBy("day").collect()] == [
        (1, 0, 0, 0), (1, 1, 0, 0), (1, 0, 1, 1), (1, 0, 1, 2), (1, 0, 0, 1), (1, 1, 0, 1)]


def test_orders_and_customers_count_once_in_every_subtotal(spark):
    rows = [(1, 7, "jan", "books", "SP", 2), (1, 7, "jan", "toys", "SP", 1), (2, 7, "feb", "books", "SP", 1), (3, None, "feb", None, None, 1)]
    sales = spark.createDataFrame([(*r, 1.0, 1.0) for r in rows], "order_key int, customer_key int, month string, category string, state string, "
                                  "units int, revenue double, freight double")
    found = {tuple(r)[:6]: (r["units"], r["orders"], r["customers"]) for r in reports.cube_of_sales(sales).collect()}
    assert found[True, True, True, None, None, None] == (5, 3, 1)
    assert found[True, False, True, None, "books", None] == (3, 2, 1) and found[True, False, True, None, None, None] == (1, 1, 0)
    assert found[False, True, True, "jan", None, None] == (3, 1, 1) and found[True, True, False, None, None, "SP"] == (4, 2, 1)


def test_unfit_text_is_set_aside_and_broken_keys_publish_nothing(spark, build, scratch):
    star, rows = build.core_star(), quarantine.first_rows(build)
    long = star | {"dim_customer": star["dim_customer"].withColumn("state", F.when(F.col("customer_key") == 2, "S'P ").otherwise(F.col("state")))}
    found = quarantine.publish_and_set_aside(spark, long, rows, scratch).collect()
    assert [tuple(r) for r in found] == [("dim_customer", "state", 2, "SP ", 2)]
    published = read_layer(spark, scratch)
    assert {r["customer_key"]: r["state"] for r in published["dim_customer"].collect()} == {1: "SP", 2: None, 3: "MG"}
    assert published["fact_orders"].count() == star["fact_orders"].count()
    version = read_manifest(spark, scratch)["version"]
    with pytest.raises(ConstraintViolation):
        quarantine.publish_and_set_aside(spark, star | {"dim_customer": star["dim_customer"].where("customer_key > 1")}, rows, scratch)
    assert read_manifest(spark, scratch)["version"] == version
