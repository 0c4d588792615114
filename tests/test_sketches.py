"""Approximate answers against exact counts computed by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.plans import marts
from starforge.plans.build import ShopBuild
from starforge.sources.raw import read_raw_table

from conftest import data_dir


def test_distinct_buyers_within_tolerance(spark):
    got = {r["customer_state"]: (r["rows"], r["approx_buyers"])
           for r in marts.approx_distinct_buyers_by_state(spark, data_dir("sf0.01")).collect()}
    c = read_raw_table(spark, data_dir("sf0.01"), "shop_customers")
    exact = {r[0]: (r[1], r[2]) for r in c.groupBy("customer_state").agg(
        F.count(F.lit(1)), F.countDistinct("customer_unique_id")).collect()}
    assert set(got) == set(exact)
    for state, (rows, buyers) in exact.items():
        assert got[state][0] == rows
        tol = 0.05 if buyers >= 1000 else 0.25
        assert abs(got[state][1] - buyers) <= tol * max(buyers, 1), state


def test_delivery_quantiles_within_one_percent_of_rank(spark):
    b = ShopBuild.read(spark, data_dir("sf0.01"))
    got = {r["state"]: r for r in marts.approx_delivery_quantiles(spark, data_dir("sf0.01")).collect()}
    o = b.trusted_orders.where(F.col("order_delivered_customer_date").isNotNull() & F.col("customer_key").isNotNull())
    o = o.join(b.dim_customer, "customer_key").select(
        "state", (F.timestamp_diff("SECOND", "order_purchase_timestamp", "order_delivered_customer_date") / 86400.0)
        .alias("d"))
    per_state: dict = {}
    for r in o.collect():
        per_state.setdefault(r["state"], []).append(r["d"])
    for state, values in per_state.items():
        values.sort()
        n = len(values)
        assert got[state]["orders"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[state][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (state, col)


def test_hot_products_exact_threshold(spark):
    got = {r["product_id"]: r["approx_rows"] for r in marts.approx_hot_products(spark, data_dir("sf0.01")).collect()}
    items = read_raw_table(spark, data_dir("sf0.01"), "shop_order_items")
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    must = {p for p, c in exact.items() if c >= 0.01 * n}
    never = {p for p, c in exact.items() if c < 0.009 * n}
    assert must <= set(got) and not (set(got) & never)
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
