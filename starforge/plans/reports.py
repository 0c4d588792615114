"""Reports for campaigns, sales and operations: customer scores, the sales cube and open orders by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import keep_first, reserve_keys
from starforge.plans.build import ShopBuild
from starforge.plans.totals import customer_totals
from starforge.session import pin, stored
from starforge.sources.raw import read_raw_table

SCORES = {"recency": "last_purchase", "frequency": "orders", "monetary": "paid"}


def scored_customers(totals: DataFrame) -> DataFrame:
    """Scores from 1 to 5 by the share of customers with a strictly worse value; equal values score alike.

    Customers are counted by value, and the running count over the sorted values
    gives how many are worse. So customers themselves are never sorted, and the
    many with a single order are one row.
    """
    count = totals.count()
    for score, value in SCORES.items():
        values = totals.groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("customers"))
        ranked = reserve_keys(values, ["__value"], "customers", "worse", start=0)
        points = (F.lit(1) + F.expr(f"(5 * worse) div {max(count, 1)}")).cast("int")
        ranked = broadcast_if_small(ranked.select("__value", points.alias(score)))
        totals = totals.join(ranked, F.col(value) == F.col("__value")).drop("__value")
    return totals


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's last purchase, orders and amount paid, each scored against all customers."""
    b = ShopBuild.open(spark, raw_dir)
    totals = pin(customer_totals(b.trusted_orders, b.payments_by_order))
    return scored_customers(totals).select("customer_key", "last_purchase", "orders", F.col("paid").cast("decimal(38,2)").alias("paid"), *SCORES)


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """For the end of every day, the open orders by what they wait for, and how many are overdue.

    An order is open from its purchase to its delivery. Each order adds one at the
    start and takes one away at the end of every stage it passes; the running sum
    over the days, a few thousand at most, gives the counts.
    """
    never = F.lit("9999-12-31").cast("date")
    status = F.lower(F.regexp_replace("order_status", r"[\s\p{Z}]+", ""))
    day = {name: F.coalesce(F.to_date(column), never) for name, column in (
        ("purchased", "order_purchase_timestamp"), ("approved", "order_approved_at"), ("shipped", "order_delivered_carrier_date"),
        ("delivered", "order_delivered_customer_date"), ("promised", "order_estimated_delivery_date"))}
    counted = ~F.coalesce(status.isin("canceled", "unavailable"), F.lit(False)) & ~(
        F.coalesce(status == "delivered", F.lit(False)) & F.col("order_delivered_customer_date").isNull())
    known = orders.where(counted).select(*[c.alias(name) for name, c in day.items()])
    stages = {
        "to_approve": (F.col("purchased"), F.least("delivered", "shipped", "approved")),
        "to_ship": (F.greatest("purchased", "approved"), F.least("delivered", "shipped")),
        "in_transit": (F.greatest("purchased", "shipped"), F.col("delivered")),
        "overdue": (F.greatest("purchased", "promised"), F.col("delivered"))}
    steps = [F.struct(F.when(begin < end, at).alias("day"), *[F.lit(sign if s == stage else 0).alias(s) for s in stages])
             for stage, (begin, end) in stages.items() for at, sign in ((begin, 1), (end, -1))]
    changes = known.select(F.inline(F.array(*steps))).where("day is not null").groupBy("day").agg(*[F.sum(s).alias(s) for s in stages])
    span = known.agg(F.min("purchased").alias("first"), F.max("purchased").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.orderBy("day")  # over calendar days
    return days.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(s).over(running), F.lit(0)).alias(s) for s in stages])


def unfinished_orders_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return open_orders_by_day(read_raw_table(spark, raw_dir, "shop_orders"))


_CUBE = """
WITH measures AS (
  SELECT {flags}, month, category, state, sum(units) AS units, sum(revenue) AS revenue, sum(freight) AS freight
  FROM {sales} GROUP BY CUBE(month, category, state)
),
of_orders AS (  -- an order has one month and one state
  SELECT {flags_in}, month, category, state, count(*) AS orders
  FROM (SELECT order_key, month, state, category, grouping(category) = 1 AS all_categories
        FROM {sales} GROUP BY order_key, month, state, CUBE(category))
  GROUP BY all_categories, category, CUBE(month, state)
),
of_customers AS (  -- a customer has one state
  SELECT all_months, all_categories, grouping(state) = 1 AS all_states, month, category, state, count(*) AS customers
  FROM (SELECT customer_key, state, month, category, grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories
        FROM {sales} WHERE customer_key IS NOT NULL GROUP BY customer_key, state, CUBE(month, category))
  GROUP BY all_months, all_categories, month, category, CUBE(state)
)
SELECT m.all_months, m.all_categories, m.all_states, m.month, m.category, m.state, m.units,
       CAST(m.revenue AS DECIMAL(38,2)) AS revenue, CAST(m.freight AS DECIMAL(38,2)) AS freight, o.orders,
       coalesce(c.customers, 0) AS customers
FROM measures m JOIN of_orders o ON {same_o} LEFT JOIN of_customers c ON {same_c}"""


def cube_of_sales(sales: DataFrame) -> DataFrame:
    """All subtotals of sales by month, category and state.

    ``sales`` has one row per order and category. Distinct orders and customers
    are counted in two steps: once per order (or customer) for the columns in which it
    can occur several times, then over the others, where each counts in one place only.
    """
    keys = ("all_months", "all_categories", "all_states", "month", "category", "state")
    same = {t: " AND ".join(f"m.{k} <=> {t}.{k}" for k in keys) for t in "oc"}
    text = _CUBE.format(
        sales="{sales}", same_o=same["o"], same_c=same["c"],
        flags="grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories, grouping(state) = 1 AS all_states",
        flags_in="grouping(month) = 1 AS all_months, all_categories, grouping(state) = 1 AS all_states")
    return sales.sparkSession.sql(text, sales=sales)


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write units, revenue, orders and customers with every subtotal; the table as read back."""
    b = ShopBuild.read(spark, raw_dir)
    units = keep_first(b.raw.items, ["order_id", "order_item_id"], "line_no").select("order_id", "product_id", "price", "freight_value")
    categories = broadcast_if_small(b.products_keyed.select("product_id", F.col("product_category_name").alias("category")))
    orders = b.trusted_orders.select("order_id", "order_key", "customer_key", F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month"))
    sales = units.join(categories, "product_id", "left").join(orders, "order_id").groupBy("order_key", "customer_key", "month", "category").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    return stored(cube_of_sales(pin(sales.join(b.dim_customer.select("customer_key", "state"), "customer_key", "left"))), "sales_cube")
