"""Facts beside the core one, and checks of the stored order fact against its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import keep_first
from starforge.plans.build import ShopBuild
from starforge.plans.dimensions import keyed_sellers
from starforge.session import scratch_dir, stored
from starforge.sources.layers import read_layer, write_layer
from starforge.sources.raw import read_raw_table

MONTH = ["purchase_year", "purchase_month"]


def write_fact_by_month(spark: SparkSession, build: ShopBuild, root: str) -> DataFrame:
    """Store the order fact with its grain in one folder for each purchase month; the table as read back.

    A filter on ``purchase_year`` and ``purchase_month`` then reads only those
    months. Running again replaces the table for all readers at once.
    """
    dates = broadcast_if_small(build.dim_date.select(
        F.col("date_key").alias("purchase_date_key"), F.col("year").alias("purchase_year"), F.col("month").alias("purchase_month")))
    fact = build.fact_orders_with_grain
    dated = fact.join(dates, "purchase_date_key").select(*fact.columns, *MONTH).hint("rebalance", *MONTH)
    write_layer(spark, {"fact_orders_by_month": dated}, root, partition_by=MONTH)
    return read_layer(spark, root)["fact_orders_by_month"]


def fact_orders_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order fact stored by purchase month in a fresh folder, as read back."""
    return write_fact_by_month(spark, ShopBuild.open(spark, raw_dir), scratch_dir(spark, "fact-by-month"))


def _row_counts(fact: DataFrame, build: ShopBuild) -> DataFrame:
    """Rows of the fact, payments, items and reviews for every order key that any of them has."""
    counts = None
    for name, df in (("fact_rows", fact), ("payments", build.payments_by_order), ("items", build.trusted_items),
                     ("reviews", build.first_reviews)):
        rows = df.where(F.col("order_key").isNotNull()).groupBy("order_key").agg(F.count(F.lit(1)).alias(name))
        counts = rows if counts is None else counts.join(rows, "order_key", "full")
    return counts.na.fill(0)


def grain_differences(fact: DataFrame, build: ShopBuild) -> DataFrame:
    """Orders whose rows in the stored ``fact`` aren't their payments x items, with both numbers.

    An order that doesn't qualify for the fact (no known customer or no review) should
    have no row; a key that only the fact knows shows up as well.
    """
    buyers = build.trusted_orders.where(F.col("customer_key").isNotNull()).select("order_key", F.lit(True).alias("known"))
    counts = _row_counts(fact, build).join(buyers, "order_key", "left")
    qualifies = F.coalesce("known", F.lit(False)) & (F.col("reviews") > 0)
    expected = F.when(qualifies, F.col("payments") * F.col("items")).otherwise(0)
    return counts.withColumn("expected_rows", expected).where("fact_rows <> expected_rows").select(
        "order_key", "payments", "items", "expected_rows", "fact_rows")


def fact_orders_grain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the order fact and reconcile the stored rows with payments and items; no rows if all is well."""
    b = ShopBuild.open(spark, raw_dir)
    return grain_differences(stored(b.fact_orders_with_grain, "fact-orders"), b)


def missing_orders(fact: DataFrame, build: ShopBuild) -> DataFrame:
    """Orders without a row in ``fact``: what each lacks, and what was paid for it."""
    paid = build.payments_by_order.groupBy("order_key").agg(F.sum("payment_value").alias("paid"))
    orders = build.trusted_orders.select("order_key", "order_id", "order_status", F.col("customer_key").isNull().alias("no_customer"))
    counts = orders.join(_row_counts(fact, build), "order_key", "left").na.fill(0).where("fact_rows = 0")
    lacks = [(F.col(c) == 0).alias(f"no_{c[:-1]}") for c in ("payments", "items", "reviews")]
    return counts.join(paid, "order_key", "left").select(
        "order_key", "order_id", "order_status", "no_customer", *lacks,
        F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"))


def orders_missing_from_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The orders that the order fact leaves out."""
    b = ShopBuild.open(spark, raw_dir)
    return missing_orders(stored(b.fact_orders_with_grain.select("order_key"), "fact-orders"), b)


def item_sales(build: ShopBuild, sellers: DataFrame) -> DataFrame:
    """One row for each unit sold in a known order, with its own price; repeated rows count once.

    Products and sellers are looked up with measured broadcasts, so a best seller
    causes no skewed join.
    """
    units = keep_first(build.raw.items, ["order_id", "order_item_id"], "line_no").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    products = broadcast_if_small(build.products_keyed.select("product_id", "product_key"))
    orders = build.order_lookup.join(build.keyed_orders.select("order_key", "customer_key", "status_key", "purchase_date_key"), "order_key")
    found = (units.join(products, "product_id", "left")
             .join(broadcast_if_small(sellers.select("seller_id", "seller_key")), "seller_id", "left").join(orders, "order_id"))
    return found.select("order_key", "order_item_id", "product_key", "seller_key", "customer_key", "status_key",
                        "purchase_date_key", "price", "freight_value")


def fact_item_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the item-grain sales fact; the table as read back."""
    sellers = keyed_sellers(read_raw_table(spark, raw_dir, "shop_sellers"))
    return stored(item_sales(ShopBuild.read(spark, raw_dir), sellers), "fact_item_sales")
