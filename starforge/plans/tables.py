"""Each trusted and refined table as a job over a folder of raw extracts.

Every function takes a session and the folder holding the six raw extracts
(``shop_*.parquet``). The tables of the trusted layer and the star are written to
storage and returned as read back; the steps between them are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import refined as R
from starforge.plans.build import ShopBuild
from starforge.session import stored
from starforge.sources.raw import read_raw_table


def trusted_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per person with the address of their first customer row."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_customers, "trusted_customers")


def customer_crosswalk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every per-order customer id with its person key."""
    return ShopBuild.read(spark, raw_dir).customer_crosswalk


def trusted_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every order with an integer order key and its person's customer key."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_orders, "trusted_orders")


def trusted_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every payment row numbered in extract order, re-keyed to orders."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_payments, "trusted_payments")


def trusted_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First review per order with default texts, renumbered, re-keyed to orders."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_reviews, "trusted_reviews")


def trusted_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measured products with defaults filled, numbered in extract order."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_products, "trusted_products")


def trusted_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order and kept product with its quantity."""
    return stored(ShopBuild.read(spark, raw_dir).trusted_items, "trusted_items")


def repair_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw orders with missing milestones filled (see ``refined.repair_milestones``)."""
    orders = read_raw_table(spark, raw_dir, "shop_orders").drop("customer_id")
    return R.repair_milestones(orders)


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dates seen in eight timestamp columns, keyed 0.. by first appearance (not chronological)."""
    return stored(ShopBuild.read(spark, raw_dir).dim_date, "dim_date")


def dim_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Times of day keyed by the number of their first full timestamp; keys have gaps."""
    return stored(ShopBuild.read(spark, raw_dir).dim_time, "dim_time")


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One address per person key."""
    return stored(ShopBuild.read(spark, raw_dir).dim_customer, "dim_customer")


def dim_payment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment types numbered 1.. by first appearance; NULL is a member."""
    return stored(ShopBuild.read(spark, raw_dir).dim_payment_type, "dim_payment_type")


def dim_order_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact order statuses numbered 1.. by first appearance; NULL is a member."""
    return stored(ShopBuild.read(spark, raw_dir).dim_order_status, "dim_order_status")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product key and category."""
    return stored(ShopBuild.read(spark, raw_dir).dim_product, "dim_product")


def dim_product_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product key, category, photo count, weight and package sizes."""
    return stored(ShopBuild.read(spark, raw_dir).dim_product_wide, "dim_product_wide")


def dim_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (title, message) pairs numbered 1.. by first appearance."""
    return stored(ShopBuild.read(spark, raw_dir).dim_review, "dim_review")


def keyed_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with the type key and measures named for the fact."""
    return ShopBuild.read(spark, raw_dir).keyed_payments


def keyed_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with date and time keys of four milestones, the estimate's date key and the status key."""
    return ShopBuild.read(spark, raw_dir).keyed_orders


def keyed_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trusted items with the shipping deadline's date and time keys."""
    return ShopBuild.read(spark, raw_dir).keyed_items


def keyed_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trusted reviews with the text key, creation date and time keys and the answer's time key."""
    return ShopBuild.read(spark, raw_dir).keyed_reviews


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 15-column order fact: payments x items of each reviewed order with a known customer."""
    return stored(ShopBuild.read(spark, raw_dir).fact_orders, "fact_orders")


def fact_orders_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same fact rows with logistics and review keys (27 columns)."""
    return stored(ShopBuild.read(spark, raw_dir).fact_orders_wide, "fact_orders_wide")
