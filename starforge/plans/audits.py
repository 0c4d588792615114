"""Profiles of the six raw extracts, used to size and check the cleaning rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators import profiling as P
from starforge.operators.cleaning import whole_number_columns
from starforge.operators.ordering import head_tail
from starforge.sources.raw import RAW_TABLES, read_raw_table

# Categorical raw columns whose value frequencies are profiled.
CATEGORICAL_COLUMNS = (
    ("shop_orders", "order_status"),
    ("shop_customers", "customer_state"),
    ("shop_payments", "payment_type"),
    ("shop_payments", "payment_installments"),
    ("shop_reviews", "review_score"),
    ("shop_products", "product_category_name"),
    ("shop_order_items", "order_item_id"),
)

# Key sets whose repeats are profiled.
KEY_SETS = (
    ("shop_orders", ("order_id",)),
    ("shop_customers", ("customer_id",)),
    ("shop_customers", ("customer_unique_id",)),
    ("shop_payments", ("order_id",)),
    ("shop_payments", ("order_id", "payment_sequential")),
    ("shop_reviews", ("order_id",)),
    ("shop_reviews", ("review_id",)),
    ("shop_products", ("product_id",)),
    ("shop_order_items", ("order_id", "product_id")),
    ("shop_order_items", ("order_id", "order_item_id")),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw_table(spark, raw_dir, t) for t in RAW_TABLES}


def raw_null_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULLs and missing-value tokens in every column of the six raw tables."""
    return _union([P.null_counts(df, t) for t, df in _raw(spark, raw_dir).items()])


def raw_column_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name, position, type and non-NULL count of every raw column."""
    return _union([P.column_summary(df, t) for t, df in _raw(spark, raw_dir).items()])


def raw_table_shapes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row and column counts of the six raw tables."""
    return _union([P.table_shape(df, t) for t, df in _raw(spark, raw_dir).items()])


def raw_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Frequency and rank of each value of the categorical raw columns."""
    raw = _raw(spark, raw_dir)
    counts = _union([P.value_counts(raw[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                     "value", "count")
                     for t, c in CATEGORICAL_COLUMNS])
    ranked = P.ranked_value_counts(counts, ["table_name", "column_name"])
    return ranked.select("table_name", "column_name", "value", "count", "rank")


def raw_duplicate_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct keys and repeated rows for each raw key set."""
    raw = _raw(spark, raw_dir)
    return _union([P.duplicate_summary(raw[t], list(keys)).select(
        F.lit(t).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "distinct_keys", "repeat_rows")
        for t, keys in KEY_SETS])


def payment_duplicate_surplus(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders paid in several rows, with the rows beyond the first."""
    return P.duplicate_surplus(read_raw_table(spark, raw_dir, "shop_payments"), "order_id")


def orders_head_tail(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` orders in extract order."""
    o = read_raw_table(spark, raw_dir, "shop_orders")
    cols = [c for c in o.columns if c != "line_no"]
    head = head_tail(o, n, "line_no", "head").select(F.lit("head").alias("end"), "line_no", *cols)
    tail = head_tail(o, n, "line_no", "tail").select(F.lit("tail").alias("end"), "line_no", *cols)
    return head.unionByName(tail)


def narrow_numeric_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each floating product column: are all values whole, and the integer type to store it as."""
    return whole_number_columns(read_raw_table(spark, raw_dir, "shop_products"))
