"""Rows that an extract delivers more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.ordering import copy_numbers, keep_first
from starforge.session import stored
from starforge.sources.raw import read_raw_table

#: extracts that may repeat rows; copies share their ``line_no``
REPEATING = ("shop_payments", "shop_reviews", "shop_order_items")


def marked_copies(table: DataFrame) -> DataFrame:
    """Each row's ``line_no``, its number among the copies and whether it repeats an earlier one."""
    rows = table.select("line_no", F.monotonically_increasing_id().alias("row"))
    return copy_numbers(rows, ["line_no"], "row").select("line_no", "copy_no", (F.col("copy_no") > 1).alias("is_repeat"))


def write_without_repeats(table: DataFrame, name: str) -> DataFrame:
    """Write one row of each ``line_no``; the table as read back."""
    return stored(keep_first(table, ["line_no"], "line_no"), f"{name}-once")


def mark_redelivered_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write payments, reviews and items without repeated rows, and return which rows were repeats."""
    marked = []
    for name in REPEATING:
        table = read_raw_table(spark, raw_dir, name)
        write_without_repeats(table, name)
        marked.append(marked_copies(table).select(F.lit(name).alias("table_name"), "line_no", "copy_no", "is_repeat"))
    return reduce(DataFrame.unionByName, marked)
