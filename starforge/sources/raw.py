"""The six raw marketplace extracts and their declared schemas.

Columns are bound by name and cast to the declared type, so a reordered or
wider extract reads the same and a wrong type fails instead of turning into
NULL. ``line_no`` is the row's position in its extract and defines "first".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_S, _I, _L, _D = StringType(), IntegerType(), LongType(), DoubleType()
_TS, _MONEY = TimestampNTZType(), DecimalType(18, 2)

# Declared columns of each raw extract, in extract order.
RAW_COLUMNS: dict[str, tuple[tuple[str, object], ...]] = {
    "shop_orders": (
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS), ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS), ("line_no", _L)),
    "shop_customers": (
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S), ("customer_city", _S),
        ("customer_state", _S), ("line_no", _L)),
    "shop_payments": (
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S), ("payment_installments", _I),
        ("payment_value", _MONEY), ("line_no", _L)),
    "shop_reviews": (
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
        ("line_no", _L)),
    "shop_products": (
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _D),
        ("product_description_lenght", _D), ("product_photos_qty", _D), ("product_weight_g", _D),
        ("product_length_cm", _D), ("product_height_cm", _D), ("product_width_cm", _D), ("line_no", _L)),
    "shop_order_items": (
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY), ("line_no", _L)),
}

RAW_TABLES = tuple(RAW_COLUMNS)  # the six extracts that the star is built from

RAW_COLUMNS["shop_sellers"] = (
    ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S), ("line_no", _L))


def raw_schema(table: str) -> StructType:
    return StructType([StructField(n, t, True) for n, t in RAW_COLUMNS[table]])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    schema = raw_schema(table)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, raw_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract ``{raw_dir}/{table}.{fmt}`` with its declared schema."""
    path = f"{raw_dir.rstrip('/')}/{table}.{fmt}"
    return conform(spark.read.format(fmt).load(path), table)


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts of one load, as lazily read DataFrames."""

    orders: DataFrame
    customers: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> "RawTables":
        return cls._of({t: read_raw_table(spark, raw_dir, t, fmt) for t in RAW_TABLES})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RawTables":
        """Raw tables from DataFrames of any column order or types, bound by name to the declared schema."""
        return cls._of({name: conform(frames[name], name) for name in RAW_TABLES})

    @classmethod
    def _of(cls, t: dict[str, DataFrame]) -> "RawTables":
        return cls(orders=t["shop_orders"], customers=t["shop_customers"], payments=t["shop_payments"],
                   reviews=t["shop_reviews"], products=t["shop_products"], items=t["shop_order_items"])

    def by_name(self) -> dict[str, DataFrame]:
        return {"shop_orders": self.orders, "shop_customers": self.customers,
                "shop_payments": self.payments, "shop_reviews": self.reviews,
                "shop_products": self.products, "shop_order_items": self.items}
