"""Raw extracts to the trusted layer: cleaned, deduplicated, integer-keyed.

Each function takes DataFrames and returns a lazy DataFrame, except that
gapless keys are fixed by a written table (see ``sequence_key``) and natural
keys are checked for repeats before they are used to re-key another table.
Every table keeps ``line_no``, so later steps can still tell which row came
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.functions.text import missing_or, null_if_token
from starforge.operators.keys import broadcast_if_small, remap_key
from starforge.operators.ordering import keep_first, sequence_key
from starforge.operators.quality import assert_unique

TITLE_DEFAULT = "Sem Titulo"           # review without a title
MESSAGE_DEFAULT = "Sem Comentários"    # review without a message
CATEGORY_DEFAULT = "outros"            # product without a category

PRODUCT_SIZES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
PRODUCT_COUNTS = ("product_name_lenght", "product_description_lenght", "product_photos_qty")


def persons(customers: DataFrame) -> DataFrame:
    """One row per person (``customer_unique_id``, NULL as one person).

    The address comes from the person's first customer row. A reseller that
    owns a large share of the rows is reduced on the map side by the top-1
    window before it is shuffled. Keys 1..n follow each person's first row.
    Keeps ``customer_unique_id`` for the crosswalk.
    """
    first = keep_first(customers, ["customer_unique_id"], "line_no")
    cleaned = first.select(
        "customer_unique_id",
        null_if_token("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        null_if_token("customer_city").alias("customer_city"),
        null_if_token("customer_state").alias("customer_state"),
        "line_no")
    return sequence_key(cleaned, ["line_no"], "customer_key")


def trusted_customers_table(persons_df: DataFrame) -> DataFrame:
    return persons_df.select("customer_key", "customer_zip_code_prefix", "customer_city",
                             "customer_state", "line_no")


def customer_crosswalk_table(customers: DataFrame, persons_df: DataFrame) -> DataFrame:
    """Every per-order customer id with its person key and whether it is the person's first row."""
    p = persons_df.select("customer_unique_id", "customer_key", F.col("line_no").alias("first_line_no"))
    joined = remap_key(customers.select("customer_id", "customer_unique_id", "line_no"), p,
                       [("customer_unique_id", "customer_unique_id")], ["customer_key", "first_line_no"])
    return joined.select("customer_id", "customer_key",
                         (F.col("line_no") == F.col("first_line_no")).alias("is_first"))


def clean_label(df: DataFrame, column: str) -> DataFrame:
    """The rows with texts that stand for a missing label set to NULL."""
    return df.withColumn(column, null_if_token(column))


def trusted_orders_table(orders: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every order, numbered in extract order, pointing at its person key."""
    look = crosswalk.select("customer_id", "customer_key")
    joined = remap_key(orders, look, [("customer_id", "customer_id")], ["customer_key"], null_safe=False)
    staged = joined.select(
        "order_id", "customer_key", null_if_token("order_status").alias("order_status"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date", "line_no")
    return sequence_key(staged, ["line_no"], "order_key")


def order_lookup(trusted_orders: DataFrame) -> DataFrame:
    return trusted_orders.select("order_id", "order_key")


def payments_by_order(payments: DataFrame, orders_look: DataFrame) -> DataFrame:
    """Every payment row (copies included) re-keyed to orders, before numbering.

    Steps that only need extract order (the fact, the type dimension) use
    ``line_no`` and skip the numbering.
    """
    staged = remap_key(clean_label(payments, "payment_type"), orders_look,
                       [("order_id", "order_id")], ["order_key"], null_safe=False)
    return staged.select("order_key", "payment_sequential", "payment_type", "payment_installments",
                         "payment_value", "line_no")


def trusted_payments_table(by_order: DataFrame) -> DataFrame:
    """Payments numbered 1..n in extract order; copies sharing a line_no take consecutive ids."""
    return sequence_key(by_order, ["line_no"], "payment_id")


def first_reviews(reviews: DataFrame, orders_look: DataFrame) -> DataFrame:
    """First review per order with default texts, re-keyed to orders, before numbering."""
    filled = reviews.withColumns({
        "review_comment_title": missing_or("review_comment_title", TITLE_DEFAULT),
        "review_comment_message": missing_or("review_comment_message", MESSAGE_DEFAULT),
    })
    first = keep_first(filled, ["order_id"], "line_no")
    keyed = remap_key(first, orders_look, [("order_id", "order_id")], ["order_key"], null_safe=False)
    return keyed.select("order_key", "review_score", "review_comment_title", "review_comment_message",
                        "review_creation_date", "review_answer_timestamp", "line_no")


def trusted_reviews_table(first: DataFrame) -> DataFrame:
    """Kept reviews renumbered 1..n in extract order."""
    return sequence_key(first, ["line_no"], "review_id")


def measured_products(products: DataFrame) -> DataFrame:
    """Products with defaults filled and unmeasured ones removed, before numbering."""
    filled = products.withColumns({
        "product_category_name": missing_or("product_category_name", CATEGORY_DEFAULT),
        **{c: F.coalesce(F.col(c), F.lit(0.0)) for c in PRODUCT_COUNTS},
    })
    return filled.dropna(how="any", subset=list(PRODUCT_SIZES))


def keyed_products(products: DataFrame) -> DataFrame:
    """Measured products numbered in extract order; keeps ``product_id`` for lookups.

    A repeated surviving ``product_id`` fails the job: it would multiply the
    items that look it up.
    """
    kept = measured_products(products)
    assert_unique(kept, ["product_id"], "shop_products")
    staged = kept.select("product_id", "product_category_name",
                         *[F.col(c).cast("bigint").alias(c) for c in PRODUCT_COUNTS + PRODUCT_SIZES],
                         "line_no")
    return sequence_key(staged, ["line_no"], "product_key")


def trusted_products_table(keyed: DataFrame) -> DataFrame:
    return keyed.drop("product_id")


def trusted_items_table(items: DataFrame, products_keyed: DataFrame, orders_look: DataFrame) -> DataFrame:
    """One row per (order, kept product) with its quantity and first row's values.

    Items of unknown or removed products are dropped by an inner join with
    the product key map, which is broadcast when its counted size allows
    (a best seller holding a tenth of the items then causes no skewed
    partition). The group aggregation combines on the map side, so repeated
    units and hot orders shrink before the shuffle.
    """
    look = broadcast_if_small(products_keyed.select("product_id", "product_key"))
    kept = items.join(look, "product_id", "inner")
    first = F.min(F.struct("line_no", "shipping_limit_date", "price", "freight_value"))
    grouped = kept.groupBy("order_id", "product_key").agg(
        F.count(F.lit(1)).alias("quantity"), first.alias("f"))
    keyed = remap_key(grouped, orders_look, [("order_id", "order_id")], ["order_key"], null_safe=False)
    return keyed.select("order_key", "product_key", F.col("f.shipping_limit_date").alias("shipping_limit_date"),
                        F.col("f.price").alias("price"), F.col("f.freight_value").alias("freight_value"),
                        "quantity", F.col("f.line_no").alias("line_no"))


def kept_item_rows(items: DataFrame, products: DataFrame) -> DataFrame:
    """Item rows whose product survives cleaning (no keys needed)."""
    kept = measured_products(products).select("product_id")
    return items.join(kept, "product_id", "left_semi")
