"""One build of the marketplace star from one set of raw extracts.

``ShopBuild`` holds the raw tables and builds each trusted and refined
table at most once per build, on first use. Tables that fix keys are
checkpointed as they are built, so later steps read them instead of
re-running their lineage. Key checks (repeated ``order_id``,
``customer_id`` or surviving ``product_id``) run before those keys are
used to re-key other tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.quality import assert_unique
from starforge.plans import refined as R
from starforge.plans import trusted as T
from starforge.session import pin
from starforge.sources.layers import read_layer, read_manifest
from starforge.sources.raw import RawTables


class ShopBuild:
    def __init__(self, raw: RawTables | None):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> "ShopBuild":
        return cls(RawTables.read(spark, raw_dir, fmt))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ShopBuild":
        """A build over ``path``: a committed trusted layer if one is there, else raw extracts.

        Reports and models run on either; on a committed layer they reuse its
        keys instead of numbering the raw rows again.
        """
        if read_manifest(spark, path) is not None:
            return cls.from_trusted(read_layer(spark, path))
        return cls.read(spark, path)

    @classmethod
    def from_trusted(cls, trusted: dict[str, DataFrame]) -> "ShopBuild":
        """A build whose trusted layer is already written (keys fixed); only refined tables are built."""
        b = cls(None)
        for name in ("customers", "orders", "payments", "reviews", "products", "items"):
            b.__dict__[f"trusted_{name}"] = trusted[name]
        b.__dict__["payments_by_order"] = trusted["payments"]
        b.__dict__["first_reviews"] = trusted["reviews"]
        return b

    @property
    def spark(self) -> SparkSession:
        return (self.raw.orders if self.raw is not None else self.trusted_orders).sparkSession

    # trusted layer

    @cached_property
    def persons(self) -> DataFrame:
        assert_unique(self.raw.customers, ["customer_id"], "shop_customers")
        return T.persons(self.raw.customers)

    @cached_property
    def trusted_customers(self) -> DataFrame:
        return T.trusted_customers_table(self.persons)

    @cached_property
    def customer_crosswalk(self) -> DataFrame:
        return T.customer_crosswalk_table(self.raw.customers, self.persons)

    @cached_property
    def trusted_orders(self) -> DataFrame:
        assert_unique(self.raw.orders, ["order_id"], "shop_orders")
        return T.trusted_orders_table(self.raw.orders, self.customer_crosswalk)

    @cached_property
    def order_lookup(self) -> DataFrame:
        return T.order_lookup(self.trusted_orders)

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return T.payments_by_order(self.raw.payments, self.order_lookup)

    @cached_property
    def trusted_payments(self) -> DataFrame:
        return T.trusted_payments_table(self.payments_by_order)

    @cached_property
    def first_reviews(self) -> DataFrame:
        # read by the time dimensions, the fact and the review dimension
        return pin(T.first_reviews(self.raw.reviews, self.order_lookup))

    @cached_property
    def trusted_reviews(self) -> DataFrame:
        return T.trusted_reviews_table(self.first_reviews)

    @cached_property
    def products_keyed(self) -> DataFrame:
        return T.keyed_products(self.raw.products)

    @cached_property
    def trusted_products(self) -> DataFrame:
        return T.trusted_products_table(self.products_keyed)

    @cached_property
    def trusted_items(self) -> DataFrame:
        # the largest table's aggregate, read by the time dimensions and the fact
        return pin(T.trusted_items_table(self.raw.items, self.products_keyed, self.order_lookup))

    def trusted_layer(self) -> dict[str, DataFrame]:
        return {"customers": self.trusted_customers, "orders": self.trusted_orders,
                "payments": self.trusted_payments, "reviews": self.trusted_reviews,
                "products": self.trusted_products, "items": self.trusted_items}

    # refined layer

    @cached_property
    def repaired_orders(self) -> DataFrame:
        return R.repair_milestones(self.trusted_orders)

    @cached_property
    def numbered_timestamps(self) -> DataFrame:
        firsts = R.timestamp_first_positions(self.repaired_orders, self.first_reviews, self.trusted_items)
        return R.numbered_timestamps(firsts)

    @cached_property
    def dim_date_full(self) -> DataFrame:
        return R.dim_date_members(self.numbered_timestamps)

    @cached_property
    def dim_time_full(self) -> DataFrame:
        dim = R.dim_time_members(self.numbered_timestamps)
        # at most 86,401 rows: cheap to pin so that every lookup reads it, not its lineage
        return pin(dim)

    @cached_property
    def lookup_dates(self) -> DataFrame:
        return R.lookup_date_dim(self.dim_date_full)

    @cached_property
    def lookup_times(self) -> DataFrame:
        return R.lookup_time_dim(self.dim_time_full)

    @cached_property
    def dim_date(self) -> DataFrame:
        return R.public_dim_date(self.dim_date_full)

    @cached_property
    def dim_time(self) -> DataFrame:
        return R.public_dim_time(self.dim_time_full)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.trusted_customers.select(
            "customer_key", F.col("customer_zip_code_prefix").alias("zip_prefix"),
            F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        # every payment row reaches the trusted table, so the raw one holds the same labels
        rows = T.clean_label(self.raw.payments, "payment_type") if self.raw else self.trusted_payments
        return R.first_seen_dimension(rows, ["payment_type"], "payment_type_key")

    @cached_property
    def dim_order_status(self) -> DataFrame:
        rows = T.clean_label(self.raw.orders, "order_status") if self.raw else self.trusted_orders
        return R.first_seen_dimension(rows, ["order_status"], "status_key", ["status"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.trusted_products.select("product_key", F.col("product_category_name").alias("category"))

    @cached_property
    def dim_product_wide(self) -> DataFrame:
        p = self.trusted_products
        return p.select("product_key", F.col("product_category_name").alias("category"),
                        F.col("product_photos_qty").alias("photos_qty"),
                        F.col("product_weight_g").alias("weight_g"),
                        F.col("product_length_cm").alias("length_cm"),
                        F.col("product_height_cm").alias("height_cm"),
                        F.col("product_width_cm").alias("width_cm"))

    @cached_property
    def dim_review(self) -> DataFrame:
        return R.first_seen_dimension(self.first_reviews, ["review_comment_title", "review_comment_message"],
                                      "review_key", ["title", "message"])

    @cached_property
    def keyed_payments(self) -> DataFrame:
        return R.keyed_payments_table(self.trusted_payments, self.dim_payment_type)

    @cached_property
    def keyed_orders(self) -> DataFrame:
        return R.keyed_orders_table(self.repaired_orders, self.lookup_dates, self.lookup_times,
                                    self.dim_order_status)

    @cached_property
    def keyed_items(self) -> DataFrame:
        return R.keyed_items_table(self.trusted_items, self.lookup_dates, self.lookup_times)

    @cached_property
    def keyed_reviews(self) -> DataFrame:
        return R.keyed_reviews_table(self.trusted_reviews, self.dim_review, self.lookup_dates, self.lookup_times)

    @cached_property
    def reviews_for_fact(self) -> DataFrame:
        """Keyed reviews without renumbering: the fact joins them on ``order_key`` only."""
        return R.keyed_reviews_table(self.first_reviews.withColumn("review_id", F.col("line_no")), self.dim_review,
                                     self.lookup_dates, self.lookup_times)

    @cached_property
    def fact_sizes(self) -> DataFrame:
        return R.fact_sizes(self.keyed_orders, self.keyed_payments, self.keyed_items, self.first_reviews)

    @cached_property
    def fact_orders_with_grain(self) -> DataFrame:
        return R.fact_orders_table(self.fact_sizes, self.keyed_payments, self.keyed_items, keep_grain=True)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.fact_orders_with_grain.drop("order_key", "payment_id")

    @cached_property
    def fact_orders_wide(self) -> DataFrame:
        sizes = R.fact_sizes(self.keyed_orders, self.keyed_payments, self.keyed_items, self.first_reviews,
                             self.reviews_for_fact)
        return R.fact_orders_table(sizes, self.keyed_payments, self.keyed_items, wide=True)

    def core_star(self) -> dict[str, DataFrame]:
        return {"dim_customer": self.dim_customer, "dim_order_status": self.dim_order_status,
                "dim_product": self.dim_product, "dim_payment_type": self.dim_payment_type,
                "dim_date": self.dim_date, "dim_time": self.dim_time, "fact_orders": self.fact_orders}

    def wide_star(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_time": self.dim_time, "dim_customer": self.dim_customer,
                "dim_order_status": self.dim_order_status, "dim_payment_type": self.dim_payment_type,
                "dim_product_wide": self.dim_product_wide, "dim_review": self.dim_review,
                "fact_orders_wide": self.fact_orders_wide}
