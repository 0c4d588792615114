"""Bad input must fail loudly or be reported; it must never multiply or drop rows silently."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.quality import ConstraintViolation
from starforge.plans.build import ShopBuild
from starforge.sources.raw import RAW_TABLES, RawTables, read_raw_table

from conftest import data_dir


def _raw_with(spark, **replace):
    frames = {t: read_raw_table(spark, data_dir("sf0.001"), t) for t in RAW_TABLES}
    frames.update(replace)
    return RawTables.from_frames(frames)


def _with_copy_of_first_row(df, change=None):
    first = df.orderBy("line_no").limit(1)
    if change:
        first = first.withColumns(change)
    return df.unionByName(first.withColumn("line_no", F.lit(10**9).cast("long")))


def test_repeated_order_id_fails(spark):
    orders = _with_copy_of_first_row(read_raw_table(spark, data_dir("sf0.001"), "shop_orders"))
    with pytest.raises(ConstraintViolation):
        ShopBuild(_raw_with(spark, shop_orders=orders)).trusted_orders


def test_repeated_customer_id_fails(spark):
    customers = _with_copy_of_first_row(read_raw_table(spark, data_dir("sf0.001"), "shop_customers"),
                                        {"customer_unique_id": F.lit("someone-else")})
    with pytest.raises(ConstraintViolation):
        ShopBuild(_raw_with(spark, shop_customers=customers)).trusted_orders
    with pytest.raises(ConstraintViolation):
        ShopBuild(_raw_with(spark, shop_customers=customers)).trusted_customers


def test_repeated_surviving_product_fails_but_removed_copy_does_not(spark):
    products = read_raw_table(spark, data_dir("sf0.001"), "shop_products")
    measured = products.where(F.col("product_weight_g").isNotNull() & F.col("product_length_cm").isNotNull()
                              & F.col("product_height_cm").isNotNull() & F.col("product_width_cm").isNotNull())
    with pytest.raises(ConstraintViolation):
        ShopBuild(_raw_with(spark, shop_products=_with_copy_of_first_row(measured))).trusted_products
    unmeasured_copy = _with_copy_of_first_row(measured, {"product_weight_g": F.lit(None).cast("double")})
    assert ShopBuild(_raw_with(spark, shop_products=unmeasured_copy)).trusted_products.count() == measured.count()


def test_null_person_is_one_person(spark):
    customers = read_raw_table(spark, data_dir("sf0.001"), "shop_customers")
    ids = [r[0] for r in customers.orderBy("line_no").limit(2).select("customer_id").collect()]
    nulled = customers.withColumn("customer_unique_id", F.when(F.col("customer_id").isin(ids), None)
                                  .otherwise(F.col("customer_unique_id")))
    walk = ShopBuild(_raw_with(spark, shop_customers=nulled)).customer_crosswalk
    keys = {r["customer_id"]: r["customer_key"] for r in walk.where(F.col("customer_id").isin(ids)).collect()}
    assert keys[ids[0]] == keys[ids[1]]


def test_null_payment_type_and_status_become_members(spark):
    pay = read_raw_table(spark, data_dir("sf0.001"), "shop_payments")
    pay = pay.withColumn("payment_type", F.when(F.col("line_no") % 5 == 0, F.lit("NA")).otherwise(F.col("payment_type")))
    b = ShopBuild(_raw_with(spark, shop_payments=pay))
    types = [r["payment_type"] for r in b.dim_payment_type.collect()]
    assert None in types
    assert b.keyed_payments.where(F.col("payment_type_key").isNull()).count() == 0
    assert b.keyed_payments.count() == pay.count()


def test_item_with_null_order_stays_out_of_the_fact(spark):
    items = read_raw_table(spark, data_dir("sf0.001"), "shop_order_items")
    items = items.withColumn("order_id", F.when(F.col("line_no") == 1, None).otherwise(F.col("order_id")))
    b = ShopBuild(_raw_with(spark, shop_order_items=items))
    assert b.trusted_items.where(F.col("order_key").isNull()).count() >= 1
    assert b.fact_orders.where(F.col("quantity").isNull()).count() == 0


def test_null_shipping_limit_adds_a_null_member(spark):
    items = read_raw_table(spark, data_dir("sf0.001"), "shop_order_items")
    items = items.withColumn("shipping_limit_date", F.lit(None).cast("timestamp_ntz"))
    b = ShopBuild(_raw_with(spark, shop_order_items=items))
    assert b.dim_time.where(F.col("hour").isNull()).count() == 1
    assert b.dim_date.where(F.col("year").isNull()).count() == 1
    assert b.keyed_items.where(F.col("ship_limit_time_key").isNull()).count() == 0


def test_keys_do_not_depend_on_partitioning(spark):
    base = ShopBuild.read(spark, data_dir("odd"))
    frames = {t: read_raw_table(spark, data_dir("odd"), t).repartition(17) for t in RAW_TABLES}
    shuffled = ShopBuild(RawTables.from_frames(frames))
    for name in ("trusted_payments", "trusted_items", "dim_time", "fact_orders"):
        a = getattr(base, name)
        assert a.exceptAll(getattr(shuffled, name)).count() == 0, name
