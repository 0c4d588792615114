"""Hot keys: one key holding a third of the rows must neither break results nor land in one task."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.operators.ordering import sequence_key
from starforge.plans import star_sql
from starforge.sources.raw import RAW_TABLES, read_raw_table
from starforge.plans.build import ShopBuild
from starforge.sources.raw import RawTables

from conftest import data_dir
from oracle import assert_same


def test_hot_leading_value_is_split_across_partitions(spark):
    n = 3000
    rows = [(0 if i % 3 == 0 else i, i) for i in range(n)]  # a third of the rows share leading value 0
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = sequence_key(df, ["a", "b"], "k")
        spread = keyed.where("a = 0").select(F.spark_partition_id().alias("p")).distinct().count()
        got = [(r["k"], r["a"], r["b"]) for r in keyed.orderBy("k").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread > 1
    assert got == [(i + 1, a, b) for i, (a, b) in enumerate(sorted(rows))]


def test_reseller_and_best_seller_skew(spark, scratch):
    """A made-up reseller owns a third of the customer rows and one product a third of the items."""
    src = data_dir("sf0.001")
    frames = {t: read_raw_table(spark, src, t) for t in RAW_TABLES}
    c = frames["shop_customers"]
    frames["shop_customers"] = c.withColumn(
        "customer_unique_id", F.when(F.col("line_no") % 3 == 0, F.lit("reseller")).otherwise(F.col("customer_unique_id")))
    hot = frames["shop_products"].orderBy("line_no").select("product_id").first()[0]
    i = frames["shop_order_items"]
    frames["shop_order_items"] = i.withColumn(
        "product_id", F.when(F.col("line_no") % 3 == 0, F.lit(hot)).otherwise(F.col("product_id")))
    for t, df in frames.items():
        df.write.parquet(os.path.join(scratch, f"{t}.parquet"))
    b = ShopBuild(RawTables.read(spark, scratch))
    for name in ("trusted_customers", "trusted_orders", "trusted_items", "fact_orders"):
        assert_same(getattr(b, name), getattr(star_sql, name.upper() + "_SQL"), scratch)
    plan = b.trusted_items._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
