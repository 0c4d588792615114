"""Streaming order jobs: stopped and restarted, with late and repeated rows, they end as a batch run would."""

from __future__ import annotations

from pyspark.sql import functions as F

from starforge.operators.ordering import keep_first
from starforge.plans.incremental import apply_order_batch, read_order_table
from starforge.plans.build import ShopBuild
from starforge.sources.raw import read_raw_table
from starforge.streaming import orders as S

from conftest import data_dir


def _files(spark, n=6):
    """Files arrive in extract order (contiguous line_no ranges), then a re-delivery of some rows."""
    orders = read_raw_table(spark, data_dir("odd"), "shop_orders")
    hi = orders.agg(F.max("line_no")).first()[0] + 1
    step = hi // n + 1
    parts = [orders.where((F.col("line_no") >= i * step) & (F.col("line_no") < (i + 1) * step)) for i in range(n)]
    parts.append(orders.where(F.col("line_no") % 41 == 0))
    return orders, parts


def _run_twice(spark, scratch, start):
    orders, parts = _files(spark)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for i, p in enumerate(parts[:3]):
        p.write.parquet(f"{src}/a{i}")
    start(spark, f"{src}/a*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    for i, p in enumerate(parts[3:], start=3):
        p.write.parquet(f"{src}/a{i}")
    start(spark, f"{src}/a*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    # a third start finds nothing new and changes nothing
    start(spark, f"{src}/a*", out, ckpt).awaitTermination()
    return orders, out


def test_landing_equals_first_row_per_order(spark, scratch):
    orders, out = _run_twice(spark, scratch, S.start_order_landing)
    landed = S.landed_orders(spark, out)
    expected = keep_first(orders, ["order_id"], "line_no")
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0


def test_daily_counts_equal_batch_counts(spark, scratch):
    orders, out = _run_twice(spark, scratch, S.start_daily_order_counts)
    got = S.daily_order_counts(spark, out)
    expected = orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == "delivered").alias("delivered"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_daily_counts_include_orders_that_arrive_a_year_late(spark, scratch):
    orders = read_raw_table(spark, data_dir("odd"), "shop_orders").where("order_purchase_timestamp is not null")
    old = F.col("order_purchase_timestamp") < F.lit("2017-09-01").cast("timestamp_ntz")
    for name, part in (("a", orders.where(~old)), ("b", orders.where(old))):
        part.coalesce(1).write.parquet(f"{scratch}/in/{name}")
        S.start_daily_order_counts(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    expected = orders.dropDuplicates(["order_id"]).groupBy(F.to_date("order_purchase_timestamp").alias("day")).count()
    got = S.daily_order_counts(spark, f"{scratch}/out").select(F.col("purchase_date").alias("day"), "orders")
    assert orders.where(old).count() > 0
    assert sorted(got.collect()) == sorted(expected.collect())


def test_incremental_upsert_equals_full_build(spark, scratch):
    b = ShopBuild.read(spark, data_dir("odd"))
    orders = read_raw_table(spark, data_dir("odd"), "shop_orders")
    cuts = [0, 100, 1500, 1501, 10**9]
    for i in range(len(cuts) - 1):
        batch = orders.where((F.col("line_no") >= cuts[i]) & (F.col("line_no") < cuts[i + 1]))
        assert apply_order_batch(spark, scratch, batch, f"b{i}", b.customer_crosswalk)
        assert not apply_order_batch(spark, scratch, batch, f"b{i}", b.customer_crosswalk)
    # the same rows sent again under a new batch id insert nothing
    apply_order_batch(spark, scratch, orders.where(F.col("line_no") < 200), "again", b.customer_crosswalk)
    got = read_order_table(spark, scratch)
    want = b.trusted_orders.select("order_key", "order_id", "customer_key", "order_status", "line_no")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
