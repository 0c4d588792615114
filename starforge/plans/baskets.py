"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.sources.raw import read_raw_table

#: distinct products of one order that a task pairs with the others at once
PRODUCTS_PER_PART = 1_000


def products_bought_together(items: DataFrame, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """How many orders hold each pair of products, the smaller id as ``a``.

    Orders with one product have no pair and leave before the join. Products of
    a very large order are dealt into parts: each part meets the whole order in a
    task of its own, so an order of n products costs a task n x ``per_part`` pairs,
    not n x n. Pairs are counted where they arise before they are shuffled.
    """
    held = items.select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").count().where("count > 1").select(
        "order_id", F.ceil(F.col("count") / per_part).alias("parts"))
    held = held.join(sizes, "order_id")
    dealt = held.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("a"))
    whole = held.select("order_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                        F.col("product_id").alias("b"))
    return dealt.join(whole, ["order_id", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))


def top_companions(items: DataFrame, top: int = 5, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """For every product the ``top`` others that most orders hold with it; ties go to the smaller id.

    ``lift`` compares that with what chance would give if both were bought
    independently: above 1, they attract each other.
    """
    pairs = products_bought_together(items, per_part)
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    directed = pairs.select(F.explode(both).alias("pair"), "orders_together").select("pair.*", "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    ranked = directed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    held = items.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = items.select("order_id").distinct().count()
    ranked = ranked.join(orders, "product_id").join(
        orders.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders")), "other_product_id")
    lift = F.col("orders_together") * F.lit(float(total)) / (F.col("orders") * F.col("other_orders"))
    return ranked.select("product_id", "rank", "other_product_id", "orders_together", lift.alias("lift"))


def also_bought(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return top_companions(read_raw_table(spark, raw_dir, "shop_order_items"))
