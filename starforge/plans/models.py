"""Predictive models over the trusted layer, trained and scored with Spark MLlib.

Features are built per order with joins and aggregations on ``order_key``
(payments and items are reduced to one row per order before they meet),
so training data grows with the tables and stays distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions.temporal import days_between
from starforge.plans.build import ShopBuild
from starforge.session import stored
from starforge.sources.raw import read_raw_table

SPLIT_DATE = dt.datetime(2018, 4, 1)   # train before, score from this purchase time on


def _order_facts(b: ShopBuild, sellers: DataFrame) -> DataFrame:
    """Purchase-time and logistics facts per order (no review columns)."""
    o = b.trusted_orders
    pay = (b.payments_by_order.where(F.col("order_key").isNotNull()).groupBy("order_key")
           .agg(F.count(F.lit(1)).alias("n_payments"), F.max("payment_installments").alias("max_installments"),
                F.sum("payment_value").cast("double").alias("paid"),
                F.max(F.when(F.col("payment_type") == "voucher", 1.0).otherwise(0.0)).alias("uses_voucher"),
                F.max(F.when(F.col("payment_type") == "boleto", 1.0).otherwise(0.0)).alias("uses_boleto")))
    items = (b.trusted_items.where(F.col("order_key").isNotNull())
             .join(b.trusted_products.select("product_key", "product_weight_g", "product_photos_qty",
                                             "product_description_lenght"), "product_key", "left")
             .groupBy("order_key")
             .agg(F.sum("quantity").cast("double").alias("units"), F.count(F.lit(1)).cast("double").alias("products"),
                  F.sum(F.col("price") * F.col("quantity")).cast("double").alias("item_value"),
                  F.sum(F.col("freight_value") * F.col("quantity")).cast("double").alias("freight"),
                  F.sum(F.col("product_weight_g") * F.col("quantity")).cast("double").alias("weight"),
                  F.avg("product_photos_qty").cast("double").alias("photos"),
                  F.avg("product_description_lenght").cast("double").alias("description")))
    states = b.dim_customer.select("customer_key", F.coalesce("state", F.lit("?")).alias("state"))
    facts = (o.join(pay, "order_key", "left").join(items, "order_key", "left").join(sellers, "order_key", "left")
             .join(states, "customer_key", "left"))
    purchase, estimate = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    # fitting and scoring read the facts many times; the joins run once
    return stored(facts.select(
        "order_key", "order_status", purchase.alias("purchase"), "order_delivered_customer_date",
        F.coalesce(F.upper(F.trim("state")), F.lit("?")).alias("state"),
        days_between(estimate, purchase).alias("promised_days"),
        F.hour(purchase).cast("double").alias("hour"), F.dayofweek(purchase).cast("double").alias("weekday"),
        F.month(purchase).cast("double").alias("month"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in (
            "n_payments", "max_installments", "paid", "uses_voucher", "uses_boleto", "units", "products",
            "item_value", "freight", "weight", "photos", "description", "sellers")],
        F.when(F.col("order_approved_at").isNull(), 1.0).otherwise(0.0).alias("not_approved"),
    ), "order-facts")


def _sellers_per_order(b: ShopBuild, raw_items: DataFrame) -> DataFrame:
    look = b.order_lookup
    return (raw_items.groupBy("order_id").agg(F.countDistinct("seller_id").cast("double").alias("sellers"))
            .join(look, "order_id", "inner").select("order_key", "sellers"))


PURCHASE_FEATURES = ("promised_days", "hour", "weekday", "month", "n_payments", "max_installments", "paid",
                     "uses_voucher", "uses_boleto", "units", "products", "item_value", "freight", "weight",
                     "photos", "description", "sellers")


def state_pipeline(features: list[str], trees: Estimator) -> Pipeline:
    """``trees`` over numeric features and the state, one column for each state, so any number of them fits."""
    return Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_ix", outputCol="state_is"),
        VectorAssembler(inputCols=[*features, "state_is"], outputCol="features"),
        trees.setFeaturesCol("features").setLabelCol("label"),
    ])


def low_review_frame(b: ShopBuild, raw_items: DataFrame, seed: int = 7) -> DataFrame:
    """Probability that a reviewed order gets a score of 1 or 2.

    Logistics outcome features (delivered or not, days late, delivery
    time) join the purchase-time facts. Gradient-boosted trees are trained
    on orders bought before the split date and score the later ones.
    """
    facts = _order_facts(b, _sellers_per_order(b, raw_items))
    delivered = F.col("order_delivered_customer_date")
    facts = facts.select(
        "*",
        F.when(delivered.isNull(), 1.0).otherwise(0.0).alias("undelivered"),
        F.coalesce(days_between(delivered, F.col("purchase")), F.lit(-1.0)).alias("delivery_days"),
        F.coalesce(days_between(delivered, F.col("purchase")) - F.col("promised_days"), F.lit(0.0)).alias("days_late"),
        F.when(F.col("order_status") == "delivered", 0.0).otherwise(1.0).alias("not_delivered_status"),
    )
    reviews = b.first_reviews.where(F.col("order_key").isNotNull()).select(
        "order_key", F.when(F.col("review_score").isin(1, 2), 1.0).otherwise(0.0).alias("label"))
    data = stored(facts.join(reviews, "order_key", "inner"), "reviewed-orders")
    pipeline = state_pipeline([*PURCHASE_FEATURES, "not_approved", "undelivered", "delivery_days", "days_late",
                               "not_delivered_status"], GBTClassifier(maxIter=30, maxDepth=4, seed=seed))
    train = data.where(F.col("purchase") < F.lit(SPLIT_DATE))
    score = data.where(F.col("purchase") >= F.lit(SPLIT_DATE))
    model = pipeline.fit(train)
    return model.transform(score).select("order_key", vector_to_array("probability")[1].alias("p_low"))


def low_review_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = ShopBuild.read(spark, raw_dir)
    return low_review_frame(b, read_raw_table(spark, raw_dir, "shop_order_items"))


OPEN_EXCLUDED = ("canceled", "unavailable")


def delivery_days_frame(b: ShopBuild, raw_items: DataFrame, seed: int = 11) -> DataFrame:
    """Predicted days from purchase to delivery for orders not yet delivered.

    Trained on delivered orders with purchase-time facts only (promised
    days, basket, payment, weight, freight, state, calendar). Open orders
    are those without a delivery time whose status is not canceled or
    unavailable. Returns ``order_key, promised_days, predicted_days``.
    """
    facts = _order_facts(b, _sellers_per_order(b, raw_items))
    delivered = F.col("order_delivered_customer_date")
    label = days_between(delivered, F.col("purchase"))
    train = facts.where(delivered.isNotNull() & (label >= 0)).withColumn("label", label)
    open_orders = facts.where(delivered.isNull() & ~F.coalesce(F.col("order_status").isin(*OPEN_EXCLUDED),
                                                                 F.lit(False)))
    pipeline = state_pipeline([*PURCHASE_FEATURES], GBTRegressor(maxIter=30, maxDepth=5, seed=seed))
    model = pipeline.fit(train)
    return model.transform(open_orders).select(
        "order_key", "promised_days", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


def delivery_days_regressor(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = ShopBuild.read(spark, raw_dir)
    return delivery_days_frame(b, read_raw_table(spark, raw_dir, "shop_order_items"))
