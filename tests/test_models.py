"""Model quality on held-out data: later orders scored by a model trained on earlier ones."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from starforge.plans import models
from starforge.plans.build import ShopBuild

from conftest import data_dir
from test_golden import build


def test_low_review_classifier_auc(spark):
    b = ShopBuild.read(spark, data_dir("sf0.01"))
    scored = models.low_review_classifier(spark, data_dir("sf0.01"))
    labels = b.trusted_reviews.where(F.col("order_key").isNotNull()).select(
        "order_key", F.col("review_score").isin(1, 2).cast("double").alias("label"))
    joined = scored.join(labels, "order_key")
    assert scored.count() == joined.count() > 0
    assert scored.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(joined)
    assert auc >= 0.62, auc


def test_any_number_of_states_can_be_fitted(spark):
    data = spark.range(400).select(F.format_string("S%d", F.col("id") % 100).alias("state"),
                                   (F.col("id") % 7).cast("double").alias("units"),
                                   (F.col("id") % 100 == 3).cast("double").alias("label"))
    for trees in (GBTClassifier(maxIter=2), GBTRegressor(maxIter=2)):
        scored = models.state_pipeline(["units"], trees).fit(data).transform(data)
        assert scored.where((F.col("prediction") > 0.5) != (F.col("label") == 1)).count() == 0


def test_delivery_regressor_scores_every_open_order(spark):
    b = ShopBuild.read(spark, data_dir("sf0.01"))
    out = models.delivery_days_regressor(spark, data_dir("sf0.01"))
    open_orders = b.trusted_orders.where(F.col("order_delivered_customer_date").isNull()
                                         & ~F.col("order_status").isin("canceled", "unavailable"))
    assert out.count() == open_orders.count()
    assert out.where(F.col("predicted_days") < 0).count() == 0


def test_fitting_reads_order_facts_without_joining_them_again(build):
    b = build
    facts = models._order_facts(b, b.order_lookup.selectExpr("order_key", "1.0D sellers"))
    assert facts.count() == b.trusted_orders.count()
    assert "Join" not in facts._jdf.queryExecution().optimizedPlan().toString()
