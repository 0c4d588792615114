"""Each table and mart against the reference SQL of the same name, run by DuckDB.

Runs on the smallest scale and on the odd copy of the tables (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from starforge.plans import (audits, audits_sql, baskets, dimensions, facts, marts, marts_sql, quarantine, redelivery, reports,
                             star_sql, tables)
from starforge.plans.build import ShopBuild

from conftest import data_dir
from oracle import assert_same

STAR = ["trusted_customers", "customer_crosswalk", "trusted_orders", "trusted_payments", "trusted_reviews",
        "trusted_products", "trusted_items", "dim_date", "dim_time", "dim_customer", "dim_payment_type",
        "dim_order_status", "dim_product", "dim_product_wide", "dim_review", "keyed_payments", "keyed_orders",
        "keyed_items", "keyed_reviews", "fact_orders", "fact_orders_wide"]

MARTS = ["monthly_orders", "delivery_delay_by_state", "review_score_by_lateness", "category_revenue",
         "top_products_by_units", "repeat_customer_rate", "review_response_time", "paid_by_type_and_status",
         "fanout_audit", "publish_text_cleanup", "orphan_items", "order_items_lookup", "milestone_null_patterns", "seller_performance",
         "customer_order_history", "cohort_retention", "complaint_words"]

AUDITS = ["raw_null_counts", "raw_column_summary", "raw_table_shapes", "raw_value_counts", "raw_duplicate_summary",
          "payment_duplicate_surplus", "orders_head_tail", "narrow_numeric_types"]

_BUILDS: dict[str, ShopBuild] = {}


def _build(spark, name):
    if name not in _BUILDS:
        _BUILDS[name] = ShopBuild.read(spark, data_dir(name))
    return _BUILDS[name]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", STAR)
def test_star_table(spark, scale, name):
    df = getattr(_build(spark, scale), name)
    assert_same(df, getattr(star_sql, name.upper() + "_SQL"), data_dir(scale))


def test_repair_milestones(spark):
    assert_same(tables.repair_milestones(spark, data_dir("odd")), star_sql.REPAIR_MILESTONES_SQL, data_dir("odd"))


@pytest.mark.parametrize("name", MARTS)
def test_mart(spark, name):
    assert_same(getattr(marts, name)(spark, data_dir("odd")), getattr(marts_sql, name.upper() + "_SQL"),
                data_dir("odd"))


@pytest.mark.parametrize("name", AUDITS)
def test_audit(spark, name):
    assert_same(getattr(audits, name)(spark, data_dir("odd")), getattr(audits_sql, name.upper() + "_SQL"),
                data_dir("odd"))


@pytest.mark.parametrize("job", [dimensions.customer_address_history, dimensions.location_dimension, dimensions.seller_dimension,
                                 facts.fact_orders_by_month, facts.orders_missing_from_fact, facts.fact_item_sales])
def test_dimension_or_fact(spark, job):
    assert_same(job(spark, data_dir("odd")), getattr(star_sql, job.__name__.upper() + "_SQL"), data_dir("odd"))


@pytest.mark.parametrize("job", [baskets.also_bought, redelivery.mark_redelivered_rows, reports.rfm_scores, reports.sales_cube,
                                 reports.unfinished_orders_by_day, quarantine.publish_with_quarantine])
def test_report(spark, job):
    assert_same(job(spark, data_dir("odd")), getattr(marts_sql, job.__name__.upper() + "_SQL"), data_dir("odd"))
