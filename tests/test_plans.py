"""Physical-plan shape: no Python evaluation, no Cartesian product, no single-task window over a table."""

from __future__ import annotations

import pytest

from starforge.plans import marts, tables
from starforge.plans.build import ShopBuild

from conftest import data_dir

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark):
    return ShopBuild.read(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("name", ["trusted_items", "dim_time", "keyed_orders", "fact_orders", "fact_orders_wide",
                                  "keyed_reviews"])
def test_star_plans(build, name):
    plan = _plan(getattr(build, name))
    for node in BANNED:
        assert node not in plan, (name, node)
    assert "SinglePartition" not in plan, name


def test_fact_grain_puts_semi_joins_before_the_fan_out(build):
    plan = _plan(build.fact_sizes)
    assert "LeftSemi" in plan


def test_the_fan_out_is_numbered_without_sorting_it_as_a_whole(build):
    assert "rangepartitioning" not in _plan(build.fact_orders)


def test_marts_stay_in_the_jvm(spark):
    for fn in (marts.monthly_orders, marts.category_revenue, marts.delivery_delay_by_state):
        plan = _plan(fn(spark, data_dir("sf0.001")))
        for node in BANNED:
            assert node not in plan


def test_scans_prune_columns(spark):
    df = marts.approx_distinct_buyers_by_state(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "customer_city" not in plan and "customer_zip_code_prefix" not in plan


def test_keep_first_is_a_partial_top1_before_the_shuffle(spark):
    from starforge.operators.ordering import keep_first
    from starforge.sources.raw import read_raw_table
    c = read_raw_table(spark, data_dir("sf0.001"), "shop_customers")
    plan = _plan(keep_first(c, ["customer_unique_id"], "line_no"))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_item_grouping_combines_before_the_shuffle(build):
    from starforge.plans.trusted import trusted_items_table
    plan = _plan(trusted_items_table(build.raw.items, build.products_keyed, build.order_lookup))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_count" in plan[exchange:] and "partial_min" in plan[exchange:]


def test_table_jobs_leave_their_table_on_storage(spark):
    table = tables.dim_payment_type(spark, data_dir("sf0.001"))
    again = spark.read.parquet("/".join(table.inputFiles()[0].split("/")[:-1]))
    assert again.exceptAll(table).isEmpty() and again.count() == table.count() > 0
