"""The stored order fact by month, and its reconciliation with payments and items."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans import facts
from starforge.session import pin

from test_golden import build  # the hand-worked fixture


@pytest.fixture(scope="module")
def fact(build):
    return pin(build.fact_orders_with_grain)


def test_month_filters_read_only_their_months_and_a_rerun_replaces_the_table(spark, build, fact, scratch):
    facts.write_fact_by_month(spark, build, scratch)
    table = facts.write_fact_by_month(spark, build, scratch)
    assert table.columns[-4:] == ["order_key", "payment_id", "purchase_year", "purchase_month"]
    assert table.drop(*facts.MONTH).exceptAll(fact).isEmpty() and table.count() == fact.count() > 0
    plan = table.where("purchase_year = 2018 and purchase_month = 2")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(purchase_year" in plan
    assert table.where("purchase_month = 1").count() == table.count()  # all made-up orders are of January


def test_rows_removed_repeated_or_added_by_hand_show_up(spark, build, fact):
    assert facts.grain_differences(fact, build).isEmpty()
    # order 1 has 2 payments and 2 products, order 3 one of each; order 4 has no review; order 99 doesn't exist
    one = fact.where("order_key = 3")
    tampered = (fact.where("order_key <> 1 or payment_id <> 1").unionByName(one)
                .unionByName(one.withColumn("order_key", F.lit(4).cast("bigint"))).unionByName(one.withColumn("order_key", F.lit(99).cast("bigint"))))
    assert sorted(map(tuple, facts.grain_differences(tampered, build).collect())) == [
        (1, 2, 2, 4, 2), (3, 1, 1, 1, 2), (4, 1, 1, 0, 1), (99, 0, 0, 0, 1)]


def test_missing_orders_say_what_they_lack(build, fact):
    found = {r["order_id"]: (r["no_customer"], r["no_payment"], r["no_item"], r["no_review"], str(r["paid"]))
             for r in facts.missing_orders(fact, build).collect()}
    assert found == {"oD": (False, False, False, True, "12.00"), "oE": (True, False, False, False, "12.00")}
