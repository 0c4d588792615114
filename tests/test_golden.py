"""A hand-worked marketplace fixture: every expected key below was derived by hand.

The rows are made up for the test. Row position in each list is its line_no.
"""

from __future__ import annotations

import decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.plans import marts
from starforge.plans.build import ShopBuild
from starforge.sources.raw import RawTables, raw_schema
from starforge.sources import warehouse as W

D = decimal.Decimal

CUSTOMERS = [
    ("c1", "uB", "01001", "sao paulo", "SP"),
    ("c2", "uA", "13450", "santa barbara d'oeste", "SP"),
    ("c3", "uB", "20010", "rio de janeiro", "RJ"),
    ("c4", "uC", "30110", "belo horizonte", "MG"),
]
ORDERS = [
    ("oA", "c1", "delivered", "2018-01-02 10:00:00", "2018-01-02 11:00:00", "2018-01-03 10:00:00",
     "2018-01-05 12:00:00", "2018-01-10 00:00:00"),
    ("oB", "c2", "delivered", "2018-01-01 10:00:00", None, None, "2018-01-06 13:00:00", "2018-01-10 00:00:00"),
    ("oC", "c3", "canceled", "2018-01-02 09:30:15", None, "2018-01-04 08:00:00", None, "2018-01-10 00:00:00"),
    ("oD", "c4", "shipped", "2018-01-02 10:00:00", "2018-01-02 11:00:00", "2018-01-03 10:00:00", None,
     "2018-01-10 00:00:00"),
    ("oE", "c9", "delivered", "2018-01-02 10:00:00", "2018-01-02 11:00:00", "2018-01-03 10:00:00",
     "2018-01-05 12:00:00", "2018-01-10 00:00:00"),
]
PAYMENTS = [
    ("oA", "1", "credit_card", "3", "40.00"), ("oA", "2", "voucher", "1", "17.00"), ("oB", "1", "boleto", "1", "33.00"),
    ("oC", "1", "credit_card", "1", "12.00"), ("oD", "1", "boleto", "1", "12.00"), ("oE", "1", "boleto", "1", "12.00"),
    ("oZ", "1", "voucher", "1", "5.00"),
]
REVIEWS = [
    ("r1", "oA", "5", None, None, "2018-01-07 00:00:00", "2018-01-08 14:00:00"),
    ("r2", "oA", "1", "Ruim", "Atrasou", "2018-01-06 00:00:00", "2018-01-09 15:00:00"),
    ("r1", "oB", "4", None, "NA", "2018-01-07 00:00:00", "2018-01-08 14:00:00"),
    ("r3", "oC", "2", "Ok", 'disse "bom",\nmas cancelou', "2018-01-07 00:00:00", "2018-01-08 14:00:00"),
    ("r4", "oE", "3", None, None, "2018-01-07 00:00:00", "2018-01-08 14:00:00"),
]
PRODUCTS = [
    ("pX", "livros", "10", "100", "1", "500", "20", "5", "15"),
    ("pY", "moveis", "12", "80", "2", None, "30", "10", "20"),
    ("pZ", None, None, None, None, "200", "10", "2", "8"),
]
ITEMS = [
    ("oA", "1", "pX", "s1", "2018-01-03 16:00:00", "10.00", "2.00"),
    ("oA", "2", "pX", "s2", "2018-01-03 17:00:00", "11.00", "2.50"),
    ("oA", "3", "pZ", "s1", "2018-01-03 16:00:00", "30.00", "3.00"),
    ("oB", "1", "pZ", "s1", "2018-01-03 16:00:00", "30.00", "3.00"),
    ("oB", "2", "pY", "s1", "2018-01-11 18:00:00", "99.00", "9.00"),
    ("oC", "1", "pX", "s1", "2018-01-03 16:00:00", "10.00", "2.00"),
    ("oD", "1", "pX", "s1", "2018-01-03 16:00:00", "10.00", "2.00"),
    ("oE", "1", "pX", "s1", "2018-01-03 16:00:00", "10.00", "2.00"),
]


def _raw(spark, table, rows):
    names = [f.name for f in raw_schema(table).fields if f.name != "line_no"]
    text = spark.createDataFrame([(*r, i + 1) for i, r in enumerate(rows)],
                                 ", ".join(f"{n} string" for n in names) + ", line_no bigint")
    return text


@pytest.fixture(scope="module")
def build(spark):
    frames = {"shop_customers": _raw(spark, "shop_customers", CUSTOMERS), "shop_orders": _raw(spark, "shop_orders", ORDERS),
              "shop_payments": _raw(spark, "shop_payments", PAYMENTS), "shop_reviews": _raw(spark, "shop_reviews", REVIEWS),
              "shop_products": _raw(spark, "shop_products", PRODUCTS), "shop_order_items": _raw(spark, "shop_order_items", ITEMS)}
    return ShopBuild(RawTables.from_frames(frames))


def test_trusted_layer(build):
    cust = {r["customer_key"]: (r["customer_zip_code_prefix"], r["customer_city"]) for r in build.trusted_customers.collect()}
    assert cust == {1: ("01001", "sao paulo"), 2: ("13450", "santa barbara d'oeste"), 3: ("30110", "belo horizonte")}
    orders = {r["order_id"]: (r["order_key"], r["customer_key"]) for r in build.trusted_orders.collect()}
    assert orders == {"oA": (1, 1), "oB": (2, 2), "oC": (3, 1), "oD": (4, 3), "oE": (5, None)}
    pays = {r["payment_id"]: r["order_key"] for r in build.trusted_payments.collect()}
    assert pays == {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: None}
    revs = sorted((r["review_id"], r["review_score"], r["review_comment_message"]) for r in build.trusted_reviews.collect())
    assert [s for _, s, _ in revs] == [5, 4, 2, 3]
    assert revs[1][2] == "Sem Comentários"
    prods = {r["product_key"]: (r["product_category_name"], r["product_name_lenght"], r["product_photos_qty"])
             for r in build.trusted_products.collect()}
    assert prods == {1: ("livros", 10, 1), 2: ("outros", 0, 0)}
    items = {(r["order_key"], r["product_key"]): (r["quantity"], r["price"]) for r in build.trusted_items.collect()}
    assert len(items) == 6 and items[(1, 1)] == (2, D("10.00"))


def test_repaired_milestones(build):
    s = dt.datetime(1900, 12, 31)
    rep = {r["order_key"]: (r["order_approved_at"], r["order_delivered_carrier_date"], r["order_delivered_customer_date"])
           for r in build.repaired_orders.collect()}
    assert rep[2] == (dt.datetime(2018, 1, 1, 10), s, s)
    assert rep[3] == (s, s, s)
    assert rep[4] == (dt.datetime(2018, 1, 2, 11), dt.datetime(2018, 1, 3, 10), s)


def test_time_dimensions_keep_first_seen_order_and_gaps(build):
    dates = {r["date_key"]: (r["year"], r["month"], r["day"]) for r in build.dim_date.collect()}
    assert dates == {0: (2018, 1, 2), 1: (2018, 1, 1), 2: (1900, 12, 31), 3: (2018, 1, 3), 4: (2018, 1, 5),
                     5: (2018, 1, 10), 6: (2018, 1, 7), 7: (2018, 1, 8)}
    times = {r["time_key"]: (r["hour"], r["minute"], r["second"]) for r in build.dim_time.collect()}
    assert times == {0: (10, 0, 0), 2: (9, 30, 15), 3: (11, 0, 0), 4: (0, 0, 0), 6: (12, 0, 0), 8: (14, 0, 0),
                     10: (16, 0, 0)}


def test_small_dimensions(build):
    assert {r[0]: r[1] for r in build.dim_payment_type.collect()} == {1: "credit_card", 2: "voucher", 3: "boleto"}
    assert {r[0]: r[1] for r in build.dim_order_status.collect()} == {1: "delivered", 2: "canceled", 3: "shipped"}
    reviews = {r["review_key"]: (r["title"], r["message"]) for r in build.dim_review.collect()}
    assert reviews == {1: ("Sem Titulo", "Sem Comentários"), 2: ("Ok", 'disse "bom",\nmas cancelou')}


FACT = [
    (1, 1, 1, 1, 1, 0, 0, 0, 3, "40.00", 1, 3, "10.00", 2, "2.00"),
    (2, 1, 1, 1, 2, 0, 0, 0, 3, "40.00", 1, 3, "30.00", 1, "3.00"),
    (3, 1, 1, 2, 1, 0, 0, 0, 3, "17.00", 2, 1, "10.00", 2, "2.00"),
    (4, 1, 1, 2, 2, 0, 0, 0, 3, "17.00", 2, 1, "30.00", 1, "3.00"),
    (5, 1, 2, 3, 2, 1, 0, 1, 0, "33.00", 1, 1, "30.00", 1, "3.00"),
    (6, 2, 1, 1, 1, 0, 2, 2, 4, "12.00", 1, 1, "10.00", 1, "2.00"),
]


def _norm(row):
    return tuple(str(v) if isinstance(v, D) else v for v in row)


def test_fact_orders(build):
    got = sorted(_norm(tuple(r)) for r in build.fact_orders.collect())
    assert got == FACT
    total = build.fact_orders.agg(F.sum("payment_value")).first()[0]
    assert total == D("159.00")  # the fan-out double counts: these orders paid 102.00


def test_wide_fact_has_core_columns_equal(build):
    wide = build.fact_orders_wide
    core_cols = build.fact_orders.columns
    assert sorted(_norm(tuple(r)) for r in wide.select(*core_cols).collect()) == FACT
    assert len(wide.columns) == 27


def test_published_customer_text_loses_quotes(build, spark, scratch):
    result = {r["table_name"]: r for r in W.publish_files(spark, build.core_star(), scratch).collect()}
    assert all(r["violations"] == 0 for r in result.values())
    cities = {r["customer_key"]: r["city"] for r in W.read_published(spark, scratch)["dim_customer"].collect()}
    assert cities[2] == "santa barbara doeste"


def test_fanout_report_reads_the_fact_itself(build):
    fact = build.fact_orders_with_grain
    def report(rows):
        return {r["order_key"]: (r["fact_rows"], r["fact_payment_sum"], r["paid_total"], r["item_value"], r["inflation"])
                for r in marts.fanout_report(rows, build.payments_by_order, build.trusted_items).collect()}
    whole = {1: (4, D("114.00"), D("57.00"), D("50.00"), 2.0), 2: (1, D("33.00"), D("33.00"), D("30.00"), 1.0),
             3: (1, D("12.00"), D("12.00"), D("10.00"), 1.0)}
    assert report(fact) == whole
    # the key 1 stands for the first payment of 40.00 and the first item
    assert report(fact.where("fact_key <> 1")) == whole | {1: (3, D("74.00"), D("57.00"), D("50.00"), 74 / 57)}
