"""The fact kept by deliveries equals a full build after each of them, wherever the extracts are cut."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starforge.plans import refresh
from starforge.sources.raw import RAW_TABLES

from test_golden import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS

ROWS = dict(zip(("shop_customers", "shop_orders", "shop_payments", "shop_reviews", "shop_products", "shop_order_items"),
                (CUSTOMERS, ORDERS, PAYMENTS, REVIEWS, PRODUCTS, ITEMS)))


def frames(spark, cuts: dict[str, tuple[int, int]]):
    from starforge.sources.raw import conform
    from test_golden import _raw
    return {t: conform(_raw(spark, t, ROWS[t]), t).where(F.col("line_no").between(a + 1, b)) for t, (a, b) in cuts.items()}


def full_build(upto: dict[str, int]) -> list[tuple]:
    """The fact over the first rows of each extract, row by row."""
    rows = {t: ROWS[t][:n] for t, n in upto.items()}
    persons = list(dict.fromkeys(c[1] for c in rows["shop_customers"]))
    person_of = {c[0]: persons.index(c[1]) + 1 for c in rows["shop_customers"]}
    products = [p[0] for p in rows["shop_products"] if None not in p[5:9]]
    fact = []
    for order_key, order in enumerate(rows["shop_orders"], 1):
        if order[1] not in person_of or order[0] not in {r[1] for r in rows["shop_reviews"]}:
            continue
        for payment_id, payment in enumerate(rows["shop_payments"], 1):
            for product_key, product in enumerate(products, 1):
                units = [i for i in rows["shop_order_items"] if i[0] == order[0] and i[2] == product]
                if payment[0] == order[0] and units:
                    fact.append((order_key, payment_id, product_key, person_of[order[1]], order[2], order[3], payment[4],
                                 units[0][5], len(units), units[0][6]))
    return sorted(fact)


@pytest.mark.parametrize("seed", [1, 2])
def test_fact_equals_a_full_build_after_every_delivery(spark, scratch, seed):
    draw = random.Random(seed)
    cuts = {t: sorted(draw.randint(0, len(ROWS[t])) for _ in range(2)) for t in RAW_TABLES}
    before = dict.fromkeys(RAW_TABLES, 0)
    for i in range(3):
        upto = {t: cuts[t][i] if i < 2 else len(ROWS[t]) for t in RAW_TABLES}
        delivery = frames(spark, {t: (before[t], upto[t]) for t in RAW_TABLES})
        assert refresh.apply_delivery(spark, scratch, delivery, orders_per_block=2) == (upto != before)
        assert not refresh.apply_delivery(spark, scratch, delivery)
        found = [tuple(str(v) if not isinstance(v, int) else v for v in r) for r in refresh.read_fact(spark, scratch).collect()]
        assert sorted(found) == full_build(upto)
        before = upto


def test_other_blocks_keep_their_files_and_a_stopped_delivery_is_redone(spark, scratch, monkeypatch):
    most = {t: (0, len(ROWS[t])) for t in RAW_TABLES} | {"shop_reviews": (0, 3)}
    refresh.apply_delivery(spark, scratch, frames(spark, most), orders_per_block=2)
    before = refresh.read_manifest(spark, scratch)["fact"]
    late = frames(spark, {"shop_reviews": (3, 4)})  # of the third order, in the second block
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "commit_manifest", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            refresh.apply_delivery(spark, scratch, late)
    assert refresh.apply_delivery(spark, scratch, late)
    after = refresh.read_manifest(spark, scratch)["fact"]
    assert {b for b in after if after[b] != before.get(b)} == {"1"}
    rows = refresh.read_fact(spark, scratch)
    assert sorted((r["order_key"], r["payment_id"]) for r in rows.where("order_key = 3").collect()) == [(3, 4)]
    assert rows.count() == len(full_build({t: len(ROWS[t]) for t in RAW_TABLES} | {"shop_reviews": 4}))


def test_only_newer_versions_change_an_order_and_its_fact_rows(spark, scratch):
    tables = frames(spark, {t: (0, len(ROWS[t])) for t in RAW_TABLES})
    refresh.apply_delivery(spark, scratch, tables, orders_per_block=1)

    def versions(version: int, status: str, lines: list[int]):
        return tables["shop_orders"].where(F.col("line_no").isin(lines)).withColumns({
            "version": F.lit(version), "order_status": F.lit(status), "order_approved_at": F.lit("2020-02-03 04:05:06").cast("timestamp_ntz")})

    def seen():
        rows = refresh.read_fact(spark, scratch, refresh.PROGRESS_COLUMNS).collect()
        return {r["order_key"]: (r["status"], str(r["approved_at"])) for r in rows}, len(rows)

    (before, count), files = seen(), refresh.read_manifest(spark, scratch)["fact"]
    first = min(before)
    assert refresh.apply_order_versions(spark, scratch, versions(3, "lost", [first]).union(versions(2, "late", [first])))
    expected = before | {first: ("lost", "2020-02-03 04:05:06")}, count
    assert seen() == expected
    after = refresh.read_manifest(spark, scratch)
    assert [b for b in files if after["fact"][b] != files[b]] == [str(first)]
    assert not refresh.apply_order_versions(spark, scratch, versions(3, "lost", [first]).union(versions(1, "old", [first])))
    assert seen() == expected and refresh.read_manifest(spark, scratch) == after

    statuses = refresh._Store(spark, scratch, 1).read("statuses").collect()
    assert len({r["status_key"] for r in statuses}) == len({r["status"] for r in statuses}) == len(statuses)
    assert max(statuses, key=lambda r: r["status_key"])["status"] == "lost"
    with pytest.raises(ValueError, match="not stored"):
        refresh.apply_order_versions(spark, scratch, versions(9, "x", [first]).withColumn("order_id", F.lit("unknown")))
    assert seen() == expected


def test_many_values_are_looked_up_with_one_join(spark, monkeypatch):
    monkeypatch.setattr(refresh, "broadcast_if_small", lambda df: df)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "order_id string, n int")
    known = spark.createDataFrame([("a", 10), ("c", 30)], "order_id string, order_key long")
    found = refresh._look_up(rows, known, "order_id", "order_key")
    assert sorted(map(tuple, found.select("n", "order_key").collect())) == [(1, 10), (2, None), (3, 10)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
