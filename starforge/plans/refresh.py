"""Keep a stored order fact up to date as the raw extracts arrive in deliveries.

A delivery holds new rows of any of the six extracts. It may complete orders of
earlier deliveries: a late customer, product, payment, item or review can add
fact rows or raise a quantity. Each delivery is applied in three steps:

1. Its rows are numbered after the largest keys so far, which never change.
2. Every row is looked up to the order it belongs to and filed under that
   order's block, a range of order keys. A row whose order, customer or product
   hasn't arrived waits and is looked up again with the next delivery.
3. The orders that got rows are the changed ones. Their fact rows are computed
   anew from the files of their blocks; all other blocks stay as they are.

Everything is written to new folders, which a manifest then makes visible at
once, with the last row number of each extract. A delivery that stopped halfway
is redone, and rows that were applied before are skipped.

Later extracts also deliver known orders again, with a new status or new
milestones. ``apply_order_versions`` files those that are newer than what is
stored, and the fact rows of just these orders take over what they say. Dates,
times and statuses get their keys when they first appear and keep them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.functions.temporal import second_of_day
from starforge.functions.text import null_if_token
from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import keep_first, sequence_key
from starforge.plans.refined import ORDER_TIMES, repair_milestones
from starforge.plans.trusted import measured_products
from starforge.session import stored
from starforge.sources.layers import commit_manifest, read_manifest
from starforge.sources.raw import RAW_TABLES

#: order keys in a block: the fact rows that are replaced together
ORDERS_PER_BLOCK = 1_000_000
#: the block of rows that wait for an order, a customer or a product
WAITING = -1

#: what a version of an order says, with its milestones repaired
_VERSION = ("version bigint, status string, purchased_at timestamp_ntz, approved_at timestamp_ntz, carrier_at timestamp_ntz, "
            "delivered_at timestamp_ntz, estimated_at timestamp_ntz")
_TIMES = ("purchased_at", "approved_at", "carrier_at", "delivered_at", "estimated_at")

SCHEMAS = {
    "persons": "customer_unique_id string, customer_key bigint",
    "customers": "customer_id string, customer_key bigint",
    "products": "product_id string, product_key bigint",
    "orders": f"order_id string, order_key bigint, {_VERSION}",
    "newer_orders": f"order_key bigint, {_VERSION}",
    "statuses": "status string, status_key bigint",
    "dates": "date date, date_key bigint",
    "times": "second_of_day int, time_key bigint",
    "buyers": "order_key bigint, customer_id string, customer_key bigint",
    "payments": "order_id string, order_key bigint, payment_id bigint, payment_value decimal(18,2)",
    "items": "order_id string, order_key bigint, product_id string, product_key bigint, line_no bigint, "
             "price decimal(18,2), freight_value decimal(18,2)",
    "reviews": "order_id string, order_key bigint",
    "fact": "order_key bigint, payment_id bigint, product_key bigint, customer_key bigint, status string, "
            "purchased_at timestamp_ntz, payment_value decimal(18,2), unit_price decimal(18,2), quantity bigint, "
            "freight_value decimal(18,2), approved_at timestamp_ntz, carrier_at timestamp_ntz, delivered_at timestamp_ntz",
}
#: columns of the fact that readers get unless they name others
FACT_COLUMNS = ("order_key", "payment_id", "product_key", "customer_key", "status", "purchased_at", "payment_value", "unit_price",
                "quantity", "freight_value")
#: columns that tell how far an order is, on each of its fact rows
PROGRESS_COLUMNS = ("order_key", "payment_id", "product_key", "status", "approved_at", "carrier_at", "delivered_at")
#: keys that are given in order of appearance
_NUMBERED = {"persons": "customer_key", "products": "product_key", "orders": "order_key", "payments": "payment_id",
             "statuses": "status_key", "dates": "date_key", "times": "time_key"}
#: what a new row of each of these tables can change in the fact
_ORDER_PARTS = ("buyers", "payments", "items", "reviews")


class _Store:
    """The files below one root, as the newest manifest names them, and those of the delivery being applied."""

    def __init__(self, spark: SparkSession, root: str, orders_per_block: int):
        self.spark, self.root, self.part = spark, root.rstrip("/"), uuid.uuid4().hex[:16]
        self.state = read_manifest(spark, root) or {
            "parts": [], "tables": [], "fact": {}, "marks": {}, "keys": {}, "orders_per_block": orders_per_block}
        self.tables = set(self.state["tables"])

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        if table not in self.tables:  # known to be empty when a query is planned, so its joins fall away
            return self.spark.createDataFrame([], f"{SCHEMAS[table]}, part string, block bigint").where(F.lit(False))
        rows = self.spark.read.schema(f"{SCHEMAS[table]}, part string, block bigint").parquet(f"{self.root}/{table}")
        return rows.where(F.col("part").isin([*self.state["parts"], self.part] if parts is None else parts))

    def waiting(self, table: str) -> DataFrame:
        """Rows that no delivery so far could place; each delivery files all of them again."""
        return self.read(table, self.state["parts"][-1:]).where(F.col("block") == WAITING).drop("part", "block")

    def placed(self, table: str, blocks: list[int]) -> DataFrame:
        return self.read(table).where(F.col("block").isin(blocks)).drop("part", "block")

    def fact(self, blocks: list[int] | None = None) -> DataFrame:
        """The current fact rows, of all blocks or of some."""
        current: dict[str, list[int]] = {}
        for block, part in self.state["fact"].items():
            if blocks is None or int(block) in blocks:
                current.setdefault(part, []).append(int(block))
        named = [(F.col("part") == part) & F.col("block").isin(held) for part, held in current.items()]
        return self.read("fact", list(current)).where(reduce(lambda a, b: a | b, named, F.lit(False))).drop("part", "block")

    def block_of(self, key: str = "order_key"):
        return F.floor(F.col(key) / self.state["orders_per_block"])

    def write(self, table: str, rows: DataFrame, block=None, in_order: bool = False) -> None:
        """File rows under their block, or all under one; rows that come ``in_order`` of their blocks aren't dealt out again."""
        names = [column.split()[0] for column in SCHEMAS[table].replace("(18,2)", "").split(", ")]
        filed = rows.select(*names, (F.lit(0) if block is None else block).cast("bigint").alias("block"))
        dealt = filed if block is None or in_order else filed.hint("rebalance", "block")
        dealt.write.partitionBy("block").parquet(f"{self.root}/{table}/part={self.part}")
        self.tables.add(table)

    def commit(self, **changes) -> None:
        added = {"parts": [*self.state["parts"], self.part], "tables": sorted(self.tables)}
        keys = self.state["keys"] | _largest({t: (self.read(t, [self.part]), c) for t, c in _NUMBERED.items() if t in self.tables})
        commit_manifest(self.spark, self.root, self.state | {"keys": keys} | added | changes)


def _largest(columns: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """The largest value of a column in each table that has rows, in one job."""
    parts = [df.select(F.lit(name).alias("name"), F.col(c).cast("bigint").alias("value")) for name, (df, c) in columns.items()]
    return {r["name"]: r["value"] for r in reduce(DataFrame.union, parts).groupBy("name").agg(F.max("value").alias("value")).collect()}


def _look_up(rows: DataFrame, known: DataFrame, on: str, key: str, among: DataFrame | None = None) -> DataFrame:
    """Set ``key`` from the ``known`` rows with the same ``on``; NULL where there is none.

    If the delivery's own values are few, they are sent around and the large table
    is read where it lies. Otherwise each side is dealt out by value once.
    ``among`` is a table that has all of the rows' values and is quicker to count.
    Ids are never NULL where they name something; other values may be.
    """
    def same(a: str, b: str) -> Column:
        return F.col(a) == F.col(b) if on in ("order_id", "customer_id", "product_id") else F.col(a).eqNullSafe(F.col(b))

    values = (rows if among is None else among).select(on)
    found = known.select(F.col(on).alias("found"), key)
    if broadcast_if_small(values) is values:
        found = broadcast_if_small(found)
    else:
        wanted = F.broadcast(rows.select(F.col(on).alias("wanted")).distinct())
        found = found.join(wanted, same("found", "wanted"), "left_semi")
    return rows.drop(key).join(found, same(on, "found"), "left").drop("found")


def apply_delivery(spark: SparkSession, root: str, delivery: dict[str, DataFrame],
                   orders_per_block: int = ORDERS_PER_BLOCK) -> bool:
    """Apply one delivery (raw extracts by table name) to the fact under ``root``; False if it brings nothing new.

    The row numbers of each extract ascend from delivery to delivery. Rows up to
    the last applied one are known and skipped, so applying a delivery again
    changes nothing. ``orders_per_block`` is fixed by the first delivery.
    """
    store = _Store(spark, root, orders_per_block)
    marks, keys = store.state["marks"], store.state["keys"]
    new = {t: delivery[t].where(F.col("line_no") > marks.get(t, -1)) for t in RAW_TABLES if t in delivery}
    arrived = _largest({t: (df, "line_no") for t, df in new.items()})
    if not arrived:
        return False
    for t in RAW_TABLES:
        new.setdefault(t, spark.createDataFrame([], "line_no bigint"))

    def after(table: str) -> int:
        return keys.get(table, 0) + 1

    if "shop_customers" in arrived:
        rows = new["shop_customers"]
        first = keep_first(rows, ["customer_unique_id"], "line_no").select("customer_unique_id", "line_no")
        unknown = _look_up(first, store.read("persons"), "customer_unique_id", "customer_key", among=rows).where("customer_key is null")
        store.write("persons", sequence_key(unknown.drop("customer_key"), ["line_no"], "customer_key", after("persons")))
        store.write("customers", _look_up(rows, store.read("persons"), "customer_unique_id", "customer_key"))
    if "shop_products" in arrived:
        store.write("products", sequence_key(measured_products(new["shop_products"]), ["line_no"], "product_key", after("products")))

    waiting = {t: store.waiting(t) for t in _ORDER_PARTS}
    if "shop_orders" in arrived:
        orders = sequence_key(_with_versions(new["shop_orders"]), ["line_no"], "order_key", after("orders"))
        store.write("orders", orders, store.block_of(), in_order=True)
        _add_members(store, store.read("orders", [store.part]))
        waiting["buyers"] = waiting["buyers"].unionByName(orders.select("order_key", "customer_id"), allowMissingColumns=True)
    if "shop_payments" in arrived:
        payments = sequence_key(new["shop_payments"], ["line_no"], "payment_id", after("payments"))
        waiting["payments"] = waiting["payments"].unionByName(
            payments.select("order_id", "payment_id", "payment_value"), allowMissingColumns=True)
    if "shop_order_items" in arrived:
        waiting["items"] = waiting["items"].unionByName(new["shop_order_items"].select(
            "order_id", "product_id", "line_no", "price", "freight_value"), allowMissingColumns=True)
    if "shop_reviews" in arrived:
        waiting["reviews"] = waiting["reviews"].unionByName(new["shop_reviews"].select("order_id"), allowMissingColumns=True)

    known_orders = store.read("orders").select("order_id", "order_key")
    found = {t: _look_up(waiting[t], known_orders, "order_id", "order_key") for t in ("payments", "items", "reviews")}
    found["items"] = _look_up(found["items"], store.read("products"), "product_id", "product_key", among=waiting["items"])
    found["buyers"] = _look_up(waiting["buyers"], store.read("customers"), "customer_id", "customer_key")
    complete = {"buyers": "customer_key is not null", "items": "order_key is not null and product_key is not null"}
    for table, rows in found.items():
        whole = F.expr(complete.get(table, "order_key is not null"))
        store.write(table, rows, F.when(whole, store.block_of()).otherwise(WAITING))

    store.commit(marks=marks | arrived, fact=_replace_changed_orders(store))
    return True


def _with_versions(orders: DataFrame) -> DataFrame:
    """Raw order rows with what they say, milestones repaired; rows without a ``version`` are the first one."""
    numbered = orders if "version" in orders.columns else orders.withColumn("version", F.lit(0))
    return repair_milestones(numbered).select(
        "order_id", "customer_id", "line_no", F.col("version").cast("bigint"), null_if_token("order_status").alias("status"),
        *(F.col(column).alias(name) for column, name in zip(ORDER_TIMES, _TIMES)))


def _add_members(store: _Store, orders: DataFrame) -> None:
    """Give keys to statuses, dates and times of day that no order had before."""
    stamps = orders.select(F.explode(F.array(*_TIMES)).alias("ts"))
    values = {"statuses": orders.select("status"), "dates": stamps.select(F.to_date("ts").alias("date")),
              "times": stamps.select(second_of_day("ts").alias("second_of_day"))}
    for table, rows in values.items():
        (value,), key = rows.columns, _NUMBERED[table]
        seen = stored(rows.distinct(), "order-members")
        unknown = _look_up(seen, store.read(table), value, key).where(F.col(key).isNull()).select(value)
        store.write(table, sequence_key(unknown, [value], key, store.state["keys"].get(table, 0) + 1))


def _newest(store: _Store, blocks: list[int], wanted: DataFrame | None) -> DataFrame:
    """The newest stored version of each order of these blocks, or of the ``wanted`` ones among them."""
    first, newer = store.placed("orders", blocks).drop("order_id"), store.placed("newer_orders", blocks)
    versions = first.unionByName(newer)
    if wanted is not None:
        versions = versions.join(wanted, "order_key", "left_semi")
    if "newer_orders" not in store.tables:
        return versions
    said = F.struct(*[c for c in newer.columns if c != "order_key"])  # the version comes first
    return versions.groupBy("order_key").agg(F.max(said).alias("newest")).select("order_key", "newest.*")


def apply_order_versions(spark: SparkSession, root: str, orders: DataFrame) -> bool:
    """Apply raw order rows with a ``version`` to known orders under ``root``; False if none is newer than what is stored.

    Older and repeated versions change nothing, in whatever order they come. An
    order that no delivery brought before is an error, and nothing is applied.
    """
    store = _Store(spark, root, ORDERS_PER_BLOCK)
    rows = _with_versions(orders).drop("customer_id", "line_no")
    rows = rows.groupBy("order_id").agg(F.max(F.struct(*rows.columns[1:])).alias("newest")).select("order_id", "newest.*")
    found = _look_up(rows, store.read("orders").select("order_id", "order_key"), "order_id", "order_key", among=orders)
    found = stored(found.withColumn("block", store.block_of()), "order-versions")
    blocks = [r["block"] for r in found.select("block").distinct().collect()]  # one number per million orders
    if None in blocks:
        raise ValueError(f"versions of orders that are not stored under {root}; deliver the orders first")
    known = store.placed("orders", blocks).select("order_key", "version").unionByName(
        store.placed("newer_orders", blocks).select("order_key", "version")).join(
        broadcast_if_small(found.select("order_key")), "order_key", "left_semi").groupBy("order_key").agg(F.max("version").alias("known"))
    store.write("newer_orders", found.join(known, "order_key").where("version > known"), store.block_of())
    newer = store.read("newer_orders", [store.part])
    if newer.isEmpty():
        return False
    _add_members(store, newer)
    # the last part is where rows that wait are looked for, so this one goes first
    store.commit(fact=_replace_versions(store, newer), parts=[store.part, *store.state["parts"]])
    return True


def _replace_versions(store: _Store, newer: DataFrame) -> dict[str, str]:
    """Write the blocks of orders with a ``newer`` version, whose fact rows take what it says; which part holds each block."""
    blocks = [int(r["block"]) for r in newer.select("block").distinct().collect()]  # one number per million orders
    fact = store.fact(blocks)
    said = [c for c in fact.columns if c in ("status", *_TIMES)]
    news = broadcast_if_small(newer.select(F.col("order_key").alias("newer_key"), *[F.col(c).alias(f"newer_{c}") for c in said]))
    is_newer = F.col("newer_key").isNotNull()
    rows = fact.join(news, F.col("order_key") == F.col("newer_key"), "left").select(
        *[F.when(is_newer, F.col(f"newer_{c}")).otherwise(F.col(c)).alias(c) if c in said else c for c in fact.columns])
    store.write("fact", rows, store.block_of())
    return store.state["fact"] | {str(b): store.part for b in blocks}


def _replace_changed_orders(store: _Store) -> dict[str, str]:
    """Write the blocks of the orders that got rows, with those orders' fact rows computed anew; which part holds each block."""
    if store.state["parts"]:
        filed = [store.read(t, [store.part]).where(F.col("block") != WAITING).select("order_key") for t in _ORDER_PARTS]
        changed = stored(reduce(DataFrame.union, filed).distinct(), "changed-orders")
        touched = changed.select(store.block_of().alias("block"))
        changed = broadcast_if_small(changed)
    else:  # nothing was stored before, so every order is new
        changed, touched = None, store.read("orders").select("block")
    blocks = [int(r["block"]) for r in touched.distinct().collect()]  # one number per million orders

    def of_changed(table: str) -> DataFrame:
        rows = store.placed(table, blocks)
        return rows if changed is None else rows.join(changed, "order_key", "left_semi")

    items = of_changed("items").groupBy("order_key", "product_key").agg(
        F.count(F.lit(1)).alias("quantity"), F.min(F.struct("line_no", "price", "freight_value")).alias("first"))
    rows = (_newest(store, blocks, changed).join(of_changed("buyers"), "order_key").join(of_changed("reviews"), "order_key", "left_semi")
            .join(of_changed("payments").drop("order_id"), "order_key").join(items, "order_key")
            .withColumns({"unit_price": F.col("first.price"), "freight_value": F.col("first.freight_value")}))
    kept = store.fact(blocks)
    names = kept.columns
    rows = rows.select(names)
    if changed is not None:
        rows = kept.join(changed, "order_key", "left_anti").select(names).union(rows)
    store.write("fact", rows, store.block_of())
    return store.state["fact"] | {str(b): store.part for b in blocks}


def read_fact(spark: SparkSession, root: str, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """The stored fact after the last applied delivery, one row per payment and product of each complete order."""
    return _Store(spark, root, ORDERS_PER_BLOCK).fact().select(*columns)
