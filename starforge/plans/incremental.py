"""Merge newly arrived order rows into the trusted order table.

The table is append-only: each applied batch adds one part (its new orders)
and commits a manifest listing all parts, the applied batch ids and the
largest key. Existing rows and keys never change; new orders are numbered
after the largest key in ``line_no`` order. A batch id already in the
manifest is skipped, and a batch re-sent under a new id inserts nothing,
because its orders are already known.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.functions.text import null_if_token
from starforge.operators.keys import remap_key
from starforge.operators.ordering import keep_first, sequence_key
from starforge.sources.layers import commit_manifest, read_manifest

ORDER_TABLE_SCHEMA = "order_key bigint, order_id string, customer_key bigint, order_status string, line_no bigint"


def read_order_table(spark: SparkSession, root: str) -> DataFrame:
    m = read_manifest(spark, root)
    if m is None or not m["parts"]:
        return spark.createDataFrame([], ORDER_TABLE_SCHEMA)
    return spark.read.schema(ORDER_TABLE_SCHEMA).parquet(*[f"{root.rstrip('/')}/{p}" for p in m["parts"]])


def new_orders(current: DataFrame, batch: DataFrame, crosswalk: DataFrame, next_key: int) -> DataFrame:
    """Orders of ``batch`` not yet in ``current``, keyed from ``next_key`` in line_no order."""
    unseen = batch.join(current.select("order_id"), "order_id", "left_anti")
    first = keep_first(unseen, ["order_id"], "line_no")
    keyed = remap_key(first, crosswalk.select("customer_id", "customer_key"), [("customer_id", "customer_id")],
                      ["customer_key"], null_safe=False)
    staged = keyed.select("order_id", "customer_key", null_if_token("order_status").alias("order_status"), "line_no")
    return sequence_key(staged, ["line_no"], "order_key", start=next_key).select(
        "order_key", "order_id", "customer_key", "order_status", "line_no")


def apply_order_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
                      crosswalk: DataFrame) -> bool:
    """Apply one batch exactly once; returns False when it was applied before."""
    m = read_manifest(spark, root) or {"parts": [], "batches": [], "max_key": 0}
    if batch_id in m["batches"]:
        return False
    current = read_order_table(spark, root)
    added = new_orders(current, batch, crosswalk, int(m["max_key"]) + 1)
    part = f"part-{uuid.uuid4().hex[:16]}"
    added.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{part}")
    stats = spark.read.parquet(f"{root.rstrip('/')}/{part}").agg(F.count(F.lit(1)), F.max("order_key")).first()
    max_key = max(int(m["max_key"]), int(stats[1] or 0))
    commit_manifest(spark, root, {"parts": m["parts"] + ([part] if stats[0] else []),
                                  "batches": m["batches"] + [batch_id], "max_key": max_key})
    return True
