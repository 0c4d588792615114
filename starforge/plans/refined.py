"""Trusted layer to the refined star: dimensions, keyed tables and the order fact.

Dimension keys follow first appearance (``line_no``), never sort order, so
date and time keys are not chronological. Lookups are null-safe: a NULL
attribute finds the dimension's NULL member. Only dimensions whose size is
bounded by construction or counted first are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from starforge.functions.temporal import second_of_day, sentinel
from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import first_seen, reserve_keys, sequence_key, stack_columns

ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")

# dim_time's upper bound: one member per second of the day plus the NULL
# member, which is why the time dimension is always broadcast.
TIME_MEMBERS_MAX = 86_401


def repair_milestones(orders: DataFrame) -> DataFrame:
    """Fill missing approval, carrier and delivery times.

    A delivered order without an approval takes its purchase time; then any
    milestone that is missing, or that follows a missing one, becomes the
    1900-12-31 sentinel. A real date after a missing one is overwritten on
    purpose: the warehouse treats the chain as broken from there on. The
    status test is exact (case and blanks matter). One projection, so every
    mask reads the original row.
    """
    approved, carrier, delivered = (F.col("order_approved_at"), F.col("order_delivered_carrier_date"),
                                    F.col("order_delivered_customer_date"))
    a = F.when(approved.isNull() & F.col("order_status").eqNullSafe("delivered"),
               F.col("order_purchase_timestamp")).otherwise(approved)
    s = sentinel()
    return orders.withColumns({
        "order_approved_at": F.coalesce(a, s),
        "order_delivered_carrier_date": F.when(a.isNull() | carrier.isNull(), s).otherwise(carrier),
        "order_delivered_customer_date": F.when(a.isNull() | carrier.isNull() | delivered.isNull(), s)
                                          .otherwise(delivered),
    })


def _date_stack(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """The eight timestamp columns stacked in the date dimension's order."""
    return stack_columns([
        (orders, list(ORDER_TIMES), "line_no"),
        (reviews, ["review_creation_date", "review_answer_timestamp"], "line_no"),
        (items, ["shipping_limit_date"], "line_no"),
    ], value_name="ts", position_name="pos")


# The time dimension stacks the same columns, with the two review columns
# swapped: answer (date position 6) before creation (date position 5).
_TIME_ORDER_SWAP = {5: 6, 6: 5}


def timestamp_first_positions(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct full timestamp (NULL is one) with its first position in both stack orders.

    One pass over the three tables serves both time dimensions; the
    aggregation combines on the map side, so a timestamp repeated on many
    rows (the repair sentinel, midnight estimates) shrinks before the shuffle.
    """
    stack = _date_stack(orders, reviews, items)
    ci = F.col("pos.column_index")
    time_ci = ci
    for a, b in _TIME_ORDER_SWAP.items():
        time_ci = F.when(ci == a, F.lit(b)).otherwise(time_ci)
    time_pos = F.struct(time_ci.alias("column_index"), F.col("pos.row_order").alias("row_order"))
    return stack.groupBy("ts").agg(F.min("pos").alias("date_pos"), F.min(time_pos).alias("time_pos"))


def numbered_timestamps(firsts: DataFrame) -> DataFrame:
    """Distinct timestamps numbered 0.. in time-stack order (written by ``sequence_key``)."""
    return sequence_key(firsts, ["time_pos"], "n", start=0)


def dim_date_members(numbered: DataFrame) -> DataFrame:
    """Distinct calendar dates of the eight stacked columns, keyed 0.. by first position.

    A date's first position is the smallest first position of its
    timestamps, so the date dimension is derived from the (already
    materialized) distinct timestamps. Keeps a ``date`` column for lookups.
    """
    dates = numbered.groupBy(F.to_date("ts").alias("date")).agg(F.min("date_pos").alias("first_pos"))
    keyed = sequence_key(dates, ["first_pos"], "date_key", start=0)
    return keyed.select("date_key", F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
                        F.year("date").alias("year"), "date")


def dim_time_members(numbered: DataFrame) -> DataFrame:
    """Times of day keyed by the number of their first full timestamp.

    Distinct full timestamps (NULL is one) are numbered 0.. in order of
    first position in the time stack; a time of day takes the smallest
    number among its timestamps, so keys have gaps. Keeps ``sod`` (second of
    day) for lookups.
    """
    per_time = numbered.groupBy(second_of_day("ts").alias("sod")).agg(F.min("n").alias("time_key"))
    return per_time.select("time_key", (F.col("sod") / 3600).cast("int").alias("hour"),
                           ((F.col("sod") % 3600) / 60).cast("int").alias("minute"),
                           (F.col("sod") % 60).cast("int").alias("second"), "sod")


def first_seen_dimension(df: DataFrame, value_cols: Sequence[str], key: str,
                         names: Sequence[str] | None = None) -> DataFrame:
    """Distinct values (exact, NULL one member) numbered 1.. by first ``line_no``."""
    firsts = first_seen(df, list(value_cols), "line_no", "first_pos")
    keyed = sequence_key(firsts, ["first_pos"], key)
    names = names or value_cols
    return keyed.select(key, *[F.col(v).alias(n) for v, n in zip(value_cols, names)])


def date_key_of(df: DataFrame, dim_date: DataFrame, ts: str, alias: str) -> DataFrame:
    """Attach the date key of a timestamp column (NULL finds the NULL member).

    The lookup side is the same projection for every role, so Spark builds
    one broadcast of the dimension and reuses it for all roles of a table.
    """
    d = dim_date.select("date", "date_key").alias("lookup")
    joined = df.join(d, F.to_date(df[ts]).eqNullSafe(F.col("lookup.date")), "left")
    return joined.select(*[df[c] for c in df.columns], F.col("lookup.date_key").alias(alias))


def time_key_of(df: DataFrame, dim_time: DataFrame, ts: str, alias: str) -> DataFrame:
    """Attach the time-of-day key of a timestamp column (NULL finds the NULL member); see ``date_key_of``."""
    t = dim_time.select("sod", "time_key").alias("lookup")
    joined = df.join(t, second_of_day(df[ts]).eqNullSafe(F.col("lookup.sod")), "left")
    return joined.select(*[df[c] for c in df.columns], F.col("lookup.time_key").alias(alias))


def lookup_date_dim(dim_date: DataFrame) -> DataFrame:
    """The date dimension for lookups, broadcast once its row count is checked."""
    return broadcast_if_small(dim_date)


def lookup_time_dim(dim_time: DataFrame) -> DataFrame:
    """The time dimension for lookups; bounded by construction (86,401 rows), so always broadcast."""
    return F.broadcast(dim_time)


def attach_time_keys(df: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                     roles: Sequence[tuple[str, str | None, str | None]]) -> DataFrame:
    """For each ``(timestamp column, date key name, time key name)`` add the keys.

    A role with no date (or time) key name gets none. Dimensions should be
    the broadcast ones from ``lookup_date_dim`` and ``lookup_time_dim``, so each lookup is a map-side
    hash join.
    """
    out = df
    for ts, date_name, time_name in roles:
        if date_name:
            out = date_key_of(out, dim_date, ts, date_name)
        if time_name:
            out = time_key_of(out, dim_time, ts, time_name)
    return out


def keyed_payments_table(payments: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """Payments with the type swapped for its key; measures named for the fact."""
    dim = broadcast_if_small(dim_payment_type)
    joined = payments.join(dim, payments["payment_type"].eqNullSafe(dim["payment_type"]), "left")
    return joined.select("payment_id", "order_key", "payment_type_key", "payment_value",
                         F.col("payment_sequential").alias("payment_sequence"),
                         F.col("payment_installments").alias("installments"))


def keyed_orders_table(repaired: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                       dim_status: DataFrame) -> DataFrame:
    """Orders with date and time keys of four milestones, the estimate's date key and the status key."""
    roles = [("order_purchase_timestamp", "purchase_date_key", "purchase_time_key"),
             ("order_approved_at", "approved_date_key", "approved_time_key"),
             ("order_delivered_carrier_date", "carrier_date_key", "carrier_time_key"),
             ("order_delivered_customer_date", "delivered_date_key", "delivered_time_key"),
             ("order_estimated_delivery_date", "estimated_date_key", None)]
    keyed = attach_time_keys(repaired, dim_date, dim_time, roles)
    status = broadcast_if_small(dim_status)
    keyed = keyed.join(status, keyed["order_status"].eqNullSafe(status["status"]), "left")
    return keyed.select("order_key", "customer_key", "status_key", "purchase_date_key", "purchase_time_key",
                        "approved_date_key", "approved_time_key", "carrier_date_key", "carrier_time_key",
                        "delivered_date_key", "delivered_time_key", "estimated_date_key")


def keyed_items_table(items: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    keyed = attach_time_keys(items, dim_date, dim_time,
                             [("shipping_limit_date", "ship_limit_date_key", "ship_limit_time_key")])
    return keyed.select("line_no", "order_key", "product_key", "ship_limit_date_key", "ship_limit_time_key",
                        F.col("price").alias("unit_price"), "freight_value", "quantity")


def keyed_reviews_table(reviews: DataFrame, dim_review: DataFrame, dim_date: DataFrame,
                        dim_time: DataFrame) -> DataFrame:
    """Reviews with the text key, creation date and time keys and the answer's time key.

    The text dimension grows with the reviews, so its join is a shuffle join
    on the exact (title, message) pair unless its counted size allows a
    broadcast.
    """
    texts = broadcast_if_small(dim_review.select(F.col("title").alias("__title"),
                                                 F.col("message").alias("__message"), "review_key"))
    cond = (reviews["review_comment_title"].eqNullSafe(texts["__title"])
            & reviews["review_comment_message"].eqNullSafe(texts["__message"]))
    keyed = reviews.join(texts, cond, "left").drop("__title", "__message")
    keyed = attach_time_keys(keyed, dim_date, dim_time,
                             [("review_creation_date", "review_created_date_key", "review_created_time_key"),
                              ("review_answer_timestamp", None, "review_answered_time_key")])
    return keyed.select("review_id", "order_key", "review_key", "review_score", "review_created_date_key",
                        "review_created_time_key", "review_answered_time_key")


def qualifying_orders(keyed_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders with a known customer and at least one trusted review (a semi join)."""
    reviewed = reviews.where(F.col("order_key").isNotNull()).select("order_key")
    return keyed_orders.where(F.col("customer_key").isNotNull()).join(reviewed, "order_key", "left_semi")


FACT_CORE = ("status_key", "customer_key", "payment_type_key", "product_key", "purchase_date_key",
             "purchase_time_key", "approved_date_key", "approved_time_key", "payment_value",
             "payment_sequence", "installments", "unit_price", "quantity", "freight_value")

FACT_WIDE_EXTRA = ("carrier_date_key", "carrier_time_key", "delivered_date_key", "delivered_time_key",
                   "estimated_date_key", "ship_limit_date_key", "ship_limit_time_key", "review_key",
                   "review_score", "review_created_date_key", "review_created_time_key",
                   "review_answered_time_key")


def fact_sizes(keyed_orders: DataFrame, keyed_payments: DataFrame, keyed_items: DataFrame,
               reviews: DataFrame, keyed_reviews: DataFrame | None = None) -> DataFrame:
    """Qualifying orders that have payments and items, with the number of their items and fact rows.

    With ``keyed_reviews`` each order carries its review's columns as well;
    that inner join already leaves only reviewed orders.
    """
    if keyed_reviews is None:
        orders = qualifying_orders(keyed_orders, reviews)
    else:
        orders = keyed_orders.where(F.col("customer_key").isNotNull()).join(keyed_reviews.drop("review_id"), "order_key")
    payments = keyed_payments.groupBy("order_key").agg(F.count(F.lit(1)).alias("order_payments"))
    items = keyed_items.groupBy("order_key").agg(F.count(F.lit(1)).alias("order_items"))
    return orders.join(payments, "order_key").join(items, "order_key").withColumn(
        "fact_rows", F.col("order_payments") * F.col("order_items"))


def fact_orders_table(sizes: DataFrame, keyed_payments: DataFrame, keyed_items: DataFrame, wide: bool = False,
                      keep_grain: bool = False) -> DataFrame:
    """The fact: payments x items of each order, numbered 1.. by (order, payment, item row).

    Keys are reserved on one row per order and follow from the ranks of the
    payment and the item, so the fan-out itself is never sorted. Both joins are
    on ``order_key`` and share one partitioning. ``keep_grain`` adds
    ``order_key`` and ``payment_id``, with which a reader can undo the fan-out.
    """
    orders = reserve_keys(sizes, ["order_key"], "fact_rows", "first_key")

    def ranked(df: DataFrame, order: str, name: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("order_key").orderBy(order)) - 1
        return df.where(F.col("order_key").isNotNull()).withColumn(name, rank)

    rows = (orders.join(ranked(keyed_payments, "payment_id", "payment_rank"), "order_key")
            .join(ranked(keyed_items, "line_no", "item_rank"), "order_key"))
    key = F.col("first_key") + F.col("payment_rank") * F.col("order_items") + F.col("item_rank")
    return rows.select(key.alias("fact_key"), *FACT_CORE, *(FACT_WIDE_EXTRA if wide else ()),
                       *(("order_key", "payment_id") if keep_grain else ()))


def public_dim_date(dim: DataFrame) -> DataFrame:
    return dim.select("date_key", "day", "month", "year")


def public_dim_time(dim: DataFrame) -> DataFrame:
    return dim.select("time_key", "hour", "minute", "second")

