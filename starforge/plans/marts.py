"""Analytical questions the star is built to answer, plus audits of the build.

Reports built only from trusted and refined tables open their input with
``ShopBuild.open``: the path may hold the raw extracts or a committed trusted
layer, whose keys are then reused. Reports that look at raw columns (sellers,
orphan items, raw milestones, raw customer rows) read the raw extracts.

Every aggregate is reduced on the map side before it is shuffled, joins to
small dimensions happen after aggregation where the grain allows, and no
query moves a whole group or table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.functions.text import null_if_token, strip_quotes
from starforge.functions.temporal import days_between, hours_between
from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import keep_first, sequence_key
from starforge.plans import refined as R
from starforge.plans.build import ShopBuild
from starforge.sources.raw import read_raw_table

MONEY = "decimal(38,2)"


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def monthly_orders_frame(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, distinct buyers and amount paid per purchase month.

    Payments are summed per order first, so the join to orders is
    one-to-one and cannot inflate the amount.
    """
    paid = (payments.where(F.col("order_key").isNotNull())
            .groupBy("order_key").agg(F.sum("payment_value").alias("paid")))
    o = orders.select("order_key", "customer_key", F.year("order_purchase_timestamp").alias("year"),
                      F.month("order_purchase_timestamp").alias("month"))
    joined = o.join(paid, "order_key", "left")
    return (joined.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_key").alias("buyers"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid")))


def monthly_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = ShopBuild.open(spark, raw_dir)
    return monthly_orders_frame(b.trusted_orders, b.payments_by_order)


def _delivered_with_state(b: ShopBuild, delivered_only: bool) -> DataFrame:
    o = b.trusted_orders.where(F.col("order_delivered_customer_date").isNotNull()
                               & F.col("order_purchase_timestamp").isNotNull()
                               & F.col("customer_key").isNotNull())
    if delivered_only:
        o = o.where(F.col("order_status") == "delivered")
    return o.join(b.dim_customer.select("customer_key", "state"), "customer_key", "left")


def delivery_delay_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average delivery days and share of deliveries after the promised day, per customer state."""
    o = _delivered_with_state(ShopBuild.open(spark, raw_dir), delivered_only=True)
    days = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    late = F.col("order_delivered_customer_date") >= F.col("order_estimated_delivery_date") + F.expr("INTERVAL 1 DAY")
    return o.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), F.avg(days).alias("avg_days"),
                                  _share(late).alias("late_share"))


def approx_delivery_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (GK sketch, 1/10,000 rank error)."""
    o = _delivered_with_state(ShopBuild.open(spark, raw_dir), delivered_only=False)
    days = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    q = F.percentile_approx(days, [0.5, 0.9], 10000)
    return (o.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("state", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")))


def review_score_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score by whole days between delivery and the promised date, clamped to +-30."""
    b = ShopBuild.open(spark, raw_dir)
    o = b.trusted_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_key", F.date_diff(F.to_date("order_delivered_customer_date"),
                                 F.to_date("order_estimated_delivery_date")).alias("d"))
    r = b.first_reviews.where(F.col("order_key").isNotNull()).select("order_key", "review_score")
    j = o.join(r, "order_key", "inner")
    days_late = F.greatest(F.lit(-30), F.least(F.lit(30), F.col("d"))).cast("int")
    return (j.groupBy(days_late.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").cast("double").alias("avg_score"),
                 _share(F.col("review_score").isin(1, 2)).alias("low_share")))


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units, item revenue and freight per category at item grain (no payment fan-out)."""
    b = ShopBuild.open(spark, raw_dir)
    items = b.trusted_items.where(F.col("order_key").isNotNull())
    j = items.join(broadcast_if_small(b.dim_product), "product_key", "inner")
    return j.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("revenue"),
        F.sum(F.col("freight_value") * F.col("quantity")).cast(MONEY).alias("freight"),
        F.countDistinct("order_key").alias("orders"))


def top_products_by_units(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` products sold in the most units (ties to the smaller key), with category."""
    b = ShopBuild.open(spark, raw_dir)
    items = b.trusted_items.where(F.col("order_key").isNotNull())
    per = items.groupBy("product_key").agg(F.sum("quantity").cast("bigint").alias("units"),
                                           F.countDistinct("order_key").alias("orders"))
    top = per.orderBy(F.desc("units"), F.asc("product_key")).limit(n)
    # ranking n rows: the window sees only the top-k result
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("units"), F.asc("product_key"))))
    return ranked.join(b.dim_product, "product_key", "left").select(
        F.col("rank").cast("int").alias("rank"), "product_key", "category", "units", "orders")


def repeat_customer_rate(spark: SparkSession, raw_dir: str, cap: int = 10) -> DataFrame:
    """Persons by number of orders (above ``cap`` reported as ``cap``) and their share of orders."""
    b = ShopBuild.open(spark, raw_dir)
    per = (b.trusted_orders.where(F.col("customer_key").isNotNull())
           .groupBy("customer_key").agg(F.count(F.lit(1)).alias("n")))
    k = F.least(F.col("n"), F.lit(cap)).cast("int")
    grouped = per.groupBy(k.alias("orders_per_person")).agg(F.count(F.lit(1)).alias("persons"),
                                                            F.sum("n").cast("bigint").alias("orders"))
    # at most ``cap`` rows remain, so the total is a window over a bounded table
    total = F.sum("orders").over(Window.partitionBy())
    return grouped.withColumn("order_share", F.col("orders") / total)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours from survey to answer per review score."""
    r = ShopBuild.open(spark, raw_dir).first_reviews
    h = hours_between("review_answer_timestamp", "review_creation_date")
    return r.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.avg(h).alias("avg_hours"),
                                         F.max(h).alias("max_hours"),
                                         F.count_if(h < 0).alias("negative"))


def paid_by_type_and_status_frame(b: ShopBuild) -> DataFrame:
    """Total paid per payment type and order status, at payment grain.

    Payments join orders one-to-one on ``order_key`` (payments of unknown
    orders drop out). The type and status dimensions hold exactly the
    distinct cleaned labels, NULL as a member of its own, so grouping on the
    cleaned labels gives the dimension labels without numbering them first.
    """
    pay = b.payments_by_order.where(F.col("order_key").isNotNull()).select(
        "order_key", "payment_type", "payment_value")
    orders = b.trusted_orders.select("order_key", F.col("order_status").alias("status"))
    return (pay.join(orders, "order_key", "inner")
            .groupBy("payment_type", "status")
            .agg(F.count(F.lit(1)).alias("payments"), F.countDistinct("order_key").alias("orders"),
                 F.sum("payment_value").cast(MONEY).alias("total_paid")))


def paid_by_type_and_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return paid_by_type_and_status_frame(ShopBuild.open(spark, raw_dir))


def fanout_report(fact: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per order of the fact (with its grain kept): fact rows and summed payments against the true payment total."""
    counted = fact.groupBy("order_key").agg(F.count(F.lit(1)).alias("fact_rows"),
                                            F.sum("payment_value").cast(MONEY).alias("fact_payment_sum"))
    paid = payments.groupBy("order_key").agg(F.sum("payment_value").cast(MONEY).alias("paid_total"))
    value = items.groupBy("order_key").agg(F.sum(F.col("price") * F.col("quantity")).cast(MONEY).alias("item_value"))
    inflation = F.when(F.col("paid_total") != 0, F.col("fact_payment_sum").cast("double") / F.col("paid_total").cast("double"))
    return counted.join(paid, "order_key", "left").join(value, "order_key", "left").select(
        "order_key", "fact_rows", "fact_payment_sum", "paid_total", "item_value", inflation.alias("inflation"))


def fanout_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The double counting of payments in the order fact, measured on the fact's own rows."""
    b = ShopBuild.open(spark, raw_dir)
    return fanout_report(b.fact_orders_with_grain, b.payments_by_order, b.trusted_items)


def publish_text_cleanup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with every single and double quote deleted from its text."""
    d = ShopBuild.open(spark, raw_dir).dim_customer
    return d.select("customer_key", *[strip_quotes(c).alias(c) for c in ("zip_prefix", "city", "state")])


def orphan_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item rows dropped from the trusted layer: product unknown or removed for missing measures."""
    from starforge.plans.trusted import PRODUCT_SIZES
    items = read_raw_table(spark, raw_dir, "shop_order_items")
    products = read_raw_table(spark, raw_dir, "shop_products")
    measured = F.lit(True)
    for c in PRODUCT_SIZES:
        measured = measured & F.col(c).isNotNull()
    status = products.groupBy("product_id").agg(F.max(measured).alias("measured"))
    labelled = items.join(status, "product_id", "left").where("measured is null or not measured")
    reason = F.when(F.col("measured").isNull(), F.lit("unknown")).otherwise(F.lit("removed"))
    return (labelled.groupBy("line_no", "order_id", "product_id", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows")))


def order_items_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All item rows of the order with the most item rows (ties: smallest id), numbered by line_no."""
    items = read_raw_table(spark, raw_dir, "shop_order_items")
    top = (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("order_id")).limit(1).select("order_id"))
    rows = items.join(F.broadcast(top), "order_id", "left_semi")
    return sequence_key(rows, ["line_no"], "seq").select(
        "seq", "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value", "line_no")


def milestone_null_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per status and missing-milestone pattern, and how many the repair changes.

    The repair is a projection, so it runs on the same rows as the
    grouping; no join back is needed.
    """
    o = read_raw_table(spark, raw_dir, "shop_orders")
    cols = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    kept = o.select("order_status", "order_purchase_timestamp", *cols, *[F.col(c).alias(f"o_{c}") for c in cols])
    rep = R.repair_milestones(kept)
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"o_{c}"))
    return (rep.groupBy("order_status", F.col("o_order_approved_at").isNull().alias("approved_missing"),
                        F.col("o_order_delivered_carrier_date").isNull().alias("carrier_missing"),
                        F.col("o_order_delivered_customer_date").isNull().alias("delivered_missing"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(changed).alias("repaired")))


def approx_distinct_buyers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer rows and approximate distinct persons per state (HyperLogLog++, 1% standard error)."""
    c = read_raw_table(spark, raw_dir, "shop_customers")
    return c.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("approx_buyers"))


def approx_hot_products(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all item rows.

    A frequent-items sketch (one pass, a bounded counter set per task)
    proposes every product above half the threshold; only those few
    candidates are then counted over all rows, so no shuffle of the full
    product key set is needed.
    """
    items = read_raw_table(spark, raw_dir, "shop_order_items").select("product_id")
    total = items.count()
    if total == 0:
        return spark.createDataFrame([], "product_id string, approx_rows double, share double")
    cand = items.stat.freqItems(["product_id"], support=min_share / 2).collect()[0][0]
    cand_df = spark.createDataFrame([(p,) for p in cand if p is not None], "product_id string")
    counts = (items.join(F.broadcast(cand_df), "product_id", "left_semi")
              .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    return (counts.where(F.col("approx_rows") >= F.lit(min_share * total))
            .select("product_id", "approx_rows", (F.col("approx_rows") / F.lit(float(total))).alias("share")))


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: units sold, orders, revenue, units handed to the carrier after the deadline, review score.

    Units are item rows with copies removed (one per order and item number).
    The seller-order grain is aggregated first, so a seller with a large
    share of the items is combined on the map side; the review score is the
    mean over the seller's orders that have a kept review.
    """
    b = ShopBuild.read(spark, raw_dir)
    items = keep_first(read_raw_table(spark, raw_dir, "shop_order_items"), ["order_id", "order_item_id"], "line_no")
    orders = b.trusted_orders.select("order_id", "order_key", "order_delivered_carrier_date")
    reviews = b.first_reviews.where(F.col("order_key").isNotNull()).select("order_key", "review_score")
    j = items.join(orders, "order_id", "left").join(reviews, "order_key", "left")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_order = j.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"), F.count_if(late).alias("late"),
        F.max("review_score").alias("score"))
    return per_order.groupBy("seller_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("late").cast("bigint").alias("late_units"),
        F.count("score").alias("reviewed_orders"), F.avg("score").cast("double").alias("avg_review_score"))


def customer_order_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: first and last purchase, orders, amount paid and months with a purchase.

    Payments are summed per order before they meet orders, and the person
    grain is an aggregation that combines on the map side, so a reseller
    account with a large share of the orders stays spread over tasks until
    its partial results meet.
    """
    b = ShopBuild.open(spark, raw_dir)
    paid = (b.payments_by_order.where(F.col("order_key").isNotNull())
            .groupBy("order_key").agg(F.sum("payment_value").alias("paid")))
    o = b.trusted_orders.where(F.col("customer_key").isNotNull()).join(paid, "order_key", "left")
    ts = F.col("order_purchase_timestamp")
    month = F.year(ts) * 12 + F.month(ts)
    return o.groupBy("customer_key").agg(
        F.min(ts).alias("first_purchase"), F.max(ts).alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"),
        F.countDistinct(month).alias("active_months"))


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Persons of each first-purchase month who bought again in each later month, and their share of the cohort.

    Orders shrink to one row per person and month on the map side, so a
    reseller with many orders costs no more than anyone else.
    """
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    active = orders.where(F.col("customer_key").isNotNull()).select("customer_key", month.alias("month")).distinct()
    first = active.groupBy("customer_key").agg(F.min("month").alias("cohort"))
    persons = active.join(first, "customer_key").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("persons"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return persons.join(sizes, "cohort").select(start.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"),
                                                "persons", (F.col("persons") / F.col("size")).alias("retention"))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return retention_by_cohort(ShopBuild.open(spark, raw_dir).trusted_orders)


def word_scores(reviews: DataFrame) -> DataFrame:
    """For each word of the review messages, how many reviews hold it and how many of those scored 1 or 2.

    Words are runs of letters and combining marks of any script, in lower case
    with their accents. Messages are split inside the JVM and give each word once.
    """
    written = reviews.select("line_no", "review_score", null_if_token("review_comment_message").alias("message")).where(
        "message is not null").dropDuplicates(["line_no"])
    words = F.array_distinct(F.split(F.lower("message"), r"[^\p{L}\p{M}]+"))
    counted = written.select("review_score", F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") <= 2).alias("low_reviews"))
    return counted.withColumn("low_share", F.col("low_reviews") / F.col("reviews"))


def complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return word_scores(read_raw_table(spark, raw_dir, "shop_reviews"))
