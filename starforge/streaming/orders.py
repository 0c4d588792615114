"""Order extracts that arrive as a stream of files.

Two restartable Structured Streaming jobs read a folder of arriving order
files. Progress lives in the query's checkpoint; results go to append-only
logs, and every read of a log merges it to one row per key, so a stop and
restart at any point ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.ordering import keep_first
from starforge.sources.raw import raw_schema


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order extract folder as a stream of rows with the declared schema."""
    reader = spark.readStream.schema(raw_schema("shop_orders"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


# landing: one row per order, the one with the smallest line_no -------------

def start_order_landing(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing arriving order rows; late and repeated rows are never dropped.

    Spark's file sink logs the files of every batch, so a batch that is run
    again after a stop replaces its first attempt for all readers.
    """
    stream = order_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(f"{landing_dir.rstrip('/')}/log")


def landed_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table: one row per order_id, the one with the smallest line_no, columns unchanged."""
    log = spark.read.schema(raw_schema("shop_orders")).parquet(f"{landing_dir.rstrip('/')}/log")
    return keep_first(log, ["order_id"], "line_no")


# per-day counts, late rows included -----------------------------------------

def _days_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/orders-by-day"


def _count_batch(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrived = keep_first(batch.where("order_purchase_timestamp is not null"), ["order_id"], "line_no").select(
            F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_id", "order_status", "line_no")
        arrived.hint("rebalance", "purchase_date").write.mode("append").partitionBy("purchase_date").parquet(
            _days_dir(out_dir))
        # calendar days: a few thousand at most
        days = [r[0] for r in batch.select(F.to_date("order_purchase_timestamp")).distinct().collect() if r[0]]
        seen = spark.read.schema("order_id string, order_status string, line_no bigint, purchase_date date").parquet(
            _days_dir(out_dir)).where(F.col("purchase_date").isin(days))
        counts = keep_first(seen, ["purchase_date", "order_id"], "line_no").groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == "delivered").alias("delivered"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled"))
        counts.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(
            f"{out_dir.rstrip('/')}/log")
    return write


def start_daily_order_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day order, delivered and canceled counts current as rows arrive, however late.

    Arrived orders are kept by purchase day. Each micro-batch counts the days
    it touches again, from all their orders, and appends those days to a log.
    So a row updates its day whenever it comes, a re-delivered order counts
    once, and the stream holds no state. Orders without a purchase time belong
    to no day.
    """
    stream = order_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_count_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_order_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per purchase day: each day's row from its latest micro-batch."""
    log = spark.read.schema("purchase_date date, orders bigint, delivered bigint, canceled bigint, epoch bigint") \
        .parquet(f"{out_dir.rstrip('/')}/log")
    latest = keep_first(log, ["purchase_date"], F.desc("epoch"))
    return latest.select("purchase_date", "orders", "delivered", "canceled")
