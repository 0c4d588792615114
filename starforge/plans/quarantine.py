"""Publish the star although some text is too long for the warehouse, and set that text aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.ordering import first_seen
from starforge.operators.quality import ConstraintViolation, misfit
from starforge.plans.build import ShopBuild
from starforge.session import scratch_dir, stored
from starforge.sources import warehouse as W
from starforge.sources.layers import read_layer, write_layer

QUARANTINE = "quarantine"


def first_rows(build: ShopBuild) -> dict[str, DataFrame]:
    """For each dimension with text, its keys and the extract row that each member was taken from."""
    def of_labels(dim: DataFrame, label: str, rows: DataFrame, column: str) -> DataFrame:
        seen = first_seen(rows, [column], "line_no", "line_no").withColumnRenamed(column, "__label")
        return dim.join(seen, F.col(label).eqNullSafe(F.col("__label"))).drop("__label")

    return {"dim_customer": build.trusted_customers, "dim_product": build.trusted_products,
            "dim_order_status": of_labels(build.dim_order_status, "status", build.trusted_orders, "order_status"),
            "dim_payment_type": of_labels(build.dim_payment_type, "payment_type", build.payments_by_order.select(
                F.col("payment_type").alias("__type"), "line_no"), "__type")}


def split_unfit(df: DataFrame, spec: W.TableSpec) -> tuple[DataFrame, DataFrame]:
    """The table with NULL for each text that is too long, and those texts with their column and key."""
    limits = {c: t for c, t in spec.type_checks().items() if t.startswith("VARCHAR")}
    fitting = df.withColumns({c: F.when(~misfit(F.col(c), t), F.col(c)) for c, t in limits.items()})
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(misfit(F.col(c), t), F.col(c)).alias("value")) for c, t in limits.items()])
    unfit = df.select(F.col(spec.primary_key).cast("bigint").alias("key_value"), F.inline(values)).where("value is not null")
    return fitting, unfit.select(F.lit(spec.name).alias("table_name"), "column_name", "key_value", "value")


def publish_and_set_aside(spark: SparkSession, star: dict[str, DataFrame], rows: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish all tables of the core star together with the quarantine table, which is returned as read back.

    No row is lost: only the unfit text itself becomes NULL. Keys are checked
    first, and a broken one fails the job with nothing published.
    """
    fitting, unfit = {}, []
    for spec in W.CORE_STAR:
        df = W.delete_quotes(star[spec.name])
        fitting[spec.name] = df
        if spec.name in rows:
            fitting[spec.name], texts = split_unfit(df, spec)
            first = rows[spec.name].select(F.col(spec.primary_key).alias("__key"), "line_no")
            unfit.append(texts.join(first, F.col("key_value") == F.col("__key")).drop("__key"))
    if W.validate(fitting).has_violations():
        raise ConstraintViolation("the star breaks a key or a number is too large; nothing was published")
    order = [s.name for s in sorted(W.CORE_STAR, key=lambda s: bool(s.foreign_keys()))]
    tables = {name: W.SPECS[name].conform(fitting[name]) for name in order} | {QUARANTINE: reduce(DataFrame.unionByName, unfit)}
    write_layer(spark, tables, root, order=[*order, QUARANTINE])
    return read_layer(spark, root)[QUARANTINE]


def publish_with_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the whole core star to a fresh folder; the text that didn't fit, for correction at its source."""
    b = ShopBuild.read(spark, raw_dir)
    star = b.core_star() | {"fact_orders": stored(b.fact_orders, "fact_orders")}
    return publish_and_set_aside(spark, star, first_rows(b), scratch_dir(spark, "warehouse"))
