"""Table profiling returned as DataFrames: shapes, NULLs, frequencies, repeats.

Each profile of one table is a single aggregation pass whose one-row
result is unpivoted with ``inline``; frequencies and repeat counts are
grouped aggregations that combine on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from starforge.functions.text import NULL_TOKENS, is_null_token
from starforge.operators.ordering import sequence_key


def null_counts(df: DataFrame, table_name: str, tokens=NULL_TOKENS) -> DataFrame:
    """Per column: NULL values and, for text, values equal to a missing-value token."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{len(aggs)}"))
        tok = F.count_if(is_null_token(c, tokens)) if isinstance(f.dataType, StringType) else F.lit(0).cast("bigint")
        aggs.append(tok.alias(f"n{len(aggs)}"))
    row = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{2 * i}").alias("null_count"),
                               F.col(f"n{2 * i + 1}").alias("token_count"))
                      for i, f in enumerate(df.schema.fields)])
    return row.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def column_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: name, 1-based position, Spark SQL type name and non-NULL count."""
    fields = df.schema.fields
    row = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"n{i}") for i, f in enumerate(fields)])
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.col(f"n{i}").alias("non_null"))
                      for i, f in enumerate(fields)])
    return row.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count (every row) and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value as text with its row count."""
    v = F.col(column).cast("string")
    return df.where(F.col(column).isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))


def ranked_value_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank values within each group: most frequent first, ties by value in binary order.

    The ranks come from one gapless numbering over all groups (range
    partitioned, so no group has to fit in one task) minus each group's
    first number.
    """
    order = [*[F.col(g) for g in group_cols], F.desc("count"), F.asc("value")]
    keyed = sequence_key(counts, order, "__n")
    starts = keyed.groupBy(*group_cols).agg(F.min("__n").alias("__start"))
    j = keyed.join(starts, list(group_cols), "inner")
    return j.withColumn("rank", F.col("__n") - F.col("__start") + 1).drop("__n", "__start")


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key values (NULL equals NULL) and rows beyond the first per key."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                       (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"))


def duplicate_surplus(df: DataFrame, key: str) -> DataFrame:
    """For each non-NULL key held by several rows, the rows beyond the first."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select(key, (F.col("n") - 1).alias("surplus")))
