"""Column-level cleaning: defaults, masks, checked drops and type narrowing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns, failing on a name the table does not have."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default per column, in one projection."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def backfill_where(df: DataFrame, mask: Column, target: str, source: str) -> DataFrame:
    """Copy ``source`` into ``target`` on the rows where ``mask`` holds."""
    return df.withColumn(target, F.when(mask, F.col(source)).otherwise(F.col(target)))


def overwrite_where(df: DataFrame, masks: Mapping[str, Column], value: Column) -> DataFrame:
    """Set each column to ``value`` under its own mask, all masks read before any write.

    One ``withColumns`` evaluates every mask on the input row, so a column
    written earlier cannot change a later mask.
    """
    return df.withColumns({c: F.when(m, value).otherwise(F.col(c)) for c, m in masks.items()})


def whole_number_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """For each floating column: are all non-NULL values whole, and how many are there.

    One aggregation pass over the table gives every column's verdict; the
    result is unpivoted to one row per column.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    aggs = []
    for c in cols:
        x = F.col(c)
        # bool_and over no rows is NULL: an all-NULL column counts as whole
        whole = F.bool_and(F.when(x.isNotNull(), (x % F.lit(1.0)) == F.lit(0.0)))
        aggs.append(F.coalesce(whole, F.lit(True)).alias(f"w_{c}"))
        aggs.append(F.count(x).alias(f"n_{c}"))
    row = df.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"w_{c}").alias("all_whole"),
                                 F.col(f"n_{c}").alias("non_null")) for c in cols])
    out = row.select(F.inline(stacked))
    return out.select("column_name", "all_whole",
                      F.when(F.col("all_whole"), F.lit("bigint")).otherwise(F.lit("double")).alias("target_type"),
                      "non_null")


def narrow_types(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Cast the floating columns whose values are all whole to bigint."""
    verdict = whole_number_columns(df, cols).where("all_whole").select("column_name").collect()
    whole = [r[0] for r in verdict]
    return df.withColumns({c: F.col(c).cast("bigint") for c in whole}) if whole else df
