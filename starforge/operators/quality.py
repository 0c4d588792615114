"""Data-quality guards and constraint checks that return their violations.

Checks are distributed aggregations; only the handful of offending keys
(or none) ever reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


class ConstraintViolation(ValueError):
    """A key or type constraint does not hold."""


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when a key value (NULL included) is held by more than one row."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise ConstraintViolation(f"{what}: repeated key {shown} ({dup[0]['count']} rows)")


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or held by more than one row, per table.

    ``tables`` maps a table name to ``(df, key_column)``. Returns
    ``table_name, key_value, rows``.
    """
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("rows") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "rows"))
    return _union(parts)


def foreign_key_violations(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL fact keys without a dimension member.

    ``references`` holds ``(fact_column, dimension, dimension_key)``. The
    fact is read once: its key columns are unpivoted to
    ``(column_name, key_value)`` pairs and aggregated to distinct values
    with counts (combined on the map side), then one anti join against the
    dimension keys, tagged with the fact column they serve, leaves the
    missing ones. Returns ``column_name, key_value, rows``.
    """
    cells = F.array(*[F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("key_value"))
                      for col, _, _ in references])
    values = (fact.select(F.inline(cells)).where(F.col("key_value").isNotNull())
              .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))
    members = _union([dim.select(F.lit(col).alias("column_name"), F.col(key).cast("bigint").alias("key_value"))
                      for col, dim, key in references])
    return values.join(members, ["column_name", "key_value"], "left_anti").select("column_name", "key_value", "rows")


INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def type_violations(tables: Mapping[str, tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """Count values that do not fit their declared warehouse type.

    ``tables`` maps a name to ``(df, {column: declared type})`` with types
    ``INTEGER``, ``VARCHAR(n)`` or ``DECIMAL(p,s)``. NULL always fits; a
    VARCHAR length counts Unicode code points, blanks included. One
    aggregation pass per table. Returns ``table_name, column_name,
    violations`` for columns with at least one violation.
    """
    parts = []
    for name, (df, spec) in tables.items():
        aggs = [F.count_if(misfit(F.col(c), t)).alias(c) for c, t in spec.items()]
        row = df.agg(*aggs)
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("violations"))
                          for c in spec])
        out = row.select(F.inline(cells)).where(F.col("violations") > 0)
        parts.append(out.select(F.lit(name).alias("table_name"), "column_name", "violations"))
    return _union(parts)


def misfit(c, declared: str):
    """True where a non-NULL value does not fit the declared SQL type."""
    t = declared.strip().upper()
    if t.startswith("VARCHAR"):
        n = int(t[t.index("(") + 1:t.index(")")])
        return c.isNotNull() & (F.char_length(c.cast("string")) > n)
    if t in ("INTEGER", "INT"):
        as_long = c.try_cast("bigint")
        return c.isNotNull() & (as_long.isNull() | (as_long < INT32_MIN) | (as_long > INT32_MAX))
    if t.startswith("DECIMAL") or t.startswith("NUMERIC"):
        target = t.replace("NUMERIC", "DECIMAL").lower() if "(" in t else "decimal(38,18)"
        return c.isNotNull() & c.try_cast(target).isNull()
    if t in ("TIMESTAMP", "TIMESTAMP_NTZ"):
        return c.isNotNull() & c.try_cast("timestamp_ntz").isNull()
    return F.lit(False)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
