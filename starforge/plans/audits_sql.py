"""Reference SQL (DuckDB) for the raw-extract profiles, generated from the declared schemas."""

from pyspark.sql.types import DoubleType, StringType

from starforge.plans.audits import CATEGORICAL_COLUMNS, KEY_SETS
from starforge.plans.star_sql import TOKENS
from starforge.sources.raw import RAW_TABLES, raw_schema


def _fields(table: str):
    return raw_schema(table).fields


RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {f.name} IN {TOKENS})" if isinstance(f.dataType, StringType) else "CAST(0 AS BIGINT)")
    + f" AS token_count FROM {t}"
    for t in RAW_TABLES for f in _fields(t))

RAW_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null FROM {t}"
    for t in RAW_TABLES for i, f in enumerate(_fields(t)))

RAW_TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(_fields(t))} AS INTEGER) AS column_count FROM {t}"
    for t in RAW_TABLES)

RAW_VALUE_COUNTS_SQL = "SELECT table_name, column_name, value, count, row_number() OVER (" \
    "PARTITION BY table_name, column_name ORDER BY count DESC, value) AS rank FROM (\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY 3"
        for t, c in CATEGORICAL_COLUMNS) + "\n)"

RAW_DUPLICATE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, count(*) AS distinct_keys, "
    f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeat_rows "
    f"FROM (SELECT {', '.join(k)}, count(*) AS n FROM {t} GROUP BY {', '.join(k)})"
    for t, k in KEY_SETS)

PAYMENT_DUPLICATE_SURPLUS_SQL = """
SELECT order_id, count(*) - 1 AS surplus FROM shop_payments
WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

ORDERS_HEAD_TAIL_SQL = """
SELECT * FROM (SELECT 'head' AS "end", line_no, * EXCLUDE (line_no) FROM shop_orders ORDER BY line_no LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", line_no, * EXCLUDE (line_no) FROM shop_orders ORDER BY line_no DESC LIMIT 5)"""

NARROW_NUMERIC_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, coalesce(bool_and({f.name} % 1 = 0), true) AS all_whole, "
    f"CASE WHEN coalesce(bool_and({f.name} % 1 = 0), true) THEN 'bigint' ELSE 'double' END AS target_type, "
    f"count({f.name}) AS non_null FROM shop_products"
    for f in _fields("shop_products") if isinstance(f.dataType, DoubleType))
