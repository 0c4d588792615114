"""Headed CSV at the edges of the pipeline: raw extracts in, layer exports out.

The dialect: comma separated, fields quoted when they hold a comma, quote
or line break, inner quotes doubled, timestamps as ``yyyy-MM-dd HH:mm:ss``
and NULL as an empty field. Text is read as text and bound to the declared
schema by header name; missing-value tokens become NULL and every other
value is cast under ANSI rules, so malformed numbers or timestamps fail the
job instead of turning into NULL.

A multi-line CSV file cannot be split, so one file is read by one task:
deliver large extracts as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from starforge.functions.text import NULL_TOKENS, null_if_token

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "FAILFAST"}

WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": TIMESTAMP_FORMAT,
                 "emptyValue": '""', "nullValue": ""}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def bind_schema(text: DataFrame, schema: StructType, tokens=NULL_TOKENS) -> DataFrame:
    """Bind text columns to a declared schema by name: tokens to NULL, then a strict cast."""
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    cols = []
    for f in schema.fields:
        v = null_if_token(F.col(f"`{f.name}`"), tokens)
        if isinstance(f.dataType, StringType):
            cols.append(v.alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.to_timestamp_ntz(v, F.lit(TIMESTAMP_FORMAT)).alias(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return text.select(*cols)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, tokens=NULL_TOKENS) -> DataFrame:
    """Read a headed CSV table with a declared schema (see module notes)."""
    return bind_schema(read_csv_text(spark, path), schema, tokens)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a CSV export: only empty fields are NULL, all other text is kept as is."""
    return bind_schema(read_csv_text(spark, path), schema, tokens=())


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV table whose text reads back byte for byte."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
