"""Cleaning expressions and type narrowing on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.functions.text import NULL_TOKENS, missing_or, null_if_token, strip_quotes
from starforge.operators.cleaning import (drop_columns, fill_defaults, narrow_types, overwrite_where,
                                          whole_number_columns)


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([(t,) for t in NULL_TOKENS] + [(" NA",), ("na",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(null_if_token("s")).collect()]
    assert got[:len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA", "na", "x", None]
    filled = [r[0] for r in df.select(missing_or("s", "d")).collect()]
    assert filled[-1] == "d" and filled[-2] == "x"


def test_strip_quotes_is_idempotent_and_keeps_other_marks(spark):
    # made-up city names with apostrophe-like marks
    df = spark.createDataFrame([("d'oeste",), ('a "b" c',), ("d’oeste ",), (None,)], "s string")
    once = [r[0] for r in df.select(strip_quotes("s").alias("s")).collect()]
    assert once == ["doeste", "a b c", "d’oeste ", None]
    twice = [r[0] for r in df.select(strip_quotes(strip_quotes("s")).alias("s")).collect()]
    assert twice == once


def test_drop_columns_rejects_unknown(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"])


def test_fill_and_overwrite_read_original_masks(spark):
    df = spark.createDataFrame([(None, 1), (5, None)], "a int, b int")
    assert [tuple(r) for r in fill_defaults(df, {"a": 0}).collect()] == [(0, 1), (5, None)]
    out = overwrite_where(df, {"a": F.col("b").isNull(), "b": F.col("a").isNull()}, F.lit(9))
    assert [tuple(r) for r in out.collect()] == [(None, 9), (9, None)]


def test_whole_number_detection(spark):
    df = spark.createDataFrame([(1.0, 1.5, None), (2.0, None, None), (None, 3.0, None)],
                               "a double, b double, c double")
    got = {r["column_name"]: (r["all_whole"], r["target_type"], r["non_null"]) for r in whole_number_columns(df).collect()}
    assert got == {"a": (True, "bigint", 2), "b": (False, "double", 2), "c": (True, "bigint", 0)}
    assert dict(narrow_types(df).dtypes)["a"] == "bigint"
