"""Key maps on small rows: unknown keys stay, NULL matches NULL, repeats fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.operators.keys import checked_lookup, dimension_lookup, remap_key


def test_remap_keeps_unknown_rows_and_matches_null(spark):
    facts = spark.createDataFrame([("a", 1), ("z", 2), (None, 3)], "nat string, v int")
    look = spark.createDataFrame([("a", 10), (None, 99)], "nat string, sk long")
    got = {r["v"]: r["sk"] for r in remap_key(facts, look, [("nat", "nat")], ["sk"]).collect()}
    assert got == {1: 10, 2: None, 3: 99}
    strict = {r["v"]: r["sk"] for r in remap_key(facts, look, [("nat", "nat")], ["sk"], null_safe=False).collect()}
    assert strict == {1: 10, 2: None, 3: None}


def test_checked_lookup_fails_on_repeat(spark):
    ok = spark.createDataFrame([("a", 1), ("b", 2)], "nat string, sk long")
    assert sorted(map(tuple, checked_lookup(ok, ["nat"], ["sk"], "t").collect())) == [("a", 1), ("b", 2)]
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "nat string, sk long")
    with pytest.raises(Exception):
        checked_lookup(bad, ["nat"], ["sk"], "t").collect()


def test_dimension_lookup_null_member(spark):
    rows = spark.createDataFrame([("x",), (None,), ("y",)], "attr string")
    dim = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k long, attr string")
    got = sorted((r["attr"] or "", r["attr_key"]) for r in dimension_lookup(rows, dim, [("attr", "attr")], "k",
                                                                               alias="attr_key").collect())
    assert got == [("", 2), ("x", 1), ("y", 3)]
    assert dimension_lookup(rows, dim, [("attr", "attr")], "k").where(F.col("k").isNull()).count() == 0


def test_remap_on_a_composite_key(spark):
    facts = spark.createDataFrame([(2018, 1, 2, "a"), (2018, 1, 3, "b"), (None, None, None, "c")],
                                  "y int, m int, d int, tag string")
    days = spark.createDataFrame([(2018, 1, 2, 0), (None, None, None, 7)], "y int, m int, d int, day_key long")
    got = {r["tag"]: r["day_key"] for r in
           remap_key(facts, days, [("y", "y"), ("m", "m"), ("d", "d")], ["day_key"]).collect()}
    assert got == {"a": 0, "b": None, "c": 7}
