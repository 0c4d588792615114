"""Order-dependent operators against brute-force answers, on small rows with odd cases."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starforge.operators.ordering import (partitions_for, duplicate_flag, first_seen, group_count, head_tail, keep_first,
                                          reserve_keys, sequence_key, stack_columns)


def _frame(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, line_no bigint, v double")
    return df.repartition(parts)


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = None if i % 37 == 0 else rnd.choice(["a", "b", "c", "hot", "hot", "hot", "hot"])
        rows.append((k, rnd.randrange(0, 10_000), rnd.random()))
    rows += [rows[5], rows[5], rows[11]]  # verbatim copies share their line_no
    return rows


def test_sequence_key_matches_sorted_positions(spark):
    rows = _rows()
    expected = sorted(r[1] for r in rows)
    for parts in (1, 3, 17):
        got = sequence_key(_frame(spark, rows, parts), ["line_no"], "key").select("key", "line_no").collect()
        got = sorted((r["key"], r["line_no"]) for r in got)
        assert [k for k, _ in got] == list(range(1, len(rows) + 1))
        assert [ln for _, ln in got] == expected


def test_sequence_key_start_and_composite_order(spark):
    rows = [("x", 2, 1.0), ("x", 1, 2.0), ("y", 1, 0.5), (None, 5, 0.0)]
    df = spark.createDataFrame(rows, "k string, line_no bigint, v double")
    got = sequence_key(df, ["line_no", F.desc("v")], "key", start=0).orderBy("key").collect()
    assert [(r["key"], r["line_no"], r["v"]) for r in got] == [(0, 1, 2.0), (1, 1, 0.5), (2, 2, 1.0), (3, 5, 0.0)]


def test_reserved_keys_leave_room_for_each_rows_copies(spark):
    draw = random.Random(8)
    rows = [(i, draw.randrange(0, 5)) for i in range(400)]
    expected, following = {}, 1
    for i, copies in rows:
        expected[i], following = following, following + copies
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "line_no bigint, copies bigint").repartition(parts)
        got = reserve_keys(df, ["line_no"], "copies", "first", partitions=parts)
        assert {r["line_no"]: r["first"] for r in got.collect()} == expected
    assert reserve_keys(df.limit(0), ["line_no"], "copies", "first").count() == 0


def test_sequence_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, line_no bigint")
    assert sequence_key(df, ["line_no"], "key").count() == 0


def test_keep_first_keeps_smallest_line_per_key_with_null_group(spark):
    rows = _rows()
    want = {}
    for k, ln, v in rows:
        if k not in want or ln < want[k][0]:
            want[k] = (ln, v)
    for parts in (1, 4):
        got = {r["k"]: (r["line_no"], r["v"]) for r in keep_first(_frame(spark, rows, parts), ["k"], "line_no").collect()}
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}


def test_first_seen_and_duplicate_flag(spark):
    rows = [("a", 3, 0.0), ("a", 1, 0.0), (None, 2, 0.0), (None, 9, 0.0), ("b", 4, 0.0)]
    df = spark.createDataFrame(rows, "k string, line_no bigint, v double")
    assert {(r["k"], r["first_pos"]) for r in first_seen(df, ["k"], "line_no").collect()} == \
        {("a", 1), (None, 2), ("b", 4)}
    flags = {r["line_no"]: r["is_duplicate"] for r in duplicate_flag(df, ["k"], "line_no").collect()}
    assert flags == {1: False, 3: True, 2: False, 9: True, 4: False}


def test_group_count_gives_a_null_key_no_count(spark):
    rows = [("a", 1, 0.0), ("a", 2, 0.0), (None, 3, 0.0), (None, 4, 0.0), (None, 5, 0.0)]
    df = spark.createDataFrame(rows, "k string, line_no bigint, v double")
    got = {r["line_no"]: r["group_rows"] for r in group_count(df, ["k"]).collect()}
    assert got == {1: 2, 2: 2, 3: None, 4: None, 5: None}


def test_head_tail(spark):
    df = spark.createDataFrame([(None, i, 0.0) for i in range(20)], "k string, line_no bigint, v double")
    assert [r["line_no"] for r in head_tail(df, 3, "line_no", "head").collect()] == [0, 1, 2]
    assert sorted(r["line_no"] for r in head_tail(df, 3, "line_no", "tail").collect()) == [17, 18, 19]


def test_stack_columns_orders_by_column_then_row(spark):
    a = spark.createDataFrame([(1, "x", "y"), (2, None, "z")], "line_no bigint, c1 string, c2 string")
    b = spark.createDataFrame([(7, "w")], "line_no bigint, c3 string")
    out = stack_columns([(a, ["c1", "c2"], "line_no"), (b, ["c3"], "line_no")])
    got = sorted((r["stack_pos"]["column_index"], r["stack_pos"]["row_order"], r["value"]) for r in out.collect())
    assert got == [(0, 1, "x"), (0, 2, None), (1, 1, "y"), (1, 2, "z"), (2, 7, "w")]


def test_broadcast_check_measures_bytes(spark):
    from starforge.operators.keys import broadcast_if_small
    # made-up long texts: few rows, many bytes
    df = spark.createDataFrame([(i, "x" * 10_000) for i in range(50)], "k long, t string")
    big = broadcast_if_small(df, limit_rows=1000, limit_bytes=100_000)
    small = broadcast_if_small(df, limit_rows=1000, limit_bytes=10_000_000)
    joined_big = spark.range(10).join(big, F.col("id") == F.col("k"))
    joined_small = spark.range(10).join(small, F.col("id") == F.col("k"))
    assert "broadcast" not in joined_big._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in joined_small._jdf.queryExecution().analyzed().toString().lower()


def test_sequence_key_with_explicit_partitions(spark):
    rows = _rows(300, seed=9)
    got = sequence_key(_frame(spark, rows, 5), ["line_no"], "key", partitions=11).select("key", "line_no").collect()
    assert sorted(r["key"] for r in got) == list(range(1, len(rows) + 1))
    assert [r["line_no"] for r in sorted(got, key=lambda r: r["key"])] == sorted(r[1] for r in rows)


def test_larger_files_are_sorted_in_more_partitions(spark, scratch):
    spark.range(200_000).write.parquet(f"{scratch}/ids")
    rows = spark.read.parquet(f"{scratch}/ids")
    assert partitions_for(rows) is None  # the session's number is enough
    assert 10 < partitions_for(rows, 50_000) < partitions_for(rows.union(rows), 50_000) < partitions_for(rows, 5_000)
    assert partitions_for(spark.range(10)) is None
