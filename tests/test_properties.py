"""Property checks of the order-dependent operators against brute force on random small inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st

from starforge.operators.ordering import keep_first, sequence_key

ROWS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "hot"])), st.integers(0, 50)),
                min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 9), start=st.integers(0, 3))
def test_sequence_key_is_the_sorted_position(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "k string, line_no long").repartition(parts)
    got = sorted((r["key"], r["line_no"]) for r in sequence_key(df, ["line_no"], "key", start=start).collect())
    assert [k for k, _ in got] == list(range(start, start + len(rows)))
    assert [ln for _, ln in got] == sorted(ln for _, ln in rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 9))
def test_keep_first_keeps_each_keys_smallest_line(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, line_no long").repartition(parts)
    got = {r["k"]: r["line_no"] for r in keep_first(df, ["k"], "line_no").collect()}
    want = {}
    for k, ln in rows:
        want[k] = min(ln, want.get(k, ln))
    assert got == want
