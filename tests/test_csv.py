"""CSV edges: exact round trips, header binding by name, tokens and malformed values."""

from __future__ import annotations

import os

import datetime as dt
import decimal

import pytest
from pyspark.sql.types import StructType

from starforge.plans.ingest import current_csv_export, export_layer_csv, null_cell_counts, read_raw_csv
from starforge.sources.csv import read_csv_exact, read_csv_table, write_csv_table
from starforge.sources.raw import RAW_TABLES, read_raw_table

from conftest import data_dir

SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "k", "type": "long", "nullable": True, "metadata": {}},
    {"name": "t", "type": "string", "nullable": True, "metadata": {}},
    {"name": "ts", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
    {"name": "m", "type": "decimal(18,2)", "nullable": True, "metadata": {}}]})

# made-up text with quotes, commas, line breaks, blanks and non-ASCII
ROWS = [(1, ' lead and trail ', dt.datetime(2018, 1, 2, 3, 4, 5), decimal.Decimal("1.50")),
        (2, 'a "quoted", comma\nand a second line', None, decimal.Decimal("0.00")),
        (3, "naïve café 🍰", dt.datetime(1900, 12, 31), None),
        (4, None, dt.datetime(2017, 10, 15), decimal.Decimal("-2.25"))]


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv_table(df, f"{scratch}/t")
    back = read_csv_exact(spark, f"{scratch}/t", SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == ROWS


def test_header_binds_by_name_and_tokens_become_null(spark, scratch):
    path = f"{scratch}/x.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('m,ts,t,k\n1.25,2018-01-02 03:04:05,N/A,7\n,,"x, y",8\n')
    got = sorted(map(tuple, read_csv_table(spark, path, SCHEMA).collect()), key=lambda r: r[0])
    assert got == [(7, None, dt.datetime(2018, 1, 2, 3, 4, 5), decimal.Decimal("1.25")), (8, "x, y", None, None)]


def test_malformed_timestamp_fails(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("k,t,ts,m\n1,a,2018-13-45 99:00:00,1.00\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, SCHEMA).collect()


def test_raw_extracts_ingest_with_null_counts(spark, scratch):
    for t in RAW_TABLES:
        write_csv_table(read_raw_table(spark, data_dir("odd"), t).coalesce(1), f"{scratch}/{t}.csv")
    counts = {r["table_name"]: (r["row_count"], r["null_cells"]) for r in
              null_cell_counts(read_raw_csv(spark, scratch)).collect()}
    for t in RAW_TABLES:
        src = read_raw_table(spark, data_dir("odd"), t)
        assert counts[t][0] == src.count()
    orders = read_raw_csv(spark, scratch).orders
    assert orders.exceptAll(read_raw_table(spark, data_dir("odd"), "shop_orders")).count() == 0


def test_layer_export_reads_back_identically(spark, scratch):
    from starforge.plans.build import ShopBuild
    layer = ShopBuild.read(spark, data_dir("odd")).trusted_layer()
    chosen = {k: layer[k] for k in ("reviews", "customers")}
    result = {r["table_name"]: (r["row_count"], r["mismatched_rows"]) for r in
              export_layer_csv(spark, chosen, scratch).collect()}
    assert result["reviews"][1] == 0 and result["customers"][1] == 0
    assert result["reviews"][0] == layer["reviews"].count()
    export_layer_csv(spark, {"customers": layer["customers"]}, scratch)  # a later export replaces it
    current = current_csv_export(spark, scratch)
    assert list(current) == ["customers"]
    assert [p for p in os.listdir(scratch) if p[0] != "_"] == ["customers"]  # whoever reads the folder finds the last export only
    assert current["customers"].exceptAll(layer["customers"]).count() == 0


def test_mismatch_counts_multisets(spark):
    from starforge.plans.ingest import mismatch_counts
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "k long, t string")
    b = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k long, t string")
    assert mismatch_counts(a, b) == (3, 3)
    assert mismatch_counts(a, a) == (4, 0)
