"""Publishing: validation before any write, all-or-nothing files, refusal of a second publish, JDBC."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starforge.plans import jobs
from starforge.plans.build import ShopBuild
from starforge.sources import warehouse as W
from starforge.sources.layers import read_manifest

from conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return ShopBuild.read(spark, data_dir("sf0.001")).core_star()


def test_publish_then_refuse_then_overwrite(spark, star, scratch):
    first = {r["table_name"]: r["published_rows"] for r in W.publish_files(spark, star, scratch).collect()}
    assert first["fact_orders"] == star["fact_orders"].count() > 0
    version = read_manifest(spark, scratch)["version"]
    with pytest.raises(W.PublishRefused):
        W.publish_files(spark, star, scratch)
    assert read_manifest(spark, scratch)["version"] == version
    W.publish_files(spark, star, scratch, mode="overwrite")
    assert read_manifest(spark, scratch)["version"] != version
    assert W.read_published(spark, scratch)["dim_time"].count() == star["dim_time"].count()


def test_violation_publishes_nothing(spark, star, scratch):
    # a made-up three-letter state breaks VARCHAR(2), and a repeated key breaks the primary key
    bad_customer = star["dim_customer"].withColumn(
        "state", F.when(F.col("customer_key") == 1, F.lit("XYZ")).otherwise(F.col("state")))
    dup = star["dim_order_status"].unionByName(star["dim_order_status"].limit(1))
    tables = dict(star, dim_customer=bad_customer, dim_order_status=dup)
    result = {r["table_name"]: (r["violations"], r["published_rows"]) for r in
              W.publish_files(spark, tables, scratch).collect()}
    assert result["dim_customer"] == (1, 0)
    assert result["dim_order_status"] == (2, 0)
    assert all(p == 0 for _, p in result.values())
    assert read_manifest(spark, scratch) is None


def test_unknown_foreign_key_is_reported(spark, star):
    fact = star["fact_orders"].withColumn("product_key", F.when(F.col("fact_key") == 1, F.lit(10**6))
                                          .otherwise(F.col("product_key")))
    found = W.check_foreign_keys(dict(star, fact_orders=fact)).collect()
    assert [(r["column_name"], r["key_value"], r["rows"]) for r in found] == [("product_key", 10**6, 1)]
    assert W.check_primary_keys(star).count() == 0


def test_load_matches_by_name_and_rejects_too_long(spark, star, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    spec = W.SPECS["dim_customer"]
    spark.sql(f"CREATE TABLE {db}.c ({spec.ddl()}) USING parquet LOCATION '{scratch}/c'")
    reordered = star["dim_customer"].select("state", "city", "customer_key", "zip_prefix")
    W.load_table(spark, reordered, f"{db}.c", spec)
    back = spark.table(f"{db}.c")
    assert back.exceptAll(W.delete_quotes(star["dim_customer"]).select(*back.columns)).count() == 0
    spark.sql(f"CREATE TABLE {db}.d ({spec.ddl()}) USING parquet LOCATION '{scratch}/d'")
    too_long = star["dim_customer"].withColumn("city", F.lit("x" * 51))
    with pytest.raises(W.LoadRejected):
        W.load_table(spark, too_long, f"{db}.d", spec)
    assert spark.table(f"{db}.d").count() == 0


def test_jdbc_publish_to_private_in_memory_database(spark, star):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    result = {r["table_name"]: r["published_rows"] for r in W.publish_jdbc(spark, star, url, props).collect()}
    assert result == {n: df.count() for n, df in star.items()}
    back = spark.read.jdbc(url, "dim_customer", properties=props)
    assert dict(back.dtypes)["customer_key"] == "int"
    with pytest.raises(Exception):
        W.publish_jdbc(spark, star, url, props)


def test_jdbc_publish_with_a_violation_writes_nothing(spark, star):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # a made-up four-letter state breaks VARCHAR(2)
    bad = dict(star, dim_customer=star["dim_customer"].withColumn(
        "state", F.when(F.col("customer_key") == 1, F.lit("ABCD")).otherwise(F.col("state"))))
    result = {r["table_name"]: (r["violations"], r["published_rows"]) for r in
              W.publish_jdbc(spark, bad, url, props).collect()}
    assert result["dim_customer"] == (1, 0) and all(p == 0 for _, p in result.values())
    with pytest.raises(Exception):
        spark.read.jdbc(url, "dim_date", properties=props).count()


def test_jdbc_publish_beside_an_existing_table_writes_nothing(spark, star):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.range(3).write.jdbc(url, "fact_orders", properties=props)
    with pytest.raises(FileExistsError, match="fact_orders"):
        W.publish_jdbc(spark, star, url, props)
    with pytest.raises(Exception):
        spark.read.jdbc(url, "dim_customer", properties=props)


def test_catalog_tables_are_filled_as_a_whole_or_stay_empty(spark):
    filled = jobs.warehouse_table_create(spark, data_dir("sf0.001")).select("table_name", "rows", "rejected").distinct().collect()
    assert len(filled) == 7
    assert all(r["rows"] == 0 for r in filled) if any(r["rejected"] for r in filled) else all(r["rows"] > 0 for r in filled)
