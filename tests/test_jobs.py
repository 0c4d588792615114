"""Layer jobs: committed layers, restarts after a stop, and reuse of finished layers."""

from __future__ import annotations

import os

from starforge.plans import jobs
from starforge.sources.layers import new_version, read_layer, read_manifest

from conftest import data_dir


def _tables(spark, root):
    return {n: df for n, df in read_layer(spark, root).items()}


def test_restart_after_a_stop_matches_an_uninterrupted_run(spark, scratch):
    raw = data_dir("sf0.001")
    straight = os.path.join(scratch, "straight")
    stopped = os.path.join(scratch, "stopped")
    jobs.build_star(spark, raw, straight)

    # the stopped run got as far as the trusted layer and part of a refined version
    jobs.write_trusted_layer(spark, raw, f"{stopped}/trusted")
    _, half = new_version(f"{stopped}/refined")
    read_layer(spark, f"{stopped}/trusted")["orders"].limit(3).write.parquet(f"{half}/dim_date")
    assert read_manifest(spark, f"{stopped}/refined") is None

    result = {(r["layer"], r["table_name"]): r["row_count"]
              for r in jobs.build_star(spark, raw, stopped).collect()}
    a, b = _tables(spark, f"{straight}/refined"), _tables(spark, f"{stopped}/refined")
    assert set(a) == set(b)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name
    assert result[("refined", "fact_orders")] == a["fact_orders"].count()
    assert result[("warehouse", "fact_orders")] == a["fact_orders"].count()


def test_rerun_reuses_committed_layers(spark, scratch):
    raw = data_dir("sf0.001")
    jobs.build_star(spark, raw, scratch)
    versions = {layer: read_manifest(spark, f"{scratch}/{layer}")["version"]
                for layer in ("trusted", "refined", "warehouse")}
    jobs.build_star(spark, raw, scratch)
    again = {layer: read_manifest(spark, f"{scratch}/{layer}")["version"]
             for layer in ("trusted", "refined", "warehouse")}
    assert again == versions


def test_layer_jobs_report_the_tables_they_wrote(spark):
    from pyspark.sql import functions as F

    from starforge.plans.build import ShopBuild
    raw = data_dir("odd")
    b = ShopBuild.read(spark, raw)
    trusted = {r["table_name"]: r["row_count"] for r in jobs.raw_to_trusted(spark, raw).collect()}
    assert trusted == {n: df.count() for n, df in b.trusted_layer().items()}
    refined = {r["table_name"]: r["row_count"] for r in jobs.trusted_to_refined(spark, raw).collect()}
    assert refined == {n: df.count() for n, df in b.core_star().items()}
    types = {(r["table_name"], r["column_name"]): r["violations"] for r in jobs.check_column_types(spark, raw).collect()}
    long_states = b.dim_customer.where(F.char_length(F.translate("state", "'\"", "")) > 2).count()
    assert types.get(("dim_customer", "state"), 0) == long_states
    assert jobs.check_primary_keys(spark, raw).count() == 0


def test_reports_run_on_a_committed_trusted_layer(spark, scratch):
    from starforge.plans import marts
    raw = data_dir("odd")
    jobs.write_trusted_layer(spark, raw, scratch)
    for report in (marts.monthly_orders, marts.paid_by_type_and_status, marts.category_revenue,
                   marts.fanout_audit, marts.customer_order_history):
        a, b = report(spark, raw), report(spark, scratch)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
