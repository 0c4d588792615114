"""Whole-layer jobs: raw to trusted, trusted to refined, publish, and the end-to-end build.

Each layer is written as one committed version (see ``sources.layers``):
all its tables or none become visible. Keys depend only on the input rows
and their ``line_no``, so a rerun, also after a stop midway, writes the same
tables with the same keys.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.operators.quality import ConstraintViolation, foreign_key_violations
from starforge.plans import erasure
from starforge.plans.build import ShopBuild
from starforge.session import scratch_dir, stored
from starforge.sources import warehouse as W
from starforge.sources.layers import fingerprint, read_layer, read_manifest, write_layer

CORE_TABLES = ("dim_date", "dim_time", "dim_customer", "dim_order_status", "dim_product", "dim_payment_type",
               "fact_orders")

COUNTS_SCHEMA = "table_name string, row_count bigint"

log = logging.getLogger(__name__)


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNTS_SCHEMA)


def write_trusted_layer(spark: SparkSession, raw_dir: str, root: str, resume: bool = True) -> dict[str, int]:
    """Build the trusted layer from the raw extracts and commit it under ``root``.

    With ``resume``, a layer already committed from the same raw files is
    kept as it is. Customers whose data was erased from the layer stay erased.
    """
    source = fingerprint(spark, raw_dir)
    m = read_manifest(spark, root)
    if resume and m is not None and m.get("source") == source:
        return m["rows"]
    tables = ShopBuild.read(spark, raw_dir).trusted_layer()
    if m is not None and erasure.ERASED in m["tables"]:
        tables |= erasure.erase_in_trusted(tables, read_layer(spark, root)[erasure.ERASED])
    return write_layer(spark, tables, root, extra={"source": source})


def refined_tables(build: ShopBuild, wide: bool = False) -> dict[str, DataFrame]:
    return build.wide_star() if wide else {t: build.core_star()[t] for t in CORE_TABLES}


# Foreign keys of the wide fact: (fact column, dimension, dimension key).
WIDE_REFERENCES = (
    ("status_key", "dim_order_status", "status_key"), ("customer_key", "dim_customer", "customer_key"),
    ("payment_type_key", "dim_payment_type", "payment_type_key"), ("product_key", "dim_product_wide", "product_key"),
    ("purchase_date_key", "dim_date", "date_key"), ("purchase_time_key", "dim_time", "time_key"),
    ("approved_date_key", "dim_date", "date_key"), ("approved_time_key", "dim_time", "time_key"),
    ("carrier_date_key", "dim_date", "date_key"), ("carrier_time_key", "dim_time", "time_key"),
    ("delivered_date_key", "dim_date", "date_key"), ("delivered_time_key", "dim_time", "time_key"),
    ("estimated_date_key", "dim_date", "date_key"), ("ship_limit_date_key", "dim_date", "date_key"),
    ("ship_limit_time_key", "dim_time", "time_key"), ("review_key", "dim_review", "review_key"),
    ("review_created_date_key", "dim_date", "date_key"), ("review_created_time_key", "dim_time", "time_key"),
    ("review_answered_time_key", "dim_time", "time_key"),
)


def assert_fact_keys_resolve(tables: dict[str, DataFrame], wide: bool = False) -> None:
    """Fail when a fact foreign key has no dimension member."""
    if wide:
        refs = [(c, tables[d], k) for c, d, k in WIDE_REFERENCES]
        bad = foreign_key_violations(tables["fact_orders_wide"], refs).limit(1).collect()
    else:
        bad = W.check_foreign_keys(tables).limit(1).collect()
    if bad:
        raise ConstraintViolation(f"fact key without dimension member: {bad[0].asDict()}")


def write_refined_layer(spark: SparkSession, trusted_root: str, root: str, wide: bool = False,
                        resume: bool = True) -> dict[str, int]:
    """Build the refined star from the committed trusted layer and commit it under ``root``."""
    trusted_m = read_manifest(spark, trusted_root)
    if trusted_m is None:
        raise FileNotFoundError(f"no committed trusted layer under {trusted_root}")
    source = f"{trusted_m['version']}:{'wide' if wide else 'core'}"
    m = read_manifest(spark, root)
    if resume and m is not None and m.get("source") == source:
        return m["rows"]
    tables = refined_tables(ShopBuild.from_trusted(read_layer(spark, trusted_root)), wide)
    return write_layer(spark, tables, root, extra={"source": source}, check=lambda written: assert_fact_keys_resolve(written, wide))


def raw_to_trusted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the six trusted tables to a fresh folder; row counts as read back."""
    root = scratch_dir(spark, "trusted")
    return _counts(spark, write_trusted_layer(spark, raw_dir, root))


def _trusted_to_refined(spark: SparkSession, raw_dir: str, wide: bool) -> DataFrame:
    trusted_root = scratch_dir(spark, "trusted")
    write_trusted_layer(spark, raw_dir, trusted_root)
    refined_root = scratch_dir(spark, "refined")
    return _counts(spark, write_refined_layer(spark, trusted_root, refined_root, wide=wide))


def trusted_to_refined(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Core refined job over a freshly written trusted layer; row counts of the seven tables."""
    return _trusted_to_refined(spark, raw_dir, wide=False)


def trusted_to_refined_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wide refined job over a freshly written trusted layer; row counts of the eight tables."""
    return _trusted_to_refined(spark, raw_dir, wide=True)


def core_star_of(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The core star, with the fact written once, since checks and publishing read it several times."""
    star = ShopBuild.read(spark, raw_dir).core_star()
    return star | {"fact_orders": stored(star["fact_orders"], "fact_orders")}


def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Primary-key violations in the seven core star tables (none for a correct build)."""
    return W.check_primary_keys(core_star_of(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact foreign keys without a dimension member (none for a correct build)."""
    return W.check_foreign_keys(core_star_of(spark, raw_dir))


def check_column_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values of the core star, after quote deletion, that do not fit their declared type."""
    star = {n: W.delete_quotes(df) for n, df in core_star_of(spark, raw_dir).items()}
    return W.check_column_types(star)


def warehouse_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate and publish the core star to a fresh warehouse folder."""
    return W.publish_files(spark, core_star_of(spark, raw_dir), scratch_dir(spark, "warehouse"))


def warehouse_table_create(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the seven typed warehouse tables in the catalog from the spec, then fill them.

    Each table is created empty with its declared column types, then the
    core star built from ``raw_dir`` is loaded by column name (dimensions
    first). The whole star is checked before that: if a table breaks its
    types or keys, it is marked ``rejected`` and all tables stay empty, so no
    fact points to missing rows. Returns each created column with its
    declared and Spark types, and its table's row count after the load.
    """
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    columns = W.create_catalog_tables(spark, scratch_dir(spark, "tables"), database=database)
    star = {name: W.delete_quotes(df) for name, df in core_star_of(spark, raw_dir).items()}
    rejected = set()
    if W.validate(star).has_violations():
        rejected = {name for name, bad in W.row_violations(star).items() if bad.first()[0]}
    else:
        for spec in W.CORE_STAR:
            W.load_table(spark, star[spec.name], f"{database}.{spec.name}", spec, remove_quotes=False)
    counts = spark.createDataFrame(
        [(s.name, spark.table(f"{database}.{s.name}").count(), s.name in rejected) for s in W.CORE_STAR],
        "table_name string, rows bigint, rejected boolean")
    return columns.join(counts, "table_name", "left")


def warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load dim_customer into a new empty catalog table by column name; the table read back.

    A rejected load (a value too long or a key beyond INTEGER) loads
    nothing, so the result is then empty; the log names the columns.
    """
    spec = W.SPECS["dim_customer"]
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.dim_customer"
    loc = scratch_dir(spark, "dim_customer")
    spark.sql(f"CREATE TABLE {table} ({spec.ddl()}) USING parquet LOCATION '{loc}'")
    dim = ShopBuild.read(spark, raw_dir).dim_customer
    try:
        W.load_table(spark, dim, table, spec)
    except W.LoadRejected as reason:
        log.warning("%s", reason)
        return spark.table(table).limit(0)
    return spark.table(table).select(F.col("customer_key").cast("int"), "zip_prefix", "city", "state")


def warehouse_jdbc_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the core star over JDBC to an in-memory database private to this process."""
    url = f"jdbc:derby:memory:star{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    return W.publish_jdbc(spark, core_star_of(spark, raw_dir), url, props)


def build_star(spark: SparkSession, raw_dir: str, work_root: str, mode: str = "errorifexists") -> DataFrame:
    """Raw extracts to the published star in one restartable run.

    Each layer is committed as a whole before the next one reads it. On a
    rerun, a layer already committed from the same input is reused and a
    half-written one is ignored and redone, so a stopped run started again
    ends with the same tables. The warehouse is published once per refined
    version.
    """
    root = work_root.rstrip("/")
    trusted = write_trusted_layer(spark, raw_dir, f"{root}/trusted")
    refined = write_refined_layer(spark, f"{root}/trusted", f"{root}/refined")
    refined_version = read_manifest(spark, f"{root}/refined")["version"]
    wh = read_manifest(spark, f"{root}/warehouse")
    if wh is not None and wh.get("source") == refined_version:
        published = wh["rows"]
    else:
        tables = read_layer(spark, f"{root}/refined")
        result = W.publish_files(spark, tables, f"{root}/warehouse",
                                 mode="overwrite" if wh is not None else mode, source=refined_version)
        published = {r["table_name"]: r["published_rows"] for r in result.collect()}
    rows = ([("trusted", t, int(n)) for t, n in trusted.items()]
            + [("refined", t, int(n)) for t, n in refined.items()]
            + [("warehouse", t, int(n)) for t, n in published.items()])
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def star_build_end_to_end(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The end-to-end build into a fresh work folder; row counts per layer and table."""
    return build_star(spark, raw_dir, scratch_dir(spark, "star"))


def layer_csv_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the trusted layer as headed CSV and verify the files read back identically."""
    from starforge.plans.ingest import export_layer_csv
    trusted_root = scratch_dir(spark, "trusted")
    write_trusted_layer(spark, raw_dir, trusted_root)
    return export_layer_csv(spark, read_layer(spark, trusted_root), scratch_dir(spark, "csv-export"))


def customer_data_erasure(spark: SparkSession, raw_dir: str, cutoff: str = "2017-07-01 00:00:00") -> DataFrame:
    """Write the trusted layer and the wide star, erase customers without an order since ``cutoff``, and list what is left."""
    trusted_root, refined_root = scratch_dir(spark, "trusted"), scratch_dir(spark, "refined")
    write_trusted_layer(spark, raw_dir, trusted_root)
    write_refined_layer(spark, trusted_root, refined_root, wide=True)
    erasure.erase_inactive_customers(spark, trusted_root, refined_root, cutoff)
    return erasure.personal_data_left(read_layer(spark, trusted_root), read_layer(spark, refined_root))
