"""The warehouse side of the star: declared table specs, validation and publishing.

A ``TableSpec`` declares each warehouse table once: column names, SQL
types, the primary key and foreign keys. From it come the Spark schema,
the DDL for the Spark catalog, the column types for a JDBC target and the
checks that must pass before anything is written.

Publishing to files is all or nothing: the seven tables of one publication
go to a new version folder, and a small manifest naming that folder is
written last, with an atomic rename. Readers follow the manifest, so they
see either the previous publication or the new one, never a mix.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from starforge.functions.text import strip_quotes
from starforge.sources.layers import CommitConflict, read_layer, read_manifest, write_layer
from starforge.operators.quality import foreign_key_violations, misfit, primary_key_violations, type_violations


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str                      # INTEGER, VARCHAR(n) or DECIMAL(p,s)
    references: tuple[str, str] | None = None   # (table, key column)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    checked: tuple[str, ...] = field(default=())   # columns whose declared type is validated

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def spark_schema(self) -> StructType:
        return StructType([StructField(c.name, _spark_type(c.sql_type), True) for c in self.columns])

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE`` in Spark SQL (VARCHAR lengths are enforced on insert)."""
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)

    def jdbc_column_types(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)

    def type_checks(self) -> dict[str, str]:
        return {c.name: c.sql_type for c in self.columns if c.name in self.checked}

    def foreign_keys(self) -> list[tuple[str, str, str]]:
        return [(c.name, *c.references) for c in self.columns if c.references]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in declared order, cast to their Spark types."""
        missing = [c for c in self.column_names if c not in df.columns]
        if missing:
            raise ValueError(f"{self.name}: missing columns {missing}")
        return df.select(*[F.col(c.name).cast(_spark_type(c.sql_type)).alias(c.name) for c in self.columns])


def _spark_type(sql_type: str):
    t = sql_type.upper()
    if t == "INTEGER":
        return IntegerType()
    if t.startswith("VARCHAR"):
        return StringType()
    if t.startswith("DECIMAL"):
        p, s = t[t.index("(") + 1:t.index(")")].split(",")
        return DecimalType(int(p), int(s))
    raise ValueError(f"unsupported declared type {sql_type}")


def _cols(*specs) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(*s) for s in specs)


I, MONEY = "INTEGER", "DECIMAL(18,2)"

# The core star as the warehouse declares it: text limits in characters,
# keys as 32-bit integers, money as decimals, and the fact's foreign keys.
CORE_STAR: tuple[TableSpec, ...] = (
    TableSpec("dim_customer", _cols(("customer_key", I), ("zip_prefix", "VARCHAR(200)"), ("city", "VARCHAR(50)"),
                                    ("state", "VARCHAR(2)")),
              "customer_key", ("customer_key", "zip_prefix", "city", "state")),
    TableSpec("dim_order_status", _cols(("status_key", I), ("status", "VARCHAR(20)")),
              "status_key", ("status_key", "status")),
    TableSpec("dim_product", _cols(("product_key", I), ("category", "VARCHAR(100)")),
              "product_key", ("product_key", "category")),
    TableSpec("dim_payment_type", _cols(("payment_type_key", I), ("payment_type", "VARCHAR(20)")),
              "payment_type_key", ("payment_type_key", "payment_type")),
    TableSpec("dim_date", _cols(("date_key", I), ("day", I), ("month", I), ("year", I)),
              "date_key", ("date_key",)),
    TableSpec("dim_time", _cols(("time_key", I), ("hour", I), ("minute", I), ("second", I)),
              "time_key", ("time_key",)),
    TableSpec("fact_orders", _cols(
        ("fact_key", I), ("status_key", I, ("dim_order_status", "status_key")),
        ("customer_key", I, ("dim_customer", "customer_key")),
        ("payment_type_key", I, ("dim_payment_type", "payment_type_key")),
        ("product_key", I, ("dim_product", "product_key")),
        ("purchase_date_key", I, ("dim_date", "date_key")), ("purchase_time_key", I, ("dim_time", "time_key")),
        ("approved_date_key", I, ("dim_date", "date_key")), ("approved_time_key", I, ("dim_time", "time_key")),
        ("payment_value", MONEY), ("payment_sequence", I), ("installments", I), ("unit_price", MONEY),
        ("quantity", I), ("freight_value", MONEY)),
        "fact_key", ("fact_key", "status_key", "customer_key", "payment_type_key", "product_key",
                     "purchase_date_key", "purchase_time_key", "approved_date_key", "approved_time_key")),
)

SPECS = {s.name: s for s in CORE_STAR}


def delete_quotes(df: DataFrame) -> DataFrame:
    """Delete single and double quotes from every text column; NULL stays NULL."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: strip_quotes(c) for c in text}) if text else df


# checks over a whole star ---------------------------------------------------

def check_primary_keys(tables: dict[str, DataFrame], specs=CORE_STAR) -> DataFrame:
    return primary_key_violations({s.name: (tables[s.name], s.primary_key) for s in specs})


def check_foreign_keys(tables: dict[str, DataFrame], specs=CORE_STAR) -> DataFrame:
    parts = []
    for s in specs:
        refs = [(col, tables[t], k) for col, t, k in s.foreign_keys()]
        if refs:
            parts.append(foreign_key_violations(tables[s.name], refs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_column_types(tables: dict[str, DataFrame], specs=CORE_STAR) -> DataFrame:
    return type_violations({s.name: (tables[s.name], s.type_checks()) for s in specs})


def row_violations(tables: dict[str, DataFrame], specs=CORE_STAR) -> dict[str, DataFrame]:
    """Per table, a one-row count of rows breaking any check, each row counted once.

    A row breaks the primary key when its key is NULL or shared, a foreign
    key when a non-NULL reference has no member, and a type when a checked
    value does not fit. Key counts and member lists are joined back on the
    key, so no table is ever collected.
    """
    out = {}
    for s in specs:
        df = tables[s.name]
        pk = F.col(s.primary_key)
        counts = df.groupBy(pk.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        flagged = df.join(counts, pk.eqNullSafe(F.col("__k")), "left")
        bad = F.col("__k").isNull() | (F.col("__n") > 1)
        for i, (col, table, key) in enumerate(s.foreign_keys()):
            members = tables[table].select(F.col(key).alias(f"__m{i}")).distinct()
            flagged = flagged.join(members, F.col(col) == F.col(f"__m{i}"), "left")
            bad = bad | (F.col(col).isNotNull() & F.col(f"__m{i}").isNull())
        for col, t in s.type_checks().items():
            bad = bad | misfit(F.col(col), t)
        out[s.name] = flagged.agg(F.count_if(bad).alias("violations"))
    return out


@dataclass
class Validation:
    primary_keys: DataFrame
    foreign_keys: DataFrame
    types: DataFrame

    def has_violations(self) -> bool:
        return any(df.limit(1).count() > 0 for df in (self.primary_keys, self.foreign_keys, self.types))


def validate(tables: dict[str, DataFrame], specs=CORE_STAR) -> Validation:
    return Validation(check_primary_keys(tables, specs), check_foreign_keys(tables, specs),
                      check_column_types(tables, specs))


# file warehouse --------------------------------------------------------------

class PublishRefused(RuntimeError):
    """A publication exists and the mode does not allow replacing it."""


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current publication under ``root``."""
    return read_layer(spark, root)


def publish_files(spark: SparkSession, tables: dict[str, DataFrame], root: str, mode: str = "errorifexists",
                  specs=CORE_STAR, remove_quotes: bool = True, source: str | None = None) -> DataFrame:
    """Validate and publish the star under ``root``, dimensions before the fact.

    Returns one row per table: ``table_name, violations, published_rows``.
    On any violation nothing is written and every ``published_rows`` is 0.
    A second publish in ``errorifexists`` mode raises ``PublishRefused``
    and leaves the first intact; ``overwrite`` replaces it atomically.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"unknown mode {mode}")
    if mode == "errorifexists" and read_manifest(spark, root) is not None:
        raise PublishRefused(f"a publication exists under {root}")
    ready = {s.name: s.conform(delete_quotes(tables[s.name]) if remove_quotes else tables[s.name])
             for s in specs}
    checked = {s.name: tables[s.name] for s in specs}
    if remove_quotes:
        checked = {n: delete_quotes(df) for n, df in checked.items()}
    if validate(checked, specs).has_violations():
        counts = row_violations(checked, specs)
        rows = [(s.name, int(counts[s.name].collect()[0][0]), 0) for s in specs]
        return spark.createDataFrame(rows, "table_name string, violations bigint, published_rows bigint")
    order = [s.name for s in specs if not s.foreign_keys()] + [s.name for s in specs if s.foreign_keys()]
    try:
        counts = write_layer(spark, ready, root, extra={"source": source}, order=order)
    except CommitConflict as e:
        raise PublishRefused(str(e)) from e
    rows = [(s.name, 0, counts[s.name]) for s in specs]
    return spark.createDataFrame(rows, "table_name string, violations bigint, published_rows bigint")


def create_catalog_tables(spark: SparkSession, root: str, specs=CORE_STAR, database: str = "warehouse") -> DataFrame:
    """Create empty typed tables in the Spark catalog, stored as Parquet under ``root``.

    Spark enforces the declared VARCHAR lengths when rows are inserted.
    Returns the created columns as read back from the catalog.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for s in specs:
        loc = f"{root.rstrip('/')}/{s.name}"
        spark.sql(f"CREATE TABLE {database}.{s.name} ({s.ddl()}) USING parquet LOCATION '{loc}'")
        for i, f in enumerate(spark.table(f"{database}.{s.name}").schema.fields):
            declared = s.columns[i]
            rows.append((s.name, f.name, i + 1, declared.sql_type, f.dataType.simpleString(),
                         f.name == s.primary_key, ".".join(declared.references) if declared.references else None))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, declared_type string, "
                                       "spark_type string, primary_key boolean, references string")


class LoadRejected(ValueError):
    """Values do not fit the target table; nothing was loaded."""


def load_table(spark: SparkSession, df: DataFrame, table: str, spec: TableSpec, remove_quotes: bool = True) -> None:
    """Load all rows into an existing table, matching columns by name.

    Quotes are deleted first; then every checked value must fit its
    declared type, or the whole load is rejected before anything is
    written.
    """
    src = delete_quotes(df) if remove_quotes else df
    bad = type_violations({spec.name: (src, {c.name: c.sql_type for c in spec.columns})})
    found = bad.collect()
    if found:
        detail = ", ".join(f"{r['column_name']}: {r['violations']}" for r in found)
        raise LoadRejected(f"{table}: values do not fit ({detail})")
    target_cols = spark.table(table).columns
    spec.conform(src).select(*target_cols).write.insertInto(table)


def _jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    """Whether the database can describe the table; a database out of reach makes the later write fail."""
    try:
        spark.read.jdbc(url, table, properties=properties)
    except (Py4JJavaError, PySparkException):
        return False
    return True


def publish_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                 mode: str = "errorifexists", specs=CORE_STAR, batch_size: int = 10_000,
                 remove_quotes: bool = True) -> DataFrame:
    """Validate, then write the star to a relational database over JDBC, dimensions first.

    Tables are created with the declared column types; rows go in batches
    of ``batch_size``, each task writing its own partition. If any of the
    tables exists, nothing is written unless ``mode`` allows it. The database
    commits per partition, so unlike the file publish this target is not
    atomic across tables; validation before any write is the safeguard.
    """
    props = dict(properties or {})
    checked = {s.name: delete_quotes(tables[s.name]) if remove_quotes else tables[s.name] for s in specs}
    if validate(checked, specs).has_violations():
        counts = row_violations(checked, specs)
        rows = [(s.name, int(counts[s.name].collect()[0][0]), 0) for s in specs]
        return spark.createDataFrame(rows, "table_name string, violations bigint, published_rows bigint")
    if mode in ("error", "errorifexists"):
        present = [s.name for s in specs if _jdbc_table_exists(spark, url, s.name, props)]
        if present:
            raise FileExistsError(f"the database already has {', '.join(present)}; nothing was written")
    order = [s for s in specs if s.foreign_keys() == []] + [s for s in specs if s.foreign_keys()]
    for s in order:
        (s.conform(checked[s.name]).write.mode(mode)
         .option("createTableColumnTypes", s.jdbc_column_types())
         .option("batchsize", str(batch_size))
         .jdbc(url, s.name, properties=props))
    counts = {s.name: int(spark.read.jdbc(url, f"(SELECT count(*) AS n FROM {s.name}) counted", properties=props).first()[0])
              for s in specs}
    rows = [(s.name, 0, counts[s.name]) for s in specs]
    return spark.createDataFrame(rows, "table_name string, violations bigint, published_rows bigint")
