"""Raw extracts delivered as headed CSV files, and CSV exports of the trusted layer."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyspark.sql.types import StructType

from starforge.sources.csv import read_csv_exact, read_csv_table, write_csv_table
from starforge.sources.layers import commit_manifest, new_version, put_in_place, read_manifest
from starforge.sources.raw import RAW_TABLES, RawTables, raw_schema


def read_raw_csv(spark: SparkSession, csv_dir: str) -> RawTables:
    """The six extracts from ``{csv_dir}/{table}.csv`` (a file or a folder of files)."""
    frames = {t: read_csv_table(spark, f"{csv_dir.rstrip('/')}/{t}.csv", raw_schema(t)) for t in RAW_TABLES}
    return RawTables.from_frames(frames)


def null_cell_counts(raw: RawTables) -> DataFrame:
    """Rows and NULL cells (missing-value tokens already mapped to NULL) per table, one pass each."""
    parts = []
    for name, df in raw.by_name().items():
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in df.columns])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_cells"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_cells"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_layer_csv(spark: SparkSession, tables: dict[str, DataFrame], export_root: str) -> DataFrame:
    """Export each table as headed CSV to ``{export_root}/{table}`` and check that it reads back identically.

    The files are written and checked elsewhere first. Then they take the place
    of the earlier export, which moves below ``_replaced``, where readers don't
    look; nothing is deleted. Returns ``table_name, row_count, mismatched_rows``;
    mismatches are rows present on one side only (duplicates counted).
    """
    root, version = export_root.rstrip("/"), new_version(export_root)[0]
    rows = []
    for name, df in tables.items():
        path = f"{root}/_new/{version}/{name}"
        write_csv_table(df, path, mode="errorifexists")
        rows.append((name, *mismatch_counts(df, read_csv_exact(spark, path, df.schema))))
    earlier = read_manifest(spark, export_root)
    for name in dict.fromkeys([*(earlier["tables"] if earlier else []), *tables]):
        new = f"{root}/_new/{version}/{name}" if name in tables else None
        put_in_place(spark, new, f"{root}/{name}", f"{root}/_replaced/{version}/{name}")
    commit_manifest(spark, export_root, {"tables": list(tables), "schemas": {n: df.schema.json() for n, df in tables.items()}})
    return spark.createDataFrame(rows, "table_name string, row_count bigint, mismatched_rows bigint")


def mismatch_counts(original: DataFrame, back: DataFrame) -> tuple[int, int]:
    """Rows read back, and rows present on one side only (duplicates counted), in one grouped pass.

    Both sides are tagged +1 / -1 and grouped on every column (NULLs group
    together); a group's absolute sum is how many of its rows lack a twin.
    """
    cols = original.columns
    signed = (original.select(*cols, F.lit(1).alias("__side"))
              .unionByName(back.select(*cols, F.lit(-1).alias("__side"))))
    diff = signed.groupBy(*cols).agg(F.sum("__side").alias("__d"), F.count_if(F.col("__side") < 0).alias("__b"))
    r = diff.agg(F.coalesce(F.sum("__b"), F.lit(0)), F.coalesce(F.sum(F.abs("__d")), F.lit(0))).first()
    return int(r[0]), int(r[1])


def current_csv_export(spark: SparkSession, export_root: str) -> dict[str, DataFrame]:
    """The tables of the latest committed CSV export, read with their recorded schemas."""
    m = read_manifest(spark, export_root)
    if m is None:
        raise FileNotFoundError(f"no committed export under {export_root}")
    return {t: read_csv_exact(spark, f"{export_root.rstrip('/')}/{t}",
                              StructType.fromJson(json.loads(m["schemas"][t]))) for t in m["tables"]}
