"""Arrow-batch functions over DataFrames: how the text operators run Python code on executors."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

import starforge

Batches = Iterator[pa.RecordBatch]

#: bytes of the rows that Spark hands to Python at a time, unless one row has more
BATCH_BYTES = 4 * 1024 * 1024
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` whose Python workers find this package where the calling process found it.

    A cluster whose executors lack that folder needs the package installed or
    passed with ``--py-files``.

    A batch of long texts is held several times over, by the executor and by its
    Python worker. So a session that sets no limit on the bytes of a batch gets
    ``BATCH_BYTES``, which stays for its later steps.
    """
    spark = df.sparkSession
    if _LIMIT not in spark.conf.getAll:
        spark.conf.set(_LIMIT, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.abspath(starforge.__file__)))
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return df.mapInArrow(function, schema)


def replace_columns(batch: pa.RecordBatch, drop: str | None, new: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch without one column and with new ones, which replace columns of their name in place."""
    columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n != drop} | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def changed_schema(schema: T.StructType, drop: str | None, **new: T.DataType) -> T.StructType:
    """The schema that ``replace_columns`` gives when the new columns are really new."""
    return T.StructType([f for f in schema if f.name != drop] + [T.StructField(n, t) for n, t in new.items()])
