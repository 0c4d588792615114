"""Spark session settings and the shared folders that jobs write to.

Jobs cut long lineages with reliable checkpoints and write intermediate
layers as tables. Both go below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that every executor
can reach. Only a local-mode session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # checkpoint files of DataFrames that are no longer referenced are removed
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


#: setting by which Spark deletes a query's shuffle files when the query ends
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_written: list[str] = []  # folders that this process made with ``stored``


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starforge", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only in local mode.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (or an
    earlier ``setCheckpointDir``); a machine-local folder would be lost with
    the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starforge-{purpose}-{uuid.uuid4().hex[:12]}"


def pin(df):
    """Write a DataFrame once as a reliable checkpoint and return a DataFrame that reads it.

    For intermediate tables that several later steps read: they are
    computed once, and their lineage is cut, so a lost executor never sends
    the job back through the steps that produced them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write a table as Parquet to shared storage and return it as read back.

    Cuts the lineage like ``pin``, but later steps read only the columns they need,
    and the shuffle files of the steps that made the table are deleted at once.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written and that nothing refers to any more.

    Spark does so by itself only when the driver's JVM happens to collect
    garbage. In a job of many large steps the executors' disks can be full before that.
    """
    gc.collect()
    time.sleep(1.2)  # Python tells the JVM about released objects once a second
    spark.sparkContext._jvm.System.gc()


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def drop_stored(spark: SparkSession, purpose: str) -> None:
    """Delete the table that ``stored`` wrote last for this purpose, when later steps have all they need of it."""
    path = next(p for p in reversed(_written) if f"/starforge-{purpose}-" in p)
    _delete(spark, path)
    _written.remove(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Store the table that ``build`` returns, and delete the tables that it stored on the way.

    Only for a ``build`` whose result is all that is needed of them.
    """
    begun = len(_written)
    result = stored(build(), purpose)
    for path in _written[begun:-1]:
        _delete(spark, path)
    del _written[begun:-1]
    drop_finished_shuffles(spark)
    return result
