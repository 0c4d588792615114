"""Versioned, all-or-nothing storage of a set of tables (a layer or a publication).

A layer lives under one root folder. Each write goes to a fresh version
folder; when every table is written, a numbered manifest naming the version
is committed by an atomic rename. Readers follow the newest manifest, so a
write that stops halfway is never seen, and a rerun simply writes a new
version. Superseded versions stay for the operator to expire, unless
``replace_tables`` is asked to leave none.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MANIFESTS = "_manifests"

_written: set[str] = set()  # table folders that this process wrote


class CommitConflict(RuntimeError):
    """Another writer committed the same manifest number first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{MANIFESTS}")
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def read_manifest(spark: SparkSession, root: str) -> dict | None:
    """The newest committed manifest under ``root``, or None."""
    numbers = _numbers(spark, root)
    if not numbers:
        return None
    path = f"{root.rstrip('/')}/{MANIFESTS}/{numbers[-1]:010d}.json"
    return json.loads(spark.read.option("wholetext", True).text(path).first()[0])


def commit_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Commit ``manifest`` as the next numbered manifest (temporary name, then rename)."""
    root = root.rstrip("/")
    numbers = _numbers(spark, root)
    nxt = (numbers[-1] + 1) if numbers else 1
    fs, tmp = _fs(spark, f"{root}/{MANIFESTS}/_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(manifest).encode("utf-8")))
    finally:
        out.close()
    _, final = _fs(spark, f"{root}/{MANIFESTS}/{nxt:010d}.json")
    if fs.exists(final) or not fs.rename(tmp, final):
        raise CommitConflict(f"another writer committed under {root} first")


def new_version(root: str) -> tuple[str, str]:
    version = f"v-{uuid.uuid4().hex[:16]}"
    return version, f"{root.rstrip('/')}/{version}"


def write_layer(spark: SparkSession, tables: dict[str, DataFrame], root: str, extra: dict | None = None,
                order: list[str] | None = None, partition_by: list[str] | None = None,
                check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, int]:
    """Write every table to a new version folder, then commit it; returns row counts read back.

    With ``partition_by``, each table gets a folder for every value of those
    columns. ``check`` sees the written tables and raises if they must not be committed.
    """
    version, base = new_version(root)
    for name in order or list(tables):
        tables[name].write.mode("errorifexists").partitionBy(*partition_by or ()).parquet(f"{base}/{name}")
        _written.add(_fs(spark, f"{base}/{name}")[1].toString())
    written = {name: spark.read.schema(df.schema).parquet(f"{base}/{name}") for name, df in tables.items()}
    if check:
        check(written)
    counts = {name: df.count() for name, df in written.items()}
    commit_manifest(spark, root, {"version": version, "tables": list(tables), "rows": counts, **(extra or {})})
    return counts


def read_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the committed version under ``root``."""
    m = read_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"no committed layer under {root}")
    places = m.get("places", {})
    return {t: spark.read.parquet(f"{root.rstrip('/')}/{places.get(t, m['version'])}/{t}") for t in m["tables"]}


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> list[str]:
    """Commit new contents of some of a layer's tables, and delete what they held before.

    The other tables keep their files. Only folders that this process wrote are
    deleted; older ones of these tables are returned.
    """
    root, m = root.rstrip("/"), read_manifest(spark, root)
    version, base = new_version(root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
        _written.add(_fs(spark, f"{base}/{name}")[1].toString())
    places = dict.fromkeys(m["tables"], m["version"]) | m.get("places", {}) | dict.fromkeys(tables, version)
    rows = m["rows"] | {name: spark.read.parquet(f"{base}/{name}").count() for name in tables}
    commit_manifest(spark, root, m | {"version": version, "tables": list(places), "rows": rows, "places": places})
    fs, folder = _fs(spark, root)
    left = []
    for status in fs.listStatus(folder):
        for name in tables:
            _, old = _fs(spark, f"{root}/{status.getPath().getName()}/{name}")
            if status.getPath().getName() in (version, MANIFESTS) or not fs.exists(old):
                continue
            if old.toString() in _written:
                fs.delete(old, True)
            else:
                left.append(old.toString())
    return left


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files below ``path``, as one string."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(sorted(entries)).encode("utf-8")).hexdigest()


def put_in_place(spark: SparkSession, new: str | None, target: str, aside: str) -> None:
    """Move what stands at ``target`` to ``aside``, and the folder ``new``, if there is one, to ``target``."""
    fs, place = _fs(spark, target)
    moves = ([(target, aside)] if fs.exists(place) else []) + ([(new, target)] if new else [])
    for source, destination in moves:
        _, here = _fs(spark, source)
        _, there = _fs(spark, destination)
        fs.mkdirs(there.getParent())
        if not fs.rename(here, there):
            raise OSError(f"could not move {source} to {destination}")
