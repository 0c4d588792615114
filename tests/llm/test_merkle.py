"""The Merkle manifest against a tree built by hand in memory, on records made up for these tests."""

from __future__ import annotations

import hashlib

import pytest

pytest.importorskip("starforge.llm")

from pyspark.sql import functions as F

from starforge.llm import merkle

SCHEMA = "doc_id long, lang string, text string, proof string"
ROWS = [(3, "en", "three", "clash"), (1, "en", "one", None), (2, "en", None, None), (2, "en", "two", None), (2, "en", "two", None),
        (None, "en", "no key", None), (7, "pt", "é 7:", None), (8, None, "", None), (9, None, "nine", None), (10, "de", "x" * 100_000, None)]


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def root_of(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity", [2, 3])
def test_roots_and_proofs_equal_a_tree_built_in_memory(spark, arity):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = merkle.build_manifest(docs, ["doc_id", "lang", "text"], keep=["doc_id", "text"], arity=arity)
    rows = found.withColumn("folded", merkle.fold("leaf", "proof")).collect()
    by_key = lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))
    subroots = {lang: root_of([leaf_of(r) for r in sorted((r for r in ROWS if r[1] == lang), key=by_key)], arity)
                for lang in (None, "de", "en", "pt")}
    root = root_of(list(subroots.values()), arity)
    assert {r["root"] for r in rows} == {r["folded"] for r in rows} == {root}
    assert sorted((r["leaf"], r["subroot"]) for r in rows) == sorted((leaf_of(r), subroots[r[1]]) for r in ROWS)


def test_a_changed_record_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = merkle.build_manifest(docs, ["doc_id", "text"], keep=["doc_id", "text"])
    forged = merkle.record_digest(["doc_id", F.concat("text", F.lit("!"))])
    assert found.where(merkle.fold(forged, "proof") == F.col("root")).where("text is not null").isEmpty()


def test_one_record_is_its_own_root_and_no_record_gives_no_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    one = merkle.build_manifest(docs.where("doc_id = 7"), ["text"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] == digest("5:é 7:") and one["proof"] == []
    assert merkle.build_manifest(docs.limit(0), ["text"]).isEmpty()
