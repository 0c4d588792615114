"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

Every record is a leaf. The records of each group form a tree in key order,
and the roots of the groups form one more tree in group order. All trees grow
together, a level at a time: nodes join the nodes beside them by their computed
index, and the first node of every run emits the parent. Proofs then pass from
the roots down, so each level costs one join of its own size.

The holder of a record, its proof and the manifest's root can verify the record
without any other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import broadcast_if_small
from starforge.operators.ordering import sequence_key
from starforge.session import stored

#: a level of at most so many nodes is sent to every task that joins it
SMALL_LEVEL = 4096


def record_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' values: each its length in bytes, a colon and the value as text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to with a proof. It equals the manifest's if the record is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: _parent(step["before"], digest, step["after"]))


def _parent(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests).cast("binary"), 256)


def _beside(nodes: DataFrame, arity: int) -> DataFrame:
    """The nodes with the joined digests that stand ``before`` and ``after`` them in their run."""
    place, found = F.col("_place"), nodes
    run = [place.bitwiseXOR(F.lit(1))] if arity == 2 else [place - place % arity + slot for slot in range(arity)]
    for i, index in enumerate(run):
        other = nodes.select(F.col("_tree").alias("_of"), F.col("_place").alias(f"_at{i}"), F.col("_digest").alias(f"_other{i}"))
        found = found.join(other, (F.col("_tree") == F.col("_of")) & (index == F.col(f"_at{i}")), "left").drop("_of")
    before = [F.when(F.col(f"_at{i}") < place, F.col(f"_other{i}")) for i in range(len(run))]
    after = [F.when(F.col(f"_at{i}") > place, F.col(f"_other{i}")) for i in range(len(run))]
    return found.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _climb(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots, written one by one, and the roots with their height.

    ``leaves`` holds ``_tree``, ``_place``, ``_size`` (the nodes that the tree has on this level) and ``_digest``.
    """
    largest = leaves.agg(F.max("_size")).first()[0] or 0
    levels, roots, nodes = [], [], leaves
    while largest > 1:
        roots.append(nodes.where("_size = 1"))
        levels.append(stored(_beside(nodes.where("_size > 1"), arity), "merkle-level"))
        nodes = levels[-1].where(F.col("_place") % arity == 0).select(
            "_tree", (F.col("_place") / arity).cast("long").alias("_place"),
            F.ceil(F.col("_size") / arity).alias("_size"), _parent(F.col("_digest"), F.col("after")).alias("_digest"))
        largest = -(-largest // arity)
    finished = None
    for height, rows in enumerate([*roots, nodes]):
        rows = rows.select("_tree", F.lit(height).alias("_height"), "_digest")
        finished = rows if finished is None else finished.unionByName(rows)
    return levels, finished


def _descend(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with their proofs: the steps inside their tree, then the ``proof`` of its root."""
    def tops(height: int) -> DataFrame:
        return roots.where(F.col("_height") == height).select("_tree", F.lit(0).cast("long").alias("_place"), "proof")

    def below(level: DataFrame, above: DataFrame) -> DataFrame:
        parents = above.select(F.col("_tree").alias("_of"), F.col("_place").alias("_at"), F.col("proof").alias("_rest"))
        if level.count() <= SMALL_LEVEL:
            parents = F.broadcast(parents)  # there are fewer parents than nodes
        on = (F.col("_tree") == F.col("_of")) & ((F.col("_place") / arity).cast("long") == F.col("_at"))
        return level.join(parents, on).withColumn("proof", F.concat(F.array(F.struct("before", "after")), "_rest"))

    above = tops(len(levels))
    for height in reversed(range(1, len(levels))):
        above = below(levels[height], above).select("_tree", "_place", "proof").unionByName(tops(height))
    alone = leaves.where("_size = 1").join(tops(0).drop("_place"), "_tree").select(*leaves.columns, "proof")
    return below(levels[0], above).select(*leaves.columns, "proof").unionByName(alone) if levels else alone


def build_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang",
                   keep: Sequence[str] = (), arity: int = 2) -> DataFrame:
    """Every record's ``leaf``, its group's ``subroot``, the ``root`` of all and the record's ``proof``.

    A leaf is the digest of ``columns``. Leaves stand in the order of ``key``,
    NULL first, and equal keys in the order of their digests; repeated rows are
    leaves of their own. Groups stand in their own order, NULL first. A parent is
    the digest of up to ``arity`` joined digests; a last node without siblings is
    hashed alone, and a tree of one leaf is that leaf. A proof lists for every
    level what stands before and after the path, which ``fold`` needs. An empty
    table gives no rows. Only ``keep`` columns of ``docs`` are returned as well.
    """
    kept = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(keep)]
    hashed = stored(docs.select(F.col(group).alias("_group"), F.col(key).alias("_key"), record_digest(columns).alias("_digest"),
                                *kept), "merkle-leaves")
    numbered = sequence_key(hashed, ["_group", "_key", "_digest"], "_number", start=0)
    groups = numbered.groupBy("_group").agg(F.min("_number").alias("_tree"), F.count("*").alias("_size"))
    groups = broadcast_if_small(stored(groups, "merkle-groups").withColumnRenamed("_group", "_name"))
    leaves = numbered.join(groups, F.col("_group").eqNullSafe(F.col("_name"))).select(
        "_tree", (F.col("_number") - F.col("_tree")).alias("_place"), "_size", "_digest", *[f"_kept{i}" for i in range(len(keep))])

    levels, subroots = _climb(leaves, arity)
    ranked = sequence_key(subroots, ["_tree"], "_place", start=0)
    tops = ranked.select(F.lit(0).cast("long").alias("_tree"), "_place", F.lit(ranked.count()).cast("long").alias("_size"), "_digest",
                         F.col("_tree").alias("_below"), F.col("_height").alias("_below_height"))
    top_levels, top = _climb(tops, arity)
    root = top.first()
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    proven = _descend(tops, top_levels, top.withColumn("proof", no_steps), arity)
    subroots = stored(proven.select(F.col("_below").alias("_tree"), F.col("_below_height").alias("_height"),
                                    F.col("_digest").alias("subroot"), "proof"), "merkle-subroots")
    named = broadcast_if_small(subroots.select("_tree", "subroot"))
    return _descend(leaves, levels, subroots, arity).join(named, "_tree").select(
        *[F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep)], F.col("_digest").alias("leaf"), "subroot",
        F.lit(root and root["_digest"]).cast("string").alias("root"), "proof")
