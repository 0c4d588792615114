"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

Two fingerprints link when at most ``RADIUS`` of their 64 bits differ. Over whole
fingerprints, distances to any vantage point lie so close together that a tree
hardly prunes. But of the two halves of linked fingerprints, one differs in at
most half as many bits. So there is one tree for each half, searched with half
the radius, and a found pair is compared in full:

1. A tree node measures the distance of every fingerprint's half to its vantage
   point. Those up to the threshold are the inner branch, the others the outer
   one. By the triangle inequality, linked halves in different branches lie
   within the radius of the threshold, so only inner ones near it are copied to
   the outer branch.
2. The top of each tree is built from a bounded sample and sent to all tasks.
   Its leaves are the shards that Spark shuffles the distinct fingerprints into.
3. Each shard goes on branching in its task until few fingerprints are left, which
   are compared with each other.

Every shard reports only enough links to hold its linked fingerprints together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrow import map_batches
from starforge.llm.jaccard import components
from starforge.llm.wordhash import text_bytes
from starforge.session import stored

#: words in a shingle, and bits in which linked fingerprints differ at most
WORDS, RADIUS = 3, 3
#: fingerprints from which the top of the trees is built, at most
SAMPLE = 100_000
#: fingerprints in a shard, as far as the sample can tell, and fingerprints that are compared directly
SHARD, LEAF = 16_384, 128
_HASHES = 1 << 16


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words. A-Z count as lower case."""
    found = text.lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    size = min(words, len(found))
    starts = np.concatenate([[0], ends[:len(found) - size]])
    stops = ends[size - 1:] - 1
    ones = np.zeros(64, np.int64)
    for first in range(0, len(starts), _HASHES):
        spans = zip(starts[first:first + _HASHES].tolist(), stops[first:first + _HASHES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found = [fingerprint(data[a:b].tobytes(), words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["row", "fingerprint"])
    return run


def _half(prints: np.ndarray, tree: int) -> np.ndarray:
    return (prints >> np.uint64(32 * tree)).astype(np.uint32)


def _vantage(halves: np.ndarray, radius: int) -> tuple[np.uint32, int] | None:
    """The vantage point and threshold whose branches take the fewest comparisons, or None if that saves too little."""
    best, fewest = None, 0.8 * len(halves) ** 2
    for point in halves[[0, len(halves) // 2, -1]]:
        inner = np.cumsum(np.bincount(np.bitwise_count(halves ^ point), minlength=33)).astype(float)
        outer = len(halves) - np.concatenate([np.zeros(radius), inner[:33 - radius]])
        comparisons = inner ** 2 + outer ** 2
        at = int(np.argmin(comparisons))
        if comparisons[at] < fewest:
            best, fewest = (point, at), comparisons[at]
    return best


def _branches(halves: np.ndarray, vantage: tuple[np.uint32, int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints go to the inner and to the outer branch; those inside but near the threshold go to both."""
    distance = np.bitwise_count(halves ^ vantage[0])
    return distance <= vantage[1], distance > vantage[1] - radius


class TreeTop:
    """The first levels of the tree over one half of the fingerprints."""

    def __init__(self, sample: np.ndarray, tree: int, radius: int, shard: int):
        self.tree, self.radius, self.shard, self.shards = tree, radius, shard, 0
        self.root = self._grow(_half(sample, tree))

    def _grow(self, halves: np.ndarray):
        vantage = _vantage(halves, self.radius) if len(halves) > self.shard else None
        if vantage is None:
            self.shards += 1
            return self.shards - 1
        inner, outer = _branches(halves, vantage, self.radius)
        return vantage, self._grow(halves[inner]), self._grow(halves[outer])

    def place(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The shards and the fingerprints that belong to each."""
        open_nodes = [(self.root, prints)]
        while open_nodes:
            node, prints = open_nodes.pop()
            if isinstance(node, int):
                yield node, prints
            elif len(prints):
                inner, outer = _branches(_half(prints, self.tree), node[0], self.radius)
                open_nodes += [(node[1], prints[inner]), (node[2], prints[outer])]


def _placed(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for top in shared.value:
                for shard, members in top.place(prints):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(members), 2 * shard + top.tree)), pa.array(members.view(np.int64))],
                        names=["shard", "fingerprint"])
    return run


def _chains(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which reach each other over distances up to ``radius``.

    Each one meets only those that nothing has reached yet, so a dense family
    costs little more than its size.
    """
    x, y, rest = [], [], prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            point = reached.pop()
            near = np.bitwise_count(rest ^ point) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                x.append(np.full(len(found), point))
                y.append(found)
                reached += list(found)
    return (np.concatenate(x), np.concatenate(y)) if x else (prints[:0], prints[:0])


def shard_links(prints: np.ndarray, tree: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among a shard's distinct fingerprints, by the rest of its tree."""
    open_nodes = [prints]
    while open_nodes:
        prints = open_nodes.pop()
        if len(prints) > LEAF:
            vantage = _vantage(_half(prints, tree), radius // 2)
            if vantage:
                open_nodes += [prints[side] for side in _branches(_half(prints, tree), vantage, radius // 2)]
            else:
                yield _chains(prints, radius)
            continue
        x, y = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= radius, 1))
        if len(x) <= 2 * len(prints):
            yield prints[x], prints[y]
        else:
            yield _chains(prints, radius)


def _links(radius: int):
    def run(shard: pa.Table) -> pa.Table:
        prints = shard.column("fingerprint").to_numpy().view(np.uint64)
        found = list(shard_links(prints, shard.column("shard")[0].as_py() % 2, radius))
        return pa.table({name: np.concatenate([pair[i] for pair in found]).view(np.int64) if found else np.empty(0, np.int64)
                         for i, name in enumerate(("x", "y"))})
    return run


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (x, y) that join all of the distinct 64-bit numbers in ``fingerprint`` which reach each other.

    Complete for any data: the sample only decides how even the shards are.
    """
    sc, count = prints.sparkSession.sparkContext, prints.count()
    sample = prints.sample(min(1.0, SAMPLE / max(count, 1)), 7).limit(2 * SAMPLE).toArrow()
    sample = sample.column("fingerprint").to_numpy().view(np.uint64)
    shard = max(64, SHARD * len(sample) // max(count, 1))
    tops = sc.broadcast([TreeTop(sample, tree, radius // 2, shard) for tree in (0, 1)])
    placed = map_batches(prints.select("fingerprint"), _placed(tops), "shard long, fingerprint long")
    return placed.groupBy("shard").applyInArrow(_links(radius), "x long, y long")


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                      radius: int = RADIUS) -> DataFrame:
    """Every document's ``fingerprint`` (a 64-bit number) and the ``component_id`` of those it reaches over links.

    The id is the smallest ``key`` among them. Texts without words, NULL included, have the
    fingerprint 0 and link like any other. Repeated rows are each returned; other
    columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    kind = texts.schema["row"].dataType.simpleString()
    rows = stored(map_batches(texts, _fingerprints(words), f"row {kind}, fingerprint long"), "simhash-rows")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("row").alias("row")), "simhash-prints")
    labels = components(stored(link_fingerprints(distinct, radius), "simhash-links")).withColumnRenamed("node", "fingerprint")
    named = distinct.join(labels, "fingerprint", "left").select("fingerprint", "row", F.coalesce("label", "fingerprint").alias("label"))
    named = named.join(named.groupBy("label").agg(F.min("row").alias("component_id")), "label").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("row").alias(key), "fingerprint", "component_id")
