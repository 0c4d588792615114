"""Ranked lexical search of many items in many documents, by two trees.

Scores are those of BM25, in whole numbers. The query items form one hierarchy,
and every batch of documents another one. Each of their nodes holds the largest
value that any member has for each term, so two nodes bound the score of all
pairs below them. Where the bound stays under the weakest ``top``-th best score of
the node's items, no pair below can matter and the whole batch is skipped. What
remains is scored exactly.

Documents are first reduced to their counts of the items' terms. A small part of
them is searched beforehand, which gives every item a ``top``-th best score to
start from; the search itself covers all documents again. Tasks return only
rows that can still be among an item's best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.arrow import map_batches
from starforge.llm.contamination import words_of
from starforge.llm.wordhash import text_bytes
from starforge.session import stored

#: cells of the tables that hold the terms of a block of items and of a batch of documents, at most
CELLS = 4_000_000
#: nodes that share a parent, and members of a leaf
FAN_OUT = 8
_NONE = np.empty(0, np.int64)


def _item_blocks(items: DataFrame, item: str, text: str) -> Iterator[dict]:
    """The items and the terms of each, in blocks of bounded size; all rows of an id are one item."""
    block, vocabulary = {}, set()
    for row in items.select(F.col(item).alias("item"), F.col(text).alias("text")).orderBy("item").toLocalIterator():
        if len(block) * len(vocabulary) > CELLS and row["item"] not in block:
            yield block
            block, vocabulary = {}, set()
        terms = words_of((row["text"] or "").encode())
        block.setdefault(row["item"], set()).update(terms)
        vocabulary.update(terms)
    yield block


def _term_counts(shared: Broadcast):
    """Each document's length and its counts of the items' terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            lengths, terms, counts = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                words = words_of(data[a:b].tobytes())
                found = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                found, times = np.unique(found[found >= 0], return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["row", "length", "terms", "counts"])
    return run


def _hierarchy(members: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of the nodes of every level, leaves first."""
    levels = [members]
    while len(levels) == 1 or len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT)))
    return levels[1:]


@dataclass
class Items:
    """A block of query items: term weights in the order of the tree's leaves, and its levels."""

    weights: np.ndarray
    documents: int
    words: int

    def __post_init__(self):
        commonest = np.argmax(np.where(self.weights > 0, -self.weights, -np.inf), axis=1)  # puts a language together
        self.order = np.lexsort((np.argmax(self.weights, axis=1), commonest))
        self.sorted = self.weights[self.order]
        self.largest = self.weights.max(axis=0)
        self.levels = _hierarchy(self.sorted)

    def impacts(self, length: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight, in a document of ``length`` words."""
        size = 50 + 50 * length * self.documents // self.words
        return 1_000_000_000 * times // (1000 * times + 20 * size)


def _open_leaves(documents: list[np.ndarray], items: Items, weakest: np.ndarray) -> np.ndarray:
    """Pairs of a document leaf and an item leaf whose bound reaches the weakest score that still counts."""
    floors = [weakest]
    for _ in items.levels:
        floors.append(np.minimum.reduceat(floors[-1], np.arange(0, len(floors[-1]), FAN_OUT)))
    floors, alive = floors[1:], np.ones((1, 1), bool)
    for depth in range(max(len(documents), len(items.levels))):  # both trees are descended together
        a, b = max(len(documents) - 1 - depth, 0), max(len(items.levels) - 1 - depth, 0)
        if depth:
            if a < len(documents) - depth:
                alive = np.repeat(alive, FAN_OUT, axis=0)[:len(documents[a])]
            if b < len(items.levels) - depth:
                alive = np.repeat(alive, FAN_OUT, axis=1)[:, :len(items.levels[b])]
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bounds = documents[a][rows] @ items.levels[b][columns].T
        alive[np.ix_(rows, columns)] &= bounds >= floors[b][columns]
    return alive


def _matches(table: np.ndarray, items: Items, weakest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, items and scores of all pairs that reach the item's ``weakest`` score."""
    order = np.lexsort((np.argmax(table * items.largest, axis=1), np.argmax(table, axis=1)))
    table = table[order]
    weakest = weakest[items.order]
    found = [(_NONE, _NONE, _NONE)]
    for leaf, open_items in enumerate(_open_leaves(_hierarchy(table), items, weakest)):
        if not open_items.any():
            continue
        columns = np.flatnonzero(np.repeat(open_items, FAN_OUT)[:len(weakest)])
        members = table[leaf * FAN_OUT:(leaf + 1) * FAN_OUT]
        terms = np.flatnonzero(members.any(0))
        scores = members[:, terms] @ items.sorted[np.ix_(columns, terms)].T
        document, item = np.nonzero(scores >= weakest[columns])
        found.append((order[leaf * FAN_OUT + document], items.order[columns[item]], scores[document, item].astype(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _search(shared: Broadcast, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weakest = shared.value
        weakest, best = weakest.copy(), None
        step = max(1, CELLS // items.weights.shape[1])
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                terms = part.column("terms")
                owners = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                table = np.zeros((len(part), items.weights.shape[1]))
                table[owners, terms.flatten().to_numpy()] = items.impacts(
                    part.column("length").to_numpy()[owners], part.column("counts").flatten().to_numpy())
                document, item, score = _matches(table, items, weakest)
                if not len(document):
                    continue
                found = pa.table({"item": item, "row": part.column("row").take(pa.array(document)), "score": score})
                best = found if best is None else pa.concat_tables([best, found])
                best = best.sort_by([("item", "ascending"), ("score", "descending"), ("row", "ascending")])
                item, score = best.column("item").to_numpy(), best.column("score").to_numpy()
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                best = best.filter(pa.array(rank < top))
                last = rank == top - 1
                weakest[item[last]] = np.maximum(weakest[item[last]], score[last])
        if best is not None:
            yield from best.combine_chunks().to_batches()
    return run


def _best(index: DataFrame, items: Items, weakest: np.ndarray, top: int) -> tuple[DataFrame, Broadcast]:
    """The ``top`` documents of each item among ``index``, as far as they reach its ``weakest`` score."""
    shared = index.sparkSession.sparkContext.broadcast((items, weakest))
    found = map_batches(index, _search(shared, top), f"item long, row {index.schema['row'].dataType.simpleString()}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("row"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top), shared


def _rank_block(texts: DataFrame, block: dict, top: int) -> DataFrame | None:
    """The best documents of one block of items, named by their place in the block."""
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*block.values())))}
    if not vocabulary:
        return None
    sc, kind = texts.sparkSession.sparkContext, texts.schema["row"].dataType.simpleString()
    shared = sc.broadcast(vocabulary)
    counted = map_batches(texts, _term_counts(shared), f"row {kind}, length long, terms array<int>, counts array<long>")
    index = stored(counted.where("length > 0"), "ranking-index")
    shared.destroy()
    documents, words = index.agg(F.count("*"), F.sum("length")).first()
    if not documents:
        return None
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # of the items' terms
    weights = np.zeros((len(block), len(vocabulary)))
    for i, terms in enumerate(block.values()):
        for n in map(vocabulary.get, terms):
            weights[i, n] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(n, 0) + 1)))
    items, weakest = Items(weights, documents, words), np.ones(len(block))

    share = math.sqrt(top / documents)  # a larger part returns more rows itself and leaves fewer to the whole search
    part = index.where(F.pmod(F.xxhash64("row", "length"), F.lit(1_000_000)) <= int(1_000_000 * share))
    first, shared = _best(part, items, weakest, top)
    for row in first.where(F.col("rank") == top).collect():  # one row for an item at most
        weakest[row["item"]] = row["score"]
    shared.destroy()
    best, shared = _best(index, items, weakest, top)
    best = stored(best, "ranking-best")
    shared.destroy()
    return best


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, text: str = "text", key: str = "doc_id",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each item's ``top`` documents by score: the item's id, ``rank`` from 1, the document's key and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Equal scores rank by key, NULL last; documents that share no term with an
    item are left out. Repeated documents rank each for itself; rows with one item id
    are one item with the terms of all. NULL texts have no terms. The items are the stated query set: they
    pass the Spark driver in blocks of bounded size, and each block is searched in all documents.
    """
    spark, texts = docs.sparkSession, docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    names = T.StructType([T.StructField("item", T.LongType()), T.StructField(item, items.schema[item].dataType)])
    ranked = spark.createDataFrame([], names).select(item, F.lit(0).alias("rank"), F.lit(None).cast(
        texts.schema["row"].dataType).alias(key), F.lit(0).cast("long").alias("score"))
    for block in _item_blocks(items, item, item_text):
        best = _rank_block(texts, block, top)
        if best is not None:
            named = best.join(F.broadcast(spark.createDataFrame(list(enumerate(block)), names)), "item")
            ranked = ranked.union(named.select(item, "rank", F.col("row").alias(key), "score"))
    return ranked
