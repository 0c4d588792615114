"""Fitting of the text classifiers on all labelled documents, and their scoring over whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.arrow import changed_schema, map_batches, replace_columns
from starforge.llm.wordhash import Block, blocks
from starforge.operators.keys import broadcast_if_small
from starforge.session import stored

#: labelled documents that one task learns from, about
SHARE_ROWS = 10_000
#: steps between whole numbers in sums over partitions
UNIT = 1 << 24

#: blocks of texts with their labels
Labelled = Iterator[tuple[Block, np.ndarray]]
Weights = dict[str, np.ndarray]


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, text: str = "text",
                   key: str = "doc_id") -> tuple[DataFrame, dict[tuple[bool, int], int]]:
    """All documents with a known label, and how many there are by ``held`` and ``label``.

    Columns are ``text``, never NULL, ``label``, 0 or 1, and ``held``, which a hash
    of the key sets for a fifth of them.
    """
    known = labels.select(F.col(key).alias("label_key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)").distinct()
    # every pass over the texts reads this table, so labels are joined once
    found = stored(docs.join(broadcast_if_small(known), F.col(key) == F.col("label_key")).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), "label",
        (F.pmod(F.xxhash64("label_key"), F.lit(5)) == 0).alias("held")), "labelled-texts")
    counts = {(r["held"], r["label"]): r["count"] for r in found.groupBy("held", "label").count().collect()}
    return found.coalesce(-(-sum(counts.values()) // SHARE_ROWS) or 1), counts


def share_of_ones(counts: dict[tuple[bool, int], int]) -> float:
    """The share of label 1 among counted documents; 0 without any."""
    return sum(n for (_, label), n in counts.items() if label == 1) / max(1, sum(counts.values()))


def total(texts: DataFrame, vector: Callable[[Labelled], np.ndarray], size: int) -> np.ndarray:
    """The sum of the vectors of ``size`` numbers that ``vector`` makes of each partition's labelled texts.

    Spark adds them up place by place; zeros aren't sent. The values are added as
    whole multiples of ``1 / UNIT``, so their order doesn't change the sum.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled = ((block, batch.column("label").to_numpy()[block.first:block.first + block.rows])
                    for batch in batches for block in blocks(batch.column("text")))
        values = np.rint(vector(labelled) * UNIT).astype(np.int64)
        places = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(values[places])], ["place", "value"])
    found = map_batches(texts.select("text", "label"), run, "place int, value bigint").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[found.column("place").to_numpy()] = found.column("value").to_numpy() / UNIT
    return out


def fit_in_rounds(texts: DataFrame, weights: Weights, learn: Callable[[Weights, Labelled, int], int], rounds: int) -> Weights:
    """Fit ``weights`` on all labelled texts, whose partitions learn side by side.

    In each round every partition goes on from the same weights over its own
    texts: ``learn`` changes them and returns the number of texts. The mean of the
    changes, by texts, gives the weights of the next round.
    """
    def flat(parts: Weights) -> np.ndarray:
        return np.concatenate([w.ravel() for w in parts.values()]).astype(np.float32)

    def shaped(values: np.ndarray) -> Weights:
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
        return {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), np.split(values, ends))}

    shapes = {name: w.shape for name, w in weights.items()}
    current = flat(weights)
    for turn in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(current)

        def changes(labelled: Labelled) -> np.ndarray:
            own = shaped(shared.value.copy())
            count = learn(own, labelled, turn)
            return np.append((flat(own) - shared.value).astype(np.float64) * count, count)
        summed = total(texts, changes, len(current) + 1)
        current = (current + summed[:-1] / summed[-1]).astype(np.float32)
        shared.destroy()
    return shaped(current)


def score_texts(docs: DataFrame, model, scores: Callable[[object, Block], np.ndarray], text: str = "text",
                score: str = "score", keep_text: bool = False) -> DataFrame:
    """Replace each text by the score that the broadcast ``model`` gives it, or add the score to it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    dropped = None if keep_text else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(shared.value, block) for block in blocks(batch.column(text))]
            values = np.concatenate(found or [np.empty(0)]).astype(np.float64)
            yield replace_columns(batch, dropped, {score: pa.array(values)})
    docs = docs.drop(score)
    return map_batches(docs, run, changed_schema(docs.schema, dropped, **{score: T.DoubleType()}))


def fold(key: str | Column, folds: int) -> Column:
    """A row's fold from 0 on: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds if isinstance(key, str) else F.crc32(key) % folds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
