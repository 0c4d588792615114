"""Verbatim overlap of training documents with benchmark items, by suffix arrays.

Each batch of training text is a shard. Its word suffixes are sorted into a
suffix array, and every test suffix (the item's words from each position on) is
binary-searched in it. The range found holds every place where the suffix's
first ``window`` words stand verbatim; comparing on from there gives the
longest match. No training text is shuffled: documents stay in the partition
that read them.

The benchmark is the stated query set. It is sent to the executors in blocks of
at most ``BLOCK_BYTES`` of text (or one longer item), and each block is
searched in all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrow import map_batches, replace_columns
from starforge.llm.wordhash import BLOCK_BYTES as TEXT_BLOCK_BYTES
from starforge.llm.wordhash import text_bytes

BLOCK_BYTES = 32_000_000

#: lower-cases A-Z; every ASCII byte that is no letter or digit becomes a blank
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class TestSuffixes:
    """All windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.items = [name for name, _ in items]
        numbers, owners, places = defaultdict(list), defaultdict(list), defaultdict(list)
        self.item_words: list[np.ndarray] = []
        for item, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of((text or "").encode())]
            self.item_words.append(np.array(ids, np.int32))
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                numbers[length].append(ids[start:start + length])
                owners[length].append(item)
                places[length].append(start)
        #: by window length: windows as comparable keys, their items and positions
        self.windows = {n: (_keys(np.array(rows, np.int32)), np.array(owners[n]), np.array(places[n]))
                        for n, rows in numbers.items()}


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    rows = np.ascontiguousarray(rows, ">u4")
    return rows.view(f"V{rows.shape[1] * 4}").ravel() if rows.size else np.empty(0, "V4")


def _ordered(keys: np.ndarray) -> np.ndarray:
    """Void keys as fixed-width byte strings, which numpy can sort and search.

    numpy drops trailing NUL bytes when it compares; a word number never ends
    the key with a NUL in the last place that matters because every key has the
    same width, so equality and order stay right.
    """
    return keys.view(f"S{keys.dtype.itemsize}")


def search(ids: np.ndarray, suffixes: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every verbatim occurrence in a shard: training position, item, item position, window length.

    ``ids`` are the shard's word numbers, 0 for a word that no item has and
    between documents, so that no match crosses a document's end.
    """
    found = [(np.empty(0, np.int64),) * 4]
    known = np.concatenate([[0], np.cumsum(ids > 0)])
    for length, (keys, owners, places) in suffixes.windows.items():
        starts = np.flatnonzero(known[length:] - known[:-length] == length) if len(ids) >= length else []
        if len(starts) == 0:
            continue
        rows = _ordered(_keys(ids[starts[:, None] + np.arange(length)]))
        order = np.argsort(rows, kind="stable")  # the suffix array, to the depth that is searched
        ranked, wanted = rows[order], _ordered(keys)
        low, high = np.searchsorted(ranked, wanted, "left"), np.searchsorted(ranked, wanted, "right")
        hits = high - low
        query = np.repeat(np.arange(len(wanted)), hits)
        inner = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        found.append((starts[order[low[query] + inner]], owners[query], places[query],
                      np.full(len(query), length)))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _shards(column: pa.Array, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word numbers of consecutive documents, a 0 after each, and each document's first position."""
    data, offsets = text_bytes(column)
    raw, first, size, parts, begins, at = memoryview(data), 0, 0, [], [0], 0
    number = vocabulary.get
    for row in range(len(offsets) - 1):
        words = words_of(bytes(raw[offsets[row]:offsets[row + 1]]))
        parts.append(np.fromiter((number(w, 0) for w in words), np.int32, len(words)))
        parts.append(np.zeros(1, np.int32))
        at += len(words) + 1
        begins.append(at)
        size += int(offsets[row + 1] - offsets[row])
        if size >= TEXT_BLOCK_BYTES or row == len(offsets) - 2:
            yield first, np.concatenate(parts), np.array(begins)
            first, size, parts, begins, at = row + 1, 0, [], [0], 0


def _benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[TestSuffixes]:
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["name"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield TestSuffixes(block, window)
            block, size = [], 0
    if block:
        yield TestSuffixes(block, window)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add to each document what it shares verbatim with the benchmark.

    New columns: ``n_words``; ``matches``, the longest verbatim matches as
    structs of item id, word position in the document, word position in the
    item and length in words; ``n_hit``, the words inside any match. An item of
    fewer than ``window`` words matches as a whole; one without words never
    does. NULL texts have no words. Repeated documents and items are each
    reported; a NULL item id reads as the empty string. Existing columns with
    these names are replaced.
    """
    match = "array<struct<item: string, doc_word: int, item_word: int, n_words: int>>"
    added = ["n_words", "matches"]
    docs = docs.drop(*added, "n_hit").withColumns(
        {"n_words": F.lit(0).cast("long"), "matches": F.array().cast(match)})
    schema, sc = docs.schema, docs.sparkSession.sparkContext
    blocks = 0
    for suffixes in _benchmark_blocks(benchmark, item, item_text, window):
        docs = map_batches(docs, _searcher(sc.broadcast(suffixes), text), schema)
        blocks += 1
    if not blocks:  # without items there is nothing to find, but words still count
        docs = map_batches(docs, _searcher(sc.broadcast(TestSuffixes([], window)), text), schema)
    covered = F.aggregate(  # union of the matches, which are sorted by position
        F.array_sort(F.transform("matches", lambda m: F.struct(m["doc_word"].alias("a"),
                                                              (m["doc_word"] + m["n_words"]).alias("b")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, m: F.struct(F.greatest(s["end"], m["b"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("n")),
        lambda s: s["n"])
    return docs.withColumn("n_hit", covered)


def _searcher(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shared.value
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            matches = batch.column("matches").to_pylist()
            for first, ids, begins in _shards(batch.column(text), suffixes.vocabulary):
                counts[first:first + len(begins) - 1] = np.diff(begins) - 1
                for row, match in _longest(*search(ids, suffixes), begins, suffixes):
                    matches[first + row].append(match)
            yield replace_columns(batch, None, {
                "n_words": pa.array(counts), "matches": pa.array(matches, batch.schema.field("matches").type)})
    return run


def _longest(at: np.ndarray, owners: np.ndarray, places: np.ndarray, lengths: np.ndarray,
             begins: np.ndarray, suffixes: TestSuffixes) -> Iterator[tuple[int, dict]]:
    """Join overlapping windows of one alignment of item and document into longest matches."""
    if not len(at):
        return
    order = np.lexsort((at, at - places, owners))
    at, owners, places, lengths = at[order], owners[order], places[order], lengths[order]
    new = np.ones(len(at), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (np.diff(at - places) != 0) | (np.diff(at) != 1)
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1
    rows = np.searchsorted(begins, at[heads], side="right") - 1
    for row, head, tail in zip(rows.tolist(), heads.tolist(), tails.tolist()):
        yield row, {"item": suffixes.items[owners[head]], "doc_word": int(at[head] - begins[row]),
                    "item_word": int(places[head]), "n_words": int(at[tail] - at[head] + lengths[tail])}


def is_contaminated() -> Column:
    """At least one word in twenty of the document stands in benchmark items."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return benchmark_overlap(docs, benchmark, **columns).where(~is_contaminated()).select(docs.columns)
