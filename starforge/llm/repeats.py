"""Removal of verbatim repeats, by distributed prefix doubling over sampled suffixes.

A byte goes if it lies in a string of ``length`` bytes that starts at least
twice in the corpus. Every window of that length has an anchor: the place inside
it whose next ``CORE`` bytes rank first by hash. Equal windows have their anchors
at the same place, so only anchors, about one in 140 bytes, are ranked.

Each round ranks longer strings around the anchors that are left, as a pair:
the bytes common to a group of neighbouring windows (its core) and the bytes
that they span together (its hull). A group whose core is unique holds no
repeated window and leaves. If core and hull both occur again, all its windows
are repeats. The others are split into smaller groups, whose cores are longer,
until core and hull are the window itself. Spark counts the pairs with partial
aggregates, so a passage that a third of all documents share is no hot group.

Ranks are 64-bit fingerprints instead of dense numbers; a verdict rests on a
pair of them.

Passages counted in words are found in the same way, with each text written as
a string of word codes of equal size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.arrow import changed_schema, map_batches, replace_columns
from starforge.llm.keyfilter import KeyFilter
from starforge.llm.wordhash import ASCII_SPACE, Block, blocks, mix, span_hash, text_bytes
from starforge.session import drop_finished_shuffles, stored

LENGTH = 400
CORE = 128
#: bytes of a word's code
CODE = 4
#: windows in a group in the rounds after the first
STEPS = (16, 1)
#: bytes hashed at a time, chosen to stay in the processor's cache
_BLOCK = 250_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` neighbours."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _core(length: int) -> int:
    return min(CORE, length // 3)


def window_groups(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the windows that share an anchor, the anchor, and the prefix hash."""
    prefix = block.prefix_hash()
    size = len(block.data)
    if size < length:
        return (np.empty(0, np.int64),) * 3 + (prefix,)
    core = _core(length)
    at = np.arange(size - core + 1)
    place_bits = np.uint64(max(22, size.bit_length()))
    ranks = (mix(span_hash(prefix, at, at + core)) >> place_bits << place_bits) | at.astype(np.uint64)
    anchors = (sliding_least(ranks, length - core + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(anchors))
    rows = block.row_of(starts)
    inside = starts + length <= block.offsets[rows + 1]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new & inside)
    ends = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return heads, ends, anchors[heads], prefix


_PAIR = "core long, hull long"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _rank_groups(length: int):
    """All window groups of the texts, ranked by core and hull."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for block in blocks(batch.column("text"), _BLOCK):
                first, last, anchor, prefix = window_groups(block, length)
                rows = block.row_of(first)
                yield pa.RecordBatch.from_arrays(
                    [_signed(mix(span_hash(prefix, anchor, anchor + _core(length)))),
                     _signed(mix(span_hash(prefix, first, last + length))),
                     pa.array(docs[block.first + rows]), pa.array((first - block.offsets[rows]).astype(np.int32))],
                    names=["core", "hull", "doc", "first"])
    return run


def _find_groups(length: int, shared):
    """Window groups that may be repeated, with their bytes if their windows may have to be told apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, split = shared.value
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for block in blocks(batch.column("text"), _BLOCK):
                first, last, anchor, prefix = window_groups(block, length)
                core = mix(span_hash(prefix, anchor, anchor + _core(length)))
                hull = mix(span_hash(prefix, first, last + length))
                apart = split.among(core)
                some = np.flatnonzero(apart | repeated.among(hull))
                rows, raw = block.row_of(first[some]), block.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [_signed(core[some]), _signed(hull[some]), pa.array(docs[block.first + rows]),
                     *(pa.array((x[some] - block.offsets[rows]).astype(np.int32)) for x in (first, last, anchor)),
                     pa.array([raw[first[i]:last[i] + length] if apart[i] else None for i in some], pa.binary())],
                    names=["core", "hull", "doc", "first", "last", "anchor", "bytes"])
    return run


def _split_groups(length: int, step: int):
    """Cut window groups into cells of ``step`` windows, counted from the anchor, and rank each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("bytes"))
            first, last, anchor = (batch.column(n).to_numpy().astype(np.int64) for n in ("first", "last", "anchor"))
            wanted = batch.column("cells").to_pylist()
            for begin in range(0, batch.num_rows, 500):
                stop = min(begin + 500, batch.num_rows)
                prefix = Block(0, data[offsets[begin]:offsets[stop]], offsets[begin:stop + 1]).prefix_hash()
                base = offsets[begin:stop] - offsets[begin] - first[begin:stop]
                sizes = last[begin:stop] - first[begin:stop] + 1
                owner = np.repeat(np.arange(stop - begin), sizes)
                start = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[begin:stop][owner]
                away = anchor[begin:stop][owner] - start
                allowed = np.zeros((stop - begin, int(away.max(initial=0)) // STEPS[0] + 1), bool)
                for i, cells in enumerate(wanted[begin:stop]):
                    allowed[i, cells if cells is not None else slice(None)] = True
                keep = allowed[owner, away // STEPS[0]]
                owner, start, away = owner[keep], start[keep], away[keep]
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (away[1:] // step != away[:-1] // step)
                heads = np.flatnonzero(new)
                tails = np.append(heads[1:], len(owner)) - 1 if len(heads) else heads
                low, high, of = start[heads], start[tails], owner[heads]
                at = base[of]
                nearest = start[heads] + away[heads] - away[heads] // step * step  # what a whole cell has in common
                yield pa.RecordBatch.from_arrays(
                    [_signed(mix(span_hash(prefix, at + nearest, at + nearest - step + 1 + length))),
                     _signed(mix(span_hash(prefix, at + low, at + high + length))),
                     pa.array(batch.column("doc").to_numpy()[begin:stop][of]),
                     pa.array(first[begin:stop][of].astype(np.int32)), pa.array(low.astype(np.int32)),
                     pa.array(high.astype(np.int32)), pa.array((away[heads] // STEPS[0]).astype(np.int32))],
                    names=["core", "hull", "doc", "first", "low", "high", "cell"])
    return run


def _counted(groups: DataFrame, *owner: str) -> DataFrame:
    """Each pair of core and hull with its count and one of the groups that have it."""
    return groups.groupBy("core", "hull").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in owner))


def _apart(pairs: DataFrame) -> DataFrame:
    """Cores that occur with several hulls, so that windows may match where whole groups don't."""
    return pairs.groupBy("core").agg(F.count("*").alias("hulls")).where(F.col("hulls") > 1).select("core")


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc, low, high) of ``texts`` (doc, text) covered by repeated windows; they may overlap."""
    sc = texts.sparkSession.sparkContext
    pairs = stored(_counted(map_batches(texts, _rank_groups(length), f"{_PAIR}, doc long, first int"), "doc", "first"),
                   "repeat-pairs")
    apart = stored(_apart(pairs), "repeat-cores")
    drop_finished_shuffles(texts.sparkSession)
    shared = sc.broadcast((KeyFilter(pairs.where("n > 1"), "hull"), KeyFilter(apart, "core")))
    found = stored(map_batches(texts, _find_groups(length, shared),
                               f"{_PAIR}, doc long, first int, last int, anchor int, bytes binary"), "repeat-groups")
    span = ["doc", F.col("low"), (F.col("high") + length).alias("high")]
    spans = [found.select("core", "hull", "doc", F.col("first").alias("low"), F.col("last").alias("high"))
             .join(pairs.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi").select(*span)]
    open_pairs = pairs.join(apart, "core", "left_semi").select("core", "hull", "doc", "first")
    groups = stored(found.where("bytes is not null").join(open_pairs, ["core", "hull", "doc", "first"], "left_semi")
                    .select("doc", "first", "last", "anchor", "bytes"), "repeat-open")
    drop_finished_shuffles(texts.sparkSession)
    cells = F.lit(None).cast("array<int>")
    current = groups.withColumn("cells", cells)
    for step in STEPS:
        ranked = stored(map_batches(current, _split_groups(length, step),
                                    f"{_PAIR}, doc long, first int, low int, high int, cell int"), "repeat-cells")
        pairs = _counted(ranked, "doc", "first", "cell")
        if step > 1:
            pairs = stored(pairs, "repeat-pairs")
            left = pairs.join(_apart(pairs), "core", "left_semi").groupBy("doc", "first").agg(
                F.collect_set("cell").alias("cells"))
            current = groups.join(left, ["doc", "first"])
            drop_finished_shuffles(texts.sparkSession)
        spans.append(ranked.join(pairs.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi").select(*span))
    union = spans[0]
    for more in spans[1:]:
        union = union.unionByName(more)
    return union


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; each character of Chinese and Japanese, written without spaces, begins a new one."""
    starts, ends = block.spans(ASCII_SPACE)
    begins = np.union1d(starts, np.flatnonzero((block.data >= 0xE3) & (block.data <= 0xE9)))
    run_ends = ends[np.searchsorted(starts, begins, side="right") - 1]
    return begins, np.minimum(run_ends, np.append(begins[1:], len(block.data)))


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as the codes of its words. Codes of a few bytes are enough, since only long runs of them count."""
    for batch in batches:
        for block in blocks(batch.column("text"), _BLOCK):
            starts, ends = word_spans(block)
            codes = mix(span_hash(block.prefix_hash(), starts, ends)).astype(np.uint32).tobytes()
            bounds = np.searchsorted(starts, block.offsets) * CODE
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(block.first, block.rows),
                 pa.array([codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], names=["doc", "text"])


def _bytes_of_words(raw: bytes, ranges: list[dict]) -> list[tuple[int, int]]:
    """The bytes from the first to the last whole word of each range of codes."""
    starts, ends = word_spans(Block(0, np.frombuffer(raw, np.uint8), np.array([0, len(raw)])))
    return [(int(starts[-(-r["low"] // CODE)]), int(ends[r["high"] // CODE - 1])) for r in ranges]


def _cut(text: str, in_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for value, ranges in zip(batch.column(text), batch.column("ranges")):
                raw = (value.as_py() or "").encode()
                runs: list[list[int]] = []
                found = ranges.as_py() or []
                for low, high in sorted(_bytes_of_words(raw, found) if in_words and found else
                                        ((r["low"], r["high"]) for r in found)):
                    if runs and low <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], high)
                    else:
                        runs.append([low, high])
                edges = [0, *(edge for run in runs for edge in run), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(sum(b - a for a, b in runs))
                spans.append(len(runs))
            yield replace_columns(replace_columns(batch, "ranges", {}), text, {
                "kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64())})
    return run


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Replace each text by ``kept``, its UTF-8 bytes outside all repeated strings of ``length`` bytes.

    If ``words`` is given, it takes the place of ``length``: strings of so many
    words go, whatever white space is between them, and no word is cut in two.
    Also gives ``n_removed``, the bytes taken out, and ``n_spans``, the separate runs
    they formed. Repeats are judged on the input, so no copy of a repeated string
    stays, and none crosses documents. Repeated rows are repeats of each other.
    NULL and empty texts keep nothing and lose nothing.
    """
    docs = docs.drop("kept", "n_removed", "n_spans", "ranges")
    others = [c for c in docs.columns if c != text]
    doc = F.xxhash64(*(F.col(c) for c in docs.columns))
    texts = docs.where(F.octet_length(text) >= (words or length)).select(doc.alias("doc"), F.col(text).alias("text"))
    if words:
        texts, length = map_batches(texts, _word_codes, "doc long, text binary"), words * CODE
    ranges = stored(repeated_spans(texts, length).groupBy("doc").agg(
        F.collect_set(F.struct("low", "high")).alias("ranges")), "repeat-ranges")
    drop_finished_shuffles(docs.sparkSession)  # before the texts are shuffled
    joined = docs.withColumn("_doc", doc).join(ranges.withColumnRenamed("doc", "_doc"), "_doc", "left").select(
        *others, text, "ranges")
    return map_batches(joined, _cut(text, words is not None), changed_schema(
        docs.schema, text, kept=T.BinaryType(), n_removed=T.LongType(), n_spans=T.LongType()))
