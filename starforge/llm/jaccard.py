"""Similarity join of documents on word n-grams, with a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a
given percentage. The join is exact and never compares all pairs:

1. Each set is dealt into a few more parts than two similar sets can differ in
   shingles, so similar sets have at least one part in common. Only sets that
   share a part with a different set go on; equal sets count as one.
2. Shingles that no other of these sets has use up some of the differences that
   a link allows. What is left is the set's room. Two sets can only link if their
   rooms add up to 0 or more, so a set drops out of parts where none has enough.
3. Each set is compared with two leaders of every part it shares, one of them the
   set with the most room. Edited copies of one text that link with any other copy
   mostly link with that one, so a large family becomes one group without comparing
   its members with each other.
4. The token-group matrix holds the union of the shingles of each group. It
   bounds how many shingles a set outside can share with any member. Only where
   that reaches the needed overlap is the group opened.
5. Of an opened group, a set meets the members that depart from their common leader
   in the same way. At least one of two linked sets of different groups doesn't link
   with the leader, so the two must share some of their differences from it, and
   the rarest of those are enough to find them.

Documents are returned with the class they belong to, not as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.arrow import map_batches
from starforge.llm.keyfilter import KeyFilter
from starforge.llm.wordhash import ASCII_SPACE, Block, blocks, mix, span_hash, windows
from starforge.session import drop_finished_shuffles, drop_stored, pin, settled, stored

#: words in a shingle and least similarity in percent, unless a caller gives others
WORDS, PERCENT = 3, 90
#: least ratio between the set sizes that bound a size class
CLASS_RATIO = 1.25
#: columns of the token-group matrix, a power of two
COLUMNS = 1 << 14
_BLOCK = 300_000
#: shares of the shingles that are counted one after the other
SHARES = 4


def block_sets(block: Block, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, sorted by text and value, and their texts."""
    starts, ends = block.spans(ASCII_SPACE)
    rows, hashes = block.row_of(starts), span_hash(block.prefix_hash(), starts, ends)
    shingles, first = windows(hashes, rows, words)
    owners = rows[first]
    counts = np.bincount(rows, minlength=block.rows)
    for size in range(1, words):  # a text of fewer words is one shingle
        whole, first = windows(hashes, rows, size)
        short = counts[rows[first]] == size
        shingles, owners = np.append(shingles, whole[short] + np.uint64(size)), np.append(owners, rows[first[short]])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], owners[new]


def _dealt(shingles: np.ndarray, owners: np.ndarray, parts: np.ndarray, tags: np.ndarray,
           seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deal each set into its number of parts: keys of the filled parts and their texts, texts and numbers of the empty ones."""
    base = np.cumsum(parts) - parts
    chosen = parts[owners] > 0
    shingles, owners = mix(shingles[chosen] + np.uint64(seed)), owners[chosen]
    place = base[owners] + (shingles % parts[owners].astype(np.uint64)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    total = np.concatenate([[np.uint64(0)], np.cumsum(shingles[order], dtype=np.uint64)])
    counts = np.bincount(place, minlength=int(parts.sum()))
    sums = np.diff(np.concatenate([[np.uint64(0)], total[np.cumsum(counts)]]))
    of = np.repeat(np.arange(len(parts)), parts)
    number = np.arange(len(of)) - base[of]
    filled = counts > 0
    tag = mix((number + 1_000_003 * tags[of] + seed).astype(np.uint64))
    return mix(sums + tag)[filled], of[filled], of[~filled], number[~filled]


def part_keys(shingles: np.ndarray, owners: np.ndarray, texts: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, of which similar sets have one in common, and their texts.

    Chance leaves some parts empty. A set that fills more parts than it can differ
    in from a similar one shares a filled part with it. The few other sets are dealt
    a second time, differently; if that leaves too many parts empty again, what is
    empty both times gives a key of both places.
    """
    sizes = np.bincount(owners, minlength=texts)
    ratio = max(CLASS_RATIO, 100 / percent)  # so that similar sets are at most one class apart
    own = np.floor(np.log(np.maximum(sizes, 1)) / np.log(ratio) + 1e-9).astype(np.int64)
    keys, of = [], []
    for up in (0, 1):
        level = own + up
        largest = ratio ** (level + 1)
        used = (sizes > 0) & ((up == 0) | (sizes * 100 / percent + 1 >= ratio ** level))
        # sets x, y differ in at most (|x| + |y|) (100 - p) / (100 + p) shingles
        share = (100 - percent) / (100 + percent)
        differ = np.floor((sizes + np.minimum(sizes * 100 / percent, largest)) * share + 1e-9).astype(np.int64)
        spare = 6 * largest * share * np.exp(-1 / (2 * share))  # three times the parts that stay empty on average
        parts = np.floor(2 * largest * share + 1e-9).astype(np.int64) + 1 + np.rint(spare).astype(np.int64)
        parts[~used] = 0
        first, first_of, empty_of, empty = _dealt(shingles, owners, parts, level, 1)
        few = parts - np.bincount(empty_of, minlength=texts) <= differ
        second, second_of, twice_of, twice = _dealt(shingles, owners, np.where(few, parts, 0), level, 2)
        few &= parts - np.bincount(twice_of, minlength=texts) <= differ
        twice_of, twice = twice_of[few[twice_of]], twice[few[twice_of]]
        keys += [first, second]
        of += [first_of, second_of]
        begins, counts = np.searchsorted(empty_of, twice_of), np.bincount(empty_of, minlength=texts)[twice_of]
        pair = np.repeat(np.arange(len(twice)), counts)
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = empty[begins[pair] + inner] * 1_000_003 + twice[pair]
        keys.append(mix(mix(places.astype(np.uint64)) + level[twice_of[pair]].astype(np.uint64)))
        of.append(twice_of[pair])
    return np.concatenate(keys), np.concatenate(of)


def _set_ids(shingles: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """A fingerprint of each whole set."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(np.bincount(owners, minlength=texts))
    return mix(np.diff(np.concatenate([[np.uint64(0)], total[ends]])) + np.uint64(1)).view(np.int64)


def _part_rows(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK, lower=True):
                shingles, owners = block_sets(block, words)
                keys, of = part_keys(shingles, owners, block.rows, percent)
                sets = _set_ids(shingles, owners, block.rows)[of]
                order = np.lexsort((sets, keys))
                keys, sets = keys[order].view(np.int64), sets[order]
                new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
                ends = new | np.append(new[1:], True)[:len(keys)]  # the least and the greatest set of each part
                yield pa.RecordBatch.from_arrays([pa.array(keys[ends]), pa.array(sets[ends])], names=["part", "set"])
    return run


def _set_rows(shared, words: int, percent: int):
    """Every document's set; with its shingles and parts if another set may share a part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = shared.value
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK, lower=True):
                shingles, owners = block_sets(block, words)
                sizes = np.bincount(owners, minlength=block.rows)
                keys, of = part_keys(shingles, owners, block.rows, percent)
                hit = parts.among(keys)
                keys, of = keys[hit].view(np.int64), of[hit]
                ends = np.cumsum(sizes)
                order = np.argsort(of, kind="stable")
                keys, bounds = keys[order], np.searchsorted(of[order], np.arange(block.rows + 1))
                open_set = np.diff(bounds) > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(block.first, block.rows), pa.array(sizes.astype(np.int64)),
                     pa.array(_set_ids(shingles, owners, block.rows)),
                     pa.array([_pack(shingles[ends[i] - sizes[i]:ends[i]]) if open_set[i] else None
                               for i in range(block.rows)], pa.binary()),
                     pa.array([keys[bounds[i]:bounds[i + 1]] for i in range(block.rows)], pa.list_(pa.int64()))],
                    names=["row", "n_shingles", "set", "shingles", "parts"])
    return run


def _pack(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each shingle, still in order; enough to tell apart those of two texts."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view(">u8").ravel().astype(np.uint64)


def _single_shingles(share: int):
    """One row for each shingle of a share of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("set"), batch.column("shingles")):
                shingles = _unpack(packed.as_py())
                shingles = shingles[shingles % np.uint64(SHARES) == share].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), name.as_py())), pa.array(shingles)],
                                                 names=["set", "shingle"])
    return run


def _own_shingles(sets: DataFrame) -> DataFrame:
    """How many shingles each set has that no other one has (``own``); sets without any are left out.

    All shingles as rows take more disk than the texts, so they are shuffled one share at a time.
    """
    counts = [stored(map_batches(sets.select("set", "shingles"), _single_shingles(share), "set long, shingle long")
                     .groupBy("shingle").agg(F.min("set").alias("set"), F.count("*").alias("sets")).where("sets = 1")
                     .groupBy("set").agg(F.count("*").alias("own")), "own-shingles") for share in range(SHARES)]
    return reduce(DataFrame.union, counts).groupBy("set").agg(F.sum("own").alias("own"))


def _with_room(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members of each part that can link with another one there, their ``room`` and the part's ``centre``.

    Sets x and y link when (100 + p) * differences <= (100 - p) * (|x| + |y|). Each
    set's own shingles are differences from every other set.
    """
    own = _own_shingles(sets)
    room = (100 - percent) * F.col("size") - (100 + percent) * F.coalesce("own", F.lit(0))
    placed = stored(members.join(sets.select("set", "size").join(own, "set", "left").select("set", room.alias("room")), "set"),
                    "jaccard-placed")
    centres = placed.groupBy("part").agg(F.max("room").alias("most"), F.max_by("set", "room").alias("centre"))
    return placed.join(centres, "part").where("room + most >= 0").drop("most")


def _linked(percent: int):
    """Pairs whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x_shingles"), batch.column("y_shingles")):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["x", "y"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones among distinct pairs (x, y) of sets."""
    x = sets.select(F.col("set").alias("x"), F.col("shingles").alias("x_shingles"), F.col("size").alias("x_size"))
    y = sets.select(F.col("set").alias("y"), F.col("shingles").alias("y_shingles"), F.col("size").alias("y_size"))
    sized = (pairs.join(x.drop("x_shingles"), "x").join(y.drop("y_shingles"), "y")
             .where(F.least("x_size", "y_size") * 100 >= F.greatest("x_size", "y_size") * percent).select("x", "y"))
    return pin(map_batches(sized.join(x, "x").join(y, "y").select("x", "y", "x_shingles", "y_shingles"),
                           _linked(percent), "x long, y long"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``label``) that each linked node reaches.

    Every step hands the smallest label to all neighbours and then follows it
    to that node's own label, so chains shrink by half and stars end at once.
    """
    edges = pin(links.select("x", "y").union(links.select("y", "x")).distinct())
    labels = pin(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("label")).withColumnRenamed("x", "node"))
    while True:
        near = edges.join(labels.select(F.col("node").alias("y"), "label"), "y").groupBy(F.col("x").alias("node")).agg(
            F.min("label").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = pin(moved.join(jump, "next").select("node", "old", F.least("next", "far").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels


def _union_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the token-group matrix, packed 64 to a number."""
    for batch in batches:
        for label, packed in zip(batch.column("label"), batch.column("shingles")):
            column = _unpack(packed.as_py()) % np.uint64(COLUMNS)
            word, at = np.unique(column >> np.uint64(6), return_inverse=True)
            bits = np.zeros(len(word), np.uint64)
            np.bitwise_or.at(bits, at, np.uint64(1) << (column & np.uint64(63)))
            yield pa.RecordBatch.from_arrays([pa.array([label.as_py()] * len(word), pa.int64()), pa.array(word.astype(np.int32)),
                                              pa.array(bits.view(np.int64))], names=["label", "word", "bits"])


def _matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of the matrix for each group, a byte for every eight columns."""
    for batch in batches:
        rows = []
        for cells in batch.column("cells"):
            row = np.zeros(COLUMNS >> 6, "<i8")
            row[cells.values.field("word").to_numpy()] = cells.values.field("bits").to_numpy()
            rows.append(row.tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "union"])


def _qualifying(percent: int):
    """Queries that may share enough shingles with a member of the group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for packed, union, room in zip(batch.column("shingles"), batch.column("union"), batch.column("room")):
                row, shingles = np.frombuffer(union.as_buffer(), np.uint8), np.frombuffer(packed.as_buffer(), np.uint8)
                low, high = shingles[4::5], shingles[3::5].astype(np.int64)  # the last two bytes name the column
                column = (high << 8 | low) & (COLUMNS - 1)
                shared = int(((row[column >> 3] >> (column & 7).astype(np.uint8)) & 1).sum())
                missing = len(column) - shared  # from every member, which differ by their own shingles as well
                keep.append(100 * shared >= percent * len(column) and
                            room.as_py() >= (100 + percent) * missing - (100 - percent) * len(column))
            yield batch.select(["x", "label"]).filter(pa.array(keep, pa.bool_()))
    return run


def _differences(percent: int):
    """Shingles that only one of a set and its centre has.

    ``far`` tells that the two don't link. Any set that links with a far one of
    another group shares a difference with it among its own first ``enough``, in
    whatever order, as long as it is the same for all sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (packed, centre) in enumerate(zip(batch.column("shingles"), batch.column("centre_shingles"))):
                own, common = _unpack(packed.as_py()), _unpack(centre.as_py())
                differences = np.setxor1d(own, common, assume_unique=True).view(np.int64)
                n = len(differences)
                far = (100 + percent) * n > (100 - percent) * (len(own) + len(common))
                shared = ((100 + percent) * n - (100 - percent) * (len(own) - len(common))) // (2 * (100 + percent)) + 1
                same = [pa.array([batch.column(name)[i].as_py()] * n, pa.int64()) for name in ("set", "label", "centre")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(differences), pa.array(np.full(n, far)), pa.array(np.full(n, n - shared + 1))],
                    names=["set", "label", "centre", "shingle", "far", "enough"])
    return run


def _alike(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of sets of different groups that may link, by their differences from a common centre."""
    shingles = sets.select("set", "shingles")
    centres = shingles.select(F.col("set").alias("centre"), F.col("shingles").alias("centre_shingles"))
    differences = stored(map_batches(placed.join(shingles, "set").join(centres, "centre"), _differences(percent),
                                     "set long, label long, centre long, shingle long, far boolean, enough long"), "differences")
    holders = differences.groupBy("centre", "shingle").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("centre", "set").orderBy("holders", "shingle")
    ranked = stored(differences.join(holders, ["centre", "shingle"]).withColumn("rank", F.row_number().over(rarest))
                    .where("holders > 1 and (far or rank <= enough)"), "shared-differences")
    drop_stored(sets.sparkSession, "differences")
    x = ranked.where("far").select("centre", "shingle", F.col("set").alias("x"), F.col("label").alias("x_label"))
    y = ranked.where("rank <= enough").select("centre", "shingle", F.col("set").alias("y"), F.col("label").alias("y_label"))
    higher = F.col("x_label") > F.col("y_label")
    return x.join(y, ["centre", "shingle"]).where("x_label <> y_label").select(
        F.when(higher, F.col("x")).otherwise(F.col("y")).alias("x"), F.when(higher, F.col("y")).otherwise(F.col("x")).alias("y"),
        F.least("x_label", "y_label").alias("label")).distinct()


def _links_between_groups(parts: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups, opening only groups whose token union allows one."""
    placed = stored(parts.join(labels, parts["set"] == labels["node"], "left").select(
        "part", "set", "centre", "room", F.coalesce("label", "set").alias("label")), "jaccard-labelled")
    groups = placed.groupBy("part").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b").select("part")
    mixed = stored(placed.join(groups, "part", "left_semi"), "jaccard-mixed")
    drop_stored(parts.sparkSession, "jaccard-labelled")
    queries = mixed.select("part", F.col("set").alias("x"), F.col("label").alias("own"), F.col("room").alias("x_room")).join(
        mixed.groupBy("part", "label").agg(F.max("room").alias("room")), "part").where(
        "own > label and x_room + room >= 0").groupBy("x", "label").agg(F.max("room").alias("room"))
    members = mixed.select("set", "label").distinct().join(sets, "set")
    matrix = map_batches(members.select("label", "shingles"), _union_bits, "label long, word int, bits long").groupBy(
        "label", "word").agg(F.bit_or("bits").alias("bits")).groupBy("label").agg(
        F.collect_list(F.struct("word", "bits")).alias("cells"))  # at most COLUMNS / 64 cells
    matrix = stored(map_batches(matrix, _matrix_rows, "label long, union binary"), "token-groups")
    bounded = queries.join(matrix, "label").join(sets.select(F.col("set").alias("x"), "shingles"), "x")
    opened = stored(map_batches(bounded.select("x", "label", "room", "shingles", "union"), _qualifying(percent), "x long, label long"),
                    "opened-groups")
    drop_stored(parts.sparkSession, "token-groups")
    met = mixed.select("set", "label", "centre").distinct()
    met = met.join(opened.select("label").distinct(), "label", "left_semi").unionByName(
        met.join(opened.select(F.col("x").alias("set")).distinct(), "set", "left_semi")).distinct()
    pairs = _alike(met, sets, percent).join(opened, ["x", "label"], "left_semi")
    return _links(pairs.select("x", "y"), sets, percent)


def similarity_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS,
                       percent: int = PERCENT) -> DataFrame:
    """Every document's set size (``n_shingles``) and class (``component_id``).

    A class holds the documents that reach each other over links; its id is the
    smallest ``key`` in it. Documents link from a similarity of ``percent`` on.
    Shingles are ``words`` words in a row, with A-Z in lower case; a text of fewer
    words is one shingle. Texts without words, and NULL, link with nothing. Repeated rows belong to one class. Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    # nearly every part has one set only, so combining rows before the shuffle would cost memory and save next to nothing
    parts = map_batches(texts.select("text"), _part_rows(words, percent), "part long, set long").repartition("part").groupBy(
        "part").agg(F.min("set").alias("leader"), F.max("set").alias("other")).where("leader <> other")
    parts = stored(parts, "jaccard-parts")
    drop_finished_shuffles(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(KeyFilter(parts, "part"))
    row_type = texts.schema["row"].dataType.simpleString()
    spark = docs.sparkSession
    wide = stored(map_batches(texts, _set_rows(shared, words, percent), f"row {row_type}, n_shingles long, set long, "
                              "shingles binary, parts array<long>"), "jaccard-texts")
    rows = stored(wide.select("row", "n_shingles", "set"), "jaccard-rows")
    members = stored(wide.where("shingles is not null").select("set", F.explode("parts").alias("part")).distinct()
                     .join(parts, "part"), "jaccard-members")
    sets = stored(wide.where("shingles is not null").join(members.select("set").distinct(), "set", "left_semi")
                  .groupBy("set").agg(F.first("shingles").alias("shingles"), F.first("n_shingles").alias("size")),
                  "jaccard-sets")
    drop_stored(spark, "jaccard-texts")
    near = settled(spark, lambda: _with_room(members.select("part", "set", "leader"), sets, percent), "jaccard-near")
    stars = near.select(F.col("set").alias("x"), F.explode(F.array("leader", "centre")).alias("y")).where("x <> y")
    links = _links(stars.distinct(), sets, percent)
    drop_finished_shuffles(spark)
    between = settled(spark, lambda: _links_between_groups(near.select("part", "set", "centre", "room"), sets, components(links),
                                                           percent), "jaccard-between")
    labels = components(links.union(between))
    named = rows.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row")).join(
        labels.withColumnRenamed("node", "set"), "set", "left").select("set", F.coalesce("label", "set").alias("label"), "row")
    named = named.join(named.groupBy("label").agg(F.min("row").alias("component_id")), "label").select("set", "component_id")
    found = rows.where("n_shingles > 0").select("row", "n_shingles", "set").join(named, "set")
    return found.select(F.col("row").alias(key), "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select(F.col("row").alias(key), "n_shingles", F.col("row").alias("component_id")))


def keep_one_of_each_class(docs: DataFrame, text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each class stays, with its own columns.

    Documents without words link with nothing and stay; of equal rows one stays.
    """
    docs_with_key = docs.withColumn("_row", F.xxhash64(*docs.columns))

    def first_rows() -> DataFrame:
        classes = similarity_classes(docs_with_key.select("_row", text), text, "_row", words, percent)
        return classes.where(F.col("_row") == F.col("component_id")).select("_row").distinct()

    first = settled(docs.sparkSession, first_rows, "jaccard-first")  # before the texts are shuffled
    return docs_with_key.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)
