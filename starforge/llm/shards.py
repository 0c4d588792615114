"""Minimax sharding: contiguous runs of atomic groups with the smallest possible largest shard.

Rows with equal texts form one atomic group, so copies never end up in two
shards. Groups are ordered by a hash of their text, which also shuffles
sources and dates evenly over the shards. The smallest feasible shard capacity
is found by binary search; a capacity is feasible if cutting greedily, each
time at the last group end that still fits, needs no more shards than asked.

The running sizes of all groups stay in Spark. The driver sees only a summary:
the smallest and largest group end in each of a fixed number of byte ranges.
Where the summary leaves a cut open, the few ranges concerned are summarised
again, finer, until the cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starforge.session import pin

#: byte ranges in the first summary of group ends, and parts that an open range is split into
RANGES = 16_384
SPLITS = 256
#: parts that the hash order is cut into for running sums, and cells of a shard for slot numbers
BLOCKS = 1_024
CELLS = 64

_GROUP = ["text_hash", "text_crc32", "size"]


class _Ends:
    """What is known of the sorted group ends: disjoint ranges with their smallest and largest end."""

    def __init__(self, ranges: list[tuple[int, int]]):
        self.replace(ranges)

    def replace(self, ranges: list[tuple[int, int]]) -> None:
        self.ranges = sorted(ranges)
        self.lows = [low for low, _ in self.ranges]

    def last_within(self, limit: int, hopeful: bool) -> tuple[int, int | None]:
        """The last end up to ``limit`` and, if the summary can't tell, the open range's index.

        An open range answers with the limit itself if ``hopeful``, else with its smallest end.
        """
        at = bisect_right(self.lows, limit) - 1
        if at < 0:
            return 0, None
        low, high = self.ranges[at]
        if high <= limit:
            return high, None
        return (limit if hopeful else low), (at if low < high else None)

    def cuts(self, capacity: int, shards: int, hopeful: bool) -> tuple[list[int], set[int], bool]:
        """Greedy cuts at a capacity, the open ranges they met, and whether all groups fit."""
        total, start, cuts, met = self.ranges[-1][1], 0, [], set()
        for _ in range(shards):
            start, open_range = self.last_within(start + capacity, hopeful)
            met |= {open_range} - {None}
            cuts.append(start)
            if start >= total:
                return cuts, met, True
        return cuts, met, False

    def smallest(self, low: int, high: int, shards: int, hopeful: bool) -> int:
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[2]:
                high = middle
            else:
                low = middle + 1
        return low


def _summary(ends: DataFrame, low: Column, width: Column, *by: str) -> list[tuple[int, int]]:
    cell = F.floor((F.col("end") - low) / width)
    rows = ends.groupBy(*by, cell.alias("cell")).agg(F.min("end").alias("a"), F.max("end").alias("b"))
    return [(r["a"], r["b"]) for r in rows.collect()]


def minimax_ends(groups: DataFrame, shards: int) -> list[int]:
    """Cut ends of the contiguous partition whose largest part is smallest.

    ``groups`` has ``end``, the running size up to and including each group,
    and ``bytes``, the group's own size. At most ``RANGES`` + shards * ``SPLITS`` * few
    pairs of numbers reach the driver at a time, whatever the number of groups.
    """
    total, largest = groups.agg(F.max("end"), F.max("bytes")).first()
    if total is None:
        return []
    width = max(1, -(-total // RANGES))
    ends = _Ends(_summary(groups, F.lit(0), F.lit(width)))
    low, high = max(largest, -(-total // shards)), total
    while True:
        low = ends.smallest(low, high, shards, hopeful=True)
        high = ends.smallest(low, high, shards, hopeful=False)
        open_ranges = ends.cuts(low, shards, True)[1] | ends.cuts(high, shards, False)[1]
        if low == high and not open_ranges:
            return ends.cuts(high, shards, False)[0]
        if not open_ranges:  # capacities between the two meet ranges that neither end meets
            middle = (low + high) // 2
            open_ranges = ends.cuts(middle, shards, True)[1] | ends.cuts(middle, shards, False)[1]
            if not open_ranges:
                if ends.cuts(middle, shards, False)[2]:
                    high = middle
                else:
                    low = middle + 1
                continue
        split = [ends.ranges[i] for i in sorted(open_ranges)]
        spark = groups.sparkSession
        wanted = spark.createDataFrame(
            [(i, a, b, max(1, -(-(b - a) // SPLITS))) for i, (a, b) in enumerate(split)],
            "part int, first long, last long, width long")
        inside = groups.join(F.broadcast(wanted), F.col("end").between(F.col("first"), F.col("last")))
        finer = _summary(inside, F.col("first"), F.col("width"), "part")
        ends.replace([r for i, r in enumerate(ends.ranges) if i not in open_ranges] + finer)


def _literal(group: Row) -> Column:
    return F.struct(*(F.lit(group[name]).cast("long").alias(name) for name in _GROUP))


def _is_group(group: Row) -> Column:
    return F.struct(*_GROUP) == _literal(group)


def _oversized(groups: DataFrame, shards: int) -> tuple[list[Row], int]:
    """Groups larger than an even share of what is left, and the shards that remain for the rest."""
    rest = groups.agg(F.sum("bytes")).first()[0] or 0
    found: list[Row] = []
    for group in groups.orderBy(F.desc("bytes"), *_GROUP).limit(shards).collect():
        if group["bytes"] * (shards - len(found)) <= rest:
            break
        found.append(group)
        rest -= group["bytes"]
    return found, shards - len(found)


def _last_groups(groups: DataFrame, shards: int) -> list[Row]:
    """The group that ends each shard, in order."""
    block = F.shiftright("text_hash", 64 - BLOCKS.bit_length() + 1)
    groups = groups.withColumn("block", block)
    offsets = (groups.groupBy("block").agg(F.sum("bytes").alias("block_bytes"))  # at most BLOCKS rows
               .select("block", (F.sum("block_bytes").over(Window.orderBy("block"))
                                 - F.col("block_bytes")).alias("before")))
    inner_end = F.sum("bytes").over(Window.partitionBy("block").orderBy(*_GROUP))
    groups = pin(groups.withColumn("inner_end", inner_end).join(F.broadcast(offsets), "block").select(
        *_GROUP, "bytes", (F.col("inner_end") + F.col("before")).alias("end")))
    cuts = minimax_ends(groups, shards)
    return groups.where(F.col("end").isin(cuts)).orderBy("end").collect()


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes, equal texts together.

    Returns ``key``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's gapless position in its shard. NULL counts as the empty
    text. A group of copies larger than an even share fills a shard of its own
    and the others share the rest evenly, which is the best any cut can do. An
    empty table gives an empty result; repeated rows all get slots of their own.
    Other columns of the input are ignored.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = pin(docs.select(
        F.col(key).alias("row_key"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash")))
    groups = pin(rows.groupBy(*_GROUP).agg(F.sum("size").alias("bytes")))
    oversized, left = _oversized(groups, shards)
    shard = F.lit(len(oversized))
    if left:
        others = groups
        for group in oversized:
            others = others.where(~_is_group(group))
        for border in _last_groups(others, left)[:-1]:
            shard = shard + (F.struct(*_GROUP) > _literal(border)).cast("int")
    for number, group in enumerate(oversized):
        shard = F.when(_is_group(group), number).otherwise(shard)
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("row_key"), F.lit(CELLS)))
    sizes = (placed.groupBy("shard", "cell").count()  # at most shards * CELLS rows
             .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")))
    slot = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("row_key", *_GROUP)) - 1
    return (placed.withColumn("slot", slot).join(F.broadcast(sizes.drop("count")), ["shard", "cell"])
            .select(F.col("row_key").alias(key), "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("before")).cast("long").alias("slot")))
