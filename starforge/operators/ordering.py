"""Operators whose result depends on row order.

Row order is never implicit: every operator takes the columns that define
"first" (for the shop extracts, ``line_no``). None of them moves a whole
table or a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from starforge.session import stored

#: bytes on storage of the rows that one task sorts
PARTITION_BYTES = 128 * 1024 * 1024

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def _cols(cols: str | Column | Sequence[str | Column]) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def partitions_for(df: DataFrame, partition_bytes: int = PARTITION_BYTES) -> int | None:
    """Partitions of ``partition_bytes`` that the files below ``df`` fill, or None if the session's number is enough.

    The size is that of the files on storage; tables that aren't read from files don't count.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
               if leaves.apply(i).getClass().getSimpleName() == "LogicalRelation")
    needed = -(-size // partition_bytes)
    return needed if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _in_blocks(df: DataFrame, order_by, partitions: int | None) -> DataFrame:
    """The rows written once in sorted blocks: ``__block`` numbers them in order, ``__place`` the rows of each."""
    order = _cols(order_by)
    partitions = partitions or partitions_for(df)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    block = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(block.cast("long"), _PARTITION_BITS)
    return stored(ranged.sortWithinPartitions(*order).select("*", block.alias("__block"), place.alias("__place")), "numbered")


def _block_starts(blocks: DataFrame, size: Column, start: int) -> Column:
    """The first number of each row's block, when every block takes ``size`` numbers."""
    sizes = dict(blocks.groupBy("__block").agg(size).collect())  # one row for each block
    starts, running = [], start
    for block in range(max(sizes, default=0) + 1):
        starts.append(running)
        running += sizes.get(block, 0)
    # one text literal, folded to a constant array once, however many blocks there are
    return F.get(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("__block"))


def sequence_key(df: DataFrame, order_by, name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range-partitioned on the full ordering (so even one hot leading
    value is split by the later columns), sorted within each partition and
    written once as Parquet with their block and place, which fixes both for
    good and cuts the lineage. A small job then counts rows per block; each
    row's key is the running count of the blocks before its own plus its
    place. Later steps read only the columns they use. Rows that tie on every
    ordering column get consecutive keys in an unspecified order, so callers
    order by columns that make such rows identical.

    Sampling balances the range partitions. Their number follows the size of
    the files that the rows come from (see ``partitions_for``), and is
    ``spark.sql.shuffle.partitions`` at least, unless ``partitions`` is given.
    """
    blocks = _in_blocks(df, order_by, partitions)
    key = _block_starts(blocks, F.count(F.lit(1)), start) + F.col("__place")
    return blocks.select(key.alias(name), *[F.col(c) for c in df.columns])


def reserve_keys(df: DataFrame, order_by, count: str, name: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Give each row the first of as many consecutive keys as its ``count`` column says, in ``order_by`` order.

    For rows that are about to fan out: their copies can then be numbered
    without gaps from their own rank, so the larger table is never sorted.
    """
    blocks = _in_blocks(df, order_by, partitions)
    before = F.sum(count).over(Window.partitionBy("__block").orderBy("__place")) - F.col(count)
    first = _block_starts(blocks, F.sum(count), start) + before
    return blocks.select(first.alias(name), *[F.col(c) for c in df.columns])


def keep_first(df: DataFrame, keys: Sequence[str], order_by) -> DataFrame:
    """Keep the first whole row of each key; NULL keys form one group.

    Planned as a per-partition top-1 before the shuffle, so a key that holds
    a large share of the rows reaches the exchange as one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def copy_numbers(df: DataFrame, keys: Sequence[str], order_by, name: str = "copy_no") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_by`` order; NULL keys form one group.

    A window would put all rows of a key into one task. Here all rows are
    numbered in key order, which splits a key that holds many of them if
    ``order_by`` tells its rows apart, and the number of the key's first row is taken off.
    """
    numbered = sequence_key(df, [*keys, *_cols(order_by)], "__n")
    first = numbered.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.min("__n").alias("__first"))
    same = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys]
    number = (F.col("__n") - F.col("__first") + 1).cast("int")
    return numbered.join(first, same).select(*[F.col(c) for c in df.columns], number.alias(name))


def duplicate_flag(df: DataFrame, keys: Sequence[str], order_by, name: str = "is_duplicate") -> DataFrame:
    """Mark every row after the first of its key."""
    return copy_numbers(df, keys, order_by, "__copy").withColumn(name, F.col("__copy") > 1).drop("__copy")


def first_seen(df: DataFrame, value_cols: Sequence[str], order_col: str,
               name: str = "first_pos") -> DataFrame:
    """Distinct values (NULL included) with the position of their first row.

    An aggregation, so it pre-aggregates on the map side.
    """
    return df.groupBy(*value_cols).agg(F.min(order_col).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Write each key's row count on its rows, using an aggregate and a join.

    A window would put a hot key into one task; the aggregate combines on the
    map side and the join back is an equi-join. A row with a NULL in its key
    gets NULL.
    """
    counts = df.groupBy(*[F.col(k).alias(f"__g_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(name))
    cond = [F.col(k) == F.col(f"__g_{k}") for k in keys]
    return df.join(counts, cond, "left").drop(*[f"__g_{k}" for k in keys])


def head_tail(df: DataFrame, n: int, order_by, end: str = "head") -> DataFrame:
    """The first or last ``n`` rows in ``order_by`` order (a top-k, not a scan)."""
    order = _cols(order_by)
    if end == "head":
        return df.orderBy(*order).limit(n)
    return df.orderBy(*[c.desc() for c in order]).limit(n)


def stack_columns(parts: Sequence[tuple[DataFrame, Sequence[str], str]], value_name: str = "value",
                  position_name: str = "stack_pos", base: int = 0) -> DataFrame:
    """Ordered UNION ALL of whole columns from several tables.

    Each part is ``(df, columns, order_col)``. The result has one row per
    input cell and a ``position_name`` struct ``(column_index, row_order)``
    that sorts the cells column by column, each column in its table's row
    order. Each table is scanned once: its columns are unpivoted with
    ``inline`` in the same pass.
    """
    out = None
    idx = base
    for df, cols, order_col in parts:
        cells = [F.struct(F.col(c).alias(value_name),
                          F.struct(F.lit(idx + i).alias("column_index"),
                                   F.col(order_col).cast("long").alias("row_order")).alias(position_name))
                 for i, c in enumerate(cols)]
        idx += len(cols)
        piece = df.select(F.inline(F.array(*cells)))
        out = piece if out is None else out.unionByName(piece)
    return out
