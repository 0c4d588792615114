"""Key maps: natural keys to surrogate keys, and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

# Largest dimension that is shipped whole to every task, in rows and in
# bytes. Both are measured before the hint is given; a larger dimension
# falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def checked_lookup(df: DataFrame, keys: Sequence[str], values: Sequence[str], what: str) -> DataFrame:
    """One row per key of a key map; the job fails if a key repeats.

    The uniqueness check rides on the aggregation that the join with the
    map needs anyway (both are clustered on the key), so it costs no extra
    shuffle. A repeated key raises as soon as its group is evaluated,
    rather than silently multiplying the rows that look it up.
    """
    n = F.count(F.lit(1))
    agg = df.groupBy(*keys).agg(n.alias("__n"), *[F.min(v).alias(v) for v in values])
    msg = F.concat(F.lit(f"{what}: key repeats: "), F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))
    checked = [F.when(F.col("__n") > 1, F.raise_error(msg)).otherwise(F.col(v)).alias(v) for v in values]
    return agg.select(*keys, *checked)


def remap_key(df: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]], take: Sequence[str],
              how: str = "left", null_safe: bool = True) -> DataFrame:
    """Attach surrogate columns ``take`` from a unique key map.

    ``on`` pairs a column of ``df`` with a column of ``lookup``. A left join
    keeps rows whose key is unknown, with NULL surrogates; with
    ``null_safe`` a NULL key matches a NULL map entry.
    """
    cond = [(df[a].eqNullSafe(lookup[b]) if null_safe else df[a] == lookup[b]) for a, b in on]
    joined = df.join(lookup, cond, how)
    return joined.select(*[df[c] for c in df.columns], *[lookup[t] for t in take])


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT,
                       limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only after measuring rows and bytes; otherwise leave it to a shuffle join.

    One aggregation counts the rows and adds up the UTF-8 length of every
    text column plus eight bytes per other column, so a dimension of long
    texts is not broadcast just because it has few rows. Call it on
    materialized (checkpointed or written) dimensions, where the pass is a
    cheap scan.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    fixed = 8 * (len(df.columns) - len(text))
    row_bytes = F.lit(fixed)
    for c in text:
        row_bytes = row_bytes + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return F.broadcast(df) if rows <= limit_rows and size <= limit_bytes else df


def dimension_lookup(df: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], key: str,
                     alias: str | None = None, how: str = "left") -> DataFrame:
    """Replace attributes by the dimension key whose attributes match null-safely.

    ``pairs`` maps a column of ``df`` to a column of ``dim``. The key comes
    out as ``alias`` (default ``key``).
    """
    cond = [df[a].eqNullSafe(dim[b]) for a, b in pairs]
    joined = df.join(dim, cond, how)
    return joined.select(*[df[c] for c in df.columns], dim[key].alias(alias or key))
