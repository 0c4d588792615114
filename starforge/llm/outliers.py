"""Quality rules from robust multivariate outliers.

Every text becomes a vector of transformed statistics. For each language and
source, the minimum-covariance-determinant estimate finds the centre and
spread of the bulk of its documents: starting from medians, each step keeps the
closest ``CORE_SHARE`` of the rows and estimates again from them, which never
raises the determinant. Documents whose Mahalanobis distance from that centre
is too large are rejected.

All rows take part in every step. The steps are grouped aggregates with
partial results per task, so a source that holds a third of the rows spreads
over all tasks; only one small estimate per group is shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.arrow import changed_schema, map_batches, replace_columns
from starforge.llm.wordhash import ASCII_SPACE, NEWLINE, Block, blocks, mix, span_hash, windows
from starforge.operators.keys import broadcast_if_small
from starforge.session import pin

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

CORE_SHARE = 0.75
STEPS = 4
#: groups with fewer usable rows take the estimate of all rows together
LEAST_ROWS = 50
#: groups whose estimates, of some 300 bytes each, every executor may hold
SENT_GROUPS = 100_000
#: squared distance beyond which a document is rejected, for the five features below
MAX_DISTANCE = 50.0
#: spread that every feature has at least, so that one on which a source is constant can't decide alone
LEAST_SPREAD = np.array([0.5, 0.1, 0.05, 0.2, 0.2])
#: median of the chi-squared distribution with five degrees of freedom
_CHI2_MEDIAN = 4.3515

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first bytes of UTF-8 characters


def _per_text(block: Block, marks: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return np.diff(total[block.offsets])


def _block_statistics(block: Block) -> dict[str, np.ndarray]:
    n = block.rows
    starts, ends = block.spans(ASCII_SPACE)
    word_rows, prefix = block.row_of(starts), block.prefix_hash()
    n_words = np.bincount(word_rows, minlength=n)

    line_starts, line_ends = block.spans(NEWLINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_rows = block.row_of(line_starts)
    lines = mix(span_hash(prefix, line_starts, line_ends)) + mix(line_rows.astype(np.uint64))
    _, firsts = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_rows, minlength=n)

    # a window counts as repeated in its own text only, so the text is part of the key
    keys, first_words = windows(span_hash(prefix, starts, ends), word_rows, 3)
    keys += mix(word_rows[first_words].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    for i in range(3):
        covered[first_words[repeated] + i] = True
    return {"n_words": n_words,
            "word_chars": _per_text(block, _CHARACTER[block.data] & ~ASCII_SPACE[block.data]),
            "n_symbols": _per_text(block, _SYMBOL[block.data]),
            "n_lines": n_lines,
            "n_dup_lines": n_lines - np.bincount(line_rows[firsts], minlength=n),
            "n_repeat_words": np.bincount(word_rows[covered], minlength=n)}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by its counts, the columns of ``STATISTICS``.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside three-word
    windows found at least twice in the text. NULL and empty texts count 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_block_statistics(b) for b in blocks(batch.column(text))]
            yield replace_columns(batch, text, {
                name: pa.array(np.concatenate([f[name] for f in found] or [np.empty(0)]).astype(np.int64))
                for name in STATISTICS})
    docs = docs.drop(*STATISTICS)
    return map_batches(docs, run, changed_schema(docs.schema, text, **{name: T.LongType() for name in STATISTICS}))


def base_failed() -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _features() -> list[Column]:
    """Statistics on scales where ordinary texts are roughly normal."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
            F.sqrt(F.col("n_repeat_words") / words)]


_N = len(LEAST_SPREAD)
_PAIRS = [(i, j) for i in range(_N) for j in range(i, _N)]
#: name of the group of all documents; no JSON array reads like it
_ALL = "all"


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance of the features from a group's centre."""
    gap = [F.col(f"f{i}") - F.col(centre)[i] for i in range(_N)]
    return sum((gap[i] * gap[j] * F.col(inverse)[k] * (1 if i == j else 2) for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each group's covariances into the upper half of their inverse."""
    for batch in batches:
        out = []
        for values in batch.column("inverse").to_pylist():
            matrix = np.zeros((_N, _N))
            for (i, j), value in zip(_PAIRS, values):
                matrix[i, j] = matrix[j, i] = value or 0.0
            inverse = np.linalg.inv(matrix + np.diag(LEAST_SPREAD ** 2))
            out.append([float(inverse[i, j]) for i, j in _PAIRS])
        yield replace_columns(batch, None, {"inverse": pa.array(out, pa.list_(pa.float64()))})


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's rows."""
    moments = rows.groupBy("group").agg(
        F.array(*(F.avg(f"f{i}") for i in range(_N))).alias("centre"),
        F.array(*(F.covar_pop(f"f{i}", f"f{j}") for i, j in _PAIRS)).alias("inverse"))
    return map_batches(moments, _inverted, moments.schema)


def _sent(groups: DataFrame) -> DataFrame:
    """One row a group, sent to the rows if there are few enough; a large group's rows then stay where they are."""
    return broadcast_if_small(groups, SENT_GROUPS)


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Medians, and spreads from the quartiles, of each feature on its own."""
    quartiles = rows.groupBy("group").agg(*(
        F.percentile_approx(f"f{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_N)))
    variance = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) for i in range(_N)]
    start = quartiles.select("group", F.array(*(F.col(f"q{i}")[1] for i in range(_N))).alias("centre"),
                             F.array(*(variance[i] if i == j else F.lit(0.0) for i, j in _PAIRS)).alias("inverse"))
    return map_batches(start, _inverted, start.schema)


def core_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group``, with ``scale``, which makes
    the distances of normal data follow the chi-squared distribution."""
    estimates = pin(_first_estimates(rows))
    for _ in range(STEPS):
        measured = rows.join(_sent(estimates), "group").withColumn("distance", _distance()).drop("centre", "inverse")
        limits = pin(measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")))
        core = measured.join(_sent(limits), "group").where(F.col("distance") <= F.col("limit"))
        estimates = pin(_estimates(core))
    scale = rows.join(_sent(estimates), "group").groupBy("group").agg(
        (F.percentile_approx(_distance(), 0.5, 1000) / _CHI2_MEDIAN).alias("scale"))
    return pin(estimates.join(scale, "group"))


def judge_documents(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Replace each text by its statistics and the verdict of the quality rules.

    New columns: those of ``text_statistics``, ``base_failed``, ``distance`` (squared,
    robust) and ``kept``. Documents that fail the base rules don't shape the
    estimates and are rejected. A NULL language or source is a group like any
    other; groups of fewer than ``LEAST_ROWS`` usable rows use the estimate of
    all documents. Repeated rows count as often as they stand in the table.
    """
    added = [*STATISTICS, "base_failed", "distance", "kept"]
    kept_columns = [c for c in docs.columns if c != text and c not in added]
    rows = text_statistics(docs.select(F.struct(F.lit(0).alias("_"), *kept_columns).alias("row"), text), text)
    group = F.to_json(F.array(*(F.col("row")[g].cast("string") for g in groups)))
    rows = pin(rows.withColumns({"base_failed": base_failed(), "group": group}
                                | {f"f{i}": f for i, f in enumerate(_features())}))
    usable = rows.where(~F.col("base_failed")).select("group", *(f"f{i}" for i in range(_N)))
    large = pin(usable.groupBy("group").count().where(F.col("count") >= LEAST_ROWS).select("group"))
    estimates = core_estimates(usable.join(_sent(large), "group").unionByName(usable.withColumn("group", F.lit(_ALL))))
    overall = estimates.where(F.col("group") == _ALL).select(  # one row, or none
        *(F.col(c).alias(f"all_{c}") for c in ("centre", "inverse", "scale")))
    judged = rows.join(_sent(estimates), "group", "left").join(F.broadcast(overall), how="left")
    distance = F.coalesce(_distance() / F.greatest("scale", F.lit(1.0)),
                          _distance("all_centre", "all_inverse") / F.greatest("all_scale", F.lit(1.0)))
    kept = ~F.col("base_failed") & F.coalesce(distance <= MAX_DISTANCE, F.lit(True))
    return judged.select(*(F.col("row")[c].alias(c) for c in kept_columns), *STATISTICS,
                         "base_failed", distance.alias("distance"), kept.alias("kept"))
