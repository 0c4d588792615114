"""Batches that the text operators hand to Python."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from starforge.llm.arrow import BATCH_BYTES, map_batches


def test_batches_of_long_texts_stay_small_and_hold_every_row(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    longest = 2 * BATCH_BYTES  # a text of this length has a batch of its own
    texts = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("x"), F.when(F.col("id") == 7, longest).otherwise(5_000)).alias("text"))
    found = map_batches(texts, sizes, "rows bigint, bytes bigint").collect()
    assert sum(r["rows"] for r in found) == 3_000
    assert sorted(r["bytes"] for r in found)[-2] <= 1.1 * BATCH_BYTES
