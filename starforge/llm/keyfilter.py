"""A filter of 64-bit keys that is small enough to send to every executor, whatever the data's size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a filter (8 MB)
WORDS = 1 << 20


class KeyFilter:
    """A Bloom filter with two bits for each key, set by Spark and read in Arrow batches.

    It may hold keys that were never added, more of them the fuller it is, but
    never lacks one. Callers join with the exact keys afterwards.
    """

    def __init__(self, keys: DataFrame, column: str):
        places = [F.expr(f"struct(pmod(shiftright({column}, {a}), {WORDS}) AS word, "
                         f"shiftleft(1L, cast(pmod(shiftright({column}, {b}), 64) AS int)) AS bit)") for a, b in ((0, 20), (26, 46))]
        rows = (keys.select(F.explode(F.array(*places)).alias("place")).groupBy("place.word")
                .agg(F.bit_or("place.bit").alias("bits")).toArrow())  # at most WORDS rows
        self.words = np.zeros(WORDS, np.int64)
        self.words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()

    def among(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may have been added."""
        keys = keys.view(np.int64)
        found = np.ones(len(keys), bool)
        for a, b in ((0, 20), (26, 46)):
            bits = self.words[(keys >> a) & (WORDS - 1)].view(np.uint64)
            found &= (bits >> ((keys >> b) & 63).astype(np.uint64)) & np.uint64(1) == 1
        return found
