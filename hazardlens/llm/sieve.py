"""A bit table that tells tasks which of many 64-bit keys can be left out.

The table has a fixed size, so it can be sent to every task however many keys
there are.  It lets through every key that it was made from and some others; what it
saves is work, so whoever uses it still decides exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """The bits (as 64-bit words, 16 MB) of all values of ``column``, put together by Spark."""
    place = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = (keys.select(F.shiftright(place, 6).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast({column} & 63 AS int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(BITS // 64, dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the (unsigned) ``keys`` may be among those that the table was made from."""
    words = table[(keys & np.uint64(BITS - 1)) >> np.uint64(6)]
    return ((words >> (keys & np.uint64(63))) & np.uint64(1)).astype(bool)
