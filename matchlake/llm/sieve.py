"""A set of 64-bit keys in a fixed number of bits.

Any key of the set is let through, and so is a small share of others. The size
doesn't depend on the number of keys: with very many, more strangers pass, and
whoever uses the sieve has to tell them apart in any case. So a broadcast of it
is bounded, and it only ever saves work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of a sieve: 8 MB.
BLOCKS = 1 << 20


def build(keys: DataFrame) -> np.ndarray:
    """The sieve of the only column of ``keys``, a long; nulls are left out."""
    place = F.pmod(F.col(keys.columns[0]), F.lit(BLOCKS * 64))
    held = (keys.select(place.alias("place")).where("place is not null")
            .selectExpr("int(place div 64) as block", "shiftleft(1L, int(place % 64)) as bits"))
    found = held.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    sieve = np.zeros(BLOCKS, np.uint64)
    sieve[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return sieve


def passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the set."""
    place = keys.view(np.uint64) % np.uint64(BLOCKS * 64)
    return (sieve[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_hold(sieve: np.ndarray, key: Column) -> Column:
    """Whether a 64-bit ``key``, never null, may be in the set."""
    @F.pandas_udf("boolean")
    def held(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(sieve, keys.to_numpy(np.int64)))

    return held(key)
