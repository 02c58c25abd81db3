"""Seeded null injection, for testing how later steps handle nulls.

Random choices are hashes of a row's values (or id) with a seed, not ``rand()``, so results do not
depend on partitioning and reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(2**53)


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash of the seed and the given values."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**53)).cast("double") / F.lit(_UNIT)


def inject_nulls(df: DataFrame, column: str, rate: float, seed: int) -> DataFrame:
    """Null ``column`` in about ``rate`` of the rows where it is not null already.

    The choice is a hash of the seed and all of the row's values, so equal inputs give equal
    outputs under any partitioning.
    """
    u = uniform(seed, *[F.col(c) for c in df.columns])
    return df.select(
        *[
            F.when(u < F.lit(rate), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c == column
            else F.col(c)
            for c in df.columns
        ]
    )
