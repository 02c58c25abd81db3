"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (such as a table's row count) to every row.

    Each column is an uncorrelated scalar subquery: Spark computes it once and uses the value as
    a constant, so no join is planned and nothing but that single value is shipped.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column worked out once per row, however often later steps use it.

    Reading a time refers to its text dozens of times, and filters are moved below the columns they test. Without
    this boundary, which the optimizer doesn't move expressions across, each reference would parse the line's JSON again.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
