"""Joins whose hot keys do not land in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import stable_bucket

#: Slices that the rows of one key are dealt into.
SLICES = 256


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``lookup``, which has at most one row per ``key``.

    The rows of each key are dealt into ``SLICES`` slices by a hash of column ``by``,
    and the key's row of ``lookup`` is repeated once for each slice that occurs.  So a
    key that holds much of the table is joined by many tasks, while a rare key
    costs no more copies than it has rows.  ``how`` is ``inner`` or ``left``.
    """
    sliced = rows.withColumn("_slice", stable_bucket(F.col(by), SLICES))
    copies = sliced.select(key, "_slice").distinct().join(lookup, key)
    return sliced.join(copies, [key, "_slice"], how).drop("_slice")
