"""Bounded samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, size: int, *key: str) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are no more, chosen by a hash of ``key``.

    Each row is chosen where it lies, so the work of taking a sample doesn't grow
    with the number of partitions times ``size``.  Rows with equal keys are chosen
    together; twice ``size`` is the most that is returned.
    """
    total = rows.count()
    if total <= size:
        return rows
    steps = 1 << 40
    return rows.filter(F.pmod(F.xxhash64(*key), F.lit(steps)) < steps * size // total).limit(2 * size)
