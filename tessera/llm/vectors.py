"""Shared steps of the embedding jobs: which vectors count, and their matrix form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True where a vector has a direction: not null or empty, every component
    a finite number, not all of them zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, number)
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector, dims)`` of the rows that have an id and a usable vector.

    Rows that repeat an id are one vector; where they differ, the smallest
    array is taken.
    """
    vector = F.col(vector_col).cast("array<double>")
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & is_usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"))
            .withColumn("dims", F.size("vector")))


def unit_rows(vectors) -> np.ndarray:
    """The vectors as rows of a matrix in double precision, scaled to length 1.

    Rows are first divided by their largest component, so squares of very
    large or very small numbers neither overflow nor vanish."""
    m = np.array(list(vectors), dtype=np.float64)
    m /= np.abs(m).max(axis=1, keepdims=True)
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))
