"""Sparse matrices as ``(i, j, v)`` entry tables.

The product joins entries on the inner index and sums per output cell; the
map-side partial sum collapses products before the shuffle on ``(i, j)``.  The
trace of a square needs no product at all: it joins each entry with its
mirror.  Missing entries are zero; stored copies of one entry count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entries(df: DataFrame) -> DataFrame:
    """Stored entries with exact copies removed."""
    return df.select("i", "j", "v").distinct()


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``(i, j, v)`` of ``A * B`` for every cell reached by some inner index."""
    left = a.select("i", F.col("j").alias("k"), F.col("v").alias("va"))
    right = b.select(F.col("i").alias("k"), "j", F.col("v").alias("vb"))
    return (left.join(right, "k")
            .groupBy("i", "j")
            .agg(F.sum(F.col("va") * F.col("vb")).alias("v")))


def trace_of_product(a: DataFrame, b: DataFrame | None = None) -> DataFrame:
    """``(trace)``: ``trace(A * B) = sum A[i, j] * B[j, i]``; 0.0 when empty."""
    b = a if b is None else b
    left = a.select("i", "j", F.col("v").alias("va"))
    right = b.select(F.col("j").alias("i"), F.col("i").alias("j"), F.col("v").alias("vb"))
    return (left.join(right, ["i", "j"])
            .agg(F.coalesce(F.sum(F.col("va") * F.col("vb")), F.lit(0.0)).alias("trace")))


def random_matrix(spark, n: int, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """``(i, j, v)``: a dense ``n x n`` matrix of uniform values in [0, 1).

    Entries come from ``spark.range`` split into ``partitions`` blocks of
    consecutive cells; each value is a hash of ``(seed, i, j)``, so any block
    can be regenerated alone and the result does not depend on partitioning.
    """
    cells = spark.range(0, n * n, numPartitions=partitions) if partitions else spark.range(0, n * n)
    i = (F.col("id") / F.lit(n)).cast("bigint")
    j = F.col("id") % F.lit(n)
    h = F.pmod(F.xxhash64(F.lit(seed), i, j), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return cells.select(i.alias("i"), j.alias("j"), h.alias("v"))
