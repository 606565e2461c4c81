"""Numeric expressions: the logistic function and repeatable pseudo-random
numbers that depend only on a key and a seed (never on partitioning)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigmoid(x) -> Column:
    """1 / (1 + exp(-x))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(x)))


def stable_unit(key, seed: int) -> Column:
    """A uniform number in [0, 1) derived from ``key`` and ``seed``.

    It uses the first 32 bits of ``md5('<seed>:<key>')``; the same value is
    easy to reproduce in other engines (DuckDB:
    ``('0x' || substr(md5(...), 1, 8))::BIGINT / 4294967296``).
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def stable_bucket(key, buckets, seed: int = 0) -> Column:
    """A bucket in ``[0, buckets)`` from a 64-bit hash of ``key`` and ``seed``."""
    n = buckets if isinstance(buckets, Column) else F.lit(buckets)
    return F.pmod(F.xxhash64(F.lit(seed), _col(key)), n.cast("bigint"))


def stable_symmetric(key, seed: int) -> Column:
    """A uniform number in (-1, 1) from a 64-bit hash of ``key`` and ``seed``.

    Used to initialise model weights for indices without materialising a dense
    vector: the initial weight of any index can be recomputed on demand.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), _col(key)), F.lit(1 << 52))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 51)) - F.lit(1.0)
