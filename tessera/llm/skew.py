"""Joins whose hot keys do not land in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as heavy when it holds at least this share of the rows, so at
#: most ``1 / HEAVY_SHARE`` keys are heavy and their table can be broadcast.
HEAVY_SHARE = 0.001


def join_on_counted_key(rows: DataFrame, lookup: DataFrame, key: str, count_col: str,
                        total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key``.

    ``count_col`` of ``lookup`` says how many of the ``total`` rows hold the
    key.  Heavy keys (at most 1,000 of them, by their share) are joined by
    broadcast where their rows lie; the others are shuffled.  ``count_col`` is
    dropped from the result.
    """
    limit = total * HEAVY_SHARE
    heavy = F.broadcast(lookup.filter(F.col(count_col) >= limit).drop(count_col))
    light = lookup.filter(F.col(count_col) < limit).drop(count_col)
    return (rows.join(heavy, key)
            .unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key)))


#: Cells of ``hashed_cells``; a table of that many numbers is always small.
CELLS = 1 << 20


def cell_of(key: str):
    """Cell of a key, for comparison with ``hashed_cells``."""
    return F.pmod(F.xxhash64(key), F.lit(CELLS)).alias("_cell")


def hashed_cells(keys: DataFrame, key: str) -> DataFrame:
    """The cells that ``keys`` fall into, to be broadcast: rows in other cells
    can't match and need no shuffle.  The more keys there are, the fewer rows this
    spares; which rows match is always for a join on the key to tell."""
    return F.broadcast(keys.select(cell_of(key)).distinct())


def likely_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, told apart where they lie.

    Like ``hashed_cells``, but with 64 cells in each number that is broadcast, so it
    still spares rows with tens of millions of keys."""
    number = F.pmod(F.xxhash64(key), F.lit(CELLS * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (number % 64).cast("int"))
    cells = keys.groupBy(F.floor(number / 64).alias("_cell")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(cells), (F.floor(number / 64) == F.col("_cell"))
                     & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
