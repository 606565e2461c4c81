"""Comparing two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_diff(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of which two versions hold different numbers of copies: all columns of ``old``,
    ``n_old``, ``n_new`` and ``change``.

    ``change`` is ``changed`` where both versions have rows with the same ``keys``, else ``added`` or
    ``lost``.  NULL equals NULL.  Copies are counted before anything is shuffled.
    """
    count = lambda kind: F.sum(kind).alias(f"n_{kind}")
    mark = lambda table, is_old: table.select(*old.columns, F.lit(is_old).alias("old"), F.lit(1 - is_old).alias("new"))
    rows = (mark(old, 1).unionByName(mark(new, 0)).groupBy(*old.columns).agg(count("old"), count("new")))
    held = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        ((F.max("n_old") > 0) & (F.max("n_new") > 0)).alias("_both"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    change = (F.when(F.col("_both"), "changed").when(F.col("n_old") == 0, "added").otherwise("lost"))
    return (rows.filter("n_old <> n_new").join(held, same_key)
            .select(*old.columns, "n_old", "n_new", change.alias("change")))
