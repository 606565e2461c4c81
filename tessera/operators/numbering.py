"""Exact row numbering inside large groups without sorting a group in one task.

``row_number() OVER (PARTITION BY g ORDER BY u)`` puts every row of a group in
one task.  When ``u`` is a number in [0, 1) (a hash of the key), rows are
first cut into ``buckets`` ranges of ``u``; rows are numbered inside each
``(group, range)`` and shifted by the sizes of the earlier ranges, which come
from a small ``groups x buckets`` count table.  The numbers are identical to
the single-window form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.runtime import checkpoint_root, reliable_checkpoint


def number_within(df: DataFrame, group_cols: list[str], unit_col: str, tie_col: str,
                  buckets: int = 4096, out_col: str = "rn") -> DataFrame:
    """Add ``out_col``: 1-based position within ``group_cols`` ordered by
    ``(unit_col, tie_col)``; ``unit_col`` must lie in [0, 1)."""
    rng = F.least(F.floor(F.col(unit_col) * buckets), F.lit(buckets - 1)).cast("int")
    staged = df.withColumn("_range", rng)
    counts = staged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_range",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(unit_col, tie_col))
    # The offset table has at most (number of groups) x buckets rows.
    return (staged.withColumn("_local", local)
            .join(F.broadcast(offsets), [*group_cols, "_range"])
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def rank_within(df: DataFrame, group_col: str, order_cols: list, out_col: str = "rn",
                parts: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position within ``group_col`` by ``order_cols``.

    ``order_cols`` must order the rows of a group totally.  Rows are range
    partitioned and sorted on ``(group_col, *order_cols)``; each partition
    numbers its rows with ``monotonically_increasing_id`` and the sizes of the
    earlier partitions of the same group give the offset.  The offset table
    has one row per (group, partition), so it is broadcast only for few groups.
    The numbered rows are written once as a reliable checkpoint.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col), *[F.col(c) if isinstance(c, str) else c for c in order_cols]]
    # Range bounds are sampled per evaluation, so the numbered rows are
    # checkpointed once and both the offsets and the result read that copy.
    staged = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    staged = reliable_checkpoint(staged)
    stats = staged.groupBy(group_col, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_mid").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(group_col, "_pid", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (staged.join(F.broadcast(offsets), [group_col, "_pid"])
            .withColumn(out_col, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_off"))


def running_total(df: DataFrame, order_cols: list, value_col: str,
                  pos_col: str = "pos", total_col: str = "running",
                  parts: int | None = None) -> DataFrame:
    """Add ``pos`` (1-based position by ``order_cols``) and the running sum of
    ``value_col`` up to and including each row.

    ``order_cols`` must order all rows totally.  Rows are range partitioned
    and checkpointed once; per-partition counts and sums give each partition's
    offsets, and the running sum inside a partition is a window over that
    partition only.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    staged = (df.repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    staged = reliable_checkpoint(staged)
    stats = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       F.sum(value_col).alias("_s"),
                                       F.min("_mid").alias("_first"))
    # One row per partition: the window over it is tiny.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_os"))
    inside = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, F.col("_on") + F.col("_mid") - F.col("_first") + 1)
            .withColumn(total_col, F.col("_os") + F.sum(value_col).over(inside))
            .drop("_pid", "_mid", "_first", "_on", "_os"))
