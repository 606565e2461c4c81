"""Joins and windows over time: the latest reading before a moment, intervals that overlap,
sessions, and moving totals.  None of them gathers the rows of one busy key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.runtime import checkpoint_root, reliable_checkpoint


def latest_before(rows: DataFrame, readings: DataFrame, row_time: str, reading_time: str,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with column ``reading``: the row of ``readings`` with equal ``by`` columns that
    has the latest ``reading_time`` at or before ``row_time``, NULL if there is none.

    Both times must be of one type.  Of several readings at the same time, any one is taken.
    Rows and readings are sorted together and cut into ranges, so a key with many rows takes
    several tasks; every range starts with the last reading of the ranges before it.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    keys = [f"_by{i}" for i in range(len(by))]
    entry = lambda t, time, kind: t.select(
        *[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(time).alias("_time"), F.lit(kind).alias("_kind"),
        F.struct(*t.columns).alias("_row" if kind else "_reading"))
    both = entry(readings, reading_time, 0).unionByName(entry(rows, row_time, 1), allowMissingColumns=True)
    # The hash lets many rows of one moment be cut apart.
    order = [*keys, "_time", "_kind", F.xxhash64("_row")]
    placed = reliable_checkpoint(
        both.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()))

    # One row for each range, so the window over them is small.
    key = F.struct(F.lit(0), *keys)
    lasts = (placed.groupBy("_range").agg(F.max_by(F.when(F.col("_reading").isNotNull(), F.struct(key.alias("key"), "_reading")),
                                                   F.when(F.col("_reading").isNotNull(), F.col("_at"))).alias("last")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_range", F.last("last", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy("_range", *keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("_own", F.last("_reading", ignorenulls=True).over(inside)).filter("_row is not null")
            .join(F.broadcast(carried), "_range")
            .select("_row.*", F.coalesce("_own", F.when(F.col("_carried.key") == key, F.col("_carried._reading")))
                    .alias("reading")))


def overlapping_pairs(intervals: DataFrame, start: str, end: str, width: int) -> DataFrame:
    """``(first, second)``: every pair of rows whose half-open intervals ``[start, end)`` of whole
    numbers share a moment, once, ``first`` being the one that starts earlier.

    Two intervals overlap when the later one starts inside the other.  So a row meets others
    in the cell of ``width`` where it starts, and waits for them in every cell it covers: about
    its mean length is a good width.  Of rows that start together, the smaller row is
    ``first``; equal rows don't pair.  Empty intervals and NULL ends pair with nothing.
    """
    row = F.struct(*intervals.columns)
    cell = lambda c: F.floor(F.col(c) / width)
    used = intervals.filter(F.col(start) < F.col(end)).select(
        row.alias("row"), F.col(start).alias("start"), F.col(end).alias("end"))
    waiting = used.select(F.col("row").alias("first"), F.col("start").alias("from"), F.col("end").alias("to"),
                          F.explode(F.sequence(cell("start"), F.floor((F.col("end") - 1) / width))).alias("cell"))
    begun = used.select(F.col("row").alias("second"), "start", cell("start").alias("cell"))
    inside = (F.col("start") < F.col("to")) & (
        (F.col("from") < F.col("start")) | ((F.col("from") == F.col("start")) & (F.col("first") < F.col("second"))))
    return waiting.join(begun, "cell").filter(inside).select("first", "second")


def sessions(events: DataFrame, by: str, time: str, pause: str = "30 minutes") -> DataFrame:
    """``(by, started_at, ended_at, n)``: the rows of each key cut where nothing happens for
    longer than ``pause``.

    A stored table is first cut into days, whose few sessions are then joined across
    midnight, so a busy key takes a task a day.  A stream keeps its sessions as state; a late
    row may extend one or join two.  Rows without a time are left out.
    """
    gap = F.session_window(time, f"{pause} 1 microsecond")  # a pause of exactly this length joins
    timed = events.where(F.col(time).isNotNull())
    totals = [F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.count(F.lit(1)).alias("n")]
    if events.isStreaming:
        return timed.groupBy(by, gap.alias("_session")).agg(*totals).drop("_session")
    daily = (timed.groupBy(by, F.to_date(time).alias("_day"), gap.alias("_session")).agg(*totals))
    order = Window.partitionBy(by).orderBy("started_at")
    apart = F.col("started_at") > F.lag("ended_at").over(order) + F.expr(f"interval {pause}")
    return (daily.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("long"))
            .withColumn("_session", F.sum("_new").over(order))
            .groupBy(by, "_session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                         F.sum("n").alias("n")).drop("_session"))


def moving_counts(events: DataFrame, by: str, time: str, minutes: int = 60, total: str = "last_hour") -> DataFrame:
    """``(by, time, n, total)``: for each moment at which a key has rows, their number, and that of
    the key's rows in the ``minutes`` up to it; rows exactly that long ago don't count.

    Moments are counted first.  Each goes into the stretch of time it lies in and the next one,
    which then hold all that a sum needs, so a busy key is split by time.
    """
    length = minutes * 60_000_000
    moments = (events.where(F.col(time).isNotNull()).groupBy(by, time).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_at", F.unix_micros(time)))
    own = F.floor(F.col("_at") / length)
    order = Window.partitionBy(by, "_stretch").orderBy("_at").rangeBetween(1 - length, 0)
    return (moments.withColumn("_stretch", F.explode(F.array(own, own + 1)))
            .withColumn(total, F.sum("n").over(order)).where(F.col("_stretch") == own)
            .select(by, time, "n", total))

