"""Social interaction events: ``(user_a, user_b, ts, interaction)``.

Every transform here accepts a batch or a streaming DataFrame, so the same
code serves the nightly batch job and the continuous query.  Event time is
text ``yyyy-MM-dd HH:mm:ss`` in UTC; rows whose time does not parse are not
windowed.  No watermark is set: late rows always count, and the windowed
state lives as long as the query (complete output mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

INTERACTION_SCHEMA = "user_a string, user_b string, ts string, interaction string"


def event_time(ts) -> Column:
    """Strictly parsed UTC event time; NULL when the text is not a valid time.

    The explicit ``+00:00`` offset makes the result independent of the
    session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.try_to_timestamp(F.concat(col, F.lit(" +00:00")),
                              F.lit(EVENT_TIME_FORMAT + " xxx"))


def windowed_counts(events: DataFrame, size: str = "60 minutes", slide: str = "30 minutes",
                    time_col: str = "event_time", kind_col: str = "interaction") -> DataFrame:
    """``(window_start, window_end, interaction, n)`` over epoch-aligned sliding windows.

    Windows are half-open; NULL kinds form their own group.  Each row is
    counted in ``size / slide`` windows.
    """
    timed = events.where(F.col(time_col).isNotNull())
    return (timed.groupBy(F.window(time_col, size, slide).alias("w"), F.col(kind_col))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col(kind_col).alias("interaction"), "n"))


def interaction_targets(events: DataFrame, kind: str = "MT") -> DataFrame:
    """``(user_b)`` of every row whose kind is exactly ``kind``, repeats kept."""
    return events.where(F.col("interaction") == kind).select("user_b")


def watched_user_counts(events: DataFrame, users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """``(user_a, n)``: non-NULL interactions made by each listed user.

    A semi join keeps a user listed twice from counting twice.  A batch counts
    before it joins, so a busy user arrives at the join as one row; a stream
    joins first, so that it keeps state for listed users only.
    """
    listed = users.select(F.col(user_col).alias("user_a")).distinct()
    count = lambda rows: rows.groupBy("user_a").agg(F.count("interaction").alias("n"))
    if events.isStreaming:
        return count(events.join(listed, "user_a", "left_semi"))
    return count(events).join(listed, "user_a", "left_semi")


def distinct_endpoints(events: DataFrame, a: str = "user_a", b: str = "user_b",
                       out: str = "user_id") -> DataFrame:
    """``(user_id)``: every value found in either column, once (one scan)."""
    return events.select(F.explode(F.array(a, b)).alias(out)).distinct()


def interaction_totals(events: DataFrame, time_col: str = "ts") -> DataFrame:
    """``(level, day, interaction, n, n_users)``: rows and different ``user_a`` by day and kind, by
    day, by kind and overall.

    ``level`` tells a subtotal from the rows of the NULL kind.  Rows are first counted for
    each day, kind and user, so a busy user is one row for the four totals.
    """
    level = (F.when(F.grouping_id() == 0, "day_kind").when(F.grouping_id() == 1, "day")
             .when(F.grouping_id() == 2, "kind").otherwise("all"))
    counted = (events.where(F.col(time_col).isNotNull())
               .groupBy(F.to_date(time_col).alias("day"), "interaction", "user_a").agg(F.count(F.lit(1)).alias("n")))
    return (counted.cube("day", "interaction")
            .agg(level.alias("level"), F.sum("n").alias("n"), F.count_distinct("user_a").alias("n_users"))
            .where("n is not null")  # an empty table has no total
            .select("level", "day", "interaction", "n", "n_users"))


def hourly_user_sketches(events: DataFrame, time_col: str = "ts", lg_k: int = 13) -> DataFrame:
    """``(hour, users)``: a HyperLogLog sketch of the users active in each hour, of at most about
    ``2 ** lg_k`` bytes however many they are; the error is about 1 % at 13."""
    return (events.where(F.col(time_col).isNotNull())
            .groupBy(F.date_trunc("hour", time_col).alias("hour"))
            .agg(F.hll_sketch_agg("user_a", lg_k).alias("users")))


def merged_user_counts(sketches: DataFrame) -> DataFrame:
    """``(period, starts_at, n_users)`` for every hour, day and the whole, from
    ``hourly_user_sketches`` alone."""
    day = F.date_trunc("day", "hour")
    periods = F.array(F.struct(F.lit("hour").alias("period"), F.col("hour").alias("starts_at")),
                      F.struct(F.lit("day").alias("period"), day.alias("starts_at")),
                      F.struct(F.lit("all").alias("period"), F.lit(None).cast("timestamp").alias("starts_at")))
    return (sketches.select(F.explode(periods).alias("p"), "users").groupBy("p.period", "p.starts_at")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users")))
