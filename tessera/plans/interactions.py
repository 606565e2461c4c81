"""Batch interaction jobs over ``interactions`` and ``watched_users``,
with DuckDB SQL for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import interactions as ops
from tessera.operators import times
from tessera.runtime import scratch_path
from tessera.sources import interactions as io
from tessera.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "interactions")
    return raw.select("user_a", "user_b", ops.event_time("ts").alias("ts"), "interaction")


def interaction_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions per kind in one-hour windows sliding by half an hour."""
    return ops.windowed_counts(_events(spark, tables_dir), time_col="ts")


def mention_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target user of every mention."""
    return ops.interaction_targets(read_table(spark, tables_dir, "interactions"))


def watched_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL interactions made by each listed user."""
    return ops.watched_user_counts(read_table(spark, tables_dir, "interactions"),
                                   read_table(spark, tables_dir, "watched_users"))


def active_user_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users on either side of an interaction, written as a headerless
    one-column CSV file and read back."""
    users = ops.distinct_endpoints(read_table(spark, tables_dir, "interactions"))
    path = scratch_path(spark, "active-users")
    io.write_user_list(users, path)
    return io.read_user_list(spark, path)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's interactions grouped into sessions parted by more than half an hour."""
    return times.sessions(_events(spark, tables_dir), "user_a", "ts")


def user_moving_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every moment a user acts, how much they did in the hour up to it."""
    return times.moving_counts(_events(spark, tables_dir), "user_a", "ts")


def interaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions and active users by day and kind, with all subtotals."""
    return ops.interaction_totals(_events(spark, tables_dir))


def active_user_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active users of every hour, day and overall, merged from sketches
    stored for each hour."""
    path = scratch_path(spark, "hourly-users")
    ops.hourly_user_sketches(_events(spark, tables_dir)).write.parquet(path)
    return ops.merged_user_counts(spark.read.parquet(path))


# ---------------------------------------------------------------- DuckDB SQL

INTERACTION_WINDOW_COUNTS_SQL = """
WITH e AS (SELECT epoch_us(CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END) AS us, interaction
           FROM interactions),
w AS (SELECT (us // 1800000000) * 1800000000 - k * 1800000000 AS s, interaction
      FROM e, (VALUES (0), (1)) v(k) WHERE us IS NOT NULL)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 3600000000) AS window_end,
       interaction, count(*) AS n
FROM w GROUP BY s, interaction"""

MENTION_TARGETS_SQL = "SELECT user_b FROM interactions WHERE interaction = 'MT'"

WATCHED_USER_COUNTS_SQL = """
SELECT user_a, count(interaction) AS n FROM interactions
WHERE user_a IN (SELECT user_id FROM watched_users) GROUP BY user_a"""

ACTIVE_USER_LIST_SQL = """
SELECT user_a AS user_id FROM interactions UNION SELECT user_b FROM interactions"""

_TIMED_CTE = """
timed AS (SELECT user_a, user_b, interaction, file_no, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts FROM interactions
          WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

USER_SESSIONS_SQL = f"""WITH {_TIMED_CTE},
marked AS (SELECT user_a, ts, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
           FROM timed WINDOW w AS (PARTITION BY user_a ORDER BY ts)),
placed AS (SELECT user_a, ts, sum(new) OVER (PARTITION BY user_a ORDER BY ts ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT user_a, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n FROM placed GROUP BY user_a, s"""

USER_MOVING_HOUR_SQL = f"""WITH {_TIMED_CTE},
moments AS (SELECT user_a, ts, count(*) AS n FROM timed GROUP BY user_a, ts)
SELECT user_a, ts, n, (sum(n) OVER (PARTITION BY user_a ORDER BY ts
                                    RANGE BETWEEN INTERVAL '3599.999999' SECOND PRECEDING AND CURRENT ROW))::BIGINT AS last_hour
FROM moments"""

INTERACTION_TOTALS_SQL = f"""WITH {_TIMED_CTE}
SELECT CASE grouping(ts::DATE, interaction) WHEN 0 THEN 'day_kind' WHEN 1 THEN 'day' WHEN 2 THEN 'kind' ELSE 'all' END AS level,
       ts::DATE AS day, interaction, count(*) AS n, count(DISTINCT user_a) AS n_users
FROM timed GROUP BY CUBE (ts::DATE, interaction)"""
