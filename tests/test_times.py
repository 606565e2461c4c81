"""Joins and windows over time against brute force on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import interactions as ops
from tessera.operators.times import latest_before, moving_counts, overlapping_pairs, sessions
from tessera.operators.versions import version_diff

START = dt.datetime(2031, 5, 4, 22, 0)


def test_latest_reading_of_each_key(spark):
    r = random.Random(1)
    # Most rows belong to one key, many of them at one moment.
    rows = [(i, r.choice(["busy"] * 8 + ["b", None]), r.choice([50, r.randint(0, 100)])) for i in range(600)]
    readings = [(k, t, f"{k}{t}") for k in ("busy", "b", None, "other") for t in r.sample(range(0, 101, 1), 12)]
    got = latest_before(spark.createDataFrame(rows, "id int, host string, at int"),
                        spark.createDataFrame(readings, "host string, seen int, value string"), "at", "seen", ("host",))
    want = {i: max(((t, v) for k, t, v in readings if k == host and t <= at), default=(None, None))[1] for i, host, at in rows}
    assert {x.id: x.reading and x.reading.value for x in got.collect()} == want
    nothing = latest_before(spark.createDataFrame(rows[:3], "id int, host string, at int"),
                            spark.createDataFrame([], "host string, seen int"), "at", "seen")
    assert [x.reading for x in nothing.collect()] == [None] * 3


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_overlapping_pairs_once(spark, width):
    r = random.Random(2)
    rows = [(i, s, s + r.choice([0, 1, 3, 40])) for i, s in enumerate(r.choices(range(60), k=120))]
    rows += [(900, 5, None), (901, None, 5), (902, 10, 2), (903, -8, 3)]
    got = overlapping_pairs(spark.createDataFrame(rows, "id int, start long, cell long"), "start", "cell", width).collect()
    used = [x for x in rows if None not in x and x[1] < x[2]]
    want = {frozenset((a[0], b[0])) for a in used for b in used if a[0] < b[0] and a[1] < b[2] and b[1] < a[2]}
    assert len(got) == len(want) and {frozenset((x.first.id, x.second.id)) for x in got} == want


def events(spark, minutes):
    return spark.createDataFrame([(u, None if m is None else START + dt.timedelta(minutes=m)) for u, m in minutes],
                                 "user_a string, ts timestamp")


def test_sessions_cross_midnight_and_end_after_more_than_the_pause(spark):
    got = sessions(events(spark, [("a", 100), ("a", 130), ("a", 130), ("a", 160), ("a", 190.5), ("b", 130), ("a", None), (None, 5)]),
                   "user_a", "ts").collect()
    at = lambda m: START + dt.timedelta(minutes=m)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [("a", at(100), at(160), 4), ("a", at(190.5), at(190.5), 1), ("b", at(130), at(130), 1), (None, at(5), at(5), 1)], key=repr)


def test_moving_hour(spark):
    r = random.Random(3)
    acts = [(r.choice("aaab"), r.randint(0, 400)) for _ in range(300)] + [("c", None)]
    got = {(x.user_a, x.ts): (x.n, x.last_hour) for x in moving_counts(events(spark, acts), "user_a", "ts").collect()}
    want = {(u, START + dt.timedelta(minutes=m)): (acts.count((u, m)), sum(v == u and m - 60 < k <= m for v, k in acts if k is not None))
            for u, m in acts if m is not None}
    assert got == want


def test_subtotals_are_told_from_missing_kinds(spark):
    rows = events(spark, [("a", 0), ("a", 0), ("b", 0), ("a", 300), ("c", None)]).withColumn(
        "interaction", F.when(F.col("user_a") == "a", "MT"))
    day = [dt.date(2031, 5, 4), dt.date(2031, 5, 5)]
    assert sorted(map(tuple, ops.interaction_totals(rows).collect()), key=repr) == sorted([
        ("day_kind", day[0], "MT", 2, 1), ("day_kind", day[0], None, 1, 1), ("day_kind", day[1], "MT", 1, 1),
        ("day", day[0], None, 3, 2), ("day", day[1], None, 1, 1), ("kind", None, "MT", 3, 1), ("kind", None, None, 1, 1),
        ("all", None, None, 4, 2)], key=repr)
    assert ops.interaction_totals(rows.limit(0)).count() == 0


def test_merged_sketches_stay_within_their_error(spark):
    rows = spark.range(60_000).select((F.col("id") % 20_000).cast("string").alias("user_a"),
                                      F.timestamp_seconds(F.col("id") % 172_800).alias("ts"))
    exact = dict(rows.groupBy(F.date_trunc("hour", "ts")).agg(F.count_distinct("user_a")).collect())
    got = ops.merged_user_counts(ops.hourly_user_sketches(rows)).collect()
    total = {x.period: x.n_users for x in got if x.period == "all"}
    assert abs(total["all"] - 20_000) < 600 and len(got) == 17 + 1 + 1
    assert all(abs(x.n_users - exact[x.starts_at]) <= 0.05 * exact[x.starts_at] for x in got if x.period == "hour")


def test_version_diff_counts_copies(spark):
    schema = "k int, v string"
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (4, "same"), (None, "n")], schema)
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, "same"), (5, None), (5, None), (None, "m")], schema)
    got = sorted(map(tuple, version_diff(old, new, ["k"]).collect()), key=repr)
    assert got == sorted([(1, "a", 2, 1, "changed"), (2, None, 1, 0, "changed"), (2, "b", 0, 1, "changed"), (3, "x", 1, 0, "lost"),
                          (5, None, 0, 2, "added"), (None, "n", 1, 0, "changed"), (None, "m", 0, 1, "changed")], key=repr)
    assert version_diff(old, old, ["k"]).count() == 0
