import datetime as dt
import os
import tempfile

from tessera.operators import interactions as ops

ROWS = [("1", "2", "2024-01-01 10:00:00", "MT"), ("1", "3", "2024-01-01 10:29:59", "MT"),
        ("2", "3", "2024-01-01 10:30:00", "RT"), ("2", "1", "2024-1-1 10:30:00", "RT"),
        ("9", "1", "2024-01-01 25:00:00", None)]


def events(spark):
    raw = spark.createDataFrame(ROWS, "user_a string, user_b string, ts string, interaction string")
    return raw.withColumn("ts", ops.event_time("ts"))


def test_windows_targets_users(spark):
    got = {(r["window_start"], r["interaction"]): r["n"]
           for r in ops.windowed_counts(events(spark), time_col="ts").collect()}
    t = dt.datetime
    assert got == {(t(2024, 1, 1, 9, 30), "MT"): 2, (t(2024, 1, 1, 10, 0), "MT"): 2,
                   (t(2024, 1, 1, 10, 0), "RT"): 1, (t(2024, 1, 1, 10, 30), "RT"): 1}
    assert sorted(r["user_b"] for r in ops.interaction_targets(events(spark)).collect()) == ["2", "3"]
    users = spark.createDataFrame([("1",), ("9",), ("9",)], "user_id string")
    got = {r["user_a"]: r["n"] for r in ops.watched_user_counts(events(spark), users).collect()}
    assert got == {"1": 2, "9": 0}
    assert {r["user_id"] for r in ops.distinct_endpoints(events(spark)).collect()} == {"1", "2", "3", "9"}


def write_csv(folder, name, rows):
    with open(os.path.join(folder, name), "w") as f:
        for r in rows:
            f.write(",".join("" if v is None else v for v in r) + "\n")
