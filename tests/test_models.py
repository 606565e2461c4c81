"""Classifiers and trainers on data with planted signal, built by the tests."""

import math
import os
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import  clicks
from tessera.plans.examples import batches_for
from tessera.streaming import online


def planted(spark, n=600, seed=0):
    # Made-up rows: the label depends on the first two features, plus noise.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] + 0.3 * rng.normal(size=n)) > 0).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, label int, features array<double>")
    return df.where("id % 4 != 0"), df.where("id % 4 = 0")


def accuracy(df):
    return df.where(F.col("prediction") == F.col("label")).count() / df.count()


def rings(spark, n=800, seed=1):
    # Made-up concentric rings: class 1 inside radius 1, class 0 outside.
    rng = np.random.default_rng(seed)
    r = np.where(rng.random(n) < 0.5, rng.uniform(0, 0.8, n), rng.uniform(1.2, 2.0, n))
    a = rng.uniform(0, 2 * np.pi, n)
    rows = [(i, int(r[i] < 1), [float(r[i] * np.cos(a[i])), float(r[i] * np.sin(a[i]))])
            for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, label int, features array<double>")
    return df.where("id % 4 != 0"), df.where("id % 4 = 0")


def test_batches_are_dealt_by_id_only(spark):
    df = spark.range(2345).withColumnRenamed("id", "example_id")
    a = {r["example_id"]: (r["worker"], r["batch"]) for r in batches_for(df.repartition(7), 5, 100, 42).collect()}
    b = {r["example_id"]: (r["worker"], r["batch"]) for r in batches_for(df.repartition(2), 5, 100, 42).collect()}
    assert a == b
    for w in range(5):
        sizes = {}
        for worker, batch in a.values():
            if worker == w:
                sizes[batch] = sizes.get(batch, 0) + 1
        nb = max(sizes) + 1
        assert sorted(sizes) == list(range(nb))
        assert all(sizes[k] == 100 for k in range(nb - 1)) and 0 < sizes[nb - 1] <= 100


def test_online_step_is_idempotent(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "weights")
    batch = spark.createDataFrame([(1, 1, [0, 1], [1.0, 2.0]), (2, -1, [1, 2], [1.0, 4.0])],
                                  "example_id bigint, label bigint, index array<bigint>, value array<float>")
    online.online_step(spark, batch, 0, folder)
    first = sorted(tuple(r) for r in online.current_weights(spark, folder).collect())
    online.online_step(spark, batch, 0, folder)
    again = sorted(tuple(r) for r in online.current_weights(spark, folder).collect())
    assert first == again
    assert [(i, round(w, 6)) for i, w, _ in first] == [(0, 0.005), (1, 0.005), (2, -0.02)]
    online.online_step(spark, batch, 1, folder)
    assert {b for _, _, b in online.current_weights(spark, folder).collect()} == {1}


def _write_clicks(spark, folder, n):
    """A click log whose first category tells the label; every tenth click has a category of its own in c2."""
    c1 = F.when(F.col("id") % 3 == 0, "x").otherwise("y")
    c2 = F.when(F.col("id") % 10 == 0, F.concat(F.lit("v"), F.col("id"))).otherwise("v")
    (spark.range(n).select(F.col("id").alias("click_id"), (F.col("id") % 3 == 0).cast("int").alias("label"),
                           *[F.lit("1").alias(f"i{k}") for k in range(1, 14)], c1.alias("c1"), c2.alias("c2"),
                           *[F.lit("w").alias(f"c{k}") for k in range(3, 27)])
     .write.parquet(f"{folder}/click_log.parquet"))
