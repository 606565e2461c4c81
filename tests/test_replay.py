"""Replayed stream batches after a write that broke off, and small inputs."""

import os
import tempfile

import numpy as np
import pytest

from tessera.plans.training import single_unit_training
from tessera.streaming.online import current_weights, online_step

SCHEMA = "example_id long, shard int, label long, index array<long>, value array<float>"


def test_online_step_replaces_a_broken_off_batch(spark):
    rows = spark.createDataFrame([(1, 0, 1, [0, 2], [1.0, 2.0]), (2, 0, -1, [2], [1.0])], SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{path}/weights/batch_id=0/_temporary")
    for _ in range(2):
        online_step(spark, rows, 0, f"{path}/weights")
        got = {r.idx: r.weight for r in current_weights(spark, f"{path}/weights").collect()}
        assert got == {0: pytest.approx(0.005), 2: pytest.approx(0.005)}


@pytest.mark.parametrize("rows", [1, 100, 101])
def test_single_unit_trains_on_few_rows(spark, rows):
    r = np.random.default_rng(rows)
    x = r.standard_normal((rows + 1, 3)).astype("f4")
    y = r.integers(0, 2, rows + 1)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, 22 if i == rows else 0, int(2 * y[i] - 1), [0, 1, 2], x[i].tolist()) for i in range(rows + 1)],
                          SCHEMA).write.parquet(f"{path}/sparse_examples.parquet")
    w, b = np.zeros(3), 0.0
    for at in range(0, rows, 100):
        part = slice(at, min(at + 100, rows))
        error = y[part] - 1 / (1 + np.exp(-(x[part] @ w + b)))
        w, b = w + 0.01 * (error @ x[part]), b + 0.01 * error.sum()
    got = single_unit_training(spark, path).first()
    assert got.probability == pytest.approx(1 / (1 + np.exp(-(x[rows] @ w + b))), abs=1e-9)
