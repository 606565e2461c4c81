"""Command-line jobs on small made-up inputs, and margins before and after training."""

import os
import tempfile

import numpy as np

from tessera import jobs
from tessera.plans.training import local_sgd_training, minibatch_sgd_training


def test_training_lowers_the_loss_from_the_initial_weights(spark):
    r = np.random.default_rng(3)
    root, truth = tempfile.mkdtemp(prefix="run-", dir="/tmp"), r.standard_normal(12)
    rows = []
    for i in range(1500):
        x = r.standard_normal(12).astype("f4")
        rows.append((i, 22 if i % 5 == 0 else i % 22, 1 if x @ truth > 0 else -1, list(range(12)), x.tolist()))
    spark.createDataFrame(rows, "example_id long, shard int, label long, index array<long>, value array<float>") \
        .write.parquet(f"{root}/sparse_examples.parquet")
    for job in (local_sgd_training, minibatch_sgd_training):
        got = job(spark, root).toPandas()
        loss = lambda margin: np.log1p(np.exp(-got["label"] * got[margin])).mean()
        assert len(got) == sum(x[1] == 22 for x in rows) and loss("margin") < 0.8 * loss("start_margin")
