import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation, sgd


def examples_df(spark, rows):
    return spark.createDataFrame(rows, "example_id bigint, label bigint, index array<bigint>, value array<float>")


def test_first_step(spark):
    df = examples_df(spark, [(1, 1, [0, 1], [1.0, 2.0]), (2, -1, [1, 2], [1.0, 4.0])])
    w = {r["idx"]: r["weight"] for r in sgd.first_step(df, 0.01).collect()}
    assert w == pytest.approx({0: 0.005, 1: 0.005, 2: -0.02})


def test_gradient_descent_one_iteration(spark):
    df = examples_df(spark, [(1, 1, [0, 1], [1.0, 2.0]), (2, 0, [1, 2], [1.0, 4.0])])
    w = {r["idx"]: r["weight"] for r in sgd.gradient_descent(df, 1).collect()}
    assert w == pytest.approx({0: 0.25, 1: 0.25, 2: -1.0})


def test_zero_margin_predicts_negative(spark):
    df = examples_df(spark, [(1, 1, [], []), (2, 1, [5], [1.0])])
    w = spark.createDataFrame([(5, 0.5)], "idx bigint, weight double")
    got = {r["example_id"]: (r["margin"], r["prediction"]) for r in sgd.score_linear(df, w).collect()}
    assert got == {1: (0.0, -1), 2: (0.5, 1)}


def numpy_schedule(entries, eta, init, mean=False):
    w = {}
    for step in sorted({e[0] for e in entries}):
        batch = [e for e in entries if e[0] == step]
        rows = {}
        for _, rid, y, idx, val in batch:
            rows.setdefault(rid, (y, []))[1].append((idx, val))
        margins = {rid: sum(v * w.get(i, init(i)) for i, v in feats) for rid, (y, feats) in rows.items()}
        grad = {}
        for rid, (y, feats) in rows.items():
            c = y * (1 - 1 / (1 + np.exp(-y * margins[rid])))
            for i, v in feats:
                grad[i] = grad.get(i, 0.0) + c * v
        scale = eta / len(rows) if mean else eta
        for i, g in grad.items():
            w[i] = w.get(i, init(i)) + scale * g
    return w


def test_step_loop_and_serial_run_agree_with_numpy(spark):
    rng = np.random.default_rng(1)
    entries = []
    for rid in range(40):
        step = rid // 8
        y = 1.0 if rng.random() < 0.5 else -1.0
        for i in rng.choice(12, size=3, replace=False):
            entries.append((step, rid, y, int(i), float(rng.random())))
    df = spark.createDataFrame(entries, "step int, rid bigint, y double, idx bigint, val double")
    want = numpy_schedule(entries, 0.1, lambda i: 0.0)
    loop = {r["idx"]: r["weight"] for r in sgd.fit_steps(df, 5, 0.1, init="zero").collect()}
    serial = {r["idx"]: r["weight"] for r in sgd.fit_serial(df, 0.1, init="zero").collect()}
    assert loop == pytest.approx(want) and serial == pytest.approx(want)
    # The uniform start is derived from the index, so both paths agree on it too.
    a = {r["idx"]: r["weight"] for r in sgd.fit_steps(df, 5, 0.1, init="uniform").collect()}
    b = {r["idx"]: r["weight"] for r in sgd.fit_serial(df, 0.1, init="uniform").collect()}
    assert a == pytest.approx(b)


def test_accuracy_and_error_curve(spark):
    df = spark.createDataFrame([(i, 1, 1 if i % 3 else 0) for i in range(1, 2502)],
                               "id bigint, label int, prediction int")
    acc = evaluation.accuracy(df).collect()[0]
    assert acc["n"] == 2501 and acc["errors"] == 2501 // 3
    curve = [(r["n_seen"], r["errors"]) for r in evaluation.error_curve(df, "id").orderBy("n_seen").collect()]
    assert curve == [(1, 0), (1001, 333), (2001, 667), (2501, 833)]
    empty = evaluation.accuracy(df.where(F.lit(False))).collect()[0]
    assert empty["n"] == 0 and empty["accuracy"] is None


def test_steps_run_in_blocks(spark, monkeypatch):
    entries = [(step, rid, 1.0 if rid % 3 else -1.0, i, 0.5 + rid % 2) for step in range(60)
               for rid in (2 * step, 2 * step + 1) for i in (rid % 5, 7)]
    df = spark.createDataFrame(entries, "step int, rid bigint, y double, idx bigint, val double")
    want = numpy_schedule(entries, 0.1, lambda i: 0.0)
    made = []
    keeper = sgd.Materializer.__call__
    monkeypatch.setattr(sgd.Materializer, "__call__", lambda self, df: made.append(1) or keeper(self, df))
    fit = lambda: {r["idx"]: r["weight"] for r in sgd.fit_steps(df, 60, 0.1, init="zero").collect()}
    assert fit() == pytest.approx(want) and len(made) == 2  # not one table for every step
    monkeypatch.setattr(sgd, "BLOCK_ENTRIES", 100)
    assert fit() == pytest.approx(want) and len(made) == 6


def unit_after_blocks(spark, monkeypatch, rule, coef):
    """Weights of 30 steps in blocks, and the same steps one after another."""
    entries = [(step, 2 * step + k, float((step + k) % 2), i, 1.0 + k) for step in range(30)
               for k in (0, 1) for i in (step % 4, sgd.BIAS_INDEX)]
    if rule is sgd.squared_hinge_pm1:
        entries = [(s, rid, 2 * y - 1, i, v) for s, rid, y, i, v in entries]
    want = {}
    for step in range(30):
        change = {}
        for rid in (2 * step, 2 * step + 1):
            row = [e for e in entries if e[1] == rid]
            c = coef(row[0][2], sum(v * want.get(i, 0.0) for *_, i, v in row))
            for *_, i, v in row:
                change[i] = change.get(i, 0.0) + 0.05 * c * v
        want |= {i: want.get(i, 0.0) + d for i, d in change.items()}
    monkeypatch.setattr(sgd, "BLOCK_ENTRIES", 60)
    df = spark.createDataFrame(entries, "step int, rid bigint, y double, idx bigint, val double")
    return {r["idx"]: r["weight"] for r in sgd.fit_steps(df, 30, 0.05, rule, init="zero").collect()}, want


def test_sigmoid_unit_in_blocks(spark, monkeypatch):
    got, want = unit_after_blocks(spark, monkeypatch, sgd.logistic_01, lambda y, m: y - 1 / (1 + np.exp(-m)))
    assert got == pytest.approx(want)


def test_hinge_unit_in_blocks(spark, monkeypatch):
    got, want = unit_after_blocks(spark, monkeypatch, sgd.squared_hinge_pm1, lambda y, m: 2 * y * max(0, 1 - y * m))
    assert got == pytest.approx(want)
