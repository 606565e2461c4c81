import numpy as np
import pytest

from tessera.operators.indicators import fit_indicators, score_indicators

SCHEMA = "id bigint, label int, a string, b string"


def test_weights_approach_the_minimum(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, 200), rng.integers(0, 2, 200)
    y = (rng.random(200) < np.where(a == 0, 0.9, 0.3)).astype(int)
    rows = spark.createDataFrame([(i, int(y[i]), f"v{a[i]}", f"v{b[i]}") for i in range(200)], SCHEMA)
    bias, weights = fit_indicators(rows, "id", ["a", "b"], iterations=25)
    got = {r.id: r.probability for r in score_indicators(rows, "id", ["a", "b"], bias, weights).collect()}

    x = np.column_stack([np.ones(200), *[a == k for k in range(3)], *[b == k for k in range(2)]]).astype(float)
    w, ridge = np.zeros(6), np.diag([0] + [0.01] * 5)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / 200 + ridge, x.T @ (p - y) / 200 + ridge @ w)
    assert [got[i] for i in range(200)] == pytest.approx(1 / (1 + np.exp(-x @ w)), abs=0.02)


def test_unseen_values_add_nothing(spark):
    train = spark.createDataFrame([(1, 1, "x", "k"), (2, 0, "y", "k"), (3, 1, "x", "k")], SCHEMA)
    bias, weights = fit_indicators(train, "id", ["a", "b"], iterations=3)
    new = spark.createDataFrame([(7, 0, "new", "k"), (8, 1, "other", "k"), (9, 1, "x", "k")], SCHEMA)
    got = {r.id: r for r in score_indicators(new, "id", ["a", "b"], bias, weights).collect()}
    assert got[7].probability == got[8].probability < got[9].probability
    assert [got[i].n_unseen for i in (7, 8, 9)] == [1, 1, 0]


def test_null_has_no_indicator(spark):
    train = spark.createDataFrame([(1, 1, "x", "k"), (2, 0, None, "k"), (3, 1, "x", None), (4, 0, None, None)], SCHEMA)
    bias, weights = fit_indicators(train, "id", ["a", "b"], iterations=3)
    assert weights.count() == 2
    got = {r.id: r for r in score_indicators(train, "id", ["a", "b"], bias, weights).collect()}
    assert len(got) == 4 and all(r.n_unseen == 0 for r in got.values())
    assert got[4].probability == pytest.approx(1 / (1 + np.exp(-bias))) and got[4].probability < got[3].probability
