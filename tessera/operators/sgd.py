"""Sparse linear models trained by gradient steps, with weights kept as a
table ``(idx, weight)`` of touched indices only.

Examples are exploded once into entries ``(rid, y, idx, val)``.  A weight that
was never touched is its initial value, derived from a hash of the index and
the seed (:func:`tessera.functions.numeric.stable_symmetric`) or zero, so a
33-million-wide model never has to be materialised.

Execution
---------
* :func:`fit_steps` runs mini-batches in blocks of consecutive steps: a task takes
  the entries of a block (bounded in number) and the weights of their indices, and
  the changed weights are merged into the weight table, which is checkpointed after
  every block, so the plan stays short and recovery local to one block.
* :func:`fit_serial` runs a long schedule of tiny steps (batch size 1,
  thousands of steps) inside one task with NumPy.  The schedule holds
  ``steps x workers x batch_size`` rows, fixed by the parameters rather than by
  the table size; the initial weights are computed by Spark and shipped with
  the entries.
* :func:`fit_local` runs local SGD: each worker's rows go through one task,
  and the weight changes are averaged per index by a Spark aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import sigmoid, stable_symmetric
from tessera.operators.joins import spread_join
from tessera.runtime import Materializer

BIAS_INDEX = -1


def explode_examples(rows: DataFrame, id_col: str = "example_id", label_col: str = "label",
                     keep=(), bias: bool = False) -> DataFrame:
    """``(rid, y, *keep, idx, val)``: one entry per (example, feature).

    With ``bias`` every row also gets the entry ``(BIAS_INDEX, 1.0)``, so an
    intercept is learned and applied like any other weight.
    """
    index, value = F.col("index"), F.col("value").cast("array<double>")
    if bias:
        index = F.concat(F.array(F.lit(BIAS_INDEX).cast("bigint")), index)
        value = F.concat(F.array(F.lit(1.0)), value)
    z = F.arrays_zip(index.alias("i"), value.alias("v"))
    return (rows.select(F.col(id_col).alias("rid"), F.col(label_col).cast("double").alias("y"),
                        *keep, F.explode(z).alias("e"))
            .select("rid", "y", *keep, F.col("e.i").alias("idx"),
                    F.col("e.v").alias("val")))


def initial_weight(idx: Column, init: str, seed: int) -> Column:
    """Initial weight of an index: ``uniform`` in (-1, 1) from a hash, or ``zero``."""
    if init == "uniform":
        return stable_symmetric(idx, seed)
    return F.lit(0.0)


def empty_weights(spark) -> DataFrame:
    return spark.createDataFrame([], "idx bigint, weight double")


# ---------------------------------------------------------------- scoring

def score(rows: DataFrame, weights: DataFrame, id_col: str = "example_id",
          init: str = "zero", seed: int = 42, bias: bool = False) -> DataFrame:
    """``(id, margin)``: sum of value x weight over each row's pairs.

    Untouched indices take their initial value; a row without features has
    margin 0 (plus the bias weight when ``bias``).  Indices
    that nearly every row holds are joined by many tasks.
    """
    entries = explode_examples(rows, id_col, "label", bias=bias)
    joined = spread_join(entries, weights.select("idx", "weight"), "idx", by="rid", how="left")
    wt = F.coalesce(F.col("weight"), initial_weight(F.col("idx"), init, seed))
    sums = joined.groupBy("rid").agg(F.sum(F.col("val") * wt).alias("s"))
    return (rows.select(F.col(id_col).alias("rid"))
            .join(sums, "rid", "left")
            .select(F.col("rid").alias(id_col), F.coalesce(F.col("s"), F.lit(0.0)).alias("margin")))


def score_linear(rows: DataFrame, weights: DataFrame, id_col: str = "example_id",
                 init: str = "zero", seed: int = 42) -> DataFrame:
    """``(id, margin, probability, prediction)``; a zero margin predicts -1."""
    m = score(rows, weights, id_col, init, seed)
    return m.select(id_col, "margin", sigmoid("margin").alias("probability"),
                    F.when(F.col("margin") > 0, F.lit(1)).otherwise(F.lit(-1)).alias("prediction"))


# ---------------------------------------------------------- closed forms

def first_step(rows: DataFrame, eta: float = 0.01, id_col: str = "example_id") -> DataFrame:
    """``(idx, weight)`` after one summed logistic step from zero (all margins 0)."""
    entries = explode_examples(rows, id_col, "label")
    return (entries.groupBy("idx")
            .agg((F.lit(eta) * F.sum(F.col("y") * F.lit(0.5) * F.col("val"))).alias("weight")))


def gradient_descent(rows01: DataFrame, iterations: int = 1, reg: float = 0.01,
                     id_col: str = "example_id") -> DataFrame:
    """Full-batch mean-gradient logistic regression from zero, step ``1/sqrt(t)``.

    ``w = w * (1 - reg / sqrt(t)) - mean((sigmoid(w.x) - label) * x) / sqrt(t)``
    with 0/1 labels and no intercept; returns ``(idx, weight)`` for every
    index occurring in the rows.
    """
    spark = rows01.sparkSession
    entries = explode_examples(rows01, id_col, "label").persist(StorageLevel.MEMORY_AND_DISK)
    n = rows01.count()
    weights = entries.select("idx").distinct().withColumn("weight", F.lit(0.0))
    # Each iteration reads the weights twice, so every generation is checkpointed.
    keep = Materializer(spark, checkpoint_every=1)
    weights = keep(weights)
    for t in range(1, iterations + 1):
        step = 1.0 / float(np.sqrt(t))
        joined = entries.join(weights, "idx")
        margins = joined.groupBy("rid", "y").agg(F.sum(F.col("val") * F.col("weight")).alias("m"))
        coef = margins.select("rid", (sigmoid("m") - F.col("y")).alias("c"))
        grad = (entries.join(coef, "rid").groupBy("idx")
                .agg((F.sum(F.col("c") * F.col("val")) / F.lit(float(n))).alias("g")))
        weights = keep(weights.join(grad, "idx", "left").select(
            "idx", (F.col("weight") * F.lit(1.0 - reg * step)
                    - F.coalesce(F.col("g"), F.lit(0.0)) * F.lit(step)).alias("weight")))
    entries.unpersist()
    return weights


# ------------------------------------------------------ blocks of steps

#: Entries of the steps that one task takes in a row, so that its memory is bounded.
BLOCK_ENTRIES = 2_000_000


def logistic_pm1(y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Ascent coefficient for +1/-1 labels: ``y * (1 - sigmoid(y * m))``."""
    return y * (1.0 - 1.0 / (1.0 + np.exp(-y * m)))


def logistic_01(y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Descent on the logistic loss with 0/1 labels, as an ascent coefficient."""
    return y - 1.0 / (1.0 + np.exp(-m))


def squared_hinge_pm1(y: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Descent on ``max(0, 1 - y m)^2`` with +1/-1 labels, as an ascent coefficient."""
    return 2.0 * y * np.maximum(0.0, 1.0 - y * m)


def _run_block(eta: float, rule, mean: bool):
    """The steps of one block in order, from the weights that stand in rows without a step."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        given = pdf["step"].to_numpy() < 0
        idx, w = pdf["idx"].to_numpy()[given], pdf["val"].to_numpy()[given]
        order = np.argsort(idx)
        idx, w = idx[order], w[order]
        rows = pdf[~given].sort_values(["step", "rid"], kind="stable")
        at = np.searchsorted(idx, rows["idx"].to_numpy())
        steps, rids = rows["step"].to_numpy(), rows["rid"].to_numpy()
        vals, ys = rows["val"].to_numpy(), rows["y"].to_numpy()
        new_step = np.diff(steps, prepend=-1) != 0
        first = np.flatnonzero(new_step | (np.diff(rids, prepend=rids[:1]) != 0))
        ends = np.append(first, len(steps))
        bounds = np.append(np.flatnonzero(new_step[first]), len(first))
        with np.errstate(over="ignore"):
            for a, b in zip(bounds[:-1], bounds[1:]):
                span = slice(ends[a], ends[b])
                here, x = at[span], vals[span]
                margins = np.add.reduceat(x * w[here], first[a:b] - ends[a])
                c = rule(ys[first[a:b]], margins) * (eta / (b - a) if mean else eta)
                np.add.at(w, here, np.repeat(c, np.diff(ends[a:b + 1])) * x)
        return pd.DataFrame({"idx": idx, "new": w})
    return run


def fit_steps(entries: DataFrame, n_steps: int, eta: float, rule=logistic_pm1,
              init: str = "uniform", seed: int = 42, mean: bool = False,
              weights: DataFrame | None = None) -> DataFrame:
    """Apply ``n_steps`` updates ``w += eta * sum_rows coef(y, w.x) * x``.

    ``entries`` is ``(step, rid, y, idx, val)``; step ``s`` uses the entries
    with ``step == s``.  ``mean`` divides by the number of rows in the step.
    Returns the touched weight table ``(idx, weight)``.  Every step needs the
    weights of the one before, so a task runs as many consecutive steps as hold
    ``BLOCK_ENTRIES`` entries, and the weight table is written as a reliable
    checkpoint after each such block.
    """
    spark = entries.sparkSession
    sched = (entries.where(F.col("step").between(0, n_steps - 1) & F.col("idx").isNotNull() & F.col("val").isNotNull())
             .select(F.col("step").cast("int").alias("step"), "rid", "y", "idx", "val")
             .repartitionByRange("step").persist(StorageLevel.MEMORY_AND_DISK))
    total = sched.count()
    keep = Materializer(spark, checkpoint_every=1)
    w = keep(weights if weights is not None else empty_weights(spark))
    steps = max(1, n_steps * BLOCK_ENTRIES // max(total, 1))
    for s in range(0, n_steps if total else 0, steps):
        block = sched.where(F.col("step").between(s, s + steps - 1))
        start = (block.select("idx").distinct().join(w, "idx", "left")
                 .select(F.lit(-1).alias("step"), F.lit(0).cast("bigint").alias("rid"), F.lit(0.0).alias("y"), "idx",
                         F.coalesce("weight", initial_weight(F.col("idx"), init, seed)).alias("val")))
        new = (block.unionByName(start).groupBy(F.lit(s).alias("_block"))
               .applyInPandas(_run_block(eta, rule, mean), "idx bigint, new double"))
        w = keep(w.join(new, "idx", "full").select("idx", F.coalesce("new", "weight").alias("weight")))
    sched.unpersist()
    return w


# ------------------------------------------------------ serial schedule

def fit_serial(entries: DataFrame, eta: float, init: str = "uniform", seed: int = 42,
               mean: bool = False, bias: bool = False) -> DataFrame:
    """Run a whole schedule ``(step, rid, y, idx, val)`` in order, in one task.

    For schedules of many tiny steps.  Initial weights are attached by Spark;
    NumPy replays the steps.  Returns ``(idx, weight)`` for touched indices.
    """
    staged = entries.select("step", "rid", "y", "idx", "val",
                            initial_weight(F.col("idx"), init, seed).alias("w0"),
                            F.lit(0).alias("_g"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["step", "rid"], kind="stable")
        uniq, lid = np.unique(pdf["idx"].to_numpy(), return_inverse=True)
        w = np.zeros(len(uniq))
        w[lid] = pdf["w0"].to_numpy()
        steps = pdf["step"].to_numpy()
        rids = pdf["rid"].to_numpy()
        ys = pdf["y"].to_numpy()
        vals = pdf["val"].to_numpy()
        bounds = np.flatnonzero(np.diff(steps)) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(steps)]])
        for a, b in zip(starts, ends):
            r_u, r_inv = np.unique(rids[a:b], return_inverse=True)
            m = np.bincount(r_inv, weights=vals[a:b] * w[lid[a:b]], minlength=len(r_u))
            y = np.zeros(len(r_u))
            y[r_inv] = ys[a:b]
            c = y * (1.0 - 1.0 / (1.0 + np.exp(-y * m)))
            scale = eta / len(r_u) if mean else eta
            np.add.at(w, lid[a:b], scale * c[r_inv] * vals[a:b])
        return pd.DataFrame({"idx": uniq.astype("int64"), "weight": w})

    return staged.groupBy("_g").applyInPandas(run, "idx bigint, weight double")


# ------------------------------------------------------------ local SGD

def fit_local(entries: DataFrame, eta: float, workers: int, weights: DataFrame | None = None,
              init: str = "uniform", seed: int = 42, combine: str = "mean") -> DataFrame:
    """One round of local SGD: every worker runs batch-1 logistic SGD over its
    rows ``(worker, pos, rid, y, idx, val)`` in ``pos`` order from the same
    start weights; the new weight is the start plus the mean change per index
    over all ``workers`` (``combine="sum"`` adds every worker's change, as
    workers updating shared weights without waiting do)."""
    spark = entries.sparkSession
    w = weights if weights is not None else empty_weights(spark)
    start = F.coalesce(F.col("weight"), initial_weight(F.col("idx"), init, seed))
    staged = (spread_join(entries, w, "idx", by="rid", how="left")
              .select("worker", "pos", "rid", "y", "idx", "val", start.alias("w0")))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["pos", "rid"], kind="stable")
        uniq, lid = np.unique(pdf["idx"].to_numpy(), return_inverse=True)
        w0 = np.zeros(len(uniq))
        w0[lid] = pdf["w0"].to_numpy()
        cur = w0.copy()
        rids = pdf["rid"].to_numpy()
        ys = pdf["y"].to_numpy()
        vals = pdf["val"].to_numpy()
        bounds = np.flatnonzero(np.diff(rids)) + 1
        starts = np.concatenate([[0], bounds])
        ends = np.concatenate([bounds, [len(rids)]])
        for a, b in zip(starts, ends):
            m = float(np.dot(vals[a:b], cur[lid[a:b]]))
            y = ys[a]
            c = y * (1.0 - 1.0 / (1.0 + np.exp(-y * m)))
            np.add.at(cur, lid[a:b], eta * c * vals[a:b])
        return pd.DataFrame({"idx": uniq.astype("int64"), "delta": cur - w0,
                             "w0": w0})

    deltas = staged.groupBy("worker").applyInPandas(run, "idx bigint, delta double, w0 double")
    divisor = float(workers) if combine == "mean" else 1.0
    return (deltas.groupBy("idx")
            .agg((F.first("w0") + F.sum("delta") / F.lit(divisor)).alias("weight")))
