"""Sparse logistic-model training jobs over ``sparse_examples``.

Training rows are shards 0-21 and the test rows shard 22, both restricted to
rows whose index and value arrays have equal length.  Labels are +1/-1 in the
table.  Weights are tables of touched indices (see
:mod:`tessera.operators.sgd`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import evaluation, sgd
from tessera.operators.examples import label01
from tessera.operators.numbering import rank_within
from tessera.plans.examples import batches_for, test_rows, training_rows
from tessera.runtime import reliable_checkpoint, scratch_path

ETA = 0.01
SEED = 42
WORKERS = 5
#: Rows that one worker of local SGD takes at most, as a task holds them all.
WORKER_ROWS = 100_000


def sgd_first_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after one summed logistic SGD step from zero over all training rows."""
    return sgd.first_step(training_rows(spark, tables_dir), ETA)


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows scored with the first-step weights."""
    weights = sgd.first_step(training_rows(spark, tables_dir), ETA)
    return sgd.score_linear(test_rows(spark, tables_dir), weights)


def sparse_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the first-step weights on the test shard."""
    test = test_rows(spark, tables_dir)
    weights = sgd.first_step(training_rows(spark, tables_dir), ETA)
    scored = sgd.score_linear(test, weights).join(test.select("example_id", "label"), "example_id")
    return evaluation.accuracy(scored)


def _rows01(df: DataFrame) -> DataFrame:
    return df.withColumn("label", label01(F.col("label")))


def gradient_descent_logistic(spark: SparkSession, tables_dir: str, iterations: int = 1) -> DataFrame:
    """Full-batch logistic regression by mean-gradient descent from zero."""
    return sgd.gradient_descent(_rows01(training_rows(spark, tables_dir)), iterations, 0.01)


def _test_margins(spark: SparkSession, tables_dir: str, weights: DataFrame) -> DataFrame:
    """``(example_id, label, margin, start_margin)`` of the test rows under the trained and
    under the initial weights, so the loss before and after can be compared."""
    test = test_rows(spark, tables_dir)
    margins = lambda w: sgd.score(test, w, init="uniform", seed=SEED)
    start = margins(sgd.empty_weights(spark)).withColumnRenamed("margin", "start_margin")
    return (test.select("example_id", "label").join(margins(weights), "example_id").join(start, "example_id")
            .select("example_id", "label", "margin", "start_margin"))


def _ranked_errors(spark: SparkSession, tables_dir: str, weights: DataFrame) -> DataFrame:
    """Test rows with their position in id order and the errors up to there."""
    scored = (_test_margins(spark, tables_dir, weights)
              .withColumn("prediction", F.when(F.col("margin") > 0, F.lit(1)).otherwise(F.lit(-1))))
    return evaluation.errors_so_far(scored, "example_id")


def _written_curve(ranked: DataFrame, every: int = 1000) -> DataFrame:
    """``(n_seen, errors)`` at every so many rows and the last, as written."""
    n = ranked.count()
    path = scratch_path(ranked.sparkSession, "error-curve")
    (ranked.where(((F.col("pos") - 1) % every == 0) | (F.col("pos") == n))
     .select(F.col("pos").cast("bigint").alias("n_seen"), F.col("errors_so_far").alias("errors"))
     .write.parquet(path))
    return ranked.sparkSession.read.parquet(path)


def _test_curve(spark: SparkSession, tables_dir: str, weights: DataFrame) -> DataFrame:
    """``(example_id, label, margin, start_margin, errors_so_far)`` on the test shard, in id
    order; also writes the error curve every 1000 rows."""
    ranked = _ranked_errors(spark, tables_dir, weights)
    _written_curve(ranked)
    return ranked.select("example_id", "label", "margin", "start_margin", "errors_so_far")


def sync_schedule(rows: DataFrame, steps: int, batch_size: int = 1,
                  workers: int = WORKERS, seed: int = SEED) -> DataFrame:
    """Entries ``(step, rid, y, idx, val)`` of synchronous SGD: at each step
    every worker takes its next batch, cycling through its rows."""
    dealt = batches_for(rows, workers, batch_size, seed)
    per_worker = dealt.groupBy("worker").agg((F.max("batch") + 1).alias("nb"))
    staged = dealt.join(F.broadcast(per_worker), "worker")
    # Batch b of a worker with nb batches is used at steps b, b + nb, b + 2 nb, ...
    uses = F.sequence(F.col("batch"), F.lit(steps - 1), F.col("nb"))
    sched = (staged.where(F.col("batch") < steps)
             .select("*", F.explode(uses).alias("step")))
    return sgd.explode_examples(sched, keep=["step"]).select("step", "rid", "y", "idx", "val")


def sync_sgd_training(spark: SparkSession, tables_dir: str, steps: int = 10_000) -> DataFrame:
    """Batch-1 synchronous SGD on five workers, summed gradients, uniform
    seeded start; the many tiny steps run in one ordered task."""
    return _test_curve(spark, tables_dir, _sync_weights(spark, tables_dir, steps))


def _sync_weights(spark: SparkSession, tables_dir: str, steps: int) -> DataFrame:
    entries = sync_schedule(training_rows(spark, tables_dir), steps, 1)
    return sgd.fit_serial(entries, ETA, init="uniform", seed=SEED)


def sync_sgd_error_curve(spark: SparkSession, tables_dir: str, every: int = 1000,
                         steps: int = 10_000) -> DataFrame:
    """Errors of the synchronously trained model after every so many test rows."""
    return _written_curve(_ranked_errors(spark, tables_dir, _sync_weights(spark, tables_dir, steps)), every)


def minibatch_sgd_training(spark: SparkSession, tables_dir: str,
                           steps: int | None = None) -> DataFrame:
    """Synchronous SGD with batches of 100 rows per worker (500 per step),
    one Spark step per batch; by default one pass over the training rows."""
    train = training_rows(spark, tables_dir)
    if steps is None:
        dealt = batches_for(train, WORKERS, 100, SEED)
        steps = int(dealt.agg(F.max("batch")).first()[0] or 0) + 1
    entries = sync_schedule(train, steps, 100)
    weights = sgd.fit_steps(entries, steps, ETA, sgd.logistic_pm1, init="uniform", seed=SEED)
    return _test_curve(spark, tables_dir, weights)


def _local_entries(rows: DataFrame) -> tuple[DataFrame, int]:
    """Entries of the rows dealt to workers, and their number: five, or more where a
    worker would otherwise get over ``WORKER_ROWS``."""
    workers = max(WORKERS, -(-rows.count() // WORKER_ROWS))
    dealt = batches_for(rows, workers, 1, SEED).withColumnRenamed("batch", "pos")
    return sgd.explode_examples(dealt, keep=["worker", "pos"]), workers


def local_sgd_training(spark: SparkSession, tables_dir: str, rounds: int = 1) -> DataFrame:
    """Local SGD: each worker runs over its rows, changes are averaged."""
    entries, workers = _local_entries(training_rows(spark, tables_dir))
    weights = None
    for _ in range(rounds):
        weights = sgd.fit_local(entries, ETA, workers, weights, init="uniform", seed=SEED)
    return _test_margins(spark, tables_dir, weights)


def async_sgd_training(spark: SparkSession, tables_dir: str, chunks: int = 10) -> DataFrame:
    """Workers updating shared weights without waiting, made repeatable: each
    worker's rows are cut into ``chunks``; in every round each worker runs
    SGD over its next chunk from the shared weights and all changes are
    added to them, as unsynchronised updates would be."""
    entries, workers = _local_entries(training_rows(spark, tables_dir))
    per_worker = entries.groupBy("worker").agg((F.max("pos") + 1).alias("nw"))
    staged = (entries.join(F.broadcast(per_worker), "worker")
              .withColumn("chunk", F.floor(F.col("pos") * chunks / F.col("nw")).cast("int"))
              .drop("nw")
              .persist())
    weights = None
    for c in range(chunks):
        part = staged.where(F.col("chunk") == c).drop("chunk")
        weights = sgd.fit_local(part, ETA, workers, weights, init="uniform", seed=SEED,
                                combine="sum")
        weights = reliable_checkpoint(weights)
    staged.unpersist()
    return _test_margins(spark, tables_dir, weights)


def _unit_margins(spark: SparkSession, tables_dir: str, loss: str, batch_size: int) -> DataFrame:
    """``(example_id, label, margin)`` of the test rows for a linear unit with bias,
    trained for one epoch on batches in example_id order (summed gradient)."""
    train = _rows01(training_rows(spark, tables_dir))
    ranked = rank_within(train.withColumn("_g", F.lit(0)), "_g", ["example_id"], "_r")
    batched = ranked.withColumn("step", F.floor((F.col("_r") - 1) / batch_size).cast("int"))
    last = batched.agg(F.max("step")).first()[0]
    steps = 0 if last is None else int(last) + 1
    if loss == "logistic":
        entries = sgd.explode_examples(batched, keep=["step"], bias=True)
        rule = sgd.logistic_01
    else:
        pm1 = batched.withColumn("label", F.col("label") * 2 - 1)
        entries = sgd.explode_examples(pm1, keep=["step"], bias=True)
        rule = sgd.squared_hinge_pm1
    weights = sgd.fit_steps(entries.select("step", "rid", "y", "idx", "val"), steps, ETA, rule,
                            init="zero")
    test = _rows01(test_rows(spark, tables_dir))
    margin = sgd.score(test, weights, init="zero", bias=True)
    return (margin.join(test.select("example_id", "label"), "example_id")
            .select("example_id", F.col("label").cast("int").alias("label"), "margin"))


def relu_unit_training(spark: SparkSession, tables_dir: str, batch_size: int = 100) -> DataFrame:
    """One linear unit with bias, trained with the squared hinge loss on its margin;
    the ``output`` for a test row is the margin, or 0 where that is negative."""
    return (_unit_margins(spark, tables_dir, "squared_hinge", batch_size)
            .select("example_id", "label", F.greatest("margin", F.lit(0.0)).alias("output"))
            .withColumn("prediction", (F.col("output") > 0).cast("int")))


def single_unit_training(spark: SparkSession, tables_dir: str, loss: str = "logistic",
                         batch_size: int = 100) -> DataFrame:
    """One linear unit with bias and sigmoid output, trained for one epoch on
    batches of 100 rows in example_id order (summed gradient, rate 0.01)."""
    return (_unit_margins(spark, tables_dir, loss, batch_size)
            .select("example_id", "label", F.expr("1 / (1 + exp(-margin))").alias("probability"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


# ---------------------------------------------------------------- DuckDB SQL

_TRAIN = ("(SELECT * FROM sparse_examples WHERE shard BETWEEN 0 AND 21 "
          "AND len(index) = len(value))")
_TEST = "(SELECT * FROM sparse_examples WHERE shard = 22 AND len(index) = len(value))"

_FIRST_STEP_CTE = f"""
e AS (SELECT label::DOUBLE AS y, unnest(index) AS idx, unnest(value)::DOUBLE AS val FROM {_TRAIN}),
w AS (SELECT idx, 0.01 * sum(y * 0.5 * val) AS weight FROM e GROUP BY idx)"""

SGD_FIRST_STEP_SQL = f"WITH {_FIRST_STEP_CTE}\nSELECT idx, weight FROM w"

_SCORE_CTE = _FIRST_STEP_CTE + f""",
t AS (SELECT example_id, label, index, value FROM {_TEST}),
te AS (SELECT example_id, unnest(index) AS idx, unnest(value)::DOUBLE AS val FROM t),
m AS (SELECT t.example_id, t.label,
             coalesce((SELECT sum(te.val * coalesce(w.weight, 0.0)) FROM te LEFT JOIN w USING (idx)
                       WHERE te.example_id = t.example_id), 0.0) AS margin
      FROM t),
s AS (SELECT example_id, label, margin, 1 / (1 + exp(-margin)) AS probability,
             CASE WHEN margin > 0 THEN 1 ELSE -1 END AS prediction FROM m)"""

SCORE_LINEAR_SQL = f"WITH {_SCORE_CTE}\nSELECT example_id, margin, probability, prediction FROM s"

SPARSE_MODEL_ACCURACY_SQL = f"""WITH {_SCORE_CTE}
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) - count(*) FILTER (WHERE prediction = label) AS errors,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM s"""

GRADIENT_DESCENT_LOGISTIC_SQL = f"""
WITH r AS (SELECT CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END AS y, index, value FROM {_TRAIN}),
e AS (SELECT y, unnest(index) AS idx, unnest(value)::DOUBLE AS val FROM r)
SELECT idx, 0.0 * (1 - 0.01) - sum((0.5 - y) * val) / (SELECT count(*) FROM r) AS weight
FROM e GROUP BY idx"""
