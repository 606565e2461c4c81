"""Evaluation of predictions: accuracy counts and cumulative error curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import running_total


def accuracy(predictions: DataFrame, prediction_col: str = "prediction",
             label_col: str = "label") -> DataFrame:
    """``(n, correct, errors, accuracy)`` in one aggregation; accuracy is NULL
    when there are no rows."""
    hit = F.coalesce(F.col(prediction_col) == F.col(label_col), F.lit(False))
    return (predictions.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("correct"))
            .select("n", "correct", (F.col("n") - F.col("correct")).alias("errors"),
                    F.try_divide(F.col("correct"), F.col("n")).alias("accuracy")))


def errors_so_far(predictions: DataFrame, order_col: str, prediction_col: str = "prediction",
                  label_col: str = "label") -> DataFrame:
    """Add ``pos`` and ``errors_so_far``: wrong predictions up to each row in order."""
    wrong = F.when(F.coalesce(F.col(prediction_col) == F.col(label_col), F.lit(False)),
                   F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    return running_total(predictions.withColumn("_wrong", wrong), [order_col], "_wrong",
                         "pos", "errors_so_far").drop("_wrong")


def error_curve(predictions: DataFrame, order_col: str, every: int = 1000,
                prediction_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """``(n_seen, errors)`` after rows 1, 1 + every, 1 + 2 * every, ... and the last."""
    ranked = errors_so_far(predictions, order_col, prediction_col, label_col)
    n = predictions.count()
    keep = ((F.col("pos") - 1) % every == 0) | (F.col("pos") == n)
    return ranked.where(keep).select(F.col("pos").cast("bigint").alias("n_seen"),
                                     F.col("errors_so_far").alias("errors"))
