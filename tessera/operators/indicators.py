"""Logistic regression on category values, one 0/1 indicator for each value.

Weights are a table with one row per value, so neither the values nor the
weights ever pass through the driver.  Values are told apart by a 64-bit hash of
their column and text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import sigmoid, stable_bucket
from tessera.operators.joins import SLICES, spread_join
from tessera.runtime import reliable_checkpoint, scratch_path


def indicators(rows: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """``(id, key)``: the key of each column's value on every row; NULL has none."""
    return rows.select(F.col(id_col).alias("id"), F.explode(_keys(cols)).alias("key"))


def _keys(cols: list[str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), F.col(c))) for c in cols]))


def fit_indicators(rows: DataFrame, id_col: str, cols: list[str], label_col: str = "label",
                   iterations: int = 10, penalty: float = 0.01) -> tuple[float, DataFrame]:
    """Intercept and ``(key, weight)`` that lower the mean log loss plus
    ``penalty / 2`` times the sum of squared weights; the intercept is free.

    Every iteration moves each weight by its own gradient over a bound of its
    curvature, from a point carried on in the last direction (Nesterov).  Common
    values are joined in slices and summed before the shuffle.  Without rows of both
    labels there is nothing to tell apart, and all weights are 0.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "indicators")
    rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y"),
                _keys(cols).alias("keys")).write.parquet(path)
    rows = spark.read.parquet(path)
    entries = rows.select("id", F.explode("keys").alias("key")).withColumn("slice", stable_bucket(F.col("id"), SLICES))
    n, positive, most = rows.agg(F.count("y"), F.sum("y"), F.max(F.size("keys"))).first()
    zero = F.lit(0.0)
    # A value's weight goes once to each slice of rows that holds it, and these stay the same.
    places = reliable_checkpoint(entries.groupBy("key", "slice").agg(F.count(F.lit(1)).alias("n")))
    weights = reliable_checkpoint(places.groupBy("key").agg(F.sum("n").alias("n"))
                                  .select("key", "n", zero.alias("w"), zero.alias("ahead")))
    if not n or positive in (0, n):
        return (math.inf if positive else -math.inf) if n else 0.0, weights.select("key", F.col("w").alias("weight"))
    bound = (most + 1) / 4
    bias = bias_ahead = math.log(positive / (n - positive))
    for turn in range(iterations):
        sent = places.select("key", "slice").join(weights.select("key", "ahead"), "key")
        margins = entries.join(sent, ["key", "slice"]).groupBy("id").agg(F.sum("ahead").alias("m"))
        error = sigmoid(F.coalesce("m", zero) + bias_ahead) - F.col("y")
        # The intercept is the NULL key, which every row has.
        slopes = reliable_checkpoint(
            rows.join(margins, "id", "left")
            .select(error.alias("e"), F.explode(F.array_append("keys", F.lit(None).cast("bigint"))).alias("key"))
            .groupBy("key").agg(F.sum("e").alias("e")))
        push = turn / (turn + 3)
        moved = F.col("ahead") - (F.col("e") / n + penalty * F.col("ahead")) / (bound * F.col("n") / n + penalty)
        weights = reliable_checkpoint(
            weights.join(slopes, "key").withColumn("new", moved)
            .select("key", "n", F.col("new").alias("w"),
                    (F.col("new") + push * (F.col("new") - F.col("w"))).alias("ahead")))
        new = bias_ahead - slopes.where("key is null").first()["e"] / n / bound
        bias, bias_ahead = new, new + push * (new - bias)
    return bias, weights.select("key", F.col("w").alias("weight"))


def score_indicators(rows: DataFrame, id_col: str, cols: list[str], bias: float, weights: DataFrame,
                     label_col: str = "label") -> DataFrame:
    """``(id, label, probability, prediction, n_unseen)`` of every row; values
    without a weight add nothing and are counted in ``n_unseen``."""
    scored = (spread_join(indicators(rows, id_col, cols), weights, "key", "id", "left")
              .groupBy("id").agg(F.sum("weight").alias("m"),
                                 F.count_if(F.col("weight").isNull()).cast("int").alias("n_unseen"))
              .withColumnRenamed("id", id_col))
    return (rows.select(id_col, F.col(label_col).cast("int").alias("label")).join(scored, id_col, "left")
            .select(id_col, "label", sigmoid(F.coalesce("m", F.lit(0.0)) + F.lit(bias)).alias("probability"),
                    F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"))
            .select(id_col, "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"),
                    "n_unseen"))
