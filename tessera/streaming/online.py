"""Online logistic model over a stream of sparse examples.

Each micro-batch applies one summed logistic step
``w += eta * sum y * (1 - sigmoid(y * w.x)) * x`` (labels +1/-1) to the
current weights and writes the new weights of the indices it touched to
``<weights>/batch_id=<id>``.  The current model is, per index, the row of the
largest batch id.  A replayed batch id finds its folder already written and
changes nothing, so the update is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tessera.functions.numeric import sigmoid
from tessera.operators import sgd


def current_weights(spark: SparkSession, weights_path: str,
                    before: int | None = None) -> DataFrame:
    """``(idx, weight, batch_id)``: the latest version of every touched index."""
    try:
        versions = spark.read.parquet(weights_path)
    except AnalysisException as e:
        # Nothing written yet, or only the leftovers of a broken-off first write.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "idx bigint, weight double, batch_id bigint")
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    return (versions.groupBy("idx")
            .agg(F.max_by("weight", "batch_id").alias("weight"),
                 F.max("batch_id").cast("bigint").alias("batch_id")))


def online_step(spark: SparkSession, batch: DataFrame, batch_id: int, weights_path: str,
                eta: float = 0.01) -> None:
    """Apply one step for ``batch`` and write the touched weights as a version.

    A replayed batch starts from the versions before it and writes the same
    weights again, whatever a broken-off attempt has left."""
    w = current_weights(spark, weights_path, before=batch_id).select("idx", "weight")
    entries = sgd.explode_examples(batch).persist()
    cur = entries.join(w, "idx", "left").withColumn(
        "w", F.coalesce(F.col("weight"), F.lit(0.0)))
    margins = cur.groupBy("rid", "y").agg(F.sum(F.col("val") * F.col("w")).alias("m"))
    coef = margins.select("rid", (F.col("y") * (F.lit(1.0) - sigmoid(F.col("y") * F.col("m"))))
                          .alias("c"))
    new = (cur.join(coef, "rid").groupBy("idx")
           .agg((F.first("w") + F.lit(eta) * F.sum(F.col("c") * F.col("val"))).alias("weight")))
    new.write.mode("append").parquet(f"{weights_path}/batch_id={batch_id}")
    entries.unpersist()


def start_online_model(examples: DataFrame, weights_path: str, checkpoint: str,
                       eta: float = 0.01, trigger: dict | None = None) -> StreamingQuery:
    """Keep one model updated as example records arrive, one step per micro-batch."""
    spark = examples.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        online_step(spark, batch, batch_id, weights_path, eta)

    return (examples.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
