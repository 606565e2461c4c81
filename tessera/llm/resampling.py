"""Choosing text that resembles a target by importance resampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.wordhash import SIGN_VALUES, shingles
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Cells that word n-grams are hashed to, and target texts learned from at most.
CELLS, TARGET_ROWS = 10_000, 20_000
CHUNK_BYTES = 1 << 21


def _cells(texts: pd.Series):
    """Cells of all words, word pairs and signs of the texts, some texts at a
    time: ``(first text, how many, text of each n-gram, its cell)``."""
    some, size, first = [], 0, 0
    for at, text in enumerate(texts):
        some.append((text or "").encode())
        size += len(some[-1])
        if size >= CHUNK_BYTES or at == len(texts) - 1:
            parts = [shingles(some, 1), shingles(some, 2), shingles(some, 1, SIGN_VALUES)]
            yield (first, len(some), np.concatenate([t for _, t in parts]),
                   np.concatenate([(h % np.uint64(CELLS)).astype(np.int64) for h, _ in parts]))
            some, size, first = [], 0, at + 1


def log_ratios(documents: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """For each cell, how much likelier its n-grams are in the target documents
    than in all of them, as a logarithm.  All documents are counted."""
    def count(batches):
        raw, target = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
        for rows in batches:
            wanted = rows["wanted"].to_numpy(dtype=bool)
            for first, n, text, cells in _cells(rows["text"]):
                raw += np.bincount(cells, minlength=CELLS)
                target += np.bincount(cells[wanted[first:first + n][text]], minlength=CELLS)
        yield pd.DataFrame({"cell": np.arange(CELLS), "raw": raw, "target": target})

    marked = (documents.select("doc_id", "text")
              .join(F.broadcast(target_ids.limit(TARGET_ROWS).withColumn("_wanted", F.lit(True))), "doc_id", "left")
              .select("text", F.coalesce("_wanted", F.lit(False)).alias("wanted")))
    counts = (marked.mapInPandas(count, "cell int, raw long, target long")
              .groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))).toPandas()
    out = np.zeros(CELLS)
    if len(counts) and counts["target"].sum():
        share = lambda c: (counts[c] + 1) / (counts[c].sum() + CELLS)
        out[counts["cell"]] = np.log(share("target") / share("raw"))
    return out


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``, found by counting in ever finer
    steps; a round returns at most 1,000 counts to the driver."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        if low + width == low or high - width == high:
            break
        inside = rows.filter(F.col(column).between(low, high))
        step = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        bins = inside.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                      F.max(column).alias("high"))
        for b in sorted(bins.collect(), key=lambda b: -b["step"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def resample(documents: DataFrame, target_ids: DataFrame, share: float) -> DataFrame:
    """``(doc_id, log_weight)`` of the ``share`` of ``documents (doc_id, text)`` drawn
    to resemble those in ``target_ids (doc_id)``.

    A document's weight is the ratio of its likelihoods under two models of
    hashed words, word pairs and signs, one of the target, one of all text.  Adding
    Gumbel noise, fixed by the id, and taking the largest sums draws without
    replacement in proportion to the weights.

    A null text or one without words has weight 1.  Repeated rows are drawn
    together, as are ties at the border.  Without target texts all weights are 1.
    """
    ratios = log_ratios(documents, target_ids)

    def weigh(batches):
        for rows in batches:
            for first, n, text, cells in _cells(rows["text"]):
                yield pd.DataFrame({"doc_id": rows["doc_id"].iloc[first:first + n],
                                    "log_weight": np.bincount(text, ratios[cells], n)})

    even = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) + 0.5) / (1 << 40)
    weighed = reliable_checkpoint(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInPandas(weigh, "doc_id long, log_weight double")
        .withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    k = round(weighed.count() * share)
    if not k:
        return weighed.limit(0).drop("key")
    return weighed.filter(F.col("key") >= kth_largest(weighed, "key", k)).drop("key")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled as good; as large a share of
    the corpus as is good among the labelled ones."""
    labels = read_table(spark, tables_dir, "labels").filter("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.filter("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"))
    return resample(read_table(spark, tables_dir, "documents"), good, 1.0 if share is None else share)
