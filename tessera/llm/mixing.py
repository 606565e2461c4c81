"""Document rates that bring a corpus to target shares of soft domains."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Labelled documents the classifier is fitted to, at most.
SAMPLE_ROWS = 20_000
#: Token shares asked for by the corpus job.
QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}
_SIGNS = ("|", "%$&*#", "0123456789", "<>{}=/", ",.")


def _measures(text: Column, words: Column) -> list[Column]:
    """Figures between 0 and about 1 that tell prose from other text: shares of
    signs, different words among all, lengths of the words and of the text."""
    size, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    shares = [F.sqrt((F.length(text) - F.length(F.translate(text, s, ""))) / size) for s in _SIGNS]
    return [*shares, F.size(F.array_distinct(words)) / n, F.least(size / n / 20, F.lit(2.0)), F.log1p(n) / 10]


def domain_posteriors(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``(doc_id, tokens, posterior)`` of every row of ``documents (doc_id, text)``.

    A logistic regression learns the domain from the texts of ``labelled (doc_id,
    domain)``, from ``SAMPLE_ROWS`` of them at most; ``posterior`` has one probability
    for each of ``domains``.  ``tokens`` counts words.  Labels outside ``domains``
    are passed over; with fewer than two domains labelled, all are held equally
    likely.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "\\s"), lambda w: w != "")
    names = [f"m{i}" for i in range(len(_SIGNS) + 3)]
    measured = reliable_checkpoint(
        documents.select("doc_id", text.alias("text"), words.alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("tokens"),
                *[m.alias(n) for m, n in zip(_measures(F.col("text"), F.col("words")), names)]))
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    marks = (labelled.select("doc_id", number.alias("number")).filter("number >= 0")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "number").limit(SAMPLE_ROWS))
    sample = reliable_checkpoint(VectorAssembler(inputCols=names, outputCol="features")
                                 .transform(measured.join(F.broadcast(marks), "doc_id"))
                                 .select("features", "number"))
    found = {int(r.number) for r in sample.select("number").distinct().collect()}
    if len(found) < 2:
        share = F.array(*[F.lit(1 / len(domains))] * len(domains))
        return measured.select("doc_id", "tokens", share.alias("posterior"))
    model = LogisticRegression(labelCol="number", family="multinomial", regParam=1e-4, maxIter=100).fit(sample)
    weights, offsets = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    odds = [sum((F.col(n) * float(w) for n, w in zip(names, row)), F.lit(float(b)))
            if k in found else F.lit(-1e3) for k, (row, b) in enumerate(zip(weights, offsets))]
    odds += [F.lit(-1e3)] * (len(domains) - len(odds))
    largest = F.greatest(*odds) if len(odds) > 1 else odds[0]
    return (measured.select("doc_id", "tokens", F.array(*[F.exp(o - largest) for o in odds]).alias("e"))
            .select("doc_id", "tokens", F.transform("e", lambda x: x / F.aggregate(
                "e", F.lit(0.0), lambda a, b: a + b)).alias("posterior")))


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after ``steps``: from 1, each moves it against the gradient and
    back to 0 where it would be negative."""
    rate = F.lit(1.0)
    if steps:
        moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
        dot = lambda s: F.aggregate(F.zip_with("posterior", s, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
        rate = F.aggregate(moves, rate, lambda r, s: F.greatest(F.lit(0.0), r - dot(s)))
    return rate


def mixing_rates(members: DataFrame, targets: dict[str, float], rounds: int = 40,
                 tolerance: float = 1e-4) -> DataFrame:
    """``members (tokens, posterior, ...)`` with the ``rate`` at which each document
    is to be used: 0 never, 1 once, 2 twice.

    With these rates the expected tokens of each domain come as near as possible
    to the shares in ``targets`` of all tokens, in the order of ``posterior``.
    Projected gradient steps solve this nonnegative least-squares problem from
    rates of 1.  Distances are measured by the spread of the domains, so few
    steps are needed; a round sums one number a domain over all documents.
    A target that no rates can reach is approached as far as they allow.
    """
    k = len(targets)
    wanted = np.array(list(targets.values()), dtype=float)
    p = [F.col("posterior")[i] for i in range(k)]
    spread = members.agg(F.sum("tokens").alias("t"), *[
        F.sum(F.col("tokens") * p[i] * p[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(k)]).first()
    steps: list[np.ndarray] = []
    if spread["t"]:
        total = float(spread["t"])
        inverse = np.linalg.pinv(np.array(spread[1:], dtype=float).reshape(k, k) / total, rcond=1e-6)
        for _ in range(rounds):
            now = members.select("tokens", "posterior", _rate(steps).alias("r")).agg(
                *[F.sum(F.col("tokens") * F.col("r") * p[i]) for i in range(k)]).first()
            apart = np.array(now, dtype=float) / total - wanted / wanted.sum()
            if np.abs(apart).max() < tolerance:
                break
            steps.append(inverse @ apart)
    return members.withColumn("rate", _rate(steps))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``labels (doc_id, quality)`` as the domains ``good`` and ``poor``."""
    return (labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
            .select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain")))


def document_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``(doc_id, tokens, posterior, rate)`` of every document for quality ``targets``."""
    members = domain_posteriors(documents, quality_domains(labels), list(targets))
    return mixing_rates(reliable_checkpoint(members), targets)


def mix_documents(documents: DataFrame, labels: DataFrame,
                  targets: dict[str, float] | None = None) -> DataFrame:
    """``documents`` repeated or left out by their rate.

    A rate of 2.3 gives two copies, and a third for three documents in ten,
    picked by a hash of the id.  A document without an id stays once; rows that
    repeat an id are treated alike.  All columns stay."""
    rates = (document_rates(documents, labels, targets or QUALITY_TARGETS)
             .groupBy("doc_id").agg(F.max("rate").alias("_rate")))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.coalesce("_rate", F.lit(1.0)) + chance).cast("int")
    return (documents.join(rates, "doc_id", "left").withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def corpus_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of every document that brings good text to 95 % of all tokens."""
    return document_rates(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "labels"), QUALITY_TARGETS)
