"""Mixing rates against their targets; documents are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import document_rates, mix_documents, mixing_rates


def corpus(spark):
    r = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(600):
        poor = i % 4 == 0
        text = " ".join(w + "%%%" * poor for w in r.choices(words, k=r.randint(5, 200)))
        docs.append((i, text, 9, 1.0))
        if i % 3:
            labels.append((i, 0 if poor else 1, 0))
    docs += [(900, None, 9, 1.0), (901, "", 9, 1.0), (902, "same text", 9, 1.0), (902, "same text", 9, 1.0),
             (None, "text", 9, 1.0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, tokens int, rate double"),
            spark.createDataFrame([*labels, (1, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int"))


def test_expected_tokens_meet_targets(spark):
    docs, labels = corpus(spark)
    rates = document_rates(docs, labels, {"good": 0.9, "poor": 0.1})
    assert rates.count() == docs.count() and rates.filter("rate < 0 or rate is null").count() == 0
    tokens = F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[1]) / F.sum("tokens")
    assert rates.agg(tokens).first()[0] == pytest.approx(0.1, abs=1e-3)
    sure = rates.filter("doc_id < 600 and (posterior[1] > 0.5) = (doc_id % 4 = 0)").count()
    assert sure > 590


def test_documents_are_repeated_by_rate(spark):
    docs, labels = corpus(spark)
    mixed = mix_documents(docs, labels, {"good": 0.98, "poor": 0.02})
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert {i for i in range(600) if i % 4} <= set(ids) and ids.count(None) >= 1
    assert sum(i is not None and i < 600 and i % 4 == 0 for i in ids) < 50


def test_targets_out_of_reach_and_no_rows(spark):
    rows = spark.createDataFrame([(10, [0.5, 0.5]), (10, [0.6, 0.4])], "tokens long, posterior array<double>")
    got = mixing_rates(rows, {"a": 0.0, "b": 1.0}).orderBy("posterior").collect()
    assert got[0].rate > 0 and got[1].rate == pytest.approx(0, abs=1e-3)
    assert mixing_rates(rows.limit(0), {"a": 0.5, "b": 0.5}).count() == 0
    docs, labels = corpus(spark)
    assert mix_documents(docs.limit(0), labels).count() == 0
    assert mix_documents(docs, labels.limit(0)).count() > 0
