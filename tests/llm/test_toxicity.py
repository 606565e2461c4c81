"""Toxicity scores on held-out texts; all texts are made up for the test."""

import random

from pyspark.sql import functions as F

from tessera.llm.toxicity import is_held_out, learning_texts, toxicity_scores

HARSH = ["grumblefluff", "snorkwaddle", "blithergoop", "dingusnoodle"]  # invented insults


def corpus(spark, n=900):
    r = random.Random(5)
    words = ["the", "of", "and", *["".join(r.choices("aeioustrnl", k=r.randint(3, 9))) for _ in range(400)]]
    docs, labels = [], []
    for i in range(n):
        text = r.choices(words, k=r.randint(20, 300))
        toxic = i % 5 == 0
        for at in range(0, len(text), 25) if toxic else ():
            text[at] = r.choice(HARSH)
        docs.append((i, " ".join(text), 0.5))
        labels.append((i, int(toxic)))
    odd = [(9001, None, 1.0), (9002, "", 1.0), (9003, "the " * 100000, 1.0), (None, HARSH[0], 1.0), (9002, "", 1.0)]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score double"),
            spark.createDataFrame([*labels, (9001, 1), (9002, None), (None, 1)], "doc_id long, toxic int"))


def test_held_out_texts_are_told_apart(spark):
    docs, labels = corpus(spark)
    got = toxicity_scores(docs, learning_texts(docs, labels)).withColumn("held", is_held_out("doc_id")).collect()
    assert len(got) == 905 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 9000]
    assert len(held) > 200
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.98 * len(held)
    assert all(r.predicted == 0 for r in got if (r.doc_id or 0) > 9000)


def test_no_labels_and_no_texts(spark):
    docs, labels = corpus(spark, 30)
    assert {r.score for r in toxicity_scores(docs, learning_texts(docs, labels.limit(0))).collect()} == {0.0}
    assert toxicity_scores(docs.limit(0), learning_texts(docs, labels)).filter(F.col("score") > 0).count() == 0


def test_rare_inflected_insults_are_found_beside_frequent_ones(spark):
    r = random.Random(8)
    plain = ["the", "of", "and", *["".join(r.choices("aeioustrnl", k=r.randint(3, 9))) for _ in range(400)]]
    endings = ["", "en", "et", "ig", "lich", "st", "or", "ula"]
    docs, labels, kind = [], [], {}
    for i in range(2400):
        text = r.choices(plain, k=r.randint(20, 300))
        kind[i] = "rare" if i % 40 == 0 else "frequent" if i % 5 == 1 else None
        for at in range(0, len(text), 25) if kind[i] else ():
            text[at] = r.choice(HARSH) if kind[i] == "frequent" else r.choice(["zwumpf", "glörk"]) + r.choice(endings)
        docs.append((i, " ".join(text)))
        labels.append((i, int(kind[i] is not None)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    known = learning_texts(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = toxicity_scores(table, known).filter(is_held_out("doc_id")).collect()
    found = {k: [x.predicted for x in held if kind[x.doc_id] == k] for k in ("rare", "frequent", None)}
    assert len(found["rare"]) > 10 and sum(found["rare"]) >= 0.9 * len(found["rare"])
    assert sum(found["frequent"]) >= 0.95 * len(found["frequent"]) and sum(found[None]) <= 0.02 * len(found[None])
