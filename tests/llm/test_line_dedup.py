"""Repeated lines against a comparison of all lines; texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import line_dedup
from tessera.llm.line_dedup import drop_repeated_lines


def within_one_word(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def word_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a, b):
    longer = max(len(a), len(b))
    return within_one_word(a, b) or (abs(len(a) - len(b)) <= longer // 10 and word_distance(a, b) <= longer // 10)


def cleaned(rows, min_words=8):
    seen, out = [], []
    for doc, text in sorted(rows):
        left = []
        for line in text.split("\n"):
            w = line.split(" ") if line.strip(" ") else []
            again = w and any(w == s or (min(len(w), len(s)) >= min_words and near(w, s)) for s in seen)
            if w:
                seen.append(w)
            if not again:
                left.append(line)
        if any(x.strip(" ") for x in left) or not text.strip(" \n"):
            out.append((doc, "\n".join(left)))
    return out


def corpus():
    r = random.Random(2)
    vocabulary = ["a", "b", "c", "the", "of", *[f"w{i}" for i in range(40)]]
    lines = [r.choices(vocabulary, k=r.randint(1, 25)) for _ in range(60)] + [["a"] * n for n in range(7, 13)]
    docs = []
    for doc in range(150):
        text = []
        for _ in range(r.randint(1, 6)):
            line = list(r.choice(lines)) if r.random() < 0.6 else r.choices(vocabulary, k=r.randint(1, 25))
            for _ in range(r.choice([0, 0, 1, 1, 2])):
                at = r.randrange(len(line) + 1)
                line[at:at + r.choice([0, 1])] = r.choice([[], ["new"], ["b"]])
            text.append(" ".join(line))
        docs.append((doc, "\n".join(text)))
    return docs


def test_matches_comparison_of_all_lines(spark):
    docs = corpus() + [(500, ""), (501, " \n"), (502, "one \n\n two"), (503, "long " * 3000 + "end")]
    table = spark.createDataFrame([(d, t, 1, "x", 2) for d, t in docs] + [(504, None, 1, "x", 2), (None, "two", 1, "x", 2)],
                                  "doc_id long, text string, n int, line string, first int")
    got = drop_repeated_lines(table)
    assert got.columns == table.columns
    want = [*cleaned(docs), (504, None)]
    assert sorted((r.doc_id, r.text) for r in got.collect() if r.doc_id is not None) == want
    assert [r.text for r in got.filter("doc_id is null").collect()] == ["two"]


def test_long_lines_with_a_tenth_of_their_words_edited(spark):
    r = random.Random(5)
    vocabulary = ["a", "the", "of", *[f"w{i}" for i in range(300)]]
    passage = r.choices(vocabulary, k=15)
    docs = []
    for base in range(25):
        line = r.choices(vocabulary, k=r.randint(3, 60)) + passage
        for copy in range(6):
            edited = list(line)
            for _ in range(r.randint(0, len(line) // 8)):
                at = r.randrange(len(edited) + 1)
                edited[at:at + r.choice([0, 1])] = r.choice([[], ["new"], ["b"]])
            docs.append((base + 25 * copy, " ".join(edited)))
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((d.doc_id, d.text) for d in got) == cleaned(docs)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_hopeless_pairs_are_left_out(spark):
    line = [f"word{i}" for i in range(40)]
    edited = ["new", *line[:9], "other", *line[10:30], *line[31:]]  # three edits
    unrelated = [f"term{i}" for i in range(40)]
    rows = spark.createDataFrame([(line, edited), (line, unrelated)], "a array<string>, b array<string>")
    bits = rows.select(F.size("a").alias("n"), line_dedup._word_bits(F.col("a")).alias("bits"),
                       F.size("b").alias("m"), line_dedup._word_bits(F.col("b")).alias("other_bits"))
    kept = bits.select(line_dedup._may_be_within_a_tenth("n", "bits", "m", "other_bits").alias("k")).collect()
    assert [r.k for r in kept] == [True, False]


def test_few_word_pairs_of_a_line_are_shuffled():
    r = random.Random(3)
    line = r.choices([f"w{i}" for i in range(500)], k=149)
    shorter = [w for i, w in enumerate(line) if i % 11]  # a tenth of the words less
    texts = [" ".join(line), " ".join(shorter), " ".join(line), "too short"]
    rows = line_dedup._rarest_pairs([t.encode() for t in texts], np.arange(4), np.empty(0, np.uint64), 8)
    keys = [set(rows["key"][rows["doc"] == doc].tolist()) for doc in range(4)]
    assert [len(k) for k in keys] == [30, 27, 0, 0]  # an equal line adds none
    assert keys[0] & keys[1]
