"""Resampling, licence notices and secrets; texts and secrets are made up."""

import random

import numpy as np
import pytest

from tessera.llm.licences import licence_notices
from tessera.llm.resampling import kth_largest, resample
from tessera.llm.secrets import candidates, secrets


def test_resampling_keeps_what_resembles_the_target(spark):
    r = random.Random(3)
    prose, noise = [f"word{i}" for i in range(200)], [f"zq{i}" for i in range(200)]
    docs = [(i, " ".join(r.choices(noise if i % 4 == 0 else prose, k=40)), 1.0) for i in range(400)]
    docs += [(900, None, 1.0), (901, "", 1.0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, key double")
    target = spark.createDataFrame([(i,) for i in range(0, 200) if i % 4], "doc_id long")
    kept = {x.doc_id for x in resample(table, target, 0.75).collect()}
    assert len(kept) == round(402 * 0.75)
    assert sum(i % 4 == 0 for i in kept if i < 900) <= 5
    assert resample(table.limit(0), target, 0.75).count() == 0
    assert resample(table, target.limit(0), 0.5).count() == 201


def test_kth_largest(spark):
    values = [*np.random.default_rng(1).standard_normal(3000), *[0.5] * 700, 1e9]
    table = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 2, 900, 1200, len(values)):
        assert kth_largest(table, "v", k) == pytest.approx(sorted(values, reverse=True)[k - 1], rel=1e-12)


def test_licence_notices(spark):
    docs = [(1, "some text\nReleased under the MIT License.\nmore", 0), (2, "We licence nothing to anyone at all", 0),
            (3, "As of 2020 this is licensed under the Apache License, Version 2.0, see below", 0), (4, None, 0), (5, "", 0),
            (6, "the license plate of a car " * 2000, 0), (7, "Released under the MIT License.", 0), (7, "Released under the MIT License.", 0)]
    docs += [(100 + i, f"line {i} about nothing\nand another {i}", 0) for i in range(50)]
    found = licence_notices(spark.createDataFrame(docs, "doc_id long, text string, family int"))
    got = sorted((r.doc_id, r.paragraph, r.family) for r in found.collect())
    assert got == [(1, 1, "mit"), (3, 0, "apache"), (7, 0, "mit"), (7, 0, "mit")]
    assert licence_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_secrets_among_false_alarms(spark):
    r = random.Random(8)
    key = lambda: "".join(r.choices("0123456789abcdef", k=40))
    findings = []
    for _ in range(200):
        findings += [("my token =", f'"{v}"', v, 1) for v in [key()]] + [("see commit", v, v, 0) for v in [key()]]
        findings += [("in", f"/lib/{v}/a.txt", v, 0) for v in [key()]]
    known = spark.createDataFrame(findings, "before string, raw string, value string, label int")
    hot = [key() for _ in range(3)]
    docs = [(1, f'x\nthe token = "{hot[0]}" and commit {hot[1]}', 1), (2, f"see /lib/{hot[2]}/b.txt", 1), (3, None, 1),
            (4, "", 1), (5, "thequickbrownfoxjumpsoverthedog", 1), (6, "a " * 50000, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, value int")
    assert candidates(table).count() == 3
    assert [(x.doc_id, x.line, x.word, x.value) for x in secrets(table, known).collect()] == [(1, 1, 3, hot[0])]
    assert secrets(table, known.limit(0)).count() == 3
    assert secrets(table.limit(0), known).count() == 0
