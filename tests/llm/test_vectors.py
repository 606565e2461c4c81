"""Embedding search and deduplication against brute force, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.embedding_dedup import near_duplicate_vectors
from tessera.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, query boolean, bucket int"


def table(spark, vectors):
    """Rows numbered from 0, with columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, None if v is None else [None if x is None else float(x) for x in v], "x", True, 1)
         for i, v in enumerate(vectors)], SCHEMA)


def planted(seed=3):
    """Unrelated vectors, a chain of near ones, a group of close ones, copies."""
    r = np.random.default_rng(seed)
    base = r.standard_normal((300, 16))
    close = base[0] + 0.05 * r.standard_normal((60, 16))
    chain = [base[1]]
    for _ in range(10):
        step = r.standard_normal(16)
        chain.append(chain[-1] + 0.35 * np.linalg.norm(chain[-1]) * step / np.linalg.norm(step))
    return np.concatenate([base, close, chain, np.repeat(base[2:3], 40, axis=0), 3 * base[3:5]])


def cosines(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return unit @ unit.T


ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15,
       [float("inf")] + [1.0] * 15, [1.0, 2.0]]


def test_links_and_components_match_brute_force(spark):
    x = planted()
    got = {r.vec_id: r for r in near_duplicate_vectors(table(spark, [*x, *ODD]), recall=0.9999).collect()}
    assert len(got) == len(x) + len(ODD)
    linked = cosines(x) >= 0.9
    np.fill_diagonal(linked, False)
    low = np.arange(len(x))
    for _ in x:
        low = np.minimum(low, np.where(linked, low, len(x)).min(axis=1))
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum(), low[i], low[i] == i)
    for i in range(len(x), len(got)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_no_vectors(spark):
    empty = table(spark, [])
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_vectors(empty, F.col("id") >= 0).count() == 0
    alone = table(spark, [[1.0, 0.0], None])
    assert nearest_vectors(alone, F.col("id") >= 0).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [1.0, 0.0])],
                                 "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(rows).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), None: (0, None, False)}
    near = nearest_vectors(rows, F.col("id") > 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(near)] == [(1, 1, 2), (2, 1, 1)]


def test_search_recall_scores_and_ties(spark):
    x = np.concatenate([planted(), np.random.default_rng(5).standard_normal((3000, 16))])
    got = nearest_vectors(table(spark, [*x, *ODD]), F.col("id") % 10 == 0).collect()
    true = cosines(x)
    np.fill_diagonal(true, -2)
    found = {}
    for r in sorted(got):
        found.setdefault(r.query_id, []).append(r)
        assert abs(r.score - true[r.query_id, r.vec_id]) < 1e-12
    hits = 0
    asked = range(0, len(x), 10)
    for q in asked:
        assert [r.rank for r in found[q]] == [1, 2, 3, 4, 5]
        best = np.lexsort((np.arange(len(x)), -true[q].round(12)))[:5]
        hits += len({r.vec_id for r in found[q]} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(asked)
    copies = [r.vec_id for r in found[380]]  # one of many copies of vector 2
    assert copies == [2, 371, 372, 373, 374]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(300, 400)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 181)} | {i: 7 for i in [7, *range(300, 400)]}
