"""Inner-product search against all pairs, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import impact_search
from tessera.llm.impact_search import ImpactIndex, best_products

SCHEMA = "vec_id long, embedding array<double>, id string, query boolean, shard int"


def search(spark, vectors, k=20):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", True, 1) for i, v in enumerate(vectors)]
    got = {}
    for r in sorted(best_products(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0, k).collect()):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return got


def all_pairs(vectors, k=20):
    whole = {i: np.floor(64 * np.array(v, dtype=float)) for i, v in enumerate(vectors)
             if v is not None and None not in v and np.isfinite(v).all()}
    dims = max(map(len, whole.values()))
    m = np.array([np.pad(v, (0, dims - len(v))) for v in whole.values()]).astype(int)
    ids = np.array(list(whole))
    out = {}
    for q, own in zip(m, ids):
        if own % 5 == 0:
            scores = m @ q
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
            out[int(own)] = [(n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)]
    return out


def test_same_as_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "SHARD_VALUES", 16 * 400)
    monkeypatch.setattr(impact_search, "BLOCK_VALUES", 16 * 100)
    r = np.random.default_rng(2)
    base = r.standard_normal((1500, 16)) / 4
    vectors = [*base, *np.repeat(base[:1], 50, axis=0), *(base[1] + r.standard_normal((60, 16)) / 50), np.zeros(16), 30 * base[3],
               None, [], [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [0.5, -0.5], r.standard_normal(20)]
    assert search(spark, vectors) == all_pairs(vectors)


def test_few_vectors(spark):
    assert search(spark, []) == {} == search(spark, [[1.0]])
    assert search(spark, [[1.0, 0.0], [1.0, 0.0], [-0.01, 2.0]]) == {0: [(1, 1, 4096), (2, 2, -64)]}


@pytest.mark.parametrize("skewed", [False, True])
def test_proof_spares_most_vectors_their_exact_score(skewed):
    r = np.random.default_rng(4)
    vectors = np.floor(16 * r.standard_normal((4000, 32)) * (np.geomspace(8, 0.1, 32) if skewed else 1)).astype(int)
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            scored.append(np.size(at))
            return np.asarray(super().__getitem__(at))

    index = ImpactIndex(np.arange(4000), vectors)
    index.vectors = vectors.view(Counted)
    for q in range(20):
        ids, scores = index.search(q, vectors[q], 10)
        want = np.sort(np.delete(vectors @ vectors[q], q))[::-1][:10]
        assert q not in ids and sorted(scores, reverse=True) == want.tolist()
    assert sum(scored) < 20 * 4000 / 4
