"""Nearest neighbours by multi-index hashing over learned binary codes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import unit_rows, usable_vectors
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Vectors indexed together in one task, and queries that probe them together.
SHARD_ROWS, QUERY_ROWS = 16_384, 8_192
#: Vectors the rotation is learned from; the index itself holds every vector.
SAMPLE_ROWS = 10_000

#: All byte values by number of set bits, and how many have at most 0, 1, ... 8.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)
_MASKS = np.argsort(_BITS, kind="stable").astype(np.uint8)
_WITHIN = np.cumsum(np.bincount(_BITS))


def learn_rotation(unit: np.ndarray, rounds: int = 30, seed: int = 7) -> np.ndarray:
    """Orthogonal matrix that brings the vectors near the corners of a cube, so
    the signs of the rotated components lose as little as possible."""
    dims = unit.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]
    for _ in range(rounds if len(unit) else 0):
        u, _, v = np.linalg.svd(unit.T @ np.where(unit @ turn > 0, 1.0, -1.0))
        turn = u @ v
    return turn


def codes(unit: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Signs of the rotated vectors, eight to a byte; each byte is a substring."""
    return np.packbits(unit @ turn > 0, axis=1)


def expected_radius(cosine: float, bits: int, slack: float) -> float:
    """Hamming distance that a vector of this cosine stays within."""
    share = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    return bits * share + slack * math.sqrt(bits * share * (1 - share))


def learn_slack(unit: np.ndarray, turn: np.ndarray, k: int) -> float:
    """How many standard deviations beyond its expected Hamming distance a true
    neighbour lies, for all but 2 % of the sample's neighbours."""
    if len(unit) <= k:
        return 3.0
    some, coded, bits = unit[:500], codes(unit, turn), unit.shape[1]
    cosines = some @ unit.T
    np.fill_diagonal(cosines, -2)
    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    apart = _BITS[coded[:len(some), None] ^ coded[near]].sum(axis=2)
    share = np.arccos(np.clip(np.take_along_axis(cosines, near, axis=1), -1, 1)) / np.pi
    spread = np.sqrt(bits * share * (1 - share)) + 1e-9
    return max(1.0, float(np.quantile((apart - bits * share) / spread, 0.98)))


class MultiIndex:
    """Vectors by each byte of their code."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray, turn: np.ndarray):
        self.ids, self.unit, self.code = ids, unit, codes(unit, turn)
        self.order = np.argsort(self.code, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in self.code.T])

    def probe(self, code: np.ndarray, level: int) -> np.ndarray:
        """Positions whose code agrees with ``code`` in some byte up to ``level``
        bits.  These include every code within ``bytes * (level + 1) - 1`` bits."""
        hit = np.zeros(len(self.ids), dtype=bool)
        for t, byte in enumerate(code):
            values = (byte ^ _MASKS[:_WITHIN[level]]).astype(np.int64)
            first, count = self.starts[t][values], self.starts[t][values + 1] - self.starts[t][values]
            at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            hit[self.order[at, t]] = True
        return np.flatnonzero(hit)

    def search(self, own: int, query: np.ndarray, code: np.ndarray, k: int, slack: float):
        """Ids and cosines of the k nearest, widening the radius until it covers
        where vectors as near as the k-th found are expected."""
        for level in range(9):
            radius = len(code) * (level + 1) - 1
            near = self.probe(code, level)
            near = near[_BITS[self.code[near] ^ code].sum(axis=1) <= radius]
            near = near[self.ids[near] != own]
            if len(near) < k and level < 8:
                continue
            cosines = self.unit[near] @ query
            limit = np.partition(cosines, -k)[-k] if len(near) > k else -2.0
            if level == 8 or radius >= expected_radius(limit, self.unit.shape[1], slack):
                break
        near = near[cosines >= limit - 1e-12]
        cosines = (self.unit[near] * query).sum(axis=1)  # the same sum for equal vectors
        best = np.lexsort((self.ids[near], -cosines))[:k]
        return self.ids[near][best], cosines[best]


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by cosine of each vector whose id fulfils
    ``is_query`` (a condition on a column ``id``):
    ``(query_id, rank, vec_id, score)``, nearest first, ties to the smaller id.

    Codes are the signs of the vectors after a learned rotation.  Each byte of
    a code is an index of its own; by the pigeonhole principle, probing all
    values within a few bits of each byte retrieves every code within a Hamming
    radius, and these are ranked by exact cosine.  The radius widens until it
    covers where neighbours as near as those found are expected.  The rotation
    and that expectation are learned from ``SAMPLE_ROWS`` vectors.

    Vectors that are null, empty, zero or hold a null or non-finite component
    take no part, and only vectors of equal length are compared.  Rows that
    repeat an id are one vector.  A query with fewer than ``k`` others gets all
    of them, one with none has no row.  Other columns are ignored.
    """
    vectors = reliable_checkpoint(usable_vectors(table, id_col, vector_col))
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    learned = {}
    for dims, rows in sample.groupby("dims"):
        unit = unit_rows(rows["vector"])
        turn = learn_rotation(unit)
        learned[int(dims)] = (turn, learn_slack(unit, turn, k))

    def search(key, rows: pd.DataFrame) -> pd.DataFrame:
        dims = int(key[0])
        turn, slack = learned.get(dims) or (learn_rotation(np.empty((0, dims))), 3.0)
        queries = rows["query"].to_numpy()
        found = []
        if queries.any() and not queries.all():
            unit, ids = unit_rows(rows["vector"]), rows["id"].to_numpy()
            index = MultiIndex(ids[~queries], unit[~queries], turn)
            for own, vector, code in zip(ids[queries], unit[queries], codes(unit[queries], turn)):
                near, cosines = index.search(own, vector, code, k, slack)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": cosines}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    shards, blocks = math.ceil(total / SHARD_ROWS) or 1, math.ceil(asked / QUERY_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    indexed = vectors.select("*", F.lit(False).alias("query"), place(shards).alias("shard"),
                             every(blocks).alias("block"))
    queries = vectors.filter(is_query).select("*", F.lit(True).alias("query"),
                                              every(shards).alias("shard"), place(blocks).alias("block"))
    found = (indexed.unionByName(queries).groupBy("dims", "shard", "block")
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector of ``embeddings``, by id."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)
