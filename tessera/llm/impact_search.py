"""Exact top-k search by inner product over an index ordered by impact."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Components held by one shard of the index, and by one block of queries.
SHARD_VALUES, BLOCK_VALUES = 1 << 20, 1 << 18
#: Impacts, as shares of a query's highest, down to which postings are added before each
#: look for proof.  Below 0 a posting only lowers scores.
LEVELS = (0.25, 0.0)


def quantised_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``, of the rows with an id and
    a vector without null or non-finite components.  Rows that repeat an id are one
    vector; where they differ, the smallest array is taken."""
    vector = F.col(vector_col).cast("array<double>")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", number))
            .groupBy("id").agg(F.min(whole).alias("vector")))


def _matrix(vectors, dims: int) -> np.ndarray:
    """Vectors as rows; components that a shorter one lacks are 0."""
    rows = np.zeros((len(vectors), dims), dtype=np.int64)
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


class ImpactIndex:
    """Postings of vectors: for each dimension their positions by descending component,
    cut into segments of equal component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(-vectors, axis=0, kind="stable")
        self.postings = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T, dtype=float)
        begins = np.diff(self.values, axis=1, prepend=self.values[:, :1] + 1) != 0
        self.dim, begin = np.nonzero(begins)
        self.value = self.values[self.dim, begin]
        self.size = np.diff(self.dim * len(ids) + begin, append=begins.size)
        self.read, self.gain = np.empty(begins.size, dtype=np.int64), np.empty(begins.size)  # used by every search

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best others, ties to the smaller id.

        Segments are added score at a time, the highest impact first.  A vector can
        gain at most the next impact in each dimension it has not met.  The vectors of the
        highest bounds, scored exactly, set the score to beat; those whose bound stays below
        are proven out, and the last few are scored exactly."""
        n, weight = len(self.ids), query.astype(float)
        impact = weight[self.dim] * self.value
        gained, unmet = np.zeros(n), np.full(n, np.count_nonzero(query))
        possible, done = np.arange(n), np.zeros(len(query), dtype=np.int64)
        for level in LEVELS if n > 16 * k else ():
            least = level * impact.max()
            upto = np.bincount(self.dim, self.size * (impact > least), len(query)).astype(np.int64)
            last = 0
            for d in np.flatnonzero(upto > done):
                part = slice(done[d], upto[d]) if weight[d] > 0 else slice(n - upto[d], n - done[d])
                first, last = last, last + upto[d] - done[d]
                self.read[first:last] = self.postings[d, part]
                np.multiply(self.values[d, part], weight[d], out=self.gain[first:last])
            gained += np.bincount(self.read[:last], self.gain[:last], n)
            if least > 0:
                unmet -= np.bincount(self.read[:last], minlength=n)
            done = upto
            bound = gained + unmet * max(least, 0)
            likely = np.argpartition(-bound, 8 * k)[:8 * k]
            scores = self.vectors[likely[self.ids[likely] != own]] @ query
            possible = np.flatnonzero(bound >= np.partition(scores, -k)[-k])
            if len(possible) <= 16 * k:
                break
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def best_products(table: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest inner product with each vector whose id fulfils
    ``is_query`` (a condition on a column ``id``), itself left out:
    ``(query_id, rank, vec_id, score)``, best first, ties to the smaller id.

    Components count as the whole numbers ``floor(scale * x)``, and the result is exact
    while products stay below 2**53.  Vectors are dealt into shards of bounded size;
    each is searched with blocks of queries through its own :class:`ImpactIndex`,
    and the best of all shards are merged.

    Vectors that are null or hold a null or non-finite component take no part.  A
    vector shorter than another counts as 0 where it ends.  Rows that repeat an id are one
    vector.  A query with fewer than ``k`` others gets all of them, one with none
    has no row.  Other columns are ignored.
    """
    vectors = reliable_checkpoint(quantised_vectors(table, id_col, vector_col, scale))
    total, asked, dims = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("vector"))).first()
    dims = dims or 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, ids, matrix = rows["query"].to_numpy(), rows["id"].to_numpy(), _matrix(rows["vector"], dims)
        index = ImpactIndex(ids[~asks], matrix[~asks])
        found = [(own, *index.search(own, query, k)) for own, query in zip(ids[asks], matrix[asks])]
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own, near, scores = zip(*found)
        return pd.DataFrame({"query_id": np.repeat(own, [len(x) for x in near]), "vec_id": np.concatenate(near),
                             "score": np.concatenate(scores)})

    shards, blocks = (max(1, math.ceil(n * dims / size)) for n, size in ((total, SHARD_VALUES), (asked, BLOCK_VALUES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    indexed = vectors.select("*", F.lit(False).alias("query"), place(shards).alias("shard"), every(blocks).alias("block"))
    queries = vectors.filter(is_query).select("*", F.lit(True).alias("query"), every(shards).alias("shard"),
                                              place(blocks).alias("block"))
    found = (indexed.unionByName(queries).groupBy("shard", "block")
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector of ``embeddings``, by id."""
    return best_products(read_table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0)
