"""Near-duplicate embeddings: sign hashing, exact cosine check, components."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.skew import join_on_counted_key
from tessera.llm.vectors import unit_rows, usable_vectors
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Rows of a bucket that one task compares with as many others.
BLOCK_ROWS = 2048


def table_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits a table and number of tables.

    Bits grow with the table so that a bucket of unrelated vectors keeps about
    256 rows; the number of tables then follows from the chance that two
    vectors at exactly ``min_cosine`` agree in all bits of some table."""
    bits = max(8, math.ceil(math.log2(max(rows, 1) / 256)))
    agree = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def signatures(vectors: np.ndarray, bits: int, tables: int, seed: int) -> np.ndarray:
    """One integer of ``bits`` signs a table, for each row of ``vectors``."""
    planes = np.random.default_rng(seed).standard_normal((tables * bits, vectors.shape[1]))
    signs = (vectors @ planes.T > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _links_in_block(a: dict, b: dict, same: bool, table: int, min_cosine: float):
    """Positions in a and b of the linked pairs that no earlier table holds."""
    left, right = [], []
    for at in range(0, len(a["id"]), 256):
        i, j = np.nonzero(a["unit"][at:at + 256] @ b["unit"].T >= min_cosine)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        new = ~(a["signs"][i, :table] == b["signs"][j, :table]).any(axis=1)
        left.append(i[new])
        right.append(j[new])
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of n positions by links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(min_cosine: float):
    def compare(key, rows: pd.DataFrame) -> pd.DataFrame:
        table, first, second = int(key[1]), int(key[3]), int(key[4])
        rows = rows.sort_values("id", ignore_index=True)
        unit = unit_rows(rows["vector"])
        signs = np.array(rows["signs"].tolist(), dtype=np.int64).reshape(len(rows), -1)
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        side = lambda at: {"id": ids[at], "unit": unit[at], "signs": signs[at]}
        p, q = np.flatnonzero(block == first), np.flatnonzero(block == second)
        if not len(p) or not len(q):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        i, j = _links_in_block(side(p), side(q), first == second, table, min_cosine)
        i, j = p[i], q[j]
        links = (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids)))
        hit = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[hit], "links": links[hit].astype("int64"),
                             "root": ids[_roots(len(ids), i, j)][hit]})
    return compare


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           min_cosine: float = 0.9, recall: float = 0.995,
                           seed: int = 7) -> DataFrame:
    """One row per vector: ``(id_col, n_links, component_id, kept)``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``min_cosine``.  Candidates share all sign bits in one of several
    random-hyperplane tables; ``recall`` is the chance of finding a pair that
    lies exactly at the limit, closer pairs are found more surely.

    Equal vectors are compared once and counted as often as they occur.  A
    bucket of more than ``BLOCK_ROWS`` rows is compared block against block in
    separate tasks, which return link counts and one root per vector, not pairs.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different length.  Rows that repeat
    an id are one vector.  A row without an id is reported with a null
    component and ``kept`` false.  Other columns are ignored.
    """
    everyone = table.select(F.col(id_col).cast("long").alias("id")).distinct()
    vectors = reliable_checkpoint(usable_vectors(table, id_col, vector_col))
    total = vectors.count()
    bits, tables = table_plan(total, min_cosine, recall)

    classes = (vectors.groupBy("vector", "dims")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    classes = reliable_checkpoint(classes.withColumnRenamed("first", "id"))

    def sign(batches):
        for rows in batches:
            for _, part in rows.groupby("dims"):
                hashed = signatures(unit_rows(part["vector"]), bits, tables, seed)
                yield part.assign(signs=list(hashed))

    signed = classes.mapInPandas(
        sign, "vector array<double>, dims int, id long, copies long, signs array<long>")
    placed = (signed.select("*", F.posexplode("signs").alias("table", "bucket")))
    # At most 10,000 buckets of a table hold a ten-thousandth of its rows, so
    # the list of buckets to split is short enough to broadcast.
    most = max(BLOCK_ROWS, total / 10_000)
    crowded = (placed.groupBy("dims", "table", "bucket").agg(F.count(F.lit(1)).alias("rows"))
               .filter(F.col("rows") > most)
               .select("dims", "table", "bucket", F.ceil(F.col("rows") / most).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1)).cast("int")
    paired = (placed.join(F.broadcast(crowded), ["dims", "table", "bucket"], "left")
              .withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("lower", F.least("block", "other"))
              .withColumn("upper", F.greatest("block", "other")))
    found = reliable_checkpoint(
        paired.select("dims", "table", "bucket", "lower", "upper", "block", "id", "copies", "vector", "signs")
        .groupBy("dims", "table", "bucket", "lower", "upper")
        .applyInPandas(_compare(min_cosine), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    by_class = (classes.join(links, "id", "left")
                .join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("vector", "copies",
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    members = join_on_counted_key(vectors.select("id", "vector"), by_class, "vector", "copies", total)
    return (everyone.join(members.drop("vector"), "id", "left")
            .select(F.col("id").alias(id_col),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component_id", "id") == F.col("id"),
                               F.lit(False)).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and survivor of every vector of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
