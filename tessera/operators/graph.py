"""Link analysis over edge tables ``(src, dst)``.

PageRank here follows the classic iterative formulation used for web link
lists: ``rank(v) = 0.15 + 0.85 * sum over edges u->v of rank(u) / out_degree(u)``
for a fixed number of rounds, without normalisation or redistribution of the
rank held by sinks.  Three variants are offered because real batch jobs differ
in who stays ranked:

* ``all``     -- every vertex starts at 1.0 and stays ranked; a vertex without
  in-edges gets 0.15.  Repeated edges count.
* ``reset``   -- as ``all`` but ranks start at 0.15 (graph libraries that apply
  an initial zero message before the first round behave like this).
* ``reached`` -- edges are distinct; only sources start (at 1.0) and after each
  round only vertices that received rank stay ranked.

Scale design
------------
Repeated edges are collapsed into ``(src, dst, mult)`` once.  A hub page can
own a large share of all edges, so every source's edges are spread over
``ceil(distinct targets / split_rows)`` salt buckets and its rank row is
replicated once per bucket before the join; in the rounds no task holds more
than about ``split_rows`` edges of one source.  Joining the source's degree to
its edges beforehand splits hubs too (``joins.spread_join``).  The salted edge
table is hash-partitioned on ``(src, salt)`` and cached, so each round shuffles
only the rank table and the partially aggregated contributions.  Hot targets
are handled by the map-side partial sum of the ``groupBy(dst)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.numeric import stable_bucket
from tessera.operators.joins import spread_join
from tessera.runtime import Materializer, reliable_checkpoint

TELEPORT = 0.15
DAMPING = 0.85

# Edges of one source handled by a single task before the source is split.
DEFAULT_SPLIT_ROWS = 1 << 16

MODES = ("all", "reached", "reset")


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def edge_multiplicity(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, mult)``: each distinct edge with how often it is listed."""
    return _edges(edges, src, dst).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))


def distinct_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id)``: every value found at either end of an edge, once."""
    return (_edges(edges, src, dst)
            .select(F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def vertex_degrees(pairs: DataFrame) -> DataFrame:
    """Per-vertex statistics from ``(src, dst, mult)`` in one aggregation.

    Returns ``(id, out_degree, distinct_targets)``; sinks get 0.
    """
    out_side = pairs.select(
        F.col("src").alias("id"), F.col("mult").alias("o"), F.lit(1).alias("t"))
    in_side = pairs.select(
        F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("o"), F.lit(0).alias("t"))
    return (out_side.unionByName(in_side)
            .groupBy("id")
            .agg(F.sum("o").alias("out_degree"),
                 F.sum("t").cast("bigint").alias("distinct_targets")))


def out_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, out_degree, distinct_targets)`` for every vertex; sinks get 0."""
    return vertex_degrees(edge_multiplicity(edges, src, dst))


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, neighbors)``: distinct targets of each source, ascending."""
    return (_edges(edges, src, dst)
            .groupBy("src")
            .agg(F.sort_array(F.collect_set("dst")).alias("neighbors")))


def transition_weights(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, weight)``: each distinct edge weighted 1 / distinct targets of src."""
    pairs = _edges(edges, src, dst).distinct()
    fan = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return (spread_join(pairs, fan, "src", by="dst")
            .select("src", "dst", (F.lit(1.0) / F.col("n")).alias("weight")))


def in_link_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, n_in, n_sources, in_weight)`` over each vertex's incoming rows.

    ``in_weight`` sums ``1 / out_degree(src)`` over incoming rows, with the
    out-degree counting repeated rows: the first PageRank exchange from unit ranks.
    """
    pairs = edge_multiplicity(edges, src, dst)
    deg = pairs.groupBy("src").agg(F.sum("mult").alias("d"))
    return (spread_join(pairs, deg, "src", by="dst")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum("mult").alias("n_in"),
                 F.count(F.lit(1)).alias("n_sources"),
                 F.sum(F.col("mult") / F.col("d")).alias("in_weight")))


def _salted_edges(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """``(src, salt, dst, w)`` with ``w = mult / out_degree(src)``."""
    sources = stats.where(F.col("nb") > 0).select(F.col("id").alias("src"), "out_degree", "nb")
    return (spread_join(pairs, sources, "src", by="dst")
            .select("src", stable_bucket(F.col("dst"), F.col("nb")).cast("int").alias("salt"), "dst",
                    (F.col("mult") / F.col("out_degree")).alias("w")))


def pagerank(edges: DataFrame, iterations: int = 10, mode: str = "all",
             distinct: bool | None = None, src: str = "src", dst: str = "dst",
             split_rows: int = DEFAULT_SPLIT_ROWS, checkpoint_every: int = 5) -> DataFrame:
    """PageRank for a fixed number of rounds; returns ``(id, rank)``.

    ``mode`` is ``all``, ``reset`` or ``reached`` (see the module notes).
    ``distinct`` collapses repeated edges; it defaults to True only for
    ``reached``.  ``split_rows`` bounds the edges of one source per task.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    if distinct is None:
        distinct = mode == "reached"
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    pairs = edge_multiplicity(edges, src, dst)
    if distinct:
        pairs = pairs.withColumn("mult", F.lit(1).cast("bigint"))
    stats = (vertex_degrees(pairs)
             .withColumn("nb", F.ceil(F.col("distinct_targets") / F.lit(split_rows)).cast("int"))
             .repartition(parts, "id")
             .persist(StorageLevel.MEMORY_AND_DISK))
    salted = (_salted_edges(pairs, stats)
              .repartition(parts, "src", "salt")
              .persist(StorageLevel.MEMORY_AND_DISK))

    start = 1.0 if mode in ("all", "reached") else TELEPORT
    ranks = stats.select("id", "nb", F.lit(start).alias("rank"))
    if mode == "reached":
        ranks = ranks.where(F.col("nb") > 0)
    buckets = stats.select("id", "nb")

    keep = Materializer(spark, checkpoint_every, lazy=True)
    ranks = keep(ranks)
    for _ in range(iterations):
        copies = (ranks.where(F.col("nb") > 0)
                  .select(F.col("id").alias("src"),
                          F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("salt"),
                          "rank"))
        received = (salted.join(copies, ["src", "salt"])
                    .groupBy("dst")
                    .agg(F.sum(F.col("rank") * F.col("w")).alias("s"))
                    .withColumnRenamed("dst", "id"))
        ranks = keep(buckets.join(received, "id", "inner" if mode == "reached" else "left")
                     .select("id", "nb", (F.lit(TELEPORT) + F.lit(DAMPING) * F.coalesce("s", F.lit(0.0)))
                             .alias("rank")))
    if keep.generation % keep.every:
        ranks = reliable_checkpoint(ranks)
    salted.unpersist()
    stats.unpersist()
    return ranks.select("id", "rank")


def top_ranked(ranks: DataFrame, k: int = 10, id_col: str = "id") -> DataFrame:
    """``(position, id, rank)``: the k highest ranks (rounded to 6 places), ties by id.

    ``orderBy().limit()`` plans as a distributed top-k; only k rows reach the
    final numbering.
    """
    key = [F.round("rank", 6).desc(), F.col(id_col).asc()]
    top = ranks.orderBy(*key).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*key)).cast("int").alias("position"),
        id_col, "rank")


def rank_lines(ranks: DataFrame, id_col: str = "id") -> DataFrame:
    """``value``: one ``id:rank`` line per vertex, rank with 17 significant digits."""
    return ranks.select(
        F.concat_ws(":", F.col(id_col).cast("string"),
                    F.format_string("%.17g", F.col("rank"))).alias("value"))


def parse_rank_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Inverse of :func:`rank_lines`: ``(id, rank)`` from ``id:rank`` text."""
    pattern = r"^(.*):([^:]*)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).cast(id_type).alias("id"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("rank"))


def aggregate_neighbors(vertices: DataFrame, edges: DataFrame, value, agg,
                        id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, result)``: ``agg`` of ``value`` over each vertex's incoming edges.

    ``value`` is a column expression over the source vertex's attributes
    (for example ``F.size("words")``) and ``agg`` an aggregate function such
    as ``F.avg``.  Edges whose source is missing from ``vertices`` contribute
    nothing; vertices without such edges are absent.
    """
    sources = vertices.select(F.col(id_col).alias("_src"), value.alias("_v"))
    return (edges.select(F.col(src).alias("_src"), F.col(dst).alias("id"))
            .join(sources, "_src")
            .groupBy("id")
            .agg(agg(F.col("_v")).alias("result")))
