"""Word graphs: vertices carry bags of words, edges carry the words their
endpoints share.

Vertices are ``(id, text)`` with white-space separated words; edges are
``(src, dst, text)``.  Words compare exactly (case and accents matter).

Scale design
------------
Only word *sizes* travel through joins (``n_words`` per vertex), never the
word arrays, except in :func:`triplets` whose output is the arrays.  The
shared-word graph is built through an inverted index: ``(vertex, word)`` rows
self-joined on ``word``.  A word on ``d`` vertices yields ``d * (d - 1)``
pairs, so the ``max_df`` document-frequency limit bounds the work per word to
``max_df ** 2`` rows and removes any skew from hot words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import distinct_tokens, tokens, tokens_or_empty
from tessera.operators.joins import spread_join


def vertex_word_counts(vertices: DataFrame, id_col: str = "vertex_id",
                       words_col: str = "words") -> DataFrame:
    """``(id, n_words)``: distinct words per vertex, 0 for NULL or blank text."""
    return vertices.select(F.col(id_col).alias("id"),
                           F.size(distinct_tokens(words_col)).cast("bigint").alias("n_words"))


def vertex_words(vertices: DataFrame, id_col: str = "vertex_id",
                 words_col: str = "words") -> DataFrame:
    """``(id, word)``: one row per distinct word of each vertex."""
    return vertices.select(F.col(id_col).alias("id"),
                           F.explode(distinct_tokens(words_col)).alias("word"))


def shared_word_edges(vertices: DataFrame, max_df: int | None = 20,
                      id_col: str = "vertex_id", words_col: str = "words") -> DataFrame:
    """``(src, dst, words)``: an edge each way between vertices sharing a word.

    Words found on more than ``max_df`` vertices are ignored; ``None`` keeps
    every word, which makes the output grow with the square of word frequency.
    ``words`` lists the shared words once each, ascending by code point.
    """
    vw = vertex_words(vertices, id_col, words_col)
    keep = F.col("df") >= 2
    if max_df is not None:
        keep = keep & (F.col("df") <= max_df)
    frequent = (vw.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
                .where(keep).select("word"))
    vw = vw.join(frequent, "word", "left_semi")
    a = vw.select(F.col("id").alias("src"), "word")
    b = vw.select(F.col("id").alias("dst"), "word")
    return (a.join(b, "word")
            .where(F.col("src") != F.col("dst"))
            .groupBy("src", "dst")
            .agg(F.sort_array(F.collect_list("word")).alias("words")))


def triplets(vertices: DataFrame, edges: DataFrame, id_col: str = "vertex_id",
             words_col: str = "words") -> DataFrame:
    """``(src, dst, words, src_words, dst_words)``: both endpoints' words on every edge.

    Word lists keep order and repeats; an endpoint with NULL or blank text
    gets an empty list and a missing endpoint gets NULL.
    """
    side = vertices.select(F.col(id_col).alias("vid"), tokens_or_empty(words_col).alias("w"))
    s = side.select(F.col("vid").alias("src"), F.col("w").alias("src_words"))
    d = side.select(F.col("vid").alias("dst"), F.col("w").alias("dst_words"))
    e = edges.select("src", "dst", tokens("words").alias("words"))
    return (e.join(s, "src", "left").join(d, "dst", "left")
            .select("src", "dst", "words", "src_words", "dst_words"))


def audit_edges(vertices: DataFrame, edges: DataFrame, id_col: str = "vertex_id",
                words_col: str = "words") -> DataFrame:
    """Stored edges checked against the words of their endpoints:
    ``(src, dst, n_rows, known, has_reverse, lost, stale)``, one row per edge.

    ``known`` tells whether both endpoints are vertices and ``has_reverse`` whether
    the edge back is stored too.  ``lost`` has the words both endpoints share that
    are not on the edge, ``stale`` those on the edge that they do not share;
    an edge from a vertex to itself should have none.
    """
    words = lambda df, *keys: df.select(*keys, F.posexplode_outer(tokens(words_col)).alias("at", "word"))
    row = F.coalesce(F.col("at"), F.lit(0)) == 0
    own = words(edges, "src", "dst").withColumn("own", F.lit(True))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0).alias("at"),
                        F.lit(None).cast("string").alias("word"), F.lit(False).alias("own"))
    stored = (own.unionByName(back).groupBy("src", "dst")
              .agg(F.count_if(row & F.col("own")).alias("n_rows"), F.bool_or(~F.col("own")).alias("has_reverse"),
                   F.collect_set("word").alias("stored"))
              .where("n_rows > 0"))
    sets = words(vertices, F.col(id_col).alias("id")).groupBy("id").agg(F.collect_set("word").alias("w"))
    side = lambda end: sets.select(F.col("id").alias(end), F.col("w").alias(f"{end}_w"))
    both = spread_join(spread_join(stored, side("src"), "src", "dst", "left"), side("dst"), "dst", "src", "left")
    known = F.col("src_w").isNotNull() & F.col("dst_w").isNotNull()
    true = F.when(known & (F.col("src") != F.col("dst")), F.array_intersect("src_w", "dst_w")).otherwise(
        F.array().cast("array<string>"))
    return (both.withColumn("true", true)
            .select("src", "dst", "n_rows", known.alias("known"), "has_reverse",
                    F.sort_array(F.array_except("true", "stored")).alias("lost"),
                    F.sort_array(F.array_except("stored", "true")).alias("stale")))


def _sized_edges(edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """Edges with both endpoint sizes; edges with a missing endpoint drop out."""
    s = sizes.select(F.col("id").alias("src"), F.col("n_words").alias("n_src"))
    d = sizes.select(F.col("id").alias("dst"), F.col("n_words").alias("n_dst"))
    return edges.select("src", "dst").join(s, "src").join(d, "dst")


def count_larger_source_edges(vertices: DataFrame, edges: DataFrame,
                              id_col: str = "vertex_id", words_col: str = "words") -> DataFrame:
    """``(n)``: edges whose source has strictly more distinct words than its target."""
    sized = _sized_edges(edges, vertex_word_counts(vertices, id_col, words_col))
    return sized.agg(F.count_if(F.col("n_src") > F.col("n_dst")).alias("n"))


def most_popular_vertex(vertices: DataFrame, edges: DataFrame,
                        id_col: str = "vertex_id", words_col: str = "words") -> DataFrame:
    """``(id, out_degree, n_words)``: most out-edges, then most words, then smallest id.

    Only vertices present in ``vertices`` with at least one out-edge compete.
    """
    deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ranked = deg.join(vertex_word_counts(vertices, id_col, words_col), "id")
    return (ranked.orderBy(F.col("out_degree").desc(), F.col("n_words").desc(), F.col("id"))
            .limit(1)
            .select("id", "out_degree", "n_words"))


def neighbor_mean_words(vertices: DataFrame, edges: DataFrame, above: float = 250.0,
                        id_col: str = "vertex_id", words_col: str = "words") -> DataFrame:
    """``(id, mean_words)``: mean distinct-word count of each vertex's in-neighbours.

    One term per incoming edge row; sources missing from ``vertices`` add
    nothing; only means strictly above ``above`` are kept.
    """
    sizes = vertex_word_counts(vertices, id_col, words_col).select(
        F.col("id").alias("src"), "n_words")
    return (edges.select("src", "dst").join(sizes, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.avg("n_words").alias("mean_words"))
            .where(F.col("mean_words") > F.lit(above)))


def edge_word_counts(edges: DataFrame, words_col: str = "words",
                     as_text: bool = True) -> DataFrame:
    """``(word, n)``: occurrences of each word on edges, integer-halved.

    Edges are stored in both directions, so a word on ``d`` vertices that
    all link to each other scores ``d * (d - 1) / 2``.
    """
    words = tokens(words_col) if as_text else F.col(words_col)
    return (edges.select(F.explode(words).alias("word"))
            .groupBy("word")
            .agg(F.floor(F.count(F.lit(1)) / 2).cast("bigint").alias("n")))


def top_shared_words(edges: DataFrame, k: int = 10, words_col: str = "words",
                     as_text: bool = True) -> DataFrame:
    """``(word, n)``: the k largest halved edge counts, ties by word."""
    return (edge_word_counts(edges, words_col, as_text)
            .orderBy(F.col("n").desc(), F.col("word"))
            .limit(k))


def count_containing(df: DataFrame, col: str, needles=("a", "b")) -> DataFrame:
    """``(needle, n_rows, total_rows)``: rows containing each substring.

    Matching is case-sensitive and NULL contains nothing.  One aggregation
    computes every count in a single scan.
    """
    aggs = [F.count_if(F.coalesce(F.col(col).contains(n), F.lit(False))).alias(f"n{i}")
            for i, n in enumerate(needles)]
    counts = df.agg(*aggs, F.count(F.lit(1)).alias("total_rows"))
    rows = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_rows"))
                     for i, n in enumerate(needles)])
    return (counts.select(F.explode(rows).alias("r"), "total_rows")
            .select("r.needle", "r.n_rows", "total_rows"))


def word_graph_report(vertices: DataFrame, max_df: int | None = 20,
                      id_col: str = "vertex_id", words_col: str = "words") -> DataFrame:
    """One row from vertices alone: build the shared-word graph, then report
    ``(n_larger, popular_id, popular_degree, top_word, top_n)``.

    The three statistics come from one global aggregation over a tagged union
    of per-edge, per-source and per-word facts.
    """
    built = shared_word_edges(vertices, max_df, id_col, words_col)
    sizes = vertex_word_counts(vertices, id_col, words_col)
    sized = _sized_edges(built, sizes)
    per_edge = sized.select(F.lit("edge").alias("kind"),
                            (F.col("n_src") > F.col("n_dst")).alias("larger"),
                            F.lit(None).cast("bigint").alias("id"),
                            F.lit(None).cast("bigint").alias("deg"),
                            F.lit(None).cast("bigint").alias("n_words"),
                            F.lit(None).cast("string").alias("word"),
                            F.lit(None).cast("bigint").alias("n"))
    deg = built.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    per_src = deg.join(sizes, "id").select(
        F.lit("src").alias("kind"), F.lit(None).cast("boolean").alias("larger"),
        "id", "deg", "n_words",
        F.lit(None).cast("string").alias("word"), F.lit(None).cast("bigint").alias("n"))
    per_word = edge_word_counts(built, as_text=False).select(
        F.lit("word").alias("kind"), F.lit(None).cast("boolean").alias("larger"),
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("deg"),
        F.lit(None).cast("bigint").alias("n_words"), "word", "n")
    facts = per_edge.unionByName(per_src).unionByName(per_word)
    src_order = F.when(F.col("kind") == "src",
                       F.struct((-F.col("deg")).alias("a"), (-F.col("n_words")).alias("b"),
                                F.col("id").alias("c")))
    word_order = F.when(F.col("kind") == "word",
                        F.struct((-F.col("n")).alias("a"), F.col("word").alias("b")))
    best = facts.agg(
        F.count_if(F.coalesce(F.col("larger"), F.lit(False))).alias("n_larger"),
        F.min(src_order).alias("p"),
        F.min(word_order).alias("w"))
    return best.select(
        "n_larger",
        F.col("p.c").alias("popular_id"),
        F.coalesce(-F.col("p.a"), F.lit(0)).cast("bigint").alias("popular_degree"),
        F.col("w.b").alias("top_word"),
        F.coalesce(-F.col("w.a"), F.lit(0)).cast("bigint").alias("top_n"))
