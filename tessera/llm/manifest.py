"""Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are leaves of one tree for each part of the table; the parts' roots are the
leaves of a last tree.  A node is labelled with the interval of leaf ranks that it
covers, so an ancestor is a node whose interval contains another's, and
siblings are what a parent covers beside the node itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.skew import join_on_counted_key
from tessera.operators.numbering import rank_within
from tessera.runtime import reliable_checkpoint

#: Neighbouring nodes that one parent covers.
FANOUT = 8


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of values, each written as its UTF-8 length, a colon and the
    value, or ``-`` for null, so different rows never read the same."""
    texts = [v.cast("string") for v in values]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                              for t in texts]))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its proof ``path``."""
    return F.aggregate(path, leaf, lambda own, step: _digest(F.concat(step["left"], own, step["right"])))


def sibling_digests(path: Column) -> Column:
    """All digests of a proof in a row, from the leaf's siblings to the root's children."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _is_whole(children: Column, size: Column) -> Column:
    """Whether a single child already covers its whole tree, which then grows no further."""
    return (F.size(children) == 1) & (children[0]["hi"] - children[0]["lo"] == size)


def _climb(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The levels above ``nodes (tree, size, lo, hi, digest, row)``, lowest first, for
    trees of at most ``most`` leaves: ``(tree, size, lo, hi, digest, children)``."""
    levels, width = [], FANOUT
    while not levels or width < most * FANOUT:
        child = F.struct(*[c for c in nodes.columns if c not in ("tree", "size")])
        level = (nodes.groupBy("tree", "size", F.floor(F.col("lo") / width).alias("bucket"))
                 .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                      F.array_sort(F.collect_list(child), lambda a, b: (a["lo"] - b["lo"]).cast("int"))
                      .alias("children")))
        children = F.col("children")
        joined = _digest(F.array_join(children["digest"], ""))
        level = level.select("tree", "size", "lo", "hi", "children",
                             F.when(_is_whole(children, F.col("size")), children[0]["digest"])
                             .otherwise(joined).alias("digest"))
        levels.append(reliable_checkpoint(level))
        nodes = levels[-1].select("tree", "size", "lo", "hi", "digest")
        width *= FANOUT
    return levels


def _path_below(lo: Column, hi: Column, family: Column, size: Column, path: Column) -> Column:
    """The proof of the node ``[lo, hi)`` among the ``family`` of its parent, whose proof is ``path``."""
    side = lambda outside: F.array_join(F.transform(F.filter(family, outside), lambda s: s["digest"]), "")
    step = F.struct(side(lambda s: s["hi"] <= lo).alias("left"), side(lambda s: s["lo"] >= hi).alias("right"))
    return F.when(_is_whole(family, size), path).otherwise(F.concat(F.array(step), path))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, root, path)`` of every leaf below ``levels``; ``tops (tree, top_root, top_path)``
    says what lies above each tree."""
    above = levels[-1].join(tops, "tree").withColumnsRenamed({"top_root": "root", "top_path": "path"})
    for depth in range(len(levels) - 1, 0, -1):
        bucket = F.floor(F.col("lo") / FANOUT ** (depth + 1)).alias("bucket")
        parents = above.select("tree", bucket, F.col("lo").alias("from"), F.col("hi").alias("to"),
                               F.col("children").alias("family"), "root", "path")
        inside = (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
        above = (levels[depth - 1].select("*", bucket).join(parents, ["tree", "bucket"]).filter(inside)
                 .select("tree", "size", "lo", "hi", "children", "root",
                         _path_below(F.col("lo"), F.col("hi"), F.col("family"), F.col("size"), F.col("path"))
                         .alias("path")))
    return (above.select("*", F.explode("children").alias("leaf"))
            .select("leaf.row", "root", _path_below(F.col("leaf.lo"), F.col("leaf.hi"), F.col("children"),
                                                    F.col("size"), F.col("path")).alias("path")))


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves (part, id, leaf, ...)`` with ``subroot``, ``root`` and proof ``path``.

    ``leaf`` is a row's digest.  In each ``part`` leaves stand by ``id``, nulls first and
    ties by digest, so the order of the rows doesn't matter; while a part has several
    nodes, every ``FANOUT`` neighbours become the digest of their digests.  The one that
    remains is the part's ``subroot``.  Subroots by part, null first, give ``root`` alike.
    ``path`` is an array of ``(left, right)``, the digests beside the leaf's ancestor on
    each level; ``folded_root`` computes the root from it.

    Every row is a leaf, repeated ones too.  A null part is a part, an empty table has
    no rows.  Further columns stay, but ``subroot``, ``root`` and ``path`` must be free.
    Only digests, ids and these columns are shuffled.
    """
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.struct(*leaves.columns).alias("row"), F.lit(0).alias("all"))
    placed = rank_within(rows, "all", ["tree", "row.id", "row.leaf"], "place")
    parts = reliable_checkpoint(placed.groupBy("tree").agg(F.min("place").alias("first"),
                                                           F.count(F.lit(1)).alias("size"))
                                .withColumn("rows", F.col("size")))
    total, most, trees = parts.agg(F.sum("size"), F.max("size"), F.count(F.lit(1))).first()
    at = F.col("place") - F.col("first")
    nodes = (join_on_counted_key(placed, parts, "tree", "rows", total or 0)
             .select("tree", "size", at.alias("lo"), (at + 1).alias("hi"), F.col("row.leaf").alias("digest"), "row"))
    levels = _climb(nodes, most or 0)

    subroots = levels[-1].select(F.lit(0).alias("all"), "tree", "digest")
    lo = F.col("place") - 1
    tops = (rank_within(subroots, "all", ["tree"], "place")
            .select(F.lit("").alias("tree"), F.lit(trees).cast("long").alias("size"), lo.alias("lo"), (lo + 1).alias("hi"),
                    "digest", F.struct("tree", "digest").alias("row")))
    upper = _climb(tops, trees)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    start = upper[-1].select("tree", F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root")).alias("top_root"),
                             no_steps.alias("top_path"))
    parts_above = _descend(upper, start).select(
        F.col("row.tree").alias("tree"), F.col("path").alias("top_path"),
        F.struct(F.col("row.digest").alias("subroot"), F.col("root.root").alias("root")).alias("top_root"))
    return _descend(levels, parts_above).select("row.*", "root.subroot", "root.root", "path")
