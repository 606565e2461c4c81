"""Connected components of a link table, computed by repeated contraction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.skew import join_on_counted_key
from tessera.runtime import reliable_checkpoint

#: Links that one task contracts at once.
LINKS_A_TASK = 200_000


def _stars(batches):
    """The links ``(a, b)`` of one task as stars: from the least node of each of their
    connected parts to its other nodes."""
    links = list(batches)
    if not links:
        return
    nodes, ends = np.unique(pd.concat(links)[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        while (root != root[root]).any():
            root = root[root]
    leaf = np.flatnonzero(root != np.arange(len(nodes)))
    yield pd.DataFrame({"a": nodes[root[leaf]], "b": nodes[leaf]})


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links (a, b)``;
    ``component`` is the smallest node reachable.

    Each round first reduces the links that lie in one task to stars, so that few links
    take one round only.  Then every node moves to its least neighbour (itself
    included) and links are rewritten between the places their ends moved to.
    In every other round the order is that of a hash, which changes with the round, so
    long chains shrink by a constant factor whatever their numbering.  Rounds end in a reliable
    checkpoint; links inside one place disappear.  Null ends and self-links
    connect nothing: a node with only such links is not in the result.
    """
    pairs = (links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
             .filter("a <> b").distinct())
    pairs = reliable_checkpoint(pairs)
    places = None
    left = pairs.count()
    turn = 0
    while left:
        tasks = -(-left // LINKS_A_TASK)
        pairs = reliable_checkpoint(pairs.coalesce(tasks).mapInPandas(_stars, "a long, b long"))
        left = pairs.count()
        order = lambda end: F.xxhash64(end, F.lit(turn)) if turn % 2 else F.lit(0)
        ends = pairs.select("a", "b").union(pairs.select(F.col("b"), F.col("a")))
        ranked = F.struct(order("b").alias("h"), F.col("b").alias("v"))
        own = F.struct(order("a").alias("h"), F.col("a").alias("v"))
        moves = reliable_checkpoint(
            ends.groupBy("a").agg(F.min(ranked).alias("least"), F.count(F.lit(1)).alias("n"))
            .select("a", F.least("least", own)["v"].alias("to"), "n"))
        if places is None:
            places = moves.select(F.col("a").alias("node"), F.col("to").alias("at"))
        else:
            # A place that lost its last link stays where it is.
            sizes = places.groupBy("at").agg(F.count(F.lit(1)).alias("n"))
            onward = (sizes.join(moves.select(F.col("a").alias("at"), "to"), "at", "left")
                      .select("at", F.coalesce("to", "at").alias("next"), "n"))
            places = (join_on_counted_key(places, onward, "at", "n", places.count())
                      .select("node", F.col("next").alias("at")))
        places = reliable_checkpoint(places)
        for end in ("a", "b"):
            step = moves.select(F.col("a").alias(end), F.col("to").alias("_to"), "n")
            pairs = (join_on_counted_key(pairs, step, end, "n", left)
                     .drop(end).withColumnRenamed("_to", end))
        pairs = reliable_checkpoint(
            pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
        left = pairs.count()
        turn += 1
    if places is None:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = places.groupBy("at").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("n"))
    return (join_on_counted_key(places, named, "at", "n", places.count())
            .select("node", "component"))
