"""Merkle proofs against trees built in plain Python; texts are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from tessera.llm.manifest import folded_root, merkle_proofs, row_digest, sibling_digests


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def grow(nodes):
    """Root of the nodes, and for each node the siblings of its ancestors, upwards."""
    proofs, below, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        above, covered = [], []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for k in range(len(run)):
                for leaf in below[at + k]:
                    proofs[leaf] += run[:k] + run[k + 1:]
            above.append(digest("".join(run)))
            covered.append(sum(below[at:at + 8], []))
        level, below = above, covered
    return level[0], proofs


def expected(rows):
    """(id, leaf, subroot, root, all siblings) of each row (id, part, text)."""
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0], digest("".join(map(field, row)))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = []
    for p in order:
        leaves = sorted(parts[p], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append((leaves, *grow([leaf for _, leaf in leaves])))
    root, tops = grow([subroot for _, subroot, _ in trees])
    return sorted(((i, leaf, subroot, root, "".join(proof + top)) for (leaves, subroot, proofs), top in zip(trees, tops)
                   for (i, leaf), proof in zip(leaves, proofs)), key=repr)


def proofs(spark, rows):
    table = spark.createDataFrame(rows, "id long, part string, text string")
    leaves = table.select("id", "part", row_digest(F.col("id"), F.col("part"), F.col("text")).alias("leaf"),
                          F.lit(1).alias("tree"), F.lit("x").alias("digest"), F.lit(2).alias("lo"))
    return merkle_proofs(leaves)


def test_proofs_match_trees_built_in_python(spark):
    r = random.Random(3)
    rows = [(i, r.choice(["de", "de", "de", "en", "é", "z"]), r.choice(["", "Ä b", "c" * 5000, None])) for i in range(700)]
    rows += [(i, None, "null part") for i in range(9)] + [(1, "alone", "x"), (None, "en", "no id"), (5, "en", "twice"), (5, "en", "twice")]
    r.shuffle(rows)
    got = proofs(spark, rows)
    assert {"tree", "digest", "lo"} <= set(got.columns)
    found = got.select("id", "leaf", "subroot", "root", sibling_digests(F.col("path")).alias("s"),
                       folded_root(F.col("leaf"), F.col("path")).alias("folded"),
                       folded_root(F.sha2(F.lit("forged"), 256), F.col("path")).alias("forged")).collect()
    assert sorted((tuple(x)[:5] for x in found), key=repr) == expected(rows)
    assert all(x.folded == x.root != x.forged for x in found)


def test_many_parts(spark):
    rows = [(i, f"p{i % 70}", "x") for i in range(80)]
    got = proofs(spark, rows).select("id", "leaf", "subroot", "root", sibling_digests(F.col("path"))).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_one_row_and_none(spark):
    only = proofs(spark, [(4, None, None)]).collect()
    assert [(x.leaf == x.subroot == x.root, x.path) for x in only] == [(True, [])]
    assert proofs(spark, []).count() == 0
