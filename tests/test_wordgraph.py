import pytest

from tessera.operators import wordgraph as wg

# Made-up word sets for the test, with a repeated word and runs of white space.
VERTICES = [(1, "ash birch  cedar\telm ash"), (2, "ash birch fir"), (3, " ash oak "), (4, "yew"),
            (5, None), (6, "   ")]


@pytest.fixture()
def vertices(spark):
    return spark.createDataFrame(VERTICES, "vertex_id bigint, words string")


def test_shared_word_edges(spark, vertices):
    got = {(r["src"], r["dst"]): r["words"] for r in wg.shared_word_edges(vertices).collect()}
    assert got == {(1, 2): ["ash", "birch"], (2, 1): ["ash", "birch"], (1, 3): ["ash"],
                   (3, 1): ["ash"], (2, 3): ["ash"], (3, 2): ["ash"]}
    capped = wg.shared_word_edges(vertices, max_df=2).collect()
    assert {(r["src"], r["dst"]) for r in capped} == {(1, 2), (2, 1)}


def test_report_from_vertices(spark, vertices):
    r = wg.word_graph_report(vertices).collect()[0]
    assert (r["n_larger"], r["popular_id"], r["popular_degree"], r["top_word"], r["top_n"]) == \
        (3, 1, 2, "ash", 3)
    empty = spark.createDataFrame([(1, "a"), (2, "b")], "vertex_id bigint, words string")
    r = wg.word_graph_report(empty).collect()[0]
    assert (r["n_larger"], r["popular_id"], r["popular_degree"], r["top_word"], r["top_n"]) == \
        (0, None, 0, None, 0)


def test_statistics_on_stored_edges(spark, vertices):
    edges = wg.shared_word_edges(vertices).selectExpr(
        "src", "dst", "array_join(words, ' ') AS words")
    assert wg.count_larger_source_edges(vertices, edges).collect()[0]["n"] == 3
    top = wg.most_popular_vertex(vertices, edges).collect()[0]
    assert (top["id"], top["out_degree"], top["n_words"]) == (1, 2, 4)
    assert [tuple(r) for r in wg.top_shared_words(edges).collect()] == [("ash", 3), ("birch", 1)]
    means = {r["id"]: r["mean_words"] for r in wg.neighbor_mean_words(vertices, edges, 0.0).collect()}
    assert means == {1: 2.5, 2: 3.0, 3: 3.5}


def test_triplets_missing_and_blank_endpoints(spark, vertices):
    edges = spark.createDataFrame([(1, 99, "ash"), (6, 5, "x  y")], "src bigint, dst bigint, words string")
    got = {(r["src"], r["dst"]): (r["words"], r["src_words"], r["dst_words"])
           for r in wg.triplets(vertices, edges).collect()}
    assert got[(1, 99)] == (["ash"], ["ash", "birch", "cedar", "elm", "ash"], None)
    assert got[(6, 5)] == (["x", "y"], [], [])


def test_count_containing(spark):
    df = spark.createDataFrame([("aa",), ("ab",), ("B",), (None,)], "value string")
    got = {r["needle"]: (r["n_rows"], r["total_rows"]) for r in wg.count_containing(df, "value").collect()}
    assert got == {"a": (2, 4), "b": (1, 4)}


def test_audit_edges(spark, vertices):
    edges = spark.createDataFrame(
        [(1, 2, "ash fir"), (1, 2, "ash  ash"), (2, 1, None), (1, 9, "elm"), (4, 4, "yew")],
        "src bigint, dst bigint, words string")
    got = {(r.src, r.dst): tuple(r)[2:] for r in wg.audit_edges(vertices, edges).collect()}
    assert got == {(1, 2): (2, True, True, ["birch"], ["fir"]), (2, 1): (1, True, True, ["ash", "birch"], []),
                   (1, 9): (1, False, False, [], ["elm"]), (4, 4): (1, True, True, [], ["yew"])}
