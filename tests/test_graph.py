import pytest

from tessera.operators import graph

EDGES = [(3, 1), (3, 2), (4, 3), (6, 4), (5, 4)]


def ranks(spark, edges, rounds, mode, split_rows=graph.DEFAULT_SPLIT_ROWS, types="src bigint, dst bigint"):
    df = spark.createDataFrame(edges, types)
    out = graph.pagerank(df, rounds, mode=mode, split_rows=split_rows)
    return {r["id"]: r["rank"] for r in out.collect()}


@pytest.mark.parametrize("rounds,expected", [
    (1, {1: 0.575, 2: 0.575, 3: 1.0, 4: 1.85, 5: 0.15, 6: 0.15}),
    (10, {1: 0.36005625, 2: 0.36005625, 3: 0.49425, 4: 0.405, 5: 0.15, 6: 0.15}),
])
def test_all_mode_matches_stored_result(spark, rounds, expected):
    got = ranks(spark, EDGES, rounds, "all")
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


@pytest.mark.parametrize("rounds,expected", [
    (1, {1: 0.575, 2: 0.575, 3: 1.0, 4: 1.85}),
    (2, {1: 0.575, 2: 0.575, 3: 1.7225}),
    (3, {1: 0.8820625, 2: 0.8820625}),
    (4, {}),
])
def test_reached_mode_drops_unreached(spark, rounds, expected):
    got = ranks(spark, EDGES, rounds, "reached")
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_reset_mode(spark):
    one = ranks(spark, EDGES, 1, "reset")
    assert one[1] == pytest.approx(0.21375) and one[3] == pytest.approx(0.2775)
    assert one[4] == pytest.approx(0.405) and one[6] == pytest.approx(0.15)
    twenty = ranks(spark, EDGES, 20, "reset")
    assert twenty[1] == pytest.approx(0.36005625) and twenty[3] == pytest.approx(0.49425)


def brute_force(edges, rounds, start=1.0):
    verts = {v for e in edges for v in e}
    deg = {}
    for s, _ in edges:
        deg[s] = deg.get(s, 0) + 1
    r = {v: start for v in verts}
    for _ in range(rounds):
        acc = {v: 0.0 for v in verts}
        for s, d in edges:
            acc[d] += r[s] / deg[s]
        r = {v: 0.15 + 0.85 * acc[v] for v in verts}
    return r


def test_salted_hub_equals_brute_force(spark):
    # A hub with many targets, a cycle, a self-loop and a repeated edge;
    # split_rows=3 forces the hub's edges into several salt buckets.
    edges = [(1, k) for k in range(2, 30)] + [(2, 1), (3, 3), (4, 5), (4, 5), (5, 4), (29, 2)]
    want = brute_force(edges, 10)
    for split in (3, graph.DEFAULT_SPLIT_ROWS):
        got = ranks(spark, edges, 10, "all", split_rows=split)
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_string_ids_and_empty_input(spark):
    got = ranks(spark, [("a", "b"), ("b", "a"), ("b", "c")], 3, "all",
                types="src string, dst string")
    want = brute_force([("a", "b"), ("b", "a"), ("b", "c")], 3)
    assert got == pytest.approx(want)
    assert ranks(spark, [], 5, "all") == {}


def test_degrees_adjacency_weights(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (3, 3)], "src bigint, dst bigint")
    deg = {r["id"]: (r["out_degree"], r["distinct_targets"]) for r in graph.out_degrees(df).collect()}
    assert deg == {1: (3, 2), 2: (0, 0), 3: (1, 1)}
    adj = {r["src"]: r["neighbors"] for r in graph.adjacency(df).collect()}
    assert adj == {1: [2, 3], 3: [3]}
    w = {(r["src"], r["dst"]): r["weight"] for r in graph.transition_weights(df).collect()}
    assert w == {(1, 2): 0.5, (1, 3): 0.5, (3, 3): 1.0}
    ins = {r["id"]: (r["n_in"], r["n_sources"], r["in_weight"]) for r in graph.in_link_summary(df).collect()}
    assert ins[2] == (2, 1, pytest.approx(2 / 3)) and ins[3] == (2, 2, pytest.approx(1 / 3 + 1))


def test_rank_lines_round_trip(spark):
    ranks_df = spark.createDataFrame([(1, 0.36005625), (7, 0.15), (12, 1 / 3)], "id bigint, rank double")
    back = graph.parse_rank_lines(graph.rank_lines(ranks_df))
    assert sorted(back.collect()) == sorted(ranks_df.collect())


def test_top_ranked_orders_ties_by_id(spark):
    df = spark.createDataFrame([(5, 0.5), (3, 0.5), (9, 0.9), (1, 0.1)], "id bigint, rank double")
    got = [(r["position"], r["id"]) for r in graph.top_ranked(df, 3).collect()]
    assert got == [(1, 9), (2, 3), (3, 5)]


def test_aggregate_neighbors(spark):
    from pyspark.sql import functions as F
    v = spark.createDataFrame([(1, 4), (2, 3), (3, 2)], "id bigint, size int")
    e = spark.createDataFrame([(2, 1), (3, 1), (1, 2), (1, 3), (2, 3), (9, 3)], "src bigint, dst bigint")
    got = {r["id"]: r["result"] for r in graph.aggregate_neighbors(v, e, F.col("size"), F.avg).collect()}
    assert got == {1: 2.5, 2: 4.0, 3: 3.5}
