import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import linalg
from tessera.operators.numbering import number_within, rank_within, running_total


def test_product_and_trace(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0), (1, 1, 4.0)],
                              "i bigint, j bigint, v double")
    a = linalg.entries(a)
    got = {(r["i"], r["j"]): r["v"] for r in linalg.matmul(a, a).collect()}
    assert got == {(0, 0): 7.0, (0, 1): 10.0, (1, 0): 15.0, (1, 1): 22.0}
    assert linalg.trace_of_product(a).collect()[0]["trace"] == 29.0
    empty = a.where(F.lit(False))
    assert linalg.trace_of_product(empty).collect()[0]["trace"] == 0.0


def test_numbering_matches_single_window(spark):
    rnd = random.Random(3)
    rows = [(k, rnd.choice("xyz"), rnd.random(), rnd.randint(0, 5)) for k in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, g string, u double, v bigint")
    want = {r["id"]: r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("u", "id"))).collect()}
    got = {r["id"]: r["rn"] for r in number_within(df, ["g"], "u", "id", buckets=16).collect()}
    assert got == want
    got = {r["id"]: r["rn"] for r in rank_within(df, "g", ["u", "id"], "rn", parts=5).collect()}
    assert got == want
    run = {r["id"]: (r["pos"], r["running"]) for r in running_total(df, ["u", "id"], "v", parts=5).collect()}
    ordered = sorted(rows, key=lambda t: (t[2], t[0]))
    total = 0
    for pos, (k, _, _, v) in enumerate(ordered, 1):
        total += v
        assert run[k] == (pos, total)


def test_random_matrix_is_repeatable(spark):
    a = linalg.random_matrix(spark, 30, seed=7, partitions=3)
    b = linalg.random_matrix(spark, 30, seed=7, partitions=5)
    assert sorted(a.collect()) == sorted(b.collect())
    vals = [r["v"] for r in a.collect()]
    assert len(vals) == 900 and all(0.0 <= v < 1.0 for v in vals)
    assert abs(sum(vals) / 900 - 0.5) < 0.05
    tr = linalg.trace_of_product(a).collect()[0]["trace"]
    sq = linalg.matmul(a, a).where("i = j").agg(F.sum("v")).collect()[0][0]
    assert abs(tr - sq) < 1e-9
