import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.joins import spread_join


@pytest.fixture
def shuffled_joins(spark):
    """Joins that shuffle as large tables do, with nothing re-planned at run time."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(spark, how):
    rows = spark.createDataFrame([(1, k) for k in range(50)] + [(2, 1), (2, 1), (3, 7), (None, 4)], "k bigint, v bigint")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c"), (None, "d")], "k bigint, name string")
    got = spread_join(rows, lookup, "k", by="v", how=how)
    want = rows.join(lookup, "k", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_edges_of_a_hub_are_joined_by_many_tasks(spark, shuffled_joins):
    # One source holds half of all edges.
    edges = (spark.range(8000).select(F.when(F.col("id") < 4000, F.lit(-1)).otherwise(F.col("id")).alias("src"),
                                      F.col("id").alias("dst")))
    weights = graph.transition_weights(edges)
    hub = weights.filter("src = -1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in hub) == 4000
    assert max(r["count"] for r in hub) < 1000
