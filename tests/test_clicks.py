import pytest
from pyspark.sql import functions as F

from tessera.operators import clicks, examples


def one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "click_id bigint, c1 string")


def test_dictionary_and_encoding(spark):
    df = one_col(spark, ["b", "b", "a", "c", None, ""])
    d = {r["value"]: r["code"] for r in clicks.build_dictionary(df, ["c1"]).collect()}
    assert d == {"a": 0, "b": 1, "c": 2}
    test = one_col(spark, ["a", None, "z", "c"])
    codes = [r["c1"] for r in clicks.encode_categories(test, clicks.build_dictionary(df, ["c1"]),
                                                       cols=["c1"]).orderBy("click_id").collect()]
    assert codes == [0, 99999, 99999, 2]


def test_encoding_needs_no_memory_for_rows_of_other_tasks(spark):
    df = one_col(spark, ["b", "a", "b", None])
    coded = clicks.encode_categories(df, clicks.build_dictionary(df, ["c1"]), cols=["c1"])
    plan = coded._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the result down to the tables.
    assert plan.rindex("HashAggregate(keys=[click_id") < plan.index("Exchange hashpartitioning(click_id")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r["c1"] for r in coded.orderBy("click_id").collect()] == [1, 0, 1, 99999]


def test_frequency_index_and_one_hot(spark):
    df = one_col(spark, ["b", "b", "a", "c", None])
    idx = {r["value"]: (r["n"], r["index"]) for r in clicks.frequency_index(df, ["c1"]).collect()}
    assert idx == {"b": (2, 0), "NA": (1, 1), "a": (1, 2), "c": (1, 3)}
    oh = {r["click_id"]: (r["size"], r["active"])
          for r in clicks.one_hot(df, clicks.frequency_index(df, ["c1"]), cols=["c1"]).collect()}
    assert oh[0] == (3, 0) and oh[3] == (3, None)


def test_integer_text_rules(spark):
    df = spark.createDataFrame([(1, " 12 ", "NA"), (2, "-3", ""), (3, "+4", None), (4, "1.5", "99999")],
                               "click_id bigint, i1 string, i2 string")
    cast = {r["click_id"]: (r["i1"], r["i2"]) for r in clicks.cast_numeric(df, ["i1", "i2"]).collect()}
    assert cast == {1: (12.0, None), 2: (-3.0, None), 3: (4.0, None), 4: (None, 99999.0)}
    filled = {r["click_id"]: (r["i1"], r["i2"]) for r in clicks.fill_numeric(df, ["i1", "i2"]).collect()}
    assert filled[1] == (12, 99999) and filled[4] == (99999, 99999)
    kept = {r["click_id"] for r in clicks.drop_incomplete(df, ["i1"]).collect()}
    assert kept == {1, 2, 3}


def test_random_split_is_a_function_of_the_id(spark):
    df = spark.range(20000).withColumnRenamed("id", "click_id")
    a = clicks.random_split(df.repartition(7)).collect()
    b = clicks.random_split(df.repartition(3)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert abs(share - 0.5) < 0.01


def test_impute_mean(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0], 0), (2, [3.0, 999.0], 1), (3, [999.0, 999.0], 1)],
                               "sample_id bigint, features array<double>, label int")
    got = {r["sample_id"]: r["features"] for r in examples.impute_mean(df, 2).collect()}
    assert got == {1: [1.0, 5.0], 2: [3.0, 5.0], 3: [2.0, 5.0]}


def test_dense_line_parsing_with_odd_lines(spark):
    good = "[" + ", ".join(["1.0"] * 21) + ", 1]"
    lines = [(1, good + "  "), (2, good.replace(", ", ",")), (3, ""), (4, good[:-3] + "]"),
             (5, good[:-1]), (6, "[1.0,abc," + ",".join(["1.0"] * 20) + "]")]
    df = spark.createDataFrame(lines, "sample_id bigint, line string")
    parsed, rejected = examples.parse_dense_lines(df)
    assert {r["sample_id"] for r in parsed.collect()} == {1, 2}
    assert {r["sample_id"] for r in rejected.collect()} == {3, 4, 5, 6}


def test_sparse_vectors(spark):
    df = spark.createDataFrame([(1, [0, 3, 9], [1.0, 2.0, 5.0]), (2, [1], [])],
                               "example_id bigint, index array<bigint>, value array<float>")
    got = {r["example_id"]: r["features"] for r in examples.to_vector(df, 5).collect()}
    assert got[2] is None
    assert got[1].size == 5 and list(got[1].indices) == [0, 3] and list(got[1].values) == [1.0, 2.0]
    dense = {r["example_id"]: r["features"] for r in examples.to_dense(df, 4).collect()}
    assert dense == {1: [1.0, 0.0, 0.0, 2.0], 2: None}


def test_coding_takes_more_tasks_for_more_rows(spark):
    rows = spark.range(500_000).select(F.col("id").alias("click_id"), (F.col("id") % 7).cast("string").alias("c1"))
    dictionary = spark.createDataFrame([("c1", "3", 0)], "feature string, value string, code int")
    coded = clicks.encode_categories(rows, dictionary, cols=["c1"])
    tasks = coded.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 5 and sum(t["count"] for t in tasks) == 500_000
