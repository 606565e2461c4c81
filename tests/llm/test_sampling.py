from tessera.llm.sampling import hashed_sample


def test_sample_size(spark):
    rows = spark.range(10_000)
    chosen = [r.id for r in hashed_sample(rows, 1000, "id").collect()]
    assert 850 < len(chosen) < 1150 and len(set(chosen)) == len(chosen)
    assert sorted(chosen) == sorted(r.id for r in hashed_sample(rows.repartition(7), 1000, "id").collect())
    assert hashed_sample(rows, 10_000, "id").count() == 10_000
    assert hashed_sample(rows.limit(0), 10, "id").count() == 0


def test_one_key_on_most_rows_stays_bounded(spark):
    rows = spark.range(1000).selectExpr("cast(null as long) as id")
    assert hashed_sample(rows, 10, "id").count() <= 20
