from tessera.llm import components


def test_few_links_take_one_round(spark, monkeypatch):
    steps = []
    write = components.reliable_checkpoint
    monkeypatch.setattr(components, "reliable_checkpoint", lambda df: steps.append(1) or write(df))
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    got = components.connected_components(chain.repartition(4))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(201)}
    assert len(steps) <= 5


def test_links_of_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_A_TASK", 20)
    rows = [(i, i + 1) for i in range(100)] + [(500, 500 + i) for i in range(1, 60)]
    got = components.connected_components(spark.createDataFrame(rows, "a long, b long").repartition(8))
    assert {(r.node, r.component) for r in got.collect()} == (
        {(i, 0) for i in range(101)} | {(500 + i, 500) for i in range(60)})
