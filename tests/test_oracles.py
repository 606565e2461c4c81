"""Jobs compared with the DuckDB SQL that states their results, at sf0.01."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tessera.plans import clicks


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            c.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return c


def test_naive_bayes_fit_equals_sql_within_rounding(spark, sf001, con):
    got = {(r["label"], r["feature"]): r for r in clicks.gaussian_naive_bayes_fit(spark, sf001).collect()}
    want = con.execute(clicks.GAUSSIAN_NAIVE_BAYES_FIT_SQL).fetchall()
    assert len(got) == len(want)
    for label, feature, prior, mean, variance in want:
        r = got[(label, feature)]
        assert math.isclose(r["prior"], prior, rel_tol=1e-12)
        assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["variance"], variance, rel_tol=1e-9)
