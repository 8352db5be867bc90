"""Each query against its reference SQL, run in DuckDB over the same tables."""

import pytest

from flashframe.plans import devices, facts, lines, quality, reliability, stores, sweep, sweep_sql, wafers
from tests.oracle import data_dir, diff, spark_rows, sql_rows

MODULES = (facts, lines, devices, quality, reliability, stores, wafers)


def _pairs():
    out = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                out.append((name[:-4].lower(), getattr(m, name[:-4].lower()), getattr(m, name)))
    for name in dir(sweep_sql):
        if name.endswith("_SQL") and not name.startswith("_"):
            out.append((name[:-4].lower(), getattr(sweep, name[:-4].lower()), getattr(sweep_sql, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_query_matches_reference_sql(spark, size, name, query, sql):
    d = data_dir(size)
    got, want = spark_rows(query(spark, d)), sql_rows(sql, d)
    assert got == want, diff(got, want)
