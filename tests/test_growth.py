"""The growth model against numpy's least squares, and pages whose rows don't determine it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flashframe.plans.growth import fbc_growth_model
from flashframe.sources.tables import read_table
from tests.oracle import data_dir

COEFFICIENTS = ["intercept", "b_wecyc", "b_dr", "b_wl"]


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_fit_equals_numpy(spark, size):
    facts = read_table(spark, data_dir(size), "fbc_facts").toPandas().dropna(subset=["Page", "WL", "FBC"])
    facts["Page"] = facts["Page"].str.strip().str.capitalize()
    got = {r.Page: r for r in fbc_growth_model(spark, data_dir(size)).collect()}
    assert set(got) == set(facts["Page"]) and len(got) > 1
    for page, rows in facts.groupby("Page"):
        x = np.column_stack([np.ones(len(rows)), rows[["WECyc", "DR", "WL"]].to_numpy(float)])
        y = rows["FBC"].to_numpy(float)
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        errors = y - x @ want
        r = got[page]
        assert r.n == len(rows)
        np.testing.assert_allclose([r[c] for c in COEFFICIENTS], want, rtol=1e-7, atol=1e-9)
        np.testing.assert_allclose([r.rmse, r.r2], [(errors**2).mean() ** 0.5, 1 - (errors**2).sum() / ((y - y.mean()) ** 2).sum()])


def test_undetermined_constant_and_exact_fits(spark, scratch):
    rows = [("Lower", 100, d, d % 3, 5 + d) for d in range(9)]  # one wear level: no slope for it
    rows += [(" upper ", w, d, wl, 7) for w in (1, 2) for d in (1, 2) for wl in (1, 4)]
    rows += [("Top", w, d, wl, 1 + 2 * w + 3 * d + 4 * wl) for w in (1, 2) for d in (1, 2) for wl in (1, 4)]
    rows += [("Top", 1, 1, None, 9), ("Top", 1, 1, 1, None), ("other", 1, 1, 1, 1), (None, 1, 1, 1, 1)]
    schema = "Page string, WECyc long, DR long, WL long, FBC long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/fbc_facts.parquet")
    got = {r.Page: tuple(r)[1:] for r in fbc_growth_model(spark, scratch).collect()}
    assert got == {
        "Lower": (9, None, None, None, None, None, None),
        "Upper": (8, 7.0, 0.0, 0.0, 0.0, 0.0, None),
        "Top": (8, 1.0, 2.0, 3.0, 4.0, 0.0, 1.0),
    }
    empty = f"{scratch}/empty"
    spark.createDataFrame(rows, schema).where(F.lit(False)).write.parquet(f"{empty}/fbc_facts.parquet")
    assert fbc_growth_model(spark, empty).count() == 0
