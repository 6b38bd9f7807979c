"""Least squares against a dense solver, on small made-up rows."""

import numpy as np
import pytest

from tessera.operators.regression import linear_regression
from tessera.plans import college


def fit(spark, rows, names):
    found = linear_regression(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)), names[0], names[1:])
    return {r.term: r for r in found.collect()}


def test_coefficients_equal_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2)) * [1000, 0.01] + [1e6, 3]
    y = 5 + x @ [0.002, -40] + rng.normal(size=300)
    rows = np.column_stack([y, x]).tolist()
    # Made-up rows with a missing or infinite value, which take no part.
    found = fit(spark, [*rows, [None, 1.0, 1.0], [1.0, float("nan"), 1.0], [1.0, 1.0, float("inf")]], ["y", "a", "b"])
    design = np.column_stack([np.ones(300), x])
    b = np.linalg.lstsq(design, y, rcond=None)[0]
    left = ((y - design @ b) ** 2).sum()
    errors = np.sqrt(left / 297 * np.diag(np.linalg.inv(design.T @ design)))
    for i, term in enumerate(["intercept", "a", "b"]):
        row = found[term]
        assert (row.estimate, row.std_error, row.t_value) == pytest.approx((b[i], errors[i], b[i] / errors[i]), rel=1e-6)
        assert row.n == 300 and row.r_squared == pytest.approx(1 - left / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("rows", [
    [],
    [[1.0, 2.0, 3.0]] * 3,
    [[float(i % 7), float(i), 2.0 * i + 1] for i in range(50)],
    [[float(i % 7), float(i), 4.0] for i in range(50)],
], ids=["empty", "too few", "dependent", "constant"])
def test_unsolvable_tables_give_only_the_count(spark, rows):
    found = fit(spark, rows, ["y", "a", "b"])
    assert {tuple(r)[1:] for r in found.values()} == {(None, None, None, len(rows), None)} and len(found) == 3


def test_exact_fits_and_constant_targets_have_no_ratio(spark):
    exact = fit(spark, [[3.0 * i + 1, float(i)] for i in range(30)], ["y", "a"])
    assert exact["a"].estimate == pytest.approx(3) and exact["a"].std_error == 0 and exact["a"].t_value is None and exact["a"].r_squared == 1
    flat = fit(spark, [[4.0, float(i)] for i in range(30)], ["y", "a"])
    assert flat["intercept"].estimate == 4 and flat["a"].t_value is None and flat["a"].r_squared is None


def test_college_rates_equal_a_dense_solution(spark, data_root):
    found = {r.term: r for r in college.grad_rate_regression(spark, f"{data_root}/odd").collect()}
    sheet = spark.read.parquet(f"{data_root}/odd/colleges.parquet").toPandas()
    sheet["private"] = sheet.private.str.strip(" ").str.lower().map({"yes": 1, "y": 1, "no": 0, "n": 0})
    sheet = sheet[["grad_rate", *college.REGRESSION_COLUMNS]].astype(float).dropna()
    design = np.column_stack([np.ones(len(sheet)), sheet[college.REGRESSION_COLUMNS]])
    expected = np.linalg.lstsq(design, sheet.grad_rate, rcond=None)[0]
    assert [found[t].estimate for t in ["intercept", *college.REGRESSION_COLUMNS]] == pytest.approx(expected, rel=1e-6)
    assert found["apps"].n == len(sheet)
