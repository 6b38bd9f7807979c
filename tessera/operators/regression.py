"""Ordinary least squares over a table of any length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COEFFICIENTS = "term string, estimate double, std_error double, t_value double, n bigint, r_squared double"
# Correlation matrices with a smaller share of their largest eigenvalue are singular up to rounding.
SINGULAR = 1e-12
# Residuals with a smaller share of the target's variance are rounding errors of an exact fit.
EXACT = 1e-22


def linear_regression(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Fit ``target`` by the ``predictors`` and an intercept: one row per coefficient.

    Rows with a missing or infinite value take no part. Spark adds up means, then
    the products of standardised columns, then the residuals, so only a matrix as
    wide as the predictors is solved here, and units don't affect accuracy. With
    too few rows or dependent predictors, only ``term`` and ``n`` are filled.
    """
    names = [target, *predictors]
    terms = ["intercept", *predictors]
    values = [F.col(name).cast("double") for name in names]
    finite = F.lit(True)
    for value in values:
        finite = finite & (F.abs(value) < float("inf"))
    rows = df.where(finite).select(*(value.alias(f"x{i}") for i, value in enumerate(values)))
    columns = [F.col(name) for name in rows.columns]

    n, *moments = rows.agg(F.count(F.lit(1)), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
    spark = df.sparkSession
    unsolved = spark.createDataFrame([(term, None, None, None, n, None) for term in terms], COEFFICIENTS)
    if n <= len(terms):
        return unsolved
    mean, spread = np.array(moments).reshape(2, -1)
    if not spread[1:].all():
        return unsolved
    scale = np.where(spread > 0, spread, 1.0)
    standard = [(column - float(m)) / float(s) for column, m, s in zip(columns, mean, scale)]
    upper = np.triu_indices(len(names))
    products = rows.agg(*(F.avg(standard[i] * standard[j]) for i, j in zip(*upper))).first()
    matrix = np.zeros((len(names), len(names)))
    matrix[upper] = products
    matrix.T[upper] = products
    eigenvalues = np.linalg.eigvalsh(matrix[1:, 1:])
    if eigenvalues[0] < SINGULAR * eigenvalues[-1]:
        return unsolved

    inverse = np.linalg.inv(matrix[1:, 1:])
    effects = inverse @ matrix[1:, 0]
    fitted = sum((float(e) * x for e, x in zip(effects, standard[1:])), F.lit(0.0))
    unexplained = rows.agg(F.avg((standard[0] - fitted) ** 2)).first()[0]
    unexplained = unexplained if unexplained > EXACT else 0.0
    slopes = effects * scale[0] / scale[1:]
    ratio = mean[1:] / scale[1:]
    variance = unexplained * scale[0] ** 2 / (n - len(terms))
    errors = np.sqrt(variance * np.append(1 + ratio @ inverse @ ratio, np.diag(inverse) / scale[1:] ** 2))
    estimates = np.append(mean[0] - slopes @ mean[1:], slopes)
    explained = float(1 - unexplained) if spread[0] > 0 else None
    solved = [
        (term, float(b), float(e), float(b / e) if e > 0 else None, n, explained) for term, b, e in zip(terms, estimates, errors)
    ]
    return spark.createDataFrame(solved, COEFFICIENTS)
