"""Comparable rows of Spark and DuckDB results."""

import glob
import math
import os

import duckdb


def norm(v):
    """Hashable, rounding-tolerant form of a result value."""
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return str(v)
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)
