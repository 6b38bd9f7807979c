"""Slices, profiles, stable sorts, global positions, sub-matrices, CSV."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import tables
from tessera.operators.ordering import with_position
from tessera.plans.college import load_college_csv
from tessera.sources.csv import write_csv


def test_profile_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,), (None,)], "x int")
    r = tables.summarize_columns(df, ["x"]).collect()[0]
    assert (r.min, r.q1, r.median, r.mean, r.q3, r.max, r.n_null) == (1.0, 1.75, 3.0, 3.75, 5.0, 8.0, 1)


def test_profile_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    r = tables.summarize_columns(df, ["x"]).collect()[0]
    assert r.min is None and r.q1 is None and r.n_null == 2


def test_quartiles_equal_sorted_values(spark):
    """Made-up groups with ties, missing values and a missing group key, spread over several ranges."""
    rng = random.Random(3)
    rows = [(g, rng.choice([None, 0.5, rng.gauss(0, 9)]), rng.randrange(4)) for g in ("a", None, "c") for _ in range(rng.randrange(40, 300))]
    found = tables.summarize_columns(spark.createDataFrame(rows, "g string, x double, y int"), ["x", "y"], ["g"]).collect()
    assert len(found) == 6
    for r in found:
        values = [row[1 + "xy".index(r.column_name)] for row in rows if row[0] == r.g]
        known = [v for v in values if v is not None]
        assert (r.q1, r.median, r.q3) == pytest.approx(tuple(np.percentile(known, [25, 50, 75])))
        assert (r.min, r.max, r.n_null) == (min(known), max(known), len(values) - len(known))


def test_profile_of_empty_table(spark):
    assert tables.summarize_columns(spark.createDataFrame([], "x int"), ["x"]).collect() == [("x", None, None, None, None, None, None, 0)]


def test_slice_positions(spark):
    df = spark.createDataFrame([(i * 3, f"r{i}") for i in range(400)], "row_no long, name string")
    got = tables.slice_rows(df, "row_no", 270, 299).orderBy("position").collect()
    assert [r.position for r in got] == list(range(270, 300))
    assert [r.row_no for r in got] == [i * 3 for i in range(269, 299)]
    short = spark.createDataFrame([(i,) for i in range(280)], "row_no long")
    assert tables.slice_rows(short, "row_no", 270, 299).count() == 11


def test_position_matches_single_partition_window(spark):
    random.seed(7)
    rows = [(i, random.choice([None, *range(10)])) for i in range(500)]
    df = spark.createDataFrame(rows, "row_no long, grad_rate int").repartition(5)
    order = [F.col("grad_rate").desc_nulls_last(), F.col("row_no").asc()]
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    for parts in (1, 3, 16):
        got = with_position(df, order, partitions=parts)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_top_k_is_stable_with_nulls_last(spark):
    df = spark.createDataFrame([(1, 90), (2, None), (3, 95), (4, 90), (5, 80)], "row_no long, grad_rate int")
    got = [(r["rank"], r.row_no) for r in tables.top_k(df, "grad_rate", "row_no", 5).collect()]
    assert got == [(1, 3), (2, 1), (3, 4), (4, 5), (5, 2)]


def test_submatrix_of_four_by_four(spark):
    cells = [(1, i, j, float(i + 4 * (j - 1))) for i in range(1, 5) for j in range(1, 5)]
    df = spark.createDataFrame(cells + cells[:3], "matrix_id long, i long, j long, value double")
    got = sorted((r.i, r.j, r.value) for r in tables.submatrix(df, [3, 4], [1, 2]).collect())
    assert got == [(1, 1, 3.0), (1, 2, 7.0), (2, 1, 4.0), (2, 2, 8.0)]


def test_csv_round_trip_keeps_text(spark):
    # Made-up sheet rows for the test: quotes, commas, padding, missing values, non-ASCII.
    rows = [(1, 'A "quoted", name ', " Yes", 10, 1.5), (2, None, "NO", None, None), (3, "Ünïcode", "Y", 7, 2.0)]
    df = spark.createDataFrame(rows, "row_no long, name string, private string, apps int, s_f_ratio double")
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, folder, single_file=True)
    back = load_college_csv(spark, folder)
    assert dict(back.dtypes) == {"row_no": "bigint", "name": "string", "private": "string", "apps": "int", "s_f_ratio": "double"}
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_column_mean_skips_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 4.0), ("b", 6.0)], "g string, time double")
    assert tables.column_mean(df, "time").first()[0] == 11 / 3
    assert sorted(map(tuple, tables.column_mean(df, "time", ["g"]).collect())) == [("a", 1.0), ("b", 5.0)]
