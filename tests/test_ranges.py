"""Bound parsing and the golden range reductions."""

import math

from pyspark.sql import functions as F

from tessera.operators import ranges


def requests(spark, rows):
    return spark.createDataFrame(rows, "bound_id long, series string, line string")


def test_bound_parsing(spark):
    # Made-up request lines for the test, covering the invalid forms.
    lines = ["50", "  12 trailing", "7\t8 9", "+7", "-5", "0", "3.5", "abc", "", None, "99999999999",
             "2147483647", "-2147483648", "2147483648", "\x0b5"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = [r.n for r in df.select("i", ranges.parse_bound(F.col("line")).alias("n")).orderBy("i").collect()]
    assert got == [50, 12, 7, 7, -5, 0, None, None, None, None, None, 2147483647, -2147483648, None, None]


def test_golden_factorial_and_series(spark):
    df = requests(spark, [(1, "factorial", "50"), (2, "leibniz", "1000000"), (3, "leibniz", "0"), (4, "factorial", "0"),
                          (5, "factorial", "171"), (6, "factorial", "200000")])
    valid, invalid = ranges.split_requests(df)
    assert invalid.count() == 0
    fact = ranges.group_product(ranges.factorial_terms(valid.where("series = 'factorial'")), ["bound_id"])
    products = {r.bound_id: r["product"] for r in fact.collect()}
    assert math.isclose(products[1], 3.0414093201713376e64, rel_tol=1e-12)
    assert 4 not in products
    assert math.isinf(products[5]) and math.isinf(products[6])
    series = valid.where("series = 'leibniz'")
    terms = ranges.expand_range(series, F.lit(0).cast("long"), keep=("bound_id",))
    est = {r.bound_id: r.estimate for r in ranges.alternating_series(terms, ["bound_id"]).collect()}
    assert math.isclose(est[2], 3.141593653588774, rel_tol=1e-12)
    assert est[3] == 4.0


def test_expansion_is_independent_of_block_size(spark):
    df = requests(spark, [(1, "leibniz", "1000"), (2, "leibniz", "-3"), (3, "leibniz", "0")])
    valid, _ = ranges.split_requests(df)
    small = ranges.expand_range(valid, F.lit(0).cast("long"), keep=("bound_id",), block=7)
    big = ranges.expand_range(valid, F.lit(0).cast("long"), keep=("bound_id",))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))
    assert small.count() == 1002


def test_invalid_lines_are_quarantined(spark, data_root, tmp_path):
    import os

    from tessera.plans import ranges as plans

    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "folded")
    folded = {r.job_key: r.value for r in plans.range_jobs_folded_job(spark, data_dir, out).collect()}
    assert set(folded) <= {"50", "1000000"}
    quarantined = spark.read.parquet(f"{out}/quarantine")
    source = spark.read.parquet(os.path.join(data_dir, "range_bounds.parquet"))
    valid, invalid = ranges.split_requests(source)
    assert quarantined.count() == invalid.count() > 0
    assert valid.count() + invalid.count() == source.count()
    assert sorted(os.listdir(out)) == ["factorial", "leibniz", "quarantine"]
