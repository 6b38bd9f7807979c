"""Range reductions: products and alternating series over requested ranges.

Each request names a series and an upper bound ``n`` as text. Factorial
requests cover ``1..n`` and leibniz requests ``0..n``. Lines whose bound is
not a 32-bit decimal integer go to a quarantine table instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ranges
from tessera.session import fresh_path
from tessera.sources.tables import load_table
from tessera.sources.text import write_pairs

SERIES_START = {"factorial": 1, "leibniz": 0}
# Result keys of the folded jobs: every request of a series lands on one key.
FOLDED_KEYS = {"factorial": "50", "leibniz": "1000000"}

_VALID = r"""
    SELECT bound_id, series, n, CASE series WHEN 'factorial' THEN 1 ELSE 0 END AS start
    FROM (
        SELECT bound_id, series,
               regexp_extract(coalesce(line, ''), '^[ \t\r\n\f]*([^ \t\r\n\f]+)', 1) AS token
        FROM range_bounds
    ) t, LATERAL (SELECT CASE WHEN regexp_full_match(token, '[+-]?[0-9]+')
                              THEN try_cast(token AS BIGINT) END AS n0) p,
         LATERAL (SELECT CASE WHEN n0 BETWEEN -2147483648 AND 2147483647 THEN n0 END AS n) q
    WHERE n IS NOT NULL AND series IN ('factorial', 'leibniz')
"""

RANGE_EXPAND_SQL = f"""
SELECT bound_id, series, unnest(range(start, n + 1)) AS i FROM ({_VALID}) WHERE n >= start
"""

RANGE_PRODUCT_SQL = f"""
SELECT bound_id, n,
       list_product(list_transform(range(1, n + 1), lambda x: CAST(x AS DOUBLE))) AS product
FROM ({_VALID}) WHERE series = 'factorial' AND n >= 1
"""

LEIBNIZ_SERIES_SQL = f"""
SELECT bound_id, n,
       4 * list_sum(list_transform(range(0, n + 1),
           lambda x: (CASE WHEN x % 2 = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(-1 AS DOUBLE) END) / (2 * x + 1))) AS estimate
FROM ({_VALID}) WHERE series = 'leibniz' AND n >= 0
"""

RANGE_JOBS_FOLDED_SQL = f"""
SELECT '50' AS job_key, product(CAST(i AS DOUBLE)) AS value
FROM ({RANGE_EXPAND_SQL}) WHERE series = 'factorial'
HAVING count(*) > 0
UNION ALL
SELECT '1000000' AS job_key,
       4 * sum((CASE WHEN i % 2 = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(-1 AS DOUBLE) END) / (2 * i + 1)) AS value
FROM ({RANGE_EXPAND_SQL}) WHERE series = 'leibniz'
HAVING count(*) > 0
"""


def _split(spark: SparkSession, data_dir: str, quarantine_path: str | None) -> DataFrame:
    requests = load_table(spark, data_dir, "range_bounds").select("bound_id", "series", "line")
    valid, invalid = ranges.split_requests(requests)
    if quarantine_path:
        invalid.write.parquet(quarantine_path)
    start = F.when(F.col("series") == "factorial", 1).when(F.col("series") == "leibniz", 0)
    return valid.withColumn("start", start.cast("long")).where(F.col("start").isNotNull())


def range_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per integer of every valid request's range."""
    valid = _split(spark, data_dir, None)
    return ranges.expand_range(valid, F.col("start"), keep=("bound_id", "series"))


def range_product_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    valid = _split(spark, data_dir, quarantine_path)
    fact = valid.where((F.col("series") == "factorial") & (F.col("n") >= 1)).select("bound_id", "n")
    products = ranges.group_product(ranges.factorial_terms(fact), ["bound_id"])
    return fact.join(products, "bound_id").select("bound_id", "n", "product")


def range_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """1*2*...*n in double precision for each factorial request."""
    return range_product_job(spark, data_dir, fresh_path(spark, "range_product-quarantine"))


def leibniz_series_job(spark: SparkSession, data_dir: str, quarantine_path: str) -> DataFrame:
    valid = _split(spark, data_dir, quarantine_path)
    series = valid.where((F.col("series") == "leibniz") & (F.col("n") >= 0)).select("bound_id", "n")
    terms = ranges.expand_range(series, F.lit(0).cast("long"), keep=("bound_id",))
    sums = ranges.alternating_series(terms, ["bound_id"])
    return series.join(sums, "bound_id").select("bound_id", "n", "estimate")


def leibniz_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """4 * sum of (-1)^i/(2i+1) over i = 0..n for each leibniz request."""
    return leibniz_series_job(spark, data_dir, fresh_path(spark, "leibniz_series-quarantine"))


def range_jobs_folded_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Both series folded under their constant keys; ``key TAB value`` lines
    in ``output_dir/<series>``, invalid lines in ``output_dir/quarantine``."""
    valid = _split(spark, data_dir, f"{output_dir}/quarantine")
    fact = ranges.factorial_terms(valid.where(F.col("series") == "factorial"), keep=())
    prod = ranges.group_product(fact.withColumn("job_key", F.lit(FOLDED_KEYS["factorial"])), ["job_key"], name="value")
    leib = ranges.expand_range(valid.where(F.col("series") == "leibniz"), F.col("start"), keep=())
    total = ranges.alternating_series(leib.withColumn("job_key", F.lit(FOLDED_KEYS["leibniz"])), ["job_key"], name="value")
    write_pairs(prod, f"{output_dir}/factorial", "job_key", "value")
    write_pairs(total, f"{output_dir}/leibniz", "job_key", "value")
    return prod.unionByName(total)


def range_jobs_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return range_jobs_folded_job(spark, data_dir, fresh_path(spark, "range_jobs_folded"))
