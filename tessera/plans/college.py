"""College statistics sheet: slices, tuition ranges, graduation-rate rankings.

Sheet order is ``row_no`` ascending; a row's position is its 1-based place in
that order. Rows that copy another row's values remain separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import tables
from tessera.operators.regression import linear_regression
from tessera.sources.csv import read_csv
from tessera.sources.tables import load_table

SLICE_FIRST, SLICE_LAST = 270, 299
TOP_K = 9
HIGH_GRAD_RATE = 80
NUMERIC_COLUMNS = [
    "apps", "accept", "enroll", "top10perc", "outstate", "room_board",
    "books", "phd", "s_f_ratio", "expend", "grad_rate",
]
REGRESSION_COLUMNS = [
    "apps", "accept", "enroll", "top10perc", "outstate", "room_board",
    "books", "phd", "s_f_ratio", "expend", "private",
]

_SLICE = f"""
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS position, * FROM colleges
    ) WHERE position BETWEEN {SLICE_FIRST} AND {SLICE_LAST}
"""

COLLEGE_SLICE_SQL = f"""
SELECT position, row_no, name, private, apps, accept, enroll, top10perc, outstate,
       room_board, books, phd, s_f_ratio, expend, grad_rate
FROM ({_SLICE})
"""

COLLEGE_SLICE_OUTSTATE_RANGE_SQL = f"""
SELECT private, max(outstate) AS max_outstate, min(outstate) AS min_outstate
FROM ({_SLICE}) GROUP BY private
"""

COLLEGE_OUTSTATE_RANGE_SQL = """
SELECT private, max(outstate) AS max_outstate, min(outstate) AS min_outstate
FROM colleges GROUP BY private
"""

COLLEGE_TOP_GRAD_RATE_SQL = f"""
SELECT rank, row_no, name, grad_rate FROM (
    SELECT CAST(row_number() OVER (ORDER BY grad_rate DESC NULLS LAST, row_no) AS BIGINT) AS rank,
           row_no, name, grad_rate
    FROM ({_SLICE})
) WHERE rank <= {TOP_K}
"""

COLLEGE_GRAD_RATE_AT_LEAST_80_SQL = f"""
SELECT row_no, name, grad_rate,
       CAST(row_number() OVER (ORDER BY grad_rate DESC, row_no) AS BIGINT) AS rank
FROM ({_SLICE}) WHERE grad_rate >= {HIGH_GRAD_RATE}
"""

COLLEGE_SORTED_SQL = """
SELECT row_no, name, grad_rate,
       CAST(row_number() OVER (ORDER BY grad_rate DESC NULLS LAST, row_no) AS BIGINT) AS rank
FROM colleges
"""

COLLEGE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min,
       CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median,
       CAST(avg({c}) AS DOUBLE) AS mean, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3,
       CAST(max({c}) AS DOUBLE) AS max, CAST(count(*) - count({c}) AS BIGINT) AS n_null
FROM colleges"""
    for c in NUMERIC_COLUMNS
)


def _colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "colleges")


def sheet_slice(sheet: DataFrame) -> DataFrame:
    return tables.slice_rows(sheet, "row_no", SLICE_FIRST, SLICE_LAST)


def college_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 270 to 299 of the sheet, with their position."""
    return sheet_slice(_colleges(spark, data_dir))


def college_slice_outstate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest out-of-state tuition per private flag, within the slice."""
    return tables.group_min_max(sheet_slice(_colleges(spark, data_dir)), "private", "outstate")


def college_outstate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest out-of-state tuition per private flag, whole sheet."""
    return tables.group_min_max(_colleges(spark, data_dir), "private", "outstate")


def college_top_grad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine slice rows with the highest graduation rate (stable, nulls last)."""
    part = sheet_slice(_colleges(spark, data_dir)).select("row_no", "name", "grad_rate")
    return tables.top_k(part, "grad_rate", "row_no", TOP_K).select("rank", "row_no", "name", "grad_rate")


def college_grad_rate_at_least_80(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows with a graduation rate of at least 80, highest first."""
    part = sheet_slice(_colleges(spark, data_dir)).where(F.col("grad_rate") >= HIGH_GRAD_RATE)
    part = part.select("row_no", "name", "grad_rate")
    return tables.top_k(part, "grad_rate", "row_no", SLICE_LAST - SLICE_FIRST + 1)


def college_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sheet by graduation rate, highest first, missing last, ties in sheet order."""
    sheet = _colleges(spark, data_dir).select("row_no", "name", "grad_rate")
    return tables.ranked(sheet, "grad_rate", "row_no")


def college_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, median, mean, max and missing count of each numeric column."""
    return tables.summarize_columns(_colleges(spark, data_dir), NUMERIC_COLUMNS)


def grad_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear regression of the graduation rate on all other figures and the private flag."""
    flag = F.lower(F.trim("private"))
    private = F.when(flag.isin("yes", "y"), 1).when(flag.isin("no", "n"), 0)
    others = [name for name in REGRESSION_COLUMNS if name != "private"]
    sheet = _colleges(spark, data_dir).select("grad_rate", *others, private.alias("private"))
    return linear_regression(sheet, "grad_rate", REGRESSION_COLUMNS)


def load_college_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a college sheet saved as CSV (header, ``NA`` for missing, types
    inferred from the values), with ``row_no`` widened to bigint."""
    sheet = read_csv(spark, path)
    return sheet.withColumn("row_no", F.col("row_no").cast("long"))
