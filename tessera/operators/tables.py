"""Table wrangling: positional slices, group extremes, profiles, sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.session import materialize, shuffle_partitions


def slice_rows(df: DataFrame, order_by: str, first: int, last: int, position: str = "position") -> DataFrame:
    """Rows ``first..last`` (1-based, inclusive) of the order ``order_by``.

    Planned as a take-ordered with offset: each task keeps only its ``last``
    smallest rows, so no full sort or single-partition window is needed.
    ``order_by`` must be unique.
    """
    taken = df.orderBy(F.col(order_by).asc()).offset(first - 1).limit(last - first + 1)
    w = Window.orderBy(F.col(order_by).asc())
    return taken.select(
        (F.row_number().over(w) + F.lit(first - 1)).cast("long").alias(position), *df.columns
    )


def group_min_max(df: DataFrame, by: str, col: str) -> DataFrame:
    """Highest and lowest non-null ``col`` per group; nulls form their own group."""
    return df.groupBy(by).agg(F.max(col).alias(f"max_{col}"), F.min(col).alias(f"min_{col}"))


def column_mean(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Plain mean of ``col`` (nulls skipped), overall or per group."""
    return df.groupBy(*by).agg(F.avg(F.col(col).cast("double")).alias(f"mean_{col}"))


def exact_quartiles(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Quartiles of numeric columns, by linear interpolation between order statistics.

    One row per ``group`` (a struct of the ``by`` columns and ``column_name``) with a
    value, and its quartiles in array ``q``. Distinct values are counted and dealt to
    tasks in ranges, and only running counts decide where a quartile lies. So no
    task or buffer holds all values of a column.
    """
    values = [F.struct(F.struct(*by, F.lit(c).alias("column_name")).alias("group"), F.col(c).cast("double").alias("value")) for c in cols]
    counts = df.select(F.inline(F.array(*values))).where("value IS NOT NULL").groupBy("group", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange(shuffle_partitions(df.sparkSession), "group", "value")
    ranges = materialize(ranges.withColumn("part", F.spark_partition_id()), "value-counts")

    parts = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("group", "part").agg(F.sum("n").alias("size"))
    totals = totals.withColumn("before", F.coalesce(F.sum("size").over(parts), F.lit(0)))
    totals = totals.withColumn("last", F.sum("size").over(Window.partitionBy("group")) - 1)
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("group", "part").orderBy("value"))
    placed = ranges.join(totals, ["group", "part"]).withColumn("upto", upto)

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") > place) & (F.col("upto") - F.col("n") <= place), F.col("value")))

    places = [F.col("last") * share for share in (0.25, 0.5, 0.75)]
    ends = [F.struct(value_at(F.floor(p)).alias("low"), value_at(F.ceil(p)).alias("high"), F.max(p - F.floor(p)).alias("share")) for p in places]
    found = placed.groupBy("group").agg(F.array(*ends).alias("ends"))
    between = lambda e: F.when(e["low"] == e["high"], e["low"]).otherwise(e["low"] * (1 - e["share"]) + e["high"] * e["share"])
    return found.select("group", F.transform("ends", between).alias("q"))


def summarize_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Profile of numeric columns: min, quartiles, median, mean, max, nulls.

    One row per column and group. One aggregation gives all but the quartiles,
    which ``exact_quartiles`` adds.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        missing = (F.count(F.lit(1)) - F.count(x)).alias("n_null")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.min(x).alias("min"), F.avg(x).alias("mean"), F.max(x).alias("max"), missing))
    rows = df.groupBy(*by).agg(F.array(*aggs).alias("rows")).select(*by, F.inline("rows"))
    profile = rows.withColumn("group", F.struct(*by, "column_name")).join(exact_quartiles(df, cols, by), "group", "left")
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return profile.select(*by, "column_name", "min", *quartiles[:2], "mean", quartiles[2], "max", "n_null")


def sort_rows(df: DataFrame, col: str, tiebreak: str, descending: bool = True) -> Sequence[Column]:
    """Sort keys for a stable sort on ``col`` with missing values last."""
    key = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return [key, F.col(tiebreak).asc()]


def ranked(df: DataFrame, col: str, tiebreak: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """Whole-table stable sort, as a dense 1-based ``rank`` column."""
    return with_position(df, sort_rows(df, col, tiebreak, descending), name)


def top_k(df: DataFrame, col: str, tiebreak: str, k: int, descending: bool = True, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the stable sort, with their rank."""
    keys = sort_rows(df, col, tiebreak, descending)
    return df.orderBy(*keys).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def submatrix(
    cells: DataFrame, rows: Sequence[int], cols: Sequence[int], key: Sequence[str] = ("matrix_id",)
) -> DataFrame:
    """Cells whose row is in ``rows`` and column in ``cols``, renumbered to
    their 1-based place in those lists. The index lists become ``IN`` filters
    that reach the Parquet scan; repeated cells are kept once."""
    row_list = F.array(*[F.lit(int(r)) for r in rows])
    col_list = F.array(*[F.lit(int(c)) for c in cols])
    kept = cells.where(F.col("i").isin(list(rows)) & F.col("j").isin(list(cols)))
    kept = kept.dropDuplicates([*key, "i", "j"])
    return kept.select(
        *key,
        F.array_position(row_list, F.col("i")).cast("long").alias("i"),
        F.array_position(col_list, F.col("j")).cast("long").alias("j"),
        "value",
    )
