"""Gapless row numbers within groups, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

_BLOCK_BITS = 12


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (null is a group too).

    The rows are written once with their place in the input, in blocks of at
    most 4096 rows. Each block is numbered on its own and then shifted by the
    rows of the same group in earlier blocks. So a group of any size spreads
    over many tasks, and a lost executor can't change a number.
    """
    placed = materialize(df.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("__block", F.shiftright("__row", _BLOCK_BITS)).withColumn("__group", F.hash(group))
    earlier = Window.partitionBy("__group", group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy("__group", group, "__block")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__shift", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .select(F.col("__group").alias("__g"), F.col(group).alias("__value"), F.col("__block").alias("__b"), "__shift")
    )
    inside = Window.partitionBy("__block", "__group", group).orderBy("__row")
    numbered = placed.withColumn("__place", F.row_number().over(inside) - 1)
    same = (
        (F.col("__block") == F.col("__b"))
        & (F.col("__group") == F.col("__g"))
        & F.col(group).eqNullSafe(F.col("__value"))
    )
    return (
        numbered.join(shifts, same)
        .withColumn(name, F.col("__shift") + F.col("__place"))
        .drop("__row", "__block", "__group", "__place", "__g", "__value", "__b", "__shift")
    )
