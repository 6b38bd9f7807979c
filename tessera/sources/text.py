"""Plain-text line sources and sinks.

Sinks write to a new folder and fail when it already exists, so a rerun can
never silently mix old and new part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` row per line of a text file or folder of text files."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """Write one text line per row, in the frame's partition order."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_pairs(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """Write ``key TAB value`` lines."""
    write_lines(df, path, F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")), mode)


def read_counts(spark: SparkSession, path: str, key: str = "ip", count: str = "hits") -> DataFrame:
    """Read ``count<whitespace>key`` lines; any other line fails the job.

    The line is split on single whitespace characters: the first piece must
    be an integer and the second a non-empty key.
    """
    parts = F.split(F.col("line"), r"[ \t\n\x0B\f\r]")
    ok = (
        (F.size(parts) == 2)
        & F.element_at(parts, 1).rlike(r"^[+-]?[0-9]+$")
        & (F.element_at(parts, 2) != "")
    )
    fail = F.raise_error(F.concat(F.lit("malformed count line: "), F.col("line")))
    return read_lines(spark, path).select(
        F.when(ok, F.element_at(parts, 2)).otherwise(fail).alias(key),
        F.when(ok, F.element_at(parts, 1).cast("long")).otherwise(fail).alias(count),
    )
