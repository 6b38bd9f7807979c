"""CSV tables with a header line and ``NA`` for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Keep text exactly: no trimming on either side, quote only where needed.
_TEXT_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a CSV folder; ``single_file`` funnels the rows into one part file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_TEXT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV with a header. Types are inferred from the values (whole
    numbers as int, decimals as double, other text as string) unless a schema
    is given. A blank first header, as spreadsheets export row names, is
    renamed ``row_name``."""
    reader = spark.read.options(**_TEXT_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if "_c0" in df.columns:
        df = df.withColumnRenamed("_c0", "row_name")
    return df
