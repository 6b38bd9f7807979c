"""Reading of documents for operators that work on whole texts in Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import bound_batches
from tessera.sources.tables import load_table


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of ``data_dir``, to be read in bounded batches."""
    bound_batches(spark)
    return load_table(spark, data_dir, "documents")
