"""Bounded-memory summaries computed per partition and merged on Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merge_counters(summary: pd.Series, counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries merge: add the counters, then subtract the (capacity+1)-th
    largest value from all of them and keep the positive ones."""
    merged = summary.add(counts, fill_value=0)
    if len(merged) > capacity:
        cut = merged.nlargest(capacity + 1).iloc[-1]
        merged = merged - cut
        merged = merged[merged > 0]
    return merged


def heavy_hitters(df: DataFrame, key: str, capacity: int, name: str = "count") -> DataFrame:
    """Approximate counts of the frequent values of ``key``.

    Each partition keeps at most ``capacity`` counters (Misra-Gries), so
    memory per task is bounded whatever the number of distinct keys. The
    per-partition summaries are then summed per key on Spark. Every estimate
    is at most the true count and short of it by at most N/(capacity+1),
    N being the number of rows; every key with more than N/(capacity+1) rows
    is present.
    """
    key_type = df.schema[key].dataType.simpleString()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            summary = _merge_counters(summary, counts, capacity)
        yield pd.DataFrame({key: summary.index.astype(object), name: summary.values.astype("int64")})

    partial = df.select(key).mapInPandas(summarize, f"{key} {key_type}, {name} long")
    return partial.groupBy(key).agg(F.sum(name).alias(name))
