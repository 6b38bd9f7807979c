"""A small bitmap of keys that spares rows a shuffle before a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
_PAGE = 32768


def key_bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of long column ``key``: 2 MB, whatever the number of keys."""
    place = F.pmod(F.col(key), F.lit(BITS))
    pages = keys.groupBy(F.bitmap_bucket_number(place).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    present = np.zeros(BITS // 8 + _PAGE, dtype=np.uint8)
    for row in pages.toLocalIterator():
        start = row["page"] * _PAGE // 8
        present[start : start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return present


def within(present: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False for the 64-bit ``values`` that are surely not among the keys of a bitmap."""
    at = values % BITS
    bucket, bit = _page(at)
    return (present[bucket * (_PAGE // 8) + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1


def maybe_among(column: Column | str, keys: DataFrame, key: str) -> Column:
    """False where long ``column`` is surely not among ``keys``; other rows need the join.

    With very many keys the bitmap fills up, and then more rows go through the
    join, but none is lost.
    """
    present = key_bitmap(keys, key)

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        return pd.Series(within(present, values.to_numpy()))

    return among(column)


def _page(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Page and bit of a place, as the SQL bitmap functions number them: pages from 1, and place 0 on page 0."""
    return np.where(at > 0, 1 + (at - 1) // _PAGE, 0), np.where(at > 0, (at - 1) % _PAGE, 0)
