"""Range requests: parse an upper bound, expand the range, reduce it.

A request asks for the integers ``start..n``. Large ranges are cut into
blocks of ``BLOCK`` integers first; the block rows are spread over the
cluster and only then expanded, so one huge request does not land on a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions

# First token of the line; tokens are separated by spaces, tabs, CR, LF, FF.
FIRST_TOKEN = r"^[ \t\r\n\f]*([^ \t\r\n\f]+)"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
BLOCK = 1 << 16


def parse_bound(line: Column) -> Column:
    """The upper end ``n``: a signed decimal integer within 32 bits, else null."""
    token = F.regexp_extract(F.coalesce(line, F.lit("")), FIRST_TOKEN, 1)
    n = F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("long"))
    return F.when(n.between(INT32_MIN, INT32_MAX), n)


def split_requests(requests: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``n``, invalid rows kept for quarantine)."""
    parsed = requests.withColumn("n", parse_bound(F.col(line)))
    return parsed.where(F.col("n").isNotNull()), parsed.where(F.col("n").isNull()).drop("n")


def expand_range(
    requests: DataFrame, start: Column, end: Column | None = None, block: int = BLOCK, keep=()
) -> DataFrame:
    """One row per integer ``i`` in ``start..end`` (default ``end = n``)."""
    end = F.col("n") if end is None else end
    blocks = (
        requests.select(*keep, start.alias("__lo0"), end.alias("__hi0"))
        .where(F.col("__hi0") >= F.col("__lo0"))
        .select(
            *keep,
            "__lo0",
            "__hi0",
            F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("__hi0") - F.col("__lo0")) / block).cast("long"))).alias("__b"),
        )
        .repartition(shuffle_partitions(requests.sparkSession))
    )
    lo = F.col("__lo0") + F.col("__b") * block
    hi = F.least(F.col("__hi0"), lo + (block - 1))
    return blocks.select(*keep, F.explode(F.sequence(lo, hi)).alias("i"))


def factorial_terms(requests: DataFrame, keep=("bound_id",)) -> DataFrame:
    """Integers 1..n per request."""
    return expand_range(requests, F.lit(1).cast("long"), keep=keep)


def group_product(df: DataFrame, by, col: str = "i", name: str = "product") -> DataFrame:
    """Double-precision product of ``col`` per group."""
    return df.groupBy(*by).agg(F.product(F.col(col).cast("double")).alias(name))


def leibniz_term(i: Column) -> Column:
    return F.when(i % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) / (i * 2 + 1).cast("double")


def alternating_series(df: DataFrame, by, col: str = "i", name: str = "estimate") -> DataFrame:
    """Four times the sum of (-1)^i / (2i + 1) per group."""
    return df.groupBy(*by).agg((F.sum(leibniz_term(F.col(col))) * 4).alias(name))
