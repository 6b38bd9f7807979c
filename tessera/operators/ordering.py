"""Global ordering without funnelling rows through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single partition. ``with_position`` instead range-partitions the rows on the
sort keys, numbers them inside each partition, and adds the row count of all
earlier partitions. The partitioned rows are written once and read for both
steps, since the range boundaries come from a sample and could differ if they
were drawn again. The offset table has one row per partition, so it is
bounded by the partition count and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize, shuffle_partitions

_PID = "__part"
_MID = "__mono"


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of every row in ``order`` as column ``name``.

    ``order`` must be a total order (end it with a unique key); ties would
    otherwise be numbered in an arbitrary but valid way. The rows come in no
    order; sort them by ``name`` before writing files that are read in order.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    ranged = materialize(ranged, "positions")
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's place within the partition in the lower 33 bits.
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__offset") + local + 1)
        .drop(_PID, _MID, "__offset")
    )
