"""Shards by jump consistent hashing: a stable key finds its shard without a table.

Adding a shard moves only the rows that the new shard receives. The hash walks
from shard to shard in random jumps that depend on the key alone, and stops
before the jump that would pass the last shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.numbering import number_within
from tessera.sources.tables import load_table

SHARDS = 8


def jump_shard(key: str, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of column ``key``; a null key has a fixed shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), at), 11) + 1) * F.lit(2.0**-53)
        landing = F.floor((at + 1) / draw)
        return F.when(landing < shards, landing.cast("int")).otherwise(at)

    # Every jump goes up by at least one, and a refused jump is refused again.
    jumps = F.array_repeat(F.lit(0), shards - 1)
    return F.aggregate(jumps, F.lit(0), jump)


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard after one more is appended. Rows with
    equal keys share a shard. Existing columns of these names are replaced.
    An empty table gives an empty result.
    """
    placed = df.withColumn("shard", jump_shard(key, shards)).withColumn("grown_shard", jump_shard(key, shards + 1))
    return number_within(placed.drop("slot"), "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have a ``shard`` as one folder per shard below the new folder ``path``."""
    df.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 8 shards by its id.

    ``size`` is the text's UTF-8 length plus one (a null text has no bytes) and
    ``text_crc32`` its checksum, so a reader can verify a shard.
    """
    text = F.coalesce("text", F.lit(""))
    documents = load_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(documents, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
