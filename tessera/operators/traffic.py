"""Daily traffic totals, kept up to date as batches of requests arrive.

A saved report is a folder. Every batch adds its requests, counted per day and
client, to the table ``clients``, and the whole report as it stands after it to
``reports``. Both are parts of a name drawn for that try. A row in ``complete``
gives the name once both are whole, so what a stopped run leaves is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row

TOTALS = ("requests", "failed", "bytes_sent")
CLIENTS_SCHEMA = "address string, requests bigint, failed bigint, bytes_sent decimal(38,0), part string, day date"
REPORT_SCHEMA = "day date, requests bigint, clients bigint, failed bigint, bytes_sent decimal(38,0)"
COMPLETE_SCHEMA = "number int, batch string, part string"


def client_days(requests: DataFrame) -> DataFrame:
    """Requests, failures (status 400 or higher) and bytes per client address and UTC day of ``requested_at``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    size = F.coalesce("bytes", F.lit(0)).cast("decimal(19,0)")
    return requests.groupBy("address", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("failed"),
        F.sum(size).cast("decimal(38,0)").alias("bytes_sent"),
    )


def daily_totals(clients: DataFrame) -> DataFrame:
    """One row per day from ``client_days`` of any number of batches; a client counts once a day.

    Rows are first added up per client and day, so a day with very many clients
    spreads over many tasks.
    """
    once = clients.groupBy("day", "address").agg(*(F.sum(name).alias(name) for name in TOTALS))
    return once.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("clients"),
        F.sum("failed").alias("failed"),
        F.sum("bytes_sent").cast("decimal(38,0)").alias("bytes_sent"),
    )


def start_report(spark: SparkSession, report_dir: str) -> None:
    """Create an empty report in the new folder ``report_dir``."""
    spark.createDataFrame([], COMPLETE_SCHEMA).coalesce(1).write.parquet(f"{report_dir}/complete")


def _added(spark: SparkSession, report_dir: str) -> list[Row]:
    """The batches of a report in the order they were added: one short row for each."""
    return sorted(spark.read.schema(COMPLETE_SCHEMA).parquet(f"{report_dir}/complete").collect())


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The report after the last complete batch, one row per day; without a batch it is empty."""
    added = _added(spark, report_dir)
    if not added:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{report_dir}/reports/{added[-1].part}")


def add_batch(requests: DataFrame, batch: str, report_dir: str) -> None:
    """Add the requests of ``batch`` to the report, unless a batch of that name is in it.

    Only the days that the batch has requests for are counted again, from the
    saved counts per client of all batches. All other days are taken over.
    """
    spark = requests.sparkSession
    added = _added(spark, report_dir)
    if any(row.batch == batch for row in added):
        return
    part = f"{len(added):05d}-{uuid.uuid4().hex[:8]}"
    counted = client_days(requests).withColumn("part", F.lit(part))
    counted.write.mode("append").partitionBy("part", "day").parquet(f"{report_dir}/clients")
    # Parts and days are folders, so filters on them spare the files of all others.
    saved = spark.read.schema(CLIENTS_SCHEMA).parquet(f"{report_dir}/clients")
    days = [row.day for row in saved.where(F.col("part") == part).select("day").distinct().collect()]
    whole = F.col("part").isin([part, *(row.part for row in added)])
    report = daily_totals(saved.where(whole & F.col("day").isin(days)))
    if added:
        before = spark.read.schema(REPORT_SCHEMA).parquet(f"{report_dir}/reports/{added[-1].part}")
        report = report.unionByName(before.where(~F.col("day").isin(days)))
    report.coalesce(1).write.parquet(f"{report_dir}/reports/{part}")
    marker = spark.createDataFrame([(len(added), batch, part)], COMPLETE_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{report_dir}/complete")
