"""Running hit counts per client address over an access log read as a stream.

The stream de-duplicates physical lines in its state store, so a batch that
collectors re-deliver later counts once. Progress lives in a checkpoint
folder, so a restarted query resumes from the last committed batch and
neither loses nor double-counts lines. There is no time window, and no row
is dropped for lateness.

The query runs in update mode, so a micro-batch carries only the addresses
whose count changed. After every micro-batch the addresses at or above the
threshold are published as a Parquet snapshot under
``published/batch=NNNNNN/attempt=ID``.
A replayed batch writes a new attempt rather than touching an old one; the
reader takes the newest batch that has a complete attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_snapshot_path(spark: SparkSession, published_dir: str) -> str | None:
    """The newest complete published attempt, or None before the first batch."""
    fs, root = _hadoop_fs(spark, published_dir)
    if not fs.exists(root):
        return None
    batches = sorted(
        (s.getPath() for s in fs.listStatus(root) if s.isDirectory()),
        key=lambda p: p.getName(),
        reverse=True,
    )
    for batch in batches:
        for attempt in fs.listStatus(batch):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            if attempt.isDirectory() and fs.exists(marker):
                return attempt.getPath().toString()
    return None


def client_hit_counts_stream(stream: DataFrame) -> DataFrame:
    """Streaming plan: address per line, de-duplicated lines, counts per address."""
    ips = logs.extract_ip(stream)
    return logs.count_by_key(ips.dropDuplicates(list(logs.LINE_KEY)))


def start_client_hits_stream(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    threshold: int = 100,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the query; returns the StreamingQuery. ``state_dir`` holds the
    checkpoint and the published snapshots; reuse it to resume."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _hadoop_fs(spark, source_path)
    if fs.getFileStatus(hpath).isDirectory():
        stream = reader.parquet(source_path)
    else:
        # A stream source must be a folder: watch the file's folder for that name.
        stream = reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    counts = client_hit_counts_stream(stream)
    published = f"{state_dir}/published"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch holds only the addresses whose count changed. Counts only
        # grow, so the new snapshot is the last one with those rows replaced;
        # replaying a batch over its own snapshot gives the same result.
        target = f"{published}/batch={batch_id:09d}/attempt={uuid.uuid4().hex[:12]}"
        session = batch.sparkSession
        changed = batch.select("ip", "hits")
        fresh = changed.where(F.col("hits") >= threshold)
        previous = latest_snapshot_path(session, published)
        if previous is not None:
            kept = session.read.parquet(previous).join(changed.select("ip"), "ip", "left_anti")
            fresh = kept.unionByName(fresh)
        fresh.write.parquet(target)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_published(spark: SparkSession, state_dir: str) -> DataFrame:
    path = latest_snapshot_path(spark, f"{state_dir}/published")
    if path is None:
        return spark.createDataFrame([], "ip string, hits long")
    return spark.read.parquet(path)


def run_client_hits_stream(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    threshold: int = 100,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume everything available, then return the latest published counts."""
    query = start_client_hits_stream(
        spark, source_path, state_dir, threshold, max_files_per_trigger, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_published(spark, state_dir)
