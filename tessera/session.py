"""Spark session set-up and the shared work folder.

Jobs that must save state (ranking rounds, persisted matrices, stream
progress, quarantined rows) write below one shared folder: the folder the
cluster names in ``spark.checkpoint.dir``. Executors can be lost at any
time, so that folder must be on storage every node can read. Only a local
session (tests, a laptop) gets a private temporary folder when the setting
is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
BATCH_BYTES = "8m"


def get_session(
    app_name: str = "tessera",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for saved state: the session's checkpoint folder.

    Read from the running context first, then from the ``spark.checkpoint.dir``
    setting. When neither is set, a local session gets a new temporary folder;
    a cluster session raises, since a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; report the folder actually used.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bound_batches(spark: SparkSession, size: str = BATCH_BYTES) -> None:
    """Let the session hand texts to Python workers in batches of about ``size``, 8 MB by default.

    Spark limits batches to 10,000 rows and 64 MB, and an executor holds each one
    several times. A single longer text still makes a batch of its own size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df, name: str, files: int | None = None):
    """Write ``df`` as Parquet below the work folder and read it back.

    Iterative jobs use this to cut lineage each round. Unlike an RDD
    checkpoint, a written table carries real size statistics, so the planner's
    estimates do not compound from round to round. ``files`` caps the number
    of part files, for tables whose size is bounded by a small key set.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    (df.coalesce(files) if files else df).write.parquet(path)
    return spark.read.parquet(path)
