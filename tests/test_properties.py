"""Results do not depend on how the input is partitioned."""

import os

from pyspark.sql import functions as F

from frame_rows import rows_of
from tessera.operators import logs
from tessera.operators import survival as sv
from tessera.operators import text as tx


def test_partitioning_does_not_change_results(spark, data_root):
    odd = os.path.join(data_root, "odd")
    lines = spark.read.parquet(os.path.join(odd, "access_lines.parquet"))
    obs = spark.read.parquet(os.path.join(odd, "survival_obs.parquet"))
    docs = spark.read.parquet(os.path.join(odd, "corpus_files.parquet")).select(
        F.col("file_path").alias("doc_id"), "text")

    def all_results(parts):
        recs = sv.survival_records(obs.repartition(parts)).where("cohort IS NOT NULL")
        return (
            rows_of(logs.count_by_key(logs.client_ips(lines.repartition(parts)))),
            rows_of(sv.kaplan_meier(sv.risk_table(recs, ["study", "cohort"]), ["study", "cohort"])),
            rows_of(tx.doc_term_matrix(docs.repartition(parts))),
        )

    assert all_results(1) == all_results(9)
