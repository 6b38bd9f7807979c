"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). It reads all that the stage
before has kept, and its result is written before the next one starts.
``run`` applies the stages to the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.documents import bound_batches
from tessera.llm.ngram_join import keep_one_each
from tessera.llm.packing import default_vocabulary, pack_documents
from tessera.llm.pseudonyms import pseudonymous_text, secret_key
from tessera.llm.quality import keep_good
from tessera.session import materialize
from tessera.sources.tables import load_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    bound_batches(spark)
    return keep_good(docs, load_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    bound_batches(spark)
    return keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    bound_batches(spark)
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values in the texts, and count the characters anew."""
    changed = docs.withColumn("text", pseudonymous_text("text", secret_key()))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents into token sequences; one row per piece."""
    bound_batches(spark)
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pseudonyms", pseudonyms),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
