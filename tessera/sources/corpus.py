"""A folder of plain-text files read as a corpus: one document per file."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions
from tessera.sources.files import open_store


LISTED_LEVELS = 2


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, text, n_chars)`` for every file below ``folder``.

    Each file is read whole (not split into lines) and named by its path
    relative to ``folder``. Names that start with a dot or an underscore, which
    Spark's own readers skip, and empty files count like any other.

    The folders of the first levels are spread over tasks, and each task walks
    through its own ones. So no task holds more names than one folder has, and
    nothing passes through the driver.
    """

    def list_folders(below: bool):
        """Replace every folder by what it holds: one level, or all files ``below`` it."""

        def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            store, root = open_store(folder)
            root = root.rstrip("/")
            for batch in batches:
                yield batch[~batch["is_folder"]]
                open_folders = list(batch.loc[batch["is_folder"], "doc_id"])
                while open_folders:
                    found = store.get_file_info(fs.FileSelector(f"{root}/{open_folders.pop()}".rstrip("/")))
                    found = [x for x in found if x.type in (fs.FileType.File, fs.FileType.Directory)]
                    names = pd.DataFrame({"doc_id": [x.path[len(root) :].lstrip("/") for x in found]}, dtype=object)
                    names["is_folder"] = [x.type == fs.FileType.Directory for x in found]
                    if below:
                        open_folders += list(names.loc[names["is_folder"].astype(bool), "doc_id"])
                        names = names[~names["is_folder"].astype(bool)]
                    yield names

        return entries

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        for batch in batches:
            for name in batch["doc_id"]:
                with store.open_input_stream(f"{root}/{name}") as file:
                    yield pd.DataFrame({"doc_id": [name], "text": [file.read().decode("utf-8", "replace")]})

    partitions = shuffle_partitions(spark)
    listed = spark.range(1, numPartitions=1).select(F.lit("").alias("doc_id"), F.lit(True).alias("is_folder"))
    for level in range(LISTED_LEVELS + 1):
        entries = list_folders(below=level == LISTED_LEVELS)
        listed = listed.mapInPandas(entries, "doc_id string, is_folder boolean").repartition(partitions, "doc_id")
    docs = listed.select("doc_id").mapInPandas(read, "doc_id string, text string")
    return docs.withColumn("n_chars", F.length("text").cast("long"))
