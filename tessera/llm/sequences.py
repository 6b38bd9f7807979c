"""Training sequences of token ids in a fixed random order, as files of fixed stride.

A keyed permutation gives every sequence its place in training order, without a
sort by random numbers and without a table. A reader finds sequence ``i`` by
arithmetic: file ``i // per_file``, byte ``i % per_file * stride``. So training
can stop and resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.numbering import number_within
from tessera.llm.packing import ADDED_TOKENS, END_ID, default_vocabulary
from tessera.llm.tokens import encoder
from tessera.llm.words import mix, text_slices
from tessera.session import fresh_path, materialize
from tessera.sources.files import open_store

SEQUENCE_TOKENS = 1024
SEQUENCES_PER_FILE = 8192
ROUNDS = 6


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Permute the numbers from 0 to ``size - 1``.

    A Feistel network permutes a range of 4**k numbers that holds them. A
    result outside the wanted range is permuted again until it falls inside,
    which keeps the whole a permutation.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values = values.astype(np.uint64)
    outside = np.ones(len(values), dtype=bool)
    while outside.any():
        left, right = values[outside] >> half, values[outside] & mask
        for step in range(ROUNDS):
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + step], dtype=np.uint64))) & mask)
        values[outside] = left << half | right
        outside = values >= np.uint64(size)
    return values.astype(np.int64)


def token_sequences(df: DataFrame, vocabulary: str, tokens: int) -> DataFrame:
    """Join the texts of each batch into sequences of exactly ``tokens`` ids.

    Every text is followed by the end id. The last sequence of a batch is
    filled up with end ids. Columns: ``first_doc_id`` and ``last_doc_id`` of
    the texts inside, ``n_filled`` (ids added) and ``ids`` (little-endian
    unsigned 16-bit). Null and empty texts give an end id each.
    """
    kind = df.select("doc_id").schema[0].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary, ADDED_TOKENS)
        for batch in batches:
            rest, rest_doc = np.zeros(0, np.uint16), np.zeros(0, np.int64)
            slices = list(text_slices(batch.column(1)))
            for texts in slices:
                ids, bounds = bpe.encode(texts)
                ids = np.insert(ids, bounds[1:], END_ID).astype(np.uint16)
                doc = np.repeat(texts.first + np.arange(texts.count), np.diff(bounds) + 1)
                ids, doc = np.concatenate([rest, ids]), np.concatenate([rest_doc, doc])
                filled = -len(ids) % tokens if texts is slices[-1] else 0
                ids, doc = np.append(ids, np.full(filled, END_ID, np.uint16)), np.append(doc, np.full(filled, doc[-1]))
                whole = len(ids) // tokens
                rest, rest_doc = ids[whole * tokens :], doc[whole * tokens :]
                rows, own = ids[: whole * tokens].reshape(whole, tokens), doc[: whole * tokens].reshape(whole, tokens)
                added = np.zeros(whole, dtype=np.int32)
                if whole:
                    added[-1] = filled
                columns = [batch.column(0).take(pa.array(own[:, place])) for place in (0, -1)]
                binary = pa.array([row.astype("<u2").tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(added), binary], names=names)

    names = ["first_doc_id", "last_doc_id", "n_filled", "ids"]
    schema = f"first_doc_id {kind}, last_doc_id {kind}, n_filled int, ids binary"
    return df.select("doc_id", "text").mapInArrow(join, schema)


def write_in_training_order(df: DataFrame, vocabulary: str, path: str, key: int, tokens: int, per_file: int) -> DataFrame:
    """Write the sequences of ``df`` in training order below the new folder ``path``.

    Returns a row per sequence: ``slot`` (from 0, gapless), ``file``, ``offset``
    in bytes, ``ids_crc32`` and the columns of ``token_sequences`` but the ids.

    The texts are encoded twice: first to count each partition's sequences,
    then to write them. This needs less disk than keeping the ids. If the input
    was split otherwise the second time, the job fails instead of writing a
    wrong order. A repeated task replaces its file by an equal one.
    """
    sequences = token_sequences(df, vocabulary, tokens)
    counts = dict(sequences.groupBy(F.spark_partition_id()).count().collect())
    partitions = max(counts, default=-1) + 1
    first = np.append(0, np.cumsum([counts.get(i, 0) for i in range(partitions)], dtype=np.int64))

    @F.pandas_udf("bigint")
    def slot(rows: pd.Series) -> pd.Series:
        partition, place = rows.to_numpy() >> 33, rows.to_numpy() & ((1 << 33) - 1)
        if len(rows) and (partition.max() >= partitions or (first[partition] + place >= first[partition + 1]).any()):
            raise RuntimeError("the input was split differently than when its sequences were counted; run again")
        return pd.Series(permute(first[partition] + place, int(first[-1]), key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        attempt = TaskContext.get().taskAttemptId()
        held: list[pa.RecordBatch] = []

        def finish() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            name = f"sequences-{table['file'][0].as_py():08d}.bin"
            with store.open_output_stream(f"{folder}/{name}.{attempt}") as out:
                for ids in table["ids"]:
                    out.write(ids.as_buffer())
            store.move(f"{folder}/{name}.{attempt}", f"{folder}/{name}")
            return table.drop_columns(["ids"]).to_batches()[0]

        store.create_dir(folder, recursive=True)
        for batch in batches:
            files = batch["file"].to_numpy()
            for part in np.split(np.arange(len(files)), np.flatnonzero(files[1:] != files[:-1]) + 1):
                if not len(part):
                    continue
                if held and held[-1]["file"][0].as_py() != files[part[0]]:
                    yield finish()
                    held = []
                held.append(batch.slice(part[0], len(part)))
        if held:
            yield finish()

    placed = sequences.withColumn("slot", slot(F.monotonically_increasing_id()))
    placed = placed.withColumn("file", F.floor(F.col("slot") / per_file)).withColumn("ids_crc32", F.crc32("ids"))
    ordered = placed.repartition("file").sortWithinPartitions("slot")
    kinds = {field.name: field.dataType.simpleString() for field in ordered.schema if field.name != "ids"}
    written = ordered.mapInArrow(write, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return written.withColumn("offset", F.col("slot") % per_file * (2 * tokens))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences in training order and list where each one lies."""
    documents = load_documents(spark, data_dir)
    path = fresh_path(spark, "training-order")
    listed = write_in_training_order(documents, default_vocabulary(), path, 1, SEQUENCE_TOKENS, SEQUENCES_PER_FILE)
    return materialize(listed, "training-order-list")
