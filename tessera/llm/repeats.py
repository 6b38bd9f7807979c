"""Remove passages that documents repeat from one another, by hashing units of text.

A unit is a line, or a sentence within it, so a passage is found even where it
was pasted into a line. Units count as equal if their words are, whatever the
case and white space. The earliest occurrence of a unit stays. Later ones go
where they form a passage of at least 50 words in a row. Shorter runs, such as a
common greeting or a single menu line, stay everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.prefilter import maybe_among
from tessera.llm.words import find_words, hash_spans, lower_ascii, mix, text_slices
from tessera.session import materialize

PASSAGE_WORDS = 50
_COLUMNS = ("unit", "start", "end", "n_words", "digest")


def text_units(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, number in the text, start, end (characters), words and digest of every unit.

    A unit begins at a line, after a full stop, and at a capital letter.
    """
    for texts in text_slices(column):
        data, words = texts.data, find_words(texts.data, texts.offsets)
        if not len(words.starts):
            continue
        starts, ends = words.starts, words.ends
        lines = np.append(0, np.cumsum(data == 10))
        follows = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
        second = data[np.minimum(starts + 1, len(data) - 1)]
        capital = ((data[starts] >= 65) & (data[starts] <= 90)) | ((data[starts] == 0xC3) & (second <= 0x9E))
        new = capital.copy()
        new[1:] |= follows[:-1] | (lines[starts[1:]] > lines[starts[:-1]])
        new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(starts)))
        inside = np.arange(len(starts)) - np.repeat(first, counts)
        hashes = hash_spans(lower_ascii(data), starts, ends)
        digest = np.add.reduceat(mix(hashes + inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)
        letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        doc = words.doc[first]
        base = letters[texts.offsets[doc]]
        order = np.arange(len(first)) - np.searchsorted(doc, doc)
        last = first + counts - 1
        yield texts.first + doc, order, letters[starts[first]] - base, letters[ends[last]] - base, counts, digest.view(np.int64)


def repeated_passages(df: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``df`` (``doc_id``, ``text``) of at least ``words`` words that occur earlier.

    Earlier means a smaller ``doc_id`` (null first), or an earlier place in the same text.
    Rows equal in both columns count as one document, so no copy loses what the other keeps.
    Columns: ``doc_id``, ``version`` (a hash of the text), ``start`` and ``end``
    in characters of the original text, ``n_words``, and ``first_doc_id``, which
    keeps the passage's first unit. Null and empty texts have none.
    """
    kind = df.select("doc_id").schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *columns in text_units(batch.column(3)):
                own = [batch.column(i).take(pa.array(rows)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], names=["doc_id", "row", "version", *_COLUMNS])

    source = df.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("version"), "text")
    schema = f"doc_id {kind}, row bigint, version bigint, " + ", ".join(f"{name} bigint" for name in _COLUMNS)
    units = materialize(source.mapInArrow(cut, schema), "units")
    place = F.struct("doc_id", "version", "unit")
    seen = units.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    seen = materialize(seen.select("digest", "first"), "repeated-units")
    later = units.where(maybe_among("digest", seen, "digest")).join(seen, "digest").where(place != F.col("first"))
    in_text = Window.partitionBy("row").orderBy("unit")
    runs = later.withColumn("run", F.col("unit") - F.row_number().over(in_text)).groupBy("doc_id", "row", "version", "run")
    passages = runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.min_by("first.doc_id", "unit").alias("first_doc_id"),
    )
    return passages.where(F.col("n_words") >= words).drop("row", "run")


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Each text without its spans, which are in order and do not overlap."""
    kept = (
        "".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)]))
        for text, first, last in zip(texts, starts, ends)
    )
    return pd.Series(list(kept), dtype=object)


def _cut_documents(df: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``df`` that hold passages, without these, and ``__passages``."""
    passages = passages.distinct().groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "n_words", "first_doc_id"))).alias("__passages")
    )
    passages = materialize(passages, "passages")
    version = F.xxhash64("text")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (version == F.col("__version"))
    found = df.where(maybe_among(version, passages, "__version")).join(passages, same)
    cut = F.pandas_udf(_cut, "string")("text", F.col("__passages.start"), F.col("__passages.end"))
    return found.withColumn("text", cut).drop("__id", "__version")


def changed_documents(df: DataFrame, passages: DataFrame) -> DataFrame:
    """The rows of ``df`` that hold any of the given passages, with these cut from column ``text``.

    All columns stay, and ``passages`` is added, in place of any column of that
    name: an array of ``start``, ``end`` (characters of the original text),
    ``n_words`` and ``first_doc_id``, in order.
    """
    return _cut_documents(df.drop("passages"), passages).withColumnRenamed("__passages", "passages")


def without_passages(df: DataFrame, passages: DataFrame) -> DataFrame:
    """``df`` with the given passages cut from column ``text``; all other rows and columns stay as they are.

    Null and empty texts stay too, and a text that consists of passages becomes empty.
    """
    spans = passages.select(F.col("doc_id").alias("__id"), F.col("version").alias("__version")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__version"))
    return df.join(spans, same, "left_anti").unionByName(_cut_documents(df, passages).drop("__passages"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats passages of 50 words or more from earlier ones, with its text after their removal.

    Columns: ``doc_id``, ``text``, and ``passages``, which tells what was cut, where, and which document keeps it.
    """
    documents = load_documents(spark, data_dir).select("doc_id", "text")
    return changed_documents(documents, repeated_passages(documents))
