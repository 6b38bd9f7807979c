"""Text probability under an interpolated modified Kneser-Ney bigram model.

Spark counts the word pairs of all training texts. What scoring needs is stored
as sorted hash arrays, in files that each worker maps into memory. Every counted
pair is stored, and the number of files grows with the number of entries.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.words import TextSlice, find_words, hash_spans, lower_ascii, mix, text_slices
from tessera.session import fresh_path, materialize
from tessera.sources.files import open_store

LEAST_FILES, FILE_ROWS = 16, 1 << 21
PAIR_SLICE_BYTES = 16 << 20
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
START, END = 1, 2
WORD = np.dtype([("hash", "<u8"), ("count", "<i8"), ("share", "<f4"), ("back_off", "<f4"), ("total", "<i8")])
PAIR = np.dtype([("hash", "<u8"), ("n", "<f4")])


def word_tokens(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of every text, each text followed by an end; and the bounds."""
    data = lower_ascii(texts.data)
    words = find_words(data, texts.offsets)
    hashes = np.insert(hash_spans(data, words.starts, words.ends), words.bounds[1:], np.uint64(END))
    return hashes, words.bounds + np.arange(len(words.bounds))


def _before(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after the start mark."""
    before = np.append(np.uint64(START), tokens[:-1])
    before[bounds[:-1]] = START
    return before


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0xD1342543DE82EF95) + second)


def discounts(times: dict[int, int]) -> list[float]:
    """Discounts of counts 1, 2 and 3 or more, from how many entries have counts 1 to 4."""
    n = [times.get(i, 0) for i in range(5)]
    if not n[1] or not n[2]:
        return [0.5, 0.5, 0.5]
    y = n[1] / (n[1] + 2 * n[2])
    found = [i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i / 2 for i in (1, 2, 3)]
    return [min(max(d, 0.05), i - 0.05) for i, d in enumerate(found, 1)]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct word pairs of each slice of texts with their counts, in order of the first word."""
    for texts in (texts for batch in batches for texts in text_slices(batch.column(0), PAIR_SLICE_BYTES)):
        second, bounds = word_tokens(texts)
        first = _before(second, bounds)
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[: len(first)])
        times = np.diff(np.append(new, len(first)))
        columns = [pa.array(first[new].view(np.int64)), pa.array(second[new].view(np.int64)), pa.array(times)]
        yield pa.RecordBatch.from_arrays(columns, names=["first", "second", "n"])


def _write_files(kind: str, layout: np.dtype, path: str):
    """Write a partition sorted by file and hash as one array file per value of ``file``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        attempt = TaskContext.get().taskAttemptId()
        current, out, rows = None, None, 0

        def finish() -> pa.RecordBatch:
            out.close()
            store.move(f"{folder}/{kind}-{current}.{attempt}", f"{folder}/{kind}-{current}")
            return pa.RecordBatch.from_arrays([pa.array([rows], pa.int64())], names=["n"])

        for batch in batches:
            files = batch["file"].to_numpy()
            for part in np.split(np.arange(len(files)), np.flatnonzero(files[1:] != files[:-1]) + 1):
                if not len(part):
                    continue
                if current != files[part[0]]:
                    if out:
                        yield finish()
                    current, rows = int(files[part[0]]), 0
                    out = store.open_output_stream(f"{folder}/{kind}-{current}.{attempt}")
                array = np.zeros(len(part), dtype=layout)
                for name in layout.names:
                    values = batch[name].to_numpy()[part]
                    array[name] = values.view(np.uint64) if name == "hash" else values
                out.write(array.tobytes())
                rows += len(part)
        if out:
            yield finish()

    return write


def _store_sorted(rows: DataFrame, kind: str, layout: np.dtype, path: str, files: int) -> int:
    """Store ``rows`` by the first bits of their hash in ``files`` files, a power of two, and return their number."""
    placed = rows.withColumn("file", F.shiftrightunsigned("hash", 65 - files.bit_length()))
    unsigned = F.col("hash").bitwiseXOR(F.lit(-(1 << 63)))
    ordered = placed.repartition(files, "file").sortWithinPartitions("file", unsigned)
    written = ordered.mapInArrow(_write_files(kind, layout, path), "n bigint")
    return written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _file_count(rows: int) -> int:
    """A power of two, so that a file has about ``FILE_ROWS`` entries at most."""
    return max(LEAST_FILES, 1 << (max(rows - 1, 0) // FILE_ROWS).bit_length())


def _discount(column: str, steps: list[float]):
    return F.when(F.col(column) == 1, steps[0]).when(F.col(column) == 2, steps[1]).otherwise(steps[2])


def fit_bigrams(texts: DataFrame, path: str) -> dict[str, float | list[float]]:
    """Count the pairs in column ``text`` and store the model below the new folder ``path``.

    Returns the totals that scoring needs. Null and empty texts count as an
    end. Without texts, every word has the same probability.
    """
    pairs = texts.select("text").mapInArrow(_count_pairs, "first bigint, second bigint, n bigint")
    counted = pairs.groupBy("first", "second").agg(F.sum("n").alias("n"))
    conf, kept = texts.sparkSession.conf, texts.sparkSession.conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")  # the shuffled pairs take more disk than the table made of them
    try:
        counted = materialize(counted.sortWithinPartitions("first"), "pairs")  # sorted, it takes less disk
    finally:
        conf.set(CLEAN_UP, kept)
    steps = discounts(dict(counted.where("n < 5").groupBy("n").count().collect()))

    words = counted.groupBy(F.col("second").alias("hash")).agg(F.sum("n").alias("count"), F.count("n").alias("lefts"))
    words = materialize(words, "words")
    lower = discounts(dict(words.where("lefts < 5").groupBy("lefts").count().collect()))
    total = words.agg(F.sum("lefts"), F.sum(_discount("lefts", lower)), F.sum("count"), F.count("hash")).first()
    lefts, freed, tokens, known = (float(value or 0) for value in total)
    base = (freed / lefts if lefts else 1.0) / (known + 1)

    contexts = counted.groupBy(F.col("first").alias("hash")).agg(
        F.sum("n").alias("total"), F.sum(_discount("n", steps)).alias("freed")
    )
    contexts = materialize(contexts, "contexts")
    back_off = F.col("freed") / F.col("total")
    share = (F.col("lefts") - _discount("lefts", lower)) / lefts + base if lefts else F.lit(base)
    entries = words.join(contexts.select("hash", "total", back_off.alias("back_off")), "hash", "full").select(
        "hash", F.coalesce("count", F.lit(0)).alias("count"), F.coalesce(share, F.lit(base)).alias("share"), F.coalesce("back_off", F.lit(1.0)).alias("back_off"),
        F.coalesce("total", F.lit(0)).alias("total"),
    )
    word_files, pair_files = _file_count(int(known)), _file_count(counted.count())
    _store_sorted(entries, "words", WORD, path, word_files)
    _store_sorted(counted.mapInArrow(_name_pairs, "hash bigint, n bigint"), "pairs", PAIR, path, pair_files)
    return {"tokens": tokens, "known": known, "base": base, "steps": steps, "word_files": word_files, "pair_files": pair_files}


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (batch[name].to_numpy().view(np.uint64) for name in ("first", "second"))
        yield pa.RecordBatch.from_arrays([pa.array(_pair(first, second).view(np.int64)), batch["n"]], names=["hash", "n"])


@lru_cache(maxsize=2)
def _mapped(path: str, kind: str, files: int) -> list[np.ndarray]:
    """The arrays of a model, mapped into memory; from a remote store by way of an unnamed local file."""
    store, folder = open_store(path)
    layout = WORD if kind == "words" else PAIR
    arrays = []
    for file in range(files):
        info = store.get_file_info(f"{folder}/{kind}-{file}")
        if not info.size:
            arrays.append(np.zeros(0, dtype=layout))
        elif store.type_name == "local":
            arrays.append(np.memmap(info.path, dtype=layout, mode="r"))
        else:
            with tempfile.TemporaryFile() as local, store.open_input_stream(info.path) as remote:
                while part := remote.read(1 << 24):
                    local.write(part)
                local.flush()
                arrays.append(np.frombuffer(mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ), dtype=layout))
    return arrays


def _look_up(arrays: list[np.ndarray], hashes: np.ndarray, absent: tuple) -> np.ndarray:
    """The entry of each hash, or ``absent``."""
    found = np.empty(len(hashes), dtype=arrays[0].dtype)
    found[:] = absent
    order = np.argsort(hashes)
    shift = np.uint64(65 - len(arrays).bit_length())
    bounds = np.searchsorted(hashes[order] >> shift, np.arange(len(arrays) + 1))
    for array, first, last in zip(arrays, bounds[:-1], bounds[1:]):
        if not len(array) or first == last:
            continue
        rows = order[first:last]
        at = np.minimum(np.searchsorted(array["hash"], hashes[rows]), len(array) - 1)
        same = array["hash"][at] == hashes[rows]
        found[rows[same]] = array[at[same]]
    return found


def score_texts(df: DataFrame, path: str, totals: dict[str, float | list[float]]) -> DataFrame:
    """Score every text of ``df`` (``doc_id``, ``text``) with the model at ``path``.

    ``score`` is the model's log10 probability of the words and the end, and
    ``base_score`` that of single words with one added to each count. Null and
    empty texts consist of the end.
    """
    kind = df.select("doc_id").schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_pairs = (_mapped(path, f"{kind}s", totals[f"{kind}_files"]) for kind in ("word", "pair"))
        steps = np.array([0, *totals["steps"]])
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                tokens, bounds = word_tokens(texts)
                distinct, inverse = np.unique(tokens, return_inverse=True)
                words = _look_up(known_words, distinct, (0, 0, totals["base"], 1.0, 0))[inverse]
                before = _before(tokens, bounds)
                context = np.append(words[:1], words[:-1])
                context[bounds[:-1]] = _look_up(known_words, before[:1], (0, 0, 0, 1.0, 0))
                times = _look_up(known_pairs, _pair(before, tokens), (0, 0))["n"].astype(float)
                pairs = (times - steps[np.minimum(times, 3).astype(int)]) / np.maximum(context["total"], 1)
                model = np.log10(pairs + context["back_off"].astype(float) * words["share"])
                base = np.log10((words["count"] + 1) / (totals["tokens"] + totals["known"] + 1))
                sums = [np.add.reduceat(values, bounds[:-1]) for values in (words["count"] > 0, base, model)]
                own = batch.column(0).slice(texts.first, texts.count)
                columns = [np.diff(bounds), sums[0].astype(np.int64), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    return df.select("doc_id", "text").mapInArrow(score, schema)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those outside the held-out seventh."""
    documents = load_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    path = fresh_path(spark, "bigrams")
    totals = fit_bigrams(documents.where(~held_out), path)
    scored = score_texts(documents, path, totals)
    tokens = F.lit(int(totals["tokens"])).cast("bigint").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")
