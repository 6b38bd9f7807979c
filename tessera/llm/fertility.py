"""Quality rules from how public vocabularies split a text.

Text that a vocabulary was made for gives long tokens, few broken characters and
an even spread of tokens. Texts of one language and similar length have a usual
range, measured over the whole corpus. A text far outside its range is rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.tokens import encoder
from tessera.llm.words import TextSlice, find_words, hash_spans, mix, text_slices, window_hashes
from tessera.session import materialize

WINDOW = 8
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
BAND = 2.5
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "chars_per_token_multi", "broken_share", "evenness")


def base_counts(texts: TextSlice) -> list[np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated windows, per text."""
    data, offsets = texts.data, texts.offsets
    words = find_words(data, offsets)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[bounds])

    inside = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    letters = (np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80)

    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    cut[1:] |= data == 10
    starts = np.flatnonzero(cut)[:-1] if len(data) else np.zeros(0, np.int64)
    stops = np.append(starts[1:], len(data)) if len(starts) else starts
    stops = stops - ((stops > starts) & (data[stops - 1] == 10)) if len(starts) else stops
    spoken = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[spoken], stops[spoken]
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    first = np.unique(mix(hash_spans(data, starts, stops) ^ mix(line_doc.astype(np.uint64))), return_index=True)[1]
    again = np.ones(len(starts), dtype=bool)
    again[first] = False

    hashes, doc = hash_spans(data, words.starts, words.ends), words.doc
    windows = window_hashes(hashes, WINDOW)
    whole = np.flatnonzero(doc[: len(windows)] == doc[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, which, times = np.unique(mix(windows[whole] ^ mix(doc[whole].astype(np.uint64))), return_inverse=True, return_counts=True)
    cover = np.zeros(len(hashes) + WINDOW, dtype=np.int64)
    repeated = whole[times[which] > 1]
    cover[repeated] += 1
    cover[repeated + WINDOW] -= 1
    return [
        np.diff(words.bounds),
        per_text(letters, offsets),
        per_text(np.isin(data, SYMBOLS), offsets),
        np.bincount(line_doc[again], minlength=texts.count),
        per_text(np.cumsum(cover)[: len(hashes)] > 0, words.bounds),
    ]


def token_measures(texts: TextSlice, vocabulary: str, multilingual: str) -> list[np.ndarray]:
    """Characters per token in both vocabularies, share of broken characters, evenness of the tokens.

    A broken token holds part of a character only, as where a vocabulary falls
    back to bytes. Evenness is the entropy of the token counts over its highest
    possible value. A text without tokens has no measures.
    """
    letters = np.diff(np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))[texts.offsets])
    first, second = encoder(vocabulary), encoder(multilingual)
    ids, bounds = first.encode(texts)
    _, other = second.encode(texts)
    tokens, others = np.diff(bounds), np.diff(other)
    broken = np.diff(np.append(0, np.cumsum(first.broken[ids]))[bounds])
    doc = np.repeat(np.arange(texts.count), tokens)
    pairs = np.sort(doc * (1 << 32) + ids.astype(np.int64))
    begin = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
    times = np.diff(np.append(begin, len(pairs)))
    total = np.bincount(pairs[begin] >> 32, weights=times * np.log(times), minlength=texts.count)
    with np.errstate(divide="ignore", invalid="ignore"):
        evenness = np.where(tokens > 1, (np.log(tokens) - total / tokens) / np.log(tokens), 1.0)
        return [letters / tokens, letters / others, broken / tokens, evenness]


def measure_texts(df: DataFrame, vocabulary: str, multilingual: str) -> DataFrame:
    """Base counts and token measures of ``df`` (``doc_id``, ``lang``, ``text``), one row each.

    Null and empty texts have counts of 0 and null measures.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                own = [batch.column(i).slice(texts.first, texts.count) for i in (0, 1)]
                counts = [pa.array(column.astype(np.int64)) for column in base_counts(texts)]
                shares = [pa.array(column, from_pandas=True) for column in token_measures(texts, vocabulary, multilingual)]
                yield pa.RecordBatch.from_arrays([*own, *counts, *shares], names=["doc_id", "lang", *BASE, *MEASURES])

    kinds = [df.select(name).schema[0].dataType.simpleString() for name in ("doc_id", "lang")]
    schema = [f"doc_id {kinds[0]}", f"lang {kinds[1]}", *(f"{name} bigint" for name in BASE), *(f"{name} double" for name in MEASURES)]
    return df.select("doc_id", "lang", "text").mapInArrow(measure, ", ".join(schema))


def apply_bands(measured: DataFrame, band: float = BAND) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured texts.

    Base rules: at least 20 words, and at most 30 % of them in repeated
    windows. A text that passes is kept if each measure lies within the middle
    half of its language and length, widened by ``band`` times its width on both
    sides. Texts are of one length between two powers of two in words, since
    measures of short texts scatter more. Texts without a language form a group
    of their own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    length = F.floor(F.log2(F.greatest("n_words", F.lit(1))))
    middle = [F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(f"__{name}") for name in MEASURES]
    ranges = measured.where("NOT base_failed").groupBy(F.col("lang").alias("__lang"), length.alias("__length")).agg(*middle)
    inside = F.lit(True)
    for name in MEASURES:
        low, high = F.col(f"__{name}")[0], F.col(f"__{name}")[1]
        room = band * F.greatest(high - low, F.lit(0.02))
        inside = inside & F.col(name).between(low - room, high + room)
    judged = measured.join(ranges, F.col("lang").eqNullSafe(F.col("__lang")) & (length == F.col("__length")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(*measured.columns, "kept")


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, token measures and verdict of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")]
    measured = materialize(measure_texts(load_documents(spark, data_dir), *files), "measured")
    return apply_bands(measured).select("doc_id", *BASE, "base_failed", "kept", *MEASURES)
