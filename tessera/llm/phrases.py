"""Phrases whose words occur together more often than chance, found with stripes.

A stripe belongs to a prefix: it holds the words that follow it and how often.
Tasks build stripes for their texts, and equal prefixes are merged word by word.
A merged stripe gives the counts of the prefix's extensions, and the stripe of the
empty prefix gives those of single words.

Phrases are counted from short to long. One can only reach the least count if the
phrases without its first and without its last word do. Tasks look those up in a
bitmap of fixed size, so few rare phrases are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.prefilter import key_bitmap, within
from tessera.llm.words import TextSlice, find_words, hash_spans, lower_ascii, mix, text_slices, window_hashes
from tessera.session import materialize

LONGEST, LEAST, TOP = 5, 100, 2000
SUBSUMED_PERCENT = 100
SEPARATORS = np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)
TEXT_BYTES = 4 << 20
HOT_SHARE = 1000
WORD_SLICES, SLICES = 1024, 32
SALTS = 16
STRIPE = "lang string, prefix string, slice int, words string, counts array<int>"
_KEY = ["lang", "prefix"]


def word_runs(texts: TextSlice) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice in order: text, hash, text number, and piece number.

    Pieces end at punctuation, line ends and the end of the text.
    """
    data = lower_ascii(texts.data)
    cut = np.isin(data, SEPARATORS)
    data = np.where(cut, np.uint8(32), data)
    found = find_words(data, texts.offsets)
    doc = found.doc
    piece = np.append(0, np.cumsum(cut))[found.starts] + doc
    letters = np.ascontiguousarray(data[(data != 32) & (data != 9)])
    ends = np.append(0, np.cumsum(found.ends - found.starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(doc), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, hash_spans(data, found.starts, found.ends), doc, piece


def phrase_keys(phrases: pa.Array, length: int) -> np.ndarray:
    """The hash that ``length`` words in a row have in any text, for phrases of that length."""
    keys = [np.zeros(0, np.uint64)]
    for texts in text_slices(phrases):
        _, hashes, doc, _ = word_runs(texts)
        keys.append(window_hashes(hashes, length)[np.searchsorted(doc, np.arange(texts.count))])
    return np.concatenate(keys)


def local_stripes(texts: TextSlice, langs: pa.Array, length: int, frequent: np.ndarray | None, hot: np.ndarray) -> pa.RecordBatch:
    """Stripes of one slice, for phrases of ``length`` words.

    Stripes of ``hot`` prefixes are dealt over many slices by the next word, so
    that no task has to merge a whole one.
    """
    words, hashes, doc, piece = word_runs(texts)
    last = length - 1
    at = np.arange(max(0, len(hashes) - last))
    at = at[piece[at] == piece[at + last]]
    prefix = window_hashes(hashes, last) if last else np.zeros(len(hashes) + 1, np.uint64)
    if frequent is not None:
        often = within(frequent, prefix.view(np.int64))
        at = at[often[at] & often[at + 1]]
    names = langs.dictionary_encode()
    own = mix(names.indices.to_numpy().astype(np.uint64) + np.uint64(1))[doc[at]]
    _, first, counts = np.unique(mix(window_hashes(hashes, length)[at] ^ own), return_index=True, return_counts=True)
    at, own = at[first], own[first]
    slices = np.uint64(SLICES if last else WORD_SLICES)
    part = np.where(np.isin(prefix[at], hot), 1 + (hashes[at + last] % slices).astype(np.int32), 0).astype(np.int32)
    stripe = mix(mix(prefix[at] ^ own) + part.astype(np.uint64))
    order = np.argsort(stripe, kind="stable")
    at, counts, part, stripe = at[order], counts[order], part[order], stripe[order]
    starts = np.flatnonzero(np.append(True, stripe[1:] != stripe[:-1])) if len(at) else at
    bounds = pa.array(np.append(starts, len(at)).astype(np.int32))
    heads = at[starts]
    before = [words.take(pa.array(heads + i)) for i in range(last)]
    return pa.RecordBatch.from_arrays(
        [
            names.dictionary.take(names.indices.take(pa.array(doc[heads]))),
            pc.binary_join_element_wise(*before, " ") if before else pa.array([""] * len(heads), pa.string()),
            pa.array(part[starts]),
            pc.binary_join(pa.ListArray.from_arrays(bounds, words.take(pa.array(at + last))), " "),
            pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32))),
        ],
        names=["lang", "prefix", "slice", "words", "counts"],
    )


def merge_stripes(batches: Iterator[pa.RecordBatch], length: int, least: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of equal prefixes word by word, and return the phrases found ``least`` times or more.

    The partition is sorted by prefix. Only the stripe that may go on in the next batch is held.
    """

    def phrases(merged: pa.Table) -> pa.RecordBatch:
        merged = merged.filter(pc.greater_equal(merged["n"], least)).combine_chunks()
        lang, prefix, word, n = (merged[name].combine_chunks() for name in (*_KEY, "word", "n"))
        phrase = pc.binary_join_element_wise(prefix, word, " ") if length > 1 else word
        key = pa.array(phrase_keys(phrase, length).view(np.int64))
        return pa.RecordBatch.from_arrays([lang, phrase, n, key], names=["lang", "phrase", "a", "key"])

    held = None
    for batch in batches:
        if not len(batch):
            continue
        words = pc.split_pattern(batch["words"], " ")
        row = pc.list_parent_indices(words)
        columns = [batch["lang"].take(row), batch["prefix"].take(row), pc.list_flatten(words), pc.list_flatten(batch["counts"]).cast(pa.int64())]
        table = pa.table(columns, names=[*_KEY, "word", "n"])
        if held is not None:
            table = pa.concat_tables([held, table])
        merged = table.group_by([*_KEY, "word"]).aggregate([("n", "sum")]).rename_columns([*_KEY, "word", "n"])
        open_ = pc.and_(*(pc.equal(merged[name], batch[name][-1]) for name in _KEY))
        held = merged.filter(open_)
        yield phrases(merged.filter(pc.invert(open_)))
    if held is not None:
        yield phrases(held)


def count_phrases(docs: DataFrame, length: int, least: int, shorter: DataFrame | None, total: int) -> DataFrame:
    """``lang``, ``phrase``, ``a`` (occurrences) and ``key`` of phrases of ``length`` words found ``least`` times or more.

    ``shorter`` holds the phrases with a word less, and ``total`` is the number of all words. Prefixes that hold
    a thousandth of the words are hot; there are a thousand of them at most.
    """
    frequent = key_bitmap(shorter, "key") if shorter is not None else None
    hot = np.zeros(1, np.uint64)
    if shorter is not None:
        often = shorter.where(F.col("a") * HOT_SHARE >= total).select("key").distinct().collect()
        hot = np.array([row["key"] for row in often], dtype=np.int64).view(np.uint64)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], TEXT_BYTES):
                langs = batch["lang"].slice(texts.first, texts.count).cast(pa.string())
                yield local_stripes(texts, langs, length, frequent, hot)

    stripes = docs.mapInArrow(build, STRIPE).repartition(*_KEY, "slice").sortWithinPartitions(*_KEY)
    found = stripes.mapInArrow(lambda batches: merge_stripes(batches, length, least), "lang string, phrase string, a bigint, key bigint")
    return materialize(found, f"phrases-{length}")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words found ``least`` times or more, and the number of words ``n`` per language."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = count_phrases(docs, 1, 1, None, 0)
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    total = words.agg(F.sum("a")).first()[0] or 0
    shorter = words.where(F.col("a") >= least)
    found = shorter.withColumn("length", F.lit(1))
    for length in range(2, longest + 1):
        shorter = count_phrases(docs, length, least, shorter, total)
        found = found.union(shorter.withColumn("length", F.lit(length)))
    return found.select("lang", "phrase", "length", "a"), sizes


def _words(first: Column, count: Column) -> Column:
    """``count`` words of the phrase, from the ``first`` on (counted from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def score_phrases(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut. ``l`` and ``r`` are the counts of its two sides.

    The score is floor(1000 * a * n / (l * r)), in exact decimals. Very common
    words are a side of very many cuts, so each count is looked up in several tasks.
    """
    length = F.col("length")
    cuts = (
        found.where(length > 1)
        .withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
        .withColumn("left", _words(F.lit(1), F.col("k")))
        .withColumn("right", _words(F.col("k") + 1, length - F.col("k")))
        .withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    )
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    for side, count in (("left", "l"), ("right", "r")):
        counts = salted.select("lang", "salt", F.col("phrase").alias(side), F.col("a").alias(count))
        cuts = cuts.join(counts, ["lang", "salt", side])
    a, n, l, r = (f"CAST({name} AS DECIMAL(17,0))" for name in "anlr")
    scored = cuts.join(sizes, "lang").withColumn("score", F.expr(f"(1000 * ({a} * {n})) div ({l} * {r})"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    grouped = scored.groupBy("lang", "phrase", "length", "a", "n").agg(weakest)
    return grouped.select("lang", "phrase", "length", "a", "cut.l", "cut.r", "n", "cut.score")


def without_subsumed(phrases: DataFrame, percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """Phrases that no longer one holds in ``percent`` or more of their occurrences.

    A phrase with one more word occurs at least as often as any still longer
    one around it, so only those with one more word are looked at.
    """
    length = F.col("length") - 1
    inner = F.explode(F.array(_words(F.lit(1), length), _words(F.lit(2), length)))
    around = phrases.where("length > 2").select("lang", inner.alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    joined = phrases.join(around, ["lang", "phrase"], "left")
    return joined.where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a"))).drop("around")


def first_of_each(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language by score, occurrences and text, with their ``rank``.

    Each of many groups keeps its first ones before the groups of a language meet.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rank = F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))
    some = phrases.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS))).withColumn("rank", rank)
    some = some.where(F.col("rank") <= top).drop("salt")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return some.withColumn("rank", rank).where(F.col("rank") <= top)


def mine_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language of ``docs`` (``lang``, ``text``).

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of both sides of its weakest cut), ``n`` (all words of the language) and
    ``score``. A null ``lang`` counts as ``und``. Null texts and texts without
    words add nothing, repeated rows count each time, and an empty table gives no
    rows. Other columns are ignored.
    """
    found, sizes = frequent_phrases(docs, longest, least)
    ranked = first_of_each(without_subsumed(score_phrases(found, sizes)), top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of those found 100 times or more."""
    return mine_phrases(load_documents(spark, data_dir))
