"""Corpus cleaning, stemming and document-term statistics.

Cleaning runs as JVM regular expressions, in this order: delete the 32
ASCII punctuation characters (so ``don't`` becomes ``dont`` before stop words
are looked up), delete ASCII digits, lower-case, delete whole-word stop words
and junk words, optionally stem, and turn whitespace runs into one space.

Stemming is the one step Spark has no built-in for. The term matrix stems the
tokens in Arrow batches, each distinct one of a batch once, before it counts
them, so a common token needs no join and no task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.porter2 import stem as porter2_stem
from tessera.functions.stopwords import CORPUS_JUNK_WORDS, SNOWBALL_ENGLISH
from tessera.session import materialize

ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
ASCII_DIGITS = r"[0-9]"
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
_PY_WHITESPACE_RUN = re.compile(r"([ \t\n\x0b\f\r]+)")
# A word is a maximal run of Unicode letters, digits or underscore.
_NOT_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
_NOT_WORD_AFTER = r"(?![\p{L}\p{N}_])"
MIN_TERM_LENGTH = 3


def _trie_pattern(words: Iterable[str]) -> str:
    """An alternation of ``words`` folded into a prefix tree, so the regex
    engine rejects most positions after a character or two."""
    trie: dict = {}
    for word in words:
        node = trie
        for ch in word:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node: dict) -> str:
        branches = [re.escape(ch) + build(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if "" in node:
            return body + "?" if len(branches) == 1 and len(body) == 1 else f"(?:{body})?"
        return body

    return build(trie)


def whole_words_pattern(words: Iterable[str]) -> str:
    """Regex matching any of ``words`` as a whole word."""
    return f"{_NOT_WORD_BEFORE}(?:{_trie_pattern(set(words))}){_NOT_WORD_AFTER}"


def remove_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, ASCII_PUNCTUATION, "")


def remove_numbers(text: Column) -> Column:
    return F.regexp_replace(text, ASCII_DIGITS, "")


def remove_words(text: Column, words: Iterable[str]) -> Column:
    return F.regexp_replace(text, whole_words_pattern(words), "")


def collapse_whitespace(text: Column) -> Column:
    """Each whitespace run becomes one space; nothing is trimmed."""
    return F.regexp_replace(text, WHITESPACE_RUN, " ")


def clean_text(
    text: Column, stop_words: Sequence[str] = SNOWBALL_ENGLISH, extra_words: Sequence[str] = CORPUS_JUNK_WORDS
) -> Column:
    """Punctuation, digits, case and stop/junk words removed; whitespace kept."""
    return remove_words(F.lower(remove_numbers(remove_punctuation(text))), [*stop_words, *extra_words])


def stem_text_value(text: str | None) -> str | None:
    """Replace each whitespace-separated token of ``text`` by its stem."""
    if text is None:
        return None
    pieces = _PY_WHITESPACE_RUN.split(text)
    return "".join(p if i % 2 else (porter2_stem(p) if p else p) for i, p in enumerate(pieces))


@F.pandas_udf(T.StringType())
def stem_text(texts: pd.Series) -> pd.Series:
    """Stem every token of every text in the batch (stems are cached per worker)."""
    return texts.map(stem_text_value)


@F.pandas_udf(T.StringType())
def stem_word(words: pd.Series) -> pd.Series:
    """The stem of every word; each distinct word of the batch is stemmed once."""
    places, distinct = pd.factorize(words)
    return pd.Series(np.array([porter2_stem(word) for word in distinct], dtype=object)[places])


# The planner repeats a deterministic function for a filter on its result, in a second Python worker per task.
stem_text = stem_text.asNondeterministic()
stem_word = stem_word.asNondeterministic()


def clean_corpus(docs: DataFrame, stem: bool = False, text: str = "text") -> DataFrame:
    """``(doc_id, text)`` with every document cleaned (and stemmed)."""
    cleaned = clean_text(F.col(text))
    if stem:
        cleaned = stem_text(cleaned)
    return docs.select("doc_id", collapse_whitespace(cleaned).alias(text))


def doc_term_matrix(docs: DataFrame, stem: bool = True, min_len: int = MIN_TERM_LENGTH, text: str = "text") -> DataFrame:
    """Sparse ``(doc_id, term, n)`` counts over the cleaned text of each document; terms shorter than
    ``min_len`` code points (after stemming) are dropped."""
    tokens = docs.select("doc_id", F.explode(F.split(collapse_whitespace(clean_text(F.col(text))), " ")).alias("term"))
    tokens = tokens.where(F.col("term") != "")
    if stem:
        tokens = tokens.withColumn("term", stem_word("term"))
    return tokens.where(F.length("term") >= min_len).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def dense_matrix(dtm: DataFrame, docs: DataFrame, terms: Sequence[str]) -> DataFrame:
    """One row per document and one column per term of ``terms`` (in that
    order), counts with zeros filled in. ``terms`` fixes the columns, so the
    width is known before the pivot and never follows the data."""
    kept = dtm.where(F.col("term").isin(list(terms)))
    wide = kept.groupBy("doc_id").pivot("term", list(terms)).agg(F.sum("n"))
    return docs.select("doc_id").join(wide, "doc_id", "left").fillna(0, list(terms)).select("doc_id", *terms)


def term_postings(dtm: DataFrame) -> DataFrame:
    """Per term: documents containing it and its sorted ``(doc_id, n)`` postings."""
    return dtm.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sort_array(F.collect_list(F.struct("doc_id", "n"))).alias("postings"),
    )


def term_stats(dtm: DataFrame) -> DataFrame:
    """Per term: ``n_docs``, ``freq`` (sum of n) and ``sum_sq`` (sum of n^2)."""
    return dtm.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n").cast("long").alias("freq"),
        F.sum(F.col("n") * F.col("n")).cast("long").alias("sum_sq"),
    )


def matrix_stats(dtm: DataFrame, n_docs: int) -> DataFrame:
    """Documents, distinct terms, non-zero cells, sparsity and longest term."""
    agg = dtm.agg(
        F.countDistinct("term").alias("n_terms"),
        F.count(F.lit(1)).alias("nnz"),
        F.max(F.length("term")).alias("max_term_len"),
    )
    cells = F.lit(n_docs).cast("double") * F.col("n_terms")
    return agg.select(
        F.lit(n_docs).cast("long").alias("n_docs"),
        "n_terms",
        "nnz",
        F.when(F.col("n_terms") > 0, F.lit(1.0) - F.col("nnz") / cells).alias("sparsity"),
        F.col("max_term_len").cast("int").alias("max_term_len"),
    )


def dense_terms(stats: DataFrame, n_docs: int, sparse: float) -> DataFrame:
    """Terms found in more than ``n_docs * (1 - sparse)`` documents."""
    return stats.where(F.col("n_docs") > F.lit(n_docs * (1.0 - sparse)))


def extreme_terms(freq: DataFrame, k_rare: int = 6, k_common: int = 6, k_top: int = 14) -> DataFrame:
    """The rarest, the commonest (in ascending order) and the top terms."""
    asc = [F.col("freq").asc(), F.col("term").asc()]
    rarest = freq.orderBy(*asc).limit(k_rare).withColumn("list", F.lit("rarest"))
    rarest = rarest.withColumn("rank", F.row_number().over(Window.orderBy(*asc)))
    commonest = freq.orderBy(F.col("freq").desc(), F.col("term").desc()).limit(k_common)
    commonest = commonest.withColumn("list", F.lit("commonest")).withColumn("rank", F.row_number().over(Window.orderBy(*asc)))
    top_order = [F.col("freq").desc(), F.col("term").asc()]
    top = freq.orderBy(*top_order).limit(k_top).withColumn("list", F.lit("top"))
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*top_order)))
    cols = ["list", F.col("rank").cast("int").alias("rank"), "term", "freq"]
    return rarest.select(*cols).unionByName(commonest.select(*cols)).unionByName(top.select(*cols))


def frequency_spectrum(freq: DataFrame, k: int = 20) -> DataFrame:
    """Number of terms at each frequency, for the ``k`` lowest and highest."""
    spectrum = freq.groupBy("freq").agg(F.count(F.lit(1)).alias("n_terms"))
    head = spectrum.orderBy(F.col("freq").asc()).limit(k).select(F.lit("head").alias("side"), "freq", "n_terms")
    tail = spectrum.orderBy(F.col("freq").desc()).limit(k).select(F.lit("tail").alias("side"), "freq", "n_terms")
    return head.unionByName(tail)


def term_associations(
    dtm: DataFrame, stats: DataFrame, n_docs: int, queries: Sequence[str], candidates: DataFrame, min_corr: float
) -> DataFrame:
    """Pearson correlation over all ``n_docs`` documents (zeros included)
    between each query term and each candidate term that is not a query.

    Sums of products come from joining the query terms' postings to the
    matrix on ``doc_id``; with ``min_corr > 0`` only co-occurring terms can
    qualify, so zeros never need to be materialised. Integer parts are exact
    in decimal(38, 0) before the final division.
    """
    if min_corr <= 0:
        raise ValueError("min_corr must be positive")
    q = dtm.where(F.col("term").isin(list(queries))).select("doc_id", F.col("term").alias("q"), F.col("n").alias("nq"))
    others = dtm.join(candidates.select("term"), "term", "left_semi").where(~F.col("term").isin(list(queries)))
    xy = q.join(others, "doc_id").groupBy("q", "term").agg(F.sum(F.col("nq") * F.col("n")).alias("sxy"))
    sq = stats.where(F.col("term").isin(list(queries))).select(F.col("term").alias("q"), F.col("freq").alias("fq"), F.col("sum_sq").alias("ssq"))
    sx = stats.select("term", F.col("freq").alias("fx"), F.col("sum_sq").alias("ssx"))
    dec = "decimal(38,0)"
    N = F.lit(n_docs).cast(dec)
    num = N * F.col("sxy").cast(dec) - F.col("fq").cast(dec) * F.col("fx").cast(dec)
    vq = N * F.col("ssq").cast(dec) - F.col("fq").cast(dec) * F.col("fq").cast(dec)
    vx = N * F.col("ssx").cast(dec) - F.col("fx").cast(dec) * F.col("fx").cast(dec)
    corr = F.try_divide(num.cast("double"), F.sqrt(vq.cast("double") * vx.cast("double")))
    joined = xy.join(F.broadcast(sq), "q").join(sx, "term")
    scored = joined.select(F.col("q").alias("term"), F.col("term").alias("other"), corr.alias("corr"))
    return scored.where((F.col("corr") >= min_corr) & ~F.isnan("corr")).select(
        "term", "other", F.round("corr", 2).alias("corr")
    )


def cooccurring_terms(dtm: DataFrame, kept: DataFrame, top: int = 5) -> DataFrame:
    """For each ``kept`` term the ``top`` terms it shares most documents with, ties in byte order.

    This is the product of the kept terms' columns with the whole matrix.
    ``kept`` terms must be found in a large part of the documents. An average document then
    holds most of them, so they are few, and each document carries them as a list
    to its other terms. Counts are added up in each task before the shuffle,
    and only the first ``top`` of each task go on to the ranking.
    """
    own = dtm.join(F.broadcast(kept.select("term")), "term", "left_semi").groupBy("doc_id").agg(F.collect_list("term").alias("kept"))
    pairs = dtm.join(own, "doc_id").select(F.explode("kept").alias("term"), F.col("term").alias("other")).where("term <> other")
    shared = pairs.groupBy("term", "other").agg(F.count(F.lit(1)).alias("shared_docs"))
    rank = F.row_number().over(Window.partitionBy("term").orderBy(F.col("shared_docs").desc(), "other"))
    return shared.withColumn("rank", rank).where(F.col("rank") <= top).select("term", "rank", "other", "shared_docs")


def _surprise(observed: Column, expected: Column) -> Column:
    """Part of a log-likelihood ratio: ``observed * ln(observed / expected)``, 0 if nothing was observed."""
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _score(*parts: tuple[Column, Column]) -> Column:
    """Twice the log-likelihood ratio of observed and expected counts, to two decimals and never -0.0."""
    return F.round(2 * sum((_surprise(*part) for part in parts[1:]), _surprise(*parts[0])), 2) + F.lit(0.0)


def key_terms(dtm: DataFrame, collections: DataFrame) -> DataFrame:
    """How far each term's frequency in a collection is from what the whole corpus predicts.

    ``collections`` gives the ``collection`` of each ``doc_id``. Counts are added up
    per collection and term first; totals are sums of these.
    """
    own = dtm.join(collections, "doc_id").groupBy("collection", "term").agg(F.sum("n").alias("freq"))
    own = materialize(own, "collection-terms")
    sizes = own.groupBy("collection").agg(F.sum("freq").alias("size"))
    total = own.agg(F.sum("freq")).first()[0] or 0
    counts = own.join(own.groupBy("term").agg(F.sum("freq").alias("everywhere")), "term").join(F.broadcast(sizes), "collection")
    a, both = F.col("freq"), F.col("everywhere")
    expected = F.col("size") * both / F.lit(float(total))
    return counts.select("collection", "term", "freq", expected.alias("expected"), _score((a, expected), (both - a, both - expected)).alias("score"))


def neighbour_terms(docs: DataFrame, min_len: int = MIN_TERM_LENGTH) -> DataFrame:
    """Ordered pairs of neighbouring terms in cleaned, stemmed ``docs`` (``doc_id``, ``text``), with their log-likelihood ratio.

    Terms shorter than ``min_len`` are dropped before pairs are formed.
    """
    terms = docs.select(F.filter(F.split("text", " "), lambda term: F.length(term) >= min_len).alias("t"))
    ahead = F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("first"), F.slice("t", 2, F.size("t")).alias("second"))
    pairs = terms.where(F.size("t") > 1).select(F.inline(ahead)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    pairs = materialize(pairs, "term-pairs")
    total = F.lit(float(pairs.agg(F.sum("n")).first()[0] or 0))
    for side, name in (("first", "f"), ("second", "s")):
        pairs = pairs.join(pairs.groupBy(side).agg(F.sum("n").alias(name)), side)
    n, f, s = (F.col(name) for name in "nfs")
    cells = ((n, f * s / total), (f - n, f * (total - s) / total), (s - n, (total - f) * s / total), (total - f - s + n, (total - f) * (total - s) / total))
    return pairs.select("first", "second", "n", (f * s / total).alias("expected"), _score(*cells).alias("score"))
