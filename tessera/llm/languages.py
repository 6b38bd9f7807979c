"""Languages of a text as a mixture, fitted by expectation-maximisation.

Every word has a likelihood in each language, from counts of letter trigrams.
Expectation-maximisation finds the shares of the languages under which the text's
words are likeliest. The likelihood always grows with more languages, so each one
has a price, and the set with the best likelihood after that price is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.words import TextSlice, lower_ascii, text_slices

BUCKETS = 1 << 16
SMOOTHING = 0.5
OVERLAP = 3
PRIOR_WORDS = 0.5
STEPS, REFIT_STEPS = 15, 5
CELLS = 4 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, their shares of the training texts, and log-likelihoods of trigram buckets (rows) in them."""

    names: list[str]
    shares: np.ndarray
    logs: np.ndarray


def letter_trigrams(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter, where words start among these, and each word's text.

    Letters are A to Z in any case and all bytes of other characters. Anything
    else, and the ends of a text, count as spaces.
    """
    data = lower_ascii(texts.data)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, np.uint8(32))
    spaced = np.append(np.insert(data, texts.offsets[:-1], 32), np.uint8(32)).astype(np.uint32)
    at = np.flatnonzero(spaced != 32)
    codes = (spaced[at - 1] << 16 | spaced[at] << 8 | spaced[at + 1]) * np.uint32(0x9E3779B1)
    starts = np.flatnonzero(spaced[at - 1] == 32)
    doc = np.searchsorted(texts.offsets[:-1] + np.arange(texts.count), at[starts], side="right") - 1
    return (codes >> np.uint32(16)).astype(np.int64), starts, doc


def train(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all ``labelled`` texts (``text``, ``lang``) per language.

    Rows without a text or a language are left out. The model takes 65,536
    numbers per language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts in text_slices(batch["text"]):
                names = batch["lang"].slice(texts.first, texts.count).dictionary_encode()
                codes, starts, doc = letter_trigrams(texts)
                own = names.indices.to_numpy()
                lang = np.repeat(own[doc], np.diff(np.append(starts, len(codes))))
                found = np.bincount(lang * BUCKETS + codes, minlength=len(names.dictionary) * BUCKETS).reshape(-1, BUCKETS)
                for name, counts, n in zip(names.dictionary.to_pylist(), found, np.bincount(own)):
                    totals[name] = totals.get(name, 0) + np.append(counts, n)
        for name, counts in totals.items():
            filled = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(filled)), pa.array(filled), pa.array(counts[filled])], names=["lang", "bucket", "n"])

    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    found = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(names)))
    counts[found["bucket"], np.searchsorted(names, found["lang"].to_numpy(str))] = found["n"]
    smoothed = counts[:-1] + SMOOTHING
    return LanguageModel(names, counts[-1] / max(counts[-1].sum(), 1), np.log(smoothed / smoothed.sum(axis=0)) / OVERLAP)


def fit_shares(likelihood: np.ndarray, starts: np.ndarray, shares: np.ndarray, prior: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages per text after ``steps`` rounds, and the log-likelihood of its words under them.

    ``likelihood`` has a row per word, and the words of a text start at
    ``starts``. A language whose share is 0 keeps it.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    for _ in range(steps):
        weights = likelihood * np.repeat(shares, sizes, axis=0)
        weights /= weights.sum(axis=1, keepdims=True)
        own = prior * (shares > 0)
        shares = np.add.reduceat(weights, starts, axis=0) + PRIOR_WORDS * own / own.sum(axis=1, keepdims=True)
        shares /= shares.sum(axis=1, keepdims=True)
    words = np.log((likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(words, starts)


def choose_languages(likelihood: np.ndarray, starts: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the shares of all languages, and those of the set that the penalised likelihood selects.

    Sets grow by falling share. Each language costs half the logarithm of the
    number of words, and a text is done when even the whole mixture's likelihood
    could not pay for one more.
    """
    sizes = np.diff(np.append(starts, len(likelihood)))
    every, most = fit_shares(likelihood, starts, np.tile(prior, (len(starts), 1)), prior, STEPS)
    place = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    price = np.log(sizes + 1) / 2
    best, chosen = np.full(len(starts), -np.inf), np.zeros_like(every)
    for size in range(1, len(prior) + 1):
        open_ = np.flatnonzero(most - size * price > best)
        if not len(open_):
            break
        rows = np.repeat(np.isin(np.arange(len(starts)), open_), sizes)
        begin = np.append(0, np.cumsum(sizes[open_]))[:-1]
        own = np.where(place[open_] < size, np.maximum(every[open_], 1e-12), 0)
        shares, found = fit_shares(likelihood[rows], begin, own / own.sum(axis=1, keepdims=True), prior, REFIT_STEPS if size > 1 else 0)
        found = found - size * price[open_]
        better = found > best[open_]
        best[open_[better]], chosen[open_[better]] = found[better], shares[better]
    return every, chosen


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` of every row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` is the language with the largest share of the words, ``score``
    its share in the mixture of all languages, and ``languages`` the selected set
    with shares. Null texts and texts without a letter are ``und`` with score 0
    and no languages, and so is every text if the model has no language. Other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = pa.array([*model.names, UNKNOWN], pa.string())
    limit = CELLS // max(1, len(model.names))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], limit):
                rows = slice(texts.first, texts.first + texts.count)
                codes, starts, doc = letter_trigrams(texts)
                spoken, first = np.unique(doc, return_index=True)
                spelled = batch["spelled"].to_numpy(zero_copy_only=False)[rows][spoken]
                best, score = np.full(texts.count, len(model.names)), np.zeros(texts.count)
                every = chosen = np.zeros((texts.count, len(model.names)))
                if len(spoken) and model.names:
                    logs = np.add.reduceat(model.logs[codes], starts, axis=0)
                    found = choose_languages(np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -50)), first, model.shares)
                    every, chosen = (np.zeros_like(every) for _ in range(2))
                    every[spoken], chosen[spoken] = (shares * spelled[:, None] for shares in found)
                    known = spoken[spelled]
                    best[known] = chosen[known].argmax(axis=1)
                    score[known] = every[known, best[known]]
                doc_set, lang = np.nonzero(chosen)
                order = np.lexsort((-chosen[doc_set, lang], doc_set))
                doc_set, lang = doc_set[order], lang[order]
                sets = pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(chosen[doc_set, lang])], names=["lang", "share"])
                bounds = pa.array(np.searchsorted(doc_set, np.arange(texts.count + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.count), names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(bounds, sets)],
                    names=["doc_id", "lang_pred", "score", "languages"],
                )

    spelled = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("spelled")
    schema = f"doc_id {kind}, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return docs.select("doc_id", "text", spelled).mapInArrow(detect, schema)


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is kept from training."""
    docs = load_documents(spark, data_dir)
    found = detect_languages(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
