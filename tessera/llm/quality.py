"""Text quality by logistic regression on hashed word n-grams.

The weights are fitted with follow-the-regularised-leader updates, which keep
most of them at zero. A score is a sparse dot product, so scoring reads each
text once and sends nothing between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import load_documents
from tessera.llm.words import hash_spans, mix, text_slices
from tessera.sources.tables import load_table

BUCKETS = 1 << 18
TRAINING_DOCUMENTS = 12_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.1, 1.0
THRESHOLD = 0.3


def ngram_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text's token n-grams (one and two tokens).

    Tokens are runs of letters and digits, or runs of other signs. All pairs of
    a token with itself are one n-gram, whatever the token is. Values grow
    with the logarithm of the count and have length 1 together, so long and
    short texts compare. A text without tokens has no features.
    """
    for texts in text_slices(column):
        data = texts.data
        kind = np.full(len(data), 2, dtype=np.int8)
        kind[(data == 32) | ((data > 8) & (data < 14))] = 0
        kind[((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128) | ((data >= 48) & (data <= 57))] = 1
        change = np.ones(len(data) + 1, dtype=bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[texts.offsets] = True
        cuts = np.flatnonzero(change)
        starts, ends = cuts[:-1], cuts[1:]
        token = kind[starts] > 0 if len(starts) else np.zeros(0, dtype=bool)
        starts, ends = starts[token], ends[token]
        single = hash_spans(data, starts, ends)
        double = np.where(single[:-1] == single[1:], np.uint64(1), mix(single[:-1] * np.uint64(3) + single[1:]))
        bounds = np.searchsorted(starts, texts.offsets)
        for first, last in zip(bounds[:-1], bounds[1:]):
            grams = np.concatenate([single[first:last], double[first : max(first, last - 1)]])
            buckets, counts = np.unique((grams % np.uint64(BUCKETS)).astype(np.int32), return_counts=True)
            values = 1 + np.log(counts)
            yield buckets, values / max(np.sqrt(values @ values), 1e-9)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights by bucket, and the bias last. ``rows`` hold buckets and values; labels are 0 or 1."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for row in np.random.default_rng(epoch).permutation(len(rows)):
            at = np.append(rows[row][0], BUCKETS)
            x = np.append(rows[row][1], 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[row]) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on ``labelled`` (``text``, ``label``), a sample of at most ``most`` rows.

    Tasks turn the texts into features, and one task fits the weights. Rows
    without a label are left out. Without rows, every weight is zero.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(ngram_features(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    pa.array([buckets.tobytes() for buckets, _ in rows], pa.binary()),
                    pa.array([values.astype(np.float32).tobytes() for _, values in rows], pa.binary()),
                ],
                names=["label", "buckets", "amounts"],
            )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        rows = [
            (np.frombuffer(b.as_buffer(), np.int32), np.frombuffer(v.as_buffer(), np.float32))
            for b, v in zip(table["buckets"], table["amounts"])
        ]
        fitted = fit_ftrl(rows, table["label"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([fitted.tobytes()], pa.binary())], names=["weights"])

    chosen = labelled.where("label IS NOT NULL")
    rows = chosen.select("text", F.col("label").cast("double")).mapInArrow(
        features, "label double, buckets binary, amounts binary"
    )
    fitted = rows.limit(most).sortWithinPartitions("buckets", "amounts", "label").mapInArrow(fit, "weights binary")
    found = fitted.collect()
    return np.frombuffer(found[0]["weights"]) if found else np.zeros(BUCKETS + 1)


def training_rows(documents: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts and labels of at most ``sample`` labelled documents outside the held-out fifth."""
    chosen = labels.where(~held_out()).where("quality IS NOT NULL")
    chosen = chosen.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    return documents.select("doc_id", "text").join(chosen, "doc_id")


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_score(text: str, weights: np.ndarray) -> Column:
    """Score of column ``text`` from 0 to 1. A null or empty text gets the score of the bias."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [values @ weights[buckets] for buckets, values in ngram_features(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + weights[-1], -35, 35))))

    return score(text)


def fit_documents(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights fitted on the labelled documents outside the held-out fifth."""
    return train(training_rows(documents, labels))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.3, with all their columns."""
    return documents.where(quality_score("text", fit_documents(documents, labels)) >= THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and predict its label: 1 from a score of 0.3."""
    documents = load_documents(spark, data_dir)
    weights = fit_documents(documents, load_table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
