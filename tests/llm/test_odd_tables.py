"""Every document operator on odd rows with clashing extra columns, and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, fertility, language_model, languages, ngram_join, packing, phrases, pseudonyms, quality, repeats, sequences, sharding

EXTRA = ["row", "unit", "version", "digest", "label", "n", "hash", "score", "slot", "shard", "passages", "node", "part", "piece", "start", "quality"]
TEXTS = [None, "", " \n ", "a", "é ü 日本", "w" * 50_000, "A plain text. " * 400, "same words here again", "same words here again"]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: odd texts, a repeated row, null ids and languages, and columns named like inner ones."""
    rows = [(i, text, None if i % 4 == 0 else "en") for i, text in enumerate(TEXTS)]
    rows += [rows[-1], (None, "no id here", "en"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return table.select("*", *[F.lit(f"extra {name}").alias(name) for name in EXTRA]).repartition(3)


def with_labels(documents):
    """Made-up labels: even documents are good."""
    return documents.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))


def with_items(documents):
    """Made-up benchmark items, a null and an empty one among them."""
    rows = [(1, "a passage that no document holds"), (2, None), (3, "")]
    return documents.sparkSession.createDataFrame(rows, "item_id long, text string")


def scored(documents, path):
    return language_model.score_texts(documents, path, language_model.fit_bigrams(documents, path))


def measured(documents):
    folder = os.environ["TOKENIZER_DIR"]
    return fertility.apply_bands(fertility.measure_texts(documents, *(f"{folder}/byte_bpe_{name}.tiktoken" for name in ("50k", "multi_50k"))))


ONE_ROW_EACH = {
    "pseudonyms": lambda df, _: df.withColumn("text", pseudonyms.pseudonymous_text("text", "key")),
    "shards": lambda df, _: sharding.assign_shards(df, "doc_id", 3),
    "uncontaminated": lambda df, _: decontamination.drop_contaminated(df, with_items(df)),
    "quality": lambda df, _: df.withColumn("score", quality.quality_score("text", quality.fit_documents(df, with_labels(df)))),
    "fertility": lambda df, _: measured(df),
    "groups": lambda df, _: ngram_join.similar_documents(df),
    "likelihood": scored,
    "languages": lambda df, _: languages.detect_languages(df, languages.train(df)),
    "unrepeated": lambda df, _: repeats.without_passages(df, repeats.repeated_passages(df, 3)),
}
OTHER_ROWS = {
    "good": lambda df, _: quality.keep_good(df, with_labels(df)),
    "one of each group": lambda df, _: ngram_join.keep_one_each(df),
    "passages": lambda df, _: decontamination.find_passages(df, with_items(df)),
    "packed": lambda df, _: packing.pack_documents(df, packing.default_vocabulary()),
    "changed": lambda df, _: repeats.changed_documents(df, repeats.repeated_passages(df, 3)),
    "phrases": lambda df, _: phrases.mine_phrases(df),
    "training order": lambda df, path: sequences.write_in_training_order(df, packing.default_vocabulary(), path, 1, 64, 10),
}


@pytest.mark.parametrize("name", [*ONE_ROW_EACH, *OTHER_ROWS])
def test_operator_takes_odd_and_empty_tables(odd, tmp_path, name):
    operator = (ONE_ROW_EACH | OTHER_ROWS)[name]
    found = operator(odd, str(tmp_path / "odd")).collect()
    if name in ONE_ROW_EACH:
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd.collect())
    assert operator(odd.where("doc_id < 0"), str(tmp_path / "empty")).collect() == []
