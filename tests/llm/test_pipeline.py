"""The corpus pipeline on made-up documents: every stage takes out what it should and leaves the rest."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tessera.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which made up question has seventeen answers and no teacher who ever asked for one of them"
COPIED, NEAR, LEAKED, PERSONAL, LONG, EMPTY = 1000, 1001, 1002, 1003, 1004, 1005
MAIL = "made.up@example.org"


def sentence(seed, count=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents end in plain words and bad ones in symbols, so the classifier has something to learn."""
    good, bad = " and so it was in the end", " ### ### $$$ ###"
    texts = {i: sentence(i) + (good if i % 2 else bad) for i in range(300)}
    texts |= {
        COPIED: texts[1],
        NEAR: texts[3].replace(" and so it was", " and thus it was"),
        LEAKED: sentence(501) + " " + ITEM + good,
        PERSONAL: f"{sentence(502)} write to {MAIL} or {MAIL}{good}",
        LONG: sentence(503, 6000) + good,
        EMPTY: None,
    }
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, text, "en", None, len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def stages(spark, tables):
    """The rows that each stage leaves."""
    docs, found = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tables), name)
        found[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return found


def ids(rows):
    return {row.doc_id for row in rows}


def test_bad_documents_are_rejected(stages):
    kept = ids(stages["quality"]) - {EMPTY}
    assert kept == {i for i in range(300) if i % 2} | {COPIED, NEAR, LEAKED, PERSONAL, LONG}


def test_one_document_of_each_group_stays(stages):
    assert ids(stages["quality"]) - ids(stages["near_duplicates"]) == {COPIED, NEAR}


def test_benchmark_passages_are_taken_out(stages):
    assert ids(stages["near_duplicates"]) - ids(stages["decontamination"]) == {LEAKED}


def test_only_personal_values_change(stages):
    before, after = ({row.doc_id: row.text for row in stages[name]} for name in ("decontamination", "pseudonyms"))
    assert {i for i in before if before[i] != after[i]} == {PERSONAL} and before.keys() == after.keys()
    first, second = after[PERSONAL].split(" write to ")[1].split(" and so")[0].split(" or ")
    assert first == second != MAIL
    assert all(row.n_chars == len(row.text) for row in stages["pseudonyms"] if row.text is not None)


def test_every_document_is_packed_whole(stages):
    assert ids(stages["packing"]) == ids(stages["pseudonyms"])
    assert max(Counter(row.doc_id for row in stages["packing"]).values()) > 10
    filled = Counter()
    for row in stages["packing"]:
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 1024


def test_run_writes_the_last_stage(spark, tables, stages):
    assert ids(corpus_pipeline.run(spark, tables).collect()) == ids(stages["packing"])
