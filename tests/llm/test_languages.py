"""Language shares of made-up texts, and held-out accuracy on the documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import languages
from tessera.llm.words import text_slices
from tessera.sources.tables import load_table

SOUNDS = {"aa": ["ka", "lo", "ti"], "bb": ["sch", "ung", "erd"], "cc": ["é", "ux", "oi"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def words(lang, count, seed):
    """Made-up words of a made-up language."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, " ".join(words(lang, 80, i)), lang, "") for i, lang in enumerate(list(SOUNDS) * 10)]
    return languages.train(spark.createDataFrame([*rows, (90, None, "aa", ""), (91, "x", None, "")], SCHEMA).repartition(4))


def test_trigrams_equal_plain_windows():
    texts = ["Ab c", "", None, "é1b", "zz"]
    (part,) = text_slices(pa.array(texts))
    codes, starts, doc = languages.letter_trigrams(part)
    expected, owners = [], []
    for i, text in enumerate(texts):
        for word in "".join(c.lower() if c.isalpha() else " " for c in text or "").split():
            padded = b" " + word.encode() + b" "
            owners.append(i)
            expected += [(int.from_bytes(padded[k : k + 3], "big") * 0x9E3779B1 % 2**32) >> 16 for k in range(len(padded) - 2)]
    assert codes.tolist() == expected and doc.tolist() == owners and len(starts) == len(owners)


def test_shares_of_mixed_texts(spark, model):
    mixed = words("aa", 120, 1) + words("bb", 60, 2)
    texts = [" ".join(mixed), " ".join(words("cc", 50, 3)), "Lo", None, "", "12 - 34 …", " ".join(words("bb", 4000, 4))]
    docs = spark.createDataFrame([(i, text, None, "") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: r for r in languages.detect_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(len(texts))] == ["aa", "cc", "aa", "und", "und", "und", "bb"]
    assert [(r.lang, round(r.share, 1)) for r in found[0].languages] == [("aa", 0.7), ("bb", 0.3)]
    assert [len(found[i].languages) for i in range(1, len(texts))] == [1, 1, 0, 0, 0, 1]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[3].score == 0


def test_fitted_shares_are_the_likeliest():
    """With one share to choose, no other value on a fine grid gives the words a higher likelihood."""
    likelihood = np.random.default_rng(1).random((60, 2))
    prior = np.array([0.5, 0.5])
    shares, _ = languages.fit_shares(likelihood, np.array([0]), prior[None], prior * 1e-9, 500)
    grid = np.linspace(0.001, 0.999, 999)
    best = grid[np.log(likelihood @ np.stack([grid, 1 - grid])).sum(axis=0).argmax()]
    assert abs(shares[0, 0] - best) < 0.01


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = spark.createDataFrame([(1, "some text", None, "")], SCHEMA)
    model = languages.train(empty)
    assert [r.lang_pred for r in languages.detect_languages(docs, model).collect()] == ["und"]
    assert languages.detect_languages(empty, model).collect() == []


def test_held_out_documents_get_their_language(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.lang for r in load_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    held = [r for r in languages.document_languages(spark, folder).collect() if r.held_out]
    assert len(held) > 200
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.97 * len(held)
