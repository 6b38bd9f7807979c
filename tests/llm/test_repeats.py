"""Removal of repeated passages against a plain version, on made-up texts."""

import random
import re
from collections import defaultdict

import pytest

from tessera.llm import repeats


def units(text):
    """Start, end, number of words and lower-case words of every unit."""
    found, last = [], None
    for word in re.finditer(r"[^\x20\x09-\x0D]+", text or ""):
        new = last is None or last[0][-1] in ".!?" or "\n" in text[last.end() : word.start()]
        if new or re.match("[A-ZÀ-Þ]", word[0]):
            found.append([])
        found[-1].append(word)
        last = word
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [(u[0].start(), u[-1].end(), len(u), tuple(w[0].translate(lower) for w in u)) for u in found]


def plain_removal(rows, least):
    """The texts without units that occur earlier, where these make up ``least`` words in a row."""
    first, texts = {}, {}
    for doc_id, text in sorted(rows):
        runs, previous = defaultdict(list), None
        for number, unit in enumerate(units(text)):
            later = first.setdefault(unit[3], (doc_id, number)) != (doc_id, number)
            if later:
                previous = previous if previous is not None else number
                runs[previous].append(unit)
            else:
                previous = None
        for run in sorted(runs.values(), reverse=True):
            if sum(unit[2] for unit in run) >= least:
                text = text[: run[0][0]] + text[run[-1][1] :]
        texts[doc_id] = text
    return texts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sentences = ["".join(rng.choice("abcdé ") for _ in range(30)).strip() + rng.choice([".", "!", "\n", "\n\n"]) for _ in range(40)]
    made = ["  ".join(s.capitalize() if rng.random() < 0.5 else s for s in rng.choices(sentences, k=rng.randint(1, 12))) for _ in range(60)]
    return list(enumerate([None, "", " \n ", "z" * 300_000, *made]))


def test_removal_equals_the_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeats.repeated_passages(docs, 12)
    expected = plain_removal(rows, 12)
    assert dict(repeats.without_passages(docs, found).collect()) == expected
    changed = {r.doc_id: r for r in repeats.changed_documents(docs, found).collect()}
    assert {i: r.text for i, r in changed.items()} == {i: expected[i] for i, text in rows if expected[i] != text}
    assert len(changed) > 10
    for doc_id, row in changed.items():
        original = dict(rows)[doc_id]
        assert len(original) - len(row.text) == sum(p.end - p.start for p in row.passages)
        assert all(p.first_doc_id <= doc_id and p.n_words >= 12 for p in row.passages)


def test_later_copies_of_a_passage_are_removed(spark):
    passage = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, f"Own start. {passage} Own end"), (2, f"different start {passage.capitalize()} and more"), (3, "short. short.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    (row,) = repeats.changed_documents(docs, repeats.repeated_passages(docs)).collect()
    assert (row.doc_id, row.text, row.passages[0].first_doc_id) == (2, "different start  and more", 1)


def test_repeated_rows_do_not_remove_each_other(spark):
    """Two equal rows both keep a passage that no earlier document has, with an id and without."""
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(7, passage), (7, passage), (9, f"New. {passage.capitalize()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()
    assert sorted(map(tuple, kept)) == [(7, passage), (7, passage), (9, "New. ")]
    docs = spark.createDataFrame([(None, passage), *rows[:2]], docs.schema)
    kept = repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()
    assert sorted(map(tuple, kept), key=str) == [(7, ""), (7, ""), (None, passage)]
