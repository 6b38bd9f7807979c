"""Phrases against a plain count of all word windows, on made-up texts."""

import random
import re
from collections import Counter

from tessera.llm import phrases

SCHEMA = "doc_id long, lang string, text string, rank int, phrase string"


def plain_phrases(rows, longest, least, top):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at : at + size])] += 1
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * sizes[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        inside = any(
            other == lang and len(longer) > len(words) and f >= a
            and any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            for (other, longer), f in frequent.items()
        )
        if not inside:
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, sizes[lang]))
    ranked = []
    for lang in sizes:
        own = sorted(row for row in found if row[0] == lang)[:top]
        ranked += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (_, s, a, p, left, right, n) in enumerate(own)]
    return sorted(ranked)


def made_up_rows():
    rng = random.Random(5)
    names = ["of the", "New  York\tCity", "é à", "x;y", "one. two", "A b C d E f", "the", "the", "Ä", "end\n", "wide-word", "q"]
    rows = [(rng.choice(["en", "en", "fr", None]), " ".join(rng.choices(names, k=rng.randint(0, 60)))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", " .\n"), ("en", "word " * 3000), ("de", "only here")]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, *row, 0, "other") for i, row in enumerate(rows)], SCHEMA).repartition(5)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 2000)
    for longest, least, top in ((5, 12, 2000), (3, 30, 4)):
        found = phrases.mine_phrases(table, longest, least, top).collect()
        expected = plain_phrases(rows, longest, least, top)
        assert len(expected) > 8 and sorted(map(tuple, found)) == expected


def test_scores_past_64_bits_are_exact(spark):
    a, n, left, right = 10**15 + 37, 9 * 10**16 + 11, 10**15 + 41, 3 * 10**15 + 7
    found = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right)], "lang string, phrase string, length int, a long")
    sizes = spark.createDataFrame([("en", n)], "lang string, n long")
    (row,) = phrases.score_phrases(found, sizes).collect()
    assert row.score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
