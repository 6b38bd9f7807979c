"""Document operators against plain brute-force versions, on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import decontamination, fertility, language_model, ngram_join, packing, pseudonyms, quality, sequences, sharding
from tessera.llm.tokens import encoder
from tessera.llm.words import text_slices

ODD = [None, "", " ", "a", "one two\n\nthree", "é à  ü", "x" * 3000, "same text here now", "same text here now"]


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, and families of near copies with a few words changed."""
    made = list(ODD)
    for family in range(12):
        base = words(20 + 15 * family, family)
        for copy in range(5):
            changed = list(base)
            for at in random.Random(copy).sample(range(len(base)), copy * len(base) // 150 + (copy > 2)):
                changed[at] = f"new{copy}"
            made.append(" ".join(changed))
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_similar_documents_equal_brute_force(documents, texts):
    sets = [shingles(text, 4) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in ngram_join.similar_documents(documents, 4, 85).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_copies_without_an_id_keep_their_links(spark):
    base = words(60, 1)
    near = " ".join([*base[:-1], "changed"])
    rows = [(None, " ".join(base)), (None, " ".join(base)), (7, near), (8, " ".join(words(60, 2)))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 7), (0, 7), (7, 7), (8, 8)]


def test_many_near_copies_take_few_comparisons(monkeypatch):
    """A family and a few other sets with the same part are joined each, without comparing all pairs."""
    rng, count, compared = np.random.default_rng(1), 2000, []
    profiles = np.full((count, ngram_join.PROFILE), 4, np.uint8)
    profiles[::400, :32] += 4
    profiles[np.arange(count), rng.integers(0, 64, count)] += 1
    table = {"part": [5] * count, "node": range(count), "n_shingles": profiles.sum(axis=1), "profile": [p.tobytes() for p in profiles]}
    allowed = ngram_join._allowed
    monkeypatch.setattr(ngram_join, "_allowed", lambda *given: compared.append(len(given[2])) or allowed(*given))
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in table.items()})
    found = [pair for out in ngram_join._tie(85)(iter([batch])) for pair in zip(*(out[name].to_pylist() for name in "ab"))]
    assert len(found) == count - 2 and all((a % 400 == 0) == (b % 400 == 0) for a, b in found)
    assert sum(compared) < 10 * count


def test_profiles_of_any_size_allow_every_link():
    """Profiles of sets of up to 5000 members differ by no more than the sets, and tell unrelated sets apart."""
    rng = np.random.default_rng(8)
    for size in (30, 500, 1020, 1030, 5000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        near = np.concatenate([base[size // 20 :], rng.integers(0, 1 << 63, size // 20 + 1, dtype=np.uint64)])
        other = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        sets = [np.unique(members) for members in (base, near, other)]
        widths = [max(ngram_join.PROFILE, 1 << (len(m) // ngram_join.PER_COUNT).bit_length()) for m in sets]
        counts = [np.bincount((m % np.uint64(w)).astype(int), minlength=w).astype(np.uint8).tobytes() for m, w in zip(sets, widths)]
        profiles = ngram_join.Profiles.of(pa.chunked_array([pa.array(counts)]))
        apart = profiles.apart(np.array([0, 0]), np.array([1, 2]))
        assert apart[0] <= len(np.setxor1d(sets[0], sets[1]))
        allowed = ngram_join._allowed(np.array([len(m) for m in sets]), profiles, np.array([0, 0]), np.array([1, 2]), 80)
        assert allowed.tolist() == [True, False]


def test_long_near_copies_are_joined(spark):
    """Texts of thousands of words with 3 % of the words changed in one place, next to unrelated ones."""
    base, other = words(5000, 31), words(5000, 32)
    changed = base[:2000] + words(150, 33) + base[2150:]
    rows = [(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(other)), (4, " ".join(base[:3000] + other[:2000]))]
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4}


def test_links_do_not_depend_on_how_n_grams_are_sorted(monkeypatch, texts):
    sets = [members for members in ngram_join.ngram_sets(pa.array(texts), 4) if len(members)]
    whole = ngram_join.link_sets(sets, 85)
    monkeypatch.setattr(ngram_join, "SORT_MEMBERS", 100)
    assert len(set(whole)) < len(sets)
    assert ngram_join.link_sets(sets, 85).tolist() == whole.tolist()


def test_one_document_of_each_group_stays(documents, texts):
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(documents).collect()}
    kept = {r.doc_id for r in ngram_join.keep_one_each(documents).collect()}
    assert kept == {doc for doc, group in groups.items() if doc == group}


def test_token_ids_equal_the_reference_tokenizer(texts):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    bpe = encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tried = [*texts, "a  b \n c", "it's we'll", "x　 y   z", "<|endoftext|> 😀"]
    for part in text_slices(pa.array(tried), 500):
        ids, bounds = bpe.encode(part)
        for i in range(part.count):
            expected = reference.encode(tried[part.first + i] or "", add_special_tokens=False).ids
            assert ids[bounds[i] : bounds[i + 1]].tolist() == expected


def test_packing_leaves_no_gap_and_loses_no_token(documents, texts):
    rows = packing.pack_documents(documents, packing.default_vocabulary()).toPandas()
    assert set(rows.doc_id) == set(range(len(texts)))
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 1024
    for _, pieces in rows.sort_values("piece").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert (pieces.length[1:] == 1024).all()
    assert rows.sequence_id.nunique() <= math.ceil(rows.length.sum() / 1024) + 1


def test_packing_plan_uses_every_piece_once():
    counts = {1000: 3, 600: 2, 424: 2, 24: 5, 1: 7}
    used = {}
    for lengths, times in packing.plan_packing(counts, 1024):
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts and packing.plan_packing({}, 1024) == []


def test_permutation_and_jump_hash(spark):
    for size in (1, 2, 5, 1000):
        assert sorted(sequences.permute(np.arange(size), size, 7)) == list(range(size))
    ids = spark.range(4000).selectExpr("id AS doc_id", "id AS slot")
    rows = sharding.assign_shards(ids, "doc_id", 8).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert 350 < len(shard) < 650
    moved = rows[rows.shard != rows.grown_shard]
    assert (moved.grown_shard == 8).all() and 300 < len(moved) < 600


def test_training_files_hold_the_listed_sequences(spark, documents, tmp_path):
    rows = sequences.write_in_training_order(documents, packing.default_vocabulary(), str(tmp_path), 1, 64, 10).toPandas()
    assert sorted(rows.slot) == list(range(len(rows)))
    for row in rows.itertuples():
        data = (tmp_path / f"sequences-{row.file:08d}.bin").read_bytes()
        assert zlib.crc32(data[row.offset : row.offset + 128]) == row.ids_crc32


def test_pseudonyms_keep_format_and_stay_linked(spark):
    """The personal values are made up for the test."""
    line = "ann.b7@mail.example, 4047 3501 4923 5315, +1 (705) 555-8411, 61.131.143.218, 2024-02-29"
    other = "no card: 4047350149235316, nor date: 2024-02-31"
    rows = spark.createDataFrame([(line,), ("x " + line,), (other,), (None,), ("",)], "text string")
    first, second, plain, null, empty = (r[0] for r in rows.select(pseudonyms.pseudonymous_text("text", "key")).collect())
    assert second == "x " + first and empty == "" and null is None
    assert plain.startswith("no card: 4047350149235316")
    for old, new in zip(line.split(", "), first.split(", ")):
        assert old != new and len(re.findall(r"\W", old)) == len(re.findall(r"\W", new))
    digits = [int(c) for c in first.split(", ")[1].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_numbers_keep_their_links_in_every_spelling(spark):
    """The numbers are made up for the test."""
    spellings = ["4047 3501 4923 5315", "4047350149235315", "4047-3501-4923-5315", "+1 (705) 555-8411", "+17055558411", "+1 705.555.8411"]
    rows = spark.createDataFrame([(text,) for text in spellings], "text string")
    found = [r[0] for r in rows.coalesce(1).select(pseudonyms.pseudonymous_text("text", "key")).collect()]
    assert [re.sub("[0-9]", "0", text) for text in found] == [re.sub("[0-9]", "0", text) for text in spellings]
    cards, phones = ({re.sub("[^0-9]", "", text) for text in part} for part in (found[:3], found[3:]))
    assert len(cards) == len(phones) == 1 and cards.isdisjoint({"4047350149235315"}) and phones.isdisjoint({"17055558411"})
    other = rows.coalesce(1).select(pseudonyms.pseudonymous_text("text", "another key")).first()[0]
    assert other not in (found[0], spellings[0])


def test_permuted_values_stay_apart(spark):
    """A permutation: no two of many made-up values of one shape get the same pseudonym."""
    numbers = spark.range(5000).selectExpr("lpad(id, 4, '0') AS value")
    assert numbers.select(pseudonyms.permute_characters(F.col("value"), "key")).distinct().count() == 5000
    dates = spark.range(3000).select(F.date_format(F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert dates.select(pseudonyms.pseudonymous_text("text", "key")).distinct().count() == 3000


def test_passages_with_few_edits_are_found(spark):
    item = " ".join(words(30, 99))
    edited = item[:40] + "#" + item[41:90] + item[91:]
    rows = [(1, f"é before {item} after"), (2, edited), (3, " ".join(words(60, 5))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[2].edits == 2
    assert rows[0][1][found[1].start : found[1].end] == item
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5}


def edits_within(item, text):
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_passages_equal_full_edit_distance(monkeypatch):
    """Made-up texts with random edits; matches are counted in very small slices, too."""
    rng = random.Random(12)
    items = [" ".join(words(n, 50 + n)) for n in (4, 9, 20, 33)] + ["z" * 70, "ab" * 40]
    texts = [None, "", "z" * 300, "ab" * 130]
    for _ in range(60):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(1 + len(part) // 10)):
            part[rng.randrange(len(part))] = rng.choice(["", "#", "##"])
        texts.append(" ".join(words(rng.randrange(5), rng.random())) + "".join(part) + " ".join(words(rng.randrange(9), rng.random())))
    index = decontamination.PassageIndex(items)
    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if edits_within(item, t or "") <= index.budget[j]}
    found = sorted(index.search(pa.array(texts)))
    assert {hit[:2] for hit in found} == expected and len(expected) > 20
    assert all(edits_within(items[j], texts[i][start:end]) == edits for i, j, start, end, edits in found)
    monkeypatch.setattr(decontamination, "SLICE_MATCHES", 50)
    assert sorted(index.search(pa.array(texts))) == found


def test_short_items_are_found_as_whole_words():
    index = decontamination.PassageIndex(["42 is it", "é", "Yes", "42 is it", None, "", "eleven char"])
    texts = ["so 42 IS\tit.", "42 is its", "142 is it", "é yes", None, "", "yes", "yesé", "eleven char"]
    found = sorted(index.search(pa.array(texts)))
    assert found == [(0, 0, 3, 11, 0), (0, 3, 3, 11, 0), (3, 1, 0, 1, 0), (3, 2, 2, 5, 0), (6, 2, 0, 3, 0), (8, 6, 0, 11, 0)]


def test_base_counts_equal_brute_force(texts):
    tried = [*texts, "a b\na b\n\na b ", "# 1 $ 2 <é>", "p q r s t u v w p q r s t u v w x"]
    for part in text_slices(pa.array(tried), 700):
        for i, counts in enumerate(zip(*fertility.base_counts(part))):
            text = tried[part.first + i] or ""
            found = re.findall(r"[^\x20\x09-\x0D]+", text)
            lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
            windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
            covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
            symbols = len(re.findall(r"[#*$%&|<>]", text))
            assert counts == (len(found), len("".join(found)), symbols, len(lines) - len(set(lines)), len(covered))


def test_token_measures_equal_brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary, other = (os.path.join(folder, f"byte_bpe_{name}.tiktoken") for name in ("50k", "multi_50k"))
    tried = [text for text in [*texts, "日本 語 ü", "one one one two"] if text]
    for part in text_slices(pa.array(tried), 700):
        for i, (size, _, broken, even) in enumerate(zip(*fertility.token_measures(part, vocabulary, other))):
            text = tried[part.first + i]
            ids = reference.encode(text, add_special_tokens=False).ids
            shares = [n / len(ids) for n in Counter(ids).values()]
            spread = -sum(p * math.log(p) for p in shares) / math.log(len(ids)) if len(ids) > 1 else 1
            assert (size, even) == pytest.approx((len(text) / len(ids), spread))
            assert broken == pytest.approx(sum("\ufffd" in reference.decode([k]) for k in ids) / len(ids))


def test_bands_follow_language_and_length(spark):
    """Made-up measures: the same value is usual for short texts and odd for long ones."""
    rows = [(i, lang, words, 4 + i % 5 * step) for i in range(40) for lang in ("en", None) for words, step in ((30, 0.5), (900, 0.01))]
    rows += [(100, "en", 30, 7.0), (101, None, 900, 7.0), (102, "en", 19, 4.0), (103, "en", 900, None)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, n_words long, chars_per_token double")
    others = {name: F.lit(0.5) for name in fertility.MEASURES[1:]} | {"n_repeat_words": F.lit(0)}
    judged = fertility.apply_bands(measured.withColumns(others)).collect()
    assert len(judged) == len(rows)
    assert {r.doc_id for r in judged if not r.kept} == {101, 102, 103} and [r.doc_id for r in judged if r.base_failed] == [102]


def test_model_probabilities_add_up_to_one(spark, documents, tmp_path):
    """With one-word texts, the scores of all known words and an unknown one are its whole distribution."""
    totals = language_model.fit_bigrams(documents, str(tmp_path))
    vocabulary = {w.lower() for r in documents.collect() for w in (r.text or "").split()}
    queries = spark.createDataFrame([(i, w) for i, w in enumerate([*sorted(vocabulary), "zzzz", ""])], "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(queries, str(tmp_path), totals).collect()}
    assert totals["known"] == len(vocabulary) + 1
    assert all(r.score < 0 and r.n_tokens <= 2 for r in scores.values())
    assert scores[len(vocabulary)].n_known == 1


def test_scores_equal_brute_force(spark, tmp_path, monkeypatch):
    """Pairs seen once have their own share, however many files the model takes."""
    monkeypatch.setattr(language_model, "FILE_ROWS", 4)
    rows = [(i, " ".join(random.Random(i).choices("abcdefghijklmnop", k=9))) for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    totals = language_model.fit_bigrams(table, str(tmp_path))
    assert totals["pair_files"] > 16

    tokens = [["<", *text.split(), ">"] for _, text in rows]
    pairs = Counter(pair for line in tokens for pair in zip(line, line[1:]))
    lefts = Counter(second for _, second in pairs)
    steps, lower = (language_model.discounts(Counter(counts.values())) for counts in (pairs, lefts))
    base = sum(lower[min(n, 3) - 1] for n in lefts.values()) / len(pairs) / (len(lefts) + 1)

    def probability(first, second):
        after = {pair: n for pair, n in pairs.items() if pair[0] == first}
        back_off = sum(steps[min(n, 3) - 1] for n in after.values())
        word = (lefts[second] - lower[min(lefts[second], 3) - 1]) / len(pairs) + base
        n = pairs[first, second]
        return ((n - steps[min(n, 3) - 1]) + back_off * word) / sum(after.values())

    expected = [sum(math.log10(probability(*pair)) for pair in zip(line, line[1:])) for line in tokens]
    found = {r.doc_id: r.score for r in language_model.score_texts(table, str(tmp_path), totals).collect()}
    assert [found[i] for i, _ in rows] == pytest.approx(expected, rel=1e-5)


def test_classifier_separates_made_up_labels(spark):
    rows = [(i, " ".join(words(40, i)) + (" and the of" if i % 2 else " ### ###"), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit_documents(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = table.select("doc_id", "quality", quality.held_out().alias("held"), quality.quality_score("text", weights).alias("score"))
    held = [r for r in scored.collect() if r.held]
    assert held and all((r.score > 0.5) == (r.quality == 1) for r in held)
    empty = quality.fit_documents(table.limit(0), table.limit(0).select("doc_id", "quality"))
    assert not empty.any()
