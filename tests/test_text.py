"""Cleaning, stemming and term statistics on literal documents."""

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.porter2 import stem
from tessera.operators import text as tx
from tessera.operators import clustering as cl
from tessera.plans import textmining


def docs(spark, texts):
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "doc_id string, text string")


def test_cleaning_order(spark):
    got = tx.clean_corpus(docs(spark, ["Don't stop: the 3 well-armed Heavens, yoyo!"])).first().text
    assert got == "dont stop wellarmed heavens "
    stemmed = tx.clean_corpus(docs(spark, ["Don't stop: the 3 well-armed Heavens, yoyo!"]), stem=True).first().text
    assert stemmed.split() == ["dont", "stop", "wellarm", "heaven"]


def test_stop_words_respect_unicode_words(spark):
    text = "the cat’s hat_the mé thé and"
    got = tx.clean_corpus(docs(spark, [text])).first().text
    # NBSP, curly quote and the combining accent end a word; "é" does not, and
    # "_" is punctuation, deleted before words are looked up.
    assert got == " cat’s hatthe ́ thé "


def test_porter2_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "ties": "tie", "hopping": "hop", "generously": "generous",
             "communication": "communic", "dying": "die", "succeeding": "succeed", "knightly": "knight", "by": "by"}
    assert {w: stem(w) for w in pairs} == pairs


def test_small_matrix(spark):
    # Made-up three-document corpus for the test.
    d = docs(spark, ["heaven heaven arm", "heaven contract", "contract contract contract ox"])
    dtm = tx.doc_term_matrix(d).cache()
    assert sorted((r.doc_id, r.term, r.n) for r in dtm.collect()) == [
        ("d0", "arm", 1), ("d0", "heaven", 2), ("d1", "contract", 1), ("d1", "heaven", 1), ("d2", "contract", 3)]
    s = tx.matrix_stats(dtm, 3).first()
    assert (s.n_docs, s.n_terms, s.nnz, s.max_term_len) == (3, 3, 5, 8) and math.isclose(s.sparsity, 4 / 9)
    stats = tx.term_stats(dtm)
    assert {r.term for r in tx.dense_terms(stats, 3, 0.5).collect()} == {"heaven", "contract"}
    assoc = tx.term_associations(dtm, stats, 3, ["heaven"], stats, 0.8).collect()
    assert [(r.other, r.corr) for r in assoc] == [("arm", 0.87)]
    index = cl.term_index(spark, stats.select("term"))
    dist = {(r.a, r.b): r.dist for r in cl.term_distances(cl.gram_matrix(dtm, index, 3), index).collect()}
    assert dist == {("arm", "heaven"): math.sqrt(2), ("arm", "contract"): math.sqrt(11), ("contract", "heaven"): math.sqrt(13)}


def test_empty_documents_count(spark):
    d = docs(spark, ["", "alpha beta", "the of and"])
    dtm = tx.doc_term_matrix(d)
    assert tx.matrix_stats(dtm, d.count()).first().n_docs == 3
    assert tx.matrix_stats(dtm.where("false"), 3).first().sparsity is None


def test_term_totals_equal_token_counts(spark, data_root):
    corpus = spark.read.parquet(os.path.join(data_root, "odd", "corpus_files.parquet")).select(
        F.col("file_path").alias("doc_id"), "text")
    stemmed = tx.clean_corpus(corpus, stem=True)
    tokens = stemmed.select(F.explode(F.split("text", " ")).alias("t")).where(F.length("t") >= 3).count()
    total = tx.doc_term_matrix(corpus).agg(F.sum("n")).first()[0]
    assert total == tokens


def test_dense_export_fills_zeros(spark):
    d = docs(spark, ["heaven heaven arm", "heaven contract", "contract contract contract ox", ""])
    dense = tx.dense_matrix(tx.doc_term_matrix(d), d, ["arm", "contract", "heaven"])
    assert sorted(map(tuple, dense.collect())) == [
        ("d0", 1, 0, 2), ("d1", 0, 1, 1), ("d2", 0, 3, 0), ("d3", 0, 0, 0)]


def test_corpus_folder_keeps_empty_files(spark, tmp_path):
    from tessera.sources.corpus import read_corpus

    # Made-up files for the test: a two-line file, an empty one, a name with a space.
    (tmp_path / "texts" / "a").mkdir(parents=True)
    (tmp_path / "texts" / "b").mkdir(parents=True)
    (tmp_path / "texts" / "a" / "x.txt").write_text("hello world\nline two", encoding="utf-8")
    (tmp_path / "texts" / "b" / "empty.txt").write_text("", encoding="utf-8")
    (tmp_path / "texts" / "b" / "sp ace.txt").write_text("café", encoding="utf-8")
    got = sorted(map(tuple, read_corpus(spark, str(tmp_path)).collect()))
    assert got == [("texts/a/x.txt", "hello world\nline two", 20), ("texts/b/empty.txt", "", 0),
                   ("texts/b/sp ace.txt", "café", 4)]


def test_term_lists(spark):
    freq = spark.createDataFrame([("a", 1), ("b", 1), ("c", 5), ("d", 9)], "term string, freq long")
    assert sorted(map(tuple, tx.extreme_terms(freq, 2, 2, 1).collect())) == [
        ("commonest", 1, "c", 5), ("commonest", 2, "d", 9), ("rarest", 1, "a", 1), ("rarest", 2, "b", 1), ("top", 1, "d", 9)]
    assert sorted(map(tuple, tx.frequency_spectrum(freq, 2).collect())) == [
        ("head", 1, 2), ("head", 5, 1), ("tail", 5, 1), ("tail", 9, 1)]


def test_postings_are_sorted(spark):
    dtm = spark.createDataFrame([("d1", "a", 2), ("d0", "a", 1), ("d1", "b", 3)], "doc_id string, term string, n long")
    got = {r.term: (r.n_docs, [tuple(p) for p in r.postings]) for r in tx.term_postings(dtm).collect()}
    assert got == {"a": (2, [("d0", 1), ("d1", 2)]), "b": (1, [("d1", 3)])}


def made_up_matrix(spark, counts):
    rows = [(doc, term, n) for doc, own in counts.items() for term, n in own.items()]
    return spark.createDataFrame(rows, "doc_id string, term string, n long").repartition(3)


def random_counts(docs=40, terms=12):
    """Made-up term counts; the first terms are in most documents."""
    rng = random.Random(6)
    return {f"d{i}": {f"t{t:02}": rng.randint(1, 5) for t in range(terms) if rng.random() > t / terms} for i in range(docs)}


def test_cooccurring_terms_equal_brute_force(spark):
    counts = random_counts()
    kept = spark.createDataFrame([("t00",), ("t03",), ("t01",)], "term string")
    found = sorted(map(tuple, tx.cooccurring_terms(made_up_matrix(spark, counts), kept).collect()))
    expected = []
    for term in ("t00", "t01", "t03"):
        shared = Counter(other for own in counts.values() if term in own for other in own if other != term)
        first = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(term, k + 1, other, n) for k, (other, n) in enumerate(first)]
    assert found == expected
    alone = made_up_matrix(spark, {"d": {"t00": 2}})
    assert tx.cooccurring_terms(alone, kept).collect() == []


def test_key_terms_of_collections(spark):
    counts = random_counts()
    place = {doc: f"c{i % 3}" for i, doc in enumerate(counts)}
    matrix = made_up_matrix(spark, counts)
    found = tx.key_terms(matrix, spark.createDataFrame(list(place.items()), "doc_id string, collection string")).collect()
    sums = Counter()
    for doc, own in counts.items():
        for term, n in own.items():
            sums[place[doc], term] += n
    total = sum(sums.values())
    assert {(r.collection, r.term): r.freq for r in found} == sums
    for r in found:
        size = sum(n for (c, _), n in sums.items() if c == r.collection)
        b = sum(n for (c, t), n in sums.items() if t == r.term and c != r.collection)
        expected = size * (r.freq + b) / total
        rest = b * math.log(b / (r.freq + b - expected)) if b else 0
        assert math.isclose(r.expected, expected) and abs(r.score - 2 * (r.freq * math.log(r.freq / expected) + rest)) < 0.0051
    one = tx.key_terms(matrix, spark.createDataFrame([(doc, "all") for doc in counts], "doc_id string, collection string"))
    assert {r.score for r in one.collect()} == {0.0}


def test_neighbouring_terms(spark):
    found = {(r.first, r.second): r for r in tx.neighbour_terms(docs(spark, ["red fox a red fox blue fox", "lone", "", None])).collect()}
    assert {pair: r.n for pair, r in found.items()} == {("red", "fox"): 2, ("fox", "red"): 1, ("fox", "blue"): 1, ("blue", "fox"): 1}
    assert (round(found["red", "fox"].expected, 2), found["red", "fox"].score) == (1.2, 2.91)


def test_a_filter_on_stems_does_not_stem_twice(spark, capsys):
    corpus = docs(spark, ["red foxes"])
    tx.clean_corpus(corpus, stem=True).where(F.length("text") > 3).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    tx.doc_term_matrix(corpus).explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("ArrowEvalPython") == 1


def test_texts_are_stemmed_in_small_batches(spark, tmp_path):
    """600 made-up texts of 10 kB reach the Python workers in several batches."""
    rows = spark.range(600).selectExpr("concat('texts/', id) AS file_path", "'c' AS collection", "repeat('fox owls ', 1100) AS text")
    rows.coalesce(1).write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stemmed = textmining.corpus_stem(spark, str(tmp_path))
    batch_size = F.pandas_udf(lambda texts: texts.str.len() * 0 + len(texts), "long")
    sizes = stemmed.select(batch_size("text").alias("n"), "text").collect()
    assert len(sizes) == 600 and sizes[0].text.startswith("fox owl fox")
    assert max(row.n for row in sizes) < 200


def test_a_changed_corpus_is_noticed(spark, tmp_path):
    def write(name, text):
        rows = spark.createDataFrame([(f"texts/{name}", "c", text)], "file_path string, collection string, text string")
        rows.write.mode("append").parquet(f"{tmp_path}/corpus_files.parquet")
        return {r.term: r.freq for r in textmining.term_frequencies(spark, str(tmp_path)).collect()}

    assert write("a", "fox fox") == {"fox": 2}
    assert write("b", "fox owl") == {"fox": 3, "owl": 1}
    saved = dict(textmining._SAVED)
    assert {r.term for r in textmining.term_frequencies(spark, str(tmp_path)).collect()} == {"fox", "owl"} and textmining._SAVED == saved


def test_frequent_terms_and_weights(spark, tmp_path):
    text = " ".join(["fox"] * 600 + ["owl"] * 300 + ["elk"] * 299 + ["bat"] * 249)
    rows = spark.createDataFrame([("texts/a", "c", text)], "file_path string, collection string, text string")
    rows.write.parquet(f"{tmp_path}/corpus_files.parquet")
    assert sorted(map(tuple, textmining.frequent_terms(spark, str(tmp_path)).collect())) == [("fox", 600, True), ("owl", 300, False)]
    weights = {(r.list, r.term): round(r.weight, 3) for r in textmining.term_weights(spark, str(tmp_path)).collect()}
    every = {"fox": 1.0, "owl": 0.5, "elk": 0.498, "bat": 0.415}
    assert weights == {("max_words", term): w for term, w in every.items()} | {("min_freq", term): w for term, w in every.items() if term != "bat"}
