"""The term-matrix path without stemming against its SQL, on real corpora."""

import os

import pytest
from pyspark.sql import functions as F

from frame_rows import duck_rows, rows_of
from tessera.operators import text as tx
from tessera.plans.textmining import UNSTEMMED_TERM_COUNTS_SQL


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def corpus(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    docs = spark.read.parquet(os.path.join(data_dir, "corpus_files.parquet")).select(
        F.col("file_path").alias("doc_id"), "text")
    return data_dir, docs, tx.doc_term_matrix(docs, stem=False).cache(), docs.count()


def test_unstemmed_matrix(corpus):
    data_dir, _, dtm, _ = corpus
    assert rows_of(dtm) == duck_rows(data_dir, UNSTEMMED_TERM_COUNTS_SQL)


def test_unstemmed_statistics(corpus):
    data_dir, _, dtm, n_docs = corpus
    sql = f"""
        SELECT CAST({n_docs} AS BIGINT), CAST(count(DISTINCT term) AS BIGINT), CAST(count(*) AS BIGINT),
               1 - count(*) / ({n_docs} * count(DISTINCT term)), CAST(max(length(term)) AS INTEGER)
        FROM ({UNSTEMMED_TERM_COUNTS_SQL})"""
    assert rows_of(tx.matrix_stats(dtm, n_docs)) == duck_rows(data_dir, sql)
    stats_sql = f"""SELECT term, CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT), CAST(sum(n * n) AS BIGINT)
                    FROM ({UNSTEMMED_TERM_COUNTS_SQL}) GROUP BY term"""
    assert rows_of(tx.term_stats(dtm)) == duck_rows(data_dir, stats_sql)
    dense_sql = f"""SELECT term, CAST(count(*) AS BIGINT), CAST(sum(n) AS BIGINT), CAST(sum(n * n) AS BIGINT)
                    FROM ({UNSTEMMED_TERM_COUNTS_SQL}) GROUP BY term HAVING count(*) > {n_docs} * 0.85"""
    assert rows_of(tx.dense_terms(tx.term_stats(dtm), n_docs, 0.15)) == duck_rows(data_dir, dense_sql)


def test_unstemmed_extremes_and_spectrum(corpus):
    data_dir, _, dtm, _ = corpus
    freq = tx.term_stats(dtm).select("term", "freq")
    f = f"SELECT term, sum(n) AS freq FROM ({UNSTEMMED_TERM_COUNTS_SQL}) GROUP BY term"
    extremes_sql = f"""
        SELECT 'rarest', CAST(row_number() OVER (ORDER BY freq, term) AS INTEGER) AS r, term, CAST(freq AS BIGINT)
        FROM ({f}) QUALIFY r <= 6
        UNION ALL
        SELECT 'commonest', CAST(row_number() OVER (ORDER BY freq, term) AS INTEGER), term, CAST(freq AS BIGINT)
        FROM (SELECT * FROM ({f}) ORDER BY freq DESC, term DESC LIMIT 6)
        UNION ALL
        SELECT 'top', CAST(row_number() OVER (ORDER BY freq DESC, term) AS INTEGER) AS r, term, CAST(freq AS BIGINT)
        FROM ({f}) QUALIFY r <= 14"""
    assert rows_of(tx.extreme_terms(freq)) == duck_rows(data_dir, extremes_sql)
    spectrum_sql = f"""
        WITH s AS (SELECT freq, CAST(count(*) AS BIGINT) AS n FROM ({f}) GROUP BY freq)
        SELECT * FROM (SELECT 'head', CAST(freq AS BIGINT), n FROM s ORDER BY freq LIMIT 20)
        UNION ALL SELECT * FROM (SELECT 'tail', CAST(freq AS BIGINT), n FROM s ORDER BY freq DESC LIMIT 20)"""
    assert rows_of(tx.frequency_spectrum(freq)) == duck_rows(data_dir, spectrum_sql)


def test_unstemmed_term_distances(spark, corpus):
    from tessera.operators import clustering as cl

    data_dir, _, dtm, n_docs = corpus
    kept = tx.dense_terms(tx.term_stats(dtm), n_docs, 0.15).select("term")
    index = cl.term_index(spark, kept)
    p = index.count()
    got = cl.term_distances(cl.gram_matrix(dtm, index, p), index)
    m = UNSTEMMED_TERM_COUNTS_SQL
    sql = f"""
        WITH kept AS (SELECT term FROM ({m}) GROUP BY term HAVING count(*) > {n_docs} * 0.85),
        d AS (SELECT * FROM ({m}) WHERE term IN (SELECT term FROM kept)),
        sq AS (SELECT term, sum(n * n) AS s FROM d GROUP BY term),
        xy AS (SELECT x.term AS a, y.term AS b, sum(x.n * y.n) AS s FROM d x JOIN d y ON x.doc_id = y.doc_id
               WHERE x.term < y.term GROUP BY x.term, y.term),
        pairs AS (SELECT x.term AS a, y.term AS b FROM kept x JOIN kept y ON x.term < y.term)
        SELECT pairs.a, pairs.b, sqrt(sa.s + sb.s - 2 * coalesce(xy.s, 0)) AS dist
        FROM pairs JOIN sq sa ON sa.term = pairs.a JOIN sq sb ON sb.term = pairs.b
        LEFT JOIN xy ON xy.a = pairs.a AND xy.b = pairs.b"""
    assert rows_of(got) == duck_rows(data_dir, sql)
