"""Text mining over a folder of plain-text documents.

Every ``corpus_files`` row is a document named by its ``file_path``; empty
files count as documents and copies stay separate. The cleaned, stemmed
document-term matrix is saved once per session and state of the corpus, and every
term query reads that table. So is the tree of the clustered terms. If the corpus's
files change, both are built anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.stopwords import CORPUS_JUNK_WORDS, SNOWBALL_ENGLISH
from tessera.operators import clustering as cl
from tessera.operators import text as tx
from tessera.session import bound_batches, fresh_path, materialize
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.tables import load_table, table_path

DENSE_SPARSITY = 0.1
CLUSTER_SPARSITY = 0.15
FREQUENT = 300
BAR_CHART = 500
CLOUD_MIN_FREQ = 250
CLOUD_MAX_WORDS = 100
FULL_LIMIT = 0.98
PRUNED_LIMIT = 0.90
CUT_CLUSTERS = 5
KMEANS_K = 2
KMEANS_SEED = 142
# Stemming holds a batch as Python strings, before and after.
STEM_BATCH = "1m"


def _words_sql(words) -> str:
    alternatives = "|".join(w.replace("'", "''") for w in sorted(set(words), key=lambda w: (-len(w), w)))
    # RE2 has no look-behind: match the word with its neighbours and put them back.
    # Adjacent words share a neighbour, so a second pass removes the ones the first skipped.
    pattern = f"(^|[^\\p{{L}}\\p{{N}}_])(?:{alternatives})([^\\p{{L}}\\p{{N}}_]|$)"
    return pattern


_WORDS = _words_sql([*SNOWBALL_ENGLISH, *CORPUS_JUNK_WORDS])

CORPUS_CLEAN_SQL = f"""
SELECT doc_id, regexp_replace(
    regexp_replace(regexp_replace(cleaned, '{_WORDS}', '\\1\\2', 'g'), '{_WORDS}', '\\1\\2', 'g'),
    '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS text
FROM (SELECT file_path AS doc_id,
             lower(regexp_replace(regexp_replace(text, '[!-/:-@\\[-`{{-~]', '', 'g'), '[0-9]', '', 'g')) AS cleaned
      FROM corpus_files)
"""

# The matrix without stemming: the cleaned text split on single spaces, terms
# of at least three characters. Stemming has no SQL form, so this states
# everything around it.
UNSTEMMED_TERM_COUNTS_SQL = f"""
SELECT doc_id, term, CAST(count(*) AS BIGINT) AS n
FROM (SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM ({CORPUS_CLEAN_SQL}))
WHERE length(term) >= {tx.MIN_TERM_LENGTH}
GROUP BY doc_id, term
"""

_SAVED: dict[tuple[str, ...], str] = {}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark, STEM_BATCH)
    return load_table(spark, data_dir, "corpus_files").select(F.col("file_path").alias("doc_id"), "text")


def corpus_state(spark: SparkSession, data_dir: str) -> str:
    """A checksum of the names, sizes and times of the corpus's files."""
    found = load_table(spark, data_dir, "corpus_files").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = found.distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64(*found.columns).cast("decimal(38,0)"))).first()
    return f"{files[0]}:{files[1]}"


def saved(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame], anew: bool = False) -> DataFrame:
    """Table ``name`` of the corpus as it is now, built and written if this session has none yet (or ``anew``)."""
    key = (spark.sparkContext.applicationId, table_path(data_dir, "corpus_files"), corpus_state(spark, data_dir), name)
    if anew or key not in _SAVED:
        path = fresh_path(spark, name)
        build().write.parquet(path)
        _SAVED[key] = path
    return spark.read.parquet(_SAVED[key])


def term_matrix(spark: SparkSession, data_dir: str, anew: bool = False) -> tuple[DataFrame, int]:
    """The saved document-term matrix, and the number of documents, empty ones included."""
    docs = _documents(spark, data_dir)
    return saved(spark, data_dir, "doc_term_matrix", lambda: tx.doc_term_matrix(docs), anew), docs.count()


def corpus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cleaned, not stemmed."""
    return tx.clean_corpus(_documents(spark, data_dir))


def corpus_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cleaned and stemmed."""
    return tx.clean_corpus(_documents(spark, data_dir), stem=True)


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the sparse document-term matrix."""
    return term_matrix(spark, data_dir, anew=True)[0]


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's sorted (doc_id, n) postings."""
    return tx.term_postings(term_matrix(spark, data_dir)[0])


def dtm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sparsity of the matrix."""
    dtm, n_docs = term_matrix(spark, data_dir)
    return tx.matrix_stats(dtm, n_docs)


def _stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    dtm, n_docs = term_matrix(spark, data_dir)
    return dtm, tx.term_stats(dtm), n_docs


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frequency of every term."""
    return _stats(spark, data_dir)[1].select("term", "freq")


def dense_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms found in more than 90% of the documents."""
    _, stats, n_docs = _stats(spark, data_dir)
    return tx.dense_terms(stats, n_docs, DENSE_SPARSITY).select("term", "n_docs", "freq")


def extreme_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 6 rarest, the 6 commonest and the 14 most frequent terms."""
    return tx.extreme_terms(_stats(spark, data_dir)[1].select("term", "freq"))


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms per frequency for the 20 lowest and 20 highest frequencies."""
    return tx.frequency_spectrum(_stats(spark, data_dir)[1].select("term", "freq"))


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms occurring at least 300 times, flagged above 500 for the bar chart."""
    freq = _stats(spark, data_dir)[1]
    return freq.where(F.col("freq") >= FREQUENT).select("term", "freq", (F.col("freq") > BAR_CHART).alias("over_500"))


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights: terms with freq >= 250 and the top 100, as freq / max."""
    freq = _stats(spark, data_dir)[1].select("term", "freq")
    top = freq.agg(F.max("freq")).first()[0]
    if top is None:
        return freq.sparkSession.createDataFrame([], "list string, term string, freq long, weight double")
    weight = (F.col("freq") / F.lit(float(top))).alias("weight")
    by_min = freq.where(F.col("freq") >= CLOUD_MIN_FREQ).select(F.lit("min_freq").alias("list"), "term", "freq", weight)
    by_top = freq.orderBy(F.col("freq").desc(), F.col("term").asc()).limit(CLOUD_MAX_WORDS)
    by_top = by_top.select(F.lit("max_words").alias("list"), "term", "freq", weight)
    return by_min.unionByName(by_top)


def term_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong correlations with the commonest terms, on the full and pruned matrix."""
    dtm, stats, n_docs = _stats(spark, data_dir)
    order = [F.col("freq").desc(), F.col("term").asc()]
    full_queries = [r["term"] for r in stats.orderBy(*order).limit(2).collect()]
    pruned = tx.dense_terms(stats, n_docs, DENSE_SPARSITY)
    pruned_queries = [r["term"] for r in pruned.orderBy(*order).limit(1).collect()]
    full = tx.term_associations(dtm, stats, n_docs, full_queries, stats, FULL_LIMIT)
    part = tx.term_associations(dtm, stats, n_docs, pruned_queries, pruned, PRUNED_LIMIT)
    return full.select(F.lit("full").alias("call"), "*").unionByName(part.select(F.lit("pruned").alias("call"), "*"))


def _pruned(spark: SparkSession, data_dir: str):
    dtm, stats, n_docs = _stats(spark, data_dir)
    kept = tx.dense_terms(stats, n_docs, CLUSTER_SPARSITY).select("term")
    index = materialize(cl.term_index(spark, kept), "term-index")
    p = index.count()
    dist = materialize(cl.term_distances(cl.gram_matrix(dtm, index, p), index), "term-distances")
    return index, dist, p


def term_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between all pairs of terms kept at sparsity 0.15."""
    return _pruned(spark, data_dir)[1]


def _ward_tree(spark: SparkSession, data_dir: str, anew: bool = False) -> DataFrame:
    def build() -> DataFrame:
        index, dist, _ = _pruned(spark, data_dir)
        return cl.ward_linkage(spark, dist, index.select("term"))

    return saved(spark, data_dir, "ward_tree", build, anew)


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ward merges of the pruned terms on unsquared distances, built and saved."""
    return _ward_tree(spark, data_dir, anew=True)


def term_clusters_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved Ward tree of the pruned terms cut into 5 clusters."""
    _, stats, n_docs = _stats(spark, data_dir)
    terms = tx.dense_terms(stats, n_docs, CLUSTER_SPARSITY).select("term")
    return cl.cut_tree(_ward_tree(spark, data_dir), terms, CUT_CLUSTERS)


def term_cooccurrence_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five terms that each term kept at sparsity 0.15 shares most documents with."""
    dtm, stats, n_docs = _stats(spark, data_dir)
    return tx.cooccurring_terms(dtm, tx.dense_terms(stats, n_docs, CLUSTER_SPARSITY))


def collection_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms found more or less often in a collection than in the whole corpus."""
    files = load_table(spark, data_dir, "corpus_files").select(F.col("file_path").alias("doc_id"), "collection")
    return tx.key_terms(term_matrix(spark, data_dir)[0], files)


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring terms and how far they are from meeting by chance."""
    return tx.neighbour_terms(corpus_stem(spark, data_dir))


def _kmeans(spark: SparkSession, data_dir: str):
    index, dist, p = _pruned(spark, data_dir)
    features = materialize(cl.distance_rows(dist, index, p), "distance-rows")
    return features, cl.kmeans_terms(features, KMEANS_K, KMEANS_SEED)


def kmeans_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way k-means of the pruned terms on their distance rows."""
    return _kmeans(spark, data_dir)[1]


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the distance rows, with k-means labels."""
    features, labels = _kmeans(spark, data_dir)
    return cl.principal_projection(features).join(labels, "term").select("term", "cluster", "pc1", "pc2")


def dtm_dense_csv_job(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Export the dense matrix over the terms kept at sparsity 0.15 (one row
    per document, zeros filled in) as CSV, and read it back."""
    dtm, stats, n_docs = _stats(spark, data_dir)
    kept = tx.dense_terms(stats, n_docs, CLUSTER_SPARSITY).select("term")
    terms = sorted(r.term for r in kept.collect())
    write_csv(tx.dense_matrix(dtm, _documents(spark, data_dir), terms), output_path)
    return read_csv(spark, output_path)


def dtm_dense_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense document-term matrix of the pruned terms, saved as CSV."""
    return dtm_dense_csv_job(spark, data_dir, fresh_path(spark, "dtm_dense_csv"))
