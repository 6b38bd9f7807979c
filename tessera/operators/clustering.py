"""Clustering of terms by their document-count vectors.

The terms clustered are those that survive sparse-term pruning, so their
number is bounded by the vocabulary, not by the corpus. The corpus-sized
work (dot products over all documents) is pre-aggregated per partition;
the iterative work (Ward merges, tree cuts) runs as rounds of small Spark
joins and aggregations, each round written out as a table to cut the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.session import materialize

# KMeans stops by itself once no centre moves by more than rounding does.
UNTIL_SETTLED = 2**31 - 1


def term_index(spark: SparkSession, terms: DataFrame) -> DataFrame:
    """``(term, idx)`` with ``idx`` 0-based in byte order of the term."""
    return with_position(terms.select("term").distinct(), [F.col("term").asc()], "idx").select(
        "term", (F.col("idx") - 1).cast("int").alias("idx")
    )


def gram_matrix(dtm: DataFrame, index: DataFrame, p: int) -> DataFrame:
    """``(i, j, g)``: sums over documents of n_i * n_j for every pair of the
    ``p`` indexed terms, zeros included.

    Each document's counts become a dense vector of length ``p``; every
    partition adds up ``X^T X`` for its documents and emits p*p cells, which
    are then summed per cell. No per-document term pairs are ever shuffled.
    """
    cells = dtm.join(F.broadcast(index), "term").select("doc_id", "idx", "n")
    per_doc = cells.groupBy("doc_id").agg(F.collect_list(F.struct("idx", "n")).alias("v"))

    # Documents per dense block, so a block holds about two million cells.
    block = max(1, 2_000_000 // max(p, 1))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((p, p))
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                vectors = batch.column("v").slice(start, block)
                row = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors))
                idx, n = vectors.flatten().flatten()
                x = np.zeros((len(vectors), p))
                x[row, idx] = n
                gram += x.T @ x
        i, j = np.indices((p, p), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([i.ravel(), j.ravel(), gram.ravel()], ["i", "j", "g"])

    sums = per_doc.mapInArrow(partial, "i int, j int, g double")
    return sums.groupBy("i", "j").agg(F.sum("g").alias("g"))


def term_distances(gram: DataFrame, index: DataFrame) -> DataFrame:
    """Euclidean distance ``sqrt(g_aa + g_bb - 2 g_ab)`` for every pair a < b."""
    diag = gram.where(F.col("i") == F.col("j")).select("i", F.col("g").alias("gi"))
    off = gram.where(F.col("i") < F.col("j"))
    d = (
        off.join(F.broadcast(diag), "i")
        .join(F.broadcast(diag.select(F.col("i").alias("j"), F.col("gi").alias("gj"))), "j")
        .select("i", "j", F.sqrt(F.greatest(F.col("gi") + F.col("gj") - 2 * F.col("g"), F.lit(0.0))).alias("dist"))
    )
    a = index.select(F.col("idx").alias("i"), F.col("term").alias("a"))
    b = index.select(F.col("idx").alias("j"), F.col("term").alias("b"))
    return d.join(F.broadcast(a), "i").join(F.broadcast(b), "j").select("a", "b", "dist")


# One Ward round in three statements over the previous round's table {state}:
# merge heights of all cluster pairs, the mutual nearest pairs that merge,
# and the next state (clusters, re-summed pairs, this round's merges).
WARD_HEIGHTS_SQL = """
WITH clusters AS (SELECT a AS cid, size, s AS t FROM {state} WHERE kind = 'c'),
pairs AS (SELECT a AS c1, b AS c2, s FROM {state} WHERE kind = 'p')
SELECT p.c1, p.c2, p.s, x.size AS n1, y.size AS n2, x.t AS t1, y.t AS t2,
       (x.size * y.size / (x.size + y.size))
       * (2 * p.s / (x.size * y.size) - x.t / (x.size * x.size) - y.t / (y.size * y.size)) AS h
FROM pairs p JOIN clusters x ON p.c1 = x.cid JOIN clusters y ON p.c2 = y.cid
"""

WARD_MERGES_SQL = """
WITH both_ways AS (SELECT c1 AS c, c2 AS o, h FROM {heights} UNION ALL SELECT c2 AS c, c1 AS o, h FROM {heights}),
nearest AS (SELECT c, min(struct(h, o)) AS best FROM both_ways GROUP BY c),
mutual AS (
    SELECT a.c AS c1, a.best.o AS c2 FROM nearest a JOIN nearest b ON a.best.o = b.c AND b.best.o = a.c
    WHERE a.c < a.best.o)
SELECT h.c1 AS l, h.c2 AS r, h.h, h.n1 + h.n2 AS size, h.t1 + h.t2 + 2 * h.s AS t
FROM {heights} h JOIN mutual ON h.c1 = mutual.c1 AND h.c2 = mutual.c2
"""

WARD_NEXT_SQL = """
WITH clusters AS (SELECT a AS cid, size, s AS t FROM {state} WHERE kind = 'c'),
pairs AS (SELECT a AS c1, b AS c2, s FROM {state} WHERE kind = 'p'),
relabel AS (SELECT r AS old, l AS new FROM {merged}),
new_clusters AS (
    SELECT c.cid, c.size, c.t FROM clusters c
    LEFT JOIN relabel g ON c.cid = g.old LEFT JOIN {merged} m ON c.cid = m.l
    WHERE g.old IS NULL AND m.l IS NULL
    UNION ALL SELECT l AS cid, size, t FROM {merged}),
renamed AS (
    SELECT coalesce(r1.new, p.c1) AS x, coalesce(r2.new, p.c2) AS y, p.s
    FROM pairs p LEFT JOIN relabel r1 ON p.c1 = r1.old LEFT JOIN relabel r2 ON p.c2 = r2.old),
new_pairs AS (
    SELECT least(x, y) AS c1, greatest(x, y) AS c2, sum(s) AS s FROM renamed WHERE x <> y
    GROUP BY least(x, y), greatest(x, y))
SELECT 'c' AS kind, cid AS a, CAST(NULL AS STRING) AS b, size, t AS s, CAST(NULL AS DOUBLE) AS h FROM new_clusters
UNION ALL SELECT 'p', c1, c2, CAST(NULL AS BIGINT), s, CAST(NULL AS DOUBLE) FROM new_pairs
UNION ALL SELECT 'm', l, r, size, CAST(NULL AS DOUBLE), h FROM {merged}
"""


def ward_linkage(spark: SparkSession, dist: DataFrame, terms: DataFrame) -> DataFrame:
    """Ward's method applied to the given (unsquared) distances.

    With S_AB the sum of distances between members of A and B (S_AA over
    ordered pairs), the merge height of clusters of sizes a and b is
    ``ab/(a+b) * (2 S_AB/(ab) - S_AA/a^2 - S_BB/b^2)``, which is what the
    Lance-Williams update of Ward's method produces. S is additive, so a
    round finds every cluster's nearest neighbour (ties by smallest id),
    merges all mutual pairs at once, relabels and re-sums. Ward's method is
    reducible, so these merges are those of the one-at-a-time algorithm;
    the merges are numbered by height at the end.

    Each round is three SQL statements over the previous round's written
    table, which holds the clusters (``kind = 'c'``: id = smallest term, size,
    S_AA), the cluster pairs (``'p'``: S_AB) and the merges of that round
    (``'m'``). The round's merges are written as their own small table before
    the next state is built from them.
    """
    first = terms.selectExpr(
        "'c' AS kind", "term AS a", "CAST(NULL AS STRING) AS b", "CAST(1 AS BIGINT) AS size",
        "CAST(0.0 AS DOUBLE) AS s", "CAST(NULL AS DOUBLE) AS h",
    ).unionByName(
        dist.selectExpr(
            "'p' AS kind", "a", "b", "CAST(NULL AS BIGINT) AS size", "CAST(dist AS DOUBLE) AS s", "CAST(NULL AS DOUBLE) AS h"
        )
    )
    current = materialize(first, "ward-round")
    tag = uuid.uuid4().hex[:12]
    names = {"state": f"ward_state_{tag}", "heights": f"ward_heights_{tag}", "merged": f"ward_merged_{tag}"}
    rounds = []
    remaining = current.where("kind = 'c'").count()
    try:
        while remaining > 1:
            current.createOrReplaceTempView(names["state"])
            heights = spark.sql(WARD_HEIGHTS_SQL.format(**names)).cache()
            heights.createOrReplaceTempView(names["heights"])
            merged = materialize(spark.sql(WARD_MERGES_SQL.format(**names)), "ward-merges")
            merged.createOrReplaceTempView(names["merged"])
            current = materialize(spark.sql(WARD_NEXT_SQL.format(**names)), "ward-round")
            heights.unpersist()
            rounds.append(current.where("kind = 'm'").withColumn("round", F.lit(len(rounds))))
            left = current.where("kind = 'c'").count()
            if left >= remaining:
                raise ValueError("no mutual nearest clusters: every pair of terms needs a distance")
            remaining = left
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)
    if not rounds:
        return spark.createDataFrame([], "step long, left_term string, right_term string, height double, size long")
    merges = rounds[0]
    for r in rounds[1:]:
        merges = merges.unionByName(r)
    merges = merges.selectExpr("a AS left_term", "b AS right_term", "h AS height", "size", "round")
    # Equal heights can differ in their last digits; there, the earlier round comes first.
    order = [F.round("height", 9).asc(), F.col("round").asc(), F.col("left_term").asc(), F.col("right_term").asc()]
    ordered = with_position(merges, order, "step")
    return ordered.select("step", "left_term", "right_term", "height", "size")


def cut_tree(merges: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """``(term, cluster)`` after undoing the ``k - 1`` highest merges.

    Every kept merge points its right term at its left term (the smaller
    smallest-term of the two clusters). Following the pointers to the root
    gives each term its cluster's smallest term; clusters are numbered 1..k
    in that order.
    """
    n_terms = terms.count()
    kept = merges.where(F.col("step") <= n_terms - k)
    parent = kept.select(F.col("right_term").alias("term"), F.col("left_term").alias("up"))
    labels = materialize(
        terms.select("term").join(parent, "term", "left").select("term", F.coalesce("up", "term").alias("root")),
        "cut-labels",
    )
    while True:
        step = materialize(
            labels.join(labels.select(F.col("term").alias("root"), F.col("root").alias("next")), "root", "left")
            .select("term", F.coalesce("next", "root").alias("root")),
            "cut-labels",
        )
        changed = step.join(labels.withColumnRenamed("root", "old"), "term").where(F.col("root") != F.col("old")).count()
        labels = step
        if changed == 0:
            break
    numbers = with_position(labels.select("root").distinct(), [F.col("root").asc()], "cluster")
    return labels.join(numbers, "root").select("term", F.col("cluster").cast("int").alias("cluster"))


def distance_rows(dist: DataFrame, index: DataFrame, p: int) -> DataFrame:
    """``(term, features)``: each term's distances to all ``p`` terms (0 to
    itself), as an MLlib vector ordered by term index."""
    idx = index.select(F.col("term").alias("t"), F.col("idx").alias("k"))
    sym = dist.select(F.col("a").alias("term"), F.col("b").alias("t"), "dist").unionByName(
        dist.select(F.col("b").alias("term"), F.col("a").alias("t"), "dist")
    ).unionByName(index.select("term", F.col("term").alias("t"), F.lit(0.0).alias("dist")))
    rows = sym.join(F.broadcast(idx), "t").groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("k", "dist"))).alias("cells")
    )
    return rows.select("term", array_to_vector(F.transform("cells", lambda c: c["dist"])).alias("features"))


def kmeans_terms(features: DataFrame, k: int = 2, seed: int = 142) -> DataFrame:
    """k-means on the distance rows; iterates until the assignment stops
    changing, so every term is nearest to its own cluster's mean. Without
    terms there are no clusters."""
    if features.isEmpty():
        return features.select("term", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, maxIter=UNTIL_SETTLED, tol=1e-9, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("term", F.col("cluster").cast("int").alias("cluster"))


def principal_projection(features: DataFrame, k: int = 2) -> DataFrame:
    """Scores on the first ``k`` principal components of the standardised
    features (constant columns contribute nothing). Fewer than ``k`` terms
    have no spread to project, so they lie at 0."""
    if features.limit(k).count() < k:
        return features.select("term", *[F.lit(0.0).alias(f"pc{i + 1}") for i in range(k)])
    scaled = StandardScaler(withMean=True, withStd=True, inputCol="features", outputCol="z").fit(features).transform(features)
    projected = PCA(k=k, inputCol="z", outputCol="pc").fit(scaled).transform(scaled)
    arr = vector_to_array("pc")
    return projected.select("term", *[arr[i].alias(f"pc{i + 1}") for i in range(k)])

