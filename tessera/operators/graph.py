"""Wiki link extraction, link-graph construction and iterative ranking.

Link rules: a record's links are its ``[[...]]`` spans read left to right,
each ending at the next ``]]``. Reading stops before the first span that is
unclosed, empty, nested (holds ``[[``) or names ``Incertae sedis`` in either
capitalisation; a record that opens with ``[[`` has no links. Spaces in a
link become ``_``. Titles keep their spaces unless normalised.

Ranking: every node gets ``base + damping * (sum of shares it receives)``
per round, a share being the sender's score over its out-degree. The edges
never change between rounds and there is no convergence test.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize, shuffle_partitions

LINK_SPAN = r"(?s)\[\[(.*?)\]\]"
STOP_PHRASES = ("[[", "Incertae sedis", "Incertae Sedis")
DAMPING = 0.85
BASE = 0.02
REPORT_SCALE = 0.0068
LINKS_PER_ROW = 1000
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
# Keys and names hardly repeat within a file, so dictionaries of them cost time and space.
ROUND_FILES = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{column}": "false" for column in ("key", "node", "links.list.element.dst")
}
# Characters Java's String.trim removes: controls and the space.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def java_trim(c: Column) -> Column:
    return F.regexp_replace(c, _JAVA_TRIM, "")


def page_titles(lines: DataFrame, line: str = "line") -> DataFrame:
    """Kept records with their ``title``: the text before the first comma.

    A record is kept when it has a comma, a non-empty title and no
    ``Template`` anywhere (case-sensitive).
    """
    text = F.col(line)
    kept = lines.where((F.instr(text, ",") > 1) & ~text.contains("Template"))
    return kept.withColumn("title", F.substring_index(text, ",", 1))


def extract_links(line: Column, spans: Column, stop_phrases=STOP_PHRASES) -> Column:
    """The record's links, in order, under the stop rules, spaces as ``_``; ``spans`` are all its ``[[...]]`` texts."""

    def stops(x: Column) -> Column:
        cond = x == ""
        for phrase in stop_phrases:
            cond = cond | x.contains(phrase)
        return cond

    first_bad = F.array_position(F.transform(spans, stops), True).cast("int")
    kept = F.when(line.startswith("[["), F.array().cast("array<string>")).when(
        first_bad == 0, spans
    ).otherwise(F.slice(spans, 1, first_bad - 1))
    return F.transform(kept, lambda x: F.replace(x, F.lit(" "), F.lit("_")))


def page_links(lines: DataFrame, line: str = "line") -> DataFrame:
    """Kept records with ``title`` and ``links``.

    Spans are a column of their own, so that each line is searched for them only once.
    """
    spans = F.regexp_extract_all(F.col(line), F.lit(LINK_SPAN), 1)
    pages = page_titles(lines, line).withColumn("spans", spans)
    return pages.withColumn("links", extract_links(F.col(line), F.col("spans"))).drop("spans")


def wanted_pages(lines: DataFrame) -> DataFrame:
    """Link targets that no line is named after, with the titles that link to them and all their links.

    Names compare with spaces as ``_``; a target ends at the first ``|``. Links are
    counted per target and title first, so a very common target costs no task of its own.
    """

    def underscored(name: Column) -> Column:
        return F.replace(name, F.lit(" "), F.lit("_"))

    links = page_links(lines).select(underscored(F.col("title")).alias("title"), F.explode("links").alias("link"))
    targets = links.select("title", F.substring_index("link", "|", 1).alias("page")).where("page <> '' AND NOT contains(page, ':')")
    per_title = targets.groupBy("page", "title").agg(F.count(F.lit(1)).alias("n"))
    counted = per_title.groupBy("page").agg(F.count(F.lit(1)).alias("linking_pages"), F.sum("n").alias("links"))
    named = lines.where(F.contains("line", F.lit(","))).select(underscored(F.substring_index("line", ",", 1)).alias("page"))
    return counted.join(named.distinct(), "page", "left_anti")


def build_graph(pages: DataFrame, key: str = "title") -> DataFrame:
    """One node per title: ``score`` = its number of records (a repeated
    record counts again) and ``links`` = all its links, sorted."""
    return pages.groupBy(F.col(key).alias("node")).agg(
        F.count(F.lit(1)).cast("double").alias("score"),
        F.sort_array(F.flatten(F.collect_list("links"))).alias("links"),
    )


def graph_line(node: Column, score: Column, links: Column) -> Column:
    """``node TAB score: link link ...``; the colon is always written."""
    tail = F.when(F.size(links) > 0, F.concat(F.lit(" "), F.array_join(links, " "))).otherwise(F.lit(""))
    return F.concat(node, F.lit("\t"), score.cast("string"), F.lit(":"), tail)


def parse_graph_line(line: Column, bad_score: float) -> tuple[Column, Column, Column, Column]:
    """(parsable, node, score, links) of a ``node TAB score: links`` line.

    Only lines with a colon parse. Before the first colon the first tab field
    is the node and the last is the score text, both trimmed; an unparsable
    score becomes ``bad_score``. After it, links are split on single spaces.
    """
    parsable = F.instr(line, ":") > 0
    head = F.substring_index(line, ":", 1)
    fields = F.split(head, "\t")
    node = java_trim(F.element_at(fields, 1))
    score = F.coalesce(java_trim(F.element_at(fields, -1)).try_cast("double"), F.lit(bad_score))
    rest = F.substring(line, F.instr(line, ":") + 1, 1 << 30)
    links = F.array_remove(F.split(rest, " "), "")
    return parsable, node, score, links


def weighted_edges(pages: DataFrame, src: str = "title") -> DataFrame:
    """``(src, dst, out_degree, weight)`` per distinct link of a source.

    Links are counted per (src, dst) with partial aggregation, and the
    out-degree is a sum of those counts, so a source with very many links is
    spread over many tasks.
    """
    links = pages.select(F.col(src).alias("src"), F.explode("links").alias("dst"))
    counts = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    degrees = counts.groupBy("src").agg(F.sum("n").cast("long").alias("out_degree"))
    return counts.join(degrees, "src").select("src", "dst", "out_degree", (F.col("n") / F.col("out_degree")).alias("weight"))


def node_key(name: Column, seed: Column) -> Column:
    """The number that stands for a node while shares are on their way to it."""
    return F.xxhash64(name, seed)


def key_seed(names: DataFrame) -> int:
    """The first seed with which no two of the distinct names in ``node`` share a key."""
    for seed in itertools.count():
        keys = names.groupBy(node_key(F.col("node"), F.lit(seed)).alias("key")).agg(F.count(F.lit(1)).alias("names"))
        if keys.where("names > 1").isEmpty():
            return seed


def rank_state(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Starting state of a ranking: ``key``, ``seed``, ``node``, ``score``, ``out_degree`` and ``links``.

    ``nodes`` has ``node`` and ``score``, and ``links`` a row (``src``, ``dst``) for every
    occurrence of a link. Every node has one row without links. Its links, with the
    times they occur, follow in rows of about 1000, so a page with very many links
    makes no giant row. Nodes with ``:`` in their name take no part, but links to
    them count in the sender's out-degree. Targets without a row start at 0.

    Links are read twice, for their targets and for themselves, and go once to the
    task of their node's key. All counting and packing happens there.
    """
    links = links.where(~F.col("src").contains(":"))
    targets = links.where(~F.col("dst").contains(":")).select("dst", F.lit(0.0))
    scores = nodes.where(~F.col("node").contains(":")).select("node", "score").union(targets)
    scores = materialize(scores.groupBy("node").agg(F.sum("score").alias("score")), "start-scores")
    seed = F.lit(key_seed(scores))
    rows = scores.select("node", "score", F.lit(None).cast("string").alias("dst"))
    rows = rows.union(links.select("src", F.lit(None).cast("double"), "dst")).withColumn("key", node_key(F.col("node"), seed))
    placed = rows.repartition(shuffle_partitions(rows.sparkSession), "key")
    counted = placed.groupBy("key", "node", "dst").agg(F.count(F.lit(1)).alias("times"), F.sum("score").alias("score"))
    own, alone = Window.partitionBy("key", "node"), F.col("dst").isNull()
    sized = counted.select(
        "key", "node", "dst", "times",
        F.max("score").over(own).alias("score"),
        F.max(alone).over(own).alias("known"),
        F.when(alone, 0).otherwise(F.sum(F.when(~alone, F.col("times"))).over(own)).alias("out_degree"),
        F.when(~alone, F.pmod(F.hash("dst"), F.ceil(F.count("dst").over(own) / LINKS_PER_ROW))).alias("row"),
    )
    packed = sized.where("known").groupBy("key", "node", "score", "out_degree", "row").agg(
        F.collect_list(F.when(~alone, F.struct("dst", "times"))).alias("links")
    )
    return packed.select("key", seed.alias("seed"), "node", "score", "out_degree", "links").sortWithinPartitions("node")


def node_scores(state: DataFrame) -> DataFrame:
    """``(node, score)`` of every node of a ranking state."""
    return state.where(F.size("links") == 0).select("node", "score")


def rank_step(state: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """The state after one more round: every node gets ``base + damping * shares received``.

    Shares are added up in each task before the shuffle, so heavily linked
    pages cost one row per task, and travel under their target's key instead of its
    name. The join looks them up by hash, so the links, which are most of the state,
    stay in their buckets and need no sorting.
    """
    sent = state.select("seed", (F.col("score") / F.col("out_degree")).alias("share"), F.explode("links").alias("link"))
    sent = sent.where(~F.col("link.dst").contains(":"))
    target = node_key(F.col("link.dst"), F.col("seed")).alias("key")
    received = sent.groupBy(target).agg(F.sum(F.col("share") * F.col("link.times")).alias("received"))
    score = F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
    joined = state.join(received.hint("shuffle_hash"), "key", "left")
    return joined.select("key", "seed", "node", score.alias("score"), "out_degree", "links")


def bucketed(df: DataFrame, key: str, path: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` as a table bucketed by ``key`` and read it back.

    Joins and groupings on ``key`` need no shuffle of it then. Tasks keep a few
    bucket files open at once, since Spark would sort all rows to write one after another.
    """
    spark = df.sparkSession
    table = f"tessera_{uuid.uuid4().hex[:16]}"
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "8")
    try:
        df.write.bucketBy(buckets, key).options(path=path, **ROUND_FILES).saveAsTable(table)
    finally:
        spark.conf.set(OPEN_FILES, before)
    return spark.table(table)


def read_bucketed(spark: SparkSession, key: str, path: str, buckets: int) -> DataFrame:
    """Read what ``bucketed`` wrote at ``path``, in this session or another, as a table with the same buckets."""
    table = f"tessera_{uuid.uuid4().hex[:16]}"
    columns = ", ".join(f"`{c}` {kind}" for c, kind in spark.read.parquet(path).dtypes)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def rank_sources(state: DataFrame, top: int = 5, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """For each page the ``top`` titles that give it most of its score in the round after ``state``.

    Contributions compare after rounding to 12 decimals, ties in byte order of the title.
    They travel under the page's key, where its name and score already are.
    """
    sent = state.select("seed", F.col("node").alias("source"), (F.col("score") / F.col("out_degree")).alias("share"), F.explode("links").alias("link"))
    page = node_key(F.col("link.dst"), F.col("seed")).alias("key")
    contribution = F.lit(damping) * F.col("share") * F.col("link.times")
    given = sent.where("NOT contains(link.dst, ':')").select(page, "source", contribution.alias("contribution"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.round("contribution", 12).desc(), "source"))
    first = given.withColumn("rank", rank).where(F.col("rank") <= top)
    scores = rank_step(state, damping, base).where(F.size("links") == 0).select("key", F.col("node").alias("page"), "score")
    return first.join(scores, "key").select("page", "rank", "source", "contribution", "score")


def save_round(state: DataFrame, number: int, state_dir: str) -> DataFrame:
    """Save a round below ``state_dir`` and return it as read back.

    Each try writes to a folder of its own. Only when that is whole does a row in
    ``complete`` name it, so what a stopped run left unfinished is never read.
    """
    spark = state.sparkSession
    folder = f"round-{number:02d}-{uuid.uuid4().hex[:8]}"
    buckets = shuffle_partitions(spark)
    saved = bucketed(state, "key", f"{state_dir}/{folder}", buckets)
    marker = spark.range(1).select(F.lit(number).alias("number"), F.lit(folder).alias("folder"), F.lit(buckets).alias("buckets"))
    marker.coalesce(1).write.mode("append").parquet(f"{state_dir}/complete")
    return saved


def last_round(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """Number and state of the last complete round below ``state_dir``."""
    last = spark.read.parquet(f"{state_dir}/complete").orderBy(F.col("number").desc(), "folder").first()
    return last["number"], read_bucketed(spark, "key", f"{state_dir}/{last['folder']}", last["buckets"])


def page_rank(
    state: DataFrame, rounds: int, state_dir: str, done: int = 0, damping: float = DAMPING, base: float = BASE
) -> DataFrame:
    """Rank from ``state``, which has ``done`` rounds behind it, to the end of round ``rounds``.

    The start and every round are saved with nodes, scores and links, in tables
    bucketed by the nodes' keys. A round reads the one before, shuffles only the shares
    added up per task, and joins them bucket to bucket. Rows come sorted from
    ``rank_state``; rounds keep their order, in which names compress better.
    """
    state = save_round(state, done, state_dir)
    for number in range(done + 1, rounds + 1):
        state = save_round(rank_step(state, damping, base), number, state_dir)
    return state


def continue_ranking(spark: SparkSession, state_dir: str, rounds: int, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """Finish a stopped ranking from the rounds it saved below ``state_dir``."""
    number, state = last_round(spark, state_dir)
    for later in range(number + 1, rounds + 1):
        state = save_round(rank_step(state, damping, base), later, state_dir)
    return state
