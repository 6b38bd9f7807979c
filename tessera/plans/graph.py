"""Link graph of a wiki dump of taxon pages, and its ranking jobs.

The dump has one record per line, ``Title, text ... [[Link]] ...``. Records
sharing a title merge into one node whose starting score is its number of
records. The ranking runs a fixed number of rounds over fixed edges and
saves the scores after every round, so a stopped run can be resumed from
its saved state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators.ordering import with_position
from tessera.session import fresh_path, materialize
from tessera.sources.tables import load_table
from tessera.sources.text import write_lines

ROUNDS = 20
STOP_AFTER = 7

_LINKS = r"""
    SELECT line_id, title,
           list_transform(
               CASE WHEN starts_with(line, '[[') THEN []::VARCHAR[]
                    WHEN bad IS NULL THEN spans ELSE list_slice(spans, 1, bad - 1) END,
               lambda x: replace(x, ' ', '_')) AS links
    FROM (
        SELECT line_id, line, split_part(line, ',', 1) AS title, spans,
               list_position(list_transform(spans, lambda x: x = '' OR contains(x, '[[')
                   OR contains(x, 'Incertae sedis') OR contains(x, 'Incertae Sedis')), true) AS bad
        FROM (SELECT line_id, line, regexp_extract_all(line, '(?s)\[\[(.*?)\]\]', 1) AS spans
              FROM wiki_lines
              WHERE instr(line, ',') > 1 AND NOT contains(line, 'Template'))
    )
"""

PAGE_TITLES_SQL = """
SELECT line_id, split_part(line, ',', 1) AS title FROM wiki_lines
WHERE instr(line, ',') > 1 AND NOT contains(line, 'Template')
"""

PAGE_LINKS_SQL = f"SELECT line_id, title, links FROM ({_LINKS})"

LINK_GRAPH_BUILD_SQL = f"""
SELECT title AS node, CAST(count(*) AS DOUBLE) AS score, list_sort(flatten(list(links))) AS links
FROM ({_LINKS}) GROUP BY title
"""

WEIGHTED_EDGES_SQL = f"""
WITH e AS (SELECT title AS src, unnest(links) AS dst FROM ({_LINKS})),
     c AS (SELECT src, dst, count(*) AS n FROM e GROUP BY src, dst)
SELECT src, dst, CAST(sum(n) OVER (PARTITION BY src) AS BIGINT) AS out_degree,
       n / sum(n) OVER (PARTITION BY src) AS weight
FROM c
"""

RANK_STEP_SQL = f"""
WITH nodes0 AS (
    SELECT title AS node, CAST(count(*) AS DOUBLE) AS score, flatten(list(links)) AS links
    FROM ({_LINKS}) WHERE NOT contains(title, ':') GROUP BY title),
e AS (SELECT node AS src, unnest(links) AS dst, len(links) AS deg FROM nodes0),
w AS (SELECT src, dst, count(*) / any_value(deg) AS weight FROM e WHERE NOT contains(dst, ':') GROUP BY src, dst),
nodes AS (
    SELECT node, score FROM nodes0
    UNION ALL
    SELECT DISTINCT dst, 0.0 FROM w WHERE dst NOT IN (SELECT node FROM nodes0)),
s AS (SELECT dst, sum(score * weight) AS share FROM w JOIN nodes ON w.src = nodes.node GROUP BY dst)
SELECT node, 0.02 + 0.85 * coalesce(share, 0) AS score FROM nodes LEFT JOIN s ON node = dst
"""

_STATE = r"""
    SELECT line_id, line,
           regexp_replace(fields[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS node,
           try_cast(regexp_replace(fields[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) AS score0,
           list_filter(string_split(substr(line, instr(line, ':') + 1), ' '), lambda x: x <> '') AS links
    FROM (SELECT line_id, line, string_split(split_part(line, ':', 1), chr(9)) AS fields
          FROM rank_state_lines WHERE instr(line, ':') > 0)
"""

RANK_STATE_LOAD_SQL = f"SELECT line_id, node, coalesce(score0, 0.5) AS score, links FROM ({_STATE})"

RANK_STATE_REPORT_SQL = f"""
SELECT line_id, node, 0.0068 * coalesce(score0, 0.0) AS score,
       CAST(row_number() OVER (ORDER BY 0.0068 * coalesce(score0, 0.0) DESC, node, line_id) AS BIGINT) AS rank
FROM ({_STATE})
"""


WANTED_PAGES_SQL = f"""
WITH targets AS (
    SELECT replace(title, ' ', '_') AS title, split_part(link, '|', 1) AS page
    FROM (SELECT title, unnest(links) AS link FROM ({_LINKS})))
SELECT page, count(DISTINCT title) AS linking_pages, count(*) AS links FROM targets
WHERE page <> '' AND NOT contains(page, ':')
  AND page NOT IN (SELECT replace(split_part(line, ',', 1), ' ', '_') FROM wiki_lines WHERE contains(line, ','))
GROUP BY page
"""


def _wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "wiki_lines").select("line_id", "line")


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the kept page records."""
    return g.page_titles(_wiki(spark, data_dir)).select("line_id", "title")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing links of every kept record, in order."""
    return g.page_links(_wiki(spark, data_dir)).select("line_id", "title", "links")


def write_graph(graph: DataFrame, path: str) -> None:
    """Save a ``(node, score, links)`` graph as ``node TAB score: links`` lines."""
    write_lines(graph, path, g.graph_line(F.col("node"), F.col("score"), F.col("links")))


def link_graph_build_job(spark: SparkSession, wiki_path: str, output_path: str) -> DataFrame:
    """Build the graph and save it as text to a new folder."""
    lines = spark.read.parquet(wiki_path).select("line_id", "line")
    built = g.build_graph(g.page_links(lines))
    write_graph(built, output_path)
    return built


def link_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_graph_build_job(
        spark, f"{data_dir.rstrip('/')}/wiki_lines.parquet", fresh_path(spark, "link_graph")
    )


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's distinct links with their share of its out-degree."""
    return g.weighted_edges(g.page_links(_wiki(spark, data_dir)))


def _wiki_state(spark: SparkSession, data_dir: str, normalize_titles: bool = False) -> DataFrame:
    """Starting state of the wiki ranking: a title's score is its number of records.

    The outer explode keeps Spark from finding all links twice, first to drop pages without any.
    """
    pages = g.page_links(_wiki(spark, data_dir))
    title = F.replace(F.col("title"), F.lit(" "), F.lit("_")) if normalize_titles else F.col("title")
    nodes = pages.groupBy(title.alias("node")).agg(F.count(F.lit(1)).cast("double").alias("score"))
    links = pages.select(title.alias("src"), F.explode_outer("links").alias("dst")).where("dst IS NOT NULL")
    return g.rank_state(nodes, links)


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after one round from the starting scores."""
    return g.node_scores(g.rank_step(materialize(_wiki_state(spark, data_dir), "rank-start")))


def link_rank_job(
    spark: SparkSession, data_dir: str, state_dir: str, normalize_titles: bool = False, rounds: int = ROUNDS
) -> DataFrame:
    return g.node_scores(g.page_rank(_wiki_state(spark, data_dir, normalize_titles), rounds, state_dir))


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after twenty rounds; nodes, scores and links are saved after each."""
    return link_rank_job(spark, data_dir, fresh_path(spark, "link_rank"))


def link_rank_restart(spark: SparkSession, data_dir: str, stop_after: int = STOP_AFTER) -> DataFrame:
    """Stop the ranking after round 7, then finish it from what it saved."""
    state_dir = fresh_path(spark, "link_rank_restart")
    link_rank_job(spark, data_dir, state_dir, rounds=stop_after)
    saved = g.node_scores(g.last_round(spark, state_dir)[1]).withColumnRenamed("score", "saved_score")
    return saved.join(g.node_scores(g.continue_ranking(spark, state_dir, ROUNDS)), "node")


def link_rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rounds with titles written like links (spaces as ``_``), so a
    page whose title has spaces receives the rank sent to its links."""
    return link_rank_job(spark, data_dir, fresh_path(spark, "link_rank_normalized"), normalize_titles=True)


def link_rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five linking pages that give each page most of its final score."""
    before_last = g.page_rank(_wiki_state(spark, data_dir), ROUNDS - 1, fresh_path(spark, "link_rank_sources"))
    return g.rank_sources(before_last)


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are linked to but have no record."""
    return g.wanted_pages(_wiki(spark, data_dir))


def rank_report(ranks: DataFrame, scale: float = g.REPORT_SCALE) -> DataFrame:
    """Scaled scores with their place, highest first, ties by node."""
    scaled = ranks.select("node", (F.col("score") * scale).alias("score"))
    return with_position(scaled, [F.col("score").desc(), F.col("node").asc()])


def link_rank_report_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build, save, rank for twenty rounds (each saved), then save the report
    as ``score TAB node`` lines, highest first."""
    write_graph(g.build_graph(g.page_links(_wiki(spark, data_dir))), f"{output_dir}/graph")
    report = rank_report(link_rank_job(spark, data_dir, f"{output_dir}/rounds"))
    write_lines(report.orderBy("rank"), f"{output_dir}/report", F.concat_ws("\t", F.col("score").cast("string"), "node"))
    return report


def link_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_rank_report_job(spark, data_dir, fresh_path(spark, "link_rank_report"))


def load_rank_state(lines: DataFrame, bad_score: float = 0.5) -> DataFrame:
    """Parse saved ``node TAB score: links`` lines; lines without ``:`` are skipped."""
    ok, node, score, links = g.parse_graph_line(F.col("line"), bad_score)
    return lines.where(ok).select("line_id", node.alias("node"), score.alias("score"), links.alias("links"))


def read_graph(spark: SparkSession, path: str, bad_score: float = 0.5) -> DataFrame:
    """Read ``node TAB score: links`` text files (as written by ``write_graph``
    or a ranking round) into ``(line_id, node, score, links)`` rows."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
    return load_rank_state(lines, bad_score)


def _state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rank_state_lines")


def rank_state_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved state as rows; an unparsable score reads as 0.5."""
    return load_rank_state(_state_lines(spark, data_dir).select("line_id", "line"))


def rank_state_report_job(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    state = load_rank_state(_state_lines(spark, data_dir).select("line_id", "line"), bad_score=0.0)
    scaled = state.select("line_id", "node", (F.col("score") * g.REPORT_SCALE).alias("score"))
    report = with_position(scaled, [F.col("score").desc(), F.col("node").asc(), F.col("line_id").asc()])
    write_lines(report.orderBy("rank"), output_path, F.concat_ws("\t", F.col("score").cast("string"), "node"))
    return report


def rank_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved line's score scaled by 0.0068, highest first, saved as text."""
    return rank_state_report_job(spark, data_dir, fresh_path(spark, "rank_state_report"))


def link_rank_resume_job(spark: SparkSession, data_dir: str, state_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Finish a stopped run: rounds ``saved_round + 1 .. rounds``.

    Identical saved lines count once; distinct lines naming one node add
    their scores and concatenate their links.
    """
    raw = _state_lines(spark, data_dir)
    saved_round = raw.agg(F.max("saved_round")).first()[0] or 0
    state = load_rank_state(raw.dropDuplicates(["line"]).select("line_id", "line"), bad_score=0.5)
    start = g.rank_state(state, state.select(F.col("node").alias("src"), F.explode("links").alias("dst")))
    return g.node_scores(g.page_rank(start, rounds, state_dir, done=int(saved_round)))


def link_rank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_rank_resume_job(spark, data_dir, fresh_path(spark, "link_rank_resume"))
