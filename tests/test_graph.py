"""Link extraction rules, the ranking update, saved states and resumption."""

import math
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.plans import graph as plans


def test_link_rules(spark):
    # Made-up wiki records for the test, one per stop rule.
    cases = [
        ("A, [[B c]] [[D]] [[D]]", "A", ["B_c", "D", "D"]),
        ("A b, [[C]]", "A b", ["C"]),
        ("A, [[B]] [[]] [[C]]", "A", ["B"]),
        ("A, [[B]] [[Incertae sedis]] [[C]]", "A", ["B"]),
        ("A, [[B]] [[Incertae Sedis]] [[C]]", "A", ["B"]),
        ("A, [[B]] [[x [[y]] [[C]]", "A", ["B"]),
        ("A, [[B]] [[C", "A", ["B"]),
        ("[[A]], [[B]]", "[[A]]", []),
        ("A, [[B|label]] [[A]]", "A", ["B|label", "A"]),
        ("A, [[B]] Template", None, None),
        ("A [[B]]", None, None),
        (", [[B]]", None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "line_id long, line string")
    got = {r.line_id: (r.title, r.links) for r in g.page_links(df).collect()}
    for i, (_, title, links) in enumerate(cases):
        if title is None:
            assert i not in got
        else:
            assert got[i] == (title, links)


def _toy(spark):
    rows = [("A", 1.0, ["B", "C"]), ("B", 1.0, ["C"]), ("C", 1.0, ["A", "D"]), ("D", 1.0, [])]
    return spark.createDataFrame(rows, "node string, score double, links array<string>")


def _state(graph):
    return g.rank_state(graph, graph.select(F.col("node").alias("src"), F.explode("links").alias("dst")))


def _scores(state):
    return {r.node: r.score for r in g.node_scores(state).collect()}


def test_rank_rounds_of_small_graph(spark, tmp_path):
    start = _state(_toy(spark))
    one = _scores(g.rank_step(start))
    for node, value in {"A": 0.445, "B": 0.445, "C": 1.295, "D": 0.445}.items():
        assert math.isclose(one[node], value, rel_tol=1e-12)
    twenty = _scores(g.page_rank(start, 20, str(tmp_path / "rounds")))
    for node, value in {"A": 0.053804538, "B": 0.042902261, "C": 0.079415448, "D": 0.053804538}.items():
        assert math.isclose(twenty[node], value, rel_tol=1e-8)
    complete = spark.read.parquet(str(tmp_path / "rounds" / "complete")).collect()
    assert sorted(r.number for r in complete) == list(range(21))
    for row in complete:
        saved = spark.read.parquet(str(tmp_path / "rounds" / row.folder)).collect()
        links = {(r.node, link.dst) for r in saved for link in r.links}
        assert links == {("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D")}


def test_restart_after_a_round_that_was_cut_short(spark, tmp_path, monkeypatch):
    """Names, links and scores are made up, with outer spaces, tabs and quotes."""
    monkeypatch.setattr(g, "LINKS_PER_ROW", 2)
    rows = [(" A\t", 1.5, ["B|x", "é ", "B|x", "no:de", "'C'", ""]), ("B|x", 1 / 3, [" A\t"]), ("no:de", 1.0, ["B|x"]), ("D\n", 2.0, [])]
    start = _state(spark.createDataFrame(rows, "node string, score double, links array<string>"))
    unbroken = _scores(g.page_rank(start, 9, str(tmp_path / "whole")))
    folder = str(tmp_path / "stopped")
    third = _scores(g.page_rank(start, 3, folder))

    def stop(*_):
        raise RuntimeError("stopped by the test")

    # Round 4 gets its files but is never declared complete.
    with monkeypatch.context() as patch:
        patch.setattr(g, "bucketed", lambda state, key, path, n: state.limit(2).write.parquet(path) or stop())
        with pytest.raises(RuntimeError):
            g.continue_ranking(spark, folder, 9)
    number, state = g.last_round(spark, folder)
    assert number == 3 and _scores(state) == third
    assert set(third) == {" A\t", "B|x", "é ", "'C'", "", "D\n"}
    found = _scores(g.continue_ranking(spark, folder, 9))
    assert found.keys() == unbroken.keys()
    assert all(math.isclose(found[k], unbroken[k], rel_tol=1e-12) for k in found)
    assert g.last_round(spark, folder)[0] == 9
    expected = _brute_rank({node: (score, links) for node, score, links in rows}, 9)
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-12) for k in expected)


def _brute_rank(nodes, rounds):
    """Sequential ranking over {node: (score, links)} with ':' rules."""
    senders = {n: v for n, v in nodes.items() if ":" not in n}
    scores = {n: s for n, (s, _) in senders.items()}
    for _, links in senders.values():
        for d in links:
            if ":" not in d:
                scores.setdefault(d, 0.0)
    for _ in range(rounds):
        recv = defaultdict(float)
        for n, (_, links) in senders.items():
            for d in links:
                if ":" not in d:
                    recv[d] += scores[n] / len(links)
        scores = {n: 0.02 + 0.85 * recv[n] for n in scores}
    return scores


def test_link_rank_matches_sequential(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = plans.page_links(spark, data_dir).collect()
    nodes = {}
    for r in pages:
        s, links = nodes.get(r.title, (0.0, []))
        nodes[r.title] = (s + 1.0, links + list(r.links))
    expected = _brute_rank(nodes, 20)
    got = {r.node: r.score for r in plans.link_rank(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in got)


def test_restarted_ranking_equals_an_unbroken_one(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    restarted = {r.node: r for r in plans.link_rank_restart(spark, data_dir).collect()}
    unbroken = {r.node: r.score for r in plans.link_rank(spark, data_dir).collect()}
    assert restarted.keys() == unbroken.keys()
    assert all(math.isclose(r.score, unbroken[k], rel_tol=1e-9) for k, r in restarted.items())


def test_report_files_are_in_rank_order(spark, data_root, tmp_path):
    """Several part files, read by name, give the report from the highest score down."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    report = plans.rank_state_report_job(spark, os.path.join(data_root, "sf0.01"), str(tmp_path / "report"))
    spark.conf.unset(merging)
    parts = sorted(p for p in os.listdir(tmp_path / "report") if p.startswith("part-"))
    lines = [line for part in parts for line in (tmp_path / "report" / part).read_text(encoding="utf-8").split("\n")[:-1]]
    expected = [f"{r.score}\t{r.node}" for r in report.orderBy("rank").toPandas().itertuples()]
    assert len(parts) > 1 and [line.split("\t")[1] for line in lines] == [line.split("\t")[1] for line in expected]


def test_state_line_parsing(spark):
    # Made-up saved-state lines for the test.
    lines = ["Category:X\t0.4: a b", "A b\t 0.25 : x_y  z ", "C\tn/a: d", "no colon here", "E\t1.2E-4:", "F 0.5: g"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    got = {r.line_id: (r.node, r.score, r.links) for r in plans.load_rank_state(df).collect()}
    assert got == {
        0: ("Category", 0.5, ["X\t0.4:", "a", "b"]),
        1: ("A b", 0.25, ["x_y", "z"]),
        2: ("C", 0.5, ["d"]),
        4: ("E", 1.2e-4, []),
        5: ("F 0.5", 0.5, ["g"]),
    }


def test_resume_matches_sequential(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(data_dir, "rank_state_lines.parquet"))
    saved = raw.agg(F.max("saved_round")).first()[0]
    parsed = plans.load_rank_state(raw.dropDuplicates(["line"])).collect()
    nodes = {}
    for r in parsed:
        s, links = nodes.get(r.node, (0.0, []))
        nodes[r.node] = (s + r.score, links + list(r.links))
    expected = _brute_rank(nodes, 20 - saved)
    got = {r.node: r.score for r in plans.link_rank_resume(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in got)


def test_report_is_ranked_and_scaled(spark, data_root):
    rep = plans.rank_report(spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", 5.0)], "node string, score double"))
    got = sorted((r["rank"], r.node, r.score) for r in rep.collect())
    assert [(k, n) for k, n, _ in got] == [(1, "c"), (2, "a"), (3, "b")]
    assert math.isclose(got[0][2], 5.0 * 0.0068)


def test_graph_text_round_trip(spark, tmp_path):
    out = str(tmp_path / "graph")
    plans.write_graph(_toy(spark), out)
    back = sorted((r.node, r.score, r.links) for r in plans.read_graph(spark, out).collect())
    assert back == [("A", 1.0, ["B", "C"]), ("B", 1.0, ["C"]), ("C", 1.0, ["A", "D"]), ("D", 1.0, [])]


def test_wanted_pages(spark):
    # Made-up wiki lines for the test.
    lines = spark.createDataFrame([(1, "A b, [[C d]] [[E|x]] [[E]]"), (2, "C d, [[A_b]] [[E]]"), (3, None)], "line_id long, line string")
    assert [tuple(r) for r in g.wanted_pages(lines).collect()] == [("E", 2, 3)]


def test_sources_of_a_score_add_up(spark, tmp_path):
    found = g.rank_sources(g.page_rank(_state(_toy(spark)), 19, str(tmp_path / "rounds"))).collect()
    ranked = {(r.page, r["rank"]): r for r in found}
    assert [(ranked["C", k].source, round(ranked["C", k].contribution, 9)) for k in (1, 2)] == [("B", 0.036513188), ("A", 0.022902261)]
    for page in "ABCD":
        parts = [r.contribution for r in found if r.page == page]
        assert math.isclose(0.02 + sum(parts), ranked[page, 1].score, rel_tol=1e-12)


def test_rounds_are_saved_compressed_and_joined_without_sorting(spark, tmp_path, capsys):
    setting = spark.conf.get(g.OPEN_FILES)
    state = g.page_rank(_state(_toy(spark)), 1, str(tmp_path / "rounds"))
    files = [f.name for f in (tmp_path / "rounds").glob("round-*/part-*")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
    assert spark.conf.get(g.OPEN_FILES) == setting
    g.rank_step(state).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan.replace("SortAggregate", "")


def test_names_with_one_key_get_another_seed(spark, monkeypatch):
    """Under the first seed all names share a key here."""
    whole = _scores(g.rank_step(_state(_toy(spark))))
    monkeypatch.setattr(g, "node_key", lambda name, seed: F.when(seed == 0, F.lit(7).cast("long")).otherwise(F.xxhash64(name, seed)))
    state = _state(_toy(spark))
    assert {r.seed for r in state.collect()} == {1}
    assert _scores(g.rank_step(state)) == pytest.approx(whole)


def test_start_packs_all_links_in_one_shuffle(spark, capsys):
    _state(_toy(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1


def test_shares_travel_by_key_and_links_stay_in_place(spark, tmp_path, capsys):
    """Read back in a restart too, a round shuffles two numbers per target and no names."""
    g.page_rank(_state(_toy(spark)), 1, str(tmp_path / "it's"))
    g.rank_step(g.last_round(spark, str(tmp_path / "it's"))[1]).explain("formatted")
    plan = capsys.readouterr().out
    shuffled = [part.split("Input")[1].split("\n")[0] for part in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", part.strip())]
    assert len(shuffled) == 1 and re.fullmatch(r" \[2\]: \[\w+#\d+L, sum#\d+\]", shuffled[0])


def test_lines_are_searched_for_links_once(spark, capsys):
    lines = spark.createDataFrame([(1, "A, [[B]]")], "line_id long, line string")
    g.page_links(lines).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_sources_are_shuffled_once_and_without_page_names(spark, tmp_path, capsys):
    g.rank_sources(g.page_rank(_state(_toy(spark)), 0, str(tmp_path / "rounds"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "hashpartitioning(page" not in plan
