"""Address extraction, thresholds, ranking, the stream and the sketch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import logs, sketches
from tessera.plans import access_log
from tessera.sources.text import read_counts, write_pairs
from tessera.streaming.client_hits import run_client_hits_stream, start_client_hits_stream, read_published


def lines_frame(spark, lines):
    return spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(lines)], "log_file string, byte_offset long, line string"
    )


def test_address_capture_rules(spark):
    # Made-up log lines for the test, one per edge case of the capture.
    lines = ["10.0.0.1 - - x", "999.1 x", "... x", "1.2.3.4", " 1.2.3.4 x", "host.example.org x",
             "::1 x", "", None, "1.2.3.4\tx", "5.6.7.8\x0bx"]
    got = [r.ip for r in logs.extract_ip(lines_frame(spark, lines)).orderBy("byte_offset").collect()]
    assert got == ["10.0.0.1", "999.1", "...", "1.2.3.4", "5.6.7.8"]


def test_thresholds_disagree_at_exactly_100(spark):
    rows = [("a", 99), ("b", 100), ("c", 101)]
    counts = spark.createDataFrame(rows, "ip string, hits long")
    assert {r.ip for r in logs.frequent_keys(counts, 100, inclusive=False).collect()} == {"c"}
    assert {r.ip for r in logs.frequent_keys(counts, 100, inclusive=True).collect()} == {"b", "c"}


def test_redelivered_lines_count_once(spark):
    df = spark.createDataFrame(
        [("f", 1, "1.1.1.1 x"), ("f", 1, "1.1.1.1 x"), ("f", 2, "1.1.1.1 y"), ("g", 1, "1.1.1.1 x")],
        "log_file string, byte_offset long, line string",
    )
    assert logs.count_by_key(logs.client_ips(df)).collect()[0].hits == 3


def test_byte_order_and_rank_ties(spark):
    counts = spark.createDataFrame([("59.1.1.1", 5), ("216.1.1.1", 5), ("8.8.8.8", 9)], "ip string, hits long")
    assert [r.ip for r in logs.sort_by_key(counts).collect()] == ["216.1.1.1", "59.1.1.1", "8.8.8.8"]
    ranked = sorted((r.rank, r.ip) for r in logs.rank_by_count(counts).collect())
    assert ranked == [(1, "8.8.8.8"), (2, "216.1.1.1"), (3, "59.1.1.1")]


def test_count_files_round_trip_and_strictness(spark):
    folder = tempfile.mkdtemp(prefix="counts-")
    counts = spark.createDataFrame([("1.1.1.1", 120), ("2.2.2.2", 100)], "ip string, hits long")
    write_pairs(counts, f"{folder}/ok", "hits", "ip")
    assert sorted(map(tuple, read_counts(spark, f"{folder}/ok").collect())) == [("1.1.1.1", 120), ("2.2.2.2", 100)]
    spark.createDataFrame([("x1 1.1.1.1",)], "value string").write.text(f"{folder}/bad")
    with pytest.raises(Exception):
        read_counts(spark, f"{folder}/bad").collect()
    with pytest.raises(Exception):
        write_pairs(counts, f"{folder}/ok", "hits", "ip")


def test_heavy_hitter_guarantee(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "access_lines.parquet"))
    ips = logs.client_ips(lines).repartition(7)
    exact = {r.ip: r.hits for r in logs.count_by_key(ips).collect()}
    n = sum(exact.values())
    capacity = 50
    approx = {r.ip: r["count"] for r in sketches.heavy_hitters(ips, "ip", capacity).collect()}
    bound = n / (capacity + 1)
    for ip, est in approx.items():
        assert exact[ip] - bound <= est <= exact[ip]
    for ip, true in exact.items():
        if true > bound:
            assert ip in approx


def test_stream_resumes_without_loss_or_double_count(spark, data_root):
    src = spark.read.parquet(os.path.join(data_root, "odd", "access_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-")
    # Split the log into 4 files; the re-delivered copies land in a later file.
    src.withColumn("part", (F.col("byte_offset") % 4).cast("int")).orderBy("part").repartition(4, "part") \
        .drop("part").write.parquet(f"{folder}/in")
    state = f"{folder}/state"
    q = start_client_hits_stream(spark, f"{folder}/in", state, threshold=1, max_files_per_trigger=1, available_now=False)
    q.processAllAvailable()
    q.stop()
    resumed = run_client_hits_stream(spark, f"{folder}/in", state, threshold=1, max_files_per_trigger=1)
    expected = logs.count_by_key(logs.client_ips(src))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, read_published(spark, state).collect())) == sorted(map(tuple, expected.collect()))


def at(day, time):
    return f"[{day}/Mar/2024:{time} +0000]"


def visits_of(spark, lines):
    found = logs.client_visits(lines_frame(spark, lines)).selectExpr("ip", "CAST(started_at AS STRING)", "CAST(ended_at AS STRING)", "hits")
    return sorted(map(tuple, found.collect()))


def test_visits_join_at_exactly_thirty_minutes_and_across_hours(spark):
    # Made-up log lines for the test, out of order, with times in two zones.
    lines = [f"1.1.1.1 - - {at('02', t)} x" for t in ("00:15:00", "23:10:00", "23:40:00", "23:40:00")]
    lines += [f"1.1.1.1 - - {at('03', '00:10:00')} x", f"1.1.1.1 - - {at('03', '00:40:01')} x", "2.2.2.2 [03/Mar/2024:01:00:00 +0130]"]
    lines += ["2.2.2.2 [31/Feb/2024:00:00:00 +0000] [01/Mar/2024:00:00:00 +0000]", "2.2.2.2 none", "host [01/Mar/2024:00:00:00 +0000]", None]
    assert visits_of(spark, lines) == [
        ("1.1.1.1", "2024-03-02 00:15:00", "2024-03-02 00:15:00", 1),
        ("1.1.1.1", "2024-03-02 23:10:00", "2024-03-03 00:10:00", 4),
        ("1.1.1.1", "2024-03-03 00:40:01", "2024-03-03 00:40:01", 1),
        ("2.2.2.2", "2024-03-02 23:30:00", "2024-03-02 23:30:00", 1),
    ]


def test_a_busy_address_takes_few_rows_an_hour(spark):
    """Its hits are counted per second, so an hour has 3600 rows at most before visits are formed."""
    lines = spark.range(40_000).selectExpr(
        "'f' AS log_file", "id AS byte_offset",
        "concat('1.1.1.1 [01/Mar/2024:10:0', id % 10, ':', lpad(id % 60, 2, '0'), ' +0000]') AS line")
    assert logs.hits_per_second(lines).count() <= 600
    assert [(r.hits, r.ip) for r in logs.client_visits(lines).collect()] == [(40_000, "1.1.1.1")]


def test_peak_hour_may_start_at_any_second(spark):
    lines = [f"1.1.1.1 {at('01', t)}" for t in ("10:00:00", "10:30:00", "11:00:00")]
    lines += [f"2.2.2.2 {at('01', t)}" for t in ("22:00:00", "23:30:10", "23:59:59", "23:59:59")] + [f"2.2.2.2 {at('02', '00:30:09')}"]
    found = logs.peak_spans(lines_frame(spark, lines)).selectExpr("ip", "hits", "peak_hits", "CAST(peak_start AS STRING)").collect()
    assert sorted(map(tuple, found)) == [("1.1.1.1", 3, 2, "2024-03-01 10:00:00"), ("2.2.2.2", 5, 4, "2024-03-01 23:30:10")]


def test_lines_exactly_an_hour_early_are_late(spark):
    rows = [("a-2024-03-02", 0, "x [01/Mar/2024:23:00:00 +0000]"), ("a-2024-03-02", 1, "x [01/Mar/2024:23:00:01 +0000]"),
            ("a-2024-03-02", 1, "x [01/Mar/2024:23:00:01 +0000]"), ("a-2024-03-02", 2, None), ("a-2024-02-31", 0, f"x {at('01', '00:00:00')}"),
            ("b-2024-03-02", 0, "")]
    frame = spark.createDataFrame(rows, "log_file string, byte_offset long, line string")
    assert sorted(map(tuple, logs.late_share(frame).collect())) == [
        ("a-2024-02-31", 1, 1, None, None), ("a-2024-03-02", 3, 2, 1, 0.5), ("b-2024-03-02", 1, 0, 0, None)]


def test_requests_and_quarantine_are_all_physical_lines(spark, data_root, tmp_path):
    # Made-up log lines for the test: well-formed ones first.
    time = at("01", "10:00:00")
    good = [f'host.example - ann {time} "GET /é?a=1 HTTP/1.1" 200 12 "-" "Agent [1] \n x"', f'::1\t- - {time} "A B C" 999 - "" ""']
    bad = [None, "", good[0] + " ", good[0] + "\n", good[0].replace("ann", "a b"), good[0].replace("12", "9" * 20), good[0].replace(" 200", "  200"),
           good[0].replace("01/Mar", "31/Feb"), good[0].replace("Mar", "Mrz"), good[0].replace("GET ", ""), good[0].replace("[1]", '"'), "host.example - ann"]
    lines_frame(spark, good + bad + [None]).union(lines_frame(spark, good)).write.parquet(f"{tmp_path}/lines")
    requests, quarantine = access_log.access_log_table_job(spark, f"{tmp_path}/lines", f"{tmp_path}/table")
    found = {r.byte_offset: r for r in requests.collect()}
    assert sorted(found) == [0, 1]
    assert found[0][2:4] == ("host.example", "ann") and found[0][5:] == ("GET", "/é?a=1", "HTTP/1.1", 200, 12, None, "Agent [1] \n x")
    assert found[1][2:4] == ("::1", None) and found[1][5:] == ("A", "B", "C", 999, None, "", "")
    assert {r.byte_offset: r.line for r in quarantine.collect()} == {i + 2: line for i, line in enumerate(bad + [None])}
