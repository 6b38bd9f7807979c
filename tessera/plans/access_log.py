"""Access-log jobs: which client addresses hit the servers, and how often.

A physical line is one ``(log_file, byte_offset)``; collectors re-deliver
batches, so repeated rows of a line count once. The client address is the
run of digits and dots that opens the line (see ``operators.logs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import logs, sketches, traffic
from tessera.session import fresh_path
from tessera.sources.tables import load_table, table_path
from tessera.sources.text import read_counts, read_lines, write_lines, write_pairs
from tessera.streaming.client_hits import run_client_hits_stream

HEAVY_HITS = 100

_PHYSICAL_IPS = r"""
    SELECT DISTINCT log_file, byte_offset,
           regexp_extract(line, '^([0-9.]+)[ \t\n\x0B\f\r]', 1) AS ip
    FROM access_lines
"""

CLIENT_IP_LINES_SQL = f"""
SELECT log_file, byte_offset, ip FROM ({_PHYSICAL_IPS}) WHERE ip <> ''
"""

CLIENT_HIT_COUNTS_SQL = f"""
SELECT ip, CAST(count(*) AS BIGINT) AS hits
FROM ({_PHYSICAL_IPS}) WHERE ip <> '' GROUP BY ip
"""

BUSIEST_CLIENTS_STRICT_SQL = f"""
SELECT ip, hits FROM ({CLIENT_HIT_COUNTS_SQL}) WHERE hits > {HEAVY_HITS} ORDER BY ip
"""

BUSIEST_CLIENTS_RANKED_SQL = f"""
SELECT ip, hits, CAST(row_number() OVER (ORDER BY hits DESC, ip) AS BIGINT) AS rank
FROM ({CLIENT_HIT_COUNTS_SQL}) WHERE hits >= {HEAVY_HITS}
"""

CLIENT_HITS_STREAM_SQL = f"""
SELECT ip, hits FROM ({CLIENT_HIT_COUNTS_SQL}) WHERE hits >= {HEAVY_HITS}
"""


# The collection day closes the log file name: access.log.YYYY-MM-DD.
FILE_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})$"

CLIENT_HITS_BY_DAY_SQL = f"""
SELECT ip, CAST(regexp_extract(log_file, '{FILE_DAY}', 1) AS DATE) AS day, CAST(count(*) AS BIGINT) AS hits
FROM ({_PHYSICAL_IPS}) WHERE ip <> '' AND regexp_extract(log_file, '{FILE_DAY}', 1) <> ''
GROUP BY ip, day
"""


_TIME = r"\[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"

_TIMED_LINES = rf"""
    SELECT DISTINCT log_file, byte_offset, regexp_extract(line, '^([0-9.]+)[ \t\n\x0B\f\r]', 1) AS ip,
           epoch(try_strptime(regexp_extract(line, '{_TIME}', 1), '%d/%b/%Y:%H:%M:%S %z')) AS second
    FROM access_lines
"""

CLIENT_VISITS_SQL = f"""
WITH hits AS (SELECT ip, second FROM ({_TIMED_LINES}) WHERE ip <> '' AND second IS NOT NULL),
gaps AS (SELECT *, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap FROM hits),
runs AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > {logs.VISIT_GAP}) OVER (
             PARTITION BY ip ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM gaps)
SELECT ip, make_timestamp(CAST(min(second) AS BIGINT) * 1000000) AS started_at,
       make_timestamp(CAST(max(second) AS BIGINT) * 1000000) AS ended_at, count(*) AS hits
FROM runs GROUP BY ip, run
"""

CLIENT_PEAK_HOUR_SQL = f"""
WITH hits AS (SELECT ip, second FROM ({_TIMED_LINES}) WHERE ip <> '' AND second IS NOT NULL),
spans AS (SELECT ip, second, count(*) OVER (
              PARTITION BY ip ORDER BY second RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n FROM hits)
SELECT ip, count(*) AS hits, max(n) AS peak_hits,
       make_timestamp(CAST(-max(struct_pack(n := n, before := -second)).before AS BIGINT) * 1000000) AS peak_start
FROM spans GROUP BY ip
"""

LATE_LINE_SHARE_SQL = f"""
SELECT log_file, count(*) AS lines, count(second) AS timed_lines,
       CASE WHEN any_value(start) IS NOT NULL THEN count(*) FILTER (second <= start - 3600) END AS late_lines,
       CASE WHEN any_value(start) IS NOT NULL AND count(second) > 0
            THEN count(*) FILTER (second <= start - 3600) / count(second) END AS late_share
FROM (SELECT *, epoch(try_cast(regexp_extract(log_file, '{FILE_DAY}', 1) AS DATE)) AS start FROM ({_TIMED_LINES}))
GROUP BY log_file
"""

_FIELD = r"""([^" \t\n\x0B\f\r]+)"""
_REQUEST = (
    rf"""^{_FIELD}[ \t\n\x0B\f\r]{_FIELD} {_FIELD} {_TIME} "{_FIELD} {_FIELD} {_FIELD}" ([0-9]{{3}}) ([0-9]+|-) "([^"]*)" "([^"]*)"$"""
)

ACCESS_LOG_TABLE_SQL = f"""
WITH fields AS (
    SELECT log_file, byte_offset, regexp_extract(line, '{_REQUEST}', ['address', 'ident', 'username', 'at', 'method',
           'path', 'protocol', 'status', 'bytes', 'referrer', 'agent']) AS f
    FROM (SELECT DISTINCT log_file, byte_offset, line FROM access_lines) WHERE regexp_matches(line, '{_REQUEST}'))
SELECT log_file, byte_offset, f.address, nullif(f.username, '-') AS username,
       make_timestamp(CAST(epoch(try_strptime(f.at, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) * 1000000) AS requested_at,
       f.method, f.path, f.protocol, CAST(f.status AS INTEGER) AS status, try_cast(f.bytes AS BIGINT) AS bytes,
       nullif(f.referrer, '-') AS referrer, nullif(f.agent, '-') AS agent
FROM fields
WHERE try_strptime(f.at, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND (f.bytes = '-' OR try_cast(f.bytes AS BIGINT) IS NOT NULL)
"""

DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests, count(DISTINCT address) AS clients,
       count(*) FILTER (status >= 400) AS failed, CAST(coalesce(sum(bytes), 0) AS DECIMAL(38, 0)) AS bytes_sent
FROM ({ACCESS_LOG_TABLE_SQL}) GROUP BY day
"""


def _access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_lines").select("log_file", "byte_offset", "line")


def client_ip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client address of every physical line that has one."""
    return logs.client_ips(_access_lines(spark, data_dir))


def client_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per client address, with no threshold."""
    return logs.count_by_key(logs.client_ips(_access_lines(spark, data_dir)))


def client_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per client address and collection day (the day in the log file's
    name); files without a day in their name are left out."""
    ips = logs.client_ips(_access_lines(spark, data_dir))
    day = F.regexp_extract("log_file", FILE_DAY, 1)
    dated = ips.where(day != "").select("ip", day.cast("date").alias("day"))
    return dated.groupBy("ip", "day").agg(F.count(F.lit(1)).alias("hits"))


def _read_ip_hits(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("line"), "\t")
    return read_lines(spark, path).select(
        F.element_at(parts, 1).alias("ip"), F.element_at(parts, 2).cast("long").alias("hits")
    )


def busiest_clients_strict_job(
    spark: SparkSession, access_lines_path: str, output_path: str, threshold: int = HEAVY_HITS
) -> DataFrame:
    """Addresses with more than ``threshold`` hits, written as ``ip TAB hits``
    lines in ascending byte order of the address to a new folder."""
    lines = spark.read.parquet(access_lines_path).select("log_file", "byte_offset", "line")
    counts = logs.count_by_key(logs.client_ips(lines))
    kept = logs.sort_by_key(logs.frequent_keys(counts, threshold, inclusive=False))
    write_pairs(kept, output_path, "ip", "hits")
    return logs.sort_by_key(_read_ip_hits(spark, output_path))


def busiest_clients_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_clients_strict_job(
        spark, table_path(data_dir, "access_lines"), fresh_path(spark, "busiest_clients_strict")
    )


def busiest_clients_ranked_job(
    spark: SparkSession,
    access_lines_path: str,
    output_path: str,
    counts_path: str | None = None,
    threshold: int = HEAVY_HITS,
) -> DataFrame:
    """Two-stage ranking: save ``hits TAB ip`` counts of addresses with at
    least ``threshold`` hits, reload them strictly, then write ``ip TAB hits``
    lines busiest first (ties by address)."""
    counts_path = counts_path or f"{output_path.rstrip('/')}-counts"
    lines = spark.read.parquet(access_lines_path).select("log_file", "byte_offset", "line")
    counts = logs.frequent_keys(logs.count_by_key(logs.client_ips(lines)), threshold, inclusive=True)
    write_pairs(counts, counts_path, "hits", "ip")
    ranked = logs.rank_by_count(read_counts(spark, counts_path, key="ip", count="hits"))
    write_lines(ranked.orderBy("rank"), output_path, F.concat_ws("\t", "ip", F.col("hits").cast("string")))
    return logs.rank_by_count(_read_ip_hits(spark, output_path))


def busiest_clients_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_clients_ranked_job(
        spark, table_path(data_dir, "access_lines"), fresh_path(spark, "busiest_clients_ranked")
    )


def client_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hit counts over the log read as a stream; the final published
    snapshot of addresses with at least 100 hits."""
    return run_client_hits_stream(
        spark,
        source_path=table_path(data_dir, "access_lines"),
        state_dir=fresh_path(spark, "client_hits_stream"),
        threshold=HEAVY_HITS,
    )


def frequent_clients_approx(
    spark: SparkSession, data_dir: str, threshold: int = HEAVY_HITS, error: float = 0.001
) -> DataFrame:
    """Heavy client addresses with counts at most ``error * N`` below the true
    count, N being the number of physical lines with an address.

    ``capacity`` counters per partition make the summary error at most
    N/(capacity+1) < error*N/2.
    """
    capacity = int(2 / error)
    ips = logs.client_ips(_access_lines(spark, data_dir))
    estimates = sketches.heavy_hitters(ips, "ip", capacity, name="hits")
    return estimates.where(F.col("hits") >= threshold)


def access_log_table_job(spark: SparkSession, access_lines_path: str, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the log as a typed table at ``output_path``, and return its requests and its quarantined lines.

    Both are partitions of one table (``well_formed`` true or false), so the
    log is read once and no line can be lost between them.
    """
    parsed = logs.parse_requests(spark.read.parquet(access_lines_path))
    parsed.write.partitionBy("well_formed").parquet(output_path)
    table = spark.read.schema(parsed.schema).parquet(output_path)
    requests = table.where("well_formed").select(*logs.LINE_KEY, *logs.REQUEST_COLUMNS)
    return requests, table.where("NOT well_formed").select(*logs.LINE_KEY, "line")


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per well-formed request; all other lines go to quarantine."""
    return access_log_table_job(spark, table_path(data_dir, "access_lines"), fresh_path(spark, "access_log"))[0]


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each client: hits with no more than 30 minutes between them."""
    return logs.client_visits(_access_lines(spark, data_dir))


def client_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most hits of each client within any 60 minutes, and when."""
    return logs.peak_spans(_access_lines(spark, data_dir))


def late_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each log file's lines that are an hour or more older than the file's day."""
    return logs.late_share(_access_lines(spark, data_dir))


def daily_traffic_report_job(spark: SparkSession, access_lines_path: str, arrivals_path: str, report_dir: str) -> DataFrame:
    """Bring the report at ``report_dir`` up to date file day by file day, and return it.

    The log is parsed once and laid out by the day that ends each file's name, at
    ``arrivals_path``. Each day is then one batch that reads its own part alone.
    Files without such a day form the last batch.
    """
    requests = logs.parse_requests(spark.read.parquet(access_lines_path)).where("well_formed")
    arrival = F.coalesce(logs.file_day(F.col("log_file")).cast("string"), F.lit("undated"))
    parts = requests.select("address", "requested_at", "status", "bytes", arrival.alias("arrival"))
    parts.write.partitionBy("arrival").parquet(arrivals_path)
    arrived = spark.read.schema(parts.schema).parquet(arrivals_path)
    traffic.start_report(spark, report_dir)
    for row in sorted(arrived.select("arrival").distinct().collect()):
        traffic.add_batch(arrived.where(F.col("arrival") == row.arrival), row.arrival, report_dir)
    return traffic.read_report(spark, report_dir)


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients, failures and bytes per day, corrected as late lines arrive."""
    folder = fresh_path(spark, "daily_traffic")
    return daily_traffic_report_job(spark, table_path(data_dir, "access_lines"), f"{folder}/arrivals", f"{folder}/report")
