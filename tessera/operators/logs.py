"""Web access logs: client addresses, hits, visits, and typed request fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position

# Digits and dots at the very start of the line, then one whitespace character.
# The address is not validated: "999.1" and "..." count as addresses.
IP_CAPTURE = r"^([0-9.]+)[ \t\n\x0B\f\r]"

LINE_KEY = ("log_file", "byte_offset")

# dd/Mon/yyyy:HH:MM:SS +hhmm, in English.
REQUEST_TIME = (
    r"[0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)
_FIELD = r"""([^"\s]+)"""
# Address, identity, user, time, method, path, protocol, status, bytes, referrer, agent.
REQUEST_LINE = (
    rf"\A{_FIELD}\s{_FIELD} {_FIELD} \[({REQUEST_TIME})\] "
    rf"""\"{_FIELD} {_FIELD} {_FIELD}\" ([0-9]{{3}}) ([0-9]+|-) "([^"]*)" "([^"]*)"\z"""
)
REQUEST_COLUMNS = (
    "address", "username", "requested_at", "method", "path", "protocol", "status", "bytes", "referrer", "agent"
)
VISIT_GAP = 30 * 60
HOUR = 60 * 60


def extract_ip(lines: DataFrame, line_col: str = "line", keep=LINE_KEY) -> DataFrame:
    """Rows of ``keep`` columns plus ``ip``; lines without an address are dropped."""
    ip = F.regexp_extract(F.col(line_col), IP_CAPTURE, 1)
    return lines.select(*keep, ip.alias("ip")).where(F.col("ip") != "")


def physical_lines(rows: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per physical line; re-delivered copies of a line count once.

    Shuffles on the line key, which spreads evenly even when one client
    address holds a large share of the log.
    """
    return rows.dropDuplicates(list(key))


def client_ips(access_lines: DataFrame) -> DataFrame:
    """(log_file, byte_offset, ip) for every physical line that has an address."""
    return physical_lines(extract_ip(access_lines))


def count_by_key(df: DataFrame, key: str = "ip", name: str = "hits") -> DataFrame:
    """Rows per key. Partial aggregation runs before the shuffle, so a hot key
    costs one row per map task, not one per hit."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def frequent_keys(
    counts: DataFrame, threshold: int = 100, inclusive: bool = True, col: str = "hits"
) -> DataFrame:
    """Keep keys whose count reaches the threshold (``>=``) or passes it (``>``)."""
    c = F.col(col)
    return counts.where(c >= threshold if inclusive else c > threshold)


def sort_by_key(counts: DataFrame, key: str = "ip") -> DataFrame:
    """Ascending byte order of the key (so "216.x" precedes "59.x")."""
    return counts.orderBy(F.col(key).asc())


def rank_by_count(counts: DataFrame, key: str = "ip", col: str = "hits") -> DataFrame:
    """Busiest first, ties by key; adds the 1-based ``rank``."""
    return with_position(counts, [F.col(col).desc(), F.col(key).asc()], "rank")


def request_time(text: Column) -> Column:
    """The instant of a ``dd/Mon/yyyy:HH:MM:SS +hhmm`` text, null if there is no such date or time."""
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def line_time(line: Column) -> Column:
    """The instant of the first time in brackets of a log line, null without one."""
    return request_time(F.regexp_extract(line, rf"\[({REQUEST_TIME})\]", 1))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Physical lines with their request fields, and whether they are ``well_formed``.

    A well-formed line matches ``REQUEST_LINE`` as a whole, its time is real and its
    size fits 64 bits. Its ``line`` is null, and a lone ``-`` is null too. Of any
    other line all fields are null, and ``line`` keeps the text.
    """
    # No field holds a quote, so one pass over the line can part its fields by quotes.
    fields = F.split(F.regexp_replace("line", REQUEST_LINE, '$1"$3"$4"$5"$6"$7"$8"$9"$10"$11'), '"', -1)
    split = physical_lines(lines.select(*LINE_KEY, "line")).withColumn("fields", F.when(F.col("line").rlike(REQUEST_LINE), fields))
    field = {name: F.col("fields")[i] for i, name in enumerate(REQUEST_COLUMNS)}
    at, size = request_time(field["requested_at"]), field["bytes"].try_cast("long")
    well_formed = F.coalesce(at.isNotNull() & ((field["bytes"] == "-") | size.isNotNull()), F.lit(False))
    typed = field | {"requested_at": at, "status": field["status"].cast("int"), "bytes": size}
    for name in ("username", "referrer", "agent"):
        typed[name] = F.nullif(field[name], F.lit("-"))
    return split.withColumn("well_formed", well_formed).select(
        *LINE_KEY,
        *(F.when(F.col("well_formed"), value).alias(name) for name, value in typed.items()),
        F.when(~F.col("well_formed"), F.col("line")).alias("line"),
        "well_formed",
    )


def hits_per_second(lines: DataFrame) -> DataFrame:
    """``(ip, second, hits)`` of the physical lines that have an address and a time.

    An hour of one address has 3600 such rows at most, however busy it is.
    """
    ip = F.regexp_extract("line", IP_CAPTURE, 1)
    timed = physical_lines(lines.select(*LINE_KEY, ip.alias("ip"), F.unix_seconds(line_time(F.col("line"))).alias("second")))
    return timed.where("ip <> '' AND second IS NOT NULL").groupBy("ip", "second").agg(F.count(F.lit(1)).alias("hits"))


def _join_runs(runs: DataFrame, group: list[str], gap: int) -> DataFrame:
    """Join the runs of a group (``first``, ``last``, ``hits``) that lie at most ``gap`` seconds apart."""
    order = Window.partitionBy(*group).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = runs.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))


def client_visits(lines: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Runs of an address's hits with no more than ``gap`` seconds between neighbours.

    Hits are joined within each hour first, so a busy address spreads over as
    many tasks as it has hours. What is left of it, a few runs an hour, is then
    joined across the hours.
    """
    runs = hits_per_second(lines).select("ip", F.col("second").alias("first"), F.col("second").alias("last"), "hits")
    hourly = _join_runs(runs.withColumn("hour", F.floor(F.col("first") / HOUR)), ["ip", "hour"], gap)
    visits = _join_runs(hourly.select("ip", "first", "last", "hits"), ["ip"], gap)
    return visits.select("ip", F.timestamp_seconds("first").alias("started_at"), F.timestamp_seconds("last").alias("ended_at"), "hits")


def peak_spans(lines: DataFrame, span: int = HOUR) -> DataFrame:
    """Per address all ``hits``, the most within ``span`` seconds, and when the first such span starts.

    Seconds are grouped into blocks as long as a span. A span that starts in a
    block ends in the next one at the latest, so each second is also handed to
    the block before its own.
    """
    block = F.floor(F.col("second") / span)
    seconds = hits_per_second(lines).withColumn("block", F.explode(F.array(block, block - 1))).withColumn("own", F.col("block") == block)
    ahead = Window.partitionBy("ip", "block").orderBy("second").rangeBetween(0, span - 1)
    starts = seconds.withColumn("within", F.sum("hits").over(ahead)).where("own")
    peak = F.max(F.struct("within", -F.col("second"))).alias("peak")
    best = starts.groupBy("ip").agg(F.sum("hits").alias("hits"), peak)
    return best.select("ip", "hits", F.col("peak.within").alias("peak_hits"), F.timestamp_seconds(-F.col("peak.col2")).alias("peak_start"))


def file_day(log_file: Column) -> Column:
    """The date that ends the name of a log file, null without a real one."""
    return F.regexp_extract(log_file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})\z", 1).try_cast("date")


def late_share(lines: DataFrame, late: int = HOUR) -> DataFrame:
    """Per log file its lines, those with a time, and those from ``late`` seconds or more before the file's day.

    The day ends the file's name and starts at midnight UTC. Without a real
    date there, late lines can't be told.
    """
    timed = physical_lines(lines.select(*LINE_KEY, F.unix_seconds(line_time(F.col("line"))).alias("second")))
    counted = timed.withColumn("start", F.unix_date(file_day(F.col("log_file"))).cast("long") * 24 * HOUR).groupBy("log_file", "start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("second").alias("timed_lines"),
        F.count_if(F.col("second") <= F.col("start") - late).alias("late"),
    )
    late_lines = F.when(F.col("start").isNotNull(), F.col("late"))
    return counted.select(
        "log_file", "lines", "timed_lines", late_lines.alias("late_lines"), F.try_divide(late_lines, F.col("timed_lines")).alias("late_share")
    )
