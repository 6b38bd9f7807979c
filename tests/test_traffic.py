"""A saved traffic report: late lines, repeated batches, and any order of batches."""

import itertools
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tessera.operators import traffic


def requests(spark, rows):
    """Made-up requests: address, day of January 2024, status and bytes."""
    made = [(address, datetime(2024, 1, day, 23, 59, 59, tzinfo=timezone.utc), status, size) for address, day, status, size in rows]
    return spark.createDataFrame(made, "address string, requested_at timestamp, status int, bytes long")


BATCHES = {
    "a": [("1.1.1.1", 1, 200, 10), ("1.1.1.1", 1, 404, None), ("2.2.2.2", 1, 200, 2**62)],
    "b": [("1.1.1.1", 2, 399, 5), ("1.1.1.1", 1, 400, 2**62), ("3.3.3.3", 1, 200, 2**62)],
    "c": [],
}
EXPECTED = [(date(2024, 1, 1), 5, 3, 2, 3 * 2**62 + 10), (date(2024, 1, 2), 1, 1, 0, 5)]


def report(spark, folder):
    return sorted(tuple(int(v) if i else v for i, v in enumerate(row)) for row in traffic.read_report(spark, folder).collect())


def test_report_is_the_same_in_any_order_and_after_repeats(spark, tmp_path):
    for order in itertools.islice(itertools.permutations(BATCHES), 0, 6, 2):
        folder = str(tmp_path / "".join(order))
        traffic.start_report(spark, folder)
        assert report(spark, folder) == []
        for name in order:
            traffic.add_batch(requests(spark, BATCHES[name]), name, folder)
        assert report(spark, folder) == EXPECTED
        traffic.add_batch(requests(spark, BATCHES["a"]), "a", folder)
        assert report(spark, folder) == EXPECTED


def test_unfinished_batch_is_not_read_and_can_be_added_again(spark, tmp_path):
    folder = str(tmp_path / "report")
    traffic.start_report(spark, folder)
    traffic.add_batch(requests(spark, BATCHES["a"]), "a", folder)
    # What a stopped run leaves: counts without a report and without a row in ``complete``.
    stopped = traffic.client_days(requests(spark, BATCHES["b"])).withColumn("part", F.lit("00001-stopped"))
    stopped.write.mode("append").partitionBy("part", "day").parquet(f"{folder}/clients")
    traffic.add_batch(requests(spark, BATCHES["b"]), "b", folder)
    assert report(spark, folder) == EXPECTED
