"""Global ranks over more rows than one partition holds."""

from pyspark.sql import functions as F

from tessera.operators.ordering import with_position


def test_ranks_are_dense_with_columns_outside_the_order(spark):
    rows = spark.range(120_000).select(F.xxhash64("id").alias("value"), "id", F.concat(F.lit("name "), "id").alias("name"))
    ranked = with_position(rows, [F.col("value").asc(), F.col("id").asc()]).toPandas()
    ordered = ranked.sort_values(["value", "id"])
    assert ordered["rank"].tolist() == list(range(1, 120_001))
    assert (ranked["name"] == "name " + ranked["id"].astype(str)).all()
