"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (long columns ``a`` and ``b``) as (``node``, ``label``).

    Nodes have equal labels if and only if links join them. In each round every
    node moves to its smallest neighbour, and links are redrawn between the
    places moved to, so the link table shrinks fast. Only grouped minima and
    joins are used, and each round's tables are written, so a well linked node
    needs no task of its own and a lost executor costs one round at most.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
        moves = materialize(moves, "moves")
        if labels is None:
            labels = moves.withColumnRenamed("to", "label")
        else:
            step = moves.select(F.col("node").alias("label"), "to")
            moved = labels.join(step, "label", "left").select("node", F.coalesce("to", "label").alias("label"))
            labels = materialize(moved, "labels")
        redrawn = links
        for end in ("a", "b"):
            redrawn = redrawn.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = materialize(redrawn.select("a", "b").where("a != b").distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))
