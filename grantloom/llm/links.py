"""Connected components of a large undirected graph by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.stages import written


def linked_components(links: DataFrame) -> DataFrame:
    """``links(a bigint, b bigint)`` -> ``(node, root)`` for every linked node.

    Each round joins every node to the smallest node it is linked with and
    replaces nodes by what they joined, so the graph shrinks until no link is
    left.  Node numbers should be hashes: then chains break up at random places
    and the number of rounds grows with the logarithm of their length.
    """
    links = written(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "links-joined")
        onward = joined.select(F.col("a").alias("to"), F.col("to").alias("next"))
        step = written(joined.join(onward, "to").select(F.col("a").alias("node"), F.col("next").alias("root")),
                       "links-step")
        if labels is None:
            labels = step
        else:
            after = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = written(labels.join(after, "root", "left")
                             .select("node", F.coalesce("next", "root").alias("root")), "links-labels")
        left = step.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        links = written(links.join(left, "a").join(right, "b").where("new_a <> new_b")
                        .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                        .distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
