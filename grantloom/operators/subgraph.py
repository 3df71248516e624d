"""The part of a graph that lies around chosen nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.graph import Graph


def _both_ways(edges: DataFrame) -> DataFrame:
    """``(id, other)`` for each end of every edge."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .withColumnsRenamed({"src": "id", "dst": "other"})


def nodes_within(graph: Graph, starts: DataFrame, steps: int, path: str, edge_types: Sequence[str] | None = None) -> DataFrame:
    """``(id, distance)`` of all nodes at most ``steps`` edges away from a start node.

    Edges are followed in either direction, those of ``edge_types`` only if given.  Each
    step writes the nodes it adds under ``path``, a new folder, and the next step reads
    them, so a lost executor never repeats earlier steps.
    """
    spark = starts.sparkSession
    links = _both_ways(graph.edges if edge_types is None else graph.edges.where(F.col("type").isin(*edge_types)))

    def added(step: int) -> DataFrame:
        return spark.read.schema("id string, distance int").parquet(f"{path}/{step}")

    starts.select("id", F.lit(0).alias("distance")).distinct().write.parquet(f"{path}/0")
    reached = last = added(0)
    for step in range(1, steps + 1):
        found = links.join(last, "id", "left_semi").select(F.col("other").alias("id")).distinct()
        found.join(reached, "id", "left_anti").withColumn("distance", F.lit(step)).write.parquet(f"{path}/{step}")
        last = added(step)
        reached = reached.unionByName(last)
    return reached


def save_subgraph(graph: Graph, ids: DataFrame, out: str) -> None:
    """Write the nodes ``ids``, with all properties, and every edge between two of them
    to the new folders ``nodes`` and ``edges`` under ``out``, in the form of a built graph."""
    edges = (graph.edges.join(ids.select(F.col("id").alias("src")), "src", "left_semi")
             .join(ids.select(F.col("id").alias("dst")), "dst", "left_semi"))
    graph.nodes.join(ids, "id", "left_semi").write.parquet(f"{out}/nodes")
    edges.select("src", "dst", "type", F.lit(True).alias("kept")).write.parquet(f"{out}/edges")


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """``(id, n_neighbours)``: the distinct nodes that edges join to each node."""
    return _both_ways(edges).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbours"))
