"""All-pairs shortest paths, using Bellman-Ford from all sources at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from tripstrata.sources.scratch import materialize, release

# Hops to add in one Spark query before materializing the paths and checking convergence.
HOPS_PER_PASS = 6


def shortest_paths(edges: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Return the shortest path ``length`` from each ``src`` to every other reachable ``dst``.

    ``edges`` is a materialized table of ``src``, ``dst`` and a positive ``length``. Paths are partitioned
    by source, so no hop needs a shuffle if the edges fit within the ``max_bytes`` broadcast limit.
    """
    hops = broadcast_if_small(_candidate_hops(edges), max_bytes)
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.selectExpr("src", "dst", "length", "true AS improved")
    while not paths.filter("improved").isEmpty():
        paths, previous_paths = paths.repartition(num_partitions, "src"), paths
        for _ in range(HOPS_PER_PASS):
            paths = _extend_paths(paths, hops)
        paths = materialize(paths, "paths")
        release(previous_paths)
    return paths.filter("src <> dst").drop("improved")


def _candidate_hops(edges: DataFrame) -> DataFrame:
    """Return edges that extend newly ``improved`` paths, plus zero-length self-loops that retain all paths."""
    outgoing_edges = edges.selectExpr(
        "src AS dst", "true AS improved", "dst AS next", "length AS hop"
    )
    dst_nodes = edges.select("dst").distinct()
    self_loops = dst_nodes.selectExpr(
        "dst", "explode(array(true, false)) AS improved", "dst AS next", "0 AS hop"
    )
    return outgoing_edges.unionByName(self_loops)


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    return (
        paths.join(hops, ["dst", "improved"])
        .groupBy("src", "next")
        .agg(
            F.expr("min(length + hop) AS best"),
            F.expr("min(if(hop = 0, length, NULL)) AS known"),
        )
        .selectExpr(
            "src",
            "next AS dst",
            "best AS length",
            "best IS DISTINCT FROM known AS improved",
        )
    )
