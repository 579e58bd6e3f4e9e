"""Weighted PageRank: the stationary distribution of a random walk over weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import MAX_BROADCAST_BYTES, is_small
from tripstrata.sources.scratch import materialize, release

# Steps to run in one Spark query before materializing the scores and checking convergence.
STEPS_PER_PASS = 10


def pagerank(
    edges: DataFrame,
    damping: float,
    tolerance: float = 1e-8,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``. Scores sum to 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``. The walk follows an edge with probability
    ``damping``. Otherwise, and always from a dangling node, it teleports to a random node. Iteration
    stops when the L1 change in scores over a pass is at most ``tolerance``.

    Visits are scaled so that teleportation contributes exactly 1 to every node. A step then needs no
    global sum, only one join and one aggregate. A graph of at most ``max_bytes`` is broadcast, so only
    the aggregate requires a shuffle.
    """
    edges = materialize(edges, "edges")
    nodes = (
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    transitions = materialize(
        _transition_probabilities(edges, nodes, damping), "chances"
    )
    can_broadcast = is_small(transitions, max_bytes)
    state = nodes.withColumn("visits", F.lit(1.0))
    scale = 1 / (1 - damping)
    teleport_prob = F.when(F.isnull("outgoing"), 1).otherwise(1 - damping)
    while True:
        initial_visits = state.select(
            "node", "outgoing", (F.col("visits") * scale).alias("before")
        )
        visits = initial_visits.selectExpr("node", "before AS visits")
        for _ in range(STEPS_PER_PASS):
            visits = _propagate_visits(
                visits, F.broadcast(transitions) if can_broadcast else transitions
            )
        state, previous_state = (
            materialize(visits.join(initial_visits, "node"), "pagerank"),
            state,
        )
        release(previous_state)
        total_visits, l1_delta, teleports_per_node = state.agg(
            F.sum("visits"),
            F.expr("sum(abs(visits - before))"),
            F.avg(F.col("visits") * teleport_prob),
        ).first()
        if total_visits is None or l1_delta <= tolerance * total_visits:
            release(edges, transitions)
            return state.select("node", (F.col("visits") / total_visits).alias("score"))
        scale = 1 / teleports_per_node


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's probability. Zero-probability self-loops retain nodes with no incoming edges."""
    probability = (damping * F.col("weight") / F.col("outgoing")).alias("chance")
    transitions = (
        edges.withColumnRenamed("src", "node")
        .join(nodes, "node")
        .select("node", "dst", probability)
    )
    return transitions.unionByName(
        nodes.selectExpr("node", "node AS dst", "0D AS chance")
    )


def _propagate_visits(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = visits.join(transitions, "node").groupBy(F.col("dst").alias("node"))
    return contributions.agg(F.expr("1 + sum(visits * chance) AS visits"))
