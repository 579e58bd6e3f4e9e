"""Community detection on an undirected graph by greedily increasing modularity.

There are two kinds of step: moving one node, and merging two communities. Each iteration applies a
batch of steps that together are guaranteed to increase modularity. The result is a local optimum for
both kinds of step, and never worse than the initial assignment.

Weights are normalized by the sum of all degrees. Merging disjoint node sets with volumes
``u`` and ``v`` and weight ``w`` between them then changes modularity by ``2 * (w - u * v)``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripstrata.sources.scratch import materialize, release


def detect_communities(
    edges: DataFrame, initial_communities: DataFrame, min_gain: float = 1e-7
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, identified by its minimum node ID.

    ``edges`` has ``src``, ``dst`` and ``weight``; it must list each edge in both directions and have no
    self-loops. ``initial_communities`` maps nodes to a starting ``community``; other nodes start as
    singletons. Iteration stops when no step would increase modularity by more than ``min_gain``.
    """
    edges = materialize(edges, "edges")
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    initial_id = F.coalesce(
        F.concat(F.lit("given "), "community"), _singleton_community_id(0)
    )
    members = materialize(
        degrees.join(initial_communities, "node", "left").withColumn(
            "community", initial_id
        ),
        "communities",
    )
    for iteration in count(1):
        weights = _node_community_weights(edges, members, total_weight)
        candidates = _best_moves(
            weights, _singleton_community_id(iteration)
        ).unionByName(_compute_merge_gains(weights), True)
        max_gain = Observation()
        candidates = materialize(
            candidates.filter("gain > 0").observe(
                max_gain, F.max("gain").alias("gain")
            ),
            "offers",
        )
        if (max_gain.get["gain"] or 0) <= min_gain:
            break
        steps = materialize(_select_compatible_steps(candidates), "steps")
        members, previous_members = (
            materialize(_apply_steps(members, steps), "communities"),
            members,
        )
        release(previous_members, candidates, steps)
    release(edges, candidates)
    community_ids = members.groupBy("community").agg(F.min("node").alias("least"))
    return members.join(community_ids, "community").selectExpr(
        "node", "degree", "least AS community"
    )


def _singleton_community_id(iteration: int) -> Column:
    """Build a new community ID for a node that becomes a singleton in this iteration."""
    return F.concat_ws(" ", F.lit(f"pass {iteration}"), "node")


def _node_community_weights(
    edges: DataFrame, members: DataFrame, total_weight: int
) -> DataFrame:
    """Sum normalized edge weights from each node, in community ``source``, to each community ``target``."""
    nodes = members.selectExpr(
        "node", "community AS source", f"degree / {total_weight} AS volume"
    )
    volumes = nodes.groupBy("source").agg(F.sum("volume").alias("source_volume"))
    return (
        edges.join(members.selectExpr("node AS dst", "community AS target"), "dst")
        .groupBy(F.col("src").alias("node"), "target")
        .agg((F.sum("weight") / total_weight).alias("tie"))
        .join(nodes, "node")
        .join(volumes, "source")
        .join(volumes.toDF("target", "target_volume"), "target")
    )


def _best_moves(weights: DataFrame, singleton_id: Column) -> DataFrame:
    """Find each node's best move: to another community if joining has positive gain, else to a singleton."""
    removal_gain = (
        "2 * (volume * (source_volume - volume) - sum(if(target = source, tie, 0)))"
    )
    best_target = (
        "max(struct(joining, target)) FILTER (WHERE target <> source AND joining > 0)"
    )
    return (
        weights.withColumn("joining", F.expr("2 * (tie - volume * target_volume)"))
        .groupBy("node", "source", "volume", "source_volume")
        .agg(F.expr(removal_gain).alias("leaving"), F.expr(best_target).alias("best"))
        .withColumn("target", F.coalesce("best.target", singleton_id))
        .selectExpr(
            "leaving + nvl(best.joining, 0) AS gain",
            "node",
            "source",
            "target",
            "volume",
        )
    )


def _compute_merge_gains(weights: DataFrame) -> DataFrame:
    """Compute the modularity gain of merging each pair of adjacent communities."""
    pairs = weights.filter("target < source").groupBy("source", "target")
    return pairs.agg(
        F.expr("2 * (sum(tie) - max(source_volume * target_volume)) AS gain")
    )


def _select_compatible_steps(candidates: DataFrame) -> DataFrame:
    """Select steps that jointly increase modularity, always including the highest-gain candidate.

    A step is selected if it ranks first for both its source and target communities. If a community's
    top step is a node move, further moves in the same direction are allowed. Two such moves reduce
    their combined gain by at most twice the product of their volumes, so an additional move is
    selected if its gain exceeds its worst-case loss.
    """
    candidates = candidates.withColumn(
        "step", F.struct("gain", "node", "source", "target")
    )
    community_stats = (
        candidates.withColumn("community", F.explode(F.array("source", "target")))
        .groupBy("community")
        .agg(
            F.max("step").alias("favourite"),
            F.expr("sum(volume) FILTER (WHERE community = source) AS leaving"),
            F.expr("sum(volume) FILTER (WHERE community = target) AS arriving"),
        )
        .select("community", F.struct("favourite", "leaving", "arriving"))
    )
    is_mutual_best = "step = giver.favourite AND step = taker.favourite"
    is_compatible_move = """giver.favourite.node IS NOT NULL AND giver.favourite.source = source
        AND taker.favourite.node IS NOT NULL AND taker.favourite.target = target
        AND node IS NOT NULL AND gain > 2 * volume * (giver.leaving + taker.arriving - 2 * volume)"""
    return (
        candidates.join(community_stats.toDF("source", "giver"), "source")
        .join(community_stats.toDF("target", "taker"), "target")
        .filter(F.expr(is_mutual_best) | F.expr(is_compatible_move))
        .select("node", "source", "target")
    )


def _apply_steps(members: DataFrame, steps: DataFrame) -> DataFrame:
    """Update community assignments. A step with a null ``node`` merges ``source`` into ``target``."""
    moves = steps.selectExpr("node", "target AS moved_to")
    merges = steps.filter("node IS NULL").selectExpr(
        "source AS community", "target AS merged_into"
    )
    return (
        members.join(moves, "node", "left")
        .join(merges, "community", "left")
        .selectExpr(
            "node", "degree", "coalesce(moved_to, merged_into, community) AS community"
        )
    )
