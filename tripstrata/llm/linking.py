"""Link similar nodes that share an LSH bucket, without enumerating all pairs in a bucket.

Nodes are partitioned into *blocks* of bounded size. Each task compares the full shingle sets of the nodes
in a *tile* (one or two blocks) and emits only a spanning forest of the resulting edges.

1. Compare nodes within each block of a neighbourhood, adding the neighbourhood's most central node to
   every block. This connects a near-duplicate cluster of any size in linear time.
2. In buckets that still have unconnected nodes from different blocks, prune nodes with too many exclusive
   shingles to reach the threshold. This resolves large sets of pages generated from one template.
3. Resolve the remaining nodes exactly, comparing only blocks that share a bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.corpus import count_copies, stored
from tripstrata.llm.own_shingles import count_exclusive_shingles
from tripstrata.llm.similarity import SimilarityConfig
from tripstrata.operators.components import connected_components
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import release

# Per-node overhead added to the shingle count, so that blocks of tiny nodes are also bounded.
_NODE_WEIGHT = 500
_EPSILON = 1e-6


def find_similar_components(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` linked directly or transitively to a lower node id.

    ``candidates`` is a materialised table of nodes with their ``text``, ``n_shingles``, ``buckets``,
    ``centrality`` and a ``neighbourhood`` key that nodes in the same bucket are likely to share.
    """
    blocks, groups = _assign_blocks(
        candidates.withColumnRenamed("neighbourhood", "group"), similarity
    )
    centres = groups.selectExpr(
        "centre AS node", "group", "explode(sequence(0, parts - 1)) AS part"
    )
    tiles = blocks.unionByName(centres.select("node", _block_key()))
    intra_block_edges = _verify_links(
        tiles.selectExpr("node", "block AS tile", "node AS side"),
        candidates,
        similarity,
    )
    roots = connected_components(intra_block_edges)

    assigned_nodes = (
        candidates.drop("text").join(blocks, "node").join(roots, "node", "left")
    )
    unresolved = _find_unresolved_entries(
        assigned_nodes.withColumn("root", F.coalesce("root", "node"))
    )
    linkable = _filter_linkable_entries(unresolved, candidates, similarity)
    if not linkable.isEmpty():
        entries = _reassign_blocks(linkable, similarity)
        remaining_edges = _verify_links(
            _remaining_tiles(entries), candidates, similarity
        )
        roots = connected_components(
            remaining_edges.unionByName(roots.selectExpr("node AS a", "root AS b"))
        )
        release(entries)
    release(blocks, groups, unresolved, linkable)
    return roots


def _block_key() -> Column:
    return F.struct("group", F.col("part").cast("long").alias("part")).alias("block")


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _NODE_WEIGHT)


def _assign_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each ``group``; return each node's ``block`` and each group's ``parts`` and ``centre``."""
    n_parts = F.ceil(_total_weight() / similarity.block_shingles).alias("parts")
    centre = F.max_by("node", F.struct("centrality", -F.col("n_shingles"))).alias(
        "centre"
    )
    groups = stored(
        members.groupBy("group").agg(n_parts, centre, count_copies()), "block-groups"
    )
    joined = join_salted(members, groups, "group", groups, "node")
    blocks = joined.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).select(
        "node", _block_key()
    )
    return stored(blocks, "blocks"), groups


def _verify_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges, computed with one UDF call per ``tile``."""
    nodes = tiles.join(candidates.select("node", "text", "buckets"), "node")
    return nodes.groupBy("tile").applyInArrow(
        lambda table: similarity.link(table), "a long, b long"
    )


def _find_unresolved_entries(assigned_nodes: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple components and multiple blocks.

    Each entry gets its bucket's minimum ``neighbourhood`` to co-locate the bucket's nodes in the next pass.
    """
    entries = stored(
        assigned_nodes.withColumn("bucket", F.explode("buckets")).drop("buckets"),
        "placed-entries",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.expr(
            "min(root) < max(root) AND min(xxhash64(block)) < max(xxhash64(block)) AS is_open"
        ),
        F.min("n_shingles").alias("smallest"),
        F.min("neighbourhood").alias("neighbourhood"),
        count_copies(),
    )
    joined = join_salted(
        entries.drop("neighbourhood"),
        bucket_stats.filter("is_open"),
        "bucket",
        bucket_stats,
        "node",
    )
    unresolved = stored(joined.drop("block", "is_open", "copies"), "unsettled")
    release(entries)
    return unresolved


def _filter_linkable_entries(
    unresolved: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the entries whose node has enough non-exclusive shingles to match the smallest node in its bucket.

    Sets of sizes a and b reach the threshold t only if they share at least t (a + b) / (1 + t) shingles.
    """
    nodes = candidates.join(unresolved, "node", "semi")
    total_shingles = nodes.agg(F.sum("n_shingles")).first()[0]
    if not total_shingles:
        return unresolved
    exclusive_counts = count_exclusive_shingles(
        nodes.select("node", "text"), similarity.shingle_words, total_shingles
    )
    size = F.col("n_shingles")
    threshold = similarity.threshold
    required_overlap = (
        threshold * (size + F.greatest("smallest", threshold * size)) / (1 + threshold)
    )
    max_overlap = size - F.coalesce("own", F.lit(0))
    return stored(
        unresolved.join(exclusive_counts, "node", "left").filter(
            max_overlap >= required_overlap - _EPSILON
        ),
        "linkable",
    )


def _reassign_blocks(linkable: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each entry a new ``block``. A component larger than a block gets its own negative group id."""
    nodes = linkable.groupBy("node", "root", "n_shingles", "centrality").agg(
        F.min("neighbourhood").alias("least")
    )
    components = nodes.groupBy("root").agg(
        (_total_weight() > similarity.block_shingles).alias("is_large"), count_copies()
    )
    large_components = stored(components.filter("is_large"), "large-components")
    group = F.when(F.col("is_large"), -1 - F.col("root")).otherwise(F.col("least"))
    members = join_salted(
        nodes, large_components.drop("copies"), "root", large_components, "node", "left"
    ).withColumn("group", group)
    blocks, groups = _assign_blocks(members, similarity)
    entries = stored(
        linkable.select("node", "root", "bucket").join(blocks, "node"),
        "reblocked-entries",
    )
    release(large_components, blocks, groups)
    return entries


def _remaining_tiles(entries: DataFrame) -> DataFrame:
    """Return, for each node, the block pairs where it may share a bucket with a node of another component.

    Buckets that span the same blocks have the same block-set hash (``reach``) and are processed only once.
    Blocks of the same component never need to be compared with each other.
    """
    bucket_blocks = entries.groupBy("bucket", "block").agg(count_copies())
    block_set_hash = F.bit_xor(F.xxhash64("block")).alias("reach")
    buckets = bucket_blocks.groupBy("bucket").agg(
        block_set_hash, F.sum("copies").alias("copies")
    )
    max_bucket_sizes = buckets.groupBy("reach").agg(F.max("copies").alias("copies"))
    block_sets = (
        bucket_blocks.join(buckets, "bucket")
        .selectExpr("reach", "block.group", "block AS other")
        .distinct()
    )
    nodes = (
        join_salted(entries, buckets, "bucket", buckets, "node")
        .select("node", "root", "block", "reach")
        .distinct()
    )
    block_pairs = (
        join_salted(
            nodes,
            block_sets.select("reach", "group").distinct(),
            "reach",
            max_bucket_sizes,
            "node",
        )
        .filter("group >= 0 OR group <> block.group")
        .join(block_sets, ["reach", "group"])
    )
    tile = F.struct(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )
    return block_pairs.select(
        "node", tile.alias("tile"), F.col("root").alias("side")
    ).distinct()
