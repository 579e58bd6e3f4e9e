"""Group near-duplicate documents using SuperMinHash, LSH banding, exact verification and union-find.

Documents with the same shingle set become one *node*, and nodes whose signatures share a band fall in
the same *bucket*. Only nodes that share a bucket are compared; see :mod:`tripstrata.llm.linking`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import map_texts
from tripstrata.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    count_copies,
    hint_shuffle_hash,
    doc_id_from_key,
    select_keyed_rows,
    select_keyed_texts,
    read_table,
    stored,
)
from tripstrata.llm.linking import find_similar_components
from tripstrata.llm.similarity import SimilarityConfig
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import release


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. Null, empty and blank texts have no shingles, match nothing and are kept. Each
    component keeps the document with the lowest id and uses it as ``component_id``; ties are broken
    by text hash. Duplicate rows produce one output row. Texts are never truncated.
    """
    return _assign_components(documents, similarity).select(
        doc_id_from_key(),
        "n_shingles",
        doc_id_from_key("first").alias("component_id"),
        F.expr("doc = first AS kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component of :func:`find_near_duplicate_groups`, preserving all columns."""
    canonical_docs = _assign_components(documents, similarity).filter("doc = first")
    return (
        select_keyed_rows(documents)
        .dropDuplicates(["doc"])
        .join(hint_shuffle_hash(canonical_docs), "doc", "semi")
        .select("row.*")
    )


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc`` with its ``n_shingles`` and its component's canonical document (``first``)."""
    texts = select_keyed_texts(documents)
    schema = f"doc {DOCUMENT_KEY_TYPE}, n_shingles long, fingerprint binary, buckets array<long>"
    sketches_with_ids = map_texts(texts, similarity.sketch, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )
    sketches = stored(sketches_with_ids, "sketches")
    shingle_set_aggs = [
        F.min("doc").alias("doc"),
        F.min_by("node", "doc").alias("node"),
        count_copies(),
    ]
    non_empty_docs = sketches.filter("fingerprint IS NOT NULL")
    shingle_sets = stored(
        non_empty_docs.groupBy("fingerprint").agg(*shingle_set_aggs), "shingle-sets"
    )

    candidates = _find_candidates(
        sketches.join(hint_shuffle_hash(shingle_sets), "node", "semi"), texts
    )
    roots = find_similar_components(candidates, similarity)
    release(candidates)

    members = shingle_sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = stored(
        members.groupBy("root").agg(F.min("doc").alias("first"), count_copies()),
        "components",
    )
    labelled_sets = join_salted(
        members.select("fingerprint", "root"),
        components,
        "root",
        components,
        "fingerprint",
    )
    labelled_docs = join_salted(
        non_empty_docs,
        labelled_sets.select("fingerprint", "first"),
        "fingerprint",
        shingle_sets,
        "node",
    )
    empty_docs = sketches.filter("fingerprint IS NULL").selectExpr(
        "doc", "n_shingles", "doc AS first"
    )
    return (
        labelled_docs.select("doc", "n_shingles", "first")
        .unionByName(empty_docs)
        .distinct()
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their texts, shared ``buckets`` and ``neighbourhood``."""
    entries = stored(
        nodes.select("node", F.explode("buckets").alias("bucket")), "bucket-entries"
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("least"), count_copies()
    )
    shared_buckets = stored(bucket_stats.filter("copies > 1"), "shared-buckets")
    node_buckets = (
        join_salted(
            entries, hint_shuffle_hash(shared_buckets), "bucket", shared_buckets, "node"
        )
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.min("least").alias("neighbourhood"),
            F.sum("copies").alias("centrality"),
        )
    )
    candidate_nodes = node_buckets.join(
        nodes.select("node", "doc", "n_shingles"), "node"
    )
    candidates = stored(
        candidate_nodes.join(texts.dropDuplicates(["doc"]), "doc").drop("doc"),
        "candidates",
    )
    release(entries, shared_buckets)
    return candidates


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component at 0.85 Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir), SimilarityConfig(threshold=0.85)
    )
