"""Count the shingles that occur in only one text of a collection.

Exclusive shingles cannot be in any intersection, which gives an exact upper bound on a text's similarity to any other.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.arrays import Ragged, to_ragged_bytes
from tripstrata.llm.batches import map_texts
from tripstrata.llm.superminhash import compute_shingle_sets

SHINGLES_PER_SHARD = 1 << 20

_SHINGLES_PER_SHARD = 1 << 22
_MULTIPLE_OWNERS = -1


def count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return the exclusive shingle count ``own`` for each ``node`` whose ``text`` has at least one.

    Shingles are deduplicated within each batch and packed by hash range before the shuffle.
    """
    shards = math.ceil(total_shingles / SHINGLES_PER_SHARD)
    pack = partial(_pack_shingles, shingle_words=shingle_words, shards=shards)
    packed = map_texts(
        texts, pack, "shard long, shingles binary, holders binary", _SHINGLES_PER_SHARD
    )
    counts = packed.groupBy("shard").applyInArrow(
        _count_exclusive_in_shard, "node long, own long"
    )
    return counts.groupBy("node").agg(F.sum("own").alias("own"))


def _find_sole_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS)


def _pack_shingles(batch: pa.RecordBatch, shingle_words: int, shards: int) -> dict:
    shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
    shingles, owners = _find_sole_owners(
        shingle_sets.values, batch["node"].to_numpy()[shingle_sets.owners()]
    )
    shard_ids, shard_sizes = np.unique(
        (shingles >> 32) * shards >> 32, return_counts=True
    )
    return {
        "shard": shard_ids.astype(np.int64),
        "shingles": Ragged.of_sizes(shingles, shard_sizes).as_binary(),
        "holders": Ragged.of_sizes(owners, shard_sizes).as_binary(),
    }


def _count_exclusive_in_shard(shard: pa.Table) -> pa.Table:
    columns = (
        to_ragged_bytes(shard[name].combine_chunks()).values.view(np.int64)
        for name in ("shingles", "holders")
    )
    _, owners = _find_sole_owners(*columns)
    nodes, exclusive_counts = np.unique(
        owners[owners != _MULTIPLE_OWNERS], return_counts=True
    )
    return pa.table({"node": nodes, "own": exclusive_counts})
