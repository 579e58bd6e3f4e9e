"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_texts, words, split_words
from tripstrata.llm.arrays import GOLDEN_GAMMA, Ragged, mix64
from tripstrata.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    find_near_duplicate_groups,
)
from tripstrata.llm.similarity import SimilarityConfig
from tripstrata.llm.superminhash import (
    SLOTS,
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)


def shingles(text):
    tokens = split_words((text or "").encode().lower().decode())
    return {
        tuple(tokens[pos : pos + 5])
        for pos in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def sequential_signature(elements):
    """Compute a reference SuperMinHash signature with a full Fisher-Yates shuffle per element (no early stopping)."""
    signature = [SLOTS << 32] * SLOTS
    for element in elements:
        permutation = list(range(SLOTS))
        for rank, random_bits in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, SLOTS + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (SLOTS - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([0, 1, 2, 40, 0, 300, 2500, 7])
    shingle_sets = Ragged.of_sizes(
        np.random.default_rng(1).integers(0, 2**64, sizes.sum(), np.uint64), sizes
    )
    assert compute_signatures(shingle_sets).tolist() == [
        sequential_signature(hashes) for hashes in shingle_sets.runs()
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(2).integers(0, 2**64, (400, 60), np.uint64)
    left, right = (
        compute_signatures(Ragged.of_sizes(subset.ravel(), np.full(400, 45)))
        for subset in (hashes[:, :45], hashes[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.75 * 0.25 / SLOTS


def test_lsh_band_width_increases_with_threshold():
    assert [
        choose_band_width(threshold, 1e-5) for threshold in (0.01, 0.8, 0.85, 1)
    ] == [1, 6, 7, SLOTS]


def test_shingle_set_sizes_match_python_sets():
    texts = [text or "" for text in make_edge_case_texts()] + [
        "a b c d e a b c d e",
        "abcdefgh abcdefgh\0 \0abcdefgh x y z",
    ]
    assert compute_shingle_sets(pa.array(texts), 5).sizes().tolist() == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("block_shingles", [400_000, 3000])
def test_transitive_borderline_and_edge_case_groups_match_brute_force_across_block_sizes(
    spark, block_shingles
):
    rng = random.Random(3)
    base_words = words(200, "base")
    chain_words = words(500, "chain")
    texts = make_edge_case_texts() + [
        " ".join(chain_words[pos : pos + 120]) for pos in range(0, 300, 8)
    ]
    for i in range(90):
        edited_words = list(base_words)
        for pos in rng.sample(range(200), rng.randint(1, 5)):
            edited_words[pos] = f"edit{i % 7}"
        texts.append(" ".join(edited_words))
    # Pairs sharing 17 and 16 of 20 shingles: exactly at the threshold and just below it.
    texts += [
        " ".join(words(24, seed)[:count])
        for seed, count in ((1, 24), (1, 21), (2, 24), (2, 20))
    ]
    texts = dict(enumerate(rng.sample(texts + texts[:30], len(texts) + 30), start=-5))
    config = SimilarityConfig(0.85, block_shingles=block_shingles)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, list(texts.items())), config
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, 85))


def test_keeps_templated_documents_without_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr("tripstrata.llm.linking._remaining_tiles")
    monkeypatch.setattr("tripstrata.llm.own_shingles.SHINGLES_PER_SHARD", 50_000)
    rows = [(i, " ".join(words(100, "template") + words(12, i))) for i in range(3000)]
    assert (
        find_near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(0.85)
        )
        .filter("kept")
        .count()
        == 3000
    )


def test_sample_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    assert_same_rows(
        near_duplicate_components(spark, corpus_dir),
        brute_force_duplicate_groups(corpus, 85),
    )


def test_keeps_one_full_row_per_duplicate_group_and_orders_null_ids_last(spark):
    expected = [
        (4, "same text"),
        (4, "other text"),
        (None, "lone text"),
        (5, None),
        (6, ""),
    ]
    rows = [
        *expected,
        (4, "same text"),
        (None, "Same  text"),
        (5, None),
        *[(9 + n, "SAME TEXT") for n in range(500)],
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
