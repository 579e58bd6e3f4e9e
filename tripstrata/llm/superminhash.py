"""Shingle sets and their SuperMinHash signatures (Ertl, arXiv:1706.05698)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripstrata.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_ragged_bytes,
    mix64,
    ngram_hashes,
    word_hashes,
)

SLOTS = 256

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_UNSET = np.uint64(SLOTS << 32)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's word shingles, after ASCII lowercasing."""
    words = word_hashes(to_ragged_bytes(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    shingles = ngram_hashes(words, shingle_words, keep_short=True)
    for hashes in shingles.runs():
        hashes.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        shingles.values[distinct_indices],
        np.searchsorted(distinct_indices, shingles.offsets),
    )


def compute_signatures(sets: Ragged) -> np.ndarray:
    """Return ``SLOTS`` values per set; two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own slot permutation, and its candidate value for the slot at rank ``j``
    is ``j`` plus a random fraction. This makes its values negatively correlated, which reduces variance.
    Processing of a set stops once all its slots are filled, since later ranks cannot lower a minimum.
    """
    signatures = np.full((len(sets.offsets) - 1, SLOTS), _UNSET)
    set_ids, state = sets.owners(), sets.values.copy()
    active_sets = np.flatnonzero(sets.sizes())
    permutations = row_offsets = None
    for rank in range(SLOTS):
        state += GOLDEN_GAMMA
        random = mix64(state)
        slots = draws = (rank + ((random >> 32) * (SLOTS - rank) >> 32)).astype(np.intp)
        if rank > 0:
            slots = permutations[row_offsets + draws]
            permutations[row_offsets + draws] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * SLOTS + slots,
            (random & _LOW_32_BITS_MASK) | (rank << 32),
        )

        unfilled = (signatures[active_sets] == _UNSET).any(axis=1)
        if not unfilled.any():
            break
        if not unfilled.all():
            active = np.repeat(unfilled, sets.sizes()[active_sets])
            active_sets = active_sets[unfilled]
            set_ids = set_ids[active]
            state = state[active]
            draws = draws[active]
            row_offsets = row_offsets if row_offsets is None else row_offsets[active]
        if rank == 0:
            # Allocate the Fisher-Yates table only for the small sets still active after the first rank.
            permutations = np.tile(np.arange(SLOTS, dtype=np.uint8), len(state))
            row_offsets = np.arange(len(state)) * SLOTS
            permutations[row_offsets + draws] = 0
    return signatures


def choose_band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest band width whose false-negative rate at ``similarity`` is at most ``miss_rate``, or 1."""
    valid_widths = [
        w
        for w in range(1, SLOTS + 1)
        if (1 - similarity**w) ** (SLOTS // w) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Compute each signature's LSH keys by hashing every band of ``width`` slots with its band number."""
    num_bands = SLOTS // width
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for slot in range(width):
        keys = mix64(keys + signatures[:, slot : num_bands * width : width])
    return keys.view(np.int64)
