"""Near-duplicate detection settings, and the sketching and linking kernels that run inside tasks."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripstrata.llm.arrays import Ragged, concat_ranges
from tripstrata.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_shingle_sets,
    compute_signatures,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and LSH search settings for linking near-duplicate documents."""

    threshold: float = 0.8
    """Minimum Jaccard similarity of two shingle sets, compared exactly."""
    shingle_words: int = 5
    miss_rate: float = 1e-5
    """False-negative rate of LSH banding for a pair at the threshold; it drops quickly above the threshold."""
    block_shingles: int = 400_000
    """Block size in shingles. Bounds task memory and does not affect the result."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle needs at least one word"
            )

    def sketch(self, batch: pa.RecordBatch) -> dict:
        """Compute the size, fingerprint (null if empty) and LSH buckets of each text's shingle set."""
        sets = compute_shingle_sets(batch["text"], self.shingle_words)
        keys = compute_band_keys(
            compute_signatures(sets), choose_band_width(self.threshold, self.miss_rate)
        )
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in sets.runs()
        ]
        return {
            "doc": batch["doc"],
            "n_shingles": sets.sizes(),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "buckets": Ragged.of_sizes(
                keys.reshape(-1), np.full(len(keys), keys.shape[1])
            ).as_lists(),
        }

    def link(self, nodes: pa.Table) -> pa.Table:
        """Return a spanning forest linking near-duplicate ``nodes`` that share a bucket but not a ``side``."""
        sets = compute_shingle_sets(nodes["text"].combine_chunks(), self.shingle_words)
        buckets = nodes["buckets"].combine_chunks()
        shingle_counter = _IntersectionCounter(sets)
        bands = _IntersectionCounter(
            Ragged.of_sizes(
                buckets.flatten().to_numpy(), buckets.value_lengths().to_numpy()
            )
        )
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        ids = nodes["node"].to_numpy()
        sides = nodes["side"].to_numpy()
        sizes = sets.sizes()

        # Quick-find variant of union-find: each node points directly to the smallest id in its component.
        roots = ids.copy()
        for i in range(1, len(ids)):
            candidates = np.flatnonzero(
                (roots[:i] != roots[i]) & (sides[:i] != sides[i])
            )
            candidates = candidates[bands.between(i, candidates) > 0]
            intersection_sizes = shingle_counter.between(i, candidates)
            union_sizes = sizes[i] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})


class _IntersectionCounter:
    """Computes intersection sizes between one non-empty set and many others."""

    def __init__(self, sets: Ragged):
        self._codes = pc.dictionary_encode(pa.array(sets.values)).indices.to_numpy()
        self._offsets = sets.offsets
        self._sizes = sets.sizes()
        self._marked = np.zeros(len(self._codes), bool)

    def between(self, index: int, candidates: np.ndarray) -> np.ndarray:
        codes = self._codes[self._offsets[index] : self._offsets[index + 1]]
        sizes = self._sizes[candidates]
        self._marked[codes] = True
        is_shared = self._marked[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[codes] = False
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
