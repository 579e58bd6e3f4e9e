"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A *window* is the first ``min_length`` bytes of a suffix. A single suffix array over the corpus would
shuffle each byte many times, so suffixes are partitioned by their window's *anchor* (minimizer): the
smallest hash among the window's short substrings. Equal windows have equal anchors, so partitions can
be sorted independently without missing a match. Adjacent windows usually share an anchor and are
shuffled together as one *run*.

1. Drop runs whose anchor occurs once in the corpus. They cannot repeat, so their bytes need no shuffle.
2. Suffix-sort the remaining runs by anchor. A window whose longest previous factor is shorter than
   ``min_length`` is a first occurrence.
3. Remove from each document the bytes covered by sorted windows that are not first occurrences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_ragged_bytes,
    mix64,
    concat_ranges,
    find_true_runs,
)
from tripstrata.llm.batches import Batches, split_by_size, map_batches, map_texts
from tripstrata.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    doc_id_from_key,
    index_range,
    select_keyed_texts,
    let,
    read_table,
    stored,
)
from tripstrata.llm.suffix_array import longest_previous_factors
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import release

_ANCHOR_BYTES = 32
_MAX_RUN_WINDOWS = 128
_SCAN_BYTES = 1 << 16
_SORT_BATCH_SIZE = 1 << 13

_RUN_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, windows int"


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 100, max_anchor_windows: int = 200_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Matches never cross documents and are
    evaluated against the original input. Returns each document's ``doc_id``, ``n_bytes``, removed
    ``spans`` (byte offsets, end exclusive), ``kept_bytes``, and ``text`` (the kept bytes decoded,
    dropping partial characters).

    Nothing is removed from null, empty or short texts. Duplicate rows produce a single output row,
    and different texts with the same id are ordered by hash. Texts are never truncated. Skewed anchors
    with more than ``max_anchor_windows`` windows are partitioned further, which doesn't change the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = select_keyed_texts(documents)
    unique_texts = texts.dropDuplicates(["doc"])
    shared_runs = _find_shared_runs(texts, min_length, max_anchor_windows)
    segments = _extract_segments(unique_texts.join(shared_runs, "doc"), min_length)
    partitioned_segments = _partition_distinct_segments(segments, min_length)
    release(segments)
    first_occurrences = _collect_first_occurrences(partitioned_segments, min_length)
    release(partitioned_segments)

    joined = unique_texts.join(shared_runs, "doc", "left").join(
        first_occurrences, "doc", "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept_bytes binary, text string"
    return map_texts(
        joined.select(doc_id_from_key(), "text", "runs", "originals"),
        partial(_remove_duplicate_bytes, length=min_length),
        schema,
    )


def _find_shared_runs(
    texts: DataFrame, length: int, max_anchor_windows: int
) -> DataFrame:
    """Return each document's ``runs`` whose anchor occurs more than once in the corpus."""
    schema = f"{_RUN_SCHEMA}, anchor long, occurrences int"
    runs = stored(
        map_texts(texts, partial(_find_runs, length=length), schema, _SCAN_BYTES),
        "runs",
    )
    anchor_totals = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("copies"),
        (F.sum("windows") > max_anchor_windows).alias("crowded"),
    )
    repeated_anchors = stored(anchor_totals.filter("copies > 1"), "anchors")
    matched = join_salted(
        runs.drop("occurrences"), repeated_anchors, "anchor", repeated_anchors, "doc"
    )
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("start", "windows", "anchor", "crowded"))
    ).alias("runs")
    shared_runs = stored(matched.groupBy("doc").agg(sorted_runs), "shared-runs")
    release(runs, repeated_anchors)
    return shared_runs


def _find_runs(batch: pa.RecordBatch, length: int) -> dict:
    """Group each text's windows into runs that share an anchor, and count the anchor's occurrences per run."""
    texts = to_ragged_bytes(batch["text"])
    anchor_bytes = min(_ANCHOR_BYTES, 1 << (max(length // 2, 1).bit_length() - 1))
    hashes = _substring_hashes(
        np.concatenate((texts.values, np.zeros(length, np.uint8))), anchor_bytes
    )
    anchors = _sliding_minimum(hashes, length - anchor_bytes + 1)
    text_starts = texts.offsets[:-1]
    start_limits = text_starts + np.maximum(texts.sizes() - length + 1, 0)

    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1]))
    is_boundary[texts.offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    num_runs = -(-np.diff(bounds) // _MAX_RUN_WINDOWS)
    starts = np.repeat(bounds[:-1], num_runs) + _MAX_RUN_WINDOWS * concat_ranges(
        np.zeros_like(num_runs), num_runs
    )
    ends = np.append(starts, len(texts.values))[1:]
    doc_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    in_bounds = starts < start_limits[doc_indices]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    doc_indices = doc_indices[in_bounds]

    # If a run continues after its anchor substring leaves the window, that substring must occur again.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    occurrences = (
        1
        + np.searchsorted(anchor_exits, ends - 1)
        - np.searchsorted(anchor_exits, starts)
    )
    return {
        "doc": batch["doc"].take(doc_indices),
        "start": (starts - text_starts[doc_indices]).astype(np.int32),
        "windows": (ends - starts).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "occurrences": occurrences.astype(np.int32),
    }


def _substring_hashes(content: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes. ``size`` must be a power of two."""
    width = min(size, 8)
    hashes = mix64(
        np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=1)
        + GOLDEN_GAMMA
    )
    while width < size:
        hashes = hashes[:-width] * (GOLDEN_GAMMA + np.uint64(width)) + hashes[width:]
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(texts_with_runs: DataFrame, length: int) -> DataFrame:
    """Extract the ``content`` of each shared run, stored in text order so that overlapping bytes compress well."""

    def attach_content(content: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "content", content.substr(run.start + 1, run.windows + length - 1)
            ),
        )

    segments = texts_with_runs.select(
        "doc", F.inline(let(F.col("text").cast("binary"), attach_content))
    )
    with_positions = segments.select(
        "anchor", "crowded", "content", F.struct("doc", "start").alias("place")
    )
    return stored(with_positions, "segments")


def _partition_distinct_segments(segments: DataFrame, length: int) -> DataFrame:
    """Deduplicate segments, keeping the earliest position, and assign the suffix array partition key ``part``.

    Segments with a skewed anchor are exploded into single windows, each partitioned by its content hash.
    """
    is_skewed = F.col("crowded")
    offset = F.col("skipped")
    earliest = F.min("place").alias("place")
    distinct_skewed = (
        segments.filter(is_skewed).groupBy("anchor", "crowded", "content").agg(earliest)
    )
    num_splits = F.when(is_skewed, F.length("content") - length + 1).otherwise(1)
    content = F.when(
        is_skewed, F.col("content").substr(offset + 1, F.lit(length))
    ).otherwise(F.col("content"))
    keyed_segments = (
        distinct_skewed.unionByName(segments.filter(~is_skewed))
        .withColumn("skipped", F.explode(index_range(num_splits)))
        .select(
            F.when(is_skewed, F.xxhash64(content))
            .otherwise(F.col("anchor"))
            .alias("part"),
            content.alias("content"),
            F.struct("place.doc", (F.col("place.start") + offset).alias("start")).alias(
                "place"
            ),
        )
    )
    return stored(
        keyed_segments.groupBy("part", "content")
        .agg(earliest)
        .select("part", "content", "place.*"),
        "parts",
    )


def _collect_first_occurrences(segments: DataFrame, length: int) -> DataFrame:
    """Return each document's ranges of shared windows that have no earlier occurrence."""
    sorted_segments = segments.repartition("part").sortWithinPartitions("part")
    first_occurrences = map_batches(
        sorted_segments, partial(_find_first_occurrences, length=length), _RUN_SCHEMA
    )
    window_ranges = F.collect_list(F.struct("start", "windows")).alias("originals")
    return stored(first_occurrences.groupBy("doc").agg(window_ranges), "originals")


def _find_first_occurrences(batches: Batches, length: int) -> Batches:
    for segments in _rebatch_by_partition(batches):
        doc_ids, text_hashes = (field.to_numpy() for field in segments["doc"].flatten())
        segments = segments.take(
            np.lexsort((segments["start"].to_numpy(), text_hashes, doc_ids))
        )
        content = to_ragged_bytes(segments["content"])
        window_counts = content.sizes() - length + 1
        suffixes = Ragged.of_sizes(
            concat_ranges(content.offsets[:-1], window_counts), window_counts
        )
        lpf = longest_previous_factors(content.values, suffixes.values, length)
        starts, ends = find_true_runs(lpf < length, suffixes.offsets)
        row_indices = np.searchsorted(suffixes.offsets, starts, side="right") - 1
        starts_in_doc = (
            segments["start"].to_numpy()[row_indices]
            + starts
            - suffixes.offsets[row_indices]
        )
        columns = [
            segments["doc"].take(row_indices),
            starts_in_doc.astype(np.int32),
            (ends - starts).astype(np.int32),
        ]
        yield pa.record_batch(columns, names=["doc", "start", "windows"])


def _rebatch_by_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by ``part`` into small batches, never splitting a partition across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        partition_keys = batch["part"].to_numpy()
        bounds = np.concatenate(
            ([0], np.flatnonzero(partition_keys[1:] != partition_keys[:-1]) + 1)
        )
        sizes = np.diff(to_ragged_bytes(batch["content"]).offsets[bounds])
        for start, end in split_by_size(sizes, 4 * _SORT_BATCH_SIZE):
            yield batch.slice(bounds[start], bounds[end] - bounds[start])
        pending = [batch.slice(bounds[-1])]
    yield from pending


def _remove_duplicate_bytes(batch: pa.RecordBatch, length: int) -> dict:
    """Remove from each text the bytes covered by shared windows that are not first occurrences."""
    texts = to_ragged_bytes(batch["text"])
    is_duplicate = _window_mask(batch["runs"], texts) & ~_window_mask(
        batch["originals"], texts
    )
    starts, ends = find_true_runs(is_duplicate, texts.offsets)
    is_removed = np.zeros(len(texts.values), bool)
    is_removed[concat_ranges(starts, ends - starts + length - 1)] = True

    starts, ends = find_true_runs(is_removed, texts.offsets)
    spans = Ragged(starts, np.searchsorted(starts, texts.offsets))
    text_starts = texts.offsets[spans.owners()]
    bounds = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    removed_before = np.concatenate(([0], np.cumsum(ends - starts)))[spans.offsets]
    kept_bytes = Ragged(
        texts.values[~is_removed], texts.offsets - removed_before
    ).as_binary()
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes(),
        "spans": pa.ListArray.from_arrays(pa.array(spans.offsets, pa.int32()), bounds),
        "kept_bytes": kept_bytes,
        "text": pa.array(
            [content.decode(errors="ignore") for content in kept_bytes.to_pylist()],
            pa.string(),
        ),
    }


def _window_mask(runs: pa.ListArray, texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes in ``texts`` that start a window in ``runs`` (one list per text, null if none)."""
    flat_runs = runs.flatten()
    run_counts = runs.value_lengths().fill_null(0).to_numpy()
    starts = (
        np.repeat(texts.offsets[:-1], run_counts) + flat_runs.field("start").to_numpy()
    )
    mask = np.zeros(len(texts.values), bool)
    mask[concat_ranges(starts, flat_runs.field("windows").to_numpy())] = True
    return mask


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and a SHA-256 of its kept bytes."""
    return remove_repeated_spans(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
