"""Detect training documents that contain verbatim or edited benchmark items.

Uses seed-and-extend: a join on word n-grams finds candidate document-item pairs, and a local alignment
around the shared n-grams verifies them. Every n-gram is a seed regardless of its frequency, so a match
depends only on the document and the item. Case and punctuation are ignored. The benchmark can be any size,
because only a fixed-size Bloom filter is broadcast, which drops most n-grams before the join.
Texts without a seed are never shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.llm.alignment import MATCH, Alignment, align
from tripstrata.llm.arrays import Ragged, to_ragged_bytes, ngram_hashes, word_hashes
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
    text_or_empty,
)
from tripstrata.operators.joins import join_salted
from tripstrata.sources.scratch import release

BLOOM_FILTER_WORDS = 1 << 21

_IS_WORD_BYTE = np.array(
    [value > 0x7F or bytes([value]).isalnum() for value in range(256)]
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_MATCH_TYPE = pa.struct(
    [
        ("similarity", pa.float64()),
        ("item_id", pa.int64()),
        ("start_word", pa.int64()),
        ("end_word", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and seeding parameters for contamination detection."""

    min_similarity: float = 0.5
    """Minimum alignment score relative to an exact match. The default lets a third of the words differ."""
    long_run: int = 20
    """An alignment scoring as high as this many verbatim words is a match regardless of item length."""
    seed_words: int = 3
    min_seeds: int = 2
    """Number of nearby seed hits required to run an alignment, capped at the item's seed count."""

    def best_copy(
        self,
        item_words: np.ndarray,
        doc_words: np.ndarray,
        diagonals: np.ndarray,
        min_seeds: int,
    ) -> Alignment | None:
        """Align an item around each cluster of at least ``min_seeds`` hits and return the best match, if any."""
        margin = len(item_words)
        min_score = MATCH * min(self.min_similarity * len(item_words), self.long_run)
        best = Alignment(0, 0, 0)
        for hits in np.split(
            diagonals, np.flatnonzero(np.diff(diagonals) > margin) + 1
        ):
            offset = max(int(hits[0]) - margin, 0)
            passage = doc_words[offset : hits[-1] + 2 * margin]
            # Word overlap gives an upper bound on the score, which rejects stock phrases without aligning them.
            if (
                len(hits) >= min_seeds
                and MATCH * np.isin(item_words, passage).sum() >= min_score
            ):
                score, start, end = align(item_words, passage)
                best = (
                    Alignment(score, offset + start, offset + end)
                    if score > best.score
                    else best
                )
        return best if best.score >= min_score else None


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``matches``, by descending similarity.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match holds the item id, the ``similarity``
    and the document span from ``start_word`` up to ``end_word``. Ties are ordered by descending item id.
    On either side, texts that are null, empty or shorter than a seed never match. Duplicate items
    count once, duplicate documents get the same result, and texts are never truncated.
    """
    texts = select_keyed_texts(documents)
    joined = texts.select("doc").join(
        hint_shuffle_hash(_find_matches(texts, benchmark, leak)), "doc", "left"
    )
    matches = F.coalesce("matches", F.array().cast(joined.schema["matches"].dataType))
    return joined.select(
        doc_id_from_key(),
        F.col("matches").isNotNull().alias("contaminated"),
        matches.alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    leak: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    matches = _find_matches(select_keyed_texts(documents), benchmark, leak)
    return (
        select_keyed_rows(documents)
        .join(hint_shuffle_hash(matches), "doc", "anti")
        .select("row.*")
    )


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, leak: ContaminationConfig
) -> DataFrame:
    """Return the ``matches`` for each ``doc`` that has at least one."""
    item_texts = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), text_or_empty())
    ).distinct()
    schema = f"item {DOCUMENT_KEY_TYPE}, words binary, grams array<long>"
    items = stored(
        map_texts(item_texts, partial(_index_items, size=leak.seed_words), schema),
        "items",
    )
    seeds = _build_seed_index(items, leak)
    candidate_texts = _find_candidate_texts(seeds, texts, leak)
    pairs = _find_candidate_pairs(seeds, candidate_texts)

    item_counts = pairs.groupBy("item").agg(count_copies())
    candidate = F.struct(
        doc_id_from_key("item").alias("item_id"), "words", "diagonals", "needed"
    )
    candidates = (
        join_salted(pairs, items.select("item", "words"), "item", item_counts, "doc")
        .groupBy("doc")
        .agg(F.collect_list(candidate).alias("candidates"))
    )
    match_type = "struct<similarity:double,item_id:long,start_word:long,end_word:long>"
    schema = f"doc {DOCUMENT_KEY_TYPE}, matches array<{match_type}>"
    texts_to_align = (
        candidate_texts.select("doc", "text")
        .dropDuplicates(["doc"])
        .join(hint_shuffle_hash(candidates), "doc")
    )
    aligned = map_texts(texts_to_align, partial(_extend_seeds, leak=leak), schema)
    matches = stored(
        aligned.filter("size(matches) > 0").withColumn(
            "matches", F.sort_array("matches", False)
        ),
        "leaks",
    )
    release(items, seeds, candidate_texts, pairs)
    return matches


def _build_seed_index(items: DataFrame, leak: ContaminationConfig) -> DataFrame:
    """Materialise each (``item``, ``gram``) with its first position (``place``) and required hits (``needed``)."""
    exploded = items.select("item", F.posexplode("grams").alias("place", "gram"))
    grams = exploded.groupBy("item", "gram").agg(F.min("place").alias("place"))
    required_hits = F.least(
        F.count("*").over(Window.partitionBy("item")), F.lit(leak.min_seeds)
    )
    return stored(grams.withColumn("needed", required_hits), "seeds")


def _find_candidate_texts(
    seeds: DataFrame, texts: DataFrame, leak: ContaminationConfig
) -> DataFrame:
    """Return each ``doc`` and ``text`` with Bloom filter hits, plus the matching ``grams`` and ``positions``."""
    schema = (
        f"doc {DOCUMENT_KEY_TYPE}, text string, grams array<long>, positions array<int>"
    )
    with _broadcast_bloom_filter(seeds) as bloom_filter:
        return stored(
            map_texts(
                texts,
                partial(_find_seed_hits, size=leak.seed_words, wanted=bloom_filter),
                schema,
            ),
            "seeded",
        )


def _find_candidate_pairs(seeds: DataFrame, candidate_texts: DataFrame) -> DataFrame:
    """Return (``doc``, ``item``) pairs with enough seed hits, and the item start offset implied by each hit."""
    hits = candidate_texts.select(
        "doc", F.inline(F.arrays_zip("grams", "positions")).alias("gram", "position")
    )
    gram_counts = hits.groupBy("gram").agg(count_copies())
    hit = F.struct((F.col("position") - F.col("place")).alias("diagonal"), "position")
    pairs = (
        join_salted(hits, seeds, "gram", gram_counts, "doc")
        .groupBy("doc", "item", "needed")
        .agg(F.sort_array(F.collect_set(hit))["diagonal"].alias("diagonals"))
    )
    return stored(pairs.filter(F.size("diagonals") >= F.col("needed")), "seeded-pairs")


@contextmanager
def _broadcast_bloom_filter(grams: DataFrame) -> Iterator[Broadcast]:
    """Broadcast a Bloom filter of ``BLOOM_FILTER_WORDS`` 64-bit words; each ``gram`` sets two bits of one word."""
    word_index = F.col("gram").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word")
    mask_sql = "shiftleft(1L, int(shiftrightunsigned(gram, 58))) | shiftleft(1L, int(shiftright(gram, 52) & 63))"
    word_masks = (
        grams.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    filter_words = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    filter_words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bloom_filter = grams.sparkSession.sparkContext.broadcast(
        filter_words.view(np.uint64)
    )
    try:
        yield bloom_filter
    finally:
        bloom_filter.destroy()


def _words(texts: pa.Array) -> Ragged:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return word_hashes(to_ragged_bytes(normalised), _IS_WORD_BYTE)


def _index_items(batch: pa.RecordBatch, size: int) -> dict:
    words = _words(batch["text"])
    grams = ngram_hashes(words, size)
    signed_grams = Ragged(grams.values.view(np.int64), grams.offsets)
    return {
        "item": batch["doc"],
        "words": words.as_binary(),
        "grams": signed_grams.as_lists(),
    }


def _probe_bloom_filter(
    grams: Ragged, wanted: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index and row index of every n-gram that passes the Bloom filter."""
    filter_words = wanted.value.take(
        grams.values.view(np.int64) & (BLOOM_FILTER_WORDS - 1)
    )
    hit_indices = np.flatnonzero(
        (filter_words >> (grams.values >> 58))
        & (filter_words >> (grams.values >> 52 & 63))
        & 1
    )
    return hit_indices, np.searchsorted(grams.offsets, hit_indices, side="right") - 1


def _find_seed_hits(batch: pa.RecordBatch, size: int, wanted: Broadcast) -> dict:
    hashes, offsets = grams = ngram_hashes(_words(batch["text"]), size)
    hit_indices, hit_rows = _probe_bloom_filter(grams, wanted)
    candidate_rows, counts = np.unique(hit_rows, return_counts=True)
    return {
        "doc": batch["doc"].take(candidate_rows),
        "text": batch["text"].take(candidate_rows),
        "grams": Ragged.of_sizes(hashes[hit_indices].view(np.int64), counts).as_lists(),
        "positions": Ragged.of_sizes(
            (hit_indices - offsets[hit_rows]).astype(np.int32), counts
        ).as_lists(),
    }


def _extend_seeds(batch: pa.RecordBatch, leak: ContaminationConfig) -> dict:
    matches = []
    for doc_words, candidates in zip(
        _words(batch["text"]).runs(), batch["candidates"].to_pylist(), strict=True
    ):
        matches.append([])
        for candidate in candidates:
            item_words = np.frombuffer(candidate["words"], np.uint64)
            if alignment := leak.best_copy(
                item_words,
                doc_words,
                np.array(candidate["diagonals"]),
                candidate["needed"],
            ):
                matches[-1].append(
                    (
                        alignment.score / (MATCH * len(item_words)),
                        candidate["item_id"],
                        alignment.start,
                        alignment.end,
                    )
                )
    return {"doc": batch["doc"], "matches": pa.array(matches, pa.list_(_MATCH_TYPE))}


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and best match."""
    results = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match_cols = [
        F.get("matches", 0)[name].alias(name)
        for name in ("item_id", "similarity", "start_word", "end_word")
    ]
    return results.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        *best_match_cols,
    )
