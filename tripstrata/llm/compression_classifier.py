"""Compression-based text quality scoring.

A zstandard dictionary trained on good text compresses good text better than one trained on bad text,
and vice versa. Each label has several dictionaries, one per cluster of texts, such as a language or a
type of spam. A text's *margin* is its compressed size with the best bad dictionary minus its size with
the best good one, normalized by text length. Repetitive text compresses to almost nothing with any
dictionary and has a margin near zero, so the calibration also uses the smaller size as a feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import map_texts
from tripstrata.llm.calibration import Calibration
from tripstrata.llm.corpus import read_table, stored, text_or_empty
from tripstrata.llm.sampling import sample_by_hash
from tripstrata.sources.scratch import release

CLUSTERS_PER_LABEL = 4
DICTIONARY_BYTES = 1 << 16

_COMPRESSION_LEVEL = 3
_SNIPPET_BYTES = 512
_FRAME_BYTES = 20

# Texts or dictionaries, indexed by label (0 = bad, 1 = good).
BytesByLabel = Sequence[Sequence[bytes]]


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries trained on each of two folds, with a calibration fitted on out-of-fold margins."""

    dictionaries: Sequence[BytesByLabel]
    calibration: Calibration

    @classmethod
    def fit(
        cls, texts_by_label: BytesByLabel, class_weights: Sequence[float] = (1, 1)
    ) -> "CompressionClassifier":
        """Train on bad and good texts. ``class_weights`` gives the number of texts each sample represents, by label."""
        folds = [
            [texts[fold_index::2] for texts in texts_by_label] for fold_index in (0, 1)
        ]
        dictionaries = [
            [
                [_train_dictionary(cluster) for cluster in _cluster_texts(texts)]
                for texts in fold
            ]
            for fold in folds
        ]
        validation_pairs = list(zip(dictionaries, reversed(folds), strict=True))
        margins = np.concatenate(
            [
                _compute_margins(fold_dicts, [*bad, *good])
                for fold_dicts, (bad, good) in validation_pairs
            ]
        )
        labels = np.concatenate(
            [
                np.repeat([0, 1], [len(bad), len(good)])
                for _, (bad, good) in validation_pairs
            ]
        )
        return cls(
            dictionaries, Calibration.fit(margins, labels).reweighted(*class_weights)
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good (label 1)."""
        return self.calibration(
            np.mean(
                [
                    _compute_margins(fold_dicts, texts)
                    for fold_dicts in self.dictionaries
                ],
                axis=0,
            )
        )


def _compute_margins(dictionaries: BytesByLabel, texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's margin and minimum compressed size, both normalized by text length."""
    bad_sizes, good_sizes = (
        np.min(
            [
                [
                    len(compressed)
                    for compressed in map(_make_compressor(dictionary).compress, texts)
                ]
                for dictionary in label_dicts
            ],
            axis=0,
        )
        for label_dicts in dictionaries
    )
    lengths = np.array([len(text) + _FRAME_BYTES for text in texts])
    return np.column_stack(
        (
            (bad_sizes - good_sizes) / lengths,
            np.minimum(bad_sizes, good_sizes) / lengths,
        )
    )


@lru_cache(maxsize=4 * CLUSTERS_PER_LABEL)
def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there are too few to train on."""
    snippets = [
        text[start : start + _SNIPPET_BYTES]
        for text in texts
        for start in range(0, len(text), _SNIPPET_BYTES)
    ]
    dict_size = min(DICTIONARY_BYTES, max(sum(map(len, texts)) // 4, _SNIPPET_BYTES))
    try:
        return zstandard.train_dictionary(
            dict_size, snippets, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES]


def _cluster_texts(texts: Sequence[bytes]) -> list[list[bytes]]:
    """Cluster texts by byte frequency, repeatedly bisecting the most dispersed cluster along its principal axis."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    ).reshape(-1, 256)
    features = np.sqrt(
        byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )

    def project_onto_principal_axis(indices: np.ndarray) -> np.ndarray:
        u, singular_values, _ = np.linalg.svd(
            features[indices] - features[indices].mean(axis=0), full_matrices=False
        )
        return u[:, 0] * singular_values[0]

    clusters = [np.arange(len(texts))]
    while len(clusters) < min(CLUSTERS_PER_LABEL, len(np.unique(features, axis=0))):
        clusters.sort(
            key=lambda indices: np.square(project_onto_principal_axis(indices)).sum()
        )
        projections = project_onto_principal_axis(cluster_to_split := clusters.pop())
        upper_mask = projections > 0
        for _ in range(5):
            upper_mask = (
                projections
                > (projections[upper_mask].mean() + projections[~upper_mask].mean()) / 2
            )
        clusters += [cluster_to_split[upper_mask], cluster_to_split[~upper_mask]]
    return [[texts[index] for index in cluster] for cluster in clusters]


def train_quality_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_per_label: int = 1000,
    max_sample_chars: int = 16_000,
) -> CompressionClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels_df``.

    At most ``max_per_label`` documents per label are sampled by hash, and long texts are truncated to
    their middle ``max_sample_chars`` characters. Scores are calibrated to the class ratio of all labels
    rather than the sample. Null ids, null labels and ids with conflicting labels are ignored, and
    duplicate ids count once. If either class has no examples, all texts get the same score.
    """
    doc_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels_df = stored(
        doc_labels_df.join(documents_df.select("doc_id").distinct(), "doc_id", "semi"),
        "labelled-ids",
    )
    bad_df, good_df = (
        sample_by_hash(matched_labels_df.filter(F.col("label") == label), max_per_label)
        for label in (0, 1)
    )
    text = text_or_empty()
    start_offset = F.greatest((F.length(text) - max_sample_chars) / 2, F.lit(0)).cast(
        "int"
    )
    truncated_text = F.substr(text, start_offset + 1, F.lit(max_sample_chars))
    sample_rows = (
        documents_df.select("doc_id", "text")
        .join(F.broadcast(bad_df.unionByName(good_df)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(truncated_text).alias("text"))
        .select(F.xxhash64("text"), "label", "text")
        .collect()
    )
    label_counts = matched_labels_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    release(matched_labels_df)
    texts_by_label = [
        [
            text.encode()
            for _, row_label, text in sorted(sample_rows)
            if row_label == label
        ]
        for label in (0, 1)
    ]
    return CompressionClassifier.fit(
        texts_by_label, [max(count / max_per_label, 1) for count in label_counts]
    )


def classify_quality(
    documents_df: DataFrame, classifier: CompressionClassifier
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null text is scored as an empty string, and identical texts get the same score.
    """
    texts_df = documents_df.select(F.col("doc_id").cast("long"), text_or_empty())
    return map_texts(
        texts_df,
        partial(_score_batch, classifier=classifier),
        "doc_id long, score double",
    )


def _score_batch(batch: pa.RecordBatch, classifier: CompressionClassifier) -> dict:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    return {"doc_id": batch["doc_id"], "score": classifier.probabilities(texts)}


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the ids from training."""
    documents_df = read_table(spark, data_dir)
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    classifier = train_quality_classifier(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return classify_quality(documents_df, classifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3d) AS predicted"),
    )
