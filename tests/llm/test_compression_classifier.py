"""Test that the classifier is accurate on held-out documents, with no label leakage."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose, words
from tests.rows import make_df
from tripstrata.llm.calibration import Calibration, sigmoid
from tripstrata.llm.compression_classifier import (
    classify_quality,
    quality_score_report,
    train_quality_classifier,
)
from tripstrata.llm.corpus import read_table
from tripstrata.llm.sampling import sample_by_hash


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(3, 2, (20_000, 1))
    calibration = Calibration.fit(
        scores, rng.random(20_000) < sigmoid(1.5 * scores[:, 0] - 4)
    )
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (1.5, -4), rel=0.05
    )


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        sample_by_hash(spark.range(0, 50_000, 1, partitions), 30).collect()
        for partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 30


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    report_df = quality_score_report(spark, corpus_dir)
    labels_df = read_table(spark, corpus_dir, "labels")
    rows = to_sorted_tuples(report_df)
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    labeled_df = make_df(
        spark, rows, "doc_id long, held_out boolean, score double, predicted int"
    ).join(labels_df, "doc_id")
    assert (
        labeled_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.93
    )

    flipped_labels_df = labeled_df.select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(corpus_dir, "documents.parquet"))
    assert_same_rows(quality_score_report(spark, str(tmp_path)), rows)


def test_edge_case_rows_get_probabilities_based_only_on_text(spark):
    rows = [(n, make_prose(80, n)) for n in range(30)] + [
        (n, "$$$ ".join(words(80, n)).upper()) for n in range(30, 60)
    ]
    edge_case_rows = list(enumerate(make_edge_case_texts(), start=100))
    labels = [(n, int(n < 30)) for n in range(5, 55)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (100, 0),
        (999, 1),
    ]
    docs = make_documents_df(
        spark, [*rows, *edge_case_rows, rows[6], (None, rows[2][1])]
    )
    classifier = train_quality_classifier(
        docs, make_labels_df(spark, labels), max_per_label=20
    )
    scored_rows = to_sorted_tuples(classify_quality(docs, classifier))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(set(scored_rows)) + 1 == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        min(scores[n] for n in range(5)) > 0.7
        and max(scores[n] for n in range(55, 60)) < 0.3
    )
    assert scores[None] == pytest.approx(scores[2]) and scores[100] == pytest.approx(
        scores[101]
    )


@pytest.mark.parametrize("max_per_label", [20, 1000])
def test_uninformative_texts_score_class_prior_regardless_of_sample_size(
    spark, max_per_label
):
    docs = make_documents_df(spark, [(n, make_prose(80, "same")) for n in range(300)])
    labels_df = make_labels_df(spark, [(n, int(n >= 30)) for n in range(300)])
    scored_df = classify_quality(
        docs, train_quality_classifier(docs, labels_df, max_per_label)
    )
    assert scored_df.agg(F.avg("score")).first()[0] == pytest.approx(0.9, abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_score_defaults_to_half_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    scored_df = classify_quality(
        docs, train_quality_classifier(docs, make_labels_df(spark, []))
    )
    assert_same_rows(scored_df, [(doc_id, 0.5) for doc_id, _ in rows])
