"""Test that text statistics match a pure Python reference and that the label model learns rule accuracies."""

import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_texts,
    make_prose,
    words,
    split_words,
)
from tripstrata.llm.corpus import read_table
from tripstrata.llm.label_model import ABSTAIN, BAD, GOOD, expectation_maximisation
from tripstrata.llm.quality_rules import (
    keep_good_documents,
    quality_rule_report,
    score_quality,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_stats(doc_id, text):
    doc_words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_text_statistics_match_reference(spark):
    half_repeated = [" ".join(words(15, 1) * 2 + words(count, 2)) for count in (29, 30)]
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(),
                *half_repeated,
                "a a a",
                "a a a a",
                "<b>\n \n \n<b>\n<b>\r",
                "ab c d a bc d",
            ]
        )
    )
    rows += [rows[-1], (None, "no id")]
    assert_same_rows(
        score_quality(make_documents_df(spark, rows)).select(BASE_COLUMNS),
        [compute_expected_stats(*row) for row in rows],
    )


def test_sample_corpus_predictions_match_labels(spark, corpus_dir, corpus):
    report_df = quality_rule_report(spark, corpus_dir)
    assert_same_rows(
        report_df.select(BASE_COLUMNS),
        [compute_expected_stats(*row) for row in corpus.items()],
    )
    assert report_df.filter("base_failed AND kept").isEmpty()
    labeled_df = (
        report_df.filter("NOT base_failed")
        .drop("quality")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.99


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(label):
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )

    model = expectation_maximisation(
        Counter(map(simulate_votes, rng.choices([GOOD, BAD], [7, 3], k=40_000))), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


@pytest.mark.parametrize(("n_clean", "n_junk"), [(60, 0), (60, 6), (10, 60)])
def test_tolerates_single_bad_vote_and_drops_junk_regardless_of_class_balance(
    spark, n_clean, n_junk
):
    clean_texts = [make_prose(100, i) for i in range(n_clean)] + [
        make_prose(100, "refrain") + "\nChorus" * 9
    ]
    junk_texts = ["$$$ ".join(words(100, i)) for i in range(n_junk)]
    docs = make_documents_df(spark, list(enumerate(clean_texts + junk_texts)))
    assert (
        BAD
        in to_sorted_tuples(
            score_quality(docs).filter(f"doc_id = {n_clean}").select("votes")
        )[0][0]
    )
    assert_same_rows(
        keep_good_documents(docs),
        make_documents_df(spark, list(enumerate(clean_texts))),
    )


def test_handles_empty_input(spark):
    assert keep_good_documents(make_documents_df(spark, [])).isEmpty()
