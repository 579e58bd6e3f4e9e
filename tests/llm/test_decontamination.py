"""Test that verbatim and edited copies of benchmark items are detected and clean documents are kept."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose, words
from tests.rows import make_df
from tripstrata.llm.alignment import GAP, MATCH, MISMATCH, align
from tripstrata.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)

QUESTION_PREFIX = "which of the following is".split()
ITEM = QUESTION_PREFIX + words(35, "item")
LONG_ITEM = words(200, "long item")
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


@pytest.fixture
def benchmark(spark):
    items = [
        (1, " ".join(ITEM)),
        (1, " ".join(ITEM)),
        (2, " ".join(LONG_ITEM)),
        (3, None),
        (4, ""),
        (None, "one"),
    ]
    return make_df(spark, items, "item_id long, text string")


def embed_in_prose(passage, seed=0):
    return f"{make_prose(24, seed)} {' '.join(passage)} {make_prose(30, -seed)}"


def full_matrix_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        match_score = MATCH if item[i] == passage[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    return scores.max()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_full_matrix_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == full_matrix_score(item, passage)
        == full_matrix_score(item, passage[start:end])
    )


def test_detects_edited_copies_but_ignores_shared_phrases(spark, benchmark):
    copies = [
        embed_in_prose(ITEM),
        embed_in_prose([f"“{word.upper()}”," for word in ITEM]),
        embed_in_prose(
            ["changed" if pos % 4 == 3 else word for pos, word in enumerate(ITEM)]
        ),
        embed_in_prose(ITEM[:12] + words(5, "inserted") + ITEM[12:25] + ITEM[28:]),
        embed_in_prose(LONG_ITEM[100:130]),
        make_prose(30_000, "before") + " " + " ".join(ITEM),
    ]
    clean_texts = [
        embed_in_prose(QUESTION_PREFIX),
        embed_in_prose(ITEM[10:18]),
        embed_in_prose(ITEM[::-1]),
        *make_edge_case_texts(),
    ]
    docs = make_documents_df(spark, list(enumerate(copies + clean_texts)))
    results = {
        row[0]: row[1:] for row in to_sorted_tuples(find_contamination(docs, benchmark))
    }
    assert [results[doc_id][0] for doc_id in sorted(results)] == [True] * len(
        copies
    ) + [False] * len(clean_texts)
    assert (
        results[0][1]
        == results[1][1]
        == [{"similarity": 1.0, "item_id": 1, "start_word": 24, "end_word": 64}]
    )
    assert results[4][1] == [
        {"similarity": 0.15, "item_id": 2, "start_word": 24, "end_word": 54}
    ]


def test_detects_item_leaked_into_most_documents(spark, benchmark):
    contaminated_rows = [(i, embed_in_prose(ITEM, i)) for i in range(600)]
    clean_rows = [(600 + i, embed_in_prose(QUESTION_PREFIX, i)) for i in range(300)] + [
        (0, "same id"),
        (None, None),
    ] * 2
    rows = [
        *contaminated_rows,
        contaminated_rows[0],
        (None, embed_in_prose(ITEM)),
        *clean_rows,
    ]
    assert_same_rows(
        drop_contaminated(make_documents_df(spark, rows), benchmark),
        make_documents_df(spark, clean_rows),
    )


def test_detects_edited_copy_repeated_in_many_documents(spark, benchmark):
    edited_item = ["changed" if pos % 4 == 3 else word for pos, word in enumerate(ITEM)]
    docs = make_documents_df(
        spark, [(i, embed_in_prose(edited_item, i)) for i in range(200)]
    )
    assert drop_contaminated(docs, benchmark).count() == 0


def test_detects_copies_with_different_edits_per_document(spark, benchmark):
    edited_items = [
        [f"own{i}" if pos % 4 == 3 else word for pos, word in enumerate(ITEM)]
        for i in range(60)
    ]
    # Add the item's trigrams so that those broken by the edits still occur in the corpus, as its rarest n-grams.
    trigrams = [ITEM[pos : pos + 3] for pos in range(len(ITEM) - 2)]
    docs = make_documents_df(
        spark,
        [
            (i, embed_in_prose(passage, i))
            for i, passage in enumerate(edited_items + trigrams)
        ],
    )
    matches_by_id = dict(
        to_sorted_tuples(
            find_contamination(docs, benchmark)
            .filter("contaminated")
            .select("doc_id", "matches")
        )
    )
    assert len(matches_by_id) == len(edited_items)
    expected_match = {
        "similarity": 51 / 80,
        "item_id": 1,
        "start_word": 24,
        "end_word": 63,
    }
    assert matches_by_id == {i: [expected_match] for i in range(len(edited_items))}


def test_detects_twenty_word_excerpts_shared_by_many_documents_and_items(spark):
    items = {start: words(200, f"item {start}") for start in range(100, 110)}
    benchmark_rows = list(enumerate([" ".join(item) for item in items.values()] * 25))
    benchmark = make_df(spark, benchmark_rows, "item_id long, text string")
    excerpts = [item[start : start + 20] for start, item in items.items()] * 30
    docs = make_documents_df(
        spark, [(i, embed_in_prose(excerpt, i)) for i, excerpt in enumerate(excerpts)]
    )
    assert drop_contaminated(docs, benchmark).count() == 0


def test_sample_corpus_report_matches_substring_search(spark, corpus_dir, corpus):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for text in pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in corpus.items()
    ]
    assert_same_rows(
        contamination_report(spark, corpus_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert_same_rows(
        find_contamination(
            make_documents_df(spark, [(1, " ".join(ITEM))]), benchmark.limit(0)
        ),
        [(1, False, [])],
    )
