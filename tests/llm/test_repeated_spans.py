"""Test repeated span removal against a brute-force reference that stores every byte window in a set."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose
from tripstrata.llm.repeated_spans import remove_repeated_spans, repeated_span_report
from tripstrata.llm.suffix_array import longest_previous_factors


def remove_spans_by_brute_force(texts, length):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removal_mask, strict=True)
            if not is_removed
        )
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(content),
                spans,
                retained_bytes,
                retained_bytes.decode(errors="ignore"),
            )
        )
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors_match_brute_force(content, depth):
    starts = range(len(content) - depth + 1)
    expected = [
        max(
            n
            for n in range(depth + 1)
            if not n
            or any(
                content[prev : prev + n] == content[pos : pos + n]
                for prev in range(pos)
            )
        )
        for pos in starts
    ]
    assert (
        longest_previous_factors(
            np.array(content, np.uint8), np.array(starts), depth
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "max_anchor_windows"), [(100, 200_000), (100, 150), (9, 200_000)]
)
def test_removes_overlapping_periodic_and_shifted_duplicates(
    spark, length, max_anchor_windows
):
    rng = random.Random(5)
    source = make_prose(400, "source")
    texts = make_edge_case_texts() + [
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "z" * 101,
        source[:60],
        source[60:120],
        source,
        source,
    ]
    for i in range(60):
        slices = [
            (rng.randrange(len(source)), rng.choice([40, 80, 88, 90, 92, 150, 600]))
            for _ in range(3)
        ]
        texts.append(
            make_prose(3, i).join(
                source[start : start + size] for start, size in slices
            )
        )
    texts += ["".join(rng.choices("ab", weights=[40, 1], k=900)) for _ in range(5)]
    texts = dict(enumerate(rng.sample(texts, len(texts)), start=-3))
    result_df = remove_repeated_spans(
        make_documents_df(spark, list(texts.items())), length, max_anchor_windows
    )
    assert_same_rows(result_df, remove_spans_by_brute_force(texts, length))


def test_sample_corpus_report_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes, _ in remove_spans_by_brute_force(
            corpus, 100
        )
    ]
    assert_same_rows(repeated_span_report(spark, corpus_dir), expected)


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    text = make_prose(40, 1)
    shared_text = make_prose(40, 2)
    rows = [
        (None, text),
        (7, text),
        (7, text),
        (8, f"a{shared_text}"),
        (8, f"b{shared_text}"),
    ]
    result = to_sorted_tuples(
        remove_repeated_spans(make_documents_df(spark, rows)).select("doc_id", "text")
    )
    assert {(None, ""), (7, text)} < set(result) and len(result) == 4
    assert sorted(len(text) for doc_id, text in result if doc_id == 8) == [
        1,
        len(shared_text) + 1,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        remove_repeated_spans(make_documents_df(spark, rows)),
        remove_spans_by_brute_force(dict(rows), 100),
    )
