"""Test that chunk boundaries are shift-resistant and that deduplication keeps the first occurrence."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose
from tripstrata.llm.line_chunks import (
    split_line_chunks,
    remove_repeated_chunks,
    repeated_chunk_report,
)


def chunk_texts(spark, texts):
    return dict(
        to_sorted_tuples(
            make_documents_df(spark, list(texts.items())).select(
                "doc_id", split_line_chunks(F.col("text"))
            )
        )
    )


def deduplicate_chunks(chunks_by_id):
    """Return each document's chunks, keeping first occurrences and all single-line chunks."""
    seen, deduplicated = set(), {}
    for doc_id, chunks in sorted(chunks_by_id.items()):
        deduplicated[doc_id] = []
        for chunk in chunks or []:
            if chunk not in seen or "\n" not in chunk:
                deduplicated[doc_id].append(chunk)
            seen.add(chunk)
    return deduplicated


def test_chunks_are_multiline_and_reconstruct_original_text(spark):
    texts = dict(
        enumerate(
            make_edge_case_texts()[1:]
            + [make_prose(12 * n_lines, n_lines) for n_lines in range(1, 9)]
        )
    )
    for doc_id, chunks in chunk_texts(spark, texts).items():
        assert "\n".join(chunks) == texts[doc_id]
        assert len(chunks) == 1 or all("\n" in chunk for chunk in chunks)


def test_chunk_boundaries_are_shift_resistant(spark):
    block = make_prose(12 * 60, "block")
    chunks_by_id = chunk_texts(
        spark,
        {
            n_lines: f"{make_prose(12 * n_lines, n_lines)}\n{block}"
            for n_lines in range(1, 8)
        },
    )
    common_chunks = set.intersection(*map(set, chunks_by_id.values()))
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= 54


def test_deduplicates_within_and_across_documents_and_preserves_other_columns(spark):
    block = make_prose(150, "block")
    texts = [
        f"{make_prose(30, i)}\n{block}\n{make_prose(20, -i)}" for i in range(1, 400)
    ]
    texts = dict(
        enumerate(
            [
                *make_edge_case_texts(),
                f"{block}\n{block}",
                block.upper(),
                *texts,
                texts[0],
                "x" * 50,
                "x" * 50,
            ]
        )
    )
    deduplicated = deduplicate_chunks(chunk_texts(spark, texts))
    expected = [
        (doc_id, text and "\n".join(deduplicated[doc_id]))
        for doc_id, text in texts.items()
        if deduplicated[doc_id] or not text
    ]
    result_df = remove_repeated_chunks(make_documents_df(spark, list(texts.items())))
    assert_same_rows(result_df, make_documents_df(spark, expected))
    assert (
        len(expected) == len(texts) - 1
        and sum(block in (text or "") for _, text in expected) == 1
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_removes_short_line_menu_from_all_but_first_page(spark):
    menu = "\n".join(f"Tab {i}" for i in range(20))
    pages = [(i, f"{menu}\n{make_prose(48, i)}") for i in range(10)]
    cleaned_texts = dict(
        to_sorted_tuples(
            remove_repeated_chunks(make_documents_df(spark, pages)).select(
                "doc_id", "text"
            )
        )
    )
    assert cleaned_texts[0] == pages[0][1]
    for i in range(1, 10):
        # The last lines of the menu may share a chunk with the page body.
        assert cleaned_texts[i].count("Tab ") <= 3 and cleaned_texts[i].endswith(
            make_prose(48, i)
        )


def test_removes_exact_duplicate_documents_entirely(spark):
    texts = [
        "a\nb",
        f"Hi\nall\nof\nyou\n{make_prose(60, 1)}\n\n-\n*\n\n--\n**\n=\n{make_prose(60, 2)}",
    ]
    rows = list(enumerate(texts * 2))
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        make_documents_df(spark, rows[:2]),
    )


def test_sample_corpus_report_matches_reference(spark, corpus_dir, corpus):
    chunks_by_id = chunk_texts(spark, corpus)
    expected = []
    for doc_id, retained_chunks in deduplicate_chunks(chunks_by_id).items():
        text = corpus[doc_id]
        cleaned_text = "\n".join(retained_chunks)
        lines_removed = (
            text.count("\n") - cleaned_text.count("\n") + (not retained_chunks)
        )
        bytes_removed = len(text.encode()) - len(cleaned_text.encode())
        expected.append(
            (
                doc_id,
                len(chunks_by_id[doc_id]) - len(retained_chunks),
                lines_removed,
                bytes_removed,
                cleaned_text,
            )
        )
    assert_same_rows(repeated_chunk_report(spark, corpus_dir), expected)


def test_treats_duplicate_rows_identically_and_orders_null_ids_last(spark):
    rows = [(3, make_prose(60, 1))] * 2
    assert_same_rows(
        remove_repeated_chunks(
            make_documents_df(spark, [(None, make_prose(60, 1)), *rows])
        ),
        make_documents_df(spark, rows),
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
