"""Test that each pipeline stage removes the content it targets and passes the rest downstream."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import to_sorted_tuples
from tests.llm.texts import make_documents_df, make_prose, words
from tests.rows import make_df

ITEM = make_prose(40, "item")
BLOCK = make_prose(180, "block")
ONE_LINE = " ".join(words(300, "line"))
ROWS = [
    (1, make_prose(200, 1)),
    (1, make_prose(200, 1)),
    (2, "%%% ".join(words(100, 2))),
    (3, None),
    (4, f"{make_prose(100, 4)}\n{BLOCK}"),
    (5, f"{make_prose(100, 5)}\n{BLOCK}"),
    (6, make_prose(200, 1)),
    (7, ONE_LINE),
    (8, f"{ONE_LINE} and more"),
    (9, f"{make_prose(100, 9)} {ITEM}"),
    (None, make_prose(20_000, "long"), None),
]


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows):
        make_documents_df(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        make_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_passes_expected_rows_downstream(spark, write_corpus, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs, data_dir):
            assert docs.dtypes == make_documents_df(spark, []).dtypes
            stage_inputs[name] = to_sorted_tuples(docs.select("doc_id", "text"))
            return stage(spark, docs, data_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces_df = corpus_pipeline.run(spark, write_corpus(ROWS))
    assert [[doc_id for doc_id, _ in rows] for rows in stage_inputs.values()][1:] == [
        [1, 1, 4, 5, 6, 7, 8, 9, None],
        [1, 1, 4, 5, 7, 8, 9, None],
        [1, 4, 5, 7, 9, None],
        [1, 4, 5, 7, None],
    ]
    assert [doc_id for doc_id, text in stage_inputs["packing"] if BLOCK in text] == [4]
    token_counts = to_sorted_tuples(
        pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert [
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    ] == [1, 4, 5, 7, None]


def test_empty_input_returns_no_pieces_and_cleans_up_intermediate_results(
    spark, write_corpus
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_markers = set(checkpoint_dir.glob("*/*/_SUCCESS"))
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()
    assert [
        path.parent.name.partition("-")[0]
        for path in set(checkpoint_dir.glob("*/*/_SUCCESS")) - existing_markers
    ] == ["packing"]
