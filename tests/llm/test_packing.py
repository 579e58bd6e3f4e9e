"""Test that packing preserves every token and matches a sequential deficit round-robin scheduler."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.texts import make_documents_df, make_edge_case_texts, make_prose
from tripstrata.llm.packing import (
    END_OF_DOCUMENT,
    PackingConfig,
    assemble_sequences,
    pack_documents,
    packed_piece_report,
)
from tripstrata.llm.tokens import Encoder, load_tokenizer_json

FRAGMENTS = [
    *" \n\t\x1c\x85  　's.,1aZé漢\U0001f695",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(load_tokenizer_json())


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(load_tokenizer_json(), cached_words=50)


def encode_document(tokenizer, text):
    return [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT,
    ]


def sort_and_validate_pieces(pieces_df, length):
    """Return the pieces sorted by sequence and offset, asserting that they fill their sequences without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
    return sorted_pieces


def deficit_round_robin(queued_tokens, weights, length, grain):
    """Return the source of each token as scheduled by a sequential deficit round-robin."""
    deficits = dict.fromkeys(queued_tokens, 0.0)
    schedule = []
    while any(queued_tokens.values()):
        for source in sorted(queued_tokens):
            deficits[source] += length * weights[source] / sum(weights.values())
            n_tokens = min(
                int(deficits[source] // grain) * grain, queued_tokens[source]
            )
            deficits[source] -= n_tokens
            queued_tokens[source] -= n_tokens
            schedule += [source] * n_tokens
    return schedule


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    encoded = forgetful_encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in encoded.runs()] == [
        encode_document(tokenizer, text)[:-1] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = load_tokenizer_json(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = [text or "" for text in make_edge_case_texts()[:-1]]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        token_ids.tolist()
        for token_ids in Encoder(tokenizer_json).encode(pa.array(texts)).runs()
    ] == [e.ids for e in expected]


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark, tokenizer):
    rows = [
        (i, text, [None, "a", "b"][i % 3])
        for i, text in enumerate(make_edge_case_texts())
    ]
    rows += [(None, "no id", "a"), (50, "twice", "a"), (50, "twice", "a")]
    pieces_df = pack_documents(make_documents_df(spark, rows))
    sorted_pieces = sort_and_validate_pieces(pieces_df, 2048)
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted_pieces:
        assert piece.start == len(restored[piece.doc_id]) % piece.doc_tokens
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, text, _ in rows:
        expected[doc_id] += encode_document(tokenizer, text)
    assert restored == expected

    token_bytes = b"".join(piece.ids for piece in sorted_pieces)
    sequences = [
        token_ids
        for _, _, token_ids in sorted(to_sorted_tuples(assemble_sequences(pieces_df)))
    ]
    assert b"".join(sequences) == token_bytes.ljust(len(sequences) * 4 * 2048, b"\0")


@pytest.mark.parametrize("grain", [1, 16])
def test_deficits_carry_across_sequences_and_partitions(
    spark, tokenizer, monkeypatch, grain
):
    monkeypatch.setattr("tripstrata.llm.packing._SHARD_TOKENS", 500)
    weights = {"books": 82.5, "code": 37.5, "news": 8}
    rows = [(i, make_prose(i % 37, i), list(weights)[i % 3]) for i in range(150)]
    queued_tokens = Counter(
        source for _, text, source in rows for _ in encode_document(tokenizer, text)
    )
    pieces = sort_and_validate_pieces(
        pack_documents(
            make_documents_df(spark, rows),
            PackingConfig(weights, length=128, grain=grain),
        ),
        128,
    )
    assert [
        piece.source for piece in pieces for _ in range(piece.length)
    ] == deficit_round_robin(queued_tokens, weights, 128, grain)
    assert all(0 <= piece.deficit < grain for piece in pieces) and any(
        piece.deficit for piece in pieces
    )


def test_sample_corpus_sequences_preserve_source_mixture(
    spark, tokenizer, corpus_dir, corpus
):
    token_ids_by_doc = {
        doc_id: np.array(encode_document(tokenizer, text), "<u4")
        for doc_id, text in corpus.items()
    }
    tokens_per_source = Counter()
    tokens_per_sequence = defaultdict(Counter)
    for piece in sort_and_validate_pieces(packed_piece_report(spark, corpus_dir), 2048):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
        tokens_per_source[piece.source] += piece.length
        tokens_per_sequence[piece.sequence_id][piece.source] += piece.length
    assert tokens_per_source.total() == sum(map(len, token_ids_by_doc.values()))
    for source_counts in list(tokens_per_sequence.values())[:-1]:
        for source, n_tokens in tokens_per_source.items():
            assert source_counts[source] == pytest.approx(
                2048 * n_tokens / tokens_per_source.total(), abs=128
            )


def test_packing_is_independent_of_input_order(spark):
    rows = [(i, make_prose(200, i), f"source {i % 4}") for i in range(30)]
    assert_same_rows(
        pack_documents(make_documents_df(spark, rows)),
        pack_documents(make_documents_df(spark, rows[::-1]).coalesce(1)),
    )


@pytest.mark.parametrize(("n_documents", "padded"), [(0, []), (3, [2048]), (4, [4])])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, n_documents, padded):
    sequences_df = assemble_sequences(
        pack_documents(make_documents_df(spark, [(i, "") for i in range(n_documents)]))
    )
    assert [len(sequence.ids) // 4 for sequence in sequences_df.collect()] == padded
