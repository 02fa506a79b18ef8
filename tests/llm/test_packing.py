"""Tests that sequence packing preserves every document's tokens."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from chalkline.llm.packing import assemble_sequences, pack_documents
from chalkline.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.samples import table

END, PAD = 50_256, 7


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


def test_packed_pieces_are_contiguous_and_reconstruct_every_document(
    session, odd, vocabulary
):
    pieces_df = pack_documents(table(session, odd, clashing=True), vocabulary, 100, END)
    documents, stream = [], []
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        ids = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        if not piece.start:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(len(stream), 100)
        assert 0 < piece.length == len(ids) <= 100 - piece.offset
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(ids)
        stream += ids
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, END)) for doc_id, text in odd
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(ids)) for doc_id, n_tokens, ids in documents
    ) == Counter((doc_id, len(ids), ids) for doc_id, ids in expected)

    sequences = sorted(assemble_sequences(pieces_df, 100, PAD).collect())
    padded = np.frombuffer(
        b"".join(row.ids for row in sequences), TOKEN_ID_DTYPE
    ).tolist()
    assert padded == stream + [PAD] * (-len(stream) % 100)
    assert all(
        sum(x.length for x in row.boundaries) == row.n_tokens for row in sequences
    )


def test_document_ending_on_sequence_boundary_emits_no_empty_piece(spark, vocabulary):
    pieces_df = pack_documents(
        table(spark, [(1, "a b c")]), vocabulary, sequence_tokens=2
    )
    assert sorted(map(tuple, pieces_df.select("start", "length").collect())) == [
        (0, 2),
        (2, 2),
    ]


def test_empty_input_returns_no_sequences(empty_table, vocabulary):
    assert assemble_sequences(pack_documents(empty_table, vocabulary)).isEmpty()
