"""Compare per-word and tree-merged BPE encoding with `tokenizers` output on whole texts."""

import json
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chalkline.llm.bpe import (
    EncodedChunk,
    merge_chunks,
    decode_documents,
    encode_documents,
)
from chalkline.llm.vocabulary import TOKEN_ID_DTYPE, Codec, Vocabulary
from tests.llm.samples import table
from tests.support.tables import bag

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x85", "\x1c"]
TEXT_FRAGMENTS += ["the", "ING", "a", "'s", "'", "12", "!", "<|endoftext|>", "<|", "|>"]
TEXT_FRAGMENTS += ["e\u0301", "\u0323", "İ", "Σ", "ß", "×", "日本", "🎓"]


@cache
def tools(name):
    vocabulary = Vocabulary.load(name)
    return vocabulary, Codec(vocabulary), Tokenizer.from_str(vocabulary.definition)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    _, codec, tokenizer = tools(name)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(as_bytes, expected))
    assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(expected, False)


def test_encodes_whole_text_when_normalizer_may_span_words():
    definition = json.loads(tools(TOKENIZER_FILES[1])[0].definition)
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "ab",
    }
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    encoded = Codec(Vocabulary(json.dumps(definition))).encode(pa.array(["a b c"]))
    assert encoded.to_pylist() == [as_bytes(reference_token_ids(tokenizer, "a b c"))]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("leaf_chars", [3, 301, 1000])
def test_merged_chunks_match_whole_text_encoding(name, leaf_chars):
    _, codec, tokenizer = tools(name)
    rng = random.Random(leaf_chars)
    texts = [
        "a" * 3001,
        "ab" * 1500,
        " " * 2500 + "x",
        "'" * 2001 + "s",
        "<|endoftext|>" * 200,
    ]
    texts += ["e" + "\u0301" * 2000 + "\u0323", "".join(rng.choices("acgt", k=4000))]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=1500)) for _ in range(8)]
    for text in texts:
        leaves = [
            text[start : start + leaf_chars]
            for start in range(0, len(text), leaf_chars)
        ]
        merged = merge_chunks(
            codec, [EncodedChunk(leaf, codec.encode_text(leaf)) for leaf in leaves]
        )
        assert merged.ids.tolist() == reference_token_ids(tokenizer, text)


def test_mid_word_merge_reencodes_only_a_small_window(monkeypatch):
    _, codec, _ = tools(TOKENIZER_FILES[0])
    halves = [
        "".join(random.Random(seed).choices("acgt", k=20_000)) for seed in range(2)
    ]
    chunks = [EncodedChunk(half, codec.encode_text(half)) for half in halves]
    calls, encode = [], codec.encode_text
    monkeypatch.setattr(
        codec, "encode_text", lambda text: calls.append(text) or encode(text)
    )
    merge_chunks(codec, chunks)
    assert 0 < sum(map(len, calls)) < 2_000


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_documents_match_reference_tokenizer(odd_table, odd, name):
    vocabulary, _, tokenizer = tools(name)
    encoded_df = encode_documents(
        odd_table, vocabulary, leaf_chars=400, with_decoded=True
    )
    expected = ((doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in odd)
    assert bag(encoded_df.select("doc_id", "ids", "n_tokens", "decoded")) == Counter(
        (doc_id, as_bytes(ids), len(ids), tokenizer.decode(ids, False))
        for doc_id, ids in expected
    )


def test_byte_level_encoding_round_trips(spark, odd_table, odd):
    vocabulary = tools(TOKENIZER_FILES[1])[0]
    encoded_df = encode_documents(odd_table, vocabulary).select("doc_id", "ids")
    decoded_df = decode_documents(
        encoded_df.union(spark.sql("SELECT 1000, NULL")), vocabulary
    )
    assert bag(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in [*odd, (1000, None)]
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    vocabulary = tools(TOKENIZER_FILES[1])[0]
    # Simulate corrupt input with an invalid UTF-8 byte between two letters.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS string) AS text"
    )
    decoded_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    assert decoded_df.first().text == "a\N{REPLACEMENT CHARACTER}b"


def test_empty_input_returns_no_rows(spark):
    vocabulary = tools(TOKENIZER_FILES[0])[0]
    assert decode_documents(
        encode_documents(table(spark, []), vocabulary), vocabulary
    ).isEmpty()
